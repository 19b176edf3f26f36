"""DuckDB reference query for the end-to-end pipeline."""

from wireloom.plans.inputs_sql import EXTRACTED, explode_sides
from wireloom.plans.warehouse_sql import build_closed_facts_sql

CONTROL_TOTALS = f"""
with landed as {EXTRACTED},
banks as (
    select bank, count(*) filter (direction = 'out') as landed_sent,
        (sum(amount) filter (direction = 'out'))::decimal(25,2) as total_paid,
        (sum(amount) filter (direction = 'in'))::decimal(25,2) as total_received
    from {explode_sides("landed")} group by bank),
facts as (
    select from_bank, sum(count) as loaded, sum(count) filter (soundness = 0) as unsound
    from ({build_closed_facts_sql("landed")}) group by from_bank)
select banks.*, coalesce(loaded, 0)::bigint as fact_transfers, coalesce(unsound, 0)::bigint as unsound_transfers
from banks left join facts on bank is not distinct from from_bank"""
