"""DuckDB reference queries for the jobs in ``history``."""

from wireloom.plans.inputs_sql import ALL_NULL, COLUMNS, EXTRACTED, HISTORY
from wireloom.schema import TEXT_COLUMNS, TRANSFER_COLUMNS

MERGED_HISTORY = f"""
select *, 'history' as origin from {HISTORY}
union all
select *, 'backfill' from (select {COLUMNS} from {EXTRACTED} where ts is not null except all select * from {HISTORY})"""

RECONCILIATION = f"""
with extracted as (select {COLUMNS} from {EXTRACTED}), history as {HISTORY},
placed as (
    select 'both' as found, * from (from extracted intersect all from history)
    union all select 'csv', * from (from extracted except all from history)
    union all select 'history', * from (from history except all from extracted))
select ts::date as transfer_date, from_bank, count(*) filter (found = 'both') as n_matched,
    count(*) filter (found = 'csv') as n_only_csv, count(*) filter (found = 'history') as n_only_history,
    coalesce(sum(amount_paid) filter (found = 'csv'), 0)::decimal(25,2) as paid_only_csv
from placed group by all"""

DUPLICATE_TRANSFERS = f"""
select {COLUMNS}, count(*) as n_copies, (sum(amount_paid) - amount_paid)::decimal(25,2) as excess_paid,
    (sum(amount_received) - amount_received)::decimal(25,2) as excess_received
from {HISTORY} where not {ALL_NULL} group by {COLUMNS} having count(*) > 1"""


def _column_profile_sql(name: str) -> str:
    text_expr = name if name in TEXT_COLUMNS else "null::varchar"
    return f"""
    select '{name}' as column_name, count(*) as n_rows, count(*) - count({name}) as n_null,
        count(*) filter ({text_expr} = '') as n_empty, count(distinct {name}) as n_distinct,
        (select coalesce(max(n), 0) from (select count({name}) as n from transfers group by {name})) as top_count,
        max(length({text_expr}))::integer as max_length
    from transfers"""


COLUMN_PROFILE = " union all ".join(
    _column_profile_sql(name) for name in TRANSFER_COLUMNS
)
