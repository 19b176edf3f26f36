"""DuckDB SQL reference queries for the jobs in ``warehouse``."""

from wireloom.plans.inputs_sql import (
    COLUMNS,
    FACT_BATCHES,
    HISTORY,
    LANDED,
    MESSAGES,
    PAIR,
    explode_account_sides,
)

HOURLY_WINDOW = "date_trunc('hour', ts) as window_start, date_trunc('hour', ts) + interval 1 hour as window_end"
BLANKS_AS_NULL = "* replace (nullif(from_account, '') as from_account, nullif(to_account, '') as to_account)"
PAIR_IS_NOT_NULL = (
    "(" + " and ".join(f"{name} is not null" for name in PAIR.split(", ")) + ")"
)
_ALL_TRANSFERS = f"(select false as is_landed, {COLUMNS} from {HISTORY} union all select true, {COLUMNS} from {LANDED})"


def build_hourly_counts_sql(relation: str) -> str:
    return f"(select {HOURLY_WINDOW}, {PAIR}, count(*) as count from {relation} where ts is not null group by all)"


def build_closed_facts_sql(relation: str) -> str:
    """Build the query for a backlog's closed-window facts. Micro-batch 0 closes none, so batch 1 loads them all."""
    return f"""
    select *, 1::bigint as batch_id, {PAIR_IS_NOT_NULL}::integer as soundness
    from (select {BLANKS_AS_NULL} from {build_hourly_counts_sql(relation)})
    where window_end <= (select max(ts) - interval 1 hour from {relation})"""


LOADED_FACTS = build_closed_facts_sql(MESSAGES)

FACTS_BY_DELIVERY = f"""
with arrivals as (select broker_ts::date as day, ts, {HOURLY_WINDOW}, {PAIR} from {MESSAGES}),
marks as (select day, max(max(ts)) over (order by day) - interval 1 hour as mark from arrivals group by day),
counts as (
    select window_start, window_end, {PAIR}, count(*) as count from arrivals a
    where ts is not null and not exists (select 1 from marks where marks.day < a.day and mark >= a.window_end)
    group by all)
select *, (select min(day) from marks where mark >= window_end) as closed_on, {PAIR_IS_NOT_NULL}::integer as soundness
from (select {BLANKS_AS_NULL} from counts) where window_end <= (select max(mark) from marks)"""

BACKFILLED_FACTS = f"""
select *, {PAIR_IS_NOT_NULL}::integer as soundness from (select {BLANKS_AS_NULL} from {build_hourly_counts_sql(HISTORY)})"""

PENDING_FACTS = f"(select {BLANKS_AS_NULL}, 1 as soundness from {FACT_BATCHES})"
_CHECKED_COLUMNS = (
    "window_start",
    "window_end",
    *PAIR.split(", "),
    "transfer_count",
    "batch_id",
    "soundness",
)

NULL_CHECKS = " union all ".join(f"""
    select batch_id, 'not_null' as expectation, '{name}' as column_name, count({name}) = count(*) as success,
        count(*) as row_count, count(*) - count({name}) as unexpected_count, null::bigint as observed_min
    from {PENDING_FACTS} group by batch_id""" for name in _CHECKED_COLUMNS)

MINIMUM_CHECKS = f"""
select batch_id, 'min_at_least' as expectation, 'transfer_count' as column_name,
    coalesce(min(transfer_count) >= 1, true) as success, count(*) as row_count,
    count(*) filter (transfer_count < 1) as unexpected_count, min(transfer_count) as observed_min
from {PENDING_FACTS} group by batch_id"""

VALIDATION_REPORT = f"{NULL_CHECKS} union all {MINIMUM_CHECKS}"

ROW_IS_COMPLETE = (
    "(" + " and ".join(f"{name} is not null" for name in _CHECKED_COLUMNS) + ")"
)
BATCH_COUNTS_ARE_VALID = (
    "coalesce(min(transfer_count) over (partition by batch_id) >= 1, true)"
)

FLAGGED_FACTS = f"""
select window_start, window_end, {PAIR}, transfer_count as count, batch_id,
    ({ROW_IS_COMPLETE} and {BATCH_COUNTS_ARE_VALID})::integer as soundness
from {PENDING_FACTS}"""

MERGED_FACTS = f"""
select *, case added_count when 0 then 'kept' when count then 'inserted' else 'updated' end as outcome,
    {PAIR_IS_NOT_NULL}::integer as soundness
from (
    select {HOURLY_WINDOW}, {PAIR}, count(*) as count, count(*) filter (is_landed) as added_count
    from (select {BLANKS_AS_NULL} from {_ALL_TRANSFERS}) where ts is not null group by all)"""

REPAIRED_FACTS = f"""
select window_start, window_end, {PAIR}, transfer_count, batch_id, count(*) over fact as n_copies,
    count(distinct transfer_count) over fact > 1 as conflicting
from {FACT_BATCHES} where window_start is not null
window fact as (partition by window_start, {PAIR})
qualify row_number() over (
    partition by window_start, {PAIR}
    order by batch_id desc, transfer_count desc nulls last, window_end desc nulls last) = 1"""

STREAMED_FACTS = f"""
select window_start, window_end, {PAIR}, sum(count)::bigint as count, soundness, 'stream' as last_step
from ({LOADED_FACTS}) group by all"""


def _build_step_facts_sql(relation: str, step: str) -> str:
    return f"""
    select *, {PAIR_IS_NOT_NULL}::integer as soundness, '{step}' as last_step
    from {build_hourly_counts_sql(f"(select {BLANKS_AS_NULL} from {relation})")}"""


MAINTAINED_FACTS = f"""
with repaired as (
    select * exclude (batch_id), 'load' as last_step from ({FLAGGED_FACTS}) where window_start is not null
    qualify row_number() over (
        partition by window_start, {PAIR}
        order by batch_id desc, count desc nulls last, window_end desc nulls last) = 1),
steps as (
    select *, 1 as step from repaired
    where window_start::date not in (select ts::date from {HISTORY} where ts is not null)
    union all select *, 2 from ({_build_step_facts_sql(HISTORY, "backfill")})
    union all select *, 3 from ({STREAMED_FACTS})
    union all select *, 4 from ({_build_step_facts_sql(LANDED, "late")}))
select window_start, first(window_end order by step) as window_end, {PAIR}, sum(count)::bigint as count,
    first(soundness order by step) as soundness, last(last_step order by step) as last_step
from steps group by window_start, {PAIR}"""

ACCOUNT_DIMENSION = f"""
select row_number() over (order by is_new, bank, account) as account_id, * from (
    select bank, account, min(ts) as first_seen, max(ts) as last_seen, count(*) filter (direction = 'out') as n_sent,
        count(*) filter (direction = 'in') as n_received, bool_and(is_landed) as is_new
    from {explode_account_sides(_ALL_TRANSFERS)} group by all)"""
