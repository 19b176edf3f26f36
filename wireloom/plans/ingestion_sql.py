"""DuckDB reference queries for the jobs in ``ingestion``."""

from wireloom.plans.inputs_sql import ALL_NULL, COLUMNS, HISTORY, MESSAGES
from wireloom.schema import TRANSFER_COLUMNS

_BAD_COLUMN_EXPRS = ", ".join(
    f"case when coalesce({name}::varchar, '') = '' then '{name}' end"
    for name in TRANSFER_COLUMNS
)
_MESSAGES_WITH_BAD_COLUMNS = (
    f"(select *, concat_ws(',', {_BAD_COLUMN_EXPRS}) as bad_columns from {MESSAGES})"
)

PARSED_MESSAGES = f"select {COLUMNS} from {MESSAGES}"

DISTINCT_TRANSFERS = f"select distinct {COLUMNS} from {MESSAGES} where ts is not null"

QUARANTINE = f"""
select msg_offset, broker_ts, msg_value, if({ALL_NULL}, 'unreadable', 'bad_fields') as reason, bad_columns
from {_MESSAGES_WITH_BAD_COLUMNS} where bad_columns <> ''"""

FEED_HEALTH = f"""
select date_trunc('hour', broker_ts) as hour_start, count(*) as n_messages,
    count(*) filter ({ALL_NULL}) as n_unreadable,
    count(*) filter (bad_columns <> '' and not {ALL_NULL}) as n_incomplete,
    count(*) filter (broker_ts > ts + interval 1 hour) as n_late, min(ts) as oldest_ts, max(ts) as newest_ts
from {_MESSAGES_WITH_BAD_COLUMNS} group by all"""

LATENESS_PROFILE = f"""
with led as (
    select *, max(ts) over (order by msg_offset rows between unbounded preceding and 1 preceding) as newest
    from {MESSAGES} where ts is not null),
delayed as (select *, unnest([0, 15, 60, 180, 360, 1440]) as delay_minutes from led)
select broker_ts::date as broker_date, delay_minutes, count(*) as n_messages,
    count(*) filter (ts < newest - to_minutes(delay_minutes)) as n_behind,
    count(*) filter (date_trunc('hour', ts) + interval 1 hour <= newest - to_minutes(delay_minutes)) as n_dropped
from delayed group by all"""

FEED_DRIFT = f"""
with everything as (select false as is_live, {COLUMNS} from {HISTORY} union all select true, {COLUMNS} from {MESSAGES}),
cells as (
    select is_live, unnest(['payment_format', 'payment_currency', 'from_bank', 'hour']) as feature,
        unnest([payment_format, payment_currency, from_bank::varchar, hour(ts)::varchar]) as bucket
    from everything),
counts as (
    select feature, bucket, count(*) filter (not is_live) as history_count, count(*) filter (is_live) as live_count
    from cells group by all),
shares as (
    select *, (history_count + 0.5) / (sum(history_count) over f + 0.5 * count(*) over f) as p,
        (live_count + 0.5) / (sum(live_count) over f + 0.5 * count(*) over f) as q
    from counts window f as (partition by feature))
select feature, bucket, history_count, live_count, (q - p) * ln(q / p) as drift,
    sum((q - p) * ln(q / p)) over (partition by feature) as feature_drift
from shares"""
