"""DuckDB reference queries for the exactly reproducible parts of the jobs in ``learning``."""

from wireloom.plans.inputs_sql import (
    HAS_RECEIVER,
    HAS_SENDER,
    HISTORY,
    PAIR,
    HAS_DISTINCT_ACCOUNTS,
    with_euros,
    explode_sides,
)

_PRECEDING_FRAME = (
    "order by epoch_us(ts) range between unbounded preceding and 1 preceding"
)
_LAST_DAY_FRAME = (
    "order by epoch_us(ts) range between 86400000000 preceding and 1 preceding"
)

GRAPH_FEATURES = f"""
select ts, {PAIR}, amount_paid, is_laundering,
    dense_rank() over (partition by from_bank, from_account order by first_ts, to_bank, to_account) as out_port,
    dense_rank() over (partition by to_bank, to_account order by first_ts, from_bank, from_account) as in_port,
    (epoch_us(ts) - max(epoch_us(ts)) over (partition by from_bank, from_account {_PRECEDING_FRAME})) // 1000000
        as sender_gap_seconds,
    (epoch_us(ts) - max(epoch_us(ts)) over (partition by to_bank, to_account {_PRECEDING_FRAME})) // 1000000
        as receiver_gap_seconds,
    count(*) over (partition by from_bank, from_account {_LAST_DAY_FRAME}) as sender_count_24h,
    count(*) over (partition by to_bank, to_account {_LAST_DAY_FRAME}) as receiver_count_24h,
    count(*) over (partition by {PAIR} {_PRECEDING_FRAME}) as pair_count_before
from (
    select *, min(ts) over (partition by {PAIR}) as first_ts from {HISTORY}
    where ts is not null and {HAS_SENDER} and {HAS_RECEIVER})"""

ACCOUNT_PROFILES = f"""
with used as (select * from {with_euros(HISTORY)} where {HAS_DISTINCT_ACCOUNTS})
select bank, account, count(*) filter (direction = 'out') as n_sent, count(*) filter (direction = 'in') as n_received,
    count(distinct (other_bank, other_account)) filter (direction = 'out') as n_payees,
    count(distinct (other_bank, other_account)) filter (direction = 'in') as n_payers,
    coalesce(sum(paid_eur) filter (direction = 'out' and paid_eur > 0), 0)::decimal(35,2) as paid_eur,
    coalesce(sum(received_eur) filter (direction = 'in' and received_eur > 0), 0)::decimal(35,2) as received_eur
from {explode_sides("used")} group by bank, account"""
