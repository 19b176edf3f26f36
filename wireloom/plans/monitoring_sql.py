"""DuckDB reference queries for the exact jobs in ``monitoring``, assuming the feed is consumed as a single backlog."""

from wireloom.plans.inputs_sql import (
    HAS_SENDER,
    HISTORY,
    IS_SELF_TRANSFER,
    MESSAGES,
    PAIR,
    HAS_DISTINCT_ACCOUNTS,
    explode_account_sides,
    with_euros,
    explode_sides,
)
from wireloom.plans.patterns_sql import find_pass_throughs

_SENT = f"(select * from {MESSAGES} where ts is not null and {HAS_SENDER})"

RUNNING_TOTALS = f"""
with messages as {MESSAGES}
select bank, account, count(*) filter (direction = 'out') as n_sent, count(*) filter (direction = 'in') as n_received,
    (sum(amount) filter (direction = 'out'))::decimal(25,2) as total_paid,
    (sum(amount) filter (direction = 'in'))::decimal(25,2) as total_received
from {explode_sides("messages")} group by all"""

SESSIONS = f"""
with sent as {_SENT},
marked as (
    select *, ts > lag(ts) over (partition by from_bank, from_account order by ts) + interval 30 minutes as opens
    from sent),
numbered as (
    select *, count(*) filter (opens) over (partition by from_bank, from_account order by ts) as number from marked)
select from_bank, from_account, min(ts) as session_start, max(ts) + interval 30 minutes as session_end,
    count(*) as n_transfers, sum(amount_paid)::decimal(25,2) as total_paid
from numbered group by from_bank, from_account, number
having session_end <= (select max(ts) - interval 1 hour from sent)"""

VELOCITY_ALERTS = f"""
with sent as {_SENT},
windows as (
    select *, time_bucket(interval 15 minutes, ts) - to_minutes(unnest([0, 15, 30, 45])) as window_start from sent)
select window_start, window_start + interval 1 hour as window_end, from_bank, from_account, count(*) as n_transfers,
    min(ts) as first_ts, max(ts) as last_ts
from windows where window_start + interval 2 hours <= (select max(ts) from sent) group by all having count(*) >= 5"""

ROUND_TRIPS = f"""
with used as (select * from {MESSAGES} where {HAS_DISTINCT_ACCOUNTS})
select o.msg_offset as out_offset, b.msg_offset as back_offset, o.ts as out_ts, b.ts as back_ts,
    o.from_bank, o.from_account, o.to_bank, o.to_account, o.amount_received, o.receiving_currency
from used o join used b
    on b.from_bank = o.to_bank and b.from_account = o.to_account and b.to_bank = o.from_bank
    and b.to_account = o.from_account and b.amount_paid = o.amount_received
    and b.payment_currency = o.receiving_currency and b.ts > o.ts and b.ts <= o.ts + interval 2 hours"""

PASS_THROUGH_ALERTS = f"""
with links as (select * from {MESSAGES} where ts is not null and {HAS_DISTINCT_ACCOUNTS})
select * from ({find_pass_throughs("links")}) where ts < (select max(ts) - interval 1 hour from links)"""

WATCHLIST_ALERTS = f"""
with messages as {MESSAGES},
watched as (
    select bank, account, count(*) as n_labelled, max(ts) as last_labelled_ts from {explode_account_sides(HISTORY)}
    where is_laundering and (direction = 'out' or not {IS_SELF_TRANSFER}) group by all)
select msg_offset, if(direction = 'out', 'sender', 'receiver') as side, bank, account, ts, amount_paid,
    payment_currency, n_labelled, last_labelled_ts
from {explode_sides("messages")} join watched using (bank, account)"""

DAILY_LIMIT_ALERTS = f"""
with running as (
    select from_bank, from_account, ts::date as transfer_date, msg_offset, ts,
        (sum(paid_eur) over so_far)::decimal(35,2) as running_eur, count(*) over so_far as n_transfers
    from {with_euros(_SENT)} where paid_eur > 0
    window so_far as (partition by from_bank, from_account, ts::date order by msg_offset))
select * from running where running_eur >= 10000
qualify row_number() over (partition by from_bank, from_account, transfer_date order by msg_offset) = 1"""

NEW_PAYEE_ALERTS = f"""
with known as (select distinct {PAIR} from transfers where {HAS_DISTINCT_ACCOUNTS}),
senders as (select from_bank, from_account, count(*) as known_payees from known group by all)
select {PAIR}, msg_offset, ts, amount_paid, payment_currency, known_payees
from {MESSAGES} join senders using (from_bank, from_account) anti join known using ({PAIR})
where {HAS_DISTINCT_ACCOUNTS} qualify row_number() over (partition by {PAIR} order by msg_offset) = 1"""
