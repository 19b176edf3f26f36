"""DuckDB reference queries for the exact jobs in ``reports``."""

from wireloom.plans.inputs_sql import (
    HAS_SENDER,
    HISTORY,
    PAIR,
    HAS_DISTINCT_ACCOUNTS,
    explode_account_sides,
    with_euros,
    explode_sides,
)

_SIDES_WITH_AMOUNTS = f"(select * from {explode_account_sides(HISTORY)} where currency is not null and amount is not null)"

CONVERTED_TRANSFERS = f"select * from {with_euros(HISTORY)}"

EURO_TOTALS = f"""
with converted as {with_euros(HISTORY)},
valued as (select *, if(direction = 'out', paid_eur, received_eur) as eur from {explode_sides("converted")})
select ['account', 'bank', null, 'all'][grouping(bank, account) + 1] as level, bank, account,
    coalesce(sum(eur) filter (direction = 'out'), 0)::decimal(35,2) as paid_eur,
    coalesce(sum(eur) filter (direction = 'in'), 0)::decimal(35,2) as received_eur,
    coalesce(sum(if(direction = 'in', eur, -eur)), 0)::decimal(36,2) as net_eur,
    count(amount) - count(eur) as n_unconverted
from valued group by rollup (bank, account)"""

OFF_MARKET_CONVERSIONS = f"""
select *, (received_eur - paid_eur)::decimal(26,2) as gap_eur, (received_eur - paid_eur)::double / paid_eur as gap_share
from {with_euros(HISTORY)}
where payment_currency <> receiving_currency and paid_eur > 0 and 20 * abs(received_eur - paid_eur) > paid_eur"""

NET_POSITIONS = f"""
select bank, account, currency, count(*) filter (direction = 'out') as n_sent,
    count(*) filter (direction = 'in') as n_received,
    sum(if(direction = 'out', amount, 0))::decimal(25,2) as total_paid,
    sum(if(direction = 'in', amount, 0))::decimal(25,2) as total_received,
    sum(if(direction = 'in', amount, -amount))::decimal(26,2) as net
from {_SIDES_WITH_AMOUNTS} group by all"""

LEDGER = f"""
select *, (sum(amount) over (partition by bank, account, currency order by ts))::decimal(25,2) as balance
from (
    select bank, account, currency, ts, direction, if(direction = 'in', amount, -amount) as amount,
        other_bank, other_account
    from {_SIDES_WITH_AMOUNTS} where ts is not null)"""

TOP_ACCOUNTS = f"""
select direction, currency,
    (row_number() over (partition by direction, currency order by sum(amount) desc, bank, account))::integer
        as position,
    bank, account, sum(amount)::decimal(25,2) as total
from {_SIDES_WITH_AMOUNTS} group by direction, currency, bank, account qualify position <= 20"""

TOP_PAYEES = f"""
select from_bank, from_account,
    (row_number() over (partition by from_bank, from_account order by count(*) desc, to_bank, to_account))::integer
        as position,
    to_bank, to_account, count(*) as n_transfers,
    count(*) / sum(count(*)) over (partition by from_bank, from_account) as share, max(ts) as last_ts
from {HISTORY} where {HAS_DISTINCT_ACCOUNTS} group by {PAIR} qualify position <= 3"""

NET_SETTLEMENT = f"""
select ts::date as settle_date, payment_currency, least(from_bank, to_bank) as bank_a,
    greatest(from_bank, to_bank) as bank_b,
    sum(if(from_bank < to_bank, amount_paid, 0))::decimal(25,2) as a_to_b,
    sum(if(from_bank > to_bank, amount_paid, 0))::decimal(25,2) as b_to_a,
    sum(if(from_bank < to_bank, amount_paid, -amount_paid))::decimal(26,2) as net, count(*) as n_transfers
from {HISTORY}
where ts is not null and amount_paid is not null and payment_currency is not null and from_bank <> to_bank
group by all"""

VOLUME_CUBE = f"""
select grouping(transfer_date, payment_currency, payment_format)::integer as rolled_up,
    transfer_date, payment_currency, payment_format, count(*) as n_transfers,
    count(distinct (from_bank, from_account)) filter ({HAS_SENDER}) as n_senders,
    if(grouping(payment_currency) = 0, sum(amount_paid), null)::decimal(25,2) as total_paid,
    count(*) filter (is_laundering) as n_laundering, avg(is_laundering::integer) as laundering_share
from (select *, ts::date as transfer_date from {HISTORY})
group by cube (transfer_date, payment_currency, payment_format) having count(*) > 0"""

DAILY_Z_SCORES = f"""
with daily as (
    select from_bank, ts::date as day, count(*) as n from {HISTORY}
    where ts is not null and from_bank is not null group by all),
judged as (select distinct from_bank, day + unnest(range(1, 8))::integer as transfer_date from daily),
weeks as (select *, transfer_date - unnest(range(1, 8))::integer as day from judged),
baselines as (
    select from_bank, transfer_date, avg(coalesce(n, 0)) as mean, stddev_samp(coalesce(n, 0)) as deviation
    from weeks left join daily using (from_bank, day) group by all)
select b.from_bank, transfer_date, coalesce(n, 0) as n_transfers, mean as baseline_mean, deviation as baseline_stddev,
    (coalesce(n, 0) - mean) / nullif(deviation, 0) as z_score
from baselines b left join daily d on d.from_bank = b.from_bank and d.day = transfer_date
where transfer_date <= (select max(day) from daily)"""

RATE_COVERAGE = f"""
with needs as (
    select currency, ts::date as transfer_date, count(*) as n_amounts from {explode_sides(HISTORY)}
    where amount is not null and currency is distinct from 'Euro' group by all),
dated as (
    select *, (
        select max(rate_date) from fx_rates
        where fx_rates.currency = needs.currency and rate_date <= transfer_date and eur_per_unit > 0) as rate_date
    from needs)
select *, (transfer_date - rate_date)::integer as rate_age_days,
    case when rate_date is null then 'missing' when rate_age_days > 3 then 'stale' else 'current' end as status
from dated"""
