"""Brute-force DuckDB reference queries for the exact jobs in ``patterns``."""

from wireloom.plans.inputs_sql import (
    COLUMNS,
    HAS_SENDER,
    HISTORY,
    IS_SELF_TRANSFER,
    PAIR,
    HAS_DISTINCT_ACCOUNTS,
    explode_account_sides,
    explode_sides,
)

TIMED_LINKS = (
    f"(select * from {HISTORY} where ts is not null and {HAS_DISTINCT_ACCOUNTS})"
)
_HOPS = f"""(
    select distinct *, concat(from_bank, '+', from_account) as sender, concat(to_bank, '+', to_account) as receiver
    from {TIMED_LINKS})"""


def _next_hop_condition(prev_alias: str, next_alias: str) -> str:
    return f"""{next_alias}.sender = {prev_alias}.receiver and {next_alias}.payment_currency = {prev_alias}.receiving_currency
        and {next_alias}.ts > {prev_alias}.ts and {next_alias}.ts <= {prev_alias}.ts + interval 24 hours and {prev_alias}.amount_received > 0
        and {next_alias}.amount_paid between 0.9 * {prev_alias}.amount_received and {prev_alias}.amount_received"""


def find_pass_throughs(relation: str) -> str:
    return f"""
with receipts as (
    select to_bank as bank, to_account as account, receiving_currency as currency, ts as funded_ts,
        max(amount_received) as funded_amount
    from {relation} where amount_received > 0 group by all)
select ts, {PAIR}, amount_paid, payment_currency, funded_ts, funded_amount
from {relation} asof join receipts
    on from_bank = bank and from_account = account and payment_currency = currency and ts > funded_ts
where ts <= funded_ts + interval 24 hours and amount_paid between 0.9 * funded_amount and funded_amount"""


STRUCTURING = f"""
with used as (
    select distinct * from {HISTORY} where ts is not null and {HAS_SENDER} and payment_currency is not null
        and amount_paid >= 9000 and amount_paid < 10000),
ends as (select distinct from_bank, from_account, payment_currency, ts as peak_end from used),
paired as (
    select *, ts > peak_end - interval 24 hours and ts <= peak_end as is_inside
    from ends join used using (from_bank, from_account, payment_currency))
select from_bank, from_account, payment_currency, count(*) filter (is_inside) as peak_count, peak_end,
    (sum(amount_paid) filter (is_inside))::decimal(25,2) as peak_amount, count(*) as n_near_limit
from paired group by from_bank, from_account, payment_currency, peak_end having peak_count >= 3
qualify row_number() over (
    partition by from_bank, from_account, payment_currency order by peak_count desc, peak_end) = 1"""

FANS = f"""
with seen as (select bank, account, direction, ts, (other_bank, other_account) as other from {explode_sides(TIMED_LINKS)}),
counted as (
    select bank, account, direction, ts, count(distinct other) over (partition by bank, account, direction) as overall,
        count(distinct other) over (
            partition by bank, account, direction order by epoch_us(ts)
            range between 86399999999 preceding and current row) as recent
    from seen)
select bank, account, direction, recent as peak_counterparties, ts as peak_end, overall as all_counterparties
from counted where recent >= 6
qualify row_number() over (partition by bank, account, direction order by recent desc, ts) = 1"""

PASS_THROUGHS = find_pass_throughs(TIMED_LINKS)

REACTIVATIONS = f"""
with activity as (
    select * from {explode_account_sides(f"(select distinct * from {HISTORY} where ts is not null)")}
    where direction = 'out' or not {IS_SELF_TRANSFER}),
wakings as (
    select bank, account, ts as wake_ts, lag(ts) over (partition by bank, account order by ts) as quiet_since
    from activity qualify wake_ts >= quiet_since + interval 336 hours)
select bank, account, wake_ts, quiet_since, count(*) as n_transfers, count(*) filter (direction = 'out') as n_sent
from wakings join activity using (bank, account) where ts >= wake_ts and ts < wake_ts + interval 24 hours
group by all having n_transfers >= 3"""

OUTSIZED_PAYMENTS = f"""
with centred as (
    select *, quantile_disc(amount_paid, 0.5) over sender as median_paid, count(*) over sender as n
    from {HISTORY} where {HAS_SENDER} and payment_currency is not null and amount_paid > 0
    window sender as (partition by from_bank, from_account, payment_currency))
select {COLUMNS}, median_paid, (quantile_disc(abs(amount_paid - median_paid), 0.5) over (
    partition by from_bank, from_account, payment_currency))::decimal(15,2) as median_deviation
from centred where n >= 10 qualify median_deviation > 0 and amount_paid > median_paid + 10 * median_deviation"""

SCATTER_GATHERS = f"""
with steps as {_HOPS}
select a.from_bank as source_bank, a.from_account as source_account, b.to_bank as target_bank,
    b.to_account as target_account, count(distinct a.receiver) as n_middles, min(a.ts) as first_ts, max(b.ts) as last_ts
from steps a join steps b on {_next_hop_condition("a", "b")} where a.sender <> b.receiver
group by all having n_middles >= 3"""

CYCLES = f"""
with recursive steps as {_HOPS},
chains as (
    select from_bank as bank, from_account as account, ts as start_ts, [sender] as senders,
        receiver, ts, receiving_currency, amount_received
    from steps
    union all
    select bank, account, start_ts, list_append(senders, b.sender), b.receiver, b.ts, b.receiving_currency,
        b.amount_received
    from chains a join steps b on {_next_hop_condition("a", "b")} where len(senders) < 4 and not list_contains(senders, b.sender))
select bank, account, start_ts, len(senders)::integer as hops, ts as closed_ts from chains where receiver = senders[1]
qualify row_number() over (partition by bank, account, start_ts order by hops, closed_ts) = 1"""

_ALERTS = f"""(
    select 'structuring_alerts' as rule_name, from_bank as bank, from_account as account, peak_end as ts
    from ({STRUCTURING})
    union all select 'pass_through_transfers', from_bank, from_account, ts from ({PASS_THROUGHS})
    union all select 'fan_in_fan_out', bank, account, peak_end from ({FANS})
    union all select 'dormant_reactivation', bank, account, wake_ts from ({REACTIVATIONS}))"""

REVIEW_QUEUE = f"""
select bank, account, count(distinct rule_name)::integer as n_rules,
    string_agg(distinct rule_name, ',' order by rule_name) as rules, count(*) as n_alerts,
    min(ts) as first_alert_ts, max(ts) as last_alert_ts
from {_ALERTS} group by all"""

RULE_BACKTEST = f"""
with population as (
    select bank, account, count(*) filter (is_laundering) > 0 as is_positive
    from {explode_account_sides(HISTORY)} group by all),
alerts as (select distinct rule_name, bank, account from {_ALERTS}),
flagged as (from (from alerts union select 'any', bank, account from alerts) join population using (bank, account)),
rules as (
    select unnest(['structuring_alerts', 'pass_through_transfers', 'fan_in_fan_out', 'dormant_reactivation', 'any'])
        as rule_name, count(*) filter (is_positive) as positives, count(*) filter (not is_positive) as negatives
    from population)
select rule_name, count(*) filter (is_positive) as true_positives, count(*) filter (not is_positive) as false_positives,
    positives - true_positives as false_negatives, negatives - false_positives as true_negatives,
    true_positives / nullif(true_positives + false_positives, 0) as alert_precision,
    true_positives / nullif(positives, 0) as alert_recall
from rules left join flagged using (rule_name) group by rule_name, positives, negatives"""
