"""DuckDB reference queries for some jobs in ``network``. The rest have iterative reference implementations in the tests."""

from wireloom.plans.inputs_sql import PAIR, HAS_DISTINCT_ACCOUNTS
from wireloom.plans.patterns_sql import TIMED_LINKS

REACHED_ACCOUNTS = f"""
with recursive links as {TIMED_LINKS},
trails as (
    select to_bank as bank, to_account as account, 1 as hops, ts from links where is_laundering
    union
    select to_bank, to_account, hops + 1, links.ts
    from trails join links on from_bank = bank and from_account = account and links.ts > trails.ts where hops < 5)
select bank, account, min(hops) as hops, min(ts) as first_reached_ts from trails group by all"""

SIMILAR_PAYERS = f"""
with links as (
    select *, count(*) over (partition by from_bank, from_account) as size
    from (select distinct {PAIR} from transfers where {HAS_DISTINCT_ACCOUNTS}) qualify size >= 5)
select a.from_bank as bank_a, a.from_account as account_a, b.from_bank as bank_b, b.from_account as account_b,
    count(*) as n_shared, count(*) / (max(a.size + b.size) - count(*)) as similarity
from links a join links b using (to_bank, to_account)
where (a.from_bank, a.from_account) < (b.from_bank, b.from_account)
group by all having similarity >= 0.5"""
