"""DuckDB SQL reference queries for the jobs in ``totals``."""

from wireloom.plans.inputs_sql import LANDED, NUMBER_PATTERN, explode_sides

ACCOUNT_KEY = r"concat(bank, '+', regexp_replace(account, '[\t\r\n]', ' ', 'g'))"

_KEYED_TOTALS = f"""(
    select direction, {ACCOUNT_KEY} as account_key, sum(amount)::decimal(25,2) as total
    from {explode_sides(LANDED)} where amount is not null group by all)"""

STORED_TOTALS = rf"""(
    select * from (
        select direction, split_part(line_text, chr(9), 1) as account_key,
            trim(split_part(line_text, '+', 1), ' ') as bank_text, try_cast(bank_text as integer) as bank,
            try_cast(split_part(line_text, chr(9), 2) as decimal(25,2)) as total
        from account_total_lines
        where direction in ('in', 'out') and regexp_full_match(line_text, ' *(-?\d+)? *\+[^\t]*\t *{NUMBER_PATTERN} *'))
    where total is not null and (bank is not null or bank_text = ''))"""

_TOTAL_RECEIVED_EXPR = "sum(amount_received)::decimal(25,2) as total_received"
_TOTAL_PAID_EXPR = "sum(amount_paid)::decimal(25,2) as total_paid"

RECEIVED_BY_ACCOUNT = (
    f"select to_bank, to_account, {_TOTAL_RECEIVED_EXPR} from {LANDED} group by all"
)
PAID_BY_ACCOUNT = (
    f"select from_bank, from_account, {_TOTAL_PAID_EXPR} from {LANDED} group by all"
)
RECEIVED_BY_BANK = f"select to_bank, {_TOTAL_RECEIVED_EXPR} from {LANDED} group by all"
PAID_BY_BANK = f"select from_bank, {_TOTAL_PAID_EXPR} from {LANDED} group by all"

RECEIVED_BY_KEY = f"select account_key, total as total_received from {_KEYED_TOTALS} where direction = 'in'"
PAID_BY_KEY = f"select account_key, total as total_paid from {_KEYED_TOTALS} where direction = 'out'"

RECEIVED_ROLLED_UP = f"""
select bank as to_bank, sum(total)::decimal(35,2) as total_received
from {STORED_TOTALS} where direction = 'in' group by all"""

PAID_ROLLED_UP = f"""
select bank as from_bank, sum(total)::decimal(35,2) as total_paid
from {STORED_TOTALS} where direction = 'out' group by all"""

MERGED_TOTALS = f"""
with stored as (select direction, account_key, sum(total)::decimal(35,2) as total from {STORED_TOTALS} group by all)
select direction, account_key, stored.total as old_total, added.total as added_total,
    (coalesce(stored.total, 0) + coalesce(added.total, 0))::decimal(36,2) as new_total
from stored full join {_KEYED_TOTALS} added using (direction, account_key)"""
