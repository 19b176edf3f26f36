"""DuckDB SQL reference queries for the jobs in ``steps``."""

from wireloom.plans import warehouse_sql
from wireloom.plans.inputs_sql import (
    COLUMNS,
    CSV_TEXTS,
    HISTORY,
    LANDED,
    MESSAGE_TEXTS,
    MESSAGES,
    NUMBER_PATTERN,
    PAIR,
    PAYLOADS,
    json_object,
    explode_sides,
)
from wireloom.plans.totals_sql import ACCOUNT_KEY, RECEIVED_BY_ACCOUNT, STORED_TOTALS
from wireloom.plans.warehouse_sql import (
    BLANKS_AS_NULL,
    HOURLY_WINDOW,
    PAIR_IS_NOT_NULL,
    PENDING_FACTS,
    build_hourly_counts_sql,
)
from wireloom.schema import FIELDS

_JSON_OBJECT_EXPR = (
    "json_object("
    + ", ".join(f"'{field.message_key}', {field.column}" for field in FIELDS)
    + ")"
)


def _select_raw_and_parsed(*columns: str) -> str:
    select_exprs = [f"parsed.{name}" for name in columns] + [
        f"texts.{name} as {name}_text" for name in columns
    ]
    return f"select msg_offset, {', '.join(select_exprs)} from {MESSAGES} parsed join {MESSAGE_TEXTS} texts using (msg_offset)"


PAYLOAD_TEXTS = f"select msg_offset, payload from {PAYLOADS}"

KNOWN_FIELDS = f"""
select msg_offset, if({json_object("payload")} is null, null, json_merge_patch('{{}}', {_JSON_OBJECT_EXPR})::varchar) as fields
from {MESSAGE_TEXTS} join {PAYLOADS} using (msg_offset)"""

TEXTS_BY_KEY = f"""
select msg_offset, {", ".join(f'{field.column} as "{field.message_key}"' for field in FIELDS)} from {MESSAGE_TEXTS}"""

TEXTS_BY_COLUMN = f"select msg_offset, {COLUMNS} from {MESSAGE_TEXTS}"
PARSED_TIMES = _select_raw_and_parsed("ts")
PARSED_BANKS = _select_raw_and_parsed("from_bank", "to_bank")
PARSED_AMOUNTS = _select_raw_and_parsed("amount_received", "amount_paid")
PARSED_LABELS = _select_raw_and_parsed("is_laundering")
PARSED_FEED = f"select msg_offset, broker_ts, {COLUMNS} from {MESSAGES}"
ENCODED_LINES = f"select file_name, line_no, {_JSON_OBJECT_EXPR}::varchar as payload from {CSV_TEXTS}"
SORTED_HISTORY = f"select * from {HISTORY} order by ts nulls last"

LANDED_FLOWS = f"select direction, bank, account, amount from {explode_sides(LANDED)}"
LANDED_ACCOUNT_KEYS = f"select distinct bank, account, {ACCOUNT_KEY} as account_key from {explode_sides(LANDED)}"
STORED_BANKS = f"select direction, account_key, bank from {STORED_TOTALS}"
TOTALS_PREVIEW = f"{RECEIVED_BY_ACCOUNT} order by to_bank nulls first, to_account nulls first limit 20"

HISTORY_TOTALS = f"""
select direction, {ACCOUNT_KEY} as account_key, sum(amount)::decimal(25,2) as total
from {explode_sides(HISTORY)} where amount is not null group by all"""

PARSED_TOTALS = f"""
select direction, string_split(line_text, chr(9))[-1] as total_text,
    case when regexp_full_match(total_text, ' *{NUMBER_PATTERN} *') then try_cast(total_text as decimal(25,2)) end as total
from account_total_lines where direction in ('in', 'out')"""

TRANSFER_HOURS = (
    f"select {HOURLY_WINDOW}, ts, {PAIR} from {HISTORY} where ts is not null"
)
HOURLY_COUNTS = f"select * from {build_hourly_counts_sql(HISTORY)}"
BATCH_TAGGED_COUNTS = f"select *, 0::bigint as batch_id, 1 as soundness from {build_hourly_counts_sql(HISTORY)}"
CLEANED_BATCHES = f"select * exclude (soundness) from {PENDING_FACTS}"
NULL_FLAGS = f"select * replace ({warehouse_sql.ROW_IS_COMPLETE}::integer as soundness) from {PENDING_FACTS}"
BATCH_FLAGS = f"select * replace ({warehouse_sql.BATCH_COUNTS_ARE_VALID}::integer as soundness) from {PENDING_FACTS}"

ARCHIVED_MESSAGES = f"select msg_offset, broker_ts, msg_value from {PAYLOADS}"
CLOSED_HOURS = (
    f"select * exclude (batch_id, soundness) from ({warehouse_sql.LOADED_FACTS})"
)
CLOSING_BATCHES = f"select batch_id, window_start, count(*) as n_facts from ({warehouse_sql.LOADED_FACTS}) group by all"

UNWATERMARKED_FACTS = f"""
select *, 0::bigint as batch_id, {PAIR_IS_NOT_NULL}::integer as soundness
from (select {BLANKS_AS_NULL} from {build_hourly_counts_sql(MESSAGES)})"""

DROPPED_COUNTS_BY_HOUR = f"""
select *, n_arrived - n_counted as n_dropped
from (select window_start, sum(count)::bigint as n_arrived from {build_hourly_counts_sql(MESSAGES)} group by all)
join (select window_start, sum(count)::bigint as n_counted from ({warehouse_sql.FACTS_BY_DELIVERY}) group by all)
    using (window_start)"""
