"""DuckDB subqueries that read and cast the input tables, shared by the other ``*_sql`` modules.

All timestamps are returned as timezone-naive UTC.
"""

from wireloom.schema import FIELDS, TRANSFER_COLUMNS

COLUMNS = ", ".join(TRANSFER_COLUMNS)
PAIR = "from_bank, from_account, to_bank, to_account"
HAS_SENDER = "(from_bank is not null and from_account <> '')"
HAS_RECEIVER = "(to_bank is not null and to_account <> '')"
HAS_DISTINCT_ACCOUNTS = f"({HAS_SENDER} and {HAS_RECEIVER} and (from_bank <> to_bank or from_account <> to_account))"
IS_SELF_TRANSFER = "(from_bank is not distinct from to_bank and from_account is not distinct from to_account)"
ALL_NULL = "(" + " and ".join(f"{name} is null" for name in TRANSFER_COLUMNS) + ")"
NUMBER_PATTERN = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"

HISTORY = "(select * replace (timezone('UTC', ts) as ts) from transfers)"

FACT_BATCHES = """(
    select * replace (timezone('UTC', window_start) as window_start, timezone('UTC', window_end) as window_end)
    from fact_batches)"""


def cast_transfer_columns(relation: str) -> str:
    """Build a subquery that casts the raw string transfer columns of ``relation`` to their schema types."""
    bank_casts = [
        rf"case when regexp_full_match({name}, '\s*[+-]?\d+\s*') then try_cast({name} as integer) end as {name}"
        for name in ("from_bank", "to_bank")
    ]
    amount_casts = [
        rf"case when regexp_full_match({name}, '\s*{NUMBER_PATTERN}\s*') then try_cast({name} as decimal(15,2)) end as {name}"
        for name in ("amount_received", "amount_paid")
    ]
    return rf"""(
    select * replace (
        case when regexp_full_match(ts, '\d{{4}}/\d\d/\d\d \d\d:\d\d')
            then try_strptime(ts, '%Y/%m/%d %H:%M') end as ts,
        {", ".join(bank_casts + amount_casts)},
        case when lower(trim(is_laundering)) in ('1', 't', 'true', 'y', 'yes') then true
             when lower(trim(is_laundering)) in ('0', 'f', 'false', 'n', 'no') then false end as is_laundering)
    from {relation})"""


def json_object(expr: str) -> str:
    return f"case when json_valid({expr}) then case when json_type({expr}) = 'OBJECT' then {expr} end end"


PAYLOADS = """(
    select msg_offset, timezone('UTC', broker_ts) as broker_ts, msg_value, try(decode(msg_value)) as payload
    from transfer_messages)"""

MESSAGE_TEXTS = f"""(
    select msg_offset, broker_ts, msg_value,
        {", ".join(f"json_extract_string(doc, '/{field.message_key}') as {field.column}" for field in FIELDS)}
    from (select *, {json_object("payload")} as doc from {PAYLOADS}))"""

MESSAGES = cast_transfer_columns(MESSAGE_TEXTS)

CSV_FIELDS = """(
    select file_name, line_no, list_transform(
        regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda f: case when f like '"%"' then replace(f[2:-2], '""', '"') else f end) as fields
    from csv_lines where trim(line_text, ' ') <> '')"""

CSV_TEXTS = f"""(
    select file_name, line_no, {", ".join(f"fields[{i}] as {name}" for i, name in enumerate(TRANSFER_COLUMNS, 1))}
    from {CSV_FIELDS} where line_no <> 1)"""

EXTRACTED = cast_transfer_columns(CSV_TEXTS)

LANDING_OBJECTS = f"(select {json_object('line_text')} as doc from landing_lines where trim(line_text) <> '')"

_LANDED_VALUES = ", ".join(
    f"try_cast(json_extract_string(doc, '/{field.landing_key}') as {field.sql_type}) as {field.column}"
    for field in FIELDS[1:]
)
LANDED = f"""(
    select timezone('UTC', try_cast(json_extract_string(doc, '/Timestamp') as timestamptz)) as ts, {_LANDED_VALUES},
        doc is null as is_broken
    from {LANDING_OBJECTS})"""


def with_euros(rows: str) -> str:
    """Build a subquery that adds ``paid_eur`` and ``received_eur`` to ``rows``."""

    def convert_to_euros(amount_column: str, currency_column: str) -> str:
        return f"""round({amount_column}::decimal(20,2) * case when {currency_column} = 'Euro' then 1 else (
            select eur_per_unit from fx_rates
            where currency = {currency_column} and rate_date <= day and eur_per_unit > 0
            order by rate_date desc, published_at desc, eur_per_unit desc limit 1) end, 2)::decimal(25,2)"""

    return f"""(
    select * exclude (day), {convert_to_euros("amount_paid", "payment_currency")} as paid_eur,
        {convert_to_euros("amount_received", "receiving_currency")} as received_eur
    from (select *, ts::date as day from {rows}))"""


def explode_sides(rows: str) -> str:
    """Build a subquery that expands each transfer into a sender row and a receiver row."""
    return f"""(
    select 'out' as direction, from_bank as bank, from_account as account, to_bank as other_bank,
        to_account as other_account, payment_currency as currency, amount_paid as amount, * from {rows}
    union all
    select 'in', to_bank, to_account, from_bank, from_account, receiving_currency, amount_received, * from {rows})"""


def explode_account_sides(rows: str) -> str:
    return f"(select * from {explode_sides(rows)} where bank is not null and account <> '')"
