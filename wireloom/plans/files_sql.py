"""DuckDB reference queries for the jobs in ``files``."""

from wireloom.plans.inputs_sql import (
    COLUMNS,
    CSV_FIELDS,
    CSV_TEXTS,
    LANDED,
    LANDING_OBJECTS,
    NUMBER_PATTERN,
    cast_transfer_columns,
)
from wireloom.schema import TRANSFER_COLUMNS

PUBLISHED_TEXTS = (
    f"select ts as ts_text, {', '.join(TRANSFER_COLUMNS[1:])} from {CSV_TEXTS}"
)

SORTED_COPIES = f"""
select file_name, row_number() over (partition by file_name order by nullif(ts, '') nulls last, line_no) as position,
    nullif(ts, '') as ts_text, {", ".join(f"nullif({name}, '') as {name}" for name in TRANSFER_COLUMNS[1:])}
from {CSV_TEXTS}"""

SORTED_TRANSFERS = f"select * from {cast_transfer_columns(f'(select * rename (ts_text as ts) from ({SORTED_COPIES}))')}"

CSV_COLUMN_TYPES = rf"""
with lines as {CSV_FIELDS},
headers as (
    select file_name, generate_subscripts(fields, 1)::integer as position, unnest(fields) as header_name
    from lines where line_no = 1),
cells as (
    select h.*, l.line_no, trim(l.fields[h.position], ' ') as value
    from headers h left join lines l on l.file_name = h.file_name and l.line_no <> 1),
kinds as (
    select *, case when line_no is null then 'none'
        when coalesce(value, '') = '' then 'missing'
        when regexp_full_match(value, '[+-]?\d+') and try_cast(value as bigint) is not null then 'integer'
        when regexp_full_match(value, '{NUMBER_PATTERN}') then 'float' else 'text' end as kind
    from cells),
counts as (
    select file_name, position, header_name,
        count(*) filter (kind = 'missing') as n_missing, count(*) filter (kind = 'integer') as n_integer,
        count(*) filter (kind = 'float') as n_float, count(*) filter (kind = 'text') as n_text
    from kinds group by all)
select file_name, position, header_name,
    case when n_text > 0 or n_integer + n_float = 0 then 'string' when n_float > 0 then 'double' else 'bigint' end
        as inferred_type,
    n_missing, n_integer, n_float, n_text
from counts"""

CSV_CELLS = f"""
with written as (
    select *, coalesce(nullif(header_name, ''), 'Unnamed: ' || (position - 1)) as name from ({CSV_COLUMN_TYPES})),
copies as (
    select *, row_number() over (partition by file_name, name order by position) - 1 as n_earlier,
        list(name) over (partition by file_name) as names
    from written),
named as (
    select *, if(n_earlier = 0, name, list_filter(
        list_transform(range(len(names)), lambda n: name || '.' || (n + 1)),
        lambda other: not list_contains(names, other))[n_earlier]) as column_name
    from copies)
select file_name, line_no, position, column_name, inferred_type,
    if(inferred_type = 'bigint', try_cast(fields[position] as bigint), null) as integer_value,
    if(inferred_type = 'double', try_cast(fields[position] as double), null) as float_value,
    if(inferred_type = 'string', nullif(fields[position], ''), null) as text_value
from {CSV_FIELDS} join named using (file_name) where line_no <> 1"""

LANDING_FIELD_TYPES = f"""
with objects as (select doc from {LANDING_OBJECTS} where doc is not null),
members as (select m.key as field_name, nullif(m.type, 'NULL') as kind, m.value from objects, json_each(doc) m)
select field_name,
    case when bool_and(kind in ('BIGINT', 'UBIGINT') and try_cast(value as bigint) is not null)
            filter (kind is not null) then 'bigint'
        when bool_and(kind in ('BIGINT', 'UBIGINT', 'DOUBLE')) then 'double'
        when bool_and(kind = 'BOOLEAN') then 'boolean' else 'string' end as inferred_type,
    count(kind) as n_values, (select count(*) from objects) - count(kind) as n_missing
from members group by field_name"""

COMPACTED_TRANSFERS = (
    f"select {COLUMNS}, ts::date as transfer_date from {LANDED} where not is_broken"
)
