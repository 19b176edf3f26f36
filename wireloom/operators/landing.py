"""The landing format: one typed transfer per line, as a JSON object with null fields omitted."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from wireloom.functions.casts import iso_time
from wireloom.functions.text import (
    quote_json_numbers,
    sanitize_json_decimals,
    with_json_object,
)
from wireloom.schema import AMOUNT_TYPE, FIELDS, TRANSFER_COLUMNS

WRITE_OPTIONS = {"timeZone": "UTC", "ignoreNullFields": "true"}
AMOUNT_KEYS = [field.landing_key for field in FIELDS if field.sql_type == AMOUNT_TYPE]
TEXT_KEYS = [field.landing_key for field in FIELDS if field.sql_type == "string"]


def with_landing_names(transfers: DataFrame) -> DataFrame:
    """Select the transfer columns, renamed to their landing format keys."""
    return transfers.select(
        *(col(field.column).alias(field.landing_key) for field in FIELDS)
    )


def parse_landing(
    lines: DataFrame, columns: Sequence[str] = TRANSFER_COLUMNS
) -> DataFrame:
    """Parse non-blank lines, adding the requested transfer ``columns`` and an ``is_broken`` flag.

    The schema is explicit because inference would cost an extra pass and read amounts as floats. Amounts
    must be JSON numbers. A line that is not a JSON object is flagged and has nulls in all transfer columns.
    """
    fields = [field for field in FIELDS if field.column in columns]
    fields_ddl = ", ".join(
        f"{f.landing_key}: {'string' if f.column == 'ts' else f.sql_type}"
        for f in fields
    )
    line = col("line_text")
    decoded = with_json_object(
        lines.where(line.rlike(r"\S")),
        "fields",
        _normalize_line(line),
        f"struct<{fields_ddl}>",
    )
    values = {field.column: col("fields")[field.landing_key] for field in fields}
    if "ts" in values:
        values["ts"] = iso_time(values["ts"])
    return decoded.withColumns({**values, "is_broken": col("fields").isNull()}).drop(
        "fields"
    )


def needs_normalization(line: Column) -> Column:
    """Check whether a line needs normalizing before it is parsed.

    Lines with only plain decimal amounts and, under other keys, unescaped strings, integers or literals do not.
    """
    amount_key_pattern = f"(?:{'|'.join(AMOUNT_KEYS)})"
    amount_pattern = rf'{amount_key_pattern}": ?-?[0-9.]+'
    non_amount_pattern = (
        rf'(?!{amount_key_pattern})\w+": ?(?:"[^"\\]*"|(?!-0)-?[0-9]+|[a-z]+)'
    )
    return ~line.rlike(
        rf'\A\{{(?: ?"(?:{amount_pattern}|{non_amount_pattern})[,}}])*+\z'
    )


def _normalize_line(line: Column) -> Column:
    """Normalize the rare lines that Spark would parse incorrectly."""
    return when(
        needs_normalization(line),
        sanitize_json_decimals(quote_json_numbers(line, TEXT_KEYS), AMOUNT_KEYS),
    ).otherwise(line)
