"""Convert between feed messages and typed transfers. All functions support both batch and streaming input."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    struct,
    to_json,
    try_validate_utf8,
    when,
)

from wireloom.functions.casts import cast_feed_field
from wireloom.functions.logic import all_of, any_of
from wireloom.functions.text import (
    REFORMATTED_NUMBER_PATTERN,
    quote_json_numbers,
    with_json_object,
)
from wireloom.schema import FIELDS, TEXT_COLUMNS, TRANSFER_COLUMNS


def parse_messages(
    messages: DataFrame, columns: Sequence[str] = TRANSFER_COLUMNS
) -> DataFrame:
    """Replace ``msg_value`` with the typed transfer ``columns``; requesting fewer reduces decoding work.

    No message is dropped. A message that is not a JSON object yields all nulls, and a missing or invalid
    value yields null in that column only.
    """
    return type_fields(
        normalize_names(
            flatten_fields(decode_fields(decode_payload(messages), columns))
        )
    )


def decode_payload(messages: DataFrame) -> DataFrame:
    """Replace the binary ``msg_value`` with a string ``payload``, which is null for invalid UTF-8."""
    return messages.withColumn(
        "payload", try_validate_utf8(col("msg_value").cast("string"))
    ).drop("msg_value")


def decode_fields(
    payloads: DataFrame, columns: Sequence[str] = TRANSFER_COLUMNS
) -> DataFrame:
    """Replace ``payload`` with ``fields``, a struct of strings named by feed key. Other keys are ignored."""
    keys = [field.message_key for field in FIELDS if field.column in columns]
    payload = col("payload")
    quoted = when(
        payload.rlike(f":{REFORMATTED_NUMBER_PATTERN}"),
        quote_json_numbers(payload, keys),
    ).otherwise(payload)
    fields_ddl = ", ".join(f"`{key}`: string" for key in keys)
    return with_json_object(payloads, "fields", quoted, f"struct<{fields_ddl}>").drop(
        "payload"
    )


def flatten_fields(decoded: DataFrame) -> DataFrame:
    """Flatten the ``fields`` struct into top-level columns."""
    return decoded.select("*", "fields.*").drop("fields")


def normalize_names(df: DataFrame) -> DataFrame:
    """Rename the feed's keys to column names."""
    return df.withColumnsRenamed({field.message_key: field.column for field in FIELDS})


def type_fields(df: DataFrame) -> DataFrame:
    """Cast any transfer columns present from feed strings to their schema types."""
    present_columns = set(df.columns)
    to_cast = [
        field
        for field in FIELDS
        if field.column in present_columns and field.column not in TEXT_COLUMNS
    ]
    return df.withColumns(
        {
            field.column: cast_feed_field(col(field.column), field.sql_type)
            for field in to_cast
        }
    )


def encode_messages(df: DataFrame) -> DataFrame:
    """Replace the eleven string columns with ``msg_value``, a JSON object that always includes every feed key."""
    fields = struct(*(col(field.column).alias(field.message_key) for field in FIELDS))
    message = to_json(fields, {"ignoreNullFields": "false"}).cast("binary")
    return df.withColumn("msg_value", message).drop(*TRANSFER_COLUMNS)


def is_unreadable() -> Column:
    """Check whether all parsed transfer columns are null."""
    return all_of(col(name).isNull() for name in TRANSFER_COLUMNS)


def is_missing(name: str) -> Column:
    """Check whether a parsed column is null or an empty string."""
    return (
        col(name).isNull() | (col(name) == "")
        if name in TEXT_COLUMNS
        else col(name).isNull()
    )


def is_incomplete() -> Column:
    return any_of(is_missing(name) for name in TRANSFER_COLUMNS)


def missing_columns() -> Column:
    """Return the comma-separated names of a parsed transfer's null or empty columns."""
    return concat_ws(",", *(when(is_missing(name), name) for name in TRANSFER_COLUMNS))
