"""Transformations on source CSV extracts, represented as numbered lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, get, lit, regexp_replace, trim, when

from wireloom.functions.text import split_csv_fields, first_csv_field, evaluate_once
from wireloom.operators.messages import encode_messages, type_fields
from wireloom.schema import FIELDS, TRANSFER_COLUMNS

# A time-sorted copy uses its source's file name with this suffix inserted before the extension.
SORTED_SUFFIX = "-SORTED"
EXTENSION_PATTERN = r"(\.[^./]*)?\z"
SORTED_ORDER = ("section", "ts_text", "line_no")
DEFAULT_HEADER = ",".join(field.message_key for field in FIELDS)


def get_header_lines(lines: DataFrame) -> DataFrame:
    return lines.where((col("line_no") == 1) & (trim("line_text") != ""))


def get_data_lines(lines: DataFrame) -> DataFrame:
    """Return the non-blank lines after each file's first line. Mid-file headers are treated as data."""
    return lines.where((col("line_no") != 1) & (trim("line_text") != ""))


def parse_text_records(lines: DataFrame) -> DataFrame:
    """Parse the first eleven fields of each data line into raw string columns, mapped by position.

    The header is ignored because it uses the same name for both account columns. Missing trailing
    fields are null, while empty fields remain empty strings.
    """
    split_lines = get_data_lines(lines).withColumn(
        "fields", evaluate_once(split_csv_fields(col("line_text")))
    )
    columns = {
        name: get("fields", position) for position, name in enumerate(TRANSFER_COLUMNS)
    }
    return split_lines.withColumns(columns).drop("fields")


def parse_typed_records(lines: DataFrame) -> DataFrame:
    """Parse data lines into typed transfers, using the same rules as a feed consumer."""
    return type_fields(parse_text_records(lines))


def as_messages(lines: DataFrame) -> DataFrame:
    """Encode each data line as a feed message, ready to publish."""
    return encode_messages(parse_text_records(lines)).select(
        "file_name", "line_no", "msg_value"
    )


def build_sorted_copy_lines(lines: DataFrame) -> DataFrame:
    """Build the lines of each file's time-sorted copy, to be written in ``SORTED_ORDER``.

    The header comes first, then data lines ordered by timestamp string, then lines without a timestamp.
    The feed's timestamp format sorts lexicographically, and malformed values need no special handling.
    """
    headers = (
        lines.select("file_name")
        .distinct()
        .join(get_header_lines(lines), "file_name", "left")
    )
    headers = headers.withColumn("section", lit(0)).fillna(
        {"line_text": DEFAULT_HEADER}
    )
    body = get_data_lines(lines).withColumn(
        "ts_text", first_csv_field(col("line_text"))
    )
    body = body.withColumn("section", when(col("ts_text") == "", 2).otherwise(1))
    copy_name = regexp_replace(
        "file_name", rf"(?s)\A(.*?){EXTENSION_PATTERN}", f"$1{SORTED_SUFFIX}$2"
    )
    return body.unionByName(headers, allowMissingColumns=True).withColumn(
        "file_name", copy_name
    )


def source_name(copy_name: Column | str) -> Column:
    """Return the source extract's file name for a sorted copy."""
    return regexp_replace(
        copy_name, rf"(?s)\A(.*?){SORTED_SUFFIX}{EXTENSION_PATTERN}", "$1$2"
    )
