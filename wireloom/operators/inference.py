"""Schema inference for CSV and JSON files. Every line is scanned, with no sampling."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_except,
    col,
    collect_list,
    count,
    count_if,
    format_string,
    get,
    inline,
    lit,
    map_entries,
    map_keys,
    nullif,
    nvl,
    posexplode,
    posexplode_outer,
    schema_of_variant,
    size,
    sort_array,
    struct,
    transform,
    trim,
    when,
)

from wireloom.functions.casts import INTEGER_PATTERN, NUMBER_PATTERN, is_full_match
from wireloom.functions.logic import coalesce_zero
from wireloom.functions.text import split_csv_fields, evaluate_once, with_json_object
from wireloom.operators.extracts import get_data_lines, get_header_lines
from wireloom.operators.skew import sized_lookup
from wireloom.runtime.scratch import materialize

CSV_KINDS = ("integer", "float", "text")
# The output column for values of each inferred type.
VALUE_COLUMNS = {
    "bigint": "integer_value",
    "double": "float_value",
    "string": "text_value",
}


def csv_column_types(lines: DataFrame) -> DataFrame:
    """Count the values of each kind per file and header field, and infer a type that fits them all."""
    fields = posexplode(split_csv_fields(col("line_text")))
    headers = get_header_lines(lines).select(
        "file_name", fields.alias("index", "header_name")
    )
    values = get_data_lines(lines).select("file_name", fields.alias("index", "value"))
    kind_counts = values.groupBy(
        "file_name", "index", _classify_csv_value(col("value")).alias("kind")
    ).count()
    column_stats = kind_counts.groupBy("file_name", "index").agg(
        F.sum("count").alias("n_present"),
        *(
            F.sum(when(col("kind") == kind, col("count"))).alias(kind)
            for kind in CSV_KINDS
        ),
    )
    # Every line has a first field, so the highest per-column count is the file's data line count.
    line_counts = column_stats.groupBy("file_name").agg(
        F.max("n_present").alias("n_lines")
    )
    n_integer, n_float, n_text = (coalesce_zero(kind) for kind in CSV_KINDS)
    inferred_type = (
        when((n_text > 0) | (n_integer + n_float == 0), "string")
        .when(n_float > 0, "double")
        .otherwise("bigint")
    )
    columns = headers.join(column_stats, ["file_name", "index"], "left").join(
        line_counts, "file_name", "left"
    )
    return columns.select(
        "file_name",
        (col("index") + 1).alias("position"),
        "header_name",
        inferred_type.alias("inferred_type"),
        (coalesce_zero("n_lines") - n_integer - n_float - n_text).alias("n_missing"),
        *(coalesce_zero(kind).alias(f"n_{kind}") for kind in CSV_KINDS),
    )


def parse_csv_cells(lines: DataFrame) -> DataFrame:
    """Parse each file with its inferred schema into long format: one row per data line and header field."""
    split_lines = get_data_lines(lines).select(
        "file_name",
        "line_no",
        evaluate_once(split_csv_fields(col("line_text"))).alias("fields"),
    )
    cells = sized_lookup(
        split_lines, _infer_csv_schemas(lines), ["file_name"], "inner"
    ).select(*split_lines.columns, inline("layout"))
    text = get("fields", col("position") - 1)
    values = {
        name: when(col("inferred_type") == sql_type, _try_cast_text(text, sql_type))
        for sql_type, name in VALUE_COLUMNS.items()
    }
    return cells.withColumns(values).drop("fields")


def parse_csv_table(lines: DataFrame, file_name: str) -> DataFrame:
    """Parse one file's data lines into a table, with column names from its header and inferred types."""
    file_lines = lines.where(col("file_name") == file_name)
    schema_row = _infer_csv_schemas(file_lines).first()
    if schema_row is None:
        raise ValueError(f"there is no extract {file_name!r} with a header")
    split_lines = get_data_lines(file_lines).select(
        evaluate_once(split_csv_fields(col("line_text"))).alias("fields")
    )
    return split_lines.select(
        *(
            _try_cast_text(get("fields", position - 1), sql_type).alias(name)
            for position, name, sql_type in schema_row["layout"]
        )
    )


def infer_json_field_types(lines: DataFrame) -> DataFrame:
    """Infer each top-level field's type and count its null or missing values, ignoring lines that are not JSON objects."""
    decoded = with_json_object(
        lines, "object", col("line_text"), "map<string, variant>"
    )
    entries = posexplode_outer(_deduplicate_keys(col("object"))).alias("index", "entry")
    kind_counts = (
        decoded.where(col("object").isNotNull())
        .select(entries)
        .groupBy(
            col("entry.key").alias("field_name"),
            schema_of_variant("entry.value").alias("kind"),
        )
        .agg(
            count("*").alias("n"),
            count_if(coalesce_zero("index") == 0).alias("n_first"),
        )
    )
    kind = col("kind")

    def count_where(condition: Column) -> Column:
        return F.sum(when(condition, col("n")).otherwise(0))

    n_values = count_where(kind != "VOID")
    inferred_type = (
        when(n_values == 0, "string")
        .when(count_where(kind == "BIGINT") == n_values, "bigint")
        .when(
            count_where(kind.isin("BIGINT", "DOUBLE") | kind.startswith("DECIMAL"))
            == n_values,
            "double",
        )
        .when(count_where(kind == "BOOLEAN") == n_values, "boolean")
        .otherwise("string")
    )
    fields = materialize(
        kind_counts.groupBy("field_name").agg(
            inferred_type.alias("inferred_type"),
            n_values.alias("n_values"),
            F.sum("n_first").alias("n_first"),
        )
    )
    n_missing = fields.agg(F.sum("n_first")).scalar() - col("n_values")
    return (
        fields.where(col("field_name").isNotNull())
        .withColumn("n_missing", n_missing)
        .drop("n_first")
    )


def _infer_csv_schemas(lines: DataFrame) -> DataFrame:
    """Infer each file's schema as a ``layout`` array of column position, name and type.

    Empty names become ``Unnamed: N``. Duplicates get the next suffix (``.1``, ``.2``, ...) not already used in the header.
    """
    base_name = nvl(
        nullif("header_name", lit("")),
        format_string("Unnamed: %d", col("position") - 1),
    )
    columns = sort_array(
        collect_list(
            struct("position", base_name.alias("column_name"), "inferred_type")
        )
    )
    schemas = csv_column_types(lines).groupBy("file_name").agg(columns.alias("layout"))
    names = col("layout.column_name")

    def deduplicate_name(column: Column, index: Column) -> Column:
        name = column["column_name"]
        n_earlier = size(
            F.filter(F.slice(names, 1, index), lambda other: other == name)
        )
        suffixed_names = transform(
            names, lambda _, n: format_string("%s.%d", name, n + 1)
        )
        unique_name = when(n_earlier == 0, name).otherwise(
            get(array_except(suffixed_names, names), n_earlier - 1)
        )
        return column.withField("column_name", unique_name)

    return schemas.withColumn("layout", transform("layout", deduplicate_name))


def _try_cast_text(text: Column, sql_type: str) -> Column:
    return nullif(text, lit("")).try_cast(sql_type)


def _classify_csv_value(value: Column) -> Column:
    return (
        when(trim(value) == "", "missing")
        .when(~is_full_match(value, NUMBER_PATTERN), "text")
        .when(
            is_full_match(value, INTEGER_PATTERN)
            & value.try_cast("bigint").isNotNull(),
            "integer",
        )
        .otherwise("float")
    )


def _deduplicate_keys(json_map: Column) -> Column:
    """Return the entries of a parsed JSON object, keeping the last value for each duplicate key."""
    keys = map_keys(json_map)
    entries = map_entries(json_map)
    deduplicated = F.filter(
        entries,
        lambda entry, i: ~array_contains(
            F.slice(keys, i + 2, size(keys)), entry["key"]
        ),
    )
    return when(size(array_distinct(keys)) == size(keys), entries).otherwise(
        deduplicated
    )
