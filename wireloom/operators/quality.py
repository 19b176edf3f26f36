"""Data quality checks on batches of rows. Failing rows are flagged, never removed."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, nullif, when
from pyspark.sql.types import StringType

from wireloom.functions.logic import any_of, explode_records
from wireloom.operators.skew import sized_lookup

VALID = 1
INVALID = 0


@dataclass(frozen=True)
class NotNull:
    """Expect the column to contain no nulls. A failure invalidates only the affected rows."""

    column: str
    name = "not_null"
    spoils_batch = False

    def is_broken(self) -> Column:
        return col(self.column).isNull()

    def observed_min(self) -> Column:
        return lit(None).cast("bigint")


@dataclass(frozen=True)
class MinAtLeast:
    """Expect no value below ``lower``. A failure indicates a faulty producer, so it invalidates the whole batch."""

    column: str
    lower: int
    name = "min_at_least"
    spoils_batch = True

    def is_broken(self) -> Column:
        return col(self.column) < self.lower

    def observed_min(self) -> Column:
        return F.min(self.column)


Expectation = NotNull | MinAtLeast


def blank_to_null(df: DataFrame) -> DataFrame:
    """Replace empty strings with null in every string column. Whitespace is not trimmed."""
    string_cols = [
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    ]
    return df.withColumns({name: nullif(name, lit("")) for name in string_cols})


def build_validation_report(
    df: DataFrame, expectations: Sequence[Expectation], batch_key: Sequence[str]
) -> DataFrame:
    """Return one row per batch and expectation, using a single aggregation over the ``batch_key`` columns."""
    agg_exprs = [count("*").alias("row_count")]
    records = []
    for i, expectation in enumerate(expectations):
        unexpected_col = f"unexpected_{i}"
        min_col = f"smallest_{i}"
        agg_exprs += [
            count_if(expectation.is_broken()).alias(unexpected_col),
            expectation.observed_min().alias(min_col),
        ]
        records.append(
            {
                "expectation": lit(expectation.name),
                "column_name": lit(expectation.column),
                "success": col(unexpected_col) == 0,
                "row_count": "row_count",
                "unexpected_count": unexpected_col,
                "observed_min": min_col,
            }
        )
    return (
        df.groupBy(*batch_key)
        .agg(*agg_exprs)
        .select(*batch_key, explode_records(records))
    )


def flag_rows(df: DataFrame, expectations: Sequence[Expectation]) -> DataFrame:
    """Set ``soundness`` to ``INVALID`` on rows that fail any expectation."""
    return _mark_invalid_where(
        df, any_of(expectation.is_broken() for expectation in expectations)
    )


def flag_batches(
    df: DataFrame, expectations: Sequence[Expectation], batch_key: Sequence[str]
) -> DataFrame:
    """Set ``soundness`` to ``INVALID`` on every row of a batch that fails a batch-level expectation."""
    failed_rows = df.where(
        any_of(e.is_broken() for e in expectations if e.spoils_batch)
    )
    failed_batches = (
        failed_rows.select(*batch_key).distinct().withColumn("_spoiled", lit(True))
    )
    return _mark_invalid_where(
        sized_lookup(df, failed_batches, batch_key), col("_spoiled")
    ).drop("_spoiled")


def flag_invalid(
    df: DataFrame, expectations: Sequence[Expectation], batch_key: Sequence[str]
) -> DataFrame:
    """Apply both batch-level and row-level flags to any number of batches at once."""
    return flag_rows(flag_batches(df, expectations, batch_key), expectations)


def _mark_invalid_where(df: DataFrame, condition: Column) -> DataFrame:
    return df.withColumn(
        "soundness", when(condition, INVALID).otherwise(col("soundness"))
    )
