"""DataFrame helpers for document keys, text spans and sampling labelled documents."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_prepend,
    broadcast,
    coalesce,
    col,
    lit,
    struct,
    transform,
    xxhash64,
    zip_with,
)

MAX_ID = 2**63 - 1


def text_bytes() -> Column:
    return coalesce("text", lit("")).cast("binary")


def document_key() -> Column:
    """Build the ``doc`` key, which sorts by ``doc_id`` with nulls last and distinguishes texts that share an id."""
    sort_id = coalesce(col("doc_id").cast("bigint"), lit(MAX_ID))
    return struct(sort_id.alias("number"), xxhash64(text_bytes()).alias("hash")).alias(
        "doc"
    )


def pack_documents(documents: DataFrame) -> DataFrame:
    """Select each document's key and nest all its columns in the ``row`` struct to avoid name collisions."""
    return documents.select(document_key(), struct("*").alias("row"))


def join_findings(
    documents: DataFrame, findings: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join documents to their findings on ``doc`` using a sort-merge join.

    Findings grow with the corpus but compress very well, so their small size on disk must not trigger a broadcast join.
    """
    return documents.join(findings.hint("merge"), "doc", how)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once rather than once per element inside an array function."""
    return transform(array(value), lambda x: body(x))[0]


def span(begin: Column, end: Column) -> Column:
    return struct(begin.alias("begin"), end.alias("end"))


def complement_spans(starts: Column, ends: Column, length: Column) -> Column:
    """Return the gaps before, between and after the sorted spans of a sequence. Gaps may be empty."""
    return zip_with(array_prepend(ends, 0), array_append(starts, length), span)


def bounded_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Return the ``max_rows`` rows with the smallest hashes, in hash order, regardless of partitioning."""
    row_hash = xxhash64(*df.columns)
    # Pre-filter so the final task does not have to merge the top rows of every partition.
    fraction = (2 * max_rows + 100) / max(df.count(), 1)
    return (
        df.where(row_hash / 2.0**64 + 0.5 <= fraction).orderBy(row_hash).limit(max_rows)
    )


def labelled_sample(
    documents: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` labelled ids and return ``doc_id``, ``label`` and ``text`` for their documents.

    ``labels`` has ``doc_id`` and a ``label`` of 0 or 1. Nulls are ignored, and conflicting labels resolve to 1.
    """
    valid_labels = labels.where(col("label").isNotNull()).join(
        documents.select("doc_id"), "doc_id", "left_semi"
    )
    deduplicated_labels = valid_labels.groupBy("doc_id").agg(
        F.max(col("label").cast("int")).alias("label")
    )
    return broadcast(bounded_sample(deduplicated_labels, max_rows)).join(
        documents.select("doc_id", "text"), "doc_id"
    )
