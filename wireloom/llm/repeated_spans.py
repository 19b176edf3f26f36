"""Exact substring deduplication (based on Lee et al., 2022) using a depth-limited suffix sort.

Two windows are equal if and only if their suffixes still tie after a radix sort on one window length of
bytes, so suffixes are never sorted any deeper. They are also never shuffled individually:

1. Each suffix is bucketed by the content of its window. Adjacent suffixes usually share a bucket and are
   shuffled as one run, initially without their bytes. A run that is alone in its bucket is pruned.
2. The remaining runs are joined with their bytes, and each task sorts complete buckets. Hashes only
   determine which suffixes are compared; equality is checked on the actual bytes.
3. A bucket that is too large for one task is deduplicated, and its distinct runs are rebucketed using
   progressively longer anchors, up to the full window.
"""

import math
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    inline,
    lit,
    pmod,
    sort_array,
    struct,
    substring,
    transform,
    xxhash64,
)

from wireloom.llm import suffixes
from wireloom.llm.documents import (
    document_key,
    let,
    span,
    complement_spans,
    text_bytes,
    join_findings,
)
from wireloom.llm.workers import map_bytes
from wireloom.operators.skew import counted_lookup
from wireloom.runtime.scratch import ScratchTable, materialize, self_cleaning

# Anchor length as a fraction of the window, for each bucketing pass.
ANCHOR_RATIOS = (0.2, 0.6, 0.9, 1.0)
HASH_BLOCK_BYTES = 2**16
RUN_COLUMNS = ("bucket", "is_crowded", "offset", "n_windows")


def remove_repeated_spans(
    documents: DataFrame, window: int = 200, bucket_bytes: int = 2**20
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the removed UTF-8 byte ``spans`` and the ``kept`` bytes for each row.

    A byte is removed if it is part of a ``window``-byte substring that also occurs elsewhere in the corpus,
    including in the same text or a duplicate row. Every occurrence is removed. Spans are maximal and have
    zero-based ``begin`` and ``end`` offsets. They may split a character, so ``kept`` is binary. Texts shorter
    than a window are unchanged. ``bucket_bytes`` limits per-task memory and does not affect the result.
    """
    if window < 2:
        raise ValueError("a window needs at least two bytes")
    texts = documents.select("doc_id", document_key(), text_bytes().alias("bytes"))
    texts_with_spans = join_findings(
        texts, _find_repeated_spans(texts.drop("doc_id"), window, bucket_bytes), "left"
    )
    spans = coalesce("spans", array())

    def remove_spans(data: Column) -> Column:
        gaps = complement_spans(spans["begin"], spans["end"], F.length(data))
        parts = transform(
            gaps,
            lambda gap: _slice_bytes(
                data, gap["begin"], gap["end"] - gap["begin"]
            ).cast("string"),
        )
        return array_join(parts, "").cast("binary")

    return texts_with_spans.select(
        "doc_id",
        F.length("bytes").alias("n_bytes"),
        spans.alias("spans"),
        let(col("bytes"), remove_spans).alias("kept"),
    )


@self_cleaning
def _find_repeated_spans(texts: DataFrame, window: int, bucket_bytes: int) -> DataFrame:
    """Return the sorted, maximal repeated ``spans`` for each ``doc`` that has any."""
    first_anchor, *longer_anchors = (
        math.ceil(ratio * window) for ratio in ANCHOR_RATIOS
    )
    runs = _fetch_run_bytes(
        texts, _find_candidate_runs(texts, window, first_anchor, bucket_bytes), window
    )
    span_dfs = []
    while True:
        table = ScratchTable(texts.sparkSession)
        n_bytes, has_oversized_buckets = table.save(
            runs, struct(F.sum(F.length("bytes")), bool_or("is_crowded"))
        )
        span_dfs.append(
            _sorted(
                table.rows.where(~col("is_crowded")),
                window,
                (n_bytes or 0) // bucket_bytes,
            )
        )
        if not has_oversized_buckets:
            return _merge_spans(reduce(DataFrame.union, span_dfs))
        distinct_runs, duplicate_spans = _deduplicate_runs(
            table.rows.where("is_crowded"), window
        )
        span_dfs.append(duplicate_spans)
        if longer_anchors:
            runs = _rebucket_runs(
                distinct_runs, window, longer_anchors.pop(0), bucket_bytes
            )
        else:
            # Each bucket now holds distinct runs with the same full-window hash, so few remain.
            runs = _rebucket_runs(distinct_runs, window, window, math.inf)


@self_cleaning
def _find_candidate_runs(
    texts: DataFrame, window: int, anchor: int, bucket_bytes: int
) -> DataFrame:
    """For each ``doc``, collect the ``runs`` whose bucket may contain duplicate windows."""
    runs = materialize(texts.select("doc", inline(_bucket_runs(window, anchor))))
    return (
        _filter_colliding_runs(runs, window, bucket_bytes)
        .groupBy("doc")
        .agg(collect_set(struct(*RUN_COLUMNS)).alias("runs"))
    )


def _bucket_runs(window: int, anchor: int) -> Column:
    assign_buckets = partial(suffixes.bucket_runs, window=window, anchor=anchor)
    return map_bytes("bytes", assign_buckets, suffixes.RUNS_SCHEMA, HASH_BLOCK_BYTES)


def _filter_colliding_runs(
    runs: DataFrame, window: int, bucket_bytes: float
) -> DataFrame:
    """Keep runs whose bucket may contain duplicates, flagging oversized buckets as ``is_crowded``. Hot keys are salted."""
    bucket_stats = runs.groupBy("bucket").agg(
        count("*").alias("count"),
        (F.sum(col("may_repeat").cast("int") + 1) > 1).alias("has_company"),
        (F.sum(col("n_windows") + window - 1) > bucket_bytes).alias("is_crowded"),
    )
    return counted_lookup(
        runs, bucket_stats.where("has_company").drop("has_company"), ["bucket"], "inner"
    ).drop("count")


def _fetch_run_bytes(
    texts: DataFrame, candidate_runs: DataFrame, window: int
) -> DataFrame:
    def attach_bytes(data: Column) -> Column:
        return transform(
            "runs",
            lambda run: run.withField(
                "bytes",
                _slice_bytes(data, run["offset"], run["n_windows"] + window - 1),
            ),
        )

    return join_findings(texts, candidate_runs).select(
        "doc", inline(let(col("bytes"), attach_bytes))
    )


def _sorted(runs: DataFrame, window: int, n_batches: int) -> DataFrame:
    """Find repeated spans in the runs by sorting one batch of complete buckets at a time."""
    schema = runs.select(
        "doc", col("offset").alias("begin"), col("offset").alias("end")
    ).schema
    batched_runs = runs.select(
        pmod(xxhash64("bucket"), n_batches + 1).alias("load"),
        "bucket",
        "doc",
        "offset",
        "bytes",
    )
    return batched_runs.groupBy("load").applyInArrow(
        lambda batch: suffixes.find_repeated_spans(batch, window), schema
    )


def _deduplicate_runs(runs: DataFrame, window: int) -> tuple[DataFrame, DataFrame]:
    """Return the distinct runs and the spans of all duplicated runs, without sending all copies of a run to one task."""
    key_columns = ["doc", "offset"]
    run_groups = runs.groupBy("bytes").agg(
        count("*").alias("n_copies"), F.min(struct(*key_columns)).alias("first")
    )
    distinct_runs = materialize(run_groups.select("first.*", "bytes", "n_copies"))
    duplicate_runs = runs.join(
        distinct_runs.where(col("n_copies") == 1), key_columns, "left_anti"
    )
    return (
        distinct_runs,
        duplicate_runs.select(
            *key_columns, col("offset") + col("n_windows") + window - 1
        ).distinct(),
    )


def _rebucket_runs(
    runs: DataFrame, window: int, anchor: int, bucket_bytes: float
) -> DataFrame:
    subruns = runs.select(
        "doc",
        col("offset").alias("base"),
        "bytes",
        inline(_bucket_runs(window, anchor)),
    )
    subrun_bytes = _slice_bytes(
        col("bytes"), col("offset"), col("n_windows") + window - 1
    )
    rebucketed = subruns.withColumns(
        {"bytes": subrun_bytes, "offset": col("base") + col("offset")}
    )
    return _filter_colliding_runs(materialize(rebucketed), window, bucket_bytes).select(
        "doc", *RUN_COLUMNS, "bytes"
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans within each document."""
    doc_window = Window.partitionBy("doc").orderBy("begin", "end")
    max_previous_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_start_flags = spans.withColumn(
        "opens", coalesce(col("begin") > max_previous_end, lit(True))
    )
    with_group_ids = with_start_flags.withColumn(
        "number", count_if("opens").over(doc_window)
    )
    merged = with_group_ids.groupBy("doc", "number").agg(
        span(F.min("begin"), F.max("end")).alias("span")
    )
    return merged.groupBy("doc").agg(sort_array(collect_list("span")).alias("spans"))


def _slice_bytes(data: Column, begin: Column, length: Column) -> Column:
    return substring(data, begin + 1, length)
