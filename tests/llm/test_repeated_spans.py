"""Tests for repeated byte span removal, checked against a brute-force count of every window."""

import random
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, floor, lit, spark_partition_id, when

from tests.llm.corpus import make_documents_df, make_edge_case_records, generate_text
from tests.support import sort_rows, rows
from wireloom.llm.repeated_spans import _filter_colliding_runs, remove_repeated_spans
from wireloom.llm.suffixes import bucket_runs, find_tied_suffixes
from wireloom.runtime.session import changed_settings

TEXTS = st.text("ab\0", max_size=60).map(str.encode)
HYPOTHESIS_SETTINGS = settings(
    deadline=None, database=None, derandomize=True, max_examples=200
)


def brute_force_span_removal(records, window):
    texts = [
        (doc_id, text if isinstance(text, bytes) else (text or "").encode())
        for doc_id, text in records
    ]
    counts = Counter(
        text[i : i + window] for _, text in texts for i in range(len(text) - window + 1)
    )
    expected = []
    for doc_id, text in texts:
        removal_mask = bytearray(len(text))
        for i in range(len(text) - window + 1):
            if counts[text[i : i + window]] > 1:
                removal_mask[i : i + window] = b"\1" * window
        retained_bytes = bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )
        expected.append(
            (
                doc_id,
                len(text),
                sum(is_removed for is_removed, _ in groupby(removal_mask)),
                retained_bytes,
            )
        )
    return sort_rows(expected)


def run_span_removal(spark, records, **options):
    result_df = remove_repeated_spans(make_documents_df(spark, records), **options)
    return rows(result_df.selectExpr("doc_id", "n_bytes", "size(spans)", "kept"))


@HYPOTHESIS_SETTINGS
@given(TEXTS.filter(bool), st.integers(1, 20))
def test_radix_sort_returns_repeated_windows_in_sorted_order(text, depth):
    data = text + b"b" + text[3:]
    windows = [data[i : i + depth] for i in range(len(data) - depth + 1)]
    tied_offsets = find_tied_suffixes(
        data, np.arange(len(windows)), np.zeros(len(windows)), depth
    )
    assert [windows[i] for i in tied_offsets] == sorted(
        window for window in windows if windows.count(window) > 1
    )


@HYPOTHESIS_SETTINGS
@given(st.lists(TEXTS, min_size=1, max_size=4), st.integers(1, 6))
def test_each_window_is_bucketed_once_by_content(texts, anchor):
    bucket_by_window = {}
    for text, runs in zip(
        texts, bucket_runs(texts, 6, anchor).to_pylist(), strict=True
    ):
        offset_ranges = [
            range(run["offset"], run["offset"] + run["n_windows"]) for run in runs
        ]
        assert [i for offsets in offset_ranges for i in offsets] == list(
            range(len(text) - 5)
        )
        for run, offsets in zip(runs, offset_ranges):
            windows = {text[i : i + 6] for i in offsets}
            assert run["may_repeat"] or len(windows) == len(offsets)
            assert all(
                bucket_by_window.setdefault(window, run["bucket"]) == run["bucket"]
                for window in windows
            )


@pytest.mark.parametrize("bucket_bytes", [2**20, 200], ids=["roomy", "crowded"])
@pytest.mark.usefixtures("no_broadcasts", "small_keys_are_busy")
def test_span_removal_matches_brute_force_regardless_of_bucket_size(
    spark, bucket_bytes
):
    rng = random.Random(5)
    shared_text = generate_text(0, 12)
    excerpts = {n: shared_text[rng.randrange(30) :][: 10 + n] for n in range(1, 90)}
    records = [
        (n, f"{generate_text(n, 4)}é{excerpt}ü{generate_text(n + 500, 4)}")
        for n, excerpt in excerpts.items()
    ]
    records += [(n, generate_text(100, 10)) for n in range(100, 160)]
    records += [
        (200, "a" * 19),
        (201, "b" * 20),
        (202, "c" * 21),
        (203, "xy" * 200),
        (204, generate_text(204, 9) * 2),
    ]
    records += [
        (205, generate_text(205)[:10]),
        (206, generate_text(205)[10:20]),
        (207, generate_text(205)[:20]),
    ]
    records += [(n, "".join(rng.choices("01", [9, 1], k=80))) for n in range(300, 330)]
    assert run_span_removal(
        spark, records, window=20, bucket_bytes=bucket_bytes
    ) == brute_force_span_removal(records, 20)


@pytest.mark.usefixtures("no_broadcasts")
def test_skewed_bucket_lookup_is_distributed_across_tasks(spark):
    bucket = when(col("id") % 2 == 0, -1).otherwise(floor(col("id") / 4))
    runs_df = spark.range(0, 40_000, 1, 32).withColumns(
        {"bucket": bucket, "n_windows": lit(1), "may_repeat": lit(False)}
    )
    with changed_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        rows_per_task = Counter(
            rows(
                _filter_colliding_runs(runs_df, 200, 2**20).withColumn(
                    "task", spark_partition_id()
                ),
                "task",
            )
        )
    assert rows_per_task.total() == 40_000 and max(rows_per_task.values()) < 10_000


def test_handles_edge_case_rows_and_window_size_boundary(spark):
    boundary_records = [(n, f"{n}{generate_text(1)[:199]}{n}") for n in (1, 2)] + [
        (n, f"{n}{generate_text(3)[:200]}{n}") for n in (3, 4)
    ]
    records = [*make_edge_case_records(), *boundary_records]
    assert run_span_removal(spark, records) == brute_force_span_removal(records, 200)


def test_empty_input_returns_no_rows(spark):
    assert run_span_removal(spark, []) == []
