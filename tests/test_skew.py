"""Tests for skew-handling operators, checked against plain Python reference implementations."""

import random
from collections import Counter
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.sql.functions import col, lit, repeat, spark_partition_id, when

from tests.support import sort_rows, rows
from wireloom.functions.times import DAY, HOUR
from wireloom.operators import ordered
from wireloom.operators.skew import (
    find_hot_keys,
    counted_lookup,
    lookup,
    replicate,
    salted_join,
    salted_lookup,
    sized_lookup,
)
from wireloom.operators.timeline import STRICTLY_BEFORE, max_before, over_time, total
from wireloom.runtime.scratch import broadcast_if_small
from wireloom.runtime.session import changed_settings

pytestmark = pytest.mark.usefixtures("small_keys_are_busy")

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


@pytest.fixture(scope="module")
def events() -> list[tuple]:
    """Return (id, key, epoch microseconds, value) rows with two hot keys and timestamps clustered around midnight."""
    rng = random.Random(11)
    keys = ["busy"] * 8 + [None] * 6 + list("abcdefghij")
    times = [
        day * DAY + offset
        for day in (-3, -1, 0, 1, 2, 9)
        for offset in (-1, 0, 0, 1, 5 * HOUR)
    ]
    return [
        (n, rng.choice(keys), rng.choice(times), rng.randrange(-5, 30))
        for n in range(400)
    ]


@pytest.fixture(scope="module")
def frame(spark, events):
    records = [
        (n, key, EPOCH + timedelta(microseconds=ts), value)
        for n, key, ts, value in events
    ]
    return spark.createDataFrame(records, "id int, key string, ts timestamp, value int")


def test_find_hot_keys_returns_keys_exceeding_partition_size(frame):
    hot_keys = find_hot_keys(frame, ["key"])
    assert rows(frame.where(hot_keys.matches("key")).select("key").distinct()) == [
        (None,),
        ("busy",),
    ]
    assert not find_hot_keys(frame, ["id"])


def test_with_time_measures(frame, events):
    def get_window_values(key, ts, since, until):
        return [
            value
            for _, event_key, event_ts, value in events
            if event_key == key and since <= event_ts - ts <= until
        ]

    value, unbounded = col("value"), -99 * DAY
    result = over_time(
        frame,
        "ts",
        so_far=total(value, by=["key"]),
        last_day=total(value, by=["key"], since=-DAY, until=STRICTLY_BEFORE),
        earlier_days=total(value, by=["key"], since=1 - 3 * DAY, until=-DAY),
        settled=total(value, by=["key"], until=-DAY),
        record=max_before(value, by=["key"]),
    )
    assert rows(
        result, "id", "so_far", "last_day", "earlier_days", "settled", "record"
    ) == [
        (
            n,
            sum(get_window_values(key, ts, unbounded, 0)),
            sum(get_window_values(key, ts, -DAY, -1)),
            sum(get_window_values(key, ts, 1 - 3 * DAY, -DAY)),
            sum(get_window_values(key, ts, unbounded, -DAY)),
            max(get_window_values(key, ts, unbounded, -1), default=None),
        )
        for n, key, ts, _ in events
    ]


@pytest.mark.parametrize(
    ("running", "key"),
    [(ordered.running_totals, ["key"]), (ordered.running_totals_in_ranges, [])],
)
def test_running_totals(frame, events, running, key):
    sums, expected = Counter(), []
    for n, event_key, _, value in events:
        sums[event_key if key else ""] += value
        expected.append((n, sums[event_key if key else ""]))
    assert rows(running(frame, key, ["id"], sum=col("value")), "id", "sum") == expected


def test_with_preceding_max(frame, events):
    expected = [
        (n, max((n + value for n, _, _, value in events[:n]), default=None))
        for n in range(len(events))
    ]
    assert (
        rows(
            ordered.with_preceding_max(frame, ["id"], top=col("id") + col("value")),
            "id",
            "top",
        )
        == expected
    )


def test_medians(frame, events):
    groups = {
        key: sorted(value for _, event_key, _, value in events if event_key == key)
        for _, key, _, _ in events
    }
    expected = sort_rows(
        (key, values[(len(values) - 1) // 2]) for key, values in groups.items()
    )
    assert (
        rows(
            ordered.with_median(frame, ["key"], "value", "median")
            .select("key", "median")
            .distinct()
        )
        == expected
    )
    histogram = frame.groupBy("key", "value").count()
    assert (
        rows(ordered.histogram_medians(histogram, ["key"], "value", "median"))
        == expected
    )


def test_salted_join_returns_each_pair_once(frame, events):
    left = frame.where("id < 300").select("key", "id")
    right = frame.where("id >= 300").select("key", "value")
    expected = (
        (a[1], a[0], b[3])
        for a in events[:300]
        for b in events[300:]
        if a[1] and a[1] == b[1]
    )
    assert rows(salted_join(left, right, ["key"])) == sort_rows(expected)


def test_replicate_produces_exact_counts_across_chunks(spark):
    counts = spark.range(-1, 12).withColumn("copies", col("id"))
    assert rows(replicate(counts, "copies", chunk=5)) == sort_rows(
        (n,) for n in range(12) for _ in range(n)
    )


@pytest.mark.usefixtures("no_broadcasts")
def test_lookup_against_aggregate_allows_aqe_skew_join(spark):
    skewed = spark.range(0, 60_000, 1, 16).withColumn(
        "key", when(col("id") % 2 == 0, col("id"))
    )
    aqe_settings = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    with changed_settings(spark, aqe_settings):
        joined = lookup(skewed, skewed.groupBy("key").count(), ["key"])
        assert len(joined.collect()) == 60_000
        assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "join",
    [
        lambda df, lookup_df: sized_lookup(df, lookup_df, ["id"]),
        lambda df, lookup_df: df.join(broadcast_if_small(lookup_df), "id", "left"),
    ],
    ids=["sized_lookup", "broadcast_if_small"],
)
def test_large_table_that_compresses_well_is_not_broadcast(spark, join):
    long_text_df = spark.range(20_000).withColumn("text", repeat(lit("x"), 5_000))
    assert (
        "Broadcast"
        not in join(spark.range(10**6), long_text_df)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )


@pytest.mark.parametrize(
    "operation",
    [
        lambda df: over_time(df, "ts", n=total(lit(1), by=["key"])),
        lambda df: ordered.running_totals(df, ["key"], ["id"], n=lit(1)),
        lambda df: salted_lookup(
            df.drop("id"),
            df.groupBy("key").count(),
            ["key"],
            find_hot_keys(df, ["key"]),
        ),
        lambda df: sized_lookup(df.drop("id"), df.groupBy("key").count(), ["key"]),
        lambda df: counted_lookup(df.drop("id"), df.groupBy("key").count(), ["key"]),
        lambda df: salted_join(
            df.fillna(-1), df.select("key").distinct().fillna(-1), ["key"]
        ),
        lambda df: salted_join(
            df.select("key").distinct().fillna(-1), df.fillna(-1), ["key"]
        ),
    ],
    ids=[
        "over_time",
        "running_totals",
        "salted_lookup",
        "sized_lookup",
        "counted_lookup",
        "busy left",
        "busy right",
    ],
)
@pytest.mark.usefixtures("nothing_is_small")
def test_hot_key_with_identical_timestamps_is_spread_across_tasks(spark, operation):
    key = when(col("id") % 2 == 0, col("id"))
    skewed = spark.range(0, 40_000, 1, 32).withColumns({"key": key, "ts": lit(EPOCH)})
    with changed_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        rows_per_task = Counter(
            rows(operation(skewed).withColumn("task", spark_partition_id()), "task")
        )
    assert rows_per_task.total() == 40_000 and max(rows_per_task.values()) < 10_000
