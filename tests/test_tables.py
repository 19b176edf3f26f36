"""Tests for persisted tables and for merges that must be idempotent and safe to interrupt."""

from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, raise_error

from tests.support import (
    DataFolder,
    at,
    to_landing_line,
    enumerate_file_lines,
    rows,
    make_transfer,
)
from wireloom.plans import history, totals, warehouse
from wireloom.runtime import scratch
from wireloom.runtime.scratch import (
    CHECKPOINT_SETTING,
    ScratchTable,
    checkpoint_root,
    materialize,
    short_lived_scratch,
)
from wireloom.runtime.session import changed_settings
from wireloom.sinks.tables import AppendTable, MergeTable, UpsertTable

DAY = 24 * 60


def make_landing_rows(file_name, *transfers):
    return enumerate_file_lines(
        {file_name: [to_landing_line(row) for row in transfers]}
    )


def test_append_is_idempotent_per_batch_id(spark, out):
    table = AppendTable(spark, out, "id bigint")
    assert rows(table.read()) == []
    for batch_id in (0, 0, 2):
        table.append(spark.range(batch_id, batch_id + 1), batch_id)
    assert rows(table.read()) == rows(spark.read.parquet(out), "id") == [(0,), (2,)]


def test_failed_commit_leaves_rows_and_processed_file_log_unchanged(spark, out):
    table = MergeTable(spark, out, "id bigint")
    table.commit(spark.range(1))
    lines = spark.range(1).select(lit("a.json").alias("file_name"))
    with pytest.raises(Exception, match="disk full"):
        table.commit(
            spark.range(5),
            merged=lines,
            extra=spark.range(1).where(raise_error("disk full").isNull()),
        )
    assert rows(table.read()) == [(0,)]
    assert rows(table.unseen(lines)) == [("a.json",)]


def test_upserts_are_correct_across_compactions(spark, out):
    table = UpsertTable(spark, out, "key bigint, value int", ["key"], compact_every=3)
    expected = {}
    for batch_id, key in [
        (0, 1),
        (1, None),
        (2, 2),
        (4, None),
        (5, 1),
        (9, 3),
        (10, 3),
    ]:
        updates = spark.range(1).select(
            lit(key).cast("bigint").alias("key"), lit(batch_id).alias("value")
        )
        table.upsert(updates, batch_id)
        expected[key] = batch_id
        assert dict(rows(table.read())) == expected
        assert rows(table.read(keys=updates)) == [(key, batch_id)]
    assert {Path(path).parent.name for path in table.read().inputFiles()} == {
        "commit=9",
        "commit=10",
    }


def test_short_lived_scratch_deletes_only_files_created_in_scope(spark):
    outer_df = materialize(spark.range(3))
    with short_lived_scratch(spark):
        temp_files = materialize(outer_df).inputFiles()
    assert not any(Path(path.removeprefix("file:")).exists() for path in temp_files)
    assert outer_df.count() == 3


def test_self_cleaning_operator_deletes_intermediate_tables(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(scratch, "checkpoint_root", lambda _: str(tmp_path))
    operator = scratch.self_cleaning(
        lambda df: materialize(materialize(df).where("id > 0"))
    )
    assert rows(operator(spark.range(3))) == [(1,), (2,)]
    assert len(list(tmp_path.iterdir())) == 1


@pytest.mark.parametrize("shape", ["text", "array(struct(text))", "map(id, text)"])
def test_long_repeated_strings_are_too_large_to_broadcast(spark, shape):
    def is_broadcastable(length):
        return scratch.materialize_and_check_size(
            spark.range(10_000)
            .withColumn("text", lit("x" * length))
            .selectExpr(f"{shape} v")
        )[1]

    assert is_broadcastable(5) and not is_broadcastable(5000)


def test_scratch_tables_use_configured_checkpoint_dir(spark, tmp_path):
    with changed_settings(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with changed_settings(spark, {CHECKPOINT_SETTING: str(tmp_path)}):
            assert all(
                str(tmp_path) in path
                for path in materialize(spark.range(3)).inputFiles()
            )


def test_checkpoint_root_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        checkpoint_root(SimpleNamespace(sparkContext=context, conf={}))


def test_scratch_table_retains_only_latest_state(spark):
    state = ScratchTable(spark)
    state.save(spark.range(4))
    assert state.save(state.rows.where("id > 0"), F.sum("id")) == 6
    state_dir = Path(state.rows.inputFiles()[0].removeprefix("file:")).parent
    assert list(state_dir.parent.iterdir()) == [state_dir]


def test_reloading_fact_batches_appends_only_new_batches(spark, data, out):
    def make_fact(batch_id, account, count):
        return batch_id, at(0), at(60), 1, account, 2, "B", count

    data.add(
        fact_batches=[make_fact(1, "A", 1), make_fact(1, "A", 1), make_fact(1, "", 1)]
    )
    warehouse.fact_soundness_load(spark, data.path, out)
    data.add(fact_batches=[make_fact(2, "A", 5), make_fact(2, " ", 0)])
    loaded = rows(
        warehouse.fact_soundness_load(spark, data.path, out),
        "batch_id",
        "from_account",
        "soundness",
    )
    assert loaded == [(1, None, 0), (1, "A", 1), (1, "A", 1), (2, " ", 0), (2, "A", 0)]


def test_backfill_overwrites_only_affected_day_partitions(spark, data, tmp_path, out):
    warehouse.backfill_hourly_facts(
        spark,
        data.add(transfers=[make_transfer("A", "B", 0), make_transfer("A", "B", DAY)]),
        out,
    )
    correction_dir = DataFolder(tmp_path / "correction").add(
        transfers=[make_transfer("A", "B", DAY + 60)] * 2
    )
    for _ in range(2):
        table = warehouse.backfill_hourly_facts(spark, correction_dir, out)
        assert rows(table, "window_start", "count") == [(at(0), 1), (at(DAY + 60), 2)]


def test_late_fact_upsert_is_idempotent_and_rewrites_only_affected_partitions(
    spark, data, out
):
    data.add(transfers=[make_transfer("A", "B", 0), make_transfer("A", None, DAY)])
    warehouse.upsert_late_facts(
        spark,
        data.add(landing_lines=make_landing_rows("a", make_transfer("A", "", DAY + 1))),
        out,
    )
    data.add(
        landing_lines=make_landing_rows(
            "b", make_transfer("A", None, DAY + 2), make_transfer("A", "B", 2 * DAY)
        )
    )
    for _ in range(2):
        table = warehouse.upsert_late_facts(spark, data.path, out)
        assert rows(table, "window_start", "count", "outcome") == [
            (at(0), 1, "kept"),
            (at(DAY), 3, "updated"),
            (at(2 * DAY), 1, "inserted"),
        ]
    assert len(list(Path(out).glob("*/commit=*/rows/day=2024-03-04"))) == 1


def test_account_dimension_upsert_preserves_surrogate_keys(spark, data, out):
    before = rows(
        warehouse.account_dimension_upsert(
            spark, data.add(transfers=[make_transfer("M", "Z")]), out
        )
    )
    data.add(landing_lines=make_landing_rows("a", make_transfer("A", "Z", 5)))
    for _ in range(2):
        after = warehouse.account_dimension_upsert(spark, data.path, out)
        assert rows(after, "account_id", "account", "n_received", "is_new") == [
            (before[0][0], "M", 0, False),
            (before[1][0], "Z", 2, False),
            (3, "A", 0, True),
        ]


def test_account_totals_merge_each_landing_file_once(spark, data, out):
    data.add(account_total_lines=[("in", "totals", "1+B\t0.5")])
    for file_name in ("a", "b", None):
        data.add(
            landing_lines=(
                make_landing_rows(file_name, make_transfer("A", "B", amount=10))
                if file_name
                else []
            )
        )
        merged = totals.merge_account_totals(spark, data.path, out)
    assert rows(merged, "direction", "account_key", "new_total") == [
        ("in", "1+B", Decimal("20.5")),
        ("out", "1+A", 20),
    ]
    assert rows(totals.bank_rollup_in(spark, out)) == [(1, Decimal("20.5"))]


def test_csv_backfill_preserves_duplicate_counts_and_is_idempotent(spark, data, out):
    line = "2024/03/04 00:00,001,A,1,B,100,Euro,100.000,Euro,Wire,no"
    data.add(
        transfers=[make_transfer("A", "B")],
        csv_lines=enumerate_file_lines(
            {"a.csv": ["header", line, line, "soon,1", line]}
        ),
    )
    for _ in range(2):
        merged = history.merge_csv_backfill(spark, data.path, out)
        assert rows(merged, "origin") == [("backfill",), ("backfill",), ("history",)]
    assert rows(spark.read.parquet(f"{out}/rejected_lines")) == [("a.csv", 4, "soon,1")]
