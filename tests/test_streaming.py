"""Tests for streaming jobs across micro-batches: late data, restarts and replays."""

import random
import time
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, current_timestamp, spark_partition_id

from tests.support import assert_same_as_sql, at, rows, make_transfer
from wireloom.functions.times import HOUR
from wireloom.operators.facts import count_by_window_and_pair
from wireloom.plans import (
    ingestion,
    ingestion_sql,
    monitoring,
    monitoring_sql,
    warehouse,
    warehouse_sql,
)
from wireloom.sinks.fact_table import FactTable
from wireloom.sinks.sliced import SlicedTable
from wireloom.sinks.tables import AppendTable
from wireloom.sources import dataset
from wireloom.sources.feed import FolderFeed, KafkaFeed
from wireloom.streaming import static_tables
from wireloom.streaming.job import Subscription
from wireloom.streaming.recent import RecentTransferBuffer
from wireloom.streaming.static_tables import (
    SMALL_BATCH_ROWS,
    StaticLookupTable,
    relevant_to,
)


def delete_last_commit(out: str) -> None:
    """Delete the latest checkpoint commit to simulate a crash after writing a batch but before committing it."""
    (commits_dir,) = Path(out).glob("checkpoints/*/commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for path in (
        commits_dir / str(last_batch_id),
        commits_dir / f".{last_batch_id}.crc",
    ):
        path.unlink()


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (ingestion.stream_parse_messages, ingestion_sql.PARSED_MESSAGES),
        (ingestion.stream_land_json, ingestion_sql.PARSED_MESSAGES),
        (ingestion.quarantine_bad_messages, ingestion_sql.QUARANTINE),
        (ingestion.stream_drop_redeliveries, ingestion_sql.DISTINCT_TRANSFERS),
        (warehouse.stream_merge_hourly_facts, warehouse_sql.STREAMED_FACTS),
        (ingestion.stream_feed_health, ingestion_sql.FEED_HEALTH),
        (monitoring.stream_running_totals, monitoring_sql.RUNNING_TOTALS),
        (monitoring.stream_watchlist_alerts, monitoring_sql.WATCHLIST_ALERTS),
        (monitoring.stream_daily_limit_alerts, monitoring_sql.DAILY_LIMIT_ALERTS),
        (monitoring.stream_new_payee_alerts, monitoring_sql.NEW_PAYEE_ALERTS),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_output_matches_sql_across_batches_restarts_and_replays(
    spark, awkward_dir, data, out, job, sql
):
    def read_records(name):
        return pq.read_table(f"{awkward_dir}/{name}.parquet").to_pylist()

    data.add(
        transfers=read_records("transfers")[:150], fx_rates=read_records("fx_rates")
    )
    messages = read_records("transfer_messages")
    for start, end in ((0, 40), (40, 200), (200, None)):
        job(spark, data.add(transfer_messages=messages[start:end]), out)
        delete_last_commit(out)
    assert_same_as_sql(job(spark, data.path, out), sql, data.path)


@pytest.mark.parametrize(("batch_size", "kept"), [(3, 3), (SMALL_BATCH_ROWS + 1, 10)])
def test_static_table_is_prefiltered_only_for_small_batches(spark, batch_size, kept):
    batch = spark.range(batch_size).withColumn("id", col("id") % 3)
    assert relevant_to(batch, spark.range(10), ["id"]).count() == kept


@pytest.mark.usefixtures("nothing_is_small")
def test_small_batch_prunes_buckets_of_large_lookup_table(spark, monkeypatch):
    monkeypatch.setattr(static_tables, "ROWS_PER_BUCKET", 100)
    table = StaticLookupTable(
        spark.range(1000).withColumn("double", col("id") * 2), ["id"]
    )
    assert len(table.relevant_to(spark.range(7, 8)).inputFiles()) == 1
    assert rows(table.lookup(spark.range(998, 1001))) == [
        (998, 1996),
        (999, 1998),
        (1000, None),
    ]


def test_sliced_table_ignores_replays_and_prunes_partitions(spark, out):
    table = SlicedTable(spark, out, "id bigint", slice_of=col("id") % 3)
    for batch_id, id_range in [(0, (0, 2)), (0, (0, 3)), (1, (3, 6))]:
        table.append(spark.range(*id_range), batch_id)
    assert rows(table.read()) == [(n,) for n in range(6)]
    assert rows(table.read_slices_of(spark.range(1), before=1)) == [(0,)]
    assert {
        Path(path).parents[1].name
        for path in table.read_slices_of(spark.range(1)).inputFiles()
    } == {"slice=0"}


def test_daily_sums_for_other_dates_are_not_read(spark, data, out):
    monitoring.stream_daily_limit_alerts(
        spark, data.send(make_transfer("A", "B", 0, 9000)), out
    )
    for path in Path(out, "daily_sums").rglob("*.parquet"):
        path.write_text("reading this would fail")
    data.send(*[make_transfer("A", "B", 1440, 6000)] * 2)
    assert rows(
        monitoring.stream_daily_limit_alerts(spark, data.path, out), "msg_offset"
    ) == [(2,)]


def test_maintained_fact_table_recovers_from_failure_and_is_idempotent(
    spark, awkward_dir, out, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(FactTable, "add_landed", lambda *args: 1 / 0)
        warehouse.maintain_one_fact_table(spark, awkward_dir, out)
    delete_last_commit(out)
    commits_before = set(Path(out, warehouse.MAINTAINED_TABLE).glob("commit=*"))
    for _ in range(2):
        table = warehouse.maintain_one_fact_table(spark, awkward_dir, out)
    assert_same_as_sql(table, warehouse_sql.MAINTAINED_FACTS, awkward_dir)
    assert (
        len(
            set(Path(out, warehouse.MAINTAINED_TABLE).glob("commit=*")) - commits_before
        )
        == 1
    )
    null_window_facts = dataset.fact_batches(spark, awkward_dir).where(
        "window_start is null"
    )
    assert (
        spark.read.parquet(f"{out}/{warehouse.MAINTAINED_TABLE}/*/unplaced").count()
        == null_window_facts.count()
    )


def test_hourly_window_accepts_late_messages_until_watermark_passes(spark, data, out):
    def run_batch(*minutes):
        data.send(*(make_transfer("A", "B", minute) for minute in minutes))
        return rows(
            warehouse.stream_load_hourly_facts(spark, data.path, out),
            "window_start",
            "count",
        )

    assert run_batch(10, 59, 60, 90) == []
    assert run_batch(5) == []
    assert not Path(out, "fact_transaction").exists()
    assert run_batch(120) == [(at(0), 3)]
    delete_last_commit(out)
    assert run_batch(20, 75) == [(at(0), 3)]
    assert run_batch(300) == [(at(0), 3), (at(60), 3), (at(120), 1)]


@pytest.mark.parametrize("is_written", [False, True])
def test_daily_loads_resume_after_failed_write(
    spark, awkward_dir, out, monkeypatch, is_written
):
    original_append = AppendTable.append

    def fail_second_load(table, new_rows, batch_id=None):
        if batch_id != 3 or is_written:
            original_append(table, new_rows, batch_id)
        if batch_id == 3:
            raise OSError("connection lost")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="connection lost"
    ):
        patch.setattr(AppendTable, "append", fail_second_load)
        warehouse.stream_facts_with_restarts(spark, awkward_dir, out)
    resumed = warehouse.stream_facts_with_restarts(spark, awkward_dir, out)
    assert_same_as_sql(resumed, warehouse_sql.FACTS_BY_DELIVERY, awkward_dir)


def test_redeliveries_are_deduplicated_across_restarts_regardless_of_lateness(
    spark, data, out
):
    epoch_transfer = make_transfer("A", "B", ts=datetime(1970, 1, 1))
    earlier = make_transfer("A", "B", 0)
    later = make_transfer("A", "B", 60)
    for batch in ([epoch_transfer, epoch_transfer, earlier, later], [later, earlier]):
        ingestion.stream_drop_redeliveries(spark, data.send(*batch), out)
    deduplicated = ingestion.stream_drop_redeliveries(
        spark, data.send(make_transfer("A", "C", 0), make_transfer("A", "B", 500)), out
    )
    assert rows(deduplicated, "ts") == [
        (epoch_transfer["ts"],),
        (at(0),),
        (at(0),),
        (at(60),),
        (at(500),),
    ]
    deduplicated = ingestion.stream_drop_redeliveries(
        spark, data.send(epoch_transfer, earlier, make_transfer("A", "late", 0)), out
    )
    assert Counter(name for (name,) in rows(deduplicated, "to_account")) == {
        "B": 4,
        "C": 1,
        "late": 1,
    }
    assert not Path(out, "checkpoints/distinct_transfers/state").exists()


def test_open_session_survives_restart(spark, data, out):
    monitoring.stream_account_sessions(
        spark, data.send(make_transfer("A", "B", 0), make_transfer("A", "B", 60)), out
    )
    data.send(
        make_transfer("A", "B", 30),
        make_transfer("A", "B", 91),
        make_transfer("C", "B", 150),
        make_transfer("", "B", 900),
    )
    sessions = monitoring.stream_account_sessions(spark, data.path, out)
    assert rows(sessions) == [(1, "A", at(0), at(90), 3, 300)]


def test_velocity_alert_counts_messages_from_before_restart(spark, data, out):
    monitoring.stream_velocity_alerts(
        spark, data.send(*[make_transfer("A", "B", 0)] * 4), out
    )
    monitoring.stream_velocity_alerts(
        spark, data.send(make_transfer("A", "B", 59), make_transfer("C", "B", 120)), out
    )
    delete_last_commit(out)
    assert rows(monitoring.stream_velocity_alerts(spark, data.path, out)) == [
        (at(0), at(60), 1, "A", 5, at(0), at(59))
    ]


def test_round_trips_match_regardless_of_arrival_order(spark, data, out):
    batches = [
        [make_transfer("B", "A", 30), make_transfer("B", "A", 30, amount=99)],
        [make_transfer("A", "B", 0), make_transfer("C", "D", 179)],
        [make_transfer("B", "A", 120), make_transfer("B", "A", 121)],
        [make_transfer("B", "A", 120), make_transfer("C", "D", 900)],
        [make_transfer("B", "A", 100)],
    ]
    for batch in batches:
        pairs = monitoring.stream_round_trips(spark, data.send(*batch), out)
        delete_last_commit(out)
    assert rows(pairs, "out_offset", "back_offset") == [(2, 0), (2, 4), (2, 6)]


@pytest.mark.usefixtures("nothing_is_small", "small_keys_are_busy")
def test_round_trips_are_complete_when_either_leg_is_skewed(spark, data):
    data.send(
        *[make_transfer("A", "B", 719)] * 300,
        make_transfer("B", "A", 721),
        make_transfer("B", "A", 719),
    )
    data.send(
        make_transfer("C", "D", 0),
        *[make_transfer("D", "C", 5)] * 300,
        *[make_transfer("E", "F", 9)] * 300,
    )
    data.send(make_transfer("G", "H", 0, None), make_transfer("H", "G", 1, None))
    pairs = monitoring.stream_round_trips(spark, data.path).toArrow()
    assert pairs.num_rows == 600
    assert_same_as_sql(pairs, monitoring_sql.ROUND_TRIPS, data.path)


def test_pass_through_alert_waits_for_late_funding_and_is_emitted_once(
    spark, data, out
):
    def run_batch(*batch):
        alerts = monitoring.stream_pass_through_alerts(spark, data.send(*batch), out)
        return rows(alerts, "from_account", "ts", "funded_ts")

    assert (
        run_batch(
            make_transfer("M", "Z", 30, 95),
            make_transfer("A", "N", 0),
            make_transfer("X", "Y", 70),
        )
        == []
    )
    on_time = make_transfer("A", "M", 10)
    too_late = make_transfer("A", "N", 9, 500)
    assert run_batch(on_time, too_late, make_transfer("N", "Z", 1440, 90)) == [
        ("M", at(30), at(10))
    ]
    delete_last_commit(out)
    assert run_batch(make_transfer("X", "Y", 1501)) == [
        ("M", at(30), at(10)),
        ("N", at(1440), at(0)),
    ]


def test_recent_transfer_buffer_evicts_expired_rows(spark, out):
    buffer = RecentTransferBuffer(spark, out, "ts timestamp", reach=2 * HOUR)

    def advance_buffer(batch_id, *minutes):
        batch = spark.createDataFrame(
            [(at(minute).replace(tzinfo=UTC),) for minute in minutes], "ts timestamp"
        )
        return buffer.advance(batch, batch_id).earlier

    assert rows(advance_buffer(0, -1, 0, 180)) == []
    assert (
        rows(advance_buffer(3, 361))
        == rows(advance_buffer(3, 361))
        == [(at(0),), (at(180),)]
    )
    assert {Path(path).parent.name for path in advance_buffer(4, 400).inputFiles()} == {
        "commit=3"
    }


def test_heavy_hitters_are_detected_with_bounded_state(spark, data, out):
    rng = random.Random(5)
    senders = (
        ["HUB"] * 4000
        + ["EDGE"] * 60
        + ["LIGHT"] * 47
        + [f"rare {n}" for n in range(7893)]
    )
    rng.shuffle(senders)
    for start in range(0, len(senders), 3000):
        data.send(
            None,
            *(make_transfer(sender, "") for sender in senders[start : start + 3000]),
        )
        heavy_hitters = monitoring.stream_heavy_accounts(spark, data.path, out)
        delete_last_commit(out)
    actual = rows(heavy_hitters, "account", "approx_count", "n_messages")
    assert [account for account, _, _ in actual] == ["EDGE", "HUB"]
    assert all(
        n == 12_000 and 0 <= Counter(senders)[account] - count <= 12
        for account, count, n in actual
    )
    assert max(
        rows(
            spark.read.parquet(f"{out}/heavy_account_summaries")
            .groupBy("commit")
            .count(),
            "count",
        )
    ) <= (1000,)


@pytest.mark.parametrize(
    ("start", "seen"), [("earliest", "ABC"), (1, "BC"), ("latest", "C")]
)
def test_consumer_respects_starting_offset(spark, data, out, capsys, start, seen):
    for senders in ("AB", "C"):
        data.send(*(make_transfer(sender, "Z") for sender in senders))
        parsed = ingestion.stream_parse_messages(
            spark, data.path, out, Subscription(start=start)
        )
    assert rows(parsed, "from_account") == [(sender,) for sender in seen]
    assert "Batch 1" in capsys.readouterr().out


def test_every_message_is_either_clean_or_quarantined(spark, data, out):
    data.send(make_transfer("A", " "), make_transfer("A", "", None), b"\xff")
    quarantine = ingestion.quarantine_bad_messages(spark, data.path, out)
    assert rows(quarantine, "msg_offset", "reason") == [
        (1, "bad_fields"),
        (2, "unreadable"),
    ]
    assert rows(
        spark.read.parquet(f"{out}/clean_transfers"), "msg_offset", "to_account"
    ) == [(0, " ")]


def test_kafka_records_become_messages_with_unique_offsets(spark):
    records = spark.createDataFrame(
        [(0, 7, b"a"), (1, 7, b"b")], "partition int, offset bigint, value binary"
    )
    messages = KafkaFeed.as_messages(
        records.withColumn("timestamp", current_timestamp())
    )
    assert rows(messages, "msg_offset", "msg_value") == [(7, b"a"), (2**48 + 7, b"b")]
    options = KafkaFeed("broker:9092", "transfers").consumer_options(7)
    assert options["startingOffsets"] == '{"transfers": {"0": 7}}'


def test_kafka_publishes_files_in_parallel_in_line_order_without_duplicates(
    spark, out, monkeypatch
):
    sent, partition_id = [], spark_partition_id()
    monkeypatch.setattr(
        KafkaFeed,
        "send",
        lambda _, records: sent.extend(records.select("*", partition_id).collect()),
    )
    lines = [(f"file {n % 6}", 99 - n, bytes([n % 6, 99 - n])) for n in range(60)]
    messages = spark.createDataFrame(
        lines, "file_name string, line_no int, msg_value binary"
    )
    for batch in (messages.where("file_name != 'file 3'"), messages, messages):
        KafkaFeed("broker:9092", "transfers").publish(batch, lambda df: df, out)
    assert sorted(
        (value for _, value, _ in sent), key=lambda value: value[0]
    ) == sorted(value for *_, value in lines)
    assert (
        len({(value[0], task) for _, value, task in sent}) == 6
        and len({task for *_, task in sent}) > 1
    )


def test_non_strict_order_splits_file_across_tasks_with_line_order_in_headers(spark):
    lines = spark.range(600).selectExpr(
        "'only' as file_name", "id as line_no", "binary(string(id)) as msg_value"
    )
    records = KafkaFeed("broker:9092", "transfers", 3, strict_order=False).as_records(
        lines, lambda df: df
    )
    sent = records.withColumn("task", spark_partition_id()).collect()
    restored_lines = sorted(
        (dict(row.headers)["file_name"], int(dict(row.headers)["line_no"]), row.value)
        for row in sent
    )
    assert restored_lines == [(b"only", n, str(n).encode()) for n in range(600)]
    assert len({row.task for row in sent}) > 3 and {row.partition for row in sent} == {
        0,
        1,
        2,
    }


@pytest.mark.parametrize(
    "job", [monitoring.stream_daily_limit_alerts, monitoring.stream_new_payee_alerts]
)
def test_alerts_use_broker_timestamp_when_offsets_are_not_in_arrival_order(
    spark, data, monkeypatch, job
):
    monkeypatch.setattr(FolderFeed, "ARRIVAL_ORDER", KafkaFeed.ARRIVAL_ORDER)
    data.add(transfers=[make_transfer("A", "known")])
    for arrival_time in (9, 3):
        data.send(make_transfer("A", "new", 0, 20_000), arriving=arrival_time)
    assert rows(job(spark, data.path), "msg_offset") == [(1,)]


def test_running_stream_processes_new_messages_until_stopped(spark, data, out):
    def wait_for_all_messages():
        while not spark.streams.active and not future.done():
            time.sleep(0.1)
        # Wait twice: the first call can return after a directory listing that started before the newest file existed.
        for _ in range(2):
            spark.streams.active[0].processAllAvailable()

    data.send(make_transfer("A", "B"))
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            ingestion.stream_land_json,
            spark,
            data.path,
            out,
            Subscription(interval="1 second"),
        )
        try:
            wait_for_all_messages()
            data.send(make_transfer("C", "D"))
            wait_for_all_messages()
        finally:
            for query in spark.streams.active:
                query.stop()
    assert rows(future.result(), "from_account") == [("A",), ("C",)]
