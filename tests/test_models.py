"""Test models and approximate aggregations against held-out labels, simple baselines and exact results."""

import json
import random
import re
from collections import Counter, defaultdict
from datetime import UTC
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from tests.support import (
    assert_same_as_sql,
    assert_same_rows,
    at,
    rows,
    run_sql,
    make_transfer,
)
from wireloom.graph import parts
from wireloom.models import graph_network
from wireloom.models.classifier import LaunderingModel
from wireloom.models.evaluation import compute_threshold_metrics
from wireloom.models.features import with_size
from wireloom.models.graph_network import CAUSAL, score_edges
from wireloom.plans import learning, learning_sql, reports
from wireloom.plans.inputs_sql import (
    COLUMNS,
    HAS_RECEIVER,
    HAS_SENDER,
    HISTORY,
    MESSAGES,
)
from wireloom.sources import dataset
from wireloom.streaming.scoring import train_live_model

CUTOFF = f"(select quantile_disc(ts, 0.8) from {HISTORY})"


def roc_auc(labels, scores) -> float:
    is_positive = np.array(labels, dtype=bool)
    ranks = pd.Series(scores).rank().to_numpy()
    return (ranks[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


def auc_and_baseline(
    scored_df, data_dir: str, train_filter: str
) -> tuple[float, float]:
    """Return the ROC AUC of the model and of a baseline using each payment format's positive rate in training."""
    sql = f"select payment_format, avg(is_laundering::integer) from {HISTORY} where {train_filter} group by all"
    positive_rates = {
        name: rate for name, rate in rows(run_sql(sql, data_dir)) if name is not None
    }
    labelled_df = scored_df.dropna(subset=["is_laundering"])
    labels, scores, formats = zip(
        *rows(labelled_df, "is_laundering", "score", "payment_format")
    )
    assert all(0 <= score <= 1 for score in scores)
    return roc_auc(labels, scores), roc_auc(
        labels, [positive_rates.get(name) or 0 for name in formats]
    )


def read_saved_metrics(output_dir: Path) -> dict:
    (line,) = [
        line
        for part in output_dir.glob("quality/part-*")
        for line in part.read_text().splitlines()
    ]
    return json.loads(line)


def read_table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def test_classifier_beats_format_baseline_on_held_out_transfers(
    spark, larger_sample_dir, out
):
    scored_df = learning.laundering_classifier(spark, larger_sample_dir, out)
    assert_same_as_sql(
        scored_df.drop("score"),
        f"select * from {HISTORY} where ts > {CUTOFF}",
        larger_sample_dir,
    )
    auc, baseline = auc_and_baseline(scored_df, larger_sample_dir, f"ts <= {CUTOFF}")
    assert auc > baseline + 0.05
    assert scored_df.distinct().count() == scored_df.drop("score").distinct().count()
    assert read_saved_metrics(Path(out, "classifier"))["roc_auc"] == pytest.approx(auc)
    assert (
        LaunderingModel.load(spark, f"{out}/classifier/model").weights["is_new_payee"]
        > 0
    )


@pytest.mark.usefixtures("small_keys_are_busy")
def test_classifier_has_no_leakage_from_held_out_labels_or_future_transfers(
    spark, awkward_dir, data
):
    ((cutoff,),) = rows(run_sql(f"select {CUTOFF}", awkward_dir))
    as_of = at(110 * 60)
    modified_transfers = read_table(awkward_dir, "transfers")
    for row in modified_transfers:
        ts = row["ts"] and row["ts"].replace(tzinfo=None)
        if ts and ts > cutoff:
            row["is_laundering"] = True
        if ts and ts > as_of:
            row |= {"from_account": "HUB", "from_bank": 1, "amount_paid": 7}
    data.add(transfers=modified_transfers, fx_rates=read_table(awkward_dir, "fx_rates"))
    expected, actual = (
        [
            row
            for row in rows(
                learning.laundering_classifier(spark, path).drop("is_laundering")
            )
            if row[0] <= as_of
        ]
        for path in (awkward_dir, data.path)
    )
    assert len({row[-1] for row in expected}) > 10
    assert_same_rows(actual, expected)


def test_threshold_metrics_match_confusion_matrix(spark):
    rng = random.Random(12)
    scored = [
        (rng.choice([0.0, 0.1, 0.25, 0.8, 1.0]), rng.choice([True, False, None]))
        for _ in range(200)
    ]
    positives = sum(label is True for _, label in scored)
    expected = []
    for threshold in (0.0, 0.25, 0.75, 1.0):
        alerts = Counter(label for score, label in scored if score >= threshold)
        precision = alerts[True] / (alerts[True] + alerts[False])
        recall = alerts[True] / positives
        counts = alerts.total(), alerts[True], alerts[False], positives - alerts[True]
        expected.append(
            (
                threshold,
                *counts,
                precision,
                recall,
                2 * precision * recall / (precision + recall),
            )
        )
    scored_df = spark.createDataFrame(
        [*scored, (None, True)], "score double, is_laundering boolean"
    )
    assert_same_rows(rows(compute_threshold_metrics(scored_df, steps=4)), expected)


def test_live_scores_beat_baseline_and_are_independent_of_batching(
    spark, larger_sample_dir, data, tmp_path, out
):
    scored_df = learning.stream_score_transfers(spark, larger_sample_dir, out)
    assert_same_as_sql(
        scored_df.drop("score"),
        f"select msg_offset, {COLUMNS} from {MESSAGES}",
        larger_sample_dir,
    )
    assert all(
        (row[-1] is None) == (set(row[1:-1]) == {None}) for row in rows(scored_df)
    )
    auc, baseline = auc_and_baseline(scored_df, larger_sample_dir, "true")
    assert auc > baseline + 0.05

    LaunderingModel.load(spark, f"{out}/live_model").save(
        f"{tmp_path}/again/live_model"
    )
    data.add(
        transfers=read_table(larger_sample_dir, "transfers"),
        fx_rates=read_table(larger_sample_dir, "fx_rates"),
    )
    messages = read_table(larger_sample_dir, "transfer_messages")
    for batch in (messages[:1000], messages[1000:]):
        batched_df = learning.stream_score_transfers(
            spark, data.add(transfer_messages=batch), f"{tmp_path}/again"
        )
    assert rows(batched_df) == rows(scored_df)


def test_gnn_beats_format_baseline_on_held_out_labels(spark, larger_sample_dir, out):
    scored_df = learning.laundering_graph_network(spark, larger_sample_dir, out)
    edges_sql = f"""
        select *, ts <= {CUTOFF} as is_training from {HISTORY}
        where ts is not null and {HAS_SENDER} and {HAS_RECEIVER}"""
    assert_same_as_sql(scored_df.drop("score"), edges_sql, larger_sample_dir)
    auc, baseline = auc_and_baseline(
        scored_df.where("not is_training"), larger_sample_dir, f"ts <= {CUTOFF}"
    )
    assert auc > baseline + 0.05
    assert read_saved_metrics(Path(out, "graph_network"))["roc_auc"] == pytest.approx(
        auc
    )


@pytest.mark.usefixtures("small_keys_are_busy")
def test_gnn_learns_from_neighbourhood_structure(spark, data):
    """Pass-through and isolated transfers differ only in their neighbours, and the held-out labels are masked."""
    transfers = []
    for n in range(300):
        is_pass_through = n % 3 == 0
        label = is_pass_through if n < 240 else None
        transfers.append(make_transfer(f"a{n}", f"b{n}", 60 * n, is_laundering=label))
        transfers.append(
            make_transfer(
                f"b{n}" if is_pass_through else f"c{n}",
                f"d{n}",
                60 * n,
                is_laundering=label,
            )
        )
    edge_cases = [
        make_transfer("X", "X", 5, amount, payment_format=None, payment_currency=None)
        for amount in (None, -1, 10**12)
    ]
    data.add(
        transfers=[
            *transfers,
            *edge_cases,
            make_transfer("X", ""),
            make_transfer("X", "Y", None),
        ]
    )
    scored = rows(
        learning.laundering_graph_network(spark, data.path),
        "is_laundering",
        "to_account",
        "score",
    )
    assert len(scored) == 603 and all(0 <= score <= 1 for *_, score in scored)
    true_labels, scores = zip(
        *(
            (int(name[1:]) % 3 == 0, score)
            for label, name, score in scored
            if label is None
        )
    )
    assert roc_auc(true_labels, scores) > 0.95


@pytest.mark.usefixtures("small_keys_are_busy")
def test_live_scoring_ignores_label_and_handles_malformed_messages(
    spark, awkward_dir, data
):
    data.add(
        transfers=read_table(awkward_dir, "transfers"),
        fx_rates=read_table(awkward_dir, "fx_rates"),
    )
    label_variants = [
        make_transfer("HUB", "new", is_laundering=label)
        for label in (True, False, None)
    ]
    data.send(
        *label_variants,
        make_transfer(None, "", None, -5),
        make_transfer("HUB", "A", amount=10**12),
        b'{"To Bank": 1}',
        b"{",
    )
    *scores, invalid_json_score = [
        row[-1] for row in rows(learning.stream_score_transfers(spark, data.path))
    ]
    assert (
        len(set(scores[:3])) == 1
        and all(0 <= score <= 1 for score in scores)
        and invalid_json_score is None
    )


def test_live_model_training_shuffles_once_and_does_not_store_accounts(
    spark, data, stored
):
    data.add(
        transfers=[
            make_transfer(f"a{n % 9}", f"b{n % 4}", 200 * n, is_laundering=n % 5 == 0)
            for n in range(60)
        ]
    )
    train_live_model(
        with_size(
            dataset.transfers(spark, data.path), dataset.fx_rates(spark, data.path)
        )
    )
    (examples,) = (table for table in stored if table.n_rows == 60)
    assert (
        examples.plan.count("Exchange hashpartitioning") == 1
        and "from_account" not in examples.columns
    )


def test_gnn_distinguishes_all_payment_formats(spark, data):
    formats = [f"format {n}" for n in range(8) for _ in range(60 - n)]
    isolated = [
        make_transfer(f"a{n}", f"b{n}", n * 7 % 50, payment_format=name)
        for n, name in enumerate(formats)
    ]
    data.add(
        transfers=[
            row | {"is_laundering": row["payment_format"] == "format 6"}
            for row in isolated
        ]
    )
    scored = rows(
        learning.laundering_graph_network(spark, data.path), "is_laundering", "score"
    )
    assert roc_auc(*zip(*scored)) > 0.99


def test_edges_stay_partitioned_and_scores_are_independent_of_partitioning(
    spark, data, stored, monkeypatch, request
):
    rng = random.Random(3)
    accounts = ["HUB", "SHOP"] * 20 + [f"a{n}" for n in range(40)]
    edges = [rng.choices(accounts, k=2) for _ in range(400)]
    data.add(
        transfers=[
            make_transfer(a, b, 20 * n, 10 + n, is_laundering=n % 7 == 0)
            for n, (a, b) in enumerate(edges)
        ]
    )

    def compute_scores() -> list[float]:
        return [
            row[-1]
            for row in rows(
                score_edges(dataset.transfers(spark, data.path), lit(True), steps=3)
            )
        ]

    expected = compute_scores()
    (result,) = (table for table in stored if table.n_rows == 400)
    assert set(re.findall(r"Exchange hashpartitioning\((\w+)#", result.plan)) - {
        "ts"
    } == {"part"}

    request.getfixturevalue("small_keys_are_busy")
    monkeypatch.setattr(parts, "ROWS_PER_PART", 30)
    monkeypatch.setattr(graph_network, "LAYERS_PER_PLAN", 1)
    assert len(set(expected)) > 300 and compute_scores() == pytest.approx(
        expected, rel=1e-5
    )


def test_causal_gnn_scores_ignore_future_transfers(spark, awkward_dir):
    history_df = dataset.transfers(spark, awkward_dir)
    train_cutoff, as_of = (
        lit(at(hours * 60).replace(tzinfo=UTC)) for hours in (60, 90)
    )
    full_rows, truncated_rows = (
        rows(
            score_edges(df, col("ts") <= train_cutoff, CAUSAL, layers=1, steps=5).where(
                col("ts") <= as_of
            )
        )
        for df in (history_df, history_df.where(col("ts") <= as_of))
    )
    assert [row[-1] for row in truncated_rows] == pytest.approx(
        [row[-1] for row in full_rows], rel=1e-3
    )


@pytest.mark.usefixtures("small_keys_are_busy")
def test_live_model_learns_from_transfers_with_null_timestamps(spark, data):
    transfers = [
        make_transfer(
            "A", f"b{n}", None, payment_format=f"{n % 2}", is_laundering=n % 2 == 1
        )
        for n in range(100)
    ]
    data.add(transfers=transfers)
    data.send(*(make_transfer("A", "new", payment_format=name) for name in "01"))
    safe, risky = (
        score
        for _, score in rows(
            learning.stream_score_transfers(spark, data.path), "msg_offset", "score"
        )
    )
    assert safe < 0.5 < risky


def test_lowest_threshold_alerts_on_all_held_out_transfers(spark, sample_dir):
    report = rows(learning.score_threshold_report(spark, sample_dir))
    held_out_sql = f"select count(*), count(*) filter (is_laundering) from {HISTORY} where ts > {CUTOFF}"
    assert [report[0][1:3]] == rows(run_sql(held_out_sql, sample_dir))
    assert len(report) > 5 and all(
        lower[1] > higher[1] for lower, higher in zip(report, report[1:])
    )


def test_account_segment_clustering_converges(spark, sample_dir):
    segments_df = learning.account_segments(spark, sample_dir)
    assert_same_as_sql(
        segments_df.drop("segment"), learning_sql.ACCOUNT_PROFILES, sample_dir
    )
    actual = np.array([row[2:] for row in rows(segments_df)], dtype=float)
    log_features = np.log1p(actual[:, :6])
    segments = actual[:, 6].astype(int)
    points = (log_features - log_features.mean(0)) / log_features.std(0)
    distances = (
        (points[:, None] - [points[segments == k].mean(0) for k in range(8)]) ** 2
    ).sum(2)
    assert (distances.argmin(1) == segments).mean() >= 0.98
    baseline = np.array_split(points[points.sum(1).argsort()], 8)
    assert distances[range(len(points)), segments].sum() < sum(
        ((part - part.mean(0)) ** 2).sum() for part in baseline
    )


def test_identical_profiles_share_segment_and_have_zero_anomaly_score(spark, data):
    data.add(
        transfers=[
            make_transfer("A", "B"),
            make_transfer("B", "C"),
            make_transfer("C", "A"),
        ]
    )
    assert len(set(rows(learning.account_segments(spark, data.path), "segment"))) == 1
    assert_same_rows(
        rows(learning.account_anomaly_scores(spark, data.path), "score"), [(0.0,)] * 3
    )


def test_anomaly_scores_are_mahalanobis_distances(spark, awkward_dir):
    profiles = rows(run_sql(learning_sql.ACCOUNT_PROFILES, awkward_dir))
    features = np.log1p(np.array([row[2:] for row in profiles], dtype=float))
    inv_cov = np.linalg.inv(np.cov(features.T, bias=True) + 0.001 * np.eye(6))
    expected = [
        (*row[:2], float(x @ inv_cov @ x) ** 0.5)
        for row, x in zip(profiles, features - features.mean(0))
    ]
    assert_same_rows(
        rows(learning.account_anomaly_scores(spark, awkward_dir)), expected
    )


def test_forecast_beats_seasonal_naive_baseline(spark, larger_sample_dir):
    forecast = rows(learning.hourly_volume_forecast(spark, larger_sample_dir))
    actual, week_ago, predicted = np.array([row[2:] for row in forecast]).T
    assert predicted.min() >= 0
    assert ((predicted - actual) ** 2).sum() < 0.8 * ((week_ago - actual) ** 2).sum()


def test_forecast_covers_last_week_without_leakage(spark, data):
    rng = random.Random(6)
    hours = [rng.randrange(28 * 24) for _ in range(500)] + [27 * 24]
    edge_cases = [
        make_transfer("A", "B", -9_000_000, payment_currency=""),
        make_transfer("A", "B", 10**6, payment_currency=None),
    ]
    data.add(
        transfers=[
            *(make_transfer("A", "B", 60 * hour + 59) for hour in hours),
            *edge_cases,
            make_transfer("A", "B", None),
        ]
    )
    before = rows(learning.hourly_volume_forecast(spark, data.path))
    counts = {"": Counter(), "Euro": Counter(hours)}
    week = range(21 * 24, 28 * 24)
    assert [row[:4] for row in before] == [
        (c, at(60 * h), n[h], n[h - 168]) for c, n in counts.items() for h in week
    ]
    data.add(
        transfers=[
            make_transfer("A", "B", 22 * 24 * 60, payment_currency=name)
            for name in ("Euro", "Yen")
        ]
        * 50
    )
    after = rows(learning.hourly_volume_forecast(spark, data.path).drop("actual_count"))
    assert_same_rows(after, [row[:2] + row[3:] for row in before])


def test_forecast_uses_all_prior_weeks_with_decaying_weights(spark, data):
    weeks = {"Euro": 0, "Yen": 4, "Rand": 9}
    data.add(
        transfers=[
            make_transfer("A", "B", -age * 7 * 24 * 60, payment_currency=name)
            for name, age in weeks.items()
        ]
    )
    totals = dict(
        rows(
            learning.hourly_volume_forecast(spark, data.path)
            .groupBy("payment_currency")
            .sum("forecast")
        )
    )
    assert 0 < totals["Rand"] < totals["Yen"]


def test_approx_active_accounts_are_within_tolerance(spark, data, out):
    rng = random.Random(8)
    transfers = [
        make_transfer(
            f"s{rng.randrange(20_000)}", f"r{n % 50}", n / 7, from_bank=n % 3 // 2
        )
        for n in range(30_000)
    ]
    data.add(
        transfers=[
            *transfers,
            make_transfer("", "r0"),
            make_transfer("s0", None),
            make_transfer("s0", "r0", None),
        ]
    )
    exact_sql = f"""
        select from_bank, ts::date as day, count(*), count(distinct from_account), count(distinct (to_bank, to_account))
        from {HISTORY} where ts is not null and {HAS_SENDER} and {HAS_RECEIVER} group by from_bank, rollup (day)"""
    estimates = rows(reports.approx_active_accounts(spark, data.path, out))
    for estimate, expected in zip(
        estimates, rows(run_sql(exact_sql, data.path)), strict=True
    ):
        assert estimate[:3] == expected[:3]
        assert estimate[3:] == pytest.approx(expected[3:], rel=0.03, abs=1)


def test_approx_quantiles_are_observed_amounts_within_rank_tolerance(spark, data):
    rng = random.Random(9)
    payments = [
        make_transfer("A", "B", amount=f"{rng.lognormvariate(5, 3):.2f}")
        for _ in range(60_000)
    ]
    payments += [
        make_transfer("A", "B", amount=amount, payment_format=None)
        for amount in (None, -1, 0, "9999999999999.99")
    ]
    for start in range(0, len(payments), 15_001):
        data.add(transfers=payments[start : start + 15_001])
    amounts_by_format = defaultdict(list)
    for row in payments:
        amounts_by_format[row["payment_format"]] += (
            [] if row["amount_paid"] is None else [row["amount_paid"]]
        )
    actual = rows(reports.approx_amount_quantiles(spark, data.path))
    assert len(actual) == len(amounts_by_format)
    for _, payment_format, n, min_amount, max_amount, *quantiles in actual:
        amounts = sorted(amounts_by_format[payment_format])
        assert (n, min_amount, max_amount) == (len(amounts), amounts[0], amounts[-1])
        for q, value in zip((0.5, 0.9, 0.99, 0.999), quantiles):
            assert any(
                abs(rank - q * n) <= 0.0005 * n + 1
                for rank, x in enumerate(amounts, 1)
                if x == value
            )


@pytest.mark.parametrize(
    "job",
    [
        learning.laundering_classifier,
        learning.score_threshold_report,
        learning.stream_score_transfers,
        learning.laundering_graph_network,
        learning.account_segments,
        learning.account_anomaly_scores,
        learning.hourly_volume_forecast,
        reports.approx_active_accounts,
    ],
)
def test_returns_no_rows_for_empty_tables(spark, empty_dir, job):
    assert rows(job(spark, empty_dir)) == []
