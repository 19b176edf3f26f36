"""Tests for physical plan properties that determine whether a job scales."""

import re

import pytest

from tests.support import rows, make_transfer
from wireloom.plans import history, patterns, reports, steps, totals, warehouse
from wireloom.runtime import scratch

EXPECTED_SHUFFLES = {
    totals.account_total_in: 1,
    totals.account_total_out: 1,
    totals.bank_total_in: 1,
    totals.bank_total_out: 1,
    steps.hourly_pair_count: 1,
    warehouse.fact_validation_report: 1,
    history.repeated_transfers: 1,
    history.reconcile_csv_with_history: 2,
    history.transfer_column_profile: 2,
    reports.account_net_position: 1,
    reports.account_ledger: 1,
    reports.interbank_net_settlement: 1,
    reports.top_accounts_by_total: 2,
    reports.approx_amount_quantiles: 1,
    patterns.pass_through_transfers: 1,
    patterns.amount_outliers: 1,
}


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", EXPECTED_SHUFFLES)
def test_jobs_have_expected_shuffle_count_and_stay_in_jvm(spark, sample_dir, job):
    plan = get_physical_plan(job(spark, sample_dir))
    assert len(re.findall(r"\bExchange ", plan)) == EXPECTED_SHUFFLES[job]
    assert not re.search("Python|Cartesian|NestedLoop|SinglePartition", plan)


def test_feed_with_enough_splits_is_parsed_without_shuffle(spark, data):
    for _ in range(spark.sparkContext.defaultParallelism):
        data.send(make_transfer("A", "B"))
    assert not re.search(
        "Exchange|Python", get_physical_plan(steps.parse_transactions(spark, data.path))
    )


@pytest.mark.usefixtures("no_broadcasts", "small_keys_are_busy")
def test_fx_rates_are_broadcast_only_below_size_threshold(
    spark, sample_dir, monkeypatch
):
    broadcast_df = reports.convert_transfers_to_eur(spark, sample_dir)
    assert not re.search(r"\bExchange ", get_physical_plan(broadcast_df))
    monkeypatch.setattr(scratch, "BROADCAST_ROWS", 10)
    shuffled_df = reports.convert_transfers_to_eur(spark, sample_dir)
    assert "Broadcast" not in get_physical_plan(shuffled_df)
    assert rows(shuffled_df) == rows(broadcast_df)


def test_filter_does_not_duplicate_json_parsing(spark, sample_dir):
    filtered = steps.parse_transactions(spark, sample_dir).where(
        "ts is not null and from_bank > 0"
    )
    assert get_physical_plan(filtered).count("from_json") == 1


def test_top_n_limit_is_applied_before_shuffle(spark, sample_dir):
    assert re.search(
        r"WindowGroupLimit .*Partial",
        get_physical_plan(reports.top_counterparties(spark, sample_dir)),
    )


def test_scans_use_column_pruning_and_predicate_pushdown(spark, sample_dir):
    plan = get_physical_plan(reports.interbank_net_settlement(spark, sample_dir))
    assert "from_account" not in plan
    assert "PushedFilters: [IsNotNull(" in plan


def test_cube_shuffles_senders_once_without_grouping_by_sender(spark, data, stored):
    data.add(
        transfers=[
            make_transfer("A", "B", 900 * n, payment_format=name)
            for n, name in enumerate(["x", None] * 2)
        ]
    )
    cube = reports.volume_cube(spark, data.path)
    plans = "\n".join([get_physical_plan(cube), *(table.plan for table in stored)])
    assert len(re.findall(r"Exchange .*from_account", plans)) == 1 and not re.search(
        r"Aggregate.*from_account", plans
    )
    assert set(rows(cube, "n_senders")) == {(1,)}
