"""Compare every job that can be expressed in SQL with its reference query, checking rows and column types."""

import pytest

from tests.support import assert_same_as_sql
from wireloom.plans import (
    end_to_end,
    end_to_end_sql,
    files,
    files_sql,
    history,
    history_sql,
    ingestion,
    ingestion_sql,
    learning,
    learning_sql,
    monitoring,
    monitoring_sql,
    network,
    network_sql,
    patterns,
    patterns_sql,
    reports,
    reports_sql,
    steps,
    steps_sql,
    totals,
    totals_sql,
    warehouse,
    warehouse_sql,
)

JOBS = {
    end_to_end.csv_to_warehouse_end_to_end: end_to_end_sql.CONTROL_TOTALS,
    files.feed_csv_to_messages: files_sql.PUBLISHED_TEXTS,
    files.sort_csv_by_time: files_sql.SORTED_COPIES,
    files.sort_and_feed_extracts: files_sql.SORTED_TRANSFERS,
    files.load_csv_by_header: files_sql.CSV_CELLS,
    files.infer_csv_column_types: files_sql.CSV_COLUMN_TYPES,
    files.infer_landing_schema: files_sql.LANDING_FIELD_TYPES,
    files.compact_landing_zone: files_sql.COMPACTED_TRANSFERS,
    ingestion.stream_parse_messages: ingestion_sql.PARSED_MESSAGES,
    ingestion.stream_land_json: ingestion_sql.PARSED_MESSAGES,
    ingestion.quarantine_bad_messages: ingestion_sql.QUARANTINE,
    ingestion.stream_drop_redeliveries: ingestion_sql.DISTINCT_TRANSFERS,
    ingestion.stream_feed_health: ingestion_sql.FEED_HEALTH,
    ingestion.message_lateness_profile: ingestion_sql.LATENESS_PROFILE,
    ingestion.live_feed_drift: ingestion_sql.FEED_DRIFT,
    warehouse.maintain_one_fact_table: warehouse_sql.MAINTAINED_FACTS,
    warehouse.stream_merge_hourly_facts: warehouse_sql.STREAMED_FACTS,
    warehouse.stream_load_hourly_facts: warehouse_sql.LOADED_FACTS,
    warehouse.stream_facts_with_restarts: warehouse_sql.FACTS_BY_DELIVERY,
    warehouse.fact_validation_report: warehouse_sql.VALIDATION_REPORT,
    warehouse.fact_soundness_load: warehouse_sql.FLAGGED_FACTS,
    warehouse.backfill_hourly_facts: warehouse_sql.BACKFILLED_FACTS,
    warehouse.upsert_late_facts: warehouse_sql.MERGED_FACTS,
    warehouse.repair_replayed_facts: warehouse_sql.REPAIRED_FACTS,
    warehouse.account_dimension_upsert: warehouse_sql.ACCOUNT_DIMENSION,
    totals.account_total_in: totals_sql.RECEIVED_BY_ACCOUNT,
    totals.account_total_out: totals_sql.PAID_BY_ACCOUNT,
    totals.bank_total_in: totals_sql.RECEIVED_BY_BANK,
    totals.bank_total_out: totals_sql.PAID_BY_BANK,
    totals.keyed_account_totals_in: totals_sql.RECEIVED_BY_KEY,
    totals.keyed_account_totals_out: totals_sql.PAID_BY_KEY,
    totals.bank_rollup_in: totals_sql.RECEIVED_ROLLED_UP,
    totals.bank_rollup_out: totals_sql.PAID_ROLLED_UP,
    totals.merge_account_totals: totals_sql.MERGED_TOTALS,
    history.merge_csv_backfill: history_sql.MERGED_HISTORY,
    history.reconcile_csv_with_history: history_sql.RECONCILIATION,
    history.repeated_transfers: history_sql.DUPLICATE_TRANSFERS,
    history.transfer_column_profile: history_sql.COLUMN_PROFILE,
    reports.convert_transfers_to_eur: reports_sql.CONVERTED_TRANSFERS,
    reports.totals_in_eur: reports_sql.EURO_TOTALS,
    reports.fx_rate_coverage: reports_sql.RATE_COVERAGE,
    reports.off_market_conversions: reports_sql.OFF_MARKET_CONVERSIONS,
    reports.account_net_position: reports_sql.NET_POSITIONS,
    reports.account_ledger: reports_sql.LEDGER,
    reports.top_accounts_by_total: reports_sql.TOP_ACCOUNTS,
    reports.top_counterparties: reports_sql.TOP_PAYEES,
    reports.interbank_net_settlement: reports_sql.NET_SETTLEMENT,
    reports.volume_cube: reports_sql.VOLUME_CUBE,
    reports.bank_volume_anomalies: reports_sql.DAILY_Z_SCORES,
    patterns.structuring_alerts: patterns_sql.STRUCTURING,
    patterns.fan_in_fan_out: patterns_sql.FANS,
    patterns.pass_through_transfers: patterns_sql.PASS_THROUGHS,
    patterns.dormant_reactivation: patterns_sql.REACTIVATIONS,
    patterns.amount_outliers: patterns_sql.OUTSIZED_PAYMENTS,
    patterns.scatter_gather: patterns_sql.SCATTER_GATHERS,
    patterns.time_ordered_cycles: patterns_sql.CYCLES,
    patterns.alert_review_queue: patterns_sql.REVIEW_QUEUE,
    patterns.alert_rule_backtest: patterns_sql.RULE_BACKTEST,
    monitoring.stream_running_totals: monitoring_sql.RUNNING_TOTALS,
    monitoring.stream_account_sessions: monitoring_sql.SESSIONS,
    monitoring.stream_velocity_alerts: monitoring_sql.VELOCITY_ALERTS,
    monitoring.stream_round_trips: monitoring_sql.ROUND_TRIPS,
    monitoring.stream_pass_through_alerts: monitoring_sql.PASS_THROUGH_ALERTS,
    monitoring.stream_watchlist_alerts: monitoring_sql.WATCHLIST_ALERTS,
    monitoring.stream_daily_limit_alerts: monitoring_sql.DAILY_LIMIT_ALERTS,
    monitoring.stream_new_payee_alerts: monitoring_sql.NEW_PAYEE_ALERTS,
    network.trace_laundered_funds: network_sql.REACHED_ACCOUNTS,
    network.similar_payer_accounts: network_sql.SIMILAR_PAYERS,
    learning.transfer_graph_features: learning_sql.GRAPH_FEATURES,
}

STEPS = {
    steps.decode_payload: steps_sql.PAYLOAD_TEXTS,
    steps.json_decode: steps_sql.KNOWN_FIELDS,
    steps.flatten_struct: steps_sql.TEXTS_BY_KEY,
    steps.normalize_names: steps_sql.TEXTS_BY_COLUMN,
    steps.parse_timestamp: steps_sql.PARSED_TIMES,
    steps.cast_bank_id: steps_sql.PARSED_BANKS,
    steps.cast_amount: steps_sql.PARSED_AMOUNTS,
    steps.cast_label: steps_sql.PARSED_LABELS,
    steps.parse_transactions: steps_sql.PARSED_FEED,
    steps.json_encode: steps_sql.ENCODED_LINES,
    steps.sort_by_event_time: steps_sql.SORTED_HISTORY,
    steps.project_flow: steps_sql.LANDED_FLOWS,
    steps.account_key: steps_sql.LANDED_ACCOUNT_KEYS,
    steps.keyed_sum: steps_sql.HISTORY_TOTALS,
    steps.split_account_key: steps_sql.STORED_BANKS,
    steps.parse_total: steps_sql.PARSED_TOTALS,
    steps.preview_rows: steps_sql.TOTALS_PREVIEW,
    steps.window_bounds: steps_sql.TRANSFER_HOURS,
    steps.hourly_pair_count: steps_sql.HOURLY_COUNTS,
    steps.blank_to_null: steps_sql.CLEANED_BATCHES,
    steps.stamp_batch: steps_sql.BATCH_TAGGED_COUNTS,
    steps.expect_not_null: warehouse_sql.NULL_CHECKS,
    steps.expect_column_min: warehouse_sql.MINIMUM_CHECKS,
    steps.flag_null_rows: steps_sql.NULL_FLAGS,
    steps.flag_batch_unsound: steps_sql.BATCH_FLAGS,
    steps.source_message_stream: steps_sql.ARCHIVED_MESSAGES,
    steps.finalized_windows: steps_sql.CLOSED_HOURS,
    steps.skip_empty_batch: steps_sql.CLOSING_BATCHES,
    steps.micro_batch_load: steps_sql.UNWATERMARKED_FACTS,
    steps.watermark_late_data: steps_sql.DROPPED_COUNTS_BY_HOUR,
    steps.checkpoint_resume: ingestion_sql.PARSED_MESSAGES,
    steps.sink_jdbc_append: warehouse_sql.LOADED_FACTS,
}


def parametrize_jobs(jobs):
    return pytest.mark.parametrize(
        ("job", "sql"), jobs.items(), ids=[job.__name__ for job in jobs]
    )


@parametrize_jobs(JOBS)
def test_matches_sql_on_sample_tables(spark, sample_dir, job, sql):
    assert_same_as_sql(job(spark, sample_dir), sql, sample_dir)


@parametrize_jobs(JOBS | STEPS)
@pytest.mark.usefixtures("small_keys_are_busy")
def test_matches_sql_on_edge_cases(spark, awkward_dir, job, sql):
    result = job(spark, awkward_dir).toArrow()
    assert result.num_rows > 0
    assert_same_as_sql(result, sql, awkward_dir)


@parametrize_jobs(JOBS)
def test_matches_sql_on_empty_tables(spark, empty_dir, job, sql):
    assert_same_as_sql(job(spark, empty_dir), sql, empty_dir)


def test_sort_by_event_time_orders_ascending_with_nulls_last(spark, awkward_dir):
    timestamps = (
        steps.sort_by_event_time(spark, awkward_dir).toArrow()["ts"].to_pylist()
    )
    assert timestamps == sorted(filter(None, timestamps)) + [None] * timestamps.count(
        None
    )
