"""Aggregation of alerts from the account-level detection rules."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, array_sort, collect_set, count, lit, size

from wireloom.detection import rules
from wireloom.schema import ACCOUNT_KEY_COLUMNS, SENDER_KEY


def alerts_by_rule(transfers: DataFrame) -> dict[str, DataFrame]:
    """Return the ``bank``, ``account`` and ``ts`` of each rule's alerts, keyed by rule name."""
    rule_alerts = {
        "structuring_alerts": rules.detect_structuring(transfers).select(
            *SENDER_KEY, "peak_end"
        ),
        "pass_through_transfers": rules.detect_pass_throughs(transfers).select(
            *SENDER_KEY, "ts"
        ),
        "fan_in_fan_out": rules.detect_fan_in_out(transfers).select(
            *ACCOUNT_KEY_COLUMNS, "peak_end"
        ),
        "dormant_reactivation": rules.detect_reactivations(transfers).select(
            *ACCOUNT_KEY_COLUMNS, "wake_ts"
        ),
    }
    return {
        name: alerts.toDF(*ACCOUNT_KEY_COLUMNS, "ts")
        for name, alerts in rule_alerts.items()
    }


def summarize_alerts_by_account(alerts: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per alerted account with its triggered rules, counts, and first and last alert times."""
    all_alerts = reduce(
        DataFrame.union,
        (df.withColumn("rule", lit(name)) for name, df in alerts.items()),
    )
    triggered_rules = array_sort(collect_set("rule"))
    return all_alerts.groupBy(*ACCOUNT_KEY_COLUMNS).agg(
        size(triggered_rules).alias("n_rules"),
        array_join(triggered_rules, ",").alias("rules"),
        count("*").alias("n_alerts"),
        F.min("ts").alias("first_alert_ts"),
        F.max("ts").alias("last_alert_ts"),
    )
