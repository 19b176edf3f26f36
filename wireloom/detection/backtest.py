"""Backtesting of alert rules against the laundering labels."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count_if, inline, lit, struct, try_divide

from wireloom.functions.logic import any_of
from wireloom.operators.sides import explode_account_sides
from wireloom.schema import ACCOUNT_KEY_COLUMNS

ANY_RULE = "any"


def confusion_by_rule(
    transfers: DataFrame, alerts: Mapping[str, DataFrame]
) -> DataFrame:
    """Compute the account-level confusion matrix, precision and recall per rule and for all rules combined.

    ``alerts`` maps each rule name to the ``bank`` and ``account`` of its alerts. An account is
    positive if it sends or receives a transfer labelled as laundering.
    """
    labels_and_alerts = (
        explode_account_sides(transfers, "is_laundering")
        .drop("direction")
        .withColumn("rule", lit(None))
    )
    for name, accounts in alerts.items():
        rule_alerts = accounts.select(*ACCOUNT_KEY_COLUMNS).withColumn(
            "rule", lit(name)
        )
        labels_and_alerts = labels_and_alerts.unionByName(
            rule_alerts, allowMissingColumns=True
        )
    accounts = labels_and_alerts.groupBy(*ACCOUNT_KEY_COLUMNS).agg(
        (count_if("is_laundering") > 0).alias("is_positive"),
        *((count_if(col("rule") == name) > 0).alias(name) for name in alerts),
    )
    predictions = {
        **{name: col(name) for name in alerts},
        ANY_RULE: any_of(col(name) for name in alerts),
    }
    metrics = array(
        *(
            _confusion_metrics(name, is_alerted, col("is_positive"))
            for name, is_alerted in predictions.items()
        )
    )
    return accounts.agg(metrics.alias("rows")).select(inline("rows"))


def _confusion_metrics(
    rule_name: str, is_alerted: Column, is_positive: Column
) -> Column:
    true_positives = count_if(is_alerted & is_positive)
    return struct(
        lit(rule_name).alias("rule_name"),
        true_positives.alias("true_positives"),
        count_if(is_alerted & ~is_positive).alias("false_positives"),
        count_if(~is_alerted & is_positive).alias("false_negatives"),
        count_if(~is_alerted & ~is_positive).alias("true_negatives"),
        try_divide(true_positives, count_if(is_alerted)).alias("alert_precision"),
        try_divide(true_positives, count_if(is_positive)).alias("alert_recall"),
    )
