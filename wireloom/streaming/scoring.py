"""Score the live stream with a model trained on historical transfers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from wireloom.models.classifier import LaunderingModel
from wireloom.models.features import (
    baseline_features,
    build_baseline_tables,
    transfer_features,
    with_sender_baselines,
)
from wireloom.operators.messages import is_unreadable
from wireloom.runtime.scratch import self_cleaning
from wireloom.schema import PAIR_KEY, TRANSFER_SCHEMA
from wireloom.sinks.tables import AppendTable
from wireloom.streaming.static_tables import StaticLookupTable


def train_live_model(history: DataFrame) -> LaunderingModel:
    """Train a model on features that can be computed from a single message and historical data."""
    return LaunderingModel.train(
        _build_training_data(history),
        {name: col(name) for name in _build_live_features()},
    )


class LiveScorer:
    """Appends a score for each message in a batch. The score is null if no field could be parsed."""

    def __init__(self, model: LaunderingModel, history: DataFrame, scores_path: str):
        self._model = model
        self._habits = [
            StaticLookupTable(table, key)
            for key, table in build_baseline_tables(history).items()
        ]
        schema = f"msg_offset bigint, {TRANSFER_SCHEMA}, score double"
        self.scores = AppendTable(history.sparkSession, scores_path, schema)

    def take(self, batch: DataFrame, batch_id: int) -> None:
        enriched = batch
        for baseline_table in self._habits:
            enriched = baseline_table.lookup(enriched)
        scored = self._model.score(enriched, _build_live_features())
        self.scores.append(
            scored.withColumn("score", when(~is_unreadable(), col("score"))), batch_id
        )


@self_cleaning
def _build_training_data(history: DataFrame) -> DataFrame:
    """Build labels and features from historical transfers.

    Amount and currency columns are dropped before the shuffle, and account columns before the result is stored.
    """
    transfer_exprs = transfer_features()
    baseline_exprs = baseline_features()
    source_cols = ("payment_format", "is_laundering")
    enriched = with_sender_baselines(
        history.withColumns(transfer_exprs).select(
            "ts", *PAIR_KEY, *source_cols, *transfer_exprs
        )
    )
    return (
        enriched.dropna(subset="is_laundering")
        .withColumns(baseline_exprs)
        .select(*source_cols, *transfer_exprs, *baseline_exprs)
    )


def _build_live_features() -> dict[str, Column]:
    return {**transfer_features(), **baseline_features()}
