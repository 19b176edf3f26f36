"""Jobs for feature engineering, model training and scoring."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wireloom.models import behaviour, features, forecast, graph_network
from wireloom.models.classifier import LaunderingModel
from wireloom.models.evaluation import (
    compute_quality_metrics,
    compute_threshold_metrics,
    compute_training_cutoff,
)
from wireloom.operators.currency import with_euros
from wireloom.runtime import folders
from wireloom.runtime.scratch import materialize, create_scratch_dir
from wireloom.schema import TRANSFER_COLUMNS
from wireloom.sources import dataset
from wireloom.streaming.job import BACKLOG_SUBSCRIPTION, StreamJob, Subscription
from wireloom.streaming.scoring import LiveScorer, train_live_model


def transfer_graph_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-transfer features for graph models: port numbers, time gaps and rolling counts."""
    return features.compute_graph_features(dataset.transfers(spark, data_dir))


def laundering_classifier(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a laundering classifier on the first 80% of the history and score the remaining holdout set.

    Historical features use only earlier transfers. The model is saved to ``classifier/model`` and its
    holdout metrics to ``classifier/quality``.
    """
    classifier_dir = f"{output_dir or create_scratch_dir(spark)}/classifier"
    feature_exprs = {
        **features.transfer_features(),
        **features.baseline_features(),
        **features.burst_features(),
    }
    examples = materialize(
        features.with_sender_history(
            _load_history_with_size(spark, data_dir).dropna(subset="ts")
        )
    )
    cutoff = compute_training_cutoff(examples)
    model = LaunderingModel.train(examples.where(col("ts") <= cutoff), feature_exprs)
    model.save(f"{classifier_dir}/model")
    holdout = materialize(
        model.score(examples.where(col("ts") > cutoff), feature_exprs).select(
            *TRANSFER_COLUMNS, "score"
        )
    )
    _write_quality_metrics(holdout, f"{classifier_dir}/quality")
    return holdout


def score_threshold_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report alert volume, precision and recall at each classifier score, to help choose an alert threshold."""
    return compute_threshold_metrics(laundering_classifier(spark, data_dir, output_dir))


def stream_score_transfers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    subscription: Subscription = BACKLOG_SUBSCRIPTION,
) -> DataFrame:
    """Score each message of the feed for laundering as it arrives.

    The first run trains on the history and saves ``live_model``; every run loads it. A score depends
    only on the message and the history, so it is unaffected by batch boundaries and restarts.
    """
    job = StreamJob(spark, "scored_transfers", data_dir, output_dir, subscription)
    history = _load_history_with_size(spark, data_dir)
    model_path = job.path("live_model")
    if not folders.exists(spark, model_path):
        train_live_model(history).save(model_path)
    scorer = LiveScorer(LaunderingModel.load(spark, model_path), history, job.path())
    job.for_each_batch(
        features.with_size(job.transfers(), dataset.fx_rates(spark, data_dir)),
        scorer.take,
    )
    return scorer.scores.read()


def laundering_graph_network(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    is_causal: bool = False,
) -> DataFrame:
    """Score transfers with a message-passing graph neural network over the account multigraph.

    Trains on labels from the first 80% of the history (rows flagged ``is_training``) and saves holdout
    metrics to ``graph_network/quality``. By default, scores use the full history, including later
    transfers. If ``is_causal`` is set, they use only earlier transfers, as online inference would require.
    """
    transfers = dataset.transfers(spark, data_dir)
    graph_view = graph_network.CAUSAL if is_causal else graph_network.BIDIRECTIONAL
    scored = graph_network.score_edges(
        transfers, col("ts") <= compute_training_cutoff(transfers), graph_view
    )
    _write_quality_metrics(
        scored.where(~col("is_training")),
        f"{output_dir or create_scratch_dir(spark)}/graph_network/quality",
    )
    return scored


def account_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts into eight segments by sent and received volume and counterparty counts."""
    return behaviour.assign_segments(_load_account_profiles(spark, data_dir))


def account_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an unsupervised anomaly score for each account's behaviour."""
    return behaviour.compute_anomaly_scores(_load_account_profiles(spark, data_dir))


def hourly_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the last week's hourly transfer counts per currency from the preceding weeks."""
    return forecast.forecast_last_week(dataset.transfers(spark, data_dir))


def _load_history_with_size(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.with_size(
        dataset.transfers(spark, data_dir), dataset.fx_rates(spark, data_dir)
    )


def _load_account_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return behaviour.build_account_profiles(
        with_euros(
            dataset.transfers(spark, data_dir), dataset.fx_rates(spark, data_dir)
        )
    )


def _write_quality_metrics(holdout: DataFrame, metrics_dir: str) -> None:
    with folders.replacing(holdout.sparkSession, metrics_dir) as staging_dir:
        compute_quality_metrics(holdout).write.json(staging_dir)
