"""Unsupervised models of account behaviour."""

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    covar_pop,
    lit,
    log1p,
    sqrt,
    when,
)

from wireloom.functions.accounts import has_distinct_accounts
from wireloom.functions.logic import coalesce_zero
from wireloom.operators.currency import EURO_VALUES
from wireloom.operators.sides import explode_sides, is_sent, sum_received, sum_sent
from wireloom.runtime.scratch import materialize
from wireloom.schema import ACCOUNT_KEY_COLUMNS, GRAND_TOTAL_TYPE, PAIR_KEY

FEATURES = ("n_sent", "n_received", "n_payees", "n_payers", "paid_eur", "received_eur")
# A variance below this is rounding noise on a constant feature.
MIN_VARIANCE = 1e-24


def build_account_profiles(eur_transfers: DataFrame) -> DataFrame:
    """Materialize each account's transfer counts, distinct counterparty counts and euro totals, sent and received."""
    pair_totals = (
        eur_transfers.where(has_distinct_accounts())
        .groupBy(*PAIR_KEY)
        .agg(
            count("*").alias("n"),
            *(F.sum(when(col(name) > 0, col(name))).alias(name) for name in EURO_VALUES)
        )
    )
    profiles = (
        explode_sides(pair_totals, "n", eur=EURO_VALUES)
        .groupBy(*ACCOUNT_KEY_COLUMNS)
        .agg(
            coalesce_zero(sum_sent("n")).alias("n_sent"),
            coalesce_zero(sum_received("n")).alias("n_received"),
            count_if(is_sent()).alias("n_payees"),
            count_if(~is_sent()).alias("n_payers"),
            coalesce_zero(sum_sent("eur")).cast(GRAND_TOTAL_TYPE).alias("paid_eur"),
            coalesce_zero(sum_received("eur"))
            .cast(GRAND_TOTAL_TYPE)
            .alias("received_eur"),
        )
    )
    return materialize(profiles)


def assign_segments(profiles: DataFrame, k: int = 8, seed: int = 7) -> DataFrame:
    """Add ``segment``, an account's k-means cluster over its standardised log-transformed features."""
    mean, covariance = _compute_mean_and_covariance(profiles)
    scales = [
        float(variance) ** -0.5 if variance > MIN_VARIANCE else 0.0
        for variance in covariance.diagonal()
    ]
    if not any(scales):
        return profiles.withColumn("segment", lit(0))
    scaled_features = array(
        *(value * scale for value, scale in zip(_centre_log_features(mean), scales))
    )
    features_df = profiles.withColumn("features", array_to_vector(scaled_features))
    model = KMeans(k=k, seed=seed, maxIter=50, tol=0.01, predictionCol="segment").fit(
        features_df
    )
    return model.transform(features_df).drop("features")


def compute_anomaly_scores(profiles: DataFrame, ridge: float = 0.001) -> DataFrame:
    """Compute each account's Mahalanobis distance from the mean. ``ridge`` keeps the covariance invertible."""
    mean, covariance = _compute_mean_and_covariance(profiles)
    whitening_matrix = np.linalg.inv(
        np.linalg.cholesky(covariance + ridge * np.eye(len(FEATURES)))
    )
    centred_df = profiles.withColumns(dict(zip(FEATURES, _centre_log_features(mean))))
    whitened_cols = [
        sum(col(name) * float(weight) for name, weight in zip(FEATURES, row))
        for row in whitening_matrix
    ]
    return centred_df.select(
        *ACCOUNT_KEY_COLUMNS,
        sqrt(sum(column**2 for column in whitened_cols)).alias("score")
    )


def _centre_log_features(mean: np.ndarray) -> list[Column]:
    return [
        log1p(name) - float(feature_mean) for name, feature_mean in zip(FEATURES, mean)
    ]


def _compute_mean_and_covariance(profiles: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Compute the mean and population covariance of the log-transformed features in a single pass."""
    log_features = profiles.select(*(log1p(name).alias(name) for name in FEATURES))
    upper_indices = np.triu_indices(len(FEATURES))
    means, upper_covariances = log_features.agg(
        array(*(coalesce_zero(avg(name)) for name in FEATURES)),
        array(
            *(
                coalesce_zero(covar_pop(FEATURES[i], FEATURES[j]))
                for i, j in zip(*upper_indices)
            )
        ),
    ).first()
    covariance = np.zeros((len(FEATURES), len(FEATURES)))
    covariance[upper_indices] = covariance.T[upper_indices] = upper_covariances
    return np.array(means), covariance
