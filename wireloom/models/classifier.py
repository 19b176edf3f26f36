"""A logistic regression that scores transfers for laundering.

A linear model keeps every score explainable to an investigator, trains in a few passes, and applies
as a plain column expression to a batch or a stream.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Self

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    exp,
    lit,
    log,
    struct,
    when,
)

from wireloom.functions.logic import coalesce_zero
from wireloom.operators.skew import lookup
from wireloom.runtime import folders
from wireloom.runtime.scratch import broadcast_if_small

# Pseudocount that smooths a format's laundering rate towards the overall rate, so that rare formats stay neutral.
FORMAT_PRIOR = 50
# Further digits of a weight would only reflect the nondeterministic order in which tasks finish.
ROUNDING_DIGITS = 6


@dataclass(frozen=True)
class LaunderingModel:
    """A weight per feature, and the risk of each payment format, which is one of the features.

    Formats are free text with no bound on their number, so their risks stay in a table.
    """

    intercept: float
    weights: Mapping[str, float]
    format_risks: DataFrame

    @classmethod
    def train(
        cls,
        transfers: DataFrame,
        features: Mapping[str, Column],
        reg_param: float = 0.01,
    ) -> Self:
        """Fit on all labelled rows, with class weights that balance the rare positives against the negatives.

        Null features are imputed as 0. Unless both classes are present, fitting is skipped and all weights are 0.
        """
        labelled_df = transfers.dropna(subset=["is_laundering"])
        risks, n_labelled, n_positive = format_risks(labelled_df)
        if not 0 < n_positive < n_labelled:
            return cls(0.0, {"format_risk": 0.0}, risks)

        inputs = _build_model_inputs(features)
        training_df = lookup(labelled_df, risks, ["payment_format"]).select(
            array_to_vector(array(*inputs.values())).alias("features"),
            col("is_laundering").cast("double").alias("label"),
            when(col("is_laundering"), (n_labelled - n_positive) / n_positive)
            .otherwise(1.0)
            .alias("weight"),
        )
        model = LogisticRegression(
            regParam=reg_param, weightCol="weight", maxIter=30, tol=1e-4
        ).fit(training_df)
        weights = {
            name: round(float(weight), ROUNDING_DIGITS)
            for name, weight in zip(inputs, model.coefficients.toArray())
        }
        return cls(round(model.intercept, ROUNDING_DIGITS), weights, risks)

    def score(self, transfers: DataFrame, features: Mapping[str, Column]) -> DataFrame:
        """Add a ``score`` from 0 to 1 for ranking transfers. Due to class weighting it is not a calibrated probability."""
        inputs = _build_model_inputs(features)
        margin = (
            sum(inputs[name] * weight for name, weight in sorted(self.weights.items()))
            + self.intercept
        )
        enriched_df = lookup(transfers, self.format_risks, ["payment_format"])
        return enriched_df.withColumn("score", 1 / (1 + exp(-margin))).drop(
            "format_risk"
        )

    def save(self, path: str) -> None:
        spark = self.format_risks.sparkSession
        weights = struct(
            *(lit(weight).alias(name) for name, weight in self.weights.items())
        )
        weights_df = spark.range(0, 1, 1, 1).select(
            lit(self.intercept).alias("intercept"), weights.alias("weights")
        )
        with folders.replacing(spark, path) as staging_path:
            self.format_risks.write.parquet(f"{staging_path}/format_risks")
            weights_df.write.json(f"{staging_path}/weights")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        record = (
            spark.read.schema("intercept double, weights map<string, double>")
            .json(f"{path}/weights")
            .first()
        )
        risks = spark.read.schema("payment_format string, format_risk double").parquet(
            f"{path}/format_risks"
        )
        return cls(record["intercept"], record["weights"], risks)


def format_risks(labelled_df: DataFrame) -> tuple[DataFrame, int, int]:
    """Return each format's ``format_risk`` (its log lift), the labelled row count and the positive row count."""
    counts = broadcast_if_small(
        labelled_df.groupBy("payment_format").agg(
            count("*").alias("n"), count_if("is_laundering").alias("n_true")
        )
    )
    n_labelled, n_positive = counts.agg(
        coalesce_zero(F.sum("n")), coalesce_zero(F.sum("n_true"))
    ).first()
    lift = (
        (col("n_true") * (n_labelled / n_positive) + FORMAT_PRIOR)
        / (col("n") + FORMAT_PRIOR)
        if n_positive
        else lit(1)
    )
    return (
        counts.select("payment_format", log(lift).alias("format_risk")),
        n_labelled,
        n_positive,
    )


def _build_model_inputs(features: Mapping[str, Column]) -> dict[str, Column]:
    all_features = {**features, "format_risk": col("format_risk")}
    return {
        name: coalesce_zero(value.cast("double"))
        for name, value in all_features.items()
    }
