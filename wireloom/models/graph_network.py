"""A message-passing neural network on the directed multigraph of transfers.

Every transfer is an edge with a hidden state. In each layer, every account aggregates the states of
its incoming and outgoing edges separately over a sliding time window. An edge then computes its new
state from its own features and the four aggregates at its two endpoints. After ``n`` layers its
score reflects transfers up to ``n`` hops upstream and downstream.

Training is layer-wise, with each layer fitted to the labels (You et al., "L2-GCN", 2020). Messages
are therefore shuffled once per layer rather than once per gradient step, with no neighbour sampling.

Each account is assigned to a graph partition. An edge is shuffled once, to the partition of one endpoint.
Each layer then only sends the edge's state to the other endpoint and fetches that endpoint's aggregates.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import MultilayerPerceptronClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    get,
    lit,
    log1p,
    monotonically_increasing_id,
    spark_partition_id,
    tanh,
    unix_micros,
    when,
    xxhash64,
)

from wireloom.functions.accounts import has_both_accounts
from wireloom.functions.logic import explode_records, coalesce_zero
from wireloom.functions.times import DAY, HOUR, period_number
from wireloom.graph.parts import GraphPartitioner, in_parts
from wireloom.models.classifier import ROUNDING_DIGITS, format_risks
from wireloom.models.features import log_amount, transfer_features
from wireloom.operators.skew import find_hot_keys, sized_lookup, repartition_small_input
from wireloom.runtime.scratch import materialize, materialize_parts
from wireloom.runtime.session import changed_settings, get_small_task_settings
from wireloom.schema import RECEIVER_KEY, SENDER_KEY, TRANSFER_COLUMNS

ENDPOINTS = {"src": SENDER_KEY, "dst": RECEIVER_KEY}
PASSTHROUGH_COLUMNS = (*TRANSFER_COLUMNS, "is_training")
# Spark's MLP weights a task's final partial block like a full one, which visibly affects scores on small graphs.
# Graphs with up to this many edges are therefore trained in input order, regardless of graph partitioning.
SMALL_GRAPH_EDGES = 250_000
# Each layer's query plan embeds the previous one several times, so materialize the edges after this many layers.
LAYERS_PER_PLAN = 2


@dataclass(frozen=True)
class ContextWindow:
    """An edge's aggregation window: time slots of length ``slot``, at offsets ``first`` to ``last`` from its own."""

    slot: int
    first: int
    last: int


BIDIRECTIONAL = ContextWindow(6 * HOUR, -1, 1)
CAUSAL = ContextWindow(HOUR, -12, -1)


@dataclass(frozen=True)
class _Trainer:
    """Fits individual layers. If ``n_splits`` is set, examples are first restored to their input partitions."""

    width: int
    steps: int
    seed: int
    n_splits: int | None

    @property
    def state(self) -> list[str]:
        """Column names of the edge state: the score, followed by the hidden units."""
        return ["score", *_numbered_names("unit", self.width)]

    def with_new_state(self, edges: DataFrame, input_cols: Sequence[str]) -> DataFrame:
        """Fit one layer and update the ``state`` columns of each edge."""
        width = self.width
        labelled = edges.where("is_training").dropna(subset="is_laundering")
        if self.n_splits:
            labelled = labelled.repartitionById(
                self.n_splits, "split"
            ).sortWithinPartitions("edge")
        features = array_to_vector(array(*input_cols))
        label = col("is_laundering").cast("int")
        layer_sizes = [len(input_cols), width, 2]
        estimator = MultilayerPerceptronClassifier(
            layers=layer_sizes, maxIter=self.steps, blockSize=1024, seed=self.seed
        )
        model = estimator.fit(
            labelled.select(features.alias("features"), label.alias("label"))
        )
        param_sizes = [len(input_cols) * width, width, width * 2]
        hidden, hidden_bias, head, head_bias = np.split(
            model.weights.toArray().round(ROUNDING_DIGITS), np.cumsum(param_sizes)
        )

        # Spark's model does not expose hidden activations, so recompute the forward pass here.
        activations = dict(
            zip(self.state[1:], map(_sigmoid, _affine(input_cols, hidden, hidden_bias)))
        )
        negative_logit, positive_logit = _affine(list(activations), head, head_bias)
        state = zip(
            self.state,
            [_sigmoid(positive_logit - negative_logit), *map(col, activations)],
        )
        return edges.withColumns(activations).withColumns(
            {name: value.cast("float") for name, value in state}
        )


def score_edges(
    transfers: DataFrame,
    is_training: Column,
    context: ContextWindow = BIDIRECTIONAL,
    layers: int = 2,
    width: int = 4,
    steps: int = 25,
    seed: int = 7,
) -> DataFrame:
    """Score every transfer with a timestamp and both accounts, using only labels where ``is_training`` is true.

    ``transfers`` is read more than once.
    """
    spark = transfers.sparkSession
    with changed_settings(spark, get_small_task_settings(spark)):
        valid_transfers = transfers.where(col("ts").isNotNull() & has_both_accounts())
        edges = repartition_small_input(valid_transfers, ["ts"]).withColumn(
            "is_training", is_training
        )
        n_edges = valid_transfers.count()
        with in_parts(spark, n_edges) as partitioner:
            trainer = _Trainer(
                width,
                steps,
                seed,
                edges.rdd.getNumPartitions() if n_edges <= SMALL_GRAPH_EDGES else None,
            )
            return materialize_parts(
                spark,
                1,
                lambda _: _train_and_score(
                    edges, partitioner, context, layers, trainer
                ),
            )


def _train_and_score(
    transfers: DataFrame,
    partitioner: GraphPartitioner,
    context: ContextWindow,
    layers: int,
    trainer: _Trainer,
) -> DataFrame:
    risks, n_labels, _ = format_risks(
        transfers.where("is_training").dropna(subset="is_laundering")
    )
    if not n_labels:
        return transfers.select(*PASSTHROUGH_COLUMNS, lit(0.0).alias("score"))

    edges, feature_cols = _with_edge_features(transfers, risks, partitioner, context)
    if not trainer.n_splits:
        edges = edges.drop("split", "edge")
    edges = trainer.with_new_state(partitioner.keep("edges", edges), feature_cols)
    for layer in range(layers):
        if layer and layer % LAYERS_PER_PLAN == 0:
            edges = partitioner.placed(materialize(edges))
        edges, neighbour_cols = _with_neighbour_aggregates(
            partitioner.keep("edges", edges), trainer.state, partitioner, context
        )
        edges = trainer.with_new_state(
            edges, [*feature_cols, *trainer.state, *neighbour_cols]
        ).drop(*neighbour_cols)
    return edges.select(*PASSTHROUGH_COLUMNS, col("score").cast("double"))


def _with_edge_features(
    transfers: DataFrame,
    risks: DataFrame,
    partitioner: GraphPartitioner,
    context: ContextWindow,
) -> tuple[DataFrame, list[str]]:
    """Return the partitioned edges and their edge-level feature names. Log amounts are centred per currency.

    Edges are partitioned by sender, or by receiver if the sender is a hub. Hub-to-hub edges are spread over all partitions.
    """
    log_paid = log_amount(col("amount_paid"))
    currency_means = (
        transfers.where("is_training")
        .groupBy("payment_currency")
        .agg(avg(log_paid).alias("usual_size"))
    )
    base_edges = transfers.select(
        *PASSTHROUGH_COLUMNS,
        *(
            xxhash64(*account_key).alias(endpoint)
            for endpoint, account_key in ENDPOINTS.items()
        ),
        period_number(unix_micros("ts"), context.slot).alias("slot"),
    )
    from_hub = find_hot_keys(base_edges, ["src"]).matches("src")
    hot_payees = find_hot_keys(base_edges.where(from_hub), ["dst"])
    between_hubs = from_hub & hot_payees.matches("dst")

    edges = base_edges.withColumns(
        {"split": spark_partition_id(), "edge": monotonically_increasing_id()}
    )
    edges = sized_lookup(
        sized_lookup(edges, currency_means, ["payment_currency"]),
        risks,
        ["payment_format"],
    )
    pair_history = _pair_history_feature([*ENDPOINTS, "part"], lit(1), context)
    if hot_payees:
        join_key = [*ENDPOINTS, "slot"]
        hub_pairs = base_edges.where(between_hubs).groupBy(*join_key).count()
        hub_pairs = hub_pairs.select(
            *join_key,
            _pair_history_feature([*ENDPOINTS], col("count"), context).alias(
                "acquaintance"
            ),
        )
        hub_edges = sized_lookup(edges.where(between_hubs), hub_pairs, join_key)
        edges = edges.where(~between_hubs).unionByName(
            hub_edges, allowMissingColumns=True
        )
        pair_history = coalesce("acquaintance", pair_history)

    row_hash = xxhash64(*TRANSFER_COLUMNS, "split")
    partition_key = (
        when(between_hubs, row_hash).when(from_hub, col("dst")).otherwise(col("src"))
    )
    # Hashes do not compress, so recomputing them is cheaper than shuffling them.
    partitioned = partitioner.placed(
        edges.withColumn("part", partitioner.home(partition_key)).drop(*ENDPOINTS)
    )
    partitioned = partitioned.withColumns(
        {
            endpoint: xxhash64(*account_key)
            for endpoint, account_key in ENDPOINTS.items()
        }
    )
    partitioned = partitioned.withColumns(
        {"size": log_paid - col("usual_size"), "acquaintance": pair_history}
    )
    features = [
        *transfer_features().values(),
        col("format_risk"),
        get("acquaintance", 0),
        get("acquaintance", 1),
    ]
    feature_cols = _numbered_names("own", len(features))
    edges = partitioned.withColumns(dict(zip(feature_cols, map(_to_float, features))))
    return (
        edges.select(*base_edges.columns, "part", "split", "edge", *feature_cols),
        feature_cols,
    )


def _pair_history_feature(
    pair_key: Sequence[str], count: Column, context: ContextWindow
) -> Column:
    """Return an account pair's inverse transfer count and log time span. Each row represents ``count`` transfers."""
    frame_end = context.last if context.last < 0 else Window.unboundedFollowing
    window = (
        Window.partitionBy(*pair_key)
        .orderBy("slot")
        .rangeBetween(Window.unboundedPreceding, frame_end)
    )
    span_days = (
        (F.max("slot").over(window) - F.min("slot").over(window)) * context.slot / DAY
    )
    return _to_float_array(
        [
            1 / (coalesce_zero(F.sum(count).over(window)) + int(context.last < 0)),
            log1p(span_days),
        ]
    )


def _with_neighbour_aggregates(
    edges: DataFrame,
    state_cols: Sequence[str],
    partitioner: GraphPartitioner,
    context: ContextWindow,
) -> tuple[DataFrame, list[str]]:
    """Return the edges joined to both endpoints' aggregates, and the names of the added columns.

    Sums are pre-aggregated per partition, so a hub's partition receives one row per source partition and slot.
    """
    messages = edges.select(
        "part",
        "slot",
        *state_cols,
        explode_records(
            {"account": endpoint, "end": lit(endpoint)} for endpoint in ENDPOINTS
        ),
    )
    sums = [
        F.sum(when(col("end") == endpoint, col(name)))
        for endpoint in ENDPOINTS
        for name in state_cols
    ]
    # Shuffle each sum as a float plus its rounding error. The error is 0 for a single state, which compresses well.
    packed = _to_float_array([*sums, *(total - total.cast("float") for total in sums)])
    partial_sums = messages.groupBy("account", "slot", "part").agg(packed.alias("sums"))
    colocated_sums = partitioner.swapped(
        partial_sums.withColumn("peer", partitioner.home("account"))
    )

    window = (
        Window.partitionBy("account", "part")
        .orderBy("slot")
        .rangeBetween(context.first, context.last)
    )
    unpacked = (
        get("sums", i).cast("double") + get("sums", len(sums) + i)
        for i in range(len(sums))
    )
    log_sums = _to_float_array(
        log1p(F.sum(partial_sum).over(window)) for partial_sum in unpacked
    )
    aggregates = partitioner.swapped(
        colocated_sums.select("account", "slot", "part", "peer", log_sums.alias("pool"))
    )
    values = (
        get("pool", i).alias(name)
        for i, name in enumerate(_numbered_names("pool", len(sums)))
    )
    aggregates = partitioner.keep(
        "pools", aggregates.select("account", "slot", "part", *values)
    )
    neighbour_cols = []
    for endpoint in ENDPOINTS:
        join_key = [endpoint, "slot", "part"]
        names = _numbered_names(f"at_{endpoint}", len(sums))
        edges = edges.join(
            aggregates.toDF(*join_key, *names).hint("merge"), join_key, "left"
        )
        neighbour_cols += names
    return edges, neighbour_cols


def _affine(
    input_cols: Sequence[str], weights: np.ndarray, biases: np.ndarray
) -> list[Column]:
    values = [col(name) for name in input_cols]
    unit_params = zip(weights.reshape(len(values), -1).T.tolist(), biases.tolist())
    return [
        sum(value * weight for value, weight in zip(values, unit_weights)) + bias
        for unit_weights, bias in unit_params
    ]


def _sigmoid(x: Column) -> Column:
    return 0.5 + 0.5 * tanh(x / 2)


def _numbered_names(prefix: str, count: int) -> list[str]:
    return [f"{prefix}_{i}" for i in range(count)]


def _to_float(value: Column) -> Column:
    return coalesce_zero(value.cast("double")).cast("float")


def _to_float_array(values: Iterable[Column]) -> Column:
    return array(*map(_to_float, values))
