"""Money flow analysis: PageRank, laundering exposure and forward tracing."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, least, lit, when

from wireloom.functions.accounts import has_distinct_accounts
from wireloom.functions.logic import coalesce_zero
from wireloom.graph.network import AccountNetwork, laid_out
from wireloom.operators.skew import SizedTable
from wireloom.runtime.scratch import ScratchTable, materialize, self_cleaning
from wireloom.schema import (
    ACCOUNT_KEY_COLUMNS,
    GRAND_TOTAL_TYPE,
    PAIR_KEY,
    RECEIVER_KEY,
    SENDER_KEY,
)

# Number of iterations run as a single plan between checkpoints. Limits recomputation after an executor is lost.
CHECKPOINT_INTERVAL = 5


@self_cleaning
def page_rank(
    transfers: DataFrame, damping: float = 0.85, passes: int = 20
) -> DataFrame:
    """Compute PageRank over links weighted by transfer count. The scores sum to 1.

    Dangling vertices (accounts with no outgoing transfers) distribute their score across all accounts.
    One virtual vertex represents them: it gets a copy of every link into them and links to every account
    (Ipsen and Selee, "PageRank Computation, with Special Attention to Dangling Nodes", 2007). This avoids
    a global sum in each iteration.
    """
    network = AccountNetwork(transfers.where(has_distinct_accounts()))
    is_dangling = col("n_sent") == 0
    n_vertices, n_dangling, min_id = network.activity.agg(
        count("*"), count_if(is_dangling), F.min("id")
    ).first()
    if not n_vertices:
        return network.named(network.vertices.withColumn("score", lit(0.0)))
    virtual_id = lit(min_id - 1)

    pairs = network.links()
    sent_counts = SizedTable.of(network.activity.select("id", "n_sent"))
    pairs_with_counts = sent_counts.named("src", "n_sent").lookup(
        pairs, ["src"], "inner"
    )
    weight = (damping * col("n_transfers") / col("n_sent")).alias("weight")
    links = pairs_with_counts.select(
        "src", "dst", weight, lit(0.0).alias("constant")
    ).union(
        network.vertices.select(
            virtual_id, "id", lit(damping / n_vertices), lit((1 - damping) / n_vertices)
        )
    )
    links_to_dangling = (
        sent_counts.where(is_dangling)
        .named("dst", "n_sent")
        .lookup(links, ["dst"], "left_semi", pairs)
    )
    links = links.union(links_to_dangling.withColumn("dst", virtual_id))
    initial_scores = network.vertices.withColumn("value", lit(1 / n_vertices)).union(
        transfers.sparkSession.range(0, 1, 1, 1).select(
            virtual_id, lit(n_dangling / n_vertices)
        )
    )
    return network.named(
        _propagate_values(links, initial_scores, passes).toDF("id", "score")
    )


@self_cleaning
def exposure(converted: DataFrame, passes: int = 10) -> DataFrame:
    """Compute the fraction of each account's incoming euros traceable to labelled laundering within ``passes`` hops.

    A labelled transfer is fully tainted; any other transfer inherits its sender's exposure.
    """
    eur = col("received_eur")
    network = AccountNetwork(converted.where(has_distinct_accounts() & (eur > 0)))
    pairs = network.links(
        eur=F.sum(eur), labelled=coalesce_zero(F.sum(when(col("is_laundering"), eur)))
    )
    received_totals = SizedTable.of(
        pairs.groupBy("dst").agg(F.sum("eur").alias("received_eur"))
    )
    links = received_totals.lookup(pairs, ["dst"]).select(
        "src",
        "dst",
        ((col("eur") - col("labelled")).cast("double") / eur).alias("weight"),
        (col("labelled").cast("double") / eur).alias("constant"),
    )
    exposures = _propagate_values(
        links, network.vertices.withColumn("value", lit(0.0)), passes
    )
    receivers = received_totals.rows.withColumnRenamed("dst", "id").join(
        exposures, "id"
    )
    return network.accounts.join(receivers, "id", "left").select(
        *ACCOUNT_KEY_COLUMNS,
        least(coalesce_zero("value"), lit(1.0)).alias("exposure"),
        coalesce_zero(eur).cast(GRAND_TOTAL_TYPE).alias("received_eur"),
    )


@self_cleaning
def trace_forward(transfers: DataFrame, max_hops: int = 5) -> DataFrame:
    """Return accounts reachable from labelled transfers in time order, with minimum hops and earliest arrival.

    Any path that can continue from a later arrival can also continue from the earliest, so one row per
    account covers all paths to it. Only accounts whose arrival time improved are expanded.
    """
    valid_transfers = transfers.where(col("ts").isNotNull() & has_distinct_accounts())
    receiver_columns = [
        col(name).alias(alias) for name, alias in zip(RECEIVER_KEY, ACCOUNT_KEY_COLUMNS)
    ]
    arrival_ts = col("first_reached_ts")
    has_improved = ~arrival_ts.eqNullSafe(col("known_ts"))
    min_aggs = [
        F.min(name).alias(name) for name in ("hops", "first_reached_ts", "known_ts")
    ]
    state = ScratchTable(transfers.sparkSession)
    seeds = (
        valid_transfers.where("is_laundering")
        .groupBy(*receiver_columns)
        .agg(
            lit(1).alias("hops"),
            F.min("ts").alias("first_reached_ts"),
            lit(None).cast("timestamp").alias("known_ts"),
        )
    )
    n_improved = state.save(seeds, count("*"))
    with laid_out(
        materialize(valid_transfers.select(*PAIR_KEY, "ts").distinct()), SENDER_KEY
    ) as adjacency:
        for hops in range(2, max_hops + 1):
            if not n_improved:
                break
            frontier = state.rows.where(has_improved).select(
                *ACCOUNT_KEY_COLUMNS, arrival_ts
            )
            onward_transfers = adjacency.send(frontier).where(col("ts") > arrival_ts)
            arrivals = onward_transfers.select(
                *receiver_columns,
                lit(hops).alias("hops"),
                col("ts").alias("first_reached_ts"),
            )
            candidates = state.rows.withColumn("known_ts", arrival_ts).unionByName(
                arrivals, allowMissingColumns=True
            )
            n_improved = state.save(
                candidates.groupBy(*ACCOUNT_KEY_COLUMNS).agg(*min_aggs),
                count_if(has_improved),
            )
    return state.rows.drop("known_ts")


def _propagate_values(
    links: DataFrame, vertex_values: DataFrame, passes: int
) -> DataFrame:
    """Iteratively set each vertex to the sum of ``constant + weight * source value`` over its incoming links."""
    state = ScratchTable(links.sparkSession)
    incoming_sum = F.sum(
        col("constant") + col("weight") * coalesce_zero("value")
    ).alias("value")
    with laid_out(materialize(links)) as adjacency:
        for iteration in range(1, passes + 1):
            vertex_values = (
                adjacency.send(vertex_values, "left")
                .groupBy(col("dst").alias("id"))
                .agg(incoming_sum)
            )
            if iteration % CHECKPOINT_INTERVAL == 0 or iteration == passes:
                state.save(vertex_values)
                vertex_values = state.rows
    return vertex_values
