"""Community detection: find groups of accounts that transact mostly with each other.

Label propagation finds many small, dense communities. Adjacent communities are then merged until the
modularity gain falls below a threshold. Every choice is based on account order or a hash, so the
result is deterministic.
"""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when, xxhash64

from wireloom.functions.accounts import has_distinct_accounts
from wireloom.functions.logic import coalesce_zero
from wireloom.graph.network import AccountNetwork, laid_out
from wireloom.operators.ordered import running_totals_in_ranges
from wireloom.operators.skew import SizedTable
from wireloom.runtime.scratch import ScratchTable, materialize, self_cleaning
from wireloom.schema import ACCOUNT_KEY_COLUMNS


@self_cleaning
def communities(
    transfers: DataFrame, votes: int = 5, least_gain: float = 0.01
) -> DataFrame:
    """Return each account that has a neighbour, with its community's lowest account key and size."""
    network = AccountNetwork(transfers.where(has_distinct_accounts()))
    neighbours = network.neighbours()
    initial_labels = running_totals_in_ranges(
        network.accounts, [], ACCOUNT_KEY_COLUMNS, group=lit(1)
    ).select("id", "group")
    labels = _merge_groups(
        _propagate_labels(materialize(initial_labels), neighbours, votes),
        neighbours,
        least_gain,
    )
    degrees = neighbours.groupBy(col("src").alias("id")).agg(
        F.count("*").alias("n_neighbours")
    )
    return network.named_groups(labels.join(degrees, "id"), "community_size")


def _propagate_labels(
    labels: DataFrame, neighbours: DataFrame, votes: int
) -> SizedTable:
    """Run ``votes`` iterations of synchronous label propagation.

    Each vertex takes the most frequent label among itself and its neighbours. Ties go to the lowest label.
    """
    links_with_self_loops = neighbours.union(labels.select("id", "id"))
    with laid_out(links_with_self_loops) as adjacency:
        for _ in range(votes):
            label_counts = (
                adjacency.send(labels).groupBy(col("dst").alias("id"), "group").count()
            )
            labels = label_counts.groupBy("id").agg(
                F.min(struct(-col("count"), "group"))["group"].alias("group")
            )
        return SizedTable.of(labels)


def _merge_groups(
    labels: SizedTable, neighbours: DataFrame, least_gain: float
) -> DataFrame:
    """Merge communities by repeatedly coarsening the graph. A step that does not improve modularity is discarded."""
    community_links = _coarsen_graph(neighbours.withColumn("weight", lit(1)), labels)
    volumes, total_volume, modularity = _compute_modularity_stats(community_links)
    label_mapping = volumes.select("id", col("id").alias("group"))
    for iteration in count() if total_volume else ():
        moves = SizedTable.of(
            _find_best_moves(
                community_links,
                SizedTable.of(volumes.select("id", "volume")),
                total_volume,
                iteration,
            )
        )
        community_links = _coarsen_graph(community_links, moves)
        volumes, _, new_modularity = _compute_modularity_stats(community_links)
        if new_modularity > modularity:
            label_mapping = _relabel(label_mapping, "group", moves)
        if new_modularity < modularity + least_gain:
            break
        modularity = new_modularity
    return _relabel(labels.rows, "group", SizedTable.of(label_mapping))


def _find_best_moves(
    community_links: DataFrame, volumes: SizedTable, total_volume: int, iteration: int
) -> DataFrame:
    """Select the merge target with the highest positive modularity gain for each movable community.

    A hash marks about half of the communities as fixed targets, and only the others can move.
    """

    def is_fixed(community_column: str) -> Column:
        return xxhash64(community_column, lit(iteration)) >= 0

    candidates = community_links.where(~is_fixed("src") & is_fixed("dst"))
    for endpoint in ("src", "dst"):
        candidates = volumes.named(endpoint, f"{endpoint}_volume").lookup(
            candidates, [endpoint], "inner", community_links
        )
    gain = col("weight") - col("src_volume") / total_volume * col("dst_volume")
    best_target = F.max(struct(gain, "dst"))["dst"]
    return (
        candidates.where(gain > 0)
        .groupBy(col("src").alias("id"))
        .agg(best_target.alias("group"))
    )


def _coarsen_graph(links: DataFrame, label_mapping: SizedTable) -> DataFrame:
    relabelled = _relabel(
        _relabel(links, "src", label_mapping), "dst", label_mapping, links
    )
    return materialize(
        relabelled.groupBy("src", "dst").agg(F.sum("weight").alias("weight"))
    )


def _relabel(
    df: DataFrame,
    column: str,
    label_mapping: SizedTable,
    origin: DataFrame | None = None,
) -> DataFrame:
    joined = label_mapping.named(column, "_moved").lookup(df, [column], origin=origin)
    return joined.withColumn(column, coalesce("_moved", column)).drop("_moved")


def _compute_modularity_stats(
    community_links: DataFrame,
) -> tuple[DataFrame, int, float]:
    """Return each community's volume (sum of degrees), the total volume and the modularity."""
    internal_weight = coalesce_zero(
        F.sum(when(col("src") == col("dst"), col("weight")))
    )
    volumes = community_links.groupBy(col("src").alias("id")).agg(
        F.sum("weight").alias("volume"), internal_weight.alias("inside")
    )
    volume = col("volume").cast("decimal(18,0)")
    state = ScratchTable(community_links.sparkSession)
    total_volume, total_internal_weight, sum_of_squares = state.save(
        volumes, struct(F.sum("volume"), F.sum("inside"), F.sum(volume * volume))
    )
    return (
        state.rows,
        total_volume,
        (
            total_internal_weight / total_volume - int(sum_of_squares) / total_volume**2
            if total_volume
            else 0.0
        ),
    )
