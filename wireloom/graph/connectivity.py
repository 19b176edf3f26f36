"""Connected components, strongly connected components and k-core. All run until convergence."""

from collections.abc import Mapping, Sequence
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, least, lit, struct, when

from wireloom.functions.logic import all_of, any_of, explode_records
from wireloom.graph.network import add_reverse_links, laid_out
from wireloom.operators.skew import SizedTable
from wireloom.runtime.scratch import (
    ScratchTable,
    materialize,
    create_empty_df,
    self_cleaning,
)

MIN_ID = -(2**63)
# Most account networks converge within this many passes, so earlier pointer jumping is not worth the extra joins.
PASSES_BEFORE_POINTER_JUMPING = 10


def connected_components(
    vertices: DataFrame, links: DataFrame, hub: int | None = None
) -> DataFrame:
    """Return each vertex ``id`` with its weakly connected component as ``group``.

    Passing a high-degree vertex as ``hub`` speeds up convergence, since its label propagates from the centre.
    """
    return _propagate_from_hub(hub, vertices, links, {"group": lit(True)})


@self_cleaning
def strong_components(links: DataFrame) -> DataFrame:
    """Return ``id`` and strongly connected component ``group`` for all vertices on a cycle, plus some singletons.

    Each vertex is labelled with the minimum id that can reach it and the minimum id it can reach. If the
    two match, it belongs to that id's component. Vertices that differ in either label cannot share a
    component, so the links between them are dropped and the search repeats on the remaining subgraph.
    """
    components = create_empty_df(links.sparkSession, "id bigint, group bigint")
    label_pair = struct("upstream", "downstream").alias("labels")
    while (labels := _bidirectional_min_labels(links)) is not None:
        is_resolved = col("upstream") == col("downstream")
        components = components.union(
            labels.where(is_resolved).select("id", "upstream")
        )
        unresolved = SizedTable.of(labels.where(~is_resolved).select("id", label_pair))
        labelled_links = _join_endpoint_values(links, unresolved, "labels")
        links = materialize(
            labelled_links.where(col("src_labels") == col("dst_labels")).select(
                "src", "dst"
            )
        )
    return components


def find_k_core(neighbours: DataFrame, k: int = 5) -> DataFrame:
    """Return the vertices of the k-core, with their degree in the core and in the full graph.

    Vertices with degree below ``k`` are pruned iteratively, following only the links of those just removed.
    """
    is_below_k = col("core_neighbours") < k
    degree_aggs = [
        F.sum(name).alias(name) for name in ("core_neighbours", "all_neighbours")
    ]
    degrees = neighbours.groupBy(col("src").alias("id")).count()
    state = ScratchTable(neighbours.sparkSession)
    n_below_k = state.save(
        degrees.select(
            "id",
            col("count").alias("core_neighbours"),
            col("count").alias("all_neighbours"),
        ),
        count_if(is_below_k),
    )
    with laid_out(neighbours) as adjacency:
        while n_below_k:
            decrements = adjacency.send(
                state.rows.where(is_below_k).select("id")
            ).select("dst", lit(-1), lit(0))
            updated_degrees = (
                state.rows.where(~is_below_k)
                .union(decrements)
                .groupBy("id")
                .agg(*degree_aggs)
            )
            n_below_k = state.save(
                updated_degrees.where(col("all_neighbours") > 0), count_if(is_below_k)
            )
    return state.rows


def _bidirectional_min_labels(links: DataFrame) -> DataFrame | None:
    """Compute ``upstream`` and ``downstream`` labels for vertices with both incoming and outgoing links.

    Return None if there are no such vertices.
    """
    degree = least(count_if("is_forward"), count_if(~col("is_forward"))).alias("degree")
    cycle_candidates = SizedTable.of(
        add_reverse_links(links)
        .groupBy(col("src").alias("id"))
        .agg(degree)
        .where(col("degree") > 0)
    )
    hub = cycle_candidates.rows.orderBy(desc("degree"), "id").first()
    if hub is None:
        return None
    subgraph_links = materialize(
        _join_endpoint_values(links, cycle_candidates, "degree").select("src", "dst")
    )
    channels = {"upstream": col("is_forward"), "downstream": ~col("is_forward")}
    return _propagate_from_hub(
        hub["id"], cycle_candidates.rows, subgraph_links, channels
    )


def _join_endpoint_values(
    links: DataFrame, vertex_values: SizedTable, suffix: str
) -> DataFrame:
    """Inner join vertex values to both endpoints of each link, as ``src_<suffix>`` and ``dst_<suffix>``."""
    joined = links
    for endpoint in ("src", "dst"):
        joined = vertex_values.named(endpoint, f"{endpoint}_{suffix}").lookup(
            joined, [endpoint], "inner", links
        )
    return joined


def _propagate_from_hub(
    hub: int | None,
    vertices: DataFrame,
    links: DataFrame,
    channels: Mapping[str, Column],
) -> DataFrame:
    """Propagate minimum ids under a reversible XOR mask that maps ``hub`` to the lowest possible id."""
    mask = 0 if hub is None else hub ^ MIN_ID

    def apply_mask(ids: DataFrame) -> DataFrame:
        return ids.select(
            *(col(name).bitwiseXOR(mask).alias(name) for name in ids.columns)
        )

    return apply_mask(
        _propagate_min_ids(
            apply_mask(vertices.select("id")),
            apply_mask(links.select("src", "dst")),
            channels,
        )
    )


def _propagate_min_ids(
    vertices: DataFrame, links: DataFrame, channels: Mapping[str, Column]
) -> DataFrame:
    """For each channel, find the minimum id that can reach each vertex along the channel's allowed directions.

    Labels propagate one hop per iteration, and only from vertices whose label changed. If convergence is
    slow, two optimizations resolve a long chain in a roughly logarithmic number of iterations (Zhang et
    al., "FastSV", 2020): pointer jumping, where a vertex adopts its label's label, and hooking, where it
    sends its new label to the vertex identified by its previous label.
    """
    previous_columns = {name: f"was_{name}" for name in channels}
    has_changed = any_of(
        ~col(name).eqNullSafe(col(previous_columns[name])) for name in channels
    )
    previous_label, *other_previous_labels = map(col, previous_columns.values())
    # If a vertex has the same label on all channels, it and that label's vertex are mutually reachable.
    was_mutually_reachable = all_of(
        label == previous_label for label in other_previous_labels
    )
    message_columns = [
        when(is_allowed, col(name)).alias(name) for name, is_allowed in channels.items()
    ]
    min_aggs = [
        F.min(name).alias(name) for name in (*channels, *previous_columns.values())
    ]

    state = ScratchTable(vertices.sparkSession)
    null_label = lit(None).cast("bigint")
    labels = vertices.withColumns(
        {
            **dict.fromkeys(channels, col("id")),
            **dict.fromkeys(previous_columns.values(), null_label),
        }
    )
    with laid_out(add_reverse_links(links)) as adjacency:
        for iteration in count():
            changed = labels.where(has_changed)
            messages = adjacency.send(changed.select("id", *channels)).select(
                col("dst").alias("id"), *message_columns
            )
            if iteration >= PASSES_BEFORE_POINTER_JUMPING:
                hooking_messages = changed.where(was_mutually_reachable).select(
                    previous_label, *channels
                )
                messages = messages.union(hooking_messages).union(
                    _apply_pointer_jumping(labels, list(channels))
                )
            current_labels = labels.withColumns(
                {previous_columns[name]: col(name) for name in channels}
            )
            updated_labels = (
                current_labels.unionByName(messages, allowMissingColumns=True)
                .groupBy("id")
                .agg(*min_aggs)
            )
            n_changed = state.save(updated_labels, count_if(has_changed))
            labels = state.rows
            if not n_changed:
                return labels.select("id", *channels)


def _apply_pointer_jumping(labels: DataFrame, channels: Sequence[str]) -> DataFrame:
    channel_labels = explode_records(
        {"channel": lit(i), "label": name} for i, name in enumerate(channels)
    )
    pointers = labels.select("id", channel_labels).where(col("label") != col("id"))
    # Exclude the hub's label: it is already the minimum and would skew this join.
    active_pointers = pointers.where(col("label") != MIN_ID)
    jumps = active_pointers.join(
        pointers.toDF("label", "channel", "further"), ["label", "channel"]
    )
    return jumps.select(
        "id", *(when(col("channel") == i, col("further")) for i in range(len(channels)))
    )
