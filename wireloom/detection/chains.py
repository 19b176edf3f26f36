"""Scatter-gather and cycle detection over chains in which each transfer forwards the previous one's funds.

An account with many incoming and outgoing transfers produces a quadratic number of consecutive
transfer pairs. Both searches return complete results without enumerating those pairs, and start by
pruning the large majority of transfers that cannot be part of any chain.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    arrays_overlap,
    bool_or,
    col,
    count,
    desc,
    isnotnull,
    nullif,
    posexplode,
    size,
    struct,
    timestamp_micros,
    unix_micros,
    when,
    xxhash64,
)

from wireloom.detection.following import (
    ENDPOINT_COLUMNS,
    SLOT_DURATION,
    band,
    extend,
    join_final_hop,
    least_onward,
)
from wireloom.detection.rules import PASS_THROUGH_WINDOW, filter_timed_links
from wireloom.functions.times import period_number
from wireloom.graph.network import AccountNetwork
from wireloom.operators.ordered import top_k
from wireloom.operators.skew import (
    BLOOM_FILTER_CAPACITY,
    SizedTable,
    apply_bloom_filter,
    sized_lookup,
)
from wireloom.runtime.scratch import materialize, self_cleaning
from wireloom.schema import PAIR_KEY, RECEIVER_KEY, SENDER_KEY


@self_cleaning
def scatter_gathers(transfers: DataFrame, least: int = 3) -> DataFrame:
    """Find source-target pairs whose funds flow through ``least`` or more distinct intermediary accounts.

    Any such pair must have an intermediary outside the source's ``least - 1`` most active ones (its hubs).
    Candidate pairs are therefore generated from non-hub intermediaries, and hubs are checked only for those pairs.
    """
    network, hops = _steps(_filter_chainable_links(transfers))
    edges = materialize(hops.groupBy("source", "target").count())
    senders = network.activity.where(col("n_sent") > 0).select(
        col("id").alias("target"), "n_sent"
    )
    edges_to_senders = sized_lookup(edges, senders, ["target"], "inner")
    top_edges = materialize(
        top_k(edges_to_senders, ["source"], [desc("n_sent"), "target"], least)
    )
    fan_out_sources = top_edges.where(col("position") == least).select("source")
    hub_edges = top_edges.where(col("position") < least).select(*edges.columns)

    fan_out_hops = sized_lookup(hops, fan_out_sources, ["source"], "left_semi")
    non_hub_hops = SizedTable.of(hub_edges).lookup(
        fan_out_hops, ["source", "target"], "left_anti", hops
    )
    non_hub_routes = materialize(
        _aggregate_routes(
            join_final_hop(
                non_hub_hops, hops, col("a.source") != col("b.target"), latest=True
            )
        )
    )

    candidate_pairs = (
        non_hub_routes.select("source", "target").distinct().toDF("origin", "goal")
    )
    candidate_routes = candidate_pairs.join(
        hub_edges.toDF("origin", "middle", "n_first"), "origin"
    )
    candidate_routes = materialize(
        candidate_routes.join(
            edges.toDF("middle", "goal", "n_second"), ["middle", "goal"]
        )
    )
    hub_routes = _aggregate_routes(_find_two_hop_chains(candidate_routes, hops))

    pairs = (
        non_hub_routes.union(hub_routes)
        .groupBy("source", "target")
        .agg(
            count("*").alias("n_middles"),
            timestamp_micros(F.min("leaves")).alias("first_ts"),
            timestamp_micros(F.max("arrives")).alias("last_ts"),
        )
    )
    matched_pairs = network.named(
        pairs.where(col("n_middles") >= least),
        "target",
        ("target_bank", "target_account"),
    )
    return network.named(matched_pairs, "source", ("source_bank", "source_account"))


@self_cleaning
def cycles(transfers: DataFrame, max_hops: int = 4) -> DataFrame:
    """Find the shortest cycle and its closing time for each account and start time.

    Each cycle is split in two at its origin and at the highest-degree account among the rest. Both halves are
    expanded from that account through accounts of equal or lower degree, then joined on both endpoints.
    """
    network, hops = _steps(
        _filter_cycle_candidates(_filter_chainable_links(transfers), max_hops)
    )
    degree = (col("n_sent") + col("n_received")).alias("weight")
    relay_degrees = SizedTable.of(
        network.activity.where(F.least("n_sent", "n_received") > 0).select("id", degree)
    )
    weighted_hops = hops
    for endpoint in ("source", "target"):
        weighted_hops = relay_degrees.named(endpoint, f"{endpoint}_weight").lookup(
            weighted_hops, [endpoint], "inner", hops
        )
    hops = materialize(weighted_hops)

    left_vertices = array_append("a.via", col("a.source"))
    right_vertices = array_append("b.via", col("b.target"))
    is_simple_path = ~arrays_overlap(left_vertices, right_vertices)
    is_ascending = col("source_weight") <= col("target_weight")
    is_descending = col("target_weight") <= col("source_weight")
    outbound_paths, return_paths = [hops], [hops]
    for _ in range(max_hops - 2):
        outbound_paths.append(
            materialize(
                extend(
                    hops, outbound_paths[-1].where(is_ascending), is_simple_path
                ).distinct()
            )
        )
        return_paths.append(
            materialize(
                extend(
                    return_paths[-1].where(is_descending), hops, is_simple_path
                ).distinct()
            )
        )

    closes_cycle = (
        (col("a.source") == col("b.target"))
        & (size("a.via") + size("b.via") + 2 <= max_hops)
        & ~arrays_overlap("a.via", "b.via")
    )
    all_outbound = reduce(DataFrame.unionByName, outbound_paths)
    closed_paths = join_final_hop(all_outbound, hops, closes_cycle, latest=False)
    if multi_hop_returns := return_paths[1:]:
        closed_paths = closed_paths.union(
            extend(
                all_outbound,
                reduce(DataFrame.unionByName, multi_hop_returns),
                closes_cycle,
            ).select(*ENDPOINT_COLUMNS)
        )
    shortest = F.min(struct((size("via") + 1).alias("hops"), "arrives"))
    shortest_cycles = closed_paths.groupBy(
        "source", timestamp_micros("leaves").alias("start_ts")
    ).agg(
        shortest["hops"].alias("hops"),
        timestamp_micros(shortest["arrives"]).alias("closed_ts"),
    )
    return network.named(shortest_cycles, "source")


def _steps(links: DataFrame) -> tuple[AccountNetwork, DataFrame]:
    """Build the account network from materialized links and convert the links to single-hop chains."""
    network = AccountNetwork(links)
    endpoint_ids = {
        "source": network.id_of(SENDER_KEY),
        "target": network.id_of(RECEIVER_KEY),
    }
    hops = links.withColumns(
        {**endpoint_ids, "arrives": col("leaves"), "via": array().cast("array<bigint>")}
    )
    return network, hops.drop(*PAIR_KEY)


def _filter_chainable_links(transfers: DataFrame) -> DataFrame:
    """Materialize the distinct links that may have a predecessor (``may_follow``) or successor (``may_lead``).

    A cell can connect two links only if an outgoing transfer comes after an incoming one that is at least
    as large. False positives are harmless because they only retain extra links.
    """
    links = filter_timed_links(transfers).select(
        *PAIR_KEY,
        unix_micros("ts").alias("leaves"),
        (col("amount_paid") * 100).cast("bigint").alias("paid"),
        (col("amount_received") * 100).cast("bigint").alias("received"),
        "payment_currency",
        "receiving_currency",
    )
    link_cells = _assign_cells(links)
    event_time = col("leaves")
    is_departure = col("is_departure")
    is_in_order = F.min(when(~is_departure, event_time)) < F.max(
        when(is_departure, event_time)
    )
    is_amount_covered = F.min(when(is_departure, col("paid"))) <= F.max(
        when(~is_departure, col("received"))
    )
    joinable_cells = (
        link_cells.groupBy("cell")
        .agg((is_in_order & is_amount_covered).alias("joins"))
        .where("joins")
        .select("cell")
    )
    joinable_cells = materialize(joinable_cells)
    candidates = apply_bloom_filter(link_cells, joinable_cells, col("cell"))
    if joinable_cells.count() > BLOOM_FILTER_CAPACITY:
        candidates = sized_lookup(candidates, joinable_cells, ["cell"], "left_semi")
    role_flags = bool_or(is_departure).alias("may_follow"), bool_or(
        ~is_departure
    ).alias("may_lead")
    return materialize(candidates.groupBy(*links.columns).agg(*role_flags))


def _filter_cycle_candidates(links: DataFrame, max_hops: int) -> DataFrame:
    """Prune most of the chainable links that cannot be part of a cycle and materialize the rest.

    An interior link of a cycle has both a predecessor and a successor. The first link precedes an interior link
    or a direct repayment, and the last link satisfies the mirror condition. The last link must also pay the
    sender of the first, in the same time bucket or the next.
    """
    may_follow, may_lead, is_departure, cell = map(
        col, ("may_follow", "may_lead", "is_departure", "cell")
    )
    link_cells = _assign_cells(links)
    predecessors = link_cells.where(may_lead & ~is_departure)
    successors = link_cells.where(may_follow & is_departure)
    pair_hash = xxhash64(*SENDER_KEY, *RECEIVER_KEY)
    reverse_hash = xxhash64(*RECEIVER_KEY, *SENDER_KEY)
    time_bucket = period_number(col("leaves"), max_hops * PASS_THROUGH_WINDOW)

    def hash_bucket(account_key: Sequence[str], offset: int = 0) -> Column:
        return xxhash64(*account_key, time_bucket + offset)

    successor_keys = (
        successors.where(may_lead)
        .select(cell)
        .union(links.where(may_follow).select(reverse_hash))
    )
    first_links = materialize(
        apply_bloom_filter(predecessors, successor_keys, cell, pair_hash).select(
            *links.columns
        )
    )
    predecessor_keys = (
        predecessors.where(may_follow)
        .select(cell)
        .union(first_links.select(reverse_hash))
    )
    last_links = apply_bloom_filter(
        successors, predecessor_keys, cell, pair_hash
    ).select(*links.columns)
    last_links = materialize(
        apply_bloom_filter(
            last_links,
            first_links.select(hash_bucket(SENDER_KEY)),
            hash_bucket(RECEIVER_KEY),
            hash_bucket(RECEIVER_KEY, -1),
        )
    )
    first_links = apply_bloom_filter(
        first_links,
        last_links.select(hash_bucket(RECEIVER_KEY)),
        hash_bucket(SENDER_KEY),
        hash_bucket(SENDER_KEY, 1),
    )
    boundary_links = (
        first_links.where(~may_follow).distinct().union(last_links.where(~may_lead))
    )
    return materialize(links.where(may_follow & may_lead).union(boundary_links))


def _assign_cells(links: DataFrame) -> DataFrame:
    """Explode each link into its departure ``cell``, flagged ``is_departure``, and its possible successors' cells.

    A cell is a hash of account, currency, time slot and amount band. A link has up to four successor cells.
    """
    event_time = col("leaves")
    slot = period_number(event_time, SLOT_DURATION)
    cell_columns = {
        "slot": slot,
        "next_slot": nullif(
            period_number(event_time + PASS_THROUGH_WINDOW, SLOT_DURATION), slot
        ),
        "band": band("received"),
        "lower_band": nullif(band(least_onward()), band("received")),
        "paid_band": band("paid"),
        "payer": xxhash64(*SENDER_KEY, "payment_currency"),
        "payee": xxhash64(*RECEIVER_KEY, "receiving_currency"),
    }

    def hash_cell(party_col: str, slot_col: str, band_col: str) -> Column:
        return when(
            isnotnull(slot_col) & isnotnull(band_col),
            xxhash64(party_col, slot_col, band_col),
        )

    successor_cells = (
        hash_cell("payee", slot_col, band_col)
        for slot_col in ("slot", "next_slot")
        for band_col in ("band", "lower_band")
    )
    cells = posexplode(
        array(hash_cell("payer", "slot", "paid_band"), *successor_cells)
    ).alias("place", "cell")
    link_cells = (
        links.withColumns(cell_columns)
        .select(*links.columns, cells)
        .where(isnotnull("cell"))
    )
    return link_cells.withColumn("is_departure", col("place") == 0).drop("place")


def _find_two_hop_chains(candidate_routes: DataFrame, hops: DataFrame) -> DataFrame:
    """Find the two-hop chains for each candidate ``origin``, ``middle`` and ``goal``.

    Only the leg with fewer transfers is replicated per candidate, since the other may connect two hubs.
    """
    first_leg_columns = {"origin": "source", "middle": "target"}
    second_leg_columns = {"middle": "source", "goal": "target"}
    join_keys = ["source", "target"]
    candidate_edges = (
        candidate_routes.select(*first_leg_columns)
        .union(candidate_routes.select(*second_leg_columns))
        .toDF(*join_keys)
        .distinct()
    )
    legs = materialize(sized_lookup(hops, candidate_edges, join_keys, "left_semi"))
    is_first_smaller = col("n_first") <= col("n_second")
    first_legs = legs.join(
        candidate_routes.where(is_first_smaller).withColumnsRenamed(first_leg_columns),
        join_keys,
    )
    second_legs = legs.join(
        candidate_routes.where(~is_first_smaller).withColumnsRenamed(
            second_leg_columns
        ),
        join_keys,
    )
    forward_chains = join_final_hop(
        first_legs, legs, col("a.goal") == col("b.target"), latest=True
    )
    return forward_chains.union(
        join_final_hop(
            legs, second_legs, col("a.source") == col("b.origin"), latest=True
        )
    )


def _aggregate_routes(chains: DataFrame) -> DataFrame:
    """Return the earliest departure and latest arrival per source, intermediary and target."""
    routes = chains.groupBy("source", "via", "target")
    return routes.agg(
        F.min("leaves").alias("leaves"), F.max("arrives").alias("arrives")
    )
