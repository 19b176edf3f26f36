"""Test the network jobs against single-machine reference implementations."""

import random
from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, lit, pmod, xxhash64

from tests.support import (
    DataFolder,
    assert_same_as_sql,
    assert_same_rows,
    at,
    rows,
    run_sql,
    make_transfer,
)
from wireloom.graph import connectivity, similarity
from wireloom.graph.network import UniqueIds
from wireloom.plans import network, network_sql
from wireloom.plans.inputs_sql import (
    HISTORY,
    PAIR,
    HAS_DISTINCT_ACCOUNTS,
    explode_account_sides,
    with_euros,
)
from wireloom.runtime.scratch import ScratchTable

pytestmark = pytest.mark.usefixtures("small_keys_are_busy")


class Graph:
    """In-memory graph of the transfers between distinct accounts in a data directory."""

    def __init__(self, data_dir: str):
        self.dir = data_dir
        sql = f"select {PAIR}, received_eur, is_laundering from {with_euros(HISTORY)} where {HAS_DISTINCT_ACCOUNTS}"
        self.transfers = [
            (row[:2], row[2:4], *row[4:]) for row in rows(run_sql(sql, data_dir))
        ]
        self.payees = defaultdict(set)
        self.payers = defaultdict(set)
        self.neighbours = {}
        for sender, receiver, *_ in self.transfers:
            self.payees[sender].add(receiver)
            self.payers[receiver].add(sender)
        for account in {*self.payees, *self.payers}:
            self.neighbours[account] = self.payees[account] | self.payers[account]


@pytest.fixture(scope="module")
def graph(tmp_path_factory) -> Graph:
    """Build a graph with loosely linked dense clusters, a hub on a third of transfers, cycles, chains and bad rows."""
    rng = random.Random(2)
    edges = [
        (f"{g}.{rng.randrange(9)}", f"{g}.{rng.randrange(9)}")
        for g in range(12)
        for _ in range(10 + 4 * g)
    ]
    edges += [(f"{g}.0", f"{g + 1}.1") for g in range(9)] + [
        ("3.2", "HUB"),
        ("ring 3", "2.2"),
        ("8.1", "pair a"),
    ]
    edges += [
        ("HUB", rng.choice([f"client {n}", f"{n % 4}.{n % 9}"])) for n in range(260)
    ]
    edges += [(f"ring {n}", f"ring {(n + 1) % 17}") for n in range(17)] + [
        ("pair a", "pair b"),
        ("pair b", "pair a"),
    ]
    edges += [("alone", "alone"), ("half", None), ("", "half 2"), ("￥", "\U0001f4b6")]
    amounts = [5, 5, 80, 80, 0, -3, None]
    transfers = [
        make_transfer(
            a,
            b,
            rng.choice([n, None]),
            rng.choice(amounts),
            is_laundering=rng.random() < 0.05,
        )
        for n, (a, b) in enumerate(edges)
    ]
    transfers += [
        make_transfer("HUB", "HUB", to_bank=-1),
        make_transfer("HUB", "1.1", from_bank=None),
    ]
    return Graph(DataFolder(tmp_path_factory.mktemp("graph")).add(transfers=transfers))


def find_reachable(start, adjacency) -> set:
    visited, stack = {start}, [start]
    while stack:
        unvisited = adjacency.get(stack.pop(), set()) - visited
        visited |= unvisited
        stack += unvisited
    return visited


def modularity(neighbours, community) -> float:
    total_degree = sum(map(len, neighbours.values()))
    volumes = Counter(
        community[account] for account, others in neighbours.items() for _ in others
    )
    internal = sum(
        community[account] == community[other]
        for account, others in neighbours.items()
        for other in others
    )
    return internal / total_degree - sum(
        (volume / total_degree) ** 2 for volume in volumes.values()
    )


def test_account_components_match_connected_components(spark, graph):
    accounts = rows(
        run_sql(
            f"select distinct bank, account from {explode_account_sides(HISTORY)}",
            graph.dir,
        )
    )
    components = {
        account: find_reachable(account, graph.neighbours) for account in accounts
    }
    expected = [
        (*account, *min(component), len(component))
        for account, component in components.items()
    ]
    assert rows(network.account_components(spark, graph.dir)) == expected


@pytest.mark.usefixtures("no_broadcasts", "either_lookup")
def test_circular_flow_groups_match_strongly_connected_components(spark, graph):
    components = {
        a: find_reachable(a, graph.payees) & find_reachable(a, graph.payers)
        for a in graph.neighbours
    }
    expected = sorted(
        (*account, *min(scc), len(scc))
        for account, scc in components.items()
        if len(scc) > 1
    )
    assert len({row[2:] for row in expected}) > 8
    assert rows(network.circular_flow_groups(spark, graph.dir)) == expected


@pytest.mark.parametrize("shape", ["chain", "ring", "two-way chain"])
def test_components_converge_in_few_passes_on_long_paths(spark, monkeypatch, shape):
    length = 2000
    passes = []
    original_save = ScratchTable.save
    monkeypatch.setattr(
        ScratchTable, "save", lambda *args: passes.append(1) or original_save(*args)
    )
    ids_df = spark.range(length if shape == "ring" else length - 1)
    edges_df = ids_df.select(
        xxhash64("id").alias("src"), xxhash64((col("id") + 1) % length).alias("dst")
    )
    if shape == "chain":
        df = connectivity.connected_components(
            spark.range(length).select(xxhash64("id").alias("id")), edges_df
        )
    else:
        df = connectivity.strong_components(
            edges_df
            if shape == "ring"
            else edges_df.union(edges_df.select("dst", "src"))
        )
    assert rows(df.groupBy("group").count(), "count") == [(length,)]
    assert len(passes) < 40


def test_dense_core_matches_k_core(spark, graph):
    core = set(graph.neighbours)
    while low_degree := {
        account for account in core if len(graph.neighbours[account] & core) < 5
    }:
        core -= low_degree
    expected = sorted(
        (*a, len(graph.neighbours[a] & core), len(graph.neighbours[a])) for a in core
    )
    assert expected and rows(network.dense_core_accounts(spark, graph.dir)) == expected


def test_iterative_job_recovers_from_executor_loss(spark, graph, monkeypatch):
    expected = rows(network.dense_core_accounts(spark, graph.dir))
    original_save = ScratchTable.save
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()

    def save_after_executor_loss(*args):
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        for rdd_id in list(spark._jsc.getPersistentRDDs()):
            spark_env.blockManager().master().removeRdd(rdd_id, True)
        return original_save(*args)

    monkeypatch.setattr(ScratchTable, "save", save_after_executor_loss)
    assert rows(network.dense_core_accounts(spark, graph.dir)) == expected


@pytest.mark.usefixtures("either_lookup")
def test_account_rank_matches_pagerank(spark, graph):
    n = len(graph.neighbours)
    out_degree = Counter(sender for sender, *_ in graph.transfers)
    scores = dict.fromkeys(graph.neighbours, 1 / n)
    for _ in range(20):
        inflow = dict.fromkeys(
            scores,
            sum(score for account, score in scores.items() if not out_degree[account])
            / n,
        )
        for sender, receiver, *_ in graph.transfers:
            inflow[receiver] += scores[sender] / out_degree[sender]
        scores = {account: 0.15 / n + 0.85 * value for account, value in inflow.items()}
    assert_same_rows(
        rows(network.account_rank(spark, graph.dir)),
        sorted((*a, score) for a, score in scores.items()),
    )


@pytest.mark.usefixtures("nothing_is_small")
def test_account_rank_handles_skewed_payee_when_accounts_exceed_broadcast_threshold(
    spark, data
):
    data.add(transfers=[make_transfer(f"payer {n}", "shop") for n in range(9)])
    shop_rank = 0.1
    for _ in range(20):
        payer_rank = (0.15 + 0.85 * shop_rank) / 10
        shop_rank = 1 - 9 * payer_rank
    expected = [
        *((1, f"payer {n}", payer_rank) for n in range(9)),
        (1, "shop", shop_rank),
    ]
    assert_same_rows(rows(network.account_rank(spark, data.path)), expected)


@pytest.mark.usefixtures("either_lookup")
def test_laundering_exposure_matches_reference(spark, graph):
    valid_rows = [row for row in graph.transfers if row[2] and row[2] > 0]
    exposure = {account: 0.0 for row in valid_rows for account in row[:2]}
    received = {
        account: sum(eur for _, receiver, eur, _ in valid_rows if receiver == account)
        for account in exposure
    }
    for _ in range(10):
        prev_exposure, exposure = exposure, dict.fromkeys(exposure, 0.0)
        for sender, receiver, eur, is_laundering in valid_rows:
            exposure[receiver] += float(eur / received[receiver]) * (
                1 if is_laundering else prev_exposure[sender]
            )
    expected = sorted(
        (*account, share, received[account]) for account, share in exposure.items()
    )
    assert_same_rows(rows(network.laundering_exposure(spark, graph.dir)), expected)


@pytest.mark.usefixtures("either_lookup")
def test_communities_are_deterministic_and_reach_label_propagation_modularity(
    spark, graph
):
    labels = {account: account for account in graph.neighbours}
    for _ in range(5):
        votes = {
            a: Counter(labels[node] for node in (a, *others))
            for a, others in graph.neighbours.items()
        }
        labels = {
            a: min(counts, key=lambda label: (-counts[label], label))
            for a, counts in votes.items()
        }
    actual = rows(network.account_communities(spark, graph.dir))
    roots = {row[:2]: row[3:5] for row in actual}
    assert modularity(graph.neighbours, roots) >= modularity(graph.neighbours, labels)
    for bank, name, n_neighbours, *_, size in actual:
        members = {
            account for account, root in roots.items() if root == roots[bank, name]
        }
        assert n_neighbours == len(graph.neighbours[bank, name])
        assert (roots[bank, name], size) == (min(members), len(members))
        assert members <= find_reachable((bank, name), graph.neighbours)
    assert rows(network.account_communities(spark, graph.dir)) == actual


def test_laundering_cases_are_classified_by_topology(spark, data):
    shapes = {
        "single": "ab ab",
        "fan_out": "ab ac",
        "fan_in": "ba ca",
        "cycle": "ab bc ca",
        "chain": "cb ba",
        "bipartite": "ac bc bd",
        "mixed": "ab bc bd ac",
    }
    transfers = [
        make_transfer("a", "a", from_bank=0, to_bank=1),
        make_transfer("z", "z", is_laundering=True),
    ]
    expected = []
    for bank, (shape, edge_spec) in enumerate(shapes.items()):
        edges = edge_spec.split()
        overrides = {"from_bank": bank, "to_bank": bank, "is_laundering": True}
        transfers += [
            make_transfer(a, b, n, **overrides) for n, (a, b) in enumerate(edges)
        ]
        counts = len(set("".join(edges))), len(set(edges)), len(edges)
        expected.append((bank, "a", *counts, at(0), at(len(edges) - 1), shape))
    assert (
        rows(network.laundering_cases(spark, data.add(transfers=transfers))) == expected
    )


def test_similar_payers_finds_all_pairs_with_popular_payees(spark, data):
    rng = random.Random(4)
    edges = [
        (f"payer {n}", f"shop {int(rng.paretovariate(0.6))}")
        for n in range(150)
        for _ in range(4 + n % 15)
    ]
    data.add(transfers=[make_transfer(a, b) for a, b in edges])
    assert_same_as_sql(
        network.similar_payer_accounts(spark, data.path),
        network_sql.SIMILAR_PAYERS,
        data.path,
    )


def test_popular_payees_produce_few_candidate_pairs(spark):
    """Blocking on individual payees would produce 670,000 candidate pairs for these payers."""
    rng = random.Random(5)
    edges = [
        (payer, payee) for payer in range(4000) for payee in rng.sample(range(200), 8)
    ]
    payee_lists = similarity._build_payee_lists(
        spark.createDataFrame(edges, "src bigint, dst bigint"), 5
    )
    assert (
        similarity._find_candidate_pairs(payee_lists, Fraction(1, 2), 5).count() < 400
    )


def test_unique_ids_resolve_hash_collisions(spark):
    def colliding_hash(*key_cols):
        return pmod(xxhash64(*key_cols), lit(3000))

    keys_df = spark.range(300)
    assert keys_df.select(colliding_hash("id")).distinct().count() < 300
    assert (
        keys_df.select(UniqueIds(keys_df, colliding_hash)(["id"])).distinct().count()
        == 300
    )


@pytest.mark.parametrize(
    "job",
    [
        network.account_components,
        network.circular_flow_groups,
        network.dense_core_accounts,
        network.account_communities,
        network.laundering_cases,
        network.account_rank,
        network.laundering_exposure,
    ],
)
def test_returns_no_rows_for_empty_history(spark, empty_dir, job):
    assert rows(job(spark, empty_dir)) == []
