"""Tests that pattern searches filter out most rows before shuffling."""

import pytest
from pyspark.sql.functions import col, xxhash64

from tests.support import rows, make_transfer
from wireloom.operators import skew
from wireloom.plans import patterns

pytestmark = pytest.mark.usefixtures("nothing_is_small")

BACKGROUND_TRANSFERS = [
    make_transfer(f"payer {n}", f"payee {n}", n) for n in range(200)
]


def test_bloom_filter_at_capacity_has_no_false_negatives_and_few_false_positives(
    spark, monkeypatch
):
    monkeypatch.setattr(skew, "SCREEN_WORDS", 128)
    hashes = spark.range(1000).select(xxhash64("id"))
    id_col = col("id")
    candidates = rows(
        skew.apply_bloom_filter(
            spark.range(20_000), hashes, xxhash64(id_col), xxhash64(id_col - 1000)
        )
    )
    assert candidates[:2000] == [(n,) for n in range(2000)] and len(candidates) < 4000


def test_only_transfers_adjacent_to_relays_are_joined_to_bursts(spark, data, stored):
    data.add(
        transfers=[
            *BACKGROUND_TRANSFERS,
            make_transfer("a", "b", 0),
            make_transfer("b", "c", 10),
            make_transfer("c", "d", 20),
        ]
    )
    assert rows(
        patterns.layered_scheme_search(spark, data.path),
        "origin_account",
        "n_transfers",
    ) == [("a", 3)]
    assert [table.n_rows for table in stored if "payment_format" in table.columns] == [
        203,
        3,
        3,
        3,
    ]


def test_scatter_gather_prefilters_transfers_without_sort_merge_join(
    spark, data, stored
):
    routes = [
        make_transfer(*accounts, minutes)
        for m in "xyz"
        for accounts, minutes in [(("s", m), 0), ((m, "t"), 10)]
    ]
    assert rows(
        patterns.scatter_gather(
            spark, data.add(transfers=BACKGROUND_TRANSFERS + routes)
        ),
        "n_middles",
    ) == [(3,)]
    steps = next(table for table in stored if "leaves" in table.columns)
    assert steps.n_rows == 6 and "SortMergeJoin" not in steps.plan


def test_cycle_search_prefilters_transfers_without_sort_merge_join(spark, data, stored):
    data.add(
        transfers=[
            *BACKGROUND_TRANSFERS,
            make_transfer("a", "b", 0),
            make_transfer("b", "c", 10),
            make_transfer("c", "a", 20),
        ]
    )
    assert rows(patterns.time_ordered_cycles(spark, data.path), "account", "hops") == [
        ("a", 3)
    ]
    steps = next(table for table in stored if "leaves" in table.columns)
    assert steps.n_rows == 3 and "SortMergeJoin" not in steps.plan


def test_acyclic_two_hop_chains_are_pruned_before_cycle_search(spark, data, stored):
    day = 24 * 60
    two_hop_transfers = [
        make_transfer(f"payer {n}", f"middle {n}", 0) for n in range(100)
    ]
    two_hop_transfers += [
        make_transfer(f"middle {n}", f"payer {(n + 1) % 100}", 10) for n in range(100)
    ]
    cycles = [
        (f"ring {hops} {start}", hops, start)
        for hops in (2, 3, 4)
        for start in range(4)
    ]
    max_gap_transfers = [
        make_transfer(f"{name} {n}", f"{name} {(n + 1) % hops}", (start + n) * day)
        for name, hops, start in cycles
        for n in range(hops)
    ]
    actual = rows(
        patterns.time_ordered_cycles(
            spark, data.add(transfers=two_hop_transfers + max_gap_transfers)
        ),
        "account",
        "hops",
    )
    assert actual == [(f"{name} 0", hops) for name, hops, _ in cycles]
    assert next(table for table in stored if "via" in table.columns).n_rows == len(
        max_gap_transfers
    )
