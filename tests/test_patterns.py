"""Tests for laundering pattern detection, using hand-built positive and near-miss cases."""

import random

import pytest

from tests.support import assert_same_as_sql, at, rows, make_transfer
from wireloom.detection import following
from wireloom.detection.layering import LayeringCriteria
from wireloom.plans import patterns, patterns_sql
from wireloom.sources import dataset

DAY = 24 * 60


def make_transfer_chain(
    accounts: str, start: int = 0, step: int = 10, amount: int = 1000
) -> list[dict]:
    """Build a chain of transfers through single-letter accounts, ``step`` minutes apart with decreasing amounts."""
    return [
        make_transfer(a, b, start + n * step, amount - n)
        for n, (a, b) in enumerate(zip(accounts, accounts[1:]))
    ]


def test_structuring_requires_three_distinct_payments_within_24_hours(spark, data):
    schedules = {
        "caught": [0, 5, DAY - 1],
        "too slow": [0, 5, DAY],
        "copies": [0, 0, 5],
    }
    data.add(
        transfers=[
            make_transfer(name, "B", minute, 9500)
            for name, minutes in schedules.items()
            for minute in minutes
        ]
    )
    assert rows(patterns.structuring_alerts(spark, data.path)) == [
        (1, "caught", "Euro", 3, at(DAY - 1), 28_500, 3)
    ]


def test_fan_out_counts_distinct_counterparties_across_midnight(spark, data):
    within_window = [
        make_transfer("wide", name, DAY - 3 + n) for n, name in enumerate("abcdef")
    ]
    beyond_window = [make_transfer("stretched", name, 0) for name in "abcde"] + [
        make_transfer("stretched", "f", DAY)
    ]
    data.add(
        transfers=[
            *within_window,
            *beyond_window,
            *[make_transfer("loyal", "a", n) for n in range(9)],
        ]
    )
    assert rows(patterns.fan_in_fan_out(spark, data.path)) == [
        (1, "wide", "out", 6, at(DAY + 2), 6)
    ]


def test_cycles_are_short_simple_and_time_ordered(spark, data):
    data.add(
        transfers=[
            *make_transfer_chain("abcda"),
            *make_transfer_chain("fghijf"),
            *make_transfer_chain("mnonm"),
        ]
    )
    data.add(
        transfers=[
            *make_transfer_chain("klk", step=0),
            *make_transfer_chain("pqp", step=DAY),
        ]
    )
    assert rows(patterns.time_ordered_cycles(spark, data.path)) == [
        (1, "a", at(0), 4, at(30)),
        (1, "m", at(0), 2, at(30)),
        (1, "n", at(10), 2, at(20)),
        (1, "p", at(0), 2, at(DAY)),
    ]


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (patterns.time_ordered_cycles, patterns_sql.CYCLES),
        (patterns.scatter_gather, patterns_sql.SCATTER_GATHERS),
    ],
    ids=["cycles", "scatter_gather"],
)
@pytest.mark.usefixtures("no_broadcasts", "small_keys_are_busy", "either_lookup")
@pytest.mark.parametrize("crowded_lane", [following.CROWDED_LANE, 2])
def test_chain_searches_match_sql_with_multiple_hubs(
    spark, data, monkeypatch, job, sql, crowded_lane
):
    monkeypatch.setattr(following, "CROWDED_LANE", crowded_lane)
    rng = random.Random(7)
    accounts = [f"hub {n}" for n in range(4)] * 5 + [f"small {n}" for n in range(60)]
    amounts = [100, 100, 95, 90, "0.01", 0]
    edges = [rng.sample(accounts, 2) for _ in range(2500)]
    data.add(
        transfers=[
            make_transfer(a, b, 180 * (n % 30), rng.choice(amounts))
            for n, (a, b) in enumerate(edges)
        ]
    )
    result = job(spark, data.path).toArrow()
    assert result.num_rows > 50
    assert_same_as_sql(result, sql, data.path)


def test_chain_searches_avoid_join_explosion_at_hub(spark, data):
    """Joining this hub's incoming and outgoing transfers would produce 1.6 billion rows."""
    party_ids = range(40_000)
    hub_transfers = [make_transfer(f"payer {n}", "H", 0, 1000) for n in party_ids] + [
        make_transfer("H", f"payee {n}", 60, 990) for n in party_ids
    ]
    data.add(
        transfers=[
            *hub_transfers,
            *make_transfer_chain("abHca"),
            *make_transfer_chain("sHt"),
            *make_transfer_chain("smt"),
            *make_transfer_chain("snt"),
        ]
    )
    assert rows(patterns.time_ordered_cycles(spark, data.path)) == [
        (1, "a", at(0), 4, at(30))
    ]
    assert rows(patterns.scatter_gather(spark, data.path)) == [
        (1, "s", 1, "t", 3, at(0), at(10))
    ]


def test_cycle_search_avoids_pairwise_join_for_high_volume_account_pair(
    spark, data, monkeypatch
):
    rng = random.Random(9)
    join_counts = []
    original_join = following._joined
    amounts = [rng.randrange(80_000, 140_000) for _ in range(3000)]
    payments = [
        (*rng.sample("AB", 2), rng.randrange(2 * DAY), cents) for cents in amounts
    ]
    data.add(
        transfers=[
            make_transfer(a, b, minute, cents / 100) for a, b, minute, cents in payments
        ]
    )
    monkeypatch.setattr(
        following,
        "_joined",
        lambda *args: join_counts.append(original_join(*args).count())
        or original_join(*args),
    )
    earliest_returns = {}
    for a, _, minute, cents in payments:
        for _, payee, return_minute, return_cents in payments:
            if (
                payee == a
                and 0 < return_minute - minute <= DAY
                and 9 * cents <= 10 * return_cents <= 10 * cents
            ):
                earliest_returns[a, minute] = min(
                    return_minute, earliest_returns.get((a, minute), return_minute)
                )
    expected = sorted(
        (1, a, at(minute), 2, at(return_minute))
        for (a, minute), return_minute in earliest_returns.items()
    )
    assert rows(patterns.time_ordered_cycles(spark, data.path)) == expected
    assert sum(join_counts) == 0


def test_schemes_are_detected_despite_missing_fx_rates_repetition_and_small_prior_payments(
    spark, data
):
    def make_scheme(
        name: str, start: int = 0, scale: float = 1, **overrides
    ) -> list[dict]:
        legs = [(name, f"{name} {n}", n, 3000) for n in range(3)] + [
            (f"{name} 3", f"{name} 4", 200, 8600)
        ]
        legs += [(f"{name} {n}", f"{name} 3", 60 + n, 2900) for n in range(3)]
        return [
            make_transfer(a, b, start + minute, round(amount * scale), **overrides)
            for a, b, minute, amount in legs
        ]

    prior_payments = [
        make_transfer(f"primed {n}", "primed 3", -3 * DAY, 1) for n in range(3)
    ]
    data.add(
        transfers=make_scheme(
            "unrated", payment_currency="Dinar", receiving_currency="Dinar"
        )
    )
    data.add(
        transfers=[
            *make_scheme("twice"),
            *make_scheme("twice", 3 * DAY),
            *make_scheme("primed"),
            *prior_payments,
        ]
    )
    data.add(
        transfers=make_scheme("small", scale=0.01)
        + [row for n in range(4) for row in make_scheme("weekly", 7 * DAY * n)]
    )
    cases = patterns.layered_scheme_search(
        spark, data.path, criteria=LayeringCriteria(least_novelty=0)
    )
    novel_cases = [
        ("primed", 7, 0, 1.0),
        ("small", 7, 0, 1.0),
        *[("twice", 7, 0, 0.5)] * 2,
        ("unrated", 7, 7, 1.0),
    ]
    actual = rows(cases, "origin_account", "n_transfers", "n_unrated", "novelty")
    assert actual == novel_cases + [("weekly", 7, 0, 0.25)] * 4
    assert [
        case for case in actual if case[-1] >= LayeringCriteria().least_novelty
    ] == novel_cases


def test_layered_schemes_are_reported_as_separate_cases(spark, data, out):
    split = [make_transfer("source", f"mule {n}", n, 3000) for n in range(3)]
    merge = [make_transfer(f"mule {n}", "collector", 60 + n, 2900) for n in range(3)]
    scheme = [*split, *merge, make_transfer("collector", "X", 200, 8600)]
    merchant_payments = [
        make_transfer(f"customer {n}", "X", 30 * n, 5000) for n in range(40)
    ]
    weekly = [
        row
        for week in range(3)
        for row in make_transfer_chain("uvwx", start=7 * DAY * week)
    ]
    edge_cases = [
        scheme[0],
        make_transfer("mule 0", None, 30),
        make_transfer("mule 1", "Y", None),
        make_transfer("mule 2", "mule 2", 30),
    ]
    data.add(
        transfers=[
            *scheme,
            *make_transfer_chain("abcdX", start=600),
            *merchant_payments,
            *weekly,
            *edge_cases,
        ]
    )
    cases = patterns.layered_scheme_search(spark, data.path, out)
    counts = rows(
        cases,
        "origin_account",
        "n_accounts",
        "n_relays",
        "n_transfers",
        "n_splits",
        "n_merges",
    )
    assert counts == [("a", 5, 3, 4, 0, 0), ("source", 6, 4, 7, 1, 1)]
    assert rows(cases, "origin_account", "entered_eur", "left_eur") == [
        ("a", 1000, 997),
        ("source", 9000, 8600),
    ]
    assert [round(layers) for _, layers in rows(cases, "origin_account", "layers")] == [
        3,
        2,
    ]


def test_relay_detection_tolerates_noise_and_requires_inflow_before_outflow(
    spark, data
):
    noise = [
        make_transfer("b", "shop", -30, 150),
        make_transfer("friend", "c", 90, 150),
    ]
    data.add(
        transfers=[
            *make_transfer_chain("abcd", amount=20_000),
            *noise,
            *make_transfer_chain("mnop", step=-10),
            *make_transfer_chain("uvwx", step=0),
        ]
    )
    cases = patterns.layered_scheme_search(spark, data.path)
    assert rows(cases, "n_relays", "n_transfers", "entered_eur") == [(2, 5, 20_150)]


def test_layered_schemes_have_high_lift_on_laundering_labels(
    spark, larger_sample_dir, out
):
    """The sample has about as many unlabelled as labelled schemes with the same patterns; both must be detected."""

    def get_laundering_rate(transfers):
        return transfers.where("is_laundering").count() / transfers.count()

    assert patterns.layered_scheme_search(spark, larger_sample_dir, out).count() >= 10
    evidence = spark.read.parquet(f"{out}/layered_schemes/*/evidence")
    assert get_laundering_rate(evidence) > 20 * get_laundering_rate(
        dataset.transfers(spark, larger_sample_dir)
    )


def test_empty_history_has_no_schemes(spark, empty_dir):
    assert rows(patterns.layered_scheme_search(spark, empty_dir)) == []
