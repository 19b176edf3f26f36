"""Detection of layering: funds that are split, merged and relayed to conceal their origin.

Detection uses neither labels nor predefined patterns.

1. Assign each transfer a value, in euros or else in its own currency, and a novelty score, which decreases
   with each other day on which the same account pair transferred a comparable amount.
2. Sessionize each account's transfers into bursts. A burst is a relay if its outflow roughly matches its
   inflow and occurs later on average. This is checked on both unweighted and novelty-weighted values, so
   an account's routine payments cannot mask a relay.
3. Group relays that pay each other, and bursts that mostly transact with them, into cases using connected
   components. A legitimate high-volume account therefore never connects two cases.
4. Score each case by its value-weighted novelty. The minimum novelty threshold applies only at this stage.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    greatest,
    isnotnull,
    isnull,
    lag,
    lit,
    nvl,
    size,
    struct,
    try_divide,
    unix_micros,
    unix_seconds,
    when,
    xxhash64,
)

from wireloom.detection.rules import filter_timed_links
from wireloom.functions.logic import coalesce_zero
from wireloom.functions.times import HOUR, day_number, period_number, shift_timestamp
from wireloom.graph.connectivity import connected_components
from wireloom.graph.network import UniqueIds
from wireloom.operators.currency import EURO, EURO_COLUMNS, EURO_VALUES, with_euros
from wireloom.operators.sides import (
    explode_sides,
    is_sent,
    side_counts,
    sum_received,
    sum_sent,
)
from wireloom.operators.skew import find_hot_keys, salted_lookup, apply_bloom_filter
from wireloom.runtime.scratch import materialize, self_cleaning
from wireloom.schema import (
    ACCOUNT_KEY_COLUMNS,
    GRAND_TOTAL_TYPE,
    PAIR_KEY,
    RECEIVER_KEY,
    SENDER_KEY,
    SIDES,
    TOTAL_TYPE,
    TRANSFER_COLUMNS,
)

ACCOUNT_UNIT_KEY = (*ACCOUNT_KEY_COLUMNS, "unit")
BURST_KEY = (*ACCOUNT_UNIT_KEY, "start")
ENDPOINT_COLUMNS = {"src": SENDER_KEY, "dst": RECEIVER_KEY}


@dataclass(frozen=True)
class LayeringCriteria:
    """Thresholds for layering detection. Durations are in microseconds.

    A transfer's novelty is reduced by transfers of the same account pair that are more than ``episode_days``
    away and worth at least ``comparable_share`` of its value. A payment made in two separate episodes has a
    novelty of 1/2, and a recurring weekly payment scores lower.
    """

    episode_days: int = 1
    comparable_share: float = 0.25
    least_novelty: float = 0.45
    longest_pause: int = 12 * HOUR
    least_relayed_share: float = 0.8
    greatest_relayed_share: float = 1.05
    least_dedicated_share: float = 0.5
    least_transfers: int = 3


@self_cleaning
def scheme_transfers(
    transfers: DataFrame, rates: DataFrame, criteria: LayeringCriteria
) -> DataFrame:
    """Return transfers into and out of relays, with their ``case_id`` and a relay flag for each endpoint."""
    candidates = _join_endpoint_bursts(
        _score_transfer_novelty(transfers, rates, criteria), criteria
    )
    relay_transfers = materialize(
        candidates.where(col("src_relays") | col("dst_relays"))
    )

    sides = explode_sides(
        relay_transfers,
        **{
            name: _endpoint_column_names(name)
            for name in ("unit", "value", "start", "turnover")
        },
    )
    bursts = materialize(
        sides.groupBy(*BURST_KEY).agg(
            try_divide(F.sum("value"), F.max("turnover")).alias("share")
        )
    )
    get_burst_id = UniqueIds(bursts.select(*BURST_KEY))
    relay_transfers = relay_transfers.withColumns(
        {
            endpoint: get_burst_id([*key, f"{endpoint}_unit", f"{endpoint}_start"])
            for endpoint, key in ENDPOINT_COLUMNS.items()
        }
    )
    vertices = bursts.where(col("share") >= criteria.least_dedicated_share).select(
        get_burst_id(BURST_KEY).alias("id")
    )
    edges = relay_transfers.join(vertices.toDF("src"), "src").join(
        vertices.toDF("dst"), "dst"
    )
    cases = connected_components(
        vertices, materialize(edges.select(*ENDPOINT_COLUMNS).distinct())
    )

    for endpoint in ENDPOINT_COLUMNS:
        relay_transfers = relay_transfers.join(
            cases.toDF(endpoint, f"{endpoint}_case"), endpoint, "left"
        )
    case_id = coalesce(*_endpoint_column_names("case")).alias("case_id")
    detail_columns = (
        *EURO_VALUES,
        "novelty",
        *_endpoint_column_names("value"),
        *_endpoint_column_names("relays"),
    )
    return relay_transfers.select(case_id, *TRANSFER_COLUMNS, *detail_columns)


def summarize_schemes(
    case_transfers: DataFrame, criteria: LayeringCriteria
) -> DataFrame:
    """Return one row per case that meets the criteria, identified by the sender of its first transfer.

    ``layers`` is the value-weighted average number of relays that funds pass through. ``n_splits`` and
    ``n_merges`` count the accounts that respectively send and receive more than one of the case's transfers.
    Euro totals exclude the ``n_unrated`` transfers, which have no exchange rate.
    """
    side_columns = {
        "eur": EURO_VALUES,
        "value": _endpoint_column_names("value"),
        "relays": _endpoint_column_names("relays"),
    }
    non_relay_amounts = {
        f"outside_{name}": when(~col("relays"), col(name)) for name in ("eur", "value")
    }
    sides = explode_sides(
        case_transfers, "case_id", "ts", "novelty", **side_columns
    ).withColumns(non_relay_amounts)
    account_stats = (
        sides.withColumn("novel", col("value") * col("novelty"))
        .groupBy("case_id", *ACCOUNT_KEY_COLUMNS)
        .agg(
            *side_counts(),
            F.max("relays").alias("relays"),
            F.min(when(is_sent(), col("ts"))).alias("first_sent"),
            F.max("ts").alias("last_ts"),
            sum_sent("outside_eur").alias("entered"),
            sum_received("outside_eur").alias("left"),
            F.sum(when(col("relays") & ~is_sent(), col("value"))).alias("relayed"),
            *(
                sum_sent(name).alias(name)
                for name in ("outside_value", "value", "novel")
            ),
            count_if(is_sent() & isnull("eur")).alias("n_unrated"),
        )
    )
    first_sender = F.min(
        when(col("n_sent") > 0, struct("first_sent", *ACCOUNT_KEY_COLUMNS))
    )
    cases = account_stats.groupBy("case_id").agg(
        first_sender["bank"].alias("origin_bank"),
        first_sender["account"].alias("origin_account"),
        first_sender["first_sent"].alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        count("*").alias("n_accounts"),
        count_if("relays").alias("n_relays"),
        F.sum("n_sent").alias("n_transfers"),
        count_if(col("n_sent") > 1).alias("n_splits"),
        count_if(col("n_received") > 1).alias("n_merges"),
        try_divide(F.sum("relayed").cast("double"), F.sum("outside_value")).alias(
            "layers"
        ),
        F.round(try_divide(F.sum("novel"), F.sum("value")), 6).alias("novelty"),
        F.sum("n_unrated").alias("n_unrated"),
        coalesce_zero(F.sum("entered")).cast(GRAND_TOTAL_TYPE).alias("entered_eur"),
        coalesce_zero(F.sum("left")).cast(GRAND_TOTAL_TYPE).alias("left_eur"),
    )
    is_layered = (col("n_relays") > 1) | ((col("n_splits") > 0) & (col("n_merges") > 0))
    is_novel = col("novelty") >= criteria.least_novelty
    has_min_transfers = col("n_transfers") >= criteria.least_transfers
    return cases.where(isnotnull("case_id") & is_layered & is_novel & has_min_transfers)


def _score_transfer_novelty(
    transfers: DataFrame, rates: DataFrame, criteria: LayeringCriteria
) -> DataFrame:
    """Deduplicate transfers and add their values and ``novelty`` score.

    Each account pair's history is reduced to its largest transfer per day. Regular pairs need only one
    shuffle. Hot pairs are spread across tasks and get their ``days`` history through a salted join.
    """
    links = filter_timed_links(transfers).select(*TRANSFER_COLUMNS)
    hot_keys = find_hot_keys(links, PAIR_KEY)
    value, day = col("src_value"), day_number("ts")

    regular_links = _convert_currencies(
        links.where(~hot_keys.matches(*PAIR_KEY)).repartition(*PAIR_KEY), rates
    ).withColumn("day", day)
    pair_window = Window.partitionBy(*PAIR_KEY).orderBy("day", value.desc())
    unbounded_window = pair_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    daily_max = when(
        ~lag("day").over(pair_window).eqNullSafe(col("day")),
        struct("day", value.alias("largest")),
    )
    with_history = regular_links.withColumn("days", daily_max).withColumn(
        "days", collect_list("days").over(unbounded_window)
    )
    if hot_keys:
        hot_links = materialize(
            _convert_currencies(
                links.where(hot_keys.matches(*PAIR_KEY)), rates
            ).withColumn("day", day)
        )
        hot_daily_max = hot_links.groupBy(*PAIR_KEY, "day").agg(
            F.max(value).alias("largest")
        )
        pair_history = hot_daily_max.groupBy(*PAIR_KEY).agg(
            collect_list(struct("day", "largest")).alias("days")
        )
        with_history = with_history.unionByName(
            salted_lookup(hot_links, pair_history, PAIR_KEY, hot_keys)
        )

    def is_recurrence(other_day: Column) -> Column:
        is_outside_episode = (
            F.abs(other_day["day"] - col("day")) > criteria.episode_days
        )
        return is_outside_episode & (
            other_day["largest"] >= value * criteria.comparable_share
        )

    novelty = 1 / (1 + size(F.filter("days", is_recurrence)))
    return materialize(with_history.withColumn("novelty", novelty).drop("day", "days"))


def _convert_currencies(links: DataFrame, rates: DataFrame) -> DataFrame:
    """Deduplicate transfers and add a ``value`` and ``unit`` per endpoint, in euros if either endpoint has a rate."""
    links = with_euros(links.distinct(), rates)
    for endpoint, side in zip(ENDPOINT_COLUMNS, SIDES):
        amount_eur = coalesce(EURO_COLUMNS[side], *EURO_VALUES)
        unit = when(amount_eur.isNotNull(), EURO).otherwise(nvl(side.currency, lit("")))
        value = greatest(nvl(amount_eur, side.amount), lit(0)).cast(TOTAL_TYPE)
        links = links.withColumns(
            {f"{endpoint}_value": value, f"{endpoint}_unit": unit}
        )
    return links


def _join_endpoint_bursts(
    scored_transfers: DataFrame, criteria: LayeringCriteria
) -> DataFrame:
    """Add each endpoint's burst start, turnover, novelty and relay flag to transfers that involve a relay.

    Bloom filter false positives may retain other transfers too. A transfer whose novelty is at most half
    that of a relay is not counted as part of that relay's flow.
    """
    with_slots = scored_transfers.withColumn(
        "slot", period_number(unix_micros("ts"), criteria.longest_pause)
    )
    bursts = _sessionize_bursts(with_slots, criteria)
    join_keys = {
        endpoint: [*key, f"{endpoint}_unit", "slot"]
        for endpoint, key in ENDPOINT_COLUMNS.items()
    }
    slot_hash = xxhash64(*ACCOUNT_UNIT_KEY, "slot")
    endpoint_hashes = [xxhash64(*join_key) for join_key in join_keys.values()]
    candidates = materialize(
        apply_bloom_filter(
            with_slots, bursts.where("relays").select(slot_hash), *endpoint_hashes
        )
    )
    bursts = materialize(
        apply_bloom_filter(
            bursts, candidates.select(explode(array(*endpoint_hashes))), slot_hash
        )
    )
    for endpoint, join_key in join_keys.items():
        burst_columns = (
            f"{endpoint}_{name}" for name in ("start", "turnover", "novelty", "relays")
        )
        is_relayed = col(f"{endpoint}_relays") & (
            2 * col("novelty") > col(f"{endpoint}_novelty")
        )
        candidates = candidates.join(
            bursts.toDF(*join_key, *burst_columns).hint("merge"), join_key
        ).withColumn(f"{endpoint}_relays", is_relayed)
    return candidates


def _sessionize_bursts(
    slotted_transfers: DataFrame, criteria: LayeringCriteria
) -> DataFrame:
    """Sessionize each account's transfers into bursts.

    Only hot accounts are pre-aggregated by slot before the shuffle by account. The others would barely shrink.
    """
    sides = explode_sides(
        slotted_transfers,
        "slot",
        "ts",
        "novelty",
        unit=_endpoint_column_names("unit"),
        value=_endpoint_column_names("value"),
    )
    hot_keys = find_hot_keys(sides, ACCOUNT_UNIT_KEY)
    bursts = _sessionize_bursts_by_slot(
        sides.where(~hot_keys.matches(*ACCOUNT_UNIT_KEY)).repartition(
            *ACCOUNT_UNIT_KEY
        ),
        criteria,
    )
    if hot_keys:
        bursts = bursts.union(
            _sessionize_bursts_by_slot(
                sides.where(hot_keys.matches(*ACCOUNT_UNIT_KEY)), criteria
            )
        )
    return materialize(bursts)


def _sessionize_bursts_by_slot(
    sides: DataFrame, criteria: LayeringCriteria
) -> DataFrame:
    """Aggregate transfer sides by time slot, merge the slots into bursts and flag the relays.

    A gap that ends a burst cannot fit inside a slot, so the window functions need only one row per account and slot.
    """
    measures = {}
    for name, weight in {"plain": lit(1.0), "novel": col("novelty")}.items():
        for direction, matches_direction in {
            "in": ~is_sent(),
            "out": is_sent(),
        }.items():
            weighted_value = when(matches_direction, col("value") * weight).otherwise(0)
            measures |= {
                f"{name}_{direction}": weighted_value,
                f"{name}_{direction}_seconds": weighted_value * unix_seconds("ts"),
            }
    slot_totals = sides.groupBy(*ACCOUNT_UNIT_KEY, "slot").agg(
        F.min("ts").alias("first"),
        F.max("ts").alias("last"),
        *(F.sum(measures[name]).alias(name) for name in measures),
    )
    account_window = Window.partitionBy(*ACCOUNT_UNIT_KEY).orderBy("slot")
    is_same_burst = col("first") <= shift_timestamp(
        lag("last").over(account_window), criteria.longest_pause
    )
    with_boundaries = slot_totals.withColumn(
        "start", when(is_same_burst, None).otherwise(col("first"))
    )
    sessionized = with_boundaries.withColumn(
        "start", F.max("start").over(account_window)
    )
    bursts = sessionized.withColumns(
        {name: F.sum(name).over(Window.partitionBy(*BURST_KEY)) for name in measures}
    )

    def is_relay(weighting: str) -> Column:
        inflow = col(f"{weighting}_in")
        outflow = col(f"{weighting}_out")
        dwell_seconds = try_divide(f"{weighting}_out_seconds", outflow) - try_divide(
            f"{weighting}_in_seconds", inflow
        )
        is_balanced = outflow.between(
            inflow * criteria.least_relayed_share,
            inflow * criteria.greatest_relayed_share,
        )
        return nvl(is_balanced & (F.round(dwell_seconds) > 0), lit(False))

    turnover = col("plain_in") + col("plain_out")
    novelty = coalesce_zero(
        F.round(try_divide(col("novel_in") + col("novel_out"), turnover), 6)
    )
    return bursts.select(
        *ACCOUNT_UNIT_KEY,
        "slot",
        "start",
        turnover,
        novelty,
        is_relay("plain") | is_relay("novel"),
    ).toDF(*ACCOUNT_UNIT_KEY, "slot", "start", "turnover", "novelty", "relays")


def _endpoint_column_names(name: str) -> tuple[str, str]:
    return f"src_{name}", f"dst_{name}"
