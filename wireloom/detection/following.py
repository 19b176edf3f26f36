"""Joins between transfer chains and their successors.

A transfer is a successor of another if it is sent by the other's receiver strictly later, within
24 hours, in the same currency and for 90% to 100% of the amount.

A chain has the same schema as a single transfer: the account, time, amount in cents and currency at
its ``source`` and ``target``, plus the intermediary accounts in ``via``. It is joined as a successor
only if ``may_follow`` is set, and as a predecessor only if ``may_lead`` is set.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    call_function,
    col,
    concat,
    explode,
    floor,
    isnotnull,
    isnull,
    lit,
    log2,
    monotonically_increasing_id,
    sequence,
    struct,
    when,
)

from wireloom.detection.rules import PASS_THROUGH_MIN_RATIO, PASS_THROUGH_WINDOW
from wireloom.functions.logic import all_of
from wireloom.functions.times import period_number
from wireloom.operators.ordered import running_max
from wireloom.operators.skew import lookup
from wireloom.runtime.scratch import broadcast_if_small, materialize

DEPARTURE_COLUMNS = (
    "source",
    "source_weight",
    "leaves",
    "paid",
    "payment_currency",
    "may_follow",
)
ARRIVAL_COLUMNS = (
    "target",
    "target_weight",
    "arrives",
    "received",
    "receiving_currency",
    "may_lead",
)
# The join key is a cell: account, currency, time slot of this duration and power-of-two amount band.
SLOT_DURATION = 4 * PASS_THROUGH_WINDOW
# A lane groups chains with the same departure cell and account path. They differ only in these columns.
LANE_DETAIL_COLUMNS = (
    "leaves",
    "paid",
    "arrives",
    "received",
    "receiving_currency",
    "may_lead",
)
# A lane with more chains than this is treated as a hot key and is never scanned per incoming chain.
CROWDED_LANE = 64
ENDPOINT_COLUMNS = ("source", "leaves", "target", "arrives", "via")


def extend(
    predecessors: DataFrame, successors: DataFrame, condition: Column
) -> DataFrame:
    """Join chains ``a`` to all successors ``b`` that satisfy ``condition``, which must depend only on accounts.

    For hot lanes, the condition is evaluated per lane rather than per chain. The matching pairs are
    partitioned by the departure hour of ``b`` to reduce skew.
    """
    a, regular_chains, hot_chains, hot_lanes = _prepare_join_inputs(
        predecessors, successors
    )
    if hot_lanes is None:
        return _joined(a, regular_chains, condition)
    bucket_size = PASS_THROUGH_WINDOW // 24
    hours = sequence(
        period_number(col("arrives"), bucket_size),
        period_number(col("arrives") + PASS_THROUGH_WINDOW, bucket_size),
    )
    queries = (
        _build_lane_queries(a, hot_lanes, condition)
        .select("a.*", "b.lane")
        .withColumn("hour", explode(hours))
    )
    is_same_bucket = (col("a.lane") == col("b.lane")) & (
        col("a.hour") == period_number(col("b.leaves"), bucket_size)
    )
    return _joined(a, regular_chains, condition).unionByName(
        _joined(queries, hot_chains, is_same_bucket)
    )


def join_final_hop(
    predecessors: DataFrame, successors: DataFrame, condition: Column, latest: bool
) -> DataFrame:
    """Return the ``ENDPOINT_COLUMNS`` of a subset of the ``extend`` result, for single-hop ``successors``.

    For each ``a`` and target, the subset includes the earliest successor, or the latest if ``latest`` is set.
    Hot lanes use an as-of join to avoid pairwise comparisons between accounts that pay each other frequently.
    """
    a, regular_chains, hot_chains, hot_lanes = _prepare_join_inputs(
        predecessors, successors
    )
    regular_matches = _joined(a, regular_chains, condition).select(*ENDPOINT_COLUMNS)
    if hot_lanes is None:
        return regular_matches
    chain = struct(
        "a.source",
        "a.leaves",
        "b.target",
        array_append("a.via", col("a.target")).alias("via"),
    )
    queries = _build_lane_queries(a, hot_lanes, condition).select(
        "lane", "arrives", "least_onward", "received", chain.alias("chain")
    )
    return regular_matches.unionByName(
        _asof_join_followers(queries, hot_chains, latest)
    )


def least_onward() -> Column:
    """Return the minimum amount, in cents, that counts as forwarding the received amount."""
    numerator, denominator = PASS_THROUGH_MIN_RATIO.as_integer_ratio()
    return period_number(col("received") * numerator + (denominator - 1), denominator)


def band(cents: Column | str) -> Column:
    """Return the amount band, ``floor(log2(cents))``, or null if the amount is not positive."""
    return floor(log2(cents))


def _prepare_join_inputs(
    predecessors: DataFrame, successors: DataFrame
) -> tuple[DataFrame, DataFrame, DataFrame | None, DataFrame | None]:
    """Return predecessors exploded by reachable cell, regular-lane successors, hot-lane successors and hot lanes."""
    slots = sequence(
        period_number(col("arrives"), SLOT_DURATION),
        period_number(col("arrives") + PASS_THROUGH_WINDOW, SLOT_DURATION),
    )
    bands = sequence(band("least_onward"), band("received"))
    a = predecessors.where(col("may_lead") & (col("received") > 0)).withColumn(
        "least_onward", least_onward()
    )
    a = a.withColumn("slot", explode(slots)).withColumn("band", explode(bands))
    b = successors.where(col("may_follow") & (col("paid") > 0))
    b = b.withColumns(
        {"slot": period_number(col("leaves"), SLOT_DURATION), "band": band("paid")}
    )
    lane_key = b.drop(*LANE_DETAIL_COLUMNS).columns
    hot_lane_counts = b.groupBy(*lane_key).count().where(col("count") > CROWDED_LANE)
    hot_lanes = broadcast_if_small(
        hot_lane_counts.select(*lane_key, monotonically_increasing_id().alias("lane"))
    )
    if hot_lanes.isEmpty():
        return a, b, None, None
    with_lane_ids = materialize(lookup(b, hot_lanes, lane_key))
    return (
        a,
        with_lane_ids.where(isnull("lane")),
        with_lane_ids.where(isnotnull("lane")),
        hot_lanes,
    )


def _cell_join_condition() -> Column:
    join_keys = {
        "target": "source",
        "receiving_currency": "payment_currency",
        "slot": "slot",
        "band": "band",
    }
    return all_of(
        col(f"a.{left_col}") == col(f"b.{right_col}")
        for left_col, right_col in join_keys.items()
    )


def _build_lane_queries(
    a: DataFrame, hot_lanes: DataFrame, condition: Column
) -> DataFrame:
    return a.alias("a").join(hot_lanes.alias("b"), _cell_join_condition() & condition)


def _joined(a: DataFrame, b: DataFrame, condition: Column) -> DataFrame:
    is_in_window = (col("b.leaves") - col("a.arrives")).between(1, PASS_THROUGH_WINDOW)
    is_amount_in_range = col("b.paid").between(col("a.least_onward"), col("a.received"))
    output_columns = [f"a.{name}" for name in a.columns if name in DEPARTURE_COLUMNS]
    output_columns += [f"b.{name}" for name in b.columns if name in ARRIVAL_COLUMNS]
    via = concat("a.via", array("a.target"), "b.via").alias("via")
    return (
        a.alias("a")
        .join(
            b.alias("b"),
            _cell_join_condition() & is_in_window & is_amount_in_range & condition,
        )
        .select(*output_columns, via)
    )


def _asof_join_followers(
    queries: DataFrame, hot_chains: DataFrame, latest: bool
) -> DataFrame:
    """As-of join queries to successors whose amount falls within the required range.

    Each amount range is decomposed into aligned power-of-two blocks (dyadic intervals), at most two per level.
    Each transfer is indexed by its containing block at every level, so a query reduces to a few plain as-of lookups.
    """

    def get_block_index(cents: Column) -> Column:
        return call_function("shiftright", cents, col("level"))

    def explode_levels(df: DataFrame, amount_col: str) -> DataFrame:
        return df.withColumn(
            "level", explode(sequence(lit(0), band(amount_col).cast("int")))
        )

    start_block = get_block_index(col("least_onward") - 1) + 1
    end_block = get_block_index(col("received") + 1)
    blocks = array_compact(
        array(
            when(start_block % 2 == 1, start_block),
            when(end_block % 2 == 1, end_block - 1),
        )
    )
    # To find the earliest successor with a running max, negate the timestamps.
    sign = 1 if latest else -1
    window_start = col("arrives") + 1
    window_end = col("arrives") + PASS_THROUGH_WINDOW
    block_queries = (
        explode_levels(queries, "received")
        .where(start_block < end_block)
        .withColumn("block", explode(blocks))
    )
    block_queries = block_queries.withColumns(
        {"time": window_end if latest else -window_start, "is_question": lit(True)}
    )
    indexed_transfers = explode_levels(hot_chains, "paid").select(
        "lane", "level", get_block_index(col("paid")), sign * col("leaves")
    )
    indexed_transfers = indexed_transfers.toDF(
        "lane", "level", "block", "time"
    ).withColumn("is_question", lit(False))
    events = materialize(
        block_queries.unionByName(indexed_transfers, allowMissingColumns=True)
    )
    transfer_time = when(~col("is_question"), col("time"))
    matches = running_max(
        events, ["lane", "level", "block"], ["time", "is_question"], found=transfer_time
    )
    matched_time = sign * col("found")
    return matches.where(matched_time.between(window_start, window_end)).select(
        "chain.*", matched_time.alias("arrives")
    )
