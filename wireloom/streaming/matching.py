"""Streaming detection rules that match each message against recent messages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    explode,
    lit,
    posexplode,
    sequence,
    struct,
    unix_micros,
    when,
    xxhash64,
)

from wireloom.detection.rules import detect_pass_throughs
from wireloom.functions.logic import all_of
from wireloom.functions.times import HOUR, period_number
from wireloom.operators.skew import salted_join, sized_lookup
from wireloom.runtime.scratch import materialize, materialize_and_check_size
from wireloom.schema import AMOUNT_TYPE, PAIR_SCHEMA, RECEIVER_KEY, SENDER_KEY
from wireloom.streaming.recent import WatermarkedBatch, is_before_watermark
from wireloom.streaming.static_tables import relevant_to

ROUND_TRIP_MAX_GAP = 2 * HOUR
ROUND_TRIP_SLOT = 12 * HOUR
ROUND_TRIP_SCHEMA = (
    f"out_offset bigint, back_offset bigint, out_ts timestamp, back_ts timestamp, {PAIR_SCHEMA}, "
    f"amount_received {AMOUNT_TYPE}, receiving_currency string"
)
PASS_THROUGH_SCHEMA = (
    f"ts timestamp, {PAIR_SCHEMA}, amount_paid {AMOUNT_TYPE}, payment_currency string, "
    f"funded_ts timestamp, funded_amount {AMOUNT_TYPE}"
)

# Join keys for an outward transfer and its return transfer, matched by position.
OUTWARD_JOIN_KEY = (*SENDER_KEY, *RECEIVER_KEY, "amount_received", "receiving_currency")
RETURN_JOIN_KEY = (*RECEIVER_KEY, *SENDER_KEY, "amount_paid", "payment_currency")


def round_trips(arrivals: WatermarkedBatch) -> DataFrame:
    """Match transfers to returns of the same amount within ``ROUND_TRIP_MAX_GAP``.

    At least one leg of each pair must be in the current batch. The join key covers both accounts,
    the amount, the currency and a time slot, so few non-matching pairs are compared.
    """
    new_transfers = arrivals.fresh.withColumn("is_fresh", lit(True))
    legs, is_small = materialize_and_check_size(
        _build_round_trip_legs(
            new_transfers.unionByName(
                arrivals.earlier.withColumn("is_fresh", lit(False))
            )
        )
    )
    ts_micros = unix_micros("ts")
    slot = period_number(ts_micros, ROUND_TRIP_SLOT)
    last_slot = period_number(ts_micros + ROUND_TRIP_MAX_GAP, ROUND_TRIP_SLOT)
    outward_legs = legs.where(~col("is_back")).withColumn(
        "slot", explode(sequence(slot, last_slot))
    )
    return_legs = legs.where("is_back").select(
        "route", slot.alias("slot"), struct(*new_transfers.columns).alias("back")
    )
    join_key = ["route", "slot"]
    pairs = (
        outward_legs.join(broadcast(return_legs), join_key)
        if is_small
        else salted_join(outward_legs, return_legs, join_key)
    )
    return pairs.where(
        all_of(
            col(outward_col) == col("back")[return_col]
            for outward_col, return_col in zip(OUTWARD_JOIN_KEY, RETURN_JOIN_KEY)
        )
        & (unix_micros("back.ts") - ts_micros).between(1, ROUND_TRIP_MAX_GAP)
        & (col("is_fresh") | col("back.is_fresh"))
    ).select(
        col("msg_offset").alias("out_offset"),
        col("back.msg_offset").alias("back_offset"),
        col("ts").alias("out_ts"),
        col("back.ts").alias("back_ts"),
        *OUTWARD_JOIN_KEY,
    )


def settled_pass_throughs(arrivals: WatermarkedBatch) -> DataFrame:
    """Return pass-through payments that the watermark has just passed, so their funding is final."""
    is_newly_finalized = is_before_watermark(arrivals.new_mark) & ~is_before_watermark(
        arrivals.old_mark
    )
    finalized_transfers = materialize(
        arrivals.fresh.unionByName(arrivals.earlier).where(is_newly_finalized)
    )
    payer_keys = finalized_transfers.select(*SENDER_KEY).toDF(*RECEIVER_KEY)
    incoming_transfers = relevant_to(
        payer_keys,
        arrivals.earlier.where(is_before_watermark(arrivals.old_mark)),
        RECEIVER_KEY,
    )
    return detect_pass_throughs(
        finalized_transfers.unionByName(incoming_transfers)
    ).where(is_newly_finalized)


def _build_round_trip_legs(transfers: DataFrame) -> DataFrame:
    """Explode each transfer into an outward leg and a return leg, with the hashed join key as ``route``.

    Keep only routes with an outward leg before a return leg and at least one leg in the current batch.
    """
    routes = posexplode(
        array(xxhash64(*OUTWARD_JOIN_KEY), xxhash64(*RETURN_JOIN_KEY))
    ).alias("is_back", "route")
    is_return = col("is_back")
    legs = transfers.select("*", routes).withColumn("is_back", is_return == 1)
    has_later_return = F.min(when(~is_return, col("ts"))) < F.max(
        when(is_return, col("ts"))
    )
    candidate_routes = (
        legs.groupBy("route")
        .agg((has_later_return & F.max("is_fresh")).alias("is_wanted"))
        .where("is_wanted")
    )
    return sized_lookup(legs, candidate_routes.select("route"), ["route"], "left_semi")
