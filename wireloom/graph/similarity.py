"""Set-similarity join that finds accounts with largely the same payees."""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    element_at,
    explode,
    greatest,
    least,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    xxhash64,
)

from wireloom.functions.accounts import has_distinct_accounts
from wireloom.graph.network import AccountNetwork
from wireloom.operators.ordered import running_totals
from wireloom.operators.skew import lookup, salted_join
from wireloom.runtime.scratch import materialize, self_cleaning
from wireloom.schema import ACCOUNT_KEY_COLUMNS

# A payee with more payers than this is an unselective join key, so short lists use composite keys of several payees.
POPULAR_PAYEE_THRESHOLD = 32
SHORT_LIST_THRESHOLD = 10
PAYEES_PER_KEY = 4


@self_cleaning
def similar_payers(
    transfers: DataFrame, threshold: Fraction = Fraction(1, 2), least_payees: int = 5
) -> DataFrame:
    """Return all account pairs whose payee sets have a Jaccard similarity of at least ``threshold``.

    The search is exact and uses prefix filtering: with payees sorted from rarest to most popular, two
    similar lists must share a payee in their prefixes (Xiao et al., "Efficient Similarity Joins for Near
    Duplicate Detection", 2008). A popular payee counts fully toward the similarity, but generates
    candidate pairs only among payers that have few rarer payees and share several more.
    """
    network = AccountNetwork(transfers.where(has_distinct_accounts()))
    payee_lists = _build_payee_lists(network.links().select("src", "dst"), least_payees)
    candidates = _find_candidate_pairs(payee_lists, threshold, least_payees)

    smaller_payees = candidates.join(
        payee_lists.select(col("src").alias("smaller"), "dst"), "smaller"
    )
    shared_payees = smaller_payees.join(
        payee_lists.select(col("src").alias("larger"), "dst"), ["larger", "dst"]
    )
    overlaps = shared_payees.groupBy("smaller", "larger", "both_sizes").agg(
        count("*").alias("n_shared")
    )
    union_size = col("both_sizes") - col("n_shared")
    pairs = overlaps.where(_meets_ratio(col("n_shared"), threshold, union_size))

    for side in ("smaller", "larger"):
        pairs = pairs.join(
            network.accounts.select("id", struct(*ACCOUNT_KEY_COLUMNS)).toDF(
                side, f"{side}_name"
            ),
            side,
        )
    ordered = {
        "a": least("smaller_name", "larger_name"),
        "b": greatest("smaller_name", "larger_name"),
    }
    key_columns = [
        account[field].alias(f"{field}_{suffix}")
        for suffix, account in ordered.items()
        for field in ACCOUNT_KEY_COLUMNS
    ]
    return pairs.select(
        *key_columns, "n_shared", (col("n_shared") / union_size).alias("similarity")
    )


def _build_payee_lists(links: DataFrame, least_payees: int) -> DataFrame:
    """Annotate links with the payer's list ``size`` and ``rest``, the length of the suffix starting at this payee.

    Payees with a single payer are dropped: they cannot be shared, and they sort first so do not affect ``rest``.
    """
    list_sizes = (
        links.groupBy("src")
        .agg(count("*").alias("size"))
        .where(col("size") >= least_payees)
    )
    payee_rarity = (
        links.groupBy("dst")
        .agg((-count("*")).alias("rarity"))
        .where(col("rarity") < -1)
    )
    shared_links = materialize(
        lookup(
            lookup(links, list_sizes, ["src"], "inner"), payee_rarity, ["dst"], "inner"
        )
    )
    ranked_links = running_totals(shared_links, ["src"], ["rarity", "dst"], rest=lit(1))
    return materialize(
        ranked_links.withColumn(
            "is_popular", col("rarity") < -POPULAR_PAYEE_THRESHOLD
        ).drop("rarity")
    )


def _find_candidate_pairs(
    payee_lists: DataFrame, threshold: Fraction, least_payees: int
) -> DataFrame:
    """Return pairs sharing a join key whose suffixes are long enough to reach the threshold. ``a`` has the shorter list."""
    overlap_ratio = threshold / (1 + threshold)
    payees_per_key = min(PAYEES_PER_KEY, math.ceil(2 * least_payees * overlap_ratio))
    uses_single_key = ~col("is_popular") | (col("size") > SHORT_LIST_THRESHOLD)

    def build_keys(min_ratio: Fraction, max_size: int) -> DataFrame:
        single_keys = payee_lists.where(
            uses_single_key & _meets_ratio(col("rest"), min_ratio, col("size"))
        )
        composite_keys = _build_combination_keys(
            payee_lists.where(col("is_popular") & (col("size") <= max_size)),
            min_ratio,
            payees_per_key,
        )
        return materialize(
            composite_keys.union(single_keys.select("src", "size", "rest", "dst"))
        )

    a = build_keys(2 * overlap_ratio, SHORT_LIST_THRESHOLD).alias("a")
    b = build_keys(threshold, int(SHORT_LIST_THRESHOLD / threshold)).alias("b")
    total_size = col("a.size") + col("b.size")
    pairs = salted_join(a, b, ["key"]).where(
        (struct("a.size", "a.src") < struct("b.size", "b.src"))
        & _meets_ratio(least("a.rest", "b.rest"), overlap_ratio, total_size)
    )
    return (
        pairs.select("a.src", "b.src", total_size)
        .toDF("smaller", "larger", "both_sizes")
        .distinct()
    )


def _build_combination_keys(
    suffixes: DataFrame, min_ratio: Fraction, payees_per_key: int
) -> DataFrame:
    """Build a ``key`` for each combination of suffix payees that could be the first ones shared with a similar list."""
    sorted_payees = sort_array(collect_list(struct("rest", "dst")))["dst"]
    combinations = suffixes.groupBy("src", "size").agg(sorted_payees.alias("payees"))
    max_position = size("payees")
    for n in range(payees_per_key):
        position = col(f"place_{n}")
        combinations = combinations.where(max_position > 0).withColumn(
            f"place_{n}", explode(sequence(lit(1), max_position))
        )
        combinations = combinations.where(
            _meets_ratio(position + n, min_ratio, col("size"))
        )
        max_position = position - 1
    key = xxhash64(
        *(element_at("payees", col(f"place_{n}")) for n in range(payees_per_key))
    )
    return combinations.select(
        "src", "size", col("place_0").alias("rest"), key.alias("key")
    )


def _meets_ratio(value: Column, min_ratio: Fraction, total: Column) -> Column:
    return value * min_ratio.denominator >= total * min_ratio.numerator
