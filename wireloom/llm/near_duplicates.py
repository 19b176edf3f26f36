"""Near-duplicate detection using Order MinHash candidates verified by sequence alignment.

Two texts are linked if their sketches share a key and they pass the alignment check. A class is a connected
component of these links. The result matches an all-pairs comparison within each bucket, at a much lower cost:

1. Exact duplicates are collapsed into one text.
2. Each text is aligned with the pivot (most central text) of each of its buckets. This resolves a near-duplicate
   group of any size with one comparison per member. These links form provisional clusters (the ``camp`` column).
3. In buckets that still span several clusters, texts are paired by prefix filtering on their rarest shingles
   (Xiao et al., 2008). No matching pair is missed, and texts that share only boilerplate
   are never paired.

Joins on a text, class, bucket or shingle salt any key that has more than one partition's share of the rows.
"""

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_overlap,
    arrow_udf,
    ceil,
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    monotonically_increasing_id,
    nvl,
    row_number,
    sha2,
    size,
    struct,
    unhex,
)

from wireloom.graph.connectivity import connected_components
from wireloom.llm.documents import (
    document_key,
    pack_documents,
    text_bytes,
    join_findings,
)
from wireloom.llm.order_sketches import (
    SimilarityConfig,
    hashes_to_numpy,
    hashes_to_arrow,
    labelled,
)
from wireloom.llm.workers import map_texts
from wireloom.operators.skew import find_hot_keys, salted_join, salted_lookup
from wireloom.runtime.scratch import materialize, self_cleaning

HASHES_SQL_TYPE = "array<bigint>"


def near_duplicate_classes(
    documents: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``class_id`` (smallest id in its class) and ``class_size`` (rows in its class).

    A text with no words matches only its exact duplicates, so null and empty texts form one class.
    Repeated rows count as duplicates. ``class_id`` is null if every id in the class is null.
    """
    return _assign_classes(documents, likeness).select(
        "doc_id", "class_id", "class_size"
    )


def drop_near_duplicates(
    documents: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each class of ``near_duplicate_classes``, breaking ties arbitrarily."""
    representatives = (
        _assign_classes(documents, likeness).where("is_first").select("doc")
    )
    return (
        join_findings(pack_documents(documents), representatives, "left_semi")
        .dropDuplicates(["doc"])
        .select("row.*")
    )


@self_cleaning
def _assign_classes(documents: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    sketch = map_texts(
        "text", lambda block: hashes_to_arrow(likeness.sketches(block)), HASHES_SQL_TYPE
    )
    digest = unhex(sha2(text_bytes(), 256))
    rows = materialize(
        documents.select(
            "doc_id", document_key(), digest.alias("digest"), sketch.alias("sketch")
        )
    )
    distinct_texts = rows.groupBy("digest", "sketch").agg(
        F.min("doc").alias("doc"),
        F.min("doc_id").alias("doc_id"),
        count("*").alias("n_rows"),
    )
    texts = materialize(distinct_texts.withColumn("id", monotonically_increasing_id()))

    components = _find_components(_find_duplicate_links(texts, documents, likeness))
    grouped = materialize(
        texts.drop("sketch")
        .join(components, "id", "left")
        .withColumn("group", nvl("group", "id"))
    )
    classes = grouped.groupBy("group").agg(
        F.min("doc").alias("first"),
        F.min("doc_id").alias("class_id"),
        F.sum("n_rows").alias("class_size"),
    )
    members = _skew_safe_lookup(
        rows.drop("sketch"),
        _skew_safe_lookup(grouped.select("digest", "group"), classes, "group"),
        "digest",
    )
    return members.select(
        "doc_id",
        "doc",
        "class_id",
        "class_size",
        (col("doc") == col("first")).alias("is_first"),
    )


@self_cleaning
def _find_duplicate_links(
    texts: DataFrame, documents: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return enough (``src``, ``dst``) edges between texts to connect each class."""
    pivot_assignments = materialize(_assign_bucket_pivots(texts))
    pivot_pairs = materialize(
        pivot_assignments.select("id", "pivot").toDF("src", "dst").distinct()
    )
    candidate_texts = texts.join(
        pivot_pairs.select(explode(array("src", "dst")).alias("id")), "id", "left_semi"
    )
    profiles = materialize(_compute_text_profiles(candidate_texts, documents, likeness))
    clusters = _find_components(
        materialize(_aligned(pivot_pairs, profiles, likeness))
    ).toDF("id", "camp")

    unresolved_texts = _find_unresolved_texts(pivot_assignments, clusters).join(
        profiles, "id"
    )
    cross_cluster_pairs = materialize(
        _find_rare_shingle_pairs(unresolved_texts, likeness)
    )
    return clusters.toDF("src", "dst").union(
        _aligned(cross_cluster_pairs, profiles, likeness)
    )


def _find_components(edges: DataFrame) -> DataFrame:
    """Return the connected component (``group``) of each ``id`` that appears in an edge."""
    return connected_components(
        edges.select(explode(array("src", "dst")).alias("id")).distinct(), edges
    )


def _skew_safe_lookup(
    rows: DataFrame, lookup_table: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    return salted_lookup(rows, lookup_table, [key], find_hot_keys(rows, [key]), how)


def _assign_bucket_pivots(texts: DataFrame) -> DataFrame:
    """Choose a ``pivot`` for each ``bucket`` and pair it with the ``id`` of every other text in that bucket.

    The pivot is the text with the largest total bucket size. Among near duplicates, it is the closest to all others.
    """
    members = texts.select("id", explode("sketch").alias("bucket"))
    bucket_sizes = members.groupBy("bucket").count().where(col("count") > 1)
    shared_buckets = _skew_safe_lookup(members, bucket_sizes, "bucket")
    weighted = materialize(
        shared_buckets.select(
            "bucket",
            "id",
            F.sum("count").over(Window.partitionBy("id")).alias("weight"),
        )
    )
    pivots = weighted.groupBy("bucket").agg(
        F.max(struct("weight", "id"))["id"].alias("pivot")
    )
    return _skew_safe_lookup(weighted.drop("weight"), pivots, "bucket").where(
        col("id") != col("pivot")
    )


def _compute_text_profiles(
    texts: DataFrame, documents: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return the ``sketch`` and ``shingles`` for each text ``id``."""
    with_text = join_findings(
        documents.select(document_key(), "text"), texts.select("doc", "id", "sketch")
    )
    shingles = map_texts(
        "text", lambda block: hashes_to_arrow(likeness.shingles(block)), HASHES_SQL_TYPE
    )
    return with_text.distinct().select("id", "sketch", shingles.alias("shingles"))


def _aligned(
    pairs: DataFrame, profiles: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Keep the pairs that share a sketch key and are near duplicates. Texts that are hot join keys are salted."""

    @arrow_udf("boolean")
    def are_near_duplicates(src_shingles: pa.Array, dst_shingles: pa.Array) -> pa.Array:
        return pa.array(
            map(
                likeness.holds,
                hashes_to_numpy(src_shingles),
                hashes_to_numpy(dst_shingles),
            ),
            pa.bool_(),
        )

    joined = pairs
    for endpoint in ("src", "dst"):
        endpoint_profiles = profiles.toDF(
            endpoint, f"{endpoint}_sketch", f"{endpoint}_shingles"
        ).hint("merge")
        joined = salted_lookup(
            joined,
            endpoint_profiles,
            [endpoint],
            find_hot_keys(pairs, [endpoint]),
            "inner",
        )
    candidates = joined.where(arrays_overlap("src_sketch", "dst_sketch"))
    return candidates.where(are_near_duplicates("src_shingles", "dst_shingles")).select(
        *pairs.columns
    )


def _find_unresolved_texts(
    pivot_assignments: DataFrame, clusters: DataFrame
) -> DataFrame:
    """Return texts in buckets that span several clusters (``camp``). An unlinked text is its own cluster."""
    members = materialize(
        pivot_assignments.join(clusters, "id", "left").select(
            "bucket", "id", nvl("camp", "id").alias("camp")
        )
    )
    mixed_buckets = (
        members.groupBy("bucket")
        .agg((F.min("camp") < F.max("camp")).alias("is_mixed"))
        .where("is_mixed")
    )
    return (
        _skew_safe_lookup(members, mixed_buckets, "bucket", "left_semi")
        .select("id", "camp")
        .distinct()
    )


def _find_rare_shingle_pairs(texts: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Return all cross-cluster pairs that may share enough shingles to be near duplicates.

    With shingles ranked by descending frequency, such a pair's rarest shared shingle has a rank of at least
    the required overlap in both texts. Only texts outside that shingle's largest cluster probe for matches.
    """

    @arrow_udf(HASHES_SQL_TYPE)
    def label_occurrences(shingles: pa.Array) -> pa.Array:
        return hashes_to_arrow(list(map(labelled, hashes_to_numpy(shingles))))

    min_overlap = ceil(size("shingles") * likeness.similarity - 1e-6).cast("int")
    shingle_lists = materialize(
        texts.select(
            "id",
            "camp",
            min_overlap.alias("needed"),
            label_occurrences("shingles").alias("shingles"),
        )
    )
    postings = shingle_lists.select("id", explode("shingles").alias("shingle"))
    shared_postings = _skew_safe_lookup(
        postings, postings.groupBy("shingle").count().where(col("count") > 1), "shingle"
    )
    rank = row_number().over(Window.partitionBy("id").orderBy(desc("count"), "shingle"))
    ranked = shared_postings.select("id", "shingle", rank.alias("rank")).join(
        shingle_lists.drop("shingles"), "id"
    )
    rare_postings = materialize(ranked.where(col("rank") >= col("needed")))

    largest = F.max(struct("count", "camp"))["camp"].alias("largest")
    largest_clusters = (
        rare_postings.groupBy("shingle", "camp").count().groupBy("shingle").agg(largest)
    )
    probes = materialize(
        _skew_safe_lookup(rare_postings, largest_clusters, "shingle").where(
            col("camp") != col("largest")
        )
    )
    entry = struct("id", "camp", "rank", "needed")
    join_sides = probes.select("shingle", entry.alias("a")), rare_postings.select(
        "shingle", entry.alias("b")
    )
    joined = salted_join(*join_sides, ["shingle"])
    may_align = least("a.rank", "b.rank") >= greatest("a.needed", "b.needed")
    pairs = joined.where((col("a.camp") != col("b.camp")) & may_align)
    return pairs.select(
        least("a.id", "b.id").alias("src"), greatest("a.id", "b.id").alias("dst")
    ).distinct()
