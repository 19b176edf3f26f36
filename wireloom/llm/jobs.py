"""Jobs that each apply a single operator to a full table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, length, sha2, size

from wireloom.llm import dataset, quality, toxicity
from wireloom.llm.decontamination import find_leaks
from wireloom.llm.line_chunks import remove_repeated_chunks
from wireloom.llm.near_duplicates import near_duplicate_classes
from wireloom.llm.pseudo_likelihood import MaskedModel
from wireloom.llm.repeated_spans import remove_repeated_spans
from wireloom.llm.secret_scan import SecretModel
from wireloom.llm.sentence_pieces import tokenize
from wireloom.llm.top_k import quantize, top_inner_products

# Maps each label to (number of folds, fold held out for evaluating its classifier).
HELD_OUT_FOLDS = {"quality": (4, 2), "toxic": (5, 0)}


def is_held_out(label: str) -> Column:
    n_folds, fold = HELD_OUT_FOLDS[label]
    return crc32(col("doc_id").cast("string")) % n_folds == fold


def read_training_labels(spark: SparkSession, data_dir: str, label: str) -> DataFrame:
    return dataset.read_labels(spark, data_dir, label).where(~is_held_out(label))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with boosted trees, holding a quarter of the labels out of training."""
    documents = dataset.read_documents(spark, data_dir)
    model = quality.QualityModel.fit(
        documents, read_training_labels(spark, data_dir, "quality")
    )
    return _predict_labels(documents, "quality", model.score(), quality.MIN_SCORE)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity after deobfuscating words, holding a fifth of the labels out of training."""
    documents = dataset.read_documents(spark, data_dir)
    model = toxicity.ToxicityModel.fit(
        documents, read_training_labels(spark, data_dir, "toxic")
    )
    return _predict_labels(documents, "toxic", model.score(), toxicity.MIN_SCORE)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a masked language model on the full corpus and compute each document's pseudo-log-likelihood."""
    documents = dataset.read_documents(spark, data_dir)
    return MaskedModel.fit(documents).score(documents)


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan all documents for credentials, using a forest trained on the labelled findings in ``data_dir``."""
    documents = dataset.read_documents(spark, data_dir)
    return SecretModel.fit(dataset.read_findings(spark, data_dir), documents).scan(
        documents, "source"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find exact and fuzzy matches of benchmark items in each document, with their positions."""
    return find_leaks(
        dataset.read_documents(spark, data_dir), dataset.read_benchmark(spark, data_dir)
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text without the line sequences that appear earlier in the corpus."""
    documents = dataset.read_documents(spark, data_dir).select("doc_id", "text")
    return remove_repeated_chunks(documents, count_as="n_lines_removed")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into classes of exact and near duplicates."""
    return near_duplicate_classes(dataset.read_documents(spark, data_dir))


def repeated_span_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all repeated 200-byte spans and report what was removed and retained per document."""
    return remove_repeated_spans(dataset.read_documents(spark, data_dir)).select(
        "doc_id",
        col("n_bytes").cast("bigint"),
        (col("n_bytes") - length("kept")).cast("bigint").alias("n_removed"),
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token ids and decoded text."""
    return tokenize(
        dataset.read_documents(spark, data_dir),
        dataset.get_piece_model_path(tokenizer_dir),
    ).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def nearest_embeddings(
    spark: SparkSession, data_dir: str, query_every: int = 100
) -> DataFrame:
    """Find the top 10 neighbours by inner product for each embedding whose id is a multiple of ``query_every``."""
    vectors = dataset.read_embeddings(spark, data_dir).select(
        "vec_id", quantize("embedding").alias("vector")
    )
    return top_inner_products(vectors, vectors.where(col("vec_id") % query_every == 0))


def _predict_labels(
    documents: DataFrame, label: str, score: Column, min_score: float
) -> DataFrame:
    scored = documents.select(
        "doc_id", is_held_out(label).alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= min_score).cast("int"))


JOBS = {
    job.__name__: job
    for job in (
        quality_scores,
        toxicity_scores,
        language_model_scores,
        secret_findings,
        benchmark_leaks,
        deduplicated_lines,
        near_duplicates,
        repeated_span_report,
        token_digests,
        nearest_embeddings,
    )
}
