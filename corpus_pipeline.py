"""Turn raw documents into training tokens: quality filtering, line and fuzzy deduplication, decontamination, encoding.

Each stage takes a Spark session, the previous stage's output, and the data directory containing
the labels and the benchmark. All stages except the last preserve their input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, size

from wireloom.llm import dataset
from wireloom.llm.decontamination import drop_leaks
from wireloom.llm.jobs import read_training_labels
from wireloom.llm.line_chunks import remove_repeated_chunks
from wireloom.llm.near_duplicates import drop_near_duplicates
from wireloom.llm.quality import QualityModel
from wireloom.llm.sentence_pieces import tokenize
from wireloom.runtime.scratch import ScratchTable, short_lived_scratch


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labelled documents in ``sf_dir``."""
    model = QualityModel.fit(
        dataset.read_documents(spark, sf_dir),
        read_training_labels(spark, sf_dir, "quality"),
    )
    return model.keep_good(docs)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated line sequences from each text and recompute ``n_chars`` if present. No rows are dropped."""
    deduplicated_df = remove_repeated_chunks(docs)
    if "n_chars" not in docs.columns:
        return deduplicated_df
    return deduplicated_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def keep_one_of_each_copy(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each cluster of exact and near-duplicates."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_leaks(docs, dataset.read_benchmark(spark, sf_dir))


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the token IDs, token count, source offsets and decoded text for each document."""
    return tokenize(docs, dataset.get_piece_model_path()).withColumn(
        "n_tokens", size("ids").cast("bigint")
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", remove_repeated_lines),
    ("minhash_near_dedup", keep_one_of_each_copy),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("sentencepiece_encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each stage's output to shared storage as Parquet."""
    docs = dataset.read_documents(spark, sf_dir)
    checkpoint = ScratchTable(spark)
    for _, stage in STAGES:
        with short_lived_scratch(spark):
            checkpoint.save(stage(spark, docs, sf_dir))
        docs = checkpoint.rows
    return docs
