"""Helpers for reading the corpus tables in a data directory and locating the tokenizer model."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

TOKENIZER_ENV_VAR = "TOKENIZER_DIR"
PIECE_MODEL_FILENAME = "piece_bpe_32k.model"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table: ``doc_id``, ``text``, ``source`` and any other metadata columns."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_labels(spark: SparkSession, data_dir: str, label_column: str) -> DataFrame:
    """Read ``doc_id`` and ``label`` for the labelled documents. ``label_column`` is ``quality`` or ``toxic``."""
    return spark.read.parquet(f"{data_dir}/labels.parquet").select(
        "doc_id", col(label_column).alias("label")
    )


def read_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the secret scan's candidate findings, each labelled with ``is_secret``."""
    return spark.read.parquet(f"{data_dir}/findings.parquet")


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the evaluation items (``item_id``, ``text``) that must be excluded from training data."""
    return spark.read.parquet(f"{data_dir}/benchmark.parquet")


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the embeddings table: ``vec_id`` and ``embedding``."""
    return spark.read.parquet(f"{data_dir}/embeddings.parquet")


def get_piece_model_path(tokenizer_dir: str | None = None) -> str:
    """Return the path of the SentencePiece model in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(
        tokenizer_dir or os.environ[TOKENIZER_ENV_VAR], PIECE_MODEL_FILENAME
    )
