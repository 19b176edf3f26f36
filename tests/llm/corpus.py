"""Helpers for building small synthetic test corpora."""

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wen dor lin mas tor ver".split()
# Column names that the operators use internally.
CONFLICTING_COLUMNS = "doc row hash span spans chunk bytes score label id sketch digest count rank bucket tokens path".split()


def generate_text(seed: int, n_words: int = 60) -> str:
    """Generate sentences of synthetic words with a skewed frequency distribution."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES, k=rng.choice([1, 2, 2, 3, 4])))
        for _ in range(n_words)
    ]
    return " ".join(
        " ".join(words[i : i + 10]).capitalize() + "." for i in range(0, n_words, 10)
    )


def make_df(
    spark: SparkSession, records: Iterable[tuple], **columns: pa.DataType
) -> DataFrame:
    schema = pa.schema(columns)
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(columns, row)) for row in records], schema)
    )


def make_documents_df(
    spark: SparkSession, records: Iterable[tuple[int | None, str | bytes | None]]
) -> DataFrame:
    """Build a DataFrame of IDs and texts, with extra columns to expose name collisions and quoting bugs."""
    base_df = make_df(spark, records, doc_id=pa.int64(), text=pa.binary()).withColumn(
        "text", col("text").cast("string")
    )
    return base_df.select(
        "*",
        *(lit(name).alias(name) for name in CONFLICTING_COLUMNS),
        lit(None).cast("int").alias("a.b c"),
    )


def make_labels_df(
    spark: SparkSession, records: Iterable[tuple[int | None, int | None]]
) -> DataFrame:
    return make_df(spark, records, doc_id=pa.int64(), label=pa.int32())


def make_edge_case_records() -> list[tuple]:
    """Return records with nulls, empty and blank texts, invalid UTF-8, duplicate rows and IDs, and very long texts."""
    return [
        (9000, None),
        (9001, ""),
        (9002, " \n\n\t "),
        (9003, b"caf\xc3 \xff\xfe ok"),
        (9004, "日本語のテキスト 🙂 İß\0"),
        (9005, generate_text(9005)),
        (9005, generate_text(9005)),
        (9005, generate_text(9006)),
        (None, generate_text(9007)),
        (None, None),
        (9008, generate_text(9008, 50_000)),
        (9009, "x" * 300_000),
    ]


def edit_distance(source: Sequence, target: Sequence, anywhere: bool = False) -> int:
    """Compute unbanded Levenshtein distance. With ``anywhere``, compare against the closest substring of ``target``."""
    row = [0 if anywhere else j for j in range(len(target) + 1)]
    for i, a in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(target):
            row.append(min(prev_row[j] + (a != b), prev_row[j + 1] + 1, row[j] + 1))
    return min(row) if anywhere else row[-1]


def apply_random_edits(
    words: Sequence[str], n_edits: int, rng: random.Random
) -> list[str]:
    edited = list(words)
    for index in sorted(rng.sample(range(len(edited)), n_edits), reverse=True):
        new_word = f"new{rng.randrange(10**6)}"
        edited[index : index + 1] = rng.choice(
            [[], [new_word], [edited[index], new_word]]
        )
    return edited


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
