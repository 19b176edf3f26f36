"""Test the pipeline end to end on a synthetic corpus that exercises every stage."""

import random

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from tests.llm.corpus import CONFLICTING_COLUMNS, apply_random_edits, generate_text
from tests.support import rows
from wireloom.llm import dataset

DOCUMENT_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "n_chars": pa.int64()}
)


def write_dataset(
    data_dir,
    texts: list[tuple],
    quality_labels: dict[int, int],
    benchmark_items: list[str],
) -> str:
    records = [
        {"doc_id": doc_id, "text": text, "n_chars": text and len(text) or None}
        for doc_id, text in texts
    ]
    documents = pa.Table.from_pylist(
        records,
        pa.schema(
            [*DOCUMENT_SCHEMA, *((name, pa.string()) for name in CONFLICTING_COLUMNS)]
        ),
    )
    labels = {
        "doc_id": pa.array(quality_labels.keys(), pa.int64()),
        "quality": pa.array(quality_labels.values(), pa.int32()),
    }
    benchmark = {
        "item_id": pa.array(range(len(benchmark_items)), pa.int64()),
        "text": pa.array(benchmark_items, pa.string()),
    }
    for name, table in {
        "documents": documents,
        "labels": pa.table(labels),
        "benchmark": pa.table(benchmark),
    }.items():
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def test_each_stage_removes_expected_content_and_preserves_clean_documents(
    spark, tmp_path, monkeypatch
):
    benchmark_item = generate_text(900, 30)
    footer = "\n".join(generate_text(n, 10) for n in range(800, 830))
    clean = {n: generate_text(n, 100) for n in range(60)}
    low_quality = {
        n: generate_text(n).upper().replace(" ", "!!$ ") for n in range(60, 90)
    }
    injected = {n: f"{generate_text(n, 400)}\n{footer}" for n in (100, 101)}
    injected |= {
        102: " ".join(apply_random_edits(clean[0].split(), 2, random.Random(1))),
        103: f"{generate_text(103)} {benchmark_item}",
    }
    texts = [
        *(clean | low_quality | injected).items(),
        (1, clean[1]),
        (None, clean[2]),
        (200, None),
        (201, ""),
    ]
    labels = dict.fromkeys(clean, 1) | dict.fromkeys(low_quality, 0)
    data_dir = write_dataset(tmp_path, texts, labels, [benchmark_item])
    stage_inputs = []

    def record_inputs(stage):
        def wrapper(spark, docs, sf_dir):
            assert docs.dtypes == dataset.read_documents(spark, sf_dir).dtypes
            stage_inputs.append(
                rows(docs.where("text != ''"), "doc_id", "text", "n_chars")
            )
            return stage(spark, docs, sf_dir)

        return wrapper

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, record_inputs(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    encoded_df = corpus_pipeline.run(spark, data_dir).where("n_tokens > 0")
    _, quality_ids, line_dedup_ids, near_dedup_ids, final_ids = (
        [row[0] for row in stage_rows] for stage_rows in stage_inputs
    )
    assert (
        quality_ids == line_dedup_ids == [None, 0, 1, *range(1, 60), 100, 101, 102, 103]
    )
    assert near_dedup_ids == [*clean, 100, 101, 103]
    assert final_ids == [*clean, 100, 101]
    assert all(len(text) == n_chars for _, text, n_chars in stage_inputs[-1])
    decoded = dict(rows(encoded_df, "doc_id", "decoded"))
    assert decoded.pop(101).count("\n") < 10
    assert decoded == clean | {100: injected[100]}


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert rows(corpus_pipeline.run(spark, write_dataset(tmp_path, [], {}, []))) == []
