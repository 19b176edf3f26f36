"""Test the jobs on the sample tables against reference SQL, the SentencePiece library and held-out labels."""

import hashlib
import zlib

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

from tests.support import rows
from wireloom.llm import dataset, jobs, jobs_sql


def read(data_dir, table_name: str) -> pa.Table:
    return pq.read_table(f"{data_dir}/{table_name}.parquet")


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (jobs.nearest_embeddings, jobs_sql.NEAREST_EMBEDDINGS),
        (jobs.repeated_span_report, jobs_sql.REPEATED_SPAN_REPORT),
    ],
    ids=["nearest_embeddings", "repeated_span_report"],
)
def test_jobs_match_reference_sql(spark, sample_dir, job, sql):
    with duckdb.connect() as connection:
        for table_name in ("documents", "embeddings"):
            connection.register(table_name, read(sample_dir, table_name))
        expected = connection.sql(sql).to_arrow_table()
    actual = job(spark, sample_dir).toArrow()
    assert (actual.column_names, actual.schema.types) == (
        expected.column_names,
        expected.schema.types,
    )
    assert rows(actual) == rows(expected) != []


def test_token_digests_match_sentencepiece(spark, sample_dir):
    tokenizer = SentencePieceProcessor(model_file=dataset.get_piece_model_path())
    expected = []
    for doc_id, text in rows(read(sample_dir, "documents"), "doc_id", "text"):
        token_ids = tokenizer.encode(text)
        hash_inputs = ",".join(map(str, token_ids)), tokenizer.decode(token_ids)
        expected.append(
            (
                doc_id,
                len(token_ids),
                *(hashlib.sha256(value.encode()).hexdigest() for value in hash_inputs),
            )
        )
    assert rows(jobs.token_digests(spark, sample_dir)) == expected


@pytest.mark.parametrize(
    ("job", "label", "n_folds", "fold", "cut"),
    [
        (jobs.quality_scores, "quality", 4, 2, 0.7),
        (jobs.toxicity_scores, "toxic", 5, 0, 0.5),
    ],
    ids=["quality", "toxicity"],
)
def test_classifiers_generalize_without_label_leakage(
    spark, larger_sample_dir, tmp_path, job, label, n_folds, fold, cut
):
    true_labels = dict(rows(read(larger_sample_dir, "labels"), "doc_id", label))
    scored_rows = rows(job(spark, larger_sample_dir))
    assert [row[:1] for row in scored_rows] == rows(
        read(larger_sample_dir, "documents"), "doc_id"
    )
    for doc_id, held_out, score, predicted in scored_rows:
        assert (held_out, predicted) == (
            zlib.crc32(str(doc_id).encode()) % n_folds == fold,
            score >= cut,
        )
    held_out_predictions = {
        doc_id: predicted
        for doc_id, held_out, _, predicted in scored_rows
        if held_out and doc_id in true_labels
    }
    assert sum(
        true_labels[doc_id] == predicted
        for doc_id, predicted in held_out_predictions.items()
    ) >= 0.95 * len(held_out_predictions)

    flipped_labels = [
        1 - value if doc_id in held_out_predictions else value
        for doc_id, value in true_labels.items()
    ]
    pq.write_table(
        pa.table({"doc_id": list(true_labels), label: flipped_labels}),
        tmp_path / "labels.parquet",
    )
    pq.write_table(
        read(larger_sample_dir, "documents").select(["doc_id", "text"]),
        tmp_path / "documents.parquet",
    )
    assert rows(job(spark, str(tmp_path))) == scored_rows
