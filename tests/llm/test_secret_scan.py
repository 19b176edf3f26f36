"""Tests for secret scanning. All credentials are fake."""

import random
import string

import pytest
from pyspark.sql.functions import col, lit, when

from tests.llm.corpus import make_documents_df, make_edge_case_records, generate_text
from tests.support import rows
from wireloom import cli
from wireloom.llm.jobs import JOBS
from wireloom.llm.secret_scan import SecretModel, find_candidates

N_SECRET_KINDS = 8


def make_text(n: int) -> str:
    """Generate text with a secret for even n, or a negative example differing from n - 1 in one feature for odd n."""
    rng = random.Random(n)
    token = "".join(
        rng.choices(string.ascii_letters + string.digits, k=rng.randint(20, 40))
    )
    letters = "".join(rng.choices(string.ascii_lowercase, k=24))
    words = "".join(
        word
        for word in generate_text(n % 5).lower().split()
        if word.isalpha() and len(word) > 3
    )[n % 40 :][:24]
    digest = f"{rng.getrandbits(160):040x}"
    snippets = [f"password={token}", "password=your_password_here", letters, words]
    snippets += [f"bearer {digest}", f"commit {digest}", token, token]
    return f"{generate_text(n, 8)} {snippets[n % N_SECRET_KINDS]} {generate_text(n + 1, 8)}"


def make_corpus_df(spark, doc_ids):
    path = when(
        col("doc_id") % N_SECRET_KINDS == 7, "tests/fixtures/keys.txt"
    ).otherwise("src/settings.txt")
    return make_documents_df(spark, [(n, make_text(n)) for n in doc_ids]).withColumn(
        "file", path
    )


@pytest.fixture(scope="module")
def model(spark):
    training_df = make_corpus_df(spark, range(1200))
    is_secret = when(col("doc_id") > 10, col("doc_id") % 2 == 0)
    findings_df = find_candidates(training_df, "file").withColumn(
        "is_secret", is_secret
    )
    return SecretModel.fit(
        findings_df, make_documents_df(spark, [(n, generate_text(n)) for n in range(5)])
    )


def test_extracts_complete_candidates_without_duplicates(spark):
    key = "QUJD" * 8 + "\n" + "REVG" * 8
    expected_by_text = {
        "é api_key = 'hunter2hunter2' ok": ("assignment", "hunter2hunter2"),
        '{"Password": "' + "aB3" * 10 + '"}': ("assignment", "aB3" * 10),
        "postgres://app:s3cr3t@db.example.com": ("url_password", "s3cr3t"),
        "🙂 AKIA" + "Q7" * 8 + ".": ("long_token", "AKIA" + "Q7" * 8),
        f"-----BEGIN RSA PRIVATE KEY-----\n{key}\n-----END RSA PRIVATE KEY-----": (
            "private_key",
            key,
        ),
    }
    input_df = make_documents_df(
        spark,
        enumerate(
            [*expected_by_text, "Note: nothing here, key=abc, card 4000000000000000"]
        ),
    )
    candidates = rows(
        find_candidates(input_df, "path"), "doc_id", "rule", "value", "begin", "end"
    )
    assert [row[1:3] for row in candidates] == list(expected_by_text.values())
    assert all(
        text[begin:end] == value
        for text, (_, _, value, begin, end) in zip(expected_by_text, candidates)
    )


def test_detects_whitespace_padded_assignments_with_key_names(spark):
    # This password is fake test data.
    separators = [
        ":    ",
        ":" + "\t" * 5,
        " =" + " " * 60 + "'",
        " " * 60 + "= ",
        " " * 40 + "=>" + " " * 40,
    ]
    texts = [
        f"{name}{separator}hunter2xyz"
        for name in ("password", "colour")
        for separator in separators
    ]
    candidates = rows(
        find_candidates(make_documents_df(spark, enumerate(texts)), "path"),
        "doc_id",
        "rule",
        "value",
        "before",
    )
    assert candidates == [
        (n, "assignment", "hunter2xyz", f"password{separator}")
        for n, separator in enumerate(separators)
    ]


def test_shape_dictionary_context_and_path_features_reduce_false_positives(
    spark, model
):
    holdout_ids = range(2000, 2800)
    flagged_ids = {
        n
        for (n,) in rows(
            model.scan(make_corpus_df(spark, holdout_ids), "file"), "doc_id"
        )
    }
    for kind in range(N_SECRET_KINDS):
        assert (
            sum(
                (n in flagged_ids) == (n % 2 == 0)
                for n in holdout_ids[kind::N_SECRET_KINDS]
            )
            >= 90
        )


def test_scans_edge_case_rows_in_full_and_omits_secret_values(spark, model):
    long_text = f"{generate_text(1, 50_000)} {make_text(0)}"
    edge_case_df = make_documents_df(
        spark,
        [
            *make_edge_case_records(),
            (1, long_text),
            (None, make_text(8)),
            (2, make_text(16)),
            (2, make_text(16)),
        ],
    )
    findings_df = model.scan(
        edge_case_df.where("doc_id is distinct from 9009"), lit(None).cast("string")
    )
    assert findings_df.columns == ["doc_id", "path", "rule", "begin", "end", "score"]
    assert rows(findings_df, "doc_id", "path") == [
        (None, None),
        (1, None),
        (2, None),
        (2, None),
    ]
    assert rows(
        model.scan(edge_case_df.where("doc_id = 9009"), "path", min_score=0),
        "begin",
        "end",
    ) == [(0, 300_000)]


def test_cli_trains_on_labelled_findings_in_data_dir(spark, tmp_path, out, monkeypatch):
    input_df = make_corpus_df(spark, range(400)).select(
        "doc_id", "text", col("file").alias("source")
    )
    input_df.write.parquet(f"{tmp_path}/documents.parquet")
    findings_df = find_candidates(input_df, "source").withColumn(
        "is_secret", col("doc_id") % 2 == 0
    )
    findings_df.write.parquet(f"{tmp_path}/findings.parquet")
    monkeypatch.setattr(cli, "build_session", lambda *args: spark)
    cli.main(["secret_findings", "--data", str(tmp_path), "--save", out], JOBS)
    assert rows(spark.read.parquet(out), "doc_id") == [(n,) for n in range(0, 400, 2)]


def test_empty_tables(spark, model):
    empty_df = make_corpus_df(spark, [])
    assert rows(model.scan(empty_df, "file")) == []
    untrained_model = SecretModel.fit(
        find_candidates(empty_df, "file").withColumn("is_secret", lit(True)), empty_df
    )
    assert rows(
        untrained_model.scan(make_corpus_df(spark, [0]), "file", min_score=0), "score"
    ) == [(0.0,)]
