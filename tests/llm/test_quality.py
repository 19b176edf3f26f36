"""Tests for the quality classifier. All low-quality text is synthetic."""

import pytest

from tests.llm.corpus import (
    make_documents_df,
    make_labels_df,
    make_edge_case_records,
    get_physical_plan,
    generate_text,
)
from tests.support import sort_rows, rows
from wireloom.llm.documents import labelled_sample
from wireloom.llm.quality import QualityModel, compute_text_statistics
from wireloom.llm.text import TextBlock

TEXT_CORRUPTIONS = (
    str.upper,
    lambda text: text.replace(" ", "### "),
    lambda text: "buy " * (len(text) // 4),
)


def make_text(n: int) -> str:
    text = generate_text(n, 20 + n % 90)
    return text if n % 4 else TEXT_CORRUPTIONS[n % 3](text)


@pytest.fixture(scope="module")
def model(spark):
    labels = [
        *((n, int(n % 4 > 0)) for n in range(200)),
        (9000, None),
        (None, 1),
        (9005, 1),
        (9005, 1),
        (77_777, 0),
    ]
    corpus_df = make_documents_df(
        spark, [*((n, make_text(n)) for n in range(200)), *make_edge_case_records()]
    )
    return QualityModel.fit(corpus_df, make_labels_df(spark, labels))


def test_statistics_are_computed_over_full_text():
    stats = compute_text_statistics(TextBlock.of(["Go go GO 42!\nÉté #\nÉté #", None]))
    assert stats["capital_share"][0] == 5 / 24
    assert stats["symbol_share"][0] == 2 / 24
    assert stats["echoed_word_share"][0] == stats["repeated_word_share"][0] == 3 / 6
    assert stats["finished_line_share"][0] == 1 / 3
    assert stats["distinct_line_share"][0] == 2 / 3
    assert {values[1] for values in stats.values()} == {0}


def test_filters_unseen_low_quality_documents_and_preserves_schema(spark, model):
    holdout_df = make_documents_df(
        spark,
        [(n, make_text(n)) for n in range(200, 400)]
        + [(400, generate_text(1) + make_text(0) * 50)],
    )
    filtered_df = model.keep_good(holdout_df)
    assert filtered_df.schema == holdout_df.schema
    assert rows(filtered_df, "doc_id") == [(n,) for n in range(200, 400) if n % 4]
    assert get_physical_plan(filtered_df).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_physical_plan(filtered_df)


def test_edge_case_scores_are_independent_of_partitioning(spark, model):
    edge_case_df = make_documents_df(spark, make_edge_case_records())
    scores, repartitioned_scores = (
        rows(df.select("doc_id", model.score()))
        for df in (edge_case_df.coalesce(1), edge_case_df.repartition(8))
    )
    assert scores == repartitioned_scores
    assert [row[:1] for row in scores] == sort_rows(
        row[:1] for row in make_edge_case_records()
    )
    assert all(0 <= score <= 1 for _, score in scores)
    assert dict(scores)[9000] == dict(scores)[9001]


def test_training_sample_is_bounded_and_independent_of_partitioning(spark):
    corpus_df = make_documents_df(spark, [(n, "a") for n in range(900)])
    labels_df = make_labels_df(spark, [(n, 1) for n in range(500, 2000)])
    first, second = (
        rows(
            labelled_sample(corpus_df, labels_df.repartition(n_partitions), 30),
            "doc_id",
        )
        for n_partitions in (1, 5)
    )
    assert first == second and len(first) == 30


def test_model_without_labels_returns_neutral_score_and_handles_empty_input(spark):
    model = QualityModel.fit(make_documents_df(spark, []), make_labels_df(spark, []))
    assert rows(
        make_documents_df(spark, [(1, generate_text(1))]).select(model.score())
    ) == [(0.5,)]
    assert rows(model.keep_good(make_documents_df(spark, [])), "doc_id") == []
