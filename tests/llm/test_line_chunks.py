"""Test line chunk deduplication against a sequential scan of all chunks and line sequences."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, split, xxhash64

from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_records,
    get_physical_plan,
    generate_text,
)
from tests.support import rows
from wireloom.llm.line_chunks import chunk_spans, remove_repeated_chunks

PASSAGE = [generate_text(n, 6) for n in range(40)]


def make_unique_lines(seed: int, count: int) -> list[str]:
    return [f"line {n} of {seed}" for n in range(count)]


def compute_chunks(spark, texts: list[list[str]], **settings) -> list[list[list[str]]]:
    corpus_df = make_documents_df(
        spark, [(n, "\n".join(lines)) for n, lines in enumerate(texts)]
    )
    spans = dict(
        corpus_df.select(
            "doc_id", chunk_spans(split("text", "\n"), **settings)
        ).collect()
    )
    return [
        [lines[begin:end] for begin, end in spans[n]] for n, lines in enumerate(texts)
    ]


def find_repeated_lines(texts: list[list[str]], min_lines: int = 2) -> list[set[int]]:
    """Find each text's duplicate line indices by brute force, matching earlier non-overlapping passages in any text."""
    first_end_positions = {}
    duplicate_indices = [set() for _ in texts]
    for n, lines in enumerate(texts):
        for begin in range(len(lines)):
            for end in range(begin + min_lines, len(lines) + 1):
                passage = "\n".join(lines[begin:end])
                if (
                    first_end_positions.setdefault(passage, (n, end)) <= (n, begin)
                    and passage.strip()
                ):
                    duplicate_indices[n].update(range(begin, end))
    return duplicate_indices


def build_expected_rows(
    texts: list[list[str]], duplicate_indices: list[set[int]]
) -> list[tuple]:
    deduplicated = (
        [line for i, line in enumerate(lines) if i not in removed]
        for lines, removed in zip(texts, duplicate_indices)
    )
    return [
        (n, "\n".join(lines), len(duplicate_indices[n]))
        for n, lines in enumerate(deduplicated)
    ]


@pytest.mark.parametrize("settings", [{"min_lines": 2}, {"window": 3, "min_lines": 4}])
def test_chunks_cover_text_and_are_shift_invariant(spark, settings):
    texts = [
        make_unique_lines(n, n) + PASSAGE + make_unique_lines(-n, 7 - n)
        for n in range(7)
    ]
    chunks_by_doc = compute_chunks(spark, texts, **settings)
    for lines, chunks in zip(texts, chunks_by_doc):
        assert sum(chunks, []) == lines
        assert min(map(len, chunks)) >= settings["min_lines"]
        assert chunks_by_doc[0][2:-2] and all(
            chunk in chunks
            for chunk in chunks_by_doc[0][2:]
            if chunk[-1] in PASSAGE[:-4]
        )


@pytest.mark.parametrize("hashes_collide", [False, True])
@pytest.mark.usefixtures("no_broadcasts")
def test_keeps_only_first_occurrence_of_each_chunk_and_passage(
    spark, monkeypatch, hashes_collide
):
    if hashes_collide:
        monkeypatch.setattr(
            F,
            "xxhash64",
            lambda value, original_hash=xxhash64: original_hash(value) % 5,
        )
    rng = random.Random(3)
    texts = [
        make_unique_lines(n, n % 4)
        + PASSAGE[rng.randrange(20) : rng.randrange(21, 41)] * 2
        for n in range(60)
    ]
    texts += [
        ["", " ", ""],
        ["", " ", ""],
        ["one line"],
        ["one line"],
        ["a", "b"],
        ["a", "b"],
        ["a", "B"],
    ]
    seen = []
    duplicate_indices = find_repeated_lines(texts)
    for n, chunks in enumerate(compute_chunks(spark, texts)):
        begin = 0
        for chunk in chunks:
            if chunk in seen and len(chunk) > 1 and "".join(chunk).strip():
                assert duplicate_indices[n] >= set(range(begin, begin + len(chunk)))
            seen.append(chunk)
            begin += len(chunk)
    expected = build_expected_rows(texts, duplicate_indices)
    corpus_df = make_documents_df(
        spark, [(n, "\n".join(lines)) for n, lines in enumerate(texts)][::-1]
    )
    assert (
        rows(
            remove_repeated_chunks(corpus_df, count_as="removed"),
            "doc_id",
            "text",
            "removed",
        )
        == expected
    )
    assert sum(row[2] for row in expected) > 1500


def test_fully_removes_short_duplicate_passages_regardless_of_context(spark):
    texts, expected = [], []
    for n in range(150):
        passage_id, occurrence = divmod(n, 3)
        passage = [f"shared {i} of {passage_id}" for i in range(2 + passage_id % 5)]
        prefix = make_unique_lines(n, n % 4)
        suffix = make_unique_lines(n + 1000, n % 7)
        texts.append(prefix + passage + suffix)
        expected.append(
            (n, "\n".join(prefix + suffix), len(passage))
            if occurrence
            else (n, "\n".join(texts[n]), 0)
        )
    result_df = remove_repeated_chunks(
        make_documents_df(spark, enumerate(map("\n".join, texts))), count_as="removed"
    )
    assert (
        rows(result_df, "doc_id", "text", "removed")
        == expected
        == build_expected_rows(texts, find_repeated_lines(texts))
    )


@pytest.mark.parametrize("min_lines", [2, 3])
def test_overlapping_and_self_overlapping_passages_match_brute_force(spark, min_lines):
    rng = random.Random(5)
    texts = [
        rng.choices(make_unique_lines(n // 3, 3), k=rng.randint(1, 14))
        for n in range(120)
    ]
    texts += [[f"echo {n}"] * n for n in range(1, 9)]
    corpus_df = make_documents_df(spark, enumerate(map("\n".join, texts)))
    result_df = remove_repeated_chunks(
        corpus_df, min_lines=min_lines, count_as="removed"
    )
    assert rows(result_df, "doc_id", "text", "removed") == build_expected_rows(
        texts, find_repeated_lines(texts, min_lines)
    )


def test_preserves_edge_case_rows_and_schema_without_python_udfs(spark):
    passage_text = "\n".join(PASSAGE)
    corpus_df = make_documents_df(
        spark,
        [
            *make_edge_case_records(),
            (1, passage_text),
            (1, passage_text),
            (2, "\n".join(make_unique_lines(2, 50_000))),
        ],
    )
    result_df = remove_repeated_chunks(
        corpus_df.union(make_documents_df(spark, [(None, passage_text)]))
    )
    assert result_df.dtypes == corpus_df.dtypes
    text_as_binary = {"text": col("text").cast("binary")}
    expected_df = corpus_df.union(make_documents_df(spark, [(None, "")]))
    assert rows(result_df.withColumns(text_as_binary)) == rows(
        expected_df.withColumns(text_as_binary)
    )
    assert not any(
        keyword in get_physical_plan(result_df)
        for keyword in ("Python", "Pandas", "Arrow", "Cartesian")
    )


def test_empty_input_returns_no_rows(spark):
    assert rows(remove_repeated_chunks(make_documents_df(spark, []))) == []
