"""Test benchmark decontamination against brute-force edit distances for every item-document pair."""

import random
import re

import pyarrow as pa
import pytest

from tests.llm.corpus import (
    make_documents_df,
    edit_distance,
    apply_random_edits,
    make_edge_case_records,
    get_physical_plan,
    generate_text,
    make_df,
)
from tests.support import sort_rows, rows
from wireloom.llm.decontamination import (
    BYTES_PER_ITEM,
    BenchmarkIndex,
    LeakSearchConfig,
    drop_leaks,
    find_leaks,
)
from wireloom.llm.text import TextBlock

BENCHMARK_ITEMS = [
    generate_text(1000 + n, n_words)
    for n, n_words in enumerate([5, 8, 13, 20, 21, 35, 50, 90])
]


def split_words(text: str) -> list[str]:
    return re.findall(r"\w+", text.lower())


def make_benchmark_df(spark, records):
    return make_df(spark, records, item_id=pa.int64(), text=pa.string())


@pytest.mark.parametrize("recall", [0.9, 0.99])
def test_meets_target_recall_at_max_edit_distance(recall):
    rng = random.Random(1)
    variants = [
        apply_random_edits(split_words(item), len(split_words(item)) // 5, rng)
        for item in BENCHMARK_ITEMS * 50
    ]
    texts = [
        f"{generate_text(n, 15)} {' '.join(variant)} {generate_text(n + 1, 15)}"
        for n, variant in enumerate(variants)
    ]
    leaks_by_doc = BenchmarkIndex(
        range(len(BENCHMARK_ITEMS)), BENCHMARK_ITEMS, LeakSearchConfig(recall=recall)
    ).leaks(TextBlock.of(texts))
    assert sum(
        any(leak[0] == n % len(BENCHMARK_ITEMS) for leak in leaks)
        for n, leaks in enumerate(leaks_by_doc)
    ) >= recall * len(texts)


def test_leaks_report_exact_edit_distance_and_offsets():
    rng = random.Random(2)
    variants = [
        apply_random_edits(
            split_words(item), rng.randint(0, len(split_words(item)) // 2), rng
        )
        for item in BENCHMARK_ITEMS * 8
    ]
    texts = [
        f"{generate_text(n, n % 9)} {' '.join(variant)} {generate_text(n + 1, n % 5)}"
        for n, variant in enumerate(variants)
    ]
    leaks_by_doc = BenchmarkIndex(
        range(len(BENCHMARK_ITEMS)), BENCHMARK_ITEMS, LeakSearchConfig()
    ).leaks(TextBlock.of(texts))
    distances = (
        (n, item_id, edit_distance(split_words(item), split_words(text), anywhere=True))
        for n, text in enumerate(texts)
        for item_id, item in enumerate(BENCHMARK_ITEMS)
    )
    expected = {
        (n, item_id, edits)
        for n, item_id, edits in distances
        if edits <= len(split_words(BENCHMARK_ITEMS[item_id])) // 5
    }
    reported = {
        (n, *leak[:2]) for n, leaks in enumerate(leaks_by_doc) for leak in leaks
    }
    assert reported <= expected and len(reported) >= 0.95 * len(expected) > 20
    for text, leaks in zip(texts, leaks_by_doc):
        for item_id, edits, begin, end in leaks:
            assert (
                edit_distance(
                    split_words(BENCHMARK_ITEMS[item_id]), split_words(text[begin:end])
                )
                == edits
            )


def test_finds_exact_matches_of_any_length_but_not_across_documents():
    items = [" ".join(f"w{n}x{i}" for i in range(n)) for n in range(1, 40)]
    halves = [items[-1][:100], items[-1][100:]]
    leaks_by_doc = BenchmarkIndex(
        range(len(items)), items, LeakSearchConfig(recall=0)
    ).leaks(TextBlock.of([*items, *halves]))
    assert leaks_by_doc == [[(n, 0, 0, len(item))] for n, item in enumerate(items)] + [
        [],
        [],
    ]


@pytest.mark.parametrize(
    "search",
    [LeakSearchConfig(), LeakSearchConfig(index_bytes=5 * BYTES_PER_ITEM)],
    ids=["one part", "three parts"],
)
def test_handles_edge_case_documents_and_benchmark_items(spark, search):
    reformatted = BENCHMARK_ITEMS[3].upper().replace(" ", " ,\n")
    contaminated = [
        (1, reformatted),
        (1, reformatted),
        (None, f"é {BENCHMARK_ITEMS[2]} {BENCHMARK_ITEMS[5]}"),
        (2, f"{generate_text(2, 50_000)} {BENCHMARK_ITEMS[6]}"),
    ]
    corpus_df = make_documents_df(spark, [*contaminated, *make_edge_case_records()])
    benchmark_df = make_benchmark_df(
        spark,
        [
            *enumerate(BENCHMARK_ITEMS),
            (3, BENCHMARK_ITEMS[3]),
            (None, BENCHMARK_ITEMS[6]),
            (20, None),
            (21, ""),
            (22, "?!"),
        ],
    )
    leaks = rows(
        find_leaks(corpus_df, benchmark_df, search), "doc_id", "item_id", "edits"
    )
    assert leaks == [
        (None, 2, 0),
        (None, 5, 0),
        (1, 3, 0),
        (1, 3, 0),
        (2, None, 0),
        (2, 6, 0),
    ]
    clean_df = drop_leaks(corpus_df, benchmark_df, search)
    assert clean_df.columns == corpus_df.columns
    assert rows(clean_df, "doc_id") == sort_rows(
        row[:1] for row in make_edge_case_records()
    )
    assert get_physical_plan(clean_df).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_physical_plan(clean_df)


def test_handles_empty_corpus_or_benchmark(spark):
    assert (
        rows(
            find_leaks(
                make_documents_df(spark, []),
                make_benchmark_df(spark, enumerate(BENCHMARK_ITEMS)),
            )
        )
        == []
    )
    assert rows(
        drop_leaks(
            make_documents_df(spark, [(1, "a"), (2, None)]),
            make_benchmark_df(spark, []),
        ),
        "doc_id",
    ) == [(1,), (2,)]
