"""Removal of repeated runs of lines, found by content-defined chunking. Built-in functions do all the work.

A rolling hash runs over the hashes of a document's lines, and a chunk ends where it is lower than at
the lines around (Bjørner, Blass and Gurevich, 2010). A cut thus depends on a few lines only, so a
passage is cut in the same places wherever it stands, and an edit disturbs only the chunks next to it.

Chunks alone miss short passages and the edges of long ones, where the cuts depend on the neighbours. A
second search therefore takes the shortest run that begins at each line, unless it lies inside a chunk
that already goes. Every repeated passage is covered by such runs, wherever the cuts fall.

Chunks and runs first travel as hashes. Those whose hash repeats are then fetched and compared byte for byte.
Both steps are aggregations that every task starts by itself, and all joins are on a place in a
document, so a chunk that is in every document crowds no task.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    flatten,
    get,
    greatest,
    inline,
    lit,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from wireloom.functions.logic import all_of
from wireloom.llm.documents import (
    document_key,
    let,
    pack_documents,
    span,
    complement_spans,
    join_findings,
)
from wireloom.runtime.scratch import materialize, self_cleaning

LOCATION_COLUMNS = ["doc", "span"]


def remove_repeated_chunks(
    documents: DataFrame,
    window: int = 2,
    min_lines: int = 2,
    count_as: str | None = None,
) -> DataFrame:
    """Every row, without the passages of ``min_lines`` lines or more that an earlier place in the corpus also has.

    The first copy stays: that of the smallest ``doc_id``, nearest the top. The rolling hash covers
    ``window`` lines. Shorter texts are unchanged, as are null ones. Blank lines count as lines, but go
    only in a chunk or run that has more than white space. A text may end up empty.
    Rows equal in id and text count as one document and get the same result. If ``count_as`` is given,
    a column of that name holds the number of lines removed.
    """
    if window < 1 or min_lines < 2:
        raise ValueError("the window needs a line, and a chunk needs two")
    edited = join_findings(
        pack_documents(documents),
        _find_duplicate_spans(documents, window, min_lines),
        "left",
    )
    remaining = let(
        _split_lines(col("row.text")), lambda lines: _remove_spans(lines, col("spans"))
    )
    row = col("row").withField(
        "text", when(col("spans").isNull(), col("row.text")).otherwise(remaining)
    )
    if count_as:
        row = row.withField(
            count_as, coalesce(_count_covered_lines(col("spans")), lit(0))
        )
    return edited.select(inline(array(row)))


def chunk_spans(lines: Column, window: int = 2, min_lines: int = 2) -> Column:
    """The chunks of an array of lines, as ``begin`` and ``end`` counted from 0 with the end excluded."""

    def cuts(rolled: Column) -> Column:
        def is_cut(i: Column) -> Column:
            around = [
                get(rolled, i + step)
                for step in range(1 - min_lines, min_lines)
                if step
            ]
            return (i + min_lines < size(rolled)) & all_of(
                get(rolled, i) < other for other in around
            )

        return transform(
            F.filter(sequence(lit(0), size(rolled) - 1), is_cut), lambda i: i + 1
        )

    rolled = let(
        transform(lines, lambda line: xxhash64(line)),
        lambda hashes: _rolling_hashes(hashes, window),
    )
    return let(
        let(rolled, cuts), lambda ends: complement_spans(ends, ends, size(lines))
    )


@self_cleaning
def _find_duplicate_spans(
    documents: DataFrame, window: int, min_lines: int
) -> DataFrame:
    """The ordered ``spans`` of lines that each ``doc`` loses. They may overlap, but none lies inside another."""
    texts = documents.select(document_key(), "text")
    chunks = _hash_spans(
        texts, lambda lines: chunk_spans(lines, window, min_lines), min_lines
    )
    lost_chunks = _filter_repeated_spans(chunks, texts, 0)
    inside = explode(_sliding_spans(col("span.begin"), col("span.end"), min_lines))
    settled = lost_chunks.select("doc", inside.alias("span"))
    runs = _hash_spans(
        texts, lambda lines: _sliding_spans(lit(0), size(lines), min_lines), min_lines
    )
    lost_runs = _filter_repeated_spans(
        runs.join(settled.hint("merge"), LOCATION_COLUMNS, "left_anti"),
        texts,
        min_lines - 1,
    )
    return _collect_spans_by_document(lost_chunks.union(lost_runs))


def _hash_spans(
    texts: DataFrame, spans_of: Callable[[Column], Column], min_lines: int
) -> DataFrame:
    """The place and ``hash`` of each span that ``spans_of`` finds in the lines of a long enough text."""

    def hashed(lines: Column) -> Column:
        spans = when(size(lines) >= min_lines, spans_of(lines))
        return transform(
            spans,
            lambda at: struct(
                at.alias("span"), xxhash64(_slice_lines(lines, at)).alias("hash")
            ),
        )

    return texts.select("doc", inline(let(_split_lines(col("text")), hashed)))


@self_cleaning
def _filter_repeated_spans(
    hashed: DataFrame, texts: DataFrame, overlap: int
) -> DataFrame:
    """The places whose bytes an earlier one has too. Places in a text share at most ``overlap`` lines.

    A place that overlaps the first copy of its bytes has that copy as its ``origin``, and stays with it.
    """

    def spelled(lines: Column) -> Column:
        def piece(at: Column) -> Column:
            own = _slice_lines(lines, at)
            before = (
                span(at["begin"] - by, at["end"] - by) for by in range(overlap, 0, -1)
            )
            origin = coalesce(
                *(when(_slice_lines(lines, other) == own, other) for other in before),
                at
            )
            return struct(
                at.alias("span"),
                origin.alias("origin"),
                array_join(own, "\n").alias("chunk"),
            )

        return transform("spans", piece)

    places = materialize(hashed)
    sizes = places.groupBy("hash").agg(
        count("*").alias("copies"), F.min(struct(*LOCATION_COLUMNS)).alias("place")
    )
    suspects = _collect_spans_by_document(
        places.join(
            sizes.where(col("copies") == 1).select("place.*"),
            LOCATION_COLUMNS,
            "left_anti",
        )
    )
    fetched = join_findings(texts, suspects).select(
        "doc", inline(let(_split_lines(col("text")), spelled))
    )
    compared = materialize(fetched.where(col("chunk").rlike(r"\S")))
    firsts = compared.groupBy(col("chunk").cast("binary")).agg(
        F.min(struct(*LOCATION_COLUMNS)).alias("place")
    )
    return compared.join(
        firsts.select("place.*").toDF("doc", "origin"), ["doc", "origin"], "left_anti"
    ).select(*LOCATION_COLUMNS)


def _sliding_spans(begin: Column, end: Column, length: int) -> Column:
    """Every span of ``length`` lines within a stretch that has at least as many."""
    return transform(
        sequence(begin, end - length), lambda first: span(first, first + length)
    )


def _rolling_hashes(hashes: Column, window: int) -> Column:
    """A cyclic-polynomial hash of the last ``window`` line hashes, at each line."""

    def rotated(value: Column, bits: int) -> Column:
        return shiftleft(value, bits).bitwiseOR(shiftrightunsigned(value, 64 - bits))

    def at_line(own: Column, i: Column) -> Column:
        earlier = (
            rotated(coalesce(get(hashes, i - age), lit(0)), age)
            for age in range(1, window)
        )
        return reduce(lambda rolled, other: rolled.bitwiseXOR(other), earlier, own)

    return transform(hashes, at_line)


def _collect_spans_by_document(chunks: DataFrame) -> DataFrame:
    return chunks.groupBy("doc").agg(sort_array(collect_set("span")).alias("spans"))


def _split_lines(text: Column) -> Column:
    return split(text, "\n")


def _slice_lines(lines: Column, at: Column) -> Column:
    # Not ``slice``, which copies the whole array on each call and so is quadratic in a long text.
    return transform(sequence(at["begin"], at["end"] - 1), lambda i: get(lines, i))


def _count_covered_lines(spans: Column) -> Column:
    added = transform(
        spans, lambda at, i: at["end"] - greatest(at["begin"], get(spans, i - 1)["end"])
    )
    return aggregate(added, lit(0), lambda total, n: total + n)


def _remove_spans(lines: Column, spans: Column) -> Column:
    kept = F.filter(
        complement_spans(spans["begin"], spans["end"], size(lines)),
        lambda at: at["begin"] < at["end"],
    )
    return array_join(
        flatten(transform(kept, lambda at: _slice_lines(lines, at))), "\n"
    )
