"""Secret detection in text. High-recall patterns generate candidates, and a random forest filters false positives.

The forest is trained on manually labelled findings. Its features include a candidate's length, character
class transitions, dictionary word coverage, and the words in its path and surrounding text. A scan is
a single pass with no shuffle, and reports only the location of a secret, never its value.
"""

import re
import string
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, make_valid_utf8

from wireloom.llm.arrays import HashIndex, expand_ranges, find_runs, mix64, shift_array
from wireloom.llm.documents import bounded_sample
from wireloom.llm.text import DIGIT, STOP, TextBlock, count_values_per_text
from wireloom.llm.trees import RandomForest
from wireloom.llm.vocabulary import Vocabulary
from wireloom.llm.workers import prepare_session

# Known secret formats. The capture group matches the secret.
PATTERNS = {
    "private_key": re.compile(
        r"-----BEGIN [A-Z ]{0,30}PRIVATE KEY-----\s*+([A-Za-z0-9+/=\r\n]{15,}[A-Za-z0-9+/=])"
    ),
    "url_password": re.compile(r"://[^\s:/@]*+:([^\s/@]++)@"),
}
# An assigned value is a candidate if the name before the operator suggests a credential.
ASSIGNMENT_SIGN = re.compile(r"""[:=]>?[ \t]*+["']?(?=[^\s"',;]{6})""")
CREDENTIAL_NAME = re.compile(
    r"""(?i)(?:pass|pwd|secret|token|key|credential|auth)[\w.-]*["']?[ \t]*$"""
)
ASSIGNED_VALUE = re.compile(r"""[^\s"',;]+""")
PADDING = re.compile(r"[ \t]([ \t]+)")
# Any sufficiently long run of base64 or base64url characters is also a candidate.
TOKEN_CHARACTERS = np.isin(
    np.arange(256), list((string.ascii_letters + string.digits + "+/_-").encode())
)
MIN_TOKEN_LENGTH = 20
# Words that are common in placeholders and identifiers, regardless of the corpus domain.
CODE_WORDS = """
    access account admin api auth change client config data default demo dummy env example fake file get here
    host insert key local name none null password path placeholder private redacted replace sample secret
    server service set string test todo token user value your
"""

CONTEXT_CHARACTERS = 32
CONTEXT_FIELDS = ("path", "before", "after")
N_CONTEXT_WORDS = 24
WORD_LENGTHS = range(3, 13)
SCORING_BATCH_SIZE = 4096
MIN_SCORE = 0.5

CANDIDATE_ARROW_TYPE = pa.struct(
    {"row": pa.int64(), "rule": pa.string(), "begin": pa.int32(), "end": pa.int32()}
    | dict.fromkeys(("value", "before", "after"), pa.string())
)
LOCATION_SCHEMA = "doc_id bigint, path string, rule string, begin int, end int"


def find_candidates(documents: DataFrame, path: Column | str) -> DataFrame:
    """Return the location, ``value`` and surrounding text of every candidate secret, for labelling.

    A location consists of the ``doc_id``, the document's ``path``, the matching ``rule``, and zero-based
    ``begin`` and ``end`` character offsets. Candidates never overlap. Duplicate rows yield duplicate candidates.
    """
    schema = f"{LOCATION_SCHEMA}, value string, before string, after string"
    return _select_inputs(documents, path).mapInArrow(
        lambda batches: map(_extract_candidates, batches), schema
    )


@dataclass(frozen=True)
class CandidateFeaturizer:
    """Converts candidates to feature vectors. ``context_words`` maps each context field to its keywords."""

    dictionary: HashIndex
    context_words: Mapping[str, HashIndex]

    def __call__(self, candidates: pa.Table | pa.RecordBatch) -> np.ndarray:
        values = TextBlock.of(candidates["value"].to_pylist())
        lengths = np.maximum(values.lengths, 1)
        text_indices, char_counts = count_values_per_text(
            values.owners, mix64(values.codes.astype(np.uint64))
        )
        frequencies = char_counts / (lengths[text_indices] + 1)
        features = [
            values.lengths,
            values.total(text_indices, -frequencies * np.log2(frequencies)),
            _char_class_transitions(values) / lengths[:, None],
            self._covered(values) / lengths,
            *(
                self._mentions(candidates[field].to_pylist(), field)
                for field in CONTEXT_FIELDS
            ),
        ]
        return np.column_stack(features).astype(np.float32)

    def _covered(self, values: TextBlock) -> np.ndarray:
        """Count the letters in each value that are part of a dictionary word."""
        is_covered = np.zeros(len(values.codes), bool)
        for length in WORD_LENGTHS:
            begins = np.flatnonzero(
                self.dictionary.find(values.hashes.sliding(length)) >= 0
            )
            is_covered[expand_ranges(begins, np.full(len(begins), length))] = True
        return values.total(values.owners, is_covered & (values.kinds > DIGIT))

    def _mentions(self, texts: Sequence[str | None], field: str) -> np.ndarray:
        block = TextBlock.of(texts)
        keywords = self.context_words[field]
        keyword_ids = keywords.find(block.words.hashes)
        return (
            block.tally(
                block.words.owners[keyword_ids >= 0],
                keyword_ids[keyword_ids >= 0],
                len(keywords),
            )
            > 0
        )


@dataclass(frozen=True)
class SecretModel:
    describe: CandidateFeaturizer
    forest: RandomForest

    @classmethod
    def fit(
        cls,
        findings: DataFrame,
        corpus: DataFrame,
        max_training_rows: int = 10_000,
        dictionary_size: int = 20_000,
        n_trees: int = 60,
        depth: int = 12,
        seed: int = 7,
    ) -> "SecretModel":
        """Train on up to ``max_training_rows`` rows of ``find_candidates`` output labelled with ``is_secret``.

        Unlabelled rows are ignored, and other nulls are treated as empty. With no positive examples, every
        candidate scores 0. The dictionary is built from the most frequent words in the entire ``corpus``.
        """
        labelled = findings.select(
            "value", *CONTEXT_FIELDS, col("is_secret").cast("int")
        ).dropna(subset="is_secret")
        examples = bounded_sample(labelled, max_training_rows).toArrow()
        word_hashes = np.union1d(
            Vocabulary.of(corpus, dictionary_size).hashes,
            TextBlock.of([CODE_WORDS]).words.hashes,
        )
        labels = examples["is_secret"].to_numpy()
        context_words = {
            field: _select_discriminative_words(examples[field], labels)
            for field in CONTEXT_FIELDS
        }
        featurizer = CandidateFeaturizer(HashIndex(word_hashes), context_words)
        return cls(
            featurizer,
            RandomForest.fit(featurizer(examples), labels, n_trees, depth, seed),
        )

    def scan(
        self, documents: DataFrame, path: Column | str, min_score: float = MIN_SCORE
    ) -> DataFrame:
        """Return the location (see ``find_candidates``) and ``score`` of candidates scoring at least ``min_score``."""

        def scan_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
            candidates = _extract_candidates(batch)
            chunks = (
                candidates.slice(i, SCORING_BATCH_SIZE)
                for i in range(0, len(candidates) + 1, SCORING_BATCH_SIZE)
            )
            scores = np.concatenate(
                [self.forest.probability(self.describe(chunk)) for chunk in chunks]
            )
            locations = candidates.drop_columns(["value", "before", "after"])
            return locations.append_column("score", pa.array(scores)).filter(
                scores >= min_score
            )

        return _select_inputs(documents, path).mapInArrow(
            lambda batches: map(scan_batch, batches), f"{LOCATION_SCHEMA}, score double"
        )


def _select_inputs(documents: DataFrame, path: Column | str) -> DataFrame:
    prepare_session(documents.sparkSession)
    columns = (
        col("doc_id").cast("bigint"),
        make_valid_utf8(path),
        col("text").cast("binary"),
    )
    return documents.select(*columns).toDF("doc_id", "path", "text")


def _extract_candidates(batch: pa.RecordBatch) -> pa.RecordBatch:
    rows = []
    for row_index, raw_text in enumerate(batch["text"].fill_null(b"").to_pylist()):
        text = raw_text.decode(errors="replace")
        is_matched = bytearray(len(text))
        for rule, begin, end, padding in _iter_rule_matches(text):
            if is_matched.find(1, begin, end) < 0:
                is_matched[begin:end] = b"\1" * (end - begin)
                before = text[max(begin - padding - CONTEXT_CHARACTERS, 0) : begin]
                after = text[end : end + CONTEXT_CHARACTERS]
                rows.append(
                    (row_index, rule, begin, end, text[begin:end], before, after)
                )
    candidates = pa.RecordBatch.from_struct_array(pa.array(rows, CANDIDATE_ARROW_TYPE))
    metadata = batch.select(["doc_id", "path"]).take(candidates["row"])
    return pa.record_batch(
        [*metadata.columns, *candidates.columns[1:]],
        [*metadata.column_names, *candidates.column_names[1:]],
    )


def _iter_rule_matches(text: str) -> Iterator[tuple[str, int, int, int]]:
    """Yield each match's rule, span and preceding alignment padding length, which does not count as context."""
    for rule, pattern in PATTERNS.items():
        yield from ((rule, *match.span(1), 0) for match in pattern.finditer(text))
    position = 0
    while operator := ASSIGNMENT_SIGN.search(text, position):
        name_end, position = operator.span()
        while name_end and text[name_end - 1] in " \t":
            name_end -= 1
        if CREDENTIAL_NAME.search(
            text, max(name_end - CONTEXT_CHARACTERS, 0), name_end
        ):
            position = ASSIGNED_VALUE.match(text, position).end()
            yield "assignment", operator.end(), position, sum(
                map(len, PADDING.findall(text, name_end, operator.end()))
            )
    begins, ends = find_runs(
        TOKEN_CHARACTERS.take(np.frombuffer(text.encode("ascii", "replace"), np.uint8))
    )
    for i in np.flatnonzero(ends - begins >= MIN_TOKEN_LENGTH):
        yield "long_token", int(begins[i]), int(ends[i]), 0


def _char_class_transitions(values: TextBlock) -> np.ndarray:
    """Count transitions for each pair of classes (symbol, digit, lowercase, uppercase), plus total class changes."""
    char_classes = np.maximum(values.kinds, STOP).astype(np.int64) - STOP
    transitions = values.tally(
        values.owners, shift_array(char_classes, 1) * 4 + char_classes, 16
    )
    return np.column_stack(
        [transitions, transitions.sum(axis=1) - transitions[:, ::5].sum(axis=1)]
    )


def _select_discriminative_words(
    texts: pa.ChunkedArray, labels: np.ndarray
) -> HashIndex:
    """Select the words whose positive label rate deviates most from the base rate, measured in standard errors."""
    words = TextBlock.of(texts.to_pylist()).words
    unique_hashes, word_ids, counts = np.unique(
        words.hashes, return_inverse=True, return_counts=True
    )
    residuals = np.bincount(
        word_ids, labels[words.owners]
    ) - counts * labels.sum() / max(len(labels), 1)
    return HashIndex(
        unique_hashes[
            np.argsort(-np.abs(residuals) / np.sqrt(counts), kind="stable")[
                :N_CONTEXT_WORDS
            ]
        ]
    )
