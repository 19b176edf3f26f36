"""SentencePiece encoding and decoding, with source byte offsets for each piece.

Texts are normalised in this module to track their alignment with the source. The ``sentencepiece``
library only segments normalised words into pieces, whose lengths are then mapped back to source
offsets through the alignment. The ids match the library's output for the full text.
"""

import io
from collections.abc import Iterator, Sequence
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_compact, arrow_udf
from sentencepiece import SentencePieceProcessor

from wireloom.llm.arrays import to_list_array, lengths_to_offsets, find_runs
from wireloom.llm.normalization import SPACE, SPACE_MARK, CharacterMap, Normalizer
from wireloom.llm.workers import map_bytes, prepare_session

# Protobuf field numbers and piece types used in the model file.
PIECES, TRAINER, NORMALIZER = 1, 2, 3
PIECE_TEXT, PIECE_TYPE = 1, 3
SPACE_AS_SUFFIX = 24
CHARACTER_MAP = 2
ADD_SPACE = 3
SQUEEZE_SPACES = 4
ESCAPE_SPACES = 5
USER_DEFINED, BYTE = 4, 6
# Later protobuf fields override earlier ones, so appending these disables a model's built-in normalisation.
NO_NORMALIZATION = bytes(
    [
        NORMALIZER << 3 | 2,
        6,
        CHARACTER_MAP << 3 | 2,
        0,
        ADD_SPACE << 3,
        0,
        SQUEEZE_SPACES << 3,
        0,
    ]
)

# Larger blocks deduplicate more words, but a worker needs about 30 bytes of memory per input byte.
BLOCK_BYTES = 2**20

TOKENIZED_SCHEMA = "ids array<int>, offsets array<int>, decoded string"


def tokenize(documents: DataFrame, model_path: str) -> DataFrame:
    """Return ``doc_id``, the piece ``ids``, their ``offsets`` and the text ``decoded`` from the ids for each row.

    Piece ``i`` covers the UTF-8 bytes from ``offsets[i]`` to ``offsets[i + 1]``. If one character produces
    several pieces, the last gets its span and the others get empty spans. No BOS or EOS ids are added, so
    null or empty text yields no ids. The model file is read on the driver and shipped with the job.
    """
    model = Path(model_path).read_bytes()

    def tokenize_batch(texts: list[bytes]) -> pa.Array:
        codec = _get_codec(model)
        ids, offsets = zip(*codec.encode(texts))
        list_arrays = [
            to_list_array(
                np.concatenate(arrays, dtype=np.int32), list(map(len, arrays))
            )
            for arrays in (ids, offsets)
        ]
        decoded = pa.array([codec.decode(row.tolist()) for row in ids], pa.string())
        return pa.StructArray.from_arrays(
            [*list_arrays, decoded], ["ids", "offsets", "decoded"]
        )

    tokens = map_bytes("text", tokenize_batch, TOKENIZED_SCHEMA, BLOCK_BYTES)
    return documents.select("doc_id", tokens.alias("tokens")).select(
        "doc_id", "tokens.*"
    )


def detokenize(ids: Column | str, model_path: str) -> Column:
    """Decode an array of piece ids to text. A null array is treated as empty, and null ids are skipped."""
    model = Path(model_path).read_bytes()
    prepare_session(SparkSession.active())

    @arrow_udf("string")
    def decode(rows: pa.Array) -> pa.Array:
        codec = _get_codec(model)
        return pa.array([codec.decode(row.as_py() or []) for row in rows], pa.string())

    return decode(array_compact(ids))


class SentencePieceCodec:
    """Encoder and decoder for a SentencePiece model."""

    def __init__(self, model: bytes):
        fields = list(_iter_protobuf_fields(model))
        trainer_spec, normalizer_spec = (
            dict(
                _iter_protobuf_fields(
                    b"".join(
                        value
                        for field_number, value in fields
                        if field_number == spec_field
                    )
                )
            )
            for spec_field in (TRAINER, NORMALIZER)
        )
        if trainer_spec.get(SPACE_AS_SUFFIX) or not normalizer_spec.get(
            ESCAPE_SPACES, True
        ):
            raise ValueError(
                "only models that mark a space at the front of a piece are supported"
            )
        pieces = [
            dict(_iter_protobuf_fields(value))
            for field_number, value in fields
            if field_number == PIECES
        ]
        self.normalize = Normalizer(
            CharacterMap(normalizer_spec.get(CHARACTER_MAP, b"")),
            protected=[
                piece[PIECE_TEXT]
                for piece in pieces
                if piece.get(PIECE_TYPE) == USER_DEFINED
            ],
            adds_space=bool(normalizer_spec.get(ADD_SPACE, True)),
            squeezes_spaces=bool(normalizer_spec.get(SQUEEZE_SPACES, True)),
        )
        piece_texts = [piece[PIECE_TEXT].replace(SPACE_MARK, b" ") for piece in pieces]
        self._lengths = np.where(
            [piece.get(PIECE_TYPE) == BYTE for piece in pieces],
            1,
            list(map(len, piece_texts)),
        )
        self._is_by_word = not any(
            b" " in piece_text.lstrip(b" ") for piece_text in piece_texts
        )
        self._cutter = SentencePieceProcessor(model_proto=model + NO_NORMALIZATION)
        self.decode = SentencePieceProcessor(model_proto=model).decode

    def encode(
        self, sources: Sequence[bytes]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each text's piece ids and source offsets (the start of each piece, then the end of the last)."""
        texts, alignments = zip(
            *(
                self.normalize(source.decode(errors="replace").encode())
                for source in sources
            )
        )
        for text, alignment, ids in zip(texts, alignments, self._cut(texts)):
            lengths = self._lengths.take(ids)
            if (unk_positions := np.flatnonzero(ids == self._cutter.unk_id())).size:
                piece_texts = self._cutter.encode(text.decode(), out_type=str)
                lengths[unk_positions] = [
                    len(piece_texts[i].encode().replace(SPACE_MARK, b" "))
                    for i in unk_positions
                ]
            yield ids, alignment[lengths_to_offsets(lengths)]

    def _cut(self, texts: Sequence[bytes]) -> list[np.ndarray]:
        """Encode normalised texts to ids. If no piece crosses a word boundary, each distinct word is encoded once."""
        joined = b"".join(texts)
        text_offsets = lengths_to_offsets(list(map(len, texts)))
        is_word_start = np.zeros(len(joined) + 1, bool)
        is_word_start[find_runs(np.frombuffer(joined, np.uint8) == SPACE)[0]] = (
            self._is_by_word
        )
        is_word_start[text_offsets] = True
        word_offsets = np.flatnonzero(is_word_start)
        buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(joined)]
        words = pa.Array.from_buffers(
            pa.large_binary(), len(word_offsets) - 1, buffers
        ).dictionary_encode()
        distinct_words = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        pieces = pa.array(
            self._cutter.encode(distinct_words, num_threads=1), pa.list_(pa.int32())
        ).take(words.indices)
        return np.split(
            pieces.flatten().to_numpy(),
            pieces.offsets.to_numpy()[
                np.searchsorted(word_offsets, text_offsets[1:-1])
            ],
        )


@lru_cache(maxsize=1)
def _get_codec(model: bytes) -> SentencePieceCodec:
    return SentencePieceCodec(model)


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and value of each field in a protobuf message."""
    stream = io.BytesIO(message)

    def read_varint() -> int:
        byte = stream.read(1)[0]
        return byte if byte < 0x80 else byte & 0x7F | read_varint() << 7

    while stream.tell() < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        yield field_number, (
            read_varint()
            if wire_type == 0
            else stream.read({1: 8, 5: 4}.get(wire_type) or read_varint())
        )
