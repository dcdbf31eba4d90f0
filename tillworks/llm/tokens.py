"""Tokenize whole documents and split them into pieces that fit a training sequence."""

from __future__ import annotations

import re
import struct
from collections.abc import Iterator
from dataclasses import dataclass, field
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType
from tokenizers import Tokenizer

from tillworks.llm.rows import prepare_text_for_udf
from tillworks.llm.words import (
    TokenizedTexts,
    lengths_to_offsets,
    offsets_to_segment_ids,
    slices,
)

# Token ids are packed as contiguous little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

# Maximum number of words in each task's token id cache (about 50 MB).
WORD_CACHE_SIZE = 250_000

# A plain word consists of Latin-1 letters followed by optional punctuation.
_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))
_PUNCTUATION = '!"#$%&()*+,-./:;=?@'
_PLAIN_WORD = re.compile(f"([{_LETTERS}]*)([{re.escape(_PUNCTUATION)}]*)")

_PIECE_SCHEMA = "piece int, start long, length long, ids binary"


@dataclass(frozen=True)
class Vocabulary:
    """A ``tokenizers`` tokenizer, serialized as JSON so that it can be shipped to executors.

    Attributes:
        end_id: The end-of-document token id appended to every document.
        by_word: Whether the tokenizer drops whitespace and encodes each word independently. If so,
            each task caches the ids per word, which gives the same output several times faster.
    """

    definition: str = field(repr=False)
    end_id: int
    by_word: bool = False

    @classmethod
    def from_file(
        cls, path: str | Path, end_id: int, by_word: bool = False
    ) -> Vocabulary:
        """Load the tokenizer on the driver; executors do not need access to the file."""
        return cls(Path(path).read_text(encoding="utf-8"), end_id, by_word)


def tokenize_documents(
    documents: DataFrame, vocabulary: Vocabulary, max_length: int
) -> DataFrame:
    """Tokenize each document, append the end id, and split into pieces of up to ``max_length``.

    Each output row has the ``doc_id``, a zero-based ``piece`` index, the token offset within the
    document (``start``), the ``length`` and the ``ids`` packed as ``ID_TYPE`` bytes. Only the last
    piece of a document can be shorter than ``max_length``. Null or empty text yields just the end
    id. Duplicate rows are tokenized separately, and other columns are ignored.
    """

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = _Encoder(vocabulary)
        for batch in batches:
            for row_slice in slices(batch[1]):
                yield _build_piece_batch(
                    batch[0][row_slice], encoder.encode(batch[1][row_slice]), max_length
                )

    id_field = StructField("doc_id", documents.select("doc_id").schema[0].dataType)
    schema = StructType([id_field, *StructType.fromDDL(_PIECE_SCHEMA)])
    return documents.select("doc_id", prepare_text_for_udf(documents)).mapInArrow(
        tokenize_partition, schema
    )


def _build_piece_batch(
    doc_ids: pa.Array, encoded_docs: list[bytes], max_length: int
) -> pa.RecordBatch:
    token_counts = np.array([len(ids) for ids in encoded_docs]) // ID_TYPE.itemsize
    piece_offsets = lengths_to_offsets(-(-token_counts // max_length))
    doc_indices = offsets_to_segment_ids(piece_offsets)
    piece_indices = np.arange(piece_offsets[-1]) - piece_offsets[doc_indices]
    piece_bytes = max_length * ID_TYPE.itemsize
    columns = {
        "doc_id": doc_ids.take(doc_indices),
        "piece": piece_indices.astype(np.int32),
        "start": piece_indices * max_length,
        "length": np.minimum(
            token_counts[doc_indices] - piece_indices * max_length, max_length
        ),
        "ids": [
            ids[start : start + piece_bytes]
            for ids in encoded_docs
            for start in range(0, len(ids), piece_bytes)
        ],
    }
    return pa.record_batch(columns)


class _Encoder:
    """A per-task tokenizer with an optional word cache."""

    def __init__(self, vocabulary: Vocabulary):
        self._tokenizer = Tokenizer.from_str(vocabulary.definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._end = _as_bytes([vocabulary.end_id])
        self._word_ids = _WordIdCache(self._tokenizer) if vocabulary.by_word else None

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return the packed token ids of each text, followed by the end id."""
        if self._word_ids is None:
            return [
                _encode_text(self._tokenizer, text) + self._end
                for text in texts.to_pylist()
            ]
        words = TokenizedTexts.of(texts)
        ids_by_word = [
            self._word_ids[word]
            for word in words.vocabulary.to_numpy(zero_copy_only=False)
        ]
        ordered_ids = pa.array(ids_by_word, pa.large_binary()).take(words.codes)
        ids_by_text = pa.LargeListArray.from_arrays(words.bounds, ordered_ids)
        encoded_texts = pc.binary_join(ids_by_text, pa.scalar(b"", pa.large_binary()))
        return [ids + self._end for ids in encoded_texts.to_pylist()]


class _WordIdCache(dict):
    """A lazily populated cache of packed token ids, keyed by word.

    A tokenizer spends most of its time on normalization and pre-tokenization, which for a plain
    word only map each letter and split off the punctuation. Plain words therefore take a fast path
    straight to the model, provided it matches the full tokenizer on a set of probe words.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._model = tokenizer.model
        self._spelling = _build_normalization_map(tokenizer)
        probe_words = [
            _LETTERS,
            _LETTERS + _PUNCTUATION,
            *(f"Word{char}" for char in _PUNCTUATION),
        ]
        if any(self[word] != _encode_text(tokenizer, word) for word in probe_words):
            self._spelling = None
            self.clear()

    def __missing__(self, word: str) -> bytes:
        plain_match = self._spelling and _PLAIN_WORD.fullmatch(word)
        if not plain_match or not plain_match[1]:
            ids = _encode_text(self._tokenizer, word)
        elif plain_match[2]:
            ids = self[plain_match[1]] + self[plain_match[2]]
        else:
            tokens = self._model.tokenize(word.translate(self._spelling))
            ids = _as_bytes([token.id for token in tokens])
        if len(self) < WORD_CACHE_SIZE:
            self[word] = ids
        return ids


def _build_normalization_map(tokenizer: Tokenizer) -> dict[int, str] | None:
    """Map each letter to its normalized, pre-tokenized form.

    Return None if the tokenizer lacks either stage or a plain word could contain an added token.
    """
    normalizer = tokenizer.normalizer
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = (
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    )
    if (
        normalizer is None
        or pre_tokenizer is None
        or any(map(_PLAIN_WORD.fullmatch, added_tokens))
    ):
        return None

    def normalize_letter(letter: str) -> str:
        parts = pre_tokenizer.pre_tokenize_str(normalizer.normalize_str(letter))
        return "".join(part for part, _ in parts)

    return {ord(letter): normalize_letter(letter) for letter in _LETTERS}


def _encode_text(tokenizer: Tokenizer, text: str) -> bytes:
    return _as_bytes(tokenizer.encode(text, add_special_tokens=False).ids)


def _as_bytes(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)
