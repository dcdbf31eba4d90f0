"""Subword features: bags of hashed character n-grams (Bojanowski et al., 2017)."""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillworks.llm.words import (
    TokenizedTexts,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    mix64,
)

NGRAM_SIZES = (3, 4, 5, 6)
NUM_BUCKETS = 1 << 23

_HASH_BASE = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class Subwords:
    """Character n-grams for each distinct word.

    Words are lowercased, stripped of surrounding punctuation and padded with a space on each side.

    Attributes:
        ids: N-gram ids, concatenated in word order. Initially these are hash buckets.
        bounds: Start offset of each word's n-grams in ``ids``, followed by the final end offset.
    """

    ids: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, vocabulary: pa.Array) -> Subwords:
        """Hash every word's n-grams with a vectorized rolling hash over the code points."""
        normalized = pc.utf8_lower(pc.ascii_trim(vocabulary, string.punctuation))
        padded = "".join(
            f" {word} " for word in normalized.to_numpy(zero_copy_only=False)
        )
        code_points = np.frombuffer(padded.encode("utf-32-le"), "<u4")
        offsets = lengths_to_offsets(pc.utf8_length(normalized).to_numpy() + 2)
        remaining_chars = offsets[1:][offsets_to_segment_ids(offsets)] - np.arange(
            len(code_points)
        )

        rolling_hash = np.zeros(len(code_points), np.uint64)
        ids_by_size = []
        for size in range(1, max(NGRAM_SIZES) + 1):
            rolling_hash = rolling_hash * _HASH_BASE + np.roll(code_points, 1 - size)
            if size in NGRAM_SIZES:
                ids_by_size.append(mix64(rolling_hash).astype(np.uint32) % NUM_BUCKETS)
        in_word = remaining_chars[:, None] >= NGRAM_SIZES
        ngram_counts = np.searchsorted(NGRAM_SIZES, remaining_chars, side="right")
        return cls(
            np.column_stack(ids_by_size)[in_word],
            lengths_to_offsets(ngram_counts)[offsets],
        )

    @property
    def counts(self) -> np.ndarray:
        """Number of n-grams in each word."""
        return np.diff(self.bounds)

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values``, indexed by n-gram id, over each word's n-grams."""
        return np.bincount(
            offsets_to_segment_ids(self.bounds), values[self.ids], len(self.counts)
        )

    def bags(self, words: TokenizedTexts) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the distinct n-gram ids and their counts for each text."""
        for codes in words.by_text():
            unique_codes, word_counts = np.unique(codes, return_counts=True)
            starts = self.bounds[unique_codes]
            ends = self.bounds[unique_codes + 1]
            ids, inverse = np.unique(
                self.ids[concat_ranges(starts, ends)], return_inverse=True
            )
            yield ids, np.bincount(inverse, np.repeat(word_counts, ends - starts))
