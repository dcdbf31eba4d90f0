"""Shingling, MinHash signatures and an inverted-index similarity join within one document tile."""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillworks.llm.tiles import Components
from tillworks.llm.words import (
    TokenizedTexts,
    lengths_to_offsets,
    hash_strings,
    concat_ranges,
    mix64,
)

_HASH_BASE = 0x9E3779B97F4A7C15

# Number of shingles permuted at a time, chosen so that the products fit in the CPU cache.
_CHUNK_SIZE = 512


@dataclass(frozen=True)
class MinHash:
    """MinHash-based near-duplicate detector.

    Attributes:
        similarity: Minimum Jaccard similarity between the shingle sets of near-duplicates.
        shingle_words: Number of words per shingle.
        coordinates: Signature length (number of permutations).
        miss_rate: Maximum probability of missing a pair because too few coordinates collide. This
            false negative rate applies at exactly ``similarity`` and drops steeply above it.
    """

    similarity: Fraction = Fraction(3, 4)
    shingle_words: int = 5
    coordinates: int = 128
    miss_rate: float = 1e-6

    def __post_init__(self) -> None:
        if (
            not 0 < self.similarity <= 1
            or self.shingle_words < 1
            or self.min_collisions < 1
        ):
            raise ValueError(
                "similarity must be in (0, 1] and high enough for the coordinates"
            )

    @property
    def min_collisions(self) -> int:
        """Minimum number of matching signature coordinates for a pair to be compared exactly."""
        n, p = self.coordinates, float(self.similarity)
        pmf = (comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return sum(cdf <= self.miss_rate for cdf in accumulate(pmf))

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes, ignoring ASCII case.

        A text shorter than ``shingle_words`` yields one shingle; a text with no words yields none.
        """
        tokenized = TokenizedTexts.of(pc.ascii_lower(texts))
        word_hashes = hash_strings(tokenized.vocabulary)
        return [
            self._shingles(word_hashes[word_ids]) for word_ids in tokenized.by_text()
        ]

    def signatures(self, sets: list[np.ndarray]) -> np.ndarray:
        """Return a row of index terms per set. Each term packs a coordinate and its minimum hash."""
        coordinate_ids = np.arange(self.coordinates, dtype=np.uint64)
        permutations = mix64(coordinate_ids + 1)[:, None] | 1
        min_hashes = np.full(
            (len(sets), self.coordinates), np.iinfo(np.uint64).max, np.uint64
        )
        for row, shingles in zip(min_hashes, sets):
            for start in range(0, len(shingles), _CHUNK_SIZE):
                np.minimum(
                    row,
                    (permutations * shingles[start : start + _CHUNK_SIZE]).min(1),
                    out=row,
                )
        return (
            min_hashes << (self.coordinates - 1).bit_length() | coordinate_ids
        ).view(np.int64)

    def link(
        self,
        texts: pa.Array,
        build_rows: np.ndarray,
        probe_rows: np.ndarray,
        components: Components,
    ) -> None:
        """Link each probe row to its near-duplicate build rows. Both are indices into ``texts``.

        The best candidate is verified first. In a near-duplicate cluster, that also connects the
        probe row to all the other members, which are then skipped.
        """
        sets = self.shingle_sets(texts)
        index = _InvertedIndex(self.signatures(sets), build_rows, self.min_collisions)
        encoded_sets = _EncodedSets(sets)
        for row in probe_rows:
            candidates = index.matches(row, components)
            for batch in (candidates[:1], candidates[1:]):
                batch = batch[components.apart(row, batch)]
                if len(batch):
                    components.link(
                        row, batch[encoded_sets.similar(row, batch, self.similarity)]
                    )

    def _shingles(self, word_hashes: np.ndarray) -> np.ndarray:
        if not len(word_hashes):
            return word_hashes
        num_shingles = max(len(word_hashes) - self.shingle_words + 1, 1)
        hashes = np.zeros(num_shingles, np.uint64)
        for offset in range(min(self.shingle_words, len(word_hashes))):
            hashes = hashes * _HASH_BASE + word_hashes[offset : offset + num_shingles]
        sorted_hashes = np.sort(mix64(hashes))
        return sorted_hashes[np.append(True, sorted_hashes[1:] != sorted_hashes[:-1])]


class _InvertedIndex:
    """Posting lists of build rows for each signature term, plus the term IDs of every document."""

    def __init__(
        self, signatures: np.ndarray, build_rows: np.ndarray, min_collisions: int
    ):
        terms, term_ids = np.unique(signatures, return_inverse=True)
        self._terms = term_ids.reshape(signatures.shape).astype(np.int32)
        build_terms = self._terms[build_rows].ravel()
        self._hosts = build_rows[np.argsort(build_terms) // signatures.shape[1]]
        self._lengths = np.bincount(build_terms, minlength=len(terms))
        self._bounds = lengths_to_offsets(self._lengths)
        self._needed = min_collisions

    def matches(self, row: int, components: Components) -> np.ndarray:
        """Return build rows in other components with enough collisions, highest count first.

        Uses prefix filtering: only the shortest posting lists are merged, since a row absent from
        all of them cannot have enough collisions. The longer lists are probed only for the
        candidates found by the merge (Li, Lu and Lu, 2008).
        """
        terms = self._terms[row]
        by_length = np.argsort(self._lengths[terms])
        prefix, suffix = np.split(by_length, [len(terms) - self._needed + 1])
        prefix_terms = terms[prefix]
        prefix_counts = np.bincount(
            self._hosts[
                concat_ranges(
                    self._bounds[prefix_terms], self._bounds[prefix_terms + 1]
                )
            ]
        )
        candidates = np.flatnonzero(prefix_counts)
        candidates = candidates[components.apart(row, candidates)]
        collisions = prefix_counts[candidates] + (
            self._terms[candidates][:, suffix] == terms[suffix]
        ).sum(axis=1)
        return candidates[
            np.argsort(-collisions)[: np.count_nonzero(collisions >= self._needed)]
        ]


class _EncodedSets:
    """Non-empty sets with dictionary-encoded elements, so a membership test is an array lookup."""

    def __init__(self, sets: list[np.ndarray]):
        distinct, self._elements = np.unique(np.concatenate(sets), return_inverse=True)
        self._bounds = lengths_to_offsets([len(elements) for elements in sets])
        self._marked = np.zeros(len(distinct), bool)

    def similar(
        self, row: int, candidates: np.ndarray, threshold: Fraction
    ) -> np.ndarray:
        """Return a mask of candidates whose Jaccard similarity to ``row`` is >= ``threshold``."""
        elements = self._elements[self._bounds[row] : self._bounds[row + 1]]
        starts = self._bounds[candidates]
        ends = self._bounds[candidates + 1]
        self._marked[elements] = True
        is_shared = self._marked[self._elements[concat_ranges(starts, ends)]]
        self._marked[elements] = False
        overlap = np.add.reduceat(
            is_shared, lengths_to_offsets(ends - starts)[:-1], dtype=np.int64
        )
        return (
            overlap * threshold.denominator
            >= (len(elements) + ends - starts - overlap) * threshold.numerator
        )
