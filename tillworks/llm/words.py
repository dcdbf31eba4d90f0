"""Dictionary-encode the words of texts so that each distinct word is processed only once."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Bytes of text that a task processes at a time. Working memory is a few tens of times this.
SLICE_BYTES = 1 << 20


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of texts, split into words on ASCII whitespace and dictionary-encoded.

    Attributes:
        vocabulary: The distinct words.
        codes: The vocabulary index of every word, flattened across all texts in order.
        bounds: The start offset of each text in ``codes``, followed by the final end offset.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        """Tokenize ``texts``, which must not contain nulls."""
        token_lists = pc.ascii_split_whitespace(texts)
        tokens = token_lists.flatten()
        is_word = pc.binary_length(tokens).to_numpy() > 0
        encoded = tokens.filter(is_word).dictionary_encode()
        offsets = lengths_to_offsets(is_word)[token_lists.offsets.to_numpy()]
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def by_text(self) -> Iterator[np.ndarray]:
        """Iterate over the word codes of each text."""
        return (self.codes[start:end] for start, end in pairwise(self.bounds))

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values``, given per vocabulary entry, over the words of each text."""
        return np.bincount(
            offsets_to_segment_ids(self.bounds), values[self.codes], len(self)
        )


def slices(texts: pa.Array) -> Iterator[slice]:
    """Split a batch into slices of whole texts, each at most ``SLICE_BYTES`` plus its last text."""
    byte_offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())[:-1]
    split_points = np.flatnonzero(np.diff(byte_offsets // SLICE_BYTES)) + 1
    return (
        slice(start, end)
        for start, end in pairwise([0, *split_points.tolist(), len(texts)])
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is deterministic across machines."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection where each output bit depends on all inputs."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the segment offsets."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Concatenate the half-open integer ranges ``[start, end)`` into one array."""
    offsets = lengths_to_offsets(ends - starts)
    return np.repeat(starts - offsets[:-1], ends - starts) + np.arange(offsets[-1])
