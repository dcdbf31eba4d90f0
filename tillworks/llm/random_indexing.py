"""Random-indexing word vectors (Kanerva et al., 2000) and pooled document embeddings.

Each word has a sparse random *index vector* derived from its hash. Its *context vector* is the
sum of its neighbours' index vectors across the corpus, so words used in similar contexts get
similar vectors. Words are hashed into a fixed number of slots, which bounds the table size
regardless of vocabulary size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.llm.rows import prepare_text_for_udf
from tillworks.llm.words import (
    TokenizedTexts,
    hash_strings,
    offsets_to_segment_ids,
    mix64,
    slices,
)

NUM_SLOTS = 1 << 15
DIMENSIONS = 32

# The non-zero entries of an index vector.
SIGNS = (1, -1, 1, -1)

# Inclusive upper bounds of the length buckets used as a word shape feature.
LENGTH_CLASSES = (1, 3, 5, 9, 19)

_COORDINATE_COLUMNS = [f"x{i}" for i in range(DIMENSIONS)]


@dataclass(frozen=True)
class WordVectors:
    """Word embeddings that concatenate a unit context vector with a word shape index vector.

    Word shape (case, trailing non-letter character and length) is the only signal for words too
    rare to have a meaningful context vector.
    """

    contexts: np.ndarray

    POOLED_SIZE = 4 * DIMENSIONS + 2

    def pool(self, texts: pa.Array) -> np.ndarray:
        """Return ``POOLED_SIZE`` features per text, all zero for a text with no words.

        The features are the mean word vector; the same mean with repeat occurrences zeroed, which
        shrinks for repetitive text; and the logs of the total and distinct word counts.
        """
        words = TokenizedTexts.of(texts)
        contexts = self.contexts[hash_strings(words.vocabulary) % NUM_SLOTS]
        vectors = np.hstack([contexts, _build_word_shape_vectors(words.vocabulary)])
        pooled = np.zeros((len(words), self.POOLED_SIZE), np.float32)
        for row, codes in zip(pooled, words.by_text()):
            if len(codes):
                unique_codes, counts = np.unique(codes, return_counts=True)
                weights = np.stack([counts, np.ones(len(counts))]) / len(codes)
                row[:-2] = (weights @ vectors[unique_codes]).ravel()
                row[-2:] = np.log([len(codes), len(unique_codes)])
        return pooled


def learn_word_vectors(documents: DataFrame) -> WordVectors:
    """Learn vectors from all words in ``text``. Each task shuffles at most ``NUM_SLOTS`` rows."""
    schema = ", ".join(f"{name} long" for name in ["slot", *_COORDINATE_COLUMNS])
    partial_sums = documents.select(prepare_text_for_udf(documents)).mapInArrow(
        _sum_context_vectors, schema
    )
    sums = partial_sums.groupBy("slot").agg(
        *(F.sum(name).alias(name) for name in _COORDINATE_COLUMNS)
    )
    table = sums.toArrow()
    contexts = np.zeros((NUM_SLOTS, DIMENSIONS), np.float32)
    contexts[table["slot"].to_numpy()] = np.column_stack(
        table.select(_COORDINATE_COLUMNS).columns
    )
    return WordVectors(
        contexts / np.maximum(np.linalg.norm(contexts, axis=1, keepdims=True), 1)
    )


def _sum_context_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums = np.zeros((NUM_SLOTS, DIMENSIONS), np.int64)
    for batch in batches:
        for chunk in slices(batch[0]):
            _add_contexts(sums.reshape(-1), TokenizedTexts.of(batch[0][chunk]))
    used_slots = np.flatnonzero(sums.any(axis=1))
    yield pa.record_batch(
        [used_slots, *sums[used_slots].T], names=["slot", *_COORDINATE_COLUMNS]
    )


def _add_contexts(sums: np.ndarray, words: TokenizedTexts) -> None:
    """Add the neighbours' index vectors to each word's sum, hashing left and right differently."""
    word_hashes = hash_strings(words.vocabulary)
    slot_offsets = (word_hashes % NUM_SLOTS * DIMENSIONS).astype(np.intp)
    same_text = np.diff(offsets_to_segment_ids(words.bounds)) == 0
    left = words.codes[:-1][same_text]
    right = words.codes[1:][same_text]
    for side, (word, neighbour) in enumerate([(left, right), (right, left)]):
        offsets = slot_offsets[word]
        for sign, coords in zip(SIGNS, _get_index_coordinates(word_hashes + side)):
            np.add.at(sums, offsets + coords[neighbour], sign)


def _get_index_coordinates(keys: np.ndarray) -> list[np.ndarray]:
    """Return the coordinate of each ``SIGNS`` entry in every key's index vector."""
    bits = mix64(keys)
    return [(bits >> 8 * i).astype(np.uint8) % DIMENSIONS for i in range(len(SIGNS))]


def _build_word_shape_vectors(vocabulary: pa.Array) -> np.ndarray:
    def to_uint64(mask: pa.Array) -> np.ndarray:
        return mask.to_numpy(zero_copy_only=False).astype(np.uint64)

    last_chars = pc.utf8_slice_codeunits(vocabulary, -1)
    suffixes = pc.if_else(
        pc.utf8_is_alpha(last_chars), "", last_chars
    ).dictionary_encode()
    features = [
        to_uint64(pc.utf8_is_lower(vocabulary))
        + 2 * to_uint64(pc.utf8_is_upper(vocabulary)),
        hash_strings(suffixes.dictionary)[suffixes.indices.to_numpy()],
        np.searchsorted(LENGTH_CLASSES, pc.utf8_length(vocabulary).to_numpy()).astype(
            np.uint64
        ),
    ]
    vectors = np.zeros((len(vocabulary), DIMENSIONS), np.float32)
    for i, feature in enumerate(features):
        for sign, coords in zip(
            SIGNS, _get_index_coordinates(feature * len(features) + i + 1)
        ):
            vectors[np.arange(len(vectors)), coords] += sign
    return vectors
