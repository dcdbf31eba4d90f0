"""Tests that check tokenization against the reference tokenizer and packing against a linear search."""

import os
import random
from collections import defaultdict
from itertools import accumulate
from math import ceil
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import sort_rows, generate_text, table
from tillworks.llm.packing import best_fit, pack_pieces, build_sequences
from tillworks.llm.tokens import ID_TYPE, Vocabulary, tokenize_documents

PIECES_SCHEMA = "doc_id long, piece int, length long"

# Synthetic fragments that could expose differences in normalization, splitting or special tokens.
FRAGMENTS = [
    *" \t\n\x0b\x1c\x85\xa0\u2003\u0301\u030c'Jİß😀中1.\x00",
    "'s",
    "ΟΣ",
    "<|endoftext|>",
]


def vocabulary(name, by_word):
    return Vocabulary.from_file(Path(os.environ["TOKENIZER_DIR"], name), 0, by_word)


@pytest.mark.parametrize(
    "name, by_word", [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_piece_token_ids_match_full_text_encoding(spark, name, by_word):
    rng = random.Random(1)
    vocab = vocabulary(name, by_word)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randint(1, 40))) for _ in range(2000)]
    latin1_chars = [*map(chr, range(256)), *" " * 60]
    texts += ["".join(rng.choices(latin1_chars, k=200)) for _ in range(1000)]
    texts += [
        None,
        "",
        "  ",
        "a " * 63,
        "a " * 64,
        generate_text(rng, 20_000),
        "z" * 5000,
    ]
    rows = [*enumerate(texts), (0, texts[0]), (None, "no id")]
    tokenizer = Tokenizer.from_str(vocab.definition)
    expected = []
    for doc_id, text in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], ID_TYPE
        )
        for piece, start in enumerate(range(0, len(token_ids), 64)):
            piece_tokens = token_ids[start : start + 64]
            expected.append(
                (doc_id, piece, start, len(piece_tokens), piece_tokens.tobytes())
            )
    documents = table(
        spark, "doc_id long, text string, piece int", [(*row, 5) for row in rows]
    )
    assert sort_rows(tokenize_documents(documents, vocab, 64)) == sort_rows(expected)


@given(
    st.integers(1, 33).flatmap(
        lambda c: st.tuples(st.just(c), st.lists(st.integers(1, c)))
    )
)
def test_best_fit_assigns_each_piece_to_tightest_bin(case):
    capacity, lengths = case
    bin_loads = defaultdict(int)
    for length, (bin_id, offset) in zip(
        lengths, best_fit(lengths, capacity), strict=True
    ):
        assert offset == max(
            (load for load in bin_loads.values() if load + length <= capacity),
            default=0,
        )
        assert offset == bin_loads[bin_id]
        bin_loads[bin_id] += length


def test_sharded_packing_is_contiguous_and_near_optimal(spark):
    rng = random.Random(2)
    rows = [(n, 0, min(ceil(rng.lognormvariate(3, 1)), 128)) for n in range(4000)]
    rows += [(None, None, 17)] * 2000
    packings = [
        pack_pieces(
            table(spark, PIECES_SCHEMA, rows, num_partitions), 128, shard_pieces=1500
        ).collect()
        for num_partitions in (2, 5)
    ]
    assert sort_rows(packings[0]) == sort_rows(packings[1])
    assert sort_rows(row[:3] for row in packings[0]) == sort_rows(rows)

    by_sequence = defaultdict(list)
    for row in sorted(packings[0], key=lambda row: row.offset):
        by_sequence[row.sequence_id].append(row)
    for pieces in by_sequence.values():
        *offsets, end = accumulate((row.length for row in pieces), initial=0)
        assert [row.offset for row in pieces] == offsets and end <= 128
    assert len(by_sequence) <= 1.01 * sum(length for *_, length in rows) / 128
    assert (
        len({row.sequence_id >> 32 for row in packings[0] if row.doc_id is None}) == 4
    )


def test_sequences_concatenate_token_ids_in_offset_order(spark):
    rows = [(1, 0, 1, b"a", 9, 9), (2, 0, 3, b"bbb", 9, 9), (3, 0, 2, b"cc", 9, 9)]
    pieces = table(spark, f"{PIECES_SCHEMA}, ids binary, offset int, number int", rows)
    sequences = build_sequences(pack_pieces(pieces, 4)).drop("sequence_id")
    assert sort_rows(sequences) == [(b"bbba", [3, 1], [2, 1]), (b"cc", [2], [3])]


@pytest.mark.parametrize("length", [None, 0, 5])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError):
        pack_pieces(table(spark, PIECES_SCHEMA, [(1, 0, length)]), 4)


def test_empty_input_returns_no_rows(spark):
    documents = table(spark, "doc_id long, text string", [])
    assert (
        pack_pieces(
            tokenize_documents(documents, vocabulary("word_bpe_49k.json", True), 8), 8
        ).count()
        == 0
    )
