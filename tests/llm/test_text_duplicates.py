"""Tests for near-duplicate text detection, checked against a brute-force pairwise comparison."""

import random
import re
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    replace_random_words,
    sort_rows,
    find_component_roots,
    generate_text,
    table,
)
from tillworks.llm import text_duplicates
from tillworks.llm.minhash import MinHash
from tillworks.llm.text_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)

TEXTS_SCHEMA = "doc_id long, text string"


def get_shingles(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    } - {()}


def find_duplicates_brute_force(rows):
    shingles = {doc_id: get_shingles(text) for doc_id, text in rows}
    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if shingles[a]
        and 100 * len(shingles[a] & shingles[b]) >= 75 * len(shingles[a] | shingles[b])
    ]
    roots = find_component_roots(list(shingles), edges)
    return [(doc_id, len(shingles[doc_id]), roots[doc_id]) for doc_id in shingles]


def generate_edge_case_corpus(seed):
    """Generate documents that exercise near-duplicate detection.

    Includes groups above and below the similarity threshold, a long transitive chain, shared
    passages, and null, blank, very long and non-ASCII texts.
    """
    rng = random.Random(seed)
    base_text = generate_text(rng, 120)
    passage = generate_text(rng, 70)
    chain_words = generate_text(rng, 700).split()
    texts = [
        replace_random_words(rng, base_text, rng.randint(0, 5)) for _ in range(120)
    ]
    texts += [f"{passage} {generate_text(rng, rng.randint(5, 40))}" for _ in range(80)]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 600, 12)]
    for _ in range(30):
        text = generate_text(rng, rng.randint(1, 200))
        texts += [text, replace_random_words(rng, text, 1)]
    long_text = generate_text(rng, 30_000)
    texts += [
        long_text,
        replace_random_words(rng, long_text, 300),
        long_text[:60_000] + generate_text(rng, 20_000),
    ]
    texts += [None, None, "", " \t\n"]
    texts += ["One two", "oNE\x0btwo ", "one two three", "É a", "é a", "a\xa0b"]
    return list(zip(rng.sample(range(-200, 1000), len(texts)), texts))


@pytest.mark.parametrize(
    "seed, tile_bytes", [(1, text_duplicates.TILE_BYTES), (2, 40_000), (3, 16_000)]
)
def test_groups_match_brute_force(spark, seed, tile_bytes):
    rows = generate_edge_case_corpus(seed)
    groups = find_near_duplicate_groups(
        table(spark, TEXTS_SCHEMA, rows), tile_bytes=tile_bytes
    )
    assert sort_rows(groups) == sort_rows(find_duplicates_brute_force(rows))


def test_groups_match_brute_force_with_broadcast_disabled(
    spark, configure, tiny_limits, monkeypatch
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    monkeypatch.setattr("tillworks.llm.rows.MAX_BROADCAST_ROWS", -1)
    rows = generate_edge_case_corpus(4)
    groups = find_near_duplicate_groups(table(spark, TEXTS_SCHEMA, rows))
    assert sort_rows(groups) == sort_rows(find_duplicates_brute_force(rows))


def test_jaccard_threshold_is_inclusive(spark):
    def make_text(prefix, num_words):
        return " ".join(f"{prefix}{i}" for i in range(num_words))

    rows = [
        (1, make_text("a", 104)),
        (2, make_text("a", 79)),
        (3, make_text("b", 104)),
        (4, make_text("b", 78)),
    ]
    groups = find_near_duplicate_groups(table(spark, TEXTS_SCHEMA, rows))
    assert sort_rows(groups) == [(1, 100, 1), (2, 75, 1), (3, 100, 3), (4, 74, 4)]


@pytest.mark.parametrize("own_words, components", [(2, 1), (25, 3000)])
def test_scales_linearly_on_near_duplicates_and_templated_pages(
    spark, monkeypatch, own_words, components
):
    rng = random.Random(5)
    row_counts = []
    original_tiled = text_duplicates.tiled

    def tiled_spy(*args):
        tiled_df = original_tiled(*args)
        row_counts.append(tiled_df.count())
        return tiled_df

    monkeypatch.setattr(text_duplicates, "tiled", tiled_spy)
    template = generate_text(rng, 100)
    rows = [
        (doc_id, f"{template} x{doc_id} {generate_text(rng, own_words)}")
        for doc_id in range(3000)
    ]
    groups = find_near_duplicate_groups(
        table(spark, TEXTS_SCHEMA, rows), tile_bytes=280_000
    )
    assert groups.select("component_id").distinct().count() == components
    assert row_counts[0] < 3.5 * len(rows) and row_counts[1] == 0


def test_keeps_one_row_per_group_regardless_of_ids_and_columns(spark):
    rng = random.Random(6)
    text_a, text_b, text_c = (generate_text(rng, 100) for _ in range(3))
    expected = [(1, text_a, "a", 1), (1, text_b, "b", 2), (None, text_c, "c", 3)]
    expected += [(7, None, "d", 4), (8, "", "e", 5)]
    duplicates = [
        expected[0],
        (2, replace_random_words(rng, text_a, 1), "f", 6),
        (None, text_b, "g", 7),
        expected[2],
    ]
    documents = table(
        spark, f"{TEXTS_SCHEMA}, row string, text_hash int", expected + duplicates
    )
    result = drop_near_duplicates(documents)
    assert result.columns == documents.columns
    assert sort_rows(result) == sort_rows(expected)


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(table(spark, TEXTS_SCHEMA, [])).collect() == []


def test_signature_collision_rate_matches_jaccard_similarity():
    rng, minhash = random.Random(7), MinHash()
    word_lists = [generate_text(rng, 104).split() for _ in range(500)]
    full_signatures, prefix_signatures = (
        minhash.signatures(
            minhash.shingle_sets(
                pa.array([" ".join(words[:n]) for words in word_lists])
            )
        )
        for n in (104, 79)
    )
    collisions = (full_signatures == prefix_signatures).sum(axis=1)
    assert collisions.mean() == pytest.approx(96, abs=1)
    assert collisions.std() == pytest.approx(np.sqrt(24), abs=0.6)
    assert collisions.min() >= minhash.min_collisions


def test_rejects_similarity_threshold_too_low_for_signature():
    with pytest.raises(ValueError):
        MinHash(similarity=Fraction(1, 100))
