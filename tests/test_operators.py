"""Check the generic operators against brute-force results on both the regular and skew paths."""

from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations, groupby
from math import ceil
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.tables import make_df, to_sorted_tuples
from tillworks.operators.graph import find_connected_components, page_rank
from tillworks.operators.itemsets import find_frequent_itemsets
from tillworks.operators.joins import join_lookup, left_join_many, find_new_rows
from tillworks.operators.keys import latest_per_key
from tillworks.operators.ordered import (
    GroupSum,
    Lead,
    Lag,
    RowNumber,
    RunningSum,
    in_order,
)
from tillworks.operators.overlap import (
    NARROW_WIDTH_SETTING,
    Memberships,
    build_small_group_edges,
    find_overlapping_pairs,
    partner_counts,
)
from tillworks.operators.quantiles import compute_exact_quantiles
from tillworks.operators.skew import SLICE_ROWS_SETTING, SkewSplit


@pytest.fixture(params=[7, 1_000], ids=["sliced", "whole"])
def either_slicing(request, configure):
    configure({SLICE_ROWS_SETTING: request.param})


@pytest.fixture(params=[3, 1_000], ids=["wide", "narrow"])
def groups(request, configure):
    """Return many small groups, three large overlapping ones, and a few disjoint from those."""
    configure({NARROW_WIDTH_SETTING: request.param})
    rng = Random(4)
    small_groups = [
        set(rng.choices(range(30), range(30, 0, -1), k=rng.randint(1, 6)))
        for _ in range(70)
    ]
    return [
        *small_groups,
        set(range(40)),
        set(range(0, 40, 2)),
        set(range(10, 25)),
        {50},
        {51, 52},
        {52, 53},
    ]


def make_memberships(spark, groups):
    rows = [
        (group_id, member)
        for group_id, members in enumerate(groups)
        for member in members
    ]
    dirty_rows = [*rows[:5], (None, 1), (None, 2), (999, None)]
    return Memberships.of(make_df(spark, "g int, m int", rows + dirty_rows), "g", "m")


@pytest.mark.usefixtures("either_slicing")
@pytest.mark.parametrize("group_by", [["g"], []])
def test_window_measures_match_brute_force(spark, group_by):
    rng = Random(2)
    labels = ["hot"] * 6 + [None] * 3 + list("abcdefghijklm")
    rows = [
        (rng.choice(labels), n, rng.choice([None, "x", "y"]), rng.randint(-5, 5))
        for n in range(90)
    ]

    def group_key(row):
        return str(row[0]) if group_by else ""

    expected = []
    for _, group_rows in groupby(sorted(reversed(rows), key=group_key), group_key):
        _, row_ids, texts, values = zip(*group_rows)
        padded = [None, *texts, None]
        expected += [
            (n, i + 1, padded[i], padded[i + 2], sum(values[: i + 1]), sum(values))
            for i, n in enumerate(row_ids)
        ]
    measures = {
        "nth": RowNumber(),
        "before": Lag("text"),
        "after": Lead("text"),
        "so_far": RunningSum("value"),
        "all": GroupSum("value"),
    }
    df = make_df(spark, "g string, n int, text string, value int", rows)
    result = in_order(df, group_by, [-F.col("n")], **measures)
    assert result.columns == [*df.columns, *measures]
    assert to_sorted_tuples(result, "n", *measures) == sorted(expected)


@pytest.mark.usefixtures("either_slicing")
def test_group_totals_match_brute_force(spark):
    rng = Random(8)
    rows = [
        (rng.choice(["hot"] * 5 + [None] * 3 + list("abcdefg")), n % 4)
        for n in range(60)
    ]
    df = make_df(spark, "g string, v int", rows)
    split = SkewSplit.of(df, ["g"])

    def get_values(group):
        return [value for key, value in rows if key == group]

    totals = to_sorted_tuples(split.with_totals(df, total=F.sum("v")))
    assert Counter(totals) == Counter((*row, sum(get_values(row[0]))) for row in rows)
    counts = to_sorted_tuples(split.tally(df, width=F.count("*")))
    assert Counter(counts) == {
        (g, v, get_values(g).count(v), len(set(get_values(g)))): 1 for g, v in rows
    }


@pytest.mark.usefixtures("either_slicing")
def test_exact_quantiles_use_nearest_rank(spark):
    rng = Random(3)
    values = {
        group: sorted(rng.choices(range(40), k=size))
        for group, size in enumerate([1, 4, 5, 99])
    }
    rows = [(group, value) for group in values for value in [*values[group], None]]
    quantiles = {"low": Fraction(1, 4), "high": Fraction(3, 4), "top": Fraction(1)}
    assert to_sorted_tuples(
        compute_exact_quantiles(
            make_df(spark, "g int, v int", rows), ["g"], "v", quantiles
        )
    ) == [
        (
            group,
            *(
                sorted_values[ceil(q * len(sorted_values)) - 1]
                for q in quantiles.values()
            ),
        )
        for group, sorted_values in values.items()
    ]


def test_latest_per_key_keeps_entire_latest_row(spark):
    rows = [
        ("a", None, "stored"),
        ("a", 2, None),
        ("a", 1, "older"),
        ("A", None, "alone"),
    ]
    latest = latest_per_key(
        make_df(spark, "id string, seq int, `v.1` string", rows), ["id"], ["seq"]
    )
    assert to_sorted_tuples(latest) == [("A", None, "alone"), ("a", 2, None)]


def test_null_keys_match_only_in_null_safe_joins(spark):
    df = make_df(
        spark, "k int, a string", [(1, "one"), (1, "uno"), (2, "two"), (None, "none")]
    )
    lookup = make_df(spark, "k int, b string", [(1, "I"), (3, "III"), (None, "N")])
    matched = [(1, "one", "I"), (1, "uno", "I")]
    assert to_sorted_tuples(join_lookup(df, lookup, ["k"])) == matched
    assert to_sorted_tuples(join_lookup(df, lookup, ["k"], nulls_match=True)) == [
        (None, "none", "N"),
        *matched,
    ]
    assert to_sorted_tuples(join_lookup(df, lookup, ["k"], "left_anti")) == [
        (None, "none"),
        (2, "two"),
    ]
    assert to_sorted_tuples(find_new_rows(df, lookup, ["k"])) == [
        (None, "none"),
        (2, "two"),
    ]
    assert to_sorted_tuples(left_join_many(lookup, df, ["k"])) == to_sorted_tuples(
        lookup.join(df, "k", "left")
    )


@pytest.mark.parametrize(
    ("min_shared", "min_similarity", "min_size"),
    [
        (1, Fraction(0), 1),
        (3, Fraction(0), 1),
        (3, Fraction(1, 10), 1),
        (1, Fraction(2, 5), 2),
    ],
)
def test_overlapping_pairs_match_brute_force(
    spark, groups, min_shared, min_similarity, min_size
):
    groups_by_member = defaultdict(set)
    for group_id, members in enumerate(groups):
        for member in members:
            groups_by_member[member].add(group_id)
    expected = [
        (a, b, len(groups_a), len(groups_b), len(groups_a & groups_b))
        for (a, groups_a), (b, groups_b) in combinations(
            sorted(groups_by_member.items()), 2
        )
        if len(groups_a & groups_b)
        >= max(min_shared, min_similarity * len(groups_a | groups_b))
        and min(len(groups_a), len(groups_b)) >= min_size
    ]
    pairs = find_overlapping_pairs(
        make_memberships(spark, groups), min_shared, min_similarity, min_size
    )
    assert expected
    assert to_sorted_tuples(pairs, "a", "b", "size_a", "size_b", "shared") == expected


def test_finds_frequent_itemsets_of_all_sizes(spark):
    rng = Random(5)
    groups = [set(rng.sample(range(9), rng.randint(1, 8))) for _ in range(40)]
    counts = Counter(
        itemset
        for group in groups
        for size in range(1, 9)
        for itemset in combinations(sorted(group), size)
    )
    expected = sorted(
        (list(itemset), count) for itemset, count in counts.items() if count >= 5
    )
    assert max(len(members) for members, _ in expected) >= 5
    assert (
        to_sorted_tuples(
            find_frequent_itemsets(
                make_memberships(spark, groups), 2, Fraction(11, 100)
            )
        )
        == expected
    )


def test_page_rank_and_partner_counts_match_dense_solution(spark, groups):
    members = sorted({member for group in groups if len(group) > 1 for member in group})
    incidence = np.array(
        [[member in group for member in members] for group in groups], dtype=float
    )
    weights = incidence.T @ incidence
    np.fill_diagonal(weights, 0)
    num_nodes = len(members)
    expected = np.linalg.solve(
        np.eye(num_nodes) - 0.85 * weights / weights.sum(0),
        np.full(num_nodes, 0.15 / num_nodes),
    )

    memberships = make_memberships(spark, groups)
    edges = build_small_group_edges(memberships)
    assert to_sorted_tuples(partner_counts(memberships, edges)) == list(
        zip(members, (weights > 0).sum(0))
    )
    scores = dict(
        to_sorted_tuples(page_rank(memberships, edges, damping=0.85, tolerance=0.001))
    )
    assert scores == pytest.approx(dict(zip(members, expected)), rel=0.001)
    assert sum(scores.values()) == pytest.approx(1)


def test_connected_components_handle_long_chains(spark):
    chain = list(range(40))
    shuffled = Random(6).sample(range(100, 160), 60)
    star = [(299, leaf) for leaf in range(200, 230)]
    edges = [
        *zip(chain, chain[1:]),
        *zip(shuffled, shuffled[1:]),
        *star,
        (1, 0),
        (500, 500),
    ]
    nodes = {node for edge in edges for node in edge}
    expected = [(node, node // 100 * 100) for node in sorted(nodes) if node % 100]
    assert (
        to_sorted_tuples(
            find_connected_components(make_df(spark, "a int, b int", edges))
        )
        == expected
    )
