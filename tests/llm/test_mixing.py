"""Tests for source targets (checked against iterative redistribution) and cube method sampling."""

import random
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import DOCUMENTS_SCHEMA, sort_rows, generate_text, table
from tillworks.llm import cube
from tillworks.llm.mixing import (
    apply_mix,
    assign_cyclic_weights,
    plan_mix,
    compute_source_targets,
)

WEIGHTS_SCHEMA = "source string, weight double"


def compute_expected_targets(sizes, weights, epochs, max_epochs):
    targets, remaining = {}, epochs * sum(sizes.values())
    active = {source for source in sizes if weights.get(source, 0) > 0}
    while active:
        scale = remaining / sum(weights[source] for source in active)
        capped = {
            source
            for source in active
            if scale * weights[source] > max_epochs * sizes[source]
        }
        targets |= {
            source: min(scale * weights[source], max_epochs * sizes[source])
            for source in active
        }
        remaining -= sum(targets[source] for source in capped)
        active = active - capped if capped else set()
    return {source: targets.get(source, 0) for source in sizes}


@pytest.mark.parametrize("epochs", [0.3, 1.5, 5])
def test_targets_redistribute_excess_by_weight(spark, tiny_limits, epochs):
    rng = random.Random(1)
    sizes = {f"s{n}": rng.randint(1, 10) ** 4 for n in range(30)} | {
        None: 900,
        "bare": 0,
    }
    weights = {
        source: float(rng.choice([0, 1, 2, 5])) for source in sizes if source != "s3"
    }
    sources = table(spark, "source string, source_size long", list(sizes.items()))
    targets = compute_source_targets(
        sources, table(spark, WEIGHTS_SCHEMA, list(weights.items())), epochs, 2
    )
    expected = compute_expected_targets(sizes, weights, epochs, 2)
    assert {row.source: row.target for row in targets.collect()} == pytest.approx(
        expected
    )


def test_weights_cycle_by_code_point_with_null_last(spark):
    documents = table(
        spark, "source string", [(s,) for s in [None, "b", "B", "é", "a", "b", ""]]
    )
    weights = dict(assign_cyclic_weights(documents, (5, 2, 1)).collect())
    assert weights == {"": 5, "B": 2, "a": 1, "b": 5, "é": 2, None: 1}


def test_word_and_document_counts_are_balanced_across_block_levels(spark):
    rng = random.Random(2)
    sources = ["hot", "hot", "hot", "a", "b", None]
    rows = [
        (n, generate_text(rng, int(rng.lognormvariate(3, 1))), rng.choice(sources))
        for n in range(3000)
    ]
    weights = table(
        spark, WEIGHTS_SCHEMA, [("hot", 1.0), ("a", 5.0), ("b", 1.2), (None, 0.5)]
    )
    plans = [
        plan_mix(
            table(spark, DOCUMENTS_SCHEMA, input_rows, num_partitions),
            weights,
            block_units=64,
        ).collect()
        for input_rows, num_partitions in [(rows, 2), (rows[::-1], 7)]
    ]
    assert sort_rows(plans[0]) == sort_rows(plans[1])
    sizes = {doc_id: len(text.split()) for doc_id, text, _ in rows}
    assert {row.doc_id: row.size for row in plans[0]} == sizes
    for source in set(sources):
        source_rows = [row for row in plans[0] if row.source == source]
        rate = source_rows[0].target / source_rows[0].source_size
        assert {row.copies for row in source_rows} <= {np.floor(rate), np.ceil(rate)}
        assert (
            abs(sum(row.copies for row in source_rows) - rate * len(source_rows))
            <= 1 + 1e-6
        )
        assert sum(row.copies * row.size for row in source_rows) == pytest.approx(
            source_rows[0].target, rel=0.005
        )


def test_flight_phase_preserves_totals_and_inclusion_probabilities():
    rng = np.random.default_rng(3)
    probs = rng.uniform(0.05, 0.95, 60)
    counts = rng.integers(1, 3, 60).astype(float)
    sizes = np.append(np.full(20, 7), rng.integers(0, 500, 40)) * counts
    trials = np.array(
        [cube.run_flight_phase(probs, sizes, counts, rng) for _ in range(1500)]
    )
    assert cube.is_undecided(trials).sum(axis=1).max() <= cube.LANDING_UNITS
    assert trials @ sizes == pytest.approx(probs @ sizes)
    assert trials @ counts == pytest.approx(probs @ counts)
    assert trials.mean(axis=0) == pytest.approx(probs, abs=0.05)


def test_mix_upsamples_edge_case_rows_and_preserves_columns(spark):
    rows = [
        (1, "a b", "x"),
        (1, "a b", "x"),
        (None, "c", "x"),
        (2, None, None),
        (3, "", "y"),
    ]
    rows += [(4, "w\x0bw\xa0w " * 50_000, "z"), (5, "x", None), (5, None, "x")]
    documents = table(
        spark,
        f"{DOCUMENTS_SCHEMA}, copies int, `a.b` int",
        [(*row, 9, 8) for row in rows],
    )
    plan = plan_mix(documents, assign_cyclic_weights(documents, [1]), epochs=2)
    assert sorted(row.size for row in plan.collect()) == [0, 0, 0, 1, 1, 2, 2, 100_000]
    mixed = apply_mix(documents, plan)
    assert mixed.columns == documents.columns
    expected = [(*row, 9, 8) for row in rows if row[2] != "y"]
    assert Counter(map(tuple, mixed.collect())) == Counter(2 * expected)


@pytest.mark.parametrize("broadcast_rows", [10_000, 0])
def test_copy_counts_match_plan_with_and_without_broadcast(
    spark, configure, monkeypatch, broadcast_rows
):
    monkeypatch.setattr("tillworks.llm.rows.MAX_BROADCAST_ROWS", broadcast_rows)
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    weights = [("a", 0.2), ("b", 0.7), ("", 1.3), (None, 1.8), ("unwanted", 0.0)]
    rows = [(n, "w " * (1 + n % 7), weights[n % 5][0]) for n in range(700)]
    documents = table(spark, DOCUMENTS_SCHEMA, rows)
    plan = plan_mix(documents, table(spark, WEIGHTS_SCHEMA, weights), epochs=0.8)
    plan_rows = plan.collect()
    assert len({(row.source, row.copies) for row in plan_rows}) == 9
    copy_counts = Counter(row.doc_id for row in apply_mix(documents, plan).collect())
    assert copy_counts == Counter({row.doc_id: row.copies for row in plan_rows})


def test_empty_input_returns_no_rows(spark):
    documents = table(spark, DOCUMENTS_SCHEMA, [])
    assert (
        apply_mix(
            documents, plan_mix(documents, assign_cyclic_weights(documents, [1]))
        ).count()
        == 0
    )
