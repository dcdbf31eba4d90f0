"""Held-out tests for the quality and toxicity classifiers. Junk text and insults are synthetic."""

import random

import numpy as np
import pytest

from tests.llm.corpus import generate_text, table
from tillworks.llm.learning import sample_labelled_documents, sigmoid
from tillworks.llm.quality import Network, fit_quality
from tillworks.llm.toxicity import fit_toxicity

TEXTS = "doc_id long, text string"
LABELS = "doc_id long, label int"


def good_or_junk(draw):
    words = generate_text(draw, draw.randint(20, 150)).split()
    junk_texts = [
        " | ".join(words),
        "!! ".join(words).upper(),
        " ".join(sorted(words[:4] * 20)),
    ]
    return (" ".join(words), 1) if draw.random() < 0.7 else (draw.choice(junk_texts), 0)


def generate_toxic_text(draw, insults=("snorglewump", "quibblethrax", "wyxcrumble")):
    return " ".join(
        f"{generate_text(draw, draw.randint(20, 50))} {draw.choice(insults)}"
        for _ in range(2)
    )


def clean_or_toxic(draw):
    return (
        (generate_toxic_text(draw), 1)
        if draw.random() < 0.2
        else (generate_text(draw, draw.randint(5, 150)), 0)
    )


def fit_classifier(spark, fit, examples, labelled):
    documents = table(spark, TEXTS, [(n, text) for n, (text, _) in enumerate(examples)])
    labels = [(n, label) for n, (_, label) in enumerate(examples[:labelled])]
    return fit(documents, table(spark, LABELS, labels)), documents


@pytest.mark.parametrize(
    "fit, example", [(fit_quality, good_or_junk), (fit_toxicity, clean_or_toxic)]
)
def test_classifies_held_out_documents_and_scores_edge_cases(spark, fit, example):
    rng = random.Random(1)
    examples = [example(rng) for _ in range(900)]
    classifier, documents = fit_classifier(spark, fit, examples, labelled=600)
    held_out = classifier.score(documents.filter("doc_id >= 600")).collect()
    assert (
        np.mean([(row.score >= 0.7) == examples[row.doc_id][1] for row in held_out])
        >= 0.98
    )

    long_text = generate_text(rng, 500_000)
    edge_cases = [
        (None, None),
        (1, ""),
        (1, " \n"),
        (2, "..."),
        (3, "😀" * 50_000),
        (4, long_text),
        (4, long_text),
    ]
    edge_case_df = table(
        spark, f"{TEXTS}, score string", [(*row, "x") for row in edge_cases]
    )
    scores = [
        row.score for row in classifier.score(edge_case_df).select("score").collect()
    ]
    assert all(0 <= score <= 1 for score in scores)
    assert scores[:3] == pytest.approx([scores[0]] * 3) and scores[5] == pytest.approx(
        scores[6]
    )


def test_detects_misspelled_insults_via_shared_ngrams(spark):
    rng = random.Random(2)
    classifier, _ = fit_classifier(
        spark, fit_toxicity, [clean_or_toxic(rng) for _ in range(600)], 600
    )
    texts = [
        f"{generate_text(rng, 15)} {word}"
        for word in ("snorglewuump", "Quiblethrax!", "wyxcrumbl3")
    ]
    scored = classifier.score(table(spark, TEXTS, list(enumerate(texts))))
    assert all(row.score >= 0.7 for row in scored.collect())


@pytest.mark.parametrize("fit", [fit_quality, fit_toxicity])
def test_falls_back_to_smoothed_prior_when_a_class_is_missing(spark, fit):
    classifier, documents = fit_classifier(
        spark, fit, [("a b", 1), (None, 1), ("c", 0)], labelled=2
    )
    assert [
        row.score for row in classifier.score(documents).collect()
    ] == pytest.approx([0.75] * 3)
    classifier, empty_df = fit_classifier(spark, fit, [], labelled=0)
    assert classifier.score(empty_df).collect() == []
    assert {row.score for row in classifier.score(documents).collect()} == {0.5}


def test_sample_is_bounded_and_ignores_invalid_labels(spark):
    documents = table(
        spark, TEXTS, [(n % 50, f"t{n}") for n in range(200)] + [(None, "t")]
    )
    labels = [(n, 0) for n in range(30, 500)] + [(1, None), (2, 7), (None, 1), (30, 1)]
    labels = table(spark, LABELS, labels)
    full_sample = sample_labelled_documents(documents, labels, 100).collect()
    assert sorted(row[:2] for row in full_sample) == [
        (30, 1),
        *((n, 0) for n in range(31, 50)),
    ]
    assert sample_labelled_documents(documents, labels, 7).count() == 7


def test_probabilities_are_calibrated_on_noisy_labels():
    rng = np.random.default_rng(3)
    features = rng.normal(size=(12_000, 20))
    labels = (rng.random(len(features)) < sigmoid(2 * features[:, 0])).astype(int)
    network = Network.fit(features[:2000], labels[:2000], seed=0)
    probs = network.probabilities(features[2000:])
    test_labels = labels[2000:]
    assert network.temperature > 1
    for bin_indices in np.array_split(np.argsort(probs), 5):
        assert probs[bin_indices].mean() == pytest.approx(
            test_labels[bin_indices].mean(), abs=0.06
        )
