"""A toxicity classifier: averaged subword embeddings followed by a linear softmax layer.

The model follows fastText (Joulin et al., 2016). The embeddings and softmax layer are trained
jointly, and an unseen misspelling shares most of its character n-grams with the intended word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.llm.learning import Adam, sample_labelled_documents, sigmoid, with_scores
from tillworks.llm.subwords import NUM_BUCKETS, Subwords
from tillworks.llm.words import TokenizedTexts, offsets_to_segment_ids, slices
from tillworks.storage.scratch import (
    materialize,
    materialize_with_metric,
    scratch_scope,
)

DIMENSIONS = 8
STEPS = 300
LEARNING_RATE = 0.1
WEIGHT_DECAY = 0.003

# Minimum G-test statistic for an n-gram to get a dedicated embedding (p-value of about 0.005).
MIN_NGRAM_SCORE = 8.0

# Pseudo-count of documents, split at the base rate, that smooths the odds of rare n-grams.
PRIOR_DOCUMENTS = 4

# A discriminative n-gram is one of hundreds in a text, so it needs a large norm to shift the mean.
EMBEDDING_SCALE = 300.0

# A softmax over two classes depends only on the difference of their logits.
_CONTRAST = np.array([-1.0, 1.0])


@dataclass(frozen=True)
class ToxicityClassifier:
    """A binary classifier that scores texts by their probability of being toxic (label 1).

    Attributes:
        buckets: The n-gram hash buckets with dedicated embeddings, starting at row 1. All others
            share row 0, which prevents overfitting to incidental words in a small training set.
        embeddings: The embedding matrix, with one vector per row.
        weights: The softmax layer's weights, mapping a mean embedding to the two class logits.
        bias: The softmax layer's bias.
    """

    buckets: np.ndarray
    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each text."""
        words = TokenizedTexts.of(texts)
        subwords = _lookup_embedding_rows(words, self.buckets)
        # The logits are linear in the mean embedding, so the weights can be applied before pooling.
        logit_sums = words.totals(
            subwords.totals(self.embeddings @ self.weights @ _CONTRAST)
        )
        return sigmoid(
            logit_sums / np.maximum(words.totals(subwords.counts), 1)
            + self.bias @ _CONTRAST
        )

    def score(self, documents: DataFrame) -> DataFrame:
        """Add a ``score`` column between 0 and 1, replacing any existing column of that name.

        The score depends only on ``text``, which is never truncated, so duplicate texts get the
        same score. Null, empty and blank texts are scored from the bias alone. Empty input gives
        empty output.
        """
        return with_scores(documents, self.probabilities)


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    max_ngrams: int = 8192,
    seed: int = 0,
) -> ToxicityClassifier:
    """Train on at most ``max_examples`` whole documents from ``sample_labelled_documents``.

    Executors count the n-grams and build the bag-of-n-grams features. Only the bags are collected
    to the driver, with at most ``max_ngrams`` + 1 entries each. If the sample is empty or has a
    single class, every text scores (positives + 1) / (examples + 2).
    """
    with scratch_scope():
        sample = materialize(sample_labelled_documents(documents, labels, max_examples))
        selected_ngrams = _select_discriminative_ngrams(sample, max_ngrams).toArrow()
        buckets = selected_ngrams["bucket"].to_numpy()
        bag = _build_ngram_bag(F.col("text"), buckets).alias("bag")
        examples = sample.select("doc_id", "label", bag).select(
            "doc_id", "label", "bag.*"
        )
        examples = examples.toArrow().sort_by("doc_id")
    scales = selected_ngrams["scale"].to_numpy()
    scales = np.append(1.0, EMBEDDING_SCALE * scales / scales.max(initial=1e-9))
    return ToxicityClassifier(buckets, *_train(examples, scales, seed))


def _select_discriminative_ngrams(sample: DataFrame, limit: int) -> DataFrame:
    """Select the n-grams most associated with toxic texts, each with an embedding ``scale``.

    The scale increases with the n-gram's log odds, as in Wang and Manning (2012). A larger scale
    raises the embedding's effective learning rate and lowers its effective weight decay.
    """
    toxic, clean = F.col("toxic"), F.col("clean")
    partial_counts = sample.select("text", "label").mapInArrow(
        _count_document_frequencies, "bucket long, clean int, toxic int"
    )
    counts = partial_counts.groupBy("bucket").agg(
        F.sum(toxic).alias("toxic"), F.sum(clean).alias("clean")
    )
    counts, base_rate = materialize_with_metric(
        counts, F.try_divide(F.sum(toxic), F.sum(toxic + clean))
    )
    base_rate = F.lit(base_rate).cast("double")

    def g_test_term(observed: Column, class_rate: Column) -> Column:
        return observed * F.log(
            F.try_divide(F.greatest(observed, F.lit(1)), (toxic + clean) * class_rate)
        )

    def smoothed_log_frequency(observed: Column, class_rate: Column) -> Column:
        return F.log(F.try_divide(observed, class_rate) + PRIOR_DOCUMENTS)

    g_statistic = 2 * (
        g_test_term(toxic, base_rate) + g_test_term(clean, 1 - base_rate)
    )
    log_odds = smoothed_log_frequency(toxic, base_rate) - smoothed_log_frequency(
        clean, 1 - base_rate
    )
    significant_ngrams = counts.filter(
        (log_odds > 0) & (g_statistic >= MIN_NGRAM_SCORE)
    )
    top_ngrams = significant_ngrams.orderBy(g_statistic.desc(), "bucket").limit(limit)
    return top_ngrams.select("bucket", (log_odds**2 * g_statistic**0.25).alias("scale"))


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count each n-gram's document frequency per label within one partition."""
    counts = np.zeros((2, NUM_BUCKETS), np.int32)
    for batch in batches:
        for row_slice in slices(batch["text"]):
            words = TokenizedTexts.of(batch["text"][row_slice])
            bags = Subwords.of(words.vocabulary).bags(words)
            for label, (buckets, _) in zip(batch["label"][row_slice].to_pylist(), bags):
                counts[label, buckets] += 1
    nonempty_buckets = np.flatnonzero(counts.any(axis=0))
    yield pa.record_batch(
        [nonempty_buckets, *counts[:, nonempty_buckets]],
        names=["bucket", "clean", "toxic"],
    )


def _lookup_embedding_rows(words: TokenizedTexts, buckets: np.ndarray) -> Subwords:
    bucket_to_row = np.zeros(NUM_BUCKETS, np.int32)
    bucket_to_row[buckets] = np.arange(1, len(buckets) + 1)
    subwords = Subwords.of(words.vocabulary)
    return Subwords(bucket_to_row[subwords.ids], subwords.bounds)


def _build_ngram_bag(text: Column, buckets: np.ndarray) -> Column:
    """Return a text's embedding ``rows`` and their relative n-gram frequencies (``shares``)."""

    @F.arrow_udf("rows array<int>, shares array<float>")
    def build_bags(texts: pa.Array) -> pa.Array:
        tokenized_slices = (
            TokenizedTexts.of(texts[row_slice]) for row_slice in slices(texts)
        )
        bags = [
            bag
            for words in tokenized_slices
            for bag in _lookup_embedding_rows(words, buckets).bags(words)
        ]
        rows = pa.array([rows for rows, _ in bags], pa.list_(pa.int32()))
        frequencies = pa.array(
            [counts / counts.sum() for _, counts in bags], pa.list_(pa.float64())
        )
        return pa.StructArray.from_arrays([rows, frequencies], ["rows", "shares"])

    return build_bags(text)


def _train(examples: pa.Table, scales: np.ndarray, seed: int) -> tuple[np.ndarray, ...]:
    """Fit the embeddings, weights and bias by minimizing cross-entropy with full-batch Adam."""
    labels = examples["label"].to_numpy()
    rng = np.random.default_rng(seed)
    num_examples = len(labels)
    num_positives = labels.sum()
    embeddings = rng.normal(0, 0.01, (len(scales), DIMENSIONS))
    weights = rng.normal(0, 0.2, (DIMENSIONS, 2))
    bias = np.log([num_examples - num_positives + 1, num_positives + 1])
    if num_positives in (0, num_examples):
        return 0 * embeddings, weights, bias

    bags = examples["rows"].combine_chunks()
    example_ids = offsets_to_segment_ids(bags.offsets.to_numpy())
    embedding_rows = bags.flatten().to_numpy().astype(np.intp)
    feature_values = (
        examples["shares"].combine_chunks().flatten().to_numpy()
        * scales[embedding_rows]
    )
    optimizer = Adam([embeddings, weights, bias])
    for step in range(STEPS):
        margins = np.bincount(
            example_ids,
            (embeddings @ weights @ _CONTRAST)[embedding_rows] * feature_values,
            num_examples,
        )
        errors = sigmoid(margins + bias @ _CONTRAST) - labels
        logit_gradients = np.outer(
            np.bincount(
                embedding_rows, errors[example_ids] * feature_values, len(scales)
            ),
            _CONTRAST,
        )
        gradients = [
            logit_gradients @ weights.T + WEIGHT_DECAY * embeddings,
            embeddings.T @ logit_gradients + WEIGHT_DECAY * weights,
            errors.sum() * _CONTRAST,
        ]
        optimizer.step(gradients, LEARNING_RATE * (1 - step / STEPS))
    return embeddings * scales[:, None], weights, bias
