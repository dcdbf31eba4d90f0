"""Text quality classifier: a calibrated two-layer network over pooled random-indexing vectors."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.llm.learning import Adam, sample_labelled_documents, sigmoid, with_scores
from tillworks.llm.random_indexing import WordVectors, learn_word_vectors
from tillworks.llm.words import slices
from tillworks.storage.scratch import scratch_scope

HIDDEN_UNITS = 64
STEPS = 1500
BATCH_SIZE = 128
LEARNING_RATE = 0.01
WEIGHT_DECAY = 1e-3

# Every nth example of each class is held out for temperature calibration.
CALIBRATION_STRIDE = 6
TEMPERATURES = np.geomspace(0.25, 16, 121)


@dataclass(frozen=True)
class Network:
    """Binary classifier with standardized inputs, one ReLU hidden layer and temperature scaling."""

    centre: np.ndarray
    spread: np.ndarray
    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray
    temperature: float = 1.0

    @classmethod
    def fit(cls, inputs: np.ndarray, labels: np.ndarray, seed: int) -> Network:
        """Fit on shuffled examples. Fall back to the smoothed base rate if a class is missing."""
        rng = np.random.default_rng(seed)
        num_features = inputs.shape[1]
        num_positives = labels.sum()
        network = cls(
            centre=np.zeros(num_features),
            spread=np.ones(num_features),
            hidden_weights=rng.normal(
                0, num_features**-0.5, (num_features, HIDDEN_UNITS)
            ),
            hidden_bias=np.zeros(HIDDEN_UNITS),
            output_weights=np.zeros(HIDDEN_UNITS),
            output_bias=np.log(
                [(num_positives + 1) / (len(labels) - num_positives + 1)]
            ),
        )
        if num_positives in (0, len(labels)):
            return network
        network = replace(
            network, centre=inputs.mean(axis=0), spread=inputs.std(axis=0) + 1e-2
        )
        holdout = np.zeros(len(labels), bool)
        for label in (0, 1):
            class_indices = np.flatnonzero(labels == label)
            holdout[class_indices[CALIBRATION_STRIDE - 1 :: CALIBRATION_STRIDE]] = True
        network._train(inputs[~holdout], labels[~holdout], rng)
        return (
            network._calibrated(inputs[holdout], labels[holdout])
            if holdout.any()
            else network
        )

    def probabilities(self, inputs: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row."""
        return sigmoid(self._layers(inputs)[-1] / self.temperature)

    def _layers(self, inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        standardized = (inputs - self.centre) / self.spread
        hidden = np.maximum(standardized @ self.hidden_weights + self.hidden_bias, 0)
        return standardized, hidden, hidden @ self.output_weights + self.output_bias

    def _train(
        self, inputs: np.ndarray, labels: np.ndarray, rng: np.random.Generator
    ) -> None:
        adam = Adam(
            [
                self.hidden_weights,
                self.hidden_bias,
                self.output_weights,
                self.output_bias,
            ]
        )
        for step in range(STEPS):
            batch = rng.integers(len(labels), size=BATCH_SIZE)
            standardized, hidden, logits = self._layers(inputs[batch])
            errors = (sigmoid(logits) - labels[batch]) / BATCH_SIZE
            hidden_errors = np.outer(errors, self.output_weights) * (hidden > 0)
            gradients = [
                standardized.T @ hidden_errors + WEIGHT_DECAY * self.hidden_weights,
                hidden_errors.sum(axis=0),
                hidden.T @ errors + WEIGHT_DECAY * self.output_weights,
                errors.sum(keepdims=True),
            ]
            adam.step(gradients, LEARNING_RATE * (1 - step / STEPS))

    def _calibrated(self, inputs: np.ndarray, labels: np.ndarray) -> Network:
        """Return a copy with the temperature that minimizes holdout log loss (Guo et al., 2017).

        Labels are smoothed by 0.5 / (n + 1) to avoid overconfidence on a small, easy holdout set.
        """
        targets = np.abs(labels - 0.5 / (len(labels) + 1))
        logits = self._layers(inputs)[-1] / TEMPERATURES[:, None]
        losses = (np.logaddexp(0, logits) - targets * logits).sum(axis=1)
        return replace(self, temperature=float(TEMPERATURES[losses.argmin()]))


@dataclass(frozen=True)
class QualityClassifier:
    """Scores texts by similarity to the positive examples. The model takes about 4 MB."""

    vectors: WordVectors
    network: Network

    @property
    def is_informed(self) -> bool:
        """Whether the training data had both classes. If not, every text gets the same score."""
        return bool(self.network.output_weights.any())

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each text."""
        return self.network.probabilities(self.vectors.pool(texts))

    def score(self, documents: DataFrame) -> DataFrame:
        """Add a ``score`` column in [0, 1], replacing any existing column of that name.

        The score depends only on ``text``, which is never truncated, so duplicate texts get the
        same score. Null, empty and blank texts are all scored as having no words. Empty input
        returns an empty DataFrame.
        """
        return with_scores(documents, self.probabilities)


def fit_quality(
    documents: DataFrame, labels: DataFrame, max_examples: int = 30_000, seed: int = 0
) -> QualityClassifier:
    """Fit word vectors on all documents and the network on ``sample_labelled_documents`` output.

    Pooling runs on the executors, so the driver collects at most ``max_examples`` rows of about
    0.5 KB each. If a class is missing, every text scores (positives + 1) / (examples + 2).
    """
    vectors = learn_word_vectors(documents)

    @F.arrow_udf("array<float>")
    def embed_texts(texts: pa.Array) -> pa.Array:
        embeddings = np.concatenate(
            [vectors.pool(texts[chunk]) for chunk in slices(texts)]
        )
        return pa.array(list(embeddings), pa.list_(pa.float32()))

    with scratch_scope():
        sample = sample_labelled_documents(documents, labels, max_examples)
        sort_key = F.xxhash64("doc_id").alias("place")
        examples = sample.select(
            sort_key, "label", embed_texts("text").alias("inputs")
        ).toArrow()
    examples = examples.sort_by("place")
    inputs = examples["inputs"].combine_chunks().flatten().to_numpy()
    inputs = inputs.reshape(-1, WordVectors.POOLED_SIZE)
    return QualityClassifier(
        vectors, Network.fit(inputs, examples["label"].to_numpy(), seed)
    )
