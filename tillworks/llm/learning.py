"""Shared classifier utilities: sampling training data, fitting weights and scoring DataFrames."""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.llm.rows import materialize_lookup, prepare_text_for_udf
from tillworks.llm.words import slices


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return ``doc_id``, ``label`` and full ``text`` for up to ``max_examples`` labelled documents.

    ``labels`` has ``doc_id`` and ``label`` columns. Labels other than 0 or 1 are ignored, and
    conflicting labels resolve to 1. IDs are sampled by hash, so the result is independent of
    partitioning and row order. Documents sharing an ID are deduplicated to the minimum text.
    """
    valid_labels = labels.filter(
        F.col("label").isin(0, 1) & F.col("doc_id").isNotNull()
    )
    matched_labels = valid_labels.join(
        documents.select("doc_id"), "doc_id", "left_semi"
    )
    deduplicated = matched_labels.groupBy("doc_id").agg(
        F.max("label").cast("int").alias("label")
    )
    sampled = materialize_lookup(
        deduplicated.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)
    )
    texts = documents.select("doc_id", prepare_text_for_udf(documents).alias("text"))
    return (
        texts.join(sampled, "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.min("text").alias("text"))
    )


def with_scores(
    documents: DataFrame, predict_proba: Callable[[pa.Array], np.ndarray]
) -> DataFrame:
    """Add a ``score`` for each full text. Only the text column leaves the JVM, with no shuffle."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate([predict_proba(texts[batch]) for batch in slices(texts)])
        )

    return documents.withColumn("score", score(prepare_text_for_udf(documents)))


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


class Adam:
    """Adam optimizer (Kingma and Ba, 2015). Updates weights in place."""

    MEAN_DECAY, SQUARE_DECAY = 0.9, 0.999

    def __init__(self, weights: Sequence[np.ndarray]):
        self._state = [
            (param, np.zeros_like(param), np.zeros_like(param)) for param in weights
        ]
        self._steps = 0

    def step(self, gradients: Sequence[np.ndarray], learning_rate: float) -> None:
        """Apply one optimization step to each weight array."""
        self._steps += 1
        learning_rate *= (1 - self.SQUARE_DECAY**self._steps) ** 0.5 / (
            1 - self.MEAN_DECAY**self._steps
        )
        for (weights, first_moment, second_moment), gradient in zip(
            self._state, gradients, strict=True
        ):
            first_moment += (1 - self.MEAN_DECAY) * (gradient - first_moment)
            second_moment += (1 - self.SQUARE_DECAY) * (gradient**2 - second_moment)
            weights -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-10)
