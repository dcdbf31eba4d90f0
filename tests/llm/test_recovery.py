"""Tests that corpus jobs return the same results after worker loss."""

import pytest

import corpus_pipeline
from tests.comparison import assert_tables_equal
from tests.failures import MANY_PARTITIONS_CONF, losing_workers
from tillworks.llm import queries


def chat_digests(spark, data_dir):
    return queries.compute_chat_digests(
        queries.read_table(spark, data_dir, "conversations")
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.url_verdicts,
        queries.vector_duplicates,
        queries.nearest_vectors,
        queries.toxicity_scores,
        chat_digests,
        pytest.param(corpus_pipeline.run, id="pipeline"),
    ],
)
def test_worker_loss_does_not_change_results(spark, configure, sample_dir, query):
    expected = query(spark, sample_dir).toArrow()
    configure(MANY_PARTITIONS_CONF)
    with losing_workers(spark):
        actual = query(spark, sample_dir).toArrow()
    assert_tables_equal(actual, expected)
