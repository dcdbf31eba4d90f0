"""Merges, sliced windows and iterative jobs return the same rows after worker failures."""

import time

import pytest

from tests.comparison import assert_tables_equal
from tests.failures import MANY_PARTITIONS_CONF, losing_workers
from tillworks.reports import queries as reports


def test_worker_failure_recomputes_completed_tasks(spark, configure):
    configure(MANY_PARTITIONS_CONF)
    task_runs = spark.sparkContext.accumulator(0)

    def delay_batches(batches):
        time.sleep(0.3)
        yield from batches

    def count_task_runs(batches):
        task_runs.add(1)
        yield from batches

    df = spark.range(1000, numPartitions=1).mapInArrow(count_task_runs, "id long")
    with losing_workers(spark, jobs_apart=1):
        assert df.repartition("id").mapInArrow(delay_batches, "id long").count() == 1000
    assert task_runs.value > 1


@pytest.mark.parametrize("query", [reports.customer_rfm, reports.product_groups])
def test_worker_failures_do_not_change_results(spark, configure, sample_dir, query):
    expected = query(spark, sample_dir).toArrow()
    configure({**MANY_PARTITIONS_CONF, "spark.tillworks.sliceRows": 20})
    with losing_workers(spark):
        actual = query(spark, sample_dir).toArrow()
    assert_tables_equal(actual, expected)
