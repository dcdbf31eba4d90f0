"""Fault injection that approximates mid-job worker loss in a local Spark session."""

import threading
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Use more tasks than cores so that a failure hits after some tasks in a stage have finished but
# before others have fetched their input.
MANY_PARTITIONS_CONF = {
    "spark.sql.shuffle.partitions": 20,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


@contextmanager
def losing_workers(spark: SparkSession, jobs_apart: int = 2) -> Iterator[None]:
    """Simulate worker loss by repeatedly dropping all shuffle output and cached blocks mid-stage.

    Spark fails the tasks whose input is missing and recomputes it. At most one failure is injected
    per job, because Spark aborts a stage after four consecutive failed attempts.
    """
    sc = spark.sparkContext
    stop_event = threading.Event()
    scheduler = sc._jsc.sc().dagScheduler()
    block_manager = sc._jsc.sc().env().blockManager()
    running_stages = scheduler.runningStages()
    host = block_manager.blockManagerId().host()

    def inject_failures() -> int:
        num_failures, next_job = 0, 0
        while not stop_event.wait(0.002):
            if scheduler.numTotalJobs() >= next_job and running_stages.nonEmpty():
                scheduler.workerRemoved("worker", host, "lost for the test")
                for rdd_id in sc._jsc.getPersistentRDDs():
                    block_manager.master().removeRdd(rdd_id, True)
                num_failures = num_failures + 1
                next_job = scheduler.numTotalJobs() + jobs_apart
        return num_failures

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_failures)
        try:
            yield
        finally:
            stop_event.set()
    assert future.result() > 0, "no stage ran long enough to be disturbed"
