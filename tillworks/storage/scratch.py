"""Intermediate results, materialized to shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tillworks.storage.files import Location, TemporaryFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

Writer = Callable[[DataFrame], DataFrame]

_scoped_folders: ContextVar[list[TemporaryFolder] | None] = ContextVar(
    "scratch", default=None
)


def shared_folder(spark: SparkSession) -> Location:
    """The folder that all executors can reach, as named in ``spark.checkpoint.dir``.

    A local session without the setting gets a temporary folder. A cluster must name one.
    """
    sc = spark.sparkContext
    path = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if path is None:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillworks-"))
        path = sc.getCheckpointDir()
    return Location(spark, path)


def create_scratch_folder(spark: SparkSession, purpose: str) -> TemporaryFolder:
    """Create a directory scoped to the enclosing ``scratch_scope``, or else to the application."""
    folder = TemporaryFolder(shared_folder(spark), purpose)
    if (tracked_folders := _scoped_folders.get()) is not None:
        tracked_folders.append(folder)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete scratch directories created in the block. Required for long-running jobs."""
    folders: list[TemporaryFolder] = []
    token = _scoped_folders.set(folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in folders:
            folder.remove()


def materialize(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back, so that it is computed only once.

    Besides truncating lineage, this gives Spark accurate size statistics for join planning, so it
    can broadcast a small result and avoid shuffling the other side.
    """
    return _write(rows, create_scratch_folder(rows.sparkSession, "rows"), partition_by)


def materialize_with_metric(
    rows: DataFrame, metric: Column, writer: Writer = materialize
) -> tuple[DataFrame, Any]:
    """Materialize ``rows`` and compute an aggregate metric in the same pass."""
    observation = Observation()
    materialized = writer(rows.observe(observation, metric.alias("measure")))
    return materialized, observation.get["measure"]


def scratch_job(spark: SparkSession) -> AbstractContextManager[Writer]:
    """Return a ``scratch_scope`` that yields a writer for one result table, retained after exit."""
    return IterationCheckpoints().job(spark)


class IterationCheckpoints:
    """Checkpoints for an iterative computation. At most two are stored at a time."""

    def __init__(self) -> None:
        self._latest: TemporaryFolder | None = None

    def write(self, rows: DataFrame) -> DataFrame:
        """Materialize the next checkpoint, then delete the previous one."""
        with self.job(rows.sparkSession) as write_checkpoint:
            return write_checkpoint(rows)

    @contextmanager
    def job(self, spark: SparkSession) -> Iterator[Writer]:
        """Open a ``scratch_scope`` and yield a writer for the next checkpoint, kept after exit."""
        folder = create_scratch_folder(spark, "rows")
        with scratch_scope():
            yield lambda rows: _write(rows, folder)
        self.release()
        self._latest = folder

    def release(self) -> None:
        """Delete the latest checkpoint."""
        if self._latest is not None:
            self._latest.remove()


def _write(
    rows: DataFrame, folder: Location, partition_by: Sequence[str] = ()
) -> DataFrame:
    rows.write.mode("append").partitionBy(*partition_by).parquet(folder.path)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder.path)
