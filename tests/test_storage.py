"""Tests for tables, datasets and scratch storage."""

from pathlib import Path
from random import Random
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.tables import to_sorted_tuples
from tillworks.operators import sieve
from tillworks.storage import table as tables
from tillworks.storage.scratch import materialize, scratch_scope, shared_folder

ROW_SCHEMA = "id string, seq bigint, value string"


def make_keyed_df(spark, *bounds, seq=1):
    key = F.when(F.col("id") > 0, F.md5(F.hex("id"))).alias("id")
    return spark.range(*bounds).select(key, F.lit(seq).alias("seq"))


def test_bloom_filter_has_no_false_negatives_when_saturated_or_types_differ(
    spark, monkeypatch
):
    monkeypatch.setattr(sieve, "MAX_BLOCKS", 3)
    for data_type in ("bigint", "int", "double"):
        keys = spark.range(500).select(F.col("id").cast(data_type))
        assert (
            sieve.bloom_prefilter(spark.range(2_000), keys).filter("id < 500").count()
            == 500
        )


def test_scratch_tables_use_shared_storage_and_are_deleted_on_scope_exit(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope():
        inner_file = Path(
            materialize(spark.range(3)).inputFiles()[0].removeprefix("file://")
        )
        assert inner_file.is_relative_to(
            shared_folder(spark).path.removeprefix("file:")
        )
    assert not inner_file.exists()
    assert outer_df.count() == 3


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))
