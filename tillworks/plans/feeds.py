"""Upserts of decoded record feeds, and metrics on the resulting changes.

A feed row is a full table row plus ``seq``, ``run_id`` and ``fetched_at``. A higher ``seq`` is more
recent, and rows with the same ``seq`` are duplicates.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillworks.functions.money import zero_if_null
from tillworks.operators.keys import all_not_null, latest_per_key, union_all
from tillworks.operators.ordered import RunningSum, in_order
from tillworks.session import run_concurrently
from tillworks.sources.endpoints import Endpoint
from tillworks.sources.pages import PAGE_KEY, deduplicate_pages, count_page_records
from tillworks.sources.records import (
    extract_object_records,
    filter_by_endpoints,
    typed_columns,
)
from tillworks.storage.dataset import Dataset
from tillworks.storage.table import Table

KEY = "id"
_FEED_COLUMNS = ("seq", "run_id", "fetched_at")


def build_feed_from_pages(pages_df: DataFrame, endpoint: Endpoint) -> DataFrame:
    """Build a feed from an endpoint's pages, treating each load as a run.

    ``seq`` is a 0-based index over the elements of all pages, so non-object elements leave gaps.
    Computing it sorts only the per-page record counts, never the records themselves.
    """
    endpoint_pages_df = filter_by_endpoints(pages_df, [endpoint])
    counts_df = in_order(
        count_page_records(endpoint_pages_df),
        [],
        PAGE_KEY,
        end=RunningSum("record_count"),
    )
    offsets_df = counts_df.select(
        *PAGE_KEY, (F.col("end") - F.col("record_count")).alias("start")
    )
    indexed_pages_df = deduplicate_pages(endpoint_pages_df).join(
        offsets_df, list(PAGE_KEY)
    )
    return extract_object_records(
        indexed_pages_df, keep=["start", "fetched_at"]
    ).select(
        (F.col("start") + F.col("pos")).alias("seq"),
        F.col("load_id").alias("run_id"),
        "fetched_at",
        *typed_columns(endpoint),
    )


def value_columns(feed_df: DataFrame) -> list[str]:
    """Return the column names other than the primary key and feed metadata."""
    return [name for name in feed_df.columns if name not in (KEY, *_FEED_COLUMNS)]


def get_keyed_records(feed_df: DataFrame) -> DataFrame:
    """Return the records with a non-null key, selecting the table columns and ``seq``."""
    return feed_df.filter(all_not_null(KEY)).select(KEY, *value_columns(feed_df), "seq")


def get_latest_records(feed_df: DataFrame) -> DataFrame:
    """Return the latest record for each key."""
    return latest_per_key(get_keyed_records(feed_df), [KEY], ["seq"])


def feed_table(dataset: Dataset, table_name: str) -> Table:
    """Return the target table that a feed is merged into."""
    return dataset.table(table_name, [KEY], order=["seq"])


def state_table(dataset: Dataset, table_name: str) -> Table:
    """Return a ``feed_table`` in which every merge first looks up the rows it replaces."""
    return dataset.table(table_name, [KEY], order=["seq"], lookup_by=[KEY])


def merge_feed(dataset: Dataset, table_name: str, feed_df: DataFrame) -> int:
    """Upsert a feed into a table and return the committed version.

    The latest record for a key replaces the whole row, including nulls, unless a newer one is
    already stored. Records with a null key are quarantined in ``rejected_<table_name>``. The merge
    is idempotent and never deletes rows.
    """
    writes = [
        lambda: feed_table(dataset, table_name).merge(get_keyed_records(feed_df)),
        lambda: _quarantine_null_keys(dataset, table_name, feed_df),
    ]
    return dataset.commit(*run_concurrently(dataset.spark, writes))


def enforce_primary_key(
    dataset: Dataset, table_name: str, feed_df: DataFrame
) -> DataFrame:
    """Write each run's latest record per key to ``kept_<table_name>`` and quarantine null keys.

    Returns every distinct record with its ``outcome``: kept, superseded or rejected.
    """
    per_run_table = dataset.table(f"kept_{table_name}", ["run_id", KEY], order=["seq"])
    writes = [
        lambda: per_run_table.merge(feed_df.filter(all_not_null(KEY))),
        lambda: _quarantine_null_keys(dataset, table_name, feed_df),
    ]
    deduplicated_table, rejected_table = run_concurrently(dataset.spark, writes)
    dataset.commit(deduplicated_table, rejected_table)

    latest_df = deduplicated_table.read().select("seq", F.lit("kept").alias("outcome"))
    discard_reason = F.when(F.col(KEY).isNull(), "rejected").otherwise("superseded")
    outcomes_df = feed_df.drop("fetched_at").distinct().join(latest_df, "seq", "left")
    return outcomes_df.withColumn("outcome", F.coalesce("outcome", discard_reason))


def summarize_changes(stored_df: DataFrame, feed_df: DataFrame) -> DataFrame:
    """Count the received, rejected, superseded, inserted, updated and unchanged records per run."""
    value_cols = value_columns(feed_df)
    latest_df = (
        feed_df.select("seq", "run_id", KEY, *value_cols)
        .distinct()
        .groupBy("run_id", KEY)
        .agg(
            F.count("*").alias("records"),
            F.max_by(F.struct(*value_cols), "seq").alias("state"),
        )
    )
    # Each key has at most one state per run. The stored state has a null run_id, so it sorts first.
    states_df = union_all(
        [latest_df, _lookup_stored_states(stored_df, feed_df, value_cols)]
    )
    previous_state = F.lag("state").over(Window.partitionBy(KEY).orderBy("run_id"))
    with_previous_df = states_df.withColumn("before", previous_state).filter(
        all_not_null("run_id")
    )

    has_key = F.col(KEY).isNotNull()
    is_unchanged = F.col("state") == F.col("before")
    return with_previous_df.groupBy("run_id").agg(
        F.sum("records").alias("received"),
        zero_if_null(F.sum(F.when(~has_key, F.col("records")))).alias("rejected"),
        zero_if_null(F.sum(F.when(has_key, F.col("records") - 1))).alias("superseded"),
        F.count_if(has_key & F.col("before").isNull()).alias("inserted"),
        F.count_if(has_key & ~is_unchanged).alias("updated"),
        F.count_if(has_key & is_unchanged).alias("unchanged"),
    )


def _lookup_stored_states(
    stored_df: DataFrame, feed_df: DataFrame, value_cols: Sequence[str]
) -> DataFrame:
    matched_df = stored_df.join(feed_df.select(KEY).distinct(), KEY, "left_semi")
    return matched_df.select(KEY, F.struct(*value_cols).alias("state"))


def _quarantine_null_keys(
    dataset: Dataset, table_name: str, feed_df: DataFrame
) -> Table:
    return dataset.table(f"rejected_{table_name}", ["seq"]).merge(
        feed_df.filter(F.col(KEY).isNull())
    )
