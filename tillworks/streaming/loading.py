"""Streaming ingestion jobs and monitors for the upstream extraction."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillworks.functions.times import MICROS_PER_SECOND, micros_between
from tillworks.operators.evolution import conform_to_schema
from tillworks.operators.keys import all_not_null
from tillworks.plans.feeds import KEY, merge_feed
from tillworks.plans.ingest import ingest
from tillworks.sources.endpoints import SHOP_ENDPOINTS, Endpoint
from tillworks.sources.pages import FIRST_ERROR_STATUS, PAGE_KEY
from tillworks.storage.dataset import Dataset
from tillworks.storage.table import DELETED
from tillworks.streaming.batches import foreach_batch

FETCH_HEALTH = "fetch_health"
LATE_ORDERS = "late_orders"

_EARLIEST = 2**63 - 1


def merge_records(
    dataset: Dataset, table_name: str, feed: DataFrame
) -> DataStreamWriter:
    """Upsert each micro-batch of a feed into the given table; see ``plans.feeds.merge_feed``."""
    return foreach_batch(
        feed, lambda batch_df: merge_feed(dataset, table_name, batch_df)
    )


def ingest_pages(
    dataset: Dataset, pages: DataFrame, endpoints: Sequence[Endpoint] = SHOP_ENDPOINTS
) -> DataStreamWriter:
    """Decode each batch of pages and upsert it into the endpoints' tables, with no page limits."""
    return foreach_batch(
        pages, lambda batch_df: ingest(dataset, batch_df, endpoints=endpoints)
    )


def monitor_fetches(
    dataset: Dataset, pages: DataFrame, max_delay: str | None = None
) -> DataStreamWriter:
    """Maintain ``fetch_health``: page and failure counts per endpoint and sliding window.

    Windows are 1 hour long and slide by 15 minutes. ``alert`` is set when over half the requests
    failed. By default there is no watermark, so every page key stays in the deduplication state.
    A ``max_delay`` such as ``"7 days"`` sets a watermark that bounds the state and drops pages
    arriving later than that.
    """
    fetches = pages.select(*PAGE_KEY, "fetched_at", "http_status")
    if max_delay:
        fetches = fetches.withWatermark("fetched_at", max_delay)
    status = F.col("http_status")
    health_metrics = (
        fetches.dropDuplicates([*PAGE_KEY, "fetched_at"])
        .groupBy("endpoint", F.window("fetched_at", "1 hour", "15 minutes"))
        .agg(
            F.count("*").alias("pages"),
            F.count_if(status.isNull()).alias("timeouts"),
            F.count_if(status >= FIRST_ERROR_STATUS).alias("http_errors"),
        )
        .withColumn("window", F.col("window.start"))
        .withColumnRenamed("window", "window_start")
        .withColumn(
            "alert", (F.col("timeouts") + F.col("http_errors")) * 2 > F.col("pages")
        )
    )

    def upsert_windows(changed_windows: DataFrame) -> None:
        table = dataset.table(FETCH_HEALTH, ["endpoint", "window_start"])
        dataset.commit(table.put(changed_windows))

    return foreach_batch(health_metrics, upsert_windows).outputMode("update")


def monitor_late_orders(
    dataset: Dataset,
    stored_orders: DataFrame,
    feed: DataFrame,
    max_delay: timedelta = timedelta(days=1),
) -> DataStreamWriter:
    """Maintain ``late_orders``: new orders first extracted over ``max_delay`` after being placed.

    An order's first extraction is its lowest ``seq``, regardless of arrival order. An on-time
    extraction is stored as a tombstone, which removes the order and supersedes later extractions.
    ``stored_orders`` is read once, at the start, and treated as extracted before any feed record.
    """
    delay_micros = micros_between("ordered_at", "fetched_at")
    is_late = delay_micros > max_delay // timedelta(microseconds=1)

    def process_batch(batch_df: DataFrame) -> None:
        extractions = batch_df.filter(all_not_null(KEY)).select(
            KEY,
            "seq",
            "store_id",
            "ordered_at",
            "fetched_at",
            F.call_function("div", delay_micros, F.lit(MICROS_PER_SECOND)).alias(
                "delay_seconds"
            ),
            F.bitwise_not("seq").alias("earliness"),
            (~is_late.eqNullSafe(True)).alias(DELETED),
        )
        table = dataset.table(LATE_ORDERS, [KEY], order=["earliness"], lookup_by=[KEY])
        if not table.segments:
            tombstone_cols = {"earliness": F.lit(_EARLIEST), DELETED: F.lit(True)}
            table = table.put(
                conform_to_schema(
                    stored_orders.select(KEY).withColumns(tombstone_cols),
                    extractions.schema,
                )
            )
        dataset.commit(table.merge(extractions))

    return foreach_batch(feed, process_batch)
