"""Load volume, throughput and completeness metrics."""

import logging
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions import json_values
from tillworks.functions.money import zero_if_null
from tillworks.functions.times import MICROS_PER_SECOND, micros_between
from tillworks.operators.generated import create_literal_df
from tillworks.operators.joins import find_new_rows
from tillworks.operators.keys import union_all
from tillworks.session import run_concurrently
from tillworks.sources.endpoints import SHOP_ENDPOINTS, SHOP_TABLES
from tillworks.sources.inputs import Shop
from tillworks.sources.pages import PAGE_KEY, deduplicate_pages, count_page_records
from tillworks.sources.records import filter_by_endpoints, page_elements
from tillworks.sources.scans import with_read_flag, plan_scans, with_end_page
from tillworks.storage.scratch import materialize

logger = logging.getLogger(__name__)

TOTAL_ROW = "total"


def count_table_rows(shop: Shop, tables: Sequence[str] = SHOP_TABLES) -> DataFrame:
    """Return the ``row_count`` of each table."""
    return union_all(
        shop.table(name).agg(
            F.lit(name).alias("table_name"), F.count("*").alias("row_count")
        )
        for name in tables
    )


def compute_load_stats(
    shop: Shop,
    loads: DataFrame,
    tables: Sequence[str] = SHOP_TABLES,
    get_known_count: Callable[[str], int | None] = lambda _: None,
) -> DataFrame:
    """Compute per-table and total row counts. Unreadable tables are skipped with a warning.

    Throughput on the total row is all stored rows, old and new, divided by the last load's duration.
    A table is scanned only if ``get_known_count`` returns None for its name.
    """

    def try_count_rows(name: str) -> int | None:
        try:
            known_count = get_known_count(name)
            return shop.table(name).count() if known_count is None else known_count
        except Exception as error:
            logger.warning("Table %s is left out of the statistics: %s", name, error)
            return None

    spark = loads.sparkSession
    count_results = zip(
        tables,
        run_concurrently(spark, [partial(try_count_rows, name) for name in tables]),
    )
    counts = {
        name: row_count for name, row_count in count_results if row_count is not None
    }
    counts[TOTAL_ROW] = sum(counts.values())

    stats = create_literal_df(
        spark, "table_name string, row_count bigint", counts.items()
    )
    total_row_count = F.when(F.col("table_name") == TOTAL_ROW, F.col("row_count"))
    last_duration = loads.agg(F.max_by(_duration_seconds(), "load_id")).scalar()
    return stats.withColumn(
        "records_per_second", _per_second(total_row_count, last_duration)
    )


def load_throughput(loads: DataFrame, pages: DataFrame) -> DataFrame:
    """Compute page counts, record count, duration and records per second for each load."""
    by_load = count_page_records(pages).groupBy("load_id")
    load_counts = by_load.agg(
        F.count("*").alias("pages"),
        F.count_if(F.col("record_count") > 0).alias("data_pages"),
        F.sum("record_count").alias("records"),
    )
    return loads.join(load_counts, "load_id", "left").select(
        "load_id",
        *(
            zero_if_null(name).alias(name)
            for name in ("pages", "data_pages", "records")
        ),
        _duration_seconds().alias("seconds"),
        _per_second(zero_if_null("records"), _duration_seconds()).alias(
            "records_per_second"
        ),
    )


def find_unloaded_records(shop: Shop, loads: DataFrame, pages: DataFrame) -> DataFrame:
    """Find source records that no scan read and that are missing from the stored tables.

    ``load_id`` and ``page`` identify where each record last appeared, so it can be fetched again.
    """
    # Use two transforms, as a single lambda would reparse the record for every reference to its id.
    ids = F.transform(page_elements(), lambda record: json_values.fields(record)["id"])
    ids = F.transform(ids, json_values.as_text)
    ids_by_page = filter_by_endpoints(pages, SHOP_ENDPOINTS).select(
        *PAGE_KEY, ids.alias("ids")
    )
    data_pages = materialize(deduplicate_pages(ids_by_page)).filter(
        F.array_size("ids") > 0
    )
    scans = materialize(with_end_page(plan_scans(loads), data_pages))

    last_occurrence = F.max(F.struct("load_id", "page"))
    unread_records = (
        with_read_flag(data_pages, scans)
        .withColumn("id", F.explode(F.array_compact("ids")))
        .groupBy("endpoint", "id")
        .agg(
            F.count("*").alias("times_listed"),
            last_occurrence["load_id"].alias("load_id"),
            last_occurrence["page"].alias("page"),
            F.bool_or("was_read").alias("was_read"),
        )
        .filter(~F.col("was_read"))
        .drop("was_read")
    )
    stored_keys = union_all(
        shop.table(name).select(F.lit(name).alias("endpoint"), "id")
        for name in SHOP_TABLES
    )
    return find_new_rows(materialize(unread_records), stored_keys, ["endpoint", "id"])


def _duration_seconds() -> Column:
    return micros_between("started_at", "finished_at") / MICROS_PER_SECOND


def _per_second(count: Column, seconds: Column) -> Column:
    return count / F.when(seconds > 0, seconds)
