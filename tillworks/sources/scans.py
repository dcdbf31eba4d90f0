"""Which pages a load reads.

A *scan* is one load's pass over one endpoint. It goes from the load's first to its last page in
batches and gives up after a few batches in a row without records. Failed and missing pages have
none, and a short page ends nothing.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions.money import zero_if_null
from tillworks.operators.joins import join_lookup
from tillworks.operators.keys import union_all
from tillworks.sources.endpoints import SHOP_ENDPOINTS, Endpoint
from tillworks.sources.pages import count_page_records
from tillworks.storage.scratch import materialize

BATCH_PAGES = 20
EMPTY_BATCHES_TO_STOP = 3

SCAN_KEY = ["load_id", "endpoint"]
_SCAN = [*SCAN_KEY, "first_page", "last_page"]


def plan_scans(
    loads: DataFrame, endpoints: Sequence[Endpoint] = SHOP_ENDPOINTS
) -> DataFrame:
    """One row per load and endpoint with its ``first_page`` and ``last_page``, both included.

    A load's ``max_pages`` is a page number, not a count; null or 0 means the endpoint's default.
    """
    defaults = (
        F.struct(
            F.lit(each.name).alias("endpoint"),
            F.lit(each.last_page).alias("default_last"),
        )
        for each in endpoints
    )
    return loads.select("*", F.inline(F.array(*defaults))).select(
        *SCAN_KEY,
        F.coalesce("start_page", F.lit(1)).alias("first_page"),
        F.coalesce(F.nullif("max_pages", F.lit(0)), "default_last").alias("last_page"),
    )


def with_end_page(scans: DataFrame, data_pages: DataFrame) -> DataFrame:
    """Add ``end_page``, the last page each scan reads (null if none), given the pages with records.

    A scan stops after the first batch with records that has no other close behind it. Every such
    batch marks itself and the few before it, so that aggregates find the stop and no scan has to be
    sorted in one task. A notional batch -1 lets a scan stop that never finds anything.

    A scan is ``cut_off`` if it found records on the last page that it was allowed to read.
    """
    filled = join_lookup(data_pages, scans, SCAN_KEY).filter(_in_range())
    at_limit = (F.col("page") == F.col("last_page")).alias("at_limit")
    batches = filled.select(
        *_SCAN, at_limit, _batch_index("page").alias("batch")
    ).union(scans.select(*_SCAN, F.lit(False), F.lit(-1)))
    marked = F.sequence(F.col("batch"), F.col("batch") - EMPTY_BATCHES_TO_STOP)
    dead_ends = (
        batches.select(
            *_SCAN, "at_limit", F.posexplode(marked).alias("distance", "batch")
        )
        .groupBy(*_SCAN, "batch")
        .agg(F.max("distance").alias("farthest"), F.max("at_limit").alias("at_limit"))
        .filter(F.col("farthest") == 0)
    )
    pages_read = (F.min("batch") + 1 + EMPTY_BATCHES_TO_STOP) * BATCH_PAGES
    end_page = F.least("last_page", F.col("first_page") + pages_read - 1).cast("int")
    return dead_ends.groupBy(*_SCAN).agg(
        F.when(F.col("first_page") <= F.col("last_page"), end_page).alias("end_page"),
        F.min_by("at_limit", "batch").alias("cut_off"),
    )


def filter_scanned_rows(rows: DataFrame, ended_scans: DataFrame) -> DataFrame:
    """The rows from pages that a scan reaches."""
    return join_lookup(rows, ended_scans, SCAN_KEY, "left_semi", where=_is_scanned())


def with_read_flag(rows: DataFrame, ended_scans: DataFrame) -> DataFrame:
    """Add ``was_read``: whether a scan reaches the page that the row came from."""
    joined = join_lookup(rows, ended_scans, SCAN_KEY, "left")
    return joined.select(
        *rows.columns, _is_scanned().eqNullSafe(True).alias("was_read")
    )


def range_report(scans: DataFrame, pages: DataFrame) -> DataFrame:
    """Per scan, the records inside and outside its page range, and whether the limit cut it off."""
    at_limit = _in_range() & (F.col("page") == F.col("last_page"))
    return (
        _join_scan_pages(scans, _non_empty_pages(pages))
        .groupBy(*_SCAN)
        .agg(
            F.count_if(_in_range()).alias("data_pages"),
            _sum_records_where(_in_range()).alias("records"),
            _sum_records_where(~_in_range()).alias("records_outside"),
            (F.count_if(at_limit) > 0).alias("limit_reached"),
        )
    )


def early_stop_report(scans: DataFrame, pages: DataFrame) -> DataFrame:
    """Per scan, how far it got, what it read, and what it missed by stopping early."""
    data_pages = materialize(_non_empty_pages(pages))
    ended = materialize(with_end_page(scans, data_pages))
    return (
        _join_scan_pages(ended, data_pages)
        .groupBy(*_SCAN, "end_page")
        .agg(
            _sum_records_where(_is_scanned()).alias("records"),
            _sum_records_where(_in_range() & ~_is_scanned()).alias("records_missed"),
        )
        .select(
            *SCAN_KEY,
            zero_if_null(_batch_index("end_page") + 1).cast("int").alias("batches"),
            "end_page",
            (F.col("end_page") < F.col("last_page"))
            .eqNullSafe(True)
            .alias("stopped_early"),
            "records",
            "records_missed",
        )
    )


def _non_empty_pages(pages: DataFrame) -> DataFrame:
    return count_page_records(pages).filter(F.col("record_count") > 0)


def _join_scan_pages(scans: DataFrame, pages: DataFrame) -> DataFrame:
    """Each scan once per page and once alone. An outer join could not split a huge scan's pages."""
    return union_all([join_lookup(pages, scans, SCAN_KEY), scans])


def _in_range() -> Column:
    return F.col("page").between(F.col("first_page"), F.col("last_page"))


def _is_scanned() -> Column:
    return F.col("page").between(F.col("first_page"), F.col("end_page"))


def _batch_index(page: str) -> Column:
    return F.floor((F.col(page).cast("bigint") - F.col("first_page")) / BATCH_PAGES)


def _sum_records_where(condition: Column) -> Column:
    return zero_if_null(F.sum(F.when(condition, F.col("record_count"))))
