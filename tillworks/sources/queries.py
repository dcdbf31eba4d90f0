"""Queries on raw pages. Each takes a session and the folder that holds the input tables."""

from pyspark.sql import DataFrame, SparkSession

from tillworks.operators.nesting import infer_columns
from tillworks.sources import pages, records, scans
from tillworks.sources.endpoints import ORDERS, ORIGIN
from tillworks.sources.inputs import read_input
from tillworks.storage.scratch import create_scratch_folder


def paged_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and archive fetched pages, then return each page's status and record count."""
    archive = pages.PageArchive(spark, create_scratch_folder(spark, "pages").path)
    archive.land(read_input(spark, data_dir, "api_pages"))
    return pages.classify_pages(archive.read()).select(
        *pages.PAGE_KEY, "status", "record_count"
    )


def paged_scan_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scan's page range and the record counts inside and outside it."""
    planned_scans = scans.plan_scans(read_input(spark, data_dir, "api_loads"))
    return scans.range_report(planned_scans, read_input(spark, data_dir, "api_pages"))


def paged_scan_until_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where each scan stops after empty batches and how many records it misses."""
    planned_scans = scans.plan_scans(read_input(spark, data_dir, "api_loads"))
    return scans.early_stop_report(
        planned_scans, read_input(spark, data_dir, "api_pages")
    )


def fetch_failure_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log and return failure causes per endpoint, with error message, frequency and time range."""
    causes_df = pages.summarize_failure_causes(read_input(spark, data_dir, "api_pages"))
    pages.log_failure_causes(causes_df)
    return causes_df


def listed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode all pages into one row of JSON text per record, keeping duplicate records."""
    return records.explode_page_records(
        pages.deduplicate_pages(read_input(spark, data_dir, "api_pages"))
    )


def json_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the orders from all loads into typed rows with lineage columns, keeping duplicates."""
    order_pages = records.filter_by_endpoints(
        read_input(spark, data_dir, "api_pages"), [ORDERS]
    )
    records_df = records.extract_object_records(pages.deduplicate_pages(order_pages))
    return records_df.select(*ORIGIN, *records.typed_columns(ORDERS))


def infer_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each endpoint's columns and types, with the load where each column first appeared."""
    records_df = records.extract_object_records(
        pages.deduplicate_pages(read_input(spark, data_dir, "api_pages"))
    )
    columns_df = infer_columns(records_df, ["endpoint"], arrival="load_id")
    return columns_df.withColumnRenamed("first_seen", "first_load_id")
