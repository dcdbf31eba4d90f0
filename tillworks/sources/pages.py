"""Archive and deduplicate raw API pages, and classify them as ok, empty or failed."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.functions import json_values
from tillworks.functions.money import percent
from tillworks.operators.joins import join_lookup
from tillworks.operators.keys import all_not_null
from tillworks.operators.ordered import RowNumber, in_order
from tillworks.sources.schemas import PAGE_SCHEMA
from tillworks.storage.dataset import Dataset
from tillworks.storage.files import Location
from tillworks.storage.scratch import materialize

logger = logging.getLogger(__name__)

PAGE_KEY = ("load_id", "endpoint", "page")
FAILED_PAGES = "failed_pages"
FAILED_PAGE_COLUMNS = (*PAGE_KEY, "http_status", "body", "reason")
FIRST_ERROR_STATUS = 400

# Maximum lines in the logged failure summary, and maximum error message length per line.
LOGGED_CAUSES, LOGGED_CHARACTERS = 50, 200

# The partition column comes last, because Spark puts it there once the first partition exists.
_LANDED_SCHEMA = PAGE_SCHEMA.replace("endpoint string, ", "") + ", endpoint string"


@dataclass(frozen=True)
class PageArchive:
    """An append-only Parquet archive of raw pages, partitioned by endpoint.

    API responses change over time, so all downstream steps read from the archive. Task retries and
    repeated loads then see the same pages without sending new requests.
    """

    spark: SparkSession
    path: str

    def __post_init__(self) -> None:
        Location(self.spark, self.path).make_folder()

    @classmethod
    def of(cls, dataset: Dataset) -> PageArchive:
        """Return the archive stored alongside the dataset's tables."""
        return cls(dataset.spark, (dataset.folder / "pages.raw").path)

    def read(self) -> DataFrame:
        """Read all archived pages."""
        return _restore_empty_endpoint(
            self.spark.read.schema(_LANDED_SCHEMA).parquet(self.path)
        )

    def stream(self, **options: str | int) -> DataFrame:
        """Stream archived pages in arrival order, passing ``options`` to the file source."""
        reader = self.spark.readStream.schema(_LANDED_SCHEMA).options(**options)
        return _restore_empty_endpoint(reader.parquet(self.path))

    def read_loads(self, loads: DataFrame) -> DataFrame:
        """Read pages between the min and max ``load_id`` of ``loads``, skipping other files."""
        min_load_id, max_load_id = loads.agg(F.min("load_id"), F.max("load_id")).first()
        return self.read().filter(
            F.col("load_id").between(F.lit(min_load_id), F.lit(max_load_id))
        )

    def land(self, pages: DataFrame) -> None:
        """Deduplicate pages and append those that are not already archived."""
        self.append(exclude_pages(deduplicate_pages(pages), self.read_loads(pages)))

    def append(self, pages: DataFrame) -> None:
        """Append pages. The caller must ensure they are distinct and not already archived."""
        encoded_df = pages.withColumn("endpoint", F.url_encode("endpoint"))
        encoded_df.write.mode("append").partitionBy("endpoint").parquet(self.path)


def _restore_empty_endpoint(pages: DataFrame) -> DataFrame:
    """URL-decode the ``endpoint`` partition value and restore empty names, which read as null."""
    return pages.withColumn("endpoint", F.coalesce(F.url_decode("endpoint"), F.lit("")))


def deduplicate_pages(pages: DataFrame) -> DataFrame:
    """Deduplicate on (load_id, endpoint, page). Rows sharing this key are assumed identical."""
    return pages.dropDuplicates(list(PAGE_KEY))


def exclude_pages(pages: DataFrame, excluded_pages: DataFrame) -> DataFrame:
    """Anti-join ``pages`` against ``excluded_pages`` on (load_id, endpoint, page)."""
    return pages.join(excluded_pages.select(*PAGE_KEY), list(PAGE_KEY), "left_anti")


def successful_body() -> Column:
    """Return the response body if the request succeeded, otherwise null."""
    return F.when(F.col("http_status") < FIRST_ERROR_STATUS, F.col("body"))


def failure_reason(is_array: Column) -> Column:
    """Return the failure reason (no_response, http_error, bad_json, not_array), or null on success.

    A blank JSON value such as ``{}`` or ``null`` counts as an empty page, not a failure.
    """
    body = F.col("body")
    return (
        F.when(F.col("http_status").isNull(), "no_response")
        .when(F.col("http_status") >= FIRST_ERROR_STATUS, "http_error")
        .when(is_array, None)
        .when(~json_values.is_valid_json(body), "bad_json")
        .when(~json_values.is_blank(json_values.parse(body)), "not_array")
    )


def classify_pages(pages: DataFrame) -> DataFrame:
    """Add each page's ``record_count``, ``status`` (ok, empty or error) and failure ``reason``."""
    count = F.col("record_count")
    status = (
        F.when(count > 0, "ok")
        .when(F.col("reason").isNull(), "empty")
        .otherwise("error")
    )
    return (
        pages.withColumn(
            "record_count", json_values.get_array_length(successful_body())
        )
        .withColumn("reason", failure_reason(count.isNotNull()))
        .withColumns({"record_count": F.coalesce(count, F.lit(0)), "status": status})
    )


def count_page_records(pages: DataFrame) -> DataFrame:
    """Return the ``record_count`` of each distinct page without shuffling response bodies."""
    return deduplicate_pages(classify_pages(pages).select(*PAGE_KEY, "record_count"))


def quarantine_failures(dataset: Dataset, pages: DataFrame) -> DataFrame:
    """Upsert failed pages into the ``failed_pages`` table and return the other pages unchanged."""
    classified_df = classify_pages(pages)
    failed_df = classified_df.filter(all_not_null("reason")).select(
        *FAILED_PAGE_COLUMNS
    )
    dataset.commit(dataset.table(FAILED_PAGES, PAGE_KEY).merge(failed_df))
    return classified_df.filter(F.col("reason").isNull()).select(*pages.columns)


def find_failed_ranges(failed_df: DataFrame) -> DataFrame:
    """Group consecutive pages with the same failure reason into ranges to retry."""
    keys = ["load_id", "endpoint", "reason"]
    numbered_df = in_order(
        failed_df.select(*keys, "page"), keys, ["page"], number=RowNumber()
    )
    # Gaps and islands: page minus row number is constant within a run of consecutive pages.
    return (
        numbered_df.groupBy(*keys, F.col("page") - F.col("number"))
        .agg(F.min("page").alias("first_page"), F.max("page").alias("last_page"))
        .select("load_id", "endpoint", "first_page", "last_page", "reason")
    )


def summarize_failure_causes(pages: DataFrame) -> DataFrame:
    """Aggregate failed pages by endpoint, reason, HTTP status and error ``message``.

    The message is the response body, or null for an array, which holds records instead of an error.
    ``share_pct`` is the percentage of all the endpoint's pages that failed with that cause.
    """
    has_message = all_not_null("reason") & ~F.col("body").rlike(r"\A[ \t\n\r]*\[")
    message = F.when(has_message, F.col("body")).alias("message")
    cause_cols = ["reason", "http_status"]
    deduplicated_df = deduplicate_pages(
        classify_pages(pages).select(*PAGE_KEY, "fetched_at", *cause_cols, message)
    )
    outcomes_df = materialize(
        deduplicated_df.groupBy("endpoint", *cause_cols, "message").agg(
            F.count("*").alias("pages"),
            F.count_distinct("load_id").alias("loads"),
            F.min("fetched_at").alias("first_at"),
            F.max("fetched_at").alias("last_at"),
        )
    )
    failures_df = outcomes_df.filter(all_not_null("reason"))
    totals_df = outcomes_df.groupBy("endpoint").agg(F.sum("pages").alias("requests"))
    share_pct = percent(F.col("pages"), F.col("requests")).alias("share_pct")
    return join_lookup(failures_df, totals_df, ["endpoint"]).select(
        *failures_df.columns, share_pct
    )


def log_failure_causes(causes_df: DataFrame) -> None:
    """Log the failure count and most frequent error message per endpoint and reason.

    ``causes_df`` is the output of ``summarize_failure_causes``.
    """
    error_text = F.concat_ws(
        " ", "http_status", F.left("message", F.lit(LOGGED_CHARACTERS))
    )
    summary_df = causes_df.groupBy("endpoint", "reason").agg(
        F.sum("pages").alias("count"), F.max_by(error_text, "pages")
    )
    for endpoint, reason, count, message in summary_df.orderBy(F.desc("count")).head(
        LOGGED_CAUSES
    ):
        logger.warning(
            "%d pages of %s failed with %s: %r", count, endpoint, reason, message
        )
