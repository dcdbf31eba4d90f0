"""Ingest raw pages into a dataset, with one keyed table per endpoint."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import partial
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.operators.keys import all_not_null, latest_per_key, union_all
from tillworks.operators.nesting import (
    FIELDS_COLUMN,
    SEPARATOR,
    FlattenedTable,
    Shape,
    find_shape,
    normalize,
)
from tillworks.session import run_concurrently
from tillworks.sources.endpoints import ORIGIN, SHOP_ENDPOINTS, Discovery, Endpoint
from tillworks.sources.inputs import Shop
from tillworks.sources.pages import FAILED_PAGE_COLUMNS, FAILED_PAGES, PAGE_KEY
from tillworks.sources.records import (
    decode,
    infer_key_types,
    has_null_key,
    get_null_key_records,
    filter_by_endpoints,
    typed_columns,
)
from tillworks.sources.scans import plan_scans, filter_scanned_rows, with_end_page
from tillworks.storage.dataset import Dataset
from tillworks.storage.scratch import (
    materialize,
    materialize_with_metric,
    scratch_scope,
)
from tillworks.storage.table import DELETED, Table

logger = logging.getLogger(__name__)

RECORDS_PER_FILE = 10_000
REJECTED_RECORDS = "rejected_records"
OUTSTANDING_PAGES = "outstanding_pages"


def ingest(
    dataset: Dataset,
    pages: DataFrame,
    loads: DataFrame | None = None,
    endpoints: Sequence[Endpoint] = SHOP_ENDPOINTS,
    *,
    refresh: bool = False,
    run: str | None = None,
    audit: Callable[[Table], None] = lambda _: None,
) -> None:
    """Parse pages into typed records and upsert them into each endpoint's table by primary key.

    For each key, the latest record by load, page and position replaces the entire stored row, so
    ingestion is idempotent and order-independent. Failed pages are written to ``failed_pages``
    and records with a null key to ``rejected_records``. Each table is committed once written,
    and ``outstanding_pages`` is committed last.

    Args:
        loads: Load settings. If provided, only pages within each load's scan range are ingested,
            and a warning is logged for each endpoint whose last allowed page still had records.
        refresh: Run a full refresh instead of merging. Existing tables remain until all are rebuilt.
        run: Run name used to checkpoint progress. Retrying a failed call with the same name skips
            the tables it already committed.
        audit: Validation callback invoked on each table between write and commit. If it raises,
            the load fails and that table is left unchanged.
    """
    committed_names = set(dataset.table_names(run)) if run else set()
    if not endpoints or committed_names >= {
        OUTSTANDING_PAGES,
        *(endpoint.name for endpoint in endpoints),
    }:
        return

    def run_step(step: Callable[[], list[Table]]) -> list[Table]:
        tables = step()
        for table in tables:
            audit(table)
        if not refresh:
            dataset.commit(*tables, run=run)
        logger.info("Wrote %s", ", ".join(table.name for table in tables))
        return tables

    with scratch_scope():
        writer = _LoadWriter(
            dataset, *_decode_and_stage_pages(pages, loads, endpoints), refresh
        )
        untyped_endpoints = [endpoint for endpoint in endpoints if endpoint.untyped_key]
        endpoints = [writer.with_key_types(endpoint) for endpoint in endpoints]
        steps = {
            endpoint.name: partial(writer.merge_records, endpoint)
            for endpoint in endpoints
        }
        steps[FAILED_PAGES] = writer.record_failed_pages
        steps[REJECTED_RECORDS] = partial(
            writer.record_rejects, endpoints, untyped_endpoints
        )
        pending_steps = [
            partial(run_step, step)
            for name, step in steps.items()
            if name not in committed_names
        ]
        outstanding_table, *written_tables = run_concurrently(
            dataset.spark, [writer.settle_pages, *pending_steps]
        )
    if refresh:
        stale_names = [
            name
            for endpoint in endpoints
            for name in _list_child_tables(dataset, endpoint)
        ]
        dataset.commit(
            *chain(*written_tables), outstanding_table, drop=stale_names, run=run
        )
    else:
        dataset.commit(outstanding_table, run=run)


def get_outstanding_pages(dataset: Dataset) -> DataFrame:
    """Return pages that failed in the latest load to read them, so their records may be missing.

    A failure is resolved only when a successful response is ingested. A response that was only
    fetched, past the end of its scan or during an aborted load, does not resolve it.
    """
    schema = "load_id bigint, endpoint string, page int, http_status int, reason string"
    return dataset.table(OUTSTANDING_PAGES).read_as(schema)


def import_tables(
    dataset: Dataset, shop: Shop, endpoints: Sequence[Endpoint] = SHOP_ENDPOINTS
) -> None:
    """Seed a dataset from existing tables with unique keys. Later records supersede these rows."""
    tables = [
        dataset.new_table(endpoint.name, endpoint.primary_key) for endpoint in endpoints
    ]
    copy_jobs = [partial(table.overwrite, shop.table(table.name)) for table in tables]
    dataset.commit(*run_concurrently(dataset.spark, copy_jobs))


def union_shop_tables(
    dataset: Dataset, lineage_columns: Sequence[str] = ("load_id",)
) -> DataFrame:
    """Union the five shop tables into one wide schema, with ``endpoint`` and the lineage columns."""
    return union_all(
        dataset.read(endpoint.name).select(
            F.lit(endpoint.name).alias("endpoint"),
            *endpoint.primary_key,
            *lineage_columns,
            *endpoint.columns,
        )
        for endpoint in SHOP_ENDPOINTS
    )


def summarize_load_outcomes(
    dataset: Dataset, endpoints: Sequence[Endpoint] = SHOP_ENDPOINTS
) -> DataFrame:
    """Count current rows, failed pages and rejected records per load and endpoint.

    ``current_rows`` counts the load's stored rows that no later load has replaced.
    ``failed_pages`` and ``rejected_records`` count its rows in the tables of the same names.
    """
    lineage_schema = "load_id bigint, endpoint string"
    stored_df = union_all(
        dataset.table(endpoint.name)
        .read_as(lineage_schema)
        .withColumn("endpoint", F.lit(endpoint.name))
        for endpoint in endpoints
    )
    outcomes = {
        "current_rows": stored_df.filter(all_not_null("load_id")),
        FAILED_PAGES: dataset.table(FAILED_PAGES).read_as(lineage_schema),
        REJECTED_RECORDS: dataset.table(REJECTED_RECORDS).read_as(lineage_schema),
    }
    flagged_df = union_all(
        df.withColumn(name, F.lit(True)) for name, df in outcomes.items()
    )
    counts = (F.count(name).alias(name) for name in outcomes)
    return flagged_df.groupBy("load_id", "endpoint").agg(*counts)


def _decode_and_stage_pages(
    pages: DataFrame, loads: DataFrame | None, endpoints: Sequence[Endpoint]
) -> tuple[DataFrame, DataFrame]:
    """Decode pages into one scratch table per endpoint and filter them to any load scan ranges.

    Returns all decoded rows and a *ledger* subset: the first row of each page plus the records with
    a null key. Steps that do not merge records read only this subset.

    A single table partitioned by endpoint would force each task to sort all the records it parses.
    """

    def stage_endpoint(name: str) -> DataFrame:
        df = decode(pages.filter(F.col("endpoint") == name)).drop("endpoint")
        return materialize(df).withColumn("endpoint", F.lit(name))

    jobs = {
        endpoint.name: partial(stage_endpoint, endpoint.name) for endpoint in endpoints
    }
    decoded = union_all(run_concurrently(pages.sparkSession, jobs.values()))
    ledger = materialize(decoded.filter(_is_first_page_row() | has_null_key(endpoints)))
    if loads is None:
        return decoded, ledger
    data_pages = ledger.filter(F.col("pos") == 0).select(*PAGE_KEY)
    scans, truncated_endpoints = materialize_with_metric(
        with_end_page(plan_scans(loads, endpoints), data_pages),
        F.collect_set(F.when(F.col("cut_off"), F.col("endpoint"))),
    )
    for name in sorted(truncated_endpoints):
        logger.warning(
            "The last allowed page of %s held records; raise it to load the rest", name
        )
    return filter_scanned_rows(decoded, scans), filter_scanned_rows(ledger, scans)


def _is_first_page_row() -> Column:
    return F.col("pos").isNull() | (F.col("pos") == 0)


def _list_child_tables(dataset: Dataset, endpoint: Endpoint) -> list[str]:
    return [
        name
        for name in dataset.table_names()
        if name.startswith(endpoint.name + SEPARATOR)
    ]


class _LoadWriter:
    """Writes the tables for one load. Each write returns the new, uncommitted table states."""

    def __init__(
        self, dataset: Dataset, decoded: DataFrame, ledger: DataFrame, refresh: bool
    ):
        self.dataset = dataset
        self.decoded = decoded
        self.ledger = ledger
        self.refresh = refresh
        self.target = dataset.new_table if refresh else dataset.table

    def with_key_types(self, endpoint: Endpoint) -> Endpoint:
        """Return the endpoint with key types from its stored table, or else inferred from records."""
        if not endpoint.untyped_key:
            return endpoint
        table = self.target(endpoint.name, endpoint.primary_key)
        if table.has_held_rows():
            key_types = {
                name: table.schema[name].dataType for name in endpoint.untyped_key
            }
        else:
            key_types = infer_key_types(self.decoded, endpoint)
        return replace(endpoint, columns={**key_types, **endpoint.columns})

    def record_failed_pages(self) -> list[Table]:
        failed_pages = self.ledger.filter(all_not_null("reason")).select(
            *FAILED_PAGE_COLUMNS
        )
        return [self.dataset.table(FAILED_PAGES, PAGE_KEY).merge(failed_pages)]

    def settle_pages(self) -> Table:
        pages = self.ledger.filter(_is_first_page_row())
        page_statuses = pages.select(
            *PAGE_KEY, "http_status", "reason", F.isnull("reason").alias(DELETED)
        )
        table = self.dataset.table(
            OUTSTANDING_PAGES, ["endpoint", "page"], order=["load_id"]
        )
        return table.merge(page_statuses)

    def record_rejects(
        self, endpoints: Sequence[Endpoint], untyped_endpoints: Sequence[Endpoint]
    ) -> list[Table]:
        # The ledger parsed untyped keys as strings, so it misses keys invalid for the resolved type.
        candidates = union_all(
            [self.ledger, filter_by_endpoints(self.decoded, untyped_endpoints)]
        )
        quarantine = self.dataset.table(REJECTED_RECORDS, (*PAGE_KEY, "pos"))
        return [quarantine.merge(get_null_key_records(candidates, endpoints))]

    def merge_records(self, endpoint: Endpoint) -> list[Table]:
        key = endpoint.primary_key
        table = self.target(endpoint.name, key, ORIGIN)
        records = filter_by_endpoints(self.decoded, [endpoint])
        valid_records = records.select(
            *typed_columns(endpoint), *ORIGIN, FIELDS_COLUMN
        ).filter(all_not_null(*key))
        if endpoint.discovery is Discovery.NONE:
            return [table.merge(valid_records.drop(FIELDS_COLUMN))]

        is_nested = endpoint.discovery is Discovery.NESTED
        shape, upserts = run_concurrently(
            self.dataset.spark,
            [
                partial(find_shape, valid_records, is_nested, table.schema.names),
                partial(materialize, _filter_newer_records(table, valid_records)),
            ],
        )
        shape.inner |= dict.fromkeys(endpoint.schema.names, Shape())
        root = FlattenedTable(endpoint.name, key, upserts)
        parent, *children = normalize(
            root, shape, lambda name: self.target(name).schema.names
        )
        writes = [
            partial(table.put, parent.rows),
            *self._child_writes(endpoint, upserts, children),
        ]
        return run_concurrently(self.dataset.spark, writes)

    def _child_writes(
        self, endpoint: Endpoint, upserts: DataFrame, children: list[FlattenedTable]
    ) -> list[Callable[[], Table]]:
        """Build writes replacing upserted parents' child rows, even for arrays absent from this load."""
        parent_keys = upserts.select(
            *(F.col(k).alias(f"parent_{k}") for k in endpoint.primary_key)
        )
        child_tables = {child.name: child for child in children}
        for name in [] if self.refresh else _list_child_tables(self.dataset, endpoint):
            stored_table = self.dataset.table(name)
            child_tables.setdefault(
                name,
                FlattenedTable(name, stored_table.key, stored_table.read().limit(0)),
            )
        return [
            partial(
                self.target(child.name, child.key).replace_groups,
                parent_keys,
                child.rows,
            )
            for child in child_tables.values()
        ]


def _filter_newer_records(table: Table, records: DataFrame) -> DataFrame:
    """Return the latest record per key, unless the table has the same or a newer version."""
    if not set(table.order) <= set(table.schema.names) or not table.has_held_rows():
        return latest_per_key(records, table.key, table.order)
    stored_versions = table.lookup(records.select(*table.key)).select(
        *table.key, *table.order
    )
    candidates = union_all(
        [records, stored_versions.withColumn("_stored", F.lit(True))]
    )
    latest_records = latest_per_key(candidates, table.key, (*table.order, "_stored"))
    return latest_records.filter(F.col("_stored").isNull()).drop("_stored")
