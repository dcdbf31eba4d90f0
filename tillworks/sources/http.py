"""Extraction from the live API. Requests run on executors and every response is archived."""

import logging
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import UTC, datetime
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.parse import urlencode
from urllib.request import Request, urlopen

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from tillworks.operators.generated import explode_range
from tillworks.operators.joins import join_lookup
from tillworks.sources.endpoints import SHOP_ENDPOINTS, Endpoint
from tillworks.sources.pages import (
    PAGE_KEY,
    PageArchive,
    summarize_failure_causes,
    log_failure_causes,
    exclude_pages,
    count_page_records,
)
from tillworks.sources.scans import BATCH_PAGES, SCAN_KEY, plan_scans, with_end_page
from tillworks.sources.schemas import PAGE_SCHEMA
from tillworks.storage.scratch import materialize_with_metric, scratch_scope

logger = logging.getLogger(__name__)

FIRST_WAVE_PAGES = 5 * BATCH_PAGES

# Maximum number of responses a task buffers in memory before yielding a batch.
MAX_BUFFERED_RESPONSES = 200


@dataclass(frozen=True)
class Service:
    """Connection settings for the API.

    Attributes:
        connections: Maximum concurrent requests, one per task. Limits the load on the API.
        open_url: Sends a ``urllib`` request; replace it to add a proxy, signing or retries.
    """

    base_url: str
    page_size: int = 100
    timeout_seconds: float = 10
    connections: int = 8
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    open_url: Callable = urlopen


def extract(
    service: Service,
    loads: DataFrame,
    archive: PageArchive,
    endpoints: Sequence[Endpoint] = SHOP_ENDPOINTS,
) -> DataFrame:
    """Fetch, archive and return the pages for the given loads.

    A scan's end is only known from its responses, so pages are fetched in waves, each doubling the
    range covered by the active scans. A wave may fetch past a scan's end; loading ignores the extra
    pages. Archived pages are never requested again, so a failed extraction is safe to rerun.
    Failure causes are logged at the end.
    """
    scans = plan_scans(loads, endpoints)
    with scratch_scope():
        active_scans, offset, wave_size = scans, 0, FIRST_WAVE_PAGES
        while True:
            pending_pages = exclude_pages(
                _plan_fetch_wave(active_scans, offset, wave_size),
                archive.read_loads(active_scans),
            )
            archive.append(fetch_pages(service, pending_pages, endpoints))
            offset = wave_size = offset + wave_size
            active_scans, active_count = materialize_with_metric(
                _filter_unfinished_scans(active_scans, archive, offset), F.count("*")
            )
            logger.info(
                "Fetched up to %d pages per scan; %d scans go on", offset, active_count
            )
            if not active_count:
                pages = _read_scan_pages(scans, archive)
                log_failure_causes(summarize_failure_causes(pages))
                return pages


def fetch_pages(
    service: Service,
    page_keys_df: DataFrame,
    endpoints: Sequence[Endpoint] = SHOP_ENDPOINTS,
) -> DataFrame:
    """Fetch each (load_id, endpoint, page). Every evaluation of the result resends the requests.

    Failures are isolated per page: an HTTP error is returned like any other response, and a timeout
    or connection error produces a null status with the error message as the body.
    """
    requests_df = page_keys_df.select(*PAGE_KEY).repartitionByRange(
        service.connections, *PAGE_KEY
    )
    sorted_df = requests_df.sortWithinPartitions(*PAGE_KEY)
    return sorted_df.mapInArrow(
        _make_partition_fetcher(service, endpoints), PAGE_SCHEMA
    )


def _plan_fetch_wave(scans: DataFrame, offset: int, wave_size: int) -> DataFrame:
    wave_start = F.col("first_page").cast("bigint") + offset
    wave_end = F.least("last_page", wave_start + wave_size - 1)
    pages = explode_range(scans, "page", wave_start, wave_end)
    return pages.select(*SCAN_KEY, F.col("page").cast("int"))


def _read_scan_pages(scans: DataFrame, archive: PageArchive) -> DataFrame:
    return join_lookup(archive.read_loads(scans), scans, SCAN_KEY, "left_semi")


def _filter_unfinished_scans(
    scans: DataFrame, archive: PageArchive, offset: int
) -> DataFrame:
    """Return scans that neither stop early nor reach their last page within ``offset`` pages."""
    counts_df = count_page_records(_read_scan_pages(scans, archive))
    scan_bounds_df = with_end_page(scans, counts_df.where(F.col("record_count") > 0))
    pages_read = F.col("end_page").cast("bigint") - F.col("first_page") + 1
    return scan_bounds_df.where(pages_read > offset).select(*scans.columns)


def _make_partition_fetcher(
    service: Service, endpoints: Sequence[Endpoint]
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Build the ``mapInArrow`` function that fetches a partition's pages.

    The closure captures only plain values, so executors do not need this package installed.
    """
    base_url = service.base_url.rstrip("/")
    urls = {ep.name: base_url + (ep.path or f"/{ep.name}") for ep in endpoints}
    open_url = service.open_url
    headers = {"Accept": "application/json", **service.headers}
    page_size = service.page_size
    timeout = service.timeout_seconds
    schema = to_arrow_schema(DataType.fromDDL(PAGE_SCHEMA))

    def send_request(request: Request) -> tuple[int, str]:
        try:
            response = open_url(request, timeout=timeout)
        except HTTPError as error_response:
            response = error_response
        with response:
            return response.status, response.read().decode(
                "utf-8-sig", errors="replace"
            )

    def fetch_page(page_key: dict) -> dict:
        query = urlencode({"page": page_key["page"], "per_page": page_size})
        request = Request(f"{urls[page_key['endpoint']]}?{query}", headers=headers)
        try:
            status, body = send_request(request)
        except (OSError, HTTPException) as error:
            status, body = None, f"{type(error).__name__}: {error}"
        return page_key | {
            "fetched_at": datetime.now(UTC),
            "http_status": status,
            "body": body,
        }

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, MAX_BUFFERED_RESPONSES):
                responses = [
                    fetch_page(row)
                    for row in batch.slice(start, MAX_BUFFERED_RESPONSES).to_pylist()
                ]
                yield pa.RecordBatch.from_pylist(responses, schema)

    return fetch_partition
