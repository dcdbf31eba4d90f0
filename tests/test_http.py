"""Tests for paginated extraction from an HTTP service."""

from dataclasses import replace
from http.client import IncompleteRead

from pyspark import TaskContext

from tests.service import BASE_URL, fake_service, read_request_log
from tests.tables import make_df, make_load_row, make_page_row, to_sorted_tuples
from tillworks import Endpoint, PageArchive, extract
from tillworks.quality.queries import load_throughput
from tillworks.reports.queries import sku_counts
from tillworks.sources.endpoints import ORDERS
from tillworks.sources.pages import classify_pages


def test_failures_are_isolated_per_page(spark, tmp_path, caplog):
    responses = [
        [{"id": "é"}],
        503,
        TimeoutError("timed out"),
        IncompleteRead(b"["),
        b'[{"id"',
        b"\xef\xbb\xbf[1]",
    ]
    log_dir = tmp_path / "log"
    service = fake_service(
        {("v2/sales", n): response for n, response in enumerate(responses, 2)}, log_dir
    )
    archive = PageArchive(spark, str(tmp_path / "pages"))
    loads_df = make_df(
        spark, "api_loads", [make_load_row(1, start_page=2, max_pages=8)]
    )
    pages_df = extract(
        service, loads_df, archive, [Endpoint("orders", path="/v2/sales")]
    )
    assert to_sorted_tuples(
        classify_pages(pages_df), "page", "http_status", "status", "reason"
    ) == [
        (2, 200, "ok", None),
        (3, 503, "error", "http_error"),
        (4, None, "error", "no_response"),
        (5, None, "error", "no_response"),
        (6, 200, "error", "bad_json"),
        (7, 200, "ok", None),
        (8, 200, "empty", None),
    ]
    assert to_sorted_tuples(pages_df.filter("page = 4"), "body") == [
        ("TimeoutError: timed out",)
    ]
    assert "2 pages of orders failed with no_response" in caplog.text
    assert "1 pages of orders failed with http_error: '503 try later'" in caplog.text
    assert read_request_log(log_dir) == [
        f"{BASE_URL}/v2/sales?page={n}&per_page=100 10" for n in range(2, 9)
    ]


def test_unbounded_scan_terminates_without_duplicate_requests(spark, tmp_path):
    log_dir = tmp_path / "log"
    service = fake_service(
        {("orders", n): [{"id": n}] for n in (1, 80, 140, 141, 5_000)}, log_dir
    )
    archive = PageArchive(spark, str(tmp_path / "pages"))
    loads_df = make_df(spark, "api_loads", [make_load_row(1, max_pages=2**31 - 1)])
    for _ in range(2):
        pages_df = classify_pages(extract(service, loads_df, archive, [ORDERS]))
        assert to_sorted_tuples(pages_df.filter("status = 'ok'"), "page") == [
            (1,),
            (80,),
            (140,),
            (141,),
        ]
        assert pages_df.count() == len(read_request_log(log_dir)) == 400


def test_task_retry_archives_each_page_exactly_once(spark, tmp_path):
    log_dir = tmp_path / "log"
    service = fake_service({("orders", n): [{"id": n}] for n in range(1, 9)}, log_dir)
    original_open_url = service.open_url

    def fail_first_attempt(request, timeout):
        if "page=3&" in request.full_url and TaskContext.get().attemptNumber() == 0:
            raise MemoryError("the executor is lost")
        return original_open_url(request, timeout)

    archive = PageArchive(spark, str(tmp_path / "pages"))
    loads_df = make_df(spark, "api_loads", [make_load_row(1, max_pages=8)])
    pages_df = extract(
        replace(service, open_url=fail_first_attempt), loads_df, archive, [ORDERS]
    )
    assert to_sorted_tuples(classify_pages(pages_df), "page", "status") == [
        (n, "ok") for n in range(1, 9)
    ]
    assert len(read_request_log(log_dir)) > 8
