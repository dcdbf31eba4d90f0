"""Test page classification, landing and scanning with synthetic pages, including malformed ones."""

import json

import pytest

from tests.comparison import run_sql
from tests.tables import make_df, make_load_row, make_page_row, to_sorted_tuples
from tillworks.sources import queries
from tillworks.sources.endpoints import ORDERS, TEXT, Endpoint
from tillworks.sources.pages import (
    PageArchive,
    classify_pages,
)
from tillworks.sources.queries_sql import RECORDS
from tillworks.sources.scans import early_stop_report, plan_scans, range_report


def test_classifies_all_response_types(spark):
    cases = [
        (200, '[{"id": 1}, null, 3]', "ok", None, 3),
        (399, " [ 0 ] ", "ok", None, 1),
        *(
            (200, body, "empty", None, 0)
            for body in ["[ ]", "{ }", "null", "false", "-0.0e3", '""']
        ),
        *(
            (200, body, "error", "bad_json", 0)
            for body in [None, " ", '[{"id": 1}, {', "[1]x", "[NaN]"]
        ),
        *(
            (200, body, "error", "not_array", 0)
            for body in ['{"a": 1}', "true", "0.1", '"[1]"', '"0"']
        ),
        (400, "[1]", "error", "http_error", 0),
        (None, "[1]", "error", "no_response", 0),
    ]
    pages = [
        make_page_row(1, "orders", page, case[1], case[0])
        for page, case in enumerate(cases)
    ]
    classified = classify_pages(make_df(spark, "api_pages", pages))
    actual = to_sorted_tuples(
        classified, "page", "http_status", "body", "status", "reason", "record_count"
    )
    assert [row[1:] for row in actual] == cases


def test_landing_is_idempotent_and_preserves_raw_pages(spark, tmp_path):
    pages = [
        make_page_row(1, endpoint, 1, " [ 1.50 ]")
        for endpoint in ["", "007", "Orders", "a/b é+%", "orders"]
    ]
    archive = PageArchive(spark, str(tmp_path / "pages"))
    archive.land(make_df(spark, "api_pages", pages[:3] * 2))
    archive.land(make_df(spark, "api_pages", pages))
    assert (
        to_sorted_tuples(archive.read(), *make_df(spark, "api_pages", []).columns)
        == pages
    )
    assert (tmp_path / "pages" / "endpoint=orders").is_dir()


def test_scans_stop_after_three_empty_batches(spark):
    # Each case lists the load settings, the non-empty pages, and the expected scan result:
    # batches, end page, whether it stopped early, records read and records missed.
    cases = [
        ((1, None), [*range(1, 21), *range(81, 101)], (4, 80, True, 20, 20)),
        ((1, None), [*range(1, 21), *range(80, 101)], (5, 100, False, 41, 0)),
        ((1, 0), [*range(1, 22), *range(82, 101)], (5, 100, False, 40, 0)),
        ((3, 5), range(1, 11), (1, 5, False, 3, 0)),
        ((3, 500), [62, 123], (6, 122, True, 1, 1)),
        ((None, 500), [61], (3, 60, True, 0, 1)),
        ((None, 60), [], (3, 60, False, 0, 0)),
        ((9, 4), [4, 9], (0, None, False, 0, 0)),
    ]
    loads = [
        make_load_row(load_id, *settings)
        for load_id, (settings, _, _) in enumerate(cases)
    ]
    pages = [
        make_page_row(load_id, "orders", p, [{}])
        for load_id, case in enumerate(cases)
        for p in case[1]
    ]
    scans = plan_scans(make_df(spark, "api_loads", loads), [ORDERS])
    report = early_stop_report(scans, make_df(spark, "api_pages", pages))
    assert [row[2:] for row in to_sorted_tuples(report)] == [
        expected for _, _, expected in cases
    ]


def test_range_report_flags_truncation_by_page_limit(spark):
    pages = [
        make_page_row(load_id, "orders", p, [{}])
        for load_id in (1, 2)
        for p in range(1, 151)
    ]
    scans = plan_scans(
        make_df(spark, "api_loads", [make_load_row(1), make_load_row(2, 1, 151)]),
        [ORDERS],
    )
    assert to_sorted_tuples(
        range_report(scans, make_df(spark, "api_pages", pages))
    ) == [
        (1, "orders", 1, 100, 100, 100, 50, True),
        (2, "orders", 1, 151, 150, 150, 0, False),
    ]


def test_exploded_records_match_page_array_elements(spark, awkward_dir):
    statement = f"WITH {RECORDS} FROM records ORDER BY load_id, endpoint, page, pos"
    expected = run_sql(awkward_dir, statement).to_pylist()
    actual = to_sorted_tuples(queries.listed_records(spark, awkward_dir))
    for (*metadata, text), row in zip(actual, expected, strict=True):
        element = json.loads(row.pop("record"))
        assert metadata == list(row.values())
        assert element == (
            text if element is None or isinstance(element, str) else json.loads(text)
        )


def test_endpoint_is_validated_on_construction():
    with pytest.raises(ValueError, match="key fields"):
        Endpoint("refunds", primary_key="refund_no")
    with pytest.raises(ValueError, match="reserved"):
        Endpoint("books", columns={"page": TEXT})
