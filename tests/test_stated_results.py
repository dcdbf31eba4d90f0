"""Every query expressible in SQL returns exactly the same result as its DuckDB reference query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.comparison import assert_tables_equal, run_sql, get_query_sql_pairs
from tests.tables import TINY_LIMITS
from tillworks.cli import get_queries_by_name
from tillworks.plans import queries as plans
from tillworks.plans import queries_sql as plans_sql
from tillworks.quality import queries as quality
from tillworks.quality import queries_sql as quality_sql
from tillworks.reports import breakdowns, breakdowns_sql
from tillworks.reports import queries as reports
from tillworks.reports import queries_sql as reports_sql
from tillworks.sources import queries as sources
from tillworks.sources import queries_sql as sources_sql
from tillworks.streaming import queries as streaming
from tillworks.streaming import queries_sql as streaming_sql

MODULE_PAIRS = [
    (sources, sources_sql),
    (plans, plans_sql),
    (reports, reports_sql),
    (breakdowns, breakdowns_sql),
    (quality, quality_sql),
    (streaming, streaming_sql),
]

CASES = [
    pytest.param(query, statement, id=query.__name__)
    for query_module, sql_module in MODULE_PAIRS
    for query, statement in get_query_sql_pairs(query_module, sql_module)
]

# Spark config per input dataset. The edge-case data uses tiny limits to treat all groups as skewed.
CONF_BY_INPUT = {"awkward_dir": TINY_LIMITS, "sample_dir": {}, "empty_dir": {}}


@pytest.fixture(scope="module", params=CONF_BY_INPUT)
def started(request, spark):
    """Yield an input directory and a future for each selected query run against it.

    Jobs this small leave most cores idle, so several queries run concurrently.
    """
    data_dir = request.getfixturevalue(request.param)
    session = spark.newSession()
    for name, value in CONF_BY_INPUT[request.param].items():
        session.conf.set(name, value)

    def run_query(query):
        return query(session, data_dir).toArrow()

    items = request.session.items
    test_params = [
        item.callspec.params for item in items if "started" in item.fixturenames
    ]
    selected_queries = [
        params["query"] for params in test_params if params["started"] == request.param
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    yield data_dir, {query: pool.submit(run_query, query) for query in selected_queries}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("query", "statement"), CASES)
def test_query_matches_reference_sql(started, query, statement):
    data_dir, futures = started
    assert_tables_equal(futures[query].result(), run_sql(data_dir, statement))
