"""Command-line interface to ingest API data, generate reports, run queries and manage datasets."""

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import partial
from inspect import getmembers, isfunction
from itertools import islice

from pyspark.sql import DataFrame, SparkSession

from tillworks.models import queries as model_queries
from tillworks.plans import queries as plan_queries
from tillworks.plans.full_run import (
    RunResult,
    deliver_reports,
    retry_failed_pages,
    run_from_service,
)
from tillworks.plans.ingest import RECORDS_PER_FILE
from tillworks.quality import queries as quality_queries
from tillworks.reports import breakdowns
from tillworks.reports import queries as report_queries
from tillworks.session import session_builder
from tillworks.sources import queries as source_queries
from tillworks.sources.endpoints import (
    NO_LAST_PAGE,
    SHOP_ENDPOINTS,
    Discovery,
    Endpoint,
)
from tillworks.sources.http import Service
from tillworks.sources.schemas import LOAD_SCHEMA, LOADS
from tillworks.storage.dataset import Dataset
from tillworks.streaming import queries as stream_queries

LOG_LEVELS = ("DEBUG", "INFO", "WARNING", "ERROR")
QUERY_MODULES = (
    report_queries,
    breakdowns,
    quality_queries,
    model_queries,
    source_queries,
    plan_queries,
    stream_queries,
)


def get_queries_by_name() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all built-in queries, keyed by function name."""
    return {
        name: query
        for module in QUERY_MODULES
        for name, query in getmembers(module, isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. The exit status is 1 if a report failed or had to fall back."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tillworks").setLevel(options.log_level)
    return options.command(options)


def _run(options: argparse.Namespace) -> int:
    result = run_from_service(
        _build_target_dataset(options),
        _build_service(options),
        _resolve_endpoints(options),
        load_id=options.load_id,
        start_page=options.start_page,
        max_pages=options.max_pages,
        refresh=options.refresh,
        strict=options.strict,
        overview=options.overview,
    )
    return _show_reports(result, options.rows)


def _retry(options: argparse.Namespace) -> int:
    result = retry_failed_pages(
        _build_target_dataset(options),
        _build_service(options),
        _resolve_endpoints(options),
        load_id=options.load_id,
    )
    result.show()
    return 0


def _report(options: argparse.Namespace) -> int:
    dataset = _open(options)
    loads = dataset.table(LOADS).read_as(LOAD_SCHEMA)
    result = deliver_reports(
        dataset, loads, strict=options.strict, overview=options.overview
    )
    return _show_reports(result, options.rows)


def _sql(options: argparse.Namespace) -> int:
    return _output_result(_open(options).sql(options.text), options)


def _query(options: argparse.Namespace) -> int:
    return _output_result(
        get_queries_by_name()[options.name](_session(), options.data_dir), options
    )


def _list_queries(_options: argparse.Namespace) -> int:
    for name, query in get_queries_by_name().items():
        print(f"{name:26}{query.__doc__}")
    return 0


def _compact(options: argparse.Namespace) -> int:
    print("Rewritten:", ", ".join(_open(options).compact()) or "nothing")
    return 0


def _history(options: argparse.Namespace) -> int:
    for commit in islice(_open(options).history(), options.rows):
        print(
            f"{commit.version:<8}{' '.join(commit.runs):24}{', '.join(commit.tables)}"
        )
    return 0


def _restore(options: argparse.Namespace) -> int:
    new_version = _open(options).restore(options.version)
    print(f"Version {options.version} restored as version {new_version}")
    return 0


def _obsolete(options: argparse.Namespace) -> int:
    for folder in _open(options).obsolete_folders(options.version):
        print(folder)
    return 0


def _session() -> SparkSession:
    return session_builder().getOrCreate()


def _build_service(options: argparse.Namespace) -> Service:
    return Service(options.url, options.page_size, options.timeout, options.connections)


def _resolve_endpoints(options: argparse.Namespace) -> list[Endpoint]:
    discovery = Discovery(options.discover)
    defaults = (replace(endpoint, discovery=discovery) for endpoint in SHOP_ENDPOINTS)
    endpoints = {
        endpoint.name: endpoint for endpoint in [*defaults, *options.add_endpoint]
    }
    for name, overrides in options.endpoint_settings:
        if name not in endpoints:
            raise SystemExit(f"there is no endpoint {name}; add it with --add-endpoint")
        endpoints[name] = replace(endpoints[name], **overrides)
    return list(endpoints.values())


def _build_target_dataset(options: argparse.Namespace) -> Dataset:
    return Dataset(_session(), options.dataset, options.root, options.records_per_file)


def _open(options: argparse.Namespace) -> Dataset:
    return Dataset.open(_session(), options.dataset, options.root)


def _output_result(rows: DataFrame, options: argparse.Namespace) -> int:
    if options.output:
        rows.write.parquet(options.output)
    else:
        rows.show(options.rows, truncate=40)
    return 0


def _show_reports(result: RunResult, rows: int) -> int:
    load_summary = {} if result.loaded is None else {"loaded": result.loaded}
    for name, report in (load_summary | result.reports).items():
        print(name)
        (report.orderBy("rank") if "rank" in report.columns else report).show(
            rows, truncate=40
        )
    for stage, reason in result.failures.items():
        print(f"{stage} failed: {reason}")
    return 1 if result.failures else 0


def _added_endpoint(text: str) -> Endpoint:
    name, _, key = text.partition(":")
    return Endpoint(name, tuple((key or "id").split(",")))


def _last_page(text: str) -> tuple[str, dict]:
    name, page = text.split("=")
    return name, {"last_page": int(page) or NO_LAST_PAGE}


def _path(text: str) -> tuple[str, dict]:
    name, path = text.split("=", 1)
    return name, {"path": "/" + path.lstrip("/")}


def _build_parser() -> argparse.ArgumentParser:
    dataset, display, output, reporting = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    dataset.add_argument(
        "--dataset", default="shop", help="the dataset's name (default: shop)"
    )
    dataset.add_argument("--root", required=True, help="the folder that holds datasets")
    display.add_argument(
        "--rows", type=int, default=20, help="rows to print (default: 20)"
    )
    output.add_argument(
        "--output", help="write all rows to this new Parquet folder instead"
    )
    reporting.add_argument(
        "--strict", action="store_true", help="treat unreadable money as a failure"
    )
    reporting.add_argument(
        "--overview", action="store_true", help="add store and customer reports"
    )
    load = _build_load_options_parser()

    parser = argparse.ArgumentParser(prog="tillworks", description=__doc__)
    parser.add_argument("--log-level", default="INFO", choices=LOG_LEVELS)
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable, help_text: str, *parents
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=help_text, description=help_text, parents=parents
        )
        subparser.set_defaults(command=handler)
        return subparser

    run = add_command(
        "run",
        _run,
        "load from the service, then report",
        dataset,
        load,
        display,
        reporting,
    )
    run.add_argument(
        "--refresh", action="store_true", help="rebuild the tables instead of merging"
    )
    run.add_argument(
        "--start-page", type=int, help="the first page to read (default: 1)"
    )
    run.add_argument(
        "--max-pages", type=int, help="one last page for all endpoints instead"
    )
    add_command("retry", _retry, "load again the pages that failed", dataset, load)
    add_command(
        "report",
        _report,
        "deliver the reports of a saved dataset",
        dataset,
        display,
        reporting,
    )

    sql = add_command(
        "sql", _sql, "run a SQL query over a dataset's tables", dataset, display, output
    )
    sql.add_argument("text")
    add_command("queries", _list_queries, "list the ready-made queries")
    query = add_command("query", _query, "run a ready-made query", display, output)
    query.add_argument("name", choices=get_queries_by_name(), metavar="name")
    query.add_argument(
        "data_dir", help="a dataset's folder, or a folder of exported tables"
    )

    add_command(
        "compact", _compact, "rewrite merged tables so that they read faster", dataset
    )
    add_command(
        "history", _history, "list a dataset's latest versions", dataset, display
    )
    restore = add_command(
        "restore", _restore, "return a dataset to an earlier version", dataset
    )
    restore.add_argument("version", type=int)
    obsolete = add_command(
        "obsolete", _obsolete, "list the folders that may be deleted", dataset
    )
    obsolete.add_argument(
        "version", type=int, help="the oldest version to keep readable"
    )
    return parser


def _build_load_options_parser() -> argparse.ArgumentParser:
    """Build the parent parser for commands that fetch and merge API pages."""
    parser = argparse.ArgumentParser(add_help=False)
    add_option = parser.add_argument
    add_option("url", help="the service's base URL")
    add_option("--load-id", type=int, help="resume the broken load of this id")
    add_option(
        "--page-size", type=int, default=Service.page_size, help="records per page"
    )
    add_option(
        "--timeout", type=float, default=Service.timeout_seconds, help="in seconds"
    )
    add_option(
        "--connections", type=int, default=Service.connections, help="requests at once"
    )
    add_option(
        "--records-per-file", type=int, default=RECORDS_PER_FILE, help="0 for no limit"
    )
    add_option(
        "--discover",
        choices=[discovery.value for discovery in Discovery],
        default=Discovery.NESTED.value,
        help="which undocumented fields to load (default: nested, which is all)",
    )
    add_option(
        "--add-endpoint",
        type=_added_endpoint,
        action="append",
        default=[],
        metavar="NAME[:KEY,...]",
        help="load all pages of another endpoint, with the columns found in its records",
    )
    add_endpoint_setting = partial(
        add_option, dest="endpoint_settings", action="append", default=[]
    )
    add_endpoint_setting(
        "--last-page",
        type=_last_page,
        metavar="NAME=N",
        help="one endpoint's; 0 for no limit",
    )
    add_endpoint_setting(
        "--path",
        type=_path,
        metavar="NAME=PATH",
        help="an endpoint's URL path, if not /NAME",
    )
    return parser
