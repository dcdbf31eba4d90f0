"""Tests for the command-line interface."""

import pytest
from tests.tables import to_sorted_tuples
from tillworks import cli


@pytest.fixture
def run(spark, monkeypatch, capsys):
    """Provide a function that runs a CLI command in the test Spark session and returns stdout."""
    monkeypatch.setattr(cli, "_session", lambda: spark)

    def run_command(*args):
        assert cli.main([str(arg) for arg in args]) == 0
        return capsys.readouterr().out

    return run_command


def test_lists_each_query_on_one_line_with_description(run):
    lines = run("queries").splitlines()
    assert [line.split()[0] for line in lines] == list(cli.get_queries_by_name())
    assert all(line.endswith(".") for line in lines)
