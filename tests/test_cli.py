"""Tests for the command-line interface."""

import logging
import re
from pathlib import Path

import pytest

from milepost.cli import COMMANDS, build_parser, main
from milepost.plans.index import QUERIES


@pytest.fixture(autouse=True)
def restore_log_level(caplog):
    caplog.set_level(logging.INFO, "milepost")


@pytest.mark.parametrize("command", COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main([command, "--help"])
    assert exc_info.value.code == 0
    assert COMMANDS[command].__doc__.split()[0] in capsys.readouterr().out


def test_option_types_are_inferred_from_defaults():
    args = build_parser().parse_args(["forecast", "fleet", "out", "--horizon", "3"])
    assert (args.horizon, args.origin, args.single_file) == (3, "2013-06", False)


def test_queries_are_listed(capsys):
    assert main(["queries"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        QUERIES
    )


def test_every_query_is_documented():
    query_docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    assert re.findall(r"^\| `(\w+)` \|", query_docs, re.MULTILINE) == list(QUERIES)


def test_query_command_prints_or_exports_results(spark, small_fleet, tmp_path, capsys):
    assert main(["query", "fleet_statistics", small_fleet]) == 0
    assert "Total Drivers" in capsys.readouterr().out
    assert main(["query", "city_risk", small_fleet, "--output", str(tmp_path)]) == 0
    assert list(tmp_path.glob("city_risk/*.csv"))


def test_declare_option_registers_tables_before_catalog_job(
    spark, small_fleet, database, tmp_path
):
    assert main(["risk-scores", database, str(tmp_path), "--declare", small_fleet]) == 0
    assert spark.table(f"{database}.driver_risk_scores").count() > 0


def test_failed_job_logs_error_and_returns_exit_code_one(spark, tmp_path, caplog):
    assert main(["land", str(tmp_path), str(tmp_path / "landed")]) == 1
    assert "does not hold trucks" in caplog.text
