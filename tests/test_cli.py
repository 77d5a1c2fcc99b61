"""Tests for the command-line interface."""

import re
from pathlib import Path

import pytest

from stockledger import Period, cli
from stockledger.queries import stock
from tests.support import day, collect_sorted_rows


def test_every_command_is_documented():
    query_docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    assert re.findall(r"^\| `(\w+)` \|", query_docs, re.MULTILINE) == list(
        cli.commands()
    )


def test_cli_exposes_numeric_parameter_as_option(spark, awkward_dir, tmp_path):
    cli.main(
        [
            "replenishment_calendar",
            "--data",
            awkward_dir,
            "--n-orders",
            "1",
            "--save",
            str(tmp_path / "result"),
        ]
    )
    assert set(
        collect_sorted_rows(
            spark.read.parquet(str(tmp_path / "result")), "slot", "order_date"
        )
    ) == {(0, None), (0, day(1))}


def test_cli_runs_query_for_period(spark, awkward_dir, tmp_path):
    out_dir = str(tmp_path / "result")
    cli.main(
        [
            "daily_stock",
            "--data",
            awkward_dir,
            "--start",
            "2026-02-01",
            "--end",
            "2026-02-10",
            "--save",
            out_dir,
        ]
    )
    expected_df = stock.daily_stock(spark, awkward_dir, Period(day(32), day(41)))
    assert collect_sorted_rows(spark.read.parquet(out_dir)) == collect_sorted_rows(
        expected_df
    )


def test_cli_rejects_reversed_period(awkward_dir, capsys):
    with pytest.raises(SystemExit):
        cli.main(["daily_stock", "--data", awkward_dir, "--start", "2027-01-01"])
    assert "reversed period" in capsys.readouterr().err


def test_cli_exits_with_error_message_when_strict_mode_fails(
    spark, awkward_dir, capsys
):
    with pytest.raises(SystemExit, match="1"):
        cli.main(["route_orders", "--data", awkward_dir, "--strict"])
    assert "stockledger: unlisted store_id" in capsys.readouterr().err
