"""From landed files to the last layer. The broken records are made up for the tests."""

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.builders import (
    CHANNEL_HEADER,
    OPERATOR_HEADER,
    list_data_files,
    write_landing_file,
)
from tests.compare import assert_rows_equal
from tourlake import cli
from tourlake.names import BOOKING_MONTH
from tourlake.plans.bronze import merge_deliveries, read_bronze
from tourlake.plans.gold import read_fact
from tourlake.sources import files
from tourlake.sources.landing import list_deliveries


@pytest.fixture
def two_months(lake):
    """Return a lake with two sales-channel deliveries in its landing zone."""
    write_landing_file(
        lake,
        "Vertriebskanal_20250109.csv",
        CHANNEL_HEADER,
        " Web ;Paket;Air;202412;202507;2;8",
        "footer",
    )
    write_landing_file(
        lake,
        "Vertriebskanal_20250209.csv",
        CHANNEL_HEADER,
        "Web;Paket;Air;202501;202507;3,5;10.5",
    )
    return lake


@pytest.fixture
def command(spark, tmp_path, capsys):
    """Provide a CLI runner for the test lake that returns the exit code and parsed JSON output lines."""

    def run_cli(*args):
        exit_code = cli.main([*args, "--root", str(tmp_path)])
        return exit_code, [
            json.loads(line) for line in capsys.readouterr().out.splitlines()
        ]

    return run_cli


def test_run_command_accepts_per_layer_path_override(command, two_months, tmp_path):
    custom_gold_dir = str(tmp_path / "elsewhere")
    exit_code, [result] = command(
        "run",
        "--dataset",
        "Vertriebskanal",
        "--ingestion-date",
        "2025-01-09",
        "--gold",
        custom_gold_dir,
    )
    assert (exit_code, result["last_layer"], result["ok_rows"], result["err_rows"]) == (
        0,
        "gold",
        1,
        1,
    )
    assert list_data_files(custom_gold_dir) and not list_data_files(two_months.gold)


def test_commands_fail_on_missing_or_invalid_delivery(command, lake):
    assert command(
        "run", "--dataset", "Airports", "--ingestion-date", "2025-01-09"
    ) == (1, [])
    write_landing_file(lake, "Airports_20250109.csv", "Ort", "Köln")
    exit_code, [result] = command("run-all")
    assert (exit_code, result["status"]) == (1, "failed")


def test_unreadable_file_fails_without_blocking_other_files(command, lake, monkeypatch):
    write_landing_file(lake, "Offen_20250109.csv", '"Ort', "Köln")
    for dataset in ("Defekt", "Fremd", "Orte"):
        write_landing_file(lake, f"{dataset}_20250109.csv", "Ort", "Köln")
    original_read_start = files.read_start

    def failing_read_start(spark, path, size):
        if "Defekt" in path:
            raise OSError("made up for the test")
        return original_read_start(spark, path, size)

    monkeypatch.setattr(files, "read_start", failing_read_start)
    exit_code, results = command("run-all", "--feed-encoding", "Fremd=no-such-charset")
    status_by_dataset = {result["dataset"]: result["status"] for result in results}
    assert exit_code == 1
    assert status_by_dataset == {
        "Defekt": "failed",
        "Fremd": "failed",
        "Offen": "failed",
        "Orte": "warned",
    }


def test_uses_per_feed_charset_unless_overridden(spark, command, lake):
    record = "Süd;Sonne;202412;202507;1;2"
    write_landing_file(
        lake,
        "Reiseveranstalter_20250109.csv",
        OPERATOR_HEADER,
        record,
        charset="latin-1",
    )
    write_landing_file(lake, "Orte_20250109.csv", "Ort", "Süd")
    for args, expected_operator in [
        ((), "Süd"),
        (("--encoding", "UTF-8"), "S\N{REPLACEMENT CHARACTER}d"),
    ]:
        assert command("run-all", *args)[0] == 0
        first_fields_df = read_bronze(spark, lake).selectExpr(
            "dataset", "field_values[0]"
        )
        assert_rows_equal(
            first_fields_df, [("Reiseveranstalter", expected_operator), ("Orte", "Süd")]
        )


def test_cli_flags_enable_error_thresholds_and_critical_fields(command, lake, tmp_path):
    write_landing_file(lake, "Agenturen_20250109.csv", "Nummer;Name", "1; ")
    write_landing_file(
        lake, "Orte_20250109.csv", "Ort;Land", "Köln;DE", "Bonn;DE", "footer"
    )
    quality_args = (
        "--critical",
        "Agenturen=Nummer,Name",
        "--hold-above",
        "0.4",
        "--reject-above",
        "0.5",
    )
    exit_code, results = command(
        "run-all", *quality_args, "--errors", str(tmp_path / "errors")
    )
    assert (exit_code, [result["outcome"] for result in results]) == (
        1,
        ["critical", "pass"],
    )
    assert list_data_files(tmp_path / "errors") and not list_data_files(
        Path(lake.bronze, "Agenturen")
    )


def test_new_files_are_ingested_once_and_can_be_withdrawn(
    command, two_months, tmp_path
):
    pick_up_args = ("pick-up", "--progress", str(tmp_path / "progress"))
    exit_code, results = command(*pick_up_args)
    assert (exit_code, [result["last_layer"] for result in results]) == (
        0,
        ["gold", "gold"],
    )
    assert command(*pick_up_args) == (0, [])
    assert command("withdraw", "--ingestion-date", "2025-01-09") == (
        0,
        [{"gold_rows": 1}],
    )
