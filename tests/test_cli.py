"""End-to-end CLI tests, from file ingestion to view export."""

from __future__ import annotations

import json

import pytest

from hazemill.cli import main
from hazemill.plans.views import VIEWS
from hazemill.queries import catalog
from hazemill.sources.files import write_files
from hazemill.sources.schemas import PROVIDER_RESPONSES, WAQI_ARRIVALS
from hazemill.streaming.monitors import station_states
from tests.builders import make_waqi_arrival
from tests.support import BASE_TIMESTAMP, make_dataframe


def test_batch_and_streaming_loads_populate_views(spark, tmp_path, warehouse):
    def run_cli(*args):
        assert main([*map(str, args), "--warehouse", warehouse.path]) == 0

    write_files(
        make_dataframe(
            spark,
            WAQI_ARRIVALS,
            [make_waqi_arrival(1, aqi=40), make_waqi_arrival(2, 2, city="Other")],
        ),
        f"{tmp_path}/csv",
        "csv",
    )
    write_files(
        make_dataframe(spark, WAQI_ARRIVALS, [make_waqi_arrival(3, hours=1, aqi=80)]),
        f"{tmp_path}/inbox",
    )
    run_cli("load", "waqi_arrivals", tmp_path / "csv", "--format", "csv")
    run_cli("stream", "waqi-load", tmp_path / "inbox", "--keep", "station-states")
    run_cli("compact", "waqi_readings")
    run_cli("refresh")
    run_cli("quarantine", "--as-of", BASE_TIMESTAMP)
    run_cli("reports")
    assert station_states(warehouse).read().count() == 2
    run_cli(
        "view",
        "feed",
        "--city",
        "ASHBY",
        "--as-of",
        BASE_TIMESTAMP,
        "--output",
        tmp_path / "feed",
        "--format",
        "json",
    )

    lines = [
        line
        for file in (tmp_path / "feed").glob("*.json")
        for line in file.read_text().splitlines()
    ]
    assert [(row["city_name"], row["aqi"]) for row in map(json.loads, lines)] == [
        ("Ashby", 60)
    ]
    row_counts = {
        name: view.read(warehouse, BASE_TIMESTAMP).count()
        for name, view in VIEWS.items()
    }
    assert {name for name, count in row_counts.items() if count} == {
        "cities",
        "leaderboard",
        "history",
        "feed",
        "counts",
    }


def test_aborted_run_returns_nonzero_exit_code(spark, tmp_path, warehouse, caplog):
    write_files(make_dataframe(spark, PROVIDER_RESPONSES, []), f"{tmp_path}/landed")
    assert (
        main(["run", "openaq", f"{tmp_path}/landed", "--warehouse", warehouse.path])
        == 1
    )
    assert "recent_data_exists" in caplog.text


@pytest.mark.parametrize(
    ("words", "complaint"),
    [
        (["view", "cities"], "no warehouse"),
        (["view", "cities", "--city", "x"], "takes no --city"),
    ],
)
def test_invalid_arguments_exit_with_usage_error(warehouse, capsys, words, complaint):
    with pytest.raises(SystemExit, match="2"):
        main([*words, "--warehouse", warehouse.path])
    assert complaint in capsys.readouterr().err


def test_queries_are_listed_and_run_by_name(spark, small_sample, capsys):
    assert main(["list"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        catalog()
    )
    assert main(["query", "raw_validation_report", small_sample]) == 0
    assert "no_null_aqi" in capsys.readouterr().out
