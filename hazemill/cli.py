"""The command line: runs, loads, streams, views and queries. A failed run exits with status 1."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta, timezone
from functools import partial

from pyspark.sql import DataFrame

from hazemill.operators.quality import DataQualityError
from hazemill.plans import loads, publishing, repairs, runs
from hazemill.plans.views import VIEWS
from hazemill.queries import catalog
from hazemill.session import build_session
from hazemill.sources.files import FILE_FORMATS, read_files, stream_files, write_files
from hazemill.sources.schemas import INPUT_SCHEMAS, PROVIDER_RESPONSES
from hazemill.sources.warehouse import TABLE_LAYOUTS, Warehouse
from hazemill.streaming import loads as streamed_loads
from hazemill.streaming import monitors

log = logging.getLogger(__name__)

RUNS = {"waqi": runs.run_waqi, "openaq": runs.run_openaq}

LOADERS = {
    "waqi_arrivals": loads.load_waqi_readings,
    "openaq_arrivals": loads.load_openaq_readings,
    "forecast_arrivals": loads.load_forecasts,
}

# Each streaming job, and the input whose schema its files have.
STREAMS = {
    "waqi-load": (streamed_loads.start_waqi_load, "waqi_arrivals"),
    "forecast-load": (streamed_loads.start_forecast_load, "forecast_arrivals"),
    "openaq-polls": (streamed_loads.start_openaq_polls, "provider_responses"),
    "sliding-aqi": (monitors.start_sliding_aqi, "waqi_readings"),
    "station-sessions": (monitors.start_station_sessions, "waqi_readings"),
    "quality-monitor": (monitors.start_quality_monitor, "waqi_arrivals"),
}

# What the stream waqi-load can keep current as it loads.
OUTPUTS = {
    "marts": streamed_loads.MARTS,
    "station-states": monitors.STATION_STATES,
    "spike-alerts": monitors.SPIKE_ALERTS,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("hazemill").setLevel(logging.INFO)
    try:
        args.command(args)
    except argparse.ArgumentError as error:
        parser.error(str(error))
    except DataQualityError as error:
        log.error("%s", error)
        return 1
    return 0


def _run(args: argparse.Namespace) -> None:
    """Ingest one provider's landed responses, check them, then rebuild and test the marts."""
    warehouse = _open_warehouse(args)
    responses = read_files(warehouse.spark, args.path, PROVIDER_RESPONSES, args.format)
    RUNS[args.name](warehouse, responses, args.as_of).raise_for_status()


def _load(args: argparse.Namespace) -> None:
    """Load flat rows into their raw table."""
    warehouse = _open_warehouse(args)
    LOADERS[args.name](
        warehouse,
        read_files(warehouse.spark, args.path, INPUT_SCHEMAS[args.name], args.format),
    )


def _refresh(args: argparse.Namespace) -> None:
    """Bring the daily table and the marts up to date with what has been loaded."""
    publishing.refresh_marts(_open_existing_warehouse(args))


def _stream(args: argparse.Namespace) -> None:
    """Run a streaming job over the Parquet files that arrive in a folder."""
    start, source = STREAMS[args.name]
    if args.keep:
        if args.name != "waqi-load":
            raise argparse.ArgumentError(None, "only the stream waqi-load takes --keep")
        start = partial(
            start,
            outputs=[output for name, output in OUTPUTS.items() if name in args.keep],
        )
    warehouse = _open_warehouse(args)
    every = timedelta(seconds=args.every) if args.every else None
    start(
        warehouse,
        stream_files(warehouse.spark, args.path, INPUT_SCHEMAS[source]),
        every,
    ).awaitTermination()


def _quarantine(args: argparse.Namespace) -> None:
    """Move the raw rows that fail a check into quarantine, restate the marts, and show the checks again."""
    repairs.quarantine_failing_rows(_open_existing_warehouse(args), args.as_of).show(
        truncate=False
    )


def _reports(args: argparse.Namespace) -> None:
    """Show or export the stored reports of all runs: newest first, and within a run its failures."""
    reports = runs.run_reports(_open_existing_warehouse(args)).read()
    _show_or_export(
        reports.orderBy(reports.as_of.desc(), "run_name", "passed", "step", "item"),
        args,
    )


def _view(args: argparse.Namespace) -> None:
    """Show or export a dashboard view of the published tables."""
    view = VIEWS[args.name]
    if args.city is not None and not view.by_city:
        raise argparse.ArgumentError(
            None, f"the view {args.name} spans all cities and takes no --city"
        )
    _show_or_export(
        view.read(_open_existing_warehouse(args), args.as_of, args.city), args
    )


def _compact(args: argparse.Namespace) -> None:
    """Rewrite a table as one folder, and print the folders that it no longer needs."""
    table = getattr(_open_existing_warehouse(args), args.name)
    table.compact()
    print(*table.obsolete_folders(), sep="\n")


def _query(args: argparse.Namespace) -> None:
    """Show or export a ready-made query over a folder of input tables."""
    _show_or_export(catalog()[args.name](build_session(), args.path), args)


def _list(_: argparse.Namespace) -> None:
    """List the ready-made queries."""
    for name, query in catalog().items():
        print(f"{name:31} {inspect.getdoc(query).splitlines()[0]}")


def _open_warehouse(args: argparse.Namespace) -> Warehouse:
    return Warehouse(build_session(), args.warehouse, args.history)


def _open_existing_warehouse(args: argparse.Namespace) -> Warehouse:
    warehouse = _open_warehouse(args)
    if not warehouse.exists():
        raise argparse.ArgumentError(None, f"there is no warehouse at {warehouse.path}")
    return warehouse


def _show_or_export(rows: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        write_files(rows, args.output, args.format)
    else:
        rows.show(truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    def options(*declared: tuple[str, dict]) -> argparse.ArgumentParser:
        group = argparse.ArgumentParser(add_help=False)
        for name, settings in declared:
            group.add_argument(name, **settings)
        return group

    def one_of(choices: dict, **settings: str) -> argparse.ArgumentParser:
        return options(("name", {"choices": list(choices), **settings}))

    path = options(("path", {"help": "the file or folder to read"}))
    warehouse = options(
        ("--warehouse", {"required": True, "help": "the folder of the warehouse"}),
        (
            "--history",
            {"help": "a folder of raw tables that a new warehouse starts from"},
        ),
    )
    now = datetime.now(timezone.utc)
    clock = options(
        (
            "--as-of",
            {
                "type": datetime.fromisoformat,
                "default": now,
                "help": "ISO 8601; default: now",
            },
        )
    )
    file_format = options(("--format", {"choices": FILE_FORMATS, "default": "parquet"}))
    output = options(
        (
            "--output",
            {"help": "a new folder for all rows; default: print the first twenty"},
        )
    )
    city = options(("--city", {"help": "narrow the view to this city, ignoring case"}))
    every = options(
        (
            "--every",
            {
                "type": float,
                "help": "seconds between batches; default: catch up and stop",
            },
        )
    )
    keep = options(
        (
            "--keep",
            {
                "action": "append",
                "choices": list(OUTPUTS),
                "help": "an output to keep current",
            },
        )
    )

    commands: dict[
        Callable[[argparse.Namespace], None], list[argparse.ArgumentParser]
    ] = {
        _run: [one_of(RUNS), path, warehouse, clock, file_format],
        _load: [one_of(LOADERS), path, warehouse, file_format],
        _refresh: [warehouse],
        _stream: [one_of(STREAMS), path, warehouse, every, keep],
        _quarantine: [warehouse, clock],
        _reports: [warehouse, output, file_format],
        _view: [one_of(VIEWS), warehouse, clock, city, output, file_format],
        _compact: [one_of(TABLE_LAYOUTS), warehouse],
        _query: [
            one_of(catalog(), metavar="name", help="see the list command"),
            path,
            output,
            file_format,
        ],
        _list: [],
    }
    parser = argparse.ArgumentParser(prog="hazemill", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command, parents in commands.items():
        summary = inspect.getdoc(command)
        subparser = subparsers.add_parser(
            command.__name__[1:], parents=parents, help=summary, description=summary
        )
        subparser.set_defaults(command=command)
    return parser
