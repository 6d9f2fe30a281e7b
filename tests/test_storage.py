"""Tests for file formats, warehouse tables and the shared directory."""

from __future__ import annotations

from datetime import datetime, timezone
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import patch

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import count, raise_error

from hazemill.session import (
    CHECKPOINT_SETTING,
    JOB_SETTINGS,
    apply_job_settings,
    new_workspace,
    get_shared_dir,
)
from hazemill.sources import tables
from hazemill.sources.days import DateRanges
from hazemill.sources.files import FILE_FORMATS, read_files, write_files
from hazemill.sources.schemas import TIMESTAMP, INT, TEXT, WAQI_READINGS, schema
from hazemill.sources.tables import TableLayout, Table
from hazemill.sources.warehouse import Warehouse
from tests.builders import make_waqi_raw
from tests.support import (
    BASE_TIMESTAMP,
    timestamp_at,
    day,
    make_dataframe,
    settings,
    collect_sorted_tuples,
)

LAYOUT = TableLayout(
    schema(name=TEXT, time=TIMESTAMP, value=INT), ("name", "time"), "time"
)


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "table"), LAYOUT)


@pytest.fixture
def rows(spark):
    return lambda **values: make_dataframe(
        spark,
        LAYOUT.schema,
        [(name, BASE_TIMESTAMP, value) for name, value in values.items()],
    )


def read_table_rows(table):
    return collect_sorted_tuples(table.read(), "name", "value")


@pytest.mark.parametrize("file_format", FILE_FORMATS)
def test_file_round_trip_is_lossless(spark, tmp_path, file_format):
    # Synthetic station names that cover edge cases in text formats.
    edge_case_names = [
        None,
        "",
        " ",
        "  padded\t",
        "null",
        "\\N",
        "#1",
        "a,b",
        "東京 🌫",
        chr(0xFFFF),
        "x" * 50_000,
    ]
    special_char_names = [
        '"',
        '""',
        'say "hi"',
        '"a",',
        "back\\",
        '\\"',
        "a\nb",
        "a\r\nb",
        "a\rb",
        "\n",
        "a\0b",
        "\N{BYTE ORDER MARK}a",
    ]
    numeric_fields = {
        "aqi": -1,
        "co": "999999.9999",
        "latitude": "-0.000001",
        "pm25": "0.10",
    }
    timestamps = [
        timestamp_at(microseconds=1),
        datetime(1500, 1, 1, tzinfo=timezone.utc),
        timestamp_at(days=8, hours=5.5),
        None,
    ]
    name_rows = [
        {"station_name": name} for name in edge_case_names + special_char_names
    ]
    source_df = make_waqi_raw(
        spark,
        name_rows
        + [numeric_fields | {"inserted_at": timestamp} for timestamp in timestamps],
    )
    write_files(source_df.repartition(3), str(tmp_path / "out"), file_format)
    write_files(
        source_df.repartition(3),
        str(tmp_path / "compressed"),
        file_format,
        compress=True,
    )
    with settings(spark, {"spark.sql.session.timeZone": "Asia/Kathmandu"}):
        assert collect_sorted_tuples(
            read_files(spark, str(tmp_path / "out"), WAQI_READINGS, file_format)
        ) == collect_sorted_tuples(source_df)
        assert collect_sorted_tuples(
            read_files(spark, str(tmp_path / "compressed"), WAQI_READINGS, file_format)
        ) == collect_sorted_tuples(source_df)


@pytest.mark.parametrize("file_format", ["csv", "json"])
def test_compressed_text_write_splits_large_partition_into_multiple_files(
    spark, tmp_path, file_format
):
    source_df = spark.range(600_000, numPartitions=1)
    write_files(source_df, str(tmp_path / "out"), file_format, compress=True)
    assert len(list((tmp_path / "out").glob(f"part-*.{file_format}.gz"))) == 3
    result_df = read_files(spark, str(tmp_path / "out"), source_df.schema, file_format)
    assert collect_sorted_tuples(result_df.agg(count("id"), F.sum("id"))) == [
        (600_000, sum(range(600_000)))
    ]


def test_table_starts_empty_and_applies_writes_in_order(table, rows):
    assert (read_table_rows(table), table.version(), table.mark()) == ([], 0, "")
    table.append(rows(a=1, b=2, c=3))
    snapshot_df = table.read()
    table.upsert(rows(a=10, d=4), removed=rows(a=1, b=2), mark="-7")
    assert (read_table_rows(table), table.version(), table.mark()) == (
        [("a", 10), ("c", 3), ("d", 4)],
        2,
        "-7",
    )
    table.append(rows(b=20))
    assert read_table_rows(table) == [("a", 10), ("b", 20), ("c", 3), ("d", 4)]
    assert collect_sorted_tuples(table.written_since(2), "name") == [("b",)]
    table.replace(rows(z=0))
    assert read_table_rows(table) == [("z", 0)]
    table.replace(rows())
    assert read_table_rows(table) == []
    assert snapshot_df.count() == 3


def test_table_includes_history_until_replaced(spark, tmp_path, rows):
    table = Table(
        spark, str(tmp_path / "table"), LAYOUT, history=lambda: rows(a=1, b=2)
    )
    table.upsert(rows())
    assert read_table_rows(table) == [("a", 1), ("b", 2)]
    table.upsert(rows(b=3))
    assert read_table_rows(table) == [("a", 1), ("b", 3)]
    table.replace(rows(c=4))
    assert read_table_rows(table) == [("c", 4)]


def test_failed_write_leaves_table_unchanged_and_can_be_retried(table, rows):
    table.append(rows(a=1), mark="first")
    with pytest.raises(PySparkException):
        table.replace(
            rows(a=2)
            .repartition(1)
            .withColumn("value", raise_error("name").cast("int")),
            mark="second",
        )
    table.upsert(rows(a=3), mark="third")
    # Simulate a crash after the files are written but before the job commits.
    next(Path(table.path).glob("*third/_SUCCESS")).unlink()
    assert (read_table_rows(table), table.mark()) == ([("a", 1)], "first")
    table.upsert(rows(a=3), mark="third")
    assert read_table_rows(table) == [("a", 3)]


def test_compaction_preserves_rows_and_mark_without_reporting_changes(table, rows):
    table.append(rows(a=1, b=2))
    table.upsert(rows(a=3), mark="kept")
    table.compact()
    assert (read_table_rows(table), table.mark(), table.written_since(2).count()) == (
        [("a", 3), ("b", 2)],
        "kept",
        0,
    )
    assert len(table.obsolete_folders()) == 2
    assert not any(
        folder in file
        for folder in table.obsolete_folders()
        for file in table.read().inputFiles()
    )


def test_table_auto_compacts_when_upserts_exceed_threshold(table, rows):
    for value in range(16):
        table.upsert(rows(a=value))
    assert read_table_rows(table) == [("a", 15)]
    assert len(table.read().inputFiles()) == 1


def test_small_file_compaction_bounds_input_file_count(table, rows):
    file_counts = []
    with patch.object(tables, "_MERGED_AT_ONCE", 3):
        for value in range(12):
            if value == 4:
                table.upsert(rows(n1=-1), removed=rows(n3=3))
                last_processed_version = table.version()
            table.append(
                rows(**{f"n{value}": value, f"m{value}": value}), mark=str(value)
            )
            file_counts.append(len(table.read().inputFiles()))
    assert max(file_counts) <= 4 and table.mark() == "11"
    assert [
        value for name, value in read_table_rows(table) if name in ("n0", "n1", "n3")
    ] == [0, -1]
    assert len(read_table_rows(table)) == 23
    assert {
        value
        for (value,) in collect_sorted_tuples(
            table.written_since(last_processed_version), "value"
        )
    } == set(range(4, 12))
    assert not any(
        folder in file
        for folder in table.obsolete_folders()
        for file in table.read().inputFiles()
    )


def test_date_range_filter_is_inclusive(spark, table):
    timestamps = [
        timestamp_at(microseconds=-1),
        BASE_TIMESTAMP,
        timestamp_at(days=2, microseconds=-1),
        timestamp_at(days=2),
        timestamp_at(days=40),
    ]
    table.append(
        make_dataframe(
            spark,
            LAYOUT.schema,
            [("a", timestamp, index) for index, timestamp in enumerate(timestamps)],
        )
    )
    assert collect_sorted_tuples(
        table.read(DateRanges.between(day(0), day(1))), "value"
    ) == [(1,), (2,)]
    assert collect_sorted_tuples(table.read(DateRanges.between(day(2))), "value") == [
        (3,),
        (4,),
    ]


def test_outlier_date_does_not_widen_scanned_date_ranges():
    assert DateRanges.covering([]).spans == ()
    assert DateRanges.covering([20_001, 0, 20_000, 20_000]).spans == (
        (0, 0),
        (20_000, 20_001),
    )
    sparse_days = [n * n for n in range(40)]
    spans = DateRanges.covering(sparse_days).spans
    assert len(spans) == 8
    assert all(
        any(start <= epoch_day <= end for start, end in spans)
        for epoch_day in sparse_days
    )


def test_warehouse_persists_history_path_and_rejects_mismatch(
    spark, tmp_path, small_sample, warehouse
):
    seeded_warehouse = Warehouse(spark, str(tmp_path / "copy"), small_sample)
    assert (
        Warehouse(spark, seeded_warehouse.path).waqi_readings.read().count()
        == seeded_warehouse.waqi_readings.read().count()
        > 0
    )
    assert Warehouse(spark, seeded_warehouse.path, f"{small_sample}/").exists()
    warehouse.waqi_readings.append(make_waqi_raw(spark, [{}]))
    for path in (seeded_warehouse.path, warehouse.path):
        with pytest.raises(ValueError, match="history"):
            Warehouse(spark, path, "elsewhere")


def test_workspace_uses_configured_checkpoint_dir(spark):
    assert new_workspace(spark).startswith(spark.conf.get(CHECKPOINT_SETTING))


def test_cluster_without_shared_dir_raises():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_dir(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_job_settings_preserve_session_config(spark):
    key = "spark.sql.parquet.outputTimestampType"
    with settings(spark, {key: JOB_SETTINGS[key]}):
        spark.conf.unset(key)
        with apply_job_settings(spark):
            assert spark.conf.get(key) == JOB_SETTINGS[key]
        assert spark.conf.get(key, None) is None
    with settings(spark, {key: "INT96"}), apply_job_settings(spark):
        assert spark.conf.get(key) == "INT96"
