"""Lossless reads and writes of Parquet, CSV and JSON Lines with an explicit schema."""

from __future__ import annotations

import secrets

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hazemill.session import apply_job_settings
from hazemill.sources.schemas import INPUT_SCHEMAS

# Microsecond precision with an explicit offset: Spark's default keeps milliseconds only.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX"

# RFC 4180: quotes are escaped by doubling and a backslash is a literal character. Null is an empty
# field, and an empty string is a pair of quotes.
_CSV = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_WRITE_OPTIONS = {
    "csv": _CSV | {"timestampFormat": TIMESTAMP_FORMAT},
    "json": {"timestampFormat": TIMESTAMP_FORMAT},
    "parquet": {},
}
_READ_OPTIONS = {
    # The reader converts any string equal to ``nullValue`` to null, quoted or not. A random sentinel
    # that won't occur in the data preserves all strings; empty fields still read as null.
    "csv": _CSV
    | {
        "multiLine": "true",
        "nullValue": secrets.token_hex(),
        "enforceSchema": "false",
        "mode": "FAILFAST",
    },
    "json": {"mode": "FAILFAST"},
    "parquet": {},
}

# Gzip files are not splittable, so cap the number of rows per file.
_GZIP = {"compression": "gzip", "maxRecordsPerFile": "250000"}
_COMPRESSION_OPTIONS = {"csv": _GZIP, "json": _GZIP, "parquet": {"compression": "zstd"}}

FILE_FORMATS = tuple(_READ_OPTIONS)


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the input table ``<data_dir>/<table_name>.parquet``, a file or directory, with its declared schema."""
    return read_files(
        spark, f"{data_dir}/{table_name}.parquet", INPUT_SCHEMAS[table_name]
    )


def read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landed provider responses from ``data_dir``."""
    return read_input(spark, data_dir, "provider_responses")


def stream_files(spark: SparkSession, source_dir: str, schema: StructType) -> DataFrame:
    """Stream the Parquet files that arrive in ``source_dir``, regardless of modification time.

    By default Spark silently ignores a file that is a week older than the newest one it has seen,
    which would drop a restored backlog.
    """
    return (
        spark.readStream.schema(schema)
        .option("maxFileAge", f"{10_000 * 366}d")
        .parquet(source_dir)
    )


def read_files(
    spark: SparkSession, path: str, schema: StructType, file_format: str = "parquet"
) -> DataFrame:
    """Read a file or directory, failing on records that don't match ``schema`` instead of returning nulls.

    CSV fields may contain line breaks, so each CSV file is read by one task: split large tables into many files.
    """
    return spark.read.load(
        path, format=file_format, schema=schema, **_READ_OPTIONS[file_format]
    )


def write_files(
    rows: DataFrame, path: str, file_format: str = "parquet", *, compress: bool = False
) -> None:
    """Write a new directory that round-trips through ``read_files``. Fails if ``path`` already exists.

    Uncompressed text is many times larger than a stored table. With ``compress``, text uses gzip and Parquet zstd.
    """
    options = _WRITE_OPTIONS[file_format] | (
        _COMPRESSION_OPTIONS[file_format] if compress else {}
    )
    with apply_job_settings(rows.sparkSession):
        rows.write.save(path, format=file_format, **options)


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame with ``schema`` that the optimizer recognizes as an empty relation."""
    null_columns = [
        f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
        for field in schema
    ]
    return spark.range(0).selectExpr(*null_columns).limit(0)


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``, supporting any storage Spark can write to."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, independent of the default file system and working directory."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()
