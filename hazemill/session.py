"""Spark session setup, shared scratch space and execution helpers."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

JOB_SETTINGS = {
    # Spark's default INT96 timestamps have no Parquet statistics, which prevents data skipping on time filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Return the active session or create one with this library's defaults. Any classic (non-Connect) session works."""
    if active_session := SparkSession.getActiveSession():
        return active_session
    defaults = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.session.timeZone": "UTC",
        # Recording the Python call site of every column expression triples the time to build a plan.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        # One run generates more classes than the default 100-entry codegen cache holds.
        "spark.sql.codegen.cache.maxEntries": "2000",
        # Without cleanup, a stream would accumulate DataFrame checkpoints from every micro-batch.
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }
    builder = SparkSession.builder.appName("hazemill").config(
        map=defaults | JOB_SETTINGS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def session_settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def apply_job_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that temporarily applies any ``JOB_SETTINGS`` not already set on the session."""
    missing_settings = {
        key: value
        for key, value in JOB_SETTINGS.items()
        if spark.conf.get(key, None) is None
    }
    return session_settings(spark, missing_settings)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as configured by ``spark.checkpoint.dir``.

    A local session without that setting falls back to a temporary directory, removed on process exit.
    On a cluster a missing setting is an error, because local files would not survive the loss of a node.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if configured_dir:
        return configured_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    temp_dir = tempfile.mkdtemp(prefix="hazemill-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def new_workspace(spark: SparkSession) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/hazemill-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so that it survives executor loss."""
    spark = df.sparkSession
    shared_dir = get_shared_dir(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_dir)
    return df.checkpoint()


def written(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as Parquet in the shared directory and read it back.

    Unlike a checkpoint, the result is compressed and columnar, and gives the optimizer accurate size statistics.
    """
    spark = df.sparkSession
    path = new_workspace(spark)
    df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent Spark jobs concurrently and return their results in submission order."""
    make_inheritable = inheritable_thread_target(spark)
    with apply_job_settings(spark), ThreadPoolExecutor(len(jobs)) as pool:
        futures = [pool.submit(make_inheritable(job)) for job in jobs]
        return [future.result() for future in futures]
