"""Run a function on every micro-batch of a stream, and replay a stored table through a streaming job."""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from hazemill.session import apply_job_settings, new_workspace
from hazemill.sources.files import stream_files
from hazemill.sources.warehouse import Warehouse

StreamingJob = Callable[[Warehouse, DataFrame], StreamingQuery]


def start_job(
    warehouse: Warehouse,
    name: str,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], object],
    every: timedelta | None = None,
) -> StreamingQuery:
    """Call ``process_batch`` with each micro-batch and its ID, checkpointing in the warehouse under ``name``."""
    trigger = (
        {"processingTime": f"{every.total_seconds()} seconds"}
        if every
        else {"availableNow": True}
    )
    writer = stream_df.writeStream.foreachBatch(process_batch).trigger(**trigger)
    with apply_job_settings(stream_df.sparkSession):
        return writer.start(checkpointLocation=f"{warehouse.path}/_streams/{name}")


def replay(
    job: StreamingJob,
    warehouse: Warehouse,
    df: DataFrame,
    order_column: str,
    num_batches: int = 3,
) -> None:
    """Backfill a new warehouse by replaying ``df`` through ``job``, ordered by the integer ``order_column``.

    Rows are written to a landing directory in equal-width ranges of that column. The job is started
    after each write and resumes from its checkpoint, exactly as in a scheduled run.
    """
    spark = df.sparkSession
    landing_dir = new_workspace(spark)
    for batch_df in split_into_ranges(df, order_column, num_batches):
        batch_df.write.mode("append").parquet(landing_dir)
        job(warehouse, stream_files(spark, landing_dir, df.schema)).awaitTermination()


def split_into_ranges(
    df: DataFrame, order_column: str, num_ranges: int
) -> list[DataFrame]:
    """Split ``df`` into at most ``num_ranges`` equal-width, ascending ranges of an integer column."""
    min_value, max_value = df.agg(F.min(order_column), F.max(order_column)).first()
    if min_value is None:
        return []
    bounds = sorted(
        {
            min_value + (max_value + 1 - min_value) * i // num_ranges
            for i in range(num_ranges + 1)
        }
    )
    return [
        df.filter(col(order_column).between(start, stop - 1))
        for start, stop in pairwise(bounds)
    ]
