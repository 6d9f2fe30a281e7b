"""Streaming jobs that load the raw tables and the marts. Their input must arrive in ``seq`` order."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from hazemill.operators import openaq
from hazemill.operators.conform import conform_openaq
from hazemill.operators.groups import drop_exact_duplicates, skew_join
from hazemill.operators.merging import OPENAQ_KEY, deduplicate_keep_first
from hazemill.plans.loads import Batch, load_forecasts, load_waqi_readings
from hazemill.plans.publishing import refresh_marts
from hazemill.session import checkpoint, run_concurrently
from hazemill.sources.schemas import (
    BIGINT,
    TIMESTAMP,
    INT,
    POLLUTANT_TYPES,
    POSITION_TYPES,
    TEXT,
    as_double_types,
    schema,
)
from hazemill.sources.tables import TableLayout, Table
from hazemill.sources.warehouse import Warehouse
from hazemill.streaming.batches import start_job

_LISTINGS_LAYOUT = TableLayout(
    schema(
        seq=BIGINT,
        entry_index=INT,
        poll_id=BIGINT,
        location_id=BIGINT,
        station_name=TEXT,
        **as_double_types(POSITION_TYPES),
    ),
    key=("poll_id", "seq", "entry_index"),
)
_MEASUREMENTS_LAYOUT = TableLayout(
    schema(
        seq=BIGINT,
        poll_id=BIGINT,
        location_id=BIGINT,
        **as_double_types(POLLUTANT_TYPES),
        reading_time=TIMESTAMP,
        city=TEXT,
        country_code=TEXT,
        fetched_at=TIMESTAMP,
    ),
    key=("poll_id", "seq"),
)


@dataclass(frozen=True)
class DownstreamOutput:
    """An output that is updated incrementally from the raw tables.

    ``catch_up`` resumes from the output's stored progress marker rather than from a batch, so it is
    idempotent and misses no changes made while disabled. ``prepare`` runs before the stream loads any data.
    """

    catch_up: Callable[[Warehouse], None]
    prepare: Callable[[Warehouse], object] | None = None


MARTS = DownstreamOutput(refresh_marts)


def start_waqi_load(
    warehouse: Warehouse,
    arrivals: DataFrame,
    every: timedelta | None = None,
    outputs: Sequence[DownstreamOutput] = (),
) -> StreamingQuery:
    """Load flat WAQI rows, deduplicating overlapping polls by station and time, and update ``outputs``.

    This is the only stream that writes the raw WAQI readings. Each batch is loaded once, regardless
    of the number of downstream outputs.
    """
    for output in outputs:
        if output.prepare:
            output.prepare(warehouse)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        load_waqi_readings(warehouse, batch_df)
        if outputs:
            run_concurrently(
                warehouse.spark,
                *[partial(output.catch_up, warehouse) for output in outputs],
            )

    return start_job(warehouse, "waqi_load", arrivals, process_batch, every)


def start_forecast_load(
    warehouse: Warehouse, arrivals: DataFrame, every: timedelta | None = None
) -> StreamingQuery:
    """Upsert forecasts by city, day and pollutant as revisions arrive."""
    return start_job(
        warehouse,
        "forecast_load",
        arrivals,
        lambda batch_df, _: load_forecasts(warehouse, batch_df),
        every,
    )


def start_openaq_polls(
    warehouse: Warehouse, responses: DataFrame, every: timedelta | None = None
) -> StreamingQuery:
    """Parse incoming OpenAQ responses and store each reading once its poll has a matching location listing.

    A poll's listings and measurements may arrive in different batches and in either order. Both are
    stored in parsed form, and each batch recomputes the join only for the polls it contains.
    """
    listings_table = warehouse.table("openaq_listings", _LISTINGS_LAYOUT)
    measurements_table = warehouse.table("openaq_measurements", _MEASUREMENTS_LAYOUT)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        min_poll_id, max_poll_id = batch_df.agg(
            F.min("poll_id"), F.max("poll_id")
        ).first()

        def append_and_read_polls(
            table: Table, parse: Callable[[DataFrame], DataFrame]
        ) -> DataFrame:
            if table.mark() != str(batch_id):
                table.append(drop_exact_duplicates(parse(batch_df)), mark=str(batch_id))
            # The range filter is pushed down so Parquet can skip the files of older polls.
            in_range_df = table.read().filter(
                col("poll_id").between(min_poll_id, max_poll_id)
            )
            return skew_join(
                in_range_df,
                batch_df.select("poll_id").distinct(),
                ["poll_id"],
                "left_semi",
            )

        join_inputs = run_concurrently(
            warehouse.spark,
            lambda: append_and_read_polls(
                measurements_table, openaq.useful_measurements
            ),
            lambda: append_and_read_polls(listings_table, openaq.location_listings),
        )
        _upsert_earliest(
            warehouse.openaq_readings,
            checkpoint(conform_openaq(openaq.join_locations(*join_inputs))),
        )

    return start_job(
        warehouse,
        "openaq_polls",
        responses.filter("kind IN ('locations', 'latest')"),
        process_batch,
        every,
    )


def _upsert_earliest(table: Table, conformed_df: DataFrame) -> None:
    """Upsert the reading with the lowest ``seq`` per key, even if a higher one was joined and stored first."""
    batch = Batch.measure(table, conformed_df)
    if not batch.attempted:
        return
    existing_df = batch.stored().selectExpr(*OPENAQ_KEY, "struct(*) AS holder")
    candidates_df = deduplicate_keep_first(batch.rows, OPENAQ_KEY).join(
        existing_df, OPENAQ_KEY, "left"
    )
    changes_df = checkpoint(
        candidates_df.filter("holder IS NULL OR seq < holder.stream_seq")
    )
    upserts_df = batch.numbered(
        changes_df.selectExpr("*", "holder.id", "seq AS stream_seq").drop("holder")
    )
    superseded_df = changes_df.filter("holder IS NOT NULL").select("holder.*")
    if superseded_df.isEmpty():
        table.append(upserts_df, mark=batch.mark())
    else:
        table.upsert(upserts_df, removed=superseded_df, mark=batch.mark())
