"""Compute a batch's changes to the raw tables: reading inserts and forecast upserts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    expr,
    lit,
    map_concat,
    map_filter,
    max_by,
    min_by,
    pmod,
    row_number,
    struct,
    try_element_at,
    xxhash64,
)

from hazemill.operators.groups import first_per_key
from hazemill.sources.schemas import FORECAST_TYPES

WAQI_KEY = ["station_id", "reading_time"]
OPENAQ_KEY = ["location_id", "reading_time"]
FORECAST_KEY = ["city", "forecast_day", "pollutant"]

# Number of hash buckets used for row numbering, which limits how much data a single task sorts.
_ID_BUCKETS = 1 << 16


def deduplicate_keep_first(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Keep the first row per key by ``seq``, dropping revisions and redeliveries regardless of their values."""
    return first_per_key(df, key, "seq")


def find_new_readings(
    incoming: DataFrame, existing: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the first incoming row for each key that is not in ``existing``."""
    return deduplicate_keep_first(incoming, key).join(
        existing.select(*key), list(key), "left_anti"
    )


def build_forecast_upserts(
    revisions: DataFrame, existing: DataFrame, channel: str
) -> DataFrame:
    """Return the forecast rows to upsert from ``revisions``; ``id`` is null for inserts.

    Values are last-write-wins, including nulls, while the id and coordinates come from the first write.
    ``seq`` only orders writes within one ``channel``. Each row stores a high-water mark per
    channel, so a redelivered old revision never overwrites a newer one.
    """
    order = (
        struct("seq", "entry_index")
        if "entry_index" in revisions.columns
        else col("seq")
    )
    net_changes = revisions.groupBy(FORECAST_KEY).agg(
        min_by(expr("struct(bigint(NULL) AS id, latitude, longitude)"), order).alias(
            "earliest"
        ),
        max_by(struct(*FORECAST_TYPES, "fetched_at"), order).alias("latest"),
        F.max("seq").alias("seq"),
    )
    existing_state = existing.selectExpr(
        *FORECAST_KEY, "struct(id, latitude, longitude) AS kept", "applied_seq"
    )
    last_applied_seq = try_element_at("applied_seq", lit(channel))
    new_seq = create_map(lit(channel), "seq")
    other_seqs = map_filter("applied_seq", lambda name, _: name != channel)
    return (
        net_changes.join(existing_state, FORECAST_KEY, "left")
        .filter(last_applied_seq.isNull() | (col("seq") > last_applied_seq))
        .withColumn("kept", coalesce("kept", "earliest"))
        .select(
            *FORECAST_KEY,
            "kept.*",
            "latest.*",
            coalesce(map_concat(other_seqs, new_seq), new_seq).alias("applied_seq"),
        )
    )


def assign_ids(df: DataFrame, key: Sequence[str], max_existing_id: int) -> DataFrame:
    """Assign a unique ``id`` above ``max_existing_id`` to rows that lack one, without a global sort.

    Rows are hashed into buckets, and ids are interleaved across buckets. Ids depend only on the set of
    keys, so they are deterministic across task retries.
    """
    bucket = pmod(xxhash64(*key), _ID_BUCKETS)
    index_in_bucket = (
        row_number().over(Window.partitionBy(bucket).orderBy(*key)).cast("bigint") - 1
    )
    new_id = index_in_bucket * _ID_BUCKETS + bucket + (max_existing_id + 1)
    return df.withColumn("id", coalesce("id", new_id) if "id" in df.columns else new_id)
