"""Skew-tolerant helpers for deduplication, top-N selection and joins."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import broadcast, col, max_by, min_by, row_number, struct

from hazemill.functions import ColumnOrName
from hazemill.session import checkpoint

# Maximum number of rows from one group to sort in a single task.
MAX_GROUP_ROWS = 250_000
# Maximum number of keys to broadcast.
MAX_BROADCAST_ROWS = 1_000_000


def drop_exact_duplicates(df: DataFrame) -> DataFrame:
    """Deduplicate redelivered rows. Duplicates match on every column, so they are combined before the shuffle."""
    return df.distinct()


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: ColumnOrName
) -> DataFrame:
    """Return the row with the lowest ``order_by`` for each key. Each task shuffles one candidate per key."""
    return _select_per_key(df, keys, min_by, order_by)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: ColumnOrName
) -> DataFrame:
    """Return the row with the highest ``order_by`` for each key. Each task shuffles one candidate per key."""
    return _select_per_key(df, keys, max_by, order_by)


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    limit: int = 1,
    rank: str | None = None,
) -> DataFrame:
    """Return the first ``limit`` rows per key, with a 1-based row number in the column ``rank`` if given.

    Spark applies a limit on ``row_number`` both before and after the shuffle, so large groups
    are pruned map-side.
    """
    rank_col = rank or "_position"
    ranked = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    top = ranked.filter(col(rank_col) <= limit)
    return top if rank else top.drop(rank_col)


def top_overall(
    df: DataFrame, order_by: Sequence[ColumnOrName], limit: int, rank: str
) -> DataFrame:
    """Return the first ``limit`` rows with a leading 1-based rank column. Only those rows go to a single task."""
    return (
        df.orderBy(*order_by)
        .limit(limit)
        .select(row_number().over(Window.orderBy(*order_by)).alias(rank), "*")
    )


def skew_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe equi-join in which Spark can always split a hot key of ``df``.

    Adaptive query execution splits a skewed join only if both sides come directly from a shuffle. A lookup
    that was just grouped or joined on the same keys needs no shuffle, so a plain join would send the
    whole hot key to one task. Packing the join keys into a struct forces that shuffle, at the
    cost of shuffling the lookup again.
    """
    join_key = struct(*keys)
    keyed_lookup = lookup.select(
        join_key.alias("_keys"), *[name for name in lookup.columns if name not in keys]
    )
    return df.join(keyed_lookup, join_key == col("_keys"), how).drop("_keys")


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    max_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Run ``skew_join``, broadcasting a narrow ``lookup`` of at most ``max_rows`` rows to avoid shuffling ``df``.

    Counting the lookup triggers a job, so it should be stored or checkpointed.
    """
    return skew_join(
        df, broadcast(lookup) if lookup.count() <= max_rows else lookup, keys, how
    )


def split_skewed_groups(
    df: DataFrame, keys: Sequence[str], capacity: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into groups of at most ``capacity`` rows and larger groups (``None`` if there are none).

    This costs one pass over the key columns, and lets normal-sized groups skip skew handling.
    """
    skewed_keys = checkpoint(
        df.groupBy(*keys).count().filter(col("count") > capacity).drop("count")
    )
    skewed_count = skewed_keys.count()
    if skewed_count == 0:
        return df, None
    if skewed_count <= MAX_BROADCAST_ROWS:
        skewed_keys = broadcast(skewed_keys)
    return df.join(skewed_keys, list(keys), "left_anti"), df.join(
        skewed_keys, list(keys), "left_semi"
    )


def _select_per_key(
    df: DataFrame,
    keys: Sequence[str],
    agg_fn: Callable[..., Column],
    order_by: ColumnOrName,
) -> DataFrame:
    columns = df.columns
    selected_row = agg_fn(
        struct(*[name for name in columns if name not in keys]), order_by
    ).alias("_row")
    return (
        df.groupBy(*keys)
        .agg(selected_row)
        .selectExpr(*[name if name in keys else f"_row.{name}" for name in columns])
    )
