"""DataFrame helpers shared by the operators: document keys and materialised intermediate results."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct

from hazemill.session import session_settings, written

# Composite key that identifies documents even with null or duplicate ids. Rows with equal keys are one document.
KEY = ["id", "version"]
# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def key_columns() -> list[Column]:
    """Derive the ``KEY`` columns from ``doc_id`` and ``text``. Null ids sort last; ``version`` is a hash of the text."""
    return [
        coalesce(col("doc_id").cast("long"), lit(2**63 - 1)).alias("id"),
        F.hash("text").alias("version"),
    ]


def wrap_rows(rows: DataFrame, *temp_columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions with temporary columns."""
    return rows.select(struct("*").alias("row"), *temp_columns)


def unwrap_rows(rows: DataFrame, **result_columns: Column) -> DataFrame:
    """Restore the input columns from ``row`` and add ``result_columns``, replacing columns of the same names."""
    input_columns = {
        name.lower(): col("row")[name].alias(name)
        for name in rows.schema["row"].dataType.names
    }
    return rows.select(
        *(
            input_columns
            | {name: value.alias(name) for name, value in result_columns.items()}
        ).values()
    )


def stored(rows: DataFrame) -> DataFrame:
    """Materialise ``rows`` as a table in the shared directory, so that the result survives executor loss.

    Upstream shuffle files are cleaned up immediately, so a multi-step job only needs disk space for one step.
    """
    with session_settings(
        rows.sparkSession,
        {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"},
    ):
        return written(rows)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames with the same columns, matching columns by name."""
    return reduce(DataFrame.unionByName, dfs)
