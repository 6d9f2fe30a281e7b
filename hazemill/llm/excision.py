"""Removes repeated windows from the documents that contain them."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from hazemill.llm.arrays import (
    binary_array,
    merge_spans,
    lengths_to_offsets,
    split_batches,
    spread,
    text_as_bytes,
)
from hazemill.llm.frames import KEY, key_columns, wrap_rows
from hazemill.llm.segments import UnitSequence
from hazemill.operators.groups import skew_join

_REMOVAL_SCHEMA = "kept binary, n_units long, n_removed long, spans array<struct<start: long, end: long>>"


def remove_repeated_windows(
    docs: DataFrame, repeats: DataFrame, unit_type: type[UnitSequence], width: int
) -> DataFrame:
    """Return each wrapped document with a ``cut`` struct: the result of removing the windows in ``repeats``.

    ``repeats`` comes from ``segments.find_repeated_windows``. Counts and spans are in units of ``unit_type``.
    """

    def remove_windows(texts: pa.Array, runs: pa.Array) -> pa.Array:
        batches = split_batches(
            [pa.record_batch({"text": texts, "runs": runs})], "text"
        )
        return pa.concat_arrays(
            [_cut(unit_type(batch["text"]), batch["runs"], width) for batch in batches]
        )

    removal_udf = arrow_udf(remove_windows, _REMOVAL_SCHEMA).asNondeterministic()
    joined = skew_join(wrap_rows(docs, *key_columns()), repeats, KEY, "left")
    return joined.select(
        "row", removal_udf(text_as_bytes(col("row.text")), "runs").alias("cut")
    )


def _cut(units: UnitSequence, runs: pa.ListArray, width: int) -> pa.StructArray:
    text_index = np.repeat(
        np.arange(len(runs)), runs.value_lengths().fill_null(0).to_numpy()
    )
    start, n_windows = (field.to_numpy() for field in runs.flatten().flatten())
    start, end = merge_spans(
        (text_index << 32) + start, (text_index << 32) + start + n_windows + width - 1
    )
    text_index = start >> 32
    start = start & 0xFFFFFFFF
    end = end & 0xFFFFFFFF
    span_offsets = np.searchsorted(text_index, np.arange(len(runs) + 1))

    # Removing a span also removes any trailing separator, up to the next unit of the same text.
    first_byte = units.byte_positions(units.offsets[text_index] + start)
    byte_counts = (
        np.minimum(
            units.byte_positions(units.offsets[text_index] + end),
            units.byte_offsets[text_index + 1],
        )
        - first_byte
    )
    retained_bytes = np.delete(units.data, spread(first_byte, byte_counts))
    fields = {
        "kept": binary_array(
            retained_bytes,
            units.byte_offsets - lengths_to_offsets(byte_counts)[span_offsets],
        ),
        "n_units": np.diff(units.offsets),
        "n_removed": np.diff(lengths_to_offsets(end - start)[span_offsets]),
        "spans": pa.ListArray.from_arrays(
            span_offsets, pa.StructArray.from_arrays([start, end], ["start", "end"])
        ),
    }
    return pa.record_batch(fields).to_struct_array()
