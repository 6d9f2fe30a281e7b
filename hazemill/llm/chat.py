"""Format conversations for training with any chat template, and locate each turn in the output.

The template is treated as a black box that maps turns to text. It is applied to successive prefixes of the
conversation, and the text appended at each step is that turn's span. Rendering with two placeholder values
for the turn's text locates the text within the span. If an output doesn't extend the previous one, the
template rewrites history, for example by dropping earlier reasoning. This is flagged, and because earlier
spans are then stale, they are recomputed from the final output.

Offsets are in code points, and ranges are half-open.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import batched, groupby
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, coalesce, col, count, expr, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hazemill.llm.arrays import split_batches
from hazemill.operators.groups import lookup_join
from hazemill.session import checkpoint

_FORMATTED_SCHEMA = """conv_id long, part struct<block: long, number: long>, text string,
    turns array<struct<role: string, start: long, end: long, text_start: long, text_end: long>>,
    loss_spans array<struct<start: long, end: long>>, rewrites_history boolean"""


class Turn(NamedTuple):
    """One message of a conversation."""

    role: str
    text: str


class Span(NamedTuple):
    """Offsets of a turn and of its text in the rendered output."""

    start: int
    end: int
    text_start: int
    text_end: int


Render = Callable[[Sequence[Turn]], str]
Rows = Iterator[dict[str, Any]]


@dataclass(frozen=True)
class Template:
    """A chat template. ``escape`` escapes control tokens in each turn, then ``render`` formats the turns as text."""

    render: Render
    escape: Callable[[Turn], Turn]


def format_conversations(
    turns_df: DataFrame,
    template: Template,
    loss_roles: Collection[str] = ("assistant",),
    max_turns: int = 512,
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.

    Returns ``conv_id``, ``part``, ``text``, the spans of its ``turns``, ``loss_spans`` (the text spans of
    ``loss_roles``), ``rewrites_history`` and ``whole``. A conversation of up to ``max_turns`` rows is rendered
    as one whole part. A longer one is partitioned across tasks by ranges of ``turn`` and rendered as
    consecutive parts of at most that size, ordered by ``part``. No turns are dropped.

    Null roles and texts become empty strings, null turn numbers sort last, and null ids form one conversation.
    Duplicate rows are kept as separate turns. Rows with the same turn number are ordered by role, then text.
    """
    normalized_df = turns_df.select(
        col("conv_id").cast("long").alias("conv_id"),
        col("turn").cast("long").alias("turn"),
        *[coalesce(name, lit("")).alias(name) for name in Turn._fields],
    )
    turn_aggs = [
        count("*").alias("n"),
        F.min("turn").alias("low"),
        F.max("turn").alias("high"),
    ]
    long_conv_stats_df = checkpoint(
        normalized_df.groupBy("conv_id").agg(*turn_aggs).filter(col("n") > max_turns)
    )
    block = expr(
        f"coalesce(floor((double(turn) - low) / (double(high) - low + 1) * ceil(n / {max_turns})), n)"
    )

    def format_part(
        conv_id: int, part: tuple[int, int], raw_turns: Sequence[Turn]
    ) -> tuple:
        text, spans, rewrites_history = locate_turns(
            template.render, [template.escape(turn) for turn in raw_turns]
        )
        turn_spans = [(turn.role, *span) for turn, span in zip(raw_turns, spans)]
        loss_spans = [
            (span.text_start, span.text_end)
            for turn, span in zip(raw_turns, spans)
            if turn.role in loss_roles
        ]
        return conv_id, part, text, turn_spans, loss_spans, rewrites_history

    def format_partition(sorted_rows: Rows) -> Iterator[tuple]:
        for (conv_id, block), block_rows in groupby(
            sorted_rows, lambda row: (row["conv_id"], row["block"])
        ):
            for part_number, part_rows in enumerate(batched(block_rows, max_turns)):
                yield format_part(
                    conv_id,
                    (block, part_number),
                    [Turn(row["role"], row["text"]) for row in part_rows],
                )

    def format_blocks(df: DataFrame, whole: bool) -> DataFrame:
        sort_keys = ["conv_id", "block", asc_nulls_last("turn"), "role", "text"]
        sorted_df = df.repartition("conv_id", "block").sortWithinPartitions(sort_keys)
        parts_df = map_rows(
            sorted_df.select("conv_id", "block", "role", "text"),
            format_partition,
            _FORMATTED_SCHEMA,
        )
        return parts_df.withColumn("whole", lit(whole))

    short_convs_df = lookup_join(
        normalized_df, long_conv_stats_df, ["conv_id"], "left_anti"
    ).withColumn("block", lit(0))
    long_convs_df = lookup_join(
        normalized_df, long_conv_stats_df, ["conv_id"]
    ).withColumn("block", block)
    return format_blocks(short_convs_df, whole=True).unionByName(
        format_blocks(long_convs_df, whole=False)
    )


def locate_turns(render: Render, turns: Sequence[Turn]) -> tuple[str, list[Span], bool]:
    """Return the rendered text, the contiguous turn spans that cover it, and whether ``render`` rewrote history."""
    text, spans = "", []
    for index in range(len(turns)):
        prefix = turns[: index + 1]
        prev_text, text = text, render(prefix)
        if not text.startswith(prev_text):
            return *_locate_in_final(render, turns), True
        spans.append(
            Span(
                len(prev_text),
                len(text),
                *_find_text_span(render, prefix, index, text, len(prev_text)),
            )
        )
    return text, spans, False


def map_rows(
    df: DataFrame, func: Callable[[Rows], Iterable[tuple]], schema: str
) -> DataFrame:
    """Stream each partition's rows through ``func`` in small batches. ``df`` must have a ``text`` column."""
    row_type = pa.struct(to_arrow_schema(StructType.fromDDL(schema)))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results = func(
            row for batch in split_batches(batches, "text") for row in batch.to_pylist()
        )
        for chunk in batched(results, 64):
            yield pa.RecordBatch.from_struct_array(pa.array(chunk, row_type))

    return df.mapInArrow(process_partition, schema)


def _locate_in_final(render: Render, turns: Sequence[Turn]) -> tuple[str, list[Span]]:
    """Compute spans from the final output only. Each span ends with its turn's text; the last extends to the end."""
    text, spans, start = render(turns), [], 0
    for index in range(len(turns)):
        text_start, text_end = _find_text_span(render, turns, index, text, start)
        spans.append(
            Span(
                start,
                text_end if index + 1 < len(turns) else len(text),
                text_start,
                text_end,
            )
        )
        start = text_end
    return text, spans


def _find_text_span(
    render: Render, turns: Sequence[Turn], index: int, text: str, start: int
) -> tuple[int, int]:
    """Find the range of ``text``, from ``start`` on, that depends on a turn's text; empty if the template drops it."""
    first, second = (
        render([*turns[:index], Turn(turns[index].role, probe), *turns[index + 1 :]])
        for probe in "01"
    )
    if first == second:
        return start, start
    prefix_length = _common_prefix_length(first, second)
    suffix_length = _common_prefix_length(
        first[prefix_length:][::-1], second[prefix_length:][::-1]
    )
    text_start = min(max(prefix_length, start), len(text))
    return text_start, max(text_start, len(text) - suffix_length)


def _common_prefix_length(first: str, second: str) -> int:
    """Find the length of the common prefix using binary search."""
    low, high = 0, min(len(first), len(second))
    while low < high:
        mid = (low + high + 1) // 2
        low, high = (
            (mid, high) if first.startswith(second[low:mid], low) else (low, mid - 1)
        )
    return low
