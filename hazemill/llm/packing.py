"""Packs tokenized documents into training sequences with little padding.

Documents are split into full-length sequences and one remainder. Spark counts the pieces by length,
``cutting_stock`` turns that histogram into patterns, and each piece is assigned to a sequence by its rank among
pieces of the same length. Only the histogram and the patterns, both bounded by the sequence length, are collected.

    tokens = stored(tokenize(docs, tokenizer_path, end_id))
    plan = plan_packing(tokens, 2048)
    sequences = assemble_sequences(place(split_documents(tokens, plan), plan), plan, pad_id)
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    desc,
    explode,
    expr,
    lit,
    pmod,
    row_number,
    rpad,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from hazemill.llm.cutting_stock import solve_cutting_stock
from hazemill.llm.frames import unwrap_rows, wrap_rows
from hazemill.llm.tokens import ID_BYTES

# Lengths are rounded up to this many significant bits for planning. That wastes 0.3% on average, 0.8% at most.
_LENGTH_BITS = 8
# Pieces are ranked in about this many equal-sized hash buckets (cells), to avoid skew when many share a length.
_CELLS = 1 << 16
_MIN_CELL_PIECES = 64
_SLOT_COLUMNS = ["size", "first_rank", "end_rank", "first_sequence", "sequences"]


@dataclass(frozen=True)
class PackingPlan:
    """Assignment of pieces to sequences for one table of tokenized documents."""

    capacity: int
    # Remainders are split into pieces of at most this length.
    cut: int
    # Number of pieces of each reserved size from 0 to the capacity.
    demand: np.ndarray
    # Each row assigns a rank range of the pieces with reserved ``size`` round-robin to a range of sequences.
    slots: pa.Table
    sequences: int


def plan_packing(
    tokens: DataFrame, capacity: int = 2048, max_padding: float = 0.01
) -> PackingPlan:
    """Build a packing plan for the output of ``tokens.tokenize``.

    Documents are split as little as possible. Remainders are split further only if they cannot be packed
    within ``max_padding``, for example when most are just over half a sequence long.
    """
    by_remainder = tokens.groupBy(col("doc_tokens") % capacity)
    counts = by_remainder.agg(F.count("*"), expr(f"sum(doc_tokens div {capacity})"))
    remainders, doc_counts, full_piece_counts = (
        np.array(counts.collect(), np.int64).reshape(-1, 3).T
    )
    reserved_sizes = _compute_reserved_sizes(capacity)
    split_length = capacity
    while True:
        demand = np.zeros(capacity + 1, np.int64)
        np.add.at(demand, reserved_sizes[remainders % split_length], doc_counts)
        demand[reserved_sizes[split_length]] += doc_counts @ (
            remainders // split_length
        )
        demand[capacity] += full_piece_counts.sum()
        demand[0] = 0

        sizes = np.flatnonzero(demand)
        patterns = solve_cutting_stock(sizes, demand[sizes], capacity)
        n_sequences = sum(count for _, count in patterns)
        if (
            split_length == 1
            or (n_sequences - 1) * capacity * (1 - max_padding) <= sizes @ demand[sizes]
        ):
            return PackingPlan(
                capacity,
                split_length,
                demand,
                _build_slot_table(sizes, patterns),
                n_sequences,
            )
        split_length //= 2


def split_documents(tokens: DataFrame, plan: PackingPlan) -> DataFrame:
    """Explode ``tokens`` into one row per piece, with its ``start`` in the document, ``length`` and slice of ``ids``."""
    remainder_start = f"(doc_tokens - doc_tokens % {plan.capacity})"
    starts = f"array_union(sequence(0L, {remainder_start}, {plan.capacity}L), sequence({remainder_start}, doc_tokens, {plan.cut}L))"
    length = f"least(doc_tokens - start, if(start < {remainder_start}, {plan.capacity}, {plan.cut}))"
    ids = f"substring(ids, int({ID_BYTES} * start + 1), int({ID_BYTES} * {length}))"
    pieces = tokens.withColumn("start", explode(expr(starts))).filter(
        "start < doc_tokens"
    )
    return pieces.withColumns({"length": expr(length), "ids": expr(ids)})


def place(pieces: DataFrame, plan: PackingPlan) -> DataFrame:
    """Assign each piece from ``split_documents`` a ``sequence_id`` and an ``offset`` in it, contiguous from 0.

    Only ``doc_id``, ``start`` and ``length`` are required. Other columns pass through two shuffles, so drop
    ``ids`` first or use ``place_by_key``. Every row gets a unique position, even with a null or duplicate id.
    """
    spark = pieces.sparkSession
    sizes = _compute_reserved_sizes(plan.capacity)
    n_cells = 1 + plan.demand[sizes] // max(
        _MIN_CELL_PIECES, plan.demand.sum() // _CELLS
    )
    size_classes = spark.createDataFrame(
        pa.table({"length": np.arange(len(sizes)), "size": sizes, "cells": n_cells})
    )

    # The size class, cell and slot tables are bounded by constants and the capacity, so all three can be broadcast.
    df = wrap_rows(pieces, col("length"), xxhash64("doc_id", "start").alias("lot"))
    df = df.join(broadcast(size_classes), "length").withColumn(
        "cell", pmod("lot", "cells")
    )
    rank_offset = F.sum("count").over(Window.partitionBy("size").orderBy("cell")) - col(
        "count"
    )
    cell_starts = (
        df.groupBy("size", "cell")
        .count()
        .select("size", "cell", rank_offset.alias("before"))
    )
    rank_in_cell = row_number().over(
        Window.partitionBy("size", "cell").orderBy("lot", "length")
    )
    ranked = df.join(broadcast(cell_starts), ["size", "cell"]).withColumn(
        "rank", col("before") + rank_in_cell - 1
    )

    assigned = ranked.join(broadcast(spark.createDataFrame(plan.slots)), "size")
    assigned = assigned.filter("rank >= first_rank AND rank < end_rank")
    assigned = assigned.withColumn(
        "sequence_id", expr("first_sequence + (rank - first_rank) % sequences")
    )
    end_offset = F.sum("length").over(
        Window.partitionBy("sequence_id").orderBy(desc("size"), "rank")
    )
    return unwrap_rows(
        assigned, sequence_id=col("sequence_id"), offset=end_offset - col("length")
    )


def place_by_key(pieces: DataFrame, plan: PackingPlan, key: str) -> DataFrame:
    """Assign positions like ``place``, given a non-null ``key`` column that uniquely identifies each document.

    The layout is computed from lengths alone and joined back, so the ``ids`` are shuffled once and never sorted.
    """
    piece_metadata = pieces.select(*dict.fromkeys([key, "doc_id", "start", "length"]))
    layout = place(piece_metadata, plan).select(key, "start", "sequence_id", "offset")
    payload = pieces.drop("sequence_id", "offset")
    return payload.join(layout.hint("shuffle_hash"), [key, "start"])


def assemble_sequences(
    placed_pieces: DataFrame, plan: PackingPlan, pad_id: int = 0
) -> DataFrame:
    """Aggregate pieces into one row per sequence, with ``sequence_id``, ``ids``, ``n_tokens`` and ``pieces``.

    ``ids`` are padded to the capacity, unless the token count is a power of two, which can be batched as is.
    """
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "start", "length", "ids"))
    ).alias("parts")
    padding = lit(pad_id.to_bytes(ID_BYTES, "little"))
    concatenated_ids = aggregate(
        "parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    padded_size = expr(
        f"int({ID_BYTES} * if(bit_count(n_tokens) = 1, n_tokens, {plan.capacity}))"
    )
    return (
        placed_pieces.groupBy("sequence_id")
        .agg(sorted_pieces, F.sum("length").alias("n_tokens"))
        .select(
            "sequence_id",
            rpad(concatenated_ids, padded_size, padding).alias("ids"),
            "n_tokens",
            transform("parts", lambda piece: piece.dropFields("ids")).alias("pieces"),
        )
    )


def _compute_reserved_sizes(capacity: int) -> np.ndarray:
    """Return the number of tokens reserved for a piece of each length from 0 to ``capacity``."""
    steps = np.array(
        [
            1 << max(0, length.bit_length() - _LENGTH_BITS)
            for length in range(capacity + 1)
        ]
    )
    return np.minimum(-(-np.arange(capacity + 1) // steps) * steps, capacity)


def _build_slot_table(
    sizes: np.ndarray, patterns: list[tuple[np.ndarray, int]]
) -> pa.Table:
    rows, first_ranks, first_sequence = [], np.zeros(len(sizes), np.int64), 0
    for pattern, count in patterns:
        end_ranks = first_ranks + pattern * count
        rows += [
            (sizes[i], first_ranks[i], end_ranks[i], first_sequence, count)
            for i in np.flatnonzero(pattern)
        ]
        first_ranks, first_sequence = end_ranks, first_sequence + count
    return pa.table(
        list(np.array(rows, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T), _SLOT_COLUMNS
    )
