"""Tests for tokenization, the cutting-stock solver and the sequence packing round trip. Texts are synthetic."""

from __future__ import annotations

import os
import zlib
from collections import defaultdict
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import monotonically_increasing_id
from tokenizers import Tokenizer

from hazemill.llm import packing, queries
from hazemill.llm.cutting_stock import solve_cutting_stock
from hazemill.llm.frames import stored
from hazemill.llm.tokens import Encoder, tokenize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_clashing_columns,
)
from tests.support import make_dataframe, collect_dicts, collect_sorted_tuples

AWKWARD = [
    "IT'S e\u0301 \u0301e ΟΔΟΣ İ\u2003x",
    "a<|endoftext|>b <|ENDOFTEXT|>",
    "\u00a0 \u00a0",
    *EDGE_CASE_TEXTS[1:],
]


def get_tokenizer_path(name: str = queries.TOKENIZER_NAME) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def compute_reference_token_ids(
    texts: list[str | None], name: str = queries.TOKENIZER_NAME
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize(
    ("name", "by_word"), [(queries.TOKENIZER_NAME, True), ("byte_bpe_50k.json", False)]
)
def test_encoder_matches_tokenizer_despite_cache_eviction(name, by_word):
    encoder = Encoder(
        Path(get_tokenizer_path(name)).read_text("utf-8"), memo_bytes=2_000
    )
    assert encoder.by_word == by_word
    for texts in (
        [generate_text(1, 300), *AWKWARD],
        [""],
        [generate_text(2, 300, "cc"), generate_text(1, 300)],
        AWKWARD,
    ):
        ids, offsets = encoder.encode(pa.array(texts).cast(pa.binary()))
        assert [
            part.tolist() for part in np.split(ids, offsets[1:-1])
        ] == compute_reference_token_ids(texts, name)


@settings(deadline=None, max_examples=60)
@given(
    st.dictionaries(
        st.integers(1, 60), st.integers(1, 20) | st.integers(1, 10**11), max_size=12
    )
)
def test_plan_satisfies_demand_exactly(histogram):
    lengths, demand = np.array(sorted(histogram.items()), np.int64).reshape(-1, 2).T
    plan = solve_cutting_stock(lengths, demand, 60)
    assert all(0 < pattern @ lengths <= 60 and count > 0 for pattern, count in plan)
    assert np.all(sum(pattern * count for pattern, count in plan) == demand)


def test_column_generation_finds_optimum_missed_by_greedy_packing():
    # Greedy longest-first packing needs 11,000 sequences; patterns 51 + 26 + 23 and 27 + 27 + 23 + 23 need 9,000.
    plan = solve_cutting_stock(
        np.array([23, 26, 27, 51]), np.array([12_000, 6_000, 6_000, 6_000]), 100
    )
    assert sum(count for _, count in plan) == 9_000


@pytest.mark.parametrize(
    "place", [packing.place, partial(packing.place_by_key, key="serial")]
)
def test_packs_every_row_exactly_once(spark, place):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 20_000),
        *(generate_text(seed, 1 + seed) for seed in range(60)),
    ]
    rows = [*enumerate(texts), (3, texts[3]), (None, texts[9])]
    tokens_df = tokenize(
        with_clashing_columns(documents(spark, rows)), get_tokenizer_path(), end_id=1
    )
    tokens_df = stored(tokens_df.withColumn("serial", monotonically_increasing_id()))
    plan = packing.plan_packing(tokens_df, capacity=300)
    sequences = collect_dicts(
        packing.assemble_sequences(
            place(packing.split_documents(tokens_df, plan), plan), plan, pad_id=7
        )
    )

    assert sorted(sequence["sequence_id"] for sequence in sequences) == list(
        range(plan.sequences)
    )
    packed_tokens = []
    for sequence in sequences:
        ids = np.frombuffer(sequence["ids"], "<u4").tolist()
        assert ids[sequence["n_tokens"] :] == [7] * (300 - sequence["n_tokens"])
        for piece in sequence["pieces"]:
            piece_tokens = enumerate(
                ids[piece["offset"] :][: piece["length"]], piece["start"]
            )
            packed_tokens += [(str(piece["doc_id"]), *token) for token in piece_tokens]
    reference_docs = zip(rows, compute_reference_token_ids([text for _, text in rows]))
    assert sorted(packed_tokens) == sorted(
        (str(row[0]), *token)
        for row, ids in reference_docs
        for token in enumerate([*ids, 1])
    )


def test_splits_documents_further_only_if_they_cannot_be_packed_together(spark):
    def pack_documents(length: int) -> tuple[packing.PackingPlan, list[tuple]]:
        rows = [(doc_id, bytes(4 * length), length) for doc_id in range(640)]
        tokens_df = make_dataframe(
            spark, "doc_id long, ids binary, doc_tokens long", rows
        )
        plan = packing.plan_packing(tokens_df, capacity=64)
        return plan, collect_sorted_tuples(
            packing.place(packing.split_documents(tokens_df, plan), plan)
            .groupBy("sequence_id")
            .sum("length")
        )

    for length, split_length in ((32, 64), (34, 32)):
        plan, sequence_lengths = pack_documents(length)
        assert plan.cut == split_length and sequence_lengths == [
            (sequence_id, 64) for sequence_id in range(10 * length)
        ]


def test_pads_sequence_unless_length_is_power_of_two(spark):
    rows = [
        (length, 0, length, 0, length, bytes(4 * length), length)
        for length in (1, 3, 4, 6, 8)
    ]
    schema = "sequence_id long, offset long, doc_id long, start long, length long, ids binary, doc_tokens long"
    pieces_df = make_dataframe(spark, schema, rows)
    sequences_df = packing.assemble_sequences(
        pieces_df, packing.plan_packing(pieces_df, capacity=8)
    )
    assert collect_sorted_tuples(
        sequences_df.selectExpr("n_tokens", "length(ids) div 4")
    ) == [(1, 1), (3, 8), (4, 4), (6, 8), (8, 8)]


def test_handles_empty_input(spark):
    assert (
        packing.place(*queries.tokenize_and_plan(documents(spark, []))).collect() == []
    )


def test_packed_pieces_are_contiguous_and_complete_with_little_padding(spark, sample):
    doc_ids, texts = zip(
        *collect_sorted_tuples(
            queries.read_table(spark, sample, "documents"), "doc_id", "text"
        )
    )
    tokens_by_doc = {
        doc_id: np.array([*token_ids, 1], "<u4")
        for doc_id, token_ids in zip(doc_ids, compute_reference_token_ids(texts))
    }
    pieces = collect_dicts(queries.packed_pieces(spark, sample))
    doc_offsets = defaultdict(int)
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece["start"]):
        token_ids = tokens_by_doc[piece["doc_id"]]
        assert (piece["start"], piece["doc_tokens"]) == (
            doc_offsets[piece["doc_id"]],
            len(token_ids),
        )
        assert piece["ids_crc32"] == zlib.crc32(
            token_ids[piece["start"] :][: piece["length"]]
        )
        doc_offsets[piece["doc_id"]] += piece["length"]
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == sequence_lengths[piece["sequence_id"]]
        sequence_lengths[piece["sequence_id"]] += piece["length"]
    assert doc_offsets == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }
    assert max(sequence_lengths.values()) <= 2048 and sum(
        sequence_lengths.values()
    ) > 0.99 * 2048 * len(sequence_lengths)
