"""Tests for decontamination, checking Wu-Manber search against brute force. Items and documents are synthetic."""

from __future__ import annotations

import numpy as np
import pytest

from hazemill.llm import queries
from hazemill.llm.decontamination import WuManber, find_benchmark_passages
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    run_sql_definition,
    with_clashing_columns,
)
from tests.support import (
    assert_same_rows,
    make_dataframe,
    collect_dicts,
    collect_sorted_tuples,
)

BENCHMARK_SCHEMA = "item_id long, text string"


@pytest.mark.parametrize("length", [1, 2, 5, 6, 10])
def test_wu_manber_matches_brute_force_search(length):
    rng = np.random.default_rng(length)
    words = rng.choice(3, 5_000, p=[0.02, 0.49, 0.49])
    patterns = np.unique(rng.integers(1, 3, (6, length)), axis=0)
    windows = np.lib.stride_tricks.sliding_window_view(words, length)
    expected = np.argwhere((windows[:, None] == patterns).all(axis=2)).tolist()
    assert (
        sorted(
            np.concatenate([*WuManber(patterns).occurrences(words)], axis=1).T.tolist()
        )
        == expected
        != []
    )


def test_shift_table_prunes_most_positions():
    rng = np.random.default_rng(0)
    assert (
        len(
            WuManber(rng.integers(1, 500, (200, 10))).stops(
                rng.integers(0, 500, 100_000)
            )
        )
        < 2_000
    )


@pytest.mark.parametrize("block_bytes", [1 << 20, 90])
def test_hits_are_independent_of_benchmark_block_size(spark, block_bytes):
    passage = "a b c d e f g h i j k l"
    items = [
        (2, passage),
        (2, passage),
        (10, "c d e f g h i j k l m"),
        (3, "Été 42"),
        (None, "zz"),
        (4, None),
        (5, "?!"),
    ]
    # Each case is (document, expected word count, expected hit spans, expected item IDs).
    cases = [
        ((1, "x A-b_c d,e\nf g h I j. y"), 12, [(1, 11)], ["2"]),
        ((2, f"{passage} m Été 42 été 42"), 17, [(0, 15)], ["10", "2", "3"]),
        ((3, "a b c d e"), 5, [], []),
        ((4, "f g h i j zz"), 6, [(5, 6)], []),
        (
            (None, f"{generate_text(1, 30_000)} {passage}"),
            30_012,
            [(30_000, 30_012)],
            ["10", "2"],
        ),
        *(
            ((10 + index, text), n, [], [])
            for index, (text, n) in enumerate(
                zip(EDGE_CASE_TEXTS, [0, 0, 0, 1, 2, 4, 1])
            )
        ),
    ]
    cases.append(cases[0])
    docs_df = with_clashing_columns(
        documents(spark, [case[0] for case in cases])
    ).coalesce(1)
    actual = collect_dicts(
        find_benchmark_passages(
            docs_df,
            make_dataframe(spark, BENCHMARK_SCHEMA, items),
            block_bytes=block_bytes,
        )
    )

    assert len(actual) == len(cases)
    expected = {row[0]: rest for row, *rest in cases}
    for row in actual:
        spans = [(span["start"], span["end"]) for span in row["hit_spans"]]
        assert [row["n_words"], spans, row["item_ids"]] == expected[row["doc_id"]]
        assert (row["n_hit"], row["contaminated"]) == (
            sum(end - start for start, end in spans),
            bool(spans),
        )
        assert row["found"] == "extra"


def test_handles_empty_inputs(spark):
    assert (
        find_benchmark_passages(
            documents(spark, []), make_dataframe(spark, BENCHMARK_SCHEMA, [(1, "a")])
        ).collect()
        == []
    )
    result_df = find_benchmark_passages(
        documents(spark, [(1, "a b")]), make_dataframe(spark, BENCHMARK_SCHEMA, [])
    )
    assert collect_sorted_tuples(result_df, "n_words", "n_hit", "contaminated") == [
        (2, 0, False)
    ]


def test_benchmark_hits_matches_sql_definition(spark, sample):
    assert_same_rows(
        queries.benchmark_hits(spark, sample),
        run_sql_definition(sample, "benchmark_hits"),
    )
