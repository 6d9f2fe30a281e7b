"""Tests for the corpus pipeline, with each stage run on the previous stage's output. Documents are synthetic."""

from __future__ import annotations

from unittest.mock import patch

import corpus_pipeline
from hazemill.llm.frames import stored
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_clashing_columns,
)
from tests.support import make_dataframe, collect_sorted_tuples

ITEM = generate_text(900, 14)
PASSAGE = generate_text(901, 60)


def write_inputs(spark, data_dir, docs_df) -> str:
    docs_df.write.parquet(str(data_dir / "documents.parquet"))
    make_dataframe(spark, "item_id long, text string", [(1, ITEM)]).write.parquet(
        str(data_dir / "benchmark.parquet")
    )
    return str(data_dir)


def test_each_stage_removes_targeted_content_and_preserves_clean_documents(
    spark, tmp_path
):
    clean = {seed: generate_text(seed, 100 + seed) for seed in range(40)} | {
        None: generate_text(40, 20_000)
    }
    clean[41] = f"{generate_text(41, 200)}\n{PASSAGE}"
    low_quality = dict(
        enumerate([*EDGE_CASE_TEXTS, generate_text(50, 100).replace(" ", "### ")], 100)
    )
    duplicates = {200: clean[1], 201: clean[2].replace(" ", "  ")}
    repeated_passages = {
        300: f"{generate_text(300, 150)} {PASSAGE} {generate_text(301, 150)}",
        301: PASSAGE,
    }
    contaminated = {
        400: f"{generate_text(400, 100)} {ITEM.upper()} {generate_text(401, 900)}"
    }
    rows = [
        *(clean | low_quality | duplicates | repeated_passages | contaminated).items(),
        (3, clean[3]),
    ]
    docs_df = with_clashing_columns(documents(spark, rows))

    stage_outputs = []
    with patch.object(
        corpus_pipeline,
        "stored",
        lambda df: stage_outputs.append(stored(df)) or stage_outputs[-1],
    ):
        pieces_df = corpus_pipeline.run(spark, write_inputs(spark, tmp_path, docs_df))

    trimmed = {300: f"{generate_text(300, 150)} {generate_text(301, 150)}"}
    expected = [
        clean | duplicates | repeated_passages | contaminated,
        clean | repeated_passages | contaminated,
        clean | trimmed | contaminated,
        clean | trimmed,
    ]
    for stage_df, expected_texts in zip(stage_outputs, expected):
        assert stage_df.dtypes == docs_df.dtypes
        assert dict(collect_sorted_tuples(stage_df, "doc_id", "text")) == expected_texts
    assert [stage_df.count() for stage_df in stage_outputs[:2]] == [
        len(expected[0]) + 1,
        len(expected[1]),
    ]
    assert (
        stage_outputs[3]
        .filter("n_chars != length(text) OR row != 'extra' OR kept != 'extra'")
        .isEmpty()
    )
    token_counts = collect_sorted_tuples(
        pieces_df.groupBy("doc_id", "doc_tokens").sum("length")
    )
    assert {
        doc_id
        for doc_id, doc_tokens, packed_tokens in token_counts
        if doc_tokens == packed_tokens
    } == set(expected[3])


def test_all_stages_handle_empty_input(spark, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, write_inputs(spark, tmp_path, documents(spark, []))
        ).collect()
        == []
    )


def test_downstream_stages_preserve_null_and_empty_texts(spark, tmp_path):
    docs_df = documents(spark, [(None, None, None, None), *enumerate(EDGE_CASE_TEXTS)])
    data_dir = write_inputs(spark, tmp_path, docs_df)
    for stage in (
        corpus_pipeline.cut_repeated_passages,
        corpus_pipeline.keep_uncontaminated,
    ):
        assert collect_sorted_tuples(
            stage(spark, docs_df, data_dir)
        ) == collect_sorted_tuples(docs_df)
