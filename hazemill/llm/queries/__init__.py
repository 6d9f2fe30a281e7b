"""Predefined queries that run each operator, with production settings, on a directory of corpus tables.

Each query takes ``(spark, data_dir)``. Text returned by an operator is reported as a hash digest. Queries
that can be expressed in SQL have an equivalent DuckDB statement in a file of the same name.
"""

from __future__ import annotations

import os
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    sha2,
    trim,
)

from hazemill.llm import packing
from hazemill.llm.decontamination import find_benchmark_passages
from hazemill.llm.frames import stored
from hazemill.llm.language_id import identify_language, train_language_models
from hazemill.llm.quality_classifier import score_quality
from hazemill.llm.quality_rules import evaluate_quality
from hazemill.llm.simhash import group_near_duplicates
from hazemill.llm.substring_dedup import remove_repeated_words
from hazemill.llm.suffix_dedup import remove_repeated_bytes
from hazemill.llm.tokens import tokenize
from hazemill.llm.url_filter import RULE_SCHEMA, apply_url_rules

# Each rule is (verdict, host, path prefix).
URL_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)
TOKENIZER_NAME = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
SEQUENCE_TOKENS = 2048
QUALITY_THRESHOLD = 0.7


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether ``URL_RULES`` allow or block each page, and which rule applied."""
    verdicts = apply_url_rules(
        read_table(spark, data_dir, "pages"),
        spark.createDataFrame(URL_RULES, RULE_SCHEMA),
    )
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on two thirds of the documents and holding out the rest."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _in_fold(1, of=3)
    )
    models = train_language_models(docs.filter("held_out IS NOT TRUE"))
    return identify_language(docs, models).select(
        "doc_id", "held_out", "lang_pred", "score", "code_bits"
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each tokenized document chunk in the packed training sequences."""
    chunks, plan = tokenize_and_plan(
        read_table(spark, data_dir, "documents"), tokenizer_dir
    )
    return packing.place(chunks.drop("ids", "serial"), plan)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the quality rules."""
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    verdicts = evaluate_quality(read_table(spark, data_dir, "documents"))
    return verdicts.select("doc_id", *count_cols, "base_failed", "kept", "distance")


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the first document in its near-duplicate group."""
    groups = group_near_duplicates(read_table(spark, data_dir, "documents"))
    return groups.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def benchmark_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark overlap in words, with a count and digest of the matched items."""
    hits = find_benchmark_passages(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    item_exprs = [
        "bigint(size(item_ids)) AS n_items",
        "sha2(concat_ws(',', item_ids), 256) AS items_sha256",
    ]
    return hits.selectExpr("doc_id", "n_words", "n_hit", *item_exprs, "contaminated")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality, holding out a quarter of the labels."""
    held_out = _in_fold(2, of=4)
    train_labels = read_table(spark, data_dir, "labels").filter(~held_out)
    scores = score_quality(read_table(spark, data_dir, "documents"), train_labels)
    predicted = (col("score") >= QUALITY_THRESHOLD).cast("int")
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def repeated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that duplicate an earlier passage, and hash the remaining words."""
    deduped_df = remove_repeated_words(read_table(spark, data_dir, "documents"))
    normalized_text = trim(
        regexp_replace(
            coalesce("text", lit("")), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " "
        )
    )
    return deduped_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bytes in each document that duplicate an earlier substring, and hash the remaining bytes."""
    deduped_df = remove_repeated_bytes(read_table(spark, data_dir, "documents"))
    summary_exprs = [
        "bigint(size(removed_spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    ]
    return deduped_df.selectExpr("doc_id", "n_bytes", "n_removed", *summary_exprs)


def tokenize_and_plan(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> tuple[DataFrame, packing.PackingPlan]:
    """Tokenize and split documents, returning the chunks with checksums and the packing plan.

    ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``. ``serial`` is a surrogate key for the rows of ``docs``,
    since their ids may be null or duplicated.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_NAME
    )
    tokens = tokenize(docs, tokenizer_path, END_OF_DOCUMENT)
    tokens = stored(tokens.withColumn("serial", monotonically_increasing_id()))
    plan = packing.plan_packing(tokens, SEQUENCE_TOKENS)
    chunks = packing.split_documents(tokens, plan).withColumn("ids_crc32", crc32("ids"))
    return (
        chunks.select(
            "doc_id", "start", "length", "ids_crc32", "doc_tokens", "ids", "serial"
        ),
        plan,
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the file or directory ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def sql_definition(name: str) -> str:
    """Return the DuckDB SQL for the query ``name``. It expects views named after the tables."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text("utf-8")


def _in_fold(fold: int, of: int) -> Column:
    return crc32(col("doc_id").cast("string")) % of == fold
