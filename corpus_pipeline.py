"""Pipeline that converts raw documents into packed training sequences.

Each stage is a function of ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
All but the last preserve the input columns. Null and empty texts fail the quality rules. When run on its
own, each later stage handles them, null ids and duplicate rows as documented by its operator. Empty input
produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, struct, when

from hazemill.llm.decontamination import find_benchmark_passages
from hazemill.llm.frames import stored, unwrap_rows, wrap_rows
from hazemill.llm.packing import place_by_key
from hazemill.llm.quality_rules import drop_low_quality
from hazemill.llm.queries import tokenize_and_plan, read_table
from hazemill.llm.simhash import drop_near_duplicates
from hazemill.llm.substring_dedup import remove_repeated_words


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return drop_low_quality(docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the first of each group of exact and near duplicates."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove previously seen passages and update ``n_chars``. Drop documents whose words are all removed."""
    # Blank the text inside the row struct to avoid carrying it twice.
    wrapped_df = docs.select("doc_id", "text", struct("*").alias("row"))
    deduped_df = remove_repeated_words(
        wrapped_df.withColumn("row", col("row").withField("text", lit("")))
    )
    retained_df = deduped_df.filter("n_removed = 0 OR n_removed < n_words")
    n_chars = when(col("n_removed") > 0, length("text")).otherwise(col("row.n_chars"))
    return unwrap_rows(retained_df, text=col("text"), n_chars=n_chars)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain passages from the ``benchmark`` table in ``sf_dir``."""
    flagged_df = find_benchmark_passages(
        wrap_rows(docs, col("text")), read_table(spark, sf_dir, "benchmark")
    )
    return unwrap_rows(flagged_df.filter("NOT contaminated"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ``ids`` and its position in a training sequence."""
    packed_df = place_by_key(*tokenize_and_plan(docs), key="serial")
    return packed_df.select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("quality_rules", keep_good_documents),
    ("simhash_near_dedup", keep_one_of_each),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", keep_uncontaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``, materializing each result as Parquet for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
