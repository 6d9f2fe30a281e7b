"""Helpers for building small synthetic test corpora."""

from __future__ import annotations

import random
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from hazemill.llm.queries import sql_definition
from tests.support import make_dataframe

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = {
    "aa": "ka lo mi tu ren sa vo ni pa el".split(),
    "bb": "sch ung ge ei ber keit zu ä pf en".split(),
    "cc": "да ко ми ру не зо ли ба че ту".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "12 345 !?",
    "É\u00a0ß 日本語 🙂 \x00 \x1c\x85",
    "x" * 5000,
]
# Column names that the operators use internally.
_INTERNAL_COLUMN_NAMES = "row id version start content shard runs cut found spans x group own mask ids best kept score".split()


def generate_text(seed: int, num_words: int, lang: str = "aa") -> str:
    """Generate deterministic lines of synthetic words from a language's syllables."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )
    return "".join(
        word + rng.choices([" ", ", ", ". ", ".\n"], [34, 3, 2, 1])[0] for word in words
    ).strip()


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text[, lang[, source]])`` tuples, in at most three partitions."""
    records = [
        (*row, *("aa", "web")[len(row) - 2 :], None if row[1] is None else len(row[1]))
        for row in rows
    ]
    return make_dataframe(spark, DOCUMENTS_SCHEMA, records).coalesce(3)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with internal columns, plus one whose name needs quoting."""
    return df.withColumns(
        {name: lit("extra") for name in [*_INTERNAL_COLUMN_NAMES, "a.b c"]}
    )


def run_sql_definition(data_dir: str, query_name: str) -> pa.Table:
    """Run a query's SQL definition in DuckDB and return the result."""
    with duckdb.connect() as connection:
        for table in ("documents", "pages", "benchmark"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM read_parquet('{data_dir}/{table}.parquet')"
            )
        return connection.sql(sql_definition(query_name)).to_arrow_table()
