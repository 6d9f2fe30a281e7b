"""Rejects documents that are unlike the others of their language and source, in SQL alone.

Two fixed rules reject what is too short or repeats itself. The remaining documents are described by five
transformed statistics, and rejected if that vector lies far, by Mahalanobis distance, from the robust
centre of their group (see ``robust_covariance``). No Python runs on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    lit,
    min_by,
    posexplode,
    regexp_count,
    regexp_extract_all,
    split,
    sqrt,
    to_json,
    when,
    xxhash64,
)

from hazemill.llm.frames import (
    KEY,
    WORD_PATTERN,
    key_columns,
    stored,
    unwrap_rows,
    wrap_rows,
)
from hazemill.llm.robust_covariance import (
    chi_square_quantile,
    fit_robust_models,
    with_mahalanobis_distance,
)
from hazemill.operators.groups import lookup_join, skew_join
from hazemill.session import checkpoint

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8

# Each coordinate, with the least spread that any group is granted in it. Most prose has no symbols and no
# repeats at all, and without a floor a single one would be infinitely unusual.
FEATURE_STDDEV_FLOORS = {
    "ln(word_chars / n_words)": 0.08,
    "sqrt(n_symbols / word_chars)": 0.035,
    "sqrt(n_upper / word_chars)": 0.08,
    "n_dup_lines / n_lines": 0.08,
    "n_repeat_words / n_words": 0.08,
}

_WINDOW_STARTS = f"sequence(1, size(words) - {REPEAT_WINDOW - 1})"
# Equal windows have equal hashes, so a text whose window hashes all differ needs no closer look.
_MAY_REPEAT = f"""size(words) > {REPEAT_WINDOW} AND size(words) - {REPEAT_WINDOW - 1} >
    size(array_distinct(transform({_WINDOW_STARTS}, start -> xxhash64(slice(words, start, {REPEAT_WINDOW})))))"""
_SORTED_WINDOWS = f"""sort_array(transform({_WINDOW_STARTS},
    start -> named_struct('text', concat_ws(' ', slice(words, start, {REPEAT_WINDOW})), 'start', start)))"""
_REPEAT_STARTS = """sort_array(filter(windows,
    (this, i) -> this.text = get(windows, i - 1).text OR this.text = get(windows, i + 1).text).start)"""
_COVERED_WORDS = f"""aggregate(transform(starts, (start, i) -> least(get(starts, i + 1) - start, {REPEAT_WINDOW})),
    0L, (total, covered) -> total + covered)"""


def text_statistics(docs: DataFrame) -> DataFrame:
    """For each row of ``docs``: ``frames.KEY``, ``doc_id``, ``lang``, ``source`` and counts over its whole text.

    ``n_words`` (split at ASCII white space); ``word_chars`` (their code points); ``n_symbols``
    (``#*$%&|<>``); ``n_upper`` (capitals); ``n_lines`` (with a word) and ``n_dup_lines`` (equal to an
    earlier one); ``n_repeat_words`` (in a window of ``REPEAT_WINDOW`` words that occurs twice or more,
    the first included). All are 0 for a null text.
    """
    text = coalesce("text", lit(""))
    names = ["doc_id", "lang", "source"]
    parts = docs.select(
        *key_columns(),
        *names,
        regexp_extract_all(text, lit(WORD_PATTERN), 0).alias("words"),
        F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
        regexp_count(text, lit("[#*$%&|<>]")).alias("n_symbols"),
        regexp_count(text, lit(r"\p{Lu}")).alias("n_upper"),
    )
    parts = parts.withColumn(
        "windows", expr(f"CASE WHEN {_MAY_REPEAT} THEN {_SORTED_WINDOWS} END")
    )
    counts = {
        "n_words": "size(words)",
        "word_chars": "length(concat_ws('', words))",
        "n_symbols": "n_symbols",
        "n_upper": "n_upper",
        "n_lines": "size(lines)",
        "n_dup_lines": "size(lines) - size(array_distinct(lines))",
        "n_repeat_words": f"coalesce({_COVERED_WORDS}, 0)",
    }
    columns = [f"bigint({count}) AS {name}" for name, count in counts.items()]
    return parts.withColumn("starts", expr(_REPEAT_STARTS)).selectExpr(
        *KEY, *names, *columns
    )


def evaluate_quality(
    docs: DataFrame, tail: float = 1e-4, min_group: int = 30
) -> DataFrame:
    """The ``text_statistics`` of each row of ``docs`` with ``base_failed``, ``distance`` and the verdict ``kept``.

    A document is kept if it passes the fixed rules and lies no farther out than all but ``tail`` of a
    normal distribution would. ``distance`` is null where the fixed rules fail, as for null and empty texts.

    Groups are fitted on all their documents that pass the fixed rules, with copies of a text counted
    once. A language and source with fewer than ``min_group`` of those is judged by its language, and such a
    language by the corpus. A null language or source is a value like any other. Rows equal in text,
    language and source get equal verdicts, whatever their ids. Other columns are ignored.
    """
    failed = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    statistics = stored(text_statistics(docs)).withColumn("base_failed", expr(failed))
    # Multiples of a power of two add up exactly, so estimates don't depend on how rows are partitioned.
    point = array(
        *[
            expr(f"rint(1024 * ({coordinate})) / 1024")
            for coordinate in FEATURE_STDDEV_FLOORS
        ]
    )
    scopes = {
        "own": _group_hash("lang", "source"),
        "language": _group_hash("lang"),
        "corpus": _group_hash(),
    }
    rows = statistics.withColumns({"x": when(~col("base_failed"), point)} | scopes)

    distinct = stored(
        rows.filter("NOT base_failed").select("version", "x", *scopes).distinct()
    )
    members = distinct.select(
        "x", "own", posexplode(array(*scopes)).alias("level", "group")
    )
    sizes = members.groupBy("own", "level", "group").count()
    totals = skew_join(
        sizes, sizes.groupBy("group").agg(F.sum("count").alias("total")), ["group"]
    )
    eligible = totals.filter(f"total >= {min_group} OR level = {len(scopes) - 1}")
    choices = checkpoint(
        eligible.groupBy("own").agg(min_by("group", "level").alias("group"))
    )

    points = lookup_join(members, choices.select("group").distinct(), ["group"]).select(
        "group", "x"
    )
    models = fit_robust_models(stored(points), list(FEATURE_STDDEV_FLOORS.values()))
    judged = with_mahalanobis_distance(
        lookup_join(rows, choices, ["own"], "left"), models, len(FEATURE_STDDEV_FLOORS)
    )
    kept = coalesce(
        col("d2") <= chi_square_quantile(1 - tail, len(FEATURE_STDDEV_FLOORS)),
        ~col("base_failed"),
    )
    return judged.select(
        *statistics.columns, sqrt(F.abs("d2")).alias("distance"), kept.alias("kept")
    )


def drop_low_quality(
    docs: DataFrame, tail: float = 1e-4, min_group: int = 30
) -> DataFrame:
    """The rows of ``docs`` that ``judge_quality`` keeps, unchanged."""
    own = _group_hash("lang", "source").alias("own")
    rejected = checkpoint(
        evaluate_quality(docs, tail, min_group)
        .filter("NOT kept")
        .select(*KEY, own)
        .distinct()
    )
    return unwrap_rows(
        lookup_join(
            wrap_rows(docs, *key_columns(), own), rejected, [*KEY, "own"], "left_anti"
        )
    )


def _group_hash(*columns: str) -> Column:
    """A 64-bit name for the group of rows that agree in ``columns``."""
    return xxhash64(
        to_json(
            array(*[col(name).cast("string") for name in columns]).cast("array<string>")
        )
    )
