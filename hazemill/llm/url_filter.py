"""Allow or block URLs using pattern rules, scaling to millions of rules.

Each rule is indexed under one literal token that every matching URL must contain, choosing the least
frequent among the input URLs. An equi-join on tokens finds the few candidate rules for each URL, and
regular expressions are evaluated only for those candidates.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    explode,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    replace,
    struct,
    transform,
    translate,
)

from hazemill.llm.frames import stored, unwrap_rows, wrap_rows
from hazemill.operators.groups import first_per_key, skew_join

RULE_SCHEMA = "verdict string, host string, path string"

_TOKEN = "[A-Za-z0-9]+"
# A rule's token is literal unless it is adjacent to a wildcard. Paths end with an implicit wildcard.
_HOST_LITERAL = "(?<![*A-Za-z0-9])[A-Za-z0-9]+(?![*A-Za-z0-9])"
_PATH_LITERAL = "(?<![*A-Za-z0-9])[A-Za-z0-9]+(?=[^*A-Za-z0-9])"
# Added to every URL as the join key for rules that have no literal token.
_WILDCARD_TOKEN = ""


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Add the ``host`` and ``path`` of each page's ``url``, its highest-priority matching ``rule`` and a ``verdict``.

    ``rules`` has ``RULE_SCHEMA``. A rule matches its host and all subdomains if the URL's path starts with
    the rule's path; ``*`` is a wildcard in either. The longest rule takes precedence, and block rules win
    ties. If no rule matches, ``rule`` is null and the verdict is ``default``.

    The host follows the first ``://`` and has A-Z lowercased; the path ends before ``?`` or ``#``. Both
    are empty for a null URL or one without ``://``. Duplicate rows are preserved, and the new columns replace
    any of the same names. Rules without a verdict or host are ignored, and a null path matches every path.
    """
    url = coalesce(col("url"), lit(""))
    host, path = (
        regexp_extract(url, "://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    rows = wrap_rows(pages, _ascii_lower(host).alias("host"), path.alias("path"))
    distinct_urls = stored(rows.select("host", "path").distinct())
    tokens = distinct_urls.withColumn("token", explode(_extract_tokens(_TOKEN, _TOKEN)))

    # Materialize the index so its size is known: Spark broadcasts it if small, and otherwise splits skewed tokens.
    candidates = tokens.join(stored(build_rule_index(rules, tokens)), "token")
    matches = candidates.filter(regexp_like(concat("host", "path"), "pattern"))
    priority = struct(length("rule"), col("verdict") == "block", "rule", "verdict")
    best_matches = matches.groupBy("host", "path").agg(F.max(priority).alias("winner"))
    return unwrap_rows(
        skew_join(rows, best_matches, ["host", "path"], "left"),
        host=col("host"),
        path=col("path"),
        rule=col("winner.rule"),
        verdict=coalesce("winner.verdict", lit(default)),
    )


def build_rule_index(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Index each distinct (``rule``, ``verdict``, ``pattern``) by its least frequent ``token`` in ``url_tokens``."""
    valid_rules = rules.dropna(subset=["verdict", "host"]).select(
        "verdict",
        _ascii_lower(col("host")).alias("host"),
        coalesce("path", lit("")).alias("path"),
    )
    pattern = concat(
        lit(r"(?s)^(?:[^/]*\.)?"),
        _glob_to_regex("host", "[^/]*"),
        lit("(?![^/])"),
        _glob_to_regex("path", ".*"),
    )
    rule_tokens = valid_rules.select(
        concat("host", "path").alias("rule"),
        "verdict",
        pattern.alias("pattern"),
        explode(_extract_tokens(_HOST_LITERAL, _PATH_LITERAL)).alias("token"),
    )
    with_counts = skew_join(
        rule_tokens, url_tokens.groupBy("token").count(), ["token"], "left"
    )
    sort_key = struct(coalesce("count", lit(0)), -length("token"), "token")
    return first_per_key(with_counts, ["rule", "verdict", "pattern"], sort_key).drop(
        "count"
    )


def _extract_tokens(host_regex: str, path_regex: str) -> Column:
    """Return the distinct tokens of ``host`` and ``path``, prefixed to mark their source, plus ``_WILDCARD_TOKEN``."""
    host = transform(
        regexp_extract_all("host", lit(host_regex), 0),
        lambda token: concat(lit("."), token),
    )
    path = transform(
        regexp_extract_all("path", lit(path_regex), 0),
        lambda token: concat(lit("/"), token),
    )
    return array_distinct(concat(host, path, array(lit(_WILDCARD_TOKEN))))


def _glob_to_regex(column: str, wildcard: str) -> Column:
    escaped = regexp_replace(column, r"[\p{Punct}&&[^*]]", r"\\$0")
    return replace(escaped, lit("*"), lit(wildcard))


def _ascii_lower(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)
