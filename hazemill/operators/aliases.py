"""Resolve city name aliases between the two providers.

The marts group by name, so "Mexico City" from one provider and "México" from the other count as two cities.
Matching uses both name and location, because distinct cities can share a name or be close together.
Throughout, the ``ours`` column holds an OpenAQ city and ``theirs`` a WAQI city.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_intersect,
    array_join,
    array_remove,
    array_size,
    array_union,
    col,
    count,
    explode,
    expr,
    floor,
    greatest,
    isnotnull,
    length,
    levenshtein,
    lit,
    percentile_approx,
    row_number,
    sequence,
    size,
    split,
    struct,
    translate,
    trim,
    try_divide,
    when,
)

from hazemill.functions.geo import (
    cartesian_km,
    chord_km,
    distance_km,
    has_usable_position,
)
from hazemill.functions.text import name_key
from hazemill.operators.groups import first_per_key, last_per_key, skew_join
from hazemill.operators.proximity import nearest_within
from hazemill.operators.staging import STATION_KEY
from hazemill.session import checkpoint

# Stop words that do not help identify a specific place.
GENERIC_WORDS = (
    "city",
    "district",
    "greater",
    "metro",
    "metropolitan",
    "municipality",
    "of",
    "the",
    "town",
)

# Translation table from accented Latin letters to their unaccented equivalents.
_ACCENTED_CHARS = "".join(
    letter
    for letter in map(chr, range(0xC0, 0x250))
    if len(unicodedata.normalize("NFD", letter)) > 1
)
_UNACCENTED_CHARS = "".join(
    unicodedata.normalize("NFD", letter)[0] for letter in _ACCENTED_CHARS
)

_AXES = ("x", "y", "z")


def resolve_aliases(
    readings: DataFrame,
    min_similarity: float = 0.65,
    radius_km: float = 50.0,
    edit_match_radius_km: float = 10.0,
) -> DataFrame:
    """Return one row per OpenAQ city, with its matching WAQI city and match metrics.

    ``match_type`` is "same_name" if the names differ at most in case and padding and the cities aren't
    known to be more than ``radius_km`` apart, "alias" for a fuzzy match between the remaining cities, and
    "unmatched" otherwise. A pair is an alias candidate if either:

    * the names have high trigram similarity and the cities are within ``radius_km``;
    * the WAQI city is the nearest neighbour within ``edit_match_radius_km`` and the edit distance is small.

    Accents, punctuation and ``GENERIC_WORDS`` are ignored. Only mutual best matches are accepted
    as aliases, so the mapping is one-to-one.
    """
    name_window = Window.partitionBy("name_key")
    endpoints = [
        agg_fn(struct("latitude", "longitude")).over(name_window)
        for agg_fn in (F.min, F.max)
    ]
    exceeds_radius = (
        distance_km(
            *[point[axis] for point in endpoints for axis in ("latitude", "longitude")]
        )
        > radius_km
    )
    is_unmatched = (count("*").over(name_window) == 1) | (
        (count("latitude").over(name_window) == 2) & exceeds_radius
    )
    cities = checkpoint(
        _summarize_cities(readings).withColumn(
            "needs_alias", is_unmatched & isnotnull("latitude")
        )
    )
    openaq = cities.filter("data_source = 'openaq'").selectExpr(
        "name_key", "struct(*) AS ours"
    )
    waqi = cities.filter("data_source = 'waqi'").selectExpr(
        "name_key", "struct(*) AS theirs"
    )
    unmatched_openaq = openaq.filter("ours.needs_alias").select("ours")
    unmatched_waqi = waqi.filter("theirs.needs_alias").select("theirs")

    nearest_pairs = nearest_within(
        unmatched_openaq.selectExpr("ours AS id", "ours.latitude", "ours.longitude"),
        unmatched_waqi.selectExpr(
            "theirs AS id", "theirs.latitude", "theirs.longitude"
        ),
        edit_match_radius_km,
    ).selectExpr("probe_id AS ours", "target_id AS theirs")
    trigram_matches = _find_candidate_pairs(
        unmatched_openaq, unmatched_waqi, min_similarity, radius_km
    ).filter((_trigram_similarity() >= min_similarity) & (_distance() <= radius_km))
    candidates = checkpoint(
        nearest_pairs.filter(_edit_similarity() >= min_similarity)
        .union(trigram_matches)
        .selectExpr("*", "ours.name_key", "theirs.name_key AS their_key")
    )
    match_order = struct(-_name_similarity(), _distance(), "name_key", "their_key")
    aliases = first_per_key(candidates, ["name_key"], match_order).join(
        first_per_key(candidates, ["their_key"], match_order),
        ["name_key", "their_key"],
        "left_semi",
    )
    matches = waqi.filter("NOT theirs.needs_alias").union(
        aliases.select("name_key", "theirs")
    )
    return openaq.join(matches, "name_key", "left").select(
        expr("ours.city AS openaq_city"),
        expr("theirs.city AS waqi_city"),
        expr(
            "if(theirs IS NULL, 'unmatched', if(theirs.name_key = name_key, 'same_name', 'alias')) AS match_type"
        ),
        _name_similarity().alias("name_likeness"),
        _distance().alias("distance_km"),
        expr("ours.reading_count AS openaq_readings"),
        expr("theirs.reading_count AS waqi_readings"),
    )


def _summarize_cities(readings: DataFrame) -> DataFrame:
    """Return the most frequent spelling, normalised name and median position per provider and name key."""
    group_keys = ["data_source", "name_key"]
    spellings = (
        readings.groupBy("data_source", trim("city").alias("city"))
        .agg(count("*").alias("rows"))
        .withColumn("name_key", name_key())
        .groupBy(group_keys)
        .agg(
            expr("min(struct(-rows, city)).city AS city"),
            expr("sum(rows) AS reading_count"),
        )
    )
    # Use each station's most frequent position. The median across stations is robust to a mislocated one.
    position_counts = (
        readings.filter(has_usable_position())
        .groupBy(*STATION_KEY, "city", "latitude", "longitude")
        .count()
    )
    frequency_order = struct("count", "latitude", "longitude")
    medians = [
        percentile_approx(value, 0.5, 1000)
        for value in cartesian_km("latitude", "longitude")
    ]
    centres = (
        last_per_key(
            position_counts.withColumn("name_key", name_key()),
            [*STATION_KEY, "name_key"],
            frequency_order,
        )
        .groupBy(group_keys)
        .agg(*[median.alias(axis) for median, axis in zip(medians, _AXES)])
        .selectExpr(
            *group_keys,
            "degrees(atan2(z, hypot(x, y))) AS latitude",
            "degrees(atan2(y, x)) AS longitude",
        )
    )
    return spellings.join(centres, group_keys, "left").withColumn(
        "bare_name", _normalize_name()
    )


def _normalize_name() -> Column:
    words = array_remove(
        split(
            translate("name_key", _ACCENTED_CHARS, _UNACCENTED_CHARS),
            r"[^\p{L}\p{M}\p{N}]+",
        ),
        "",
    )
    filtered_words = array_except(words, lit(list(GENERIC_WORDS)))
    return when(size(filtered_words) > 0, array_join(filtered_words, " ")).otherwise(
        col("name_key")
    )


def _find_candidate_pairs(
    openaq: DataFrame, waqi: DataFrame, min_similarity: float, radius_km: float
) -> DataFrame:
    """Return a superset of the nearby city pairs with similar names, using prefix filtering.

    With trigrams sorted by ascending frequency, two names can only reach ``min_similarity`` if their
    prefixes share a trigram. This keeps common trigrams, which would match almost everything, out of the join.
    """
    cities = openaq.selectExpr("ours AS place").union(waqi)
    trigrams = cities.select("place", explode(_trigrams("place")).alias("triple"))
    city_window = Window.partitionBy("place.data_source", "place.name_key")
    prefix_length = floor(size(_trigrams("place")) * (1 - min_similarity) + 1e-9) + 1
    prefixes = checkpoint(
        skew_join(trigrams, trigrams.groupBy("triple").count(), ["triple"])
        .withColumn("rarity", row_number().over(city_window.orderBy("count", "triple")))
        .filter(col("rarity") <= prefix_length)
    )
    chord = chord_km(radius_km)
    openaq_prefixes = prefixes.filter("place.data_source = 'openaq'")
    waqi_prefixes = prefixes.filter("place.data_source = 'waqi'")
    for axis, value in zip(_AXES, cartesian_km("place.latitude", "place.longitude")):
        min_cell, cell, max_cell = (
            floor((value + offset) / (2 * chord)) for offset in (-chord, 0, chord)
        )
        openaq_prefixes = openaq_prefixes.withColumn(
            axis, explode(sequence(min_cell, max_cell))
        )
        waqi_prefixes = waqi_prefixes.withColumn(axis, cell)
    return (
        openaq_prefixes.selectExpr("place AS ours", "triple", *_AXES)
        .join(
            waqi_prefixes.selectExpr("place AS theirs", "triple", *_AXES),
            ["triple", *_AXES],
        )
        .select("ours", "theirs")
        .distinct()
    )


def _trigrams(city_col: str) -> Column:
    name = f"{city_col}.bare_name"
    return expr(
        f"array_distinct(transform(sequence(1, length({name})), at -> substr(' ' || {name} || ' ', at, 3)))"
    )


def _trigram_similarity() -> Column:
    left = _trigrams("ours")
    right = _trigrams("theirs")
    return array_size(array_intersect(left, right)) / array_size(
        array_union(left, right)
    )


def _edit_similarity() -> Column:
    max_length = greatest(length("ours.bare_name"), length("theirs.bare_name"))
    return 1 - try_divide(levenshtein("ours.bare_name", "theirs.bare_name"), max_length)


def _name_similarity() -> Column:
    return greatest(_trigram_similarity(), _edit_similarity())


def _distance() -> Column:
    return distance_km(
        "ours.latitude", "ours.longitude", "theirs.latitude", "theirs.longitude"
    )
