"""Tests for the physical plan properties that performance at scale depends on."""

from __future__ import annotations

import re

import pytest

from hazemill.operators import groups
from hazemill.plans.loads import load_waqi_readings
from hazemill.queries import marts, quality, readings, responses, serving
from hazemill.sources.days import DateRanges
from hazemill.sources.schemas import WAQI_ARRIVALS
from tests.builders import make_waqi_arrival
from tests.support import day, make_dataframe, get_physical_plan, settings


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which a third of the rows share one key."""
    return spark.range(0, 60_000, numPartitions=8).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS key", "sha1(string(id)) AS text"
    )


def test_staging_does_not_shuffle(spark, small_sample):
    assert "Exchange" not in get_physical_plan(
        readings.unify_sources(spark, small_sample)
    )


def test_rollup_prunes_columns_and_shares_shuffle_with_windows(spark, small_sample):
    plan = get_physical_plan(marts.above_baseline_flag(spark, small_sample))
    assert (
        "ReadSchema: struct<city:string,aqi:int,dominant_pollutant:string,reading_time:timestamp>"
        in plan
    )
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == 2


def test_rollup_uses_partial_hash_aggregation_before_shuffle(spark, small_sample):
    plan_tree = get_physical_plan(
        serving.latest_city_snapshot(spark, small_sample)
    ).split("\n\n")[0]
    operators = " ".join(re.findall(r"- (\w+)", plan_tree))
    assert (
        operators.count(
            "Exchange HashAggregate Union Project Filter Scan Project Filter Scan"
        )
        == 2
    )
    assert operators.count("Scan") == 4


def test_time_filters_are_pushed_down_to_parquet(spark, small_sample):
    assert "GreaterThan(reading_time" in get_physical_plan(
        serving.station_cards(spark, small_sample)
    )
    assert "GreaterThanOrEqual(forecast_day" in get_physical_plan(
        serving.city_forecast(spark, small_sample)
    )


@pytest.mark.parametrize(
    "query",
    [responses.payload_unwrap, responses.feed_flatten, responses.measurement_pivot],
)
def test_response_body_is_parsed_once(spark, small_sample, query):
    assert get_physical_plan(query(spark, small_sample)).count("parseJson") == 1


def test_date_range_read_prunes_month_partitions(spark, warehouse):
    load_waqi_readings(
        warehouse,
        make_dataframe(
            spark,
            WAQI_ARRIVALS,
            [make_waqi_arrival(1), make_waqi_arrival(2, hours=-2000)],
        ),
    )
    plan = get_physical_plan(
        warehouse.waqi_readings.read(DateRanges.between(day(0), day(1)))
    )
    assert re.search(r"PartitionFilters: .*>= 202503.*<= 202503", plan)
    assert "GreaterThanOrEqual(reading_time" in plan


def test_top_per_key_applies_partial_limit_before_shuffle(skewed):
    assert re.search(
        r"row_number\(\), 15, Partial",
        get_physical_plan(groups.top_per_key(skewed, ["key"], ["id"], 15)),
    )


def test_skew_join_with_aggregate_splits_skewed_partition(spark, skewed):
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
        "spark.sql.shuffle.partitions": "32",
    }
    with settings(spark, skew_join_conf):
        joined_df = groups.skew_join(skewed, skewed.groupBy("key").count(), ["key"])
        assert len(joined_df.collect()) == 60_000
        assert "skew=true" in get_physical_plan(joined_df)


def test_split_skewed_groups_isolates_all_rows_of_hot_keys(skewed):
    regular_df, hot_key_df = groups.split_skewed_groups(skewed, ["key"], capacity=100)
    assert (regular_df.count(), hot_key_df.count()) == (40_000, 20_000)
    assert groups.split_skewed_groups(skewed, ["key"], capacity=20_000)[1] is None


@pytest.mark.parametrize(
    "query", [quality.load_outcome_audit, quality.arrival_key_conflicts]
)
def test_audits_push_down_batch_date_filter(spark, small_sample, query):
    assert "GreaterThanOrEqual(reading_time" in get_physical_plan(
        query(spark, small_sample)
    )


def test_raw_and_staged_readings_are_validated_in_one_scan(spark, small_sample):
    assert (
        get_physical_plan(quality.model_test_suite(spark, small_sample)).count(
            "waqi_readings.parquet"
        )
        == 1
    )
