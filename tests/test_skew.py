"""Tests that skew-aware operators return the same results as their standard equivalents."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from milepost import Fleet
from milepost.core import joins, ranking
from milepost.core.quantiles import exact_quantiles
from milepost.operators import baselines, trimming, validation
from milepost.plans.definitions import load_query_sql
from tests.compare import assert_matches_sql, assert_same_rows, column, rows
from tests.made_up_fleet import create_df

NUM_ROWS = 6000


@pytest.fixture
def facts(strained_spark):
    """Return a skewed DataFrame: a third of the rows have key 0 and a third have a null key."""
    row_id = F.col("id")
    key = F.when(row_id % 3 == 0, 0).when(row_id % 3 == 1, row_id % 500)
    return strained_spark.range(NUM_ROWS).withColumn("key", key)


def get_max_partition_fraction(df) -> float:
    return max(column(df.groupBy(F.spark_partition_id()).count(), "count")) / NUM_ROWS


def test_join_lookup_matches_left_join_without_partition_skew(facts):
    lookup = (
        facts.filter("key < 400")
        .groupBy("key")
        .count()
        .withColumn("label", F.col("key") * 2)
    )
    joined = joins.join_lookup(
        facts, lookup, "key", weight="count", spread_by="id", hot_keys=3
    )
    expected = facts.join(lookup, "key", "left").select("id", "key", "label")
    assert_same_rows(rows(joined), rows(expected))
    assert get_max_partition_fraction(joined) < 0.2


def test_join_lookup_does_not_broadcast_entries_of_unknown_size(facts, capsys):
    lookup = facts.groupBy("key").count().withColumn("label", F.lit("long text"))
    joins.join_lookup(facts, lookup, "key", weight="count", spread_by="id").explain(
        "formatted"
    )
    broadcasts = re.findall(
        r"\) BroadcastExchange\nInput \[\d+\]: (.*)", capsys.readouterr().out
    )
    assert broadcasts and not any(
        "key" in columns or "_entry" in columns for columns in broadcasts
    )


def test_join_lookup_preserves_row_order_for_small_lookup(spark):
    facts = spark.range(100).withColumn("key", F.col("id") % 7)
    lookup = facts.groupBy("key").agg(
        F.count("*").alias("n"), F.max("id").alias("last")
    )
    joined = joins.join_lookup(facts, lookup, "key", weight="n", spread_by="id")
    assert column(joined, "id") == list(range(100))


def test_fits_broadcast_respects_byte_limit_and_session_config(spark, strained_spark):
    one_long_row = create_df(spark, "text string", ("x" * 1000,))
    assert joins.fits_broadcast(spark.range(10), max_bytes=1000)
    assert not joins.fits_broadcast(one_long_row, max_bytes=1000)
    assert not joins.fits_broadcast(strained_spark.range(1))


def test_join_category_distributes_hot_key_across_partitions(facts):
    one_category = facts.withColumn("key", F.col("id") * 0)
    lookup = create_df(
        facts.sparkSession, "key bigint, label string", (0, "zero"), (1, "one")
    )
    joined = joins.join_category(one_category, lookup, "key", spread_by="id")
    assert column(joined, "label") == ["zero"] * NUM_ROWS
    assert get_max_partition_fraction(joined) < 0.3


def test_semi_and_anti_joins_are_null_safe(spark):
    left = create_df(spark, "a int, b string", (1, None), (1, "x"), (None, None))
    right = create_df(spark, "a int, b string", (1, None), (None, "x"))
    assert rows(joins.null_safe_semi_join(left, right, ["a", "b"])) == [(1, None)]
    assert rows(joins.null_safe_anti_join(left, right, ["a", "b"])) == [
        (1, "x"),
        (None, None),
    ]


@pytest.mark.parametrize("distinct_scores", [1, 3, 50, NUM_ROWS])
def test_competition_ranks_match_window_rank_when_ties_span_partitions(
    facts, distinct_scores
):
    score = F.when(F.col("key") == 0, 1).otherwise(
        F.pmod(F.hash("id"), F.lit(distinct_scores))
    )
    df = facts.select("id", score.alias("score"), (F.col("key") % 4).alias("team"))
    ranked = ranking.with_competition_ranks(
        df, {"overall": [], "in_team": ["team"]}, df.score, "id"
    )
    team_rank = F.rank().over(Window.partitionBy("team").orderBy("score"))
    expected = df.select(
        "*",
        F.rank().over(Window.orderBy("score")),
        F.when(df.team.isNotNull(), team_rank),
    )
    assert_same_rows(rows(ranked), rows(expected))


def test_range_partition_splits_hot_key(facts):
    assert get_max_partition_fraction(ranking.range_partition(facts, "key", "id")) < 0.2


def test_running_total_matches_window_sum(facts):
    df = facts.fillna(0)
    group_window = Window.partitionBy("key")
    running_window = group_window.orderBy(F.desc("id"))
    expected = df.select(
        "*", F.sum("id").over(running_window), F.sum("id").over(group_window)
    )
    actual = ranking.with_running_total(df, F.col("id"), ["key"], [F.desc("id")])
    assert_same_rows(rows(actual), rows(expected))


def test_exact_quantiles_match_numpy(strained_spark):
    rng = random.Random(3)
    groups = {
        "spread": [rng.gauss(6, 1) for _ in range(2001)],
        "tied": [float(rng.randrange(3)) for _ in range(1000)],
        "pair": [1.0, 2.0],
        "single": [5.0],
    }
    values = [(key, value) for key, group in groups.items() for value in [*group, None]]
    df = create_df(strained_spark, "key string, value double", *values)
    probs = {"low": 0.0, "third": 1 / 3, "median": 0.5, "high": 1.0}
    expected = [
        (key, *np.quantile(group, list(probs.values())))
        for key, group in groups.items()
    ]
    assert_same_rows(rows(exact_quantiles(df, "key", "value", probs)), expected)


@pytest.mark.parametrize("session", ["spark", "strained_spark"])
@pytest.mark.parametrize(
    "operator", [baselines.driver_baseline, trimming.trimmed_driver_baseline]
)
def test_baselines_for_drivers_exceeding_max_pooled_rows(
    request, awkward_fleet, session, operator
):
    trucks = Fleet.from_folder(request.getfixturevalue(session), awkward_fleet).trucks
    result = operator(trucks, max_pooled_rows=2)
    assert_matches_sql(result, load_query_sql(operator.__name__), awkward_fleet)


@pytest.mark.parametrize("session", ["spark", "strained_spark"])
def test_flag_duplicate_pings_handles_many_duplicates(request, awkward_fleet, session):
    pings = Fleet.from_folder(request.getfixturevalue(session), awkward_fleet).pings
    duplicates_sql = (
        f"SELECT seq FROM ({load_query_sql('validate_pings')}) WHERE issue = 'resent'"
    )
    expected_sql = f"SELECT *, seq IN ({duplicates_sql}) AS resent FROM geolocation"
    assert_matches_sql(
        validation.flag_duplicate_pings(pings), expected_sql, awkward_fleet
    )
