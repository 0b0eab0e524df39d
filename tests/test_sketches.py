"""Tests that compare approximate aggregations with exact results."""

import math

import pytest

from milepost.plans import fuel, places, safety
from milepost.plans.definitions import load_query_sql
from tests.compare import run_sql


@pytest.fixture(params=["large_fleet", "awkward_fleet"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def get_sorted_values_by_key(
    folder: str, key_col: str, value_col: str, query_name: str
) -> dict:
    sql = f"""
        SELECT {key_col}, list({value_col} ORDER BY {value_col}) FROM ({load_query_sql(query_name)})
        WHERE {value_col} NOT NULL GROUP BY {key_col}
    """
    return dict(zip(*run_sql(sql, folder).to_pydict().values()))


def assert_within_one_percent(
    estimate: float, sorted_values: list, quantile: float
) -> None:
    lower_index = math.floor((quantile - 0.01) * (len(sorted_values) - 1))
    upper_index = math.ceil((quantile + 0.01) * (len(sorted_values) - 1))
    assert sorted_values[lower_index] <= estimate <= sorted_values[upper_index]


def test_velocity_percentiles(spark, folder):
    speeds = get_sorted_values_by_key(folder, "event", "velocity", "risky_events")
    actual = safety.velocity_percentiles_approx(spark, folder).collect()
    assert {row.event for row in actual} == set(speeds)
    for event, count, median, p95 in actual:
        assert count == len(speeds[event])
        assert_within_one_percent(median, speeds[event], 0.5)
        assert_within_one_percent(p95, speeds[event], 0.95)


def test_mpg_quartiles(spark, folder):
    mpg_by_model = get_sorted_values_by_key(folder, "model", "mpg", "usage_history")
    actual = fuel.model_mpg_quartiles_approx(spark, folder).collect()
    assert {row.model for row in actual} == set(mpg_by_model) - {None}
    for model, count, q1, median, q3, lower, upper in actual:
        assert count == len(mpg_by_model[model])
        for estimate, quantile in ((q1, 0.25), (median, 0.5), (q3, 0.75)):
            assert_within_one_percent(estimate, mpg_by_model[model], quantile)
        assert (lower, upper) == (q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1))


def test_distinct_drivers(spark, folder):
    sql = f"""
        SELECT ['state_week', 'state', '', 'fleet'][grouping(state, week) + 1], state, week,
               count(*), count(DISTINCT driverid)
        FROM (SELECT *, date_trunc('week', ts)::DATE AS week FROM ({load_query_sql("utc_pings")}))
        WHERE driverid NOT NULL AND state NOT NULL AND ts NOT NULL
        GROUP BY ROLLUP (state, week)
    """
    exact = {
        row[:3]: row[3:] for row in zip(*run_sql(sql, folder).to_pydict().values())
    }
    actual = {
        row[:3]: row[3:]
        for row in places.active_drivers_approx(spark, folder).collect()
    }
    assert actual == {
        key: (ping_count, pytest.approx(driver_count, rel=0.03, abs=1))
        for key, (ping_count, driver_count) in exact.items()
    }
