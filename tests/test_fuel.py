"""Example-based tests for monthly usage history, baselines and fuel alerts."""

import math
from datetime import date

import pytest

from milepost import Fleet
from milepost.errors import SchemaMismatchError
from milepost.jobs.scoring import checked_fuel_warnings
from milepost.operators import alerts, baselines, trends, trimming, usage
from tests.compare import assert_same_rows, column, rows
from tests.made_up_fleet import (
    create_dataset_df,
    create_df,
    make_reading,
    make_roster_row,
)


def roster(spark, *roster_rows):
    return create_dataset_df(spark, "trucks", roster_rows)


def test_unpivot_parses_months_from_column_names(spark):
    schema = (
        "driverid string, truckid string, model string, DEC21_Miles int, dec21_gas int"
    )
    trucks_df = create_df(
        spark, f"{schema}, may03_miles int, note string", ("D", "T", "M", 9, 3, 1, "x")
    )
    expected_date_fields = "2021-12", date(2021, 12, 1), 2021, 12, 4
    assert rows(usage.unpivot_months(trucks_df)) == [
        ("D", "T", "M", *expected_date_fields, 9, 3)
    ]
    with pytest.raises(SchemaMismatchError):
        usage.unpivot_months(trucks_df.drop("dec21_gas"))


def test_zero_mile_months_are_kept_in_history_and_dropped_from_time_series(spark):
    trucks_df = roster(spark, make_roster_row("D", (100, 20), (0, 20), (100, 0)))
    assert column(usage.usage_history(trucks_df), "mpg") == [5.0, 0.0] + [None] * 52
    assert rows(usage.trucks_time_series(trucks_df), "year_month", "mpg") == [
        ("2009-01", 5.0)
    ]
    assert column(usage.with_monthly_mpg(usage.unpivot_months(trucks_df), 0.0), "mpg")[
        :3
    ] == [5, 0, 0]


def test_fleet_mpg_is_ratio_of_totals_and_driver_mpg_is_mean(spark):
    trucks_df = roster(
        spark, make_roster_row("D", (100, 10)), make_roster_row("D", (100, 40))
    )
    series_df = usage.trucks_time_series(trucks_df)
    report_df = trends.monthly_fleet_report(series_df)
    assert rows(report_df, "fleet_mpg", "avg_driver_mpg", "active_drivers") == [
        (4.0, 6.25, 1)
    ]
    assert column(trends.fleet_monthly(series_df), "active_drivers") == [2]


def test_trend_slope_accounts_for_missing_months(spark):
    monthly_usage = [
        (500 + month, 100) if month % 3 else (None, None) for month in range(20)
    ]
    monthly_df = usage.driver_months(
        roster(spark, make_roster_row("D", *monthly_usage))
    )
    expected = [("D", 13, "2009-02", "2010-08", 0.12, "IMPROVED")]
    assert rows(trends.driver_mpg_trend(monthly_df)) == expected


def test_driver_baseline(spark):
    trucks_df = roster(
        spark,
        make_roster_row("D", (1, 1), (2, 1)),
        make_roster_row("D", (3, 1), (10, 1)),
    )
    expected = [("D", 4.0, 4.0825, 1.0, 10.0, 2.5, 1.75, 4.75, -2.75, 9.25)]
    assert rows(baselines.driver_baseline(trucks_df)) == expected


@pytest.mark.parametrize("max_pooled_rows", [0, 10])
def test_trimming_iterates_until_no_outliers_remain(spark, max_pooled_rows):
    monthly_usage = [(6, 1)] * 40 + [(20**power, 1) for power in range(1, 7)]
    trucks_df = roster(
        spark, make_roster_row("D", *monthly_usage), make_roster_row("no values")
    )
    trimmed_df = trimming.trimmed_driver_baseline(
        trucks_df, max_pooled_rows=max_pooled_rows
    )
    assert rows(trimmed_df) == [("D", 40, 6, 6, 6.0, 0.0)]


def test_alert_thresholds_are_inclusive_for_level_and_exclusive_for_direction(spark):
    cases = {
        0.99: "NORMAL - NORMAL",
        1.0: "NORMAL - MONITOR",
        1.5: "HIGH - WATCH",
        -2.0: "LOW - WARNING",
        2.5: "HIGH - CRITICAL",
        None: "NORMAL - NORMAL",
    }
    scores_df = create_df(
        spark, "z_score_personal double", *((score,) for score in cases)
    )
    alerts_df = alerts.alert_direction(alerts.alert_levels(scores_df))
    assert column(alerts_df, "alert_full") == list(cases.values())


def test_warnings_handle_constant_or_missing_history(spark):
    constant_history = [(500, 100)] * 3
    readings = [
        make_reading("higher", 600, 100),
        make_reading("same", 500, 100),
        make_reading("new", 600, 100),
    ]
    tables = {
        "trucks": roster(
            spark,
            make_roster_row("higher", *constant_history),
            make_roster_row("same", *constant_history),
        ),
        "trucks_mg": create_dataset_df(spark, "trucks_mg", readings),
    }
    warnings_df = checked_fuel_warnings(Fleet(tables.get))
    assert_same_rows(
        rows(warnings_df, "driverid", "z_score_personal", "alert_level", "outside_iqr"),
        [
            ("higher", math.inf, "CRITICAL", True),
            ("same", None, "NORMAL", False),
            ("new", None, "NORMAL", False),
        ],
    )
