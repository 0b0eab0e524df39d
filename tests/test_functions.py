"""Tests for the division, rounding, date and field validation functions."""

import math
from datetime import date, datetime, timedelta, timezone
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType

from milepost.functions import dates, fields, numeric
from tests.compare import column, rows
from tests.made_up_fleet import create_df


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def session(spark, request):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", request.param)
    return session


def test_safe_divide_requires_positive_denominator(session):
    df = create_df(
        session, "a int, b int", (6, 4), (6, 0), (6, -2), (None, 2), (6, None)
    )
    assert column(df, numeric.safe_divide(df.a, df.b)) == [1.5, None, None, None, None]


def test_unbounded_ratio_returns_infinity_on_division_by_zero_and_never_nan(session):
    pairs = [
        (1.0, 0.0),
        (-1.0, 0.0),
        (0.0, 0.0),
        (math.nan, 1.0),
        (None, 0.0),
        (3.0, -2.0),
    ]
    df = create_df(session, "a double, b double", *pairs)
    expected = [math.inf, -math.inf, None, None, None, -1.5]
    assert column(df, numeric.unbounded_ratio(df.a, df.b)) == expected


def test_rounded_ratio_is_exact(session):
    pairs = [(a, b) for a in range(-30, 210) for b in (8, 40, 200, 333)]
    pairs.append((1_005 * 10**12 - 1, 10**15))
    df = create_df(session, "a bigint, b bigint", *pairs)
    precision = Decimal("0.01")
    expected = [
        float((Decimal(a) / b).quantize(precision, ROUND_HALF_UP)) for a, b in pairs
    ]
    assert column(df, numeric.rounded_ratio(df.a, df.b)) == expected


def test_round_half_up_tolerates_floating_point_error(spark):
    df = create_df(spark, "x double", (6.124999999999999,), (-6.125,), (6.12499,))
    assert column(df, numeric.round_half_up(df.x)) == [6.13, -6.13, 6.12]


def test_round_half_even_matches_numpy(spark):
    values = np.arange(1000, 10001) / 1000
    df = create_df(spark, "x double", *((float(value),) for value in values))
    assert column(df, numeric.round_half_even(df.x, 2)) == list(values.round(2))


def test_clip_preserves_null(spark):
    df = create_df(spark, "x double", (0.0,), (5.0,), (math.inf,), (None,))
    assert column(df, numeric.clip(df.x, 1, 10)) == [1, 5, 10, None]


def test_label_thresholds_are_inclusive_unless_strict(spark):
    df = create_df(spark, "x int", (6,), (5,), (3,), (2,), (None,))
    assert column(df, numeric.label_by_thresholds(df.x, (5, 3), "HML")) == list("HHMLL")
    assert column(
        df, numeric.label_by_thresholds(df.x, (5, 3), "HML", strict=True)
    ) == list("HMLLL")


def test_sorted_quantile_interpolates(session):
    df = create_df(
        session, "x array<double>", ([1.0, 2.0, 3.0, 10.0],), ([4.0],), ([],)
    )
    assert column(df, numeric.sorted_quantile(df.x, 0.75)) == [4.75, 4.0, None]


def test_parses_day_first_dates(session):
    cases = {
        "3/4/2014": date(2014, 4, 3),
        "  03/04/2014 ": date(2014, 4, 3),
        "29/2/2016": date(2016, 2, 29),
        "1/1/1900": date(1900, 1, 1),
    }
    invalid = [
        "29/2/2014",
        "31/12/1899",
        "4/13/2014",
        "3/4/14",
        "2014-04-03",
        "3/4/2014\n",
        "",
    ]
    cases |= dict.fromkeys([*invalid, None])
    df = create_df(session, "text string", *((text,) for text in cases))
    assert column(df, dates.parse_day_first_date(df.text)) == list(cases.values())


def test_date_parts_use_utc_even_before_epoch(strained_spark):
    epoch = datetime(1970, 1, 1, tzinfo=timezone.utc)
    df = create_df(
        strained_spark, "ts timestamp", (epoch,), (epoch - timedelta(microseconds=1),)
    )
    day = dates.utc_date(df.ts)
    result = df.select(
        day, dates.utc_hour(df.ts), dates.iso_weekday(day), dates.week_start(day)
    )
    monday = date(1969, 12, 29)
    assert rows(result) == [
        (date(1970, 1, 1), 0, 4, monday),
        (date(1969, 12, 31), 23, 3, monday),
    ]


def test_month_index_label(spark):
    df = create_df(spark, "n int", (2013 * 12,), (2013 * 12 + 11,))
    assert column(df, dates.month_index_label(df.n)) == ["2013-01", "2013-12"]


@pytest.mark.parametrize(
    ("data_type", "good", "bad"),
    [
        (
            IntegerType(),
            ["", "0", "-007", "999999999"],
            ["+1", " 1", "1.0", "1000000000", "1\n"],
        ),
        (DoubleType(), ["", "-1", "1.25"], ["1.", ".5", "1e3", "NaN", "-"]),
    ],
)
def test_well_formed_numbers(spark, data_type, good, bad):
    df = create_df(spark, "text string", *((text,) for text in good + bad))
    assert (
        column(df.filter(fields.is_well_formed(F.col("text"), data_type)), "text")
        == good
    )
