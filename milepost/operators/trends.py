"""Fuel efficiency over time. ``series`` is the result of ``usage.trucks_time_series``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.core.frames import with_known
from milepost.core.ranking import top_k_by_scores
from milepost.functions.dates import month_index_label
from milepost.functions.numeric import safe_divide, round_half_up, rounded_ratio
from milepost.operators.usage import calendar_columns


def _usage_aggregates() -> list[Column]:
    return [F.sum("miles").alias("total_miles"), F.sum("gas").alias("total_gas")]


def _classify_trend(change: Column) -> Column:
    return F.when(change > 0, "IMPROVED").when(change <= 0, "DECLINED")


def _count_drivers_per_month(series: DataFrame) -> DataFrame:
    """Count distinct drivers exactly, using a month bitmask to shuffle one row per driver-year."""
    month_bitmask = F.bit_or(F.expr("shiftleft(1, month)")).alias("months")
    return (
        with_known(series, "driverid")
        .groupBy("driverid", "year")
        .agg(month_bitmask)
        .withColumn("month", F.explode(F.sequence(F.lit(1), F.lit(12))))
        .groupBy("year", "month")
        .agg(F.sum(F.getbit("months", "month")).alias("active_drivers"))
    )


def monthly_fleet_report(series: DataFrame) -> DataFrame:
    """Compute the fleet's distinct driver count, miles, gas and rounded MPG metrics per month."""
    period_cols = ["year", "month", "year_month"]
    metrics = series.groupBy(*period_cols).agg(
        *_usage_aggregates(),
        rounded_ratio(F.sum("miles"), F.sum("gas")).alias("fleet_mpg"),
        round_half_up(F.avg("mpg")).alias("avg_driver_mpg"),
        round_half_up(F.min("mpg")).alias("min_mpg"),
        round_half_up(F.max("mpg")).alias("max_mpg"),
    )
    return (
        metrics.join(_count_drivers_per_month(series), ["year", "month"], "left")
        .fillna(0, "active_drivers")
        .select("year_month", "active_drivers", *metrics.drop(*period_cols).columns)
        .orderBy("year_month")
    )


def yearly_fleet_report(series: DataFrame) -> DataFrame:
    """Compute the distinct driver count, mean monthly MPG, total miles and total gas per year."""
    return (
        series.groupBy("year")
        .agg(
            F.countDistinct("driverid").alias("drivers"),
            round_half_up(F.avg("mpg")).alias("avg_mpg"),
            *_usage_aggregates(),
        )
        .orderBy("year")
    )


def best_worst_months(series: DataFrame, k: int = 5) -> DataFrame:
    """Return the top and bottom ``k`` months by rounded mean MPG, earliest month first on ties."""
    monthly_mpg = series.groupBy("year_month").agg(
        round_half_up(F.avg("mpg")).alias("avg_mpg")
    )
    scores = {"Best Months": F.col("avg_mpg"), "Worst Months": -F.col("avg_mpg")}
    rankings = top_k_by_scores(monthly_mpg, scores, k, "category", "year_month")
    return rankings.orderBy("category", "place").drop("place")


def fleet_monthly(series: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute unrounded monthly metrics for trends and forecasts, fleet-wide or per ``by`` group.

    ``active_drivers`` counts rows, so a driver with two trucks counts twice.
    """
    return (
        series.groupBy(*by, "year_month")
        .agg(
            *_usage_aggregates(),
            F.avg("mpg").alias("avg_mpg"),
            F.count("driverid").alias("active_drivers"),
            F.stddev_samp("mpg").alias("mpg_stddev"),
            safe_divide(F.sum("miles"), F.sum("gas")).alias("fleet_mpg"),
        )
        .transform(calendar_columns)
    )


def yearly_trends(monthly: DataFrame) -> DataFrame:
    """Roll up ``fleet_monthly`` to yearly MPG, miles and gas, weighting each month equally."""
    return (
        monthly.groupBy("year")
        .agg(
            F.avg("fleet_mpg").alias("avg_yearly_mpg"),
            F.sum("total_miles").alias("total_yearly_miles"),
            F.sum("total_gas").alias("total_yearly_gas"),
        )
        .orderBy("year")
    )


def seasonal_patterns(monthly: DataFrame) -> DataFrame:
    """Compute mean fleet MPG and mean monthly miles per calendar quarter, across all years."""
    return (
        monthly.groupBy("quarter")
        .agg(
            F.avg("fleet_mpg").alias("avg_quarterly_mpg"),
            F.avg("total_miles").alias("avg_quarterly_miles"),
        )
        .orderBy("quarter")
    )


def mpg_for_year(year: int) -> Column:
    """Return an aggregate that selects one year's MPG from ``yearly_trends``, or null if absent."""
    return F.max(F.when(F.col("year") == year, F.col("avg_yearly_mpg")))


def efficiency_change(
    yearly: DataFrame, first_year: int = 2009, last_year: int = 2013
) -> DataFrame:
    """Return one row with the percent change and trend in fleet MPG between two years."""
    first_mpg = mpg_for_year(first_year)
    last_mpg = mpg_for_year(last_year)
    pct_change = safe_divide(last_mpg - first_mpg, first_mpg) * 100
    return yearly.agg(
        first_mpg.alias("first_year_mpg"),
        last_mpg.alias("last_year_mpg"),
        pct_change.alias("change_percent"),
        _classify_trend(pct_change).alias("trend"),
    )


def driver_mpg_trend(driver_months: DataFrame, min_months: int = 12) -> DataFrame:
    """Compute each driver's annualized least-squares MPG slope, preserving gaps between months."""
    slope = round_half_up(F.regr_slope("mpg", "month_index") * 12, 4)
    return (
        driver_months.groupBy("driverid")
        .agg(
            F.count("*").alias("months"),
            month_index_label(F.min("month_index")).alias("first_month"),
            month_index_label(F.max("month_index")).alias("last_month"),
            slope.alias("mpg_per_year"),
            _classify_trend(slope).alias("trend"),
        )
        .filter(F.col("months") >= min_months)
    )
