"""Queries for the roster's monthly usage history and trends."""

from pyspark.sql import DataFrame, SparkSession

from milepost.core.scratch import create_scratch_dir
from milepost.fleet import Fleet
from milepost.jobs import ingest, reporting
from milepost.operators import audits, trends, usage


def usage_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the roster by month with MPG and calendar fields, keeping empty and invalid rows."""
    return usage.usage_history(Fleet.from_folder(spark, data_dir).trucks)


def trucks_time_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and return the catalog table of cleaned monthly miles, gas and MPG per driver."""
    database = ingest.create_scratch_database(spark, data_dir, ["trucks"])
    return reporting.rebuild_time_series(spark, database, create_scratch_dir(spark))


def monthly_fleet_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fleet's driver count, miles, gas and MPG by month."""
    return trends.monthly_fleet_report(Fleet.from_folder(spark, data_dir).series)


def yearly_fleet_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fleet's driver count, mean MPG, miles and gas by year."""
    return trends.yearly_fleet_report(Fleet.from_folder(spark, data_dir).series)


def best_worst_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five and bottom five months by mean MPG."""
    return trends.best_worst_months(Fleet.from_folder(spark, data_dir).series)


def fleet_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unrounded monthly fleet time series used for trends and forecasting."""
    return trends.fleet_monthly(Fleet.from_folder(spark, data_dir).series)


def yearly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate fleet MPG, miles and gas by year, weighting each month equally."""
    return trends.yearly_trends(fleet_monthly(spark, data_dir))


def seasonal_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate fleet MPG and mileage by calendar quarter."""
    return trends.seasonal_patterns(fleet_monthly(spark, data_dir))


def efficiency_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the direction and size of the change in fleet MPG from 2009 to 2013."""
    return trends.efficiency_change(yearly_trends(spark, data_dir))


def driver_mpg_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each driver's historical MPG trend."""
    return trends.driver_mpg_trend(
        usage.driver_months(Fleet.from_folder(spark, data_dir).trucks)
    )


def mpg_change_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose yearly fleet MPG changes per model into efficiency, mix, joiners and leavers."""
    return audits.mpg_change_causes(Fleet.from_folder(spark, data_dir).series)
