"""Queries for raw table aggregates and the per-driver tables built by joining them."""

from pyspark.sql import DataFrame, SparkSession

from milepost.fleet import Fleet
from milepost.operators import drivers, summaries


def risky_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter pings to risky events."""
    return summaries.risky_events(Fleet.from_folder(spark, data_dir).pings)


def driver_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count risky events per driver."""
    return summaries.driver_risk(Fleet.from_folder(spark, data_dir).pings)


def model_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count risky events per truck model."""
    fleet = Fleet.from_folder(spark, data_dir)
    return summaries.model_risk(fleet.drivers_with_events, fleet.roster)


def city_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count risky events per city."""
    return summaries.city_risk(Fleet.from_folder(spark, data_dir).pings)


def event_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count risky events per event label."""
    return summaries.event_type_counts(Fleet.from_folder(spark, data_dir).pings)


def driver_mpg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each driver's miles, gas and MPG for the current period."""
    return summaries.driver_mpg(Fleet.from_folder(spark, data_dir).readings)


def truck_mpg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each truck's MPG for the current period."""
    return summaries.truck_mpg(Fleet.from_folder(spark, data_dir).readings)


def driver_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return event count, MPG, truck model and model event total for drivers with all four."""
    fleet = Fleet.from_folder(spark, data_dir)
    return drivers.driver_profile(
        fleet.driver_risk, fleet.driver_mpg, fleet.roster, fleet.model_risk
    )


def roster_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every rostered driver with event count, MPG and model event total where available."""
    fleet = Fleet.from_folder(spark, data_dir)
    return drivers.roster_metrics(
        fleet.roster, fleet.driver_risk, fleet.driver_mpg, fleet.model_risk
    )


def driver_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rostered driver's metrics, ranked fleet-wide and within their truck model."""
    fleet = Fleet.from_folder(spark, data_dir)
    return drivers.driver_scorecard(fleet.roster, fleet.driver_risk, fleet.driver_mpg)


def risk_mpg_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between risky events and MPG, fleet-wide and per truck model."""
    fleet = Fleet.from_folder(spark, data_dir)
    return drivers.risk_mpg_correlation(fleet.driver_risk, fleet.driver_mpg)
