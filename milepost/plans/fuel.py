"""Queries for MPG baselines and fuel alerts."""

from pyspark.sql import DataFrame, SparkSession

from milepost.core.scratch import create_scratch_dir
from milepost.fleet import Fleet
from milepost.jobs import scoring
from milepost.operators import alerts, baselines, sketches, trimming, usage


def _load_trucks(spark: SparkSession, data_dir: str) -> DataFrame:
    return Fleet.from_folder(spark, data_dir).trucks


def driver_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute historical MPG mean, standard deviation, quartiles and outlier fences per driver."""
    return baselines.driver_baseline(_load_trucks(spark, data_dir))


def model_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the historical MPG baseline for each truck model."""
    return baselines.model_baseline(_load_trucks(spark, data_dir))


def fleet_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fleet's historical MPG baseline and a summary of driver baselines."""
    return baselines.fleet_baseline(_load_trucks(spark, data_dir))


def baseline_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, average MPG and average spread of driver baselines."""
    return baselines.baseline_summary(
        baselines.compute_driver_moments(_load_trucks(spark, data_dir))
    )


def trimmed_driver_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute driver baselines, iteratively removing critical outliers until none remain."""
    return trimming.trimmed_driver_baseline(_load_trucks(spark, data_dir))


def model_mpg_quartiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate MPG quartiles and outlier fences per truck model."""
    return sketches.model_mpg_quartiles_approx(_load_trucks(spark, data_dir))


def fuel_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each driver's current MPG with the driver, truck model and fleet baselines."""
    return scoring.export_fuel_warnings(spark, data_dir, create_scratch_dir(spark))


def alert_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count drivers by fuel alert level, by direction and by whether they need attention."""
    return alerts.alert_distribution(
        scoring.fuel_alerts(Fleet.from_folder(spark, data_dir))
    )


def fuel_alert_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all drivers whose fuel use needs attention, largest MPG drop first."""
    return alerts.fuel_alert_list(
        scoring.fuel_alerts(Fleet.from_folder(spark, data_dir))
    )


def excess_fuel_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gallons used in excess of driver baselines, aggregated by truck model."""
    return alerts.excess_fuel_use(
        scoring.fuel_alerts(Fleet.from_folder(spark, data_dir))
    )


def rolling_fuel_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find past months in which a driver's MPG was anomalous relative to their preceding year."""
    return alerts.rolling_fuel_anomalies(
        usage.driver_months(_load_trucks(spark, data_dir))
    )
