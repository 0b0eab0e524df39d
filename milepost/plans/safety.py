"""Queries for the safety and efficiency reports."""

from pyspark.sql import DataFrame, SparkSession

from milepost.core.scratch import create_scratch_dir
from milepost.fleet import Fleet
from milepost.jobs import ingest, reporting
from milepost.operators import interventions, sketches


def _run_report(name: str, spark: SparkSession, data_dir: str) -> DataFrame:
    return reporting.SAFETY_REPORTS[name](Fleet.from_folder(spark, data_dir))


def driver_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 drivers, ranked by fewest risky events, then highest MPG."""
    return _run_report("driver_ranking", spark, data_dir)


def model_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report driver count, risky events, MPG and risk class per truck model."""
    return _run_report("model_performance", spark, data_dir)


def city_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 cities with the most risky events."""
    return _run_report("city_hotspots", spark, data_dir)


def driver_event_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count risky events by type for the 20 drivers with the most risky events."""
    return _run_report("driver_event_mix", spark, data_dir)


def mpg_by_risk_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare MPG statistics across three driver risk groups."""
    return _run_report("mpg_by_risk_group", spark, data_dir)


def velocity_by_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report speed statistics per risky event type."""
    return _run_report("velocity_by_event", spark, data_dir)


def idling_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 driver-city pairs with the most idling."""
    return _run_report("idling_hotspots", spark, data_dir)


def state_risk_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate drivers, cities, risky events and speed by state."""
    return _run_report("state_risk_summary", spark, data_dir)


def driver_model_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 highest-risk pairs of driver and truck model, with recommendations."""
    return _run_report("driver_model_mismatch", spark, data_dir)


def fleet_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five key fleet metrics."""
    return _run_report("fleet_statistics", spark, data_dir)


def safety_report_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all ten reports against catalog tables and return each report's row count."""
    database = ingest.create_scratch_database(spark, data_dir)
    ingest.store_summaries(spark, database)
    return reporting.run_safety_reports(spark, database, create_scratch_dir(spark))


def velocity_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate median and 95th percentile speed per risky event type."""
    return sketches.velocity_percentiles_approx(
        Fleet.from_folder(spark, data_dir).pings
    )


def vehicle_reassignment_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose truck swaps that reassign drivers flagged as critical to safer models."""
    fleet = Fleet.from_folder(spark, data_dir)
    return interventions.vehicle_reassignment_plan(
        reporting.driver_truck_pairings(fleet), fleet.trucks
    )
