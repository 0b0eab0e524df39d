"""Streaming queries. Each runs until all available input files have been processed."""

from pyspark.sql import DataFrame, SparkSession

from milepost.core.scratch import create_scratch_dir
from milepost.jobs.live import run_stream
from milepost.streaming.landing import daily_ping_counts


def stream_ping_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the ping stream into a deduplicated landing table and return daily counts."""
    return daily_ping_counts(
        run_stream(spark, "pings", data_dir, create_scratch_dir(spark))
    )


def stream_risk_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update risky event counts per driver, model, city and event type as pings arrive."""
    return run_stream(spark, "risk_summaries", data_dir, create_scratch_dir(spark))


def stream_last_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each driver's last known location as pings arrive."""
    return run_stream(spark, "last_locations", data_dir, create_scratch_dir(spark))


def stream_fuel_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each driver's fuel alert as readings arrive."""
    return run_stream(spark, "fuel_alerts", data_dir, create_scratch_dir(spark))


def stream_city_risk_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count risky events per city in one-hour sliding windows, updating as late pings arrive."""
    return run_stream(spark, "city_risk_windows", data_dir, create_scratch_dir(spark))


def stream_idling_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect long idling episodes per truck, extending and merging them as pings arrive."""
    return run_stream(spark, "idling_episodes", data_dir, create_scratch_dir(spark))


def stream_risk_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit alerts when a driver has three or more risky events within 30 minutes."""
    return run_stream(spark, "risk_bursts", data_dir, create_scratch_dir(spark))
