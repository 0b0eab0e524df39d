"""Streaming job that incrementally updates a live table."""

from pyspark.sql import DataFrame, SparkSession

from milepost.core import storage
from milepost.fleet import Fleet
from milepost.sources.folders import stream_dataset
from milepost.streaming import aggregates, landing, patterns

LIVE_TABLES = {
    "pings": landing.LandedPings,
    "risk_summaries": aggregates.RiskSummaries,
    "last_locations": aggregates.LastLocations,
    "fuel_alerts": aggregates.FuelAlerts,
    "city_risk_windows": aggregates.CityRiskWindows,
    "idling_episodes": patterns.IdlingEpisodes,
    "risk_bursts": patterns.RiskBursts,
}


def run_stream(
    spark: SparkSession, table: str, source: str, output: str, every: str | None = None
) -> DataFrame:
    """Update a live table from new files in the source folder.

    If ``every`` sets a trigger interval, such as "5 minutes", the job keeps running. In either
    mode, it resumes from where the last run with the same output folder stopped.
    """
    if table not in LIVE_TABLES:
        raise ValueError(f"{table} is not one of {', '.join(LIVE_TABLES)}")
    table_cls = LIVE_TABLES[table]
    static_dfs = map(
        Fleet.from_folder(spark, source).dataset, table_cls.static_datasets
    )
    live_table = table_cls(spark, storage.join(output, f"live_{table}"), *static_dfs)
    live_table.start(
        stream_dataset(spark, source, table_cls.streamed_dataset), every
    ).awaitTermination()
    return live_table.read()
