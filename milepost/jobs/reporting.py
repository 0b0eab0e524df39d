"""Jobs that build safety reports, the monthly time series and trend reports from catalog tables."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.core import storage
from milepost.core.frames import union_all
from milepost.core.scratch import checkpoint_df
from milepost.fleet import Fleet
from milepost.jobs.support import log, run_concurrently, started_together, step
from milepost.operators import reports, trends, usage
from milepost.sources.catalog import (
    read_table,
    publish_staged,
    rebuild_table,
    table_sink,
)
from milepost.sources.csv_files import read_csv_with_schema, write_csv


def driver_truck_pairings(fleet: Fleet) -> DataFrame:
    """Return each driver with their truck model and a recommendation."""
    return reports.driver_model_pairings(
        fleet.roster, fleet.driver_risk, fleet.model_risk, fleet.driver_mpg
    )


# Safety report builders, in export order.
SAFETY_REPORTS: dict[str, Callable[[Fleet], DataFrame]] = {
    "driver_ranking": lambda fleet: reports.driver_ranking(
        fleet.driver_risk, fleet.driver_mpg, fleet.roster
    ),
    "model_performance": lambda fleet: reports.model_performance(
        fleet.roster, fleet.driver_risk, fleet.driver_mpg, fleet.model_risk
    ),
    "city_hotspots": lambda fleet: reports.city_hotspots(fleet.pings, fleet.city_risk),
    "driver_event_mix": lambda fleet: reports.driver_event_mix(
        fleet.pings, fleet.roster, fleet.drivers_with_events
    ),
    "mpg_by_risk_group": lambda fleet: reports.mpg_by_risk_group(
        fleet.driver_risk, fleet.driver_mpg
    ),
    "velocity_by_event": lambda fleet: reports.velocity_by_event(fleet.pings),
    "idling_hotspots": lambda fleet: reports.idling_hotspots(
        fleet.pings, fleet.roster, fleet.drivers_with_events
    ),
    "state_risk_summary": lambda fleet: reports.state_risk_summary(fleet.pings),
    "driver_model_mismatch": lambda fleet: reports.driver_model_mismatch(
        driver_truck_pairings(fleet)
    ),
    "fleet_statistics": lambda fleet: reports.fleet_statistics(
        fleet.roster, fleet.drivers_with_events, fleet.driver_mpg, fleet.pings
    ),
}

TREND_REPORTS = {
    "monthly_fleet_report": trends.monthly_fleet_report,
    "yearly_fleet_report": trends.yearly_fleet_report,
    "best_worst_months": trends.best_worst_months,
}


def run_safety_reports(
    spark: SparkSession, database: str, output: str, single_file: bool = False
) -> DataFrame:
    """Write the ten safety reports as numbered CSV exports, stopping at the first failure.

    Reports are computed concurrently and exported in order. Returns each report's number, name
    and exported row count.
    """
    fleet = Fleet.from_catalog(spark, database).opened()

    def compute_report(name: str) -> DataFrame:
        return checkpoint_df(SAFETY_REPORTS[name](fleet))

    row_count_dfs = []
    with started_together(
        spark, [partial(compute_report, name) for name in SAFETY_REPORTS]
    ) as futures:
        for number, (name, future) in enumerate(zip(SAFETY_REPORTS, futures), start=1):
            with step(f"report {number}, {name}"):
                exported_df = _export_report(
                    future.result(), output, f"{number:02}_{name}", single_file
                )
            label_cols = F.lit(number).alias("report_no"), F.lit(name).alias("report")
            row_count_dfs.append(
                exported_df.agg(*label_cols, F.count("*").alias("row_count"))
            )
    return union_all(row_count_dfs)


def rebuild_time_series(
    spark: SparkSession, database: str, output: str, single_file: bool = False
) -> DataFrame:
    """Rebuild the monthly time series from the roster and export its three trend reports.

    Replaces ``trucks_time_series`` only after all new rows are written, and returns the new table.
    """
    series = table_sink(
        Fleet.from_catalog(spark, database).series, database, "trucks_time_series"
    )

    def export_trend_report(name: str) -> None:
        _export_report(
            checkpoint_df(TREND_REPORTS[name](series)), output, name, single_file
        )

    export_tasks = [partial(export_trend_report, name) for name in TREND_REPORTS]
    row_count, *_ = run_concurrently(spark, [series.count, *export_tasks])
    log.info("trucks_time_series holds %d rows", row_count)
    return series


def clean_usage_table(spark: SparkSession, database: str, name: str) -> DataFrame:
    """Rewrite a monthly miles and gas table, dropping invalid rows and adding MPG, year and month.

    Returns monthly summaries from before and after cleaning, both read from the catalog.
    """

    def summarize_table(phase: str) -> DataFrame:
        return usage.summarize_monthly_usage(read_table(spark, database, name), phase)

    publish_staged(spark, database, name)
    before_df = checkpoint_df(summarize_table("before"))
    rebuild_table(spark, database, name, usage.cleaned_usage)
    return before_df.unionByName(summarize_table("after"))


def _export_report(
    df: DataFrame, output: str, report_name: str, single_file: bool
) -> DataFrame:
    """Write all report rows in order as CSV to ``<output>/<report_name>`` and read them back."""
    path = storage.join(output, report_name)
    write_csv(df, path, single_file=single_file)
    log.info("delivered %s", path)
    return read_csv_with_schema(df.sparkSession, path, df.schema, multiline=True)
