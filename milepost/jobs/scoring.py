"""Jobs that compute, validate and publish fuel warnings, risk factors and composite scores."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.core import storage
from milepost.core.frames import with_known
from milepost.core.scratch import checkpoint_df
from milepost.errors import RowCountError
from milepost.fleet import Fleet
from milepost.jobs.support import write_job_report, run_concurrently
from milepost.operators import (
    alerts,
    audits,
    baselines,
    composite,
    locations,
    risk_factor,
)
from milepost.sources.catalog import table_sink
from milepost.sources.csv_files import read_csv_with_schema, write_csv


def export_fuel_warnings(
    spark: SparkSession, source: str, output: str, single_file: bool = False
) -> DataFrame:
    """Flag drivers whose MPG deviates from their historical baseline.

    Overwrites the ``fuel_warnings`` CSV export in the output folder and returns its rows.
    """
    warnings_df = checked_fuel_warnings(Fleet.from_folder(spark, source))
    return _export_with_summary(
        warnings_df, "fuel_warnings", alerts.alert_distribution, output, single_file
    )


def export_comprehensive_risk(
    spark: SparkSession,
    source: str,
    output: str,
    warnings_export: str | None = None,
    single_file: bool = False,
    multiline: bool = False,
) -> DataFrame:
    """Assign each driver a risk factor from 1 to 10 and flag those who also have a fuel alert.

    Alerts are read from ``warnings_export`` if provided, and computed otherwise.
    Overwrites the ``comprehensive_risk`` CSV export in the output folder and returns its rows.
    """
    fleet = Fleet.from_folder(spark, source)
    if warnings_export is None:
        warnings_df = fuel_alerts(fleet)
    else:
        warnings_df = read_csv_with_schema(
            spark, warnings_export, alerts.WARNINGS_SCHEMA, multiline
        )
    risk_df = checked_comprehensive_risk(fleet, warnings_df)
    return _export_with_summary(
        risk_df, "comprehensive_risk", risk_factor.risk_summary, output, single_file
    )


def explain_driver(spark: SparkSession, source: str, driverid: str) -> DataFrame:
    """Return the breakdown of a driver's risk factor."""
    factors = risk_factors(Fleet.from_folder(spark, source))
    return risk_factor.driver_risk_breakdown(factors, driverid)


def publish_risk_scores(
    spark: SparkSession, database: str, output: str, single_file: bool = False
) -> DataFrame:
    """Score each driver from 0 to 100 by behaviour, fuel efficiency, geography and vehicle.

    Overwrites the ``driver_risk_scores`` table and CSV export, and returns the written rows.
    """
    scores = composite_scores(Fleet.from_catalog(spark, database))
    name = "driver_risk_scores"
    summary_func = composite.composite_score_summary
    return _export_with_summary(
        table_sink(scores, database, name), name, summary_func, output, single_file
    )


def publish_driver_reviews(spark: SparkSession, database: str) -> DataFrame:
    """Publish monthly driver reviews with risky events per 1,000 miles, MPG and risk category.

    Overwrites the ``monthly_driver_review`` table and returns the written rows.
    """
    fleet = Fleet.from_catalog(spark, database)
    reviews = audits.monthly_driver_review(
        fleet.pings, fleet.readings, composite_scores(fleet)
    )
    return table_sink(reviews, database, "monthly_driver_review")


def fuel_alerts(fleet: Fleet) -> DataFrame:
    """Compute alerts against each driver's baseline, the only fuel input to the risk factor."""
    return alerts.compute_personal_alerts(
        fleet.driver_mpg, baselines.compute_driver_moments(fleet.trucks)
    )


def risk_factors(fleet: Fleet) -> DataFrame:
    """Compute the risk points, risk factor and flags for each driver."""
    return risk_factor.risk_factors(
        fleet.driver_risk, fuel_alerts(fleet), fleet.model_risk
    )


def composite_scores(fleet: Fleet) -> DataFrame:
    """Compute the component and composite scores for each driver."""
    exposure = locations.driver_geo_exposure(fleet.pings)
    return composite.driver_risk_scores(
        fleet.driver_risk, fleet.driver_mpg, exposure, fleet.roster, fleet.model_risk
    )


def checked_fuel_warnings(fleet: Fleet) -> DataFrame:
    """Compute fuel warnings and validate that the baseline joins did not duplicate driver rows."""
    current_mpg = checkpoint_df(fleet.driver_mpg)
    driver_baseline = baselines.driver_baseline(fleet.trucks)
    model_baseline, fleet_baseline = baselines.compute_model_and_fleet_baselines(
        fleet.trucks
    )
    return _validate_join_row_count(
        alerts.fuel_warnings(
            current_mpg, driver_baseline, model_baseline, fleet_baseline
        ),
        current_mpg,
        driver_baseline=(driver_baseline, "driverid"),
        model_baseline=(model_baseline, "model"),
    )


def checked_comprehensive_risk(fleet: Fleet, warnings_df: DataFrame) -> DataFrame:
    """Build the comprehensive risk table and validate that no join duplicated driver rows."""
    visits = checkpoint_df(locations.aggregate_city_visits(fleet.pings))
    fleet = fleet.with_fallbacks(
        driver_risk=locations.aggregate_visit_risk(visits, "driverid"),
        city_risk=locations.aggregate_visit_risk(visits, "city").filter(
            "risky_event_count > 0"
        ),
    )
    factors = risk_factor.risk_factors(fleet.driver_risk, warnings_df, fleet.model_risk)
    driver_locations = locations.get_locations_from_visits(visits)
    return _validate_join_row_count(
        risk_factor.comprehensive_risk(factors, driver_locations, fleet.city_risk),
        fleet.driver_risk,
        fuel_warnings=(warnings_df, "driverid"),
        model_risk=(fleet.model_risk, "model"),
        city_risk=(fleet.city_risk, "city"),
    )


def _export_with_summary(
    df: DataFrame,
    name: str,
    summary_func: Callable[[DataFrame], DataFrame],
    output: str,
    single_file: bool,
) -> DataFrame:
    """Concurrently export a materialized DataFrame and a report named after ``summary_func``."""
    tasks = [
        lambda: write_csv(df, storage.join(output, name), single_file=single_file),
        lambda: write_job_report(
            summary_func(df), output, summary_func.__name__, single_file
        ),
    ]
    run_concurrently(df.sparkSession, tasks)
    return df


def _validate_join_row_count(
    joined_df: DataFrame, base_df: DataFrame, **lookups: tuple[DataFrame, str]
) -> DataFrame:
    """Materialize ``joined_df`` and raise if its row count differs from that of ``base_df``.

    Left joins never drop rows, so equal counts rule out fan-out in every join. Only on a mismatch
    are ``lookups`` scanned for duplicate join keys, so the error can name the input responsible.
    """
    joined_df = checkpoint_df(joined_df)
    actual = joined_df.count()
    expected = base_df.count()
    if actual == expected:
        return joined_df
    duplicate_key_errors = [
        f"{name} repeats a {key}"
        for name, (df, key) in lookups.items()
        if not with_known(df, key)
        .groupBy(key)
        .count()
        .filter(F.col("count") > 1)
        .isEmpty()
    ]
    raise RowCountError(
        f"joins turned {expected} rows into {actual}: {', '.join(duplicate_key_errors)}"
    )
