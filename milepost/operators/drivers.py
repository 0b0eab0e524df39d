"""Combined safety and fuel efficiency metrics, one row per driver.

``roster`` is always the result of ``summaries.driver_models``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.core.frames import IS_TOTAL, aggregate_with_grand_total, with_known
from milepost.core.joins import join_category
from milepost.core.ranking import with_competition_ranks
from milepost.core.scratch import checkpoint_df
from milepost.functions.numeric import round_half_up
from milepost.operators.summaries import sum_events_by_model


def with_model_risk(
    drivers: DataFrame, model_risk: DataFrame, how: str = "left"
) -> DataFrame:
    """Add ``model_risky_events``, the total risky event count for each driver's truck model."""
    totals = model_risk.select(
        "model", F.col("risky_event_count").alias("model_risky_events")
    )
    joined = join_category(drivers, totals, "model", how, spread_by="driverid")
    return joined.select(*drivers.columns, "model_risky_events")


def driver_profile(
    driver_risk: DataFrame,
    driver_mpg: DataFrame,
    roster: DataFrame | None = None,
    model_risk: DataFrame | None = None,
) -> DataFrame:
    """Inner join each driver's event count and MPG, optionally with model and model total."""
    profile = driver_risk.join(driver_mpg.select("driverid", "avg_mpg"), "driverid")
    if roster is None:
        return profile
    profile = profile.join(roster, "driverid")
    return (
        profile if model_risk is None else with_model_risk(profile, model_risk, "inner")
    )


def roster_metrics(
    roster: DataFrame,
    driver_risk: DataFrame,
    driver_mpg: DataFrame,
    model_risk: DataFrame | None = None,
) -> DataFrame:
    """Left join event counts and MPG onto the roster, leaving nulls for unmatched drivers."""
    metrics = roster.join(driver_risk, "driverid", "left")
    metrics = metrics.join(driver_mpg.select("driverid", "avg_mpg"), "driverid", "left")
    return metrics if model_risk is None else with_model_risk(metrics, model_risk)


def driver_rank_key() -> Column:
    """Return the driver sort key: risky events ascending, then MPG descending with nulls last."""
    mpg = F.col("avg_mpg")
    return F.struct(
        "risky_event_count", mpg.isNull().alias("no_mpg"), (-mpg).alias("thirst")
    )


def driver_scorecard(
    roster: DataFrame, driver_risk: DataFrame, driver_mpg: DataFrame
) -> DataFrame:
    """Return each rostered driver's metrics with fleet-wide and per-model ranks.

    Only drivers with both pings and readings are ranked.
    """
    fuel = driver_mpg.select("driverid", "avg_mpg", F.lit(True).alias("has_readings"))
    drivers = roster.join(driver_risk, "driverid", "left").join(
        fuel, "driverid", "left"
    )
    is_rankable = F.when(F.col("risky_event_count").isNotNull(), F.col("has_readings"))
    drivers = checkpoint_df(drivers.withColumn("competes", is_rankable))

    rank_partitions = {"fleet_rank": ["competes"], "model_rank": ["competes", "model"]}
    ranked = with_competition_ranks(
        drivers, rank_partitions, driver_rank_key(), "driverid"
    )
    return with_model_risk(ranked, sum_events_by_model(drivers)).select(
        "driverid",
        "model",
        "risky_event_count",
        "avg_mpg",
        "model_risky_events",
        *rank_partitions
    )


def risk_mpg_correlation(
    driver_risk: DataFrame, driver_mpg: DataFrame, min_drivers: int = 3
) -> DataFrame:
    """Compute the Pearson correlation of risky events and MPG, fleet-wide and per model."""
    joined = driver_risk.join(with_known(driver_mpg, "avg_mpg"), "driverid")
    events = F.col("risky_event_count")
    mpg = F.col("avg_mpg")
    both_vary = (F.min(events) < F.max(events)) & (F.min(mpg) < F.max(mpg))
    # The built-in corr raises an error on a constant column in ANSI mode.
    pearson = F.try_divide(
        F.covar_pop(events, mpg), F.stddev_pop(events) * F.stddev_pop(mpg)
    )
    correlation = F.when(
        (F.count("*") >= min_drivers) & both_vary, round_half_up(pearson, 4)
    )
    aggregated = aggregate_with_grand_total(
        joined,
        "model",
        F.count("*").alias("driver_count"),
        correlation.alias("correlation"),
    )
    return aggregated.filter(F.col(IS_TOTAL) | F.col("model").isNotNull()).select(
        F.when(F.col(IS_TOTAL), "fleet").otherwise("model").alias("scope"),
        "model",
        "driver_count",
        "correlation",
    )
