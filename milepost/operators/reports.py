"""The ten safety and efficiency reports.

Pings are aggregated before any join. Ties are broken by the row's key.
``roster`` is always the result of ``summaries.driver_models``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from milepost.core.frames import union_all, with_known
from milepost.functions.aggregates import total
from milepost.functions.numeric import label_by_thresholds, round_half_up, rounded_ratio
from milepost.functions.pings import RISKY_LABELS
from milepost.operators.drivers import driver_profile, roster_metrics, driver_rank_key
from milepost.operators.summaries import risky_events

# Report labels, ordered from highest to lowest risk.
RECOMMENDATIONS = (
    "CRITICAL - Reassign Vehicle",
    "HIGH - Monitor Closely",
    "ACCEPTABLE",
)
MODEL_CATEGORIES = ("High Risk", "Medium Risk", "Low Risk")
CRITICAL = RECOMMENDATIONS[0]

# Risky event counts above which a driver or a truck model is flagged.
DRIVER_EVENT_THRESHOLD = 6
MODEL_EVENT_THRESHOLD = 50


def driver_ranking(
    driver_risk: DataFrame, driver_mpg: DataFrame, roster: DataFrame, k: int = 20
) -> DataFrame:
    """Return the top ``k`` drivers by fewest risky events, then highest MPG."""
    top_k = (
        driver_profile(driver_risk, driver_mpg, roster)
        .orderBy(driver_rank_key(), "driverid")
        .limit(k)
    )
    # The top k rows are a prefix of the full ordering, so their ranks match the fleet-wide ranks.
    rank = F.rank().over(Window.orderBy(driver_rank_key())).alias("performance_rank")
    ranked = top_k.select("driverid", "model", "risky_event_count", "avg_mpg", rank)
    return ranked.orderBy("performance_rank", "driverid")


def model_performance(
    roster: DataFrame,
    driver_risk: DataFrame,
    driver_mpg: DataFrame,
    model_risk: DataFrame,
    thresholds: Sequence[float] = (5, 3),
) -> DataFrame:
    """Aggregate drivers, risky events and MPG per truck model.

    The risk category depends on which ``thresholds`` the mean event count strictly exceeds.
    """
    by_model = roster_metrics(roster, driver_risk, driver_mpg).groupBy("model")
    category = label_by_thresholds(
        F.col("avg_risk_events"), thresholds, MODEL_CATEGORIES, strict=True
    )
    return (
        by_model.agg(
            F.count("*").alias("driver_count"),
            F.avg("risky_event_count").alias("avg_risk_events"),
            F.avg("avg_mpg").alias("avg_fuel_efficiency"),
        )
        .join(_rename_event_count(model_risk, "total_model_risk"), "model", "left")
        .withColumn("risk_category", category)
        .orderBy(F.desc("avg_risk_events"), F.asc_nulls_last("model"))
    )


def city_hotspots(pings: DataFrame, city_risk: DataFrame, k: int = 20) -> DataFrame:
    """Return the top ``k`` cities by risky events, with risk percentage, speed and idling."""
    sort_cols = (
        F.desc("risky_events"),
        F.asc_nulls_last("city"),
        F.asc_nulls_last("state"),
    )
    cities = pings.groupBy("city", "state").agg(
        *_risk_share_columns(F.count("*"), F.sum("event_ind")),
        F.avg("velocity").alias("avg_velocity"),
        F.sum("idling_ind").alias("idling_events"),
    )
    return (
        cities.filter(F.col("risky_events") > 0)
        .join(_rename_event_count(city_risk, "city_total_risk"), "city", "left")
        .orderBy(*sort_cols)
        .limit(k)
    )


def driver_event_mix(
    pings: DataFrame, roster: DataFrame, driver_risk: DataFrame, k: int = 20
) -> DataFrame:
    """Count risky events by type for the ``k`` drivers with the most, and add the summary count."""
    event = F.col("event")
    type_counts = (
        F.count_if(event == label).alias(name) for label, name in RISKY_LABELS.items()
    )
    by_driver = risky_events(pings).groupBy("driverid")
    event_counts = by_driver.agg(*type_counts, F.count("*").alias("total_risky_events"))
    return (
        roster.join(event_counts, "driverid")
        .join(_rename_event_count(driver_risk, "reported_risk_count"), "driverid")
        .orderBy(F.desc("total_risky_events"), "driverid")
        .limit(k)
    )


def mpg_by_risk_group(
    driver_risk: DataFrame, driver_mpg: DataFrame, thresholds: tuple[int, int] = (7, 4)
) -> DataFrame:
    """Compute MPG statistics for drivers with high, medium and low risky event counts."""
    high, medium = thresholds
    labels = (
        f"High Risk ({high}+)",
        f"Medium Risk ({medium}-{high - 1})",
        f"Low Risk (0-{medium - 1})",
    )
    return (
        driver_profile(driver_risk, driver_mpg)
        .groupBy(
            label_by_thresholds(F.col("risky_event_count"), thresholds, labels).alias(
                "risk_group"
            )
        )
        .agg(
            F.count("*").alias("driver_count"),
            round_half_up(F.avg("avg_mpg")).alias("avg_mpg"),
            round_half_up(F.min("avg_mpg")).alias("min_mpg"),
            round_half_up(F.max("avg_mpg")).alias("max_mpg"),
            round_half_up(F.stddev_pop("avg_mpg")).alias("stddev_mpg"),
        )
        .orderBy(F.desc("avg_mpg"), "risk_group")
    )


def velocity_by_event(pings: DataFrame) -> DataFrame:
    """Compute speed statistics per risky event type, with the exact median and 95th percentile.

    Pings are pre-aggregated by integer speed in mph, so each type's percentiles are computed from
    a small histogram regardless of the number of pings.
    """
    histogram = risky_events(pings).groupBy("event", "velocity").count()
    speed = F.col("velocity")
    frequency = F.col("count")
    non_null_count = F.sum(F.when(speed.isNotNull(), frequency))
    percentiles = F.percentile(speed, [0.5, 0.95], frequency)
    return (
        histogram.groupBy("event")
        .agg(
            F.sum(frequency).alias("event_count"),
            rounded_ratio(F.sum(speed * frequency), non_null_count).alias(
                "avg_velocity"
            ),
            F.min(speed).alias("min_velocity"),
            F.max(speed).alias("max_velocity"),
            percentiles[0].alias("median_velocity"),
            percentiles[1].alias("p95_velocity"),
        )
        .orderBy(F.desc("avg_velocity"), F.asc_nulls_last("event"))
    )


def idling_hotspots(
    pings: DataFrame,
    roster: DataFrame,
    driver_risk: DataFrame,
    idling_threshold: int = 5,
    k: int = 20,
) -> DataFrame:
    """Return the top ``k`` (rostered driver, city) pairs by idling ping count."""
    sort_cols = (F.desc("idling_count"), "driverid", F.asc_nulls_last("city"))
    idling_count = F.sum("idling_ind")
    visits = with_known(pings, "driverid").groupBy("driverid", "city")
    visits = visits.agg(
        F.count("*").alias("total_observations"),
        idling_count.alias("idling_count"),
        rounded_ratio(idling_count * 100, F.count("*")).alias("idling_percentage"),
    )
    return (
        roster.join(visits.filter(F.col("idling_count") > idling_threshold), "driverid")
        .join(driver_risk, "driverid", "left")
        .fillna(0, "risky_event_count")
        .orderBy(*sort_cols)
        .limit(k)
    )


def state_risk_summary(pings: DataFrame) -> DataFrame:
    """Aggregate distinct drivers, distinct cities, risky events and average speed per state.

    Cities and drivers are deduplicated separately. With both distinct counts in one aggregation,
    Spark would expand every ping into three rows.
    """
    cities = pings.groupBy("state", "city").agg(
        F.count("*").alias("pings"),
        F.sum("event_ind").alias("risky"),
        F.sum("velocity").alias("speed_sum"),
        F.count("velocity").alias("speeds"),
    )
    drivers = pings.select("state", "driverid").distinct()
    return (
        cities.unionByName(drivers, allowMissingColumns=True)
        .groupBy("state")
        .agg(
            F.count("driverid").alias("unique_drivers"),
            F.count("city").alias("unique_cities"),
            *_risk_share_columns(F.sum("pings"), F.sum("risky")),
            rounded_ratio(F.sum("speed_sum"), F.sum("speeds")).alias("avg_velocity"),
        )
        .orderBy(F.desc("risky_events"), F.asc_nulls_last("state"))
    )


def driver_model_pairings(
    roster: DataFrame,
    driver_risk: DataFrame,
    model_risk: DataFrame,
    driver_mpg: DataFrame,
    driver_threshold: int = DRIVER_EVENT_THRESHOLD,
    model_threshold: int = MODEL_EVENT_THRESHOLD,
) -> DataFrame:
    """Label each driver-model pair by how many of the two event thresholds it exceeds."""
    driver_events = F.col("risky_event_count")
    model_events = F.col("model_risky_events")
    breach_count = (driver_events > driver_threshold).cast("int") + (
        model_events > model_threshold
    ).cast("int")
    return driver_profile(driver_risk, driver_mpg, roster, model_risk).select(
        "driverid",
        "model",
        driver_events.alias("driver_risk"),
        model_events.alias("model_risk"),
        (driver_events + model_events).alias("combined_risk"),
        "avg_mpg",
        label_by_thresholds(breach_count, (2, 1), RECOMMENDATIONS).alias(
            "recommendation"
        ),
    )


def driver_model_mismatch(pairings: DataFrame, k: int = 20) -> DataFrame:
    """Return the top ``k`` rows of ``driver_model_pairings`` by combined risk."""
    return pairings.orderBy(F.desc("combined_risk"), "driverid").limit(k)


def fleet_statistics(
    roster: DataFrame, driver_risk: DataFrame, driver_mpg: DataFrame, pings: DataFrame
) -> DataFrame:
    """Return the five fleet-level summary metrics as (metric, value) rows."""
    ping_metrics = {
        "Total Geolocation Events": F.count("*"),
        "Risky Geolocation Events": F.sum("event_ind"),
    }
    return union_all(
        [
            _unpivot_metrics(roster, {"Total Drivers": F.count("*")}),
            _unpivot_metrics(
                driver_risk, {"Total Risky Events": total(F.col("risky_event_count"))}
            ),
            _unpivot_metrics(
                driver_mpg, {"Average MPG": round_half_up(F.avg("avg_mpg"))}
            ),
            _unpivot_metrics(pings, ping_metrics),
        ]
    )


def _unpivot_metrics(df: DataFrame, metrics: dict[str, Column]) -> DataFrame:
    aggregated = df.agg(
        *(expr.cast("double").alias(name) for name, expr in metrics.items())
    )
    return aggregated.unpivot([], list(metrics), "metric", "value")


def _risk_share_columns(total_count: Column, risky_count: Column) -> list[Column]:
    return [
        total_count.alias("total_events"),
        risky_count.alias("risky_events"),
        rounded_ratio(risky_count * 100, total_count).alias("risk_percentage"),
    ]


def _rename_event_count(summary: DataFrame, name: str) -> DataFrame:
    return summary.withColumnRenamed("risky_event_count", name)
