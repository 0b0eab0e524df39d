"""Driver risk factor: a score from 1 to 10 based on risky events, fuel use and truck model."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from milepost.core.frames import union_all, aggregate_with_all_row, with_known
from milepost.core.joins import join_category
from milepost.core.scratch import checkpoint_df
from milepost.functions.numeric import (
    clip,
    label_by_thresholds,
    is_true,
    safe_divide,
    round_half_even,
)
from milepost.operators.alerts import NORMAL
from milepost.operators.drivers import with_model_risk

# Risk levels and the minimum risk factor for each. The last level has no minimum.
RISK_LEVELS = ("HIGH RISK", "MEDIUM RISK", "LOW RISK")
RISK_THRESHOLDS = (7.0, 5.0)

_FUEL_COLUMNS = (
    "model",
    "total_miles",
    "total_gas",
    "avg_mpg",
    "hist_mean",
    "z_score_personal",
    "pct_dev_personal",
    "alert_level",
)
_SCORE_COMPONENT_COLUMNS = ("base_event_risk", "fuel_penalty", "model_penalty")
_RISK_RESULT_COLUMNS = (
    "risk_factor",
    "risk_level",
    "high_risk_flag",
    "fuel_alert",
    "dual_concern",
)
_LOCATION_COLUMNS = ("primary_city", "last_state", "last_latitude", "last_longitude")
_FUEL_STATUS_COLUMNS = (
    "risky_event_count",
    "avg_mpg",
    "hist_mean",
    "pct_dev_personal",
    "alert_level",
)
_BREAKDOWN_COLUMNS = (
    "driverid",
    "risky_event_count",
    "z_score_personal",
    *_SCORE_COMPONENT_COLUMNS,
    "risk_factor_raw",
    "risk_factor",
)


def normalize_by_max(df: DataFrame, column: str) -> Column:
    """Divide a column by its maximum in ``df``, returning null unless the maximum is positive."""
    return safe_divide(F.col(column), df.agg(F.max(column)).scalar())


def join_risk_inputs(
    driver_risk: DataFrame, warnings: DataFrame, model_risk: DataFrame
) -> DataFrame:
    """Left join fuel metrics and the truck model's risky event count onto ``driver_risk``."""
    drivers = driver_risk.join(
        warnings.select("driverid", *_FUEL_COLUMNS), "driverid", "left"
    )
    return with_model_risk(drivers, model_risk)


def base_event_risk(risk_inputs: DataFrame, scale: float = 7) -> Column:
    """Scale the risky event count from 1 (no events) to ``1 + scale`` (the fleet maximum)."""
    return 1 + normalize_by_max(risk_inputs, "risky_event_count") * scale


def fuel_penalty(cap: float = 2.0) -> Column:
    """Return the absolute personal z-score, capped at ``cap``, or 0 if fuel data is missing."""
    return F.coalesce(clip(F.abs("z_score_personal"), 0.0, cap), F.lit(0.0))


def model_penalty(risk_inputs: DataFrame) -> Column:
    """Return a penalty from 0 to 1, relative to the riskiest truck model in ``risk_inputs``."""
    return F.coalesce(normalize_by_max(risk_inputs, "model_risky_events"), F.lit(0.0))


def risk_factor(
    df: DataFrame,
    bounds: tuple[float, float] = (1.0, 10.0),
    cuts: Sequence[float] = RISK_THRESHOLDS,
) -> DataFrame:
    """Sum the three score components and derive the risk level from the clipped, rounded total."""
    raw_score = (
        F.col("base_event_risk") + F.col("fuel_penalty") + F.col("model_penalty")
    )
    factor = round_half_even(clip(raw_score, *bounds), 2)
    level = label_by_thresholds(factor, cuts, RISK_LEVELS)
    return df.withColumns(
        {"risk_factor_raw": raw_score, "risk_factor": factor, "risk_level": level}
    )


def risk_flags(df: DataFrame, cut: float = RISK_THRESHOLDS[0]) -> DataFrame:
    """Add non-null flags for high risk, a fuel alert, and both combined."""
    is_high_risk = is_true(F.col("risk_factor") >= cut)
    has_fuel_alert = is_true(F.col("alert_level") != NORMAL)
    is_dual_concern = is_high_risk & has_fuel_alert
    return df.withColumns(
        {
            "high_risk_flag": is_high_risk,
            "fuel_alert": has_fuel_alert,
            "dual_concern": is_dual_concern,
        }
    )


def risk_factors(
    driver_risk: DataFrame, warnings: DataFrame, model_risk: DataFrame
) -> DataFrame:
    """Compute score components, risk factor, level and flags for each row of ``driver_risk``.

    The joined inputs are checkpointed because computing the fleet-wide maxima reads them again.
    """
    risk_inputs = checkpoint_df(join_risk_inputs(driver_risk, warnings, model_risk))
    components = (
        base_event_risk(risk_inputs),
        fuel_penalty(),
        model_penalty(risk_inputs),
    )
    scored = risk_inputs.withColumns(
        dict(zip(_SCORE_COMPONENT_COLUMNS, components, strict=True))
    )
    return scored.transform(risk_factor).transform(risk_flags)


def with_locations(factors: DataFrame, locations: DataFrame) -> DataFrame:
    """Add each driver's primary city and last known position."""
    return factors.join(
        locations.select("driverid", *_LOCATION_COLUMNS), "driverid", "left"
    )


def comprehensive_risk(
    factors: DataFrame, locations: DataFrame, city_risk: DataFrame
) -> DataFrame:
    """Build the full risk table: ``risk_factors`` plus locations and primary city event counts."""
    cities = city_risk.select("city", "risky_event_count").toDF(
        "primary_city", "city_risky_events"
    )
    return (
        with_locations(factors, locations)
        .transform(join_category, cities, "primary_city", spread_by="driverid")
        .fillna(0, "city_risky_events")
        .select(
            "driverid",
            *_FUEL_COLUMNS,
            "risky_event_count",
            *_SCORE_COMPONENT_COLUMNS,
            *_RISK_RESULT_COLUMNS,
            *_LOCATION_COLUMNS,
            "model_risky_events",
            "city_risky_events",
        )
    )


def model_penalty_table(risk: DataFrame) -> DataFrame:
    """Return each truck model's risky event count and penalty, sorted by descending penalty."""
    models = with_known(risk, "model").select(
        "model", "model_risky_events", "model_penalty"
    )
    return models.distinct().orderBy(F.desc("model_penalty"), "model")


def risk_summary(risk: DataFrame) -> DataFrame:
    """Aggregate driver counts, flag counts and risk factors by risk level, plus an ``ALL`` row."""
    summary = aggregate_with_all_row(
        risk,
        "risk_level",
        F.count("*").alias("driver_count"),
        F.count_if("high_risk_flag").alias("high_risk_count"),
        F.count_if("fuel_alert").alias("fuel_alert_count"),
        F.count_if("dual_concern").alias("dual_concern_count"),
        F.avg("risk_factor").alias("avg_risk_factor"),
        F.max("risk_factor").alias("max_risk_factor"),
    )
    percent = safe_divide(F.col("driver_count"), risk.agg(F.count("*")).scalar()) * 100
    level_col, count_col, *other_cols = summary.columns
    return summary.select(
        level_col, count_col, percent.alias("fleet_percent"), *other_cols
    ).orderBy(level_col)


def risk_level_distribution(risk: DataFrame) -> DataFrame:
    """Return the number and percentage of drivers at each risk level."""
    summary = risk_summary(risk).filter(F.col("risk_level").isin(*RISK_LEVELS))
    return summary.select("risk_level", "driver_count", "fleet_percent")


def high_risk_drivers(risk: DataFrame) -> DataFrame:
    """Return high-risk drivers with scores, fuel status and location, highest risk factor first."""
    return (
        risk.filter("high_risk_flag")
        .select(
            "driverid",
            "model",
            "risk_factor",
            *_SCORE_COMPONENT_COLUMNS,
            *_FUEL_STATUS_COLUMNS,
            "fuel_alert",
            "dual_concern",
            "primary_city",
            "last_state",
        )
        .orderBy(F.desc("risk_factor"), "driverid")
    )


def dual_concern_drivers(risk: DataFrame) -> DataFrame:
    """Return high-risk drivers who also have a fuel alert."""
    return risk.filter("dual_concern").select(
        "driverid",
        "model",
        "risk_factor",
        *_FUEL_STATUS_COLUMNS,
        "primary_city",
        "last_state",
        "total_miles",
    )


def driver_risk_breakdown(factors: DataFrame, driverid: str) -> DataFrame:
    """Return one driver's risk factor breakdown, or an empty DataFrame for an unknown ID."""
    return factors.filter(F.col("driverid") == driverid).select(*_BREAKDOWN_COLUMNS)


def get_top_drivers_by(factors: DataFrame, metric: Column, k: int) -> DataFrame:
    """Return the rank and breakdown of the top ``k`` drivers by ``metric``, excluding nulls."""
    sort_keys = (metric.desc(), "driverid")
    top_k = factors.filter(metric.isNotNull()).orderBy(*sort_keys).limit(k)
    return top_k.select(
        F.row_number().over(Window.orderBy(*sort_keys)).alias("place"),
        *_BREAKDOWN_COLUMNS,
    )


def most_anomalous_driver(factors: DataFrame) -> DataFrame:
    """Return the breakdown of the driver with the largest absolute personal MPG z-score."""
    return get_top_drivers_by(factors, F.abs("z_score_personal"), 1)


def top_drivers(factors: DataFrame, k: int = 5) -> DataFrame:
    """Return the top drivers by events, fuel penalty and risk factor, plus the most anomalous."""
    metrics = ("risky_event_count", "fuel_penalty", "risk_factor")
    rankings = {
        metric: get_top_drivers_by(factors, F.col(metric), k) for metric in metrics
    }
    rankings["abs_z_score"] = most_anomalous_driver(factors)
    return union_all(
        df.select(F.lit(name).alias("ranked_by"), "*") for name, df in rankings.items()
    )
