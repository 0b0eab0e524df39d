"""Fuel alerts based on how far a driver's current MPG deviates from their historical baseline."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from milepost.core.joins import attach_global_stats, join_category
from milepost.functions.aggregates import total
from milepost.functions.dates import month_index_label
from milepost.functions.numeric import (
    FLAT_DEVIATION,
    label_by_thresholds,
    is_true,
    safe_divide,
    unbounded_ratio,
)

# Alert levels, and the minimum absolute z-score for each level except the last.
ALERT_LEVELS = ("CRITICAL", "WARNING", "WATCH", "MONITOR", "NORMAL")
ALERT_THRESHOLDS = (2.5, 2.0, 1.5, 1.0)
NORMAL = ALERT_LEVELS[-1]

# Maps each baseline scope to the prefix of its mean and standard deviation columns.
_BASELINE_PREFIXES = {"personal": "hist", "model": "model", "fleet": "fleet"}

# Schema of the fuel warnings export, in column order.
WARNINGS_SCHEMA = """
    driverid string, truckid string, model string,
    total_miles bigint, total_gas bigint, avg_mpg double,
    hist_mean double, hist_std double, hist_min double, hist_max double,
    hist_median double, hist_q1 double, hist_q3 double,
    model_mean double, model_std double,
    z_score_personal double, z_score_model double, z_score_fleet double,
    pct_dev_personal double, pct_dev_model double,
    upper_2sigma double, lower_2sigma double, upper_1_5sigma double, lower_1_5sigma double,
    iqr_lower double, iqr_upper double, outside_iqr boolean,
    alert_level string, direction string, alert_full string, needs_attention boolean
"""
WARNING_COLUMNS = tuple(field.split()[0] for field in WARNINGS_SCHEMA.split(","))


def attach_baselines(
    driver_mpg: DataFrame, driver_baseline: DataFrame, model_baseline: DataFrame
) -> DataFrame:
    """Left join the driver and truck model baselines, leaving nulls where a baseline is missing."""
    drivers = driver_mpg.join(driver_baseline, "driverid", "left")
    return join_category(drivers, model_baseline, "model", spread_by="driverid")


def _deviation_from_baseline(scope: str, scale_stat: str) -> Column:
    """Return current MPG minus the baseline mean, divided by the baseline ``mean`` or ``std``."""
    prefix = _BASELINE_PREFIXES[scope]
    return unbounded_ratio(
        F.col("avg_mpg") - F.col(f"{prefix}_mean"), F.col(f"{prefix}_{scale_stat}")
    )


def z_scores(
    df: DataFrame, scopes: Sequence[str] = tuple(_BASELINE_PREFIXES)
) -> DataFrame:
    """Add a z-score per baseline. Any deviation from a zero-variance baseline scores as infinite."""
    return df.withColumns(
        {f"z_score_{scope}": _deviation_from_baseline(scope, "std") for scope in scopes}
    )


def percent_deviation(
    df: DataFrame, scopes: Sequence[str] = ("personal", "model")
) -> DataFrame:
    """Add the percentage deviation of current MPG from each baseline mean."""
    return df.withColumns(
        {
            f"pct_dev_{scope}": _deviation_from_baseline(scope, "mean") * 100
            for scope in scopes
        }
    )


def control_limits(df: DataFrame, sigmas: Sequence[float] = (2, 1.5)) -> DataFrame:
    """Add control limits around each driver's mean, e.g. ``upper_2sigma`` and ``lower_1_5sigma``."""
    mean, std = F.col("hist_mean"), F.col("hist_std")
    limits = {
        f"{bound}_{multiplier:g}sigma".replace(".", "_"): mean + sign * multiplier * std
        for multiplier in sigmas
        for bound, sign in (("upper", 1), ("lower", -1))
    }
    return df.withColumns(limits)


def iqr_outliers(df: DataFrame) -> DataFrame:
    """Flag rows whose current MPG is strictly outside the baseline's IQR fences."""
    within_fences = F.col("avg_mpg").between(F.col("iqr_lower"), F.col("iqr_upper"))
    return df.withColumn("outside_iqr", is_true(~within_fences))


def alert_levels(df: DataFrame, cuts: Sequence[float] = ALERT_THRESHOLDS) -> DataFrame:
    """Add ``alert_level`` and ``needs_attention`` based on the absolute personal z-score."""
    level = label_by_thresholds(F.abs("z_score_personal"), cuts, ALERT_LEVELS)
    return df.withColumns({"alert_level": level, "needs_attention": level != NORMAL})


def alert_direction(df: DataFrame, cut: float = 1.0) -> DataFrame:
    """Add ``direction`` (LOW, HIGH or NORMAL) and ``alert_full``, which appends the alert level."""
    z_score = F.col("z_score_personal")
    direction = (
        F.when(z_score < -cut, "LOW").when(z_score > cut, "HIGH").otherwise(NORMAL)
    )
    return df.withColumns(
        {
            "direction": direction,
            "alert_full": F.concat_ws(" - ", direction, "alert_level"),
        }
    )


def compute_personal_alerts(
    driver_mpg: DataFrame, driver_moments: DataFrame
) -> DataFrame:
    """Compute the subset of ``fuel_warnings`` that needs only driver mean and standard deviation."""
    return (
        driver_mpg.join(driver_moments, "driverid", "left")
        .transform(z_scores, ["personal"])
        .transform(percent_deviation, ["personal"])
        .transform(alert_levels)
        .transform(alert_direction)
    )


def fuel_warnings(
    driver_mpg: DataFrame,
    driver_baseline: DataFrame,
    model_baseline: DataFrame,
    fleet_baseline: DataFrame,
) -> DataFrame:
    """Score each row of ``driver_mpg`` against the driver, truck model and fleet baselines."""
    return (
        attach_baselines(driver_mpg, driver_baseline, model_baseline)
        .transform(
            attach_global_stats, fleet_baseline.select("fleet_mean", "fleet_std")
        )
        .transform(z_scores)
        .transform(percent_deviation)
        .transform(control_limits)
        .transform(iqr_outliers)
        .transform(alert_levels)
        .transform(alert_direction)
        .select(*WARNING_COLUMNS)
    )


def alert_distribution(warnings: DataFrame) -> DataFrame:
    """Count drivers separately by ``alert_level``, ``direction`` and ``needs_attention``."""
    dimensions = ["alert_level", "direction", "needs_attention"]
    return (
        warnings.withColumn("needs_attention", F.col("needs_attention").cast("string"))
        .unpivot([], dimensions, "dimension", "label")
        .groupBy("dimension", "label")
        .agg(F.count("*").alias("driver_count"))
    )


def fuel_alert_list(warnings: DataFrame) -> DataFrame:
    """Return all drivers who need attention, lowest personal z-score first."""
    return (
        warnings.filter("needs_attention")
        .select(
            "driverid",
            "model",
            "avg_mpg",
            "hist_mean",
            "hist_std",
            "z_score_personal",
            "pct_dev_personal",
            "alert_level",
            "direction",
        )
        .orderBy("z_score_personal", "driverid")
    )


def excess_fuel_use(warnings: DataFrame) -> DataFrame:
    """Compare gallons used with gallons expected at historical MPG, per truck model.

    ``excess_gas`` is the net excess across a model's drivers, and ``alert_excess_gas`` covers only
    those with ``LOW`` MPG. Drivers without a positive current and historical MPG are excluded.
    """
    expected_gas = safe_divide(F.col("total_miles"), F.col("hist_mean"))
    excess_gas = F.col("total_gas") - expected_gas
    is_low = F.col("direction") == "LOW"
    return (
        warnings.filter((F.col("avg_mpg") > 0) & (F.col("hist_mean") > 0))
        .groupBy("model")
        .agg(
            F.count("*").alias("driver_count"),
            F.sum("total_gas").alias("total_gas"),
            F.sum(expected_gas).alias("expected_gas"),
            F.sum(excess_gas).alias("excess_gas"),
            F.count_if(is_low).alias("low_mpg_drivers"),
            total(F.when(is_low, excess_gas)).alias("alert_excess_gas"),
        )
        .orderBy(F.desc("alert_excess_gas"), F.asc_nulls_last("model"))
    )


def rolling_fuel_anomalies(
    driver_months: DataFrame,
    lookback: int = 12,
    min_months: int = 6,
    cuts: Sequence[float] = ALERT_THRESHOLDS,
) -> DataFrame:
    """Find months when a driver's MPG was anomalous relative to the previous ``lookback`` months."""
    lookback_window = (
        Window.partitionBy("driverid")
        .orderBy("month_index")
        .rangeBetween(-lookback, -1)
    )
    z_score = safe_divide(F.col("mpg") - F.col("base_mean"), F.col("base_std"))
    return (
        driver_months.select(
            "*",
            F.count("mpg").over(lookback_window).alias("base_months"),
            F.avg("mpg").over(lookback_window).alias("base_mean"),
            F.stddev_samp("mpg").over(lookback_window).alias("base_std"),
        )
        .filter(
            (F.col("base_months") >= min_months) & (F.col("base_std") > FLAT_DEVIATION)
        )
        .filter(F.abs(z_score) >= min(cuts))
        .select(
            "driverid",
            month_index_label(F.col("month_index")).alias("year_month"),
            "mpg",
            "base_mean",
            "base_std",
            z_score.alias("z_score"),
            label_by_thresholds(F.abs(z_score), cuts, ALERT_LEVELS).alias(
                "alert_level"
            ),
        )
    )
