"""MPG baselines for drivers, truck models and the fleet, computed from the roster's usage history.

Every month with positive gas is included, even with zero miles. Driver and model statistics are
rounded to four decimal places, and alerts are computed from the rounded values.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.core.frames import (
    IS_TOTAL,
    with_column_evaluated_once,
    aggregate_with_grand_total,
    with_known,
)
from milepost.core.joins import attach_global_stats, split_large_groups
from milepost.core.quantiles import exact_quantiles
from milepost.core.scratch import checkpoint_df
from milepost.functions.numeric import safe_divide, round_half_even, sorted_quantile
from milepost.operators.usage import mpg_values, usage_history

QUARTILES = {"hist_median": 0.5, "hist_q1": 0.25, "hist_q3": 0.75}

# Maximum roster rows per driver to collect into a single array. Skewed keys, such as shared or
# default ids, can have far more and fall back to a slower, distributed computation.
MAX_COLLECTED_ROWS = 1000


def _round_statistic(value: Column) -> Column:
    return round_half_even(value, 4)


def collect_mpg_values(trucks: DataFrame) -> DataFrame:
    """Collect each driver's monthly MPG into a sorted ``values`` array. For bounded groups only."""
    sorted_values = F.sort_array(
        F.array_compact(F.flatten(F.collect_list("values")))
    ).alias("values")
    mpg_arrays = trucks.select("driverid", mpg_values(trucks).alias("values"))
    return mpg_arrays.groupBy("driverid").agg(sorted_values)


def compute_driver_moments(trucks: DataFrame) -> DataFrame:
    """Compute the mean, sample standard deviation, min and max of each driver's monthly MPG."""
    return (
        usage_history(with_known(trucks, "driverid"))
        .groupBy("driverid")
        .agg(
            _round_statistic(F.avg("mpg")).alias("hist_mean"),
            _round_statistic(F.stddev_samp("mpg")).alias("hist_std"),
            _round_statistic(F.min("mpg")).alias("hist_min"),
            _round_statistic(F.max("mpg")).alias("hist_max"),
        )
    )


def _compute_stats_from_arrays(trucks: DataFrame) -> DataFrame:
    """Compute driver moments and exact quartiles in one pass, using per-driver arrays."""
    values, count = F.col("values"), F.size("values")
    mean = safe_divide(F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x), count)
    sum_of_squares = F.aggregate(
        values, F.lit(0.0), lambda acc, x: acc + (x - F.col("mean")) ** 2
    )
    statistics = {
        "hist_mean": F.col("mean"),
        "hist_std": F.sqrt(safe_divide(sum_of_squares, count - 1)),
        "hist_min": F.get(values, 0),
        "hist_max": F.get(values, count - 1),
    } | {
        name: sorted_quantile(values, probability)
        for name, probability in QUARTILES.items()
    }
    mpg_arrays = with_column_evaluated_once(collect_mpg_values(trucks), "mean", mean)
    return mpg_arrays.select(
        "driverid",
        *(_round_statistic(stat).alias(name) for name, stat in statistics.items()),
    )


def _compute_stats_distributed(trucks: DataFrame) -> DataFrame:
    """Compute driver moments and exact quartiles for drivers with any number of rows."""
    quartiles = exact_quantiles(usage_history(trucks), "driverid", "mpg", QUARTILES)
    rounded = quartiles.withColumns(
        {name: _round_statistic(F.col(name)) for name in QUARTILES}
    )
    return compute_driver_moments(trucks).join(rounded, "driverid", "left")


def iqr_fences(df: DataFrame, q1: str, q3: str, whisker: float = 1.5) -> DataFrame:
    """Add outlier fences ``whisker`` interquartile ranges below ``q1`` and above ``q3``."""
    margin = whisker * (F.col(q3) - F.col(q1))
    return df.withColumns(
        {"iqr_lower": F.col(q1) - margin, "iqr_upper": F.col(q3) + margin}
    )


def driver_baseline(
    trucks: DataFrame, whisker: float = 1.5, max_pooled_rows: int = MAX_COLLECTED_ROWS
) -> DataFrame:
    """Compute each rostered driver's MPG mean, standard deviation, min, max, quartiles and IQR fences."""
    small_groups, large_groups = split_large_groups(
        with_known(trucks, "driverid"), "driverid", max_pooled_rows
    )
    statistics = _compute_stats_from_arrays(small_groups)
    if large_groups is not None:
        statistics = statistics.unionByName(_compute_stats_distributed(large_groups))
    return iqr_fences(statistics, "hist_q1", "hist_q3", whisker)


def model_baseline(trucks: DataFrame) -> DataFrame:
    """Compute the mean and sample standard deviation of monthly MPG per truck model."""
    return _select_model_baseline(
        usage_history(trucks).groupBy("model").agg(*_moment_aggregates())
    )


def compute_fleet_moments(trucks: DataFrame) -> DataFrame:
    """Return one row with the count, mean and sample standard deviation of all monthly MPG values."""
    return _select_fleet_moments(usage_history(trucks).agg(*_moment_aggregates()))


def compute_model_and_fleet_baselines(trucks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Eagerly compute the results of ``model_baseline`` and ``compute_fleet_moments`` in one pass."""
    moments = checkpoint_df(
        aggregate_with_grand_total(
            usage_history(trucks), "model", *_moment_aggregates()
        )
    )
    return _select_model_baseline(moments), _select_fleet_moments(
        moments.filter(IS_TOTAL)
    )


def _moment_aggregates() -> tuple[Column, ...]:
    return (
        F.count("mpg").alias("n"),
        F.avg("mpg").alias("mean"),
        F.stddev_samp("mpg").alias("std"),
    )


def _select_model_baseline(moments: DataFrame) -> DataFrame:
    rounded = (
        _round_statistic(F.col(name)).alias(f"model_{name}") for name in ("mean", "std")
    )
    return with_known(moments, "model").select("model", *rounded)


def _select_fleet_moments(moments: DataFrame) -> DataFrame:
    return moments.select("n", "mean", "std").toDF(
        "mpg_values", "fleet_mean", "fleet_std"
    )


def baseline_summary(driver_baselines: DataFrame) -> DataFrame:
    """Return one row with the driver count and the average baseline mean and standard deviation."""
    return driver_baselines.agg(
        F.count("*").alias("driver_count"),
        F.avg("hist_mean").alias("avg_hist_mean"),
        F.avg("hist_std").alias("avg_hist_std"),
    )


def fleet_baseline(trucks: DataFrame) -> DataFrame:
    """Return one row with the fleet MPG baseline and a summary of the driver baselines."""
    return attach_global_stats(
        compute_fleet_moments(trucks), baseline_summary(compute_driver_moments(trucks))
    )
