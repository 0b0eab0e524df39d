"""Approximate aggregations using bounded-size mergeable sketches, where exact ones are too costly."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.core.frames import union_all, with_known
from milepost.functions.aggregates import total
from milepost.functions.dates import utc_date, week_start
from milepost.operators.baselines import iqr_fences
from milepost.operators.summaries import risky_events
from milepost.operators.usage import usage_history

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000

# With 2^14 HyperLogLog registers, a distinct count has a standard error below 1%.
DISTINCT_PRECISION = 14


def velocity_percentiles_approx(
    pings: DataFrame, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Estimate the median and 95th percentile of velocity for each risky event type."""
    estimates = F.percentile_approx(
        F.col("velocity").cast("double"), [0.5, 0.95], accuracy
    )
    return (
        with_known(risky_events(pings), "velocity")
        .groupBy("event")
        .agg(
            F.count("*").alias("velocity_count"),
            estimates[0].alias("median_velocity"),
            estimates[1].alias("p95_velocity"),
        )
    )


def model_mpg_quartiles_approx(
    trucks: DataFrame, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Estimate the quartiles and IQR outlier fences of monthly MPG for each truck model."""
    estimates = F.percentile_approx("mpg", [0.25, 0.5, 0.75], accuracy)
    names = ("mpg_q1", "mpg_median", "mpg_q3")
    quartiles = (estimates[i].alias(name) for i, name in enumerate(names))
    return (
        with_known(usage_history(trucks), "model", "mpg")
        .groupBy("model")
        .agg(F.count("*").alias("mpg_values"), *quartiles)
        .transform(iqr_fences, "mpg_q1", "mpg_q3")
    )


def active_drivers_approx(
    pings: DataFrame, precision: int = DISTINCT_PRECISION
) -> DataFrame:
    """Estimate distinct driver counts per state and week, per state, and fleet-wide.

    HyperLogLog sketches are built once per state and week, then merged for the coarser rollups.
    """
    weekly_sketches = (
        with_known(pings, "driverid", "state", "ts")
        .groupBy("state", week_start(utc_date(F.col("ts"))).alias("week_start"))
        .agg(
            F.count("*").alias("pings"),
            F.hll_sketch_agg(F.xxhash64("driverid"), precision).alias("sketch"),
        )
    )

    def roll_up(scope: str, *keys: str) -> DataFrame:
        null_keys = (
            F.lit(None).alias(key) for key in ("state", "week_start") if key not in keys
        )
        counts = weekly_sketches.groupBy(*keys).agg(
            total(F.col("pings")).alias("pings"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_drivers"),
        )
        return counts.select(
            F.lit(scope).alias("scope"), *keys, *null_keys, "pings", "approx_drivers"
        )

    return union_all(
        [
            roll_up("state_week", "state", "week_start"),
            roll_up("state", "state"),
            roll_up("fleet"),
        ]
    )
