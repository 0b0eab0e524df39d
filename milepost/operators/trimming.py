"""Driver baselines made robust to data entry errors by iterative sigma clipping.

Values at least ``sigmas`` standard deviations from the mean are removed repeatedly until no
outliers remain. A typical driver's values are collected into an array and trimmed in a single pass
over the data. Drivers with too many values to collect are trimmed by iterative aggregation.
"""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.core.frames import union_all, with_known
from milepost.core.joins import fits_broadcast, join_category, split_large_groups
from milepost.core.scratch import cached, checkpoint_df
from milepost.functions.numeric import FLAT_DEVIATION, is_true, safe_divide
from milepost.operators.baselines import MAX_COLLECTED_ROWS, collect_mpg_values
from milepost.operators.usage import usage_history

_OUTPUT_COLUMNS = ("driverid", "initial", "kept", "passes", "mean", "std")


def trimmed_driver_baseline(
    trucks: DataFrame, sigmas: float = 2.5, max_pooled_rows: int = MAX_COLLECTED_ROWS
) -> DataFrame:
    """Compute each driver's trimmed MPG mean and standard deviation, and the outlier count."""
    if sigmas < 1:
        raise ValueError("trimming at less than one deviation could remove every value")
    small_groups, large_groups = split_large_groups(
        with_known(trucks, "driverid"), "driverid", max_pooled_rows
    )
    trimmed = _trim_within_arrays(collect_mpg_values(small_groups), sigmas)
    if large_groups is not None:
        with cached(
            with_known(usage_history(large_groups), "mpg").select("driverid", "mpg")
        ) as mpg_df:
            trimmed = trimmed.unionByName(_trim_by_aggregation(mpg_df, sigmas))
    std = F.when(F.col("std") <= FLAT_DEVIATION, 0.0).otherwise(F.col("std"))
    return trimmed.select(
        "driverid",
        F.col("kept").cast("long").alias("kept_values"),
        (F.col("initial") - F.col("kept")).cast("long").alias("removed_values"),
        F.col("passes").alias("rounds"),
        F.col("mean").alias("trimmed_mean"),
        std.alias("trimmed_std"),
    )


def _has_outlier(
    min_value: Column, max_value: Column, mean: Column, std: Column, sigmas: float
) -> Column:
    is_out_of_bounds = (min_value <= mean - sigmas * std) | (
        max_value >= mean + sigmas * std
    )
    return is_true((std > FLAT_DEVIATION) & is_out_of_bounds)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once regardless of how often it is referenced."""
    return F.transform(F.array(value), body)[0]


def _summarize_values(values: Column, passes: Column) -> Column:
    """Build a struct of the sorted values, pass count, mean and sample standard deviation."""

    def sum_terms(term: Callable[[Column], Column]) -> Column:
        return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + term(x))

    def build_summary(mean: Column) -> Column:
        std = F.sqrt(
            safe_divide(
                sum_terms(lambda x: (x - mean) * (x - mean)), F.size(values) - 1
            )
        )
        return F.struct(
            values.alias("values"),
            passes.alias("passes"),
            mean.alias("mean"),
            std.alias("std"),
        )

    return _let(safe_divide(sum_terms(lambda x: x), F.size(values)), build_summary)


def _trim_within_arrays(mpg_arrays: DataFrame, sigmas: float) -> DataFrame:
    def trim_once(state: Column, _: Column) -> Column:
        values = state["values"]
        mean = state["mean"]
        std = state["std"]
        inliers = F.filter(
            values, lambda x: (x > mean - sigmas * std) & (x < mean + sigmas * std)
        )
        next_state = _let(
            inliers, lambda arr: _summarize_values(arr, state["passes"] + 1)
        )
        min_value = F.get(values, 0)
        max_value = F.get(values, F.size(values) - 1)
        return F.when(
            _has_outlier(min_value, max_value, mean, std, sigmas), next_state
        ).otherwise(state)

    # Each pass removes at least one value, so one iteration per element is enough to converge.
    values = F.col("values")
    final_state = F.aggregate(values, _summarize_values(values, F.lit(0)), trim_once)
    return (
        mpg_arrays.select(
            "driverid", F.size(values).alias("initial"), F.inline(F.array(final_state))
        )
        .withColumn("kept", F.size(values))
        .filter(F.col("kept") > 0)
        .select(*_OUTPUT_COLUMNS)
    )


def _trim_by_aggregation(mpg_df: DataFrame, sigmas: float) -> DataFrame:
    """Trim outliers by tightening each driver's exclusive bounds, with one aggregation per pass."""
    mpg = F.col("mpg")
    mean = F.col("mean")
    std = F.col("std")
    statistics = (
        F.count("*").alias("kept"),
        F.avg(mpg).alias("mean"),
        F.stddev_samp(mpg).alias("std"),
        _has_outlier(
            F.min(mpg), F.max(mpg), F.avg(mpg), F.stddev_samp(mpg), sigmas
        ).alias("open"),
    )
    initial_state = {
        "initial": F.col("kept"),
        "passes": F.lit(0),
        "above": F.lit(-math.inf),
        "below": F.lit(math.inf),
    }
    states = [
        checkpoint_df(
            mpg_df.groupBy("driverid").agg(*statistics).withColumns(initial_state)
        )
    ]
    can_broadcast = fits_broadcast(states[0])
    while not (unconverged := states[-1].filter("open")).isEmpty():
        bounds = unconverged.select(
            "driverid",
            "initial",
            (F.col("passes") + 1).alias("passes"),
            F.greatest("above", mean - sigmas * std).alias("above"),
            F.least("below", mean + sigmas * std).alias("below"),
        )
        if can_broadcast:
            joined = mpg_df.join(F.broadcast(bounds), "driverid")
        else:
            joined = join_category(mpg_df, bounds, "driverid", "inner", spread_by="mpg")
        inliers = joined.filter((mpg > F.col("above")) & (mpg < F.col("below")))
        states.append(checkpoint_df(inliers.groupBy(*bounds.columns).agg(*statistics)))
    return union_all(states).filter(~F.col("open")).select(*_OUTPUT_COLUMNS)
