"""Exact quantiles for groups that are too large to fit in a single task."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.core.frames import with_known
from milepost.core.ranking import with_running_total
from milepost.functions.numeric import interpolate


def exact_quantiles(
    df: DataFrame, key: str, value_col: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute linearly interpolated quantiles per key, ignoring nulls.

    Builds a histogram of distinct values, computes distributed cumulative counts, then selects
    the two values around each quantile position. Returns one column per quantile.
    """
    histogram_df = with_known(df, key, value_col).groupBy(key, value_col).count()
    cumulative_df = with_running_total(histogram_df, F.col("count"), [key], [value_col])

    def value_at(position: Column) -> Column:
        return F.min(F.when(F.col("running_total") > position, F.col(value_col)))

    def quantile(probability: float) -> Column:
        position = (F.col("group_total") - 1) * probability
        low = value_at(F.floor(position))
        high = value_at(F.ceil(position))
        return interpolate(low, high, F.max(position))

    return cumulative_df.groupBy(key).agg(
        *(quantile(q).alias(name) for name, q in quantiles.items())
    )
