"""Forecast each driver's MPG one month ahead with a single regression fitted across all drivers.

A driver's baseline (``level``) is the median of their last twelve values, which is robust to data
entry errors. The regression predicts next month's deviation from that baseline, given recent
deviations and seasonality. Deviations are log ratios, so one model suits any baseline.
"""

import math

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.core.scratch import checkpoint_df
from milepost.functions.dates import month_index_label
from milepost.functions.numeric import clip, round_half_even, sorted_quantile
from milepost.models.features import assemble_features
from milepost.models.linear import LinearModel, predict_linear, with_model

BASELINE_MONTHS = 12
RECENT_MONTHS = 3

# Larger deviations are nearly always data entry errors, so they are clipped to this value.
MAX_DEVIATION = 0.2

_FEATURES = ("last_departure", "recent_departure", "season_sin", "season_cos")

# Round coefficients so that results do not depend on floating-point summation order.
_DECIMAL_PLACES = 8


def driver_mpg_prediction(histories: DataFrame, test_year: int = 2013) -> DataFrame:
    """Predict monthly MPG for ``test_year``, training on the years before it.

    ``histories`` is the result of ``usage.driver_histories``. A month is predicted if its driver
    has at least three earlier values.
    """
    months = _with_features(checkpoint_df(histories))
    model = _fit_least_squares(months.filter(F.col("year") < test_year))
    deviation = _clip_deviation(predict_linear([F.col(name) for name in _FEATURES]))
    return with_model(months.filter(F.col("year") == test_year), model).select(
        "driverid",
        "year_month",
        "mpg",
        "previous_mpg",
        (F.col("level") * F.exp(deviation)).alias("predicted_mpg"),
    )


def _clip_deviation(deviation: Column) -> Column:
    return clip(deviation, -MAX_DEVIATION, MAX_DEVIATION)


def _with_features(histories: DataFrame) -> DataFrame:
    """Build one feature row per driver and month, with lagged deviations rounded to 1% steps."""
    pos, month = F.col("at"), F.col("month_index")

    def get_sorted_lags(count: int) -> Column:
        length = F.least(pos, F.lit(count))
        return F.sort_array(F.slice("mpgs", pos - length + 1, length))

    def compute_deviation(mpg_col: str) -> Column:
        return _clip_deviation(F.log(F.col(mpg_col) / F.col("level")))

    season_angle = month % 12 * (math.tau / 12)
    return (
        histories.select(
            "driverid", "mpgs", F.posexplode("months").alias("at", "month_index")
        )
        .filter(pos >= RECENT_MONTHS)
        .withColumns(
            {
                "level": get_sorted_lags(BASELINE_MONTHS),
                "recent": get_sorted_lags(RECENT_MONTHS),
            }
        )
        .withColumns(
            {name: sorted_quantile(F.col(name), 0.5) for name in ("level", "recent")}
        )
        .withColumns(
            {"mpg": F.get("mpgs", pos), "previous_mpg": F.get("mpgs", pos - 1)}
        )
        .withColumns(
            {
                "year": F.floor(month / 12),
                "year_month": month_index_label(month),
                "departure": compute_deviation("mpg"),
                "last_departure": round_half_even(compute_deviation("previous_mpg"), 2),
                "recent_departure": round_half_even(compute_deviation("recent"), 2),
                "season_sin": F.sin(season_angle),
                "season_cos": F.cos(season_angle),
            }
        )
    )


def _fit_least_squares(train: DataFrame) -> LinearModel:
    """Fit weighted least squares to the mean deviation per feature vector (at most 41 x 41 x 12).

    With no training data, return a zero model, which predicts the baseline.
    """
    aggregations = F.avg("departure").alias("label"), F.count("*").alias("months")
    aggregated = checkpoint_df(train.groupBy(*_FEATURES).agg(*aggregations))
    if aggregated.isEmpty():
        return LinearModel([0.0] * len(_FEATURES), 0.0)
    regression = LinearRegression(weightCol="months", regParam=1e-6, solver="normal")
    fitted = regression.fit(assemble_features(aggregated, _FEATURES))
    coefficients = [
        round(float(value), _DECIMAL_PLACES) for value in fitted.coefficients
    ]
    return LinearModel(coefficients, round(fitted.intercept, _DECIMAL_PLACES))
