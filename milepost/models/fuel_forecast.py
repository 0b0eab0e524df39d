"""Monthly MPG forecasts based on three MPG lags, lagged totals and calendar features."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from milepost.core.frames import with_known
from milepost.core.joins import attach_global_stats
from milepost.core.scratch import checkpoint_df
from milepost.functions.dates import first_of_month, month_label
from milepost.functions.numeric import label_by_thresholds, safe_divide
from milepost.models.elastic_net import ElasticNet
from milepost.models.linear import LinearModel, predict_linear, with_model
from milepost.operators import trends
from milepost.operators.validation import filter_valid_readings

LABEL = "fleet_mpg"

# Model features, in coefficient order.
FEATURES = (
    "mpg_lag1",
    "mpg_lag2",
    "mpg_lag3",
    "miles_lag1",
    "gas_lag1",
    "month_num",
    "quarter_num",
    "active_drivers",
)

TEST_YEAR = 2013
FORECAST_ORIGIN = "2013-06"
HORIZON_MONTHS = 6
MIN_TRAIN_MONTHS = 12
DEFAULT_REGRESSION = ElasticNet()


def lag_features(
    monthly: DataFrame, by: Sequence[str] = (), test_year: int = TEST_YEAR
) -> DataFrame:
    """Build the model features and ``split`` label for each month of ``trends.fleet_monthly``.

    Lags are row-based, so they skip missing months. Months with fewer than three lags or only one
    usage row are dropped but still serve as lags. The window contains one row per month.
    """
    month_window = Window.partitionBy(*by).orderBy("year_month")
    year = F.col("year")
    split = (
        F.when(year < test_year, "train")
        .when(year == test_year, "test")
        .otherwise("later")
    )
    lagged = monthly.select(
        *by,
        "year_month",
        LABEL,
        "total_miles",
        "total_gas",
        *(
            F.lag(LABEL, lag).over(month_window).alias(f"mpg_lag{lag}")
            for lag in (1, 2, 3)
        ),
        *(
            F.lag(f"total_{name}").over(month_window).alias(f"{name}_lag1")
            for name in ("miles", "gas")
        ),
        *(
            F.col(unit).cast("double").alias(f"{unit}_num")
            for unit in ("month", "quarter")
        ),
        "active_drivers",
        split.alias("split"),
        "mpg_stddev",
    )
    return with_known(lagged, "mpg_lag3", "mpg_stddev").drop("mpg_stddev")


def split_train_test(features: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split into training and holdout sets, excluding months after the test year."""
    return features.filter(F.col("split") == "train"), features.filter(
        F.col("split") == "test"
    )


def fit_mpg_model(
    train: DataFrame, regression: ElasticNet = DEFAULT_REGRESSION
) -> LinearModel | None:
    """Regress monthly MPG on ``FEATURES``. Return ``None`` if the training set is empty."""
    return regression.fit(train, FEATURES, LABEL)


def _predict_next_month() -> Column:
    return predict_linear([F.col(name) for name in FEATURES])


def _rmse(error: Column) -> Column:
    return F.sqrt(F.avg(error * error))


def _r2(error: Column) -> Column:
    return 1 - safe_divide(F.avg(error * error), F.var_pop(LABEL))


def describe_fit(model: LinearModel | None, train: DataFrame) -> DataFrame:
    """Return one row per feature with its coefficient, standardised weight and training metrics."""
    error = F.col(LABEL) - _predict_next_month()
    fit_stats = with_model(train, model).groupBy("coefficients", "intercept")
    fit_stats = fit_stats.agg(
        F.array(*map(F.stddev_pop, FEATURES)).alias("deviations"),
        _rmse(error).alias("train_rmse"),
        _r2(error).alias("train_r2"),
    )
    coefficient = F.get("coefficients", "at")
    return fit_stats.select(
        "*", F.posexplode(F.lit(list(FEATURES))).alias("at", "feature")
    ).select(
        "feature",
        (coefficient * F.get("deviations", "at")).alias("weight"),
        coefficient.alias("coefficient"),
        "intercept",
        "train_rmse",
        "train_r2",
    )


def predict_holdout(model: LinearModel | None, test: DataFrame) -> DataFrame:
    """Predict each holdout month from its observed lags. ``error`` is actual minus predicted."""
    predicted = _predict_next_month()
    return (
        with_model(test, model)
        .select(
            "year_month",
            LABEL,
            predicted.alias("predicted_mpg"),
            (F.col(LABEL) - predicted).alias("error"),
            "total_miles",
            "total_gas",
        )
        .orderBy("year_month")
    )


def regression_metrics(predictions: DataFrame, r2_threshold: float = 0.7) -> DataFrame:
    """Return one row of error metrics and a verdict for the output of ``predict_holdout``."""
    error = F.col("error")
    return predictions.agg(
        F.count("*").alias("test_months"),
        _rmse(error).alias("rmse"),
        _r2(error).alias("r2"),
        F.avg(F.abs(error)).alias("mae"),
        label_by_thresholds(
            _r2(error), [r2_threshold], ["Good", "Needs Improvement"], strict=True
        ).alias("verdict"),
    )


def recursive_forecast(
    origins: DataFrame, horizon: int = HORIZON_MONTHS, keep: Sequence[str] = ()
) -> DataFrame:
    """Forecast ``horizon`` months ahead from each feature row with model columns attached.

    Each prediction is fed back as a lag, while miles, gas and driver count stay at their origin
    values. The recursion is a per-row array aggregate, so all origins are processed in one stage.
    """
    origin_month = first_of_month(F.col("year_month"))

    def append_forecast(mpg_history: Column, step: Column) -> Column:
        month = F.add_months(origin_month, step)
        features = {
            f"mpg_lag{lag}": F.element_at(mpg_history, -lag) for lag in (1, 2, 3)
        } | {
            "miles_lag1": F.col("total_miles"),
            "gas_lag1": F.col("total_gas"),
            "month_num": F.month(month),
            "quarter_num": F.quarter(month),
            "active_drivers": F.col("active_drivers"),
        }
        return F.concat(
            mpg_history, F.array(predict_linear([features[name] for name in FEATURES]))
        )

    observed_cols = ["mpg_lag2", "mpg_lag1", LABEL]
    mpg_series = F.aggregate(
        F.sequence(F.lit(1), F.lit(horizon)), F.array(*observed_cols), append_forecast
    )
    forecasts = F.posexplode(
        F.slice(mpg_series, len(observed_cols) + 1, horizon)
    ).alias("at", "forecasted_mpg")
    month = month_label(F.add_months(origin_month, F.col("at") + 1)).alias("year_month")
    return origins.select("*", forecasts).select(*keep, month, "forecasted_mpg")


def forecast_outlook(
    forecast: DataFrame, yearly: DataFrame, last_year: int = TEST_YEAR
) -> DataFrame:
    """Return one row indicating whether the mean forecast exceeds the MPG of ``last_year``."""
    forecast_mpg = F.col("avg_forecast_mpg")
    last_year_mpg = F.col("last_year_mpg")
    outlook = F.when(forecast_mpg > last_year_mpg, "Improving").when(
        forecast_mpg <= last_year_mpg, "Declining"
    )
    return attach_global_stats(
        forecast.agg(F.avg("forecasted_mpg").alias("avg_forecast_mpg")),
        yearly.agg(trends.mpg_for_year(last_year).alias("last_year_mpg")),
    ).withColumn("outlook", outlook)


def forecast_vs_actual(forecast: DataFrame, readings: DataFrame) -> DataFrame:
    """Compare each month's forecast with the actual MPG from valid, deduplicated readings."""
    actual = (
        filter_valid_readings(readings)
        .distinct()
        .groupBy(month_label(F.col("read_on")).alias("year_month"))
        .agg(
            F.count("*").alias("readings"),
            safe_divide(F.sum("miles"), F.sum("gas")).alias("actual_mpg"),
        )
    )
    return (
        forecast.join(actual, "year_month", "left")
        .fillna(0, "readings")
        .withColumn("error", F.col("actual_mpg") - F.col("forecasted_mpg"))
    )


@dataclass(frozen=True)
class FleetForecast:
    """The fleet's monthly series and fitted model, with methods for evaluation and forecasting."""

    monthly: DataFrame
    features: DataFrame
    model: LinearModel | None
    test_year: int
    origin: str
    horizon: int

    @classmethod
    def fit(
        cls,
        series: DataFrame,
        test_year: int = TEST_YEAR,
        origin: str = FORECAST_ORIGIN,
        horizon: int = HORIZON_MONTHS,
        regression: ElasticNet = DEFAULT_REGRESSION,
    ) -> "FleetForecast":
        """Aggregate the cleaned series once, and fit on the years before ``test_year``."""
        monthly = checkpoint_df(trends.fleet_monthly(series))
        features = checkpoint_df(lag_features(monthly, test_year=test_year))
        train, _ = split_train_test(features)
        return cls(
            monthly,
            features,
            fit_mpg_model(train, regression),
            test_year,
            origin,
            horizon,
        )

    def fit_report(self) -> DataFrame:
        """Return the model coefficients and training metrics."""
        return describe_fit(self.model, split_train_test(self.features)[0])

    def predictions(self) -> DataFrame:
        """Return one-month-ahead predictions for the holdout set."""
        return predict_holdout(self.model, split_train_test(self.features)[1])

    def metrics(self) -> DataFrame:
        """Return error metrics for the holdout set."""
        return regression_metrics(self.predictions())

    def forecast(self) -> DataFrame:
        """Forecast the months after the origin. Empty if the origin month or model is missing."""
        origin_features = self.features.filter(F.col("year_month") == self.origin)
        return recursive_forecast(with_model(origin_features, self.model), self.horizon)

    def yearly(self) -> DataFrame:
        """Return fleet MPG, miles and gas per year."""
        return trends.yearly_trends(self.monthly)

    def outlook(self) -> DataFrame:
        """Compare the mean forecast with the holdout year's MPG."""
        return forecast_outlook(self.forecast(), self.yearly(), self.test_year)


def quarterly_retrain_backtest(
    features: DataFrame,
    min_train_months: int = MIN_TRAIN_MONTHS,
    regression: ElasticNet = DEFAULT_REGRESSION,
) -> DataFrame:
    """Run an expanding-window backtest with quarterly retraining and a naive lag-1 baseline."""
    quarter_index = F.year(first_of_month(F.col("year_month"))) * 4 + F.col(
        "quarter_num"
    ).cast("int")
    months = checkpoint_df(features.withColumn("fold", quarter_index))
    last_fold = months.agg(F.max("fold")).scalar()
    train = (
        months.withColumn("last_fold", last_fold)
        .filter(F.col("fold") < F.col("last_fold"))
        .withColumn("fold", F.explode(F.sequence(F.col("fold") + 1, "last_fold")))
    )
    models = regression.fit_per_group(train, "fold", FEATURES, LABEL)
    return months.join(
        models.filter(F.col("train_rows") >= min_train_months), "fold"
    ).select(
        "year_month",
        F.col("train_rows").alias("train_months"),
        LABEL,
        _predict_next_month().alias("predicted_mpg"),
        F.col("mpg_lag1").alias("naive_mpg"),
    )


def model_fuel_budget(
    series: DataFrame,
    test_year: int = TEST_YEAR,
    origin: str = FORECAST_ORIGIN,
    horizon: int = HORIZON_MONTHS,
    min_train_months: int = MIN_TRAIN_MONTHS,
    regression: ElasticNet = DEFAULT_REGRESSION,
) -> DataFrame:
    """Forecast MPG and gallons per truck model, holding mileage at the origin month's value."""
    monthly = trends.fleet_monthly(with_known(series, "model"), by=["model"])
    features = checkpoint_df(lag_features(monthly, ["model"], test_year))
    models = regression.fit_per_group(
        split_train_test(features)[0], "model", FEATURES, LABEL
    )
    origins = features.filter(F.col("year_month") == origin)
    origins = origins.join(
        models.filter(F.col("train_rows") >= min_train_months), "model"
    )
    return (
        recursive_forecast(origins, horizon, keep=["model", "total_miles"])
        .withColumn(
            "forecasted_gas", safe_divide(F.col("total_miles"), F.col("forecasted_mpg"))
        )
        .drop("total_miles")
    )
