"""Queries for fuel forecasts, risky event forecasts and driver segmentation."""

from pyspark.sql import DataFrame, SparkSession

from milepost.core.scratch import create_scratch_dir
from milepost.fleet import Fleet
from milepost.jobs import forecasting, ingest
from milepost.models import driver_mpg, event_forecast, segments
from milepost.models import fuel_forecast as mpg
from milepost.operators import trends, usage


def _fit_fleet_forecast(spark: SparkSession, data_dir: str) -> mpg.FleetForecast:
    return mpg.FleetForecast.fit(Fleet.from_folder(spark, data_dir).series)


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build monthly lag features for the MPG forecast, with a chronological train/test split."""
    return mpg.lag_features(
        trends.fleet_monthly(Fleet.from_folder(spark, data_dir).series)
    )


def mpg_model_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coefficients and training metrics of the monthly fleet MPG regression."""
    return _fit_fleet_forecast(spark, data_dir).fit_report()


def predict_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one-month-ahead fleet MPG predictions and errors for the holdout year."""
    return _fit_fleet_forecast(spark, data_dir).predictions()


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the MPG model on the holdout year."""
    return _fit_fleet_forecast(spark, data_dir).metrics()


def fuel_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast fleet MPG for the six months following the historical data."""
    database = ingest.create_scratch_database(spark, data_dir, ["trucks"])
    return forecasting.publish_fuel_forecast(spark, database, create_scratch_dir(spark))


def forecast_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the forecast is above or below the latest year's fleet MPG."""
    return _fit_fleet_forecast(spark, data_dir).outlook()


def forecast_vs_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the monthly forecast with actuals from subsequent fuel readings."""
    fleet = Fleet.from_folder(spark, data_dir)
    return mpg.forecast_vs_actual(
        mpg.FleetForecast.fit(fleet.series).forecast(), fleet.readings
    )


def quarterly_retrain_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest quarterly retraining against a naive baseline of the previous month's MPG."""
    return mpg.quarterly_retrain_backtest(lag_features(spark, data_dir))


def model_fuel_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast MPG and gallons per truck model for the next six months."""
    return mpg.model_fuel_budget(Fleet.from_folder(spark, data_dir).series)


def driver_mpg_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each driver's MPG one month ahead using a single model trained on all drivers."""
    histories = usage.driver_histories(Fleet.from_folder(spark, data_dir).trucks)
    return driver_mpg.driver_mpg_prediction(histories)


def risky_event_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast two weeks of daily risky event counts per state from the preceding weeks."""
    return event_forecast.risky_event_forecast(Fleet.from_folder(spark, data_dir).pings)


def driver_risk_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each driver's probability of a risky event in the next two weeks."""
    return event_forecast.driver_risk_prediction(
        Fleet.from_folder(spark, data_dir).pings
    )


def driver_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group drivers into four segments by driving style."""
    fleet = Fleet.from_folder(spark, data_dir)
    return segments.driver_segments(fleet.pings, fleet.driver_mpg)
