"""Jobs that publish the fleet MPG forecast from catalog tables or a standalone roster file."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.core import storage
from milepost.core.frames import union_all
from milepost.fleet import Fleet
from milepost.jobs.support import log, publish, write_job_report, run_concurrently
from milepost.models.fuel_forecast import (
    HORIZON_MONTHS,
    FORECAST_ORIGIN,
    TEST_YEAR,
    FleetForecast,
)
from milepost.operators import trends, usage
from milepost.sources import folders
from milepost.sources.csv_files import (
    read_csv_inferred,
    read_csv_with_schema,
    write_csv,
)

# Maps each export name to its (period column, MPG column).
_SUMMARY_COLUMNS = {
    "fuel_predictions": ("year_month", "predicted_mpg"),
    "fuel_forecast": ("year_month", "forecasted_mpg"),
    "yearly_trends": ("year", "avg_yearly_mpg"),
}


def publish_fuel_forecast(
    spark: SparkSession,
    database: str,
    output: str,
    test_year: int = TEST_YEAR,
    origin: str = FORECAST_ORIGIN,
    horizon: int = HORIZON_MONTHS,
    single_file: bool = False,
) -> DataFrame:
    """Train the fleet MPG model, evaluate it on ``test_year`` and forecast months after ``origin``.

    Overwrites the ``fuel_predictions`` and ``fuel_forecast`` tables and CSV exports, and returns
    the forecast. If the forecast is empty, logs a warning and keeps any previous one. Model
    coefficients, error metrics, trends and the outlook are written to ``<output>/reports``.
    """
    series = Fleet.from_catalog(spark, database).series
    model = FleetForecast.fit(series, test_year, origin, horizon)
    outputs = forecast_outputs(model)
    table_names = ["fuel_predictions"]
    if outputs["fuel_forecast"].isEmpty():
        log.warning(
            "no forecast written: the history lacks %s or months to train on", origin
        )
    else:
        table_names.append("fuel_forecast")
    publish_table = partial(
        publish, database=database, output=output, single_file=single_file
    )
    write_tasks = [partial(publish_table, outputs[name], name) for name in table_names]
    run_concurrently(
        spark, [*write_tasks, *build_forecast_report_tasks(model, output, single_file)]
    )
    return outputs["fuel_forecast"]


def export_fuel_forecast(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    test_year: int = TEST_YEAR,
    origin: str = FORECAST_ORIGIN,
    horizon: int = HORIZON_MONTHS,
    single_file: bool = False,
    multiline: bool = False,
) -> DataFrame:
    """Forecast MPG from the roster CSV and write three CSV exports, without using a catalog.

    ``output`` defaults to the ``source`` folder. Reads the exports back and returns the MPG for
    each export and period.
    """
    roster = _read_roster_with_inferred_schema(spark, source, multiline)
    model = FleetForecast.fit(
        usage.trucks_time_series(roster), test_year, origin, horizon
    )

    def export_and_read_back(name: str, df: DataFrame) -> DataFrame:
        path = storage.join(output or source, name)
        write_csv(df, path, single_file=single_file)
        period_col, mpg_col = _SUMMARY_COLUMNS[name]
        return read_csv_with_schema(spark, path, df.schema).select(
            F.lit(name).alias("output_name"),
            F.col(period_col).cast("string").alias("period_label"),
            F.col(mpg_col).alias("mpg"),
        )

    write_tasks = [
        partial(export_and_read_back, name, df)
        for name, df in forecast_outputs(model).items()
    ]
    summary_df = union_all(run_concurrently(spark, write_tasks))
    run_concurrently(
        spark, build_forecast_report_tasks(model, output or source, single_file)
    )
    return summary_df


def forecast_outputs(model: FleetForecast) -> dict[str, DataFrame]:
    """Return the forecast DataFrames to write, keyed by output name."""
    return {
        "fuel_predictions": model.predictions().drop("error"),
        "fuel_forecast": model.forecast(),
        "yearly_trends": model.yearly(),
    }


def build_forecast_report_tasks(
    model: FleetForecast, output: str, single_file: bool = False
) -> list[Callable[[], None]]:
    """Return tasks that write the model fit, metrics, trend and outlook reports."""
    builders = {
        "mpg_model_fit": model.fit_report,
        "regression_metrics": model.metrics,
        "yearly_trends": model.yearly,
        "seasonal_patterns": partial(trends.seasonal_patterns, model.monthly),
        "forecast_outlook": model.outlook,
    }

    def write_report(report_name: str) -> None:
        write_job_report(builders[report_name](), output, report_name, single_file)

    return [partial(write_report, report_name) for report_name in builders]


def _read_roster_with_inferred_schema(
    spark: SparkSession, source: str, multiline: bool
) -> DataFrame:
    """Read the roster. All-null monthly columns are inferred as strings, so cast them to int."""
    roster = read_csv_inferred(
        spark, folders.require_dataset(spark, source, "trucks"), multiline
    )
    usage_cols = {
        name
        for month in usage.get_roster_months(roster)
        for name in (month.miles, month.gas)
    }
    string_cols = [
        name
        for name, dtype in roster.dtypes
        if dtype == "string" and name.lower() in usage_cols
    ]
    return roster.withColumns({name: F.col(name).cast("int") for name in string_cols})
