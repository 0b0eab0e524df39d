"""Unpivot the roster from wide format (two columns per month) to one row per month.

Expressions over all month columns are written as SQL strings, because building them with the
Column API would take several hundred JVM calls.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.core.frames import with_known
from milepost.errors import SchemaMismatchError
from milepost.functions.dates import first_of_month
from milepost.sources.schemas import ROSTER_ID_COLUMNS, Month, parse_month_columns

_SOURCE_COLUMNS = (*ROSTER_ID_COLUMNS, "year_month", "miles", "gas")
_DERIVED_COLUMNS = ("mpg", "year", "month")


def get_roster_months(trucks: DataFrame) -> list[Month]:
    """Return the months parsed from the roster's column names, in chronological order."""
    months = sorted(parse_month_columns(trucks.columns))
    if not months:
        raise SchemaMismatchError(
            "the roster has no column pair such as jan09_miles, jan09_gas"
        )
    return months


def _array_expr(sql_exprs: Iterable[str]) -> Column:
    return F.expr(f"array({', '.join(sql_exprs)})")


def unpivot_months(trucks: DataFrame) -> DataFrame:
    """Unpivot each roster row by month, including empty months, with one scan and no shuffle."""
    months = get_roster_months(trucks)
    # Pack the values into arrays first to leave few enough columns for whole-stage code generation.
    packed = trucks.select(
        *ROSTER_ID_COLUMNS,
        _array_expr(month.miles for month in months).alias("miles"),
        _array_expr(month.gas for month in months).alias("gas"),
    )
    calendar = _array_expr(
        f"struct('{month.label}' AS year_month, DATE '{month.label}-01' AS date,"
        f" {month.year} AS year, {month.month} AS month, {month.quarter} AS quarter)"
        for month in months
    )
    value_cols = (F.get(column, "at").alias(column) for column in ("miles", "gas"))
    exploded = packed.select("*", F.posexplode(calendar).alias("at", "calendar"))
    return exploded.select(*ROSTER_ID_COLUMNS, "calendar.*", *value_cols)


def with_monthly_mpg(usage: DataFrame, default_mpg: float | None = None) -> DataFrame:
    """Add ``mpg``, falling back to ``default_mpg`` where gas is null or not positive."""
    mpg = F.when(F.col("gas") > 0, F.col("miles") / F.col("gas")).otherwise(default_mpg)
    return usage.withColumn("mpg", mpg)


def filter_valid_usage(usage: DataFrame) -> DataFrame:
    """Return the rows where both miles and gas are positive."""
    return usage.filter((F.col("miles") > 0) & (F.col("gas") > 0))


def calendar_columns(usage: DataFrame) -> DataFrame:
    """Insert derived ``date``, ``year``, ``month`` and ``quarter`` columns after ``year_month``."""
    date = first_of_month(F.col("year_month"))
    date_parts = {
        "date": date,
        "year": F.year(date),
        "month": F.month(date),
        "quarter": F.quarter(date),
    }
    insert_index = usage.columns.index("year_month") + 1
    calendar = (value.alias(name) for name, value in date_parts.items())
    return usage.select(
        *usage.columns[:insert_index], *calendar, *usage.columns[insert_index:]
    )


def usage_history(trucks: DataFrame) -> DataFrame:
    """Return unfiltered monthly usage per roster row. A month with gas but zero miles has MPG 0."""
    return with_monthly_mpg(unpivot_months(trucks))


def trucks_time_series(trucks: DataFrame) -> DataFrame:
    """Build the cleaned monthly time series, keeping only months with positive miles and gas."""
    return filter_valid_usage(usage_history(trucks)).select(
        *_SOURCE_COLUMNS, *_DERIVED_COLUMNS
    )


def cleaned_usage(usage: DataFrame) -> DataFrame:
    """Build the ``trucks_time_series`` output from already unpivoted usage. This is idempotent."""
    valid_usage = filter_valid_usage(usage.select(*_SOURCE_COLUMNS))
    return calendar_columns(with_monthly_mpg(valid_usage)).select(
        *_SOURCE_COLUMNS, *_DERIVED_COLUMNS
    )


def summarize_monthly_usage(usage: DataFrame, phase: str) -> DataFrame:
    """Summarize row count, miles and gas per month, plus mean MPG if that column exists."""
    mpg = F.col("mpg") if "mpg" in usage.columns else F.lit(None)
    return usage.groupBy(F.lit(phase).alias("phase"), "year_month").agg(
        F.count("*").alias("row_count"),
        F.lit(len(usage.columns)).alias("column_count"),
        F.sum("miles").alias("total_miles"),
        F.sum("gas").alias("total_gas"),
        F.avg(mpg).alias("avg_mpg"),
    )


def mpg_values(trucks: DataFrame) -> Column:
    """Return an array of a roster row's monthly MPG, as in ``usage_history``, including nulls."""
    months = get_roster_months(trucks)
    return _array_expr(
        f"IF({month.gas} > 0, {month.miles} / {month.gas}, NULL)" for month in months
    )


def driver_months(trucks: DataFrame) -> DataFrame:
    """Return ``mpg`` per driver and valid ``month_index``. A driver's rows share one partition."""
    exploded = _aggregate_mpg_by_driver(trucks).select(
        "*", F.posexplode("months").alias("at", "month_index")
    )
    monthly_mpg = exploded.select(
        "driverid", "month_index", F.get("mpgs", "at").alias("mpg")
    )
    return with_known(monthly_mpg, "mpg")


def driver_histories(trucks: DataFrame) -> DataFrame:
    """Return ``driver_months`` as chronological ``months`` and ``mpgs`` arrays per driver."""
    return _aggregate_mpg_by_driver(trucks).select(
        "driverid",
        F.filter("months", lambda _, i: F.get("mpgs", i).isNotNull()).alias("months"),
        F.array_compact("mpgs").alias("mpgs"),
    )


def _aggregate_mpg_by_driver(trucks: DataFrame) -> DataFrame:
    """Compute each driver's monthly MPG from valid usage, with null for months that have none.

    Rows are aggregated in wide format to shuffle one row per driver instead of one per month.
    """
    months = get_roster_months(trucks)

    def build_sum_sql(month: Month, column: str) -> str:
        return f"sum(IF({month.miles} > 0 AND {month.gas} > 0, {column}, NULL))"

    mpgs = _array_expr(
        f"{build_sum_sql(month, month.miles)} / {build_sum_sql(month, month.gas)}"
        for month in months
    )
    by_driver = (
        with_known(trucks, "driverid").groupBy("driverid").agg(mpgs.alias("mpgs"))
    )
    return by_driver.withColumn(
        "months", _array_expr(str(month.index) for month in months)
    )
