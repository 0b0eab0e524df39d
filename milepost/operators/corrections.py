"""Derive upserts and deletes for the stored readings and monthly series from uploaded rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.core.frames import with_known
from milepost.operators.usage import with_monthly_mpg
from milepost.operators.validation import filter_valid_readings
from milepost.sources.keyed_table import DELETED_COLUMN

READING_KEY = ("driverid", "truckid", "read_on")
MONTH_KEY = ("driverid", "truckid", "year_month")


def deduplicate_readings(readings: DataFrame) -> DataFrame:
    """Keep one valid reading per key, preferring most miles, then most gas, then first model."""
    deduped = _deduplicate_by_max_usage(
        filter_valid_readings(readings), READING_KEY, F.isnull("model"), "model"
    )
    return deduped.select(*READING_KEY, "model", "miles", "gas", "upload_id")


def get_latest_reading_changes(parsed_lines: DataFrame) -> DataFrame:
    """Return the latest valid record per key from parsed ``trucks_mg`` uploads."""
    valid_readings = filter_valid_readings(
        parsed_lines.withColumnRenamed("date", "reading_date")
    )
    latest = _get_latest_per_key(valid_readings, READING_KEY, "model", "miles", "gas")
    return latest.withColumn(DELETED_COLUMN, F.lit(False))


def deduplicate_months(series: DataFrame) -> DataFrame:
    """Keep one monthly row per key, preferring most miles, then most gas."""
    deduped = _deduplicate_by_max_usage(
        with_known(series, "driverid", "truckid"), MONTH_KEY
    )
    return with_monthly_mpg(deduped).select(
        *MONTH_KEY, "miles", "gas", "mpg", "upload_id"
    )


def get_latest_month_changes(uploaded_months: DataFrame) -> DataFrame:
    """Return the latest uploaded values per key, marked as a delete if miles or gas is <= 0."""
    complete_rows = with_known(uploaded_months, "driverid", "truckid", "miles", "gas")
    is_deleted = (F.col("miles") <= 0) | (F.col("gas") <= 0)
    latest = _get_latest_per_key(complete_rows, MONTH_KEY, "miles", "gas")
    return with_monthly_mpg(latest).withColumn(DELETED_COLUMN, is_deleted)


def filter_newer_changes(
    changes: DataFrame, stored: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Keep changes whose key has either an older stored ``upload_id`` or none."""
    applied = with_known(stored, "upload_id").select(
        *key, F.col("upload_id").alias("applied")
    )
    is_newer = F.col("applied").isNull() | (F.col("upload_id") > F.col("applied"))
    return changes.join(applied, list(key), "left").filter(is_newer).drop("applied")


def get_superseded_rows(stored: DataFrame, uploads: DataFrame) -> DataFrame:
    """Return stored rows whose source file has since been re-uploaded."""
    latest = uploads.groupBy("dataset", "file_name").agg(
        F.max("upload_id").alias("upload_id")
    )
    return with_known(stored, "upload_id").join(latest, "upload_id", "left_anti")


def build_rollback_changes(keys: DataFrame, initial: DataFrame) -> DataFrame:
    """Build changes that restore each key's initial row, or delete the key if it had none."""
    return keys.join(initial, keys.columns, "left").withColumn(
        DELETED_COLUMN, F.isnull("miles")
    )


def _deduplicate_by_max_usage(
    df: DataFrame, key: Sequence[str], *tiebreakers: Column | str
) -> DataFrame:
    """Deduplicate by max miles, then max gas, then min ``tiebreakers``; ``upload_id`` is null."""
    top_row = F.min(
        F.struct(-F.col("miles"), -F.col("gas"), *tiebreakers, "miles", "gas")
    ).alias("best")
    null_upload_id = F.lit(None).cast("long").alias("upload_id")
    return df.groupBy(*key).agg(top_row).select(*key, "best.*", null_upload_id)


def _get_latest_per_key(
    df: DataFrame, key: Sequence[str], *value_cols: str
) -> DataFrame:
    """Return the latest values per key, by ``upload_id`` and then ``line_no``."""
    latest = F.max(F.struct("upload_id", "line_no", *value_cols)).alias("latest")
    return df.groupBy(*key).agg(latest).select(*key, "latest.*").drop("line_no")
