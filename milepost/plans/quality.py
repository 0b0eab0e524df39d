"""Queries for raw table profiling, data quality checks and ingestion of uploaded files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.core.scratch import create_scratch_dir
from milepost.fleet import Fleet
from milepost.jobs import merging, screening
from milepost.operators import audits, profiling, uploads
from milepost.sources.schemas import FLEET_DATASETS, RAW_DATASETS


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the three raw tables: row, column and driver counts, and rows per driver."""
    fleet = Fleet.from_folder(spark, data_dir)
    return profiling.table_profile(
        {name: fleet.dataset(name) for name in sorted(RAW_DATASETS)}
    )


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and columns in the three raw tables and five summary tables."""
    fleet = Fleet.from_folder(spark, data_dir)
    return profiling.table_row_counts(
        {name: fleet.dataset(name) for name in FLEET_DATASETS}
    )


def event_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each event label in the ping log and its consistency with the risk indicator."""
    return profiling.event_types(Fleet.from_folder(spark, data_dir).pings)


def driver_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify drivers that a join of roster, readings and pings would drop or duplicate."""
    fleet = Fleet.from_folder(spark, data_dir)
    return profiling.driver_key_audit(fleet.trucks, fleet.readings, fleet.pings)


def validate_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated fuel readings with parsed date, occurrence count and validity."""
    return screening.screen_readings(
        spark, data_dir, create_scratch_dir(spark)
    ).rows.drop("verdict")


def validate_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per issue for each duplicate, incomplete, invalid or inconsistent ping."""
    quarantine = screening.screen_pings(
        spark, data_dir, create_scratch_dir(spark)
    ).quarantine
    return quarantine.select("seq", F.explode(F.split("issues", ",")).alias("issue"))


def mileage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each truck's reported monthly miles with the distance derived from its pings."""
    fleet = Fleet.from_folder(spark, data_dir)
    return audits.mileage_audit(fleet.pings, fleet.readings)


def upload_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate uploaded files, reporting which are accepted and why others are rejected."""
    fleet = Fleet.from_folder(spark, data_dir)
    return uploads.upload_check(fleet.uploads, fleet.upload_lines)


def load_uploaded_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the lines of accepted ping files, parsing well-formed lines into typed columns."""
    result = screening.load_uploaded_pings(spark, data_dir, create_scratch_dir(spark))
    return result.rows.drop("line_text", "verdict")


def unpivot_uploaded_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot uploaded roster files into monthly rows using each file's own month columns."""
    fleet = Fleet.from_folder(spark, data_dir)
    return uploads.unpivot_uploaded_months(fleet.uploads, fleet.upload_lines)


def upsert_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new and corrected fuel readings from uploads and return the merged readings."""
    return merging.upsert_readings(spark, data_dir, create_scratch_dir(spark))


def merge_time_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly time series after merging uploaded inserts, updates and deletes."""
    return merging.merge_time_series(spark, data_dir, create_scratch_dir(spark))
