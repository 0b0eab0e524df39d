"""Jobs that merge uploads into target tables, rewriting only the affected monthly partitions.

The first run performs an initial load from the raw data. If a merge is interrupted, readers see
the pre-merge state and the next run completes it. Merges are idempotent and independent of upload
order. Rows changed by a superseded file are recomputed from the source, which must therefore
retain the raw data and the lines of earlier uploads.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from milepost.core import storage
from milepost.core.joins import null_safe_anti_join
from milepost.core.scratch import cached
from milepost.fleet import Fleet
from milepost.operators import corrections, uploads
from milepost.sources.keyed_table import (
    KeyedTable,
    partition_by_bucket,
    partition_by_month,
)


def readings_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the merged readings table. ``upload_id`` identifies a row's source upload, if any."""
    schema = (
        "driverid string, truckid string, read_on date,"
        " model string, miles int, gas int, upload_id bigint"
    )
    path = storage.join(output, "merged_readings")
    return KeyedTable(
        spark, path, schema, corrections.READING_KEY, partition_by_month("read_on")
    )


def series_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the monthly series table. ``upload_id`` identifies a row's source upload, if any."""
    schema = (
        "driverid string, truckid string, year_month string,"
        " miles int, gas int, mpg double, upload_id bigint"
    )
    path = storage.join(output, "merged_series")
    return KeyedTable(
        spark, path, schema, corrections.MONTH_KEY, partition_by_month("year_month")
    )


def upsert_readings(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Upsert fuel readings. The latest upload takes precedence regardless of merge order."""
    fleet = Fleet.from_folder(spark, source)
    table = readings_table(spark, output)
    parsed_lines = uploads.parse_uploads(
        _record_uploads(table, fleet), fleet.upload_lines, "trucks_mg"
    )
    changes = corrections.get_latest_reading_changes(parsed_lines)
    return _merge(
        table, lambda: corrections.deduplicate_readings(fleet.readings), changes
    )


def merge_time_series(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Apply inserts, updates and deletes from uploaded rosters to the monthly time series."""
    fleet = Fleet.from_folder(spark, source)
    table = series_table(spark, output)
    uploaded_months = uploads.unpivot_uploaded_months(
        _record_uploads(table, fleet), fleet.upload_lines
    )
    changes = corrections.get_latest_month_changes(uploaded_months)
    return _merge(table, lambda: corrections.deduplicate_months(fleet.series), changes)


def _upload_log_table(table: KeyedTable) -> KeyedTable:
    schema = "upload_id bigint, dataset string, file_name string"
    path = storage.join(table.folder, "_uploads")
    return KeyedTable(
        table.spark, path, schema, ["upload_id"], partition_by_bucket("upload_id")
    )


def _record_uploads(table: KeyedTable, fleet: Fleet) -> DataFrame:
    """Log new uploads and return the full history, so superseded uploads are not reapplied."""
    upload_log = _upload_log_table(table)
    upload_log.apply(
        null_safe_anti_join(fleet.uploads, upload_log.read(), upload_log.keys)
    )
    return upload_log.read()


def _merge(
    table: KeyedTable, load_initial: Callable[[], DataFrame], changes: DataFrame
) -> DataFrame:
    if table.next_version() == 0:
        table.apply(load_initial())
        table.apply(changes)
        return table.read()

    target_df = table.read(with_deleted=True)
    with cached(changes), cached(
        corrections.get_superseded_rows(target_df, _upload_log_table(table).read())
    ) as superseded_df:
        current_df = null_safe_anti_join(
            table.read(changes, with_deleted=True), superseded_df, table.keys
        )
        pending_changes = corrections.filter_newer_changes(
            changes, current_df, table.keys
        )
        rollback_keys = null_safe_anti_join(superseded_df, changes, table.keys).select(
            *table.keys
        )
        if not rollback_keys.isEmpty():
            pending_changes = pending_changes.unionByName(
                corrections.build_rollback_changes(rollback_keys, load_initial())
            )
        table.apply(pending_changes)
    return table.read()
