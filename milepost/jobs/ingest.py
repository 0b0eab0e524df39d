"""Jobs that ingest source files and register them as catalog tables."""

from collections.abc import Iterable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from milepost.core import storage
from milepost.core.scratch import checkpoint_df
from milepost.fleet import DERIVATIONS, Fleet
from milepost.jobs.support import log, run_concurrently, step
from milepost.operators.profiling import preview_cells, table_contents, table_row_counts
from milepost.sources import catalog, csv_files, folders, schemas
from milepost.sources.staged import overwrite_parquet

_PREVIEW_TABLES = ("trucks", "geolocation", "driver_risk")


class RegistrationSummary(NamedTuple):
    """Row and column counts per table, preview values, and the database's table names."""

    sizes: DataFrame
    previews: DataFrame
    tables: list[str]


def land_datasets(
    spark: SparkSession,
    source: str,
    target: str,
    datasets: Iterable[str] = tuple(schemas.FLEET_DATASETS),
    multiline: bool = False,
) -> DataFrame:
    """Convert source CSV datasets to Parquet, one folder each, overwriting previous output.

    Fails on the first dataset that is missing or has an invalid header or malformed row, leaving
    that dataset's previous output intact. Returns a profile of the written Parquet files.
    """
    landed_dfs = {}
    for dataset in datasets:
        with step(f"landing {dataset}"):
            source_path = folders.require_dataset(spark, source, dataset)
            df = csv_files.read_csv_dataset(spark, source_path, dataset, multiline)
            target_path = storage.join(target, dataset)
            if storage.is_subpath(spark, target_path, source_path):
                raise ValueError(
                    f"landing in {target_path} would overwrite the delivery"
                )
            overwrite_parquet(df, target_path)
        log.info(
            "%s holds %d bytes", target_path, storage.size_in_bytes(spark, target_path)
        )
        landed_dfs[dataset] = spark.read.schema(df.schema).parquet(target_path)
    return table_contents(landed_dfs).withColumnRenamed("table_name", "dataset")


def create_external_tables(
    spark: SparkSession,
    database: str,
    source: str,
    datasets: Iterable[str],
    multiline: bool = False,
) -> dict[str, DataFrame]:
    """Create a typed external table for each CSV or Parquet dataset and return them by name.

    Even with ``multiline``, large CSV files with no embedded newlines are registered as
    splittable. Re-register the table after adding a file that has embedded newlines.
    """
    tables = {}
    for dataset in datasets:
        with step(f"declaring {dataset}"):
            path = folders.require_dataset(spark, source, dataset)
            if folders.contains_csv(spark, path):
                schema = csv_files.detect_source_schema(spark, path, dataset)
                file_format = "csv"
                options = csv_files.get_table_options(spark, path, schema, multiline)
            else:
                schema = folders.read_dataset(spark, path, dataset).schema
                file_format, options = "parquet", {}
            catalog.register_external_table(
                spark, database, dataset, path, schema, file_format, options
            )
            tables[dataset] = catalog.read_table(spark, database, dataset)
    return tables


def register_folder(spark: SparkSession, database: str, source: str) -> None:
    """Create the database if it does not exist and register the datasets found in ``source``."""
    catalog.create_database(spark, database)
    available_datasets = [
        name
        for name in schemas.FLEET_DATASETS
        if folders.find_dataset(spark, source, name)
    ]
    create_external_tables(spark, database, source, available_datasets)


def register_external_tables(
    spark: SparkSession,
    database: str,
    source: str,
    datasets: Iterable[str] = tuple(schemas.FLEET_DATASETS),
    multiline: bool = False,
) -> RegistrationSummary:
    """Register the datasets in ``source`` as external tables without modifying their files.

    Returns counts, previews and table names, all queried through the catalog.
    """
    catalog.create_database(spark, database)
    tables = create_external_tables(spark, database, source, datasets, multiline)
    previews = preview_tables(
        spark, database, [name for name in _PREVIEW_TABLES if name in tables]
    )
    table_names = catalog.list_tables(spark, database)
    log.info("tables in %s: %s", database, ", ".join(table_names))
    return RegistrationSummary(table_row_counts(tables), previews, table_names)


def preview_tables(
    spark: SparkSession, database: str, datasets: Iterable[str] = _PREVIEW_TABLES
) -> DataFrame:
    """Return a preview of three full rows per table, for checking column alignment."""
    tables = {name: catalog.read_table(spark, database, name) for name in datasets}
    return checkpoint_df(preview_cells(tables or {"": spark.range(0)}))


def create_scratch_database(
    spark: SparkSession,
    source: str,
    datasets: Iterable[str] = tuple(schemas.RAW_DATASETS),
) -> str:
    """Register the datasets in ``source`` in a new scratch database and return its name."""
    database = catalog.scratch_database(spark)
    create_external_tables(spark, database, source, datasets)
    return database


def store_summaries(spark: SparkSession, database: str) -> None:
    """Build the five summary tables from the raw tables and write them to the same database."""
    fleet = Fleet.from_catalog(spark, database)

    def write_summary(name: str, source: Fleet) -> DataFrame:
        return catalog.table_sink(DERIVATIONS[name](source), database, name)

    def write_driver_and_model_risk() -> None:
        write_summary(
            "model_risk",
            fleet.with_datasets(driver_risk=write_summary("driver_risk", fleet)),
        )

    independent_tables = ("driver_mpg", "city_risk", "event_type_counts")
    tasks = [
        write_driver_and_model_risk,
        *(partial(write_summary, name, fleet) for name in independent_tables),
    ]
    run_concurrently(spark, tasks)
