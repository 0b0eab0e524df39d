"""Locate and read datasets in a folder: ``<name>.parquet``, ``<name>.csv`` or ``<name>/``."""

from pyspark.sql import DataFrame, SparkSession

from milepost.core import storage
from milepost.errors import MissingDatasetError, SchemaMismatchError
from milepost.sources import schemas
from milepost.sources.csv_files import (
    conform_to_schema,
    detect_source_schema,
    read_csv_dataset,
    get_read_options,
)


def find_dataset(spark: SparkSession, folder: str, dataset: str) -> str | None:
    """Return the path of a dataset's file or folder, or None if it does not exist."""
    paths = (
        storage.join(folder, dataset + suffix) for suffix in (".parquet", ".csv", "")
    )
    return next((path for path in paths if storage.exists(spark, path)), None)


def require_dataset(spark: SparkSession, folder: str, dataset: str) -> str:
    """Return the path of a dataset's file or folder, or raise ``MissingDatasetError``."""
    path = find_dataset(spark, folder, dataset)
    if path is None:
        raise MissingDatasetError(f"{folder} does not hold {dataset}")
    return path


def contains_csv(spark: SparkSession, path: str) -> bool:
    """Check whether a path contains CSV rather than Parquet, based on file extensions."""
    if path.endswith((".csv", ".parquet")):
        return path.endswith(".csv")
    return any(storage.glob(spark, storage.join(path, "*.csv*")))


def read_dataset(spark: SparkSession, path: str, dataset: str) -> DataFrame:
    """Read a dataset with its declared schema. Roster month columns come from the source files."""
    if contains_csv(spark, path):
        return read_csv_dataset(spark, path, dataset)
    if dataset == "trucks":
        return spark.read.parquet(path)
    return spark.read.schema(schemas.DATASETS[dataset]).parquet(path)


def stream_dataset(
    spark: SparkSession, folder: str, dataset: str, files_per_batch: int = 2000
) -> DataFrame:
    """Read a dataset as a file stream with its declared schema.

    New CSV files must match the schema of the existing ones, and pings need ``seq`` and ``ts``.
    """
    path = require_dataset(spark, folder, dataset)
    reader = spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    # Spark streams from a directory or a glob. Using a glob lets the path be a single file too.
    parent, name = path.rsplit("/", 1)
    pattern = storage.join(parent, f"{{{name}}}")
    if not contains_csv(spark, path):
        return reader.schema(schemas.DATASETS[dataset]).parquet(pattern)
    schema = detect_source_schema(spark, path, dataset)
    if schema == schemas.PING_CSV_SCHEMA:
        raise SchemaMismatchError(
            f"the pings in {path} lack seq and ts, so cannot be streamed"
        )
    return conform_to_schema(
        reader.schema(schema).options(**get_read_options()).csv(pattern), dataset
    )
