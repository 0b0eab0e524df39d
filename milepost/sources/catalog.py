"""Helpers for managing catalog databases and tables.

All tables created here are external: dropping one preserves its files, and files left by an
interrupted write never prevent the next run from creating it.
"""

import uuid
from collections.abc import Callable, Iterable, Mapping
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from milepost.core import storage
from milepost.core.scratch import create_scratch_dir
from milepost.errors import ConfigurationError
from milepost.sources.staged import overwrite_parquet


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def qualify_table_name(database: str, table: str) -> str:
    """Return the qualified table name, quoted for use in SQL."""
    return f"{_quote_identifier(database)}.{_quote_identifier(table)}"


def create_database(
    spark: SparkSession, database: str, location: str | None = None
) -> None:
    """Create a database if it does not exist, by default in the warehouse directory."""
    statement = f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)}"
    if location is not None:
        escaped = (
            storage.qualify_path(spark, location)
            .replace("\\", "\\\\")
            .replace("'", "\\'")
        )
        statement += f" LOCATION '{escaped}'"
    spark.sql(statement)


def scratch_database(spark: SparkSession) -> str:
    """Create a uniquely named database in a scratch directory and return its name."""
    database = f"milepost_{uuid.uuid4().hex}"
    create_database(spark, database, create_scratch_dir(spark))
    return database


def get_database_location(spark: SparkSession, database: str) -> str:
    """Return the directory where a database stores its tables."""
    return unquote(spark.catalog.getDatabase(_quote_identifier(database)).locationUri)


def list_tables(spark: SparkSession, database: str) -> list[str]:
    """Return the sorted table names in a database, excluding temporary views."""
    rows = spark.sql(f"SHOW TABLES IN {_quote_identifier(database)}").collect()
    return sorted(row.tableName for row in rows if not row.isTemporary)


def table_exists(spark: SparkSession, database: str, table: str) -> bool:
    """Return whether the table exists in the catalog."""
    return spark.catalog.tableExists(qualify_table_name(database, table))


def read_table(spark: SparkSession, database: str, table: str) -> DataFrame:
    """Read a table by its qualified name."""
    return spark.table(qualify_table_name(database, table))


def register_external_table(
    spark: SparkSession,
    database: str,
    table: str,
    path: str,
    schema: StructType | None = None,
    file_format: str = "parquet",
    options: Mapping[str, str] | None = None,
) -> None:
    """Register an external table over existing files, replacing any previous registration."""
    qualified_name = qualify_table_name(database, table)
    if spark.catalog.tableExists(qualified_name):
        if spark.catalog.getTable(qualified_name).tableType == "MANAGED":
            raise ConfigurationError(
                f"{qualified_name} is managed, so replacing it would delete its files"
            )
        spark.sql(f"DROP TABLE {qualified_name}")
    location = storage.qualify_path(spark, path)
    spark.catalog.createTable(
        qualified_name, location, file_format, schema, **(options or {})
    )


def recover_tables(spark: SparkSession, database: str, tables: Iterable[str]) -> None:
    """Register any of ``tables`` that have a ``_SUCCESS`` marker but are missing from the catalog.

    Without a metastore, table metadata is lost when the application exits, although the files
    remain in the database directory.
    """
    location = get_database_location(spark, database)
    for table in set(tables) & set(
        storage.list_dirs_with_marker(spark, location, "_SUCCESS")
    ):
        if not table_exists(spark, database, table):
            register_external_table(
                spark, database, table, storage.join(location, table)
            )


def table_sink(df: DataFrame, database: str, table: str) -> DataFrame:
    """Overwrite a Parquet table in the database directory and return the stored rows.

    The existing table is replaced only after the new data is fully written.
    """
    spark = df.sparkSession
    path = storage.join(get_database_location(spark, database), table)
    overwrite_parquet(df, path, qualify_table_name(database, table))
    return read_table(spark, database, table)


def rebuild_table(
    spark: SparkSession,
    database: str,
    table: str,
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Overwrite a table by applying ``transform`` to it, e.g. to add columns or drop rows.

    The result is fully staged before the table is modified. If an interrupted run left staged
    data, that data is published instead, so the transform is applied only once.
    """
    if not publish_staged(spark, database, table):
        staging_path = storage.join(
            get_database_location(spark, database), "_staging", table
        )
        rebuilt = transform(read_table(spark, database, table))
        rebuilt.write.mode("overwrite").parquet(staging_path)
        register_external_table(
            spark, database, f"{table}_staging", staging_path, rebuilt.schema
        )
        publish_staged(spark, database, table)
    return read_table(spark, database, table)


def publish_staged(spark: SparkSession, database: str, table: str) -> bool:
    """Publish and drop the staging table from a rebuild, returning whether it existed."""
    staging_table = f"{table}_staging"
    if not table_exists(spark, database, staging_table):
        return False
    table_sink(read_table(spark, database, staging_table), database, table)
    spark.sql(f"DROP TABLE {qualify_table_name(database, staging_table)}")
    return True
