"""Staged Parquet overwrites, which replace existing data only after the new data is written."""

from pyspark.sql import DataFrame

from milepost.core import storage
from milepost.core.frames import create_empty_df

_COMPLETE = "_SUCCESS"


def overwrite_parquet(df: DataFrame, folder: str, table: str | None = None) -> None:
    """Overwrite a Parquet folder, and its catalog ``table`` if given, with a DataFrame.

    Rows are first written to a sibling staging folder, so bad input or a failed job leaves the
    existing data intact. The files are then moved into place, with the ``_SUCCESS`` marker last.
    """
    spark = df.sparkSession
    parent = storage.qualify_path(spark, folder).rpartition("/")[0]
    with storage.temporary_path(spark, parent) as staging:
        df.write.parquet(staging)
        writer = (
            create_empty_df(spark, df.schema).write.format("parquet").mode("overwrite")
        )
        writer = writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
        )
        if table is None:
            writer.save(folder)
        else:
            writer.saveAsTable(table, path=folder)
        for name in sorted(storage.list_dir(spark, staging), key=_COMPLETE.__eq__):
            storage.rename(
                spark, storage.join(staging, name), storage.join(folder, name)
            )
    if table is not None:
        spark.catalog.refreshTable(table)
