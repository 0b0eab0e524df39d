"""Write clean and quarantined rows to separate partitions in a single pass over the input."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_MAX_WRITERS_CONFIG_KEY = "spark.sql.maxConcurrentOutputFileWriters"
# One more than the number of verdict values: a task that reaches the limit sorts its remaining rows.
_MAX_CONCURRENT_WRITERS = 3


@dataclass(frozen=True)
class ValidatedOutput:
    """Stored rows with a ``verdict`` of ``clean`` or ``quarantine``."""

    rows: DataFrame

    @property
    def clean(self) -> DataFrame:
        """The rows that passed validation."""
        return self.rows.filter(F.col("verdict") == "clean").drop("verdict")

    @property
    def quarantine(self) -> DataFrame:
        """The rows that failed validation."""
        return self.rows.filter(F.col("verdict") == "quarantine").drop("verdict")


def write_with_quarantine(
    df: DataFrame, folder: str, is_clean: Column
) -> ValidatedOutput:
    """Overwrite a folder with the ``verdict=clean`` and ``verdict=quarantine`` Parquet tables."""
    tagged_df = df.withColumn(
        "verdict", F.when(is_clean, "clean").otherwise("quarantine")
    )
    writer = tagged_df.write.mode("overwrite").option(
        "partitionOverwriteMode", "static"
    )
    with _enable_concurrent_writers(df.sparkSession):
        writer.partitionBy("verdict").parquet(folder)
    return ValidatedOutput(
        df.sparkSession.read.schema(tagged_df.schema).parquet(folder)
    )


@contextmanager
def _enable_concurrent_writers(spark: SparkSession) -> Iterator[None]:
    """Temporarily let tasks write both partitions concurrently, avoiding a buffered sort."""
    previous_limit = spark.conf.get(_MAX_WRITERS_CONFIG_KEY)
    if int(previous_limit) >= _MAX_CONCURRENT_WRITERS:
        yield
        return
    spark.conf.set(_MAX_WRITERS_CONFIG_KEY, _MAX_CONCURRENT_WRITERS)
    try:
        yield
    finally:
        spark.conf.set(_MAX_WRITERS_CONFIG_KEY, previous_limit)
