"""Ingest the ping stream into a landing table partitioned by day, deduplicating resent pings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from milepost.core import storage
from milepost.core.frames import create_empty_df
from milepost.core.joins import null_safe_anti_join, null_safe_semi_join
from milepost.core.scratch import cached
from milepost.functions.dates import utc_date
from milepost.functions.pings import is_risky
from milepost.sources import schemas
from milepost.streaming.live_table import LiveTable

_DEDUP_COLUMNS = [name for name in schemas.GEOLOCATION.names if name != "seq"]
_LANDING_SCHEMA = (
    StructType(list(schemas.GEOLOCATION))
    .add("event_date", "date")
    .add("batch_id", "long")
)

# Spark's directory name for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class LandedPings(LiveTable):
    """Deduplicated pings, stored as Parquet partitioned by UTC day and then by batch.

    Pings are deduplicated against the table itself rather than in streaming state, which would
    grow without bound. A duplicate has the same date as its original, so only the batch's date
    partitions are listed and read. A replayed batch overwrites its own partitions.
    """

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream

    def store(self, batch: DataFrame, batch_id: int) -> None:
        deduped = batch.groupBy(*_DEDUP_COLUMNS).agg(F.min("seq").alias("seq"))
        deduped = deduped.select(
            *batch.columns, utc_date(F.col("ts")).alias("event_date")
        )
        if batch_id == 0:
            self._write(deduped, batch_id)
            return
        with cached(deduped):
            days = deduped.select("event_date").distinct().collect()
            folders = [f"event_date={day or _NULL_PARTITION}" for (day,) in days]
            existing = self._stored(folders).filter(F.col("batch_id") < batch_id)
            # Semi-join the table against the batch first so that Spark can broadcast a small batch.
            duplicates = null_safe_semi_join(existing, deduped, _DEDUP_COLUMNS)
            self._write(
                null_safe_anti_join(deduped, duplicates, _DEDUP_COLUMNS), batch_id
            )

    def read(self) -> DataFrame:
        return self._stored([""]).drop("batch_id")

    def _stored(self, folders: list[str]) -> DataFrame:
        paths = [storage.join(self.data_folder, folder) for folder in folders]
        paths = [path for path in paths if storage.exists(self.spark, path)]
        if not paths:
            return create_empty_df(self.spark, _LANDING_SCHEMA)
        return (
            self.spark.read.schema(_LANDING_SCHEMA)
            .option("basePath", self.data_folder)
            .parquet(*paths)
        )

    def _write(self, pings: DataFrame, batch_id: int) -> None:
        (
            pings.withColumn("batch_id", F.lit(batch_id))
            .hint("rebalance", "event_date")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("event_date", "batch_id")
            .parquet(self.data_folder)
        )


def daily_ping_counts(landed_pings: DataFrame) -> DataFrame:
    """Count pings, risky events and distinct drivers per day in the landing table."""
    return landed_pings.groupBy("event_date").agg(
        F.count("*").alias("pings"),
        F.count_if(is_risky()).alias("risky_events"),
        F.countDistinct("driverid").alias("drivers"),
    )
