"""Base classes for streaming jobs: startup, checkpoint recovery and exactly-once batch writes."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from milepost.core import storage
from milepost.core.scratch import create_scratch_dir
from milepost.errors import ConfigurationError
from milepost.sources.keyed_table import KeyedTable, partition_by_bucket


class LiveTable(ABC):
    """A table maintained by a streaming query.

    ``folder`` contains the data and the query's checkpoint, which must be kept together. A query
    restarted on the same folder resumes from that checkpoint.
    """

    streamed_dataset: ClassVar[str] = "geolocation"

    # The static datasets passed to the constructor after the folder.
    static_datasets: ClassVar[Sequence[str]] = ()

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.data_folder = storage.join(folder, "data")
        self.checkpoint_folder = storage.join(folder, "checkpoint")

    @abstractmethod
    def prepare(self, stream: DataFrame) -> DataFrame:
        """Build the streaming DataFrame whose new or updated rows make up each batch."""

    @abstractmethod
    def store(self, batch: DataFrame, batch_id: int) -> None:
        """Write a batch. Must be idempotent, as the last batch can be replayed after a restart."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the table as of the last committed batch."""

    def start(self, stream: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with the trigger interval ``every``, such as "5 minutes".

        Without an interval, the query processes all available input and stops.
        """
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.prepare(stream)
            .writeStream.outputMode("update")
            .foreachBatch(self.store)
            .option("checkpointLocation", self.checkpoint_folder)
            .trigger(**trigger)
            .start()
        )


class LiveKeyedTable(LiveTable):
    """A live table with one row per key. Each commit uses the batch ID as the table version."""

    schema: ClassVar[str]
    keys: ClassVar[Sequence[str]]
    partition: ClassVar[str]

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = KeyedTable(
            spark, self.data_folder, self.schema, self.keys, self.partition
        )

    def commit(self, batch: DataFrame) -> None:
        """Apply a batch to the table. By default its rows are upserted as they are."""
        self.table.apply(batch)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        expected = self.table.next_version()
        if batch_id == expected:
            self.commit(batch)
        elif batch_id == expected - 1:
            # The batch is already committed, but Spark advances its state only by evaluating it.
            batch.write.format("noop").mode("append").save()
        else:
            raise ConfigurationError(
                f"{self.data_folder} expects batch {expected}, but its checkpoint is at {batch_id}"
            )

    def read(self) -> DataFrame:
        return self.table.read()


class DriverLookup:
    """A static per-driver lookup table, bucketed so each batch reads only the buckets it needs.

    It is materialized lazily on the second batch, so a single-batch run avoids the write.
    """

    def __init__(self, lookup_df: DataFrame):
        self.facts = lookup_df
        self.batches = 0
        spark = lookup_df.sparkSession
        schema = lookup_df.schema.toDDL()
        self._table = KeyedTable(
            spark,
            create_scratch_dir(spark),
            schema,
            ["driverid"],
            partition_by_bucket("driverid"),
        )

    def near(self, batch: DataFrame) -> DataFrame:
        """Return the lookup rows for the batch's drivers. Other drivers may be included too."""
        self.batches += 1
        if self.batches == 1:
            return self.facts
        if self._table.next_version() == 0:
            self._table.apply(self.facts)
        return self._table.read(near=batch)
