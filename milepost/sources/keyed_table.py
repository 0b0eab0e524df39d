"""Upserts and deletes on partitioned Parquet, used by the merge and streaming jobs."""

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from milepost.core import storage
from milepost.core.frames import create_empty_df
from milepost.core.joins import null_safe_anti_join
from milepost.core.scratch import cached

DELETED_COLUMN = "is_deleted"


class KeyedTable:
    """A table with one row per key. Each write reads and rewrites only the affected partitions.

    ``partition`` is an integer SQL expression derived from the key, such as its day or hash bucket.
    Each partition is double-buffered in two folders. A write overwrites the inactive copy, then
    points the manifest at it, so an interrupted write leaves the table unchanged and nothing older
    than the previous version is retained. Key comparison is null-safe. Concurrent writers are not
    supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        keys: Sequence[str],
        partition: str,
    ):
        self.spark = spark
        self.folder = folder
        self.schema = StructType.fromDDL(schema).add(DELETED_COLUMN, "boolean")
        self.keys = list(keys)
        buckets = spark.conf.get("spark.sql.shuffle.partitions")
        self.partition = self._manifest().get(
            "partition", partition.format(buckets=buckets)
        )

    def next_version(self) -> int:
        """Return the next version number, or 0 if nothing has been committed yet."""
        return self._manifest()["version"] + 1

    def read(
        self, near: DataFrame | None = None, with_deleted: bool = False
    ) -> DataFrame:
        """Read the current rows, optionally pruned to the partitions of the rows in ``near``.

        Deletes are soft: a deleted key keeps its last row, flagged ``is_deleted``. The returned
        DataFrame remains valid through one subsequent write.
        """
        df = self._rows(
            self._manifest()["copies"] if near is None else self._partitions(near)
        )
        return (
            df
            if with_deleted
            else df.filter(~F.col(DELETED_COLUMN)).drop(DELETED_COLUMN)
        )

    def apply(self, changes: DataFrame) -> None:
        """Upsert at most one row per key as the next version. ``is_deleted`` marks a delete."""
        is_deleted = (
            F.col(DELETED_COLUMN) if DELETED_COLUMN in changes.columns else F.lit(False)
        )
        version = self.next_version()
        active = self._manifest()["copies"]
        with cached(
            changes.withColumn(DELETED_COLUMN, is_deleted).select(*self.schema.names)
        ) as updates:
            inactive = {
                part: 1 - active.get(part, 1) for part in self._partitions(updates)
            }
            use_second_copy = F.col("part").isin(
                [int(part) for part in inactive if inactive[part]]
            )
            (
                null_safe_anti_join(self._rows(inactive), updates, self.keys)
                .unionByName(updates)
                .withColumn("part", F.expr(self.partition))
                .withColumn("copy", use_second_copy.cast("int"))
                .hint("rebalance", "part")
                .write.option("partitionOverwriteMode", "dynamic")
                .parquet(self.folder, mode="overwrite", partitionBy=["part", "copy"])
            )
        manifest = {
            "version": version,
            "partition": self.partition,
            "copies": active | inactive,
        }
        storage.write_text(
            self.spark, self._manifest_path(version), json.dumps(manifest) + "\n"
        )

    def _partitions(self, df: DataFrame) -> list[str]:
        return [
            str(part) for (part,) in df.selectExpr(self.partition).distinct().collect()
        ]

    def _rows(self, partitions: Iterable[str]) -> DataFrame:
        active = self._manifest()["copies"]
        folders = (
            f"part={part}/copy={active[part]}" for part in partitions if part in active
        )
        paths = [storage.join(self.folder, folder) for folder in folders]
        if not paths:
            return create_empty_df(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def _manifest(self) -> dict:
        """Load the latest complete manifest. A truncated one has no trailing newline."""
        spark = self.spark
        paths = map(self._manifest_path, (0, 1))
        contents = (
            storage.read_text(spark, path)
            for path in paths
            if storage.exists(spark, path)
        )
        manifests = [json.loads(text) for text in contents if text.endswith("\n")]
        return max(
            manifests, key=lambda m: m["version"], default={"version": -1, "copies": {}}
        )

    def _manifest_path(self, version: int) -> str:
        return storage.join(self.folder, f"_manifest_{version % 2}.json")


def partition_by_bucket(column: str) -> str:
    """Return SQL to partition by hash, with one bucket per shuffle partition at table creation."""
    return f"pmod(xxhash64({column}), {{buckets}})"


def partition_by_day(column: str) -> str:
    """Return SQL to partition by the UTC day of a timestamp."""
    return f"floor(unix_seconds({column}) / 86400)"


def partition_by_month(column: str) -> str:
    """Return SQL to partition by the month of a date or of a label such as ``2013-06``."""
    return f"year(date({column})) * 100 + month(date({column}))"
