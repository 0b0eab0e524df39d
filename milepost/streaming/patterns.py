"""Live tables of temporal patterns, which a late ping can create, extend or merge.

The table serves as the state, so it also holds episodes and incidents below the reporting
threshold. It is partitioned by day, and a batch reads and writes only the days around its pings.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.core.joins import null_safe_anti_join
from milepost.core.scratch import cached
from milepost.functions.dates import to_microseconds, time_bucket, utc_date
from milepost.functions.pings import is_idling
from milepost.operators import episodes
from milepost.operators.summaries import risky_events
from milepost.sources.keyed_table import DELETED_COLUMN, partition_by_day
from milepost.streaming.live_table import LiveKeyedTable


class IdlingEpisodes(LiveKeyedTable):
    """Long idling episodes per truck, including ongoing ones.

    Episodes are stored as spans split at midnight, so a ping affects only its own day's partition.
    """

    schema = "truckid string, start timestamp, end timestamp, pings bigint"
    keys = ("truckid", "start")
    partition = partition_by_day("start")

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.filter(is_idling()).select("truckid", "ts", "idling_ind")

    def commit(self, batch: DataFrame) -> None:
        """Merge the batch's idling spans into the table.

        If a span now starts earlier or merges into the preceding one, its old key is deleted.
        """
        with cached(episodes.build_idling_spans(batch)) as spans:
            trucks = spans.select("truckid").distinct()
            existing = self.table.read(near=spans).join(trucks, "truckid", "left_semi")
            combined = spans.unionByName(existing).withColumn(
                "day", utc_date(F.col("start"))
            )
            with cached(
                episodes.merge_idling_spans(combined, within=["day"])
            ) as merged:
                upserts = null_safe_anti_join(merged, existing, merged.columns)
                deletes = null_safe_anti_join(existing, merged, self.keys)
                changes = upserts.withColumn(DELETED_COLUMN, F.lit(False)).unionByName(
                    deletes.withColumn(DELETED_COLUMN, F.lit(True))
                )
                self.table.apply(changes)

    def read(self) -> DataFrame:
        return episodes.idling_episodes(episodes.merge_idling_spans(self.table.read()))


class RiskBursts(LiveKeyedTable):
    """An alert for each risky event that is at least a driver's third within 30 minutes."""

    schema = "driverid string, alert_ts timestamp, first_ts timestamp, incidents bigint"
    keys = ("driverid", "alert_ts")
    partition = partition_by_day("alert_ts")

    def prepare(self, stream: DataFrame) -> DataFrame:
        return risky_events(stream).select("driverid", "ts", "event_ind")

    def commit(self, batch: DataFrame) -> None:
        """Recompute rolling counts around the new incidents and upsert those that increased.

        A new incident raises counts in its own time bucket and the next, and those need one more
        bucket of lookback. That earliest bucket is undercounted here, so it is left unchanged.
        """
        with cached(episodes.extract_risk_incidents(batch)) as incoming:
            existing = self._in_slots_around(incoming)
            incidents = (
                null_safe_anti_join(existing, incoming, self.keys)
                .select(*self.keys)
                .unionByName(incoming)
            )
            previous = existing.select(*self.keys, F.col("incidents").alias("before"))
            counts = episodes.count_recent_incidents(incidents).join(
                previous, incoming.columns, "left"
            )
            self.table.apply(counts.filter(F.col("incidents") > F.zeroifnull("before")))

    def read(self) -> DataFrame:
        return episodes.risk_bursts(self.table.read())

    def _in_slots_around(self, incoming: DataFrame) -> DataFrame:
        """Read the stored incidents within one time bucket of a new incident by the same driver."""
        bucket = time_bucket(F.col("alert_ts"), episodes.BURST_WINDOW)
        neighbors = incoming.select(
            "driverid", F.explode(F.sequence(bucket - 1, bucket + 1)).alias("slot")
        )
        start = F.timestamp_micros(
            F.col("slot") * to_microseconds(episodes.BURST_WINDOW)
        )
        existing = self.table.read(
            neighbors.select(start.alias("alert_ts"))
        ).withColumn("slot", bucket)
        return existing.join(
            neighbors.distinct(), ["driverid", "slot"], "left_semi"
        ).drop("slot")
