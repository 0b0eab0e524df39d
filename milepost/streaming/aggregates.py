"""Live tables on streaming aggregations. Spark manages the state; batches contain updated keys."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.core.frames import with_known
from milepost.core.scratch import cached
from milepost.functions.pings import is_idling, is_risky
from milepost.operators import alerts, baselines, locations, summaries
from milepost.sources.keyed_table import (
    DELETED_COLUMN,
    partition_by_bucket,
    partition_by_day,
)
from milepost.streaming.live_table import DriverLookup, LiveKeyedTable


class LastLocations(LiveKeyedTable):
    """Each driver's last known location. Nulls and older pings never overwrite a stored value."""

    schema = (
        "driverid string, last_seq bigint, last_latitude double, last_longitude double,"
        " last_city string, last_state string"
    )
    keys = ("driverid",)
    partition = partition_by_bucket("driverid")

    def prepare(self, stream: DataFrame) -> DataFrame:
        return locations.last_location(stream)


class FuelAlerts(LiveKeyedTable):
    """Each driver's running MPG against their baseline. Alerts clear when MPG returns to normal."""

    schema = (
        "driverid string, total_miles bigint, total_gas bigint, avg_mpg double,"
        " z_score_personal double, alert_level string, direction string"
    )
    keys = ("driverid",)
    partition = partition_by_bucket("driverid")
    streamed_dataset = "trucks_mg"
    static_datasets = ("trucks",)

    def __init__(self, spark: SparkSession, folder: str, trucks: DataFrame):
        super().__init__(spark, folder)
        self.history = DriverLookup(baselines.compute_driver_moments(trucks))

    def prepare(self, stream: DataFrame) -> DataFrame:
        return summaries.aggregate_fuel_totals(stream, "driverid")

    def commit(self, batch: DataFrame) -> None:
        with cached(batch):
            self.table.apply(
                alerts.compute_personal_alerts(batch, self.history.near(batch))
            )


class RiskSummaries(LiveKeyedTable):
    """Risky event counts per driver, model, city and event type, in one table for atomic updates.

    ``summary`` names the summary and ``subject`` is its grouping key.
    """

    schema = "summary string, subject string, risky_event_count bigint"
    keys = ("summary", "subject")
    partition = f"IF(summary = 'model_risk', -1, {partition_by_bucket('subject')})"
    static_datasets = ("trucks",)

    def __init__(self, spark: SparkSession, folder: str, trucks: DataFrame):
        super().__init__(spark, folder)
        self.roster = DriverLookup(summaries.driver_models(trucks))

    def prepare(self, stream: DataFrame) -> DataFrame:
        summary_specs = {
            "driver_risk": ("driverid", F.col("driverid").isNotNull()),
            "city_risk": ("city", is_risky() & F.col("city").isNotNull()),
            "event_type_counts": ("event", is_risky()),
        }
        entries = (
            F.struct(
                F.lit(name).alias("summary"),
                F.col(key).alias("subject"),
                cond.alias("kept"),
            )
            for name, (key, cond) in summary_specs.items()
        )
        return (
            stream.select(F.inline(F.array(*entries)), "event_ind")
            .filter("kept")
            .groupBy(*self.keys)
            .agg(F.count_if(is_risky()).alias("risky_event_count"))
        )

    def commit(self, batch: DataFrame) -> None:
        with cached(batch):
            drivers = _select_summary(batch, "driver_risk", "driverid")
            models = self._model_totals(drivers).withColumnRenamed("model", "subject")
            upserts = batch.withColumn(DELETED_COLUMN, F.lit(False))
            self.table.apply(
                upserts.unionByName(models.withColumn("summary", F.lit("model_risk")))
            )

    def _model_totals(self, updated_drivers: DataFrame) -> DataFrame:
        """Add per-driver deltas to the stored model totals, without joining pings to the roster.

        The first batch of each run recomputes the totals, since the roster may have changed.
        """
        metric = "risky_event_count"
        keys = updated_drivers.selectExpr(
            "'driver_risk' AS summary", "driverid AS subject"
        )
        existing = self.table.read(
            keys.union(self.spark.sql("SELECT 'model_risk', ''"))
        )
        models = _select_summary(existing, "model_risk", "model")
        previous = _select_summary(
            existing, "driver_risk", "driverid"
        ).withColumnRenamed(metric, "before")
        deltas = updated_drivers.join(previous, "driverid", "left").select(
            "driverid", (F.col(metric) - F.zeroifnull("before")).alias(metric)
        )

        roster = self.roster.near(updated_drivers)
        if self.roster.batches == 1:
            deltas = deltas.unionByName(
                _select_summary(self.table.read(), "driver_risk", "driverid")
            )
            models = models.withColumn(metric, F.lit(None))
        totals = models.unionByName(summaries.model_risk(deltas, roster)).groupBy(
            "model"
        )
        return totals.agg(
            F.sum(metric).alias(metric), F.isnull(F.sum(metric)).alias(DELETED_COLUMN)
        )


def _select_summary(df: DataFrame, name: str, key: str) -> DataFrame:
    summary_df = df.filter(F.col("summary") == name)
    return summary_df.select(F.col("subject").alias(key), "risky_event_count")


class CityRiskWindows(LiveKeyedTable):
    """Ping aggregates per city over one-hour sliding windows that contain a risky event.

    There is no watermark, so every window accepts late pings and the state grows over time.
    """

    schema = (
        "window_start timestamp, city string, state string,"
        " total_events bigint, risky_events bigint, idling_events bigint, avg_velocity double"
    )
    keys = ("window_start", "city", "state")
    partition = partition_by_day("window_start")

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        length: str = "1 hour",
        slide: str = "30 minutes",
    ):
        super().__init__(spark, folder)
        self.length, self.slide = length, slide

    def prepare(self, stream: DataFrame) -> DataFrame:
        return (
            with_known(stream, "ts", "city")
            .groupBy(F.window("ts", self.length, self.slide), "city", "state")
            .agg(
                F.count("*").alias("total_events"),
                F.count_if(is_risky()).alias("risky_events"),
                F.count_if(is_idling()).alias("idling_events"),
                F.avg("velocity").alias("avg_velocity"),
            )
            .filter(F.col("risky_events") > 0)
            .withColumn("window_start", F.col("window.start"))
        )
