"""Detect idling episodes and bursts of risky events using time buckets, as for trips."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from milepost.core.frames import with_known
from milepost.functions.dates import to_microseconds, time_bucket
from milepost.functions.pings import is_idling
from milepost.operators.summaries import risky_events
from milepost.operators.trips import sessionize_spans, bucket_pings_into_spans

IDLING_GAP = timedelta(minutes=10)
MIN_IDLING_DURATION = timedelta(minutes=15)
BURST_WINDOW = timedelta(minutes=30)
MIN_BURST_INCIDENTS = 3


def build_idling_spans(
    pings: DataFrame, session_gap: timedelta = IDLING_GAP
) -> DataFrame:
    """Bucket each truck's idling pings into spans too short to contain a session gap."""
    return bucket_pings_into_spans(pings.filter(is_idling()), "truckid", session_gap)


def merge_idling_spans(
    spans: DataFrame, session_gap: timedelta = IDLING_GAP, within: Sequence[str] = ()
) -> DataFrame:
    """Merge spans or existing sessions that are less than ``session_gap`` apart.

    Sessions are partitioned by truck and by the ``within`` columns.
    """
    max_gap = session_gap - timedelta(microseconds=1)
    sessions = sessionize_spans(spans, ["truckid", *within], max_gap).agg(
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        F.sum("pings").alias("pings"),
    )
    return sessions.drop("chain", *within)


def idling_episodes(
    sessions: DataFrame, min_duration: timedelta = MIN_IDLING_DURATION
) -> DataFrame:
    """Return sessions lasting at least ``min_duration``, with their duration in whole seconds."""
    duration_micros = F.unix_micros("end") - F.unix_micros("start")
    return sessions.filter(duration_micros >= to_microseconds(min_duration)).select(
        "truckid",
        F.col("start").alias("episode_start"),
        F.col("end").alias("episode_end"),
        F.floor(duration_micros / to_microseconds(timedelta(seconds=1))).alias(
            "idle_seconds"
        ),
        "pings",
    )


def extract_risk_incidents(pings: DataFrame) -> DataFrame:
    """Return each driver's distinct risky event timestamps as ``alert_ts``."""
    events = with_known(risky_events(pings), "driverid", "ts")
    return events.select("driverid", F.col("ts").alias("alert_ts")).distinct()


def count_recent_incidents(
    incidents: DataFrame, window: timedelta = BURST_WINDOW
) -> DataFrame:
    """Add the driver's incident count and earliest timestamp over the trailing ``window``.

    Timestamps are grouped into window-sized buckets. An incident's window then covers the current
    bucket up to its offset and the previous bucket from that offset on. Two running counts compute
    both parts in linear time, whereas a sliding frame would be quadratic in a dense burst.
    """
    alert_ts = F.col("alert_ts")
    bucketed = incidents.select(
        "driverid",
        alert_ts,
        F.pmod(F.unix_micros(alert_ts), F.lit(to_microseconds(window))).alias("offset"),
        F.explode(F.lit([0, 1])).alias("slots_back"),
    ).withColumn("slot", time_bucket(alert_ts, window) + F.col("slots_back"))
    curr_bucket_ts, prev_bucket_ts = (
        F.when(F.col("slots_back") == lag, alert_ts) for lag in (0, 1)
    )
    bucket_window = Window.partitionBy("driverid", "slot")
    asc_window = bucket_window.orderBy("offset")
    desc_window = bucket_window.orderBy(F.desc("offset"))
    incident_counts = bucketed.select(
        "driverid",
        curr_bucket_ts.alias("alert_ts"),
        F.coalesce(
            F.min(prev_bucket_ts).over(desc_window),
            F.min(curr_bucket_ts).over(asc_window),
        ).alias("first_ts"),
        (
            F.count(prev_bucket_ts).over(desc_window)
            + F.count(curr_bucket_ts).over(asc_window)
        ).alias("incidents"),
    )
    return with_known(incident_counts, "alert_ts")


def risk_bursts(
    incident_counts: DataFrame, min_incidents: int = MIN_BURST_INCIDENTS
) -> DataFrame:
    """Filter the output of ``count_recent_incidents`` to rows that meet the burst threshold."""
    return incident_counts.filter(F.col("incidents") >= min_incidents)
