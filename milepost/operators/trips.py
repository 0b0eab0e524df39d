"""Time-based ping analysis: trip sessionization, route risk and risk by hour of the week.

Pings are pre-aggregated into time buckets to avoid sorting all of a truck's pings in one task.
Each truck's window processes one row per bucket, regardless of ping volume.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from milepost.core.frames import with_known
from milepost.functions.aggregates import first_non_null, last_non_null
from milepost.functions.dates import (
    iso_weekday,
    to_microseconds,
    time_bucket,
    utc_date,
    utc_hour,
)
from milepost.functions.numeric import safe_divide
from milepost.functions.pings import is_idling, is_risky

TRIP_GAP = timedelta(minutes=30)


def sessionize_spans(
    spans: DataFrame, keys: Sequence[str], max_gap: timedelta
) -> GroupedData:
    """Group ``start``/``end`` spans into sessions, splitting on gaps longer than ``max_gap``."""
    window = Window.partitionBy(*keys).orderBy("start", "end")
    max_prev_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    is_new_session = F.unix_micros("start") - F.unix_micros(
        max_prev_end
    ) > to_microseconds(max_gap)
    return (
        spans.withColumn("after_break", is_new_session)
        .withColumn("chain", F.count_if("after_break").over(window))
        .groupBy(*keys, "chain")
    )


def bucket_pings_into_spans(
    pings: DataFrame, key: str, max_gap: timedelta, *extra_aggs: Column
) -> DataFrame:
    """Aggregate pings into spans by time bucket, sized so no internal gap exceeds ``max_gap``."""
    return (
        with_known(pings, key, "ts")
        .groupBy(key, time_bucket(F.col("ts"), max_gap).alias("slot"))
        .agg(
            F.min("ts").alias("start"),
            F.max("ts").alias("end"),
            F.count("*").alias("pings"),
            *extra_aggs,
        )
        .drop("slot")
    )


def truck_trips(pings: DataFrame, max_gap: timedelta = TRIP_GAP) -> DataFrame:
    """Sessionize each truck's pings into trips, splitting on gaps longer than ``max_gap``."""
    sort_key = F.struct("ts", "seq")
    spans = bucket_pings_into_spans(
        pings,
        "truckid",
        max_gap,
        F.count_if(is_risky()).alias("risky_events"),
        F.count_if(is_idling()).alias("idling_pings"),
        F.max("velocity").alias("max_velocity"),
        first_non_null(F.col("city"), sort_key).alias("origin_city"),
        last_non_null(F.col("city"), sort_key).alias("destination_city"),
    )
    trips = sessionize_spans(spans, ["truckid"], max_gap).agg(
        F.min("start").alias("trip_start"),
        F.max("end").alias("trip_end"),
        *(
            F.sum(column).alias(column)
            for column in ("pings", "risky_events", "idling_pings")
        ),
        F.max("max_velocity").alias("max_velocity"),
        first_non_null(F.col("origin_city"), F.col("start")).alias("origin_city"),
        last_non_null(F.col("destination_city"), F.col("start")).alias(
            "destination_city"
        ),
    )
    return trips.drop("chain")


def route_risk(trips: DataFrame) -> DataFrame:
    """Count trips, trucks and risky events per origin and destination, where the two differ."""
    return (
        trips.filter(F.col("origin_city") != F.col("destination_city"))
        .groupBy("origin_city", "destination_city")
        .agg(
            F.count("*").alias("trips"),
            F.countDistinct("truckid").alias("truck_count"),
            F.count_if(F.col("risky_events") > 0).alias("risky_trips"),
            F.sum("pings").alias("pings"),
            F.sum("risky_events").alias("risky_events"),
        )
        .withColumn("risk_rate", safe_divide(F.col("risky_events"), F.col("pings")))
    )


def risk_by_time_of_week(pings: DataFrame) -> DataFrame:
    """Compute the risky ping rate per UTC hour of the week, and its ratio to the overall rate."""
    hourly_counts = (
        with_known(pings, "ts")
        .groupBy(
            iso_weekday(utc_date(F.col("ts"))).alias("day_of_week"),
            utc_hour(F.col("ts")).alias("hour_of_day"),
        )
        .agg(
            F.count("*").alias("pings"),
            F.count_if(is_risky()).alias("risky_events"),
            F.countDistinct("driverid").alias("drivers"),
        )
    )
    global_window = Window.partitionBy()  # A single partition is safe: 168 rows at most
    rate = safe_divide(F.col("risky_events"), F.col("pings"))
    overall_rate = safe_divide(
        F.sum("risky_events").over(global_window), F.sum("pings").over(global_window)
    )
    return hourly_counts.withColumns(
        {"risk_rate": rate, "relative_risk": safe_divide(rate, overall_rate)}
    )
