"""Driver locations and geographic aggregations of risky events."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.core.frames import with_known
from milepost.core.joins import join_lookup
from milepost.functions.aggregates import first_non_null, last_non_null
from milepost.functions.numeric import nan_to_null, safe_divide
from milepost.functions.pings import is_risky
from milepost.operators.summaries import risky_events

_COORDINATE_COLUMNS = ("latitude", "longitude")
_PLACE_COLUMNS = ("city", "state")
_LAST_SEEN_COLUMNS = [f"last_{name}" for name in _COORDINATE_COLUMNS + _PLACE_COLUMNS]


def last_location(pings: DataFrame, order_by: str = "seq") -> DataFrame:
    """Return each driver's last non-null latitude, longitude, city and state, column by column.

    This is a single aggregation, so it also works on streaming DataFrames.
    """
    order_col = F.col(order_by)
    values = {name: nan_to_null(F.col(name)) for name in _COORDINATE_COLUMNS}
    values |= {name: F.col(name) for name in _PLACE_COLUMNS}
    latest = (
        last_non_null(value, order_col).alias(f"last_{name}")
        for name, value in values.items()
    )
    by_driver = with_known(pings, "driverid").groupBy("driverid")
    return by_driver.agg(F.max(order_col).alias(f"last_{order_by}"), *latest)


def driver_locations(pings: DataFrame, order_by: str = "seq") -> DataFrame:
    """Return each driver's most frequent city and last known location, shuffling pings once."""
    return get_locations_from_visits(aggregate_city_visits(pings, order_by))


def aggregate_city_visits(pings: DataFrame, order_by: str = "seq") -> DataFrame:
    """Aggregate pings, risky events and last location per driver and city, including null keys.

    Pings are pre-aggregated by driver, city and state. That step has only numeric buffers, so
    Spark uses a hash aggregate. Buffering a city name would force a sort aggregate.
    """
    order_col = F.col(order_by)
    coordinate_aggs = []
    for name in _COORDINATE_COLUMNS:
        value = nan_to_null(F.col(name))
        last_seen = F.max(F.when(value.isNotNull(), order_col))
        coordinate_aggs.append(
            _timestamped_value(last_seen, last_non_null(value, order_col), name)
        )
    by_place = pings.groupBy("driverid", *_PLACE_COLUMNS).agg(
        F.count("*").alias("pings"),
        F.count_if(is_risky()).alias("risky_events"),
        *coordinate_aggs,
        *(
            _timestamped_value(F.max(order_col), F.col(name), name)
            for name in _PLACE_COLUMNS
        ),
    )
    return by_place.groupBy("driverid", "city").agg(
        *(F.sum(name).alias(name) for name in ("pings", "risky_events")),
        *(F.max(name).alias(name) for name in _LAST_SEEN_COLUMNS),
    )


def get_locations_from_visits(visits: DataFrame) -> DataFrame:
    """Compute ``driver_locations`` from the output of ``aggregate_city_visits``."""
    latest = (F.max(name)["value"].alias(name) for name in _LAST_SEEN_COLUMNS)
    return (
        with_known(visits, "driverid")
        .groupBy("driverid")
        .agg(_most_frequent_city(), *latest)
    )


def aggregate_visit_risk(visits: DataFrame, key: str) -> DataFrame:
    """Sum the risky events from ``aggregate_city_visits`` per driver or city, including zeros."""
    event_count = F.sum("risky_events").alias("risky_event_count")
    return with_known(visits, key).groupBy(key).agg(event_count)


def _most_frequent_city() -> Column:
    return first_non_null(F.col("city"), F.struct(-F.col("pings"), "city")).alias(
        "primary_city"
    )


def _timestamped_value(last_seen: Column, value: Column, name: str) -> Column:
    """Wrap a non-null value in a struct led by ``last_seen``, so ``max`` returns the latest."""
    timestamped = F.struct(last_seen.alias("seen"), value.alias("value"))
    return F.when(value.isNotNull(), timestamped).alias(f"last_{name}")


def primary_city(pings: DataFrame) -> DataFrame:
    """Return each driver's most frequent city, breaking ties by ascending city name."""
    by_city = with_known(pings, "driverid").groupBy("driverid", "city")
    return (
        by_city.agg(F.count("*").alias("pings"))
        .groupBy("driverid")
        .agg(_most_frequent_city())
    )


def driver_geo_exposure(pings: DataFrame) -> DataFrame:
    """Aggregate risky events per driver: event count, distinct cities and average speed."""
    by_city = (
        with_known(risky_events(pings), "driverid")
        .groupBy("driverid", "city")
        .agg(
            F.count("*").alias("events"),
            F.sum("velocity").alias("speed_sum"),
            F.count("velocity").alias("speeds"),
        )
    )
    return by_city.groupBy("driverid").agg(
        F.sum("events").alias("geo_risky_events"),
        F.count("city").alias("risky_cities_count"),
        safe_divide(F.sum("speed_sum"), F.sum("speeds")).alias(
            "avg_velocity_during_events"
        ),
    )


def enrich_events(pings: DataFrame, roster: DataFrame) -> DataFrame:
    """Enrich rostered drivers' pings with the model and risky event counts per driver and city."""
    ping_count = F.count("*").alias("pings")
    risky_count = F.count_if(is_risky())
    by_driver = pings.groupBy("driverid").agg(
        ping_count, risky_count.alias("risky_event_count")
    )
    # Keep unrostered drivers in the lookup so that skew handling covers their hot keys too.
    drivers = by_driver.join(
        roster.withColumn("rostered", F.lit(True)), "driverid", "left"
    )
    cities = pings.groupBy("city").agg(
        ping_count, F.when(risky_count > 0, risky_count).alias("city_total_risk")
    )

    events = pings.select(
        "seq",
        "driverid",
        "event",
        "city",
        "state",
        "velocity",
        "event_ind",
        "idling_ind",
    )
    enriched = join_lookup(events, drivers, "driverid", weight="pings", spread_by="seq")
    enriched = enriched.filter("rostered")
    enriched = join_lookup(enriched, cities, "city", weight="pings", spread_by="seq")
    return enriched.select(
        *events.columns, "model", "risky_event_count", "city_total_risk"
    )
