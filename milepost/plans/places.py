"""Geospatial and temporal queries over the ping log."""

from pyspark.sql import DataFrame, SparkSession

from milepost.fleet import Fleet
from milepost.models import place_effects
from milepost.operators import locations, sketches, trips, zones


def _load_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    return Fleet.from_folder(spark, data_dir).pings


def enrich_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich rostered drivers' pings with truck model and risky event counts by driver and city."""
    fleet = Fleet.from_folder(spark, data_dir)
    return locations.enrich_events(fleet.pings, fleet.roster)


def driver_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each driver's most frequent city and last known location."""
    return locations.driver_locations(_load_pings(spark, data_dir))


def primary_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each driver's most frequent city."""
    return locations.primary_city(_load_pings(spark, data_dir))


def last_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each driver's latest ping and last known position, city and state."""
    return locations.last_location(_load_pings(spark, data_dir))


def driver_geo_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the distinct city count and speed for each driver's risky events."""
    return locations.driver_geo_exposure(_load_pings(spark, data_dir))


def risk_by_time_of_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute risky event frequency by hour of the week."""
    return trips.risk_by_time_of_week(_load_pings(spark, data_dir))


def truck_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each truck's trips with origin, destination, risky events and idling."""
    return trips.truck_trips(_load_pings(spark, data_dir))


def route_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often trips have risky events for each city-to-city route."""
    return trips.route_risk(truck_trips(spark, data_dir))


def risk_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group adjacent grid cells with repeated risky events into zones, ignoring city boundaries."""
    return zones.risk_zones(_load_pings(spark, data_dir))


def place_adjusted_driver_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each driver's risk, controlling for the cities they drive in."""
    return place_effects.place_adjusted_driver_risk(_load_pings(spark, data_dir))


def active_drivers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct driver counts per state and week, per state and fleet-wide."""
    return sketches.active_drivers_approx(_load_pings(spark, data_dir))
