"""Base aggregations of the raw tables, used by the reports and both risk scores."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.core.frames import with_known
from milepost.functions.aggregates import total
from milepost.functions.numeric import safe_divide
from milepost.functions.pings import is_risky


def risky_events(pings: DataFrame) -> DataFrame:
    """Return the pings that are risky events."""
    return pings.filter(is_risky())


def driver_models(trucks: DataFrame) -> DataFrame:
    """Return one row per rostered driver with their minimum ``model``, to avoid join fan-out."""
    return (
        with_known(trucks, "driverid")
        .groupBy("driverid")
        .agg(F.min("model").alias("model"))
    )


def driver_risk(pings: DataFrame) -> DataFrame:
    """Count risky events per driver, returning 0 for drivers with only safe pings."""
    by_driver = with_known(pings, "driverid").groupBy("driverid")
    return by_driver.agg(F.count_if(is_risky()).alias("risky_event_count"))


def model_risk(driver_risk: DataFrame, roster: DataFrame) -> DataFrame:
    """Count risky events for each truck model in the roster."""
    return sum_events_by_model(roster.join(driver_risk, "driverid", "left"))


def sum_events_by_model(drivers: DataFrame) -> DataFrame:
    """Sum per-driver risky event counts by model, returning 0 if all counts are null."""
    event_count = total(F.col("risky_event_count")).alias("risky_event_count")
    return with_known(drivers, "model").groupBy("model").agg(event_count)


def city_risk(pings: DataFrame) -> DataFrame:
    """Count risky events per city that has any. Same-named cities are combined across states."""
    return _count_risky_events(with_known(pings, "city"), "city")


def event_type_counts(pings: DataFrame) -> DataFrame:
    """Count risky events per event label, including null labels."""
    return _count_risky_events(pings, "event")


def driver_mpg(readings: DataFrame) -> DataFrame:
    """Compute each driver's miles, gas and MPG for the current period, with one truck and model."""
    vehicle_aggs = (F.min(column).alias(column) for column in ("truckid", "model"))
    return aggregate_fuel_totals(readings, "driverid", *vehicle_aggs)


def truck_mpg(readings: DataFrame) -> DataFrame:
    """Compute each truck's MPG for the current period, across all of its drivers."""
    return aggregate_fuel_totals(readings, "truckid").select("truckid", "avg_mpg")


def aggregate_fuel_totals(
    readings: DataFrame, key: str, *extra_aggs: Column
) -> DataFrame:
    """Compute total miles, total gas and MPG per key, excluding readings with null miles or gas."""
    return (
        with_known(readings, key, "miles", "gas")
        .groupBy(key)
        .agg(
            *extra_aggs,
            F.sum("miles").alias("total_miles"),
            F.sum("gas").alias("total_gas")
        )
        .withColumn("avg_mpg", safe_divide(F.col("total_miles"), F.col("total_gas")))
    )


def _count_risky_events(pings: DataFrame, key: str) -> DataFrame:
    return risky_events(pings).groupBy(key).agg(F.count("*").alias("risky_event_count"))
