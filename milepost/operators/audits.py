"""Reconciliation of reported usage against pings, and decomposition of fleet MPG changes."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from milepost.core.frames import with_known
from milepost.core.joins import join_category
from milepost.core.quantiles import exact_quantiles
from milepost.core.scratch import checkpoint_df
from milepost.functions.aggregates import total
from milepost.functions.dates import (
    first_of_month,
    to_microseconds,
    month_label,
    time_bucket,
    utc_date,
)
from milepost.functions.numeric import is_true, safe_divide
from milepost.functions.pings import has_position, is_risky
from milepost.operators.baselines import iqr_fences
from milepost.operators.trips import TRIP_GAP
from milepost.operators.validation import filter_valid_readings
from milepost.sources.schemas import ROSTER_ID_COLUMNS

EARTH_RADIUS_MILES = 3958.8

# Time bucket size, in multiples of the max gap. Sorting per bucket spreads a skewed truck id across tasks.
_GAPS_PER_SLOT = 8


def compute_tracked_miles(pings: DataFrame, max_gap: timedelta = TRIP_GAP) -> DataFrame:
    """Count ``legs`` (consecutive pings within ``max_gap``) and sum their miles per truck and UTC month.

    Pings without a position are dropped, and duplicate timestamps keep the first ping to arrive.
    """
    ts = F.col("ts")
    bucket_size = _GAPS_PER_SLOT * max_gap
    ping_bucket = time_bucket(ts, bucket_size)
    max_next_ts = F.timestamp_micros(F.unix_micros(ts) + to_microseconds(max_gap))
    bucket_window = Window.partitionBy("truckid", "slot").orderBy(ts, "seq")
    prev_ping = F.col("before")
    is_leg = F.unix_micros(ts) - F.unix_micros(prev_ping["ts"]) <= to_microseconds(
        max_gap
    )
    return (
        with_known(pings, "truckid", "ts")
        .filter(has_position())
        .withColumn(
            "slot",
            F.explode(F.sequence(ping_bucket, time_bucket(max_next_ts, bucket_size))),
        )
        .withColumn("is_repeat", ts.eqNullSafe(F.lag(ts).over(bucket_window)))
        .filter(~F.col("is_repeat"))
        .withColumn(
            "before", F.lag(F.struct(ts, "latitude", "longitude")).over(bucket_window)
        )
        .filter(F.col("slot") == ping_bucket)
        .groupBy("truckid", month_label(utc_date(ts)).alias("year_month"))
        .agg(
            F.count_if(is_leg).alias("legs"),
            total(F.when(is_leg, _haversine_miles(prev_ping))).alias("tracked_miles"),
        )
    )


def mileage_audit(
    pings: DataFrame, readings: DataFrame, whisker: float = 1.5
) -> DataFrame:
    """Flag truck-months whose ratio of reported to tracked miles exceeds the month's upper IQR fence."""
    reported = _aggregate_monthly_fuel(readings, "truckid").withColumnRenamed(
        "miles", "reported_miles"
    )
    truck_months = checkpoint_df(
        compute_tracked_miles(pings)
        .join(reported.drop("gas"), ["truckid", "year_month"], "left")
        .withColumn(
            "miles_ratio", safe_divide(F.col("reported_miles"), F.col("tracked_miles"))
        )
    )
    quartiles = exact_quantiles(
        truck_months, "year_month", "miles_ratio", {"q1": 0.25, "q3": 0.75}
    )
    fences = iqr_fences(quartiles, "q1", "q3", whisker)
    return join_category(
        truck_months, fences, "year_month", spread_by="truckid"
    ).select(
        *truck_months.columns,
        F.col("iqr_upper").alias("ratio_limit"),
        is_true(F.col("miles_ratio") > F.col("iqr_upper")).alias("suspect"),
    )


def monthly_driver_review(
    pings: DataFrame, readings: DataFrame, scores: DataFrame
) -> DataFrame:
    """Return each driver's monthly MPG and risky events per 1,000 miles, with prior-month values."""
    activity = (
        with_known(pings, "driverid", "ts")
        .groupBy("driverid", month_label(utc_date(F.col("ts"))).alias("year_month"))
        .agg(F.count("*").alias("pings"), F.count_if(is_risky()).alias("risky_events"))
    )
    driver_window = Window.partitionBy("driverid").orderBy("year_month")
    month = first_of_month(F.col("year_month"))
    is_consecutive = F.add_months(F.lag(month).over(driver_window), 1) == month
    rates = {
        "mpg": safe_divide(F.col("miles"), F.col("gas")),
        "event_rate": safe_divide(F.col("risky_events") * 1000, F.col("miles")),
    }
    return (
        activity.join(
            _aggregate_monthly_fuel(readings, "driverid"),
            ["driverid", "year_month"],
            "full",
        )
        .withColumns(rates)
        .fillna(0, ["pings", "risky_events"])
        .join(scores.select("driverid", "risk_category"), "driverid", "left")
        .select(
            *(
                "driverid",
                "year_month",
                "risk_category",
                "pings",
                "risky_events",
                "miles",
                "gas",
            ),
            *rates,
            *(
                F.when(is_consecutive, F.lag(rate).over(driver_window)).alias(
                    f"previous_{rate}"
                )
                for rate in rates
            ),
        )
    )


def mpg_change_causes(series: DataFrame) -> DataFrame:
    """Decompose the year-over-year change in fleet MPG into four additive effects per truck model.

    A unit is a (driver, truck, model) combination. Units active in both years contribute changes in
    their own MPG (efficiency) and their share of gas (mix); the rest are joiners or leavers.
    """
    aggregates = F.sum("miles").alias("miles"), F.sum("gas").alias("gas")
    unit_totals = checkpoint_df(
        series.groupBy(*ROSTER_ID_COLUMNS, "year").agg(*aggregates)
    )
    fleet_totals = _with_previous_year(unit_totals).filter("gas0 > 0 AND gas1 > 0")
    fleet_totals = fleet_totals.toDF(
        "year", *(f"fleet_{name}" for name in fleet_totals.columns[1:])
    )

    prev_mpg, curr_mpg = (
        F.col(f"miles{suffix}") / F.col(f"gas{suffix}") for suffix in "01"
    )
    prev_fleet_mpg, curr_fleet_mpg = (
        F.col(f"fleet_miles{suffix}") / F.col(f"fleet_gas{suffix}") for suffix in "01"
    )
    prev_share, curr_share = (
        F.col(f"gas{suffix}") / F.col(f"fleet_gas{suffix}") for suffix in "01"
    )
    effects = {
        "efficiency_effect": (prev_share + curr_share) / 2 * (curr_mpg - prev_mpg),
        "mix_effect": (curr_share - prev_share)
        * ((prev_mpg + curr_mpg) / 2 - prev_fleet_mpg),
        "joiner_effect": F.when(
            prev_mpg.isNull(), curr_share * (curr_mpg - prev_fleet_mpg)
        ),
        "leaver_effect": F.when(
            curr_mpg.isNull(), prev_share * (prev_fleet_mpg - prev_mpg)
        ),
    }
    return (
        _with_previous_year(unit_totals, *ROSTER_ID_COLUMNS)
        .transform(join_category, fleet_totals, "year", "inner", spread_by="driverid")
        .groupBy("year", "model")
        .agg(
            *(total(effect).alias(name) for name, effect in effects.items()),
            F.max(curr_fleet_mpg - prev_fleet_mpg).alias("fleet_change"),
        )
    )


def _with_previous_year(unit_totals: DataFrame, *keys: str) -> DataFrame:
    """Sum current (``miles1``, ``gas1``) and prior-year (``miles0``, ``gas0``) usage per key and year."""
    exploded = unit_totals.withColumn("side", F.explode(F.lit([0, 1])))
    return exploded.groupBy(
        *keys, (F.col("year") + 1 - F.col("side")).alias("year")
    ).agg(
        *(
            F.sum(F.when(F.col("side") == period, F.col(metric))).alias(
                f"{metric}{period}"
            )
            for period in (0, 1)
            for metric in ("miles", "gas")
        )
    )


def _aggregate_monthly_fuel(readings: DataFrame, key: str) -> DataFrame:
    """Sum miles and gas per key and month over valid, deduplicated readings."""
    return (
        filter_valid_readings(readings.distinct())
        .groupBy(key, month_label(F.col("read_on")).alias("year_month"))
        .agg(F.sum("miles").alias("miles"), F.sum("gas").alias("gas"))
    )


def _haversine_miles(start: Column) -> Column:
    """Return the great-circle (haversine) distance in miles from ``start`` to the row's position."""

    def haversine(coordinate: str) -> Column:
        return F.sin(F.radians(F.col(coordinate) - start[coordinate]) / 2) ** 2

    cos_lat_product = F.cos(F.radians("latitude")) * F.cos(F.radians(start["latitude"]))
    half_chord = F.sqrt(
        haversine("latitude") + cos_lat_product * haversine("longitude")
    )
    return 2 * EARTH_RADIUS_MILES * F.asin(F.least(half_chord, F.lit(1.0)))
