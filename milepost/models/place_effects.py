"""Driver risk adjusted for the cities each driver operates in.

The risky event rate per ping is modelled as fleet rate * driver effect * city effect. Driver and
city effects are estimated alternately, each as the ratio of observed to expected events. Add-one
smoothing of both counts shrinks the effects of drivers and cities with little data towards 1.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from milepost.core.frames import with_known
from milepost.core.joins import fits_broadcast, join_category
from milepost.core.scratch import cached, checkpoint_df
from milepost.functions.numeric import safe_divide
from milepost.functions.pings import is_risky


def place_adjusted_driver_risk(pings: DataFrame, iterations: int = 10) -> DataFrame:
    """Return each driver's observed events, city-adjusted expected events and driver effect.

    Ping counts per driver and city are computed once and cached, partitioned by driver. If the city
    effects are small enough to broadcast, each iteration shuffles only the per-city sums.
    """
    driver_window = Window.partitionBy("driverid")
    counts = (
        with_known(pings, "driverid", "city")
        .groupBy("driverid", "city")
        .agg(F.count("*").alias("pings"), F.count_if(is_risky()).alias("events"))
        .withColumn("driver_events", F.sum("events").over(driver_window))
    )
    with cached(counts) as cached_counts:
        [(fleet_rate,)] = cached_counts.agg(
            safe_divide(F.sum("events"), F.sum("pings"))
        ).collect()
        can_broadcast = fits_broadcast(cached_counts.select("city").distinct())

        def estimate_effect(observed: Column, exposure: Column) -> Column:
            return (observed + 1) / (F.lit(fleet_rate) * exposure + 1)

        def with_city_effects(df: DataFrame, driver_effect: Column) -> DataFrame:
            by_city = df.withColumn("exposure", F.col("pings") * driver_effect).groupBy(
                "city"
            )
            city_effects = by_city.agg(
                estimate_effect(F.sum("events"), F.sum("exposure")).alias("city_effect")
            )
            city_effects = checkpoint_df(city_effects)
            if can_broadcast:
                return cached_counts.join(F.broadcast(city_effects), "city")
            return join_category(
                cached_counts, city_effects, "city", "inner", spread_by="driverid"
            )

        exposure = F.sum(F.col("pings") * F.col("city_effect"))
        counts_with_effects = with_city_effects(cached_counts, F.lit(1.0))
        for _ in range(iterations - 1):
            driver_effect = estimate_effect(
                F.col("driver_events"), exposure.over(driver_window)
            )
            counts_with_effects = with_city_effects(counts_with_effects, driver_effect)
        return checkpoint_df(
            counts_with_effects.groupBy("driverid").agg(
                F.sum("pings").alias("pings"),
                F.sum("events").alias("risky_events"),
                (F.lit(fleet_rate) * exposure).alias("expected_events"),
                estimate_effect(F.sum("events"), exposure).alias("driver_effect"),
            )
        )
