"""Intervention plans that match drivers one-to-one based on risk metrics.

Both sides get distributed row numbers in priority order and are joined on that number, which
avoids a cross join between drivers and candidate partners.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.core.frames import with_known
from milepost.core.joins import join_category
from milepost.core.ranking import with_running_total
from milepost.core.scratch import checkpoint_df
from milepost.functions.status import first_matching_label
from milepost.operators.reports import CRITICAL
from milepost.operators.risk_factor import RISK_LEVELS

_SWAP_COLUMNS = ("driverid", "truckid", "model", "driver_risk", "model_rate")


def vehicle_reassignment_plan(
    pairings: DataFrame,
    trucks: DataFrame,
    partner_max_events: int = 3,
    min_drivers: int = 10,
) -> DataFrame:
    """Plan a truck swap for each driver marked critical by ``reports.driver_model_pairings``.

    Models are compared by ``model_rate`` (risky events per driver) after trimming and lowercasing
    their names. Eligible partners have at most ``partner_max_events`` risky events and a model
    with at least ``min_drivers`` drivers. The highest-priority driver is matched to the partner
    with the lowest model rate, and so on while the swap lowers the rate. No driver or truck is in
    two swaps, and no partner becomes critical. ``outcome`` is ``swapped``, ``no_own_truck`` or,
    when no safer trucks remain, ``no_safer_truck``.
    """
    drivers = checkpoint_df(
        pairings.join(_assign_primary_trucks(trucks), "driverid", "left").withColumn(
            "model_name", F.lower(F.trim("model"))
        )
    )
    model_rates = drivers.groupBy("model_name").agg(
        F.avg("driver_risk").alias("model_rate"), F.count("*").alias("model_drivers")
    )
    is_critical = F.col("recommendation") == CRITICAL
    has_truck = F.col("truckid").isNotNull()
    is_eligible = (F.col("driver_risk") <= partner_max_events) & (
        F.col("model_drivers") >= min_drivers
    )
    sign = F.when(is_critical, -1).otherwise(1)
    requesters, candidates = _build_matching_queues(
        join_category(drivers, model_rates, "model_name", spread_by="driverid"),
        seeks=F.when(is_critical, True).when(has_truck & is_eligible, False),
        priority=F.struct(
            ~has_truck, sign * F.col("model_rate"), sign * F.col("driver_risk")
        ),
    )

    partners = candidates.select(
        *(F.col(c).alias(f"partner_{c}") for c in ("turn", *_SWAP_COLUMNS))
    )
    is_safer = F.col("partner_model_rate") < F.col("model_rate")
    join_condition = (F.col("turn") == F.col("partner_turn")) & has_truck & is_safer
    outcome = first_matching_label(
        swapped=is_safer, no_own_truck=~has_truck, otherwise="no_safer_truck"
    )
    return requesters.join(partners, join_condition, "left").select(
        F.col("turn").alias("priority"),
        *_SWAP_COLUMNS,
        *(f"partner_{c}" for c in _SWAP_COLUMNS),
        outcome.alias("outcome"),
    )


def mentor_pairing(scores: DataFrame, primary_cities: DataFrame) -> DataFrame:
    """Assign a mentor to each driver whose composite score is above ``LOW RISK``.

    Mentors are scored low-risk drivers with the same primary city, each with at most one mentee.
    Within a city, the highest-scoring mentee is matched to the lowest-scoring mentor. The mentor
    columns are null if the city has no mentors left or the mentee's city is null.
    """
    score = F.col("composite_risk_score")
    drivers = with_known(scores, "composite_risk_score").select(
        "driverid", score, "risk_category"
    )
    drivers = drivers.join(primary_cities, "driverid", "left")
    needs_mentor = F.col("risk_category") != RISK_LEVELS[-1]
    priority = F.when(needs_mentor, -score).otherwise(score)
    # Wrap the city in a struct so that mentees with a null city still have a non-null group key.
    keyed_drivers = drivers.withColumn("place", F.struct("primary_city"))
    mentees, mentors = _build_matching_queues(
        keyed_drivers, needs_mentor, priority, "place"
    )
    mentors = mentors.select(
        "primary_city",
        "turn",
        F.col("driverid").alias("mentor_id"),
        score.alias("mentor_score"),
    )
    return mentees.join(mentors, ["primary_city", "turn"], "left").select(
        *drivers.columns, "mentor_id", "mentor_score"
    )


def _assign_primary_trucks(trucks: DataFrame) -> DataFrame:
    """Pick each driver's first truck by model and ID. Shared trucks go to the lowest driver ID."""
    first_truck = F.min_by("truckid", F.struct("model", F.isnull("truckid"), "truckid"))
    by_driver = with_known(trucks, "driverid", "model").groupBy("driverid")
    by_driver = with_known(by_driver.agg(first_truck.alias("truckid")), "truckid")
    return by_driver.groupBy("truckid").agg(F.min("driverid").alias("driverid"))


def _build_matching_queues(
    df: DataFrame, seeks: Column, priority: Column, *partition_cols: str
) -> tuple[DataFrame, DataFrame]:
    """Split rows on ``seeks`` into requesters and candidates, each with row number ``turn``."""
    flagged = with_known(
        df.withColumns({"seeks": seeks, "priority": priority}), "seeks"
    )
    ranked = with_running_total(
        flagged, F.lit(1), ["seeks", *partition_cols], ["priority", "driverid"]
    )
    ranked = ranked.select("seeks", F.col("running_total").alias("turn"), *df.columns)
    return ranked.filter("seeks").drop("seeks"), ranked.filter(~F.col("seeks")).drop(
        "seeks"
    )
