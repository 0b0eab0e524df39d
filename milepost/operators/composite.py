"""Composite driver risk score (0 to 100), a weighted sum of four components. Higher is riskier.

Scores are computed as doubles and then truncated to integers, so 29 events out of 100 score 28.
"""

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.core.frames import aggregate_with_all_row
from milepost.core.joins import attach_global_stats, join_category
from milepost.core.ranking import top_k_by_scores
from milepost.functions.numeric import label_by_thresholds, safe_divide
from milepost.operators.risk_factor import RISK_LEVELS, normalize_by_max

# Component score weights, in summation order.
WEIGHTS = {
    "behavior_score": 0.40,
    "efficiency_score": 0.20,
    "geo_risk_score": 0.25,
    "vehicle_risk_score": 0.15,
}


def _to_percent_score(ratio: Column, name: str) -> Column:
    return (ratio * 100).cast("int").alias(name)


def behavior_score(driver_risk: DataFrame) -> DataFrame:
    """Score each driver's risky event count as a percentage of the fleet maximum."""
    score = _to_percent_score(
        normalize_by_max(driver_risk, "risky_event_count"), "behavior_score"
    )
    return driver_risk.select("driverid", score, "risky_event_count")


def efficiency_score(driver_mpg: DataFrame) -> DataFrame:
    """Min-max scale each driver's MPG from 0 (fleet best) to 100 (fleet worst)."""
    mpg_bounds = driver_mpg.agg(
        F.max("avg_mpg").alias("best"), F.min("avg_mpg").alias("worst")
    )
    scaled_gap = safe_divide(
        F.col("best") - F.col("avg_mpg"), F.col("best") - F.col("worst")
    )
    score = _to_percent_score(scaled_gap, "efficiency_score")
    return attach_global_stats(driver_mpg, mpg_bounds).select(
        "driverid", score, "avg_mpg"
    )


def geo_risk_score(exposure: DataFrame) -> DataFrame:
    """Score each ``driver_geo_exposure`` event count as a percentage of the fleet maximum."""
    score = _to_percent_score(
        normalize_by_max(exposure, "geo_risky_events"), "geo_risk_score"
    )
    return exposure.select("driverid", score, "geo_risky_events", "risky_cities_count")


def vehicle_risk_score(roster: DataFrame, model_risk: DataFrame) -> DataFrame:
    """Score the event count of each driver's model as a percentage of the ``model_risk`` max."""
    score = _to_percent_score(
        normalize_by_max(model_risk, "risky_event_count"), "vehicle_risk_score"
    )
    scored = join_category(
        roster, model_risk.select("model", score), "model", spread_by="driverid"
    )
    return scored.select(*roster.columns, "vehicle_risk_score")


def join_score_components(
    behavior: DataFrame, efficiency: DataFrame, geo: DataFrame, vehicle: DataFrame
) -> DataFrame:
    """Left join the component scores by driver, filling nulls with 0 in the geo columns only."""
    joined = behavior
    for component in (efficiency, geo, vehicle):
        joined = joined.join(component, "driverid", "left")
    return joined.fillna(0, geo.drop("driverid").columns)


def composite_score(
    components: DataFrame,
    weights: Mapping[str, float] = WEIGHTS,
    thresholds: Sequence[int] = (70, 40),
) -> DataFrame:
    """Add the weighted score and category. A null component gives a null score and ``LOW RISK``."""
    weighted = (F.col(component) * weight for component, weight in weights.items())
    score = reduce(operator.add, weighted).cast("int")
    category = label_by_thresholds(score, thresholds, RISK_LEVELS)
    return components.withColumns(
        {"composite_risk_score": score, "risk_category": category}
    )


def driver_risk_scores(
    driver_risk: DataFrame,
    driver_mpg: DataFrame,
    exposure: DataFrame,
    roster: DataFrame,
    model_risk: DataFrame,
) -> DataFrame:
    """Compute the component and composite scores for each row of ``driver_risk``."""
    driver_scores = (
        behavior_score(driver_risk),
        efficiency_score(driver_mpg),
        geo_risk_score(exposure),
    )
    # Join the model scores last so that all joins on driverid reuse the same partitioning.
    components = vehicle_risk_score(
        join_score_components(*driver_scores, roster), model_risk
    )
    return composite_score(components)


def composite_extremes(scores: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` highest and ``k`` lowest scores. Null scores never rank as the safest."""
    score = F.col("composite_risk_score")
    projected = scores.select("driverid", "model", *WEIGHTS, score, "risk_category")
    return top_k_by_scores(
        projected, {"highest": score, "lowest": -score}, k, "extreme", "driverid"
    )


def _score_aggregates() -> list[Column]:
    agg_funcs = {"avg": F.avg, "min": F.min, "max": F.max, "stddev": F.stddev_samp}
    return [
        func("composite_risk_score").alias(f"{name}_risk")
        for name, func in agg_funcs.items()
    ]


def composite_score_stats(scores: DataFrame) -> DataFrame:
    """Return one row with the composite score's mean, min, max and sample standard deviation."""
    return scores.agg(*_score_aggregates())


def composite_score_summary(scores: DataFrame) -> DataFrame:
    """Return driver counts and score statistics per risk category, plus an overall row."""
    return aggregate_with_all_row(
        scores,
        "risk_category",
        F.count("*").alias("driver_count"),
        F.count_if(F.col("composite_risk_score").isNull()).alias("unscored_count"),
        *_score_aggregates(),
    ).orderBy("risk_category")


def risk_category_distribution(scores: DataFrame) -> DataFrame:
    """Count the drivers in each risk category."""
    driver_count = F.count("*").alias("driver_count")
    return scores.groupBy("risk_category").agg(driver_count).orderBy("risk_category")


def score_agreement(factors: DataFrame, scores: DataFrame) -> DataFrame:
    """Cross-tabulate risk factor levels and composite categories to show where they differ."""
    is_unscored = F.col("risk_factor").isNull() | F.col("composite_risk_score").isNull()
    return (
        factors.select("driverid", "risk_level", "risk_factor")
        .join(scores, "driverid")
        .groupBy("risk_level", "risk_category")
        .agg(
            F.count("*").alias("driver_count"),
            F.count_if(is_unscored).alias("unscored_count"),
            F.avg("risk_factor").alias("avg_risk_factor"),
            F.avg("composite_risk_score").alias("avg_composite_score"),
        )
    )
