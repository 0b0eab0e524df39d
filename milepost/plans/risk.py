"""Queries for the two driver scores: risk factor (1 to 10) and composite score (0 to 100)."""

from pyspark.sql import DataFrame, SparkSession

from milepost.core.scratch import create_scratch_dir
from milepost.fleet import Fleet
from milepost.jobs import ingest, scoring
from milepost.operators import composite, interventions, locations, risk_factor


def _compute_risk_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.risk_factors(Fleet.from_folder(spark, data_dir))


def _compute_risk_factors_with_locations(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    fleet = Fleet.from_folder(spark, data_dir)
    driver_locations = locations.driver_locations(fleet.pings)
    return risk_factor.with_locations(scoring.risk_factors(fleet), driver_locations)


def _compute_composite_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.composite_scores(Fleet.from_folder(spark, data_dir))


def comprehensive_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute driver risk factors from events, fuel use and model, with flags and location."""
    return scoring.export_comprehensive_risk(spark, data_dir, create_scratch_dir(spark))


def model_penalty_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the risky event count and risk factor penalty for each truck model."""
    return risk_factor.model_penalty_table(_compute_risk_factors(spark, data_dir))


def risk_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate risk factors and flags per risk level and fleet-wide."""
    return risk_factor.risk_summary(_compute_risk_factors(spark, data_dir))


def risk_level_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and percentage of drivers at each risk level."""
    return risk_factor.risk_level_distribution(_compute_risk_factors(spark, data_dir))


def high_risk_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all drivers with a risk factor of 7 or more."""
    return risk_factor.high_risk_drivers(
        _compute_risk_factors_with_locations(spark, data_dir)
    )


def dual_concern_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return high-risk drivers who also have a fuel alert."""
    return risk_factor.dual_concern_drivers(
        _compute_risk_factors_with_locations(spark, data_dir)
    )


def top_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top drivers by event count, fuel penalty, risk factor and fuel anomaly."""
    return risk_factor.top_drivers(_compute_risk_factors(spark, data_dir))


def most_anomalous_driver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the risk breakdown for the driver whose MPG deviates most from their baseline."""
    return risk_factor.most_anomalous_driver(_compute_risk_factors(spark, data_dir))


def behavior_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale each driver's risky event count to a score from 0 to 100."""
    return composite.behavior_score(Fleet.from_folder(spark, data_dir).driver_risk)


def efficiency_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score MPG from 0 (best) to 100 (worst) for each driver with readings."""
    return composite.efficiency_score(Fleet.from_folder(spark, data_dir).driver_mpg)


def geo_risk_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score geographic exposure from 0 to 100 for each driver with risky events."""
    exposure = locations.driver_geo_exposure(Fleet.from_folder(spark, data_dir).pings)
    return composite.geo_risk_score(exposure)


def vehicle_risk_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score truck model risk from 0 to 100 for each rostered driver."""
    fleet = Fleet.from_folder(spark, data_dir)
    return composite.vehicle_risk_score(fleet.roster, fleet.model_risk)


def driver_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute composite driver scores from behaviour, fuel efficiency, geography and vehicle."""
    database = ingest.create_scratch_database(spark, data_dir)
    return scoring.publish_risk_scores(spark, database, create_scratch_dir(spark))


def composite_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest and ten lowest composite scores."""
    return composite.composite_extremes(_compute_composite_scores(spark, data_dir))


def composite_score_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report composite scores for the intervention, monitoring and best-practice groups."""
    return composite.composite_score_summary(_compute_composite_scores(spark, data_dir))


def risk_category_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count drivers in each composite score category."""
    return composite.risk_category_distribution(
        _compute_composite_scores(spark, data_dir)
    )


def composite_score_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fleet-wide mean, min, max and standard deviation of the composite score."""
    return composite.composite_score_stats(_compute_composite_scores(spark, data_dir))


def score_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare how the risk factor and composite score classify the same drivers."""
    fleet = Fleet.from_folder(spark, data_dir).with_computed(
        "driver_risk", "driver_mpg"
    )
    return composite.score_agreement(
        scoring.risk_factors(fleet), scoring.composite_scores(fleet)
    )


def mentor_pairing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each high- or medium-risk driver with a low-risk mentor from the same city."""
    fleet = Fleet.from_folder(spark, data_dir)
    primary_cities = locations.primary_city(fleet.pings)
    return interventions.mentor_pairing(scoring.composite_scores(fleet), primary_cities)


def monthly_driver_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return a table comparing each driver's event rate and MPG month over month."""
    return scoring.publish_driver_reviews(
        spark, ingest.create_scratch_database(spark, data_dir)
    )
