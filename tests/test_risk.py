"""Example-based tests for the two risk scores and the reports and plans derived from them."""

import pytest

from milepost.operators import (
    composite,
    interventions,
    locations,
    reports,
    risk_factor,
    summaries,
)
from milepost.plans import safety
from tests.compare import assert_same_rows, column, rows
from tests.made_up_fleet import create_dataset_df, create_df, ping

WARNINGS_SCHEMA = (
    "driverid string, model string, z_score_personal double, alert_level string,"
    " total_miles bigint, total_gas bigint, avg_mpg double, hist_mean double,"
    " pct_dev_personal double"
)


def counts(spark, key: str, **event_counts: int):
    return create_df(
        spark, f"{key} string, risky_event_count bigint", *event_counts.items()
    )


@pytest.fixture(scope="module")
def factors(spark):
    fuel_warnings = [("mid", "Rare", -1.5, "WATCH"), ("top", "Common", 3.0, "CRITICAL")]
    return risk_factor.risk_factors(
        counts(spark, "driverid", calm=0, mid=7, top=14),
        create_df(
            spark, WARNINGS_SCHEMA, *(row + (None,) * 5 for row in fuel_warnings)
        ),
        counts(spark, "model", Common=89, Rare=11, Undriven=178),
    )


def test_risk_factor_is_clipped_sum_of_components(factors):
    score_cols = ["base_event_risk", "fuel_penalty", "model_penalty", "risk_factor"]
    assert_same_rows(
        rows(
            factors, "driverid", *score_cols, "risk_level", "fuel_alert", "dual_concern"
        ),
        [
            ("calm", 1.0, 0.0, 0.0, 1.0, "LOW RISK", False, False),
            ("mid", 4.5, 1.5, 11 / 89, 6.12, "MEDIUM RISK", True, False),
            ("top", 8.0, 2.0, 1.0, 10.0, "HIGH RISK", True, True),
        ],
    )


def test_driver_risk_breakdown_matches_exact_driver_id(factors):
    breakdown = risk_factor.driver_risk_breakdown(factors, "top")
    assert rows(breakdown, "risk_factor_raw", "risk_factor") == [(11.0, 10.0)]
    assert risk_factor.driver_risk_breakdown(factors, "TOP").isEmpty()


def test_risk_level_uses_rounded_factor(spark):
    schema = "base_event_risk double, fuel_penalty double, model_penalty double"
    scored = risk_factor.risk_factor(
        create_df(spark, schema, (6.996, 0.0, 0.0), (None, 2.0, 1.0))
    )
    assert rows(scored, "risk_factor", "risk_level") == [
        (7.0, "HIGH RISK"),
        (None, "LOW RISK"),
    ]


def test_scores_truncate_double_precision_results(spark):
    scores = composite.behavior_score(counts(spark, "driverid", a=29, b=100))
    assert column(scores, "behavior_score") == [28, 100]


def test_scores_are_null_when_range_is_zero(spark):
    mpg = create_df(spark, "driverid string, avg_mpg double", ("a", 5.0), ("b", 5.0))
    assert column(composite.efficiency_score(mpg), "efficiency_score") == [None, None]
    zero_event_scores = composite.behavior_score(counts(spark, "driverid", a=0))
    assert column(zero_event_scores, "behavior_score") == [None]


def test_vehicle_risk_score_scaling_includes_models_without_drivers(spark):
    roster = create_df(
        spark, "driverid string, model string", ("a", "Driven"), ("b", "Unlisted")
    )
    scores = composite.vehicle_risk_score(
        roster, counts(spark, "model", Driven=10, Idle=20)
    )
    assert_same_rows(
        rows(scores, "driverid", "vehicle_risk_score"), [("a", 50), ("b", None)]
    )


def test_composite_weights_and_categories(spark):
    schema = ", ".join(f"{component} int" for component in composite.WEIGHTS)
    df = create_df(
        spark,
        schema,
        (100, 0, 0, 0),
        (100, 25, 100, 0),
        (99, 0, 0, 0),
        (99, None, 0, 0),
    )
    assert rows(
        composite.composite_score(df), "composite_risk_score", "risk_category"
    ) == [
        (40, "MEDIUM RISK"),
        (70, "HIGH RISK"),
        (39, "LOW RISK"),
        (None, "LOW RISK"),
    ]


def test_primary_city_ties_and_trailing_nulls(spark):
    data = [
        ping(seq, city=city)
        for seq, city in enumerate(["a", "b", "a", "b", None, None, None])
    ]
    result = locations.driver_locations(create_dataset_df(spark, "geolocation", data))
    assert rows(result, "primary_city", "last_city") == [("a", "b")]


def test_idling_hotspot_threshold_is_exclusive(spark):
    data = [
        ping(seq, city="Ash" if seq < 5 else "Birch", idling_ind=1) for seq in range(11)
    ]
    pings = create_dataset_df(spark, "geolocation", data)
    roster = create_df(spark, "driverid string, model string", ("D1", "Alpha"))
    hotspots = reports.idling_hotspots(pings, roster, summaries.driver_risk(pings))
    assert rows(hotspots) == [("D1", "Alpha", "Birch", 6, 6, 100.0, 0)]


def test_risk_groups_use_population_stddev(spark):
    mpg = create_df(
        spark, "driverid string, avg_mpg double", *zip("abcd", [1.0, 2.0, 3.0, 10.0])
    )
    groups = reports.mpg_by_risk_group(
        counts(spark, "driverid", a=4, b=5, c=6, d=6), mpg
    )
    assert rows(groups) == [("Medium Risk (4-6)", 4, 4.0, 1.0, 10.0, 3.54)]


def test_critical_drivers_get_safest_trucks_in_priority_order(spark):
    drivers = {
        "worst": ("Wild", 20),
        "bad": ("Wild", 10),
        "poor": ("Rough", 7),
        "on both cuts": ("Tame", 6),
        "careful": ("Tame", 0),
        "steady": ("Rough", 1),
        "calm": ("Rough", 2),
        "respelt": ("WILD ", 0),
        "alone": ("Rare", 0),
    }
    trucks = create_df(
        spark,
        "driverid string, truckid string, model string, risky_event_count bigint, avg_mpg double",
        *(
            (name, f"{name}'s", model, events, 6.0)
            for name, (model, events) in drivers.items()
        ),
    )
    pairings = reports.driver_model_pairings(
        trucks.select("driverid", "model"),
        trucks.select("driverid", "risky_event_count"),
        counts(spark, "model", Wild=90, Rough=51, Tame=50, Rare=0, **{"WILD ": 0}),
        trucks.select("driverid", "avg_mpg"),
    )
    assert (
        dict(rows(pairings, "driverid", "recommendation"))["on both cuts"]
        == "ACCEPTABLE"
    )
    plan = interventions.vehicle_reassignment_plan(pairings, trucks, min_drivers=2)
    assert rows(plan.orderBy("priority"), "driverid", "partner_truckid", "outcome") == [
        ("worst", "careful's", "swapped"),
        ("bad", "steady's", "swapped"),
        ("poor", None, "no_safer_truck"),
    ]


@pytest.mark.parametrize("folder", ["large_fleet", "awkward_fleet"])
def test_reassignment_swaps_are_valid_and_disjoint(spark, request, folder):
    plan = safety.vehicle_reassignment_plan(
        spark, request.getfixturevalue(folder)
    ).toPandas()
    swaps = plan.dropna(subset="partner_driverid")
    for id_col in ("driverid", "truckid"):
        swapped_ids = [*swaps[id_col], *swaps[f"partner_{id_col}"]]
        assert None not in swapped_ids and len(set(swapped_ids)) == len(swapped_ids)
    assert (swaps.partner_model_rate < swaps.model_rate).all()
    old, new = (
        swaps[name].str.strip().str.lower() for name in ("model", "partner_model")
    )
    assert (old != new).all() and (len(swaps) > 100 or folder == "awkward_fleet")
    assert (swaps.partner_driver_risk <= reports.DRIVER_EVENT_THRESHOLD).all()
