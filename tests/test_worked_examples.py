"""Tests for queries with many business rules, using synthetic rows and hand-computed results.

Each example covers a tie, a null and a boundary value.
"""

import math

import pytest

from milepost.operators import alerts, audits, interventions, risk_factor
from milepost.plans.index import QUERIES
from tests import made_up_fleet
from tests.compare import assert_same_rows, rows
from tests.made_up_fleet import (
    PING_HEADER,
    create_df,
    ping,
    make_reading,
    make_roster_row,
    make_upload_rows,
)

ROSTER_HEADER = "driverid,truckid,model,JUL13_miles,jul13_gas"


@pytest.fixture
def query(spark, tmp_path):
    return lambda name, **tables: rows(
        QUERIES[name](spark, made_up_fleet.write(tmp_path, **tables))
    )


def make_ping_rows(columns: str, *values: tuple) -> list[dict]:
    return [
        ping(seq, **dict(zip(columns.split(), row))) for seq, row in enumerate(values)
    ]


def test_upload_check(query):
    files = make_upload_rows(
        (1, "geolocation", "a", [PING_HEADER, "x"]),
        (2, "geolocation", "a", [f"\N{BYTE ORDER MARK}{PING_HEADER.upper()}\r"]),
        (3, "trucks", "a", [ROSTER_HEADER, "", ""]),
        (4, "trucks", "A", [f"{ROSTER_HEADER},jul13_miles,jul13_gas"]),
        (5, "geolocation", "b", [f"{PING_HEADER}\r\r"]),
        (6, "trucks_mg", "c", []),
        (7, "tyres", "d", [PING_HEADER]),
    )
    assert sorted((row[0], *row[3:]) for row in query("upload_check", **files)) == [
        (1, 1, "replaced"),
        (2, 0, "accepted"),
        (3, 2, "accepted"),
        (4, 0, "bad_header"),
        (5, 0, "bad_header"),
        (6, 0, "empty"),
        (7, 0, "bad_header"),
    ]


def test_unpivot_uploaded_months(query):
    lines = [*["D,,M,999999999,-1,,0\r"] * 2, "D,T,M,1000000000,1,1,1", "D,T,M,1,1,1"]
    files = make_upload_rows(
        (1, "trucks", "a", [f"{ROSTER_HEADER},jan99_miles,jan99_gas", *lines])
    )
    months = [("2013-07", 999_999_999, -1), ("2099-01", None, 0)]
    expected = [
        (1, line, "D", None, "M", *month) for line in (2, 3) for month in months
    ]
    assert_same_rows(query("unpivot_uploaded_months", **files), expected)


def test_rolling_fuel_anomalies(query):
    # These seven values have a mean of 5 and a sample standard deviation of 1.
    baseline_months = [(miles, 1) for miles in (4, 6, 4, 6, 4, 6, 5)]
    trucks = [
        make_roster_row("on the cut", *baseline_months, (15, 2)),
        make_roster_row("just under", *baseline_months, (59, 10)),
        make_roster_row("after a gap", *baseline_months, (None, 1), (4, 1)),
        make_roster_row("five months", *baseline_months[:5], (50, 1)),
        make_roster_row("flat", *[(5, 1)] * 7, (50, 1)),
        make_roster_row(None, *baseline_months, (50, 1)),
    ]
    assert_same_rows(
        query("rolling_fuel_anomalies", trucks=trucks),
        [
            ("on the cut", "2009-08", 7.5, 5.0, 1.0, 2.5, "CRITICAL"),
            ("after a gap", "2009-09", 4.0, 5.0, 1.0, -1.0, "MONITOR"),
        ],
    )


def test_place_adjusted_driver_risk(query):
    # Half the pings are risky and the city effect stays 1, so each driver has one expected event.
    events = [("A", 1), ("A", 1), ("B", 0), ("B", None), ("C", 1), ("C", 2), (None, 1)]
    pings = [
        *make_ping_rows("driverid event_ind", *events),
        ping(9, driverid="A", city=None, event_ind=1),
    ]
    assert_same_rows(
        query("place_adjusted_driver_risk", geolocation=pings),
        [("A", 2, 2, 1.0, 1.5), ("B", 2, 0, 1.0, 0.5), ("C", 2, 1, 1.0, 1.0)],
    )


def test_city_hotspots(query):
    pings = make_ping_rows(
        "city state event_ind velocity idling_ind",
        *[("Ash", "North", 0, 10, 1)] * 31,
        ("Ash", "North", 1, 42, None),
        ("Ash", None, 1, None, None),
        (None, "North", 1, 5, 0),
        ("Elm", "South", 2, 7, 0),
        ("Fir", "South", 0, 7, 0),
    )
    assert query("city_hotspots", geolocation=pings) == [
        ("Elm", "South", 1, 2, 200.0, 7.0, 0, None),
        ("Ash", "North", 32, 1, 3.13, 11.0, 31, 2),
        ("Ash", None, 1, 1, 100.0, None, None, 2),
        (None, "North", 1, 1, 100.0, 5.0, 0, None),
    ]


def test_state_risk_summary(query):
    pings = make_ping_rows(
        "state driverid city event_ind velocity",
        *[("North", "A", "Ash", 0, 0)] * 6,
        ("North", "a", None, 1, 0),
        ("North", None, "Ash ", 0, 1),
        ("South", "A", "Ash", 1, None),
        (None, None, None, None, 9),
    )
    assert_same_rows(
        query("state_risk_summary", geolocation=pings),
        [
            ("North", 2, 2, 8, 1, 12.5, 0.13),
            ("South", 1, 1, 1, 1, 100.0, None),
            (None, 0, 0, 1, None, None, 9.0),
        ],
        ordered=True,
    )


def test_velocity_by_event(query):
    speeds = [("overspeed", 1, speed) for speed in (10, 20, 20, 70, None)]
    pings = make_ping_rows(
        "event event_ind velocity", *speeds, ("overspeed", 2, 99), (None, 1, None)
    )
    assert_same_rows(
        query("velocity_by_event", geolocation=pings),
        [
            ("overspeed", 5, 30.0, 10, 70, 20.0, 62.5),
            (None, 1, None, None, None, None, None),
        ],
        ordered=True,
    )


def test_top_drivers(spark):
    z_scores = {"a": None, "b": -math.inf, "c": 9.0, "d": 0.0, "e": 0.0, "f": 0.0}
    factors = create_df(
        spark,
        "driverid string, risky_event_count long, z_score_personal double, base_event_risk double,"
        " fuel_penalty double, model_penalty double, risk_factor_raw double, risk_factor double",
        *(
            (driver_id, int(driver_id == "f"), z, None, 2.0 * bool(z), 0.0, None, None)
            for driver_id, z in z_scores.items()
        ),
    )
    rankings = {}
    for ranked_by, _, driver_id in sorted(
        rows(risk_factor.top_drivers(factors), "ranked_by", "place", "driverid")
    ):
        rankings[ranked_by] = rankings.get(ranked_by, "") + driver_id
    assert rankings == {
        "risky_event_count": "fabcd",
        "fuel_penalty": "bcade",
        "abs_z_score": "b",
    }


def test_mentor_pairing(spark):
    drivers = create_df(
        spark,
        "driverid string, composite_risk_score int, risk_category string, primary_city string",
        ("worst", 70, "HIGH RISK", "Ash"),
        ("tied 1", 40, "MEDIUM RISK", "Ash"),
        ("tied 2", 40, "MEDIUM RISK", "Ash"),
        ("nowhere", 90, "HIGH RISK", None),
        ("best", 5, "LOW RISK", "Ash"),
        ("fair", 39, "LOW RISK", "Ash"),
        ("unscored", None, "LOW RISK", "Ash"),
        ("roaming", 0, "LOW RISK", None),
    )
    pairs = interventions.mentor_pairing(
        drivers, drivers.select("driverid", "primary_city")
    )
    expected = {"worst": "best", "tied 1": "fair", "tied 2": None, "nowhere": None}
    assert dict(rows(pairs, "driverid", "mentor_id")) == expected


def test_excess_fuel_use(spark):
    warnings = create_df(
        spark,
        "model string, total_miles long, total_gas long, avg_mpg double, hist_mean double,"
        " direction string",
        ("Alpha", 600, 150, 4.0, 6.0, "LOW"),
        ("Alpha", 600, 100, 6.0, 5.0, "HIGH"),
        ("Alpha", 0, 100, 0.0, 5.0, "LOW"),
        (None, 100, 100, 1.0, 2.0, "LOW"),
        ("Beta", 100, 10, 10.0, None, "NORMAL"),
    )
    assert rows(alerts.excess_fuel_use(warnings)) == [
        ("Alpha", 2, 250, 220.0, 30.0, 1, 50.0),
        (None, 1, 100, 50.0, 50.0, 1, 50.0),
    ]


def test_mileage_audit(query):
    # Move one degree north across a time bucket boundary in exactly 30 minutes, followed by a
    # longer gap between pings.
    route = [(230, 40.0), (260, 41.0), (260, 50.0), (270, 91.0), (290.5, 60.0)]
    degree_miles = audits.EARTH_RADIUS_MILES * math.pi / 180
    actual = query(
        "mileage_audit",
        geolocation=[*make_ping_rows("minute latitude", *route), ping(9, truckid="T2")],
        trucks_mg=[make_reading("D1", 100, 9, reading_date="31/5/2014")] * 2,
    )
    assert_same_rows(
        actual,
        [
            (
                "T1",
                "2014-05",
                1,
                degree_miles,
                100,
                100 / degree_miles,
                100 / degree_miles,
                False,
            ),
            ("T2", "2014-05", 0, 0.0, None, None, 100 / degree_miles, False),
        ],
    )


def test_monthly_driver_review(query):
    readings = [
        ("1/2/2014", 300),
        ("1/4/2014", 400),
        ("1/5/2014", 500),
        ("1/5/2014", 500),
    ]
    actual = query(
        "monthly_driver_review",
        geolocation=[ping(1, event_ind=1), ping(2), ping(3, ts=None)],
        trucks_mg=[
            make_reading("D1", miles, 100, reading_date=day) for day, miles in readings
        ],
    )
    assert sorted((row[1], *row[3:]) for row in actual) == [
        ("2014-02", 0, 0, 300, 100, 3.0, None, None, None),
        ("2014-04", 0, 0, 400, 100, 4.0, None, None, None),
        ("2014-05", 2, 1, 500, 100, 5.0, 2.0, 4.0, None),
    ]


def test_mpg_change_causes(query):
    # Fleet MPG goes from 5 to 7.25. One unit improves and loses share, one leaves and one joins.
    empty_months = [(None, None)] * 11
    trucks = [
        make_roster_row("stays", (40, 10), *empty_months, (50, 10)),
        make_roster_row("leaves", (60, 10)),
        make_roster_row(None, (0, 0), *empty_months, (240, 30), model=None),
    ]
    assert_same_rows(
        query("mpg_change_causes", trucks=trucks),
        [
            (2010, "Alpha", 0.375, 0.125, 0.0, -0.5, 2.25),
            (2010, None, 0.0, 0.0, 2.25, 0.0, 2.25),
        ],
    )
