"""Example-based tests for duplicate pings, trips, idling, incident bursts and risk zones."""

import math
import random
from datetime import timedelta

import pytest

from milepost.operators import episodes, trips, validation, zones
from tests.compare import assert_same_rows, column, rows
from tests.made_up_fleet import START_TIME, create_dataset_df, ping

MICROSECOND_IN_MINUTES = timedelta(microseconds=1) / timedelta(minutes=1)


def create_pings_df(spark, minutes, **overrides):
    records = [ping(seq, minute, **overrides) for seq, minute in enumerate(minutes)]
    return create_dataset_df(spark, "geolocation", records)


@pytest.mark.parametrize("session", ["spark", "strained_spark"])
def test_signed_zeros_and_nans_are_flagged_as_duplicates(request, session):
    spark = request.getfixturevalue(session)
    latitudes = [0.0, -0.0, 0.0, math.nan, -math.nan, math.nan]
    records = [ping(seq, latitude=latitude) for seq, latitude in enumerate(latitudes)]
    flagged = validation.flag_duplicate_pings(
        create_dataset_df(spark, "geolocation", records)
    )
    assert sorted(column(flagged.filter("resent"), "seq")) == [1, 2, 4, 5]


def test_gap_of_exactly_30_minutes_does_not_split_trip(spark):
    result = trips.truck_trips(
        create_pings_df(spark, [0, 30, 60, 90 + MICROSECOND_IN_MINUTES])
    )
    assert column(result.orderBy("trip_start"), "pings") == [3, 1]


def test_trip_has_no_maximum_length(spark):
    assert column(
        trips.truck_trips(create_pings_df(spark, range(0, 29_000, 29))), "pings"
    ) == [1000]


def test_trips_break_timestamp_ties_by_seq_and_skip_null_cities(spark):
    records = [
        ping(9, 0, city=None),
        ping(5, 1, city="B"),
        ping(4, 1, city="Z"),
        ping(6, 1, city="C"),
    ]
    result = trips.truck_trips(create_dataset_df(spark, "geolocation", records))
    assert rows(result, "origin_city", "destination_city") == [("Z", "C")]


def test_idling_episodes_split_at_10_minute_gap_and_last_at_least_15_minutes(spark):
    minutes = [0, 10 - MICROSECOND_IN_MINUTES, 15, 25, 34, 40 - MICROSECOND_IN_MINUTES]
    spans = episodes.merge_idling_spans(
        episodes.build_idling_spans(create_pings_df(spark, minutes, idling_ind=1))
    )
    assert rows(episodes.idling_episodes(spans), "idle_seconds", "pings") == [(900, 3)]


def test_incident_counts_match_brute_force_sliding_window(spark):
    rng = random.Random(5)
    minutes = [rng.randrange(600) / 2 for _ in range(200)]
    incidents = episodes.extract_risk_incidents(
        create_pings_df(spark, minutes, event_ind=1)
    )
    result = episodes.count_recent_incidents(incidents).selectExpr(
        "unix_seconds(alert_ts)", "unix_seconds(first_ts)", "incidents"
    )
    timestamps = {int(START_TIME.timestamp() + minute * 60) for minute in minutes}
    windows = {
        end: [ts for ts in timestamps if end - 1800 <= ts <= end] for end in timestamps
    }
    assert_same_rows(
        rows(result),
        [(end, min(window), len(window)) for end, window in windows.items()],
    )


def flood_fill(cells: set) -> list[tuple]:
    """Return the minimum cell and size of each zone (8-connected component) as (y, x, size)."""
    components, unvisited = [], set(cells)
    while unvisited:
        zone = [unvisited.pop()]
        for y, x in zone:
            neighbours = unvisited & {
                (y + dy, x + dx) for dy in (-1, 0, 1) for dx in (-1, 0, 1)
            }
            unvisited -= neighbours
            zone += neighbours
        components.append((*min(zone), len(zone)))
    return components


SHAPES = {
    "scatter": set(
        random.Random(1).sample([(y, x) for y in range(60) for x in range(60)], 1400)
    ),
    "across the globe": {(x % 2, x) for x in range(-9000, 9000)},
    "not across the date line": {(5, -9000), (5, 8999)},
}


@pytest.mark.parametrize("shape", SHAPES)
def test_risk_zones_match_flood_fill(spark, shape):
    cells = SHAPES[shape]
    centres = [((y + 0.5) / 50, (x + 0.5) / 50) for y, x in cells] * 2
    records = [
        ping(n, latitude=y, longitude=x, event_ind=1)
        for n, (y, x) in enumerate(centres)
    ]
    result = zones.risk_zones(
        create_dataset_df(spark, "geolocation", records), first_tile_side=8
    )
    assert_same_rows(rows(result, "cell_y", "cell_x", "cells"), flood_fill(cells))
