"""Event labels and column predicates for GPS pings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from milepost.functions.numeric import is_true

SAFE_LABEL = "normal"

# Maps each risky event type sent by devices to its count column in reports.
RISKY_LABELS = {
    "overspeed": "overspeed_count",
    "lane departure": "lane_departure_count",
    "unsafe following distance": "unsafe_following_count",
    "unsafe tail distance": "unsafe_tail_count",
}


def is_risky() -> Column:
    """Return whether a ping is a risky event, based on ``event_ind`` rather than the label."""
    return F.col("event_ind") == 1


def is_idling() -> Column:
    """Return whether the truck was stationary with its engine running."""
    return F.col("idling_ind") == 1


def has_position() -> Column:
    """Return whether coordinates are in range and not (0, 0), which indicates no GPS fix."""
    latitude = F.col("latitude")
    longitude = F.col("longitude")
    in_range = latitude.between(-90, 90) & longitude.between(-180, 180)
    return is_true(in_range & ((latitude != 0) | (longitude != 0)))
