"""Aggregates that use an explicit ordering, allowing partial aggregation before a shuffle."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_non_null(value: Column, order_by: Column) -> Column:
    """Return the first non-null value when sorted by ``order_by``."""
    return F.min_by(value, F.when(value.isNotNull(), order_by))


def last_non_null(value: Column, order_by: Column) -> Column:
    """Return the last non-null value when sorted by ``order_by``."""
    return F.max_by(value, F.when(value.isNotNull(), order_by))


def total(value: Column) -> Column:
    """Sum a column, returning 0 if it has no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))
