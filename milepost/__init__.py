"""Safety and fuel analytics for truck fleets on Apache Spark."""

from milepost.fleet import Fleet

__all__ = ["Fleet"]
