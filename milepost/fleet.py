"""Storage-agnostic access to a fleet's datasets."""

from collections.abc import Callable
from functools import cache, cached_property

from pyspark.sql import DataFrame, SparkSession

from milepost.core.scratch import checkpoint_df
from milepost.errors import MissingDatasetError
from milepost.operators import summaries, usage
from milepost.sources import catalog, folders
from milepost.sources.csv_files import conform_to_schema
from milepost.sources.schemas import FLEET_DATASETS

DERIVATIONS: dict[str, Callable[["Fleet"], DataFrame]] = {
    "driver_risk": lambda fleet: summaries.driver_risk(fleet.pings),
    "driver_mpg": lambda fleet: summaries.driver_mpg(fleet.readings),
    "model_risk": lambda fleet: summaries.model_risk(fleet.driver_risk, fleet.roster),
    "city_risk": lambda fleet: summaries.city_risk(fleet.pings),
    "event_type_counts": lambda fleet: summaries.event_type_counts(fleet.pings),
}


def _dataset_property(name: str, description: str) -> cached_property:
    prop = cached_property(lambda fleet: fleet.dataset(name))
    prop.__doc__ = description
    return prop


class Fleet:
    """Lazily loaded raw tables and summaries for a fleet.

    Summaries are read from the source if present, and otherwise derived from the raw tables.
    ``loader`` is any callable that returns a dataset by name or ``None``, such as a dict's ``get``.
    """

    pings = _dataset_property("geolocation", "The log of position pings.")
    trucks = _dataset_property(
        "trucks", "The wide roster, with miles and gas for each past month."
    )
    readings = _dataset_property(
        "trucks_mg", "The fuel readings of the current period."
    )
    uploads = _dataset_property("uploads", "The files that depots have sent.")
    upload_lines = _dataset_property("upload_lines", "The raw lines of those files.")
    driver_risk = _dataset_property("driver_risk", "Risky events per driver.")
    driver_mpg = _dataset_property(
        "driver_mpg", "Current miles, gas and MPG per driver."
    )
    model_risk = _dataset_property("model_risk", "Risky events per truck model.")
    city_risk = _dataset_property("city_risk", "Risky events per city.")

    def __init__(self, loader: Callable[[str], DataFrame | None]):
        self._find = cache(loader)

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> "Fleet":
        """Create a fleet from a directory of Parquet or CSV datasets."""

        def load_dataset(name: str) -> DataFrame | None:
            path = folders.find_dataset(spark, folder, name)
            return None if path is None else folders.read_dataset(spark, path, name)

        return cls(load_dataset)

    @classmethod
    def from_catalog(cls, spark: SparkSession, database: str) -> "Fleet":
        """Create a fleet from the tables in a catalog database."""

        def load_dataset(name: str) -> DataFrame | None:
            if not catalog.table_exists(spark, database, name):
                return None
            return conform_to_schema(catalog.read_table(spark, database, name), name)

        return cls(load_dataset)

    def opened(self) -> "Fleet":
        """Return a copy with its datasets resolved eagerly, so all plans see the same files."""
        return Fleet({name: self._find(name) for name in FLEET_DATASETS}.get)

    def with_datasets(self, **datasets: DataFrame) -> "Fleet":
        """Return a copy with the given datasets added or replaced."""
        return Fleet(
            lambda name: datasets[name] if name in datasets else self._find(name)
        )

    def with_fallbacks(self, **datasets: DataFrame) -> "Fleet":
        """Return a copy that falls back to the given datasets for any missing from the source."""
        return Fleet(lambda name: self._find(name) or datasets.get(name))

    def with_computed(self, *names: str) -> "Fleet":
        """Return a copy with the named summaries eagerly checkpointed for reuse."""
        return self.with_datasets(
            **{name: checkpoint_df(self.dataset(name)) for name in names}
        )

    def dataset(self, name: str) -> DataFrame:
        """Return the named dataset from the source, or derive it if it is not stored."""
        stored_df = self._find(name)
        if stored_df is not None:
            return stored_df
        if name not in DERIVATIONS:
            raise MissingDatasetError(f"the fleet's data has no {name}")
        return DERIVATIONS[name](self)

    @cached_property
    def roster(self) -> DataFrame:
        """One row per driver in the roster, with their truck model."""
        return summaries.driver_models(self.trucks)

    @cached_property
    def series(self) -> DataFrame:
        """The cleaned monthly time series derived from the roster."""
        return usage.trucks_time_series(self.trucks)

    @cached_property
    def drivers_with_events(self) -> DataFrame:
        """``driver_risk`` rows with a nonzero event count, derivable from risky pings alone."""
        stored_df = self._find("driver_risk")
        if stored_df is not None:
            return stored_df.filter("risky_event_count > 0")
        return summaries.driver_risk(summaries.risky_events(self.pings))
