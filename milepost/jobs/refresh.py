"""The full refresh: every stage from delivered CSV files to published scores and forecasts."""

import hashlib
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.core import storage
from milepost.fleet import Fleet
from milepost.jobs import forecasting, ingest, reporting, scoring
from milepost.jobs.support import log, publish, run_concurrently, step
from milepost.models.fuel_forecast import FleetForecast
from milepost.operators.profiling import table_row_counts
from milepost.sources import catalog, folders, schemas

OUTPUTS = (
    *schemas.FLEET_DATASETS,
    "trucks_time_series",
    "fuel_warnings",
    "comprehensive_risk",
    "driver_risk_scores",
    "fuel_predictions",
    "fuel_forecast",
    "yearly_trends",
)


class RefreshProgress:
    """The finished stages of a refresh, as marker files in a numbered folder per refresh.

    Continues the latest refresh if that stopped early and had the same ``inputs``, a name for the
    state of its deliveries. Otherwise a new refresh begins.
    """

    _BEGUN, _COMPLETE = "_BEGUN", "_COMPLETE"

    def __init__(
        self, spark: SparkSession, folder: str, inputs: str, resume: bool = True
    ):
        self._spark = spark
        latest = max(
            map(int, storage.list_dirs_with_marker(spark, folder, self._BEGUN)),
            default=0,
        )
        self._folder = storage.join(folder, f"{latest:08}")
        if not (resume and inputs in self and self._COMPLETE not in self):
            self._folder = storage.join(folder, f"{latest + 1:08}")
            self.record(self._BEGUN)
            self.record(inputs)

    def __contains__(self, stage: str) -> bool:
        return storage.exists(self._spark, storage.join(self._folder, stage))

    def record(self, stage: str) -> None:
        """Note that a stage has finished."""
        storage.touch(self._spark, storage.join(self._folder, stage))

    def complete(self) -> None:
        """Note that all stages have, so that the next run begins a new refresh."""
        self.record(self._COMPLETE)


@dataclass(frozen=True)
class RefreshStages:
    """The stages of a refresh. Each reads only stored tables and replaces what it writes."""

    spark: SparkSession
    source: str
    database: str
    output: str
    multiline: bool

    def waves(self) -> list[list[Callable[[], None]]]:
        """The stages in groups. Those of a group read only what earlier groups have stored."""
        return [
            [self.land],
            [self.summaries, self.time_series, self.forecast],
            [self.safety_reports, self.fuel_warnings, self.composite_score],
            [self.risk_factor],
        ]

    def land(self) -> None:
        """Land the three raw deliveries as Parquet, and declare them as tables."""
        folder = catalog.get_database_location(self.spark, self.database)
        ingest.land_datasets(
            self.spark, self.source, folder, schemas.RAW_DATASETS, self.multiline
        )
        ingest.create_external_tables(
            self.spark, self.database, folder, schemas.RAW_DATASETS
        )

    def summaries(self) -> None:
        """Store the five summaries."""
        ingest.store_summaries(self.spark, self.database)

    def safety_reports(self) -> None:
        """Export the ten safety reports."""
        reporting.run_safety_reports(self.spark, self.database, self.output)

    def time_series(self) -> None:
        """Store the monthly series, and export its trend reports."""
        reporting.rebuild_time_series(self.spark, self.database, self.output)

    def fuel_warnings(self) -> None:
        """Publish the fuel warnings."""
        self._publish("fuel_warnings", scoring.checked_fuel_warnings(self._fleet()))

    def risk_factor(self) -> None:
        """Publish the risk factor, taking fuel alerts from the stored warnings."""
        fleet = self._fleet()
        risk = scoring.checked_comprehensive_risk(fleet, fleet.dataset("fuel_warnings"))
        self._publish("comprehensive_risk", risk)

    def composite_score(self) -> None:
        """Publish the composite score."""
        scoring.publish_risk_scores(self.spark, self.database, self.output)

    def forecast(self) -> None:
        """Publish predictions, forecast and trends. An empty forecast replaces an earlier one."""
        result = FleetForecast.fit(self._fleet().series)
        outputs = forecasting.forecast_outputs(result)
        writes = [partial(self._publish, *item) for item in outputs.items()]
        run_concurrently(
            self.spark,
            [*writes, *forecasting.build_forecast_report_tasks(result, self.output)],
        )

    def _fleet(self) -> Fleet:
        return Fleet.from_catalog(self.spark, self.database)

    def _publish(self, name: str, df: DataFrame) -> None:
        publish(df, name, self.database, self.output)


def _fingerprint_inputs(spark: SparkSession, source: str) -> str:
    paths = [
        folders.require_dataset(spark, source, name) for name in schemas.RAW_DATASETS
    ]
    measures = storage.size_in_bytes, storage.modified_at
    state = [measure(spark, path) for path in paths for measure in measures]
    return f"_INPUTS_{hashlib.sha256(repr(state).encode()).hexdigest()}"


def full_refresh(
    spark: SparkSession,
    source: str,
    database: str,
    output: str,
    start_over: bool = False,
    multiline: bool = False,
) -> DataFrame:
    """Run every stage from the three raw CSV deliveries on, stopping at the first that fails.

    A run after a stop skips the stages that had finished, unless a delivery has changed in size or
    date since, or ``start_over`` is set. Returns the number of rows of each stored output.
    """
    catalog.create_database(spark, database, storage.join(output, "tables"))
    catalog.recover_tables(spark, database, OUTPUTS)
    inputs = _fingerprint_inputs(spark, source)
    progress = RefreshProgress(
        spark, storage.join(output, "progress"), inputs, resume=not start_over
    )

    def run(stage: Callable[[], None]) -> None:
        name = stage.__name__
        if name in progress:
            log.info("stage %s had finished", name)
            return
        with step(f"stage {name}"):
            stage()
        progress.record(name)

    for wave in RefreshStages(spark, source, database, output, multiline).waves():
        run_concurrently(spark, [partial(run, stage) for stage in wave])
    progress.complete()
    stored = {name: catalog.read_table(spark, database, name) for name in OUTPUTS}
    return table_row_counts(stored).select(
        F.col("table_name").alias("output_name"), "row_count"
    )
