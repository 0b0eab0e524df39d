"""Tests that live tables reach the same state regardless of input order, batching and restarts."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from milepost.errors import ConfigurationError, SchemaMismatchError
from milepost.jobs.live import LIVE_TABLES, run_stream
from milepost.plans.definitions import load_query_sql
from milepost.sources.folders import stream_dataset
from milepost.streaming.aggregates import LastLocations
from milepost.streaming.landing import daily_ping_counts
from tests.compare import assert_matches_sql, column, rows
from tests.made_up_fleet import (
    PING_HEADER,
    READING_HEADER,
    START_TIME,
    ping,
    make_reading,
    make_roster_row,
    table,
)

SQL_DEFINITION_NAMES = {
    "pings": "stream_ping_landing",
    "risk_summaries": "stream_risk_summaries",
    "last_locations": "stream_last_location",
    "fuel_alerts": "stream_fuel_alerts",
    "city_risk_windows": "stream_city_risk_windows",
    "idling_episodes": "stream_idling_episodes",
    "risk_bursts": "stream_risk_bursts",
}


class FileStreamHarness:
    """Writes files to a source directory one at a time and runs a live table that reads them."""

    def __init__(self, spark, folder: Path, name: str):
        self.spark = spark
        self.folder = folder
        self.name = name
        self.dataset = LIVE_TABLES[name].streamed_dataset
        (folder / self.dataset).mkdir()

    def deliver(self, data) -> None:
        src_dir = self.folder / self.dataset
        pq.write_table(data, self.folder / "in_transit")
        (self.folder / "in_transit").rename(
            src_dir / f"{len(list(src_dir.iterdir()))}.parquet"
        )

    def run(self):
        return run_stream(
            self.spark, self.name, str(self.folder), str(self.folder / "live")
        )

    def after(self, *new_rows: dict):
        self.deliver(table(self.dataset, new_rows))
        return self.run()


@pytest.mark.parametrize("name", LIVE_TABLES)
def test_out_of_order_batches_with_replay(
    spark, awkward_fleet, tmp_path, monkeypatch, name
):
    harness = FileStreamHarness(spark, tmp_path, name)
    table_cls = LIVE_TABLES[name]
    pq.write_table(
        pq.read_table(f"{awkward_fleet}/trucks.parquet"), tmp_path / "trucks.parquet"
    )
    data = pq.read_table(f"{awkward_fleet}/{harness.dataset}.parquet")
    first, second, third = (data[start::3] for start in range(3))
    original_store = table_cls.store

    def store_then_fail(self, batch, batch_id):
        original_store(self, batch, batch_id)
        raise RuntimeError("stopped before Spark recorded the batch")

    harness.deliver(first)
    harness.run()
    harness.deliver(second)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(table_cls, "store", store_then_fail)
        harness.run()
    harness.deliver(third)
    result = daily_ping_counts(harness.run()) if name == "pings" else harness.run()
    assert_matches_sql(
        result, load_query_sql(SQL_DEFINITION_NAMES[name]), awkward_fleet
    )


def test_pings_are_partitioned_by_date_and_late_duplicates_dropped(spark, tmp_path):
    harness = FileStreamHarness(spark, tmp_path, "pings")
    harness.after(ping(1), ping(2, ts=None), ping(3, minute=365 * 24 * 60))
    assert sorted(
        column(harness.after(ping(4), ping(5, ts=None), ping(6, 1)), "seq")
    ) == [1, 2, 3, 6]
    partitions = sorted(path.name for path in tmp_path.rglob("event_date=2*"))
    assert partitions == ["event_date=2014-05-05", "event_date=2015-05-05"]


def test_running_stream_processes_one_file_per_batch(spark, tmp_path):
    harness = FileStreamHarness(spark, tmp_path, "last_locations")
    live_table = LastLocations(spark, str(tmp_path))
    pings = stream_dataset(spark, str(tmp_path), "geolocation", files_per_batch=1)
    query = live_table.start(pings, every="100 milliseconds")
    try:
        for row in (ping(2, city="Birch"), ping(1), ping(3, city=None)):
            harness.deliver(table("geolocation", [row]))
        query.processAllAvailable()
    finally:
        query.stop()
    assert rows(live_table.read(), "last_seq", "last_city") == [(3, "Birch")]
    assert live_table.table.next_version() == 3


def test_live_table_rejects_mismatched_checkpoint(spark, tmp_path):
    with pytest.raises(ConfigurationError, match="expects batch 0"):
        LastLocations(spark, str(tmp_path)).store(spark.range(1), batch_id=5)


def test_fuel_alert_clears_when_mpg_recovers(spark, tmp_path):
    roster_row = make_roster_row("D1", (400, 100), (500, 100), (600, 100))
    pq.write_table(table("trucks", [roster_row]), tmp_path / "trucks.parquet")
    harness = FileStreamHarness(spark, tmp_path, "fuel_alerts")
    assert column(harness.after(make_reading("D1", 200, 100)), "alert_level") == [
        "CRITICAL"
    ]
    assert column(harness.after(make_reading("D1", 800, 100)), "alert_level") == [
        "NORMAL"
    ]


def test_csv_stream_accepts_readings_but_rejects_pings_without_seq(spark, tmp_path):
    source = str(tmp_path)
    pq.write_table(table("trucks", []), tmp_path / "trucks.parquet")
    (tmp_path / "trucks_mg.csv").write_text(
        f"{READING_HEADER}\nD1,T1,Alpha,1/7/2013,9,2\n"
    )
    (tmp_path / "geolocation.csv").write_text(PING_HEADER)
    assert column(run_stream(spark, "fuel_alerts", source, source), "avg_mpg") == [4.5]
    with pytest.raises(SchemaMismatchError):
        run_stream(spark, "last_locations", source, source)


def test_late_ping_merges_two_idling_episodes(spark, tmp_path):
    harness = FileStreamHarness(spark, tmp_path, "idling_episodes")
    episodes = harness.after(
        *(ping(minute, minute, idling_ind=1) for minute in (0, 8, 16, 32, 40, 48))
    )
    assert rows(episodes, "idle_seconds", "pings") == [(960, 3)] * 2
    assert rows(harness.after(ping(99, 24, idling_ind=1)), "idle_seconds", "pings") == [
        (2880, 7)
    ]


def test_late_ping_adds_burst_alert_and_preserves_existing_alerts(spark, tmp_path):
    harness = FileStreamHarness(spark, tmp_path, "risk_bursts")

    def ingest_and_get_alerts(*minutes: int) -> list[tuple]:
        """Ingest risky pings and return each burst's start and alert time as minute offsets."""
        alerts = harness.after(
            *(ping(minute, minute, event_ind=1) for minute in minutes)
        )
        offsets = (
            F.timestamp_diff("MINUTE", F.lit(START_TIME), ts)
            for ts in ("first_ts", "alert_ts")
        )
        return sorted(rows(alerts.select(*offsets)))

    assert ingest_and_get_alerts(28, 29, 31, 85, 90, 115, 120) == [
        (28, 31),
        (85, 115),
        (90, 120),
    ]
    assert ingest_and_get_alerts(60) == [(28, 31), (60, 90), (85, 115), (90, 120)]


def test_windows_include_late_pings(spark, tmp_path):
    harness = FileStreamHarness(spark, tmp_path, "city_risk_windows")
    harness.after(ping(1, event_ind=1), ping(2, 60_000))
    assert column(harness.after(ping(3, event_ind=1)), "risky_events") == [2, 2]


def test_episodes_and_bursts_span_midnight(spark, tmp_path):
    batches = [[ping(n, 1440 + n, event_ind=1, idling_ind=1)] for n in (-9, 9, 0)]
    for name, count_col in (("idling_episodes", "pings"), ("risk_bursts", "incidents")):
        (tmp_path / name).mkdir()
        harness = FileStreamHarness(spark, tmp_path / name, name)
        assert [column(harness.after(*batch), count_col) for batch in batches] == [
            [],
            [],
            [3],
        ]


@pytest.mark.parametrize(
    ("name", "row", "figure", "expected"),
    [
        ("risk_summaries", ping(1, event_ind=1), "risky_event_count", [3, 3, 3, 3]),
        ("fuel_alerts", make_reading("D1", 200, 100), "z_score_personal", [-3.0]),
    ],
)
def test_later_batches_do_not_reread_roster(
    spark, tmp_path, name, row, figure, expected
):
    harness = FileStreamHarness(spark, tmp_path, name)
    roster_path = tmp_path / "trucks.parquet"
    pq.write_table(
        table("trucks", [make_roster_row("D1", (400, 100), (500, 100), (600, 100))]),
        roster_path,
    )
    live_table = LIVE_TABLES[name](
        spark, str(tmp_path / "live"), spark.read.parquet(str(roster_path))
    )
    for batch_id in range(3):
        if batch_id == 2:
            roster_path.write_text("corrupted for the test: reading this would fail")
        harness.deliver(table(harness.dataset, [row]))
        live_table.start(
            stream_dataset(spark, str(tmp_path), harness.dataset)
        ).awaitTermination()
    assert column(live_table.read(), figure) == expected


def test_restart_loads_updated_roster(spark, tmp_path):
    harness = FileStreamHarness(spark, tmp_path, "risk_summaries")
    for model in ("Old", "New"):
        pq.write_table(
            table("trucks", [make_roster_row("D1", model=model)]),
            tmp_path / "trucks.parquet",
        )
        summaries = harness.after(ping(1, event_ind=1))
    assert rows(summaries.filter("summary = 'model_risk'")) == [
        ("model_risk", "New", 2)
    ]
