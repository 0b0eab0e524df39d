"""Tests for the physical plan properties that determine how a query scales."""

import uuid
from functools import partial

import pytest

from milepost import Fleet
from milepost.core import joins
from milepost.jobs import scoring
from milepost.operators import validation
from milepost.plans.definitions import load_query_sql
from milepost.plans.index import QUERIES
from milepost.sources.screened import write_with_quarantine
from tests import made_up_fleet
from tests.compare import assert_matches_sql, rows
from tests.made_up_fleet import ping, make_reading, make_roster_row


@pytest.fixture
def plan(strained_spark, small_fleet, capsys):
    def explain(name: str) -> str:
        QUERIES[name](strained_spark, small_fleet).explain("formatted")
        return capsys.readouterr().out

    return explain


def count(operator: str, plan_text: str) -> int:
    """Count the occurrences of an operator in a formatted plan."""
    return plan_text.count(f") {operator}")


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("usage_history", 0),
        ("fleet_monthly", 1),
        ("driver_mpg_trend", 1),
        ("rolling_fuel_anomalies", 1),
        ("trimmed_driver_baseline", 1),
        ("driver_baseline", 1),
        ("driver_risk", 1),
        ("truck_trips", 2),
        ("driver_locations", 3),
    ],
)
def test_single_scan_and_expected_shuffle_count(plan, name, shuffles):
    plan_text = plan(name)
    assert (count("Scan parquet", plan_text), count("Exchange", plan_text)) == (
        1,
        shuffles,
    )


def collect_stage_metrics(spark, action) -> list:
    """Run an action and return the metrics of its stages."""
    sc = spark.sparkContext
    sc.setJobGroup(group_id := uuid.uuid4().hex, "")
    action()
    sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(group_id))
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    return [store.lastStageAttempt(stage_id) for stage_id in stage_ids]


def count_rows_read(spark, action) -> int:
    """Run an action and count the rows its stages read from files, including checkpoints."""
    return sum(stage.inputRecords() for stage in collect_stage_metrics(spark, action))


def checked_risk(fleet: Fleet):
    return scoring.checked_comprehensive_risk(fleet, scoring.fuel_alerts(fleet))


@pytest.mark.parametrize(
    ("job", "dataset", "passes"),
    [(scoring.checked_fuel_warnings, "trucks", 3), (checked_risk, "geolocation", 1)],
)
def test_scan_count_of_largest_input(spark, tmp_path, job, dataset, passes):
    """One of the three roster scans reads only the IDs."""
    records = {
        "trucks": [make_roster_row("D1", (9, 2))] * 900,
        "geolocation": map(ping, range(900)),
    }
    folder = made_up_fleet.write(
        tmp_path, trucks_mg=[make_reading("D1", 9, 2)], **{dataset: records[dataset]}
    )
    assert (
        count_rows_read(spark, lambda: job(Fleet.from_folder(spark, folder))) // 900
        == passes
    )


def test_full_rows_are_shuffled_only_for_duplicate_candidates(
    spark, small_fleet, capsys
):
    validation.flag_duplicate_pings(
        Fleet.from_folder(spark, small_fleet).pings
    ).explain()
    unique_plan, _, candidates_plan = capsys.readouterr().out.partition("\n   +- ")
    assert "geolocation" not in candidates_plan and "Window" not in candidates_plan
    assert "FileScan" in unique_plan and "Exchange hashpartitioning" not in unique_plan


def test_many_duplicate_pings_do_not_cause_full_shuffle(
    spark, tmp_path, monkeypatch, capsys
):
    """The filter is undersized here, so many unique pings pass it as false positives."""
    monkeypatch.setattr(
        joins, "fits_broadcast", partial(joins.fits_broadcast, max_bytes=1000)
    )
    monkeypatch.setattr(validation, "_FILTER_WORDS", 8, raising=False)
    records = [ping(seq, minute=seq % 700) for seq in range(1000)]
    pings = Fleet.from_folder(
        spark, made_up_fleet.write(tmp_path, geolocation=records)
    ).pings
    flagged = validation.flag_duplicate_pings(pings)
    flagged.explain()
    unique_plan = capsys.readouterr().out.partition("\n   +- ")[0]
    assert "FileScan" in unique_plan and "Exchange hashpartitioning" not in unique_plan
    assert sorted(rows(flagged, "seq", "resent")) == [
        (seq, seq >= 700) for seq in range(1000)
    ]


def test_write_with_quarantine_does_not_buffer_rows_in_memory(spark, tmp_path):
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    df = spark.range(1000)
    folder = str(tmp_path)
    original_value = spark.conf.get(conf_key)
    stages = collect_stage_metrics(
        spark, lambda: write_with_quarantine(df, folder, df.id % 3 > 0)
    )
    assert [stage.peakExecutionMemory() for stage in stages] == [0]
    assert spark.conf.get(conf_key) == original_value
    expected = [(n, "clean" if n % 3 else "quarantine") for n in range(1000)]
    assert sorted(rows(spark.read.parquet(folder))) == expected


@pytest.mark.parametrize(
    "name", ["city_risk", "model_risk", "velocity_by_event", "driver_event_mix"]
)
def test_risk_filter_is_pushed_down(plan, name):
    assert "EqualTo(event_ind,1)" in plan(name)


def test_unused_roster_columns_are_pruned(plan):
    assert "ReadSchema: struct<driverid:string,model:string>" in plan("driver_ranking")


@pytest.mark.parametrize(
    "name", ["driver_ranking", "city_hotspots", "driver_model_mismatch"]
)
def test_top_n_queries_avoid_global_sort(plan, name):
    assert count("TakeOrderedAndProject", plan(name))


def test_top_n_per_group_is_limited_before_shuffle(plan):
    assert "row_number(), 10, Partial" in plan("composite_extremes")


@pytest.mark.parametrize(
    "name", ["composite_score_summary", "fleet_baseline", "risk_summary"]
)
def test_fleet_aggregates_avoid_cross_joins_windows_and_python_udfs(plan, name):
    plan_text = plan(name)
    for operator in ("NestedLoopJoin", "CartesianProduct", "Window", "Python"):
        assert operator not in plan_text


@pytest.mark.parametrize(
    "name", ["place_adjusted_driver_risk", "risk_zones", "driver_scorecard"]
)
def test_multi_pass_results_survive_executor_loss(spark, small_fleet, name):
    result = QUERIES[name](spark, small_fleet)
    for cached_rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
        cached_rdd.unpersist(True)
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert_matches_sql(result, load_query_sql(name), small_fleet)
