"""Tests for the batch jobs: outputs, failure handling and reruns."""

from functools import partial
from pathlib import Path

import pandas as pd
import pytest

from milepost import Fleet
from milepost.core import storage
from milepost.errors import MissingDatasetError, RowCountError, StepFailedError
from milepost.jobs import (
    forecasting,
    ingest,
    merging,
    refresh,
    reporting,
    scoring,
    screening,
)
from milepost.operators.alerts import WARNING_COLUMNS
from milepost.plans import history, predictions
from milepost.plans.definitions import list_sql_queries, load_query_sql
from milepost.plans.index import QUERIES
from milepost.sources import catalog, schemas
from milepost.sources.csv_files import write_csv
from tests import made_up_fleet
from tests.compare import assert_matches_sql, column, rows, run_sql
from tests.made_up_fleet import (
    PING_HEADER,
    READING_HEADER,
    ping,
    make_reading,
    make_roster_row,
    make_upload_rows,
)


class SimulatedJobFailure(Exception):
    """Raised to simulate a failure partway through a job."""


def stop(*_):
    raise SimulatedJobFailure


@pytest.fixture(scope="module")
def deliveries(spark, awkward_fleet, tmp_path_factory) -> str:
    """Write the eight edge-case fleet datasets as CSV folders and return their root path."""
    fleet = Fleet.from_folder(spark, awkward_fleet)
    folder = tmp_path_factory.mktemp("deliveries")
    for name in schemas.FLEET_DATASETS:
        write_csv(fleet.dataset(name), str(folder / name))
    return str(folder)


def read_csv_export(folder: Path) -> pd.DataFrame:
    """Read a CSV export, which must consist of exactly one file."""
    [path] = folder.glob("*.csv")
    return pd.read_csv(path)


def test_landing_preserves_values_and_overwrites_previous_output(
    spark, deliveries, awkward_fleet, tmp_path
):
    ingest.land_datasets(
        spark, deliveries, str(tmp_path), ["trucks_mg"], multiline=True
    )
    report = ingest.land_datasets(spark, deliveries, str(tmp_path), multiline=True)
    landed = Fleet.from_folder(spark, str(tmp_path))
    for name in schemas.RAW_DATASETS:
        assert_matches_sql(landed.dataset(name), f"FROM {name}", awkward_fleet)
    assert column(report, "dataset") == list(schemas.FLEET_DATASETS)


def test_landing_fails_on_first_missing_or_malformed_dataset(spark, tmp_path):
    names = ["driver_risk", "model_risk", "city_risk"]
    target = tmp_path / "landed"
    (tmp_path / "driver_risk.csv").write_text('driverid,risky_event_count\né ,1\n"",\n')
    (tmp_path / "city_risk.csv").write_text("city,risky_event_count\n")
    with pytest.raises(StepFailedError, match="landing model_risk") as exc_info:
        ingest.land_datasets(spark, str(tmp_path), str(target), names)
    assert isinstance(exc_info.value.__cause__, MissingDatasetError)
    assert [path.name for path in target.iterdir()] == ["driver_risk"]

    (tmp_path / "model_risk.csv").write_text("model,risky_event_count\nAlpha,many\n")
    with pytest.raises(StepFailedError, match="landing model_risk"):
        ingest.land_datasets(spark, str(tmp_path), str(target), names)

    (tmp_path / "model_risk.csv").write_text("model,risky_event_count\nAlpha,2\n")
    assert rows(ingest.land_datasets(spark, str(tmp_path), str(target), names)) == [
        ("driver_risk", 2, 2, 2, 2),
        ("model_risk", 1, 2, 0, 5),
        ("city_risk", 0, 2, 0, 0),
    ]


def test_failed_landing_preserves_previous_output(spark, tmp_path):
    land = partial(
        ingest.land_datasets,
        spark,
        str(tmp_path),
        str(tmp_path / "landed"),
        ["city_risk"],
    )
    (tmp_path / "city_risk.csv").write_text("city,risky_event_count\nAsh,1\n")
    land()
    (tmp_path / "city_risk.csv").write_text("city,risky_event_count\nAsh,many\n")
    with pytest.raises(StepFailedError):
        land()
    [landed_path] = (tmp_path / "landed").iterdir()
    assert rows(spark.read.parquet(str(landed_path))) == [("Ash", 1)]


@pytest.mark.parametrize(
    "source", ["", "city_risk"], ids=["is the folder", "lies in it"]
)
def test_landing_never_overwrites_source_files(spark, tmp_path, source):
    source_file = tmp_path / "city_risk" / "city_risk.csv"
    source_file.parent.mkdir()
    source_file.write_text("city,risky_event_count\n")
    with pytest.raises(StepFailedError, match="would overwrite"):
        ingest.land_datasets(
            spark, str(tmp_path / source), str(tmp_path), ["city_risk"]
        )
    assert source_file.exists()


def test_registering_twice_leaves_source_files_unchanged(
    spark, deliveries, awkward_fleet, database
):
    def get_mtimes() -> dict:
        return {path: path.stat().st_mtime_ns for path in Path(deliveries).rglob("*")}

    original_mtimes = get_mtimes()
    ingest.register_external_tables(spark, database, deliveries, multiline=True)
    sizes, previews, table_names = ingest.register_external_tables(
        spark, database, deliveries, multiline=True
    )
    fleet = Fleet.from_folder(spark, awkward_fleet)
    tables = {name: fleet.dataset(name) for name in schemas.FLEET_DATASETS}
    assert rows(sizes) == [
        (name, df.count(), len(df.columns)) for name, df in tables.items()
    ]
    cell_counts = dict(rows(previews.groupBy("table_name").count()))
    assert cell_counts == {
        "trucks": 3 * 111,
        "geolocation": 3 * 12,
        "driver_risk": 3 * 2,
    }
    assert table_names == sorted(tables)
    spark.sql(f"DROP DATABASE {database} CASCADE")
    assert get_mtimes() == original_mtimes


def test_previews_show_untruncated_values_and_utc_timestamps(
    strained_spark, database, tmp_path
):
    source = made_up_fleet.write(
        tmp_path, geolocation=[ping(1, 0.01, city="é " * 99, state=None)]
    )
    ingest.register_folder(strained_spark, database, source)
    previews = ingest.preview_tables(
        strained_spark, database, ["geolocation", "trucks"]
    )
    cells = dict(rows(previews, "column_name", "cell_value"))
    actual = [cells[name] for name in ("city", "state", "latitude", "ts")]
    assert actual == ["é " * 99, None, "40.0", "2014-05-05 00:00:00.6"]


def test_reports_export_all_rows_in_order(spark, small_fleet, database, tmp_path):
    ingest.register_folder(spark, database, small_fleet)
    reporting.run_safety_reports(spark, database, str(tmp_path), single_file=True)
    for number, name in enumerate(reporting.SAFETY_REPORTS, start=1):
        expected = run_sql(load_query_sql(name), small_fleet).to_pandas()
        actual = read_csv_export(tmp_path / f"{number:02}_{name}")
        pd.testing.assert_frame_equal(
            actual.fillna(-1), expected.fillna(-1), check_dtype=False
        )


def test_reports_stop_at_first_failure(
    spark, small_fleet, database, tmp_path, monkeypatch
):
    ingest.register_folder(spark, database, small_fleet)
    monkeypatch.setitem(reporting.SAFETY_REPORTS, "model_performance", stop)
    with pytest.raises(StepFailedError, match="report 2, model_performance"):
        reporting.run_safety_reports(spark, database, str(tmp_path))
    assert [path.name for path in tmp_path.iterdir()] == ["01_driver_ranking"]


def test_time_series_rebuild_overwrites_output_of_failed_run(
    spark, small_fleet, database, tmp_path
):
    catalog.create_database(spark, database, str(tmp_path))
    ingest.create_external_tables(spark, database, small_fleet, ["trucks"])
    spark.range(5).write.parquet(str(tmp_path / "trucks_time_series"))
    for _ in range(2):
        series = reporting.rebuild_time_series(
            spark, database, str(tmp_path / "out"), True
        )
        assert_matches_sql(series, load_query_sql("trucks_time_series"), small_fleet)
    assert catalog.list_tables(spark, database) == ["trucks", "trucks_time_series"]
    assert [
        len(read_csv_export(tmp_path / "out" / name))
        for name in reporting.TREND_REPORTS
    ] == [54, 5, 10]


def test_comprehensive_risk_accepts_exported_warnings(spark, awkward_fleet, tmp_path):
    scoring.export_fuel_warnings(spark, awkward_fleet, str(tmp_path), single_file=True)
    warnings_path = tmp_path / "fuel_warnings"
    assert tuple(read_csv_export(warnings_path).columns) == WARNING_COLUMNS
    risk = scoring.export_comprehensive_risk(
        spark,
        awkward_fleet,
        str(tmp_path),
        str(warnings_path),
        single_file=True,
        multiline=True,
    )
    assert_matches_sql(risk, load_query_sql("comprehensive_risk"), awkward_fleet)
    assert read_csv_export(tmp_path / "comprehensive_risk").shape == (risk.count(), 24)


def test_duplicate_join_key_is_reported_and_blocks_export(spark, tmp_path):
    source = made_up_fleet.write(
        tmp_path,
        geolocation=[ping(1)],
        city_risk=[{"city": "Ash", "risky_event_count": 1}] * 2,
    )
    with pytest.raises(RowCountError, match="city_risk repeats a city"):
        scoring.export_comprehensive_risk(spark, source, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_scores_and_forecast_are_published(spark, small_fleet, database, tmp_path):
    ingest.register_folder(spark, database, small_fleet)
    scoring.publish_risk_scores(spark, database, str(tmp_path), single_file=True)
    forecasting.publish_fuel_forecast(spark, database, str(tmp_path), single_file=True)
    for name in ("driver_risk_scores", "fuel_predictions", "fuel_forecast"):
        table = catalog.read_table(spark, database, name)
        exported = read_csv_export(tmp_path / name)
        assert (list(exported.columns), len(exported)) == (table.columns, table.count())
    reports = {
        path.name: read_csv_export(path) for path in (tmp_path / "reports").iterdir()
    }
    assert len(reports) == 6
    for name, actual in reports.items():
        expected = QUERIES[name](spark, small_fleet).toPandas()
        pd.testing.assert_frame_equal(
            *(
                df.sort_values(df.columns[0], ignore_index=True)
                for df in (actual, expected)
            ),
            check_dtype=False,
        )


def test_forecast_is_skipped_when_origin_is_missing(
    spark, small_fleet, database, tmp_path, caplog
):
    ingest.register_folder(spark, database, small_fleet)
    forecasting.publish_fuel_forecast(spark, database, str(tmp_path), origin="2020-01")
    assert "no forecast written" in caplog.text
    assert {path.name for path in tmp_path.iterdir()} == {"fuel_predictions", "reports"}
    assert not catalog.table_exists(spark, database, "fuel_forecast")


def test_forecast_from_csv_matches_forecast_from_tables(
    spark, deliveries, awkward_fleet, tmp_path
):
    forecasting.export_fuel_forecast(
        spark, deliveries, str(tmp_path), single_file=True, multiline=True
    )
    expected = {
        "fuel_predictions": predictions.predict_holdout(spark, awkward_fleet).drop(
            "error"
        ),
        "fuel_forecast": predictions.fuel_forecast(spark, awkward_fleet),
        "yearly_trends": history.yearly_trends(spark, awkward_fleet),
    }
    for name, df in expected.items():
        pd.testing.assert_frame_equal(
            read_csv_export(tmp_path / name), df.toPandas(), check_dtype=False
        )


def test_failed_refresh_resumes_in_new_application(
    spark, deliveries, awkward_fleet, database, tmp_path, monkeypatch
):
    run = partial(
        refresh.full_refresh, spark, deliveries, database, str(tmp_path), multiline=True
    )
    with monkeypatch.context() as patch, pytest.raises(
        StepFailedError, match="stage risk_factor"
    ):
        patch.setattr(scoring, "checked_comprehensive_risk", stop)
        run()

    for table_name in catalog.list_tables(spark, database):
        spark.sql(f"DROP TABLE {database}.{table_name}")
    monkeypatch.setattr(ingest, "land_datasets", stop)
    monkeypatch.setattr(scoring, "checked_fuel_warnings", stop)
    row_counts = dict(rows(run()))
    assert len(row_counts) == 15
    assert row_counts["fuel_predictions"] == row_counts["fuel_forecast"] == 6
    for name in set(row_counts) & set(list_sql_queries()):
        table = catalog.read_table(spark, database, name)
        assert_matches_sql(table, load_query_sql(name), awkward_fleet)


def test_refresh_resumes_only_incomplete_run_with_same_inputs(spark, tmp_path):
    def restart_after_landing(
        inputs: str, resume: bool = True, completed: bool = False
    ):
        previous_progress = refresh.RefreshProgress(spark, str(tmp_path), "monday")
        previous_progress.record("land")
        if completed:
            previous_progress.complete()
        return refresh.RefreshProgress(spark, str(tmp_path), inputs, resume)

    assert "land" in restart_after_landing("monday")
    assert "land" not in restart_after_landing("tuesday")
    assert "land" not in restart_after_landing("monday", resume=False)
    assert "land" not in restart_after_landing("monday", completed=True)


def test_invalid_pings_are_quarantined_once_with_all_issues(spark, tmp_path):
    invalid_fields = {"driverid": None, "velocity": 255}
    records = [ping(1), ping(2), ping(3, **invalid_fields), ping(4, **invalid_fields)]
    source = made_up_fleet.write(tmp_path, geolocation=records)
    result = screening.screen_pings(spark, source, str(tmp_path / "out"))
    assert column(result.clean, "seq") == [1]
    assert sorted(rows(result.quarantine, "seq", "issues")) == [
        (2, "resent"),
        (3, "no_id,bad_velocity"),
        (4, "resent,no_id,bad_velocity"),
    ]


def test_ping_load_is_idempotent_and_preserves_rejected_lines(spark, tmp_path):
    # Synthetic lines, two of which are malformed.
    valid = "T1,D1,normal,1.5,2,Ash,North,50,0,\r"
    invalid = "T1,D1,normal,1.5,2,Ash,North,N/A,0,0"
    uploads = make_upload_rows(
        (1, "geolocation", "a.csv", [PING_HEADER, valid, invalid, "T1,D"])
    )
    source = made_up_fleet.write(tmp_path, **uploads)
    for _ in range(2):
        loaded = screening.load_uploaded_pings(spark, source, str(tmp_path / "out"))
    assert rows(loaded.clean, "line_no", "latitude", "idling_ind") == [(2, 1.5, None)]
    rejected = [("bad_number", invalid), ("field_count", "T1,D")]
    assert sorted(rows(loaded.quarantine, "status", "line_text")) == rejected


def test_upsert_readings_is_independent_of_upload_order(spark, tmp_path):
    lines = {
        1: ["D1,T1,Beta,1/7/2013,20,2", "D2,T1,,1/7/2013,5,1"],
        2: ["D1,T1,,01/07/2013,30,3"],
    }
    existing = [make_reading("D1", 10, 1), make_reading("D3", 7, 1)]
    for run_index, upload_id in enumerate([2, 1, 2]):
        content = [READING_HEADER, *lines[upload_id]]
        upload = make_upload_rows((upload_id, "trucks_mg", f"{upload_id}.csv", content))
        source = made_up_fleet.write(
            tmp_path / str(run_index), trucks_mg=existing, **upload
        )
        merged = merging.upsert_readings(spark, source, str(tmp_path / "out"))
    assert sorted(rows(merged, "driverid", "model", "miles", "upload_id")) == [
        ("D1", None, 30, 2),
        ("D2", None, 5, 1),
        ("D3", "Alpha", 7, None),
    ]


def test_failed_merge_leaves_time_series_readable(spark, tmp_path, monkeypatch):
    month_columns = ",".join(
        f"{code}_miles,{code}_gas" for code in ("jan09", "feb09", "jul13")
    )
    lines = [f"driverid,truckid,model,{month_columns}", "D1,T1,Alpha,0,0,60,10,70,10"]
    trucks = [make_roster_row("D1", (10, 10), (20, 10), (30, 10))]
    output = str(tmp_path / "out")
    merging.merge_time_series(
        spark, made_up_fleet.write(tmp_path / "old", trucks=trucks), output
    )

    def fail_on_table_commit(spark, path, text, write_text=storage.write_text):
        (write_text if "_uploads" in path else stop)(spark, path, text)

    source = made_up_fleet.write(
        tmp_path / "new", **make_upload_rows((1, "trucks", "a.csv", lines))
    )
    with monkeypatch.context() as patch, pytest.raises(SimulatedJobFailure):
        patch.setattr(storage, "write_text", fail_on_table_commit)
        merging.merge_time_series(spark, source, output)
    assert sorted(column(merging.series_table(spark, output).read(), "mpg")) == [
        1,
        2,
        3,
    ]
    for _ in range(2):
        merged = rows(
            merging.merge_time_series(spark, source, output), "year_month", "mpg"
        )
        assert sorted(merged) == [("2009-02", 6.0), ("2009-03", 3.0), ("2013-07", 7.0)]


# Synthetic uploads. Upload 2 deletes a month inserted by upload 1. Upload 4 supersedes upload 3,
# which had changed one month from the roster and one from upload 1, and had inserted new months.
RESTATEMENTS = {
    1: ("a.csv", {"jul13": "70,10", "aug13": "80,10"}),
    2: ("b.csv", {"jul13": "0,0"}),
    3: (
        "c.csv",
        {"jan09": "0,0", "aug13": "99,10", "sep13": "99,10", "oct13": "99,10"},
    ),
    4: ("c.csv", {"oct13": "40,10"}),
}


@pytest.mark.parametrize(
    "runs", [["1234"], ["1", "2", "1", "123", "1234", "3"], ["4", "3", "2", "1"]]
)
def test_incremental_merges_match_single_merge_of_all_uploads(spark, tmp_path, runs):
    def make_upload(upload_id: int) -> tuple:
        file_name, months = RESTATEMENTS[upload_id]
        header = ",".join(f"{code}_miles,{code}_gas" for code in months)
        lines = [
            f"driverid,truckid,model,{header}",
            f"D1,T1,Alpha,{','.join(months.values())}",
        ]
        return upload_id, "trucks", file_name, lines

    for run_index, upload_ids in enumerate(runs):
        uploads = make_upload_rows(*(make_upload(int(digit)) for digit in upload_ids))
        source = made_up_fleet.write(
            tmp_path / str(run_index),
            trucks=[make_roster_row("D1", (10, 10))],
            **uploads,
        )
        merged = merging.merge_time_series(spark, source, str(tmp_path / "out"))
    expected = [("2009-01", 1.0, None), ("2013-08", 8.0, 1), ("2013-10", 4.0, 4)]
    assert sorted(rows(merged, "year_month", "mpg", "upload_id")) == expected


def test_upsert_reverts_readings_from_superseded_upload(spark, tmp_path):
    original = (
        1,
        "trucks_mg",
        "a.csv",
        [READING_HEADER, "D1,T1,,1/7/2013,20,2", "D2,T1,,1/8/2013,5,1"],
    )
    replacement = (2, "trucks_mg", "a.csv", [READING_HEADER, "D3,T1,,1/7/2013,30,3"])
    for run_index, uploads in enumerate(
        [make_upload_rows(original), make_upload_rows(original, replacement)]
    ):
        source = made_up_fleet.write(
            tmp_path / str(run_index), trucks_mg=[make_reading("D1", 10, 1)], **uploads
        )
        merged = merging.upsert_readings(spark, source, str(tmp_path / "out"))
    assert sorted(rows(merged, "driverid", "miles", "upload_id")) == [
        ("D1", 10, None),
        ("D3", 30, 2),
    ]
