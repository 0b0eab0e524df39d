"""Tests for CSV I/O, catalog tables, keyed tables and scratch directories."""

import math
from datetime import timedelta
from pathlib import Path
from types import SimpleNamespace

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from milepost import Fleet
from milepost.core import scratch, storage
from milepost.errors import ConfigurationError, MissingDatasetError, SchemaMismatchError
from milepost.operators.profiling import table_preview
from milepost.sources import catalog, csv_files, schemas
from milepost.sources.keyed_table import KeyedTable
from tests.compare import assert_same_rows, column, rows
from tests.made_up_fleet import PING_HEADER, READING_HEADER, START_TIME, create_df

TEXT_STRATEGY = st.none() | st.text(" ,\"\\'#\t\r\n\0;aé\N{GRINNING FACE}", max_size=6)


@settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(st.lists(st.tuples(TEXT_STRATEGY, TEXT_STRATEGY), min_size=40, max_size=60))
@example([("a", "b"), (None, None), ('""', "\r\n"), ("x" * 100_000, "null")])
def test_csv_round_trip_preserves_text(spark, tmp_path_factory, values):
    df = create_df(spark, "a string, b string", *values)
    path = str(tmp_path_factory.mktemp("text"))
    csv_files.write_csv(df, path)
    assert_same_rows(
        rows(csv_files.read_csv_with_schema(spark, path, df.schema, multiline=True)),
        values,
    )


def test_csv_round_trip_preserves_numbers_and_timestamps(strained_spark, tmp_path):
    numbers = [0.1 + 0.2, 1e-300, math.inf, -math.inf, math.nan, None]
    values = [
        (n, x, START_TIME + timedelta(microseconds=n)) for n, x in enumerate(numbers)
    ]
    df = create_df(strained_spark, "n int, x double, ts timestamp", *values)
    csv_files.write_csv(df, str(tmp_path))
    read_back = csv_files.read_csv_with_schema(strained_spark, str(tmp_path), df.schema)
    assert_same_rows(rows(read_back), rows(df))


def test_single_file_export_preserves_order_and_selected_columns(
    strained_spark, tmp_path
):
    df = strained_spark.range(500).select(
        "id", (-F.col("id")).alias("x"), F.lit(0).alias("other")
    )
    csv_files.write_csv(df.orderBy("x"), str(tmp_path), ["x", "id"], single_file=True)
    [csv_path] = tmp_path.glob("*.csv")
    assert csv_path.read_text().split() == [
        "x,id",
        *(f"{-n},{n}" for n in reversed(range(500))),
    ]


def test_export_splits_files_on_row_boundaries(spark, tmp_path):
    values = [(n, "two\nlines") for n in range(10)]
    df = create_df(spark, "n int, text string", *values).coalesce(1)
    csv_files.write_csv(df, str(tmp_path), rows_per_file=4)
    rows_by_file = [
        rows(
            csv_files.read_csv_with_schema(spark, str(path), df.schema, multiline=True)
        )
        for path in sorted(tmp_path.glob("*.csv"))
    ]
    assert rows_by_file == [values[:4], values[4:8], values[8:]]


def test_single_file_and_rows_per_file_are_mutually_exclusive(spark, tmp_path):
    with pytest.raises(ValueError, match="exclude each other"):
        csv_files.write_csv(
            spark.range(9), str(tmp_path), single_file=True, rows_per_file=4
        )


def test_csv_schema_inference(spark, tmp_path):
    (tmp_path / "a.csv").write_text("name,miles,mpg\nD1,10,5.5\n")
    df = csv_files.read_csv_inferred(spark, str(tmp_path))
    assert df.dtypes == [("name", "string"), ("miles", "int"), ("mpg", "double")]


def test_source_csv_layouts_conform_to_declared_schemas(spark, tmp_path):
    readings = f"\N{BYTE ORDER MARK}{READING_HEADER}\r\nD1,T1,Alpha,3/4/2020,9,2\r\n"
    (tmp_path / "trucks_mg.csv").write_bytes(readings.encode())
    (tmp_path / "driver_mpg.csv").write_text("driverid,avg_mpg\nD1,4.5\n")
    (tmp_path / "trucks.csv").write_text(
        "driverid,truckid,model,may20_miles,may20_gas\nD,T,M,9,2"
    )
    fleet = Fleet.from_folder(spark, str(tmp_path))
    assert fleet.readings.schema == schemas.READINGS
    assert rows(fleet.readings) == [("D1", "T1", "Alpha", "3/4/2020", 9, 2)]
    assert rows(fleet.driver_mpg) == [("D1", None, None, None, None, 4.5)]
    assert rows(fleet.series, "year_month", "mpg") == [("2020-05", 4.5)]
    with pytest.raises(MissingDatasetError):
        fleet.dataset("geolocation")


def test_csv_ping_seq_follows_file_order_across_splits(spark, tmp_path, capsys):
    for file_index, name in enumerate(["a.csv", "b 100% é.csv", "c.csv"]):
        positions = range(1000 * file_index, 1000 * file_index + 100 * (file_index + 1))
        lines = (f"T1,D1,normal,1,1,Ash,North,{position},0,0" for position in positions)
        (tmp_path / name).write_text("\n".join([PING_HEADER, *lines]))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1500")
    session.conf.set("spark.sql.files.openCostInBytes", "0")
    pings = csv_files.read_csv_dataset(session, str(tmp_path), "geolocation")
    seq_numbers, positions = zip(*sorted(rows(pings, "seq", "velocity")))
    assert pings.dtypes == [
        (f.name, f.dataType.simpleString()) for f in schemas.GEOLOCATION
    ]
    assert len(set(seq_numbers)) == 600
    assert list(positions) == sorted(positions)
    pings.explain("formatted")
    plan = capsys.readouterr().out
    assert (plan.count(") Scan csv"), plan.count(") Exchange")) == (1, 0)


def test_header_is_validated_in_every_file(spark, tmp_path):
    (tmp_path / "swapped.csv").write_text("risky_event_count,city\n")
    with pytest.raises(SchemaMismatchError):
        csv_files.read_csv_dataset(spark, str(tmp_path), "city_risk")
    (tmp_path / "right.csv").write_text("city,risky_event_count\nAsh,1\n")
    with pytest.raises(Exception, match="header"):
        csv_files.read_csv_dataset(spark, str(tmp_path), "city_risk").collect()


@pytest.fixture
def numbers(spark, database, tmp_path):
    """Create a database with a ``numbers`` table containing IDs 0 to 3."""
    catalog.create_database(spark, database, str(tmp_path / "odd 'name' 100%"))
    return catalog.table_sink(spark.range(4), database, "numbers")


def test_table_sink_overwrites_rows_and_schema(spark, database, numbers):
    stored = catalog.table_sink(
        create_df(spark, "name string", ("x",)), database, "numbers"
    )
    assert rows(stored) == [("x",)]


def test_failed_write_preserves_existing_table(spark, database, numbers, tmp_path):
    def failing_transform(df):
        return df.select(F.raise_error(F.lit("made to fail")).cast("int").alias("id"))

    with pytest.raises(Exception, match="made to fail"):
        catalog.table_sink(failing_transform(spark.range(9)), database, "numbers")
    with pytest.raises(Exception, match="made to fail"):
        catalog.rebuild_table(spark, database, "numbers", failing_transform)
    assert catalog.read_table(spark, database, "numbers").count() == 4
    assert catalog.list_tables(spark, database) == ["numbers"]
    assert not list(tmp_path.rglob("_staging-*"))


def test_dropped_tables_are_recovered_from_data_files(
    spark, database, numbers, tmp_path
):
    assert (tmp_path / "odd 'name' 100%" / "numbers").is_dir()
    spark.sql(f"DROP TABLE {database}.numbers")
    catalog.recover_tables(spark, database, ["numbers", "never_written"])
    assert catalog.read_table(spark, database, "numbers").count() == 4
    assert catalog.list_tables(spark, database) == ["numbers"]


def test_retried_rebuild_applies_transform_once(spark, database, numbers, monkeypatch):
    def transform(df):
        return df.filter("id > 1").select(
            (df.id * 10).alias("id"), F.lit("new").alias("note")
        )

    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(catalog, "table_sink", None)
        catalog.rebuild_table(spark, database, "numbers", transform)
    rebuilt = catalog.rebuild_table(spark, database, "numbers", transform)
    assert sorted(rows(rebuilt)) == [(20, "new"), (30, "new")]
    assert catalog.list_tables(spark, database) == ["numbers"]


def test_register_external_table_never_drops_managed_table(spark, database, tmp_path):
    catalog.create_database(spark, database)
    spark.range(3).write.saveAsTable(f"{database}.trucks")
    with pytest.raises(ConfigurationError):
        catalog.register_external_table(
            spark, database, "trucks", str(tmp_path), schemas.TRUCKS
        )
    assert catalog.read_table(spark, database, "trucks").count() == 3


def test_preview(numbers):
    assert table_preview(numbers).count() == 3
    assert column(table_preview(numbers, 2, order_by=["id"]), "id") == [0, 1]


@pytest.fixture
def keyed(spark, tmp_path):
    """Return a keyed table partitioned by the first character of the key."""
    return KeyedTable(
        spark, str(tmp_path), "key string, value int", ["key"], "nvl(ascii(key), 0)"
    )


def create_changes_df(spark, values_by_key: dict):
    """Build change records that upsert each key, or delete it if its value is ``None``."""
    change_rows = ((key, value, value is None) for key, value in values_by_key.items())
    return create_df(spark, "key string, value int, is_deleted boolean", *change_rows)


def test_keyed_table_applies_upserts_and_deletes(spark, keyed):
    batches = [
        {"a": 1, None: 2, "z": None},
        {"a": 3, "b": 4},
        {None: None, "a": None},
        {"a": 5},
    ]
    expected = {}
    for batch in [*batches, {}, {None: 6, "b": None}]:
        keyed.apply(create_changes_df(spark, batch))
        expected = {
            key: value for key, value in (expected | batch).items() if value is not None
        }
        assert_same_rows(rows(keyed.read()), list(expected.items()))
    assert keyed.read(with_deleted=True).count() == 4


def test_uncommitted_version_is_ignored(spark, keyed, monkeypatch):
    def write_partial_then_fail(spark, path, text):
        Path(path).write_text(text[:20])
        raise OSError("stopped")

    keyed.apply(create_changes_df(spark, {"a": 1}))
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(storage, "write_text", write_partial_then_fail)
        keyed.apply(create_changes_df(spark, {"a": 2, "half": 2}))
    assert rows(keyed.read()) == [("a", 1)]
    keyed.apply(create_changes_df(spark, {"a": 3}))
    assert rows(keyed.read()) == [("a", 3)]
    assert keyed.next_version() == 2


def test_single_key_upsert_touches_one_partition_and_expires_old_versions(
    spark, keyed, tmp_path
):
    keyed.apply(create_changes_df(spark, {"a": 0, "also": 7, "b": 1}))
    [other_partition_file] = tmp_path.glob(f"part={ord('b')}/*/*.parquet")
    other_partition_file.write_text("corrupted for the test: reading this would fail")
    for value in range(1, 5):
        keyed.apply(changes_df := create_changes_df(spark, {"a": value}))
    assert sorted(rows(keyed.read(near=changes_df))) == [("a", 4), ("also", 7)]
    assert other_partition_file.read_text().startswith("corrupted")
    assert len(list(tmp_path.rglob("*.parquet"))) == 3


def test_scratch_dirs_are_created_under_checkpoint_dir(spark):
    scratch_dir = scratch.create_scratch_dir(spark)
    assert Path(scratch_dir).parent == Path(scratch.get_checkpoint_dir(spark))
    assert scratch_dir != scratch.create_scratch_dir(spark)


def test_cluster_session_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ConfigurationError):
        scratch.get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_local_session_gets_default_checkpoint_dir():
    dirs = []
    context = SimpleNamespace(
        master="local[2]", getCheckpointDir=lambda: None, setCheckpointDir=dirs.append
    )
    assert [
        scratch.get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))
    ] == dirs
