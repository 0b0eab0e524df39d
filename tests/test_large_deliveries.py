"""Tests for CSV files that are larger than an input split and may contain multiline values."""

from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.errors import StepFailedError
from milepost.jobs import ingest
from milepost.sources import catalog, csv_files, schemas
from tests.compare import assert_same_rows, column, rows
from tests.made_up_fleet import PING_HEADER

SPLIT_BYTES = 1500
CITY_HEADER = "city,risky_event_count"
CITIES = [('Ash, "Old" é', n) for n in range(1000, 1400)]
CITY_LINES = [f'"Ash, ""Old"" é",{n}' for _, n in CITIES]
CITIES_PER_SPLIT = SPLIT_BYTES // len(CITY_LINES[0])


@pytest.fixture(scope="module")
def session(spark) -> SparkSession:
    """Return a session that splits files of a few kilobytes into multiple partitions."""
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", SPLIT_BYTES)
    return session


def deliver(path: Path, *lines: str, ending: str = "\n") -> None:
    path.parent.mkdir(exist_ok=True)
    path.write_bytes(ending.join(lines).encode())


def land(session: SparkSession, source: Path, dataset: str = "city_risk") -> DataFrame:
    ingest.land_datasets(
        session, str(source), str(source / "landed"), [dataset], multiline=True
    )
    return session.read.parquet(str(source / "landed" / dataset))


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_landing_splits_large_file_across_tasks(session, tmp_path, ending):
    folder = tmp_path / "city_risk"
    header = f"\N{BYTE ORDER MARK}{CITY_HEADER}"
    deliver(folder / "large 100% é.csv", header, *CITY_LINES, "", "", ending=ending)
    deliver(folder / "small.csv", CITY_HEADER, '"Cedar\nFalls",1')
    landed = land(session, tmp_path)
    assert_same_rows(rows(landed), [*CITIES, ("Cedar\nFalls", 1)])
    assert (
        max(column(landed.groupBy("_metadata.file_name").count(), "count"))
        <= CITIES_PER_SPLIT
    )


@pytest.mark.parametrize(
    "city",
    ["Cedar\nFalls", "Cedar\rFalls", 'a",1\nb,2\n"c', "x,1\n" * SPLIT_BYTES],
    ids=["line feed", "carriage return", "like rows", "over several splits"],
)
def test_landing_preserves_multiline_values_in_large_file(session, tmp_path, city):
    escaped = city.replace('"', '""')
    deliver(tmp_path / "city_risk.csv", CITY_HEADER, *CITY_LINES, f'"{escaped}",1')
    assert_same_rows(rows(land(session, tmp_path)), [*CITIES, (city, 1)])


def test_landing_preserves_byte_order_mark_at_start_of_value(session, tmp_path):
    city = "\N{BYTE ORDER MARK}Ash"
    deliver(tmp_path / "city_risk.csv", CITY_HEADER, *CITY_LINES, f"{city},1")
    assert_same_rows(rows(land(session, tmp_path)), [*CITIES, (city, 1)])


@pytest.mark.parametrize("line", ["Ash,many", "Ash,1,2"])
def test_landing_fails_on_malformed_row_in_large_file(session, tmp_path, line):
    # The malformed rows are synthetic.
    deliver(tmp_path / "city_risk.csv", CITY_HEADER, *CITY_LINES, line)
    with pytest.raises(StepFailedError, match="landing city_risk"):
        land(session, tmp_path)


def test_splitting_preserves_values(session, tmp_path):
    chars = ["", *" ,\"\\'#\t\0;aé\x85\N{LINE SEPARATOR}\N{GRINNING FACE}"]
    texts = [None, *(first + second for first in chars for second in chars)]
    values = [(text, text, text, text, None, None) for text in texts]
    readings = session.createDataFrame(values, schemas.READINGS)
    csv_files.write_csv(readings, str(tmp_path), single_file=True)
    result = csv_files.read_csv_dataset(
        session, str(tmp_path), "trucks_mg", multiline=True
    )
    assert_same_rows(rows(result), values)
    assert result.groupBy(F.spark_partition_id()).count().count() > 1


def test_ping_order_is_preserved_across_split_and_unsplit_files(session, tmp_path):
    files = {"a.csv": ("Ash", 200), "b.csv": ('"A\nsh"', 200), "c.csv": ("Ash", 2)}
    files["d.csv"] = files["a.csv"]
    for index, (name, (city, row_count)) in enumerate(files.items()):
        lines = (
            f"T1,D1,normal,1,1,{city},North,{1000 * index + n},0,0"
            for n in range(row_count)
        )
        deliver(tmp_path / "geolocation" / name, PING_HEADER, *lines)
    seqs, positions = zip(
        *sorted(rows(land(session, tmp_path, "geolocation"), "seq", "velocity"))
    )
    assert len(seqs) == len(set(seqs)) == 602
    assert list(positions) == sorted(positions)


def register_city_risk_table(
    session: SparkSession, database: str, source: Path
) -> DataFrame:
    ingest.register_external_tables(
        session, database, str(source), ["city_risk"], multiline=True
    )
    return catalog.read_table(session, database, "city_risk")


def test_external_table_splits_large_file_across_tasks(session, database, tmp_path):
    deliver(tmp_path / "city_risk" / "large.csv", CITY_HEADER, *CITY_LINES)
    deliver(tmp_path / "city_risk" / "small.csv", CITY_HEADER, ",", ",")
    table = register_city_risk_table(session, database, tmp_path)
    assert_same_rows(rows(table), [*CITIES, (None, None), (None, None)])
    counts = column(table.groupBy(F.spark_partition_id()).count(), "count")
    assert sum(counts) == len(CITIES) + 2 and max(counts) <= CITIES_PER_SPLIT


def test_count_on_split_table_validates_every_header(session, database, tmp_path):
    deliver(tmp_path / "city_risk" / "large.csv", CITY_HEADER, *CITY_LINES)
    deliver(tmp_path / "city_risk" / "swapped.csv", "risky_event_count,city", "1,Ash")
    with pytest.raises(Exception, match="header"):
        register_city_risk_table(session, database, tmp_path).count()


def test_split_table_rejects_new_multiline_values_until_reregistered(
    session, database, tmp_path
):
    deliver(tmp_path / "city_risk" / "large.csv", CITY_HEADER, *CITY_LINES)
    register_city_risk_table(session, database, tmp_path)
    deliver(tmp_path / "city_risk" / "later.csv", CITY_HEADER, '"Cedar\nFalls",1')
    session.catalog.refreshTable(catalog.qualify_table_name(database, "city_risk"))
    with pytest.raises(Exception, match="MALFORMED"):
        catalog.read_table(session, database, "city_risk").count()
    assert_same_rows(
        rows(register_city_risk_table(session, database, tmp_path)),
        [*CITIES, ("Cedar\nFalls", 1)],
    )


def test_table_of_small_files_accepts_new_multiline_values(session, database, tmp_path):
    deliver(tmp_path / "city_risk" / "small.csv", CITY_HEADER, "Ash,2")
    register_city_risk_table(session, database, tmp_path)
    deliver(tmp_path / "city_risk" / "later.csv", CITY_HEADER, '"Cedar\nFalls",1')
    session.catalog.refreshTable(catalog.qualify_table_name(database, "city_risk"))
    table = catalog.read_table(session, database, "city_risk")
    assert_same_rows(rows(table), [("Ash", 2), ("Cedar\nFalls", 1)])
