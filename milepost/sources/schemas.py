"""Declared schemas for all datasets, and the naming convention for the roster's month columns."""

import re
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MONTH_NAMES = (
    "jan",
    "feb",
    "mar",
    "apr",
    "may",
    "jun",
    "jul",
    "aug",
    "sep",
    "oct",
    "nov",
    "dec",
)
MONTH_CODE_PATTERN = f"(?:{'|'.join(MONTH_NAMES)})[0-9]{{2}}"
CENTURY = 2000
ROSTER_ID_COLUMNS = ("driverid", "truckid", "model")

_TEXT = StringType()
_INT = IntegerType()
_LONG = LongType()
_DOUBLE = DoubleType()


@dataclass(frozen=True, order=True)
class Month:
    """A month of the roster, which holds it in two columns such as ``jan09_miles, jan09_gas``."""

    year: int
    month: int

    @classmethod
    def from_code(cls, code: str) -> "Month":
        """Parse a month code such as ``jan09``."""
        return cls(CENTURY + int(code[3:]), MONTH_NAMES.index(code[:3]) + 1)

    @property
    def code(self) -> str:
        """The month code used in column names, such as ``jan09``."""
        return f"{MONTH_NAMES[self.month - 1]}{self.year - CENTURY:02}"

    @property
    def label(self) -> str:
        """The month label used in results, such as ``2009-01``."""
        return f"{self.year}-{self.month:02}"

    @property
    def quarter(self) -> int:
        """The calendar quarter, from 1 to 4."""
        return (self.month + 2) // 3

    @property
    def index(self) -> int:
        """A sequential index that increases by one each calendar month."""
        return self.year * 12 + self.month - 1

    @property
    def miles(self) -> str:
        """The name of the month's miles column."""
        return f"{self.code}_miles"

    @property
    def gas(self) -> str:
        """The name of the month's gas column."""
        return f"{self.code}_gas"


def parse_month_columns(columns: Iterable[str]) -> list[Month]:
    """Return the months that have both a miles and a gas column, in column order."""
    names = [column.lower() for column in columns]
    matches = (re.fullmatch(f"({MONTH_CODE_PATTERN})_miles", name) for name in names)
    months = (Month.from_code(match[1]) for match in matches if match)
    return [month for month in months if month.gas in names]


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def build_roster_schema(months: Iterable[Month]) -> StructType:
    """Build the roster schema for the given months."""
    month_columns = {
        column: _INT for month in months for column in (month.miles, month.gas)
    }
    return _build_schema(**dict.fromkeys(ROSTER_ID_COLUMNS, _TEXT), **month_columns)


# The standard roster runs from June 2013 back to January 2009.
TRUCKS = build_roster_schema(
    Month(index // 12, index % 12 + 1)
    for index in range(Month(2013, 6).index, Month(2008, 12).index, -1)
)

# Columns sent by the devices. The geolocation log adds an arrival sequence number and a timestamp.
PING_CSV_SCHEMA = _build_schema(
    truckid=_TEXT,
    driverid=_TEXT,
    event=_TEXT,
    latitude=_DOUBLE,
    longitude=_DOUBLE,
    city=_TEXT,
    state=_TEXT,
    velocity=_INT,
    event_ind=_INT,
    idling_ind=_INT,
)
GEOLOCATION = StructType(
    [StructField("seq", _LONG), *PING_CSV_SCHEMA, StructField("ts", TimestampType())]
)

# In source files, reading_date is named "date". It stays a string until the readings are validated.
READING_CSV_SCHEMA = _build_schema(
    driverid=_TEXT, truckid=_TEXT, model=_TEXT, date=_TEXT, miles=_INT, gas=_INT
)
READINGS = _build_schema(
    driverid=_TEXT, truckid=_TEXT, model=_TEXT, reading_date=_TEXT, miles=_INT, gas=_INT
)

DRIVER_MPG = _build_schema(
    driverid=_TEXT,
    truckid=_TEXT,
    model=_TEXT,
    total_miles=_LONG,
    total_gas=_LONG,
    avg_mpg=_DOUBLE,
)
DRIVER_AVG_MPG = _build_schema(driverid=_TEXT, avg_mpg=_DOUBLE)

RAW_DATASETS = {"trucks": TRUCKS, "geolocation": GEOLOCATION, "trucks_mg": READINGS}
SUMMARY_DATASETS = {
    "driver_risk": _build_schema(driverid=_TEXT, risky_event_count=_LONG),
    "driver_mpg": DRIVER_MPG,
    "model_risk": _build_schema(model=_TEXT, risky_event_count=_LONG),
    "city_risk": _build_schema(city=_TEXT, risky_event_count=_LONG),
    "event_type_counts": _build_schema(event=_TEXT, risky_event_count=_LONG),
}
UPLOAD_DATASETS = {
    "uploads": _build_schema(
        upload_id=_LONG, dataset=_TEXT, file_name=_TEXT, received_at=TimestampType()
    ),
    "upload_lines": _build_schema(upload_id=_LONG, line_no=_LONG, line_text=_TEXT),
}
FLEET_DATASETS = RAW_DATASETS | SUMMARY_DATASETS
DATASETS = FLEET_DATASETS | UPLOAD_DATASETS
