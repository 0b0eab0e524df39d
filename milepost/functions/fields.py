"""Field parsing for depot uploads. Fields are comma-separated, unquoted, and null when empty."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, IntegerType

# Allow at most nine digits to avoid 32-bit integer overflow.
_NUMBER_FORMATS = {
    IntegerType(): r"\A(-?[0-9]{1,9})?\z",
    DoubleType(): r"\A(-?[0-9]{1,9}(\.[0-9]+)?)?\z",
}


def strip_carriage_return(line: Column) -> Column:
    """A line less the one carriage return that a Windows line ending leaves behind."""
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)


def normalise_header(line: Column) -> Column:
    """Strip a header's byte order mark and line ending, and lowercase its ASCII letters."""
    stripped = F.regexp_replace(strip_carriage_return(line), r"\A\x{FEFF}", "")
    return F.translate(stripped, string.ascii_uppercase, string.ascii_lowercase)


def is_well_formed(field: Column, data_type: DataType) -> Column:
    """Return whether a field is empty or matches its type's format. Strings are always valid."""
    pattern = _NUMBER_FORMATS.get(data_type)
    return field.rlike(pattern) if pattern else F.lit(True)


def cast_field(field: Column, data_type: DataType) -> Column:
    """Cast a well-formed field to ``data_type``, treating empty strings as null."""
    return F.when(field != "", field).try_cast(data_type)
