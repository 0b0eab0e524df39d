"""Validation and parsing of depot file uploads, stored as a table of raw lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegerType, StringType

from milepost.core.frames import with_column_evaluated_once
from milepost.core.joins import join_lookup
from milepost.functions.fields import (
    is_well_formed,
    normalise_header,
    cast_field,
    strip_carriage_return,
)
from milepost.functions.numeric import is_true
from milepost.functions.status import OK, first_matching_label
from milepost.sources import schemas

_FIXED_SCHEMAS = {
    "geolocation": schemas.PING_CSV_SCHEMA,
    "trucks_mg": schemas.READING_CSV_SCHEMA,
}
_ACCEPTED = "accepted"


def upload_check(uploads: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the data line count and validation status of each upload.

    The status is ``replaced`` (superseded by a newer upload of the same name), ``empty``,
    ``bad_header`` or ``accepted``.
    """
    validated = _validate_uploads(uploads, lines)
    return validated.select("upload_id", "dataset", "file_name", "data_lines", "status")


def parse_uploads(uploads: DataFrame, lines: DataFrame, dataset: str) -> DataFrame:
    """Parse and validate each data line of the accepted ``geolocation`` or ``trucks_mg`` files.

    The status is ``blank``, ``field_count`` (wrong number of fields), ``bad_number`` or ``ok``.
    Typed columns are populated only for ``ok`` lines, and raw ``line_text`` only for rejected ones.
    """
    schema = _FIXED_SCHEMAS[dataset]
    fields = F.col("fields")
    type_checks = (
        is_well_formed(F.get(fields, i), field.dataType)
        for i, field in enumerate(schema)
    )
    status = first_matching_label(
        blank=fields == F.array(F.lit("")),
        field_count=F.size(fields) != len(schema),
        bad_number=F.array_contains(F.array(*type_checks), False),
    )
    is_ok = F.col("status") == OK
    typed_cols = (
        F.when(is_ok, _parse_field(i, field.dataType)).alias(field.name)
        for i, field in enumerate(schema)
    )
    rejected_text = F.when(~is_ok, F.col("line_text")).alias("line_text")
    return (
        _split_accepted_lines(uploads, lines, dataset)
        .withColumn("status", status)
        .select("upload_id", "line_no", "status", *typed_cols, rejected_text)
    )


def unpivot_uploaded_months(uploads: DataFrame, lines: DataFrame) -> DataFrame:
    """Unpivot each well-formed line of the accepted roster files to one row per header month."""
    fields = F.col("fields")
    id_cols = schemas.ROSTER_ID_COLUMNS
    usage_fields = F.slice(fields, len(id_cols) + 1, F.size(fields))
    is_complete = F.size(fields) == len(id_cols) + 2 * F.size("months")
    is_numeric = F.forall(
        usage_fields, lambda field: is_well_formed(field, IntegerType())
    )
    header_months = F.transform(
        _extract_month_codes(F.col("header")), _format_month_label
    ).alias("months")
    months_if_valid = F.when(is_complete & is_numeric, F.col("months"))
    miles_index = len(id_cols) + 2 * F.col("at")
    return (
        _split_accepted_lines(uploads, lines, "trucks", header_months)
        .select("*", F.posexplode(months_if_valid).alias("at", "year_month"))
        .select(
            "upload_id",
            "line_no",
            *(
                _parse_field(i, StringType()).alias(name)
                for i, name in enumerate(id_cols)
            ),
            "year_month",
            _parse_field(miles_index, IntegerType()).alias("miles"),
            _parse_field(miles_index + 1, IntegerType()).alias("gas"),
        )
    )


def _parse_field(index: Column | int, data_type: DataType) -> Column:
    return cast_field(F.get("fields", index), data_type)


def _extract_month_codes(header: Column) -> Column:
    return F.regexp_extract_all(
        header, F.lit(f",({schemas.MONTH_CODE_PATTERN})_miles"), 1
    )


def _format_month_label(code: Column) -> Column:
    year = F.substring(code, 4, 2).cast("int") + schemas.CENTURY
    month = F.array_position(F.lit(list(schemas.MONTH_NAMES)), F.substring(code, 1, 3))
    return F.format_string("%d-%02d", year, month)


def _expected_header(dataset: Column, header: Column) -> Column:
    """Return the dataset's expected header. For rosters, it depends on the months in ``header``."""
    months = F.array_distinct(_extract_month_codes(header))
    column_pairs = F.transform(
        months, lambda code: F.format_string("%s_miles,%s_gas", code, code)
    )
    roster_header = F.concat_ws(
        ",", F.lit(",".join(schemas.ROSTER_ID_COLUMNS)), column_pairs
    )
    expected = F.when((dataset == "trucks") & (F.size(months) > 0), roster_header)
    for name, schema in _FIXED_SCHEMAS.items():
        expected = expected.when(dataset == name, ",".join(schema.names))
    return expected


def _drop_header_lines(lines: DataFrame) -> DataFrame:
    return lines.filter(F.col("line_no") > 1)


def _validate_uploads(uploads: DataFrame, lines: DataFrame) -> DataFrame:
    line_counts = (
        _drop_header_lines(lines)
        .groupBy("upload_id")
        .agg(F.count("*").alias("data_lines"))
    )
    headers = lines.filter(F.col("line_no") == 1).select(
        "upload_id", normalise_header(F.col("line_text")).alias("header")
    )
    latest_uploads = uploads.groupBy("dataset", "file_name").agg(
        F.max("upload_id").alias("upload_id")
    )
    header = F.col("header")
    status = first_matching_label(
        replaced=F.col("newest").isNull(),
        empty=header.isNull(),
        bad_header=~is_true(header == _expected_header(F.col("dataset"), header)),
        otherwise=_ACCEPTED,
    )
    return (
        uploads.join(
            latest_uploads.select("upload_id", F.lit(True).alias("newest")),
            "upload_id",
            "left",
        )
        .join(headers, "upload_id", "left")
        .join(line_counts, "upload_id", "left")
        .fillna(0, "data_lines")
        .withColumn("status", status)
    )


def _split_accepted_lines(
    uploads: DataFrame, lines: DataFrame, dataset: str, *file_cols: Column
) -> DataFrame:
    """Split the data lines of a dataset's accepted files into a ``fields`` array.

    All other files stay in the lookup so that skew handling also covers large rejected files.
    """
    should_load = (F.col("dataset") == dataset) & (F.col("status") == _ACCEPTED)
    files = _validate_uploads(uploads, lines)
    files = files.select(
        "upload_id", "data_lines", should_load.alias("wanted"), *file_cols
    )
    data_lines = join_lookup(
        _drop_header_lines(lines),
        files,
        "upload_id",
        weight="data_lines",
        spread_by="line_no",
    )
    fields = F.split(strip_carriage_return(F.col("line_text")), ",")
    return with_column_evaluated_once(data_lines.filter("wanted"), "fields", fields)
