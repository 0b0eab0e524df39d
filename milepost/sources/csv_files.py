"""Lossless reading and writing of CSV files with a header row and RFC 4180 quoting.

An unquoted empty field is null, and a quoted empty field is an empty string.

Readers take ``multiline``. Set it only when quoted values contain line breaks: Spark then reads
each file in one task instead of splitting it, so write such data with ``rows_per_file``. It is
safe to enable for source datasets when unsure: an extra pass detects splittable large files.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from milepost.core.frames import union_all
from milepost.core.joins import broadcast_if_small
from milepost.errors import SchemaMismatchError
from milepost.sources import schemas

_DIALECT_OPTIONS = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timeZone": "UTC",
}
_STRICT_READ_OPTIONS = {
    "enforceSchema": "false",
    "mode": "FAILFAST",
    # The default (an empty string) would also convert quoted empty strings to null.
    "nullValue": "__unquoted_empty_field__",
}
_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

# Disable column pruning so that even a count validates headers and field counts, as with multiline.
_SINGLE_LINE_OPTIONS = (
    _DIALECT_OPTIONS
    | _STRICT_READ_OPTIONS
    | {"multiLine": "false", "columnPruning": "false"}
)
# Matches a single-line field: quoted, unquoted or empty.
_FIELD_PATTERN = '(?:"(?:[^"]++|"")*+"|[^",][^,]*+|)'
_UNSPLITTABLE_SUFFIX = r"\.(deflate|gz|lz4|snappy|zstd?)$"

# Source schemas accepted in place of a dataset's declared schema.
_ALTERNATE_SCHEMAS = {
    "geolocation": schemas.PING_CSV_SCHEMA,
    "trucks_mg": schemas.READING_CSV_SCHEMA,
    "driver_mpg": schemas.DRIVER_AVG_MPG,
}

# monotonically_increasing_id stores the row number within a task in its lower 33 bits.
_ROWS_PER_TASK = 1 << 33
_SPLITS = 1 << 30


def get_read_options(multiline: bool = False) -> dict[str, str]:
    """Return reader options that fail on a bad header or malformed row instead of reading nulls."""
    return _DIALECT_OPTIONS | _STRICT_READ_OPTIONS | {"multiLine": str(multiline)}


def get_table_options(
    spark: SparkSession, path: str, schema: StructType, multiline: bool = False
) -> dict[str, str]:
    """Return reader options for a table over the files currently at ``path``.

    A table uses the same options for all of its files. With ``multiline``, large files are
    therefore split only if every line of every file is a complete row.
    """
    if not multiline or _read_large_file_lines(spark, path).isEmpty():
        return get_read_options(multiline)
    partial_rows = spark.read.text(path).filter(~_is_complete_row(schema))
    return (
        dict(_SINGLE_LINE_OPTIONS)
        if partial_rows.isEmpty()
        else get_read_options(multiline)
    )


def read_csv_with_schema(
    spark: SparkSession, path: str, schema: StructType | str, multiline: bool = False
) -> DataFrame:
    """Read CSV files with an explicit schema, validating each file's header against it."""
    return spark.read.options(**get_read_options(multiline)).schema(schema).csv(path)


def read_csv_inferred(
    spark: SparkSession, path: str, multiline: bool = False
) -> DataFrame:
    """Read CSV files, taking column names from the header and inferring types in an extra pass."""
    return spark.read.options(**get_read_options(multiline), inferSchema="true").csv(
        path
    )


def write_csv(
    df: DataFrame,
    path: str,
    columns: Sequence[str] | None = None,
    single_file: bool = False,
    rows_per_file: int | None = None,
) -> None:
    """Overwrite ``path`` with a CSV export. Part files, sorted by name, preserve the row order.

    ``single_file`` sends every row through one task, so use it only for small results.
    With ``rows_per_file``, a task starts a new file, with its own header, after that many rows.
    """
    if single_file and rows_per_file:
        raise ValueError("single_file and rows_per_file exclude each other")
    output_df = df.select(*columns) if columns else df
    writer = (output_df.coalesce(1) if single_file else output_df).write.mode(
        "overwrite"
    )
    if rows_per_file:
        writer = writer.option("maxRecordsPerFile", rows_per_file)
    writer.options(**_DIALECT_OPTIONS, timestampFormat=_TIMESTAMP_FORMAT).csv(path)


def detect_source_schema(spark: SparkSession, path: str, dataset: str) -> StructType:
    """Return the dataset's accepted schema that matches the header of the files at ``path``."""
    header = [
        name.lower()
        for name in spark.read.options(**_DIALECT_OPTIONS).csv(path).columns
    ]
    candidate_schemas = [schemas.DATASETS[dataset]]
    if dataset in _ALTERNATE_SCHEMAS:
        candidate_schemas.append(_ALTERNATE_SCHEMAS[dataset])
    if dataset == "trucks" and (months := schemas.parse_month_columns(header)):
        candidate_schemas.append(schemas.build_roster_schema(months))
    for schema in candidate_schemas:
        if schema.names == header:
            return schema
    raise SchemaMismatchError(
        f"{path} has the header {header}, which does not fit {dataset}"
    )


def read_csv_dataset(
    spark: SparkSession, path: str, dataset: str, multiline: bool = False
) -> DataFrame:
    """Read a dataset in any accepted source schema and conform it to its declared schema.

    With ``multiline``, a file larger than an input split is still split across tasks if each of
    its lines is a complete row.
    """
    schema = detect_source_schema(spark, path, dataset)
    source_df = read_csv_with_schema(spark, path, schema, multiline)
    splittable_files = _find_splittable_files(spark, path, schema) if multiline else []
    if not splittable_files:
        return conform_to_schema(source_df, dataset)
    single_line_df = spark.read.options(**_SINGLE_LINE_OPTIONS).schema(schema).csv(path)
    is_splittable = F.col("_metadata.file_path").isin(splittable_files)
    scans = single_line_df.filter(is_splittable), source_df.filter(~is_splittable)
    return union_all(conform_to_schema(scan, dataset) for scan in scans)


def _find_splittable_files(
    spark: SparkSession, path: str, schema: StructType
) -> list[str]:
    """Return the paths of the large files in which every line is a complete row."""
    by_file = _read_large_file_lines(spark, path).groupBy("_metadata.file_path")
    files = by_file.agg(F.bool_and(_is_complete_row(schema)).alias("whole")).filter(
        "whole"
    )
    return [file for file, _ in files.collect()]


def _read_large_file_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the lines of files larger than one input split, without opening any other file."""
    split_bytes = spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    size = F.col("_metadata.file_size")
    name = F.col("_metadata.file_name")
    return spark.read.text(path).filter(
        (size > split_bytes) & ~name.rlike(_UNSPLITTABLE_SUFFIX)
    )


def _is_complete_row(schema: StructType) -> Column:
    """Check whether a line is empty, or has every field of the schema and no unclosed quote.

    Rows starting with a byte order mark are excluded, since single-line mode would strip it.
    """
    line = F.col("value")
    has_all_fields = line.rlike(
        rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{len(schema) - 1}}}\z"
    )
    return (line == "") | (has_all_fields & ~line.startswith("\N{BYTE ORDER MARK}"))


def conform_to_schema(scan: DataFrame, dataset: str) -> DataFrame:
    """Convert a file scan from the dataset's alternate schema to its declared schema.

    Pings are numbered in file order, and other missing columns are filled with nulls. A DataFrame
    with any other schema is returned unchanged.
    """
    alternate_schema = _ALTERNATE_SCHEMAS.get(dataset)
    if alternate_schema is None or scan.columns != alternate_schema.names:
        return scan
    if dataset == "geolocation":
        scan = with_file_order(scan, "seq")
    scan = scan.withColumnRenamed("date", "reading_date")
    target_schema = schemas.DATASETS[dataset]
    missing_fields = [
        field for field in target_schema if field.name not in scan.columns
    ]
    null_columns = {
        field.name: F.lit(None).cast(field.dataType) for field in missing_fields
    }
    return scan.withColumns(null_columns).select(*target_schema.names)


def with_file_order(scan: DataFrame, output_column: str) -> DataFrame:
    """Add a non-consecutive sequence number, ordered by file name and then position in the file.

    Files are ranked from the file listing. Each gets an equal range of numbers, divided among its
    input splits by start offset, so the rows are read once and need no shuffle.
    """
    paths = sorted(scan.inputFiles())
    ranks = pa.table(
        {"_path": pa.array(paths, pa.string()), "_file": np.arange(len(paths))}
    )
    files = scan.sparkSession.createDataFrame(ranks).withColumn(
        "_path", _strip_scheme("_path")
    )

    slots_per_file = _SPLITS // max(len(paths), 1)
    metadata = F.col("_metadata")
    stride = F.ceil((metadata["file_size"] + 1) / slots_per_file)
    is_last = (
        metadata["file_block_start"] + metadata["file_block_length"]
        >= metadata["file_size"]
    )
    has_unique_slot = is_last | (metadata["file_block_length"] >= stride)
    rows = scan.select(
        "*",
        _strip_scheme(metadata["file_path"]).alias("_path"),
        F.when(has_unique_slot, F.floor(metadata["file_block_start"] / stride)).alias(
            "_place"
        ),
        (F.monotonically_increasing_id() % _ROWS_PER_TASK).alias("_row"),
    )
    seq = (F.col("_file") * slots_per_file + F.col("_place")) * _ROWS_PER_TASK + F.col(
        "_row"
    )
    error = F.raise_error(F.concat(F.lit("cannot number the rows of "), "_path"))
    ranked = rows.join(broadcast_if_small(files), "_path", "left")
    return ranked.select(*scan.columns, F.coalesce(seq, error).alias(output_column))


def _strip_scheme(path: Column | str) -> Column:
    """Strip the URI scheme, since Spark reports the same path with ``file:/`` or ``file:///``."""
    return F.regexp_replace(path, "^[^/]*:/+", "")
