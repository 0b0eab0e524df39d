"""Read WARC files, reassembling segmented records across files and in any order."""

import gzip
import io
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.llm.batches import flat_map_rows
from milepost.llm.web import warc_format
from milepost.llm.web.warc_format import MalformedRecordError, parse_non_negative_int

OK = "ok"
MISSING_SEGMENT = "missing segment"
WRONG_LENGTH = "wrong total length"
BAD_FRAMING = "bad framing"
WRONG_DIGEST = "wrong digest"
UNREADABLE = "unreadable"

_RECORD_SCHEMA = """record_id string, record_type string, url string, refers_to string, status string,
    payload binary, payload_bytes long, payload_digest string, file string"""
_SEGMENT_SCHEMA = """origin string, number long, total_length long, block binary, file string,
    fields array<struct<name: string, value: string>>"""


def read_warc(
    spark: SparkSession, folder: str, max_loaded_bytes: int = 64 << 20
) -> DataFrame:
    """Read the ``.warc`` and ``.warc.gz`` files in a folder as one row per logical record.

    The columns are ``record_id``, ``record_type``, ``url``, ``refers_to``, ``status``, ``payload``,
    ``payload_bytes``, ``payload_digest`` (SHA-1 in base32) and ``file``. The payload is the
    dechunked HTTP body, or the whole block for non-HTTP records. A revisit record has no payload,
    but reports the length and digest of the payload it refers to.

    Corrupt data is reported in ``status`` and never raises. A record with missing or inconsistent
    segments or chunks has a null payload. A truncated file yields its readable records and one
    ``unreadable`` row. Duplicate records each yield a row, but continuations are deduplicated.

    Only segmented records are shuffled. Spark loads files of up to ``max_loaded_bytes`` into
    memory; larger files are streamed from any filesystem that Arrow supports.
    """
    all_files = spark.read.format("binaryFile").load(
        folder, pathGlobFilter="*.{warc,warc.gz}"
    )
    is_small = F.col("length") <= max_loaded_bytes
    files = all_files.filter(is_small).select("path", "content")
    files = files.unionByName(
        all_files.filter(~is_small).select("path"), allowMissingColumns=True
    )
    reassembled = _reassemble_segments(flat_map_rows(files, _segments, _SEGMENT_SCHEMA))
    unsegmented = flat_map_rows(files, _whole_records, _RECORD_SCHEMA)
    return unsegmented.union(
        flat_map_rows(reassembled, _reassembled_record, _RECORD_SCHEMA)
    )


def _reassemble_segments(segments: DataFrame) -> DataFrame:
    """Group segments by record, sort and validate them, and concatenate their blocks.

    Segments are deduplicated, so each group holds only one record's data and fits in a row.
    """
    parts = F.col("parts")
    total_length = F.element_at("parts", -1)["total_length"]
    is_contiguous = parts["number"] == F.sequence(F.lit(1), F.size(parts).cast("long"))
    length = F.aggregate(
        parts["block"], F.lit(0).cast("long"), lambda acc, x: acc + F.length(x)
    )
    status = (
        F.when(~is_contiguous | total_length.isNull(), MISSING_SEGMENT)
        .when(length != total_length, WRONG_LENGTH)
        .otherwise(OK)
    )
    return (
        segments.groupBy("origin")
        .agg(
            F.sort_array(
                F.collect_set(F.struct("number", "total_length", "block"))
            ).alias("parts"),
            F.min(F.struct("number", "file", "fields")).alias("first"),
            F.greatest(F.count_if(F.col("number") == 1), F.lit(1))
            .cast("int")
            .alias("copies"),
        )
        .select(
            "first.fields",
            _concat_blocks(parts["block"]).alias("block"),
            status.alias("status"),
            F.explode(F.array_repeat("first.file", "copies")).alias("file"),
        )
    )


def _concat_blocks(blocks: Column) -> Column:
    """Concatenate binary blocks. ``array_join`` needs strings, but the casts preserve the bytes."""
    return F.array_join(blocks.cast("array<string>"), "").cast("binary")


def _whole_records(path: str, content: bytes | None) -> Iterator[dict]:
    for fields, block in _scan_records(path, content):
        if fields is None:
            yield {"status": UNREADABLE, "file": path}
        elif "warc-segment-number" not in fields:
            yield _build_record(fields, block, OK, path)


def _segments(path: str, content: bytes | None) -> Iterator[dict]:
    for fields, block in _scan_records(path, content):
        if fields is not None and "warc-segment-number" in fields:
            yield {
                "origin": _get_origin_id(fields) or path,
                "number": parse_non_negative_int(fields["warc-segment-number"]) or 0,
                "total_length": parse_non_negative_int(
                    fields.get("warc-segment-total-length")
                ),
                "block": block,
                "file": path,
                "fields": list(fields.items()),
            }


def _reassembled_record(
    fields: list[dict], block: bytes, status: str, path: str
) -> Iterator[dict]:
    yield _build_record(
        {field["name"]: field["value"] for field in fields}, block, status, path
    )


def _scan_records(
    path: str, content: bytes | None
) -> Iterator[tuple[dict[str, str] | None, bytes]]:
    """Yield each record's fields and block. On corrupt input, yield None as the fields and stop."""
    with io.BufferedReader(
        _open_stream(path) if content is None else io.BytesIO(content)
    ) as stream:
        is_gzipped = stream.peek().startswith(warc_format.GZIP_MAGIC)
        try:
            yield from warc_format.parse_records(
                gzip.open(stream) if is_gzipped else stream
            )
        except (MalformedRecordError, EOFError, gzip.BadGzipFile, zlib.error):
            yield None, b""


def _open_stream(path: str) -> pa.NativeFile:
    fs, fs_path = FileSystem.from_uri(quote(path, safe=":/@"))
    return fs.open_input_stream(fs_path, compression=None)


def _get_origin_id(fields: dict[str, str]) -> str | None:
    return fields.get("warc-segment-origin-id") or fields.get("warc-record-id")


def _build_record(fields: dict[str, str], block: bytes, status: str, path: str) -> dict:
    record = {
        "record_id": _get_origin_id(fields),
        "record_type": fields.get("warc-type"),
        "url": fields.get("warc-target-uri"),
        "refers_to": fields.get("warc-refers-to"),
        "status": status,
        "file": path,
    }
    if status != OK:
        return record
    try:
        return record | _parse_payload(fields, block)
    except MalformedRecordError:
        return record | {"status": BAD_FRAMING}


def _parse_payload(fields: dict[str, str], block: bytes) -> dict:
    headers, body = {}, block
    if block and fields.get("content-type", "").startswith("application/http"):
        headers, body = warc_format.split_message(block)
    algorithm, _, expected_digest = (
        fields.get("warc-payload-digest", "").upper().partition(":")
    )
    expected_digest = (
        expected_digest if algorithm == "SHA1" and len(expected_digest) == 32 else None
    )
    if fields.get("warc-type") == "revisit":
        length = parse_non_negative_int(headers.get("content-length"))
        return {"payload_bytes": length, "payload_digest": expected_digest}

    payload = warc_format.decode_transfer(headers, body)
    digest = warc_format.sha1_base32(payload)
    return {
        "payload": payload,
        "payload_bytes": len(payload),
        "payload_digest": digest,
        "status": OK if expected_digest in (None, digest) else WRONG_DIGEST,
    }
