"""Write pages to WARC files, deduplicating payloads."""

import base64
import gzip
import re
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.core import storage
from milepost.core.joins import join_lookup
from milepost.llm.batches import flat_map_rows
from milepost.llm.columns import text_or_empty
from milepost.llm.web import warc_format

_UNSAFE_FIELD_CHARS = re.compile(r"[\s\x00-\x1f]")


def write_warc(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    segment_bytes: int = 16 << 10,
    chunk_bytes: int = 4 << 10,
    file_bytes: int = 64 << 20,
    captured_at: datetime | None = None,
) -> None:
    """Write a WARC record for each row of ``page_id``, ``url`` and ``html`` to a new folder.

    The payload is the UTF-8 encoded HTML, or empty for null. Payloads of at least
    ``min_revisit_bytes`` are deduplicated: the page with the largest id, then URL, becomes the
    response record and the rest become revisit records. Nulls sort lowest, and exact duplicate rows
    produce identical records. Whitespace in a URL is percent-encoded, and a null URL is omitted.
    Other columns are not archived.

    Payloads over ``chunk_bytes`` use chunked encoding. Blocks over ``segment_bytes`` are split into
    continuation records, so that no file holds more than ``file_bytes`` of block data. Each record
    is a gzip member. Spark commits the files, so failed or retried tasks are safe.
    """
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def format_records(
        record_id: str,
        url: str | None,
        digest: bytes,
        size: int,
        original: str | None,
        payload: bytes | None,
    ) -> Iterator[dict]:
        fields = {
            "WARC-Type": "revisit" if original else "response",
            "WARC-Record-ID": record_id,
            "WARC-Date": date,
            "WARC-Target-URI": url
            and _UNSAFE_FIELD_CHARS.sub(lambda match: quote(match[0]), url),
            "WARC-Payload-Digest": f"sha1:{base64.b32encode(digest).decode()}",
            "WARC-Refers-To": original,
            "WARC-Profile": warc_format.IDENTICAL_PAYLOAD if original else None,
            "Content-Type": warc_format.HTTP_RESPONSE,
        }
        if original:
            block = warc_format.format_response_head(size)
        else:
            block = warc_format.format_response(payload, chunk_bytes)
        for record in warc_format.format_segments(fields, block, segment_bytes):
            yield {"value": _encode_gzip_member(record)}

    (
        flat_map_rows(
            _build_captures(pages, min_revisit_bytes), format_records, "value binary"
        )
        .select(F.col("value").cast("string"))
        .write.option("maxRecordsPerFile", max(file_bytes // segment_bytes, 1))
        .text(folder, compression="none", lineSep="\0")
    )
    _rename_part_files(pages.sparkSession, folder)


def extract_page_id(record_id: Column | str) -> Column:
    """Extract the page id from a record id written by ``write_warc``, or return null."""
    return F.regexp_extract(record_id, r"^<urn:page:(-?\d+):", 1).try_cast("long")


def _build_captures(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return each page with its record id and either its payload or the original record's id."""
    payload = text_or_empty("html").cast("binary")
    hashed_pages = pages.select(
        F.struct("page_id", F.make_valid_utf8("url").alias("url")).alias("page"),
        F.unhex(F.sha1(payload)).alias("digest"),
        F.length(payload).alias("size"),
        payload.alias("payload"),
    )
    duplicates = (
        hashed_pages.filter(F.col("size") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.max("page").alias("original"), F.count("*").alias("copies"))
        .filter(F.col("copies") > 1)
    )

    def build_record_id(page: Column) -> Column:
        record_hash = F.md5(F.concat(F.hex("digest"), F.to_json(page)))
        return F.format_string("<urn:page:%s:%s>", page["page_id"], record_hash)

    is_revisit = F.col("original") > F.col("page")
    return join_lookup(
        hashed_pages, duplicates, "digest", weight="copies", spread_by="page"
    ).select(
        build_record_id(F.col("page")).alias("record_id"),
        "page.url",
        "digest",
        "size",
        F.when(is_revisit, build_record_id(F.col("original"))).alias("original"),
        F.when(is_revisit, None).otherwise(F.col("payload")).alias("payload"),
    )


def _encode_gzip_member(record: bytes) -> bytes:
    """Gzip a record and drop the trailing zero byte, which the text writer adds as its separator.

    A gzip member ends with the high byte of its uncompressed size. If that byte is nonzero, an
    empty member is appended first.
    """
    member = gzip.compress(record, compresslevel=3, mtime=0)
    return (member if member[-1] == 0 else member + gzip.compress(b"", mtime=0))[:-1]


def _rename_part_files(spark: SparkSession, folder: str) -> None:
    for path in list(storage.glob(spark, storage.join(folder, "part-*.txt"))):
        storage.rename(spark, path, path.removesuffix(".txt") + ".warc.gz")
