"""Tests for the WARC reader and writer. Records are synthetic, and some are deliberately corrupt."""

import base64
import gzip
import hashlib

import pytest

from milepost.llm import queries
from milepost.llm.web import warc_reader
from milepost.llm.web.warc_reader import read_warc
from milepost.llm.web.warc_writer import extract_page_id, write_warc
from tests.compare import assert_same_rows, rows
from tests.llm.made_up import generate_text, sample
from tests.made_up_fleet import create_df

PAGES_SCHEMA = "page_id long, url string, html string, digest string"
CHUNKED_HEADERS = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: Chunked\r\n\r\n"
CHUNKED_RESPONSE = (
    CHUNKED_HEADERS
    + b"5;note=x\r\nHello\r\nA\r\n, archive!\r\n0\r\nExpires: never\r\n\r\n"
)


def record(block: bytes, **fields: object) -> bytes:
    headers = "".join(
        f"WARC-{name.replace('_', '-')}: {value}\r\n" for name, value in fields.items()
    )
    headers += f"Content-Type:\r\n application/http\r\ncontent-length: {len(block)}\r\n"
    return f"WARC/1.0\r\n{headers}\r\n".encode() + block + b"\r\n\r\n"


def segments(name: str, total: int = len(CHUNKED_RESPONSE)) -> list[bytes]:
    """Split the response into 12 WARC segments, with boundaries inside headers and chunk sizes."""
    first, *middle, last = (
        CHUNKED_RESPONSE[offset : offset + 9] for offset in range(0, 12 * 9, 9)
    )
    continuation_fields = {"Type": "continuation", "Segment_Origin_ID": name}
    return [
        record(first, Type="response", Record_ID=name, Segment_Number=1),
        *(
            record(block, **continuation_fields, Segment_Number=n)
            for n, block in enumerate(middle, 2)
        ),
        record(
            last, **continuation_fields, Segment_Number=12, Segment_Total_Length=total
        ),
    ]


def test_reassembles_out_of_order_segments_across_files(spark, tmp_path):
    complete, missing_middle, missing_first, missing_last = map(segments, "abde")
    wrong_length = segments("c", total=999)
    records = [
        *complete,
        complete[4],
        complete[4],
        *missing_middle[:5],
        *missing_middle[6:],
        *wrong_length,
        *missing_first[1:],
        *missing_last[:-1],
    ][::-1]
    (tmp_path / "one.warc").write_bytes(b"".join(records[::2]))
    (tmp_path / "two.warc.gz").write_bytes(b"".join(map(gzip.compress, records[1::2])))
    assert sorted(
        rows(read_warc(spark, str(tmp_path)), "record_id", "status", "payload")
    ) == [
        ("a", warc_reader.OK, b"Hello, archive!"),
        ("b", warc_reader.MISSING_SEGMENT, None),
        ("c", warc_reader.WRONG_LENGTH, None),
        ("d", warc_reader.MISSING_SEGMENT, None),
        ("e", warc_reader.MISSING_SEGMENT, None),
    ]


@pytest.mark.parametrize("max_loaded_bytes", [1 << 20, 0], ids=["loaded", "streamed"])
def test_reports_corrupt_records(spark, tmp_path, max_loaded_bytes):
    corrupt_records = [
        record(CHUNKED_HEADERS + b"FF\r\nshort\r\n0\r\n\r\n", Record_ID="a"),
        record(CHUNKED_RESPONSE, Record_ID="b", Payload_Digest="sha1:" + "A" * 32),
        record(CHUNKED_RESPONSE, Record_ID="c")[:-30],
    ]
    (tmp_path / "cut off.warc").write_bytes(b"".join(corrupt_records))
    compressed = gzip.compress(record(CHUNKED_RESPONSE, Record_ID="d"))
    (tmp_path / "packed.warc.gz").write_bytes(compressed + compressed[:40])
    actual = rows(
        read_warc(spark, str(tmp_path), max_loaded_bytes), "record_id", "status"
    )
    expected = [
        ("a", warc_reader.BAD_FRAMING),
        ("b", warc_reader.WRONG_DIGEST),
        ("d", warc_reader.OK),
    ]
    assert_same_rows(actual, expected + [(None, warc_reader.UNREADABLE)] * 2)


def test_edge_case_pages_round_trip_with_small_segments_chunks_and_files(
    strained_spark, tmp_path
):
    long_text = generate_text(3000, 1) + "😀"
    delimiter_text = "\r\n\r\nWARC/1.1\r\n0\r\n\r\n\0"
    input_rows = [
        (1, "http://a.example/x y\r\nz", long_text),
        (9, None, long_text),
        (9, None, long_text),
        (None, "u", long_text),
    ]
    input_rows += [(-3, "u", None), (4, "u", ""), (5, "ü", delimiter_text)]
    output_dir = str(tmp_path / "archives")
    pages_df = create_df(
        strained_spark, PAGES_SCHEMA, *((*row, "clash") for row in input_rows)
    )
    write_warc(
        pages_df, output_dir, segment_bytes=999, chunk_bytes=7, file_bytes=100_000
    )

    files = list((tmp_path / "archives").glob("*.warc.gz"))
    assert len(files) > 5
    assert all(
        gzip.decompress(file.read_bytes())[:8] in (b"WARC/1.1", b"") for file in files
    )
    columns = (
        extract_page_id("record_id"),
        "url",
        "payload",
        "payload_bytes",
        extract_page_id("refers_to"),
    )
    payload_size = len(long_text.encode())
    assert_same_rows(
        rows(read_warc(strained_spark, output_dir).filter("status = 'ok'"), *columns),
        [
            (1, "http://a.example/x%20y%0D%0Az", None, payload_size, 9),
            *[(9, None, long_text.encode(), payload_size, None)] * 2,
            (None, "u", None, payload_size, 9),
            (-3, "u", None, 0, 4),
            (4, "u", b"", 0, None),
            (5, "ü", delimiter_text.encode(), len(delimiter_text), None),
        ],
    )


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    pages_df = create_df(
        spark,
        PAGES_SCHEMA,
        *(
            (page_id, "u", html, None)
            for page_id, html in enumerate(["ab", "ab", "éa", "éa"])
        ),
    )
    write_warc(pages_df, str(tmp_path / "a"), min_revisit_bytes=3)
    actual = sorted(
        rows(
            read_warc(spark, str(tmp_path / "a")),
            extract_page_id("record_id"),
            "record_type",
        )
    )
    assert [record_type for _, record_type in actual] == [
        "response",
        "response",
        "revisit",
        "response",
    ]


def test_empty_input_writes_no_records(spark, tmp_path):
    write_warc(create_df(spark, PAGES_SCHEMA), str(tmp_path / "a"))
    assert read_warc(spark, str(tmp_path / "a")).collect() == []


def test_sample_pages_round_trip_with_matching_digests(spark, medium_fleet):
    payloads = {
        page["page_id"]: page["html"].encode() for page in sample(medium_fleet, "pages")
    }
    expected = [
        (
            page_id,
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
            "ok",
        )
        for page_id, payload in payloads.items()
    ]
    archived_df = queries.archived_pages(spark, medium_fleet)
    assert_same_rows(
        rows(archived_df, "page_id", "payload_bytes", "payload_digest", "status"),
        expected,
    )
