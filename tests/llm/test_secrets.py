"""Tests for secret detection and redaction. All keys, tokens and passwords are synthetic."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from milepost.llm import queries
from milepost.llm.secrets.randomness import (
    ENCODINGS,
    detect_encoding,
    randomness_p_value,
)
from milepost.llm.secrets.scan import find_secrets, redact_secrets
from tests.compare import column, rows
from tests.llm.made_up import (
    create_documents_df,
    collect_sorted,
    get_physical_plan,
    sample,
    generate_words,
)

SECRET_ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)"""
NON_SECRET_TEXTS = [
    "getElementsByTagNameFromDocument2",
    "com/articles/2019/howtobakebread",
    "THIS_IS_A_VERY_LONG_CONSTANT_NAME",
    "abcdefghijklmnopqrstuvwxyz0123456789",
    "AB12AB12AB12AB12AB12AB12AB12AB12",
    "0000000000000000000000000000000A",
    "-" * 40,
]


def random_token(encoding: str, length: int, seed: object) -> str:
    return "".join(
        random.Random(str(seed)).choices("".join(ENCODINGS[encoding]), k=length)
    )


def find_spans_by_regex(text: str) -> list[tuple]:
    """Return the expected secret spans, applying minimum lengths only after matching."""
    spans = [
        *(
            ("assign", *m.span())
            for m in re.finditer(SECRET_ASSIGNMENT_PATTERN, text)
            if len(m[2]) >= 12
        ),
        *(
            ("access", *m.span())
            for m in re.finditer("AKIA[A-Z0-9]+", text)
            if len(m[0]) >= 18
        ),
        *(
            ("hex", *m.span())
            for m in re.finditer("[0-9a-f]+", text)
            if len(m[0]) >= 16
        ),
    ]
    return sorted(spans, key=lambda span: span[1])


def test_spans_match_python_regex_on_edge_cases(spark):
    fragments = [
        "ToKen",
        "api_key",
        "ſecret",
        "=",
        ": ",
        "'",
        " ",
        "AKIA",
        "0123456",
        "abcdef012",
        "😀",
        "\n",
    ]
    texts = [
        "".join(random.Random(seed).choices(fragments, k=60)) for seed in range(400)
    ]
    texts += [
        "token=token: abcdefghijklmnop",
        "a" * 16 + "apikey=" + "1" * 12,
        "f" * 15,
    ]
    texts.append("😀 passwd = 0123456789abcdef " * 3000)
    for text, row in zip(
        texts,
        collect_sorted(find_secrets(create_documents_df(spark, texts))),
        strict=True,
    ):
        assert [
            tuple(span) for span in row.secrets if span.kind != "random"
        ] == find_spans_by_regex(text)


@pytest.fixture(scope="module")
def p_values(spark):
    tokens = [
        random_token(encoding, length, seed)
        for encoding in ENCODINGS
        for length in (20, 64)
        for seed in range(100)
    ]
    tokens_df = create_documents_df(spark, tokens + NON_SECRET_TEXTS).withColumn(
        "encoding", detect_encoding(F.col("text"))
    )
    return dict(
        rows(
            tokens_df.filter("encoding IS NOT NULL"),
            "text",
            randomness_p_value(tokens_df.text, tokens_df.encoding),
        )
    )


def test_random_tokens_have_approximately_uniform_p_values(p_values):
    random_p_values = np.array(
        [p for token, p in p_values.items() if token not in NON_SECRET_TEXTS]
    )
    assert 0.4 < np.median(random_p_values) < 0.6
    assert (random_p_values < 0.01).mean() < 0.03


@pytest.mark.parametrize("token", NON_SECRET_TEXTS)
def test_non_random_tokens_have_low_p_values(p_values, token):
    assert p_values[token] < 0.002


def test_detects_smallest_matching_encoding(spark):
    tokens = [random_token(encoding, 900, 1) for encoding in ENCODINGS] + [
        "123",
        "abc",
        "XYZ",
        "a+b_c",
    ]
    assert column(
        create_documents_df(spark, tokens), detect_encoding(F.col("text"))
    ) == [*ENCODINGS, *[None] * 4]


def test_distinguishes_standalone_keys_from_identifiers(spark):
    keys = [random_token("base62", 32, seed) for seed in range(100)]
    identifiers = [
        "".join(map(str.title, generate_words(6, seed))) for seed in range(400)
    ]
    results = collect_sorted(
        find_secrets(
            create_documents_df(spark, [f"é {token}." for token in keys + identifiers])
        )
    )
    assert sum(row.secrets == [("random", 2, 34)] for row in results[:100]) >= 96
    assert sum(bool(row.secrets) for row in results[100:]) <= 4


def test_detects_key_in_url_path(spark):
    path = "https://example.com/team-hooks/incoming/"
    docs_df = create_documents_df(
        spark, [f"{path}{random_token('base62', 24, 3)}/messages"]
    )
    assert column(find_secrets(docs_df), "secrets") == [
        [("random", len(path), len(path) + 24)]
    ]


def test_detects_key_with_symbols_delimited_by_symbols_of_another_encoding(spark):
    halves = [random_token("base62", 16, seed) for seed in (4, 5)]
    cases = [
        ("https://example.com/hooks/", "-".join(halves), "/messages"),
        ("https://example.com/hooks/", "_".join(halves), ""),
        ("", "-".join(halves), "/messages"),
        ("backup_", "+".join(halves), "-old"),
        ("backup-", "/".join(halves), ""),
    ]
    docs_df = create_documents_df(spark, ["".join(case) for case in cases])
    for (prefix, key, _), row in zip(
        cases, collect_sorted(find_secrets(docs_df)), strict=True
    ):
        start, end = len(prefix), len(prefix + key)
        assert row.secrets.count(("random", start, end)) == 1
        assert all(span.start < end and start < span.end for span in row.secrets)


def test_long_tokens_are_scanned_without_truncation(spark):
    long_token = random_token("base62", 200_000, 2)
    results = collect_sorted(
        find_secrets(create_documents_df(spark, [long_token, long_token + "A" * 2000]))
    )
    assert [row.secrets for row in results] == [[("random", 0, len(long_token))], []]


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    key = random_token("base64url", 43, 1)
    bom = "\N{BYTE ORDER MARK}"
    texts = [
        f'{bom}😀 token = "{"1f" * 20}", {key}\n{bom}end',
        f"AKIA{'B2' * 8}",
        "plain",
        "",
        None,
    ]
    expected = [f'{bom}😀 #", #\n{bom}end', "#", "plain", "", None]
    limited_session = spark.newSession()
    limited_session.conf.set("spark.sql.analyzer.maxIterations", 70)
    assert (
        column(redact_secrets(create_documents_df(limited_session, texts), "#"), "text")
        == expected
    )


def test_sample_spans_match_reference_without_python_udf_or_shuffle(
    spark, medium_fleet
):
    texts = {doc["doc_id"]: doc["text"] for doc in sample(medium_fleet, "documents")}
    spans_df = queries.secret_spans(spark, medium_fleet)
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(spans_df))
    for row in spans_df.collect():
        spans = find_spans_by_regex(texts.pop(row.doc_id))
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        assert (row.spans, row.base_sha256) == (
            serialized,
            hashlib.sha256(serialized.encode()).hexdigest(),
        )
        assert row.n_assign + row.n_access + row.n_hex == len(spans)
    assert not texts
