"""Tests for word tokenization, array expressions and neighbour lookup against plain Python."""

import random
import re
from itertools import accumulate

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from milepost.llm.batches import BoundedCache
from milepost.llm.columns import array_offsets, prefix_scan
from milepost.llm.neighbours import with_neighbours
from milepost.llm.words import CharacterBuffer, WordTokens
from tests.compare import column, rows
from tests.made_up_fleet import create_df


@settings(database=None, derandomize=True, deadline=None)
@given(st.lists(st.text("abABéÉ1 .\n_", max_size=12), max_size=5))
def test_word_hashes_match_iff_words_are_equal_ignoring_case(texts):
    expected = [
        (i, word)
        for i, text in enumerate(texts)
        for word in re.findall(r"[^\W_]+", text.lower())
    ]
    tokens = WordTokens(CharacterBuffer(texts))
    assert tokens.owners.tolist() == [i for i, _ in expected]
    pairs = {
        (word, word_hash)
        for (_, word), word_hash in zip(expected, tokens.hashes.tolist())
    }
    assert (
        len(pairs)
        == len({word for word, _ in pairs})
        == len(set(tokens.hashes.tolist()))
    )


def test_normalizes_unicode_and_splits_cjk_characters():
    composed, decomposed = WordTokens(
        CharacterBuffer(["Straßé STRASSE\N{COMBINING ACUTE ACCENT}"])
    ).hashes
    assert composed == decomposed
    assert WordTokens(CharacterBuffer(["東京 is 都"])).counts.tolist() == [4]


def test_bounded_cache_stays_within_capacity():
    squares = BoundedCache(lambda number: number**2, capacity=3)
    assert [squares[number] for number in range(10)][-1] == 81
    assert len(squares) <= 3


def test_running_totals_and_maxima(spark):
    arrays = [
        random.Random(size).choices(range(50), k=size)
        for size in (0, 1, 2, 3, 7, 8, 9, 1025)
    ]
    df = create_df(spark, "a array<int>", *((array,) for array in arrays))
    assert column(df, array_offsets(df.a)) == [
        list(accumulate(array, initial=0)) for array in arrays
    ]
    assert column(df, prefix_scan(df.a, F.greatest)) == [
        list(accumulate(a, max)) for a in arrays
    ]


@pytest.mark.parametrize("count", [0, 1, 5, 400])
def test_neighbours_across_range_partitions_and_tied_keys(strained_spark, count):
    sorted_rows = sorted(
        (f"{random.Random(n).randrange(count):04}", n) for n in range(count)
    )
    df = create_df(strained_spark, "key string, n int", *sorted_rows).repartition(3)
    offsets = [1, -1, 2, -2]
    expected = [
        (
            key,
            n,
            [
                sorted_rows[i + offset][1] if 0 <= i + offset < count else None
                for offset in offsets
            ],
        )
        for i, (key, n) in enumerate(sorted_rows)
    ]
    assert (
        sorted(rows(with_neighbours(df, F.col("n"), offsets, F.col("n")))) == expected
    )
