"""Benchmark contamination detection by joining hashed n-gram windows of documents and items.

Both sides are split into windows of verbatim tokens and of templated tokens. Aligned matching
windows form an occurrence of an item. An occurrence is a leak if it covers enough of the item and
its slot values are consistent: where the item repeats a name, number or unit, so does the document.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from milepost.core.frames import unique_column_name
from milepost.core.joins import broadcast_if_small
from milepost.core.scratch import materialize_as_parquet
from milepost.llm.batches import lengths_to_offsets, to_list_array, map_slices
from milepost.llm.columns import text_digest, text_or_empty, join_by_text_digest
from milepost.llm.decontamination.templates import (
    PLACEHOLDERS,
    Tokens,
    tokenize_verbatim_and_templated,
)
from milepost.llm.words import hash_ngrams

MAX_FILTER_CELLS = 1 << 22

_BLOOM_FILTER_SHIFTS = (40, 46, 52, 58)
_WINDOW_COLUMNS = (
    "templated boolean, hash long, width int, at int, length int, fillers array<long>"
)


@dataclass(frozen=True)
class LeakRule:
    """Thresholds for classifying an occurrence of a benchmark item as a leak.

    An occurrence must cover ``min_coverage`` of the item's tokens and at least ``min_tokens``.
    A shorter item must be fully covered and have at least ``min_plain_words`` non-slot words.
    A verbatim match of ``passage_words`` words, or of the whole item, also qualifies. Items with
    fewer than ``min_item_words`` words never match, because they could appear by chance.
    """

    window: int = 6
    min_coverage: float = 0.6
    min_tokens: int = 10
    passage_words: int = 13
    min_item_words: int = 4
    min_consistency: float = 0.8
    min_plain_words: int = 3


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: LeakRule = LeakRule(),
    text: str = "text",
) -> DataFrame:
    """Return one row per distinct text (keyed by ``digest``) and benchmark item leaked into it.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Each row describes the best
    occurrence: its ``coverage`` of the item and ``slot_consistency``, both from 0 to 1, and whether
    it is ``reparameterised``. Items with the same id, including null, are treated as one item.
    """
    item_windows = materialize_as_parquet(_item_windows(benchmark, rule))
    counts_by_width = dict(item_windows.groupBy("width").count().collect())
    bloom_filter = _build_bloom_filter(item_windows, sum(counts_by_width.values()))
    doc_windows = (
        _document_windows(docs, text, list(counts_by_width), bloom_filter)
        .groupBy("digest", "templated", "hash", F.col("at").alias("text_at"), "fillers")
        .agg(F.count("*").alias("copies"))
        .withColumnRenamed("fillers", "text_fillers")
    )
    sort_key = F.struct("coverage", "slot_consistency", ~F.col("reparameterised"))
    best_match = F.max_by(
        F.struct("coverage", "slot_consistency", "reparameterised"), sort_key
    ).alias("best")
    return (
        _group_aligned_matches(
            doc_windows.join(broadcast_if_small(item_windows), ["templated", "hash"]),
            rule,
        )
        .filter(_is_leak(rule))
        .groupBy("digest", "item.item_id")
        .agg(F.max("copies").alias("copies"), best_match)
        .select("digest", "copies", "item_id", "best.*")
    )


def mark_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: LeakRule = LeakRule(),
    text: str = "text",
) -> DataFrame:
    """Add a ``contaminated`` flag, the leaked item count and the best match to each document.

    The match columns come from ``find_leaks`` and are null for clean documents. Ties are broken by
    the smallest ``item_id``. Null and empty texts are clean, as are all documents if the benchmark
    is empty. The result depends only on the text, so ids may be null or duplicated.
    """
    sort_key = F.struct(-F.col("coverage"), -F.col("slot_consistency"), "item_id")
    leak = F.struct("item_id", "coverage", "slot_consistency", "reparameterised")
    leak_summary = (
        find_leaks(docs, benchmark, rule, text)
        .groupBy("digest", "copies")
        .agg(F.count("*").alias("n_items"), F.min_by(leak, sort_key).alias("leak"))
        .select(
            "digest", "copies", F.lit(True).alias("contaminated"), "n_items", "leak.*"
        )
    )
    n_items = F.coalesce("n_items", F.lit(0))
    marked_docs = join_by_text_digest(docs, leak_summary, text)
    return marked_docs.withColumns({"contaminated": n_items > 0, "n_items": n_items})


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: LeakRule = LeakRule(),
    text: str = "text",
) -> DataFrame:
    """Drop the documents that ``mark_contaminated`` would flag, preserving the input columns."""
    flag_col = unique_column_name(docs, "_contaminated")
    leaks = find_leaks(docs, benchmark, rule, text)
    flagged_digests = leaks.select(
        "digest", "copies", F.lit(True).alias(flag_col)
    ).distinct()
    return (
        join_by_text_digest(docs, flagged_digests, text)
        .filter(F.col(flag_col).isNull())
        .drop(flag_col)
    )


def _item_windows(benchmark: DataFrame, rule: LeakRule) -> DataFrame:
    """Return the benchmark items' windows. An item shorter than a window forms a single window."""

    def generate_windows(keys: pa.Array, texts: pa.Array) -> Iterator[dict]:
        for templated, tokens in enumerate(
            tokenize_verbatim_and_templated(texts.to_pylist())
        ):
            is_plain = ~np.isin(tokens.hashes, PLACEHOLDERS)
            plain_word_counts = np.bincount(
                tokens.owners[is_plain], minlength=len(texts)
            )
            for width in range(min(rule.min_item_words, rule.window), rule.window + 1):
                starts, hashes = hash_ngrams(tokens.hashes, tokens.owners, width)
                text_indices = tokens.owners[starts]
                item_columns = {
                    "item": keys.take(text_indices),
                    "plain_words": plain_word_counts[text_indices],
                }
                yield item_columns | _build_window_columns(
                    tokens, templated, width, starts, hashes
                )

    item_key = F.struct("item_id", F.xxhash64("text").alias("version")).alias("item")
    items = benchmark.select(item_key, text_or_empty("text").alias("text")).distinct()
    key_type = items.schema["item"].dataType.simpleString()
    schema = f"item {key_type}, plain_words int, {_WINDOW_COLUMNS}"
    # A window made up almost entirely of slots would match any list of names or table of numbers.
    has_enough_words = (
        3 * F.size("fillers") <= 2 * F.col("width")
    ) | _is_full_match_only(rule)
    is_max_width = F.col("width") == F.least("length", F.lit(rule.window))
    return map_slices(items, generate_windows, schema).filter(
        has_enough_words & is_max_width
    )


def _document_windows(
    docs: DataFrame, text: str, widths: Sequence[int], bloom_filter: np.ndarray
) -> DataFrame:
    """Return the document windows that pass the Bloom filter, applied before any shuffle."""

    def generate_windows(digests: pa.Array, texts: pa.Array) -> Iterator[dict]:
        for templated, tokens in enumerate(
            tokenize_verbatim_and_templated(texts.to_pylist())
        ):
            for width in widths:
                starts, hashes = hash_ngrams(tokens.hashes, tokens.owners, width)
                for shift in _BLOOM_FILTER_SHIFTS:
                    cells = bloom_filter[
                        hashes.view(np.int64) & (len(bloom_filter) - 1)
                    ]
                    hit_indices = np.flatnonzero(
                        (cells >> (hashes >> shift & 63) & 1) == 1
                    )
                    starts = starts[hit_indices]
                    hashes = hashes[hit_indices]
                digest = digests.take(tokens.owners[starts])
                yield {"digest": digest} | _build_window_columns(
                    tokens, templated, width, starts, hashes
                )

    doc_texts = docs.select(
        text_digest(text).alias("digest"), text_or_empty(text).alias("text")
    )
    return map_slices(doc_texts, generate_windows, f"digest binary, {_WINDOW_COLUMNS}")


def _build_window_columns(
    tokens: Tokens, templated: int, width: int, starts: np.ndarray, hashes: np.ndarray
) -> dict:
    """Build the ``_WINDOW_COLUMNS`` arrays for the windows starting at the given token indices."""
    text_indices = tokens.owners[starts]
    text_starts = np.searchsorted(tokens.owners, text_indices)
    slot_values = tokens.fillers[starts[:, None] + np.arange(width)].view(np.int64)
    return {
        "templated": np.full(len(starts), bool(templated)),
        "hash": hashes.view(np.int64),
        "width": np.full(len(starts), width),
        "at": starts - text_starts,
        "length": np.searchsorted(tokens.owners, text_indices, "right") - text_starts,
        "fillers": to_list_array(
            slot_values[slot_values != 0],
            lengths_to_offsets((slot_values != 0).sum(axis=1)),
        ),
    }


def _build_bloom_filter(item_windows: DataFrame, num_windows: int) -> np.ndarray:
    """Build a blocked Bloom filter in which each item window sets four bits of one 64-bit cell.

    The filter is capped at 32 MiB. A benchmark too large for that only raises the false positive
    rate; results are unaffected because the subsequent join is exact.
    """
    cells = np.zeros(min(2 << num_windows.bit_length(), MAX_FILTER_CELLS), np.int64)
    bit_masks = (
        F.expr(f"shiftleft(1L, int(shiftright(hash, {n}) & 63))")
        for n in _BLOOM_FILTER_SHIFTS
    )
    populated_cells = (
        item_windows.groupBy(F.col("hash").bitwiseAND(len(cells) - 1).alias("cell"))
        .agg(F.bit_or(reduce(lambda a, b: a.bitwiseOR(b), bit_masks)).alias("bits"))
        .toArrow()
    )
    cells[populated_cells["cell"].to_numpy()] = populated_cells["bits"].to_numpy()
    return cells.view(np.uint64)


def _group_aligned_matches(matches: DataFrame, rule: LeakRule) -> DataFrame:
    """Group aligned window matches into occurrences, tolerating a few inserted or deleted words."""
    group_keys = ["digest", "item", "templated"]
    offset = F.col("text_at") - F.col("at")
    window_spec = Window.partitionBy(*group_keys).orderBy(offset)
    is_new_occurrence = offset - F.lag(offset).over(window_spec) > rule.window // 2

    def collect_union(arrays: Column) -> Column:
        return F.array_distinct(F.flatten(F.collect_set(arrays)))

    # A one-to-one substitution has as many slot value pairs as either side has distinct values.
    slot_pairs = F.col("pairs")
    distinct_counts = (
        F.size(F.array_distinct(slot_pairs[side]))
        for side in ("fillers", "text_fillers")
    )
    consistency = F.coalesce(
        F.try_divide(F.least(*distinct_counts), F.size(slot_pairs)), F.lit(1.0)
    )
    return (
        matches.withColumn("begins", is_new_occurrence)
        .withColumn("occurrence", F.count_if("begins").over(window_spec))
        .groupBy(*group_keys, "occurrence", "copies", "length", "plain_words")
        .agg(
            F.size(
                collect_union(F.sequence("at", F.col("at") + F.col("width") - 1))
            ).alias("covered"),
            collect_union(F.arrays_zip("fillers", "text_fillers")).alias("pairs"),
        )
        .withColumns(
            {
                "coverage": F.col("covered") / F.col("length"),
                "slot_consistency": consistency,
                "reparameterised": slot_pairs["fillers"] != slot_pairs["text_fillers"],
            }
        )
    )


def _is_full_match_only(rule: LeakRule) -> Column:
    """Check if an item is too short to match in part but has enough words to rule out chance."""
    return (F.col("length") < rule.min_tokens) & (
        F.col("plain_words") >= rule.min_plain_words
    )


def _is_leak(rule: LeakRule) -> Column:
    covered = F.col("covered")
    covers_item = (F.col("coverage") >= rule.min_coverage) & (
        covered >= rule.min_tokens
    )
    covers_item |= _is_full_match_only(rule) & (covered == F.col("length"))
    is_verbatim = ~F.col("templated") & (
        covered >= F.least("length", F.lit(rule.passage_words))
    )
    return is_verbatim | (
        covers_item & (F.col("slot_consistency") >= rule.min_consistency)
    )
