"""Merkle tree fingerprints for checking text equality and locating edits.

The levels below the root are sections, paragraphs and sentences (the leaves). A paragraph is a line
plus any trailing blank lines. Sections use content-defined chunking: a section ends before a
heading or after about one in eight paragraphs, selected by hash, so an insertion affects only the
nearest boundary. Long text without sentence terminators, such as a list or a log, is chunked into
phrases at word boundaries in the same way.
"""

import re
import struct
import zlib
from bisect import bisect_right
from collections import Counter
from hashlib import blake2b
from itertools import accumulate

from pyspark.sql import Column, DataFrame

from milepost.llm.batches import scalar_udf
from milepost.llm.columns import text_or_empty

DIGEST_BYTES = 16
SECTION_PARAGRAPHS = 8
PHRASE_WORDS = 8
MIN_PHRASE_CHARS = 32
MAX_LEAF_CHARS = 256

_PARAGRAPH = re.compile(r"[^\n]*+(?:\n(?:[^\S\n]*+\n)*+)|[^\n]++")
_SENTENCE = re.compile(r"(?:[^.!?。]++|[.!?](?!\s))*+[.!?。]\s*+|(?s:.++)")
_WORD = re.compile(r"\S{1,64}+\s?|\s{1,64}+")
_HEADING = re.compile(r"#{1,6} ")

_TREE_SCHEMA = "root string, levels array<struct<digests: binary, ends: array<int>>>"
_SPANS_SCHEMA = "array<struct<start: int, end: int>>"
_COMPARISON_SCHEMA = (
    f"equal boolean, likeness double, removed {_SPANS_SCHEMA}, added {_SPANS_SCHEMA}"
)

_Node = tuple[bytes, int, int]


def with_fingerprints(
    docs: DataFrame, text: str = "text", name: str = "fingerprint"
) -> DataFrame:
    """Add a Merkle tree column with a hex ``root`` hash and ``levels`` from sections to leaves.

    Each level holds its nodes' concatenated ``digests`` and their end offsets. Every character is
    significant, including whitespace. Null and empty texts produce the same empty tree. No shuffle
    is needed, and trees can be stored and compared later without the original texts.
    """
    return docs.withColumn(
        name, scalar_udf(merkle_tree, _TREE_SCHEMA)(text_or_empty(text))
    )


def compare_fingerprints(old: Column | str, new: Column | str) -> Column:
    """Compare two trees, returning ``equal``, ``likeness``, and ``removed`` and ``added`` spans.

    Removed spans refer to the old text and added spans to the new one. ``likeness`` is the fraction
    of both texts outside these spans, or 1 for two empty texts. Moved text does not count as an
    edit. The result is null if either tree is null.
    """
    return scalar_udf(compare_trees, _COMPARISON_SCHEMA)(old, new)


def compare_versions(text: Column | str, *other_texts: Column | str) -> Column:
    """Return a text's ``root`` hash, plus a root and comparison for each of its other ``versions``.

    The results match ``compare_fingerprints``, with null texts treated as empty. However, the trees
    stay local to the task, and paragraphs shared between versions are hashed only once.
    """
    schema = f"root string, versions array<struct<root string, {_COMPARISON_SCHEMA}>>"
    return scalar_udf(compare_texts, schema)(*map(text_or_empty, (text, *other_texts)))


def compare_texts(*texts: str) -> dict:
    """Build a Merkle tree for each text and compare the first with each of the others."""
    subtree_cache = {}
    base_tree, *other_trees = (merkle_tree(text, subtree_cache) for text in texts)
    versions = [
        {"root": tree["root"]} | compare_trees(base_tree, tree) for tree in other_trees
    ]
    return {"root": base_tree["root"], "versions": versions}


def merkle_tree(text: str, branches: dict | None = None) -> dict:
    """Build the Merkle tree of a text, caching paragraph subtrees in ``branches`` for reuse."""
    branches = {} if branches is None else branches
    leaf_lengths = []
    leaves = []
    paragraphs = []
    sections = []
    lines = _PARAGRAPH.findall(text)
    for line in lines:
        if line not in branches:
            chunks = _split_leaves(line)
            chunk_digests = b"".join(
                [_digest(b"sentence", chunk.encode()) for chunk in chunks]
            )
            branches[line] = (
                _digest(b"paragraph", chunk_digests),
                chunk_digests,
                list(map(len, chunks)),
            )
        digest, chunk_digests, chunk_lengths = branches[line]
        paragraphs.append(digest)
        leaves.append(chunk_digests)
        leaf_lengths += chunk_lengths

    line_ends = list(accumulate(map(len, lines)))
    section_ends = []
    start = 0
    for stop, (digest, end) in enumerate(zip(paragraphs, line_ends), 1):
        if (
            end == len(text)
            or digest[0] % SECTION_PARAGRAPHS == 0
            or _HEADING.match(text, end)
        ):
            sections.append(_digest(b"section", b"".join(paragraphs[start:stop])))
            section_ends.append(end)
            start = stop

    levels = (
        (sections, section_ends),
        (paragraphs, line_ends),
        (leaves, list(accumulate(leaf_lengths))),
    )
    return {
        "root": _digest(b"root", b"".join(sections)).hex(),
        "levels": [
            {"digests": b"".join(digests), "ends": ends} for digests, ends in levels
        ],
    }


def compare_trees(old: dict | None, new: dict | None) -> dict | None:
    """Diff two trees level by level, descending only into subtrees with no match in the other."""
    if old is None or new is None:
        return None
    if old["root"] == new["root"]:
        return {"equal": True, "likeness": 1.0, "removed": [], "added": []}

    removed, added = (
        [(0, end) for end in tree["levels"][0]["ends"][-1:]] for tree in (old, new)
    )
    if _leaf_digests(old).isdisjoint(_leaf_digests(new)):
        return {"equal": False, "likeness": 0.0, "removed": removed, "added": added}
    total_length = _total_span_length(removed + added)
    for old_level, new_level in zip(old["levels"], new["levels"]):
        old_nodes = _nodes_in_spans(old_level, removed)
        new_nodes = _nodes_in_spans(new_level, added)
        removed = _unmatched_spans(old_nodes, new_nodes)
        added = _unmatched_spans(new_nodes, old_nodes)
    similarity = 1 - _total_span_length(removed + added) / total_length
    return {"equal": False, "likeness": similarity, "removed": removed, "added": added}


def _split_leaves(line: str) -> list[str]:
    sentences = _SENTENCE.findall(line)
    if max(map(len, sentences)) <= MAX_LEAF_CHARS:
        return sentences
    return [phrase for sentence in sentences for phrase in _split_phrases(sentence)]


def _split_phrases(sentence: str) -> list[str]:
    """Split a sentence at hash-selected word boundaries if it exceeds ``MAX_LEAF_CHARS``."""
    if len(sentence) <= MAX_LEAF_CHARS:
        return [sentence]
    phrases, at_boundary = [], True
    for word in _WORD.findall(sentence):
        if at_boundary or len(phrases[-1]) + len(word) > MAX_LEAF_CHARS:
            phrases.append("")
        phrases[-1] += word
        is_boundary_word = zlib.crc32(word.encode()) % PHRASE_WORDS == 0
        at_boundary = is_boundary_word and len(phrases[-1]) >= MIN_PHRASE_CHARS
    return phrases


def _digest(level: bytes, content: bytes) -> bytes:
    return blake2b(level + b":" + content, digest_size=DIGEST_BYTES).digest()


def _leaf_digests(tree: dict) -> set[tuple[bytes]]:
    return set(struct.iter_unpack(f"{DIGEST_BYTES}s", tree["levels"][-1]["digests"]))


def _nodes_in_spans(level: dict, spans: list[tuple[int, int]]) -> list[_Node]:
    """Return ``(digest, start, end)`` for each of the level's nodes within the spans."""
    digests = level["digests"]
    offsets = [0, *level["ends"]]
    return [
        (digests[(i - 1) * DIGEST_BYTES : i * DIGEST_BYTES], offsets[i - 1], offsets[i])
        for start, end in spans
        for i in range(bisect_right(offsets, start), bisect_right(offsets, end))
    ]


def _unmatched_spans(
    nodes: list[_Node], other_nodes: list[_Node]
) -> list[tuple[int, int]]:
    """Return the spans of nodes with no match in ``other_nodes``, merging adjacent spans."""
    remaining_counts = Counter([node[0] for node in other_nodes])
    spans = []
    for digest, start, end in nodes:
        if remaining_counts.get(digest):
            remaining_counts[digest] -= 1
        elif spans and spans[-1][1] == start:
            spans[-1] = (spans[-1][0], end)
        else:
            spans.append((start, end))
    return spans


def _total_span_length(spans: list[tuple[int, int]]) -> int:
    return sum(end - start for start, end in spans)
