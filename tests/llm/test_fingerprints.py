"""Tests for Merkle tree fingerprints: equality by root hash and edit location by subtree diff."""

from itertools import pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from milepost.llm.fingerprints import (
    MAX_LEAF_CHARS,
    compare_fingerprints,
    compare_texts,
    compare_trees,
    merkle_tree,
    with_fingerprints,
)
from tests.compare import column
from tests.llm.made_up import generate_text, generate_words
from tests.made_up_fleet import create_df

TEXT_STRATEGY = st.text("a.! \n\r#。😀", max_size=14)


@settings(database=None, derandomize=True, deadline=None, max_examples=500)
@given(TEXT_STRATEGY, TEXT_STRATEGY)
def test_roots_match_iff_texts_are_equal(old, new):
    comparison = compare_trees(merkle_tree(old), merkle_tree(new))
    assert comparison["equal"] == (old == new)
    assert 0 <= comparison["likeness"] <= 1
    assert (
        comparison["likeness"]
        == compare_trees(merkle_tree(new), merkle_tree(old))["likeness"]
    )


@settings(database=None, derandomize=True, deadline=None, max_examples=300)
@given(TEXT_STRATEGY.filter(bool))
def test_each_level_covers_text_and_subdivides_parent_level(text):
    sections, paragraphs, sentences = (
        level["ends"] for level in merkle_tree(text)["levels"]
    )
    assert sections[-1] == len(text) == sentences[-1]
    assert set(sections) <= set(paragraphs) <= set(sentences)


@settings(database=None, derandomize=True, deadline=None, max_examples=200)
@given(TEXT_STRATEGY, TEXT_STRATEGY)
def test_shared_subtrees_do_not_change_results(old, suffix):
    old_tree = merkle_tree(old)
    new_tree = merkle_tree(old + suffix)
    version = {"root": new_tree["root"]} | compare_trees(old_tree, new_tree)
    assert compare_texts(old, old + suffix) == {
        "root": old_tree["root"],
        "versions": [version],
    }


def test_locates_edits_at_sentence_level():
    old = generate_text(600, 1)
    sentence = old.split("\n")[70].split(". ")[1] + ". "
    new = "😀 first.\n" + old.replace(sentence, "Something else. ")
    comparison = compare_trees(merkle_tree(old), merkle_tree(new))
    assert [old[start:end] for start, end in comparison["removed"]] == [sentence]
    assert [new[start:end] for start, end in comparison["added"]] == [
        "😀 first.\n",
        "Something else. ",
    ]
    assert comparison["likeness"] == 1 - (len(sentence) + 25) / (len(old) + len(new))


def test_locates_insertion_in_unpunctuated_text():
    words = generate_words(3000, "list")
    old = " ".join(words)
    new = " ".join([*words[:900], "inserted", *words[900:]])
    comparison = compare_trees(merkle_tree(old), merkle_tree(new))
    [(start, end)] = comparison["added"]
    assert "inserted" in new[start:end] and end - start <= 2 * MAX_LEAF_CHARS
    assert comparison["likeness"] > 0.97


@pytest.mark.parametrize("unit", ["x", " ", "again ", "東京", "a" * 70 + "\t\t"])
def test_leaf_size_is_bounded_for_repetitive_text(unit):
    text = unit * 5000
    ends = merkle_tree(text)["levels"][-1]["ends"]
    assert ends[-1] == len(text)
    assert all(0 < end - start <= MAX_LEAF_CHARS for start, end in pairwise([0, *ends]))
    half_edited = text[: len(text) // 2].ljust(len(text), "-")
    similarity = compare_trees(merkle_tree(text), merkle_tree(half_edited))["likeness"]
    assert 0.44 < similarity <= 0.5


def test_insertion_changes_only_enclosing_section():
    def get_section_digests(text: str) -> set[bytes]:
        digests = merkle_tree(text)["levels"][0]["digests"]
        return {digests[offset : offset + 16] for offset in range(0, len(digests), 16)}

    text = generate_text(900, 2)
    assert len(get_section_digests(text)) > 20
    assert (
        len(get_section_digests(text) - get_section_digests("A new line.\n" + text))
        <= 1
    )


def test_heading_starts_new_section():
    assert 7 in merkle_tree("Intro.\n## Next\nBody.")["levels"][0]["ends"]


def test_compares_stored_fingerprints_without_source_text(spark, tmp_path):
    pairs = [("A. A. B.", "A. B."), (None, ""), ("", "New."), ("A.\nB.\n", "B.\nA.\n")]
    pairs_df = create_df(spark, "old string, new string", *pairs).coalesce(1)
    with_fingerprints(
        with_fingerprints(pairs_df, "old", "old"), "new", "new"
    ).write.parquet(str(tmp_path / "t"))
    stored_df = spark.read.parquet(str(tmp_path / "t"))
    assert column(stored_df, compare_fingerprints("old", "new")) == [
        (False, 1 - 3 / 13, [(3, 6)], []),
        (True, 1.0, [], []),
        (False, 0.0, [], [(0, 4)]),
        (False, 1.0, [], []),
    ]
    assert compare_trees(None, merkle_tree("A.")) is None
