"""Tests for benchmark contamination detection. All questions are synthetic."""

import pytest

from milepost.llm import queries
from milepost.llm.decontamination import leaks
from milepost.llm.decontamination.templates import tokenize_verbatim_and_templated
from tests.compare import column
from tests.llm.made_up import (
    create_documents_df,
    collect_sorted,
    generate_text,
    sample,
    generate_words,
)
from tests.made_up_fleet import create_df

QUESTION_TEMPLATE = (
    "{0} cycles {2} {4} to visit {1}, and then {1} walks {3} {4} back with {5}."
    " How many {4} does {6} cover altogether before the sun goes down?"
)
BENCHMARK_ITEM = QUESTION_TEMPLATE.format(
    "Marta", "Owen", 12, 3, "miles", "her", "Marta"
)
QUESTION_VARIANT = QUESTION_TEMPLATE.format(
    "Li Wei", "Sam", "1,250.5", "seven", "kilometers", "him", "Li Wei"
)
SECOND_QUESTION_VARIANT = QUESTION_TEMPLATE.format(
    "Al", "Jo", 2, 9, "feet", "them", "Al"
)
INCONSISTENT_VARIANT = QUESTION_TEMPLATE.format(
    "Ana", "Bo", 5, 6, "yards", "her", "Cy"
).replace("Bo walks", "Di walks")
PASSAGE_WORDS = generate_words(80, "passage")
SHORT_ITEM = "Name the longest river"

CASES = {
    "verbatim within a text": (
        f"{generate_text(4, 1)} and {BENCHMARK_ITEM} {generate_text(4, 2)}",
        (1, False),
    ),
    "in capitals": (BENCHMARK_ITEM.upper(), (1, False)),
    "without punctuation": (
        BENCHMARK_ITEM.lower().replace(",", "").replace(".", "\n"),
        (1, False),
    ),
    "other names, numbers and units": (f"Exercise: {QUESTION_VARIANT}", (1, True)),
    "two variants in one text": (
        f"{QUESTION_VARIANT} {SECOND_QUESTION_VARIANT}",
        (1, True),
    ),
    "a word inserted": (
        QUESTION_VARIANT.replace("How many", "How very many"),
        (1, True),
    ),
    "slots filled inconsistently": (INCONSISTENT_VARIANT, None),
    "a passage of thirteen words": (" ".join(PASSAGE_WORDS[20:33]), (2, False)),
    "a passage of twelve words": (" ".join(PASSAGE_WORDS[20:32]), None),
    "the words in another order": (" ".join(sorted(PASSAGE_WORDS)), None),
    "a short item": (f"First, {SHORT_ITEM.lower()}.", (3, False)),
    "a part of a short item": ("Name the longest road", None),
    "an item too short to tell": ("Yes please", None),
    "only figures and names": ("Ann 1 km Bob 2 km Cy 3 km Di 4 km", None),
}


@pytest.fixture(scope="module")
def items(spark):
    texts = [
        None,
        BENCHMARK_ITEM,
        " ".join(PASSAGE_WORDS),
        SHORT_ITEM,
        "Yes please",
        "",
        "Al 5 m Bo 6 m Jo 7 m Ed 8 m",
    ]
    return create_df(
        spark,
        "item_id long, text string",
        *enumerate(texts),
        (1, BENCHMARK_ITEM),
        (9, BENCHMARK_ITEM),
    )


@pytest.fixture(scope="module")
def marked(spark, items):
    docs = create_documents_df(spark, [text for text, _ in CASES.values()])
    return dict(
        zip(CASES, collect_sorted(leaks.mark_contaminated(docs, items)), strict=True)
    )


@pytest.mark.parametrize("case", CASES)
def test_marks_contaminated_documents(marked, case):
    row, expected = marked[case], CASES[case][1]
    assert row.contaminated == bool(expected)
    assert (row.item_id, row.reparameterised) == (expected or (None, None))


def test_duplicate_items_count_once_per_id(marked):
    row = marked["other names, numbers and units"]
    assert (row.n_items, row.coverage, row.slot_consistency) == (2, 1.0, 1.0)


def test_reparameterised_short_item_requires_full_match(spark):
    item_texts = [
        "What is 15 percent of 240 dollars?",
        "Multiply 7 by 7 and add 7",
        "Find the total: 3 km, 4 km, 5 km",
        "She has 3 apples",
    ]
    expected = {
        "Try this. What is 20 percent of 300 dollars? Good luck.": 0,
        "What is 20 percent of 300 sheep?": None,
        "Multiply 4 by 4 and add 4": 1,
        "Multiply 4 by 5 and add 6": None,
        "Find the total: 6 miles, 7 miles, 8 miles": 2,
        "The stages: 6 miles, 7 miles, 8 miles": None,
        "He has 9 apples": None,
    }
    short_items_df = create_df(
        spark, "item_id long, text string", *enumerate(item_texts)
    )
    actual = collect_sorted(
        leaks.mark_contaminated(
            create_documents_df(spark, list(expected)), short_items_df
        )
    )
    assert {row.text: row.item_id for row in actual} == expected
    assert all(row.reparameterised for row in actual if row.contaminated)


def test_template_hashes_ignore_parameter_values():
    templates = [
        tokenize_verbatim_and_templated([text])[1]
        for text in (BENCHMARK_ITEM, QUESTION_VARIANT)
    ]
    assert templates[0].hashes.tolist() == templates[1].hashes.tolist()
    assert (templates[0].fillers != templates[1].fillers).sum() == 9


def test_saturated_filter_does_not_change_results(spark, items, monkeypatch):
    monkeypatch.setattr(leaks, "MAX_FILTER_CELLS", 1)
    docs = create_documents_df(spark, [text for text, _ in CASES.values()])
    clean_df = leaks.drop_contaminated(docs, items)
    assert clean_df.columns == docs.columns
    assert sorted(column(clean_df, "text")) == sorted(
        text for text, leak in CASES.values() if not leak
    )


def test_empty_benchmark_drops_no_documents(spark, items):
    assert (
        leaks.drop_contaminated(
            create_documents_df(spark, [BENCHMARK_ITEM, None]), items.limit(0)
        ).count()
        == 2
    )


def test_sample_contamination_matches_substring_search(spark, medium_fleet):
    item_texts = [item["text"].casefold() for item in sample(medium_fleet, "benchmark")]
    docs = sample(medium_fleet, "documents")
    expected = {
        doc["doc_id"]
        for doc in docs
        if any(item in doc["text"].casefold() for item in item_texts)
    }
    actual = queries.benchmark_contamination(spark, medium_fleet).collect()
    assert len(actual) == len(docs)
    assert expected and {row.doc_id for row in actual if row.contaminated} == expected
