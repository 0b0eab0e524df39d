"""Contract tests for all document operators: edge-case rows, extra columns and empty input."""

import pytest
from pyspark.sql import functions as F

from milepost.llm.decontamination.leaks import mark_contaminated
from milepost.llm.dedup.classes import mark_near_duplicates
from milepost.llm.fingerprints import with_fingerprints
from milepost.llm.licenses.scan import find_licenses
from milepost.llm.quality.classifier import score_quality, train_line_model
from milepost.llm.secrets.scan import find_secrets
from milepost.llm.tokens.counts import count_tokens
from milepost.llm.tokens.pieces import encode
from tests.llm.made_up import EDGE_CASE_TEXTS, create_documents_df, generate_text
from tests.made_up_fleet import create_df

BENCHMARK_ITEM = generate_text(3, "item")
# The access key is fake.
TEXT_SUFFIX = f"\n{BENCHMARK_ITEM}\nReleased under the MIT License.\nAKIA{'Q7' * 8}"
LONG_TEXT = generate_text(20_000, "long") + TEXT_SUFFIX


def contamination(docs):
    return mark_contaminated(
        docs,
        create_df(docs.sparkSession, "item_id long, text string", (7, BENCHMARK_ITEM)),
    )


def quality(docs):
    train_df = create_documents_df(
        docs.sparkSession, [generate_text(30, 1), "$$$ BUY!!!\n" * 9] * 4
    )
    labels_df = train_df.select("doc_id", (1 - F.col("doc_id") % 2).alias("quality"))
    return score_quality(docs, train_line_model(train_df, labels_df))


# Each entry is (operator, output column, expected value for empty text, predicate on the value for
# LONG_TEXT). The long text checks that the operator reads to the end without truncating.
OPERATORS = [
    (contamination, "contaminated", False, bool),
    (encode, "n_pieces", 0, lambda count: count > 400_000),
    (find_secrets, "secrets", [], lambda spans: spans[0].end == len(LONG_TEXT)),
    (
        quality,
        "line_scores",
        [],
        lambda scores: len(scores) == LONG_TEXT.count("\n") + 1,
    ),
    (find_licenses, "license", None, "MIT".__eq__),
    (count_tokens, "n_words", 0, len(LONG_TEXT.split()).__eq__),
    (
        with_fingerprints,
        "fingerprint.levels[0].ends",
        [],
        lambda ends: ends[-1] == len(LONG_TEXT),
    ),
    (mark_near_duplicates, "class_size", 2, (2).__eq__),
]
parametrize_operators = pytest.mark.parametrize(
    ("operator", "result", "of_empty", "holds_of_long"),
    OPERATORS,
    ids=[operator.__name__ for operator, *_ in OPERATORS],
)
CONFLICTING_COLUMNS = (
    "_fields _digest _ENTRY _salt _hashed _class digest copies size node a.b".split()
)


@parametrize_operators
def test_handles_edge_case_rows_and_conflicting_columns(
    strained_spark, operator, result, of_empty, holds_of_long
):
    input_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (90, LONG_TEXT),
        (90, LONG_TEXT),
        (None, "without an id"),
    ]
    docs = create_df(strained_spark, "doc_id long, text string", *input_rows)
    docs = docs.union(strained_spark.sql("SELECT 91, string(X'6E6F74FF555446')"))
    overwritten_col = result.partition(".")[0]
    docs = docs.withColumns(
        {name: F.lit(name) for name in [*CONFLICTING_COLUMNS, overwritten_col]}
    )

    output_df = operator(docs)
    assert output_df.columns[: len(docs.columns)] == docs.columns
    assert len(set(output_df.columns)) == len(output_df.columns)
    actual = output_df.select(
        "doc_id", F.expr(result), *(f"`{name}`" for name in CONFLICTING_COLUMNS)
    ).collect()
    assert len(actual) == len(input_rows) + 1
    assert all(list(row[2:]) == CONFLICTING_COLUMNS for row in actual)
    values_by_id = {row[0]: row[1] for row in actual}
    assert values_by_id[0] == values_by_id[1] == of_empty
    assert [row[1] for row in actual if row[0] == 90] == [values_by_id[90]] * 2
    assert holds_of_long(values_by_id[90]) is True


@parametrize_operators
def test_empty_input_returns_no_rows(spark, operator, result, of_empty, holds_of_long):
    assert operator(create_documents_df(spark, [])).selectExpr(result).collect() == []
