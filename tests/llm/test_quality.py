"""Tests for the CRF against brute-force enumeration and the classifier on held-out documents."""

import zlib
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from milepost.llm import queries
from milepost.llm.quality import classifier, crf
from tests.compare import column
from tests.llm.made_up import create_documents_df, collect_sorted, sample
from tests.made_up_fleet import create_df

# Synthetic spam used as low-quality input.
SPAM_TEXT = "BUY!! NOW!! CHEAP!! PILLS!! " * 12


@pytest.fixture(scope="module")
def model(spark, medium_fleet):
    return queries.train_quality_model(spark, medium_fleet)


def test_forward_backward_matches_brute_force_enumeration():
    scores = np.random.default_rng(1).normal(size=7) * 2
    couplings = np.array([0, 1, 1, 0, 2, -1, 1.0])
    labellings = np.array(list(product([0, 1], repeat=7)))
    agreements = labellings == np.roll(labellings, 1, axis=1)
    weights = np.exp(labellings @ scores + agreements @ couplings)
    marginals, agreement_probs, log_partition = crf.forward_backward(scores, couplings)
    assert marginals == pytest.approx(weights @ labellings / weights.sum())
    assert agreement_probs[1:] == pytest.approx(
        (weights @ agreements / weights.sum())[1:]
    )
    assert log_partition == pytest.approx(np.log(weights.sum()))


def test_fit_recovers_label_transition_rate():
    rng = np.random.default_rng(2)
    labels = np.cumsum(rng.random(8000) < 0.1) % 2 * 1.0
    features = rng.normal(size=(8000, 2)) + labels[:, None]
    fitted_model = crf.fit(features, np.zeros(8000), labels, penalty=1.0)
    assert fitted_model.coupling == pytest.approx(np.log(9), abs=0.15)
    assert (
        (fitted_model.marginals(features, np.zeros(8000)) > 0.5) == labels
    ).mean() > 0.85


def test_held_out_accuracy(spark, medium_fleet):
    labels = {row["doc_id"]: row["quality"] for row in sample(medium_fleet, "labels")}
    scored_rows = queries.quality_scores(spark, medium_fleet).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in scored_rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
        for row in scored_rows
    )
    for label in (0, 1):
        predictions = [
            row.predicted
            for row in scored_rows
            if row.held_out and labels.get(row.doc_id) == label
        ]
        assert predictions.count(label) >= 0.95 * len(predictions) > 0


def test_model_is_independent_of_held_out_labels_and_row_order(
    spark, medium_fleet, model, tmp_path
):
    flipped_labels = [
        (
            row | {"quality": 1 - row["quality"]}
            if zlib.crc32(b"%d" % row["doc_id"]) % 5 == 0
            else row
        )
        for row in sample(medium_fleet, "labels")
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    pq.write_table(
        pa.Table.from_pylist(sample(medium_fleet, "documents")[::-1]),
        tmp_path / "documents.parquet",
    )
    assert queries.train_quality_model(spark, str(tmp_path)).weights == pytest.approx(
        model.weights
    )


def test_lines_are_scored_individually_and_weighted_by_length(
    spark, medium_fleet, model
):
    high_quality_ids = {
        row["doc_id"] for row in sample(medium_fleet, "labels") if row["quality"]
    }
    texts = [
        doc["text"]
        for doc in sample(medium_fleet, "documents")
        if doc["doc_id"] in high_quality_ids
    ]
    high_quality_lines = [
        line for text in texts for line in text.split("\n") if 200 < len(line) < 400
    ][:3]
    lines = [*high_quality_lines, SPAM_TEXT, SPAM_TEXT * 9]
    docs = create_documents_df(spark, ["\n\n".join(lines), "\n".join(lines[:4]), None])
    mixed_doc, *_ = collect_sorted(classifier.score_quality(docs, model))
    assert [score > 0.5 for score in mixed_doc.line_scores] == [
        True,
        True,
        True,
        False,
        False,
    ]
    assert mixed_doc.score == pytest.approx(
        np.average(mixed_doc.line_scores, weights=list(map(len, lines)))
    )
    assert column(classifier.drop_low_quality(docs, model), "doc_id") == [1]


def test_unusable_labels_produce_neutral_model(spark):
    docs = create_documents_df(spark, ["Some text.", SPAM_TEXT, None])
    labels_df = create_df(
        spark,
        "doc_id long, quality int",
        (0, None),
        (1, 0),
        (1, 1),
        (2, 1),
        (9, 0),
        (None, 1),
    )
    neutral_model = classifier.train_line_model(docs, labels_df)
    assert column(classifier.score_quality(docs, neutral_model), "score") == [
        0.5,
        0.5,
        0.0,
    ]
