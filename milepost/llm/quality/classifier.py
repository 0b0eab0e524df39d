"""Train the line-level quality model on labelled documents and use it to score a corpus."""

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.core.scratch import checkpoint_df
from milepost.llm.batches import array_udf, lengths_to_offsets, to_list_array
from milepost.llm.columns import text_or_empty, with_struct_fields
from milepost.llm.quality import crf
from milepost.llm.quality.lines import extract_line_features

MIN_SCORE = 0.3


def is_held_out(doc_id: Column | str = "doc_id") -> Column:
    """Return whether an id is in the deterministic 20% holdout set. False for null ids."""
    id_string = F.concat_ws("", doc_id)
    return F.isnotnull(doc_id) & (F.crc32(id_string) % 5 == 0)


def train_line_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 5_000,
    max_lines: int = 48,
    penalty: float = 3.0,
    text: str = "text",
) -> crf.LineModel:
    """Fit the CRF to ``labels``, which maps each ``doc_id`` to a ``quality`` of 1 or 0.

    The training sample is limited to the ``max_documents`` labelled documents with the lowest id
    hashes. Each contributes up to ``max_lines`` consecutive lines, at an offset derived from a hash
    of its text. Lines inherit their document's label. Documents are concatenated two per sequence,
    since a CRF that never saw a label transition would give all lines of a document the same label.

    Null labels, conflicting labels, ids without a document and blank texts are excluded, and ids
    are deduplicated. With no training examples, the model predicts 0.5 for every line.
    """
    sampled_labels = checkpoint_df(
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("quality"))
        .filter(F.col("quality").isin(0, 1))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_documents)
    )

    def sample_lines(texts: pa.Array) -> pa.Array:
        texts = texts.to_pylist()
        lines = extract_line_features(texts)
        line_counts = np.bincount(lines.owners, minlength=len(texts))
        sample_sizes = np.minimum(line_counts, max_lines)
        starts = np.array([zlib.crc32(doc.encode()) for doc in texts]) % (
            line_counts - sample_sizes + 1
        )
        positions = (
            np.arange(len(lines.owners))
            - (lengths_to_offsets(line_counts)[:-1] + starts)[lines.owners]
        )
        features = lines.features[(positions >= 0) & (positions < max_lines)]
        return to_list_array(
            features.ravel(), lengths_to_offsets(sample_sizes * features.shape[1])
        )

    sample = (
        docs.select("doc_id", F.col(text).alias("text"))
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "quality")
        .agg(F.max(text_or_empty("text")).alias("text"))
        .select(
            F.xxhash64("doc_id").alias("order"),
            "quality",
            array_udf(sample_lines, "array<double>")("text").alias("features"),
        )
        .toArrow()
        .sort_by("order")
    )
    features = sample["features"].combine_chunks()
    num_features = extract_line_features([]).features.shape[1]
    doc_indices = features.value_parent_indices().to_numpy()[::num_features]
    line_labels = sample["quality"].to_numpy()[doc_indices]
    return crf.fit(
        features.flatten().to_numpy().reshape(-1, num_features),
        doc_indices // 2,
        line_labels,
        penalty,
    )


def score_quality(
    docs: DataFrame, model: crf.LineModel, text: str = "text"
) -> DataFrame:
    """Add ``line_scores`` and an overall ``score`` to each document, without a shuffle.

    A line's score is its marginal probability of being good; blank lines are skipped. The document
    score is the length-weighted mean of its line scores, i.e. the expected fraction of good text.
    Null, empty and blank texts score 0. Scores depend only on the text column.
    """
    return with_struct_fields(docs, _predict_scores(model, text))


def drop_low_quality(
    docs: DataFrame,
    model: crf.LineModel,
    min_score: float = MIN_SCORE,
    text: str = "text",
) -> DataFrame:
    """Keep documents that score at least ``min_score``, leaving their columns unchanged."""
    return docs.filter(_predict_scores(model, text)["score"] >= min_score)


def _predict_scores(model: crf.LineModel, text: str) -> Column:
    def score_lines(texts: pa.Array) -> pa.Array:
        lines = extract_line_features(texts.to_pylist())
        marginals = model.marginals(lines.features, lines.owners)
        weighted_sums, total_lengths, line_counts = (
            np.bincount(lines.owners, weights, len(texts))
            for weights in (marginals * lines.lengths, lines.lengths, None)
        )
        doc_scores = pa.array(
            np.minimum(weighted_sums / np.maximum(total_lengths, 1), 1.0)
        )
        line_scores = to_list_array(
            marginals.astype(np.float32), lengths_to_offsets(line_counts)
        )
        return pa.StructArray.from_arrays(
            [doc_scores, line_scores], ["score", "line_scores"]
        )

    return array_udf(score_lines, "score double, line_scores array<float>")(
        text_or_empty(text)
    )
