"""Predefined corpus queries that take a SparkSession and a directory of Parquet tables.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``pages`` (page_id, url,
html), ``benchmark`` (item_id, text) and ``labels`` (doc_id, quality), each as ``<name>.parquet``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.core import storage
from milepost.core.scratch import create_scratch_dir
from milepost.llm.decontamination.leaks import mark_contaminated
from milepost.llm.dedup.classes import mark_near_duplicates
from milepost.llm.licenses.scan import find_licenses
from milepost.llm.quality import classifier
from milepost.llm.quality.crf import LineModel
from milepost.llm.secrets import scan
from milepost.llm.tokens import counts, pieces
from milepost.llm.web.main_text import extract_main_text
from milepost.llm.web.warc_reader import read_warc
from milepost.llm.web.warc_writer import extract_page_id, write_warc

_ROW_GROUP_MEGABYTES = 128


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from ``data_dir``.

    A single small file is often one row group, which only one task can read. Such a table is
    repartitioned across the cores, with at least 1 MB per partition, since text processing costs
    far more than the shuffle.
    """
    path = storage.join(data_dir, f"{name}.parquet")
    df = spark.read.parquet(path)
    size_mb = (
        storage.size_in_bytes(spark, path) >> 20 if len(df.inputFiles()) == 1 else 0
    )
    if 1 < size_mb <= _ROW_GROUP_MEGABYTES:
        return df.repartition(min(size_mb, spark.sparkContext.defaultParallelism))
    return df


def train_quality_model(spark: SparkSession, data_dir: str) -> LineModel:
    """Train the line-level quality model on the ``labels`` table, excluding the holdout set."""
    labels = read_table(spark, data_dir, "labels").filter(~classifier.is_held_out())
    return classifier.train_line_model(_read_document_texts(spark, data_dir), labels)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, verbatim or with different parameters."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return mark_contaminated(_read_document_texts(spark, data_dir), benchmark).drop(
        "text"
    )


def sentencepiece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they round-trip to the original text."""
    return pieces.encode(_read_document_texts(spark, data_dir)).drop("text")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end`` spans, with counts by kind.

    ``base_sha256`` hashes only the pattern-matched spans. Unlike random-token spans, these do not
    depend on the rest of the corpus, so the hash is comparable across scans.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        parts = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(parts, ",")

    return scan.find_secrets(_read_document_texts(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in scan.PATTERNS
        ),
        F.sha2(format_spans(filter_by_kind(*scan.PATTERNS)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
        F.size(filter_by_kind(scan.RANDOM)).cast("long").alias("n_random"),
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main content as plain text."""
    return extract_main_text(
        read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality scores, predicted label and holdout flag."""
    return classifier.score_quality(
        _read_document_texts(spark, data_dir), train_quality_model(spark, data_dir)
    ).select(
        "doc_id",
        classifier.is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= classifier.MIN_SCORE).cast("int").alias("predicted"),
        "line_scores",
    )


def license_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences detected in each document, with their offsets."""
    return find_licenses(_read_document_texts(spark, data_dir)).select(
        "doc_id", "license", "licenses"
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as WARC, read them back and return each record's metadata."""
    archive_dir = storage.join(create_scratch_dir(spark), "archives")
    write_warc(read_table(spark, data_dir, "pages"), archive_dir)
    return read_warc(spark, archive_dir).select(
        extract_page_id("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        extract_page_id("refers_to").alias("refers_to"),
        "status",
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words and greedily matched subword tokens in each document."""
    return counts.count_tokens(_read_document_texts(spark, data_dir)).drop("text")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates."""
    return mark_near_duplicates(_read_document_texts(spark, data_dir)).drop("text")


def _read_document_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")
