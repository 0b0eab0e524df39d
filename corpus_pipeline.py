"""Convert raw documents to token IDs: filter, deduplicate, decontaminate, redact, encode.

Each stage takes a Spark session, the previous stage's output, and the directory containing the
other input tables. Every stage except the last preserves its input columns.

    spark-submit --conf spark.checkpoint.dir=FOLDER corpus_pipeline.py TABLES OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.core import storage
from milepost.core.frames import unique_column_name
from milepost.core.scratch import create_scratch_dir
from milepost.llm.decontamination.leaks import drop_contaminated
from milepost.llm.dedup.classes import drop_near_duplicates
from milepost.llm.quality.classifier import drop_low_quality
from milepost.llm.queries import train_quality_model, read_table
from milepost.llm.secrets.scan import redact_secrets
from milepost.llm.tokens import pieces
from milepost.session import session_builder


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including null, empty and blank texts."""
    return drop_low_quality(docs, train_quality_model(spark, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the row with the smallest ID in each group."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and update ``n_chars``. Rows without secrets are unchanged."""
    original_col = unique_column_name(docs, "_original")
    redacted_df = redact_secrets(docs.withColumn(original_col, F.col("text")))
    n_chars = F.when(F.col("text") != F.col(original_col), F.length("text")).otherwise(
        F.col("n_chars")
    )
    return redacted_df.withColumn("n_chars", n_chars).drop(original_col)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add SentencePiece token IDs to each document. Null and empty texts produce no tokens."""
    return pieces.encode(docs)


STAGES = [
    ("quality", filter_quality),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("secrets", redact),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the pipeline on the documents in ``sf_dir``, writing each stage's output as Parquet.

    Pass the ``output_dir`` of an interrupted run to resume after its last completed stage.
    If omitted, outputs are kept in a shared scratch directory until the application exits.
    """
    output_dir = output_dir or create_scratch_dir(spark)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_dir = storage.join(output_dir, name)
        if not storage.list_dirs_with_marker(spark, stage_dir, "_SUCCESS"):
            stage(spark, docs, sf_dir).write.parquet(
                storage.unique_path(stage_dir, "attempt")
            )
        successful_attempt = storage.list_dirs_with_marker(
            spark, stage_dir, "_SUCCESS"
        )[0]
        docs = spark.read.parquet(storage.join(stage_dir, successful_attempt))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("tables", help="folder with documents, labels and benchmark")
    parser.add_argument("output", help="folder for the result of each stage")
    arguments = parser.parse_args()
    result = run(
        session_builder("corpus").getOrCreate(), arguments.tables, arguments.output
    )
    print(f"{result.count()} documents encoded")
