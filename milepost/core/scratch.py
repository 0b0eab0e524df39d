"""Helpers for persisting intermediate results to shared storage so they survive executor loss."""

import atexit
import shutil
import tempfile
import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from milepost.core import storage
from milepost.errors import ConfigurationError

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Prevent concurrent steps from each setting a different checkpoint directory.
_CHECKPOINT_DIR_LOCK = threading.Lock()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, setting it on the SparkContext if needed.

    Local sessions default to a temporary directory that is deleted when the application exits.
    On a cluster the directory must be configured, because a local temporary directory is not
    shared between nodes.
    """
    sc = spark.sparkContext
    with _CHECKPOINT_DIR_LOCK:
        current_dir = sc.getCheckpointDir()
        checkpoint_dir = (
            spark.conf.get(CHECKPOINT_DIR_KEY, None)
            or current_dir
            or _create_local_checkpoint_dir(sc.master)
        )
        if not current_dir:
            sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def _create_local_checkpoint_dir(master: str) -> str:
    if not master.startswith("local"):
        raise ConfigurationError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that executors share"
        )
    temp_dir = tempfile.mkdtemp(prefix="milepost-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def create_scratch_dir(spark: SparkSession) -> str:
    """Create an empty directory on shared storage that is deleted when the application exits."""
    path = storage.unique_path(get_checkpoint_dir(spark), "milepost")
    fs, hadoop_path = storage.get_file_system(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


def checkpoint_df(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage and return the checkpointed DataFrame."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialize_as_parquet(df: DataFrame) -> DataFrame:
    """Like ``checkpoint_df``, but uses Parquet for compression and column pruning."""
    path = storage.join(create_scratch_dir(df.sparkSession), "rows")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` within a ``with`` block, keeping its lineage to recompute lost partitions."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()
