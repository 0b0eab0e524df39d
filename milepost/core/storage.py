"""File operations using the Hadoop FileSystem API, which supports any path Spark can read."""

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession


def join(folder: str, *names: str) -> str:
    """Join path components. Works for URIs, which ``pathlib`` would mangle."""
    return "/".join([str(folder).rstrip("/"), *names])


def unique_path(folder: str, prefix: str) -> str:
    """Generate a unique path under ``folder``."""
    return join(folder, f"{prefix}-{uuid.uuid4().hex}")


def get_file_system(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Fully qualify a path so the catalog does not resolve it against the warehouse directory."""
    fs, hadoop_path = get_file_system(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def is_subpath(spark: SparkSession, folder: str, path: str) -> bool:
    """Return whether ``path`` is ``folder`` or one of its descendants."""
    return join(qualify_path(spark, path), "").startswith(
        join(qualify_path(spark, folder), "")
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = get_file_system(spark, path)
    return fs.exists(hadoop_path)


def glob(spark: SparkSession, pattern: str) -> Iterator[str]:
    """Return an iterator over the paths matching a glob pattern."""
    fs, hadoop_path = get_file_system(spark, pattern)
    return (status.getPath().toString() for status in fs.globStatus(hadoop_path) or ())


def list_dirs_with_marker(spark: SparkSession, parent: str, marker: str) -> list[str]:
    """Return the sorted names of subdirectories of ``parent`` that contain the ``marker`` file."""
    return sorted(
        path.split("/")[-2] for path in glob(spark, join(parent, "*", marker))
    )


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file and any missing parent directories."""
    fs, hadoop_path = get_file_system(spark, path)
    fs.create(hadoop_path).close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create or overwrite a small text file."""
    fs, hadoop_path = get_file_system(spark, path)
    with closing(fs.create(hadoop_path)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    """Read the contents of a small text file."""
    fs, hadoop_path = get_file_system(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def list_dir(spark: SparkSession, folder: str) -> list[str]:
    """List the names of the files and subdirectories in ``folder``."""
    fs, hadoop_path = get_file_system(spark, folder)
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


@contextmanager
def temporary_path(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a unique, hidden staging path under ``parent`` and delete it recursively on exit."""
    path = unique_path(parent, "_staging")
    try:
        yield path
    finally:
        fs, hadoop_path = get_file_system(spark, path)
        fs.delete(hadoop_path, True)


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or directory. The destination must not already exist."""
    fs, hadoop_path = get_file_system(spark, path)
    if exists(spark, new_path) or not fs.rename(
        hadoop_path, get_file_system(spark, new_path)[1]
    ):
        raise OSError(f"cannot rename {path} to {new_path}")


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of a file or directory tree in bytes."""
    fs, hadoop_path = get_file_system(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def modified_at(spark: SparkSession, path: str) -> int:
    """Return the modification time in epoch milliseconds.

    For a directory, this is when an entry was last added or removed.
    """
    fs, hadoop_path = get_file_system(spark, path)
    return fs.getFileStatus(hadoop_path).getModificationTime()
