"""Shared job helpers for step errors, concurrency, row count checks, reporting and publishing."""

import logging
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from milepost.core import storage
from milepost.errors import RowCountError, StepFailedError
from milepost.sources.catalog import table_sink
from milepost.sources.csv_files import write_csv

log = logging.getLogger("milepost")

T = TypeVar("T")

_MAX_CONCURRENT_ACTIONS = 8


@contextmanager
def step(name: str) -> Iterator[None]:
    """Log the start of a step and wrap any exception in a ``StepFailedError`` with its name."""
    log.info("%s", name)
    try:
        yield
    except Exception as error:
        raise StepFailedError(name, error) from error


@contextmanager
def started_together(
    spark: SparkSession, tasks: Iterable[Callable[[], T]]
) -> Iterator[list[Future[T]]]:
    """Submit independent Spark actions concurrently so small ones do not leave the cluster idle.

    Yields their futures. On exit, waits for running tasks and cancels pending ones.
    """
    pool = ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS)
    try:
        yield [pool.submit(inheritable_thread_target(spark)(task)) for task in tasks]
    finally:
        pool.shutdown(cancel_futures=True)


def run_concurrently(spark: SparkSession, tasks: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent Spark actions concurrently. Return their results or raise the first error."""
    with started_together(spark, tasks) as futures:
        return [future.result() for future in futures]


def require_row_count(description: str, actual: int, expected: int) -> None:
    """Raise ``RowCountError`` if the row counts differ, indicating dropped or duplicated rows."""
    if actual != expected:
        raise RowCountError(f"{description}: expected {expected} rows, found {actual}")


def write_job_report(
    df: DataFrame, output: str, report_name: str, single_file: bool = False
) -> None:
    """Write a full job report as CSV under ``<output>/reports``, overwriting the previous one."""
    path = storage.join(output, "reports", report_name)
    write_csv(df, path, single_file=single_file)
    log.info("reported %s", path)


def publish(
    df: DataFrame, name: str, database: str, output: str, single_file: bool = False
) -> DataFrame:
    """Overwrite a table, export it as CSV under the same name, and return the written rows."""
    table_df = table_sink(df, database, name)
    write_csv(table_df, storage.join(output, name), single_file=single_file)
    return table_df
