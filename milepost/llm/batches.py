"""Python functions over Arrow batches, with working memory that does not follow the batch size."""

import sys
from collections.abc import Callable, Hashable, Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

SLICE_BYTES = 1 << 20


def slices(rows: pa.Array | pa.RecordBatch) -> Iterator[pa.Array | pa.RecordBatch]:
    """Cut rows, in order, into parts of at most ``SLICE_BYTES``. A larger row is a part alone."""
    if len(rows) <= 1 or rows.nbytes <= SLICE_BYTES:
        yield rows
    else:
        yield from slices(rows.slice(0, len(rows) // 2))
        yield from slices(rows.slice(len(rows) // 2))


def arrow_type(ddl: str) -> pa.DataType:
    """The Arrow form of a Spark type or list of columns."""
    return to_arrow_type(DataType.fromDDL(ddl))


def array_udf(function: Callable[..., pa.Array], ddl: str) -> Callable[..., Column]:
    """A column function that maps slices of Arrow arrays to an array of the same length."""

    def by_slice(*columns: pa.Array) -> pa.Array:
        batch = pa.record_batch(
            list(columns), names=[str(i) for i in range(len(columns))]
        )
        return pa.concat_arrays([function(*part.columns) for part in slices(batch)])

    by_slice.__name__ = function.__name__
    return F.arrow_udf(by_slice, ddl)


def scalar_udf(function: Callable[..., object], ddl: str) -> Callable[..., Column]:
    """An ``array_udf`` for work that is done text by text, such as parsing."""
    result = arrow_type(ddl)

    def by_value(*columns: pa.Array) -> pa.Array:
        return pa.array(
            list(map(function, *(column.to_pylist() for column in columns))), result
        )

    by_value.__name__ = function.__name__
    return array_udf(by_value, ddl)


def map_slices(
    df: DataFrame, function: Callable[..., Iterable[dict[str, object]]], ddl: str
) -> DataFrame:
    """Replace each slice of a frame by the tables, as columns by name, that ``function`` yields."""
    schema = pa.schema(arrow_type(ddl))

    def by_slice(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chain.from_iterable(map(slices, batches)):
            for columns in function(*part.columns):
                yield pa.record_batch(columns, schema=schema)

    by_slice.__name__ = function.__name__
    return df.mapInArrow(by_slice, ddl)


def flat_map_rows(
    df: DataFrame, function: Callable[..., Iterable[dict]], ddl: str
) -> DataFrame:
    """Replace each row by those that ``function`` yields for its values, however many they are."""
    schema = pa.schema(arrow_type(ddl))

    def by_row(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for part in chain.from_iterable(map(slices, batches)):
            for row in chain.from_iterable(
                map(function, *(c.to_pylist() for c in part.columns))
            ):
                held.append(row)
                size += sum(map(sys.getsizeof, row.values()))
                if size >= SLICE_BYTES:
                    yield pa.RecordBatch.from_pylist(held, schema)
                    held, size = [], 0
        yield pa.RecordBatch.from_pylist(held, schema)

    by_row.__name__ = function.__name__
    return df.mapInArrow(by_row, ddl)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where parts of these lengths begin when laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    """The values between each bound and the next."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


class BoundedCache(dict):
    """A function's results by argument. It starts afresh when it holds ``capacity`` of them."""

    def __init__(self, function: Callable, capacity: int = 1 << 18):
        super().__init__()
        self.function, self.capacity = function, capacity

    def __missing__(self, key: Hashable) -> object:
        if len(self) >= self.capacity:
            self.clear()
        self[key] = value = self.function(key)
        return value
