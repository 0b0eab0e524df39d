"""Column expressions and joins shared by the corpus operators. None of them uses Python UDFs."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.core.frames import flatten_struct, unique_column_name
from milepost.core.joins import join_lookup


def text_or_empty(text: Column | str) -> Column:
    """Return the text as valid UTF-8, or an empty string if it is null."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def text_digest(text: Column | str) -> Column:
    """Return the 16-byte MD5 digest of the text, for use as a compact shuffle key."""
    return F.unhex(F.md5(F.coalesce(text, F.lit(""))))


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, overwriting any with the same names."""
    temp_col = unique_column_name(df, "_fields")
    return flatten_struct(df.withColumn(temp_col, struct), temp_col)


def join_by_text_digest(docs: DataFrame, results_df: DataFrame, text: str) -> DataFrame:
    """Left join per-text results onto documents, using the text digest as the join key.

    ``results_df`` has one row per ``digest``, with its occurrence count in ``copies``. It is
    broadcast if its measured size is small enough; otherwise skewed keys are salted.
    """
    join_key = unique_column_name(docs, "_digest")
    keyed_docs = docs.withColumn(join_key, text_digest(text))
    lookup_df = results_df.withColumnRenamed("digest", join_key)
    salt_source = F.struct("*").cast("string")
    return join_lookup(
        keyed_docs, lookup_df, join_key, weight="copies", spread_by=salt_source
    ).drop(join_key)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark does not eliminate common subexpressions inside array lambdas.
    """
    return F.transform(F.array(value), lambda x: body(x))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of an array, such as a cumulative sum.

    The stride doubles on each pass. Appending to an array instead would take quadratic time.
    """

    def scan_step(acc: Column, stride: Column) -> Column:
        return F.transform(
            acc,
            lambda x, i: F.when(i >= stride, combine(acc[i - stride], x)).otherwise(x),
        )

    def scan(array: Column) -> Column:
        exponents = F.sequence(F.lit(0), F.log2(F.size(array) + 1).cast("int"))
        return F.aggregate(
            F.transform(exponents, lambda p: F.pow(2, p).cast("int")), array, scan_step
        )

    return let(values, scan)


def array_offsets(lengths: Column) -> Column:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return prefix_scan(F.array_prepend(lengths, 0), lambda a, b: a + b)


def indices(array: Column) -> Column:
    """Return the zero-based indices of an array."""
    return F.transform(array, lambda _, i: i)
