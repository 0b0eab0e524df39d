"""Join helpers for skewed keys.

Adaptive query execution (AQE) splits a skewed partition only when both join inputs come directly
from a shuffle. A lookup just aggregated on the join key does not, so these joins use salting.
"""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.core.frames import flatten_struct, unique_column_name, with_known
from milepost.core.scratch import checkpoint_df
from milepost.functions.aggregates import total

MAX_BROADCAST_BYTES = 64 << 20
MAX_HOT_KEYS = 10_000

_SALT_MASK = 0b11111
_BYTES_PER_FIELD = 16


def attach_global_stats(df: DataFrame, stats: DataFrame) -> DataFrame:
    """Add the columns of a single-row aggregate to every row using a scalar subquery."""
    stats_struct = stats.select(F.struct(*stats.columns)).scalar()
    return df.withColumn("_stats", stats_struct).select(*df.columns, "_stats.*")


def fits_broadcast(df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES) -> bool:
    """Return whether ``df`` is small enough to broadcast. Estimating its size runs a Spark job.

    Always returns ``False`` if broadcast joins are disabled for the session.
    """
    if df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return False
    return estimate_size_bytes(df) <= max_bytes


def estimate_size_bytes(df: DataFrame) -> int:
    """Estimate the in-memory size of ``df`` in bytes. Runs a Spark job."""
    row_text_bytes = F.octet_length(F.struct(*df.columns).cast("string"))
    [(size_bytes,)] = df.agg(
        total(row_text_bytes + _BYTES_PER_FIELD * len(df.columns))
    ).collect()
    return size_bytes


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to ``df`` if its estimated size is within the broadcast limit."""
    return F.broadcast(df) if fits_broadcast(df) else df


def join_category(
    rows: DataFrame, lookup: DataFrame, key: str, how: str = "left", *, spread_by: str
) -> DataFrame:
    """Join on a skewed, low-cardinality key using salting.

    Spark broadcasts the lookup if it is small enough. Otherwise each key is distributed over 32
    salt buckets by hashing ``spread_by``, and AQE can split those partitions further.
    """
    salted_df = rows.withColumn("_salt", F.hash(spread_by).bitwiseAND(_SALT_MASK))
    replicated_df = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(_SALT_MASK)))
    )
    return salted_df.join(replicated_df, [key, "_salt"], how).drop("_salt")


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    *,
    weight: str,
    spread_by: Column | str,
    hot_keys: int = MAX_HOT_KEYS,
) -> DataFrame:
    """Left-join a lookup table of any size that has one row per key.

    The lookup is checkpointed and its size estimated first. A small lookup is broadcast, which
    avoids shuffling ``rows``. Otherwise, keys with more than 1 / ``hot_keys`` of the rows, based on
    the lookup's ``weight`` column, get salt buckets in proportion to their share. Their lookup rows
    are replicated to every bucket. Rows with a hot or null key are salted by ``spread_by``.
    The lookup's other columns overwrite columns of the same name in ``rows``.
    """
    value_cols = [column for column in lookup.columns if column not in (key, weight)]
    entry_col, salt_col, hash_col = (
        unique_column_name(rows, name) for name in ("_entry", "_salt", "_hashed")
    )
    entries_df = with_known(lookup, key).select(
        key, weight, F.struct(*value_cols).alias(entry_col)
    )
    entries_df = checkpoint_df(entries_df)
    if fits_broadcast(entries_df):
        return flatten_struct(
            _left_join(rows, F.broadcast(entries_df.drop(weight)), [key]), entry_col
        )

    # Safe to broadcast: fewer than hot_keys rows of two numbers, regardless of key or value size.
    skew_factor = F.try_divide(
        F.col(weight), entries_df.agg(F.sum(weight) / hot_keys).scalar()
    )
    hot_keys_df = (
        entries_df.select(F.xxhash64(key).alias(hash_col), skew_factor.alias(salt_col))
        .filter(F.col(salt_col) > 1)
        .groupBy(hash_col)
        .agg((F.ceil(F.max(salt_col)) + _SALT_MASK).alias(salt_col))
    )

    def with_salt(df: DataFrame, salt_expr: Column) -> DataFrame:
        joined_df = _left_join(
            df.withColumn(hash_col, F.xxhash64(key)),
            F.broadcast(hot_keys_df),
            [hash_col],
        )
        return joined_df.withColumn(salt_col, salt_expr).drop(hash_col)

    num_salts = F.coalesce(salt_col, F.lit(1))
    row_hash = F.xxhash64(spread_by)
    row_salt = F.when(F.col(key).isNull(), row_hash).when(
        num_salts > 1, F.pmod(row_hash, num_salts)
    )
    salted_df = with_salt(rows, row_salt.otherwise(0))
    replicated_df = with_salt(
        entries_df.drop(weight), F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return flatten_struct(
        _left_join(salted_df, replicated_df, [key, salt_col]).drop(salt_col), entry_col
    )


def _left_join(rows: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left-join on ``keys``, preserving the column order of ``rows`` (unlike a USING join)."""
    key_aliases = {key: unique_column_name(rows, f"_other_{key}") for key in keys}
    conditions = [F.col(key) == F.col(alias) for key, alias in key_aliases.items()]
    return rows.join(other.withColumnsRenamed(key_aliases), conditions, "left").drop(
        *key_aliases.values()
    )


def split_large_groups(
    df: DataFrame, key: str, max_rows: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into rows from groups of at most ``max_rows`` and rows from larger groups.

    The second result is ``None`` if there are no large groups. Group sizes are counted eagerly,
    reading only the key column.
    """
    large_groups_df = df.groupBy(key).count().filter(F.col("count") > max_rows)
    if large_groups_df.isEmpty():
        return df, None
    lookup_df = large_groups_df.withColumn("_large", F.lit(True))
    # Include the partition ID, since nothing else distinguishes exact duplicates.
    row_hash = F.hash(F.spark_partition_id(), *df.columns)
    flagged_df = join_lookup(df, lookup_df, key, weight="count", spread_by=row_hash)
    return (
        flagged_df.filter(F.col("_large").isNull()).drop("_large"),
        flagged_df.filter(F.col("_large")).drop("_large"),
    )


def null_safe_semi_join(
    rows: DataFrame, other: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return rows with a match in ``other`` on ``columns``, using null-safe equality."""
    return _null_safe_join(rows, other, columns, "left_semi")


def null_safe_anti_join(
    rows: DataFrame, other: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return rows with no match in ``other`` on ``columns``, using null-safe equality."""
    return _null_safe_join(rows, other, columns, "left_anti")


def _null_safe_join(
    rows: DataFrame, other: DataFrame, columns: Sequence[str], how: str
) -> DataFrame:
    renamed_df = other.select(*columns).toDF(
        *(f"_other_{column}" for column in columns)
    )
    conditions = (
        F.col(column).eqNullSafe(F.col(f"_other_{column}")) for column in columns
    )
    return rows.join(renamed_df, reduce(operator.and_, conditions), how)
