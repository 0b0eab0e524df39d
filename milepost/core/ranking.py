"""Top-k selection and exact ranking for groups that are too large to sort in a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from milepost.core.scratch import checkpoint_df

PARTITION_ID = "_slice"


def top_k_by_scores(
    df: DataFrame,
    scores: Mapping[str, Column],
    k: int,
    label_col: str,
    tie_breaker: str,
) -> DataFrame:
    """Return the top ``k`` rows for each score in a single pass, with nulls sorted last.

    Adds the score name in ``label_col`` and a 1-based ``place``. Spark applies the limit before
    the shuffle, so each task shuffles at most ``k`` rows per score.
    """
    score_structs = (
        F.struct(F.lit(name).alias(label_col), score.cast("double").alias("_score"))
        for name, score in scores.items()
    )
    rank_window = Window.partitionBy(label_col).orderBy(
        F.desc_nulls_last("_score"), tie_breaker
    )
    return (
        df.select(F.inline(F.array(*score_structs)), "*")
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= k)
        .select(label_col, "place", *df.columns)
    )


def range_partition(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Range-partition ``df`` evenly by ``order_by`` and add a partition ID column.

    The sort key should be unique, since equal keys share a partition. Spark samples to choose
    range boundaries, so the result is checkpointed to stop a recomputation from changing them.
    """
    return checkpoint_df(
        df.repartitionByRange(*order_by).withColumn(
            PARTITION_ID, F.spark_partition_id()
        )
    )


def with_running_total(
    df: DataFrame,
    amount: Column,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
) -> DataFrame:
    """Add the inclusive ``running_total`` and the ``group_total`` of ``amount`` for each group.

    ``order_by`` must be unique within a group, and ``group_cols`` must not be null. Each partition
    is summed independently, then offset by the totals of the preceding partitions.
    """
    partitioned_df = range_partition(df, *group_cols, *order_by)
    partition_cols = [*group_cols, PARTITION_ID]
    subtotals_df = partitioned_df.groupBy(*partition_cols).agg(
        F.sum(amount).alias("_size")
    )
    group_total = (
        F.sum("_size").over(Window.partitionBy(*group_cols)).alias("group_total")
    )
    running_window = (
        Window.partitionBy(*partition_cols)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        partitioned_df.withColumn("_local", F.sum(amount).over(running_window))
        .join(
            subtotals_df.select(
                *partition_cols,
                _partition_offset(group_cols).alias("_offset"),
                group_total
            ),
            partition_cols,
        )
        .withColumn("running_total", F.col("_offset") + F.col("_local"))
        .select(*df.columns, "running_total", "group_total")
    )


def with_competition_ranks(
    df: DataFrame,
    rank_groups: Mapping[str, Sequence[str]],
    sort_key: Column,
    row_id: str,
) -> DataFrame:
    """Rank rows by ascending ``sort_key``. Ties share a rank and leave a gap (1, 1, 3).

    ``rank_groups`` maps each output rank column to its grouping columns. Rows with a null grouping
    column get a null rank. ``row_id`` lets ties of any size span multiple partitions.
    """
    partitioned_df = range_partition(
        df.withColumn("_standing", sort_key), "_standing", row_id
    )
    ranked_df = partitioned_df
    for rank_col, group_cols in rank_groups.items():
        partition_cols = [*group_cols, PARTITION_ID]
        local_rank = F.rank().over(
            Window.partitionBy(*partition_cols).orderBy("_standing")
        )
        offsets_df = _partition_rank_offsets(
            partitioned_df.withColumn("_local", local_rank), group_cols
        )
        first_rank = F.when(F.col("_local") == 1, F.col("_first_rank"))
        ranked_df = (
            ranked_df.withColumn("_local", local_rank)
            .join(offsets_df, partition_cols, "left")
            .withColumn(
                rank_col, first_rank.otherwise(F.col("_offset") + F.col("_local"))
            )
            .drop("_local", "_offset", "_first_rank")
        )
    return ranked_df.select(*df.columns, *rank_groups)


def _partition_rank_offsets(
    local_ranks_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute each partition's row offset and first rank, accounting for cross-partition ties."""
    partition_stats_df = local_ranks_df.groupBy(*group_cols, PARTITION_ID).agg(
        F.count("*").alias("_size"),
        F.min("_standing").alias("_first"),
        F.max("_standing").alias("_last"),
        F.max("_local").alias("_last_local"),
    )
    ordered_window = Window.partitionBy(*group_cols).orderBy(PARTITION_ID)
    last_key_window = Window.partitionBy(*group_cols, "_last")
    continues_tie = F.lag("_last").over(ordered_window) == F.col("_first")
    first_rank = F.when(continues_tie, F.lag("_last_rank").over(ordered_window))
    return (
        partition_stats_df.withColumn("_offset", _partition_offset(group_cols))
        .withColumn(
            "_last_rank",
            F.min(F.col("_offset") + F.col("_last_local")).over(last_key_window),
        )
        .withColumn("_first_rank", first_rank.otherwise(F.col("_offset") + 1))
        .select(*group_cols, PARTITION_ID, "_offset", "_first_rank")
    )


def _partition_offset(group_cols: Sequence[str]) -> Column:
    """Sum the sizes of a group's preceding partitions. The window has one row per partition."""
    return F.sum("_size").over(
        Window.partitionBy(*group_cols).orderBy(PARTITION_ID)
    ) - F.col("_size")
