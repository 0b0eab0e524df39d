"""Lead and lag over a global ordering, using one shuffle and no unpartitioned window."""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_neighbours(
    df: DataFrame, value: Column, offsets: Sequence[int], tie_breaker: Column
) -> DataFrame:
    """Add a ``neighbours`` array with the ``value`` at each row offset, or null if out of bounds.

    Rows are ordered by the string column ``key``, which must be non-null and should be nearly
    unique, and then by ``tie_breaker``. They are split into balanced range partitions on ``key``
    alone. Rows near a boundary are replicated to the adjacent partitions, so the result does not
    depend on the partition boundaries.
    """
    overlap = max(map(abs, offsets))
    boundary_keys, splits = _collect_partition_boundaries(df, overlap)
    key = F.col("key")
    partition_id = _search_sorted(
        [boundary_keys[split] for split in splits], key, inclusive=True
    )
    lower_bounds = [boundary_keys[max(split - overlap, 0)] for split in splits]
    upper_bounds = [
        boundary_keys[min(split + overlap, len(boundary_keys)) - 1] for split in splits
    ]
    target_partitions = F.sequence(
        _search_sorted(upper_bounds, key, inclusive=False),
        _search_sorted(lower_bounds, key, inclusive=True),
    )
    window = Window.partitionBy("range").orderBy(key, "tie")
    return (
        df.withColumns(
            {
                "own": partition_id,
                "tie": tie_breaker,
                "range": F.explode(target_partitions),
            }
        )
        .repartitionById(len(splits) + 1, "range")
        .withColumn(
            "neighbours",
            F.array(*(F.lead(value, offset).over(window) for offset in offsets)),
        )
        .filter(F.col("range") == F.col("own"))
        .drop("own", "tie", "range")
    )


def _collect_partition_boundaries(
    df: DataFrame, overlap: int
) -> tuple[list[str], list[int]]:
    """Collect the first and last ``overlap`` keys of each range partition.

    Return the sorted keys and the indices at which each partition after the first starts.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    window = Window.partitionBy("part").orderBy("key")
    lag_key, lead_key = (
        F.lead("key", offset).over(window) for offset in (-overlap, overlap)
    )
    rows = sorted(
        df.select("key")
        .repartitionByRange(num_partitions, "key")
        .select(F.spark_partition_id().alias("part"), "key")
        .withColumn("is_edge", lag_key.isNull() | lead_key.isNull())
        .filter("is_edge")
        .collect()
    )
    splits = [i for i in range(1, len(rows)) if rows[i]["part"] != rows[i - 1]["part"]]
    return [row["key"] for row in rows], splits


def _search_sorted(bounds: list[str], key: Column, inclusive: bool) -> Column:
    """Count the sorted bounds below ``key`` (or equal, if ``inclusive``) using binary search."""
    bounds_array = F.from_json(F.lit(json.dumps(bounds)), "array<string>")

    def advance(count: Column, stride: Column) -> Column:
        bound = F.get(bounds_array, count + stride - 1)
        return F.when(
            bound <= key if inclusive else bound < key, count + stride
        ).otherwise(count)

    strides = [1 << bit for bit in range(len(bounds).bit_length(), -1, -1)]
    return F.aggregate(F.lit(strides), F.lit(0), advance)
