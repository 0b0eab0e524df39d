"""Find each page's partner: the nearest non-duplicate page on the same host.

For most pages this is an adjacent page in URL order. Consecutive mutual duplicates form a run,
which is skipped in one step regardless of its length by comparing only against its nearest page.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import accumulate
from os.path import commonprefix

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from milepost.core.joins import join_lookup
from milepost.core.scratch import materialize_as_parquet
from milepost.llm.batches import scalar_udf
from milepost.llm.neighbours import with_neighbours
from milepost.llm.web.alignment import lcs_positions

DUPLICATE_THRESHOLD = 0.8

_COMPARISON_SCHEMA = (
    "is_copy boolean, common_path int, partner_url string, shared array<int>"
)


def find_partners(pages: DataFrame) -> DataFrame:
    """Return the ``id``, ``partner_url`` and ``shared`` line positions of pages with a partner.

    Input pages have a unique ``id``, a sort ``key`` and an ``outline`` struct: host, path, url,
    heading, and line hashes and sizes. The nearest non-duplicates on each side are ranked by
    longest common path prefix, then fewest intervening runs, with ties going to the later page.
    """
    compared = materialize_as_parquet(
        _compare_with_neighbours(pages.filter(F.col("outline.host") != ""))
    )
    adjacent = compared.select("id", F.lit(1).alias("distance"), F.inline("sides"))
    candidates = reduce(
        DataFrame.unionByName, _compare_past_duplicates(compared), adjacent
    )
    rank = F.struct(-F.col("comparison.common_path"), "distance", -F.col("side"))
    return (
        candidates.filter(~F.col("comparison.is_copy"))
        .groupBy("id")
        .agg(F.min_by("comparison", rank).alias("best"))
        .select("id", "best.partner_url", "best.shared")
    )


def _compare_with_neighbours(pages: DataFrame) -> DataFrame:
    """Add both neighbour comparisons (``sides``) and run boundary flags (``begins``, ``ends``)."""
    sides_schema = (
        f"sides array<struct<side int, comparison struct<{_COMPARISON_SCHEMA}>>>"
    )
    compare_udf = scalar_udf(
        _compare_sides, f"begins boolean, ends boolean, {sides_schema}"
    )
    return (
        with_neighbours(pages, F.col("outline"), [-1, 1], F.xxhash64("outline"))
        .withColumn("beside", compare_udf("outline", "neighbours"))
        .select(
            "id", "key", "outline", "beside.*", F.spark_partition_id().alias("part")
        )
    )


def _compare_sides(page: dict, neighbours: list[dict | None]) -> tuple:
    comparisons = [_compare(page, other) for other in neighbours]
    # Require mutual duplicates, or a template-only page would merge two articles into one run.
    is_run_start, is_run_end = (
        not (comparison and comparison["is_copy"] and _compare(other, page)["is_copy"])
        for comparison, other in zip(comparisons, neighbours)
    )
    return is_run_start, is_run_end, list(zip((-1, 1), comparisons))


def _compare(page: dict, other: dict | None) -> dict | None:
    """Return the overlap between two pages, or None if ``other`` is missing or on another host."""
    if other is None or other["host"] != page["host"]:
        return None
    sizes = page["sizes"]
    shared = lcs_positions(page["hashes"], other["hashes"])
    same_heading = page["heading"] is not None and page["heading"] == other["heading"]
    min_overlap = (DUPLICATE_THRESHOLD if same_heading else 1) * sum(sizes)
    return {
        "is_copy": sum(sizes[pos] for pos in shared) >= min_overlap,
        "common_path": len(commonprefix([other["path"], page["path"]])),
        "partner_url": other["url"],
        "shared": sorted(shared),
    }


def _compare_past_duplicates(compared: DataFrame) -> Iterator[DataFrame]:
    """Yield run comparisons, doubling the search range until a non-duplicate or host boundary."""
    # Skip pages without text: they count as duplicates of every page, so cannot have a partner.
    needs_search = F.col("comparison.is_copy") & (F.array_max("outline.sizes") > 0)
    if compared.select("outline", F.inline("sides")).filter(needs_search).isEmpty():
        return
    pages = materialize_as_parquet(_with_run_ids(compared))
    pending = pages.select("id", "run", "outline", F.inline("sides")).filter(
        needs_search
    )

    # The join key is the run id for a run's first page and the negated id for its last.
    run_id, side = F.col("run"), F.col("side")
    edge_keys = F.array_compact(
        F.array(F.when(F.col("begins"), run_id), F.when(F.col("ends"), -run_id))
    )
    edges = pages.select(
        F.explode(edge_keys).alias("edge"), F.col("outline").alias("other")
    )
    comparison = scalar_udf(_compare, _COMPARISON_SCHEMA)("outline", "other").alias(
        "comparison"
    )
    min_distance = 1
    while not pending.isEmpty():
        distances = F.sequence(F.lit(min_distance), F.lit(2 * min_distance - 1))
        probes = pending.withColumn("distance", F.explode(distances))
        probes = probes.withColumn("edge", side * run_id + F.col("distance"))
        edge_lookup = edges.join(probes.groupBy("edge").count(), "edge")
        paired = join_lookup(
            probes, edge_lookup, "edge", weight="count", spread_by="id"
        )
        paired = paired.filter(side * F.col("edge") > 0)
        candidates = materialize_as_parquet(
            paired.select("id", "distance", "side", comparison)
        )
        yield candidates
        duplicate_counts = (
            candidates.filter("comparison.is_copy").groupBy("id", "side").count()
        )
        unresolved = duplicate_counts.filter(F.col("count") == min_distance)
        pending = materialize_as_parquet(
            pending.join(unresolved, ["id", "side"], "left_semi")
        )
        min_distance *= 2


def _with_run_ids(compared: DataFrame) -> DataFrame:
    """Add a ``run`` id, numbered from 1 in sort order across all partitions."""
    run_counts = sorted(compared.groupBy("part").agg(F.count_if("begins")).collect())
    partition_offsets = F.map_from_arrays(
        F.lit([partition_id for partition_id, _ in run_counts]),
        F.lit([*accumulate((count for _, count in run_counts[:-1]), initial=0)]),
    )
    window = Window.partitionBy("part").orderBy("key", F.xxhash64("outline"))
    run_id = partition_offsets[F.col("part")] + F.count_if("begins").over(window)
    return compared.withColumn("run", run_id).drop("key", "part")
