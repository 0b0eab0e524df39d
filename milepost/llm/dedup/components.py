"""Connected components by alternating large-star and small-star steps.

See R. Kiveris et al., "Connected Components in MapReduce and Beyond", SoCC 2014.
"""

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.core.joins import join_lookup
from milepost.core.scratch import checkpoint_df


def connected_components(links: DataFrame) -> DataFrame:
    """Map each ``node`` to the minimum node id in its connected component, as ``root``.

    Each input edge must point from a ``node`` to a smaller ``root``. A component's minimum node has
    no output row. Convergence takes a logarithmic number of steps even on a path graph, and no
    node's neighbours are collected into a single task.
    """
    links = checkpoint_df(links.distinct())
    for step in cycle([_large_star, _small_star]):
        is_unconverged = (F.col("least") < F.col("node")) & (F.col("degree") > 1)
        if (
            _neighbourhood_stats(_symmetrize_edges(links))
            .filter(is_unconverged)
            .isEmpty()
        ):
            break
        links = checkpoint_df(step(links).distinct())
    return links


def _large_star(links: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    root_stats = _neighbourhood_stats(_symmetrize_edges(links)).withColumnRenamed(
        "node", "root"
    )
    joined = join_lookup(links, root_stats, "root", weight="degree", spread_by="node")
    return joined.select("node", F.least("root", "least").alias("root"))


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    joined = join_lookup(
        links, _neighbourhood_stats(links), "node", weight="degree", spread_by="root"
    )
    source_node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    return joined.select(source_node.alias("node"), F.col("least").alias("root"))


def _symmetrize_edges(links: DataFrame) -> DataFrame:
    return links.select("node", "root").union(links.select("root", "node"))


def _neighbourhood_stats(links: DataFrame) -> DataFrame:
    return links.groupBy("node").agg(
        F.min("root").alias("least"), F.count("*").alias("degree")
    )
