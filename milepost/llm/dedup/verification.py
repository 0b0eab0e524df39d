"""Exact similarity verification of LSH candidates, in tiles of bounded size.

Each candidate group is keyed by its ``pivot``. Nearly all groups fit in one tile. An oversized
group is split into blocks and processed in three steps, with no loss of recall:

1. Compare each block internally and with the pivot, which merges large sets of near duplicates.
2. Prune members with too many unique shingles to reach the threshold, which removes large sets of
   texts that only share a passage.
3. Compare the members still outside the group's largest cluster with every block.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.core.joins import broadcast_if_small, join_lookup
from milepost.core.scratch import checkpoint_df
from milepost.llm.batches import map_slices, slices
from milepost.llm.dedup.bags import shingle_bags, weighted_jaccard_matrix
from milepost.llm.dedup.components import connected_components

_SHARED = -1


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold, LSH and block size settings for near-duplicate detection.

    With the defaults, LSH misses a pair at the threshold with a probability of three in a million.
    A block holds about ``block_texts`` texts, or fewer if their total shingle count exceeds
    ``block_shingles``.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_rows: int = 5
    block_texts: int = 256
    block_shingles: int = 1 << 19


def verify_clusters(
    members: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Map each ``node`` to the minimum ``root`` reachable via pairs at or above the threshold.

    ``members`` has a ``pivot``, ``node`` and bag ``size`` per row. ``texts`` has each node's text.
    """
    group_stats = members.groupBy("pivot").agg(
        F.count("*").alias("members"),
        F.ceil(F.sum(_block_fraction(config))).alias("blocks"),
    )
    members = _join_groups(members, group_stats)
    is_pivot = F.col("node") == F.col("pivot")
    tile_ids = F.when(is_pivot, _index_range(F.col("blocks"))).otherwise(
        F.array(_block_id(F.col("blocks")))
    )
    tiles = members.select("node", "pivot", F.explode(tile_ids).alias("tile"))
    clusters = connected_components(_compute_similarity_edges(tiles, texts, config))

    large_group_members = members.filter(F.col("blocks") > 1).drop("blocks")
    if large_group_members.isEmpty():
        return clusters
    candidates = _prune_candidates(large_group_members, texts, config).join(
        clusters, "node", "left"
    )
    candidates = checkpoint_df(
        candidates.withColumn("root", F.coalesce("root", "node"))
    )
    cross_block_edges = _compute_similarity_edges(
        _build_block_pairs(candidates, config), texts, config
    )
    return connected_components(clusters.unionByName(cross_block_edges))


def _prune_candidates(
    members: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Keep the members whose similarity upper bound reaches the threshold.

    The bound assumes that a single other text contains all of a member's shared shingles.
    """

    def map_shingles_to_nodes(nodes: pa.Array, batch_texts: pa.Array) -> Iterator[dict]:
        text_indices, hashes = shingle_bags(
            batch_texts.to_pylist(), config.shingle_words
        ).units()
        hashes, first_indices, doc_freqs = np.unique(
            hashes, return_index=True, return_counts=True
        )
        node_ids = np.where(
            doc_freqs == 1, nodes.to_numpy()[text_indices[first_indices]], _SHARED
        )
        yield {"unit": hashes.view(np.int64), "node": node_ids}

    member_texts = _join_texts(members.select("node").distinct(), texts).select(
        "node", "text"
    )
    unique_shingle_counts = (
        map_slices(member_texts, map_shingles_to_nodes, "unit long, node long")
        .groupBy("unit")
        .agg(F.min("node").alias("node"), F.count("*").alias("holders"))
        .filter((F.col("holders") == 1) & (F.col("node") != _SHARED))
        .groupBy("node")
        .agg(F.count("*").alias("private"))
    )
    group_stats = members.groupBy("pivot").agg(
        F.count("*").alias("members"), F.min("size").alias("smallest")
    )
    num_unique = F.coalesce("private", F.lit(0))
    num_shared = F.col("size") - num_unique
    return (
        _join_groups(members, group_stats)
        .join(unique_shingle_counts, "node", "left")
        .filter(
            num_shared / (num_unique + F.greatest("smallest", num_shared))
            >= config.threshold
        )
        .select(*members.columns)
    )


def _build_block_pairs(members: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Pair each block outside a group's largest cluster with every block in the group."""
    group_stats = (
        members.groupBy("pivot", "root")
        .agg(
            F.count("*").alias("members"), F.sum(_block_fraction(config)).alias("load")
        )
        .groupBy("pivot")
        .agg(
            F.sum("members").alias("members"),
            F.count("*").alias("classes"),
            F.max(F.struct("load", "root"))["root"].alias("largest"),
            F.ceil(F.max("load")).alias("inner"),
            F.ceil(F.sum("load") - F.max("load")).alias("outer"),
        )
    )
    num_inner = F.col("inner")
    num_outer = F.col("outer")
    block = F.col("block")
    in_largest_cluster = F.col("root") == F.col("largest")
    paired_blocks = _index_range(
        F.when(in_largest_cluster, num_outer).otherwise(num_outer + num_inner)
    )
    tile_ids = F.transform(
        paired_blocks,
        lambda other: F.greatest(block, other) * num_outer + F.least(block, other),
    )
    return (
        _join_groups(members, group_stats)
        .filter(F.col("classes") > 1)
        .withColumn(
            "block",
            F.when(in_largest_cluster, num_outer + _block_id(num_inner)).otherwise(
                _block_id(num_outer)
            ),
        )
        .select("node", "pivot", F.explode(tile_ids).alias("tile"))
    )


def _compute_similarity_edges(
    tiles: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Compare the texts in each tile and connect each node to its local component's minimum."""

    def verify_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("node")
        text_indices, hashes, num_texts = [], [], 0
        for batch in slices(tile["text"].combine_chunks()):
            batch_indices, batch_hashes = shingle_bags(
                batch.to_pylist(), config.shingle_words
            ).units()
            text_indices.append(batch_indices + num_texts)
            hashes.append(batch_hashes)
            num_texts += len(batch)
        similarity = weighted_jaccard_matrix(
            num_texts, np.concatenate(text_indices), np.concatenate(hashes)
        )
        nodes = tile["node"].to_numpy()
        roots = nodes[_label_components(similarity >= config.threshold)]
        return pa.table({"node": nodes[roots != nodes], "root": roots[roots != nodes]})

    return (
        _join_texts(tiles, texts)
        .repartitionByRange("pivot", "tile")
        .groupBy("pivot", "tile")
        .applyInArrow(verify_tile, "node long, root long")
    )


def _label_components(adjacency: np.ndarray) -> np.ndarray:
    labels = np.arange(len(adjacency))
    while True:
        min_labels = np.where(adjacency, labels, len(labels)).min(axis=1)
        if np.array_equal(min_labels, labels):
            return labels
        labels = min_labels[min_labels]


def _join_texts(df: DataFrame, texts: DataFrame) -> DataFrame:
    return texts.join(broadcast_if_small(df), "node")


def _join_groups(members: DataFrame, group_stats: DataFrame) -> DataFrame:
    return join_lookup(
        members, group_stats, "pivot", weight="members", spread_by="node"
    )


def _block_fraction(config: SimilarityConfig) -> Column:
    shingle_fraction = F.least(F.col("size") / config.block_shingles, F.lit(0.5))
    return F.greatest(shingle_fraction, F.lit(1 / config.block_texts))


def _block_id(num_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("pivot", "node"), num_blocks)


def _index_range(count: Column) -> Column:
    return F.sequence(F.lit(0), count - 1)
