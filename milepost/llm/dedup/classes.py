"""Near-duplicate clustering with MinHash, LSH banding, exact verification and connected components.

Exact duplicates are collapsed into one node before banding. A node's text is shuffled only if the
node shares an LSH bucket with another.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.core.frames import unique_column_name
from milepost.core.joins import broadcast_if_small, join_lookup
from milepost.core.scratch import checkpoint_df, materialize_as_parquet
from milepost.llm.batches import array_udf, lengths_to_offsets, to_list_array
from milepost.llm.columns import (
    text_digest,
    text_or_empty,
    with_struct_fields,
    join_by_text_digest,
)
from milepost.llm.dedup.bags import weighted_minhash, lsh_band_keys, shingle_bags
from milepost.llm.dedup.verification import SimilarityConfig, verify_clusters


def mark_near_duplicates(
    docs: DataFrame,
    likeness: SimilarityConfig = SimilarityConfig(),
    text: str = "text",
    doc_id: str = "doc_id",
) -> DataFrame:
    """Cluster near duplicates and add ``class_id``, ``class_size`` and ``is_duplicate`` columns.

    A cluster contains all texts connected, directly or transitively, by a weighted Jaccard
    similarity of their shingle counts at or above the threshold. Case and punctuation are ignored.
    The document with the smallest id is canonical and supplies ``class_id``; the rest are
    duplicates.

    A text shorter than a shingle is treated as one shingle. Texts without words are duplicates only
    if they are identical, with null treated as empty. Null ids sort last, and ties between texts
    with the same id are broken deterministically. Repeated rows each count towards ``class_size``
    and receive the same values.
    """
    cluster_col = unique_column_name(docs, "_class")
    clustered_docs = _with_duplicate_clusters(docs, cluster_col, likeness, text, doc_id)
    output_fields = F.struct(
        F.coalesce(F.col(cluster_col)["first_id"], F.col(doc_id)).alias("class_id"),
        F.coalesce(F.col(cluster_col)["size"], F.lit(1)).alias("class_size"),
        (F.col(cluster_col).isNotNull() & ~_is_canonical(cluster_col, doc_id)).alias(
            "is_duplicate"
        ),
    )
    return with_struct_fields(clustered_docs, output_fields).drop(cluster_col)


def drop_near_duplicates(
    docs: DataFrame,
    likeness: SimilarityConfig = SimilarityConfig(),
    text: str = "text",
    doc_id: str = "doc_id",
) -> DataFrame:
    """Keep exactly one row per ``mark_near_duplicates`` cluster, preserving the input columns."""
    cluster_col = unique_column_name(docs, "_class")
    clustered_docs = _with_duplicate_clusters(docs, cluster_col, likeness, text, doc_id)
    canonical_docs = clustered_docs.filter(
        _is_canonical(cluster_col, doc_id)
    ).dropDuplicates([cluster_col])
    return (
        clustered_docs.filter(F.col(cluster_col).isNull())
        .union(canonical_docs)
        .drop(cluster_col)
    )


def _is_canonical(cluster_col: str, doc_id: str) -> Column:
    return F.col(cluster_col)["has_first"] & F.col(cluster_col)["first_id"].eqNullSafe(
        F.col(doc_id)
    )


def _with_duplicate_clusters(
    docs: DataFrame,
    cluster_col: str,
    likeness: SimilarityConfig,
    text: str,
    doc_id: str,
) -> DataFrame:
    """Add a struct column describing each document's cluster, or null for singletons."""
    doc_texts = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    nodes = materialize_as_parquet(_compute_text_signatures(doc_texts, likeness))
    members = checkpoint_df(_candidate_groups(nodes))
    roots = verify_clusters(
        members,
        materialize_as_parquet(_get_member_texts(members, nodes, doc_texts)),
        likeness,
    )

    clustered_nodes = nodes.join(roots, "node", "left").select(
        "digest", "id", "copies", F.coalesce("root", "node").alias("root")
    )
    canonical = F.min(F.struct(F.col("id").isNull(), "id", "digest")).alias("first")
    clusters = (
        clustered_nodes.groupBy("root")
        .agg(canonical, F.sum("copies").alias("size"), F.count("*").alias("texts"))
        .filter(F.col("size") > 1)
    )
    cluster_info = F.struct(
        "root",
        "size",
        F.col("first.id").alias("first_id"),
        (F.col("first.digest") == F.col("digest")).alias("has_first"),
    )
    cluster_assignments = (
        join_lookup(
            clustered_nodes, clusters, "root", weight="texts", spread_by="digest"
        )
        .filter(F.col("size").isNotNull())
        .select("digest", "copies", cluster_info.alias(cluster_col))
    )
    return join_by_text_digest(docs, cluster_assignments, text)


def _compute_text_signatures(
    doc_texts: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Assign each distinct text a ``node`` id, with its minimum doc id, bag size and band keys."""

    def compute_sketches(texts: pa.Array) -> pa.Array:
        bags = shingle_bags(texts.to_pylist(), likeness.shingle_words)
        band_keys = lsh_band_keys(
            weighted_minhash(bags, likeness.bands * likeness.band_rows), likeness.bands
        )
        sizes = bags.sizes()
        bands = to_list_array(
            band_keys[sizes > 0].ravel(),
            lengths_to_offsets(np.sign(sizes) * likeness.bands),
        )
        return pa.StructArray.from_arrays([pa.array(sizes), bands], ["size", "bands"])

    sketch = array_udf(compute_sketches, "size long, bands array<long>")(
        text_or_empty("text")
    )
    return (
        doc_texts.select(
            "id", text_digest("text").alias("digest"), sketch.alias("sketch")
        )
        .groupBy("digest")
        .agg(
            F.min("id").alias("id"),
            F.count("*").alias("copies"),
            F.first("sketch").alias("sketch"),
        )
        .select(
            F.monotonically_increasing_id().alias("node"),
            "digest",
            "id",
            "copies",
            "sketch.*",
        )
    )


def _candidate_groups(nodes: DataFrame) -> DataFrame:
    """Group nodes that share an LSH bucket, keyed by the bucket's minimum node id (the pivot).

    Near duplicates collide in many buckets, but those buckets have few distinct pivots, so each
    text is shuffled only a few times.
    """
    node_buckets = nodes.select("node", "size", F.explode("bands").alias("bucket"))
    bucket_stats = (
        node_buckets.groupBy("bucket")
        .agg(F.min("node").alias("pivot"), F.count("*").alias("members"))
        .filter(F.col("members") > 1)
    )
    return (
        join_lookup(
            node_buckets, bucket_stats, "bucket", weight="members", spread_by="node"
        )
        .filter(F.col("pivot").isNotNull())
        .select("pivot", "node", "size")
        .distinct()
    )


def _get_member_texts(
    members: DataFrame, nodes: DataFrame, doc_texts: DataFrame
) -> DataFrame:
    """Fetch each member's text from its lowest-id document, so duplicates do not skew the join."""
    member_nodes = nodes.join(members, "node", "left_semi")
    member_nodes = checkpoint_df(
        member_nodes.select("node", F.struct("id", "digest").alias("source"))
    )
    join_key = F.struct("id", text_digest("text").alias("digest"))
    return (
        doc_texts.select(join_key.alias("source"), "text")
        .join(broadcast_if_small(member_nodes), "source")
        .select("node", text_or_empty("text").alias("text"))
        .dropDuplicates(["node"])
    )
