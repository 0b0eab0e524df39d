"""Tests for BagMinHash signatures, and for near-duplicate clustering against brute force."""

import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from milepost.llm import queries
from milepost.llm.dedup import bags
from milepost.llm.dedup.classes import drop_near_duplicates, mark_near_duplicates
from milepost.llm.dedup.components import connected_components
from milepost.llm.dedup.verification import SimilarityConfig
from tests.compare import assert_same_rows, rows
from tests.llm.made_up import (
    create_documents_df,
    collect_sorted,
    sample,
    generate_words,
)
from tests.made_up_fleet import create_df


def bag_of(text: str) -> Counter:
    words = re.findall(r"[^\W_]+", text.casefold())
    return Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))


def jaccard(left: Counter, right: Counter) -> float:
    intersection_size = (left & right).total()
    return intersection_size / (left.total() + right.total() - intersection_size)


def cluster_by_brute_force(texts: list[str]) -> list[int]:
    shingle_counts = list(map(bag_of, texts))
    inverted_index = defaultdict(list)
    for i, bag in enumerate(shingle_counts):
        for shingle in bag:
            inverted_index[shingle].append(i)
    labels = list(range(len(texts)))
    for a, b in {
        pair
        for postings in set(map(tuple, inverted_index.values()))
        for pair in combinations(postings, 2)
    }:
        if (
            labels[a] != labels[b]
            and jaccard(shingle_counts[a], shingle_counts[b]) >= 0.8
        ):
            low, high = sorted((labels[a], labels[b]))
            labels = [low if label == high else label for label in labels]
    return labels


def apply_random_edits(words: list[str], n_edits: int, seed: object) -> str:
    edited_words = list(words)
    for i, word in zip(
        random.Random(str(seed)).sample(range(len(words)), n_edits),
        generate_words(n_edits, seed),
    ):
        edited_words[i] = word
    return " ".join(edited_words)


@pytest.mark.parametrize(
    ("left", "right"),
    [
        ({"a": 1}, {"a": 3}),
        ({"a": 700, "b": 5}, {"a": 1000, "c": 9}),
        (
            dict.fromkeys(generate_words(300, 1), 1),
            dict.fromkeys(generate_words(200, 1), 1),
        ),
        (
            dict(zip(generate_words(40, 2), range(1, 41))),
            dict(zip(generate_words(40, 2), range(40, 0, -1))),
        ),
    ],
)
def test_signatures_estimate_weighted_jaccard_without_bias(left, right):
    left, right, n_hashes = Counter(left), Counter(right), 20_000
    texts = [" ".join(bag.elements()) for bag in (left, right)]
    left_signature, right_signature = bags.weighted_minhash(
        bags.shingle_bags(texts, 1), n_hashes
    )
    expected = jaccard(left, right)
    assert abs((left_signature == right_signature).mean() - expected) < 4 * np.sqrt(
        expected * (1 - expected) / n_hashes
    )


def test_signature_is_independent_of_other_texts_in_batch():
    texts = ["one", "", " ".join(generate_words(900, 1)), "ha " * 300]
    batched = bags.weighted_minhash(bags.shingle_bags(texts, 5), 160)
    unbatched = [
        bags.weighted_minhash(bags.shingle_bags([text], 5), 160)[0] for text in texts
    ]
    assert np.array_equal(batched, unbatched)


def test_exact_jaccard_counts_repeated_shingles(monkeypatch):
    monkeypatch.setattr(bags, "_MATRIX_CELLS", 40)
    texts = [" ".join(random.Random(n).choices("ab", k=20 * n + 3)) for n in range(6)]
    expected = [[jaccard(bag_of(a), bag_of(b)) for b in texts] for a in texts]
    assert (
        bags.weighted_jaccard_matrix(6, *bags.shingle_bags(texts, 5).units()).tolist()
        == expected
    )


def test_connected_components_of_chain_and_star_graphs(spark):
    chain = random.Random(1).sample(range(40), 40)
    edges = [*zip(chain, chain[1:]), *((999, leaf) for leaf in range(100, 300))]
    df = create_df(
        spark, "node long, root long", *(sorted(edge, reverse=True) for edge in edges)
    )
    expected = [
        *((n, 0) for n in range(1, 40)),
        *((n, 100) for n in [*range(101, 300), 999]),
    ]
    assert sorted(rows(connected_components(df))) == expected


def test_handles_threshold_boundary_repetition_and_short_texts(spark):
    base = generate_words(104, "base")
    texts = [
        " ".join(base),
        " ".join(base[:84]),
        " ".join(base[21:]),
        " ".join(base * 3),
    ]
    texts += ["Thank you!", "thank YOU", "thank you all", "?!", "...", "?!"]
    actual = collect_sorted(mark_near_duplicates(create_documents_df(spark, texts)))
    assert [row.class_id for row in actual] == [0, 0, 2, 3, 4, 4, 6, 7, 8, 7]
    assert [row.doc_id for row in actual if row.is_duplicate] == [1, 5, 9]


def test_oversized_buckets_preserve_all_matches(strained_spark):
    base = generate_words(120, "flood")
    passage = generate_words(70, "passage")
    texts = [apply_random_edits(base, 1 + n % 5, n) for n in range(150)]
    texts += [
        apply_random_edits(texts[5 * n + 4].split(), 1, ("second", n))
        for n in range(20)
    ]
    texts += [
        " ".join(passage + generate_words(12, n // 2) + generate_words(2, -n))
        for n in range(60)
    ]
    expected = cluster_by_brute_force(texts)
    assert 30 < len(set(expected)) < 150
    result_df = mark_near_duplicates(
        create_documents_df(strained_spark, texts), SimilarityConfig(block_texts=8)
    )
    assert [row.class_id for row in collect_sorted(result_df)] == expected


def test_keeps_one_row_per_cluster_with_null_or_duplicate_ids(spark):
    a, b, c = (" ".join(generate_words(50, seed)) for seed in "abc")
    input_rows = [
        (None, a),
        (5, a + " more"),
        (7, b),
        (7, b),
        (7, b + " more"),
        (None, c),
        (None, c),
    ]
    deduplicated = rows(
        drop_near_duplicates(create_df(spark, "doc_id long, text string", *input_rows))
    )
    assert_same_rows(
        [(doc_id, text[:9]) for doc_id, text in deduplicated],
        [(5, a[:9]), (7, b[:9]), (None, c[:9])],
    )


def test_sample_clusters_match_brute_force_after_shuffle_file_loss(spark, medium_fleet):
    docs = sorted(sample(medium_fleet, "documents"), key=lambda doc: doc["doc_id"])
    expected = [
        docs[i]["doc_id"] for i in cluster_by_brute_force([doc["text"] for doc in docs])
    ]
    clusters_df = queries.near_duplicate_classes(spark, medium_fleet)
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    actual = collect_sorted(clusters_df)
    assert [(row.class_id, row.class_size) for row in actual] == [
        (class_id, expected.count(class_id)) for class_id in expected
    ]
