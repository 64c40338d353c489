"""Test the R-tree and near-duplicate clustering against brute-force pairwise comparison."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    make_documents,
    generate_text,
    run_duckdb_query,
)
from tests.llm.corpora import with_conflicting_columns, words
from tickloom.llm.corpus import read_documents
from tickloom.llm.count_tree import CountTree
from tickloom.llm.jaccard_join import similarity_classes
from tickloom.llm.queries import NEAR_DUPLICATE_CLASSES_SQL, near_duplicate_classes


def reference_classes(ids, texts, size, threshold):
    """Return (doc id, shingle count, component id, link count) for each text by brute force."""
    shingles = {}
    for doc_id, tokens in zip(ids, (words(ascii_lower(text)) for text in texts)):
        shingles[doc_id] = {
            tuple(tokens[i : i + size])
            for i in range(max(len(tokens) - size + 1, 1))
            if tokens
        }
    components, min_similarity, link_counts = (
        {doc_id: doc_id for doc_id in ids},
        Fraction(str(threshold)),
        Counter(),
    )
    for (left_id, left), (right_id, right) in combinations(shingles.items(), 2):
        if left and len(left & right) >= min_similarity * len(left | right):
            link_counts.update([left_id, right_id])
            low, high = sorted([components[left_id], components[right_id]])
            components = {
                doc_id: low if value == high else value
                for doc_id, value in components.items()
            }
    return [
        (doc_id, len(shingles[doc_id]), components[doc_id], link_counts[doc_id])
        for doc_id in ids
    ]


def generate_near_duplicates(rng, n_texts, n_words):
    """Derive texts from one base text by small edits, giving transitive matches and near misses."""
    texts = [[f"w{rng.randrange(10**6)}" for _ in range(n_words)]]
    while len(texts) < n_texts:
        variant = list(rng.choice(texts))
        for _ in range(rng.randrange(4)):
            i = rng.randrange(len(variant))
            variant[i : i + rng.randrange(2)] = [
                f"e{rng.randrange(3)}"
            ] * rng.randrange(2)
        texts.append(variant)
    return list(map(" ".join, texts))


def generate_similarity_corpus(seed):
    """Return ids and texts of near-duplicates, short similar texts and duplicated edge cases."""
    rng = random.Random(seed)
    cluster_specs = [(90, 70), (40, 45), (10, 200), (8, 12), (2, 60)]
    texts = [
        text
        for n_texts, n_words in cluster_specs
        for text in generate_near_duplicates(rng, n_texts, n_words)
    ]
    texts += [" ".join(rng.choices("ab", k=rng.randrange(30))) for _ in range(40)]
    texts += [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "ONE", "one  TWO", "école", "École"]
    return rng.sample(range(-(2**40), 2**40), len(texts)), texts


def test_tree_search_matches_brute_force():
    rng = np.random.default_rng(0)
    points = (
        rng.integers(0, 9, (12, 1, 20)) + rng.integers(0, 2, (12, 50, 20))
    ).reshape(-1, 20)
    sizes = points.sum(axis=1)
    candidate_mask = rng.random(600) < 0.8
    tree = CountTree(points, sizes)
    for point, size in zip(points[::7], sizes[::7]):
        bound = np.minimum(points, point).sum(axis=1)
        expected = np.flatnonzero(
            (10 * bound >= 9 * (sizes + size - bound)) & candidate_mask
        )
        assert sorted(
            tree.search(point, size, Fraction(9, 10), candidate_mask)
        ) == list(expected)


@pytest.mark.parametrize(
    "size, threshold, slice_shingles",
    [(3, 0.9, 2**20), (5, 0.8, 1_000), (2, 0.85, 300)],
)
def test_clusters_match_brute_force(spark, size, threshold, slice_shingles):
    ids, texts = generate_similarity_corpus(size)
    docs = with_conflicting_columns(make_documents(spark, texts, ids))
    actual = similarity_classes(docs, size, threshold, slice_shingles)
    expected = reference_classes(ids, texts, size, threshold)
    assert_same_rows(collect_rows(actual), [row[:3] for row in expected])


@pytest.mark.parametrize(
    "size, threshold, slice_shingles", [(3, 0.9, 2**20), (2, 0.7, 5_000)]
)
def test_every_link_is_counted_once(spark, size, threshold, slice_shingles):
    ids, texts = generate_similarity_corpus(size)
    docs = with_conflicting_columns(make_documents(spark, texts, ids))
    actual = similarity_classes(docs, size, threshold, slice_shingles, count_links=True)
    assert_same_rows(
        collect_rows(actual), reference_classes(ids, texts, size, threshold)
    )


def test_threshold_is_inclusive_and_ids_are_deduplicated(spark):
    texts = [
        "a b c d e f g h i",
        "a b c d e f g h i j",
        "k l m n o p q r",
        "k l m n o p q r s",
    ]
    long_text = " ".join(map(str, range(150_000)))
    docs = make_documents(
        spark, [*texts, long_text, f"{long_text} end", "a", "a"], [*range(6), 0, None]
    )
    assert sorted(collect_rows(similarity_classes(docs, 1, 0.9))) == [
        *[(0, 9, 0), (1, 10, 0), (2, 8, 2), (3, 9, 3)],
        *[(4, 150_000, 4), (5, 150_001, 4)],
    ]


def test_handles_empty_and_duplicate_free_corpora(spark):
    assert similarity_classes(make_documents(spark, [])).isEmpty()
    assert similarity_classes(make_documents(spark, []), count_links=True).isEmpty()
    actual = similarity_classes(
        make_documents(spark, [generate_text(0, 30), generate_text(1, 30)])
    )
    assert sorted(collect_rows(actual)) == [(0, 26, 0), (1, 26, 1)]


def test_query_matches_reference_sql(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    expected = run_duckdb_query(
        NEAR_DUPLICATE_CLASSES_SQL, read_documents(spark, data_dir)
    )
    assert_same_rows(collect_rows(near_duplicate_classes(spark, data_dir)), expected)
