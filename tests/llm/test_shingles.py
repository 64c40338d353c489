"""Tests for counting shingles exclusive to one document, against an in-memory reference."""

from collections import Counter
from itertools import pairwise

import pytest

from tests.compare import collect_rows
from tests.llm.corpora import ascii_lower, make_documents, generate_text, words
from tickloom.llm.corpus import select_texts
from tickloom.llm.shingles import (
    MAX_TASKS,
    TEXT_BYTES_PER_BUCKET,
    count_exclusive_shingles,
)


@pytest.mark.parametrize(
    "bucket_bytes, max_tasks", [(TEXT_BYTES_PER_BUCKET, MAX_TASKS), (100, 3), (1, 1)]
)
def test_counts_are_independent_of_bucket_size_and_task_limit(
    spark, bucket_bytes, max_tasks
):
    texts = [
        f"{generate_text(n, n)} {generate_text(100 + n % 7, 20)}" for n in range(40)
    ]
    texts += [None, "", texts[20], texts[39]]
    shingle_sets = [set(pairwise(words(ascii_lower(text)))) for text in texts]
    doc_frequency = Counter(
        shingle for shingles in shingle_sets for shingle in shingles
    )
    expected_counts = [
        sum(doc_frequency[shingle] == 1 for shingle in shingles)
        for shingles in shingle_sets
    ]

    result_df = count_exclusive_shingles(
        select_texts(make_documents(spark, texts)), 2, bucket_bytes, max_tasks
    )
    assert sorted(collect_rows(result_df)) == [
        (doc_id, n) for doc_id, n in enumerate(expected_counts) if n
    ]
    assert result_df.rdd.getNumPartitions() <= max_tasks
