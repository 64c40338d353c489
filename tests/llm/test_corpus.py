"""Test the utilities shared by all operators: word splitting, document ids, folds and batching."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    with_conflicting_columns,
    words,
)
from tickloom.llm import corpus
from tickloom.llm.batches import BATCH_ROWS, map_batches
from tickloom.llm.corpus import in_fold, deduplicate_by_id, word_array
from tickloom.llm.words import gram_hashes, sliding_minimum, split_words


def test_spark_and_arrow_split_words_identically(spark):
    expected = [words(text) for text in EDGE_CASE_TEXTS]
    assert [
        actual
        for actual, in collect_rows(
            make_documents(spark, EDGE_CASE_TEXTS).select(word_array())
        )
    ] == expected
    tokenized = split_words(pa.array([text or "" for text in EDGE_CASE_TEXTS]))
    flat_words = tokenized.vocabulary.take(tokenized.ids).to_pylist()
    assert [
        flat_words[a:b] for a, b in zip(tokenized.offsets, tokenized.offsets[1:])
    ] == expected


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([11**17, 13**16, 17**15]), max_size=40), st.integers(1, 12)
)
def test_hashes_match_iff_windows_are_equal(values, size):
    windows = [tuple(values[i : i + size]) for i in range(len(values) - size + 1)]
    hashes = gram_hashes(np.array(values, np.uint64), size).tolist()
    assert len(hashes) == len(windows)
    assert len(set(hashes)) == len(set(windows)) == len(set(zip(hashes, windows)))
    assert sliding_minimum(np.array(values), size).tolist() == list(map(min, windows))


def test_deduplicates_documents_by_id(spark):
    docs = make_documents(
        spark, ["b", "c", None, "x", "same", "same"], [1, 1, 1, None, 2, 2]
    )
    deduplicated = deduplicate_by_id(with_conflicting_columns(docs))
    assert deduplicated.columns == with_conflicting_columns(docs).columns
    assert sorted(collect_rows(deduplicated.select("doc_id", "text"))) == [
        (1, "c"),
        (2, "same"),
    ]


@pytest.mark.parametrize("limit", [0, 10])
def test_excludes_documents_with_and_without_broadcast(spark, monkeypatch, limit):
    monkeypatch.setattr(corpus, "MAX_BROADCAST_IDS", limit)
    docs = make_documents(spark, list("abcd"))
    filtered = corpus.exclude_documents(docs, docs.filter("doc_id % 2 = 1"))
    assert sorted(collect_rows(filtered.select("text"))) == [("a",), ("c",)]


def test_assigns_folds_by_crc32_of_id(spark):
    ids = [*range(-5, 30), None]
    actual = dict(
        collect_rows(
            make_documents(spark, [""] * 36, ids).select("doc_id", in_fold(2, 4))
        )
    )
    assert actual == {
        n: n is not None and zlib.crc32(str(n).encode()) % 4 == 2 for n in ids
    }


def test_batches_respect_row_and_byte_limits(spark):
    def get_batch_sizes(texts):
        df = make_documents(spark, texts).coalesce(1).select("text")
        batch_sizes = map_batches(
            df, lambda batch: [[len(batch)]], "n BIGINT", batch_bytes=10_000
        )
        return [n for n, in collect_rows(batch_sizes)]

    assert get_batch_sizes(["x" * 4_000] * 5 + ["x" * 50_000, "x"]) == [3, 2, 1, 1]
    assert max(get_batch_sizes([None] * 9_000)) <= BATCH_ROWS
