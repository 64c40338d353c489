"""Test Lempel-Ziv fingerprints against the exact Jaccard similarity of the phrase dictionaries."""

import pytest
from pyspark.sql.functions import lit

from tests.compare import collect_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents, generate_text
from tickloom.llm.fingerprints import (
    fingerprint,
    fingerprint_texts,
    lempel_ziv_phrases,
    fingerprint_similarity,
)


def test_lempel_ziv_phrases_match_known_example():
    assert lempel_ziv_phrases("aababcaabé a") == {"a", "ab", "abc", "aa", "b", "é", " "}


def test_fingerprint_similarity_approximates_jaccard(spark):
    text = generate_text(0, 2_000)
    short_pairs = [("abcabc", "abd"), ("a", "b"), ("", "a"), ("la " * 50, "la " * 80)]
    long_pairs = [
        (text, other)
        for other in (
            text,
            text[:9_000] + generate_text(1, 600),
            generate_text(2, 2_000, "x yz"),
        )
    ]
    df = spark.createDataFrame(
        [*short_pairs, *long_pairs, (None, "")], "one STRING, other STRING"
    )
    fingerprinted = fingerprint_texts(df, {"one": "a", "other": "b"})
    *estimates, empty_similarity = [
        value
        for value, in collect_rows(
            fingerprinted.select(fingerprint_similarity("a", "b"))
        )
    ]

    dictionaries = [
        tuple(map(lempel_ziv_phrases, pair)) for pair in [*short_pairs, *long_pairs]
    ]
    exact = [len(left & right) / len(left | right) for left, right in dictionaries]
    assert estimates[:5] == pytest.approx(exact[:5]) and empty_similarity == 1
    assert (
        estimates[5:] == pytest.approx(exact[5:], abs=0.12)
        and estimates[5] > 0.5 > estimates[6]
    )


def test_fingerprints_every_row_and_preserves_other_columns(spark):
    texts = [*EDGE_CASE_TEXTS, "twice", "twice"]
    ids = [None, *range(len(EDGE_CASE_TEXTS) - 1), 99, 99]
    docs = make_documents(spark, texts, ids).withColumns(
        {"fingerprint": lit(0), "tags": lit([1])}
    )
    fingerprinted = fingerprint_texts(docs)
    assert fingerprinted.columns == [
        "doc_id",
        "lang",
        "source",
        "n_chars",
        "tags",
        "fingerprint",
    ]
    expected = [(doc_id, fingerprint(text or "")) for doc_id, text in zip(ids, texts)]
    assert (
        collect_rows(fingerprinted.select("doc_id", "fingerprint")) == expected
        and expected[0][1] == ""
    )
    assert fingerprint_texts(make_documents(spark, [])).isEmpty()


def test_fingerprint_does_not_truncate_long_text():
    prefix = generate_text(0, 100_000)
    original = fingerprint(prefix)
    extended = fingerprint(prefix + generate_text(1, 20_000, "xo yu"))
    assert original != extended and len(original) == len(extended) == 128 * 8
