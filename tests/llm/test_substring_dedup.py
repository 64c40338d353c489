"""Tests for suffix automata and substring deduplication, against brute-force references."""

import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    run_duckdb_query,
    with_conflicting_columns,
    words,
)
from tickloom.llm import substring_dedup
from tickloom.llm.corpus import read_documents
from tickloom.llm.queries import REPEATED_PASSAGES_SQL, repeated_passages
from tickloom.llm.substring_dedup import remove_duplicate_spans
from tickloom.llm.suffix_automaton import SuffixAutomaton


def assert_matches_brute_force(spark, texts, window, **size_limits):
    tokenized_docs = [words(text) for text in texts]
    ngrams_by_doc = [
        [tuple(tokens[n : n + window]) for n in range(len(tokens) - window + 1)]
        for tokens in tokenized_docs
    ]
    ngram_counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    rows_by_id = collect_by_id(
        remove_duplicate_spans(
            with_conflicting_columns(make_documents(spark, texts)),
            window,
            **size_limits,
        )
    )
    assert len(rows_by_id) == len(texts)
    for doc_id, (tokens, ngrams) in enumerate(zip(tokenized_docs, ngrams_by_doc)):
        duplicate_positions = {
            pos + n
            for pos, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for n in range(window)
        }
        row = rows_by_id[doc_id]
        assert (row.n_words, row.n_removed) == (len(tokens), len(duplicate_positions))
        assert {
            pos for start, end in row.spans for pos in range(start, end)
        } == duplicate_positions
        assert words(row.text) == [
            word for pos, word in enumerate(tokens) if pos not in duplicate_positions
        ]
        assert duplicate_positions or row.text == texts[doc_id]


@settings(deadline=None, max_examples=300)
@given(st.text("abc", max_size=30), st.text("abcd", max_size=20))
def test_matching_statistics_equal_brute_force_search(reference, query):
    def assert_longest_matches(statistics, text, get_search_text):
        for pos, (length, end) in enumerate(zip(*statistics)):
            suffixes = [text[start : pos + 1] for start in range(pos + 2)]
            longest_match = next(
                suffix for suffix in suffixes if suffix in get_search_text(pos)
            )
            assert length == len(longest_match) and get_search_text(pos)[
                : end + 1
            ].endswith(longest_match)

    automaton = SuffixAutomaton()
    assert_longest_matches(
        automaton.extend(reference), reference, lambda pos: reference[:pos]
    )
    assert_longest_matches(automaton.match(query), query, lambda pos: reference)


@pytest.mark.parametrize(
    "window, sizes",
    [
        (7, {}),
        (8, {"broadcast_bytes": 0, "stream_bytes": 60}),
        (1, {"broadcast_bytes": 4}),
    ],
    ids=["broadcast", "shuffled and split", "single words"],
)
def test_dense_overlaps_are_detected_with_broadcast_and_shuffle(spark, window, sizes):
    rng = random.Random(window)
    texts = [" ".join(rng.choices("abc", k=rng.randrange(50))) for _ in range(40)]
    spliced_texts = [
        f"{rng.choice(texts)[:40]} {n} {rng.choice(texts)[20:]}" for n in range(20)
    ]
    assert_matches_brute_force(
        spark,
        [*texts, *spliced_texts, *[texts[1]] * 15, *EDGE_CASE_TEXTS],
        window,
        **sizes,
    )


def test_hash_collisions_do_not_affect_results(spark, monkeypatch):
    original_gram_hashes = substring_dedup.gram_hashes
    monkeypatch.setattr(
        substring_dedup, "gram_hashes", lambda *args: original_gram_hashes(*args) % 3
    )
    assert_matches_brute_force(spark, ["a b c d e f", "u v w x y z", "q v w x y q"], 3)


def test_duplicates_are_detected_across_sections_of_long_documents(spark):
    unique_words = [str(n) for n in range(60_000)]
    edited_words = (
        unique_words[10_000:33_000] + ["new"] + unique_words[33_001:33_035] + ["words"]
    )
    tokenized_docs = [
        unique_words + unique_words[16_370:16_405],
        edited_words,
        ["la"] * 40_000,
    ]
    assert_matches_brute_force(spark, list(map(" ".join, tokenized_docs)), 35)


def test_span_removal_preserves_remaining_whitespace_and_deduplicates_ids(spark):
    texts = [" é\n\na b\tc  end \n", "a b c", "x y z", "x y z", "A b c", "x y z"]
    result_df = remove_duplicate_spans(
        make_documents(spark, texts, [1, 2, 3, 3, 4, None]), 3
    )
    expected = [(1, " é\n\nend \n"), (2, ""), (3, "x y z"), (4, "A b c")]
    assert sorted(collect_rows(result_df.select("doc_id", "text"))) == expected
    assert remove_duplicate_spans(make_documents(spark, [])).isEmpty()


def test_repeated_passages_query_matches_reference_sql(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    expected = run_duckdb_query(REPEATED_PASSAGES_SQL, read_documents(spark, data_dir))
    assert_same_rows(collect_rows(repeated_passages(spark, data_dir)), expected)
