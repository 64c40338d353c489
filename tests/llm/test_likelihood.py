"""Test lattice likelihoods against exhaustive segmentation and the baseline against word counts."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    make_documents,
    generate_text,
    with_conflicting_columns,
    words,
)
from tickloom.llm.corpus import tokenizer_file
from tickloom.llm.likelihood import PieceModel, fit_language_model, score_documents
from tickloom.llm.queries import SCORING_VOCABULARY, subword_likelihoods

WEIGHTS = {
    b" ": 2,
    b"a": 9,
    b"b": 5,
    b" a": 4,
    b"ab": 3,
    b"aa": 2,
    b" aba": 1,
    "é".encode(): 1,
}
PIECES = list({bytes([byte]): 1 for byte in range(256)} | WEIGHTS)
TOY_MODEL = PieceModel.from_weights(WEIGHTS | {b"a b": 50})


def enumerate_segmentations(data):
    if not data:
        yield []
    for piece_id, piece in enumerate(PIECES):
        if data.startswith(piece):
            yield from (
                [piece_id, *rest]
                for rest in enumerate_segmentations(data[len(piece) :])
            )


@pytest.fixture(scope="module")
def vocabulary():
    return PieceModel.from_sentencepiece(tokenizer_file(SCORING_VOCABULARY))


def test_forward_backward_matches_exhaustive_segmentation():
    samples = ["a", "aba", "aaaaaaa", "abaabé", "zé🙂"]
    frequencies = np.array([3, 1, 2, 5, 1])
    log_likelihoods = []
    expected_counts = np.zeros(len(PIECES))
    for word, count in zip(samples, frequencies):
        segmentations = [
            (piece_ids, math.exp(TOY_MODEL.log_probabilities[piece_ids].sum()))
            for piece_ids in enumerate_segmentations(f" {word}".encode())
        ]
        total = sum(probability for _, probability in segmentations)
        log_likelihoods.append(math.log(total))
        for segmentation, probability in segmentations:
            np.add.at(expected_counts, segmentation, count * probability / total)
    assert TOY_MODEL.log_likelihoods(pa.array(samples)) == pytest.approx(
        log_likelihoods
    )
    assert TOY_MODEL.lattice(pa.array(samples)).expected_uses(
        frequencies
    ) == pytest.approx(expected_counts)


def test_very_long_word_does_not_underflow():
    expected = (
        TOY_MODEL.log_probabilities[ord(" ")]
        + 50_000 * TOY_MODEL.log_probabilities[ord("b")]
    )
    assert TOY_MODEL.log_likelihoods(pa.array(["b" * 50_000])) == pytest.approx(
        [expected]
    )


def test_counts_and_scores_are_independent_of_common_word_limit(spark):
    train_texts = [generate_text(1, 300), generate_text(1, 300), *EDGE_CASE_TEXTS]
    texts = [generate_text(2, 200), "LA La lA", *EDGE_CASE_TEXTS]
    counts = Counter(
        token for text in train_texts for token in [*words(ascii_lower(text)), None]
    )
    model = fit_language_model(
        with_conflicting_columns(make_documents(spark, train_texts)),
        TOY_MODEL,
        passes=1,
    )
    assert model.tokens == counts.total()

    expected = []
    for doc_id, text in enumerate(texts):
        tokens = words(ascii_lower(text))
        train_counts = [counts[token] for token in [*tokens, None]]
        baseline = sum(
            math.log10((c + 1) / (counts.total() + len(counts) + 1))
            for c in train_counts
        )
        marginal = model.pieces.log_likelihoods(pa.array(tokens, pa.string())).sum()
        score = float(marginal + model.pieces.log_end) / math.log(10)
        expected.append(
            (doc_id, len(train_counts), sum(map(bool, train_counts)), baseline, score)
        )
    docs = with_conflicting_columns(make_documents(spark, texts))
    for common_word_limit in (1, 300, 10**6):
        assert_same_rows(
            collect_rows(score_documents(docs, model, common_word_limit)), expected
        )


def test_fitting_preserves_normalization_and_improves_held_out_score(spark, vocabulary):
    train_docs = make_documents(spark, [generate_text(1, 20_000)])
    held_out = make_documents(spark, [generate_text(2, 500)])
    scores = []
    for passes in (0, 2):
        model = fit_language_model(train_docs, vocabulary, passes)
        total_probability = np.exp(model.pieces.log_probabilities).sum() + math.exp(
            model.pieces.log_end
        )
        assert total_probability == pytest.approx(1)
        scores.append(score_documents(held_out, model).first().score)
    assert scores[1] > 0.7 * scores[0]


def test_handles_empty_input_and_null_or_duplicate_ids(spark):
    model = fit_language_model(make_documents(spark, []), TOY_MODEL)
    assert score_documents(make_documents(spark, []), model).isEmpty()
    [row] = score_documents(
        make_documents(spark, ["a", "a b", "c"], [4, 4, None]), model
    ).collect()
    assert row[:4] == (4, 3, 0, 0.0) and row.score < 0


def test_query_fits_only_on_training_fold(spark, data_root):
    scores = subword_likelihoods(spark, str(data_root / "sf0.001"))
    fold_totals = scores.groupBy("held_out").agg(
        *map(F.sum, ["n_tokens", "n_known"]), F.max("train_tokens")
    )
    (_, train_tokens, train_known, fitted_tokens), (
        _,
        held_out_tokens,
        held_out_known,
        _,
    ) = sorted(collect_rows(fold_totals))
    assert (
        train_tokens == train_known == fitted_tokens
        and held_out_known < held_out_tokens
    )
