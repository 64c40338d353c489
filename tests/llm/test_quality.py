"""Tests for text quality signals, the label model, quality rules and the quality classifier."""

import random

import pytest

from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    read_test_table,
    generate_text,
    run_duckdb_query,
)
from tests.llm.corpora import with_conflicting_columns
from tickloom.llm.corpus import in_fold, read_documents
from tickloom.llm.label_model import ABSTAIN, BAD, GOOD, fit_label_model
from tickloom.llm.quality_classifier import classify_quality, fit_classifier
from tickloom.llm.quality_rules import evaluate_quality
from tickloom.llm.queries import QUALITY_COUNTS_SQL, quality_scores, quality_verdicts
from tickloom.llm.signals import text_signals

COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def junk(seed):
    """Generate low-quality text using one of three corruption patterns, selected by the seed."""
    words = generate_text(seed, 120).split()
    return [" | ".join(words), "$$$ ".join(words), "!! ".join(words).upper()][seed % 3]


def test_signals_match_manual_counts(spark):
    text = "a b c a b c d\n\n#É <b>\na b c a b c d\n \n \n#É <b> "
    [signals] = (
        text_signals(make_documents(spark, [text])).drop("doc_id", "text").collect()
    )
    assert signals.asDict() == {
        "n_words": 18,
        "n_distinct_words": 6,
        "word_chars": 24,
        "n_symbols": 6,
        "n_odd_chars": 6,
        "n_odd_endings": 2,
        "n_capitals": 2,
        "n_lines": 4,
        "n_dup_lines": 1,
        "n_repeat_words": 18,
    }


def test_counts_match_reference_sql_on_edge_and_boundary_cases(spark):
    unique_words = [f"w{n}" for n in range(200_000)]
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        *(" ".join(unique_words[:count]) for count in (49, 50, 200_000)),
        *(" ".join(unique_words[:count] + unique_words[:25]) for count in (74, 75)),
        *(" ".join(rng.choices("abc", k=count)) for count in range(25)),
    ]
    docs = make_documents(spark, texts)
    verdicts = evaluate_quality(with_conflicting_columns(docs))
    assert_same_rows(
        collect_rows(verdicts.select("doc_id", *COUNT_COLUMNS)),
        run_duckdb_query(QUALITY_COUNTS_SQL, docs),
    )
    assert verdicts.where("base_failed AND kept OR p_good IS NULL").isEmpty()


def test_signals_plan_has_no_python_udf_or_shuffle(spark, data_root, capsys):
    text_signals(read_documents(spark, str(data_root / "sf0.001"))).explain()
    plan = capsys.readouterr().out
    assert not any(node in plan for node in ("Python", "Arrow", "Pandas", "Exchange"))


def test_label_model_recovers_rule_accuracies_without_labels(spark):
    rng = random.Random(0)
    accuracies = [0.95, 0.9, 0.8, 0.7, 0.6]

    def sample_votes():
        true_label = GOOD if rng.random() < 0.7 else BAD
        votes = [
            true_label if rng.random() < accuracy else -true_label
            for accuracy in accuracies
        ]
        return ([vote if rng.random() < 0.8 else ABSTAIN for vote in votes],)

    votes_df = spark.createDataFrame(
        [sample_votes() for _ in range(20_000)], "votes ARRAY<INT>"
    )
    model = fit_label_model(votes_df, len(accuracies))
    assert [rule.on_good for rule in model.accuracies] == pytest.approx(
        accuracies, abs=0.03
    )
    assert [rule.on_bad for rule in model.accuracies] == pytest.approx(
        accuracies, abs=0.03
    )
    assert model.probability((ABSTAIN,) * 5) == pytest.approx(0.7, abs=0.02)
    assert model.probability((GOOD, ABSTAIN, ABSTAIN, BAD, BAD)) > 0.5


def test_rules_tolerate_one_bad_vote_but_reject_low_quality_text(spark):
    symbol_heavy_text = generate_text(99, 120).replace(" ", " #x ", 16)
    texts = [
        symbol_heavy_text,
        *(generate_text(n, 120) for n in range(60)),
        *map(junk, range(12)),
    ]
    verdicts = collect_by_id(evaluate_quality(make_documents(spark, texts)))
    assert BAD in verdicts[0].votes
    assert [verdicts[n].kept for n in range(len(texts))] == [True] * 61 + [False] * 12


@pytest.mark.parametrize(
    "clean, spoiled", [(0, 0), (1, 0), (0, 1), (40, 0), (0, 40), (2, 3)]
)
def test_rules_handle_tiny_and_single_class_corpora(spark, clean, spoiled):
    texts = [
        *(generate_text(n, 60 + 40 * n) for n in range(clean)),
        *map(junk, range(spoiled)),
    ]
    verdicts = (
        evaluate_quality(make_documents(spark, texts)).orderBy("doc_id").select("kept")
    )
    assert collect_rows(verdicts) == [(True,)] * clean + [(False,)] * spoiled


def test_rules_evaluate_rows_with_duplicate_or_null_ids(spark):
    verdicts = evaluate_quality(
        make_documents(spark, [generate_text(0, 80)] * 3, [5, 5, None])
    )
    assert_same_rows(
        collect_rows(verdicts.select("doc_id", "kept")),
        [(5, True), (5, True), (None, True)],
    )


def test_rules_match_ground_truth_labels(spark, data_root):
    verdicts = collect_by_id(quality_verdicts(spark, str(data_root / "sf0.01")))
    labelled_verdicts = [
        (verdicts[row["doc_id"]], row["quality"])
        for row in read_test_table(data_root / "sf0.01", "labels")
    ]
    is_correct = [
        verdict.kept == label
        for verdict, label in labelled_verdicts
        if verdict.n_words >= 50
    ]
    assert sum(is_correct) >= 0.99 * len(is_correct)


def test_classifier_is_accurate_on_held_out_documents(spark, data_root):
    docs = read_documents(spark, str(data_root / "sf0.01"))
    classifier = fit_classifier(docs.where(~in_fold(0, 3)), training_documents=500)
    scores = collect_by_id(classify_quality(docs.where(in_fold(0, 3)), classifier))
    for label in (0, 1):
        doc_ids = [
            row["doc_id"]
            for row in read_test_table(data_root / "sf0.01", "labels")
            if row["quality"] == label
        ]
        is_correct = [
            scores[doc_id].kept == label for doc_id in doc_ids if doc_id in scores
        ]
        assert sum(is_correct) >= 0.93 * len(is_correct) > 0


def test_classifier_handles_edge_case_rows(spark):
    texts = [
        generate_text(0, 100),
        generate_text(0, 100),
        junk(1),
        generate_text(1, 100_000),
        *EDGE_CASE_TEXTS,
    ]
    docs = with_conflicting_columns(
        make_documents(spark, texts, [0, 0, None, *range(3, len(texts))])
    )
    scores = collect_rows(classify_quality(docs, fit_classifier(docs)))
    assert scores[0] == scores[1] and [is_kept for _, _, is_kept in scores[:3]] == [
        True,
        True,
        False,
    ]
    assert [row[1:] for row in scores[4:7]] == [(0.0, False)] * 3
    assert len(scores) == len(texts) and all(0 <= score <= 1 for _, score, _ in scores)


def test_classifier_without_training_data_returns_neutral_score(spark, tmp_path):
    classifier = fit_classifier(make_documents(spark, [None, " "]))
    assert collect_rows(
        classify_quality(make_documents(spark, ["a b"]), classifier)
    ) == [(0, 0.5, True)]
    make_documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert quality_scores(spark, str(tmp_path)).isEmpty()
