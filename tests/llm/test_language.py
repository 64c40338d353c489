"""Test rank-order language identification against a Python reference and on held-out documents."""

from collections import Counter
from itertools import groupby

import pytest

from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    read_test_table,
    generate_text,
    with_conflicting_columns,
)
from tickloom.llm.language import identify_languages, fit_profiles
from tickloom.llm.queries import language_predictions

SYLLABLES = {
    "north": "ka ki ku ta ti nen",
    "south": "la le ió ña do ro",
    "east": "жа ши ко ва ть",
}


def reference_profile(texts, size):
    ngram_counts = Counter()
    for text in texts:
        lowercased = "".join(character.lower()[0] for character in text or "")
        for is_word, chars in groupby(lowercased, str.isalpha):
            padded = f" {''.join(chars)} " * is_word
            ngram_counts.update(
                padded[i : i + n] for n in (1, 2, 3) for i in range(len(padded) - n + 1)
            )
    del ngram_counts[" "]
    return sorted(ngram_counts, key=lambda ngram: (-ngram_counts[ngram], ngram))[:size]


def reference_prediction(text, profiles, size):
    doc_profile = reference_profile([text], size)
    if not doc_profile:
        return "und", 0.0
    distance, lang = min(
        (
            sum(
                abs(profile.index(g) - n) if g in profile else size
                for n, g in enumerate(doc_profile)
            ),
            lang,
        )
        for lang, profile in profiles.items()
    )
    return lang, 1 - distance / (size * len(doc_profile))


@pytest.mark.parametrize("size", [5, 60])
def test_predictions_match_reference_out_of_place_measure(spark, size):
    labelled = [
        (lang, generate_text(n, 80, SYLLABLES[lang]))
        for lang in SYLLABLES
        for n in range(3)
    ]
    labelled += [(None, "zzz " * 500), ("north", None), ("mute", "123"), labelled[0]]
    langs, texts = zip(*labelled)
    profiles = fit_profiles(
        with_conflicting_columns(make_documents(spark, texts, langs=langs)), size
    )
    expected_profiles = {
        lang: reference_profile([t for n, t in labelled if n == lang], size)
        for lang in SYLLABLES
    }

    unseen_texts = [
        *EDGE_CASE_TEXTS,
        *(
            generate_text(9, n, syllables)
            for syllables in SYLLABLES.values()
            for n in (2, 30_000)
        ),
    ]
    actual = identify_languages(
        with_conflicting_columns(make_documents(spark, unseen_texts)), profiles
    )
    expected = [
        (n, *reference_prediction(text, expected_profiles, size))
        for n, text in enumerate(unseen_texts)
    ]
    assert_same_rows(collect_rows(actual), expected)


def test_breaks_ties_alphabetically_and_predicts_every_row(spark):
    docs = make_documents(spark, ["same text"] * 3, [7, 7, None], ["b", "a", "c"])
    actual = collect_rows(identify_languages(docs, fit_profiles(docs)))
    assert actual == [(7, "a", 1.0), (7, "a", 1.0), (None, "a", 1.0)]


def test_large_alphabet_does_not_overflow(spark):
    texts = [
        "".join(map(chr, range(start, start + 6_000))) for start in (0x4E00, 0x20000)
    ]
    docs = make_documents(spark, texts, langs=["common", "rare"]).coalesce(1)
    actual = collect_rows(identify_languages(docs, fit_profiles(docs)))
    assert actual == [(0, "common", 1.0), (1, "rare", 1.0)]


def test_language_is_undetermined_without_training_data(spark):
    empty_profiles = fit_profiles(make_documents(spark, []))
    assert collect_rows(
        identify_languages(make_documents(spark, ["text"]), empty_profiles)
    ) == [(0, "und", 0.0)]
    assert identify_languages(make_documents(spark, []), empty_profiles).isEmpty()


def test_held_out_accuracy_meets_threshold(spark, data_root):
    labels = {
        row["doc_id"]: row["lang"]
        for row in read_test_table(data_root / "sf0.01", "documents")
    }
    held_out = (
        language_predictions(spark, str(data_root / "sf0.01"))
        .filter("held_out")
        .collect()
    )
    assert len(held_out) > len(labels) / 5
    assert sum(row.lang_pred == labels[row.doc_id] for row in held_out) >= 0.97 * len(
        held_out
    )
