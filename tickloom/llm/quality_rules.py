"""Quality filtering by weak supervision, using only Spark SQL functions.

Applying each rule as a hard filter would compound their false rejections. Instead, the rules vote,
and a document is kept if it is more likely good than bad given each rule's estimated accuracy.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, expr

from tickloom.llm.label_model import LabelModel, fit_label_model, vote
from tickloom.llm.signals import text_signals
from tickloom.plans.scratch import materialize

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Each rule is (metric, low, high). It votes good if metric <= low and bad if metric > high.
RULES = {
    "symbols": ("try_divide(n_symbols, n_words)", 0.02, 0.1),
    "odd_characters": ("try_divide(n_odd_chars, word_chars)", 0.04, 0.1),
    "words_ending_oddly": ("try_divide(n_odd_endings, n_words)", 0.1, 0.25),
    "capitals": ("try_divide(n_capitals, word_chars)", 0.1, 0.3),
    "word_length": ("abs(try_divide(word_chars, n_words) - 5.5)", 1.2, 2.5),
    "duplicate_lines": ("try_divide(n_dup_lines, n_lines - 1)", 0.1, 0.5),
    "repeated_phrases": ("try_divide(n_repeat_words, n_words)", 0.2, 0.5),
    # Uses Herdan's C, which unlike the type-token ratio is nearly independent of text length.
    "poor_vocabulary": ("1 - try_divide(ln(n_distinct_words), ln(n_words))", 0.1, 0.25),
}


def rule_votes() -> Column:
    """Return an array column with one vote per rule in `RULES`, computed from `text_signals`."""
    rules = [(expr(metric), low, high) for metric, low, high in RULES.values()]
    return array(
        *(vote(good=metric <= low, bad=metric > high) for metric, low, high in rules)
    )


def fit_rules(signals: DataFrame) -> LabelModel:
    """Estimate the accuracies of `RULES` from all rows of `text_signals`."""
    return fit_label_model(signals.select(rule_votes().alias("votes")), len(RULES))


def evaluate_quality(docs: DataFrame, min_probability: float = 0.5) -> DataFrame:
    """Return each row's `text_signals`, ``base_failed``, ``kept``, ``votes`` and ``p_good``.

    ``base_failed`` flags texts with fewer than `MIN_WORDS` words, or with more than
    `MAX_REPEAT_PERCENT` of their words in repeated phrases. These are always rejected, which covers
    null and empty texts. Other texts are kept if their posterior is at least ``min_probability``.
    Duplicate rows each contribute to the fit and each get a result, regardless of id. Empty input
    produces empty output. Texts are never truncated, and other columns are ignored.
    """
    signals = materialize(text_signals(docs).drop("text"))
    p_good = fit_rules(signals).probability_column(col("votes"))
    base_failed = (col("n_words") < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    )
    return (
        signals.withColumns({"base_failed": base_failed, "votes": rule_votes()})
        .withColumn("p_good", p_good)
        .withColumn("kept", ~col("base_failed") & (col("p_good") >= min_probability))
    )
