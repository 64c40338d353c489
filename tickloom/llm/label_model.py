"""Aggregate votes from noisy labelling rules without ground truth (Dawid and Skene, 1979).

Each rule votes `GOOD` or `BAD`, or abstains. Expectation-maximisation uses the agreement between
rules to estimate each rule's accuracy on good and bad documents. It only needs the frequency of
each vote pattern, which Spark aggregates into at most 3^n_rules rows.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import exp, lit, when

GOOD, ABSTAIN, BAD = 1, 0, -1
MAX_RULES = 11
TOLERANCE = 1e-9

# Pseudo-counts of (correct, incorrect) votes per class, which matter only for a tiny or uniform
# corpus. They are asymmetric because a rule rarely rejects a good document, while a bad document
# may not have the particular defect that the rule checks for.
_PRIOR_VOTES = {GOOD: (100.0, 0.5), BAD: (5.0, 5.0)}

Votes = tuple[int, ...]


def vote(good: Column, bad: Column) -> Column:
    """Build a rule's vote column, abstaining when both conditions are false or null."""
    return when(bad, BAD).when(good, GOOD).otherwise(ABSTAIN)


@dataclass(frozen=True)
class Accuracy:
    """The fraction of a rule's votes that are correct, on good and on bad documents."""

    on_good: float
    on_bad: float

    def evidence(self, rule_vote: int) -> float:
        """Return the vote's contribution to the log-odds that a document is good."""
        if rule_vote == GOOD:
            return math.log(self.on_good / (1 - self.on_bad))
        return math.log((1 - self.on_good) / self.on_bad) if rule_vote == BAD else 0.0


@dataclass(frozen=True)
class LabelModel:
    """The prior log-odds that a document is good, and each rule's accuracy."""

    prior_log_odds: float
    accuracies: tuple[Accuracy, ...]

    def probability(self, votes: Votes) -> float:
        """Return the posterior probability that a document with these votes is good."""
        evidence = sum(
            rule.evidence(rule_vote) for rule, rule_vote in zip(self.accuracies, votes)
        )
        return 1 / (1 + math.exp(-self.prior_log_odds - evidence))

    def probability_column(self, votes: Column) -> Column:
        """Compute `probability` for a column of vote arrays."""
        log_odds = lit(self.prior_log_odds)
        for rule_idx, rule in enumerate(self.accuracies):
            evidence = lit(
                [rule.evidence(rule_vote) for rule_vote in (BAD, ABSTAIN, GOOD)]
            )
            log_odds += evidence[votes[rule_idx] - BAD]
        return 1 / (1 + exp(-log_odds))


def fit_label_model(votes_df: DataFrame, n_rules: int) -> LabelModel:
    """Fit the model to the ``votes`` array column, iterating until the posteriors converge."""
    if n_rules > MAX_RULES:
        raise ValueError(f"at most {MAX_RULES} rules are supported")
    pattern_counts = {
        tuple(votes): count
        for votes, count in votes_df.groupBy("votes").count().collect()
    }
    # Initialise by treating a document as good if no rule votes BAD.
    posteriors = {votes: float(BAD not in votes) for votes in sorted(pattern_counts)}
    while True:
        model = _estimate_map_model(pattern_counts, posteriors, n_rules)
        previous, posteriors = posteriors, {
            votes: model.probability(votes) for votes in posteriors
        }
        if all(
            abs(posteriors[votes] - previous[votes]) < TOLERANCE for votes in posteriors
        ):
            return model


def _estimate_map_model(
    pattern_counts: Mapping[Votes, int], posteriors: Mapping[Votes, float], n_rules: int
) -> LabelModel:
    expected_counts = {
        GOOD: {
            votes: pattern_counts[votes] * p_good
            for votes, p_good in posteriors.items()
        },
        BAD: {
            votes: pattern_counts[votes] * (1 - p_good)
            for votes, p_good in posteriors.items()
        },
    }

    def estimate_accuracy(rule: int, label: int) -> float:
        correct, incorrect = _PRIOR_VOTES[label]
        correct += sum(
            count
            for votes, count in expected_counts[label].items()
            if votes[rule] == label
        )
        incorrect += sum(
            count
            for votes, count in expected_counts[label].items()
            if votes[rule] == -label
        )
        return correct / (correct + incorrect)

    n_good, n_bad = (sum(expected_counts[label].values()) + 1 for label in (GOOD, BAD))
    accuracies = tuple(
        Accuracy(estimate_accuracy(rule, GOOD), estimate_accuracy(rule, BAD))
        for rule in range(n_rules)
    )
    return LabelModel(math.log(n_good / n_bad), accuracies)
