"""Detect calm and turbulent regimes with a hidden Markov model shared by all symbols.

Observations are one-minute absolute returns, scaled by the symbol's typical move and binned into
a few classes. Unlike Gaussian emissions, categorical emissions are robust to unchanged prices and
bad prints. Each sequence covers one symbol and day, so it has at most 1,440 observations.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    coalesce,
    col,
    collect_list,
    count_if,
    floor,
    greatest,
    inline,
    least,
    lit,
    log2,
    pandas_udf,
    sort_array,
    sqrt,
    struct,
    unix_micros,
    when,
)

from tickloom.functions.clock import MINUTE, timestamp_literal, add_micros, utc_date
from tickloom.operators.alert_rules import DEFAULT_RULES, AlertRules
from tickloom.operators.bars import interval_returns
from tickloom.plans.scratch import cached, materialize
from tickloom.session import register_pickle_by_value

REGIMES = ["calm", "turbulent"]

# Approximate return size per class, in typical moves. Each bin is twice as wide as the previous.
CLASS_SIZES = np.array([0.25, 0.7, 1.4, 2.8, 5.6, 11.2])

_SEQUENCES_PER_BATCH = 512
# Without any history, the typical one-minute move defaults to 2^-10, about 0.1%.
_PRIOR_LOG2_MOVE = -10.0


@dataclass(frozen=True)
class RegimeModel:
    """Initial (``start``), transition (``switch``) and emission (``emit``) probabilities."""

    start: np.ndarray
    switch: np.ndarray
    emit: np.ndarray

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> "RegimeModel":
        """Build from expected counts, one row per state: initial, two transitions, emissions."""
        initial, transitions, emissions = np.split(
            counts + 0.5, [1, 1 + len(REGIMES)], axis=1
        )
        parts = initial[:, 0], transitions, emissions
        return cls(*(part / part.sum(axis=-1, keepdims=True) for part in parts))

    @property
    def typical_moves(self) -> np.ndarray:
        """The mean absolute return in each state, as a multiple of the symbol's typical move."""
        return self.emit @ CLASS_SIZES

    def filter(self, sequences: pd.Series) -> list[np.ndarray]:
        """Return the state probabilities at each step, given the observations up to that step."""
        alpha, _, _ = self._forward(_pad_sequences(sequences))
        return [
            alpha[: len(sequence), index] for index, sequence in enumerate(sequences)
        ]

    def expected_counts(self, sequences: pd.Series) -> tuple[np.ndarray, float]:
        """Run forward-backward and return counts for :meth:`from_counts` and the log-likelihood."""
        classes = _pad_sequences(sequences)
        alpha, scaled_emissions, log_likelihood = self._forward(classes)
        beta = np.ones_like(alpha)
        for step in reversed(range(len(classes) - 1)):
            beta[step] = (scaled_emissions[step + 1] * beta[step + 1]) @ self.switch.T
        posteriors = alpha * beta
        next_step_weights = (scaled_emissions * beta * (classes >= 0)[..., None])[1:]
        transition_counts = (
            np.tensordot(alpha[:-1], next_step_weights, axes=([0, 1], [0, 1]))
            * self.switch
        )
        emission_counts = [
            posteriors[classes == class_index].sum(axis=0)
            for class_index in range(len(CLASS_SIZES))
        ]
        return (
            np.column_stack(
                [posteriors[0].sum(axis=0), transition_counts, *emission_counts]
            ),
            log_likelihood,
        )

    def _forward(self, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
        emission_probs = np.where((classes >= 0)[..., None], self.emit.T[classes], 1.0)
        alpha = np.empty_like(emission_probs)
        scales = np.empty(classes.shape)
        prior = self.start
        for step, emission in enumerate(emission_probs):
            joint = prior * emission
            scales[step] = joint.sum(axis=1)
            alpha[step] = joint / scales[step, :, None]
            prior = alpha[step] @ self.switch
        return alpha, emission_probs / scales[..., None], float(np.log(scales).sum())


def volatility_regimes(
    trades: DataFrame, test_from: datetime, rules: AlertRules = DEFAULT_RULES
) -> DataFrame:
    """Label each minute with a return as calm or turbulent, using that day's returns so far.

    The model and the typical moves are fitted on the minutes that end by ``test_from``. Later
    minutes are marked ``held_out``, and their labels never depend on subsequent trades.

    ``stay_probability`` is the regime's fitted self-transition probability. ``threshold_pct`` is
    the price threshold, scaled in turbulent minutes by the ratio of turbulent to calm move size.
    """
    register_pickle_by_value()
    held_out = add_micros("minute", MINUTE) > timestamp_literal(test_from)
    daily_sequences = materialize(_build_daily_sequences(trades, held_out))
    training_set = daily_sequences.where("known > 0").select(
        F.slice("classes", 1, "known").alias("classes")
    )
    model = fit_regimes(training_set)
    calm, turbulent = (int(state) for state in np.argsort(model.typical_moves))
    volatility_ratio = float(model.typical_moves[turbulent] / model.typical_moves[calm])

    @pandas_udf("ARRAY<DOUBLE>")
    def predict_turbulent_probability(classes: pd.Series) -> pd.Series:
        return pd.Series(
            [
                state_probs[:, turbulent]
                for batch in _iter_batches(classes)
                for state_probs in model.filter(batch)
            ]
        )

    def choose_by_regime(if_calm, if_turbulent):
        return when(col("turbulent_probability") > 0.5, if_turbulent).otherwise(if_calm)

    stay_probs = model.switch.diagonal().tolist()
    return (
        daily_sequences.withColumn(
            "turbulent_probability", predict_turbulent_probability("classes")
        )
        .select(
            "symbol",
            inline(arrays_zip("minute", "log_return", "turbulent_probability")),
        )
        .withColumns(
            {
                "regime": choose_by_regime(*REGIMES),
                "stay_probability": choose_by_regime(
                    stay_probs[calm], stay_probs[turbulent]
                ),
                "threshold_pct": choose_by_regime(1.0, volatility_ratio)
                * rules.price_pct,
                "held_out": held_out,
            }
        )
    )


def fit_regimes(daily_sequences: DataFrame, tolerance: float = 1e-4) -> RegimeModel:
    """Run Baum-Welch on ``classes`` until the relative log-likelihood gain is within ``tolerance``.

    Each iteration sums one small count matrix per task.
    """
    decaying_counts = 100 * 0.5 ** np.arange(len(CLASS_SIZES))
    initial_counts = [
        [80, 95, 5, *decaying_counts],
        [20, 10, 90, *np.full_like(decaying_counts, 100)],
    ]
    model = RegimeModel.from_counts(np.array(initial_counts))
    prev_log_likelihood = -np.inf
    with cached(daily_sequences):
        while True:
            *counts, log_likelihood = _sum_expected_counts(daily_sequences, model) or [
                *np.ravel(initial_counts),
                0.0,
            ]
            model = RegimeModel.from_counts(np.reshape(counts, (len(REGIMES), -1)))
            if log_likelihood - prev_log_likelihood <= tolerance * abs(log_likelihood):
                return model
            prev_log_likelihood = log_likelihood


def _sum_expected_counts(daily_sequences: DataFrame, model: RegimeModel) -> list[float]:
    def sum_partition_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        batch_counts = [
            np.append(*model.expected_counts(sequences))
            for batch in batches
            for sequences in _iter_batches(batch["classes"])
        ]
        if batch_counts:
            yield pd.DataFrame({"sums": [np.sum(batch_counts, axis=0)]})

    partition_sums = daily_sequences.mapInPandas(
        sum_partition_counts, "sums ARRAY<DOUBLE>"
    ).collect()
    return (
        np.sum([row.sums for row in partition_sums], axis=0).tolist()
        if partition_sums
        else []
    )


def _build_daily_sequences(trades: DataFrame, held_out: Column) -> DataFrame:
    """Collect minutes, returns and classes per symbol and day; ``known`` counts training rows."""
    minutes_apart = (unix_micros("minute") - unix_micros("previous_start")) / MINUTE
    returns = materialize(
        interval_returns(trades, 1)
        .withColumnRenamed("interval_start", "minute")
        .withColumn("octave", log2(F.abs("log_return") / sqrt(minutes_apart)))
    )
    # Use the geometric mean of the non-zero moves because it is robust to large outliers.
    symbol_baselines = (
        returns.where(~held_out).groupBy("symbol").agg(avg("octave").alias("typical"))
    )
    market_baseline = coalesce(
        symbol_baselines.agg(avg("typical")).scalar(), lit(_PRIOR_LOG2_MOVE)
    )
    class_index = (
        floor(col("octave") - F.round(coalesce("typical", market_baseline), 6)) + 2
    )
    class_index = least(greatest(class_index, lit(0)), lit(len(CLASS_SIZES) - 1)).cast(
        "tinyint"
    )
    observation = struct("minute", "log_return", "classes")
    training_count = count_if(~held_out).cast("int").alias("known")
    return (
        returns.join(symbol_baselines, "symbol", "left")
        .withColumn("classes", class_index)
        .groupBy("symbol", utc_date("minute"))
        .agg(sort_array(collect_list(observation)).alias("day"), training_count)
        .select("symbol", "day.minute", "day.log_return", "day.classes", "known")
    )


def _iter_batches(sequences: pd.Series) -> Iterator[pd.Series]:
    for start in range(0, len(sequences), _SEQUENCES_PER_BATCH):
        yield sequences.iloc[start : start + _SEQUENCES_PER_BATCH]


def _pad_sequences(sequences: pd.Series) -> np.ndarray:
    """Stack the sequences as the columns of a matrix, padded with -1."""
    classes = np.full((max(map(len, sequences)), len(sequences)), -1)
    for column, sequence in zip(classes.T, sequences):
        column[: len(sequence)] = sequence
    return classes
