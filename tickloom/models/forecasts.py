"""Forecast each symbol's volume and price alert probability for the next five minutes.

To avoid look-ahead bias, features use only data available by the end of their interval, and
models are trained only on intervals whose label was known before the test period began.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    exp,
    expm1,
    greatest,
    lead,
    least,
    lit,
    log,
    log1p,
    row_number,
    sqrt,
    unix_micros,
    when,
)

from tickloom.functions.clock import (
    MINUTE,
    bucket_start,
    timestamp_literal,
    is_market_open,
    session_elapsed_fraction,
    add_micros,
)
from tickloom.models import UNBOUNDED_MAX_ITER
from tickloom.operators.alert_rules import (
    DEFAULT_RULES,
    AlertRules,
    price_rule_fires,
    trailing_stats,
)
from tickloom.operators.bars import aggregate_by_interval
from tickloom.plans.running import Reach
from tickloom.plans.scratch import materialize

INTERVAL = 5 * MINUTE

_RIDGE_PENALTY = 1e-3
_ROLLING_INTERVALS = (3, 12, 36)

# Floating-point sums across partitions vary slightly between runs, so round for reproducibility.
_COEFFICIENT_DECIMALS = 6


def forecast_volume(trades: DataFrame, test_from: datetime) -> DataFrame:
    """Return actual and forecast next-interval volume per traded interval from ``test_from`` on.

    Fits a ridge regression of log volume on the symbol's recent and long-run activity. Falls back
    to the current volume if there is no training data.
    """
    log_volume = log1p("volume")
    log_count = log1p("trade_count")
    features = [
        log_volume,
        log_count,
        _smoothed_expanding_mean(col("label"), log_volume),
        _smoothed_expanding_mean(log_count, log_count),
        _smoothed_expanding_mean(log_volume, log_volume),
    ]
    features += [
        _rolling_mean(value, span)
        for value in (log_volume, log_count)
        for span in _ROLLING_INTERVALS
    ]
    examples = materialize(
        aggregate_by_interval(trades.filter(col("volume") > 0), INTERVAL // MINUTE)
        .withColumn("next_volume", _next_interval_value("volume"))
        .withColumn("label", log1p("next_volume"))
        .select(
            "symbol",
            "interval_start",
            "volume",
            "next_volume",
            "label",
            _build_features(features),
        )
    )
    training_set = _build_training_set(examples, test_from)
    log_forecast = log_volume
    if not training_set.isEmpty():
        log_forecast = _linear_predictor(
            LinearRegression(solver="normal", regParam=_RIDGE_PENALTY).fit(training_set)
        )
    forecast = expm1(greatest(lit(0.0), least(log_forecast, log(lit(2.0**63)))))
    return _predict_test_set(examples, test_from, forecast.alias("forecast"))


def predict_price_spikes(
    trades: DataFrame, test_from: datetime, rules: AlertRules = DEFAULT_RULES
) -> DataFrame:
    """Predict next-interval price alert probability per traded interval from ``test_from`` on.

    Fits a logistic regression on the symbol's recent proximity to the price threshold and its
    alert frequency. If the training set has only one class, every row gets the smoothed base rate.
    """
    proximity = least(
        coalesce(F.abs("pct_change"), lit(0.0)) / rules.price_pct, lit(1.0)
    )
    in_last_minute = col("ingested_at") >= add_micros(
        "interval_start", INTERVAL - MINUTE
    )
    intervals = (
        trailing_stats(trades, rules.window_seconds)
        .withColumn("interval_start", bucket_start("ingested_at", INTERVAL))
        .groupBy("symbol", "interval_start")
        .agg(
            count("*").alias("trade_count"),
            count_if(price_rule_fires(rules.price_pct)).alias("spikes"),
            F.max(proximity).alias("nearness"),
            F.max(when(in_last_minute, proximity).otherwise(0.0)).alias(
                "closing_nearness"
            ),
        )
    )
    log_count = log1p("trade_count")
    sqrt_proximity = sqrt("nearness")
    has_spike = (col("spikes") > 0).cast("double")
    features = [
        log_count,
        sqrt_proximity,
        has_spike,
        log1p("spikes"),
        col("closing_nearness"),
    ]
    features += [
        log(_smoothed_expanding_mean(has_spike, lit(0.05)) + 0.002),
        _smoothed_expanding_mean(sqrt_proximity, sqrt_proximity),
        _smoothed_expanding_mean(log_count, log_count),
    ]
    features += [
        _rolling_mean(value, span)
        for value in (sqrt_proximity, log_count)
        for span in _ROLLING_INTERVALS
    ]
    examples = materialize(
        intervals.withColumn("spiked_next", _next_interval_value("spikes") > 0)
        .withColumn("label", col("spiked_next").cast("double"))
        .select(
            "symbol",
            "interval_start",
            "trade_count",
            "spiked_next",
            "label",
            _build_features(features),
        )
    )
    training_set = _build_training_set(examples, test_from)
    example_count, positive_count = training_set.agg(
        count("*"), count_if(col("label") == 1)
    ).first()
    probability = lit((positive_count + 1) / (example_count + 2))
    if 0 < positive_count < example_count:
        regression = LogisticRegression(
            regParam=_RIDGE_PENALTY, maxIter=UNBOUNDED_MAX_ITER, tol=1e-5
        )
        probability = 1 / (1 + exp(-_linear_predictor(regression.fit(training_set))))
    return _predict_test_set(examples, test_from, probability.alias("probability"))


def _symbol_window() -> WindowSpec:
    return Window.partitionBy("symbol").orderBy(unix_micros("interval_start"))


def _next_interval_value(column: str) -> Column:
    is_consecutive = lead("interval_start").over(_symbol_window()) == add_micros(
        "interval_start", INTERVAL
    )
    return when(is_consecutive, lead(column).over(_symbol_window())).otherwise(0)


def _rolling_mean(value: Column, num_intervals: int) -> Column:
    """Return the rolling mean up to the current interval, treating empty intervals as zero."""
    return (
        F.sum(value).over(
            _symbol_window().rangeBetween((1 - num_intervals) * INTERVAL, 0)
        )
        / num_intervals
    )


def _smoothed_expanding_mean(value: Column, prior: Column) -> Column:
    """Return the mean of the symbol's earlier intervals, with ``prior`` as a pseudo-observation."""
    preceding_window = _symbol_window().rowsBetween(*Reach.BEFORE.value)
    total = coalesce(F.sum(value).over(preceding_window), lit(0.0))
    return (total + prior) / row_number().over(_symbol_window())


def _build_features(values: Sequence[Column]) -> Column:
    """Combine ``values`` with next-interval time-of-day and market-closed interaction terms."""
    next_start = add_micros("interval_start", INTERVAL)
    is_closed = (~is_market_open(next_start)).cast("double")
    session_fraction = session_elapsed_fraction(next_start) * (1 - is_closed)
    interactions = [value * is_closed for value in values]
    return array(
        *values, session_fraction, session_fraction**2, is_closed, *interactions
    ).alias("features")


def _build_training_set(examples: DataFrame, test_from: datetime) -> DataFrame:
    is_label_known = add_micros("interval_start", 2 * INTERVAL) <= timestamp_literal(
        test_from
    )
    features = array_to_vector(col("features")).alias("features")
    return examples.filter(is_label_known).select("label", features)


def _linear_predictor(model) -> Column:
    """Convert a fitted linear model to a column expression."""
    terms = (
        col("features")[index] * round(float(weight), _COEFFICIENT_DECIMALS)
        for index, weight in enumerate(model.coefficients.toArray())
    )
    return sum(terms, lit(round(model.intercept, _COEFFICIENT_DECIMALS)))


def _predict_test_set(
    examples: DataFrame, test_from: datetime, prediction: Column
) -> DataFrame:
    test_set = examples.filter(col("interval_start") >= timestamp_literal(test_from))
    return test_set.select("*", prediction).drop("label", "features")
