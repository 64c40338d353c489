"""Per-symbol detection of anomalous trading minutes, whether or not a fixed alert rule fired."""

from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    covar_pop,
    greatest,
    lag,
    least,
    lit,
    log,
    log1p,
    max_by,
    sqrt,
    struct,
)

from tickloom.functions.clock import MINUTE, bucket_start, utc_date
from tickloom.operators.alert_rules import (
    DEFAULT_RULES,
    AlertRules,
    price_rule_fires,
    trailing_stats,
    volume_rule_fires,
)
from tickloom.plans.scratch import materialize

FEATURE_COLUMNS = ["price_move", "trade_size", "trade_rate"]

# The 99.9th percentile of the Mahalanobis distance for a three-dimensional normal distribution.
ANOMALY_THRESHOLD = 4.033

# Added to each variance so that tiny deviations do not flag thinly traded or very stable symbols.
_VARIANCE_FLOOR = 0.05
_PRIOR_VARIANCE = 2.0


def score_unusual_trading(
    trades: DataFrame, rules: AlertRules = DEFAULT_RULES
) -> DataFrame:
    """Score every traded minute by its Mahalanobis distance from the symbol's baseline.

    The features are the log-transformed price range, volume per trade and trade count. The model
    is refitted without the first-pass outliers so that they do not mask each other. Because the
    features are correlated, unusual combinations are also detected, such as a wide range on a single
    small trade. ``main_factor`` is the feature with the largest absolute z-score, and
    ``missed_by_rules`` flags anomalous minutes in which neither alert rule fired.
    """
    features = materialize(_build_minute_features(trades, rules))
    first_pass = _score_minutes(features, _fit_gaussian(features))
    is_unusual = col("score") > ANOMALY_THRESHOLD
    return _score_minutes(
        features, _fit_gaussian(first_pass.filter(~is_unusual))
    ).select(
        "symbol",
        "minute",
        "range_pct",
        "volume",
        "trade_count",
        "score",
        "main_factor",
        is_unusual.alias("is_unusual"),
        (is_unusual & (col("alerts") == 0)).alias("missed_by_rules"),
    )


def _build_minute_features(trades: DataFrame, rules: AlertRules) -> DataFrame:
    is_alert = price_rule_fires(rules.price_pct) | volume_rule_fires(
        rules.volume_multiple
    )
    daily_window = Window.partitionBy("symbol", utc_date("minute")).orderBy("minute")
    # Include the previous close in the range to capture price jumps between minutes.
    high = greatest("high", "prior_close")
    low = least("low", "prior_close")
    return (
        trailing_stats(trades, rules.window_seconds)
        .filter(col("price") > 0)
        .groupBy("symbol", bucket_start("ingested_at", MINUTE).alias("minute"))
        .agg(
            max_by("price", struct("ingested_at", "id")).alias("close"),
            F.max("price").alias("high"),
            F.min("price").alias("low"),
            F.sum(greatest("volume", lit(0))).alias("volume"),
            count("*").alias("trade_count"),
            count_if(is_alert).alias("alerts"),
        )
        .withColumn("prior_close", lag("close").over(daily_window))
        .withColumn("range_pct", (high - low).cast("double") / low.cast("double") * 100)
        .withColumns(
            {
                "price_move": log1p(col("range_pct") * 10),
                "trade_size": log1p(col("volume") / col("trade_count") / 100),
                "trade_rate": log("trade_count"),
            }
        )
        .drop("close", "prior_close", "high", "low")
    )


def _fit_gaussian(features: DataFrame) -> DataFrame:
    """Compute each symbol's feature means and the Cholesky factor of its covariance matrix."""
    regularization = _VARIANCE_FLOOR + _PRIOR_VARIANCE / count("*")
    index_pairs = list(combinations_with_replacement(range(len(FEATURE_COLUMNS)), 2))
    model = features.groupBy("symbol").agg(
        *[avg(feature).alias(f"mean_{i}") for i, feature in enumerate(FEATURE_COLUMNS)],
        *[
            (
                covar_pop(FEATURE_COLUMNS[i], FEATURE_COLUMNS[j])
                + regularization * int(i == j)
            ).alias(f"cov_{i}{j}")
            for j, i in index_pairs
        ],
    )
    for j, i in index_pairs:
        residual = col(f"cov_{i}{j}") - sum(
            _cholesky_entry(i, k) * _cholesky_entry(j, k) for k in range(j)
        )
        model = model.withColumn(
            f"root_{i}{j}",
            sqrt(residual) if i == j else residual / _cholesky_entry(j, j),
        )
    return model


def _score_minutes(features: DataFrame, model: DataFrame) -> DataFrame:
    deviations = [
        col(feature) - col(f"mean_{i}") for i, feature in enumerate(FEATURE_COLUMNS)
    ]
    whitened: list[Column] = []
    for i, deviation in enumerate(deviations):
        explained = sum(
            _cholesky_entry(i, k) * component for k, component in enumerate(whitened)
        )
        whitened.append((deviation - explained) / _cholesky_entry(i, i))
    feature_scores = [
        struct(deviations[i] ** 2 / col(f"cov_{i}{i}"), lit(feature).alias("name"))
        for i, feature in enumerate(FEATURE_COLUMNS)
    ]
    return features.join(model, "symbol").select(
        *features.columns,
        sqrt(sum(component**2 for component in whitened)).alias("score"),
        greatest(*feature_scores)["name"].alias("main_factor"),
    )


def _cholesky_entry(row: int, column: int) -> Column:
    return col(f"root_{row}{column}")
