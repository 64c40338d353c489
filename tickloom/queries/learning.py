"""Queries that fit models on the stored trades and the alert log."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tickloom.models import anomalies, baselines, comovement, forecasts, regimes
from tickloom.queries.alerts import window_stats_sql
from tickloom.queries.market import FIVE_MINUTE_RETURNS
from tickloom.queries.shared import TEST_FROM, UTC_ALERTS
from tickloom.sources.datasets import read_table


def correlated_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's top three peers by correlation of five-minute returns."""
    return comovement.correlated_peers(read_table(spark, data_dir, "trades"))


CORRELATED_PEERS_SQL = f"""
WITH returns AS (FROM {FIVE_MINUTE_RETURNS})
SELECT symbol,
       (row_number() OVER (PARTITION BY symbol ORDER BY round(correlation, 12) DESC, peer))::INT
       AS place,
       peer, shared_count, correlation
FROM (SELECT a.symbol, b.symbol AS peer, count(*) AS shared_count,
             corr(a.log_return, b.log_return) AS correlation
      FROM returns a JOIN returns b ON a.step = b.step AND a.symbol <> b.symbol
      GROUP BY ALL
      HAVING count(*) >= 20 AND min(a.log_return) < max(a.log_return)
                            AND min(b.log_return) < max(b.log_return))
QUALIFY place <= 3"""


def co_alert_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group symbols into connected components linked by frequently co-occurring price alerts."""
    return comovement.co_alert_groups(read_table(spark, data_dir, "alerts"))


CO_ALERT_GROUPS_SQL = f"""
WITH RECURSIVE alerted AS (
    SELECT symbol, list(DISTINCT minute) AS minutes
    FROM {UTC_ALERTS} WHERE alert_type = 'price_spike' GROUP BY symbol),
links AS (
    SELECT a.symbol, b.symbol AS other, len(list_intersect(a.minutes, b.minutes)) AS shared
    FROM alerted a JOIN alerted b ON a.symbol <> b.symbol
    WHERE shared >= 2 AND 4 * shared >= len(a.minutes) + len(b.minutes) - shared),
reached AS (
    SELECT symbol, symbol AS member FROM alerted
    UNION SELECT reached.symbol, other FROM reached JOIN links ON links.symbol = member)
SELECT symbol, len(any_value(minutes)) AS alert_minutes,
       (SELECT count(*) FROM links WHERE links.symbol = alerted.symbol) AS link_count,
       min(member) AS group_symbol, count(*) AS group_size
FROM alerted JOIN reached USING (symbol) GROUP BY symbol"""


def market_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each symbol's beta against the market return."""
    return comovement.market_beta(read_table(spark, data_dir, "trades"))


MARKET_BETA_SQL = f"""
SELECT symbol, count(*) AS interval_count, regr_slope(log_return, market) AS beta,
       corr(log_return, market) ^ 2 AS r_squared
FROM (SELECT *, median(log_return) OVER (PARTITION BY step) AS market FROM {FIVE_MINUTE_RETURNS}
      QUALIFY count(*) OVER (PARTITION BY step) >= 3)
GROUP BY symbol
HAVING count(*) >= 20 AND min(log_return) < max(log_return) AND min(market) < max(market)"""


def market_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's loading on the dominant common factor of all returns."""
    return comovement.market_factor(read_table(spark, data_dir, "trades"))


def clipped_volume_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each symbol's baseline trade size, using sigma clipping to exclude block trades."""
    return baselines.clipped_volume_baseline(read_table(spark, data_dir, "trades"))


CLIPPED_VOLUME_BASELINE_SQL = """
WITH RECURSIVE clipping AS (
    SELECT symbol, count(*) AS trade_count, list(volume::HUGEINT) AS kept, 0 AS rounds
    FROM trades WHERE volume > 0 GROUP BY symbol
    UNION ALL
    SELECT symbol, trade_count, survivors, rounds + 1
    FROM (SELECT *, list_filter(kept, lambda v:
              n * v <= s OR (n * v - s) * (n * v - s) <= 9 * (n * q - s * s)) AS survivors
          FROM (SELECT *, len(kept) AS n, list_sum(kept) AS s,
                       list_sum(list_transform(kept, lambda v: v * v)) AS q
                FROM clipping))
    WHERE len(survivors) < n)
SELECT symbol, trade_count, len(kept) AS kept_count, list_sum(kept) / len(kept) AS mean_volume,
       list_max(kept)::INT AS max_volume, rounds
FROM clipping QUALIFY rounds = max(rounds) OVER (PARTITION BY symbol)"""


def learn_alert_thresholds(
    spark: SparkSession, data_dir: str, test_from: datetime = TEST_FROM
) -> DataFrame:
    """Fit a price threshold per symbol and compare it with the fixed 2% on held-out trades."""
    return baselines.learn_alert_thresholds(
        read_table(spark, data_dir, "trades"), test_from
    )


LEARN_ALERT_THRESHOLDS_SQL = f"""
SELECT symbol, len(train) AS train_count, len(test) AS test_count, threshold_pct,
       len(list_filter(test, lambda move: move > threshold_pct)) AS learned_alerts,
       len(list_filter(test, lambda move: move >= 2)) AS default_alerts
FROM (SELECT *, if(len(train) >= 100, list_sort(train)[(99 * len(train) + 99) // 100], 2)
                AS threshold_pct
      FROM (SELECT symbol, coalesce(list(abs(pct_change)) FILTER (training), []) AS train,
                   coalesce(list(abs(pct_change)) FILTER (NOT training), []) AS test
            FROM (SELECT *, ingested_at < '{TEST_FROM:%F %T}' AS training
                  FROM {window_stats_sql()} WHERE window_count >= 2 AND oldest_price <> 0)
            GROUP BY symbol))"""


def cluster_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group symbols into four clusters by their intraday trading profile."""
    return baselines.cluster_symbols(read_table(spark, data_dir, "trades"))


def forecast_volume(
    spark: SparkSession, data_dir: str, test_from: datetime = TEST_FROM
) -> DataFrame:
    """Forecast each symbol's volume over the next five minutes, on held-out trades."""
    return forecasts.forecast_volume(read_table(spark, data_dir, "trades"), test_from)


def predict_price_spikes(
    spark: SparkSession, data_dir: str, test_from: datetime = TEST_FROM
) -> DataFrame:
    """Predict each symbol's price alert probability five minutes ahead, on held-out trades."""
    return forecasts.predict_price_spikes(
        read_table(spark, data_dir, "trades"), test_from
    )


def score_unusual_trading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score per traded minute and flag anomalies the fixed rules missed."""
    return anomalies.score_unusual_trading(read_table(spark, data_dir, "trades"))


def volatility_regimes(
    spark: SparkSession, data_dir: str, test_from: datetime = TEST_FROM
) -> DataFrame:
    """Label each symbol's minutes as calm or turbulent, with a price threshold per regime."""
    return regimes.volatility_regimes(read_table(spark, data_dir, "trades"), test_from)
