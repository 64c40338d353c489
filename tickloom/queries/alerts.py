"""Alert rule queries over stored trades, and reports on the alert log."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.jobs import loading
from tickloom.operators import alert_log, alert_rules, cooldown
from tickloom.operators.alert_rules import DEFAULT_RULES, AlertRules
from tickloom.plans.scratch import create_scratch_folder
from tickloom.queries.ingest import PLAIN_VOLUME
from tickloom.queries.shared import UTC_ALERTS, UTC_TRADES
from tickloom.sources.datasets import read_table
from tickloom.sources.warehouse import Warehouse


def window_stats_sql(
    trades: str = UTC_TRADES, seconds: int = 60, key: str = "symbol"
) -> str:
    """Build SQL for trailing window stats, ordered by ``turn`` with ``micros`` as event time."""
    return f"""(
    WITH used AS MATERIALIZED (SELECT * FROM {trades} WHERE symbol <> '')
    SELECT *, (price::DOUBLE - oldest_price::DOUBLE) / nullif(oldest_price::DOUBLE, 0) * 100
              AS pct_change
    FROM (SELECT t.*, count(*) AS window_count, arg_min(w.price, w.turn) AS oldest_price,
                 count(*) FILTER (w.turn < t.turn AND w.volume <> 0) AS prior_count,
                 avg(w.volume::DOUBLE) FILTER (w.turn < t.turn AND w.volume <> 0) AS avg_volume
          FROM used t JOIN used w USING ({key})
          WHERE w.turn <= t.turn AND w.micros >= t.micros - {seconds} * 1000000
          GROUP BY ALL))"""


_PRICE_FIRES = "abs(pct_change) >= {}"
_VOLUME_FIRES = "prior_count >= 4 AND avg_volume > 0 AND volume > avg_volume * {}"
_DIRECTION = "if(pct_change > 0, 'UP', 'DOWN')"
_PRICE_MESSAGE = f"""printf('%s price %s %.2f%% in 60s ($%.2f -> $%.2f)',
    symbol, {_DIRECTION}, abs(pct_change), oldest_price::DOUBLE, price::DOUBLE)"""
_VOLUME_MESSAGE = f"""printf('%s volume spike: %s (%.1fx the 60s average of %.0f)',
    symbol, {PLAIN_VOLUME}, volume / avg_volume, avg_volume)"""


def firings_sql(stats: str) -> str:
    """Build SQL that explodes window statistics into one row per triggered alert rule."""
    return f"""(
    SELECT *, if(alert_type = 'price_spike', {_PRICE_MESSAGE}, {_VOLUME_MESSAGE}) AS message,
           ingested_at AS created_at
    FROM (SELECT *, unnest(['price_spike', 'volume_spike']) AS alert_type FROM {stats})
    WHERE if(alert_type = 'price_spike', {_PRICE_FIRES.format(2)}, {_VOLUME_FIRES.format(5)}))"""


def trailing_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-symbol statistics over each trade's trailing 60-second window."""
    stats = alert_rules.trailing_stats(read_table(spark, data_dir, "trades"))
    return stats.select(
        "id", "symbol", "window_count", "oldest_price", "prior_count", "avg_volume"
    )


TRAILING_STATS_SQL = f"""
SELECT id, symbol, window_count, oldest_price, prior_count, avg_volume FROM {window_stats_sql()}"""


def price_spikes(
    spark: SparkSession, data_dir: str, rules: AlertRules = DEFAULT_RULES
) -> DataFrame:
    """Return trades at least 2% away from the oldest price in their trailing 60-second window."""
    return alert_rules.price_spikes(read_table(spark, data_dir, "trades"), rules)


PRICE_SPIKES_SQL = f"""
SELECT id, symbol, ingested_at, price, oldest_price, pct_change, {_DIRECTION} AS direction,
       {_PRICE_MESSAGE} AS message
FROM {window_stats_sql()} WHERE {_PRICE_FIRES.format(2)}"""


def volume_spikes(
    spark: SparkSession, data_dir: str, rules: AlertRules = DEFAULT_RULES
) -> DataFrame:
    """Return trades exceeding 5x the average volume of prior trades in their 60-second window."""
    return alert_rules.volume_spikes(read_table(spark, data_dir, "trades"), rules)


VOLUME_SPIKES_SQL = f"""
SELECT id, symbol, ingested_at, volume, prior_count, avg_volume, volume / avg_volume AS ratio,
       {_VOLUME_MESSAGE} AS message
FROM {window_stats_sql()} WHERE {_VOLUME_FIRES.format(5)}"""


def replay_alerts(
    spark: SparkSession, data_dir: str, rules: AlertRules = DEFAULT_RULES
) -> DataFrame:
    """Replay both alert rules over stored trades into a new alerts table and return it."""
    warehouse = Warehouse(spark, create_scratch_folder(spark, "replay"))
    loading.replay_alerts(warehouse, read_table(spark, data_dir, "trades"), rules)
    return warehouse.alerts.read().select(
        "trade_id", "alert_type", "symbol", "message", "price", "created_at"
    )


REPLAY_ALERTS_SQL = f"""
SELECT id AS trade_id, alert_type, symbol, message, price, created_at
FROM {firings_sql(window_stats_sql())}"""


def alert_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the alerts that each of 24 rule, window and threshold combinations would trigger."""
    return alert_rules.threshold_sweep(read_table(spark, data_dir, "trades"))


ALERT_THRESHOLD_SWEEP_SQL = " UNION ALL ".join(f"""
SELECT alert_type, {seconds} AS window_seconds, threshold, count(id) AS alert_count,
       count(DISTINCT symbol) AS symbol_count,
       count(DISTINCT (symbol, minute)) FILTER (id IS NOT NULL) AS symbol_minutes
FROM (SELECT 'price_spike' AS alert_type, unnest([1, 2, 3, 5]) AS threshold
      UNION ALL SELECT 'volume_spike', unnest([3, 5, 10, 20]))
LEFT JOIN {window_stats_sql(seconds=seconds)}
  ON if(alert_type = 'price_spike',
        {_PRICE_FIRES.format("threshold")}, {_VOLUME_FIRES.format("threshold")})
GROUP BY ALL""" for seconds in (30, 60, 300))


def window_price_swings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trades whose trailing 60-second window has a low-to-high range of at least 2%."""
    return alert_rules.window_price_swings(read_table(spark, data_dir, "trades"))


WINDOW_PRICE_SWINGS_SQL = f"""
WITH used AS (SELECT * FROM {UTC_TRADES} WHERE symbol <> '' AND price > 0)
SELECT *, 100 * (window_high - window_low) / window_low AS swing_pct
FROM (SELECT t.id, symbol, t.price, min(w.price) AS window_low, max(w.price) AS window_high
      FROM used t JOIN used w USING (symbol)
      WHERE w.turn <= t.turn AND w.micros >= t.micros - 60000000 GROUP BY ALL)
WHERE (window_high - window_low) * 50 >= window_low"""


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize repeated alerts into episodes per symbol and rule."""
    return alert_log.alert_episodes(read_table(spark, data_dir, "alerts"))


ALERT_EPISODES_SQL = f"""
SELECT first(id ORDER BY turn) AS first_id, symbol, alert_type, min(created_at) AS started_at,
       max(created_at) AS ended_at, count(*) AS alert_count,
       first(price ORDER BY turn) AS first_price, last(price ORDER BY turn) AS last_price,
       min(price) AS low, max(price) AS high
FROM (SELECT *, count(*) FILTER (gap > 60000000)
                OVER (PARTITION BY symbol, alert_type ORDER BY turn) AS episode
      FROM (SELECT *, micros - lag(micros) OVER (PARTITION BY symbol, alert_type ORDER BY turn)
                      AS gap
            FROM {UTC_ALERTS}))
GROUP BY symbol, alert_type, episode"""


def alert_cooldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alerts that remain after a 60-second cooldown per symbol and rule."""
    return cooldown.alert_cooldown(read_table(spark, data_dir, "alerts"))


ALERT_COOLDOWN_SQL = f"""
WITH RECURSIVE log AS (SELECT * FROM {UTC_ALERTS}),
sent AS (
    SELECT symbol, alert_type, min(micros) AS sent_at FROM log GROUP BY ALL
    UNION ALL
    SELECT symbol, alert_type, min(micros) FROM sent JOIN log USING (symbol, alert_type)
    WHERE micros >= sent_at + 60000000 GROUP BY ALL)
SELECT first(id ORDER BY turn) AS id, symbol, alert_type, min(created_at) AS created_at,
       count(*) - 1 AS suppressed_count
FROM sent JOIN log USING (symbol, alert_type)
WHERE micros >= sent_at AND micros < sent_at + 60000000
GROUP BY symbol, alert_type, sent_at"""


def alert_follow_through(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price as of one, five and thirty minutes after each logged alert."""
    alerts, trades = (
        read_table(spark, data_dir, name) for name in ("alerts", "trades")
    )
    return alert_log.alert_follow_through(alerts, trades)


ALERT_FOLLOW_THROUGH_SQL = f"""
SELECT a.id AS alert_id, horizon_seconds, a.symbol, alert_type, t.id AS trade_id,
       t.price AS later_price,
       if(a.price > 0, 100 * (t.price - a.price) / a.price, NULL) AS return_pct
FROM (SELECT *, unnest([60, 300, 1800]) AS horizon_seconds FROM {UTC_ALERTS}) a
LEFT JOIN (SELECT * FROM {UTC_TRADES} WHERE price > 0) t
  ON t.symbol = a.symbol AND t.micros > a.micros
     AND t.micros <= a.micros + horizon_seconds * 1000000
QUALIFY row_number() OVER (PARTITION BY a.id, horizon_seconds ORDER BY t.turn DESC) = 1"""


def alert_log_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile live alerts against a replay, counting missed and unexplained alerts per hour."""
    alerts, trades = (
        read_table(spark, data_dir, name) for name in ("alerts", "trades")
    )
    return alert_log.alert_log_audit(alerts, trades)


ALERT_LOG_AUDIT_SQL = f"""
WITH sides AS MATERIALIZED (
    SELECT symbol, alert_type, created_at, true AS logged FROM {UTC_ALERTS}
    UNION ALL SELECT symbol, alert_type, created_at, false FROM ({REPLAY_ALERTS_SQL}))
SELECT symbol, alert_type, date_trunc('hour', created_at) AS hour_start,
       count(*) FILTER (logged) AS logged_count, count(*) FILTER (NOT logged) AS replayed_count,
       count(*) FILTER (alone AND NOT logged) AS missed_count,
       count(*) FILTER (alone AND logged) AS unexplained_count
FROM (SELECT *, NOT EXISTS (
          SELECT 1 FROM sides o
          WHERE o.symbol = s.symbol AND o.alert_type = s.alert_type AND o.logged <> s.logged
            AND abs(epoch_us(o.created_at) - epoch_us(s.created_at)) <= 60000000) AS alone
      FROM sides s)
GROUP BY ALL"""


def alert_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the direction and magnitude of each logged alert from its message."""
    return alert_log.alert_severity(read_table(spark, data_dir, "alerts"))


ALERT_SEVERITY_SQL = r"""
SELECT id, alert_type, parsed, if(parsed AND is_price, words[3], NULL) AS direction,
       if(parsed, numbers[if(is_price, 1, 2)], NULL)::DOUBLE AS magnitude,
       if(parsed, numbers[if(is_price, 2, 3)], NULL)::INT AS window_seconds,
       if(parsed, numbers[if(is_price, 3, 4)], NULL)::DOUBLE AS baseline,
       if(parsed, numbers[if(is_price, 4, 1)], NULL)::DOUBLE AS observed
FROM (SELECT *, alert_type = 'price_spike' AS is_price, message[length(symbol) + 1:] AS rest,
             split(rest, ' ') AS words, regexp_extract_all(rest, '-?\d+(\.\d+)?') AS numbers,
             CASE alert_type
               WHEN 'price_spike' THEN ' price (UP|DOWN) #% in \d{1,9}s \(\$# -> \$#\)'
               WHEN 'volume_spike' THEN ' volume spike: # \(#x the \d{1,9}s average of #\)'
             END AS form,
             form IS NOT NULL AND starts_with(message, symbol)
               AND regexp_full_match(rest, replace(form, '#', '-?\d+(\.\d+)?')) AS parsed
      FROM alerts)"""


def market_wide_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minutes in which many symbols triggered price alerts."""
    alerts, trades = (
        read_table(spark, data_dir, name) for name in ("alerts", "trades")
    )
    return alert_log.market_wide_alerts(alerts, trades)


MARKET_WIDE_ALERTS_SQL = f"""
SELECT minute, count(id) AS alert_count,
       count(DISTINCT symbol) FILTER (id IS NOT NULL) AS alerted_symbols,
       count(DISTINCT symbol) AS active_symbols, alerted_symbols / active_symbols AS breadth,
       first(symbol ORDER BY created_at NULLS LAST, id) AS first_symbol
FROM (SELECT minute, symbol, created_at, id FROM {UTC_ALERTS} WHERE alert_type = 'price_spike'
      UNION ALL SELECT minute, symbol, NULL, NULL FROM {UTC_TRADES})
GROUP BY minute HAVING alerted_symbols >= 3 AND alerted_symbols * 20 >= active_symbols"""
