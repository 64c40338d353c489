"""Queries for price bars, benchmarks, daily trade reports and company news."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators import bars, intraday, news, sketches
from tickloom.queries.shared import (
    BAR_COLUMNS,
    NEWS_FIRST_DAY,
    NEWS_LAST_DAY,
    NOTIONAL,
    SESSION_TRADES,
    UTC_ALERTS,
    UTC_TRADES,
    VWAP,
    average_sql,
)
from tickloom.sources.datasets import read_table


def ohlcv_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trades into 1-, 5- and 60-minute OHLCV bars per symbol."""
    return bars.ohlcv_bars(read_table(spark, data_dir, "trades"))


OHLCV_BARS_SQL = f"""
SELECT symbol, bar_minutes, time_bucket(to_minutes(bar_minutes), ingested_at) AS bar_start,
       {BAR_COLUMNS}, {VWAP} AS vwap
FROM (SELECT *, unnest([1, 5, 60]) AS bar_minutes FROM {UTC_TRADES}) GROUP BY ALL"""


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the end-of-day report: OHLCV bar, overnight gap and daily change per session."""
    return bars.session_summary(read_table(spark, data_dir, "trades"))


SESSION_SUMMARY_SQL = f"""
SELECT *, lag(close) OVER (PARTITION BY symbol ORDER BY session_date) AS prior_close,
       100 * (open - prior_close) / prior_close AS gap_pct,
       100 * (close - prior_close) / prior_close AS change_pct
FROM (SELECT symbol, session_date, {BAR_COLUMNS}
      FROM {SESSION_TRADES} WHERE price > 0 GROUP BY ALL)"""


def filled_minute_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled one-minute series of price and volume per symbol and day."""
    return bars.filled_minute_series(read_table(spark, data_dir, "trades"))


FILLED_MINUTE_SERIES_SQL = f"""
SELECT grid.symbol, grid.minute, close AS price,
       if(grid.minute = bar.minute, volume, 0) AS volume,
       if(grid.minute = bar.minute, trade_count, 0) AS trade_count,
       date_diff('minute', bar.minute, grid.minute)::INT AS stale_minutes
FROM (SELECT symbol, unnest(generate_series(min(minute), max(minute), INTERVAL 1 MINUTE)) AS minute
      FROM {UTC_TRADES} GROUP BY symbol, trade_date) grid
ASOF JOIN (SELECT symbol, minute, {BAR_COLUMNS} FROM {UTC_TRADES} GROUP BY ALL) bar
  ON grid.symbol = bar.symbol AND grid.minute >= bar.minute"""


def running_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each trade with its symbol's running volume-weighted average price for the day."""
    return intraday.running_vwap(read_table(spark, data_dir, "trades"))


RUNNING_VWAP_SQL = f"""
SELECT id, symbol, shares AS running_volume, {average_sql("amount", "shares")} AS running_vwap,
       ['below', 'at', 'above'][
           2 + sign(price::DECIMAL(24,4) * shares - amount) * sign(nullif(shares, 0))] AS side
FROM (SELECT *, (sum(volume) OVER day)::BIGINT AS shares, {NOTIONAL} OVER day AS amount
      FROM {UTC_TRADES} WINDOW day AS (PARTITION BY symbol, trade_date ORDER BY turn))"""


def time_weighted_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time-weighted average price (TWAP) per symbol and day."""
    return intraday.time_weighted_price(read_table(spark, data_dir, "trades"))


TIME_WEIGHTED_PRICE_SQL = f"""
SELECT symbol, trade_date, count(*) AS trade_count, max(micros) - min(micros) AS span_us,
       {average_sql("sum(price::DECIMAL(24,4) * held)", "span_us")} AS twap
FROM (SELECT *, lead(micros) OVER (PARTITION BY symbol, trade_date ORDER BY turn) - micros AS held
      FROM {UTC_TRADES})
GROUP BY symbol, trade_date"""


def realized_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute realized volatility per symbol and day from five-minute returns."""
    return bars.realized_volatility(read_table(spark, data_dir, "trades"))


FIVE_MINUTE_RETURNS = f"""(
    SELECT symbol, trade_date, step, ln(close::DOUBLE / lag(close::DOUBLE) OVER (
               PARTITION BY symbol, trade_date ORDER BY step)) AS log_return
    FROM (SELECT symbol, trade_date, time_bucket(INTERVAL 5 MINUTES, ingested_at) AS step,
                 {BAR_COLUMNS}
          FROM {UTC_TRADES} WHERE price > 0 GROUP BY ALL)
    QUALIFY log_return IS NOT NULL)"""

REALIZED_VOLATILITY_SQL = f"""
SELECT symbol, trade_date, count(*) AS return_count, sqrt(sum(log_return ^ 2)) AS volatility,
       max(abs(log_return)) AS max_abs_return
FROM {FIVE_MINUTE_RETURNS} GROUP BY ALL"""


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the maximum peak-to-trough drawdown per symbol and day."""
    return intraday.max_drawdown(read_table(spark, data_dir, "trades"))


MAX_DRAWDOWN_SQL = f"""
SELECT symbol, trade_date, (peak.price::DOUBLE - t.price::DOUBLE) / peak.price::DOUBLE AS drawdown,
       peak.id AS peak_id, peak.price AS peak_price, t.id AS trough_id, t.price AS trough_price
FROM (SELECT *, max(price) OVER (PARTITION BY symbol, trade_date ORDER BY turn) AS high
      FROM {UTC_TRADES} WHERE price > 0) t
JOIN (SELECT symbol, trade_date, price, price AS high, first(id ORDER BY turn) AS id
      FROM {UTC_TRADES} GROUP BY ALL) peak USING (symbol, trade_date, high)
QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY drawdown DESC, turn) = 1"""


def order_flow_imbalance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute buy and sell volume per symbol and minute using the tick rule."""
    return intraday.order_flow_imbalance(read_table(spark, data_dir, "trades"))


ORDER_FLOW_IMBALANCE_SQL = f"""
SELECT symbol, minute, sum(if(side = 1, volume, 0))::BIGINT AS buy_volume,
       sum(if(side = -1, volume, 0))::BIGINT AS sell_volume,
       sum(if(side IS NULL, volume, 0))::BIGINT AS unsigned_volume,
       (buy_volume - sell_volume) / nullif(buy_volume + sell_volume, 0) AS imbalance
FROM (SELECT *, last_value(nullif(tick, 0) IGNORE NULLS)
                OVER (PARTITION BY symbol, trade_date ORDER BY turn) AS side
      FROM (SELECT *, sign(price - lag(price) OVER (PARTITION BY symbol, trade_date ORDER BY turn))
                      AS tick
            FROM {UTC_TRADES} WHERE price > 0 AND volume > 0))
GROUP BY symbol, minute"""


def relative_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each half hour's volume with the symbol's historical average for that time slot."""
    return bars.relative_volume(read_table(spark, data_dir, "trades"))


RELATIVE_VOLUME_SQL = f"""
SELECT *, avg(volume) OVER (PARTITION BY symbol, slot ORDER BY session_date
                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS usual_volume,
       volume / nullif(usual_volume, 0) AS ratio
FROM (SELECT symbol, session_date, any_slot::INT AS slot,
             sum(if(t.slot = any_slot, volume, 0))::BIGINT AS volume
      FROM (SELECT *, unnest(range(13)) AS any_slot FROM {SESSION_TRADES} WHERE volume > 0) t
      GROUP BY symbol, session_date, any_slot)"""


def volume_at_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each symbol's daily volume by price level and flag the highest-volume level."""
    return intraday.volume_at_price(read_table(spark, data_dir, "trades"))


VOLUME_AT_PRICE_SQL = f"""
SELECT *, sum(volume) OVER (day ORDER BY price_level) / sum(volume) OVER day AS cumulative_share,
       row_number() OVER (day ORDER BY volume DESC, price_level) = 1 AS is_peak
FROM (SELECT symbol, trade_date, (price - price % 0.01)::DECIMAL(10,2) AS price_level,
             sum(volume)::BIGINT AS volume, count(*) AS trade_count
      FROM {UTC_TRADES} WHERE price > 0 AND volume > 0 GROUP BY ALL)
WINDOW day AS (PARTITION BY symbol, trade_date)"""


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five gainers and top five losers in each 15-minute interval."""
    return bars.top_movers(read_table(spark, data_dir, "trades"))


TOP_MOVERS_SQL = f"""
SELECT interval_start, direction, (row_number() OVER (
           PARTITION BY interval_start, direction
           ORDER BY abs(change_pct) DESC, symbol))::INT AS place,
       symbol, open AS first_price, close AS last_price, change_pct
FROM (SELECT *, (close::DOUBLE - open::DOUBLE) / open::DOUBLE * 100 AS change_pct,
             if(close > open, 'UP', 'DOWN') AS direction
      FROM (SELECT symbol, time_bucket(INTERVAL 15 MINUTES, ingested_at) AS interval_start,
                   {BAR_COLUMNS}
            FROM {UTC_TRADES} WHERE price > 0 GROUP BY ALL))
WHERE close <> open QUALIFY place <= 5"""


def largest_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten largest trades by notional value per symbol and day."""
    return intraday.largest_trades(read_table(spark, data_dir, "trades"))


LARGEST_TRADES_SQL = f"""
SELECT symbol, trade_date, (row_number() OVER (day ORDER BY notional DESC, turn))::INT AS place,
       id, price, volume, notional, notional / sum(notional) OVER day AS turnover_share
FROM (SELECT *, (price::DECIMAL(24,4) * volume)::DECIMAL(23,4) AS notional
      FROM {UTC_TRADES} WHERE price > 0 AND volume > 0)
WINDOW day AS (PARTITION BY symbol, trade_date) QUALIFY place <= 10"""


def price_ema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fast and slow exponential moving averages of each symbol's one-minute closes."""
    return bars.price_ema(read_table(spark, data_dir, "trades"))


PRICE_EMA_SQL = f"""
SELECT symbol, minute, close,
       list_reduce(closes, lambda ema, x: ema + 2 / 13 * (x - ema)) AS fast_ema,
       list_reduce(closes, lambda ema, x: ema + 2 / 27 * (x - ema)) AS slow_ema
FROM (SELECT *, list(close::DOUBLE) OVER (PARTITION BY symbol ORDER BY minute) AS closes
      FROM (SELECT symbol, minute, {BAR_COLUMNS} FROM {UTC_TRADES} WHERE price > 0 GROUP BY ALL))"""


def news_digest(
    spark: SparkSession,
    data_dir: str,
    first_day: date = NEWS_FIRST_DAY,
    last_day: date = NEWS_LAST_DAY,
) -> DataFrame:
    """Return each company's article count and three latest headlines within a date range."""
    return news.news_digest(
        read_table(spark, data_dir, "company_news"), first_day, last_day
    )


_ARTICLES = """(
    SELECT DISTINCT symbol, try(make_timestamp(published_ts * 1000000)) AS published_at, headline
    FROM company_news)"""

NEWS_DIGEST_SQL = f"""
SELECT symbol, (row_number() OVER (
           PARTITION BY symbol ORDER BY published_at DESC, headline NULLS LAST))::INT AS place,
       published_at, headline, count(*) OVER (PARTITION BY symbol) AS article_count
FROM {_ARTICLES} WHERE published_at::DATE BETWEEN '{NEWS_FIRST_DAY}' AND '{NEWS_LAST_DAY}'
QUALIFY place <= 3"""


def alerts_with_news(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each logged alert with its company's news from the preceding 30 minutes."""
    alerts, articles = (
        read_table(spark, data_dir, name) for name in ("alerts", "company_news")
    )
    return news.alerts_with_news(alerts, articles)


ALERTS_WITH_NEWS_SQL = f"""
SELECT id, a.symbol, count(published_at) AS article_count, max(published_at) AS published_at,
       first(headline ORDER BY n.published_at DESC, headline NULLS LAST) AS headline
FROM {UTC_ALERTS} a
LEFT JOIN {_ARTICLES} n
  ON n.symbol = a.symbol AND published_at BETWEEN created_at - INTERVAL 30 MINUTES AND created_at
GROUP BY ALL"""


def approx_trade_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of price and trade size per symbol."""
    return sketches.trade_quantiles(read_table(spark, data_dir, "trades"))


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly percentiles of vendor-to-producer and producer-to-table latency."""
    return sketches.latency_percentiles(read_table(spark, data_dir, "trades"))


def approx_distinct_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of symbols and price points per hour, per day and overall."""
    return sketches.distinct_activity(read_table(spark, data_dir, "trades"))
