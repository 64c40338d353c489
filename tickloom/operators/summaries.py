"""Serving-layer summaries: latest price, VWAP, price range, recent volume and recent rows."""

from collections.abc import Mapping
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, row_number

from tickloom.functions.clock import (
    MINUTE,
    bucket_start,
    timestamp_literal,
    add_micros,
    utc_date,
)
from tickloom.functions.money import average_price, rounded_average_price
from tickloom.operators.tallies import merge_tallies, tally

LOOKBACK_MINUTES = 30
RECENT_TRADES_LIMIT = 50
RECENT_ALERTS_LIMIT = 20


def aggregate_by_symbol(trades: DataFrame) -> DataFrame:
    """Aggregate trades by symbol, returning pre-aggregated input unchanged.

    The per-symbol summaries below also accept this result in place of trades, so that several of
    them can share one scan of the history.
    """
    return (
        trades
        if "last_trade" in trades.columns
        else tally(trades, "symbol").drop("first_trade")
    )


def latest_prices(trades: DataFrame) -> DataFrame:
    """Return the latest trade for each symbol."""
    return (
        aggregate_by_symbol(trades)
        .select(
            "symbol", "last_trade.price", "last_trade.volume", "last_trade.ingested_at"
        )
        .orderBy("symbol")
    )


def vwap(trades: DataFrame) -> DataFrame:
    """Compute the volume-weighted average price per symbol; null if total volume is zero."""
    return (
        aggregate_by_symbol(trades)
        .select(
            "symbol",
            average_price("notional", "volume").alias("vwap"),
            col("volume").alias("total_volume"),
            "trade_count",
        )
        .orderBy("symbol")
    )


def vwap_rounded(trades: DataFrame) -> DataFrame:
    """Compute :func:`vwap` for the dashboard, rounded exactly to four decimal places."""
    return (
        aggregate_by_symbol(trades)
        .select(
            "symbol",
            rounded_average_price("notional", "volume").alias("vwap"),
            col("volume").alias("total_volume"),
            col("trade_count").alias("trades"),
        )
        .orderBy("symbol")
    )


def price_range(trades: DataFrame) -> DataFrame:
    """Return each symbol's lowest and highest price and the spread between them."""
    spread = (col("high") - col("low")).alias("spread")
    return (
        aggregate_by_symbol(trades)
        .select("symbol", "low", "high", spread)
        .orderBy("symbol")
    )


def price_range_long(trades: DataFrame) -> DataFrame:
    """Unpivot each symbol's low and high into long format for a grouped bar chart."""
    bounds = [col(name).cast("double").alias(name) for name in ("low", "high")]
    return aggregate_by_symbol(trades).unpivot("symbol", bounds, "variable", "value")


def lookback(
    trades: DataFrame, as_of: datetime | None = None, minutes: int = LOOKBACK_MINUTES
) -> DataFrame:
    """Keep trades strictly after ``as_of`` (default now) minus ``minutes``, with no upper bound.

    Also filters on ``trade_date``, if present, to enable partition pruning.
    """
    cutoff = add_micros(timestamp_literal(as_of), -minutes * MINUTE)
    if "trade_date" in trades.columns:
        trades = trades.filter(col("trade_date") >= utc_date(cutoff))
    return trades.filter(col("ingested_at") > cutoff)


def volume_per_minute(
    trades: DataFrame, as_of: datetime | None = None, minutes: int = LOOKBACK_MINUTES
) -> DataFrame:
    """Return volume and trade count per symbol and minute in the lookback window, newest first."""
    return _aggregate_minute_volumes(trades, as_of, minutes).orderBy(
        desc("minute"), "symbol"
    )


def volume_series(
    trades: DataFrame, as_of: datetime | None = None, minutes: int = LOOKBACK_MINUTES
) -> DataFrame:
    """Return per-minute lookback volumes for charting, oldest first; null on 32-bit overflow."""
    return (
        _aggregate_minute_volumes(trades, as_of, minutes)
        .select("symbol", "minute", col("volume").try_cast("int").alias("volume"))
        .orderBy("minute", "symbol")
    )


def recent_trades(trades: DataFrame, count: int = RECENT_TRADES_LIMIT) -> DataFrame:
    """Return the latest trades across all symbols, ranked newest first."""
    return _rank_latest_rows(
        trades, "ingested_at", count, ["symbol", "price", "volume"]
    )


def recent_alerts(alerts: DataFrame, count: int = RECENT_ALERTS_LIMIT) -> DataFrame:
    """Return the latest alerts across all symbols, ranked newest first."""
    return _rank_latest_rows(
        alerts, "created_at", count, ["symbol", "alert_type", "message", "price"]
    )


def get_latest_rows(df: DataFrame, time_col: str, count: int) -> DataFrame:
    """Return the latest ``count`` rows by ``time_col``, then id. Each task keeps only its top N."""
    return df.orderBy(desc(time_col), desc("id")).limit(count)


def run_sql(
    trades: DataFrame,
    alerts: DataFrame,
    query: str,
    args: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Run SQL on the ``trades`` and ``alerts`` temp views, binding ``args`` to named parameters."""
    trades.createOrReplaceTempView("trades")
    alerts.createOrReplaceTempView("alerts")
    return trades.sparkSession.sql(query, args=dict(args or {}))


def _aggregate_minute_volumes(
    trades: DataFrame, as_of: datetime | None, minutes: int
) -> DataFrame:
    """Aggregate per-minute volumes from raw trades or pre-aggregated rows with ``trade_count``."""
    minute = bucket_start("ingested_at", MINUTE).alias("minute")
    aggregate_fn = merge_tallies if "trade_count" in trades.columns else tally
    aggregated = aggregate_fn(lookback(trades, as_of, minutes), "symbol", minute)
    return aggregated.select("symbol", "minute", "volume", "trade_count")


def _rank_latest_rows(
    df: DataFrame, time_col: str, count: int, columns: list[str]
) -> DataFrame:
    row_no = (
        row_number().over(Window.orderBy(desc(time_col), desc("id"))).alias("row_no")
    )
    return get_latest_rows(df, time_col, count).select(row_no, *columns, time_col)
