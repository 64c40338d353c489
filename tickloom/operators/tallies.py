"""Mergeable aggregates of trades.

A tally is a partial aggregate of a set of trades; merging two gives the tally of their union. This
lets short bars roll up into longer ones, and materialized tables update incrementally without
rescanning old trades. The optimizer prunes any aggregate columns that a query does not use.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from tickloom.functions.money import total_notional

_MERGE_FUNCTIONS = {
    "first_trade": F.min,
    "last_trade": F.max,
    "low": F.min,
    "high": F.max,
    "volume": F.sum,
    "notional": F.sum,
    "trade_count": F.sum,
    "load_count": F.sum,
    "last_load": F.max,
}


def tally(trades: DataFrame, *keys: Column | str) -> DataFrame:
    """Aggregate trades by ``keys``. First and last are determined by ``ingested_at``, then ``id``."""
    return trades.groupBy(*keys).agg(
        F.min(struct("ingested_at", "id", "price")).alias("first_trade"),
        F.max(struct("ingested_at", "id", "price", "volume")).alias("last_trade"),
        F.min("price").alias("low"),
        F.max("price").alias("high"),
        F.sum("volume").alias("volume"),
        total_notional().alias("notional"),
        count("*").alias("trade_count"),
    )


def merge_tallies(tallies: DataFrame, *keys: Column | str) -> DataFrame:
    """Merge partial aggregates by ``keys``, using whichever aggregate columns are present."""
    agg_columns = [name for name in tallies.columns if name in _MERGE_FUNCTIONS]
    return tallies.groupBy(*keys).agg(
        *[_MERGE_FUNCTIONS[name](name).alias(name) for name in agg_columns]
    )


def ohlcv_columns() -> list[Column | str]:
    """Return the columns that select an OHLCV bar from aggregated trades."""
    return [
        col("first_trade.price").alias("open"),
        "high",
        "low",
        col("last_trade.price").alias("close"),
        "volume",
        "trade_count",
    ]
