"""Serving tables updated incrementally from daily trade loads, without rescanning history."""

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, lit

from tickloom.functions.clock import (
    DAY,
    MINUTE,
    bucket_start,
    timestamp_literal,
    utc_date,
)
from tickloom.functions.money import average_price
from tickloom.operators.tallies import merge_tallies, ohlcv_columns, tally
from tickloom.plans.scratch import materialize
from tickloom.sources.loads import Load
from tickloom.sources.snapshots import SnapshotTable

_ONE_DAY = timedelta(days=1)


class SymbolSummaryTable:
    """Latest price, VWAP and price range per symbol."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = SnapshotTable(spark, path)

    def merge(self, trades: DataFrame) -> None:
        """Merge complete UTC days by ``stored_at``, oldest first, skipping days already merged."""
        _merge_loads(self.table, trades, [col("symbol")], unused="first_trade")

    def read(self) -> DataFrame:
        return self.table.read().select(
            "symbol",
            "trade_count",
            col("volume").alias("total_volume"),
            "notional",
            average_price("notional", "volume").alias("vwap"),
            "low",
            "high",
            col("last_trade.price").alias("latest_price"),
            col("last_trade.ingested_at").alias("latest_at"),
            col("load_count").cast("int"),
        )


class MinuteBarTable:
    """One-minute OHLCV bars. A late trade updates its bar, rewriting only that date partition."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = SnapshotTable(spark, path, utc_date("minute"))

    def merge(self, trades: DataFrame) -> None:
        """Merge complete UTC days by ``stored_at``, oldest first, skipping days already merged."""
        group_keys = [
            col("symbol"),
            bucket_start("ingested_at", MINUTE).alias("minute"),
        ]
        _merge_loads(self.table, trades, group_keys, unused="notional")

    def read(self) -> DataFrame:
        return self.table.read().select(
            "symbol",
            "minute",
            *ohlcv_columns(),
            col("load_count").cast("int"),
            "last_load"
        )


def filter_completed_loads(
    trades: DataFrame, as_of: datetime | None = None
) -> DataFrame:
    """Keep trades stored on UTC days that ended by ``as_of``, since a day is merged only once."""
    return trades.filter(col("stored_at") < bucket_start(timestamp_literal(as_of), DAY))


def _merge_loads(
    table: SnapshotTable, trades: DataFrame, group_keys: list[Column], unused: str
) -> None:
    """Aggregate all new loads in a single pass over the trades, then upsert them one at a time."""
    key_names = trades.select(*group_keys).columns
    merged_dates = sorted(map(date.fromisoformat, table.versions.current()["loads"]))
    for start, end in _contiguous_date_ranges(merged_dates):
        stored_at = col("stored_at")
        is_merged = (stored_at >= timestamp_literal(start)) & (
            stored_at < timestamp_literal(end + _ONE_DAY)
        )
        trades = trades.filter(~is_merged)
    aggregates_df = materialize(
        tally(trades, *group_keys, utc_date("stored_at").alias("last_load"))
        .withColumn("load_count", lit(1).cast("bigint"))
        .drop(unused),
        partition_by="last_load",
    )
    table.create(aggregates_df.schema)
    for load_date in sorted(aggregates_df.agg(collect_set("last_load")).first()[0]):
        updates_df = aggregates_df.filter(col("last_load") == load_date)
        table.upsert(
            updates_df,
            Load(load_date.isoformat()),
            lambda df: merge_tallies(df, *key_names),
        )


def _contiguous_date_ranges(dates: list[date]) -> list[tuple[date, date]]:
    """Collapse sorted dates into contiguous ranges so Parquet pushdown can skip merged trades."""
    date_set = set(dates)
    starts = [day for day in dates if day - _ONE_DAY not in date_set]
    ends = [day for day in dates if day + _ONE_DAY not in date_set]
    return list(zip(starts, ends))
