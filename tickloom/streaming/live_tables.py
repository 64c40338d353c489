"""Summary tables updated incrementally from the topic.

Each micro-batch is reduced to partial aggregates and upserted into a table that also serves as
the streaming state. No watermark is needed: a trade updates its bar however late it arrives,
a batch rewrites only the affected hourly partitions, and old partitions use no memory.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, struct, unix_micros
from pyspark.sql.streaming import StreamingQuery

from tickloom.functions.clock import HOUR, MINUTE, bucket_index, epoch_micros
from tickloom.functions.money import average_price
from tickloom.operators import sketches
from tickloom.operators.bars import aggregate_by_interval, aggregate_sliding_windows
from tickloom.operators.ingest import extract_valid_trades, decode_messages
from tickloom.operators.summaries import LOOKBACK_MINUTES
from tickloom.operators.tallies import merge_tallies, ohlcv_columns, tally
from tickloom.schemas import MESSAGE_POSITION
from tickloom.sources.loads import Load
from tickloom.sources.snapshots import SnapshotTable
from tickloom.sources.topics import Topic
from tickloom.streaming.runner import start_batches


class LiveTable:
    """A table at ``location`` that is updated by a stream and can be read at any time."""

    # Timestamp column used for hourly partitioning, for tables that grow over time.
    time: str | None = None

    def __init__(self, spark: SparkSession, location: str):
        partition = bucket_index(self.time, HOUR) if self.time else None
        self.table = SnapshotTable(spark, f"{location}/table", partition)
        self.checkpoint = f"{location}/checkpoint"

    def start(self, topic: Topic, interval: str | None = None) -> StreamingQuery:
        """Consume the topic from the beginning, or resume from the checkpoint."""
        trades = self.parse(topic.stream(self.checkpoint))
        self.table.create(self.summarize(trades).schema)

        def process_batch(batch: DataFrame, load: Load) -> None:
            self.table.upsert(self.summarize(batch), load, self.merge)

        return start_batches(trades, self.checkpoint, process_batch, interval)

    def parse(self, messages: DataFrame) -> DataFrame:
        """Extract valid trades, using partition and offset to break timestamp ties."""
        return extract_valid_trades(messages).withColumn(
            "id", struct(*MESSAGE_POSITION)
        )

    def summarize(self, trades: DataFrame) -> DataFrame:
        """Compute partial aggregates for ``trades`` in the table's schema."""
        raise NotImplementedError

    def merge(self, partial_aggs: DataFrame) -> DataFrame:
        """Merge partial aggregates by key."""
        return merge_tallies(partial_aggs, "symbol", *filter(None, [self.time]))


class SymbolSummaries(LiveTable):
    """Latest price, VWAP and price range per symbol."""

    def summarize(self, trades):
        return tally(trades, "symbol").drop("first_trade")

    def read(self) -> DataFrame:
        return self.table.read().select(
            "symbol",
            col("last_trade.price").alias("latest_price"),
            col("last_trade.volume").alias("latest_volume"),
            col("last_trade.ingested_at").alias("latest_at"),
            "trade_count",
            col("volume").alias("total_volume"),
            _vwap(),
            "low",
            "high",
            (col("high") - col("low")).alias("spread"),
        )


class MinuteVolume(LiveTable):
    """Volume and trade count per symbol and minute."""

    time = "minute"

    def summarize(self, trades):
        minute_aggs = aggregate_by_interval(trades, 1, self.time)
        return minute_aggs.select("symbol", self.time, "volume", "trade_count")

    def read(
        self, as_of: datetime | None = None, minutes: int = LOOKBACK_MINUTES
    ) -> DataFrame:
        """Read the minute buckets starting at most ``minutes`` before ``as_of`` (default now)."""
        cutoff_us = (
            epoch_micros(as_of or datetime.now().astimezone()) - minutes * MINUTE
        )
        hours = [
            hour for hour in self.table.partitions() if int(hour) >= cutoff_us // HOUR
        ]
        return self.table.read(hours).filter(unix_micros(self.time) >= cutoff_us)


class MinuteBars(LiveTable):
    """One-minute OHLCV bars."""

    time = "minute"

    def summarize(self, trades):
        return aggregate_by_interval(trades, 1, self.time).drop("notional")

    def read(self) -> DataFrame:
        return self.table.read().select("symbol", self.time, *ohlcv_columns())


class SlidingVwap(LiveTable):
    """VWAP over a five-minute window that slides every minute."""

    time = "window_start"

    def summarize(self, trades):
        windows = aggregate_sliding_windows(trades)
        return windows.select("symbol", self.time, "trade_count", "volume", "notional")

    def read(self) -> DataFrame:
        return self.table.read().select(
            "symbol", self.time, "trade_count", "volume", _vwap()
        )


class BusiestSymbols(LiveTable):
    """The topic's most frequent symbols per hour, estimated with a fixed-size sketch."""

    time = "hour_start"

    def parse(self, messages):
        return decode_messages(messages).select("symbol", "appended_at")

    def summarize(self, trades):
        return sketches.hourly_symbol_counts(trades)

    def merge(self, partial_aggs):
        return sketches.merge_symbol_counts(partial_aggs)

    def read(self, share: float = 0.02) -> DataFrame:
        return sketches.busiest_symbols(self.table.read(), share)


def _vwap() -> Column:
    return average_price("notional", "volume").alias("vwap")
