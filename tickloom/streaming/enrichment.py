"""Streaming enrichment: join live trades with prior closes, and alerts with trades."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tickloom.functions.clock import HOUR, SECOND, bucket_index, get_time_range
from tickloom.functions.money import change_pct, exact_pct
from tickloom.jobs.compaction import compact_crowded_days
from tickloom.operators.alert_log import trading_after_alerts
from tickloom.operators.bars import daily_closes, filter_positive_prices
from tickloom.operators.ingest import extract_valid_trades
from tickloom.operators.intraday import SYMBOL_DAY, with_trade_date
from tickloom.operators.tallies import merge_tallies
from tickloom.plans.lookup import join_lookup
from tickloom.plans.scratch import cached, materialize
from tickloom.schemas import PRICE
from tickloom.sources.loads import Load
from tickloom.sources.snapshots import SnapshotTable
from tickloom.sources.topics import Topic
from tickloom.sources.warehouse import Warehouse
from tickloom.streaming.runner import start_batches

_MOVES_SCHEMA = (
    f"msg_partition BIGINT, msg_offset BIGINT, symbol STRING, price {PRICE}, "
    f"prior_close {PRICE}, close_date DATE, change_pct DOUBLE"
)
_FOLLOWUPS_SCHEMA = (
    "id BIGINT, symbol STRING, created_at TIMESTAMP, trade_count BIGINT, volume BIGINT, "
    f"low {PRICE}, high {PRICE}"
)
_ALERT_COLUMNS = ["id", "symbol", "created_at"]
_SEEN_TRADES_SCHEMA = (
    f"id BIGINT, symbol STRING, price {PRICE}, volume INT, ingested_at TIMESTAMP"
)


class MovesFromClose:
    """Live trades at least ``pct`` percent away from the symbol's last close on an earlier day."""

    def __init__(self, spark: SparkSession, location: str, pct: float = 5):
        self.table = Warehouse(spark, location).table(
            "moves",
            f"{_MOVES_SCHEMA}, ingested_at TIMESTAMP",
            "ingested_at",
            "trade_date",
        )
        self.checkpoint = f"{location}/checkpoint"
        self.pct = pct

    def start(
        self, topic: Topic, history: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start consuming the topic. The trades in ``history`` are read only once, at startup."""
        self.table.create()
        closes = materialize(daily_closes(history))
        live_trades = with_trade_date(
            filter_positive_prices(extract_valid_trades(topic.stream(self.checkpoint)))
        )
        price = col("price")
        close = col("prior_close")
        meets_threshold = F.abs(price - close) * 100 >= close * exact_pct(self.pct)

        def process_batch(batch: DataFrame, load: Load) -> None:
            with cached(batch), cached(_prior_closes(batch, closes)) as prior_closes:
                moves = join_lookup(batch, prior_closes, SYMBOL_DAY).filter(
                    meets_threshold
                )
                self.table.append(
                    moves.withColumn("change_pct", change_pct(price, close)), load
                )
            compact_crowded_days(self.table)

        return start_batches(
            live_trades.drop("volume", "trade_ts"),
            self.checkpoint,
            process_batch,
            interval,
        )

    def read(self) -> DataFrame:
        return self.table.read().select(*StructType.fromDDL(_MOVES_SCHEMA).names)


class AlertFollowups:
    """Trade aggregates for the ``seconds`` after each alert, built from alert and trade streams.

    A stream-stream join needs a watermark, which would drop late rows and delay the latest
    alerts. Instead, each alert is written on arrival with the trades seen so far, and later
    batches of trades update its aggregates incrementally.
    """

    def __init__(self, spark: SparkSession, location: str, seconds: int = 60):
        self.seen = Warehouse(spark, location).table(
            "seen_trades", _SEEN_TRADES_SCHEMA, "ingested_at", "trade_date"
        )
        self.table = SnapshotTable(
            spark, f"{location}/table", bucket_index("created_at", HOUR)
        )
        self.checkpoint = f"{location}/checkpoint"
        self.seconds = seconds

    def start(
        self, alerts: DataFrame, trades: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Consume both streams with a single checkpoint so that they stop and resume together."""
        self.seen.create()
        self.table.create(StructType.fromDDL(_FOLLOWUPS_SCHEMA))
        trades = trades.select(*StructType.fromDDL(_SEEN_TRADES_SCHEMA).names)
        events = alerts.select(*_ALERT_COLUMNS).unionByName(
            trades, allowMissingColumns=True
        )
        return start_batches(events, self.checkpoint, self._update, interval)

    def read(self) -> DataFrame:
        return self.table.read().withColumnRenamed("id", "alert_id").drop("created_at")

    def _update(self, batch: DataFrame, load: Load) -> None:
        alerts = batch.filter(col("created_at").isNotNull()).select(*_ALERT_COLUMNS)
        trades = batch.filter(col("ingested_at").isNotNull())
        # Append trades to the history last so that a replayed batch cannot double-count them.
        if not self.table.has(load):
            partial_aggs = self._shares_of_new_trades(alerts, trades)
            if self.seen.parts():
                partial_aggs = partial_aggs.unionByName(
                    self._shares_of_seen_trades(alerts)
                )
            self.table.upsert(
                partial_aggs, load, lambda df: merge_tallies(df, *_ALERT_COLUMNS)
            )
        self.seen.append(trades, load)
        compact_crowded_days(self.seen)

    def _shares_of_new_trades(
        self, new_alerts: DataFrame, trades: DataFrame
    ) -> DataFrame:
        alerts = new_alerts.withColumn("is_new", lit(True))
        if (hours := self.table.partitions()) and (
            time_range := get_time_range(trades, "ingested_at")
        ):
            affected_hours = range(
                (time_range[0] - self.seconds * SECOND) // HOUR,
                time_range[1] // HOUR + 1,
            )
            existing = self.table.read(
                [hour for hour in hours if int(hour) in affected_hours]
            )
            alerts = alerts.unionByName(
                existing.select(*_ALERT_COLUMNS, lit(False).alias("is_new"))
            )
        partial_aggs = trading_after_alerts(alerts, trades, self.seconds)
        return partial_aggs.filter(col("is_new") | (col("trade_count") > 0)).drop(
            "is_new"
        )

    def _shares_of_seen_trades(self, new_alerts: DataFrame) -> DataFrame:
        first_alert_us, last_alert_us = get_time_range(new_alerts, "created_at") or (
            0,
            0,
        )
        trades = self.seen.read_between(
            first_alert_us, last_alert_us + self.seconds * SECOND
        )
        return trading_after_alerts(new_alerts, trades, self.seconds)


def _prior_closes(trades: DataFrame, closes: DataFrame) -> DataFrame:
    """Return the most recent prior close for each symbol and trade date in ``trades``."""
    return (
        trades.select(*SYMBOL_DAY)
        .distinct()
        .join(closes, "symbol")
        .filter(col("close_date") < col("trade_date"))
        .groupBy(*SYMBOL_DAY)
        .agg(
            max_by("close", "close_date").alias("prior_close"),
            F.max("close_date").alias("close_date"),
        )
    )
