"""Streaming queries that start from the earliest message and run until caught up."""

from datetime import datetime
from functools import reduce
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from tickloom.jobs.chain import run_chain, symbol_report
from tickloom.operators.alert_rules import DEFAULT_RULES, AlertRules
from tickloom.operators.ingest import decode_messages
from tickloom.plans.running import with_row_number
from tickloom.plans.scratch import create_scratch_folder
from tickloom.queries.alerts import firings_sql, window_stats_sql
from tickloom.queries.audits import COMMITTED_POSITIONS
from tickloom.queries.ingest import (
    ACCEPTED_MESSAGES,
    ALERTABLE_MESSAGES_SQL,
    DECODED_MESSAGES,
    VALIDATE_TRADES_SQL,
    WATCHED_TICKS_SQL,
    rounded_sql,
)
from tickloom.queries.shared import (
    BAR_COLUMNS,
    LIVE_AS_OF,
    UTC_ALERTS,
    UTC_TRADES,
    VWAP,
)
from tickloom.queries.tables import accepted_ticks_sql, warehouse_with_trades
from tickloom.schemas import MESSAGE_POSITION, PRICE, TICK_POSITION, TRADE_FIELDS
from tickloom.sources.datasets import read_table, stream_table, table_path
from tickloom.sources.loads import Load
from tickloom.sources.topics import FolderTopic
from tickloom.sources.warehouse import Warehouse
from tickloom.streaming import consumers, live_tables
from tickloom.streaming.enrichment import AlertFollowups, MovesFromClose
from tickloom.streaming.producer import resend_trades, start_producer
from tickloom.streaming.runner import finish
from tickloom.streaming.silences import QuietSymbols

Live = TypeVar("Live")


def _open_topic(spark: SparkSession, data_dir: str) -> FolderTopic:
    return FolderTopic(spark, table_path(data_dir, "trade_messages"))


def _build_live_table(kind: type[Live], spark: SparkSession, data_dir: str) -> Live:
    """Create a live table of the given type and populate it from the entire topic."""
    live_table = kind(spark, create_scratch_folder(spark, "live"))
    finish(live_table.start(_open_topic(spark, data_dir)))
    return live_table


def publish_feed_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the feed to a new topic and return the messages with their decoded fields."""
    scratch_dir = create_scratch_folder(spark, "producer")
    topic = FolderTopic(spark, f"{scratch_dir}/topic").create()
    frames = stream_table(spark, data_dir, "feed_frames")
    watchlist = read_table(spark, data_dir, "subscriptions")
    finish(start_producer(frames, watchlist, topic, f"{scratch_dir}/checkpoint"))
    return decode_messages(topic.read()).select(
        *TICK_POSITION,
        *MESSAGE_POSITION,
        col("msg_key").cast("string"),
        col("msg_value").cast("string"),
        "price",
        "volume",
        "trade_ts",
        "ingested_at",
    )


def replay_trades_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored trades to a new topic and return the messages, numbered per symbol."""
    topic = FolderTopic(spark, create_scratch_folder(spark, "resend"))
    resend_trades(read_table(spark, data_dir, "trades"), topic, Load("history"))
    messages = topic.read().withColumn("msg_key", col("msg_key").cast("string"))
    return decode_messages(
        with_row_number(messages, ["msg_key"], ["msg_offset"], "send_no")
    ).select(
        "msg_key",
        "send_no",
        *MESSAGE_POSITION,
        col("msg_value").cast("string"),
        col("price").cast(PRICE),
        col("volume").cast("int"),
        "trade_ts",
        "ingested_at",
    )


def store_trades_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into a new trades table and return the stored trades."""
    warehouse = Warehouse(spark, create_scratch_folder(spark, "table-writer"))
    finish(consumers.start_table_writer(_open_topic(spark, data_dir), warehouse))
    return warehouse.trades.read().select(*MESSAGE_POSITION, *TRADE_FIELDS)


STORE_TRADES_STREAM_SQL = f"""
SELECT msg_partition, msg_offset, symbol, price, volume, trade_ts, ingested_at
FROM {ACCEPTED_MESSAGES}"""


def alert_stream(
    spark: SparkSession, data_dir: str, rules: AlertRules = DEFAULT_RULES
) -> DataFrame:
    """Run the alert consumer with a new alerts table as its sink and return the alerts."""
    warehouse = Warehouse(spark, create_scratch_folder(spark, "alerter"))
    finish(
        consumers.start_alerter(
            _open_topic(spark, data_dir), warehouse, rules, "earliest"
        )
    )
    return warehouse.alerts.read().select(
        *MESSAGE_POSITION, "alert_type", "symbol", "message", "price", "created_at"
    )


_CLOCKED_MESSAGES = f"""(
    SELECT *, msg_offset AS turn, max(epoch_us(ingested_at)) OVER (
        PARTITION BY symbol, msg_partition ORDER BY msg_offset) AS micros
    FROM ({ALERTABLE_MESSAGES_SQL}))"""

ALERT_STREAM_SQL = f"""
SELECT * FROM (
    SELECT msg_partition, msg_offset, alert_type, symbol, message,
           {rounded_sql("price", 4, "DECIMAL(12,4)")} AS price, created_at
    FROM {firings_sql(window_stats_sql(_CLOCKED_MESSAGES, key="symbol, msg_partition"))})
WHERE length(symbol) <= 10 AND price IS NOT NULL"""


def relay_live_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the relay with a new directory as its sink and return the forwarded messages."""
    warehouse = Warehouse(spark, create_scratch_folder(spark, "relay"))
    finish(consumers.start_relay(_open_topic(spark, data_dir), warehouse, "earliest"))
    return consumers.read_relay(warehouse)


RELAY_LIVE_TRADES_SQL = f"""
SELECT msg_partition, msg_offset, payload, symbol, price, volume, trade_ts, ingested_at
FROM {DECODED_MESSAGES} WHERE NOT malformed"""


def fan_out_consumers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all three consumers concurrently and count the rows written per sink and partition."""
    warehouse = Warehouse(spark, create_scratch_folder(spark, "consumers"))
    queries = consumers.start_consumers(
        _open_topic(spark, data_dir), warehouse, live_start="earliest"
    )
    finish(*queries.values())
    sinks = {
        "trades": warehouse.trades.read(),
        "quarantine": warehouse.quarantine.read(),
        "alerts": warehouse.alerts.read(),
        "relay": consumers.read_relay(warehouse),
    }
    sink_offsets = [
        df.select(lit(sink).alias("sink"), *MESSAGE_POSITION)
        for sink, df in sinks.items()
    ]
    return (
        reduce(DataFrame.union, sink_offsets)
        .groupBy("sink", "msg_partition")
        .agg(
            count("*").alias("row_count"),
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
        )
    )


FAN_OUT_CONSUMERS_SQL = f"""
SELECT sink, msg_partition, count(*) AS row_count, min(msg_offset) AS first_offset,
       max(msg_offset) AS last_offset
FROM (SELECT if(reject_reason IS NULL, 'trades', 'quarantine') AS sink, msg_partition, msg_offset
      FROM ({VALIDATE_TRADES_SQL})
      UNION ALL SELECT 'alerts', msg_partition, msg_offset FROM ({ALERT_STREAM_SQL})
      UNION ALL SELECT 'relay', msg_partition, msg_offset FROM ({RELAY_LIVE_TRADES_SQL}))
GROUP BY ALL"""


def feed_to_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end pipeline from feed frames to alerts and return the per-symbol report."""
    warehouse = Warehouse(spark, create_scratch_folder(spark, "chain"))
    frames = stream_table(spark, data_dir, "feed_frames")
    run_chain(frames, read_table(spark, data_dir, "subscriptions"), warehouse)
    return symbol_report(warehouse)


FEED_TO_SUMMARIES_SQL = f"""
WITH kept AS MATERIALIZED (FROM {accepted_ticks_sql(WATCHED_TICKS_SQL)}),
fired AS MATERIALIZED (FROM {firings_sql(window_stats_sql("kept"))})
SELECT symbol, count(*) AS trade_count, sum(volume)::BIGINT AS total_volume, {VWAP} AS vwap,
       min(price) AS low, max(price) AS high, last(price ORDER BY turn) AS latest_price,
       max(ingested_at) AS latest_at,
       (SELECT count(*) FROM fired WHERE symbol = kept.symbol AND alert_type = 'price_spike')
       AS price_alerts,
       (SELECT count(*) FROM fired WHERE symbol = kept.symbol AND alert_type = 'volume_spike')
       AS volume_alerts
FROM kept GROUP BY symbol"""


def resume_store_from_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume writing to a copy of the trades from committed offsets and aggregate by day."""
    warehouse = warehouse_with_trades(spark, data_dir, "resume")
    commits = read_table(spark, data_dir, "group_commits")
    start_offsets = consumers.committed_start(commits, consumers.TABLE_WRITER)
    finish(
        consumers.start_table_writer(
            _open_topic(spark, data_dir), warehouse, start_offsets
        )
    )
    return (
        warehouse.trades.read()
        .groupBy("symbol", "trade_date")
        .agg(
            count_if(col("msg_offset").isNull()).alias("old_rows"),
            count("msg_offset").alias("new_rows"),
            F.sum("volume").alias("total_volume"),
            F.sum("price").cast("decimal(28,4)").alias("price_sum"),
            F.max("ingested_at").alias("latest_at"),
        )
    )


RESUME_STORE_FROM_COMMITS_SQL = f"""
SELECT symbol, ingested_at::DATE AS trade_date, count(id) AS old_rows,
       count(*) - count(id) AS new_rows, sum(volume)::BIGINT AS total_volume,
       sum(price)::DECIMAL(28,4) AS price_sum, max(ingested_at) AS latest_at
FROM (SELECT id, symbol, price, volume, ingested_at FROM {UTC_TRADES}
      UNION ALL
      SELECT NULL, symbol, price, volume, ingested_at FROM {ACCEPTED_MESSAGES}
      LEFT JOIN (FROM {COMMITTED_POSITIONS} WHERE group_name = 'db-writer') USING (msg_partition)
      WHERE next_offset IS NULL OR msg_offset >= next_offset)
GROUP BY ALL"""


def live_symbol_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic and return the latest price, VWAP and price range per symbol."""
    return _build_live_table(live_tables.SymbolSummaries, spark, data_dir).read()


LIVE_SYMBOL_SUMMARIES_SQL = f"""
SELECT symbol, last(price ORDER BY turn) AS latest_price,
       last(volume ORDER BY turn) AS latest_volume, max(ingested_at) AS latest_at,
       count(*) AS trade_count, sum(volume)::BIGINT AS total_volume, {VWAP} AS vwap,
       min(price) AS low, max(price) AS high, high - low AS spread
FROM {ACCEPTED_MESSAGES} GROUP BY symbol"""


def live_minute_volume(
    spark: SparkSession, data_dir: str, as_of: datetime | None = LIVE_AS_OF
) -> DataFrame:
    """Stream the topic and return volume per symbol and minute for the last 30 minutes."""
    return _build_live_table(live_tables.MinuteVolume, spark, data_dir).read(as_of)


LIVE_MINUTE_VOLUME_SQL = f"""
SELECT symbol, minute, sum(volume)::BIGINT AS volume, count(*) AS trade_count
FROM {ACCEPTED_MESSAGES}
WHERE minute >= TIMESTAMP '{LIVE_AS_OF:%F %T}' - INTERVAL 30 MINUTES GROUP BY ALL"""


def live_minute_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one-minute price bars from the topic, updating them for late-arriving trades."""
    return _build_live_table(live_tables.MinuteBars, spark, data_dir).read()


LIVE_MINUTE_BARS_SQL = (
    f"SELECT symbol, minute, {BAR_COLUMNS} FROM {ACCEPTED_MESSAGES} GROUP BY ALL"
)


def live_sliding_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute VWAP per symbol over a five-minute window that slides every minute."""
    return _build_live_table(live_tables.SlidingVwap, spark, data_dir).read()


LIVE_SLIDING_VWAP_SQL = f"""
SELECT symbol, window_start, count(*) AS trade_count, sum(volume)::BIGINT AS volume, {VWAP} AS vwap
FROM (SELECT *, minute - to_minutes(unnest(range(5))) AS window_start FROM {ACCEPTED_MESSAGES})
GROUP BY ALL"""


def live_quiet_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start and end of each symbol's trading gaps longer than five minutes."""
    return _build_live_table(QuietSymbols, spark, data_dir).read()


LIVE_QUIET_SYMBOLS_SQL = f"""
SELECT symbol, ingested_at AS quiet_since,
       lead(ingested_at) OVER (PARTITION BY symbol ORDER BY ingested_at) AS resumed_at,
       epoch_us(coalesce(resumed_at, max(ingested_at) OVER ())) - epoch_us(ingested_at) AS quiet_us
FROM (SELECT DISTINCT symbol, ingested_at FROM {ACCEPTED_MESSAGES})
QUALIFY quiet_us > 300000000"""


def live_moves_from_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return streamed trades priced at least 5% away from the previous day's stored close."""
    moves = MovesFromClose(spark, create_scratch_folder(spark, "moves"))
    finish(
        moves.start(_open_topic(spark, data_dir), read_table(spark, data_dir, "trades"))
    )
    return moves.read()


LIVE_MOVES_FROM_CLOSE_SQL = f"""
SELECT msg_partition, msg_offset, m.symbol, price, close AS prior_close, trade_date AS close_date,
       100 * (price - close) / close AS change_pct
FROM {ACCEPTED_MESSAGES} m
ASOF JOIN (SELECT symbol, trade_date, {BAR_COLUMNS}
           FROM {UTC_TRADES} WHERE price > 0 GROUP BY ALL) day
  ON m.symbol = day.symbol AND m.ingested_at::DATE > day.trade_date
WHERE price > 0 AND abs(price - close) * 20 >= close"""


def live_alert_followup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the alert and trade streams to summarize trading in the minute after each alert."""
    alerts, trades = (
        stream_table(spark, data_dir, name) for name in ("alerts", "trades")
    )
    followups = AlertFollowups(spark, create_scratch_folder(spark, "followups"))
    finish(followups.start(alerts, trades))
    return followups.read()


LIVE_ALERT_FOLLOWUP_SQL = f"""
SELECT a.id AS alert_id, a.symbol, count(t.id) AS trade_count,
       coalesce(sum(volume), 0)::BIGINT AS volume, min(t.price) AS low, max(t.price) AS high
FROM {UTC_ALERTS} a LEFT JOIN {UTC_TRADES} t
  ON t.symbol = a.symbol AND t.micros > a.micros AND t.micros <= a.micros + 60000000
GROUP BY ALL"""


def approx_busiest_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate counts for symbols with about 2% or more of each hour's messages."""
    return _build_live_table(live_tables.BusiestSymbols, spark, data_dir).read()
