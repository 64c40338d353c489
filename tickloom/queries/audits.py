"""Data quality checks for the feed, topic, consumers and trades table."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators import audits
from tickloom.queries.ingest import (
    ACCEPTED_MESSAGES,
    DECODED_MESSAGES,
    FLATTEN_FEED_FRAMES_SQL,
    PARSED_FRAMES,
    validated_sql,
)
from tickloom.queries.shared import SESSION_TRADES, UTC_TRADES
from tickloom.sources.datasets import read_table


def feed_frame_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly counts of trade frames and of skipped frames by reason."""
    return audits.feed_frame_audit(read_table(spark, data_dir, "feed_frames"))


FEED_FRAME_AUDIT_SQL = f"""
SELECT date_trunc('hour', received_at) AS hour_start,
       CASE WHEN json_type(body) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
            WHEN (body ->> 'type') IS DISTINCT FROM 'trade' THEN 'other_type'
            WHEN json_type(body, 'data') IS DISTINCT FROM 'ARRAY' THEN 'no_data'
            WHEN json_array_length(body, 'data') = 0 THEN 'empty'
            ELSE 'trade' END AS kind,
       count(*) AS frame_count, coalesce(sum(ticks), 0)::BIGINT AS tick_count,
       coalesce(max(ticks), 0)::INT AS max_ticks
FROM {PARSED_FRAMES}
LEFT JOIN (SELECT frame_id, count(*) AS ticks FROM ({FLATTEN_FEED_FRAMES_SQL}) GROUP BY ALL)
USING (frame_id)
GROUP BY ALL"""


def watchlist_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the watchlist with stored trades to identify untraded and unwatched symbols."""
    trades, watchlist = (
        read_table(spark, data_dir, name) for name in ("trades", "subscriptions")
    )
    return audits.watchlist_coverage(trades, watchlist)


WATCHLIST_COVERAGE_SQL = f"""
SELECT symbol, count(sent_at) > 0 AS watched,
       make_timestamp(epoch_us(min(sent_at))) AS first_sent_at, count(id) AS trade_count,
       coalesce(sum(volume), 0)::BIGINT AS total_volume, max(ingested_at) AS last_trade_at
FROM (SELECT * FROM {UTC_TRADES} UNION ALL BY NAME SELECT * FROM subscriptions)
WHERE symbol IS NOT NULL GROUP BY symbol"""


def reconcile_topic_with_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matched, topic-only and table-only trades per symbol and day."""
    messages, trades = (
        read_table(spark, data_dir, name) for name in ("trade_messages", "trades")
    )
    return audits.reconcile_topic_with_table(messages, trades)


RECONCILE_TOPIC_WITH_TABLE_SQL = f"""
WITH sent AS (SELECT symbol, price, volume, trade_ts, ingested_at FROM {ACCEPTED_MESSAGES}),
kept AS (SELECT symbol, price, volume, trade_ts, ingested_at FROM {UTC_TRADES})
SELECT symbol, ingested_at::DATE AS trade_date, count(*) FILTER (side = 'both') AS matched,
       count(*) FILTER (side = 'topic') AS topic_only,
       count(*) FILTER (side = 'table') AS table_only
FROM (SELECT *, 'both' AS side FROM (FROM sent INTERSECT ALL FROM kept)
      UNION ALL SELECT *, 'topic' FROM (FROM sent EXCEPT ALL FROM kept)
      UNION ALL SELECT *, 'table' FROM (FROM kept EXCEPT ALL FROM sent))
GROUP BY ALL"""


def find_replayed_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate trades that were probably replayed after a crash."""
    return audits.find_replayed_trades(read_table(spark, data_dir, "trades"))


FIND_REPLAYED_TRADES_SQL = f"""
SELECT id, first(id) OVER copies AS original_id, symbol, ingested_at,
       epoch_us(stored_at) - epoch_us(first(stored_at) OVER copies) AS delay_us
FROM {UTC_TRADES}
WINDOW copies AS (PARTITION BY symbol, price, volume, trade_ts, ingested_at ORDER BY stored_at, id)
QUALIFY delay_us > 0"""


def find_retried_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely producer retries: messages duplicating an earlier value in their partition."""
    return audits.find_retried_messages(read_table(spark, data_dir, "trade_messages"))


FIND_RETRIED_MESSAGES_SQL = """
SELECT msg_partition, msg_offset, first(msg_offset) OVER copies AS original_offset,
       epoch_us(appended_at) - epoch_us(first(appended_at) OVER copies) AS delay_us
FROM trade_messages WHERE msg_value IS NOT NULL
WINDOW copies AS (PARTITION BY msg_partition, msg_value ORDER BY msg_offset)
QUALIFY msg_offset > original_offset"""


def reject_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages that fail trades table validation, per hour, reason and partition."""
    return audits.reject_report(read_table(spark, data_dir, "trade_messages"))


REJECT_REPORT_SQL = f"""
SELECT *, reject_count / sum(reject_count) OVER (PARTITION BY hour_start) AS share_of_hour
FROM (SELECT date_trunc('hour', appended_at) AS hour_start, reject_reason, msg_partition,
             count(*) AS reject_count, min(msg_offset) AS first_offset
      FROM {validated_sql(DECODED_MESSAGES)} GROUP BY ALL)
QUALIFY reject_reason IS NOT NULL"""


def partition_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly skew across the topic's partitions and the hottest key in each."""
    return audits.partition_balance(read_table(spark, data_dir, "trade_messages"))


PARTITION_BALANCE_SQL = """
SELECT *, message_count / sum(message_count) OVER (PARTITION BY hour_start) AS share_of_hour
FROM (SELECT hour_start, msg_partition, sum(sent)::BIGINT AS message_count,
             count(msg_key) AS key_count,
             first(try(decode(msg_key)) ORDER BY sent DESC, msg_key NULLS FIRST) AS busiest_key,
             max(sent) / sum(sent) AS busiest_key_share
      FROM (SELECT date_trunc('hour', make_timestamp(epoch_us(appended_at))) AS hour_start,
                   msg_partition, msg_key, count(*) AS sent
            FROM trade_messages GROUP BY ALL)
      GROUP BY hour_start, msg_partition)"""


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lag of each consumer group on each partition."""
    commits = read_table(spark, data_dir, "group_commits")
    return audits.consumer_lag(commits, read_table(spark, data_dir, "trade_messages"))


COMMITTED_POSITIONS = """(
    SELECT group_name, msg_partition,
           last(next_offset ORDER BY committed_at, next_offset) AS next_offset
    FROM group_commits GROUP BY ALL)"""

CONSUMER_LAG_SQL = f"""
SELECT group_name, msg_partition, next_offset, count(*) FILTER (pending) AS pending_count,
       make_timestamp(epoch_us(min(appended_at) FILTER (pending))) AS oldest_pending_at
FROM (SELECT *, msg_offset IS NOT NULL AND coalesce(
          msg_offset >= next_offset, group_name NOT IN ('alerting', 'live-relay')) AS pending
      FROM (SELECT * FROM (SELECT DISTINCT group_name FROM group_commits),
                          (SELECT msg_partition FROM group_commits
                           UNION SELECT msg_partition FROM trade_messages))
      LEFT JOIN {COMMITTED_POSITIONS} USING (group_name, msg_partition)
      LEFT JOIN trade_messages USING (msg_partition))
GROUP BY ALL"""


def topic_order_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each symbol's messages are in one partition, correctly keyed and time-ordered."""
    return audits.topic_order_audit(read_table(spark, data_dir, "trade_messages"))


TOPIC_ORDER_AUDIT_SQL = f"""
SELECT symbol, count(*) AS message_count, count(DISTINCT msg_partition)::INT AS partition_count,
       count(*) FILTER (msg_key IS DISTINCT FROM encode(symbol)) AS miskeyed_count,
       count(*) FILTER (lateness > 0) AS late_count, max(lateness) AS max_lateness_us
FROM (SELECT *, max(epoch_us(ingested_at)) OVER (
          PARTITION BY symbol, msg_partition ORDER BY msg_offset)
          - epoch_us(ingested_at) AS lateness
      FROM {DECODED_MESSAGES} WHERE symbol IS NOT NULL AND ingested_at IS NOT NULL)
GROUP BY symbol"""


def feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of more than one minute with no trades during market hours."""
    return audits.feed_outages(read_table(spark, data_dir, "trades"))


FEED_OUTAGES_SQL = f"""
SELECT make_timestamp(lag(moment) OVER day) AS gap_start, make_timestamp(moment) AS gap_end,
       session_date, moment - lag(moment) OVER day AS gap_us
FROM (SELECT DISTINCT session_date,
             unnest([micros - since_open, micros, micros - since_open + 23400000000]) AS moment
      FROM {SESSION_TRADES})
WINDOW day AS (PARTITION BY session_date ORDER BY moment)
QUALIFY gap_us > 60000000"""


def bad_prints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trades whose price is non-positive or an outlier relative to neighbouring trades."""
    return audits.bad_prints(read_table(spark, data_dir, "trades"))


BAD_PRINTS_SQL = f"""
SELECT id, symbol, price, median_price, if(price <= 0, 'not_positive', 'outlier') AS reason
FROM (SELECT *, median(price::DECIMAL(13,5)) OVER around AS median_price,
             count(*) OVER around AS neighbours
      FROM {UTC_TRADES}
      WINDOW around AS (PARTITION BY symbol, trade_date ORDER BY turn
                        ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING EXCLUDE CURRENT ROW))
WHERE price <= 0
   OR (neighbours >= 4 AND median_price > 0 AND abs(price - median_price) * 10 > median_price)"""
