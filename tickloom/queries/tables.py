"""Jobs that create, load and maintain tables."""

from datetime import datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lit

from tickloom.functions.clock import HOUR, bucket_index, timestamp_literal, utc_date
from tickloom.functions.columns import union_by_name
from tickloom.functions.money import total_notional
from tickloom.jobs.compaction import compact
from tickloom.jobs.incremental import MinuteBarTable, SymbolSummaryTable
from tickloom.jobs.loading import backfill_from_frames, import_history
from tickloom.jobs.restating import Restatement
from tickloom.jobs.syncing import FolderDatabase, sync_tables
from tickloom.plans.scratch import create_scratch_folder
from tickloom.queries.alerts import REPLAY_ALERTS_SQL
from tickloom.queries.audits import BAD_PRINTS_SQL, FIND_REPLAYED_TRADES_SQL
from tickloom.queries.ingest import FLATTEN_FEED_FRAMES_SQL, validated_sql
from tickloom.queries.shared import (
    BAR_COLUMNS,
    NOTIONAL,
    SECOND_LOAD_FROM,
    UTC_ALERTS,
    UTC_TRADES,
    VWAP,
)
from tickloom.schemas import TICK_POSITION, TRADE_FIELDS
from tickloom.sources.datasets import read_table
from tickloom.sources.files import Folder
from tickloom.sources.growth import TimestampedLog
from tickloom.sources.loads import Load
from tickloom.sources.warehouse import AppendTable, Warehouse


def warehouse_with_trades(spark: SparkSession, data_dir: str, label: str) -> Warehouse:
    """Create a warehouse seeded with a copy of the stored trades."""
    warehouse = Warehouse(spark, create_scratch_folder(spark, label))
    warehouse.trades.create()
    warehouse.trades.append(read_table(spark, data_dir, "trades"), Load("history"))
    return warehouse


def create_and_load_tables(
    spark: SparkSession, data_dir: str, second_load_from: datetime = SECOND_LOAD_FROM
) -> DataFrame:
    """Create the trades and alerts tables, load them in two batches and aggregate by day."""
    trades, alerts = (
        read_table(spark, data_dir, name) for name in ("trades", "alerts")
    )
    warehouse = Warehouse(spark, create_scratch_folder(spark, "import"))
    for load_no in (0, 1):
        import_history(
            warehouse,
            trades.filter(
                (col("stored_at") >= timestamp_literal(second_load_from))
                == bool(load_no)
            ),
            alerts.filter(
                (col("created_at") >= timestamp_literal(second_load_from))
                == bool(load_no)
            ),
            Load("history", load_no),
        )
    return _summarize_by_day(warehouse.trades).union(
        _summarize_by_day(warehouse.alerts)
    )


def _summarize_by_day(table: AppendTable) -> DataFrame:
    table_name_col = lit(table.name.rpartition(".")[2]).alias("table_name")
    return (
        table.folder.spark.table(table.name)
        .groupBy(table_name_col, col(table.day).alias("row_date"))
        .agg(
            count("*").alias("row_count"),
            count_distinct("symbol").alias("symbol_count"),
            F.min("id").alias("min_id"),
            F.max("id").alias("max_id"),
            F.sum("price").cast("decimal(28,4)").alias("price_sum"),
        )
    )


CREATE_AND_LOAD_TABLES_SQL = f"""
SELECT table_name, row_date, count(*) AS row_count, count(DISTINCT symbol) AS symbol_count,
       min(id) AS min_id, max(id) AS max_id, sum(price)::DECIMAL(28,4) AS price_sum
FROM (SELECT 'trades' AS table_name, trade_date AS row_date, id, symbol, price FROM {UTC_TRADES}
      UNION ALL SELECT 'alerts', created_at::DATE, id, symbol, price FROM {UTC_ALERTS})
GROUP BY ALL"""


def backfill_trades_from_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a copy of the trades table from raw feed frames and return the inserted trades."""
    warehouse = warehouse_with_trades(spark, data_dir, "backfill")
    load = backfill_from_frames(warehouse, read_table(spark, data_dir, "feed_frames"))
    inserted_trades = warehouse.trades.read().filter(col("load_source") == load.source)
    return inserted_trades.select(*TICK_POSITION, *TRADE_FIELDS)


def accepted_ticks_sql(ticks: str) -> str:
    """Build SQL selecting the ticks that pass trade validation, with ``turn`` as the sort key."""
    return f"""(
    SELECT *, epoch_us(ingested_at) AS micros, (ingested_at, frame_id, tick_index) AS turn
    FROM {validated_sql(f"(SELECT *, false AS malformed FROM ({ticks}))")}
    WHERE reject_reason IS NULL)"""


BACKFILL_TRADES_FROM_FEED_SQL = f"""
SELECT frame_id, tick_index, symbol, price, volume, trade_ts, ingested_at
FROM (FROM {accepted_ticks_sql(FLATTEN_FEED_FRAMES_SQL)}
      UNION ALL BY NAME SELECT * EXCLUDE (turn) FROM {UTC_TRADES})
WINDOW same AS (PARTITION BY symbol, price, volume, trade_ts, ingested_at::DATE)
QUALIFY frame_id IS NOT NULL AND count(frame_id) OVER (same ORDER BY turn) > count(id) OVER same"""


def upsert_symbol_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the per-symbol serving summary by upserting each daily load in order."""
    summary = SymbolSummaryTable(spark, create_scratch_folder(spark, "symbol-summary"))
    summary.merge(read_table(spark, data_dir, "trades"))
    return summary.read()


UPSERT_SYMBOL_SUMMARY_SQL = f"""
SELECT symbol, count(*) AS trade_count, sum(volume)::BIGINT AS total_volume, {NOTIONAL} AS notional,
       {VWAP} AS vwap, min(price) AS low, max(price) AS high,
       last(price ORDER BY turn) AS latest_price, max(ingested_at) AS latest_at,
       count(DISTINCT stored_at::DATE)::INT AS load_count
FROM {UTC_TRADES} GROUP BY ALL"""


def upsert_minute_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert minute bars one load at a time, updating existing bars for late-arriving trades."""
    minute_bars = MinuteBarTable(spark, create_scratch_folder(spark, "minute-bars"))
    minute_bars.merge(read_table(spark, data_dir, "trades"))
    return minute_bars.read()


UPSERT_MINUTE_BARS_SQL = f"""
SELECT symbol, minute, {BAR_COLUMNS}, count(DISTINCT stored_at::DATE)::INT AS load_count,
       max(stored_at::DATE) AS last_load
FROM {UTC_TRADES} GROUP BY ALL"""


def compact_trades_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact a copy of the trades written as hourly files and aggregate by day and symbol."""
    table = Warehouse(spark, create_scratch_folder(spark, "compaction")).trades
    load = Load("history")
    table.create()
    hourly_files = table.write(
        read_table(spark, data_dir, "trades"), load, bucket_index("stored_at", HOUR)
    )
    table.commit(hourly_files, load)
    compact(table)
    return (
        table.read()
        .groupBy("trade_date", "symbol")
        .agg(
            count("*").alias("trade_count"),
            F.min("id").alias("min_id"),
            F.max("id").alias("max_id"),
            F.sum("volume").alias("total_volume"),
            total_notional().alias("notional"),
            count_if(col("trade_ts").isNull()).alias("null_trade_ts"),
            F.max("stored_at").alias("last_stored_at"),
        )
    )


COMPACT_TRADES_TABLE_SQL = f"""
SELECT trade_date, symbol, count(*) AS trade_count, min(id) AS min_id, max(id) AS max_id,
       sum(volume)::BIGINT AS total_volume, {NOTIONAL} AS notional,
       count(*) - count(trade_ts) AS null_trade_ts, max(stored_at) AS last_stored_at
FROM {UTC_TRADES} GROUP BY ALL"""


def sync_to_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync a file-backed database after each arrival date, then once more, and return its rows."""
    scratch_dir = create_scratch_folder(spark, "sync")
    target = FolderDatabase(spark, f"{scratch_dir}/database")
    arrival_cols = {"trades": "stored_at", "alerts": "created_at"}
    tables = {name: read_table(spark, data_dir, name) for name in arrival_cols}
    days = union_by_name(
        df.select(utc_date(arrival_cols[name]).alias("day"))
        for name, df in tables.items()
    )
    cutoffs = [
        datetime.combine(day, time.max) for (day,) in sorted(days.distinct().collect())
    ]
    for cutoff in [*cutoffs, None]:
        sources = {
            name: TimestampedLog(df, arrival_cols[name], cutoff)
            for name, df in tables.items()
        }
        sync_tables(sources, target, Folder(spark, f"{scratch_dir}/progress"))
    synced_df = union_by_name(
        target.read(name).withColumn("table_name", lit(name)) for name in tables
    )
    extra_cols = ["stored_at", "alert_type", "message", "created_at"]
    return synced_df.select("table_name", "id", "run_no", *TRADE_FIELDS, *extra_cols)


SYNC_TO_DATABASE_SQL = f"""
SELECT table_name, id,
       (dense_rank() OVER (ORDER BY coalesce(stored_at, created_at)::DATE))::INT AS run_no,
       symbol, price, volume, trade_ts, ingested_at, stored_at, alert_type, message, created_at
FROM (SELECT 'trades' AS table_name, * EXCLUDE (turn) FROM {UTC_TRADES}
      UNION ALL BY NAME SELECT 'alerts' AS table_name, * EXCLUDE (turn) FROM {UTC_ALERTS})"""


def restate_clean_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate trades, remove bad prints and report the impact per symbol."""
    restatement = Restatement(spark, create_scratch_folder(spark, "restatement"))
    restatement.rebuild(read_table(spark, data_dir, "trades"))
    return restatement.report()


RESTATE_CLEAN_HISTORY_SQL = f"""
WITH replayed AS MATERIALIZED ({FIND_REPLAYED_TRADES_SQL}),
once AS MATERIALIZED (FROM trades ANTI JOIN replayed USING (id)),
bad AS MATERIALIZED ({BAD_PRINTS_SQL.replace("FROM trades", "FROM once")}),
clean AS MATERIALIZED (FROM once ANTI JOIN bad USING (id)),
firings AS MATERIALIZED (
    SELECT symbol, count(b.message) AS alert_count, count(*) - count(b.message) AS withdrawn,
           count(*) - count(a.message) AS added,
           count(*) FILTER (a.message <> b.message) AS reworded
    FROM ({REPLAY_ALERTS_SQL}) a
    FULL JOIN ({REPLAY_ALERTS_SQL.replace("FROM trades", "FROM clean")}) b
    USING (trade_id, alert_type, symbol) GROUP BY ALL)
SELECT symbol, coalesce(kept, 0) AS kept_count,
       (SELECT count(*) FROM replayed WHERE symbol = s.symbol) AS replayed_count,
       (SELECT count(*) FROM bad WHERE symbol = s.symbol) AS bad_print_count, vwap, low, high,
       coalesce(alert_count, 0) AS alert_count, coalesce(withdrawn, 0) AS withdrawn_alerts,
       coalesce(added, 0) AS added_alerts, coalesce(reworded, 0) AS reworded_alerts
FROM (SELECT DISTINCT symbol FROM trades) s
LEFT JOIN (SELECT symbol, count(*) AS kept, {VWAP} AS vwap, min(price) AS low, max(price) AS high
           FROM clean GROUP BY ALL) USING (symbol)
LEFT JOIN firings USING (symbol)"""
