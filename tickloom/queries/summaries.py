"""Summary queries served by the API and the dashboard."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tickloom.functions.columns import union_by_name
from tickloom.jobs.publishing import ApiExport, Dashboard
from tickloom.jobs.serving import Serving
from tickloom.operators import summaries
from tickloom.plans.scratch import create_scratch_folder
from tickloom.queries.shared import (
    NOTIONAL,
    REFRESH_TIMES,
    STORED_AS_OF,
    UTC_ALERTS,
    UTC_TRADES,
    VWAP,
)
from tickloom.sources.datasets import read_table
from tickloom.sources.growth import TimestampedLog


def latest_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest trade for each symbol."""
    return summaries.latest_prices(read_table(spark, data_dir, "trades"))


LATEST_PRICES_SQL = f"""
SELECT symbol, price, volume, ingested_at FROM {UTC_TRADES}
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY turn DESC) = 1"""


def vwap_by_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the volume-weighted average price (VWAP), total volume and trade count per symbol."""
    return summaries.vwap(read_table(spark, data_dir, "trades"))


VWAP_BY_SYMBOL_SQL = f"""
SELECT symbol, {VWAP} AS vwap, sum(volume)::BIGINT AS total_volume, count(*) AS trade_count
FROM {UTC_TRADES} GROUP BY ALL"""


def vwap_rounded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the VWAP per symbol, rounded exactly to four decimal places."""
    return summaries.vwap_rounded(read_table(spark, data_dir, "trades"))


VWAP_ROUNDED_SQL = f"""
SELECT symbol,
       ((sign(units) * sign(shares) * ((2 * abs(units) + abs(shares)) // nullif(2 * abs(shares), 0))
        )::DECIMAL(28,0) * 0.0001)::DECIMAL(28,4) AS vwap,
       shares::BIGINT AS total_volume, trades
FROM (SELECT symbol, ({NOTIONAL} * 10000)::HUGEINT AS units, sum(volume) AS shares,
             count(*) AS trades
      FROM {UTC_TRADES} GROUP BY ALL)"""


def price_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lowest price, highest price and spread per symbol."""
    return summaries.price_range(read_table(spark, data_dir, "trades"))


PRICE_RANGE_SQL = f"""
SELECT *, high - low AS spread
FROM (SELECT symbol, min(price) AS low, max(price) AS high FROM {UTC_TRADES} GROUP BY ALL)"""


def price_range_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot each symbol's low and high into separate rows for a grouped bar chart."""
    return summaries.price_range_long(read_table(spark, data_dir, "trades"))


PRICE_RANGE_LONG_SQL = f"""
SELECT symbol, unnest(['low', 'high']) AS variable, unnest([low, high])::DOUBLE AS value
FROM ({PRICE_RANGE_SQL})"""


def lookback_trades(
    spark: SparkSession, data_dir: str, as_of: datetime | None = STORED_AS_OF
) -> DataFrame:
    """Return the individual trades in the volume chart's 30-minute lookback window."""
    return summaries.lookback(read_table(spark, data_dir, "trades"), as_of)


LOOKBACK_TRADES_SQL = f"""
SELECT id, symbol, price, volume, trade_ts, ingested_at, stored_at FROM {UTC_TRADES}
WHERE ingested_at > TIMESTAMP '{STORED_AS_OF:%F %T}' - INTERVAL 30 MINUTES"""


def volume_per_minute(
    spark: SparkSession, data_dir: str, as_of: datetime | None = STORED_AS_OF
) -> DataFrame:
    """Return volume and trade count per symbol and minute for the last 30 minutes, newest first."""
    return summaries.volume_per_minute(read_table(spark, data_dir, "trades"), as_of)


VOLUME_PER_MINUTE_SQL = f"""
SELECT symbol, time_bucket(INTERVAL 1 MINUTE, ingested_at) AS minute,
       sum(volume)::BIGINT AS volume, count(*) AS trade_count
FROM ({LOOKBACK_TRADES_SQL}) GROUP BY ALL"""


def volume_series(
    spark: SparkSession, data_dir: str, as_of: datetime | None = STORED_AS_OF
) -> DataFrame:
    """Return the volume chart series: 32-bit volume per symbol and minute, oldest first."""
    return summaries.volume_series(read_table(spark, data_dir, "trades"), as_of)


VOLUME_SERIES_SQL = f"""
SELECT symbol, minute, try_cast(volume AS INT) AS volume FROM ({VOLUME_PER_MINUTE_SQL})"""


def recent_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 most recent trades."""
    return summaries.recent_trades(read_table(spark, data_dir, "trades"))


RECENT_TRADES_SQL = f"""
SELECT (row_number() OVER (ORDER BY turn DESC))::INT AS row_no, symbol, price, volume, ingested_at
FROM {UTC_TRADES} QUALIFY row_no <= 50"""


def recent_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most recent alerts."""
    return summaries.recent_alerts(read_table(spark, data_dir, "alerts"))


RECENT_ALERTS_SQL = f"""
SELECT (row_number() OVER (ORDER BY turn DESC))::INT AS row_no,
       symbol, alert_type, message, price, created_at
FROM {UTC_ALERTS} QUALIFY row_no <= 20"""

# Spark SQL dialect: alerts per thousand trades, by symbol and UTC day.
DAILY_ALERT_RATE = """
SELECT symbol, date_from_unix_date(int(floor(unix_seconds(happened_at) / 86400))) AS trade_date,
       count_if(is_trade) AS trade_count, count_if(NOT is_trade) AS alert_count,
       try_divide(1000 * count_if(NOT is_trade), count_if(is_trade)) AS alerts_per_1000
FROM (SELECT symbol, ingested_at AS happened_at, true AS is_trade FROM trades
      UNION ALL SELECT symbol, created_at, false FROM alerts)
GROUP BY ALL"""


def adhoc_sql(
    spark: SparkSession, data_dir: str, query: str = DAILY_ALERT_RATE
) -> DataFrame:
    """Run ad hoc SQL on ``trades`` and ``alerts``; defaults to the daily alert rate per symbol."""
    trades, alerts = (
        read_table(spark, data_dir, name) for name in ("trades", "alerts")
    )
    return summaries.run_sql(trades, alerts, query)


ADHOC_SQL_SQL = f"""
SELECT symbol, trade_date, coalesce(traded, 0) AS trade_count, coalesce(alerted, 0) AS alert_count,
       1000 * alert_count / traded AS alerts_per_1000
FROM (SELECT symbol, trade_date, count(*) AS traded FROM {UTC_TRADES} GROUP BY ALL)
FULL JOIN (SELECT symbol, created_at::DATE AS trade_date, count(*) AS alerted
           FROM {UTC_ALERTS} GROUP BY ALL) USING (symbol, trade_date)"""


def dashboard_refresh(
    spark: SparkSession, data_dir: str, as_of: datetime | None = STORED_AS_OF
) -> DataFrame:
    """Compute and publish all six dashboard panels, and return the published rows."""
    trades, alerts = (
        read_table(spark, data_dir, name) for name in ("trades", "alerts")
    )
    dashboard = Dashboard(spark, create_scratch_folder(spark, "dashboard"))
    dashboard.refresh(trades, alerts, as_of)
    return dashboard.read()


DASHBOARD_REFRESH_SQL = f"""
SELECT 'latest_prices' AS panel, row_number() OVER (ORDER BY symbol) AS row_no, symbol,
       ingested_at AS shown_at, price::DOUBLE AS amount, volume::BIGINT AS volume,
       NULL::BIGINT AS trade_count, NULL::VARCHAR AS label, NULL::VARCHAR AS message
FROM ({LATEST_PRICES_SQL})
UNION ALL
SELECT 'vwap_rounded', row_number() OVER (ORDER BY symbol), symbol,
       NULL, vwap, total_volume, trades, NULL, NULL
FROM ({VWAP_ROUNDED_SQL})
UNION ALL
SELECT 'price_range_long', row_number() OVER (ORDER BY variable DESC, symbol), symbol,
       NULL, value, NULL, NULL, variable, NULL
FROM ({PRICE_RANGE_LONG_SQL})
UNION ALL
SELECT 'volume_series', row_number() OVER (ORDER BY minute, symbol), symbol,
       minute, NULL, volume, NULL, NULL, NULL
FROM ({VOLUME_SERIES_SQL})
UNION ALL
SELECT 'recent_alerts', row_no, symbol, created_at, price, NULL, NULL, alert_type, message
FROM ({RECENT_ALERTS_SQL})
UNION ALL
SELECT 'recent_trades', row_no, symbol, ingested_at, price, volume, NULL, NULL, NULL
FROM ({RECENT_TRADES_SQL})"""


def export_api_summaries(
    spark: SparkSession, data_dir: str, as_of: datetime | None = STORED_AS_OF
) -> DataFrame:
    """Export the four API summaries as JSON and return all metrics read back from the export."""
    export = ApiExport(spark, create_scratch_folder(spark, "export"))
    export.refresh(read_table(spark, data_dir, "trades"), as_of)
    return export.read_figures()


def _endpoint_metrics_sql(
    endpoint: str, query: str, time_expr: str, order: str, *fields: str
) -> str:
    return f"""
SELECT '{endpoint}' AS endpoint, row_no, unnest({list(fields)}) AS field, symbol,
       {time_expr}::TIMESTAMP AS record_time, unnest([{"::DOUBLE, ".join(fields)}::DOUBLE]) AS amount
FROM (SELECT *, row_number() OVER (ORDER BY {order}) AS row_no FROM ({query}))"""


EXPORT_API_SUMMARIES_SQL = " UNION ALL ".join(
    [
        _endpoint_metrics_sql(
            "latest_prices",
            LATEST_PRICES_SQL,
            "ingested_at",
            "symbol",
            "price",
            "volume",
        ),
        _endpoint_metrics_sql(
            "vwap_by_symbol",
            VWAP_BY_SYMBOL_SQL,
            "NULL",
            "symbol",
            "vwap",
            "total_volume",
            "trade_count",
        ),
        _endpoint_metrics_sql(
            "price_range", PRICE_RANGE_SQL, "NULL", "symbol", "low", "high", "spread"
        ),
        _endpoint_metrics_sql(
            "volume_per_minute",
            VOLUME_PER_MINUTE_SQL,
            "minute",
            "minute DESC, symbol",
            "volume",
            "trade_count",
        ),
    ]
)


def serving_refresh_cycle(
    spark: SparkSession, data_dir: str, refreshes: Sequence[datetime] = REFRESH_TIMES
) -> DataFrame:
    """Incrementally refresh panels and exports, and return the rows published by each refresh."""
    trades, alerts = (
        read_table(spark, data_dir, name) for name in ("trades", "alerts")
    )
    serving = Serving(spark, create_scratch_folder(spark, "serving"))
    snapshots = []
    column_renames = {
        "panel": "view_name",
        "endpoint": "view_name",
        "record_time": "shown_at",
    }
    for refresh_no, as_of in enumerate(refreshes, 1):
        cutoff = as_of if refresh_no < len(refreshes) else None
        sources = TimestampedLog(trades, "stored_at", cutoff), TimestampedLog(
            alerts, "created_at", cutoff
        )
        serving.refresh(*sources, as_of)
        panels = serving.dashboard.read().withColumn("field", lit(""))
        for target, df in {
            "dashboard": panels,
            "api": serving.export.read_figures(),
        }.items():
            label_cols = {"refresh_no": lit(refresh_no), "target": lit(target)}
            snapshots.append(
                df.withColumnsRenamed(column_renames).withColumns(label_cols)
            )
    value_cols = [
        "symbol",
        "shown_at",
        "amount",
        "volume",
        "trade_count",
        "label",
        "message",
    ]
    key_cols = ["refresh_no", "target", "view_name", "row_no", "field"]
    return union_by_name(snapshots).select(*key_cols, *value_cols)


def _refresh_sql(number: int, as_of: datetime) -> str:
    query = f"""
SELECT {number} AS refresh_no, 'dashboard' AS target, panel AS view_name, row_no, '' AS field,
       * EXCLUDE (panel, row_no)
FROM ({DASHBOARD_REFRESH_SQL})
UNION ALL SELECT {number}, 'api', *, NULL, NULL, NULL, NULL FROM ({EXPORT_API_SUMMARIES_SQL})"""
    query = query.replace(f"{STORED_AS_OF:%F %T}", f"{as_of:%F %T}")
    if number == len(REFRESH_TIMES):
        return query
    cutoff_filter = f"<= epoch_us(TIMESTAMP '{as_of:%F %T}')"
    query = query.replace(
        "FROM trades", f"FROM trades WHERE epoch_us(stored_at) {cutoff_filter}"
    )
    return query.replace(
        "FROM alerts", f"FROM alerts WHERE epoch_us(created_at) {cutoff_filter}"
    )


SERVING_REFRESH_CYCLE_SQL = " UNION ALL ".join(
    _refresh_sql(refresh_no, as_of) for refresh_no, as_of in enumerate(REFRESH_TIMES, 1)
)
