"""Default parameters and shared SQL fragments for the built-in queries."""

from datetime import UTC, date, datetime

STORED_AS_OF = datetime(2024, 3, 12, 19, 55, 30, tzinfo=UTC)
LIVE_AS_OF = datetime(2024, 3, 13, 19, 55, tzinfo=UTC)
REFRESH_TIMES = (
    datetime(2024, 3, 8, 21, tzinfo=UTC),
    STORED_AS_OF,
    datetime(2024, 3, 12, 19, 55, 35, tzinfo=UTC),
    datetime(2024, 3, 12, 20, tzinfo=UTC),
)
SECOND_LOAD_FROM = datetime(2024, 3, 9, tzinfo=UTC)
TEST_FROM = datetime(2024, 3, 12, tzinfo=UTC)
NEWS_FIRST_DAY = date(2024, 3, 1)
NEWS_LAST_DAY = date(2024, 3, 31)

# Timestamps are normalized to naive UTC, regardless of DuckDB's session time zone.
UTC_TRADES = """(
    SELECT *, epoch_us(ingested_at) AS micros, ingested_at::DATE AS trade_date,
           date_trunc('minute', ingested_at) AS minute, (ingested_at, id) AS turn
    FROM (SELECT * REPLACE (make_timestamp(epoch_us(ingested_at)) AS ingested_at,
                            make_timestamp(epoch_us(stored_at)) AS stored_at)
          FROM trades))"""

UTC_ALERTS = """(
    SELECT *, epoch_us(created_at) AS micros, date_trunc('minute', created_at) AS minute,
           (created_at, id) AS turn
    FROM (SELECT * REPLACE (make_timestamp(epoch_us(created_at)) AS created_at) FROM alerts))"""

SESSION_TRADES = f"""(
    SELECT *, wall::DATE AS session_date,
           epoch_us(wall) - epoch_us(wall::DATE + TIME '09:30') AS since_open,
           (since_open // 1800000000)::INT AS slot
    FROM (SELECT *, timezone('America/New_York', timezone('UTC', ingested_at)) AS wall
          FROM {UTC_TRADES})
    WHERE isodow(wall) <= 5 AND wall::TIME >= '09:30' AND wall::TIME < '16:00')"""


def average_sql(weighted_sum: str, total_weight: str) -> str:
    """Build SQL that divides an exact dollar amount by an integer weight, returning a double."""
    return f"({weighted_sum} * 10000)::HUGEINT / nullif({total_weight}::HUGEINT * 10000, 0)"


NOTIONAL = "sum(price::DECIMAL(24,4) * volume)"
VWAP = average_sql(NOTIONAL, "sum(volume)")
BAR_COLUMNS = """
    first(price ORDER BY turn) AS open, max(price) AS high, min(price) AS low,
    last(price ORDER BY turn) AS close, sum(volume)::BIGINT AS volume, count(*) AS trade_count"""
