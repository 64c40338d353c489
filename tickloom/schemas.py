"""Explicit schemas for the input tables. The library never uses schema inference."""

PRICE = "DECIMAL(12,4)"
MAX_SYMBOL_LENGTH = 10

FEED_FRAMES = "frame_id BIGINT, received_at TIMESTAMP, payload STRING"
TRADE_MESSAGES = (
    "msg_offset BIGINT, msg_partition BIGINT, msg_key BINARY, msg_value BINARY, "
    "appended_at TIMESTAMP"
)
TRADES = (
    f"id BIGINT, symbol STRING, price {PRICE}, volume INT, trade_ts BIGINT, "
    "ingested_at TIMESTAMP, stored_at TIMESTAMP"
)
ALERTS = (
    f"id BIGINT, symbol STRING, alert_type STRING, message STRING, price {PRICE}, "
    "created_at TIMESTAMP"
)
GROUP_COMMITS = "group_name STRING, msg_partition BIGINT, next_offset BIGINT, committed_at TIMESTAMP"
COMPANY_NEWS = "symbol STRING, published_ts BIGINT, headline STRING"
SUBSCRIPTIONS = "symbol STRING, sent_at TIMESTAMP"

INPUT_TABLES = {
    "feed_frames": FEED_FRAMES,
    "trade_messages": TRADE_MESSAGES,
    "trades": TRADES,
    "alerts": ALERTS,
    "group_commits": GROUP_COMMITS,
    "company_news": COMPANY_NEWS,
    "subscriptions": SUBSCRIPTIONS,
}

# The five trade fields, and the lineage columns that locate a message or tick in its source.
TRADE_FIELDS = ["symbol", "price", "volume", "trade_ts", "ingested_at"]
MESSAGE_POSITION = ["msg_partition", "msg_offset"]
TICK_POSITION = ["frame_id", "tick_index"]

# A symbol's trades are ordered by ingestion time, with the id breaking ties.
TRADE_ORDER = ["ingested_at", "id"]
