"""Test report queries on small edge-case datasets against hand-calculated results.

Time offsets are in seconds from 10:00 New York time on Tuesday, 2 January 2024.
"""

import math
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, date, datetime
from decimal import Decimal

import pytest

from tests.builders import (
    START,
    make_alert,
    timestamp_at,
    make_message_body,
    write_input_file,
    make_message,
    make_trade,
)
from tests.compare import collect_rows
from tickloom.queries.catalog import discover_queries

DAY, OPEN, CLOSE = 86_400, -1_800, 21_600
TUESDAY = date(2024, 1, 2)
WEDNESDAY = date(2024, 1, 3)
EPOCH = int(START.replace(tzinfo=UTC).timestamp())
MARCH, APRIL = 1_709_251_200, 1_711_929_600
PRICE, VOLUME = "price_spike", "volume_spike"

EXAMPLES = {}


def register_example(name, expected, **tables):
    EXAMPLES[name] = tables, expected


def trades(*rows):
    """Build trades with IDs from 1. Each row is a prefix of (seconds, price, volume, symbol, stored)."""
    return [make_trade(trade_id, *row) for trade_id, row in enumerate(rows, 1)]


def alerts(*rows):
    """Build alerts with IDs from 1. Each row is a prefix of (seconds, symbol, type, message, price)."""
    return [make_alert(alert_id, *row) for alert_id, row in enumerate(rows, 1)]


EDGE_CASE_TRADES = trades(
    (0, -5, 0), (1, 0), (2, 7.5), (2, 7.5), (0, 3, 1, "aaa"), (0, 0, 1, "")
)
register_example(
    "price_range",
    [("AAA", -5, 7.5, 12.5), ("aaa", 3, 3, 0), ("", 0, 0, 0)],
    trades=EDGE_CASE_TRADES,
)
register_example(
    "price_range_long",
    [("AAA", "low", -5), ("AAA", "high", 7.5), ("aaa", "low", 3), ("aaa", "high", 3)],
    trades=EDGE_CASE_TRADES[:5],
)

# The last trade is 3% above the price 60 seconds earlier, at 5x the other trades' mean volume.
register_example(
    "alert_threshold_sweep",
    [
        (PRICE, w, t, *[int(w >= 60 and t <= 3)] * 3)
        for w in (30, 60, 300)
        for t in (1, 2, 3, 5)
    ]
    + [
        (VOLUME, w, t, *[int(w > 60 and t < 5)] * 3)
        for w in (30, 60, 300)
        for t in (3, 5, 10, 20)
    ],
    trades=trades((0,), (1,), (2,), (240,), (300, 103, 50)),
)
register_example(
    "alert_episodes",
    [
        (1, "A", PRICE, timestamp_at(0), timestamp_at(60), 3, 5, 7, 5, 9),
        (
            4,
            "A",
            PRICE,
            timestamp_at(120.000001),
            timestamp_at(120.000001),
            1,
            1,
            1,
            1,
            1,
        ),
        (5, "A", VOLUME, timestamp_at(90), timestamp_at(90), 1, 2, 2, 2, 2),
    ],
    alerts=alerts(
        *[
            (seconds, "A", PRICE, "", price)
            for seconds, price in [(0, 5), (0, 9), (60, 7), (120.000001, 1)]
        ],
        (90, "A", VOLUME, "", 2),
    ),
)
register_example(
    "alert_follow_through",
    [
        (1, 60, "AAA", PRICE, None, None, None),
        (1, 300, "AAA", PRICE, 4, 110, 10),
        (1, 1800, "AAA", PRICE, 5, 95, -5),
    ],
    alerts=alerts((0,)),
    trades=trades((0, 101), (60, 0), (300, 105), (300, 110), (1_800, 95), (1_801, 1)),
)
register_example(
    "alert_log_audit",
    [
        ("AAA", PRICE, timestamp_at(-3_600), 1, 0, 0, 0),
        ("AAA", PRICE, timestamp_at(0), 1, 2, 1, 1),
    ],
    alerts=alerts((-50,), (571,)),
    trades=trades((0, 100), (10, 103), (500, 100), (510, 103)),
)
register_example(
    "alert_severity",
    [
        (1, PRICE, True, "DOWN", 2.5, 60, 100, -97.5),
        (2, VOLUME, True, None, 5.1, 30, 10, 51),
        *[(alert_id, PRICE, False, *[None] * 5) for alert_id in (3, 4)],
    ],
    alerts=alerts(
        (0, "A.", PRICE, "A. price DOWN 2.50% in 60s ($100.00 -> $-97.5)"),
        (0, "A", VOLUME, "A volume spike: 51 (5.1x the 30s average of 10)"),
        (0, "A.", PRICE, "AB price UP 2.00% in 60s ($100.00 -> $102.00)"),
        (0, "A", PRICE, "A volume spike: 51 (5.1x the 30s average of 10)"),
    ),
)
# Three symbols alert in each of two minutes, which reaches 5% of 60 active symbols but not of 61.
register_example(
    "market_wide_alerts",
    [(timestamp_at(0), 4, 3, 60, 0.05, "C")],
    alerts=alerts(
        (1, "C"), (1, "B"), (59, "A"), (59, "A"), *[(60, symbol) for symbol in "ABC"]
    ),
    trades=trades(
        *[(minute * 60, 1, 1, str(n)) for minute in (0, 1) for n in range(57 + minute)]
    ),
)
register_example(
    "alerts_with_news",
    [(1, "AAA", 4, timestamp_at(0), "B"), (2, "aaa", 0, None, None)],
    alerts=alerts((0,), (0, "aaa")),
    company_news=[
        ("AAA", EPOCH + seconds, headline)
        for seconds, headline in [
            (-1_801, "x"),
            (-1_800, "x"),
            (0, "a"),
            (0, "a"),
            (0, "B"),
            (0, None),
            (1, "x"),
        ]
    ],
)
register_example(
    "news_digest",
    [
        ("A", rank, datetime(2024, 3, 31, 23, 59, 59), headline, 4)
        for rank, headline in enumerate(["B", "a", None], 1)
    ],
    company_news=[
        *[("A", APRIL - 1, headline) for headline in (None, "a", "a", "B")],
        *[("A", published_at, "x") for published_at in (MARCH - 1, MARCH, APRIL, None)],
    ],
)

register_example(
    "watchlist_coverage",
    [
        ("AAA", True, timestamp_at(1), 2, 6, timestamp_at(9)),
        ("aaa", True, timestamp_at(3), 0, 0, None),
        ("", False, None, 1, 1, timestamp_at(0)),
    ],
    subscriptions=[
        ("AAA", timestamp_at(2)),
        ("AAA", timestamp_at(1)),
        ("aaa", timestamp_at(3)),
        (None, timestamp_at(0)),
    ],
    trades=trades((9, 1, 10), (0, 1, -4), (0, 1, 1, "")),
)
register_example(
    "reconcile_topic_with_table",
    [("AAA", TUESDAY, 2, 2, 1), ("AAA", WEDNESDAY, 0, 0, 1)],
    trade_messages=[
        *[
            make_message(n, make_message_body(0, 100.00004, timestamp=None))
            for n in range(3)
        ],
        *[make_message(3, make_message_body(1)), make_message(4, "{")],
    ],
    trades=trades((0,), (0,), (1,), (DAY,)),
)
register_example(
    "find_replayed_trades",
    [(1, 2, "AAA", timestamp_at(0), 4_000_000)],
    trades=trades(
        *[
            (0, 100, volume, "AAA", stored)
            for volume, stored in [(1, 5), (1, 1), (1, 1), (2, 9)]
        ]
    ),
)
register_example(
    "find_retried_messages",
    [(0, 7, 3, 2_000_000)],
    trade_messages=[
        *[
            make_message(7, "x", seconds=2),
            make_message(3, "x"),
            make_message(5, "x", 1),
            make_message(8, "x "),
        ],
        *[make_message(9, None), make_message(10, None)],
    ],
)
register_example(
    "reject_report",
    [
        (timestamp_at(0), "malformed", 0, 2, 4, 0.5),
        (timestamp_at(0), "price", 1, 1, 0, 0.25),
        (timestamp_at(3_600), "malformed", 0, 1, 9, 1),
    ],
    trade_messages=[
        *[
            make_message(6, "{"),
            make_message(4, None),
            make_message(0, make_message_body(price="1"), 1),
            make_message(1, make_message_body()),
        ],
        make_message(9, "[]", seconds=3_600),
    ],
)
register_example(
    "partition_balance",
    [
        (timestamp_at(0), 0, 4, 2, "A", 0.5, 0.8),
        (timestamp_at(0), 1, 1, 0, None, 1, 0.2),
    ],
    trade_messages=[
        make_message(n, "", n // 4, key)
        for n, key in enumerate([b"B", b"A", b"B", b"A", None])
    ],
)
register_example(
    "consumer_lag",
    [
        *[
            ("db-writer", 0, 20, 2, timestamp_at(20)),
            ("db-writer", 1, None, 1, timestamp_at(5)),
        ],
        *[("alerting", 0, 31, 0, None), ("alerting", 1, None, 0, None)],
    ],
    group_commits=[
        ("db-writer", 0, 99, timestamp_at(0)),
        ("db-writer", 0, 20, timestamp_at(1)),
        ("alerting", 0, 31, timestamp_at(0)),
    ],
    trade_messages=[
        make_message(n, "", int(n == 5), seconds=n) for n in (10, 20, 30, 5)
    ],
)
register_example(
    "topic_order_audit",
    [("AAA", 5, 2, 2, 2, 7_000_000)],
    trade_messages=[
        *[
            make_message(n, make_message_body(seconds), 0, b"AAA")
            for n, seconds in enumerate([10, 3, 5])
        ],
        *[
            make_message(3, make_message_body(10), 0, b"aaa"),
            make_message(4, make_message_body(0), 1),
            make_message(5, "{"),
        ],
    ],
)
register_example(
    "feed_outages",
    [
        (timestamp_at(OPEN + 60), timestamp_at(OPEN + 121), TUESDAY, 61_000_000),
        (timestamp_at(OPEN + 121), timestamp_at(CLOSE), TUESDAY, 23_279_000_000),
    ],
    trades=trades((OPEN - 1,), (OPEN + 60,), (OPEN + 121,), (CLOSE,), (4 * DAY,)),
)
register_example(
    "bad_prints",
    [(10, "B", 110.0001, 100, "outlier"), (15, "D", 0, None, "not_positive")],
    trades=trades(
        *[(n, price, 1, "A") for n, price in enumerate([100] * 4 + [110])],
        *[(n, price, 1, "B") for n, price in enumerate([99, 99, 101, 101, 110.0001])],
        *[(n, price, 1, "C") for n, price in enumerate([100] * 3 + [900])],
        (0, 0, 1, "D"),
    ),
)

register_example(
    "ohlcv_bars",
    [
        ("AAA", 1, timestamp_at(0), 4, 9, 1, 1, 4, 3, 3.75),
        ("AAA", 1, timestamp_at(60), 2, 2, 2, 2, -4, 1, 2),
        *[
            ("AAA", minutes, timestamp_at(0), 4, 9, 1, 2, 0, 4, None)
            for minutes in (5, 60)
        ],
    ],
    trades=trades((0, 4, 1), (59, 9, 1), (59, 1, 2), (60, 2, -4)),
)
register_example(
    "session_summary",
    [
        ("AAA", TUESDAY, 40, 50, 40, 50, 20, 2, None, None, None),
        ("AAA", WEDNESDAY, 55, 55, 45, 45, 20, 2, 50, 10, -10),
    ],
    trades=trades(
        (OPEN - 1, 1),
        (OPEN, 40),
        (9, 50),
        (10, 0),
        (CLOSE, 1),
        (DAY, 55),
        (DAY, 45),
        (4 * DAY, 1),
    ),
)
register_example(
    "filled_minute_series",
    [
        *[
            ("AAA", timestamp_at(0), 6, 20, 2, 0),
            ("AAA", timestamp_at(60), 6, 0, 0, 1),
            ("AAA", timestamp_at(120), 6, 0, 0, 2),
        ],
        *[
            ("AAA", timestamp_at(180), 0, 10, 1, 0),
            ("AAA", timestamp_at(DAY), 8, 10, 1, 0),
        ],
    ],
    trades=trades((59, 5), (59, 6), (180, 0), (DAY, 8)),
)
register_example(
    "realized_volatility",
    [("AAA", TUESDAY, 2, math.sqrt(5) * math.log(2), math.log(4))],
    trades=trades((0, 7), (299, 4), (300, 8), (1_000, 2), (1_001, 0), (DAY, 9)),
)
register_example(
    "relative_volume",
    [
        ("AAA", TUESDAY, slot, {0: 10, 1: 4}.get(slot, 0), None, None)
        for slot in range(13)
    ]
    + [("AAA", WEDNESDAY, 0, 0, 10, 0), ("AAA", WEDNESDAY, 1, 6, 4, 1.5)]
    + [("AAA", WEDNESDAY, slot, int(slot == 12), 0, None) for slot in range(2, 13)],
    trades=trades(
        (-1, 1, 10), (0, 1, 4), (1, 1, -4), (DAY, 1, 6), (DAY + CLOSE - 1, 1, 1)
    ),
)
register_example(
    "top_movers",
    [
        (timestamp_at(0), "UP", 1, "F", 100, 200, 100),
        (timestamp_at(0), "DOWN", 1, "G", 100, 75, -25),
    ]
    + [
        (timestamp_at(0), "UP", rank, symbol, 100, 150, 50)
        for rank, symbol in enumerate("ABCD", 2)
    ],
    trades=trades(
        *[(0, 100, 1, symbol) for symbol in "ABCDEFGH"],
        *[
            (899, price, 1, symbol)
            for symbol, price in zip("EDCBAFGH", [150] * 5 + [200, 75, 100])
        ],
        (900, 999, 1, "H"),
    ),
)
register_example(
    "price_ema",
    [
        ("AAA", timestamp_at(0), 100, 100, 100),
        ("AAA", timestamp_at(DAY), 451, 154, 126),
    ],
    trades=trades((0, 7), (1, 100), (60, 0), (DAY, 451)),
)
register_example(
    "running_vwap",
    [
        *[
            (1, "AAA", 1, 10, "at"),
            (2, "AAA", 4, 17.5, "above"),
            (3, "AAA", 5, 15, "below"),
        ],
        *[(4, "AAA", 0, None, None), (5, "AAA", 2, 3, "at")],
    ],
    trades=trades((0, 10, 1), (0, 20, 3), (1, 5, 1), (2, 1, -5), (DAY, 3, 2)),
)
register_example(
    "time_weighted_price",
    [("AAA", TUESDAY, 4, 40_000_000, 17.5), ("AAA", WEDNESDAY, 1, 0, None)],
    trades=trades((0, 999), (0, 10), (10, 20), (40, 999), (DAY, 5)),
)
register_example(
    "max_drawdown",
    [("AAA", TUESDAY, 0.25, 1, 8, 3, 6), ("AAA", WEDNESDAY, 0, 7, 1, 7, 1)],
    trades=trades((0, 8), (1, 8), (2, 6), (3, 16), (4, 12), (5, 0), (DAY, 1), (DAY, 2)),
)
register_example(
    "volume_at_price",
    [("AAA", TUESDAY, 1, 3, 2, 0.5, True), ("AAA", TUESDAY, 1.01, 3, 1, 1, False)],
    trades=trades((0, 1, 1), (0, 1.0099, 2), (0, 1.01, 3), (0, 2, 0), (0, 0, 5)),
)
register_example(
    "largest_trades",
    [("AAA", TUESDAY, 1, 11, 5, 2, 10, 0.5)]
    + [
        ("AAA", TUESDAY, trade_id + 1, trade_id, 1, 1, 1, 0.05)
        for trade_id in range(1, 10)
    ],
    trades=trades(*[(0, 1, 1)] * 10, (1, 5, 2), (2, -9, -9)),
)
register_example(
    "order_flow_imbalance",
    [
        ("AAA", timestamp_at(0), 4, 0, 3, 1),
        ("AAA", timestamp_at(60), 8, 24, 0, -0.5),
        ("AAA", timestamp_at(DAY), 0, 0, 1, None),
    ],
    trades=trades(
        (0, 5, 1), (1, 5, 2), (2, 6, 4), (3, 9, 0), (60, 6, 8), (61, 5, 24), (DAY, 9, 1)
    ),
)

# A and B overlap in 2 of 8 minutes and B and C in 2 of 5. C and D overlap in 2 of 9, which is
# below the similarity threshold.
MINUTES = {
    "A": [0, 1, 2, 3, 4, 5],
    "B": [4, 5, 6, 7],
    "C": [6, 7, 8],
    "D": [7, 8, *range(20, 26)],
}
register_example(
    "co_alert_groups",
    [
        ("A", 6, 1, "A", 3),
        ("B", 4, 2, "A", 3),
        ("C", 3, 1, "A", 3),
        ("D", 8, 0, "D", 1),
        ("E", 1, 0, "E", 1),
    ],
    alerts=alerts(
        *[
            (60 * minute, symbol)
            for symbol, minutes in MINUTES.items()
            for minute in minutes
        ],
        *[(0, "E"), (1, "E"), (60, "E", VOLUME)],
    ),
)
# Prices move by factors of 2, 4 and 8, so B matches the market return. D is missing one interval.
register_example(
    "market_beta",
    [("A", 20, 0.5, 1), ("B", 20, 1, 1), ("C", 20, 1.5, 1)],
    trades=trades(
        *[
            (300 * n, factor ** (n % 2), 1, symbol)
            for symbol, factor in zip("ABCD", [2, 4, 8, 4])
            for n in range(21 - (symbol == "D"))
        ]
    ),
)
# The training set has price moves of 1% to 100%. The test set, 70 days later, has 99% and 100%.
register_example(
    "learn_alert_thresholds",
    [("A", 100, 2, 99, 1, 2), ("B", 0, 1, 2, 0, 1)],
    trades=trades(
        *[
            (100 * n + step, 100 + n * step, 1, "A")
            for n in range(1, 101)
            for step in (0, 1)
        ],
        *[(70 * DAY + n, price, 1, "A") for n, price in enumerate([100, 199, 200])],
        *[(70 * DAY + n, price, 1, "B") for n, price in enumerate([100, 102])],
    ),
)


def normalize_rows(rows):
    def normalize_value(value):
        return (
            round(float(value), 9) + 0.0
            if isinstance(value, (int, float, Decimal))
            else value
        )

    return sorted((tuple(map(normalize_value, row)) for row in rows), key=repr)


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Run the examples concurrently, since one small query leaves most cores idle."""

    def run_example(name, data_dir):
        for table, rows in EXAMPLES[name][0].items():
            write_input_file(data_dir, table, rows[::-1])
        return collect_rows(discover_queries()[name](spark, str(data_dir)))

    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(run_example, name, tmp_path_factory.mktemp(name))
            for name in EXAMPLES
        }


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_returns_expected_rows(results, name):
    assert normalize_rows(results[name].result()) == normalize_rows(EXAMPLES[name][1])
