"""Test cases for batch and streaming alert rules and the alert cooldown."""

import random
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, spark_partition_id, timestamp_millis

from tests.builders import (
    make_alert,
    timestamp_at,
    write_input_file,
    make_message,
    table,
    make_trade,
)
from tests.compare import assert_matches_sql, collect_rows
from tickloom.operators.alert_rules import (
    AlertRules,
    detect_alerts,
    window_price_swings,
)
from tickloom.operators.cooldown import alert_cooldown
from tickloom.queries.alerts import ALERT_THRESHOLD_SWEEP_SQL, alert_threshold_sweep
from tickloom.queries.streams import alert_stream

PRICE_UP_3_PCT_MESSAGE = "price UP 3.00% in 60s ($100.00 -> $103.00)"


def make_price_ticks(*time_price_pairs):
    return [(seconds, price, 10) for seconds, price in time_price_pairs]


def make_volume_ticks(*volumes):
    return [(seconds, 100, volume) for seconds, volume in enumerate(volumes)]


# Maps each symbol to its (seconds, price, volume) trades and expected (trade index, message) alerts.
CASES = {
    "EXACT": (
        make_price_ticks((0, 100), (10, 102)),
        [(1, "price UP 2.00% in 60s ($100.00 -> $102.00)")],
    ),
    "BELOW": (make_price_ticks((0, 100), (10, 101.99)), []),
    "STAYS": (
        make_price_ticks((0, 100), (60, 98)),
        [(1, "price DOWN 2.00% in 60s ($100.00 -> $98.00)")],
    ),
    "LEAVES": (make_price_ticks((0, 100), (60.000001, 98)), []),
    "REPEATS": (
        make_price_ticks((0, 100), (1, 103), (2, 103)),
        [(1, PRICE_UP_3_PCT_MESSAGE), (2, PRICE_UP_3_PCT_MESSAGE)],
    ),
    "OLDEST": (make_price_ticks((0, 100), (1, 98.5), (2, 101.5)), []),
    "BINARY": (make_price_ticks((0, 10), (1, 10.2)), []),
    "MOVES ON": (make_price_ticks((0, 100), (30, 101.5), (70, 103)), []),
    "TIED": (
        make_price_ticks((0, 100), (0, 103), (0, 100)),
        [(1, PRICE_UP_3_PCT_MESSAGE)],
    ),
    "FROM ZERO": (make_price_ticks((0, 0), (1, 5)), []),
    "ABOVE": (
        make_volume_ticks(10, 10, 10, 10, 51),
        [(4, "volume spike: 51 (5.1x the 60s average of 10)")],
    ),
    "FIVEFOLD": (make_volume_ticks(10, 10, 10, 10, 50), []),
    "TOO FEW": (make_volume_ticks(10, 10, 10, 999), []),
    "UNCOUNTED": (make_volume_ticks(10, 0, None, 10, 10, 999), []),
    "ZERO MEAN": (make_volume_ticks(10, 0, 10, 10, 10, 45), []),
    "EVEN": (
        make_volume_ticks(10, 10, 11, 11, 63),
        [(4, "volume spike: 63 (6.0x the 60s average of 10)")],
    ),
    "NO VOLUME": (make_volume_ticks(10, 10, 10, 10, 10, None), []),
    "LIFTS": (
        make_volume_ticks(10, 10, 10, 10, 100, 100),
        [(4, "volume spike: 100 (10.0x the 60s average of 10)")],
    ),
    "EVICTED": ([*make_volume_ticks(10, 10, 10, 10), (61, 100, 99)], []),
    "LATER TIES": ([(0, 100, volume) for volume in (99, 10, 10, 10, 10)], []),
    "BOTH": (
        [*make_volume_ticks(10, 10, 10, 10), (4, 103, 60)],
        [
            (4, PRICE_UP_3_PCT_MESSAGE),
            (4, "volume spike: 60 (6.0x the 60s average of 10)"),
        ],
    ),
    "": (make_price_ticks((0, 100), (1, 200)), []),
}
STREAM_CASES = {
    "LATE": (
        make_price_ticks((0, 100), (70, 100), (5, 103), (130, 103)),
        [(2, PRICE_UP_3_PCT_MESSAGE), (3, PRICE_UP_3_PCT_MESSAGE)],
    ),
    "UNROUNDED": (make_price_ticks((0, 100), (1, 101.99999)), []),
    "FRACTIONS": (
        make_volume_ticks(0.25, 0.25, 0.25, 0.25, 1.5),
        [(4, "volume spike: 1.5 (6.0x the 60s average of 0)")],
    ),
    "TOO DEAR": (
        make_price_ticks((0, 100), (50, 1e8), (70, 100)),
        [(2, "price DOWN 100.00% in 60s ($100000000.00 -> $100.00)")],
    ),
    "GIANT GONE": (
        [(0, 100, 1e300), *[(59, 100, 1)] * 4, (61, 100, 6)],
        [(5, "volume spike: 6 (6.0x the 60s average of 1)")],
    ),
    "ELEVENCHARS": (make_price_ticks((0, 100), (1, 103)), []),
}


def expected_messages(cases):
    return sorted(
        (index, f"{symbol} {message}")
        for symbol, (_, alerts) in cases.items()
        for index, message in alerts
    )


def test_batch_rules_emit_expected_alerts(spark):
    rows = [
        make_trade(trade_index * 100 + case_index, seconds, price, volume, symbol)
        for case_index, (symbol, (trades, _)) in enumerate(CASES.items())
        for trade_index, (seconds, price, volume) in enumerate(trades)
    ]
    alerts = detect_alerts(table(spark, "trades", rows)).selectExpr(
        "trade_id div 100", "message"
    )
    assert sorted(collect_rows(alerts)) == expected_messages(CASES)


def test_window_and_thresholds_are_configurable(spark):
    rows = [make_trade(n, n * 25, 100, 10) for n in range(4)] + [
        make_trade(4, 100, 101, 21)
    ]
    alerts = detect_alerts(table(spark, "trades", rows), AlertRules(120, 1, 2))
    assert collect_rows(alerts.select("message")) == [
        ("AAA price UP 1.00% in 120s ($100.00 -> $101.00)",),
        ("AAA volume spike: 21 (2.1x the 120s average of 10)",),
    ]
    with pytest.raises(ValueError):
        AlertRules(window_seconds=0)


def test_threshold_sweep_does_not_materialize_bursty_trades(
    spark, tmp_path, any_slicing, scratch
):
    rng = random.Random(1)
    scratch_paths_before = set(scratch.iterdir())
    volumes = rng.choices([0, 10, 90, 900], [5, 40, 3, 1], k=500)
    symbols = rng.choices(["AAA", "BBB"], [20, 1], k=500)
    rows = [
        make_trade(
            n, rng.randrange(2_400, 3_600) / 2, rng.randrange(97, 104), volume, symbol
        )
        for n, (volume, symbol) in enumerate(zip(volumes, symbols))
    ]
    write_input_file(tmp_path, "trades", rows)
    sweep_df = alert_threshold_sweep(spark, str(tmp_path))
    assert_matches_sql(sweep_df, ALERT_THRESHOLD_SWEEP_SQL, tmp_path)
    assert set(scratch.iterdir()) == scratch_paths_before


def test_price_swings_avoid_floating_point_error_of_price_rule(spark):
    swings = window_price_swings(
        table(spark, "trades", [make_trade(1, 0, 10), make_trade(2, 1, 10.2)])
    )
    assert collect_rows(swings) == [
        (2, "AAA", Decimal("10.2"), 10, Decimal("10.2"), 2.0)
    ]


def test_price_swings_split_long_history_into_small_partitions(spark):
    session = spark.newSession()
    num_trades = 1_000_000
    num_symbols = 25
    session.conf.set("spark.sql.shuffle.partitions", 2)
    trades = session.range(num_trades).select(
        "id",
        (col("id") % num_symbols).cast("string").alias("symbol"),
        (col("id") % 2 + 10).cast("decimal(12,4)").alias("price"),
        timestamp_millis(col("id") * 10).alias("ingested_at"),
    )
    partition_counts_df = (
        window_price_swings(trades).groupBy(spark_partition_id()).count()
    )
    partition_sizes = [size for _, size in collect_rows(partition_counts_df)]
    assert (
        sum(partition_sizes) == num_trades - num_symbols
        and max(partition_sizes) < 300_000
    )


def test_cooldown_matches_sequential_reference(spark, any_slicing):
    rng = random.Random(0)
    times = [
        rng.choice([rng.randrange(0, 7_200, 20), rng.uniform(0, 7_200)])
        for _ in range(2_000)
    ]
    rows = [
        make_alert(n, time, *rng.choices("ABC", [30, 3, 1]))
        for n, time in enumerate(times)
    ]
    suppressed_counts, last_sent = {}, {}
    for alert_id, symbol, *_, time in sorted(rows, key=lambda row: (row[-1], row[0])):
        if symbol in last_sent and (time - last_sent[symbol][1]).total_seconds() < 60:
            suppressed_counts[last_sent[symbol][0]] += 1
        else:
            suppressed_counts[alert_id], last_sent[symbol] = 0, (alert_id, time)
    sent_alerts = alert_cooldown(table(spark, "alerts", rows))
    assert sorted(collect_rows(sent_alerts.select("id", "suppressed_count"))) == sorted(
        suppressed_counts.items()
    )
