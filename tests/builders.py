"""Builders for small input tables. Symbols, prices, headlines and malformed text are synthetic."""

import json
import os
import random
from datetime import datetime, timedelta
from decimal import Decimal
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickloom.schemas import INPUT_TABLES

START = datetime(2024, 1, 2, 15)

EDGE_CASE_SYMBOLS = ["", "aaa", "AAA ", 'Q"\\(.', "ÅÖ", "\U0001d538" * 10, "ﬁ"]


def timestamp_at(seconds):
    """Return the naive UTC timestamp ``seconds`` after ``START``."""
    return START + timedelta(seconds=seconds)


def make_trade(trade_id, seconds, price=100, volume=10, symbol="AAA", stored=None):
    stored_at = timestamp_at(seconds if stored is None else stored)
    return (
        trade_id,
        symbol,
        Decimal(str(price)),
        volume,
        None,
        timestamp_at(seconds),
        stored_at,
    )


def make_alert(
    alert_id, seconds, symbol="AAA", alert_type="price_spike", message="", price=100
):
    return alert_id, symbol, alert_type, message, Decimal(price), timestamp_at(seconds)


def make_message_body(seconds=0, price=100, volume=10, symbol="AAA", **overrides):
    """Build the JSON payload of a trade message."""
    fields = {"symbol": symbol, "price": price, "volume": volume, "timestamp": 1}
    return json.dumps(
        fields
        | {"ingested_at": f"{timestamp_at(seconds).isoformat()}+00:00"}
        | overrides
    )


def make_message(offset, value, partition=0, key=None, seconds=0):
    return (
        offset,
        partition,
        key,
        value.encode() if isinstance(value, str) else value,
        timestamp_at(seconds),
    )


def make_trade_frame(frame_id, seconds, *ticks):
    """Build a trade frame row from (symbol, price, volume) ticks."""
    data = [
        {"s": symbol, "p": price, "v": volume, "t": None}
        for symbol, price, volume in ticks
    ]
    return frame_id, timestamp_at(seconds), json.dumps({"type": "trade", "data": data})


def make_arrow_table(name, rows):
    schema = to_arrow_schema(StructType.fromDDL(INPUT_TABLES[name]))
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def table(spark, name, rows):
    return spark.createDataFrame(make_arrow_table(name, rows))


def write_input_file(data_dir, name, rows):
    """Append a Parquet file with a later mtime than existing files and return the table path."""
    table_dir = Path(data_dir, f"{name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    file_index = len(list(table_dir.iterdir()))
    temp_path = table_dir / f".{file_index}"
    pq.write_table(make_arrow_table(name, rows), temp_path)
    os.utime(temp_path, (START.timestamp() + file_index,) * 2)
    temp_path.rename(table_dir / f"{file_index}.parquet")
    return str(table_dir)


def make_edge_case_tables(seed=0):
    """Generate rows for every input table, with many ties, boundary values, nulls and extremes."""
    rng = random.Random(seed)
    symbols = ["AAA"] * 9 + ["BBB", "CCC", "DDD"] * 3 + EDGE_CASE_SYMBOLS
    # Market opens and closes before and after a DST transition, two midnights and a Saturday.
    anchors = [(8, 14, 30), (8, 21, 0), (9, 0, 0), (9, 15, 0), (11, 13, 30), (12, 0, 0)]
    anchors += [(12, 19, 25), (12, 20, 0), (13, 19, 25)]

    def sample_timestamp():
        if rng.random() < 0.3:
            return datetime(2024, 3, 11, 14) + timedelta(minutes=rng.randrange(150))
        jitter = timedelta(
            seconds=15 * rng.randint(-8, 24), microseconds=rng.choice([0, 0, 0, 1, -1])
        )
        return datetime(2024, 3, *rng.choice(anchors)) + jitter

    def sample_price():
        typical = [
            "100",
            "102",
            "98",
            "101.995",
            "100.125",
            "105",
            f"{rng.uniform(99, 101):.4f}",
        ]
        return Decimal(
            rng.choice(typical * 6 + ["0", "-5", "0.0001", "99999999.9999", "110"])
        )

    def sample_volume():
        return rng.choice(
            [10, 11] * 20 + [50, 51, 63, 999, 0, 0, -10, 2**31 - 1, -(2**31)]
        )

    def maybe_corrupt(value):
        bad_values = [
            None,
            "n/a",
            True,
            [1],
            2.5,
            -2.5,
            1.00005,
            1e8,
            3e9,
            99999999.99995,
        ]
        return rng.choice(bad_values) if rng.random() < 0.06 else value

    ids = rng.sample(range(-3_000, 3_000), 2_000)
    trades = []
    for row_id in ids[:1_500]:
        event_time = sample_timestamp()
        row = [
            rng.choice(symbols),
            sample_price(),
            sample_volume(),
            rng.choice([None, -1, 5, 2**62 + 1]),
            event_time,
        ]
        if trades and rng.random() < 0.1:
            row = rng.choice(trades[:20])[1:6]
        trades.append(
            (row_id, *row, row[4] + timedelta(hours=rng.choice([0, 0, 0, 1, 30, -30])))
        )
    trades.append(make_trade(2**62 + 5, 0, volume=0, symbol="ZERO"))

    alert_templates = [
        "{} price UP 2.00% in 60s ($-100.00 -> $102)",
        "{} price up 2.00% in 60s ($100.00 -> $102.00)",
        "{} volume spike: 51 (5.1x the 60s average of 10)",
        "{} volume spike: 51 (5.1x the 60s average of 10)\n",
        "X{} volume spike: 51 (5.1x the 60s average of 10)",
        "",
    ]
    alerts = []
    for row_id in ids[1_400:]:
        symbol, alert_type = rng.choice(symbols), rng.choice(
            ["price_spike"] * 4 + ["volume_spike", "x"]
        )
        text = rng.choice(alert_templates).format(symbol)
        alerts.append(
            (row_id, symbol, alert_type, text, sample_price(), sample_timestamp())
        )

    def sample_tick():
        _, symbol, price, volume, vendor_time, event_time, _ = rng.choice(trades)
        symbol = rng.choice([symbol] * 30 + [None, 7, "ELEVENCHARS"])
        return (
            symbol,
            maybe_corrupt(float(price)),
            maybe_corrupt(volume),
            maybe_corrupt(vendor_time),
        ), event_time

    messages, offsets = [], count(2**40, 3)
    sorted_ticks = sorted((sample_tick() for _ in range(900)), key=lambda tick: tick[1])
    for values, event_time in sorted_ticks:
        ingested_at = event_time - timedelta(
            seconds=rng.choice([0] * 12 + [70, 400, 90_000])
        )
        ingested_at_str = ingested_at.isoformat() + rng.choice(
            ["Z", "+00:00", ""] * 20 + ["+00:30", "?"]
        )
        field_names = ["symbol", "price", "volume", "timestamp", "ingested_at"]
        text = json.dumps(dict(zip(field_names, [*values, ingested_at_str]))).encode()
        value = rng.choice([text] * 60 + [None, b"", b"[]", text[:20], b"\xff" + text])
        partition, key = rng.choice([0] * 8 + [1, 7]), rng.choice([b"AAA", None])
        messages.append((next(offsets), partition, key, value, event_time))

    frames = []
    for row_id, (_, event_time) in enumerate(sorted_ticks[::3]):
        ticks = [dict(zip("spvt", sample_tick()[0])) for _ in range(rng.randrange(6))]
        data = ticks + rng.choice([[], [], ticks[:1], [None, 5, "x", {}]])
        text = json.dumps(
            {"type": rng.choice(["trade"] * 15 + ["Trade"]), "data": data}
        )
        payload = rng.choice(
            [text] * 30 + [None, text[:-1], '{"type":"trade","data":{}}', "7"]
        )
        frames.append((row_id * 2**50 - 5, event_time, payload))

    headlines = [None, "", "b", "B", "\U0001d538", "ﬁ"]
    epoch = datetime(1970, 1, 1)
    second = timedelta(seconds=1)
    news = [
        (
            rng.choice(symbols),
            (sample_timestamp() - epoch) // second - rng.choice([0, 1_800]),
            text,
        )
        for text in rng.choices(headlines, k=300)
    ]
    news += [
        ("AAA", time, "edge") for time in (None, 0, 2**63 - 1, 1709251200, 1711929600)
    ]

    consumer_groups = ["db-writer", "alerting", "live-relay", "debug-1"]
    commits = [
        (
            group,
            partition,
            rng.choice(messages)[0] + rng.randrange(2),
            timestamp_at(rng.randrange(2)),
        )
        for group in consumer_groups
        for partition in rng.choices([0, 0, 1, 9], k=5)
    ]
    subscriptions = [
        (symbol, sample_timestamp())
        for symbol in [*symbols[:11], *EDGE_CASE_SYMBOLS, None, "ELEVENCHARS"]
    ]
    return {
        "feed_frames": frames,
        "trade_messages": messages,
        "trades": trades,
        "alerts": alerts,
        "group_commits": commits,
        "company_news": news + news[:30],
        "subscriptions": subscriptions,
    }
