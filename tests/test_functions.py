"""Tests for exact monetary arithmetic, time bucketing and market hours."""

import math
import random
from datetime import datetime
from decimal import ROUND_HALF_UP, localcontext

import pyarrow as pa
from pyspark.sql import functions as F

from tests.builders import table, make_trade
from tests.compare import collect_rows
from tickloom.functions.clock import (
    MINUTE,
    bucket_start,
    timestamp_literal,
    is_market_open,
    utc_date,
)
from tickloom.functions.money import rounded_average_price, total_notional


def make_doubles_df(spark, values):
    return spark.createDataFrame(pa.table({"x": pa.array(values, pa.float64())}))


def test_notional_and_rounded_average_are_exact_at_type_limits(spark):
    rng = random.Random(1)
    prices = [
        "99999999.9999",
        "-99999999.9999",
        "0.0001",
        "0.0002",
        "104.8575",
        "104.8576",
        "0",
    ]
    volumes = [2**31 - 1, -(2**31), 1, -1, 3]
    rows = [
        make_trade(
            n, 0, rng.choice(prices), rng.choice(volumes), f"S{rng.randrange(400)}"
        )
        for n in range(1_200)
    ]
    expected = {}
    with localcontext(prec=80, rounding=ROUND_HALF_UP):
        for symbol in {row[1] for row in rows}:
            symbol_rows = [row for row in rows if row[1] == symbol]
            notional, total_volume = sum(row[2] * row[3] for row in symbol_rows), sum(
                row[3] for row in symbol_rows
            )
            expected[symbol] = notional, (
                round(notional / total_volume, 4) if total_volume else None
            )
    vwap = rounded_average_price(total_notional(), F.sum("volume"))
    result_df = (
        table(spark, "trades", rows).groupBy("symbol").agg(total_notional(), vwap)
    )
    assert {row[0]: row[1:] for row in collect_rows(result_df)} == expected


def test_time_buckets_round_down_before_epoch(spark):
    timestamp = timestamp_literal(datetime(1969, 12, 31, 23, 59, 30))
    [(minute, day)] = collect_rows(
        spark.range(1).select(bucket_start(timestamp, MINUTE), utc_date(timestamp))
    )
    assert (minute, day) == (datetime(1969, 12, 31, 23, 59), minute.date())


def test_market_hours_follow_daylight_saving_and_skip_weekends(spark):
    expected = {
        datetime(2024, 3, 8, 14, 29, 59, 999_999): False,
        datetime(2024, 3, 8, 14, 30): True,
        datetime(2024, 3, 8, 20, 59, 59, 999_999): True,
        datetime(2024, 3, 8, 21): False,
        datetime(2024, 3, 9, 15): False,
        datetime(2024, 3, 11, 13, 30): True,
        datetime(2024, 3, 11, 20): False,
    }
    [actual] = collect_rows(
        spark.range(1).select(
            *[is_market_open(timestamp_literal(time)) for time in expected]
        )
    )
    assert list(actual) == list(expected.values())
