"""Check the values and row order of served summaries on a small set of trades."""

from datetime import UTC, datetime
from decimal import Decimal

import pytest

from tests.builders import START, make_alert, timestamp_at, table, make_trade
from tests.compare import collect_rows
from tickloom.operators import summaries

AS_OF = timestamp_at(1_800)


@pytest.fixture(scope="module")
def trades(spark):
    rows = [
        make_trade(1, 0, 100, 10),
        make_trade(2, 30, 102, 30),
        make_trade(3, 1_799, 101, 20),
        make_trade(4, 1_799, 99.5, 40),
        make_trade(5, 900, 50, 0, "BBB"),
        make_trade(6, 1_860, 10, 1, "CCC"),
        make_trade(7, 1_880, 20, 2, "CCC"),
    ]
    return table(spark, "trades", rows)


def test_latest_trade_breaks_ties_by_highest_id(trades):
    latest_df = summaries.latest_prices(trades).select("symbol", "volume")
    assert collect_rows(latest_df) == [("AAA", 40), ("BBB", 0), ("CCC", 2)]
    recent_df = summaries.recent_trades(trades, 3).select("row_no", "volume")
    assert collect_rows(recent_df) == [(1, 2), (2, 1), (3, 40)]


def test_vwap_is_null_only_for_zero_volume_symbols(trades):
    assert collect_rows(summaries.vwap_rounded(trades)) == [
        ("AAA", Decimal("100.6"), 100, 4),
        ("BBB", None, 0, 1),
        ("CCC", Decimal("16.6667"), 3, 2),
    ]


def test_vwap_avoids_double_rounding(spark):
    rows = [make_trade(1, 0, "1.0000", 500_001), make_trade(2, 0, "1.0001", 499_999)]
    assert summaries.vwap_rounded(table(spark, "trades", rows)).first().vwap == Decimal(
        "1.0000"
    )


def test_lookback_has_exclusive_lower_bound_and_no_upper_bound(trades):
    newest_first = [
        ("CCC", timestamp_at(1_860), 3, 2),
        ("AAA", timestamp_at(1_740), 60, 2),
        ("BBB", timestamp_at(900), 0, 1),
        ("AAA", timestamp_at(0), 30, 1),
    ]
    assert collect_rows(summaries.volume_per_minute(trades, AS_OF)) == newest_first
    assert collect_rows(summaries.volume_series(trades, AS_OF)) == [
        r[:3] for r in newest_first[::-1]
    ]


def test_lookback_defaults_to_current_time(spark):
    now = (datetime.now(UTC).replace(tzinfo=None) - START).total_seconds()
    recent_df = table(
        spark, "trades", [make_trade(1, now - 3_000), make_trade(2, now - 60)]
    )
    assert collect_rows(summaries.lookback(recent_df).select("id")) == [(2,)]
    assert summaries.lookback(recent_df, minutes=90).count() == 2


def test_run_sql_exposes_both_tables_and_binds_parameters(spark, trades):
    query = "SELECT count(*) FROM trades SEMI JOIN alerts USING (symbol) WHERE volume > :least"
    alerts = table(spark, "alerts", [make_alert(1, 0)])
    assert collect_rows(summaries.run_sql(trades, alerts, query, {"least": 10})) == [
        (3,)
    ]
