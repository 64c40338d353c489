"""Check that streaming results are independent of micro-batch boundaries and failures."""

import json
import random

import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import timestamp_at, make_edge_case_tables, write_input_file, table
from tests.compare import assert_matches_sql
from tickloom.operators.ingest import decode_messages
from tickloom.queries import streams
from tickloom.sources.datasets import read_table
from tickloom.streaming import live_tables
from tickloom.streaming.silences import QuietSymbols

BATCHES = 3
LIVE_TABLES = {
    live_tables.SymbolSummaries: streams.LIVE_SYMBOL_SUMMARIES_SQL,
    live_tables.MinuteBars: streams.LIVE_MINUTE_BARS_SQL,
    live_tables.SlidingVwap: streams.LIVE_SLIDING_VWAP_SQL,
    QuietSymbols: streams.LIVE_QUIET_SYMBOLS_SQL,
}


class SimulatedCrash(Exception):
    """Raised to simulate an application crash."""


def retry_until_success(job):
    for _ in range(12):
        try:
            return job()
        except (SimulatedCrash, StreamingQueryException) as error:
            if "made-up crash" not in str(error):
                raise
    raise AssertionError("the job makes no progress")


def test_alert_stream_is_correct_after_cache_loss(spark, tmp_path, monkeypatch):
    """Disable caching so each pass recomputes its input, as it would after executor loss."""
    monkeypatch.setattr(type(spark.range(0)), "persist", lambda df: df)
    write_input_file(
        tmp_path, "trade_messages", make_edge_case_tables(seed=2)["trade_messages"]
    )
    alerts = streams.alert_stream(spark, str(tmp_path))
    assert_matches_sql(alerts, streams.ALERT_STREAM_SQL, tmp_path)
