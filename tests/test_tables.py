"""Check that table loads are idempotent, writes are atomic and rewrites preserve rows."""

import json
from datetime import date
from pathlib import Path

import pytest

from tests.builders import timestamp_at, table, make_trade
from tests.compare import collect_rows
from tickloom.jobs.incremental import (
    MinuteBarTable,
    SymbolSummaryTable,
    filter_completed_loads,
)
from tickloom.jobs.publishing import ApiExport, Dashboard
from tickloom.jobs.restating import Restatement
from tickloom.sources import snapshots
from tickloom.sources.files import Folder
from tickloom.sources.loads import Load
from tickloom.sources.snapshots import RETAIN_SECONDS, SnapshotTable, VersionLog

DAY = 86_400


def test_opening_table_does_not_list_version_history(spark, tmp_path, monkeypatch):
    writer = VersionLog(Folder(spark, tmp_path))
    listed = []
    list_names = Folder.names
    for batch_id in range(30):
        writer.add(lambda *_: {}, Load("stream", batch_id))
    monkeypatch.setattr(
        Folder,
        "names",
        lambda *args: listed.extend(list_names(*args)) or list_names(*args),
    )
    assert VersionLog(Folder(spark, tmp_path)).current()["loads"] == {"stream": 29}
    assert len(listed) == 1


def test_merge_applies_late_trades_and_is_idempotent(spark, tmp_path):
    first_load = [make_trade(2, 10, 100)]
    second_load = [make_trade(3, DAY, 200)]
    late_load = [make_trade(1, 5, 90, stored=3 * DAY)]
    for rows in (first_load + second_load, second_load + late_load, first_load):
        for table_cls in (MinuteBarTable, SymbolSummaryTable):
            table_cls(spark, tmp_path / table_cls.__name__).merge(
                table(spark, "trades", rows)
            )
    bars = MinuteBarTable(spark, tmp_path / "MinuteBarTable").read()
    assert sorted(collect_rows(bars)) == [
        ("AAA", timestamp_at(0), 90, 100, 90, 100, 20, 2, 2, date(2024, 1, 5)),
        ("AAA", timestamp_at(DAY), 200, 200, 200, 200, 10, 1, 1, date(2024, 1, 3)),
    ]
    assert len(list(tmp_path.glob("MinuteBarTable/*/part=2024-01-03"))) == 1
    summary = SymbolSummaryTable(spark, tmp_path / "SymbolSummaryTable").read()
    assert collect_rows(summary) == [
        ("AAA", 3, 30, 3_900, 130.0, 90, 200, 200, timestamp_at(DAY), 3)
    ]


def test_incomplete_daily_load_is_excluded(spark):
    trades = table(spark, "trades", [make_trade(1, 0), make_trade(2, 0, stored=DAY)])
    assert collect_rows(
        filter_completed_loads(trades, timestamp_at(DAY + 60)).select("id")
    ) == [(1,)]


def test_writer_expires_only_its_own_versions_after_retention_period(
    spark, tmp_path, monkeypatch
):
    SnapshotTable(spark, tmp_path).replace(spark.range(1))
    writer = SnapshotTable(spark, tmp_path)
    real_monotonic = snapshots.monotonic
    writer.replace(spark.range(2))
    snapshot_df = writer.read()
    for row_count in range(3, 23):
        writer.replace(spark.range(row_count, numPartitions=1))
    assert snapshot_df.count() == 2

    monkeypatch.setattr(
        snapshots, "monotonic", lambda: real_monotonic() + RETAIN_SECONDS
    )
    writer.replace(spark.range(23))
    assert [int(path.name[-2:]) for path in sorted(tmp_path.glob("version-*"))] == [
        1,
        22,
        23,
    ]
    assert writer.read().count() == 23


def test_refresh_overwrites_previous_output(spark, tmp_path):
    dashboard = Dashboard(spark, tmp_path / "panels")
    export = ApiExport(spark, tmp_path / "api")
    for symbols in ("X", "BA"):
        rows = [
            make_trade(n, 0.000_001, 1.5, 0, symbol) for n, symbol in enumerate(symbols)
        ]
        dashboard.refresh(
            table(spark, "trades", rows), table(spark, "alerts", []), timestamp_at(0)
        )
        export.refresh(table(spark, "trades", rows), timestamp_at(0))
    assert {row.symbol for row in dashboard.read().collect()} == {"A", "B"}

    def read_records(endpoint):
        files = sorted(Path(export.path(endpoint)).glob("part-*"))
        return [
            json.loads(line) for file in files for line in file.read_text().splitlines()
        ]

    assert read_records("vwap_by_symbol") == [
        {"symbol": symbol, "vwap": None, "total_volume": 0, "trade_count": 1}
        for symbol in "AB"
    ]
    assert read_records("latest_prices")[0] == {
        "symbol": "A",
        "price": 1.5,
        "volume": 0,
        "ingested_at": "2024-01-02T15:00:00.000001+00:00",
    }


def test_restatement_retracts_alerts_caused_by_quarantined_trades(spark, tmp_path):
    rows = [make_trade(n, n, 1_000 if n == 0 else 100) for n in range(5)]
    rows += [
        make_trade(5, 5, 103),
        make_trade(6, 5, 103, stored=60),
        make_trade(7, 0, 0, symbol="ZERO"),
    ]
    restatement = Restatement(spark, tmp_path)
    restatement.rebuild(table(spark, "trades", rows))
    quarantined = collect_rows(restatement.read("quarantine").select("id", "reason"))
    assert sorted(quarantined) == [(0, "outlier"), (6, "replayed"), (7, "not_positive")]
    assert sorted(collect_rows(restatement.report())) == [
        ("AAA", 5, 1, 1, 100.6, 100, 103, 1, 5, 0, 1),
        ("ZERO", 0, 0, 1, None, None, None, 0, 0, 0, 0),
    ]
