"""End-to-end CLI tests, from raw feed frames to published results."""

from datetime import date, timedelta
from pathlib import Path

from tests.builders import (
    make_alert,
    timestamp_at,
    make_trade_frame,
    write_input_file,
    make_message,
    make_trade,
)
from tests.compare import collect_rows
from tickloom.cli import main
from tickloom.jobs.incremental import SymbolSummaryTable
from tickloom.jobs.publishing import Dashboard
from tickloom.queries.catalog import discover_queries
from tickloom.streaming.live_tables import MinuteBars


def test_daily_workflow_runs_end_to_end(spark, tmp_path, capsys):
    write_input_file(
        tmp_path,
        "feed_frames",
        [make_trade_frame(1, 0, ("AAA", 100, 1), ("AAA", 101, 1), ("BBB", 5, 1))],
    )
    write_input_file(tmp_path, "subscriptions", [("AAA", timestamp_at(0))])
    write_input_file(tmp_path, "trades", [make_trade(1, -600, symbol="OLD")])
    write_input_file(tmp_path, "alerts", [make_alert(1, -600, "OLD")])
    warehouse_dir = tmp_path / "warehouse"
    data_arg = f"--data={tmp_path}"
    topic_arg = f"--topic={tmp_path}/topic"
    warehouse_arg = f"--warehouse={warehouse_dir}"

    main(["import", f"--source={tmp_path}", "--load=history", warehouse_arg])
    main(["produce", data_arg, topic_arg, warehouse_arg])
    main(
        ["consume", topic_arg, warehouse_arg, "--live-start=earliest", "--price-pct=1"]
    )
    main(["live", "minute-bars", topic_arg, warehouse_arg])
    main(["tape", topic_arg, warehouse_arg])
    main(["backfill", data_arg, warehouse_arg])
    main(["compact", warehouse_arg])
    main(["merge-days", warehouse_arg, f"--as-of={date.today() + timedelta(days=2)}"])
    main(["publish", warehouse_arg])
    main(["sql", "SELECT symbol, message FROM alerts", warehouse_arg])

    assert "AAA price UP 1.00% in 60s" in capsys.readouterr().out
    summary = SymbolSummaryTable(spark, warehouse_dir / "symbol_summary").read()
    assert dict(collect_rows(summary.select("symbol", "trade_count"))) == {
        "AAA": 2,
        "BBB": 1,
        "OLD": 1,
    }
    assert (
        Dashboard(spark, warehouse_dir / "dashboard")
        .read()
        .filter("panel = 'recent_alerts'")
        .count()
        == 2
    )
    assert (
        MinuteBars(spark, warehouse_dir / "live/minute-bars").read().first().close
        == 101
    )
    assert spark.read.text(str(warehouse_dir / "tape/c1")).count() == 2


def test_every_query_is_documented():
    query_docs = (Path(__file__).parents[1] / "docs/queries.md").read_text()
    assert [name for name in discover_queries() if f"`{name}`" not in query_docs] == []


def test_queries_can_be_listed_and_run(spark, tmp_path, capsys):
    main(["list"])
    assert "latest_prices" in capsys.readouterr().out
    write_input_file(tmp_path, "trades", [make_trade(1, 0)])
    main(["query", "latest_prices", f"--data={tmp_path}", f"--out={tmp_path}/result"])
    assert collect_rows(spark.read.parquet(f"{tmp_path}/result")) == [
        ("AAA", 100, 10, timestamp_at(0))
    ]
