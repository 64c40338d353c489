"""Command-line interface with one subcommand per job."""

import argparse
import hashlib
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import datetime
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, SparkSession

from tickloom.jobs import chain, compaction, loading
from tickloom.jobs.incremental import (
    MinuteBarTable,
    SymbolSummaryTable,
    filter_completed_loads,
)
from tickloom.jobs.restating import Restatement
from tickloom.jobs.serving import Serving
from tickloom.jobs.syncing import FolderDatabase, JdbcDatabase, sync_tables
from tickloom.operators.alert_rules import DEFAULT_RULES, AlertRules
from tickloom.operators.ingest import trade_tape
from tickloom.operators.summaries import run_sql
from tickloom.queries.catalog import discover_queries
from tickloom.session import build_session
from tickloom.sources.datasets import read_table, stream_table
from tickloom.sources.files import Folder
from tickloom.sources.jdbc import read_jdbc_table
from tickloom.sources.loads import Load
from tickloom.sources.topics import PARTITIONS, FolderTopic, KafkaTopic, Topic
from tickloom.sources.warehouse import Warehouse
from tickloom.streaming import consumers, live_tables
from tickloom.streaming.enrichment import AlertFollowups, MovesFromClose
from tickloom.streaming.producer import PRODUCER, resend_trades, start_producer
from tickloom.streaming.runner import finish, start_sink
from tickloom.streaming.silences import QuietSymbols

LIVE_TABLES = {
    "symbol-summaries": live_tables.SymbolSummaries,
    "minute-volume": live_tables.MinuteVolume,
    "minute-bars": live_tables.MinuteBars,
    "sliding-vwap": live_tables.SlidingVwap,
    "busiest-symbols": live_tables.BusiestSymbols,
    "quiet-symbols": QuietSymbols,
}

ARGUMENTS = {
    "name": {
        "choices": sorted(discover_queries()),
        "metavar": "NAME",
        "help": "a name from `list`",
    },
    "text": {"help": "SQL over the names trades and alerts"},
    "tables": {"choices": sorted(LIVE_TABLES), "nargs": "+"},
    "--data": {"required": True, "help": "folder that holds the input tables"},
    "--source": {"required": True, "help": "a data folder, or a jdbc: address"},
    "--url": {
        "required": True,
        "help": "a jdbc: address, or a folder that stands in for one",
    },
    "--load": {
        "required": True,
        "help": "name of this load; one that is known is skipped",
    },
    "--warehouse": {
        "required": True,
        "help": "folder of the kept tables and checkpoints",
    },
    "--topic": {
        "required": True,
        "help": "a folder, or kafka://host:port/name?option=value",
    },
    "--every": {
        "help": 'keep running at this interval, e.g. "5 seconds"; else catch up and end'
    },
    "--out": {
        "help": "write the result to this new Parquet folder instead of showing it"
    },
    "--as-of": {"type": datetime.fromisoformat, "help": "the time to take as now"},
    "--since": {
        "type": datetime.fromisoformat,
        "help": "leave out what is older than this",
    },
    "--until": {
        "type": datetime.fromisoformat,
        "help": "leave out this time and what is later",
    },
    "--only": {
        "choices": consumers.CONSUMERS,
        "nargs": "+",
        "default": consumers.CONSUMERS,
    },
    "--live-start": {"choices": ["earliest", "latest"], "default": "latest"},
    "--consumer": {
        "default": "c1",
        "help": "name shown on each line; it has its own position",
    },
    "--window-seconds": {"type": int, "default": DEFAULT_RULES.window_seconds},
    "--price-pct": {"type": float, "default": DEFAULT_RULES.price_pct},
    "--volume-multiple": {"type": float, "default": DEFAULT_RULES.volume_multiple},
}
ALERT_RULE_ARGUMENTS = ("--window-seconds", "--price-pct", "--volume-multiple")

COMMANDS: dict[str, tuple[Callable[[SparkSession, Namespace], None], Sequence[str]]] = (
    {}
)


def command(name: str, *arguments: str) -> Callable:
    """Register a subcommand and its arguments."""

    def register(handler: Callable) -> Callable:
        COMMANDS[name] = handler, arguments
        return handler

    return register


@command("query", "name", "--data", "--out")
def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a built-in query on a data directory."""
    _output_result(discover_queries()[args.name](spark, args.data), args)


@command("sql", "text", "--warehouse", "--out")
def _sql(spark: SparkSession, args: Namespace) -> None:
    """Run SQL on the warehouse's trades and alerts."""
    warehouse = Warehouse(spark, args.warehouse)
    _output_result(
        run_sql(warehouse.trades.read(), warehouse.alerts.read(), args.text), args
    )


@command("produce", "--data", "--topic", "--warehouse", "--every")
def _produce(spark: SparkSession, args: Namespace) -> None:
    """Publish ticks for watchlist symbols from incoming feed frames to the topic."""
    frames = stream_table(spark, args.data, "feed_frames")
    watchlist = read_table(spark, args.data, "subscriptions")
    checkpoint = Warehouse(spark, args.warehouse).checkpoint(PRODUCER)
    finish(
        start_producer(
            frames, watchlist, _build_topic(spark, args), checkpoint, args.every
        )
    )


@command(
    "consume",
    "--topic",
    "--warehouse",
    "--only",
    "--live-start",
    "--every",
    *ALERT_RULE_ARGUMENTS,
)
def _consume(spark: SparkSession, args: Namespace) -> None:
    """Run the table writer, alerting and relay consumers."""
    topic = _build_topic(spark, args)
    warehouse = Warehouse(spark, args.warehouse)
    queries = consumers.start_consumers(
        topic,
        warehouse,
        args.only,
        _build_alert_rules(args),
        args.live_start,
        args.every,
    )
    finish(*queries.values())


@command("take-over", "--data", "--topic", "--warehouse", "--every")
def _take_over(spark: SparkSession, args: Namespace) -> None:
    """Start the table writer from the previous consumer's committed offsets."""
    commits = read_table(spark, args.data, "group_commits")
    starting_offsets = consumers.committed_start(commits, consumers.TABLE_WRITER)
    warehouse = Warehouse(spark, args.warehouse)
    finish(
        consumers.start_table_writer(
            _build_topic(spark, args), warehouse, starting_offsets, args.every
        )
    )


@command("live", "tables", "--topic", "--warehouse", "--every")
def _live(spark: SparkSession, args: Namespace) -> None:
    """Stream updates to the selected live tables, each under live/NAME in the warehouse."""
    warehouse = Warehouse(spark, args.warehouse)
    tables = [
        LIVE_TABLES[name](spark, warehouse.path(f"live/{name}")) for name in args.tables
    ]
    finish(*[table.start(_build_topic(spark, args), args.every) for table in tables])


@command("moves", "--topic", "--warehouse", "--every")
def _moves(spark: SparkSession, args: Namespace) -> None:
    """Write live trades with large moves from the stored close to live/moves in the warehouse."""
    warehouse = Warehouse(spark, args.warehouse)
    moves = MovesFromClose(spark, warehouse.path("live/moves"))
    finish(moves.start(_build_topic(spark, args), warehouse.trades.read(), args.every))


@command("followups", "--data", "--warehouse", "--every")
def _followups(spark: SparkSession, args: Namespace) -> None:
    """Write the trading activity after each incoming alert to live/followups in the warehouse."""
    followups = AlertFollowups(
        spark, Warehouse(spark, args.warehouse).path("live/followups")
    )
    alerts, trades = (
        stream_table(spark, args.data, name) for name in ("alerts", "trades")
    )
    finish(followups.start(alerts, trades, args.every))


@command("tape", "--topic", "--warehouse", "--consumer", "--every")
def _tape(spark: SparkSession, args: Namespace) -> None:
    """Write topic messages as human-readable lines to tape/CONSUMER in the warehouse."""
    warehouse = Warehouse(spark, args.warehouse)
    name = f"tape/{args.consumer}"
    checkpoint = warehouse.checkpoint(name)
    tape = trade_tape(_build_topic(spark, args).stream(checkpoint), args.consumer)
    lines = tape.select("line").dropna()
    finish(
        start_sink(
            lines, checkpoint, args.every, format="text", path=warehouse.path(name)
        )
    )


@command("chain", "--data", "--warehouse", *ALERT_RULE_ARGUMENTS)
def _chain(spark: SparkSession, args: Namespace) -> None:
    """Process new feed frames end to end: publish to the topic, store trades and raise alerts."""
    frames = stream_table(spark, args.data, "feed_frames")
    watchlist = read_table(spark, args.data, "subscriptions")
    chain.run_chain(
        frames, watchlist, Warehouse(spark, args.warehouse), _build_alert_rules(args)
    )


@command("import", "--source", "--warehouse", "--load")
def _import(spark: SparkSession, args: Namespace) -> None:
    """Append historical trades and alerts from files or a database."""
    reader = read_jdbc_table if args.source.startswith("jdbc:") else read_table
    trades, alerts = (reader(spark, args.source, name) for name in ("trades", "alerts"))
    loading.import_history(
        Warehouse(spark, args.warehouse), trades, alerts, Load(args.load)
    )


@command("copy-to-database", "--warehouse", "--url")
def _copy_to_database(spark: SparkSession, args: Namespace) -> None:
    """Incrementally sync trades and alerts to a database."""
    warehouse = Warehouse(spark, args.warehouse)
    target = (JdbcDatabase if args.url.startswith("jdbc:") else FolderDatabase)(
        spark, args.url
    )
    checkpoint = warehouse.checkpoint(
        f"sync-{hashlib.sha256(args.url.encode()).hexdigest()[:16]}"
    )
    tables = {"trades": warehouse.trades, "alerts": warehouse.alerts}
    sync_tables(tables, target, Folder(spark, checkpoint))


@command("resend", "--warehouse", "--topic", "--load")
def _resend(spark: SparkSession, args: Namespace) -> None:
    """Republish stored trades to a topic, preserving per-symbol order."""
    trades = Warehouse(spark, args.warehouse).trades.read()
    resend_trades(trades, _build_topic(spark, args), Load(args.load))


@command("restate", "--warehouse", *ALERT_RULE_ARGUMENTS)
def _restate(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the history without duplicates or bad prints, under restated/ in the warehouse."""
    warehouse = Warehouse(spark, args.warehouse)
    Restatement(spark, warehouse.path("restated")).rebuild(
        warehouse.trades.read(), _build_alert_rules(args)
    )


@command("backfill", "--data", "--warehouse")
def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill missing trades from raw feed frames."""
    frames = read_table(spark, args.data, "feed_frames")
    loading.backfill_from_frames(Warehouse(spark, args.warehouse), frames)


@command("replay", "--warehouse", "--since", "--until", *ALERT_RULE_ARGUMENTS)
def _replay(spark: SparkSession, args: Namespace) -> None:
    """Apply the alert rules to stored trades and append the resulting alerts."""
    warehouse = Warehouse(spark, args.warehouse)
    loading.replay_alerts(
        warehouse,
        warehouse.trades.read(),
        _build_alert_rules(args),
        args.since,
        args.until,
    )


@command("merge-days", "--warehouse", "--as-of")
def _merge_days(spark: SparkSession, args: Namespace) -> None:
    """Merge completed daily trade loads into the symbol summary and minute bar tables."""
    warehouse = Warehouse(spark, args.warehouse)
    trades = filter_completed_loads(warehouse.trades.read(), args.as_of)
    SymbolSummaryTable(spark, warehouse.path("symbol_summary")).merge(trades)
    MinuteBarTable(spark, warehouse.path("minute_bars")).merge(trades)


@command("publish", "--warehouse", "--as-of")
def _publish(spark: SparkSession, args: Namespace) -> None:
    """Incrementally refresh the dashboard panels and the API's JSON export."""
    warehouse = Warehouse(spark, args.warehouse)
    Serving(spark, args.warehouse).refresh(
        warehouse.trades, warehouse.alerts, args.as_of
    )


@command("compact", "--warehouse")
def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact the warehouse tables and print the obsolete directories."""
    warehouse = Warehouse(spark, args.warehouse)
    warehouse.create_tables()
    for table in (warehouse.trades, warehouse.alerts, warehouse.quarantine):
        for part in compaction.compact(table):
            print(table.path_of(part))


def main(argv: Sequence[str] | None = None) -> None:
    """Parse command-line arguments and run the selected subcommand."""
    parser = argparse.ArgumentParser(prog="tickloom")
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the ready-made queries.")
    for name, (handler, arguments) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for argument in arguments:
            subparser.add_argument(argument, **ARGUMENTS[argument])
    args = parser.parse_args(argv)

    if args.command == "list":
        print(
            "\n".join(
                f"{name:<28}{query.__doc__}"
                for name, query in discover_queries().items()
            )
        )
    else:
        handler, _ = COMMANDS[args.command]
        handler(build_session(), args)


def _build_topic(spark: SparkSession, args: Namespace) -> Topic:
    url = urlsplit(args.topic)
    if url.scheme != "kafka":
        topic = FolderTopic(spark, args.topic)
        return topic.create() if args.command == "produce" else topic
    options = dict(parse_qsl(url.query))
    num_partitions = int(options.pop("partitions", PARTITIONS))
    return KafkaTopic(spark, url.netloc, url.path.strip("/"), num_partitions, **options)


def _build_alert_rules(args: Namespace) -> AlertRules:
    return AlertRules(args.window_seconds, args.price_pct, args.volume_multiple)


def _output_result(df: DataFrame, args: Namespace) -> None:
    if args.out:
        df.write.parquet(args.out)
    else:
        df.show(50, truncate=False)
