"""Restate the trade history without duplicate trades and bad prints, and report the impact."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from tickloom.functions.columns import union_by_name
from tickloom.functions.money import average_price
from tickloom.operators.alert_rules import DEFAULT_RULES, AlertRules, detect_alerts
from tickloom.operators.audits import bad_prints, find_replayed_trades
from tickloom.operators.summaries import aggregate_by_symbol
from tickloom.plans.scratch import materialize, release
from tickloom.session import configure
from tickloom.sources.files import Folder
from tickloom.sources.snapshots import VersionLog

REPLAYED = "replayed"
CHANGE_TYPES = ("withdrawn", "added", "reworded")


class Restatement:
    """The trades, quarantine, summaries, alerts and alert_changes tables under ``location``.

    Each run replaces all five tables atomically, so reruns are idempotent.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = configure(spark)
        self.versions = VersionLog(Folder(spark, location))

    def rebuild(self, trades: DataFrame, rules: AlertRules = DEFAULT_RULES) -> None:
        """Quarantine replayed trades, then any remaining bad prints, and rebuild derived tables."""

        def write_version(staging_dir: Folder, _: dict) -> dict:
            def write_and_reload(name: str, df: DataFrame) -> DataFrame:
                df.write.parquet((staging_dir / name).path)
                return self.spark.read.schema(df.schema).parquet(
                    (staging_dir / name).path
                )

            replayed_ids = materialize(find_replayed_trades(trades).select("id"))
            deduplicated = materialize(trades.join(replayed_ids, "id", "anti"))
            reasons = replayed_ids.withColumn("reason", lit(REPLAYED)).union(
                bad_prints(deduplicated).select("id", "reason")
            )
            quarantined = write_and_reload("quarantine", trades.join(reasons, "id"))
            clean = write_and_reload(
                "trades", deduplicated.join(quarantined, "id", "anti")
            )
            release(replayed_ids, deduplicated)

            vwap = average_price("notional", "volume").alias("vwap")
            summaries = aggregate_by_symbol(clean).select(
                "symbol", "trade_count", vwap, "low", "high"
            )
            write_and_reload("summaries", summaries)
            alerts = write_and_reload("alerts", detect_alerts(clean, rules))
            write_and_reload(
                "alert_changes", _diff_alerts(detect_alerts(trades, rules), alerts)
            )
            return {}

        self.versions.add(write_version)
        self.versions.tidy()

    def read(self, name: str) -> DataFrame:
        """Read the current version of one of the five tables."""
        version = self.versions.current()["version"]
        return self.spark.read.parquet(f"{self.versions.folder.path}/{version}/{name}")

    def report(self) -> DataFrame:
        """Summarize retained and quarantined trades, clean prices and alert changes per symbol."""
        tables = [
            self.read("summaries"),
            self.read("quarantine").select("symbol", "reason"),
            self.read("alerts").select("symbol", "trade_id"),
            self.read("alert_changes").select("symbol", "change"),
        ]
        return (
            union_by_name(tables)
            .groupBy("symbol")
            .agg(
                coalesce(F.max("trade_count"), lit(0)).alias("kept_count"),
                count_if(col("reason") == REPLAYED).alias("replayed_count"),
                count_if(col("reason") != REPLAYED).alias("bad_print_count"),
                *[F.max(name).alias(name) for name in ("vwap", "low", "high")],
                count("trade_id").alias("alert_count"),
                *[
                    count_if(col("change") == kind).alias(f"{kind}_alerts")
                    for kind in CHANGE_TYPES
                ],
            )
        )


def _diff_alerts(old_alerts: DataFrame, new_alerts: DataFrame) -> DataFrame:
    join_keys, (withdrawn, added, reworded) = [
        "trade_id",
        "alert_type",
        "symbol",
    ], CHANGE_TYPES
    before = col("old_message")
    after = col("new_message")
    change_type = (
        when(after.isNull(), withdrawn).when(before.isNull(), added).otherwise(reworded)
    )
    return (
        old_alerts.select(*join_keys, col("message").alias("old_message"))
        .join(
            new_alerts.select(*join_keys, col("message").alias("new_message")),
            join_keys,
            "full",
        )
        .filter(~before.eqNullSafe(after))
        .withColumn("change", change_type)
    )
