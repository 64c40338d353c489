"""Detect gaps in each symbol's trading activity and record when trading resumes."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lead, lit, unix_micros
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tickloom.functions.clock import DAY, SECOND, bucket_index, add_micros
from tickloom.operators.ingest import extract_valid_trades
from tickloom.plans.running import Reach
from tickloom.plans.scratch import cached
from tickloom.sources.loads import Load
from tickloom.sources.snapshots import SnapshotTable
from tickloom.sources.topics import Topic
from tickloom.streaming.runner import start_batches

_ACTIVITY_PERIODS_SCHEMA = (
    "symbol STRING, active_from TIMESTAMP, quiet_since TIMESTAMP, resumed_at TIMESTAMP"
)
_OPEN_PARTITION = "open"


class QuietSymbols:
    """Trading gaps longer than ``seconds``, stored at ``location``.

    Each row holds an activity period and the gap that follows it. New trades are merged in as
    activity periods, so late trades split or remove gaps without special handling. Rows are
    partitioned by the day their gap ended, because trades with later timestamps cannot change them.
    """

    def __init__(self, spark: SparkSession, location: str, seconds: int = 300):
        partition = coalesce(
            bucket_index("resumed_at", DAY).cast("string"), lit(_OPEN_PARTITION)
        )
        self.table = SnapshotTable(spark, f"{location}/table", partition)
        self.checkpoint = f"{location}/checkpoint"
        self.gap = seconds * SECOND

    def start(self, topic: Topic, interval: str | None = None) -> StreamingQuery:
        """Consume the topic from the beginning, or resume from the checkpoint."""
        self.table.create(StructType.fromDDL(_ACTIVITY_PERIODS_SCHEMA))
        trades = extract_valid_trades(topic.stream(self.checkpoint)).select(
            "symbol", "ingested_at"
        )
        return start_batches(trades, self.checkpoint, self._update, interval)

    def read(self) -> DataFrame:
        """Return one row per trading gap.

        Open gaps have a null ``resumed_at`` and are measured up to the latest trade of any symbol.
        """
        latest_trade_at = (
            self.table.read([_OPEN_PARTITION]).agg(F.max("quiet_since")).scalar()
        )
        duration_us = unix_micros(
            coalesce("resumed_at", latest_trade_at)
        ) - unix_micros("quiet_since")
        return (
            self.table.read()
            .select(
                "symbol", "quiet_since", "resumed_at", duration_us.alias("quiet_us")
            )
            .filter(col("quiet_us") > self.gap)
        )

    def _update(self, trades: DataFrame, load: Load) -> None:
        if self.table.has(load):
            return
        # A bucket as wide as the gap threshold cannot contain a longer gap, so it forms one period.
        periods = (
            trades.groupBy(
                "symbol", bucket_index("ingested_at", self.gap).alias("bucket")
            )
            .agg(
                F.min("ingested_at").alias("active_from"),
                F.max("ingested_at").alias("quiet_since"),
            )
            .drop("bucket")
        )
        with cached(periods):
            first_day = periods.agg(F.min(bucket_index("active_from", DAY))).first()[0]
            if first_day is None:
                return
            affected_partitions = [
                day
                for day in self.table.partitions()
                if day == _OPEN_PARTITION or int(day) >= first_day
            ]
            existing = self.table.read(affected_partitions).drop("resumed_at")
            self.table.replace(
                self._joined(periods.unionByName(existing)), load, affected_partitions
            )

    def _joined(self, periods: DataFrame) -> DataFrame:
        """Merge activity periods that overlap or are separated by at most the gap threshold."""
        window = Window.partitionBy("symbol").orderBy("active_from", "quiet_since")
        active_until = F.max("quiet_since").over(
            window.rowsBetween(*Reach.BEFORE.value)
        )
        return (
            periods.withColumn(
                "resumes", col("active_from") > add_micros(active_until, self.gap)
            )
            .withColumn("spell", count_if("resumes").over(window))
            .groupBy("symbol", "spell")
            .agg(
                F.min("active_from").alias("active_from"),
                F.max("quiet_since").alias("quiet_since"),
            )
            .withColumn("resumed_at", lead("active_from").over(window))
            .drop("spell")
        )
