"""Incrementally refresh the dashboard and the API from new rows and a small persisted state.

The state holds per-symbol aggregates, the latest trades and alerts, and the volume per symbol and
minute in the lookback window. The window can start mid-minute, so each minute also has a partition
with its volume per timestamp. A refresh reads only the oldest of these partitions and those
affected by new trades.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    lit,
    struct,
    timestamp_micros,
)

from tickloom.functions.clock import MINUTE, bucket_index, bucket_start, epoch_micros
from tickloom.functions.columns import union_by_name
from tickloom.jobs.publishing import ApiExport, Dashboard, ServedRows
from tickloom.operators import summaries
from tickloom.operators.summaries import (
    LOOKBACK_MINUTES,
    RECENT_ALERTS_LIMIT,
    RECENT_TRADES_LIMIT,
)
from tickloom.operators.tallies import merge_tallies, tally
from tickloom.plans.scratch import cached
from tickloom.sources.growth import AppendOnlyTable
from tickloom.sources.snapshots import SnapshotTable

_SUMMARY = "summary"
_VOLUME_COLUMNS = ["symbol", "ingested_at", "volume", "trade_count"]
# Record kinds in the state table. Each is stored in its own struct column.
_STATE_KINDS = ("symbol", "trade", "alert", "minute", "instant")


class Serving:
    """Maintains a mutually consistent ``dashboard`` and API ``export`` under one ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        self.dashboard = Dashboard(spark, f"{location}/dashboard")
        self.export = ApiExport(spark, f"{location}/api")
        minute = bucket_index("instant.ingested_at", MINUTE).cast("string")
        self._state = SnapshotTable(
            spark, f"{location}/served", coalesce(minute, lit(_SUMMARY))
        )

    def refresh(
        self,
        trades: AppendOnlyTable,
        alerts: AppendOnlyTable,
        as_of: datetime | None = None,
        lookback_minutes: int = LOOKBACK_MINUTES,
    ) -> None:
        """Process rows added since the last refresh and publish as of ``as_of`` (default: now).

        The state and both source offsets are committed atomically, so no row is counted twice.
        The full history is reread only if the lookback window starts earlier than the previous one.
        """
        as_of = as_of or datetime.now(UTC)
        first_minute = epoch_micros(as_of) // MINUTE - lookback_minutes
        self._advance(trades, alerts, first_minute)
        state = self._state.read([_SUMMARY, str(first_minute)])
        aggregates, latest_trades, latest_alerts, *volumes = (
            _select_kind(state, kind) for kind in _STATE_KINDS
        )
        inputs = ServedRows(
            aggregates,
            union_by_name(volumes),
            latest_trades,
            latest_alerts,
            as_of,
            lookback_minutes,
        )
        self.dashboard.publish(inputs)
        self.export.publish(inputs)

    def _advance(
        self, trades: AppendOnlyTable, alerts: AppendOnlyTable, first_minute: int
    ) -> None:
        metadata = self._state.versions.current()
        is_incremental = (
            "first_minute" in metadata and metadata["first_minute"] <= first_minute
        )
        new_trades, trades_offset = trades.added_since(
            metadata["trades_at"] if is_incremental else None
        )
        new_alerts, alerts_offset = alerts.added_since(
            metadata["alerts_at"] if is_incremental else None
        )
        window_start = timestamp_micros(lit(first_minute * MINUTE))
        volumes = tally(
            new_trades.filter(col("ingested_at") >= window_start), *_VOLUME_COLUMNS[:2]
        )

        with cached(volumes.select(_VOLUME_COLUMNS)) as volumes:
            minute = bucket_index("ingested_at", MINUTE).cast("string")
            affected_partitions = [
                _SUMMARY,
                *volumes.agg(collect_set(minute)).first()[0],
            ]
            dfs_by_kind = {
                "symbol": summaries.aggregate_by_symbol(new_trades),
                "trade": new_trades.select(
                    "id", "symbol", "price", "volume", "ingested_at"
                ),
                "alert": new_alerts.select(
                    "id", "symbol", "alert_type", "message", "price", "created_at"
                ),
                "minute": volumes,
                "instant": volumes,
            }
            partitions_to_replace = None
            if is_incremental:
                state = self._state.read(affected_partitions)
                dfs_by_kind = {
                    kind: df.unionByName(_select_kind(state, kind))
                    for kind, df in dfs_by_kind.items()
                }
                other_partitions = set(self._state.partitions()).difference(
                    affected_partitions
                )
                partitions_to_replace = [
                    *affected_partitions,
                    *(name for name in other_partitions if int(name) < first_minute),
                ]
            dfs_by_kind["minute"] = dfs_by_kind["minute"].filter(
                col("ingested_at") >= window_start
            )
            checkpoint = {
                "trades_at": trades_offset,
                "alerts_at": alerts_offset,
                "first_minute": first_minute,
            }
            self._state.replace(
                _merge_state(dfs_by_kind),
                partitions=partitions_to_replace,
                **checkpoint,
            )


def _select_kind(state: DataFrame, kind: str) -> DataFrame:
    return state.filter(col(kind).isNotNull()).select(f"{kind}.*")


def _merge_state(dfs_by_kind: dict[str, DataFrame]) -> DataFrame:
    """Merge the existing and new rows of each kind into a single state DataFrame."""
    minute_start = bucket_start("ingested_at", MINUTE).alias("ingested_at")
    merged = {
        "symbol": merge_tallies(dfs_by_kind["symbol"], "symbol"),
        "trade": summaries.get_latest_rows(
            dfs_by_kind["trade"], "ingested_at", RECENT_TRADES_LIMIT
        ),
        "alert": summaries.get_latest_rows(
            dfs_by_kind["alert"], "created_at", RECENT_ALERTS_LIMIT
        ),
        "minute": merge_tallies(dfs_by_kind["minute"], "symbol", minute_start),
        "instant": merge_tallies(dfs_by_kind["instant"], "symbol", "ingested_at"),
    }
    return union_by_name(
        df.select(struct("*").alias(kind)) for kind, df in merged.items()
    )
