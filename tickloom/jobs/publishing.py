"""Publish the results served by the dashboard and the API.

Each run is published atomically as a new version, so readers never see a mix of two runs.
"""

from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    explode,
    lit,
    map_from_arrays,
    struct,
    to_json,
    unix_micros,
)
from pyspark.sql.types import DecimalType, NumericType, StructType, TimestampType

from tickloom.functions.columns import union_by_name
from tickloom.functions.json_fields import OUTPUT_OPTIONS
from tickloom.operators import summaries
from tickloom.plans.running import with_row_number
from tickloom.plans.scratch import cached
from tickloom.sources.files import Folder
from tickloom.sources.snapshots import SnapshotTable, VersionLog

PANEL_SCHEMA = (
    "panel STRING, row_no BIGINT, symbol STRING, shown_at TIMESTAMP, amount DOUBLE, "
    "volume BIGINT, trade_count BIGINT, label STRING, message STRING"
)
ENDPOINT_SCHEMAS = {
    "latest_prices": "symbol STRING, price DOUBLE, volume INT, ingested_at TIMESTAMP",
    "vwap_by_symbol": "symbol STRING, vwap DOUBLE, total_volume BIGINT, trade_count BIGINT",
    "price_range": "symbol STRING, low DOUBLE, high DOUBLE, spread DOUBLE",
    "volume_per_minute": "symbol STRING, minute TIMESTAMP, volume BIGINT, trade_count BIGINT",
}

# Maps panel-specific column names to the shared names in the published schema.
_PANEL_COLUMN_MAPPING = {
    **dict.fromkeys(["ingested_at", "minute", "created_at"], "shown_at"),
    **dict.fromkeys(["price", "vwap", "value"], "amount"),
    **dict.fromkeys(["variable", "alert_type"], "label"),
    "total_volume": "volume",
    "trades": "trade_count",
}


@dataclass(frozen=True)
class ServedRows:
    """Data to publish: per-symbol aggregates, lookback window rows and recent trades and alerts."""

    tallies: DataFrame
    lookback: DataFrame
    trades: DataFrame
    alerts: DataFrame | None
    as_of: datetime | None
    minutes: int = summaries.LOOKBACK_MINUTES


class Dashboard:
    """The six dashboard panels, stored in one table with rows numbered within each panel."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = SnapshotTable(spark, path)

    def refresh(
        self, trades: DataFrame, alerts: DataFrame, as_of: datetime | None = None
    ) -> None:
        """Run a full refresh of all panels. See `Serving` for the incremental equivalent."""
        with cached(summaries.aggregate_by_symbol(trades)) as aggregates:
            self.publish(ServedRows(aggregates, trades, trades, alerts, as_of))

    def publish(self, inputs: ServedRows) -> None:
        """Build the panels and replace the previous snapshot."""
        lows_first = col("variable") == "high"
        series = summaries.volume_series(inputs.lookback, inputs.as_of, inputs.minutes)
        panels = [
            _build_panel(
                "latest_prices", summaries.latest_prices(inputs.tallies), lit(0)
            ),
            _build_panel(
                "vwap_rounded", summaries.vwap_rounded(inputs.tallies), lit(0)
            ),
            _build_panel(
                "price_range_long",
                summaries.price_range_long(inputs.tallies),
                lows_first,
            ),
            _build_panel("volume_series", series, col("minute")),
            _build_panel(
                "recent_alerts", summaries.recent_alerts(inputs.alerts), col("row_no")
            ),
            _build_panel(
                "recent_trades", summaries.recent_trades(inputs.trades), col("row_no")
            ),
        ]
        with cached(union_by_name(panels)) as panels_df:
            numbered_df = with_row_number(
                panels_df, ["panel"], ["rank", "symbol"], "row_no"
            )
            self.table.replace(numbered_df.to(StructType.fromDDL(PANEL_SCHEMA)))

    def read(self) -> DataFrame:
        return self.table.read()


class ApiExport:
    """The four API summaries, each exported as a directory of JSON Lines in serving order."""

    def __init__(self, spark: SparkSession, path: str):
        self.versions = VersionLog(Folder(spark, path))

    def refresh(self, trades: DataFrame, as_of: datetime | None = None) -> None:
        """Run a full refresh of all endpoints. See `Serving` for the incremental equivalent."""
        with cached(summaries.aggregate_by_symbol(trades)) as aggregates:
            self.publish(ServedRows(aggregates, trades, trades, None, as_of))

    def publish(self, inputs: ServedRows) -> None:
        """Write all endpoints as a new version that replaces the previous export."""
        minute_volumes = summaries.volume_per_minute(
            inputs.lookback, inputs.as_of, inputs.minutes
        )
        results = {
            "latest_prices": summaries.latest_prices(inputs.tallies),
            "vwap_by_symbol": summaries.vwap(inputs.tallies),
            "price_range": summaries.price_range(inputs.tallies),
            "volume_per_minute": minute_volumes,
        }
        records = union_by_name(
            export_records(result, *_serving_order(endpoint, result))
            for endpoint, result in results.items()
        )

        def write_version(staging_dir: Folder, _: dict) -> dict:
            sorted_df = records.orderBy("endpoint", "rank", "symbol").select(
                "endpoint", "value"
            )
            sorted_df.write.mode("append").partitionBy("endpoint").text(
                staging_dir.path
            )
            for endpoint in ENDPOINT_SCHEMAS:
                (staging_dir / f"endpoint={endpoint}").create()
            return {"exported_at": datetime.now(UTC).isoformat()}

        self.versions.add(write_version)
        self.versions.tidy()

    def path(self, endpoint: str) -> str:
        """Return the directory of an endpoint's current export."""
        version = self.versions.current()["version"]
        return f"{self.versions.folder.path}/{version}/endpoint={endpoint}"

    def read(self, endpoint: str) -> DataFrame:
        """Read an endpoint's records from the current export."""
        reader = self.versions.folder.spark.read.schema(ENDPOINT_SCHEMAS[endpoint])
        return reader.options(**OUTPUT_OPTIONS, mode="FAILFAST").json(
            self.path(endpoint)
        )

    def read_figures(self) -> DataFrame:
        """Unpivot every endpoint's numeric fields, with records numbered in serving order."""
        records = union_by_name(
            _extract_metrics(endpoint, self.read(endpoint))
            for endpoint in ENDPOINT_SCHEMAS
        )
        return (
            with_row_number(records, ["endpoint"], ["rank", "symbol"], "row_no")
            .select("*", explode("figures").alias("field", "amount"))
            .select("endpoint", "row_no", "field", "symbol", "record_time", "amount")
        )


def export_records(df: DataFrame, *extra_cols: Column) -> DataFrame:
    """Serialize rows to a JSON ``value``, keeping microseconds and nulls; decimals become doubles."""
    fields = [
        (
            col(field.name).cast("double").alias(field.name)
            if isinstance(field.dataType, DecimalType)
            else field.name
        )
        for field in df.schema
    ]
    return df.select(
        *extra_cols, to_json(struct(*fields), OUTPUT_OPTIONS).alias("value")
    )


def _build_panel(name: str, df: DataFrame, rank: Column) -> DataFrame:
    """Map a panel to the shared column names. Rows are later ordered by ``rank``, then symbol."""
    return (
        df.withColumns({"panel": lit(name), "rank": rank.cast("bigint")})
        .drop("row_no")
        .withColumnsRenamed(_PANEL_COLUMN_MAPPING)
    )


def _serving_order(endpoint: str, records: DataFrame) -> list[Column]:
    """Return the sort keys: endpoint, minute descending (if present), then symbol."""
    rank = -unix_micros("minute") if "minute" in records.columns else lit(0)
    return [lit(endpoint).alias("endpoint"), rank.alias("rank"), col("symbol")]


def _extract_metrics(endpoint: str, df: DataFrame) -> DataFrame:
    numeric_cols = [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]
    time_cols = [
        field.name for field in df.schema if isinstance(field.dataType, TimestampType)
    ]
    amounts = array(*[col(name).cast("double") for name in numeric_cols])
    return df.select(
        *_serving_order(endpoint, df),
        *[col(name).alias("record_time") for name in time_cols],
        map_from_arrays(lit(numeric_cols), amounts).alias("figures"),
    )
