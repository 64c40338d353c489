"""Incremental reads from append-only tables."""

from dataclasses import dataclass
from datetime import datetime
from typing import Any, Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros

from tickloom.functions.clock import epoch_micros


class AppendOnlyTable(Protocol):
    """Incremental read interface, implemented by the warehouse tables and `TimestampedLog`."""

    def added_since(self, watermark: Any) -> tuple[DataFrame, Any]:
        """Return rows after ``watermark`` (all if None) and the new JSON-serializable watermark."""


@dataclass(frozen=True)
class TimestampedLog:
    """An append-only view of ``rows``, where ``time`` names the arrival timestamp column.

    If ``until`` is set, only rows that arrived at or before it are included.
    """

    rows: DataFrame
    time: str
    until: datetime | None = None

    def added_since(self, watermark: int | None) -> tuple[DataFrame, int | None]:
        df, arrival_col = self.rows, col(self.time)
        if watermark is not None:
            df = df.filter(arrival_col > timestamp_micros(lit(watermark)))
        if self.until is None:
            new_watermark = df.agg(F.max(unix_micros(arrival_col))).first()[0]
        else:
            new_watermark = epoch_micros(self.until)
        if new_watermark is None or (
            watermark is not None and new_watermark <= watermark
        ):
            return df.limit(0), watermark
        return (
            df.filter(arrival_col <= timestamp_micros(lit(new_watermark))),
            new_watermark,
        )
