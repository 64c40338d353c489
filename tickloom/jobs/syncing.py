"""Incrementally sync the stored trades and alerts to an external database."""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from tickloom.plans.scratch import materialize, release
from tickloom.schemas import INPUT_TABLES
from tickloom.sources.files import Folder
from tickloom.sources.growth import AppendOnlyTable
from tickloom.sources.jdbc import append_jdbc_table, read_jdbc_table
from tickloom.sources.snapshots import VersionLog


class Database(Protocol):
    """The interface a sync target must implement."""

    def create(self, name: str) -> None:
        """Create the table if it does not exist."""

    def read(self, name: str) -> DataFrame:
        """Read the table. Filters on ``id`` should be pushed down to storage."""

    def append(self, name: str, df: DataFrame, run_no: int) -> None:
        """Append a sync run's rows to the table."""


@dataclass(frozen=True)
class JdbcDatabase:
    """A relational database accessed through a ``jdbc:`` URL."""

    spark: SparkSession
    url: str

    def create(self, name: str) -> None:
        append_jdbc_table(
            self.spark.createDataFrame([], INPUT_TABLES[name]), self.url, name, 1
        )

    def read(self, name: str) -> DataFrame:
        return read_jdbc_table(self.spark, self.url, name)

    def append(self, name: str, df: DataFrame, run_no: int) -> None:
        append_jdbc_table(df, self.url, name)


@dataclass(frozen=True)
class FolderDatabase:
    """A sync target backed by a directory of Parquet tables. Each row records its ``run_no``."""

    spark: SparkSession
    path: str

    def create(self, name: str) -> None:
        Folder(self.spark, f"{self.path}/{name}").create()

    def read(self, name: str) -> DataFrame:
        reader = self.spark.read.schema(f"{INPUT_TABLES[name]}, run_no INT")
        return reader.parquet(f"{self.path}/{name}")

    def append(self, name: str, df: DataFrame, run_no: int) -> None:
        df.withColumn("run_no", lit(run_no)).write.parquet(
            f"{self.path}/{name}", "append"
        )


def sync_tables(
    sources: Mapping[str, AppendOnlyTable], target: Database, checkpoint_dir: Folder
) -> None:
    """Sync rows added to "trades" and "alerts" since the last run, then commit a checkpoint.

    A run that stopped before committing may have written any subset of its rows, so new rows are
    deduplicated against the target's ids in the same range. Older rows are not read on either side.
    """
    run_log = VersionLog(checkpoint_dir)

    def sync_new_rows(_: Folder, metadata: dict) -> dict:
        offsets = {}
        for name, source in sources.items():
            target.create(name)
            new_df, offsets[name] = source.added_since(metadata.get(name))
            min_id, max_id = new_df.agg(F.min("id"), F.max("id")).first()
            if min_id is not None:
                existing_ids = (
                    target.read(name)
                    .filter(col("id").between(min_id, max_id))
                    .select("id")
                )
                typed_df = new_df.to(StructType.fromDDL(INPUT_TABLES[name]))
                # Materialize first so that a retried task does not see rows written by this run.
                missing_df = materialize(typed_df.join(existing_ids, "id", "anti"))
                target.append(name, missing_df, metadata["number"])
                release(missing_df)
        return offsets

    run_log.add(sync_new_rows)
