"""Storage for intermediate results that survives executor loss."""

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from tickloom.session import configure
from tickloom.sources.files import Folder

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_materialized_folders: WeakKeyDictionary[DataFrame, Folder] = WeakKeyDictionary()
_tracked_dataframes: ContextVar[list[DataFrame]] = ContextVar("recorded")


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create a folder that is shared by all executors and deleted when the application exits.

    It is created under ``spark.checkpoint.dir`` or the SparkContext's checkpoint directory,
    falling back to the session's warehouse if neither is set.
    """
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
        or f"{spark.conf.get('spark.sql.warehouse.dir')}/scratch"
    )
    folder = Folder(spark, root) / f"{prefix}-{uuid4().hex}"
    folder.create()
    folder.discard(at_exit=True)
    return folder.path


def materialize(rows: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write ``rows`` to a scratch folder as Parquet and read them back.

    This truncates the lineage, avoids recomputation across passes, and gives the planner accurate
    size statistics, so it broadcasts the result only if it is small. Upstream shuffle files are
    cleaned up immediately, since nothing will read them again.
    """
    spark = configure(rows.sparkSession)
    folder = Folder(spark, create_scratch_folder(spark, "step"))
    with _temporarily_enable(spark, _SHUFFLE_CLEANUP_SETTING):
        rows.write.parquet(f"{folder.path}/rows", partitionBy=partition_by)
    materialized_df = spark.read.schema(rows.schema).parquet(f"{folder.path}/rows")
    _materialized_folders[materialized_df] = folder
    _tracked_dataframes.get([]).append(materialized_df)
    return materialized_df


def release(*dfs: DataFrame) -> None:
    """Delete the files that `materialize` wrote for ``dfs``. Other DataFrames are ignored."""
    for df in dfs:
        if folder := _materialized_folders.pop(df, None):
            folder.discard()


def replace_materialized(previous_df: DataFrame, rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` for the next iteration of a loop, then release ``previous_df``."""
    materialized_df = materialize(rows)
    release(previous_df)
    return materialized_df


@contextmanager
def recorded_steps() -> Iterator[list[DataFrame]]:
    """Track the DataFrames that this thread materializes within the ``with`` block.

    An operator cannot release intermediates that its result still depends on. The caller can
    `release` them all after writing the result.
    """
    materialized_dfs: list[DataFrame] = []
    token = _tracked_dataframes.set(materialized_dfs)
    try:
        yield materialized_dfs
    finally:
        _tracked_dataframes.reset(token)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` within the ``with`` block. Lost partitions are recomputed from the lineage."""
    configure(rows.sparkSession)
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def _temporarily_enable(spark: SparkSession, setting: str) -> Iterator[None]:
    """Enable ``setting`` within the ``with`` block, unless the session already sets it."""
    if was_unset := spark.conf.get(setting, None) is None:
        spark.conf.set(setting, "true")
    try:
        yield
    finally:
        if was_unset:
            spark.conf.unset(setting)
