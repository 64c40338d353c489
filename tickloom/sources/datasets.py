"""Readers for a data directory that stores each input table as ``<name>.parquet``."""

import re

from pyspark.sql import DataFrame, SparkSession

from tickloom.schemas import INPUT_TABLES
from tickloom.sources.files import Folder

# Per-core micro-batch size limit when processing a backlog of files.
BATCH_BYTES_PER_CORE = 256 * 2**20


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path under ``data_dir``. The table may be a single file or a directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return read_files(Folder(spark, table_path(data_dir, name)), INPUT_TABLES[name])


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a stream, picking up new files as they arrive."""
    return stream_files(Folder(spark, table_path(data_dir, name)), INPUT_TABLES[name])


def read_files(folder: Folder, schema: str, **options: str) -> DataFrame:
    """Read a Parquet file or a directory of Parquet files."""
    return folder.spark.read.schema(schema).options(**options).parquet(folder.path)


def stream_files(
    folder: Folder, schema: str, single_batch: bool = False, **options: str
) -> DataFrame:
    """Stream a Parquet file or a directory of Parquet files, oldest first.

    Files that arrive together may be read out of row order. Jobs that depend on that order should
    set ``single_batch`` to process all pending files in one micro-batch.
    """
    reader = folder.spark.readStream.schema(schema).options(**options)
    if folder.is_file():
        # The file source requires a directory or glob, so use a glob that matches only this file.
        return reader.parquet(re.sub(r"[^/]+$", r"{\g<0>}", folder.path))
    if not single_batch:
        cores = folder.spark.sparkContext.defaultParallelism
        reader = reader.option("maxBytesPerTrigger", cores * BATCH_BYTES_PER_CORE)
    return reader.parquet(folder.path)
