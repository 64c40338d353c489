"""Utilities for running NumPy and Arrow code on small record batches."""

import ctypes
import gc
import platform
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickloom.session import register_pickle_by_value

BATCH_BYTES = 4 * 2**20
BATCH_ROWS = 4096

# A single row can hold an entire book, so Spark's Arrow batches are also limited by byte size.
_ARROW_MAX_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

Columns = Sequence[Sequence]


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: StructType | str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply ``func`` to each partition's batches; it yields lists of columns in ``schema`` order.

    A batch holds at most `BATCH_ROWS` rows and, excluding its last row, ``batch_bytes`` of text.
    """
    register_pickle_by_value()
    conf = df.sparkSession.conf
    conf.set(_ARROW_MAX_BYTES_CONF, conf.get(_ARROW_MAX_BYTES_CONF, str(BATCH_BYTES)))
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(
            part for batch in batches for part in _split_batch(batch, batch_bytes)
        ):
            yield pa.record_batch(list(columns), schema=arrow_schema)
        _release_unused_memory()

    return df.mapInArrow(process_partition, schema)


def map_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: StructType | str,
    batch_bytes: int = BATCH_BYTES,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Apply ``func`` per batch via `map_partitions`, appending the ``carry`` columns unchanged."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            yield [*func(batch), *(batch[name] for name in carry)]

    passthrough_fields = [df.schema[name] for name in carry]
    return map_partitions(
        df, process_partition, StructType([*schema, *passthrough_fields]), batch_bytes
    )


def _release_unused_memory() -> None:
    """Free unused memory so that reused workers do not retain the peak usage of earlier tasks."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)


def _split_batch(batch: pa.RecordBatch, batch_bytes: int) -> Iterator[pa.RecordBatch]:
    sizes = np.zeros(len(batch), np.int64)
    for column in batch.columns:
        if pa.types.is_string(column.type) or pa.types.is_large_string(column.type):
            sizes += pc.binary_length(column).fill_null(0).to_numpy()
    sizes = np.maximum(sizes, -(-batch_bytes // BATCH_ROWS))
    bounds = run_bounds(sizes_to_offsets(sizes)[:-1] // batch_bytes)
    for start, end in zip(bounds, bounds[1:]):
        yield batch.slice(start, end - start)


def sizes_to_offsets(sizes: Sequence[int]) -> np.ndarray:
    """Convert list sizes to start offsets, followed by the end offset of the last list."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the parent list index of each flattened element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in all ``columns``."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[0] = is_boundary[-1] = True
    for values in columns:
        is_boundary[1:-1] |= values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def to_list_array(offsets: np.ndarray, values: Sequence) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def from_list_array(
    lists: pa.ListArray, null: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and flattened values of numeric lists, treating null lists as empty."""
    sizes = pc.list_value_length(lists).fill_null(0).to_numpy()
    return sizes_to_offsets(sizes), lists.flatten().fill_null(null).to_numpy()


def to_python_list(values: pa.Array) -> list:
    """Convert an Arrow string or binary array to a list, many times faster than ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False).tolist()


def from_binary_array(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and concatenated bytes of a string or binary array without nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        offsets - offsets[0],
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
    )


def to_binary_array(offsets: np.ndarray, data: np.ndarray) -> pa.LargeBinaryArray:
    """Build a binary array without copying ``data``; the inverse of `from_binary_array`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
