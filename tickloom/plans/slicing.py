"""Mitigate data skew by range-partitioning hot keys into ordered slices of similar size.

A window over ``partitionBy(key)`` sends all of a key's rows to one task. This module samples the
input to find hot keys and slice boundaries along their sort order, so even a burst of rows with
the same timestamp is split by its tie-breaker. Results do not depend on the boundaries as long as
sums are exact, so doubles are summed using the digit representation in `exact_sums`.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    collect_set,
    count,
    expr,
    from_json,
    get,
    row_number,
    sort_array,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType

from tickloom.functions.columns import with_columns_evaluated_once
from tickloom.functions.json_fields import OUTPUT_OPTIONS

SLICE = "_slice"
SLICE_ROWS_SETTING = "spark.tickloom.sliceRows"

# Bounds the size of the sample, boundary list and per-slice tables, regardless of input size.
MAX_SLICES = 16_384

# A key is hot above 1/4 of an average shuffle partition, and is split into 1/16-partition slices.
_SLICES_PER_PARTITION = 16
_HOT_KEY_THRESHOLD_SLICES = 4

_SAMPLES_PER_SLICE = 32
_MIN_SLICE_ROWS = 20_000
_SMALL_INPUT_ROWS = 1_000_000

# Target rows per task for larger inputs. Spark sizes tasks by compressed bytes, which
# underestimates sort memory, and never exceeds the session's number of shuffle partitions.
_ROWS_PER_TASK = 500_000


@dataclass(frozen=True)
class Slices:
    """A DataFrame whose hot keys, if any, are split into slices numbered in sort order.

    ``total`` is the total row count. ``is_cut`` is a predicate matching the rows of hot keys, or
    None if there are no hot keys.
    """

    rows: DataFrame
    by: Sequence[str]
    total: int
    is_cut: Column | None = None

    @property
    def keys(self) -> list[str]:
        """Partition columns whose groups are small enough for one task."""
        return [*self.by] if self.is_cut is None else [*self.by, SLICE]

    def spread(self, df: DataFrame) -> DataFrame:
        """Repartition ``df`` for `window`, keeping partition size bounded as the input grows."""
        if self.total <= _SMALL_INPUT_ROWS:
            return df.repartition(*self.keys)
        return df.repartition(_task_count(df, self.total), *self.keys)

    def window(self) -> WindowSpec:
        """Return a window over one slice, or over the whole key if it was not sliced."""
        return Window.partitionBy(*self.keys)

    def across(self) -> WindowSpec:
        """Return a window over each key's slices, for a table with one row per slice."""
        return Window.partitionBy(*self.by).orderBy(SLICE)

    def attach(self, df: DataFrame, per_slice_df: DataFrame) -> DataFrame:
        """Broadcast ``per_slice_df`` and left join it to ``df`` on the slice keys.

        ``per_slice_df`` has one row per hot-key slice, so at most ``2 * MAX_SLICES`` rows.
        """
        key_aliases = {key: f"_of_{key}" for key in self.keys}
        join_conditions = [
            col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
        ]
        per_slice_df = broadcast(per_slice_df.withColumnsRenamed(key_aliases))
        return df.join(per_slice_df, join_conditions, "left").drop(
            *key_aliases.values()
        )


def slice_hot_keys(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> Slices:
    """Detect hot keys in ``df`` and assign a slice number to each of their rows.

    This eagerly counts and samples ``df``, so cache or materialize it if it is expensive to compute.
    """
    row_count = df.count()
    rows_per_slice = _rows_per_slice(df, row_count)
    if row_count <= rows_per_slice * _HOT_KEY_THRESHOLD_SLICES:
        return Slices(df, key_cols, row_count)

    key_hash = f"xxhash64({', '.join(f'`{key}`' for key in key_cols)})"
    sort_key = struct(expr(key_hash).alias("_key"), *order_cols)
    fraction = min(1.0, _SAMPLES_PER_SLICE / rows_per_slice)
    samples_per_slice = min(_SAMPLES_PER_SLICE, rows_per_slice)
    sample_df = df.sample(fraction, seed=0).select(sort_key.alias("place"))
    key_window = Window.partitionBy("place._key")
    rank_and_count = {
        "rank": row_number().over(key_window.orderBy("place")),
        "of": count("*").over(key_window),
    }
    skew_stats = (
        sample_df.withColumns(rank_and_count)
        .filter(
            (col("rank") % samples_per_slice == 0)
            & (col("of") > samples_per_slice * _HOT_KEY_THRESHOLD_SLICES)
        )
        .agg(
            count("*").alias("cut_count"),
            collect_set("place._key").alias("hot_keys"),
            to_json(sort_array(collect_list("place")), OUTPUT_OPTIONS).alias("cuts"),
        )
        .first()
    )
    if not skew_stats.cut_count:
        return Slices(df, key_cols, row_count)

    is_hot_key = expr(
        f"{key_hash} IN ({', '.join(f'{key}L' for key in skew_stats.hot_keys)})"
    )
    # A scalar subquery on a fixed row keeps boundaries stable across passes without plan bloat.
    boundaries = (
        df.sparkSession.createDataFrame(pa.table({"cuts": [skew_stats.cuts]}))
        .select(from_json("cuts", ArrayType(sample_df.schema["place"].dataType)))
        .scalar()
    )
    df = df.withColumns(
        {"_place": when(is_hot_key, sort_key), SLICE: when(is_hot_key, 0)}
    )
    return Slices(
        _search_slice_boundaries(df, boundaries, skew_stats.cut_count).drop("_place"),
        key_cols,
        row_count,
        is_hot_key,
    )


def has_no_hot_keys(df: DataFrame, key_cols: Sequence[str]) -> bool:
    """Return whether ``df`` has no hot keys, as estimated from a sample."""
    row_count = df.count()
    hot_key_threshold = _rows_per_slice(df, row_count) * _HOT_KEY_THRESHOLD_SLICES
    if row_count <= hot_key_threshold:
        return True
    fraction = min(
        1.0, _SAMPLES_PER_SLICE * _HOT_KEY_THRESHOLD_SLICES / hot_key_threshold
    )
    key_counts = df.sample(fraction, seed=0).groupBy(*key_cols).count()
    return key_counts.filter(col("count") > hot_key_threshold * fraction).isEmpty()


def _task_count(df: DataFrame, row_count: int) -> int:
    """Return the task count for ``row_count`` rows, rounded up to a multiple of the core count."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return -(-row_count // (_ROWS_PER_TASK * num_cores)) * num_cores


def _rows_per_slice(df: DataFrame, row_count: int) -> int:
    conf = df.sparkSession.conf
    target_rows = conf.get(SLICE_ROWS_SETTING, None)
    if target_rows is None:
        if row_count <= _SMALL_INPUT_ROWS:
            return row_count
        num_partitions = int(conf.get("spark.sql.shuffle.partitions"))
        num_slices = (
            max(num_partitions, _task_count(df, row_count)) * _SLICES_PER_PARTITION
        )
        target_rows = max(_MIN_SLICE_ROWS, row_count // num_slices)
    return max(int(target_rows), -(-row_count // MAX_SLICES))


def _search_slice_boundaries(
    df: DataFrame, boundaries: Column, num_boundaries: int
) -> DataFrame:
    """Assign slices by binary search, using one projection per step to stay within codegen."""
    for power in reversed(range(num_boundaries.bit_length())):
        candidate_slice = col(SLICE) + 2**power
        reaches_boundary = get(boundaries, candidate_slice - 1) <= col("_place")
        df = df.withColumn(
            SLICE, when(reaches_boundary, candidate_slice).otherwise(col(SLICE))
        )
    # If the optimizer inlined the steps, e.g. into a join key, they would grow exponentially.
    return with_columns_evaluated_once(df, **{SLICE: col(SLICE)})
