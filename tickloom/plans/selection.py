"""Exact percentiles per key, without sorting or collecting all of a key's values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, lit, log2

from tickloom.functions.clock import floor_div
from tickloom.plans.lookup import join_lookup
from tickloom.plans.running import Reach, Total, with_running_aggregates
from tickloom.plans.scratch import materialize

# Doubles span about 2,100 octaves (powers of two), which bounds the number of bins per key.
_BINS_PER_OCTAVE = 16


def exact_percentile(
    df: DataFrame, key_cols: Sequence[str], value_col: str, percentile: int
) -> DataFrame:
    """Return the nearest-rank ``percentile`` of the non-negative ``value_col`` for each key.

    The rank is ``percentile`` percent of the key's row count, rounded up. A coarse histogram finds
    the bin containing that rank, and only that bin's values are sorted. ``df`` is read twice, so
    materialize it if it is expensive to compute.
    """
    log2_value = coalesce(log2(value_col), lit(-2_000.0))
    binned_df = df.withColumn("bin", floor(log2_value * _BINS_PER_OCTAVE))
    bin_window = Window.partitionBy(*key_cols).orderBy("bin")
    target_rank = floor_div(
        F.sum("count").over(bin_window.rowsBetween(*Reach.ALL.value)) * percentile + 99,
        100,
    )
    target_bins = materialize(
        binned_df.groupBy(*key_cols, "bin")
        .count()
        .withColumn(
            "rank", target_rank - F.sum("count").over(bin_window) + col("count")
        )
        .filter(col("rank").between(1, col("count")))
        .drop("count")
    )
    candidates = join_lookup(binned_df, target_bins, [*key_cols, "bin"])
    value_counts = materialize(candidates.groupBy(*key_cols, "rank", value_col).count())
    return (
        with_running_aggregates(
            value_counts, key_cols, [value_col], {"reached": Total("count")}
        )
        .filter(col("reached") >= col("rank"))
        .groupBy(*key_cols)
        .agg(F.min(value_col).alias(value_col))
    )
