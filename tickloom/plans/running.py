"""Skew-resistant running aggregates per key, computed with a single shuffle.

Most keys use a plain window. Hot keys are split into slices and aggregated within each slice.
Each row's result is then merged with the partial aggregates of the preceding or following slices.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from enum import Enum

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    asc,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    expr,
    first,
    flatten,
    greatest,
    lag,
    last,
    lead,
    least,
    lit,
    max_by,
    min_by,
    reverse,
    row_number,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import DataType, DoubleType

from tickloom.functions.columns import as_column, with_columns_evaluated_once
from tickloom.plans.slicing import SLICE, Slices, slice_hot_keys


class Reach(Enum):
    """Window frame bounds within a key, relative to the current row."""

    SO_FAR = (Window.unboundedPreceding, 0)
    BEFORE = (Window.unboundedPreceding, -1)
    AFTER = (1, Window.unboundedFollowing)
    ALL = (Window.unboundedPreceding, Window.unboundedFollowing)


@dataclass(frozen=True)
class Measure:
    """An aggregate whose partial results over adjacent row ranges can be merged.

    Null values are ignored.
    """

    value: Column | str
    reach: Reach = Reach.SO_FAR

    @property
    def column(self) -> Column:
        return as_column(self.value)

    def only(self, condition: Column, frame: Reach | None = None) -> "Measure":
        """Return a copy of this measure restricted to rows matching ``condition``."""
        return replace(
            self, value=when(condition, self.column), reach=frame or self.reach
        )

    def aggregate(self, col_name: str) -> Column:
        """Return the aggregate expression for rows sorted in ascending order."""
        raise NotImplementedError

    def merge(self, earlier: Column, later: Column) -> Column:
        """Merge the partial results of two adjacent row ranges. Either may be null."""
        raise NotImplementedError

    def summarize(self, col_name: str, order_cols: Sequence[str]) -> Column:
        """Return the aggregate expression for unsorted rows."""
        return self.aggregate(col_name)

    def backwards(self, col_name: str) -> Column:
        """Return the aggregate expression for rows sorted in descending order."""
        return self.aggregate(col_name)

    def after(
        self,
        col_name: str,
        data_type: DataType,
        window: WindowSpec,
        order_cols: Sequence[str],
    ) -> Column:
        """Aggregate over following rows, avoiding Spark's quadratic unbounded-following frame."""
        desc_window = window.orderBy(*map(desc, order_cols))
        return self.backwards(col_name).over(
            desc_window.rowsBetween(*Reach.BEFORE.value)
        )

    def finish(self, result: Column) -> Column:
        """Convert a raw aggregate to its final output value."""
        return result


class Total(Measure):
    """The sum, or 0 for an empty frame."""

    def aggregate(self, col_name):
        return F.sum(col_name)

    def merge(self, earlier, later):
        return self.finish(earlier) + self.finish(later)

    def after(self, col_name, data_type, window, order_cols):
        if isinstance(data_type, DoubleType):
            return super().after(col_name, data_type, window, order_cols)
        # Exact numeric types can be subtracted safely, which avoids the descending sort.
        total, running_total = (
            self.finish(
                F.sum(col_name).over(
                    window.orderBy(*order_cols).rowsBetween(*frame.value)
                )
            )
            for frame in (Reach.ALL, Reach.SO_FAR)
        )
        return total - running_total

    def finish(self, result):
        return coalesce(result, lit(0))


class Lowest(Measure):
    """The minimum value."""

    def aggregate(self, col_name):
        return F.min(col_name)

    def merge(self, earlier, later):
        return least(earlier, later)


class Highest(Measure):
    """The maximum value."""

    def aggregate(self, col_name):
        return F.max(col_name)

    def merge(self, earlier, later):
        return greatest(earlier, later)


class First(Measure):
    """The first non-null value. With ``Reach.AFTER``, this is the next value."""

    def aggregate(self, col_name):
        return first(col_name, ignorenulls=True)

    def merge(self, earlier, later):
        return coalesce(earlier, later)

    def summarize(self, col_name, order_cols):
        return min_by(col_name, when(col(col_name).isNotNull(), struct(*order_cols)))

    def after(self, col_name, data_type, window, order_cols):
        return expr(f"lead(`{col_name}`) IGNORE NULLS").over(
            window.orderBy(*order_cols)
        )


class Last(Measure):
    """The last non-null value. With ``Reach.BEFORE``, this is the previous value."""

    def aggregate(self, col_name):
        return last(col_name, ignorenulls=True)

    def merge(self, earlier, later):
        return coalesce(later, earlier)

    def summarize(self, col_name, order_cols):
        return max_by(col_name, when(col(col_name).isNotNull(), struct(*order_cols)))

    def backwards(self, col_name):
        return first(col_name, ignorenulls=True)


def with_running_aggregates(
    df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    measures: Mapping[str, Measure],
) -> DataFrame:
    """Add a column per measure, partitioned by ``key_cols`` in ascending ``order_cols`` order.

    ``order_cols`` must be unique within a key. ``df`` is counted and sampled first, so cache or
    materialize it if it is expensive to compute.
    """
    slices = slice_hot_keys(df, key_cols, order_cols)
    result_df = _aggregate_within_slices(
        slices.spread(slices.rows), slices, order_cols, measures
    )
    if slices.is_cut is not None:
        result_df = _merge_across_slices(result_df, slices, order_cols, measures)
    return result_df.drop(SLICE)


def with_row_number(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Add a 1-based BIGINT row number within each key, for keys of any size."""
    return with_running_aggregates(
        df, key_cols, order_cols, {output_col: Total(lit(1))}
    )


def with_neighbours(
    df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    value_col: str,
    count: int,
) -> DataFrame:
    """Add a ``neighbours`` array of ``value_col`` from the ``count`` rows on each side of a row.

    ``value_col`` must be non-null. Near a key's first and last rows, the array is shorter or
    contains nulls.
    """
    slices = slice_hot_keys(df, key_cols, order_cols)
    window = slices.window().orderBy(*order_cols)
    neighbour_arrays = {
        name: array(
            *[shift(value_col, offset + 1).over(window) for offset in range(count)]
        )
        for name, shift in [("_before", lag), ("_after", lead)]
    }
    result_df = slices.spread(slices.rows).withColumns(neighbour_arrays)
    if slices.is_cut is not None:
        result_df = slices.attach(
            result_df, _slice_boundary_values(slices, order_cols, value_col, count)
        )
        for name in neighbour_arrays:
            crosses_boundary = (
                col(name)[count - 1].isNull() & col(f"{name}_slice").isNotNull()
            )
            extended_array = F.slice(
                concat(array_compact(name), f"{name}_slice"), 1, count
            )
            result_df = result_df.withColumn(
                name, when(crosses_boundary, extended_array).otherwise(col(name))
            )
    return with_columns_evaluated_once(
        result_df, neighbours=concat(*neighbour_arrays)
    ).select(*df.columns, "neighbours")


def _measure_inputs(measures: Mapping[str, Measure]) -> dict[str, Column]:
    return {f"_in_{name}": measure.column for name, measure in measures.items()}


def _aggregate_within_slices(
    df: DataFrame,
    slices: Slices,
    order_cols: Sequence[str],
    measures: Mapping[str, Measure],
) -> DataFrame:
    inputs = _measure_inputs(measures)
    df = df.withColumns(inputs)
    window = slices.window()
    results = {}
    for (name, measure), input_col in zip(measures.items(), inputs):
        if measure.reach is Reach.AFTER:
            result = measure.after(
                input_col, df.schema[input_col].dataType, window, order_cols
            )
        else:
            frame = window.orderBy(*order_cols).rowsBetween(*measure.reach.value)
            result = measure.aggregate(input_col).over(frame)
        results[name] = measure.finish(result)
    return df.withColumns(results).drop(*inputs)


def _merge_across_slices(
    partial_df: DataFrame,
    slices: Slices,
    order_cols: Sequence[str],
    measures: Mapping[str, Measure],
) -> DataFrame:
    inputs = _measure_inputs(measures)
    slice_aggs = []
    cross_slice_aggs = {}
    merged_aggs = {}
    for (name, measure), input_col in zip(measures.items(), inputs):
        summary_col = f"_others_{name}"
        frame = slices.across().rowsBetween(
            *(Reach.BEFORE if measure.reach is Reach.SO_FAR else measure.reach).value
        )
        slice_aggs.append(measure.summarize(input_col, order_cols).alias(summary_col))
        cross_slice_aggs[summary_col] = measure.aggregate(summary_col).over(frame)
        if measure.reach is Reach.ALL:
            merged_aggs[name] = coalesce(summary_col, name)
        elif measure.reach is Reach.AFTER:
            merged_aggs[name] = measure.merge(col(name), col(summary_col))
        else:
            merged_aggs[name] = measure.merge(col(summary_col), col(name))
    per_slice_df = (
        slices.rows.filter(slices.is_cut)
        .withColumns(inputs)
        .groupBy(*slices.keys)
        .agg(*slice_aggs)
        .withColumns(cross_slice_aggs)
    )
    return (
        slices.attach(partial_df, per_slice_df)
        .withColumns(merged_aggs)
        .drop(*cross_slice_aggs)
    )


def _slice_boundary_values(
    slices: Slices, order_cols: Sequence[str], value_col: str, count: int
) -> DataFrame:
    """Return up to ``count`` values before and after each slice, nearest first."""
    hot_key_df = slices.rows.filter(slices.is_cut)

    def collect_boundary_values(direction, output_col: str) -> DataFrame:
        window = Window.partitionBy(*slices.keys).orderBy(*map(direction, order_cols))
        return (
            hot_key_df.withColumn("_depth", row_number().over(window))
            .filter(col("_depth") <= count)
            .groupBy(*slices.keys)
            .agg(
                sort_array(collect_list(struct("_depth", value_col)))[value_col].alias(
                    output_col
                )
            )
        )

    boundary_df = slices.attach(
        collect_boundary_values(asc, "_head"), collect_boundary_values(desc, "_tail")
    )
    tails = collect_list("_tail").over(slices.across().rowsBetween(-count, -1))
    heads = collect_list("_head").over(slices.across().rowsBetween(1, count))
    return boundary_df.select(
        *slices.keys,
        F.slice(flatten(reverse(tails)), 1, count).alias("_before_slice"),
        F.slice(flatten(heads), 1, count).alias("_after_slice"),
    )
