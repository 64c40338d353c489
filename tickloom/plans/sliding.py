"""Sliding time windows whose cost is independent of the number of rows per window.

A sliding ``rangeBetween`` frame would re-aggregate the whole window for every row, include later
rows with the same timestamp, and keep a key's entire history in one task. A range join would emit
every pair. Two strategies built on running aggregates avoid these problems:

- Prefix difference. A key's rows are split into buckets that span many window widths and overlap
  by one. A window's result is the running total minus the total of expired rows. Hot buckets are
  sliced by phase, the time offset within a period that divides every width, so each window starts
  and ends in the same slice. This strategy is cheaper, but it requires subtractable measures and
  phases that each fit in one task.
- Blocks. Time is split into blocks of one window width, so a window is a suffix of one block plus
  a prefix of the next. This works for any measure, and a block of any size can be sliced.
"""

from collections.abc import Mapping, Sequence
from math import gcd

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    first,
    lag,
    last,
    lead,
    lit,
    pmod,
    sequence,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.types import IntegralType

from tickloom.functions.clock import floor_div
from tickloom.plans.running import First, Measure, Reach, Total, with_running_aggregates
from tickloom.plans.scratch import materialize
from tickloom.plans.slicing import SLICE, Slices, has_no_hot_keys, slice_hot_keys

_WINDOWS_PER_BUCKET = 10

# Each slice gets two summary rows per period. This limit keeps them well below its own row count.
_MAX_PERIODS_PER_WINDOW = 360


class Oldest(First):
    """The value of the first row in a trailing window. The input must be non-null."""


def with_trailing_aggregates(
    df: DataFrame,
    key_cols: Sequence[str],
    time_col: str,
    tiebreak_col: str,
    width: int,
    measures: Mapping[str, Measure],
) -> DataFrame:
    """Add measures over each row and the preceding rows at most ``width`` microseconds older.

    Rows are ordered by ``time_col``, then ``tiebreak_col``. A measure with ``Reach.BEFORE``
    excludes the current row. ``df`` is counted and sampled first, so cache or materialize it if it
    is expensive to compute.
    """
    return with_trailing_aggregates_by_width(
        df, key_cols, time_col, tiebreak_col, {width: measures}
    )


def with_trailing_aggregates_by_width(
    df: DataFrame,
    key_cols: Sequence[str],
    time_col: str,
    tiebreak_col: str,
    measures_by_width: Mapping[int, Mapping[str, Measure]],
) -> DataFrame:
    """Add trailing aggregates for several window widths; see `with_trailing_aggregates`.

    With the prefix difference strategy, all widths share one shuffle.
    """
    measures = {
        name: measure
        for width_measures in measures_by_width.values()
        for name, measure in width_measures.items()
    }
    micros_df = df.withColumn("_at", unix_micros(time_col)).drop(time_col)
    if _supports_prefix_difference(df, measures) and (
        buckets := _slice_hot_buckets(micros_df, key_cols, [*measures_by_width])
    ):
        micros_df = _trailing_by_prefix_difference(
            buckets, tiebreak_col, measures_by_width
        )
    else:
        for index, (width, width_measures) in enumerate(measures_by_width.items()):
            source_df = materialize(micros_df) if index else micros_df
            micros_df = _trailing_by_blocks(
                source_df, key_cols, tiebreak_col, width, width_measures
            ).select(*source_df.columns, *width_measures)
    return micros_df.withColumn(time_col, timestamp_micros("_at")).select(
        *df.columns, *measures
    )


def aggregate_lookback(
    probes: DataFrame,
    facts: DataFrame,
    key_cols: Sequence[str],
    time_col: str,
    tiebreak_col: str,
    width: int,
    measures: Mapping[str, Measure],
) -> DataFrame:
    """For each probe row, aggregate the facts in a lookback window of ``width`` microseconds.

    Both bounds are inclusive. ``key_cols``, ``time_col`` and ``tiebreak_col`` must together form a
    unique key in each input. Facts are shuffled once; each probe is replicated to the two blocks
    that its window spans.
    """
    is_window_start, is_fact, is_window_end = (
        col("_role") == role for role in range(3)
    )
    probe_bounds = probes.withColumn("_role", explode(array(lit(0), lit(2))))
    events = (
        probe_bounds.unionByName(
            facts.withColumn("_role", lit(1)), allowMissingColumns=True
        )
        .withColumn(
            "_at", unix_micros(time_col) - when(is_window_start, width).otherwise(0)
        )
        .withColumn("_block", floor_div(col("_at"), width))
    )
    partial_measures, probe_aggs = {}, []
    for name, measure in measures.items():
        for block_label, frame, is_bound in [
            ("old", Reach.AFTER, is_window_start),
            ("new", Reach.SO_FAR, is_window_end),
        ]:
            partial_col = f"_{block_label}_{name}"
            partial_measures[partial_col] = measure.only(is_fact, frame)
            probe_aggs.append(
                F.max(when(is_bound, col(partial_col))).alias(partial_col)
            )
    return (
        with_running_aggregates(
            events,
            [*key_cols, "_block"],
            ["_at", "_role", tiebreak_col],
            partial_measures,
        )
        .filter(~is_fact)
        .groupBy(*probes.columns)
        .agg(*probe_aggs)
        .withColumns(_merge_block_aggregates(measures))
        .select(*probes.columns, *measures)
    )


def _supports_prefix_difference(df: DataFrame, measures: Mapping[str, Measure]) -> bool:
    input_schema = df.select(*[measure.column for measure in measures.values()]).schema
    return all(
        (isinstance(measure, Oldest) and measure.reach is Reach.SO_FAR)
        or (isinstance(measure, Total) and isinstance(field.dataType, IntegralType))
        for measure, field in zip(measures.values(), input_schema)
    )


def _bucket_index(max_width: int, ahead: int = 0) -> Column:
    return floor_div(col("_at") + ahead, max_width * _WINDOWS_PER_BUCKET)


def _slice_hot_buckets(
    df: DataFrame, key_cols: Sequence[str], widths: Sequence[int]
) -> Slices | None:
    """Assign rows to time buckets and slice the hot buckets by phase.

    Return None if slicing by phase cannot resolve the skew. Rows near the end of a bucket are
    replicated to the next bucket, whose windows also cover them.
    """
    max_width = max(widths)
    period = gcd(*widths)
    bucket_keys = [*key_cols, "_bucket"]
    bucket_ids = sequence(
        _bucket_index(max_width), _bucket_index(max_width, ahead=max_width)
    )
    df = df.withColumn("_bucket", explode(bucket_ids))
    df = df.withColumn("_phase", pmod("_at", lit(period)))
    slices = slice_hot_keys(df, bucket_keys, ["_phase"])
    if slices.is_cut is None:
        return slices
    within_period_limit = max_width <= period * _MAX_PERIODS_PER_WINDOW
    return (
        slices
        if within_period_limit and has_no_hot_keys(df, [*bucket_keys, "_phase"])
        else None
    )


def _trailing_by_prefix_difference(
    slices: Slices,
    tiebreak_col: str,
    measures_by_width: Mapping[int, Mapping[str, Measure]],
) -> DataFrame:
    """Compute trailing aggregates with the prefix difference strategy.

    Widths that use the same measure instance share its input column and running aggregates.
    """
    measures_by_id = {
        id(measure): measure
        for width_measures in measures_by_width.values()
        for measure in width_measures.values()
    }
    input_cols = {
        measure_id: f"_in_{index}" for index, measure_id in enumerate(measures_by_id)
    }
    measures_by_input = {
        input_cols[measure_id]: measure
        for measure_id, measure in measures_by_id.items()
    }

    df = slices.rows
    is_original_row = col("_bucket") == _bucket_index(max(measures_by_width))
    input_exprs = {
        col_name: measure.column for col_name, measure in measures_by_input.items()
    }
    if slices.is_cut is not None:
        summary_df = _build_slice_summary_rows(
            slices, tiebreak_col, gcd(*measures_by_width), measures_by_input
        )
        summary = col("_others")
        df = df.unionByName(summary_df, allowMissingColumns=True)
        is_original_row &= summary.isNull()
        input_exprs = {
            col_name: when(summary.isNull(), expr).otherwise(summary[col_name])
            for col_name, expr in input_exprs.items()
        }

    ordered_window = slices.window().orderBy("_at", tiebreak_col)
    running_aggs, results = {}, {}
    for width, measures in measures_by_width.items():
        expired_frame = (
            slices.window()
            .orderBy("_at")
            .rangeBetween(Window.unboundedPreceding, -width - 1)
        )
        for name, measure in measures.items():
            frame = ordered_window.rowsBetween(*measure.reach.value)
            input_col = input_cols[id(measure)]
            running_col = f"_all{input_col}"
            next_col = f"_next{input_col}"
            if isinstance(measure, Oldest):
                running_aggs[running_col] = first(input_col).over(frame)
                running_aggs[next_col] = lead(input_col).over(ordered_window)
                results[name] = coalesce(
                    last(next_col).over(expired_frame), running_col
                )
            else:
                running_aggs[running_col] = measure.finish(F.sum(input_col).over(frame))
                results[name] = col(running_col) - measure.finish(
                    F.sum(input_col).over(expired_frame)
                )
    return (
        slices.spread(df)
        .withColumns(input_exprs)
        .withColumns(running_aggs)
        .withColumns(results)
        .filter(is_original_row)
    )


def _build_slice_summary_rows(
    slices: Slices, tiebreak_col: str, period: int, measures: Mapping[str, Measure]
) -> DataFrame:
    """Build summary rows per slice and period: one for the earlier slices and one for the later.

    The aggregates are stored in ``_others``. A window in the slice covers either all or none of a
    summarized range, so a single row at any timestamp in that range can represent it.
    """
    slice_aggs = [
        measure.summarize(name, ["_at", tiebreak_col]).alias(name)
        for name, measure in measures.items()
    ]
    partial_df = (
        slices.rows.filter(slices.is_cut)
        .withColumns({name: measure.column for name, measure in measures.items()})
        .groupBy(*slices.keys, floor_div(col("_at"), period).alias("_period"))
        .agg(*slice_aggs, F.min("_at").alias("_at"))
        .withColumnRenamed(SLICE, "_part")
    )
    bucket_window = Window.partitionBy(*slices.by)
    period_window = Window.partitionBy(*slices.by, "_period")
    ordered_window = period_window.orderBy("_part")
    prefix_aggs, suffix_aggs = [], []
    for name, measure in measures.items():
        following_agg = measure.after(
            name, partial_df.schema[name].dataType, period_window, ["_part"]
        )
        prefix_aggs.append(measure.aggregate(name).over(ordered_window).alias(name))
        suffix_aggs.append(measure.merge(col(name), following_agg).alias(name))
    # Also replicate each summary to neighbouring slices that have no rows in this period.
    target_slices = sequence(
        coalesce(lag("_part").over(ordered_window), F.min("_part").over(bucket_window)),
        coalesce(
            lead("_part").over(ordered_window), F.max("_part").over(bucket_window)
        ),
    )
    summary_exprs = {
        "_up_to": struct(*prefix_aggs),
        "_onwards": struct(*suffix_aggs),
        "_served": target_slices,
    }
    summary = when(col(SLICE) > col("_part"), col("_up_to")).otherwise(col("_onwards"))
    return (
        partial_df.withColumns(summary_exprs)
        .withColumn(SLICE, explode("_served"))
        .filter(col(SLICE) != col("_part"))
        .select(*slices.keys, "_at", summary.alias("_others"))
    )


def _trailing_by_blocks(
    df: DataFrame,
    key_cols: Sequence[str],
    tiebreak_col: str,
    width: int,
    measures: Mapping[str, Measure],
) -> DataFrame:
    """Compute trailing aggregates by copying each row into the next block at its expiry time.

    The copies that sort after a row are exactly the previous block's rows in its window.
    """
    is_copy = col("_echo")
    events = (
        df.withColumn("_echo", explode(lit([False, True])))
        .withColumn("_at", col("_at") + when(is_copy, width).otherwise(0))
        .withColumn("_block", floor_div(col("_at"), width))
    )
    partial_measures = {}
    for name, measure in measures.items():
        partial_measures[f"_old_{name}"] = measure.only(is_copy, Reach.AFTER)
        partial_measures[f"_new_{name}"] = measure.only(~is_copy)
    partial_df = with_running_aggregates(
        events, [*key_cols, "_block"], ["_at", "_echo", tiebreak_col], partial_measures
    )
    return partial_df.filter(~is_copy).withColumns(_merge_block_aggregates(measures))


def _merge_block_aggregates(measures: Mapping[str, Measure]) -> dict[str, Column]:
    return {
        name: measure.merge(col(f"_old_{name}"), col(f"_new_{name}"))
        for name, measure in measures.items()
    }
