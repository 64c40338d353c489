"""Approximate quantiles, distinct counts and heavy hitters using mergeable sketches."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    explode,
    format_string,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    map_from_arrays,
    percentile_approx,
    pmod,
    row_number,
    when,
    xxhash64,
)

from tickloom.functions.clock import (
    HOUR,
    MILLISECOND,
    bucket_index,
    bucket_start,
    utc_date,
)

# Quantile rank error is at most 1 / 5,000; distinct count error is typically 0.8 percent.
QUANTILE_ACCURACY = 5_000
DISTINCT_SKETCH_BITS = 14

# With this many counters, a symbol is undercounted by less than 0.25 percent of the hourly total.
HEAVY_HITTER_COUNTERS = 400

_EXACT_DOUBLE_LIMIT = 2**53


def trade_quantiles(
    trades: DataFrame, percentiles: Sequence[int] = (1, 25, 50, 75, 99)
) -> DataFrame:
    """Estimate price and volume percentiles per symbol; each estimate is an observed value."""
    return (
        trades.groupBy("symbol")
        .agg(
            count("*").alias("trade_count"),
            *[
                _approx_quantile_map(col(name).cast("double"), percentiles).alias(name)
                for name in ("price", "volume")
            ],
        )
        .unpivot(["symbol", "trade_count"], ["price", "volume"], "measure", "estimates")
        .select("*", explode("estimates").alias("pct", "estimate"))
        .select("symbol", "measure", "pct", "trade_count", "estimate")
    )


def latency_percentiles(
    trades: DataFrame, percentiles: Sequence[int] = (50, 95, 99)
) -> DataFrame:
    """Estimate hourly latency percentiles: vendor to producer ("feed"), then to storage ("store")."""
    group_keys = ["hour_start", "stage"]
    estimates = (
        _compute_latencies(trades)
        .groupBy(*group_keys)
        .agg(
            count("*").alias("delay_count"),
            F.max("delay").alias("max_ms"),
            _approx_quantile_map(col("delay").cast("double"), percentiles).alias(
                "estimates"
            ),
        )
        .select("*", explode("estimates").alias("pct", "estimate"))
    )
    # The sketch stores doubles. A vendor timestamp in the wrong unit yields a latency too large to
    # represent exactly, so join such estimates back to an exact observed value.
    exact_outliers = (
        _compute_latencies(trades.filter(col("trade_ts") > _EXACT_DOUBLE_LIMIT // 2))
        .groupBy(*group_keys, col("delay").cast("double").alias("estimate"))
        .agg(F.max("delay").alias("exact"))
    )
    estimate = coalesce("exact", col("estimate").try_cast("bigint")).alias(
        "estimate_ms"
    )
    return estimates.join(exact_outliers, [*group_keys, "estimate"], "left").select(
        *group_keys, "pct", "delay_count", "max_ms", estimate
    )


def distinct_activity(trades: DataFrame) -> DataFrame:
    """Estimate distinct counts of symbols and (symbol, price) pairs per hour, day and overall."""
    hashed_keys = {
        "symbol_estimate": xxhash64("symbol"),
        "price_point_estimate": xxhash64("symbol", "price"),
    }
    hourly_sketches = trades.groupBy(
        bucket_start("ingested_at", HOUR).alias("hour")
    ).agg(
        count("*").alias("trade_count"),
        *[
            hll_sketch_agg(key, DISTINCT_SKETCH_BITS).alias(name)
            for name, key in hashed_keys.items()
        ],
    )
    day = utc_date("hour").cast("string")
    hour = format_string("%sT%02d", day, pmod(bucket_index("hour", HOUR), lit(24)))
    return (
        hourly_sketches.withColumn("period", explode(array(hour, day, lit("all"))))
        .groupBy("period")
        .agg(
            F.sum("trade_count").alias("trade_count"),
            *[
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in hashed_keys
            ],
        )
    )


def hourly_symbol_counts(decoded: DataFrame) -> DataFrame:
    """Count messages per hour and symbol. The null-symbol row holds the exact hourly total."""
    return (
        decoded.filter(col("symbol").isNotNull())
        .select(
            bucket_start("appended_at", HOUR).alias("hour_start"),
            explode(array("symbol", lit(None))).alias("symbol"),
        )
        .groupBy("hour_start", "symbol")
        .agg(count("*").alias("messages"))
    )


def merge_symbol_counts(
    counts: DataFrame, num_counters: int = HEAVY_HITTER_COUNTERS
) -> DataFrame:
    """Merge hourly counts and prune each hour to at most ``num_counters`` symbols (Misra-Gries).

    Each retained count is decremented by the largest evicted count. After any number of merges,
    the undercount is at most the hourly total divided by ``num_counters + 1``.
    """
    # The total row sorts first, so the counters occupy ranks 2 to ``num_counters + 1``.
    rank_window = Window.partitionBy("hour_start").orderBy(desc("messages"), "symbol")
    largest_evicted = when(col("place") == num_counters + 2, col("messages")).otherwise(
        0
    )
    decrement = F.max(largest_evicted).over(Window.partitionBy("hour_start"))
    return (
        counts.groupBy("hour_start", "symbol")
        .agg(F.sum("messages").alias("messages"))
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= num_counters + 2)
        .withColumn("toll", when(col("symbol").isNull(), 0).otherwise(decrement))
        .select(
            "hour_start", "symbol", (col("messages") - col("toll")).alias("messages")
        )
        .filter(col("messages") > 0)
    )


def busiest_symbols(
    counts: DataFrame,
    min_share: float = 0.02,
    num_counters: int = HEAVY_HITTER_COUNTERS,
) -> DataFrame:
    """Return symbols whose merged counts allow for at least ``min_share`` of an hour's messages."""
    total = F.max("messages").over(Window.partitionBy("hour_start")).alias("hour_count")
    adjusted_min_share = min_share - 1 / (num_counters + 1)
    return counts.select(
        "hour_start", "symbol", total, col("messages").alias("message_estimate")
    ).filter(
        col("symbol").isNotNull()
        & (col("message_estimate") >= col("hour_count") * adjusted_min_share)
    )


def _approx_quantile_map(value: Column, percentiles: Sequence[int]) -> Column:
    estimates = percentile_approx(
        value, [pct / 100 for pct in percentiles], QUANTILE_ACCURACY
    )
    return map_from_arrays(lit(list(percentiles)), estimates)


def _compute_latencies(trades: DataFrame) -> DataFrame:
    ingested_ms = bucket_index("ingested_at", MILLISECOND)
    return (
        trades.select(
            bucket_start("ingested_at", HOUR).alias("hour_start"),
            when(col("trade_ts") >= 0, ingested_ms - col("trade_ts")).alias("feed"),
            (bucket_index("stored_at", MILLISECOND) - ingested_ms).alias("store"),
        )
        .unpivot("hour_start", ["feed", "store"], "stage", "delay")
        .filter(col("delay").isNotNull())
    )
