"""OHLCV bars and derived time series.

Trades are aggregated to one row per symbol and interval before any window function is applied, so
window partition size depends on the time range rather than on the symbol's trade count.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    arrays_zip,
    avg,
    coalesce,
    col,
    collect_list,
    element_at,
    explode,
    inline,
    lag,
    lead,
    lit,
    log,
    max_by,
    min_by,
    posexplode,
    row_number,
    sequence,
    sort_array,
    sqrt,
    struct,
    timestamp_micros,
    try_divide,
    when,
)

from tickloom.functions.clock import (
    HALF_HOUR,
    HOUR,
    MINUTE,
    SESSION_SLOTS,
    bucket_index,
    bucket_start,
    filter_to_session,
    add_micros,
    utc_date,
)
from tickloom.functions.money import average_price, change_pct, float_change_pct
from tickloom.operators.tallies import merge_tallies, ohlcv_columns, tally
from tickloom.plans.scratch import materialize

EMA_SPANS = {"fast_ema": 12, "slow_ema": 26}

# Short enough that the cumulative decay over one block fits in a double, even at the minimum span (2).
_EMA_BLOCK_DURATION = 8 * HOUR


def aggregate_by_interval(
    trades: DataFrame, minutes: int, start_col: str = "interval_start"
) -> DataFrame:
    """Aggregate trades by symbol and interval, with the interval start in ``start_col``."""
    return tally(
        trades, "symbol", bucket_start("ingested_at", minutes * MINUTE).alias(start_col)
    )


def filter_positive_prices(trades: DataFrame) -> DataFrame:
    """Keep trades with a positive price, so that price ratios are well defined."""
    return trades.filter(col("price") > 0)


def ohlcv_bars(trades: DataFrame, bar_minutes: Sequence[int] = (1, 5, 60)) -> DataFrame:
    """Build OHLCV bars for each duration in ``bar_minutes`` in a single pass over the trades."""
    bar_start = bucket_start(
        "interval_start", col("bar_minutes").cast("bigint") * MINUTE
    )
    base_bars = aggregate_by_interval(trades, math.gcd(*bar_minutes)).withColumn(
        "bar_minutes", explode(lit(sorted(set(bar_minutes))))
    )
    return merge_tallies(
        base_bars, "symbol", "bar_minutes", bar_start.alias("bar_start")
    ).select(
        "symbol",
        "bar_minutes",
        "bar_start",
        *ohlcv_columns(),
        average_price("notional", "volume").alias("vwap"),
    )


def session_summary(trades: DataFrame) -> DataFrame:
    """Build one bar per symbol and session, with the gap and change from the previous close."""
    half_hour_bars = filter_to_session(
        aggregate_by_interval(filter_positive_prices(trades), 30), "interval_start"
    )
    symbol_window = Window.partitionBy("symbol").orderBy("session_date")
    return (
        merge_tallies(half_hour_bars, "symbol", "session_date")
        .select("symbol", "session_date", *ohlcv_columns())
        .withColumn("prior_close", lag("close").over(symbol_window))
        .withColumn("gap_pct", change_pct("open", "prior_close"))
        .withColumn("change_pct", change_pct("close", "prior_close"))
    )


def daily_closes(trades: DataFrame) -> DataFrame:
    """Return the last positive price for each symbol and UTC date."""
    daily_bars = tally(
        filter_positive_prices(trades),
        "symbol",
        utc_date("ingested_at").alias("close_date"),
    )
    return daily_bars.select(
        "symbol", "close_date", col("last_trade.price").alias("close")
    )


def filled_minute_series(trades: DataFrame) -> DataFrame:
    """Forward-fill prices for every minute between a symbol's first and last trade of each day."""
    minute_index = bucket_index("interval_start", MINUTE)
    minutes_to_next = coalesce(
        lead(minute_index).over(_symbol_day_window()) - minute_index, lit(1)
    )
    has_trades = col("stale_minutes") == 0
    return (
        aggregate_by_interval(trades, 1)
        .withColumn("gap", (minutes_to_next - 1).cast("int"))
        .withColumn("stale_minutes", explode(sequence(lit(0), "gap")))
        .select(
            "symbol",
            timestamp_micros((minute_index + col("stale_minutes")) * MINUTE).alias(
                "minute"
            ),
            "last_trade.price",
            when(has_trades, col("volume")).otherwise(0).alias("volume"),
            when(has_trades, col("trade_count")).otherwise(0).alias("trade_count"),
            "stale_minutes",
        )
    )


def interval_returns(trades: DataFrame, minutes: int = 5) -> DataFrame:
    """Compute the ``log_return`` between consecutive closes within each symbol and UTC date.

    ``previous_start`` is the start of the interval containing the previous close.
    """
    close = col("last_trade.price").cast("double")
    return (
        aggregate_by_interval(filter_positive_prices(trades), minutes)
        .select(
            "symbol",
            "interval_start",
            lag("interval_start").over(_symbol_day_window()).alias("previous_start"),
            log(close / lag(close).over(_symbol_day_window())).alias("log_return"),
        )
        .filter(col("log_return").isNotNull())
    )


def realized_volatility(trades: DataFrame, minutes: int = 5) -> DataFrame:
    """Compute the square root of summed squared log returns per symbol and day (not annualized)."""
    return (
        interval_returns(trades, minutes)
        .groupBy("symbol", utc_date("interval_start").alias("trade_date"))
        .agg(
            F.count("*").alias("return_count"),
            sqrt(F.sum(col("log_return") ** 2)).alias("volatility"),
            F.max(F.abs("log_return")).alias("max_abs_return"),
        )
    )


def relative_volume(trades: DataFrame) -> DataFrame:
    """Compare each half-hour slot's volume with the symbol's mean for that slot on prior days."""
    half_hour_volumes = (
        trades.filter(col("volume") > 0)
        .groupBy("symbol", bucket_start("ingested_at", HALF_HOUR).alias("start"))
        .agg(F.sum("volume").alias("volume"))
    )
    slot_volumes = [
        F.sum(when(col("slot") == slot, col("volume")).otherwise(0))
        for slot in range(SESSION_SLOTS)
    ]
    prior_days_window = (
        Window.partitionBy("symbol", "slot")
        .orderBy("session_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        filter_to_session(half_hour_volumes, "start")
        .groupBy("symbol", "session_date")
        .agg(array(*slot_volumes).alias("volumes"))
        .select("symbol", "session_date", posexplode("volumes").alias("slot", "volume"))
        .withColumn("usual_volume", avg("volume").over(prior_days_window))
        .withColumn("ratio", try_divide("volume", "usual_volume"))
    )


def top_movers(trades: DataFrame, minutes: int = 15, count: int = 5) -> DataFrame:
    """Return the top gainers and losers per interval, ranked by open-to-close percent change."""
    rank_window = Window.partitionBy("interval_start", "direction").orderBy(
        F.abs("change_pct").desc(), "symbol"
    )
    return (
        aggregate_by_interval(filter_positive_prices(trades), minutes)
        .withColumn(
            "change_pct", float_change_pct("last_trade.price", "first_trade.price")
        )
        .filter(col("change_pct") != 0)
        .withColumn("direction", when(col("change_pct") > 0, "UP").otherwise("DOWN"))
        .select(
            "interval_start",
            "direction",
            row_number().over(rank_window).alias("place"),
            "symbol",
            col("first_trade.price").alias("first_price"),
            col("last_trade.price").alias("last_price"),
            "change_pct",
        )
        .filter(col("place") <= count)
    )


def aggregate_sliding_windows(trades: DataFrame, minutes: int = 5) -> DataFrame:
    """Aggregate trades by symbol over sliding windows of ``minutes``, with a one-minute slide."""
    window_starts = array(
        *[add_micros("interval_start", -offset * MINUTE) for offset in range(minutes)]
    )
    exploded = aggregate_by_interval(trades, 1).withColumn(
        "window_start", explode(window_starts)
    )
    return merge_tallies(exploded, "symbol", "window_start")


def price_ema(trades: DataFrame, spans: Mapping[str, int] = EMA_SPANS) -> DataFrame:
    """Compute exponential moving averages of minute closes (alpha = 2 / (span + 1), never reset).

    The deviation of the close from the EMA is an exponentially decayed sum of price changes. It is
    a running sum within each time block, initialized from one summary value per preceding block.
    """
    if min(spans.values()) < 2:
        raise ValueError("a span must be at least 2")
    decays = {name: (span - 1) / (span + 1) for name, span in spans.items()}
    close = col("close")
    block_window = Window.partitionBy("symbol", "block").orderBy("minute")
    minute_bars = aggregate_by_interval(filter_positive_prices(trades), 1, "minute")
    price_changes = (
        materialize(
            minute_bars.select(
                "symbol", "minute", col("last_trade.price").alias("close")
            )
        )
        .withColumn("block", bucket_index("minute", _EMA_BLOCK_DURATION))
        .withColumns(
            {
                "step": row_number().over(block_window),
                "change": coalesce(close - lag(close).over(block_window), lit(0)).cast(
                    "double"
                ),
            }
        )
    )
    weights = {name: F.pow(lit(decay), "step") for name, decay in decays.items()}
    deviations = price_changes.withColumns(
        {
            name: F.sum(col("change") / weights[name]).over(block_window)
            * weights[name]
            * decay
            for name, decay in decays.items()
        }
    )
    ema_columns = [
        (
            close.cast("double") - col(name) - col(f"inherited_{name}") * weights[name]
        ).alias(name)
        for name in decays
    ]
    return deviations.join(
        _initial_ema_deviations(deviations, decays), ["symbol", "block"]
    ).select("symbol", "minute", "close", *ema_columns)


def _initial_ema_deviations(
    deviations: DataFrame, decays: Mapping[str, float]
) -> DataFrame:
    """Return each block's first close minus the value of each EMA just before the block."""
    block_summaries = deviations.groupBy("symbol", "block").agg(
        min_by("close", "step").alias("first_close"),
        F.max("step").alias("steps"),
        *[max_by(name, "step").alias(name) for name in ["close", *decays]],
    )
    previous_close = lag("close").over(Window.partitionBy("symbol").orderBy("block"))
    boundary_change = coalesce(col("first_close") - previous_close, lit(0)).cast(
        "double"
    )

    def accumulate_deviations(name: str) -> Column:
        def append_deviation(acc: Column, summary: Column) -> Column:
            initial_deviation = element_at(acc, -1) + summary["jump"]
            decayed_deviation = initial_deviation * F.pow(
                lit(decays[name]), summary["steps"]
            )
            return array_append(acc, decayed_deviation + summary[name])

        return aggregate("ends", array(lit(0.0)), append_deviation)

    return (
        block_summaries.withColumn("jump", boundary_change)
        .groupBy("symbol")
        .agg(
            sort_array(collect_list(struct("block", "jump", "steps", *decays))).alias(
                "ends"
            )
        )
        .withColumns({name: accumulate_deviations(name) for name in decays})
        .select("symbol", inline(arrays_zip("ends", *decays)))
        .select(
            "symbol",
            "ends.block",
            *[
                (col(name) + col("ends.jump")).alias(f"inherited_{name}")
                for name in decays
            ],
        )
    )


def _symbol_day_window() -> WindowSpec:
    return Window.partitionBy("symbol", utc_date("interval_start")).orderBy(
        "interval_start"
    )
