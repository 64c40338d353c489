"""Trade-level intraday metrics per symbol and UTC date."""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    desc,
    floor,
    lag,
    last,
    lit,
    row_number,
    struct,
    try_divide,
    unix_micros,
    when,
)

from tickloom.functions.clock import MINUTE, bucket_start, utc_date
from tickloom.functions.money import (
    average_price,
    notional,
    notional_digits,
    total_notional,
)
from tickloom.operators.bars import filter_positive_prices
from tickloom.plans.running import Highest, Last, Reach, Total, with_running_aggregates
from tickloom.plans.slicing import slice_hot_keys
from tickloom.schemas import TRADE_ORDER

SYMBOL_DAY = ["symbol", "trade_date"]


def with_trade_date(trades: DataFrame) -> DataFrame:
    """Add ``trade_date``, the UTC date on which the trade was ingested."""
    return trades.withColumn("trade_date", utc_date("ingested_at"))


def running_vwap(trades: DataFrame) -> DataFrame:
    """Compare each trade's price with the day's running VWAP, up to and including that trade."""
    aggregates = {
        "running_volume": Total("volume"),
        "running_notional": Total(notional()),
    }
    running_volume = col("running_volume")
    running_notional = col("running_notional")
    # Cross-multiply instead of dividing to keep the comparison exact.
    notional_at_price = col("price") * running_volume
    side = (
        when(running_volume == 0, None)
        .when(notional_at_price == running_notional, "at")
        .when((notional_at_price > running_notional) == (running_volume > 0), "above")
        .otherwise("below")
    )
    return with_running_aggregates(
        with_trade_date(trades), SYMBOL_DAY, TRADE_ORDER, aggregates
    ).select(
        "id",
        "symbol",
        running_volume,
        average_price(running_notional, running_volume).alias("running_vwap"),
        side.alias("side"),
    )


def time_weighted_price(trades: DataFrame) -> DataFrame:
    """Compute the daily TWAP, weighting each price by the time until the next trade."""
    aggregates = {
        "previous_at": Last("ingested_at", Reach.BEFORE),
        "previous_price": Last("price", Reach.BEFORE),
    }
    duration_us = coalesce(
        unix_micros("ingested_at") - unix_micros("previous_at"), lit(0)
    )
    return (
        with_running_aggregates(
            with_trade_date(trades), SYMBOL_DAY, TRADE_ORDER, aggregates
        )
        .groupBy(*SYMBOL_DAY)
        .agg(
            F.count("*").alias("trade_count"),
            F.sum(duration_us).alias("span_us"),
            average_price(
                F.sum(col("previous_price") * duration_us), F.sum(duration_us)
            ).alias("twap"),
        )
    )


def max_drawdown(trades: DataFrame) -> DataFrame:
    """Compute the maximum drawdown per symbol and day, with its peak and trough trades."""
    # Invert time and id so that ties on the highest price resolve to the earliest trade.
    peak_candidate = struct(
        "price",
        bitwise_not(unix_micros("ingested_at")).alias("inverted_time"),
        bitwise_not("id").alias("inverted_id"),
    )
    peak_price = col("peak.price").cast("double")
    drawdown = (peak_price - col("price").cast("double")) / peak_price
    trough_candidate = struct(
        (-drawdown).alias("change"), *TRADE_ORDER, "price", "peak"
    )
    return (
        with_running_aggregates(
            with_trade_date(filter_positive_prices(trades)),
            SYMBOL_DAY,
            TRADE_ORDER,
            {"peak": Highest(peak_candidate)},
        )
        .groupBy(*SYMBOL_DAY)
        .agg(F.min(trough_candidate).alias("trough"))
        .select(
            *SYMBOL_DAY,
            F.abs("trough.change").alias("drawdown"),
            bitwise_not("trough.peak.inverted_id").alias("peak_id"),
            col("trough.peak.price").alias("peak_price"),
            col("trough.id").alias("trough_id"),
            col("trough.price").alias("trough_price"),
        )
    )


def order_flow_imbalance(trades: DataFrame) -> DataFrame:
    """Split per-minute volume into buys and sells by the latest price change (the tick rule)."""
    sides = {"buy_volume": 1, "sell_volume": -1, "unsigned_volume": None}
    volumes = [
        F.sum(when(col("side").eqNullSafe(side), col("volume")).otherwise(0)).alias(
            name
        )
        for name, side in sides.items()
    ]
    buy_volume = col("buy_volume")
    sell_volume = col("sell_volume")
    return (
        _with_side(_filter_executed_trades(trades))
        .groupBy("symbol", bucket_start("ingested_at", MINUTE).alias("minute"))
        .agg(*volumes)
        .withColumn(
            "imbalance", try_divide(buy_volume - sell_volume, buy_volume + sell_volume)
        )
    )


def volume_at_price(trades: DataFrame) -> DataFrame:
    """Compute daily volume per one-cent price level, with cumulative share and a peak flag."""
    cumulative_window = Window.partitionBy(*SYMBOL_DAY).orderBy("price_level")
    day_window = cumulative_window.rowsBetween(*Reach.ALL.value)
    rank_key = struct("volume", (-col("price_level")).alias("cheapness"))
    price_level = floor("price", lit(2)).cast("decimal(10,2)").alias("price_level")
    return (
        _filter_executed_trades(trades)
        .groupBy(*SYMBOL_DAY, price_level)
        .agg(F.sum("volume").alias("volume"), F.count("*").alias("trade_count"))
        .withColumns(
            {
                "cumulative_share": F.sum("volume").over(cumulative_window)
                / F.sum("volume").over(day_window),
                "is_peak": rank_key == F.max(rank_key).over(day_window),
            }
        )
    )


def largest_trades(trades: DataFrame, count: int = 10) -> DataFrame:
    """Return the largest trades by notional per symbol and day, with their share of turnover."""
    executed_trades = _filter_executed_trades(trades)
    turnover = executed_trades.groupBy(*SYMBOL_DAY).agg(
        total_notional().alias("turnover")
    )
    notional_desc = [digit.desc() for digit in reversed(notional_digits())]
    rank_window = Window.partitionBy(*SYMBOL_DAY).orderBy(*notional_desc, *TRADE_ORDER)
    share = col("notional").cast("double") / col("turnover").cast("double")
    # Spark applies the rank limit before the shuffle, so even a hot symbol shuffles few rows.
    return (
        executed_trades.withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= count)
        .withColumn("notional", notional())
        .join(turnover, SYMBOL_DAY)
        .select(
            *SYMBOL_DAY,
            "place",
            "id",
            "price",
            "volume",
            "notional",
            share.alias("turnover_share"),
        )
    )


def _with_side(trades: DataFrame) -> DataFrame:
    """Add ``side``: 1 after an uptick, -1 after a downtick, null before the day's first change.

    A hot-key slice's final state is determined by the last trades at its last two distinct prices.
    The tick rule is first applied to just those trades to get each slice's initial price and side.
    """
    slices = slice_hot_keys(trades, SYMBOL_DAY, TRADE_ORDER)
    empty_state = {"inherited_price": lit(None), "inherited_side": lit(None)}
    slice_window = slices.window().orderBy(*TRADE_ORDER)
    if slices.is_cut is None:
        return _apply_tick_rule(
            slices.spread(trades).withColumns(empty_state), slice_window
        )
    boundary_trades = (
        slices.rows.filter(slices.is_cut)
        .groupBy(*slices.keys, "price")
        .agg(F.max(struct(*TRADE_ORDER)).alias("turn"))
        .withColumn(
            "from_end", row_number().over(slices.window().orderBy(desc("turn")))
        )
        .filter("from_end <= 2")
    )
    lagged_columns = [
        lag(name).over(slices.across()).alias(f"inherited_{name}")
        for name in ("price", "side")
    ]
    initial_states = (
        _apply_tick_rule(
            boundary_trades.withColumns(empty_state),
            Window.partitionBy(*SYMBOL_DAY).orderBy("turn"),
        )
        .filter("from_end = 1")
        .select(*slices.keys, *lagged_columns)
    )
    return _apply_tick_rule(
        slices.attach(slices.spread(slices.rows), initial_states), slice_window
    )


def _apply_tick_rule(trades: DataFrame, window: WindowSpec) -> DataFrame:
    price = col("price")
    previous_price = coalesce(lag("price").over(window), "inherited_price")
    last_tick = last("tick", ignorenulls=True).over(
        window.rowsBetween(*Reach.SO_FAR.value)
    )
    with_ticks = trades.withColumn(
        "tick", when(price > previous_price, 1).when(price < previous_price, -1)
    )
    return with_ticks.withColumn("side", coalesce(last_tick, "inherited_side"))


def _filter_executed_trades(trades: DataFrame) -> DataFrame:
    """Keep trades with a positive price and volume, and add ``trade_date``."""
    return with_trade_date(filter_positive_prices(trades)).filter(col("volume") > 0)
