"""Price and volume alert rules, evaluated over each symbol's trailing window.

These functions are shared by historical replays and the live alerter.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    format_string,
    inline,
    lit,
    nanvl,
    posexplode,
    struct,
    try_divide,
    when,
)
from pyspark.sql.types import DoubleType

from tickloom.functions import text
from tickloom.functions.clock import MINUTE, SECOND, bucket_index
from tickloom.functions.columns import with_columns_evaluated_once
from tickloom.functions.exact_sums import digits_of, from_digit_sums
from tickloom.functions.money import change_pct, exact_pct, float_change_pct
from tickloom.plans.running import Highest, Lowest, Measure, Reach, Total
from tickloom.plans.sliding import (
    Oldest,
    with_trailing_aggregates,
    with_trailing_aggregates_by_width,
)

# Alert types and their message templates.
PRICE_SPIKE = "price_spike"
VOLUME_SPIKE = "volume_spike"
PRICE_MESSAGE = "%s price %s %s%% in %ss ($%s -> $%s)"
VOLUME_MESSAGE = "%s volume spike: %s (%sx the %ss average of %s)"

MIN_PRIOR_TRADES = 4


@dataclass(frozen=True)
class AlertRules:
    """Window length and thresholds for the alert rules.

    The price rule fires at a move of ``price_pct`` percent or more from the window's oldest
    price. The volume rule fires above ``volume_multiple`` times the mean of the window's earlier
    non-zero volumes, and requires at least four of them.
    """

    window_seconds: int = 60
    price_pct: float = 2.0
    volume_multiple: float = 5.0

    def __post_init__(self):
        if min(self.window_seconds, self.price_pct, self.volume_multiple) <= 0:
            raise ValueError("the window and both thresholds must be positive")


DEFAULT_RULES = AlertRules()


def filter_alertable_trades(trades: DataFrame) -> DataFrame:
    """Keep trades with a non-empty symbol and a non-null price and timestamp."""
    return trades.filter(
        (col("symbol") != "")
        & col("price").isNotNull()
        & col("ingested_at").isNotNull()
    )


def trailing_stats(
    trades: DataFrame,
    seconds: int = DEFAULT_RULES.window_seconds,
    partition_by: Sequence[str] = ("symbol",),
    time_col: str = "ingested_at",
    tie: str = "id",
) -> DataFrame:
    """Add statistics over each alertable trade's trailing window, including the trade itself.

    ``window_count`` is the row count, ``oldest_price`` the first price and ``pct_change`` the
    change from it. ``prior_count`` and ``avg_volume`` cover earlier trades with non-zero volume.
    Double-typed volumes are summed exactly, so the mean does not depend on batching or slicing.
    """
    trades = filter_alertable_trades(trades)
    measures = {"window_count": Total(lit(1)), **_rule_measures()}
    if isinstance(trades.schema["volume"].dataType, DoubleType):
        digits = digits_of(trades, "volume")
        digit_cols = {unit: f"_digit_{index}" for index, unit in enumerate(digits)}
        del measures["prior_volume"]
        measures |= {
            digit_cols[unit]: Total(digit, Reach.BEFORE)
            for unit, digit in digits.items()
        }
        total = from_digit_sums({unit: col(name) for unit, name in digit_cols.items()})
        aggregated = with_trailing_aggregates(
            trades, partition_by, time_col, tie, seconds * SECOND, measures
        )
        return _with_rule_inputs(
            with_columns_evaluated_once(aggregated, prior_volume=total).drop(
                *digit_cols.values()
            )
        )
    return _with_rule_inputs(
        with_trailing_aggregates(
            trades, partition_by, time_col, tie, seconds * SECOND, measures
        )
    )


def price_rule_fires(pct: Column | float) -> Column:
    """Return the price rule as a predicate on the output of :func:`trailing_stats`."""
    # Infinite prices produce NaN, which Spark treats as greater than any number.
    return nanvl(F.abs("pct_change"), lit(0.0)) >= pct


def volume_rule_fires(multiple: Column | float) -> Column:
    """Return the volume rule as a predicate on the output of :func:`trailing_stats`."""
    return (
        (col("prior_count") >= MIN_PRIOR_TRADES)
        & (col("avg_volume") > 0)
        & (col("volume") > col("avg_volume") * multiple)
    )


def price_spikes(trades: DataFrame, rules: AlertRules = DEFAULT_RULES) -> DataFrame:
    """Return trades that trigger the price rule, with ``direction`` and ``message``."""
    return (
        trailing_stats(trades, rules.window_seconds)
        .filter(price_rule_fires(rules.price_pct))
        .select("id", "symbol", "ingested_at", "price", "oldest_price", "pct_change")
        .withColumns(
            {"direction": _price_direction(), "message": _price_message(rules)}
        )
    )


def volume_spikes(trades: DataFrame, rules: AlertRules = DEFAULT_RULES) -> DataFrame:
    """Return trades that trigger the volume rule, with ``ratio`` and ``message``."""
    return (
        trailing_stats(trades, rules.window_seconds)
        .filter(volume_rule_fires(rules.volume_multiple))
        .select("id", "symbol", "ingested_at", "volume", "prior_count", "avg_volume")
        .withColumns({"ratio": _volume_ratio(), "message": _volume_message(rules)})
    )


def explode_fired_rules(
    stats: DataFrame, rules: AlertRules = DEFAULT_RULES
) -> DataFrame:
    """Explode each row of :func:`trailing_stats` into one row per triggered rule, price first.

    Adds ``rule_no`` (0 or 1), ``alert_type``, ``message`` and ``created_at`` (the trade timestamp).
    """
    fired_types = array(
        when(price_rule_fires(rules.price_pct), PRICE_SPIKE),
        when(volume_rule_fires(rules.volume_multiple), VOLUME_SPIKE),
    )
    is_price = col("alert_type") == PRICE_SPIKE
    message = when(is_price, _price_message(rules)).otherwise(_volume_message(rules))
    return (
        stats.select("*", posexplode(fired_types).alias("rule_no", "alert_type"))
        .filter(col("alert_type").isNotNull())
        .withColumns({"message": message, "created_at": col("ingested_at")})
    )


def detect_alerts(
    trades: DataFrame, rules: AlertRules = DEFAULT_RULES, tie: str = "id"
) -> DataFrame:
    """Evaluate both rules in one pass over stored trades, returning up to two alerts per trade."""
    return explode_fired_rules(
        trailing_stats(trades, rules.window_seconds, tie=tie), rules
    ).select(
        col("id").alias("trade_id"),
        "alert_type",
        "symbol",
        "message",
        "price",
        "created_at",
    )


def window_price_swings(
    trades: DataFrame, seconds: int = 60, pct: float = 2
) -> DataFrame:
    """Return trades whose window high is at least ``pct`` percent above its low, compared exactly."""
    measures = {"window_low": Lowest("price"), "window_high": Highest("price")}
    valid_trades = filter_alertable_trades(trades).filter(col("price") > 0)
    low = col("window_low")
    high = col("window_high")
    return (
        with_trailing_aggregates(
            valid_trades, ["symbol"], "ingested_at", "id", seconds * SECOND, measures
        )
        .filter((high - low) * 100 >= low * exact_pct(pct))
        .select(
            "id", "symbol", "price", low, high, change_pct(high, low).alias("swing_pct")
        )
    )


def threshold_sweep(
    trades: DataFrame,
    windows: Sequence[int] = (30, 60, 300),
    price_pcts: Sequence[float] = (1, 2, 3, 5),
    volume_multiples: Sequence[float] = (3, 5, 10, 20),
) -> DataFrame:
    """Backtest each window and threshold pair, counting alerts, symbols and symbol-minutes."""
    rules = [(PRICE_SPIKE, pct, price_rule_fires(pct)) for pct in price_pcts]
    rules += [
        (VOLUME_SPIKE, multiple, volume_rule_fires(multiple))
        for multiple in volume_multiples
    ]
    count_cols = [f"fired_{index}" for index in range(len(rules))]
    any_rule_fires = price_rule_fires(min(price_pcts)) | volume_rule_fires(
        min(volume_multiples)
    )

    windows, measures = sorted(set(windows)), _rule_measures()
    measures_by_width = {
        seconds
        * SECOND: {f"{name}_{seconds}": measure for name, measure in measures.items()}
        for seconds in windows
    }
    window_structs = [
        struct(
            lit(seconds).alias("window_seconds"),
            *[col(f"{name}_{seconds}").alias(name) for name in measures],
        )
        for seconds in windows
    ]
    aggregated = with_trailing_aggregates_by_width(
        filter_alertable_trades(trades),
        ["symbol"],
        "ingested_at",
        "id",
        measures_by_width,
    )
    # Placeholder rows ensure that combinations with no alerts still appear in the result.
    placeholders = trades.sparkSession.range(1).select(
        explode(lit(windows)).alias("window_seconds")
    )
    alerts_per_minute = (
        _with_rule_inputs(
            aggregated.select(*trades.columns, inline(array(*window_structs)))
        )
        .filter(any_rule_fires)
        .groupBy(
            "window_seconds",
            "symbol",
            bucket_index("ingested_at", MINUTE).alias("minute"),
        )
        .agg(
            *[
                count_if(predicate).alias(name)
                for name, (_, _, predicate) in zip(count_cols, rules)
            ]
        )
        .unionByName(placeholders, allowMissingColumns=True)
    )

    rule_structs = [
        struct(
            lit(alert_type).alias("alert_type"),
            lit(threshold).alias("threshold"),
            coalesce(name, lit(0)).alias("fired"),
        )
        for name, (alert_type, threshold, _) in zip(count_cols, rules)
    ]
    group_keys = ["alert_type", "window_seconds", "threshold"]
    return (
        alerts_per_minute.select(
            "window_seconds", "symbol", inline(array(*rule_structs))
        )
        .groupBy(*group_keys, "symbol")
        .agg(
            F.sum("fired").alias("alerts"), count_if(col("fired") > 0).alias("minutes")
        )
        .groupBy(*group_keys)
        .agg(
            F.sum("alerts").alias("alert_count"),
            count_if(col("alerts") > 0).alias("symbol_count"),
            F.sum("minutes").alias("symbol_minutes"),
        )
    )


def _rule_measures() -> dict[str, Measure]:
    return {
        "oldest_price": Oldest("price"),
        "prior_count": Total((col("volume") != 0).cast("int"), Reach.BEFORE),
        "prior_volume": Total("volume", Reach.BEFORE),
    }


def _with_rule_inputs(aggregated: DataFrame) -> DataFrame:
    inputs = {
        "avg_volume": try_divide("prior_volume", "prior_count"),
        "pct_change": float_change_pct("price", "oldest_price"),
    }
    return aggregated.withColumns(inputs).drop("prior_volume")


def _price_direction() -> Column:
    return when(col("pct_change") > 0, "UP").otherwise("DOWN")


def _volume_ratio() -> Column:
    return try_divide("volume", "avg_volume")


def _price_message(rules: AlertRules) -> Column:
    return format_string(
        PRICE_MESSAGE,
        "symbol",
        _price_direction(),
        text.fixed("abs(pct_change)", 2),
        lit(rules.window_seconds),
        text.fixed("oldest_price", 2),
        text.fixed("price", 2),
    )


def _volume_message(rules: AlertRules) -> Column:
    return format_string(
        VOLUME_MESSAGE,
        "symbol",
        text.plain("volume"),
        text.fixed("try_divide(volume, avg_volume)", 1),
        lit(rules.window_seconds),
        text.fixed("avg_volume", 0),
    )
