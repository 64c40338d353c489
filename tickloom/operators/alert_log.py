"""Alert log reports covering clustering, severity, follow-through and reconciliation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lag,
    least,
    length,
    lit,
    min_by,
    nullif,
    regexp_extract,
    startswith,
    struct,
    substr,
    unix_micros,
    when,
)

from tickloom.functions.clock import (
    HOUR,
    MINUTE,
    SECOND,
    bucket_index,
    bucket_start,
    add_micros,
)
from tickloom.functions.money import change_pct
from tickloom.operators.alert_rules import (
    DEFAULT_RULES,
    PRICE_SPIKE,
    VOLUME_SPIKE,
    AlertRules,
    detect_alerts,
)
from tickloom.operators.bars import filter_positive_prices
from tickloom.plans.running import (
    First,
    Highest,
    Last,
    Lowest,
    Reach,
    Total,
    with_running_aggregates,
)
from tickloom.plans.scratch import materialize
from tickloom.plans.sliding import aggregate_lookback

ALERT_KEY = ["symbol", "alert_type"]

# Match the message text after the symbol. Both message patterns capture five groups.
_NUMBER_PATTERN = r"(-?[0-9]+(?:\.[0-9]+)?)"
_SECONDS_PATTERN = r"([0-9]{1,9})s"
_PRICE_MESSAGE_PATTERN = rf"^ price (UP|DOWN) {_NUMBER_PATTERN}% in {_SECONDS_PATTERN} \(\${_NUMBER_PATTERN} -> \${_NUMBER_PATTERN}\)\z"
_VOLUME_MESSAGE_PATTERN = rf"^ volume spike: (){_NUMBER_PATTERN} \({_NUMBER_PATTERN}x the {_SECONDS_PATTERN} average of {_NUMBER_PATTERN}\)\z"


def alert_episodes(alerts: DataFrame, gap_seconds: int = 60) -> DataFrame:
    """Sessionize alerts by symbol and type into episodes, split at gaps over ``gap_seconds``."""
    gap_us = gap_seconds * SECOND
    alert = struct("created_at", "id", "price")
    # A bucket as wide as the gap cannot span two episodes, so pre-aggregate bursts per bucket.
    buckets = alerts.groupBy(
        *ALERT_KEY, bucket_index("created_at", gap_us).alias("bucket")
    ).agg(
        F.min(alert).alias("first"),
        F.max(alert).alias("last"),
        count("*").alias("alert_count"),
        F.min("price").alias("low"),
        F.max("price").alias("high"),
    )
    bucket_window = Window.partitionBy(*ALERT_KEY).orderBy("bucket")
    is_new_episode = col("first.created_at") > add_micros(
        lag("last.created_at").over(bucket_window), gap_us
    )
    first, last = F.min("first"), F.max("last")
    episodes = (
        buckets.withColumn("opens", is_new_episode)
        .withColumn("episode", count_if("opens").over(bucket_window))
        .groupBy(*ALERT_KEY, "episode")
        .agg(
            first["id"].alias("first_id"),
            first["created_at"].alias("started_at"),
            last["created_at"].alias("ended_at"),
            F.sum("alert_count").alias("alert_count"),
            first["price"].alias("first_price"),
            last["price"].alias("last_price"),
            F.min("low").alias("low"),
            F.max("high").alias("high"),
        )
    )
    return episodes.select("first_id", *episodes.drop("first_id", "episode").columns)


def alert_severity(alerts: DataFrame) -> DataFrame:
    """Parse direction and magnitude from the message text, the only place they are stored."""
    is_price = col("alert_type") == PRICE_SPIKE
    message_body = substr("message", length("symbol") + 1)
    is_parseable = startswith("message", "symbol") & (
        (is_price & message_body.rlike(_PRICE_MESSAGE_PATTERN))
        | (
            (col("alert_type") == VOLUME_SPIKE)
            & message_body.rlike(_VOLUME_MESSAGE_PATTERN)
        )
    )

    def extract_group(price_group: int, volume_group: int) -> Column:
        extracted = when(
            is_price, regexp_extract(message_body, _PRICE_MESSAGE_PATTERN, price_group)
        ).otherwise(regexp_extract(message_body, _VOLUME_MESSAGE_PATTERN, volume_group))
        return when(col("parsed"), nullif(extracted, lit("")))

    return alerts.withColumn("parsed", is_parseable).select(
        "id",
        "alert_type",
        "parsed",
        extract_group(1, 1).alias("direction"),
        extract_group(2, 3).cast("double").alias("magnitude"),
        extract_group(3, 4).cast("int").alias("window_seconds"),
        extract_group(4, 5).cast("double").alias("baseline"),
        extract_group(5, 2).cast("double").alias("observed"),
    )


def alert_follow_through(
    alerts: DataFrame, trades: DataFrame, horizons: Sequence[int] = (60, 300, 1800)
) -> DataFrame:
    """Find the last trade and forward return within each horizon (seconds) after each alert."""
    horizon = col("horizon_seconds")
    exploded_horizons = explode(lit(sorted(set(horizons))))
    probes = alerts.select(
        *ALERT_KEY,
        "id",
        "price",
        "created_at",
        exploded_horizons.alias("horizon_seconds"),
    ).withColumn("at", add_micros("created_at", horizon.cast("bigint") * SECOND))
    # A horizon of 0 identifies trade rows and sorts them before probes with the same timestamp.
    trade_events = filter_positive_prices(trades).select(
        "symbol",
        "id",
        "price",
        lit(0).alias("horizon_seconds"),
        col("ingested_at").alias("at"),
    )
    measures = {"trade": Last(when(horizon == 0, struct("at", "id", "price")))}
    events = probes.unionByName(trade_events, allowMissingColumns=True)
    return (
        with_running_aggregates(
            events, ["symbol"], ["at", "horizon_seconds", "id"], measures
        )
        .filter(horizon > 0)
        .withColumn("trade", when(col("trade.at") > col("created_at"), col("trade")))
        .select(
            col("id").alias("alert_id"),
            horizon,
            *ALERT_KEY,
            col("trade.id").alias("trade_id"),
            col("trade.price").alias("later_price"),
            when(col("price") > 0, change_pct("trade.price", "price")).alias(
                "return_pct"
            ),
        )
    )


def trading_after_alerts(
    alerts: DataFrame, trades: DataFrame, seconds: int = 60
) -> DataFrame:
    """Add count, volume and price range of the trades in the ``seconds`` after each alert."""
    probes = alerts.withColumn(
        "ingested_at", add_micros("created_at", seconds * SECOND)
    )
    trade_events = trades.select("id", "symbol", "ingested_at", "price", "volume")
    measures = {
        "trade_count": Total(lit(1)),
        "volume": Total("volume"),
        "low": Lowest("price"),
        "high": Highest("price"),
    }
    # Shorten the window by one microsecond to exclude trades at the alert's timestamp.
    width_us = seconds * SECOND - 1
    enriched_alerts = aggregate_lookback(
        probes, trade_events, ["symbol"], "ingested_at", "id", width_us, measures
    )
    return enriched_alerts.drop("ingested_at")


def alert_log_audit(
    alerts: DataFrame,
    trades: DataFrame,
    rules: AlertRules = DEFAULT_RULES,
    tolerance_seconds: int = 60,
) -> DataFrame:
    """Reconcile logged and replayed alerts, with hourly total and unmatched counts for each."""
    columns = [*ALERT_KEY, "created_at", "id"]
    replayed = materialize(
        detect_alerts(trades, rules)
        .withColumnRenamed("trade_id", "id")
        .select(*columns)
    )
    all_alerts = alerts.select(*columns, lit(True).alias("logged")).unionByName(
        replayed.withColumn("logged", lit(False))
    )
    created_us = unix_micros("created_at")
    source_filters = {"logged": col("logged"), "replayed": ~col("logged")}
    measures = {}
    for name, is_from_source in source_filters.items():
        measures[f"previous_{name}"] = Last(when(is_from_source, created_us))
        measures[f"next_{name}"] = First(when(is_from_source, created_us), Reach.AFTER)

    def has_no_match_in(source: str) -> Column:
        distance_us = least(
            created_us - col(f"previous_{source}"), col(f"next_{source}") - created_us
        )
        return coalesce(distance_us > tolerance_seconds * SECOND, lit(True))

    return (
        with_running_aggregates(
            all_alerts, ALERT_KEY, ["created_at", "logged", "id"], measures
        )
        .groupBy(*ALERT_KEY, bucket_start("created_at", HOUR).alias("hour_start"))
        .agg(
            count_if(source_filters["logged"]).alias("logged_count"),
            count_if(source_filters["replayed"]).alias("replayed_count"),
            count_if(source_filters["replayed"] & has_no_match_in("logged")).alias(
                "missed_count"
            ),
            count_if(source_filters["logged"] & has_no_match_in("replayed")).alias(
                "unexplained_count"
            ),
        )
    )


def market_wide_alerts(
    alerts: DataFrame,
    trades: DataFrame,
    min_symbols: int = 3,
    breadth_denominator: int = 20,
) -> DataFrame:
    """Return the minutes with market-wide price alerts.

    Alerts must cover at least ``min_symbols`` symbols and at least ``1 / breadth_denominator``
    of the active symbols.
    """
    price_alerts = alerts.filter(col("alert_type") == PRICE_SPIKE).withColumn(
        "minute", bucket_start("created_at", MINUTE)
    )
    candidate_minutes = (
        price_alerts.groupBy("minute")
        .agg(
            count("*").alias("alert_count"),
            count_distinct("symbol").alias("alerted_symbols"),
            min_by("symbol", struct("created_at", "id")).alias("first_symbol"),
        )
        .filter(col("alerted_symbols") >= min_symbols)
    )
    active_symbol_counts = (
        trades.select(bucket_start("ingested_at", MINUTE).alias("minute"), "symbol")
        .union(price_alerts.select("minute", "symbol"))
        .groupBy("minute")
        .agg(count_distinct("symbol").alias("active_symbols"))
    )
    breadth = (col("alerted_symbols") / col("active_symbols")).alias("breadth")
    return (
        candidate_minutes.join(active_symbol_counts, "minute")
        .filter(col("alerted_symbols") * breadth_denominator >= col("active_symbols"))
        .select(
            "minute",
            "alert_count",
            "alerted_symbols",
            "active_symbols",
            breadth,
            "first_symbol",
        )
    )
