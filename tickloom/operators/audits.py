"""Audit the feed, topic and trades table for missing, duplicate, late or invalid records."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_max,
    array_min,
    array_size,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    get,
    greatest,
    lag,
    lead,
    least,
    lit,
    sha2,
    shiftright,
    size,
    sort_array,
    stack,
    struct,
    try_validate_utf8,
    unhex,
    unix_micros,
    when,
)

from tickloom.functions.clock import (
    HALF_HOUR,
    HOUR,
    SECOND,
    SESSION_LENGTH,
    bucket_start,
    filter_to_session,
    add_micros,
)
from tickloom.functions.columns import with_columns_evaluated_once
from tickloom.functions.money import UNITS_PER_DOLLAR, exact_pct, price_units
from tickloom.operators.ingest import (
    extract_valid_trades,
    classify_frames,
    decode_messages,
    validate_trades,
)
from tickloom.operators.intraday import SYMBOL_DAY, with_trade_date
from tickloom.plans.lookup import join_lookup
from tickloom.plans.running import (
    First,
    Highest,
    Reach,
    with_running_aggregates,
    with_neighbours,
)
from tickloom.plans.scratch import materialize
from tickloom.schemas import MESSAGE_POSITION, TRADE_FIELDS, TRADE_ORDER

# Consumer groups that start from the latest offset when a partition has no committed offset.
LIVE_GROUPS = ("alerting", "live-relay")


def feed_frame_audit(frames: DataFrame) -> DataFrame:
    """Count frames and ticks by hour and frame kind, accounting for every landed frame."""
    tick_count = coalesce(array_size(array_compact("ticks")), lit(0))
    return (
        classify_frames(frames)
        .select(
            bucket_start("received_at", HOUR).alias("hour_start"),
            "kind",
            tick_count.alias("ticks"),
        )
        .groupBy("hour_start", "kind")
        .agg(
            count("*").alias("frame_count"),
            F.sum("ticks").alias("tick_count"),
            F.max("ticks").alias("max_ticks"),
        )
    )


def watchlist_coverage(trades: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Full outer join watched and traded symbols to show those missing from either side."""
    traded = trades.groupBy("symbol").agg(
        count("*").alias("trade_count"),
        F.sum("volume").alias("total_volume"),
        F.max("ingested_at").alias("last_trade_at"),
    )
    watched = (
        subscriptions.filter(col("symbol").isNotNull())
        .groupBy("symbol")
        .agg(lit(True).alias("watched"), F.min("sent_at").alias("first_sent_at"))
    )
    return watched.join(traded, "symbol", "full").fillna(
        {"watched": False, "trade_count": 0, "total_volume": 0}
    )


def reconcile_topic_with_table(messages: DataFrame, trades: DataFrame) -> DataFrame:
    """Count matched, topic-only and table-only trades per symbol and day, including duplicates."""
    topic_trades = extract_valid_trades(messages).select(
        *TRADE_FIELDS, lit(True).alias("in_topic")
    )
    table_trades = trades.select(*TRADE_FIELDS, lit(False).alias("in_topic"))
    trade_counts = (
        topic_trades.unionByName(table_trades)
        .groupBy(*TRADE_FIELDS)
        .agg(
            count_if("in_topic").alias("sent"),
            count_if(~col("in_topic")).alias("stored"),
        )
    )
    matched = least("sent", "stored")
    return (
        with_trade_date(trade_counts)
        .groupBy(*SYMBOL_DAY)
        .agg(
            F.sum(matched).alias("matched"),
            F.sum(col("sent") - matched).alias("topic_only"),
            F.sum(col("stored") - matched).alias("table_only"),
        )
    )


def find_replayed_trades(trades: DataFrame) -> DataFrame:
    """Find duplicate trades from later batches. Identical trades in the first batch are valid."""
    measures = {"original_id": First("id"), "original_at": First("stored_at")}
    delay_us = unix_micros("stored_at") - unix_micros("original_at")
    return (
        with_running_aggregates(trades, TRADE_FIELDS, ["stored_at", "id"], measures)
        .filter(delay_us > 0)
        .select(
            "id", "original_id", "symbol", "ingested_at", delay_us.alias("delay_us")
        )
    )


def find_retried_messages(messages: DataFrame) -> DataFrame:
    """Find messages whose value is byte-identical to an earlier one in the same partition.

    Producer retries cause these duplicates, but so do identical ticks within a frame, so they are
    reported rather than dropped.
    """
    fingerprints = messages.filter(col("msg_value").isNotNull()).select(
        *MESSAGE_POSITION,
        "appended_at",
        unhex(sha2("msg_value", 256)).alias("fingerprint")
    )
    measures = {
        "original_offset": First("msg_offset"),
        "original_at": First("appended_at"),
    }
    delay_us = unix_micros("appended_at") - unix_micros("original_at")
    return (
        with_running_aggregates(
            fingerprints, ["fingerprint", "msg_partition"], ["msg_offset"], measures
        )
        .filter(col("msg_offset") > col("original_offset"))
        .select(*MESSAGE_POSITION, "original_offset", delay_us.alias("delay_us"))
    )


def reject_report(messages: DataFrame) -> DataFrame:
    """Count messages that fail trade validation by hour, reject reason and partition."""
    hour_window = Window.partitionBy("hour_start")
    hour_start = bucket_start("appended_at", HOUR).alias("hour_start")
    return (
        validate_trades(decode_messages(messages))
        .groupBy(hour_start, "reject_reason", "msg_partition")
        .agg(
            count("*").alias("reject_count"), F.min("msg_offset").alias("first_offset")
        )
        .withColumn(
            "share_of_hour",
            col("reject_count") / F.sum("reject_count").over(hour_window),
        )
        .filter(col("reject_reason").isNotNull())
    )


def partition_balance(messages: DataFrame) -> DataFrame:
    """Report hourly partition skew: each partition's share of messages and its hottest key."""
    hour_start = bucket_start("appended_at", HOUR).alias("hour_start")
    busiest_key = F.min(struct(-col("count"), "msg_key"))["msg_key"]
    hourly_total = F.sum("message_count").over(Window.partitionBy("hour_start"))
    return (
        messages.groupBy(hour_start, "msg_partition", "msg_key")
        .count()
        .groupBy("hour_start", "msg_partition")
        .agg(
            F.sum("count").alias("message_count"),
            count("msg_key").alias("key_count"),
            try_validate_utf8(busiest_key.cast("string")).alias("busiest_key"),
            (F.max("count") / F.sum("count")).alias("busiest_key_share"),
        )
        .withColumn("share_of_hour", col("message_count") / hourly_total)
    )


def latest_committed_offsets(commits: DataFrame) -> DataFrame:
    """Return the last committed ``next_offset`` per group and partition, even after a rewind."""
    latest_offset = F.max(struct("committed_at", "next_offset"))["next_offset"]
    return commits.groupBy("group_name", "msg_partition").agg(
        latest_offset.alias("next_offset")
    )


def consumer_lag(
    commits: DataFrame, messages: DataFrame, live_groups: Sequence[str] = LIVE_GROUPS
) -> DataFrame:
    """Count the messages each consumer group would read from each partition on restart."""
    join_keys = ["group_name", "msg_partition"]
    partitions = (
        commits.select("msg_partition")
        .union(messages.select("msg_partition"))
        .distinct()
        .agg(collect_list("msg_partition"))
    )
    group_offsets = materialize(
        commits.select("group_name")
        .distinct()
        .select("group_name", partitions.scalar().alias("partitions"))
        .select("group_name", explode("partitions").alias("msg_partition"))
        .join(latest_committed_offsets(commits), join_keys, "left")
    )
    is_pending = coalesce(
        col("msg_offset") >= col("next_offset"),
        ~col("group_name").isin(list(live_groups)),
    )
    pending = (
        join_lookup(messages, group_offsets, ["msg_partition"])
        .filter(is_pending)
        .groupBy(*join_keys)
        .agg(
            count("*").alias("pending_count"),
            F.min("appended_at").alias("oldest_pending_at"),
        )
    )
    return group_offsets.join(pending, join_keys, "left").fillna({"pending_count": 0})


def topic_order_audit(messages: DataFrame) -> DataFrame:
    """Report each symbol's partition count and its miskeyed and out-of-order messages."""
    is_miskeyed = ~col("msg_key").eqNullSafe(col("symbol").cast("binary"))
    decoded = materialize(
        decode_messages(messages)
        .filter(col("symbol").isNotNull() & col("ingested_at").isNotNull())
        .select(
            "symbol", *MESSAGE_POSITION, "ingested_at", is_miskeyed.alias("miskeyed")
        )
    )
    measures = {"newest_at": Highest("ingested_at", Reach.SO_FAR)}
    lateness_us = unix_micros("newest_at") - unix_micros("ingested_at")
    return (
        with_running_aggregates(
            decoded, ["symbol", "msg_partition"], ["msg_offset"], measures
        )
        .groupBy("symbol")
        .agg(
            count("*").alias("message_count"),
            count_distinct("msg_partition").cast("int").alias("partition_count"),
            count_if("miskeyed").alias("miskeyed_count"),
            count_if(lateness_us > 0).alias("late_count"),
            F.max(lateness_us).alias("max_lateness_us"),
        )
    )


def feed_outages(trades: DataFrame, seconds: int = 60) -> DataFrame:
    """Find gaps longer than ``seconds`` with no trades during a trading session."""
    # No such gap fits inside a bucket, so only each bucket's first and last trade are needed.
    width_us = math.gcd(seconds * SECOND, HALF_HOUR)
    buckets = trades.groupBy(bucket_start("ingested_at", width_us).alias("start")).agg(
        F.min("ingested_at").alias("first_at"), F.max("ingested_at").alias("last_at")
    )
    session_window = Window.partitionBy("session_date").orderBy("start")
    gap_bounds = filter_to_session(buckets, "start").withColumns(
        {
            "since": coalesce(lag("last_at").over(session_window), "session_start"),
            "until": when(
                lead("start").over(session_window).isNull(),
                add_micros("session_start", SESSION_LENGTH),
            ),
        }
    )
    gaps = stack(lit(2), "since", "first_at", "last_at", "until").alias(
        "gap_start", "gap_end"
    )
    return (
        gap_bounds.select(gaps, "session_date")
        .withColumn("gap_us", unix_micros("gap_end") - unix_micros("gap_start"))
        .filter(col("gap_us") > seconds * SECOND)
    )


def bad_prints(
    trades: DataFrame,
    neighbours_per_side: int = 5,
    min_neighbours: int = 4,
    pct: float = 10,
) -> DataFrame:
    """Find trades priced at or below zero, or over ``pct`` percent off their neighbours' median."""
    price = col("price")
    median = col("median_price")
    neighbour_count = size("neighbours")
    middle_values = [
        get("neighbours", shiftright(neighbour_count - offset, 1)) for offset in (1, 0)
    ]
    exact_median = (middle_values[0] + middle_values[1]).cast("decimal(13,0)") / (
        2 * UNITS_PER_DOLLAR
    )
    exceeds_threshold = F.abs(price - median) * 100 > median * exact_pct(pct)
    is_outlier = (neighbour_count >= min_neighbours) & (median > 0) & exceeds_threshold
    reason = when(price <= 0, "not_positive").when(is_outlier, "outlier")

    # Most trades are close to all their neighbours, so filter them out before computing medians.
    units = col("units")
    low = array_min("neighbours")
    high = array_max("neighbours")
    is_candidate = (units <= 0) | (
        greatest(high - units, units - low) * 200 > low * pct
    )
    trades_with_units = with_trade_date(trades).withColumn("units", price_units())
    candidates = with_neighbours(
        trades_with_units, SYMBOL_DAY, TRADE_ORDER, "units", neighbours_per_side
    ).filter(is_candidate)
    return (
        with_columns_evaluated_once(
            candidates, neighbours=sort_array(array_compact("neighbours"))
        )
        .withColumn("median_price", exact_median.cast("decimal(13,5)"))
        .select("id", "symbol", "price", "median_price", reason.alias("reason"))
        .filter(col("reason").isNotNull())
    )
