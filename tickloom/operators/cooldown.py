"""Throttle the alert log to the notifications that would be sent under a cooldown.

Whether an alert is sent depends on the last one sent, which suggests a sequential scan. However,
each timestamp's successor can be computed independently, and an alert after a gap of at least one
cooldown is always sent. The sent alerts are therefore the nodes reachable from those roots, so a
burst of alerts never has to be processed by a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)

from tickloom.functions.clock import SECOND, add_micros
from tickloom.operators.alert_log import ALERT_KEY
from tickloom.plans.chains import find_reachable_nodes
from tickloom.plans.running import First, Last, Reach, Total, with_running_aggregates
from tickloom.plans.sliding import aggregate_lookback


def alert_cooldown(alerts: DataFrame, seconds: int = 60) -> DataFrame:
    """Return the alerts sent under a cooldown of ``seconds`` per symbol and alert type.

    ``suppressed_count`` counts the alerts suppressed during each cooldown; they do not extend it.
    """
    if seconds <= 0:
        raise ValueError("the cooldown must be positive")
    cooldown_us = seconds * SECOND
    sent_at = timestamp_micros("target")
    # Count the alerts in each cooldown period with a lookback from its last microsecond.
    cooldown_ends = find_reachable_nodes(
        _build_cooldown_edges(alerts, cooldown_us), ALERT_KEY
    ).select(
        *ALERT_KEY,
        sent_at.alias("sent_at"),
        add_micros(sent_at, cooldown_us - 1).alias("created_at"),
        lit(0).alias("id"),
    )
    aggregates = {"sent_id": First("id"), "alerts": Total(lit(1))}
    alert_counts = aggregate_lookback(
        cooldown_ends,
        alerts,
        ALERT_KEY,
        "created_at",
        "id",
        cooldown_us - 1,
        aggregates,
    )
    return alert_counts.select(
        col("sent_id").alias("id"),
        *ALERT_KEY,
        col("sent_at").alias("created_at"),
        (col("alerts") - 1).alias("suppressed_count"),
    )


def _build_cooldown_edges(alerts: DataFrame, cooldown_us: int) -> DataFrame:
    """Build an edge from each alert time to the first one after its cooldown, unless that is a root.

    Each alert yields two events for its key: its creation and its cooldown expiry. An expiry sorts
    before alerts with the same timestamp, so the next alert in order is the edge's target.
    """
    event_time, expired, previous_time, next_time = map(
        col, ["at", "expired", "previous", "upcoming"]
    )
    events = alerts.withColumn("expired", explode(lit([True, False]))).withColumns(
        {
            "at": unix_micros("created_at") + expired.cast("int") * cooldown_us,
            "is_alert": ~expired,
        }
    )
    alert_time = when(~expired, event_time)
    aggregates = {
        "previous": Last(alert_time, Reach.BEFORE),
        "upcoming": First(alert_time, Reach.AFTER),
        "previous_expiry": Last(when(expired, event_time), Reach.BEFORE),
    }
    starts_chain = coalesce(event_time - previous_time >= cooldown_us, lit(True))
    continues_chain = (
        next_time - previous_time < cooldown_us
    ) & ~event_time.eqNullSafe(col("previous_expiry"))
    return (
        with_running_aggregates(events, ALERT_KEY, ["at", "is_alert", "id"], aggregates)
        .filter(when(expired, continues_chain).otherwise(starts_chain))
        .select(
            *ALERT_KEY,
            when(expired, event_time - cooldown_us).alias("source"),
            when(expired, next_time).otherwise(event_time).alias("target"),
        )
    )
