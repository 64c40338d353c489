"""Company news digests and news enrichment for alerts."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc,
    lit,
    row_number,
    struct,
    timestamp_seconds,
)

from tickloom.functions.clock import DAY, MINUTE, SECOND, epoch_micros
from tickloom.plans.running import Last, Total
from tickloom.plans.sliding import aggregate_lookback


def get_distinct_articles(
    news: DataFrame, start_date: date = date.min, end_date: date = date.max
) -> DataFrame:
    """Return articles published in an inclusive UTC date range, deduplicated as fetches overlap."""
    start_ts = epoch_micros(start_date) // SECOND
    end_ts = (epoch_micros(end_date) + DAY) // SECOND
    return (
        news.filter(col("published_ts").between(start_ts, end_ts - 1))
        .select(
            "symbol",
            timestamp_seconds("published_ts").alias("published_at"),
            "headline",
        )
        .distinct()
    )


def news_digest(
    news: DataFrame, start_date: date, end_date: date, count: int = 3
) -> DataFrame:
    """Return each symbol's latest headlines and total article count for a date range."""
    articles = get_distinct_articles(news, start_date, end_date)
    rank_window = Window.partitionBy("symbol").orderBy(
        desc("published_at"), asc_nulls_last("headline")
    )
    return (
        articles.select(
            "symbol",
            row_number().over(rank_window).alias("place"),
            "published_at",
            "headline",
        )
        .filter(col("place") <= count)
        .join(
            articles.groupBy("symbol").agg(F.count("*").alias("article_count")),
            "symbol",
        )
    )


def alerts_with_news(
    alerts: DataFrame, news: DataFrame, minutes: int = 30
) -> DataFrame:
    """Enrich each alert with its symbol's article count and latest article in a lookback window."""
    article_counts = (
        get_distinct_articles(news)
        .groupBy("symbol", "published_at")
        .agg(F.count("*").alias("released"), F.min("headline").alias("headline"))
        .withColumns({"created_at": col("published_at"), "id": lit(0)})
    )
    aggregates = {
        "article_count": Total("released"),
        "newest": Last(struct("published_at", "headline")),
    }
    probes = alerts.select("id", "symbol", "created_at")
    return aggregate_lookback(
        probes,
        article_counts,
        ["symbol"],
        "created_at",
        "id",
        minutes * MINUTE,
        aggregates,
    ).select("id", "symbol", "article_count", "newest.*")
