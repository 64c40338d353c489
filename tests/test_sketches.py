"""Check that sketch estimates match exact results within their stated error bounds."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from tests.builders import timestamp_at, make_edge_case_tables, write_input_file
from tests.compare import connect_duckdb, collect_rows
from tickloom.functions.clock import timestamp_literal
from tickloom.operators import sketches
from tickloom.queries import market
from tickloom.queries.shared import UTC_TRADES


@pytest.fixture(scope="module", params=["given", "awkward"])
def data_dir(request, spark, data_root, tmp_path_factory):
    if request.param == "given":
        return str(data_root / "sf0.1")
    edge_case_dir = tmp_path_factory.mktemp("awkward")
    write_input_file(edge_case_dir, "trades", make_edge_case_tables()["trades"])
    return str(edge_case_dir)


def assert_near_rank(values, pct, estimate):
    lower_rank = bisect_left(values, estimate)
    upper_rank = bisect_right(values, estimate)
    assert lower_rank < upper_rank, "the estimate is not one of the values"
    assert lower_rank <= (pct / 100 + 0.001) * len(values)
    assert upper_rank >= (pct / 100 - 0.001) * len(values)


def test_trade_quantiles(spark, data_dir):
    exact = connect_duckdb(data_dir).sql(
        """
        SELECT (symbol, measure), list(value ORDER BY value)
        FROM (SELECT symbol, unnest(['price', 'volume']) AS measure,
                     unnest([price::DOUBLE, volume]) AS value FROM trades) GROUP BY ALL"""
    )
    values = dict(exact.fetchall())
    result = collect_rows(market.approx_trade_quantiles(spark, data_dir))
    assert len({row[:3] for row in result}) == len(result) == 5 * len(values)
    for symbol, measure, pct, count, estimate in result:
        assert count == len(values[symbol, measure])
        assert_near_rank(values[symbol, measure], pct, estimate)


def test_latency_percentiles(spark, data_dir):
    exact = connect_duckdb(data_dir).sql(f"""
        SELECT (date_trunc('hour', ingested_at), stage), list(delay ORDER BY delay)
        FROM (SELECT ingested_at, unnest(['feed', 'store']) AS stage,
                     unnest([if(trade_ts >= 0, micros // 1000 - trade_ts, NULL),
                             epoch_us(stored_at) // 1000 - micros // 1000]) AS delay
              FROM {UTC_TRADES})
        WHERE delay IS NOT NULL GROUP BY ALL""")
    delays = dict(exact.fetchall())
    result = collect_rows(market.approx_latency_percentiles(spark, data_dir))
    assert len({row[:3] for row in result}) == len(result) == 3 * len(delays)
    for hour, stage, pct, count, max_delay, estimate in result:
        assert (count, max_delay) == (len(delays[hour, stage]), delays[hour, stage][-1])
        assert_near_rank(delays[hour, stage], pct, estimate)


def test_distinct_activity(spark, data_dir):
    exact = connect_duckdb(data_dir).sql(f"""
        SELECT period, count(*), count(DISTINCT symbol), count(DISTINCT (symbol, price))
        FROM (SELECT *, unnest([strftime(ingested_at, '%Y-%m-%dT%H'), trade_date::TEXT, 'all'])
                        AS period FROM {UTC_TRADES})
        GROUP BY ALL ORDER BY ALL""")
    result = sorted(collect_rows(market.approx_distinct_activity(spark, data_dir)))
    for approx_row, exact_row in zip(result, exact.fetchall(), strict=True):
        assert approx_row[:2] == exact_row[:2]
        assert approx_row[2:] == pytest.approx(exact_row[2:], rel=0.05, abs=2)


def test_heavy_hitter_sketch_size_and_error_stay_bounded_across_merges(spark):
    rng = random.Random(0)
    exact_counts = Counter()
    counts = None
    for batch in range(3):
        symbols = [str(rng.randrange(3_000)) for _ in range(9_000)] + ["steady"] * 200
        symbols += ["sudden" if batch == 2 else str(batch)] * 600 + ["minor"] * 140
        exact_counts.update(symbols)
        batch_df = spark.createDataFrame(pa.table({"symbol": symbols}))
        batch_counts = sketches.hourly_symbol_counts(
            batch_df.withColumn("appended_at", timestamp_literal(timestamp_at(0)))
        )
        counts = sketches.merge_symbol_counts(
            batch_counts if counts is None else counts.union(batch_counts)
        )
    assert (
        counts.filter(col("symbol").isNotNull()).count()
        <= sketches.HEAVY_HITTER_COUNTERS
    )
    heavy_hitters = collect_rows(sketches.busiest_symbols(counts))
    assert {row[1] for row in heavy_hitters} == {"steady", "sudden", "0", "1"}
    for _, symbol, total, estimate in heavy_hitters:
        assert (
            total == exact_counts.total()
            and 0 <= exact_counts[symbol] - estimate <= total / 400
        )
