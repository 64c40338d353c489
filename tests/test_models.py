"""Validate models against reference computations, synthetic patterns and held-out data."""

import math
import random
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.builders import timestamp_at, table, make_trade
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    connect_duckdb,
    collect_rows,
)
from tickloom.functions.clock import timestamp_literal
from tickloom.models import anomalies, baselines, comovement, forecasts, regimes
from tickloom.plans.tiles import Block
from tickloom.queries.alerts import PRICE_SPIKES_SQL
from tickloom.queries.market import FIVE_MINUTE_RETURNS
from tickloom.queries.shared import SESSION_TRADES, TEST_FROM, UTC_TRADES
from tickloom.sources.datasets import read_table

INTERVAL_START = "time_bucket(INTERVAL 5 MINUTES, ingested_at)"
MIDDAY = datetime(2024, 3, 12, 17)


@pytest.fixture(scope="module")
def data_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def trades(spark, data_dir):
    return read_table(spark, data_dir, "trades")


def assert_no_lookahead(predict, trades, predictions):
    """Assert that dropping later trades and repartitioning leaves earlier predictions unchanged."""
    morning_trades = trades.where(col("ingested_at") < timestamp_literal(MIDDAY))
    morning_predictions = predict(morning_trades.repartition(3), TEST_FROM)
    columns = ["symbol", "interval_start", predictions.columns[-1]]
    expected_df = predictions.where(col("interval_start") < timestamp_literal(MIDDAY))
    expected = sorted(collect_rows(expected_df.select(*columns)))
    assert sorted(collect_rows(morning_predictions.select(*columns))) == expected


def test_volume_forecast_beats_naive_baselines(trades, data_dir):
    predictions = forecasts.forecast_volume(trades, TEST_FROM)
    reference_sql = f"""
        WITH sums AS (SELECT symbol, {INTERVAL_START} AS interval_start, sum(volume) AS volume
                      FROM {UTC_TRADES} WHERE volume > 0 GROUP BY ALL)
        SELECT a.*, coalesce(b.volume, 0) AS next_volume FROM sums a LEFT JOIN sums b
          ON a.symbol = b.symbol AND b.interval_start = a.interval_start + INTERVAL 5 MINUTES
        WHERE a.interval_start >= '{TEST_FROM:%F}'"""
    assert_matches_sql(predictions.drop("forecast"), reference_sql, data_dir)
    current, actual, forecast = np.log1p(
        [row[2:] for row in collect_rows(predictions)]
    ).T
    assert forecast.min() >= 0
    assert np.mean((forecast - actual) ** 2) < min(
        actual.var(), np.mean((current - actual) ** 2)
    )
    assert_no_lookahead(forecasts.forecast_volume, trades, predictions)


def test_spike_probabilities_meet_minimum_auc(spark, data_root):
    trades = read_table(spark, str(data_root / "sf0.1"), "trades")
    pdf = forecasts.predict_price_spikes(trades, TEST_FROM).toPandas()
    positives = pdf.spiked_next.sum()
    negatives = (~pdf.spiked_next).sum()
    auc = (
        pdf.probability.rank()[pdf.spiked_next].mean() - (positives + 1) / 2
    ) / negatives
    assert min(positives, negatives) >= 100 and pdf.probability.between(0, 1).all()
    assert auc >= 0.7


def test_spike_labels_match_price_spike_rule(trades, data_dir):
    predictions = forecasts.predict_price_spikes(trades, TEST_FROM)
    reference_sql = f"""
        SELECT *, (symbol, interval_start + INTERVAL 5 MINUTES) IN (
            SELECT (symbol, {INTERVAL_START}) FROM ({PRICE_SPIKES_SQL})) AS spiked_next
        FROM (SELECT symbol, {INTERVAL_START} AS interval_start, count(*) AS trade_count
              FROM {UTC_TRADES} WHERE symbol <> '' AND ingested_at >= '{TEST_FROM:%F}'
              GROUP BY ALL)"""
    assert_matches_sql(predictions.drop("probability"), reference_sql, data_dir)
    assert_no_lookahead(forecasts.predict_price_spikes, trades, predictions)


@pytest.mark.parametrize(
    "gram_limit", [comovement.MAX_GRAM_INTERVALS, 0], ids=["gram", "lanczos"]
)
def test_market_factor_is_the_leading_singular_vector(
    trades, data_dir, gram_limit, monkeypatch
):
    monkeypatch.setattr(comovement, "MAX_GRAM_INTERVALS", gram_limit)
    returns = connect_duckdb(data_dir).sql(f"FROM {FIVE_MINUTE_RETURNS}").df()
    wide = returns.pivot(index="step", columns="symbol", values="log_return").clip(
        -0.02, 0.02
    )
    wide = wide.loc[:, wide.abs().max() > 0]
    _, singular_values, components = np.linalg.svd(wide.fillna(0))
    loadings = components[0] * np.sign(components[0].sum())
    explained_share = singular_values[0] ** 2 / sum(singular_values**2)
    result = (
        comovement.market_factor(trades).toPandas().set_index("symbol").sort_index()
    )
    assert result.return_count.to_dict() == wide.count().to_dict()
    np.testing.assert_allclose(result.loading, loadings, atol=1e-7)
    np.testing.assert_allclose(result.explained_share, explained_share, rtol=1e-9)


def test_symbol_with_constant_returns_has_no_peers(spark):
    rng = random.Random(0)
    closes = {"DOUBLES": [2**n for n in range(24)], "FLAT": [5] * 24}
    closes["A"] = closes["B"] = closes["C"] = [
        rng.randrange(90, 110) for _ in range(24)
    ]
    rows = [
        (n * 300, price, 1, name)
        for name in closes
        for n, price in enumerate(closes[name])
    ]
    trades = table(
        spark, "trades", [make_trade(row_id, *row) for row_id, row in enumerate(rows)]
    )
    expected = [
        (name, peer, 23, 1.0) for name in "ABC" for peer in "ABC" if name != peer
    ]
    assert_same_rows(
        collect_rows(comovement.correlated_peers(trades).drop("place")), expected
    )


def test_volume_baseline_matches_iterative_sigma_clipping(spark):
    rng = random.Random(1)
    sizes = {
        "ON EDGE": [1] * 9 + [2**31 - 1],
        "OVER EDGE": [1] * 10 + [2],
        "EQUAL": [7] * 5,
    }
    sizes["LADDER"] = [1] * 40 + [3**n for n in range(1, 20)]
    for n in range(40):
        sizes[f"S{n}"] = [
            min(int(rng.paretovariate(0.7)), 2**31 - 1) for _ in range(5 * n + 1)
        ]
    expected = []
    for symbol, inliers in sizes.items():
        for iteration in range(len(inliers)):
            n, total = len(inliers), sum(inliers)
            limit = total + math.isqrt(
                9 * (n * sum(size**2 for size in inliers) - total**2)
            )
            if n * max(inliers) <= limit:
                expected.append(
                    (symbol, len(sizes[symbol]), n, total / n, max(inliers), iteration)
                )
                break
            inliers = [size for size in inliers if n * size <= limit]
    rows = [
        make_trade(0, 0, 1, size, symbol)
        for symbol in sizes
        for size in [*sizes[symbol], 0, -5]
    ]
    assert_same_rows(
        collect_rows(baselines.clipped_volume_baseline(table(spark, "trades", rows))),
        expected,
    )


def test_clustering_converges_and_is_deterministic(trades, data_dir):
    counts = connect_duckdb(data_dir).sql(
        f"SELECT symbol, slot, count(*) AS n FROM {SESSION_TRADES} GROUP BY ALL"
    )
    counts = counts.df().pivot(index="symbol", columns="slot", values="n").fillna(0)
    profiles = counts.div(counts.sum(axis=1), axis=0)
    result = (
        baselines.cluster_symbols(trades).toPandas().set_index("symbol").sort_index()
    )
    centroids = profiles.groupby(result.cluster_no).mean().to_numpy()
    distances = np.linalg.norm(profiles.to_numpy()[:, None] - centroids, axis=2)

    assert result.trade_count.to_dict() == counts.sum(axis=1).to_dict()
    assert list(result.cluster_no.unique()) == [0, 1, 2, 3]
    np.testing.assert_allclose(
        result.distance, distances[range(len(result)), result.cluster_no], atol=1e-9
    )
    np.testing.assert_allclose(result.distance, distances.min(axis=1), atol=1e-5)
    rerun_df = baselines.cluster_symbols(trades.repartition(5)).select(
        "symbol", "cluster_no"
    )
    assert dict(collect_rows(rerun_df)) == result.cluster_no.to_dict()


def test_one_cluster_per_profile_when_few_profiles_are_distinct(spark):
    rows = [
        make_trade(n, seconds, symbol=name)
        for n, (name, seconds) in enumerate(zip("CBA", [0, 3_600, 0]))
    ]
    clusters = baselines.cluster_symbols(table(spark, "trades", rows))
    assert sorted(collect_rows(clusters)) == [
        ("A", 1, 0, 0.0),
        ("B", 1, 1, 0.0),
        ("C", 1, 0, 0.0),
    ]


def test_anomaly_scoring_flags_trade_burst_missed_by_rules(spark):
    rng = random.Random(2)
    times = [
        m * 60 + rng.uniform(0, 59)
        for m in range(300)
        for _ in range(rng.randint(3, 6))
    ]
    times += [100 * 60 + rng.uniform(0, 59) for _ in range(150)]
    rows = [
        make_trade(n, time, round(rng.gauss(100, 0.05), 2), rng.randint(80, 120))
        for n, time in enumerate(times)
    ]
    rows.append(make_trade(-1, 200 * 60 + 59.5, 100, 90_000))
    flagged_df = anomalies.score_unusual_trading(table(spark, "trades", rows)).where(
        "is_unusual"
    )
    assert sorted(
        collect_rows(flagged_df.select("minute", "main_factor", "missed_by_rules"))
    ) == [
        (timestamp_at(100 * 60), "trade_rate", True),
        (timestamp_at(200 * 60), "trade_size", False),
    ]


def test_recovers_synthetic_volatility_regimes(spark):
    rng, rows, is_turbulent = random.Random(3), [], {}
    for symbol, scale in {"A": 0.0002, "B": 0.001, "C": 0.004}.items():
        price = 500.0
        for minute in range(1_200):
            is_turbulent[symbol, timestamp_at(minute * 60)] = minute % 200 >= 150
            price *= math.exp(rng.gauss(0, scale * (6 if minute % 200 >= 150 else 1)))
            rows.append(make_trade(len(rows), minute * 60, round(price, 4), 1, symbol))
    regimes_df = regimes.volatility_regimes(
        table(spark, "trades", rows), timestamp_at(800 * 60)
    )
    result = collect_rows(regimes_df.select("symbol", "minute", "regime"))
    assert (
        np.mean([(row[2] == "turbulent") == is_turbulent[row[:2]] for row in result])
        > 0.9
    )
    calm, turbulent = sorted(
        collect_rows(
            regimes_df.select("regime", "stay_probability", "threshold_pct").distinct()
        )
    )
    assert calm[1] > turbulent[1] > 0.9 and turbulent[2] > 3 * calm[2] == 6.0

    truncated_df = table(
        spark, "trades", [row for row in rows if row[5] < timestamp_at(970 * 60)]
    )
    holdout_df = regimes.volatility_regimes(truncated_df, timestamp_at(800 * 60)).where(
        "held_out"
    )
    expected = [
        row
        for row in result
        if timestamp_at(800 * 60) <= row[1] < timestamp_at(970 * 60)
    ]
    assert sorted(
        collect_rows(holdout_df.select("symbol", "minute", "regime"))
    ) == sorted(expected)


def test_empty_cluster_is_reseeded_at_farthest_profile(spark):
    profiles = spark.createDataFrame(
        [([x],) for x in (0.0, 1.0, 2.0, 9.0)], "profile ARRAY<DOUBLE>"
    )
    assert baselines.refine_centroids(profiles, [[3.0], [100.0]], 2) == [[1.0], [9.0]]


def test_minute_shared_by_all_symbols_adds_no_link_candidates():
    minutes = [np.array([0, 1 + n // 2]) for n in range(200)]
    block = Block(np.arange(200), minutes, [], 101)
    candidates = comovement.find_link_candidates(
        block, block, min_shared=2, min_overlap=0.25
    )
    assert [list(indices) for indices in candidates] == [
        [n // 2 * 2, n // 2 * 2 + 1] for n in range(200)
    ]
