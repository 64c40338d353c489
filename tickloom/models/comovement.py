"""Symbol co-movement: correlated peers, co-alert groups, beta and the market factor."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.mllib.linalg.distributed import RowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    flatten,
    greatest,
    lead,
    least,
    lit,
    median,
    regr_r2,
    regr_slope,
    row_number,
    sort_array,
    sqrt,
    struct,
    unix_micros,
    when,
)

from tickloom.functions.clock import MINUTE, bucket_index
from tickloom.operators.alert_rules import PRICE_SPIKE
from tickloom.operators.bars import interval_returns
from tickloom.plans.components import find_connected_components
from tickloom.plans.scratch import materialize
from tickloom.plans.tiles import Block, compare_series

# Up to this many intervals, build the Gram matrix (32 MB) in one pass; otherwise use Lanczos.
MAX_GRAM_INTERVALS = 2_000
_LANCZOS_VECTORS = 8

# Below this fraction of the sum of squares, catastrophic cancellation makes a variance unreliable.
_CANCELLED = 1e-4


def correlated_peers(
    trades: DataFrame, count: int = 3, min_shared: int = 20
) -> DataFrame:
    """Return each symbol's top peers, ranked by return correlation over their shared intervals."""
    candidates = compare_series(
        _materialize_returns(trades),
        partial(_top_peers_in_tile, count=count, min_shared=min_shared),
        "symbol STRING, peer STRING, shared_count BIGINT, correlation DOUBLE",
    )
    rank_window = Window.partitionBy("symbol").orderBy(desc("correlation"), "peer")
    rank = row_number().over(rank_window).alias("place")
    return candidates.select(
        "symbol", rank, "peer", "shared_count", "correlation"
    ).where(col("place") <= count)


def co_alert_groups(
    alerts: DataFrame, min_shared: int = 2, min_overlap: float = 0.25
) -> DataFrame:
    """Group symbols into connected components by the overlap of their price alert minutes.

    Two symbols are linked if they share at least ``min_shared`` minutes with a Jaccard similarity
    of at least ``min_overlap``. Symbols with fewer minutes are excluded from matching, and only
    candidate pairs of the remaining symbols are compared.
    """
    alert_minutes = materialize(
        alerts.where(col("alert_type") == PRICE_SPIKE)
        .select("symbol", bucket_index("created_at", MINUTE).alias("step"))
        .distinct()
    )
    minute_counts = alert_minutes.groupBy("symbol").agg(
        F.count("*").alias("alert_minutes")
    )
    eligible = alert_minutes.join(
        minute_counts.where(col("alert_minutes") >= min_shared), "symbol", "semi"
    )
    tile_components = materialize(
        compare_series(
            eligible.withColumn("value", lit(1.0)),
            partial(
                _find_tile_components, min_shared=min_shared, min_overlap=min_overlap
            ),
            "symbol STRING, links BIGINT, anchor STRING",
            dense=False,
        )
    )
    roots = find_connected_components(
        tile_components.select("symbol", "anchor")
    ).withColumnRenamed("node", "symbol")
    group_sizes = roots.groupBy(col("root").alias("group_symbol")).agg(
        (F.count("*") + 1).alias("group_size")
    )
    link_counts = tile_components.groupBy("symbol").agg(
        F.sum("links").alias("link_count")
    )
    return (
        minute_counts.join(link_counts, "symbol", "left")
        .join(roots, "symbol", "left")
        .withColumn("group_symbol", coalesce("root", "symbol"))
        .join(group_sizes, "group_symbol", "left")
        .fillna({"link_count": 0, "group_size": 1})
        .select("symbol", "alert_minutes", "link_count", "group_symbol", "group_size")
    )


def market_beta(
    trades: DataFrame, min_symbols: int = 3, min_intervals: int = 20
) -> DataFrame:
    """Estimate each symbol's OLS beta, using each interval's median return as the market return."""
    returns = _materialize_returns(trades)
    market_returns = (
        returns.groupBy("step")
        .agg(median("value").alias("market"), F.count("*").alias("symbols"))
        .where(col("symbols") >= min_symbols)
    )
    has_variance = (F.min("value") < F.max("value")) & (
        F.min("market") < F.max("market")
    )
    return (
        returns.join(market_returns, "step")
        .groupBy("symbol")
        .agg(
            F.count("*").alias("interval_count"),
            regr_slope("value", "market").alias("beta"),
            when(has_variance, least(regr_r2("value", "market"), lit(1.0))).alias(
                "r_squared"
            ),
        )
        .where((col("interval_count") >= min_intervals) & col("r_squared").isNotNull())
    )


def market_factor(trades: DataFrame, clip_limit: float = 0.02) -> DataFrame:
    """Compute each symbol's loading on the leading factor of returns clipped to ``clip_limit``.

    The loadings are the leading singular vector of the symbol-by-interval matrix. Only vectors
    indexed by interval are collected to the driver, so their length depends only on the time range.
    """
    value = col("value")
    returns = _materialize_returns(trades).withColumn(
        "value", greatest(lit(-clip_limit), least(value, lit(clip_limit)))
    )
    scores = materialize(
        returns.join(_factor_series(returns.where(value != 0)), "step", "left")
        .groupBy("symbol")
        .agg(
            F.count("*").alias("return_count"),
            F.sum(value * col("weight")).alias("score"),
            F.sum(value * value).alias("energy"),
        )
        .where(col("energy") > 0)
    )
    explained = F.sum(col("score") ** 2)
    factor_stats = scores.agg(
        struct(
            (when(F.sum("score") < 0, -1).otherwise(1) * sqrt(explained)).alias(
                "length"
            ),
            least(explained / F.sum("energy"), lit(1.0)).alias("share"),
        )
    )
    return scores.withColumn("overall", factor_stats.scalar()).select(
        "symbol",
        "return_count",
        (col("score") / col("overall.length")).alias("loading"),
        col("overall.share").alias("explained_share"),
    )


def _materialize_returns(trades: DataFrame) -> DataFrame:
    step = unix_micros("interval_start").alias("step")
    return materialize(
        interval_returns(trades).select(
            "symbol", step, col("log_return").alias("value")
        )
    )


def _factor_series(returns: DataFrame) -> DataFrame:
    """Return the leading right singular vector as one (step, weight) row per interval."""
    spark = returns.sparkSession
    steps = np.sort(returns.select("step").distinct().toArrow()["step"].to_numpy())
    weights = np.ones(len(steps))
    if len(steps) > 1:
        step_indices = spark.createDataFrame(
            pa.table({"step": steps, "place": np.arange(len(steps))})
        )
        matrix = _build_row_matrix(returns.join(step_indices, "step"), len(steps))
        if len(steps) <= MAX_GRAM_INTERVALS:
            weights = np.linalg.eigh(
                matrix.computeGramianMatrix().toArray()
            ).eigenvectors[:, -1]
        else:
            weights = matrix.computeSVD(min(_LANCZOS_VECTORS, len(steps))).V.toArray()[
                :, 0
            ]
    return spark.createDataFrame(pa.table({"step": steps, "weight": weights}))


def _build_row_matrix(entries: DataFrame, num_cols: int) -> RowMatrix:
    """Build a distributed matrix with one row per symbol, filling missing entries with zero."""

    def zeros(count: Column) -> Column:
        return array_repeat(lit(0.0), count.cast("int"))

    next_index = lead("place", default=num_cols).over(
        Window.partitionBy("symbol").orderBy("place")
    )
    segment = array_prepend(zeros(next_index - col("place") - 1), col("value"))
    segments = sort_array(collect_list(struct("place", "stretch")))["stretch"]
    rows = (
        entries.withColumn("stretch", segment)
        .groupBy("symbol")
        .agg(
            array_to_vector(concat(zeros(F.min("place")), flatten(segments))).alias(
                "row"
            )
        )
    )
    return RowMatrix(
        MLUtils.convertVectorColumnsFromML(rows.select("row")), numCols=num_cols
    )


def _top_peers_in_tile(
    left: Block, right: Block, count: int, min_shared: int
) -> pd.DataFrame:
    """Return each symbol's most correlated peers within a tile."""
    shared_counts, correlation = _pairwise_correlations(
        left.values, right.values, min_shared
    )
    directions = [(left, right, shared_counts, correlation)]
    if left is right:
        np.fill_diagonal(correlation, np.nan)
        correlation[:] = np.minimum(correlation, correlation.T)
    else:
        directions.append((right, left, shared_counts.T, correlation.T))
    results = []
    for source, target, counts, scores in directions:
        peers = np.argsort(-scores, axis=1, kind="stable")[:, :count]
        indices = np.repeat(np.arange(len(peers)), peers.shape[1]), peers.ravel()
        columns = {
            "symbol": source.symbols[indices[0]],
            "peer": target.symbols[indices[1]],
        }
        columns |= {"shared_count": counts[indices], "correlation": scores[indices]}
        results.append(pd.DataFrame(columns))
    return pd.concat(results).dropna()


def _pairwise_correlations(
    x: np.ndarray, y: np.ndarray, min_shared: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return shared counts and Pearson correlations between all rows of ``x`` and ``y``."""
    x_mask = (~np.isnan(x)).astype(float)
    y_mask = (~np.isnan(y)).astype(float)
    x, y = np.nan_to_num(x), np.nan_to_num(y)
    shared_counts = x_mask @ y_mask.T
    x_sum, y_sum = x @ y_mask.T, x_mask @ y.T
    x_sum_sq = x**2 @ y_mask.T
    y_sum_sq = x_mask @ y.T**2
    with np.errstate(divide="ignore", invalid="ignore"):
        x_centered_ss = x_sum_sq - x_sum**2 / shared_counts
        y_centered_ss = y_sum_sq - y_sum**2 / shared_counts
        correlation = (x @ y.T - x_sum * y_sum / shared_counts) / np.sqrt(
            x_centered_ss * y_centered_ss
        )

    is_valid = (shared_counts >= min_shared) & (x_sum_sq > 0) & (y_sum_sq > 0)
    is_unstable = (x_centered_ss < _CANCELLED * x_sum_sq) | (
        y_centered_ss < _CANCELLED * y_sum_sq
    )
    for i, j in np.argwhere(is_valid & is_unstable):
        pair = np.stack([x[i], y[j]])[:, x_mask[i] * y_mask[j] > 0]
        correlation[i, j] = (
            np.corrcoef(pair)[0, 1] if np.ptp(pair, axis=1).all() else np.nan
        )
    return shared_counts.astype(np.int64), np.where(
        is_valid, np.clip(correlation, -1, 1), np.nan
    )


def find_link_candidates(
    left: Block, right: Block, min_shared: int, min_overlap: float
) -> Iterator[np.ndarray]:
    """Yield the indices of candidate right symbols for each left symbol, using prefix filtering.

    With minutes sorted by ascending frequency, linked symbols must have enough minutes remaining
    from their first shared minute onward. Only the prefix of rarest minutes is therefore indexed.
    A symbol's most frequent minute, such as a market-wide spike, produces no candidates unless a
    single shared minute is enough for a link.
    """
    frequencies = np.bincount(np.concatenate(left.places + right.places))

    def get_prefix(minutes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        remaining = np.arange(len(minutes), 0, -1)
        in_prefix = (remaining >= min_shared) & (
            remaining >= min_overlap * len(minutes)
        )
        return (
            minutes[np.lexsort((minutes, frequencies[minutes]))][in_prefix],
            remaining[in_prefix],
        )

    prefixes = list(map(get_prefix, right.places))
    sizes = np.array(list(map(len, right.places)))
    prefix_minutes, remaining = map(np.concatenate, zip(*prefixes))
    symbol_indices = np.repeat(
        np.arange(len(sizes)), [len(prefix) for prefix, _ in prefixes]
    )
    minute_order = np.argsort(prefix_minutes)
    inverted_index = np.split(
        minute_order,
        np.searchsorted(prefix_minutes[minute_order], np.arange(1, right.width)),
    )
    for minutes in left.places:
        prefix, left_remaining = get_prefix(minutes)
        postings = [inverted_index[minute] for minute in prefix]
        hits = np.concatenate([minute_order[:0], *postings])
        max_shared = np.minimum(
            remaining[hits], np.repeat(left_remaining, list(map(len, postings)))
        )
        min_union = len(minutes) + sizes[symbol_indices[hits]] - max_shared
        yield np.unique(symbol_indices[hits][max_shared >= min_overlap * min_union])


def _find_tile_components(
    left: Block, right: Block, min_shared: int, min_overlap: float
) -> pd.DataFrame:
    """Return each linked symbol's link count and component root (``anchor``) within a tile."""
    adjacency = np.zeros((len(left.symbols), len(right.symbols)), bool)
    candidates = find_link_candidates(left, right, min_shared, min_overlap)
    for row, left_minutes, right_indices in zip(adjacency, left.places, candidates):
        if len(right_indices):
            right_minutes = [right.places[index] for index in right_indices]
            sizes = np.array(list(map(len, right_minutes)))
            is_shared = np.isin(
                np.concatenate(right_minutes), left_minutes, kind="table"
            )
            shared_counts = np.add.reduceat(
                is_shared, np.cumsum(sizes) - sizes, dtype=np.int64
            )
            union_sizes = len(left_minutes) + sizes - shared_counts
            row[right_indices] = (shared_counts >= min_shared) & (
                shared_counts >= min_overlap * union_sizes
            )
    symbols = left.symbols
    if left is right:
        np.fill_diagonal(adjacency, False)
    else:
        symbols = np.concatenate([left.symbols, right.symbols])
        adjacency = np.pad(adjacency, [(0, len(right.symbols)), (len(left.symbols), 0)])
        adjacency = adjacency | adjacency.T

    link_counts = adjacency.sum(axis=1)
    roots = np.full(len(symbols), -1)
    for seed in np.argsort(symbols):
        frontier = [seed] if link_counts[seed] and roots[seed] < 0 else []
        while len(frontier):
            roots[frontier] = seed
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    return pd.DataFrame(
        {"symbol": symbols, "links": link_counts, "anchor": symbols[roots]}
    )[link_counts > 0]
