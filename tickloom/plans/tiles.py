"""Exact all-pairs comparison of symbol series, without producing a row per pair.

Symbols are hash-partitioned into blocks, and each pair of blocks forms a tile that one task
processes with NumPy. A tile returns a few rows per symbol, so pairs exist only as cells of a
small matrix.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from tickloom.session import register_pickle_by_value

MAX_BLOCK_SYMBOLS = 1_000
MAX_BLOCK_CELLS = 8_000_000


@dataclass(frozen=True)
class Block:
    """Sparse series for a group of symbols, sorted by symbol in code point order.

    ``points`` holds each symbol's values and ``places`` holds their step indices. Both blocks of a
    tile share the same index of ``width`` steps.
    """

    symbols: np.ndarray
    places: list[np.ndarray]
    points: list[np.ndarray]
    width: int

    @cached_property
    def values(self) -> np.ndarray:
        """Dense matrix with a row per symbol and a column per step. Missing values are NaN."""
        matrix = np.full((len(self.symbols), self.width), np.nan)
        for row, step_indices, points in zip(matrix, self.places, self.points):
            row[step_indices] = points
        return matrix


def compare_series(
    points: DataFrame,
    compare: Callable[[Block, Block], pd.DataFrame],
    schema: str,
    dense: bool = True,
) -> DataFrame:
    """Split ``points`` (symbol, step, value) into blocks and call ``compare`` once per block pair.

    Each block is also paired with itself, in which case the same object is passed twice.
    ``points`` is read twice, so materialize it if it is expensive to compute. If ``dense`` is true,
    blocks are sized for their dense ``values`` matrix.
    """
    register_pickle_by_value()
    count_aggs = count_distinct("symbol"), count_distinct("step"), count("*")
    num_symbols, num_steps, num_points = points.agg(*count_aggs).first()
    cells_per_symbol = num_steps if dense else num_points // max(num_symbols, 1)
    num_cores = points.sparkSession.sparkContext.defaultParallelism
    symbols_per_block = max(
        1, min(MAX_BLOCK_SYMBOLS, MAX_BLOCK_CELLS // max(cells_per_symbol, 1))
    )
    num_blocks = max(
        math.ceil(num_symbols / symbols_per_block), math.isqrt(2 * num_cores)
    )

    def compare_tile(key, tile_pdf):
        steps = np.unique(np.concatenate(tile_pdf["steps"].to_numpy()))
        blocks_by_id = {
            block_id: _build_block(block_pdf, steps)
            for block_id, block_pdf in tile_pdf.groupby("block")
        }
        return (
            compare(blocks_by_id[key[0]], blocks_by_id[key[1]])
            if set(key) == set(blocks_by_id)
            else pd.DataFrame()
        )

    tile_cols = ["low_block", "high_block"]
    return (
        points.groupBy("symbol")
        .agg(collect_list(struct("step", "value")).alias("points"))
        .select(
            "symbol",
            col("points.step").alias("steps"),
            col("points.value").alias("values"),
            pmod(xxhash64("symbol"), lit(num_blocks)).alias("block"),
            explode(sequence(lit(0), lit(num_blocks - 1))).alias("partner"),
        )
        .withColumns(
            dict(
                zip(
                    tile_cols, [least("block", "partner"), greatest("block", "partner")]
                )
            )
        )
        .repartition(min(num_blocks * (num_blocks + 1) // 2, 4 * num_cores), *tile_cols)
        .groupBy(*tile_cols)
        .applyInPandas(compare_tile, schema)
    )


def _build_block(block_pdf: pd.DataFrame, steps: np.ndarray) -> Block:
    block_pdf = block_pdf.sort_values("symbol")
    step_indices = [
        np.searchsorted(steps, symbol_steps) for symbol_steps in block_pdf["steps"]
    ]
    return Block(
        block_pdf["symbol"].to_numpy(),
        step_indices,
        list(block_pdf["values"]),
        len(steps),
    )
