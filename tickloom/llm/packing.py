"""Shortest-pack-first histogram packing (Krell et al., 2021).

The packing plan is built from the length histogram alone, which has at most one row per possible
length, so its size is independent of the corpus size. Each piece is then assigned to a slot by its
rank among pieces of the same length.
"""

import heapq
from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    bit_count,
    broadcast,
    col,
    collect_list,
    concat,
    flatten,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tickloom.plans.scratch import materialize

# Pieces of the same length are salted into this many buckets so they can be ranked in parallel.
RANK_BUCKETS = 1024
# A plan has at most 3 patterns per length and sqrt(2 * capacity) runs per pattern.
MAX_BROADCAST_RUNS = 400_000

_RUN_COLUMNS = [
    "length",
    "first_rank",
    "end_rank",
    "repeats",
    "first_sequence",
    "first_offset",
]


@dataclass(frozen=True, order=True)
class Pattern:
    """A layout shared by ``sequences`` sequences: ``used`` tokens in (length, repeats) ``runs``."""

    used: int
    runs: tuple[tuple[int, int], ...]
    sequences: int

    def with_piece(self, length: int, num_sequences: int) -> "Pattern":
        """Return a pattern for ``num_sequences`` with one more piece, no longer than the last."""
        *prefix, (last, repeats) = self.runs
        runs = (
            (*prefix, (last, repeats + 1))
            if last == length
            else (*self.runs, (length, 1))
        )
        return Pattern(self.used + length, runs, num_sequences)


def plan_patterns(histogram: Mapping[int, int], capacity: int) -> list[Pattern]:
    """Assign pieces, longest first, to the shortest sequence with enough remaining capacity.

    A new sequence is opened only when a piece fits in no existing one. Sequences with the same
    layout are tracked as one pattern with a count, so the cost does not grow with the piece count.
    """
    if not all(length is not None and 0 < length <= capacity for length in histogram):
        raise ValueError(f"every piece needs a length from 1 to {capacity}")
    patterns: list[Pattern] = []
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining and patterns and patterns[0].used + length <= capacity:
            shortest = heapq.heappop(patterns)
            assigned = min(remaining, shortest.sequences)
            heapq.heappush(patterns, shortest.with_piece(length, assigned))
            if assigned < shortest.sequences:
                heapq.heappush(
                    patterns, replace(shortest, sequences=shortest.sequences - assigned)
                )
            remaining -= assigned
        num_full, remainder = divmod(remaining, capacity // length)
        for repeats, count in (capacity // length, num_full), (remainder, 1):
            if repeats and count:
                heapq.heappush(
                    patterns, Pattern(length * repeats, ((length, repeats),), count)
                )
    return sorted(patterns, reverse=True)


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece (``doc_id``, ``start``, ``length``) a ``sequence_id`` and an ``offset``.

    Sequences are numbered from 0, fullest first, and filled without gaps. Pieces of equal length
    are assigned in a deterministic pseudo-random order, so the result is independent of
    partitioning and adjacent documents are spread out. Every row is assigned, including duplicates.
    Other columns pass through, except that existing ``sequence_id`` and ``offset`` columns are
    replaced. Empty input produces empty output.
    """
    pieces = materialize(pieces.drop("sequence_id", "offset"))
    histogram = pieces.groupBy("length").count().take(capacity + 1)
    runs = list(_iter_pattern_runs(plan_patterns(dict(histogram), capacity)))
    columns = [
        pa.array([run[i] for run in runs], pa.int64()) for i in range(len(_RUN_COLUMNS))
    ]
    plan = pieces.sparkSession.createDataFrame(pa.table(columns, _RUN_COLUMNS))
    if len(runs) <= MAX_BROADCAST_RUNS:
        plan = broadcast(plan)
    return (
        _rank_pieces(pieces)
        .join(plan, "length")
        .filter("rank >= first_rank AND rank < end_rank")
        .selectExpr(
            "piece.*",
            "first_sequence + (rank - first_rank) DIV repeats AS sequence_id",
            "first_offset + (rank - first_rank) % repeats * length AS offset",
        )
    )


def assemble_sequences(
    packed_pieces: DataFrame, capacity: int, pad_id: int
) -> DataFrame:
    """Aggregate pieces by ``sequence_id`` into concatenated ``ids``, ``doc_ids`` and ``lengths``.

    Token ids are padded to ``capacity`` unless their count is already a power of two.
    """
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    num_tokens = col("used")
    padding = (
        when(bit_count(num_tokens) == 1, 0).otherwise(capacity - num_tokens).cast("int")
    )
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"), F.sum("length").alias("used"))
        .select(
            "sequence_id",
            concat(flatten("pieces.ids"), array_repeat(lit(pad_id), padding)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
        )
    )


def _iter_pattern_runs(patterns: list[Pattern]) -> Iterator[tuple[int, ...]]:
    """Yield a `_RUN_COLUMNS` row per pattern run, with its rank range and target position."""
    next_rank: Counter[int] = Counter()
    sequence_id = 0
    for pattern in patterns:
        offset = 0
        for length, repeats in pattern.runs:
            end_rank = next_rank[length] + repeats * pattern.sequences
            yield length, next_rank[length], end_rank, repeats, sequence_id, offset
            next_rank[length] = end_rank
            offset += length * repeats
        sequence_id += pattern.sequences


def _rank_pieces(pieces: DataFrame) -> DataFrame:
    """Return each ``piece`` with its zero-based ``rank`` among pieces of the same ``length``.

    Full-length pieces can make up most of the rows, so the window key is salted to avoid skew.
    """
    salt = pmod(xxhash64("doc_id", "start"), lit(RANK_BUCKETS)).alias("share")
    cumulative_window = (
        Window.partitionBy("length")
        .orderBy("share")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    rank_offset = (F.sum("count").over(cumulative_window) - col("count")).alias(
        "before"
    )
    bucket_offsets = (
        pieces.groupBy("length", salt).count().select("length", "share", rank_offset)
    )
    bucket_window = Window.partitionBy("length", "share").orderBy(
        "piece.doc_id", "piece.start"
    )
    return (
        pieces.select("length", salt, struct("*").alias("piece"))
        .withColumn("place", row_number().over(bucket_window))
        .join(bucket_offsets, ["length", "share"])
        .select("piece", "length", (col("before") + col("place") - 1).alias("rank"))
    )
