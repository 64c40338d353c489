"""Build word shingle sets and count the shingles exclusive to each document."""

import math
from collections.abc import Iterator
from dataclasses import replace
from itertools import chain, groupby, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length

from tickloom.llm.batches import (
    to_binary_array,
    map_batches,
    map_partitions,
    sizes_to_offsets,
    parent_indices,
    from_binary_array,
    run_bounds,
)
from tickloom.llm.words import gram_hashes, mix64, split_words

# Input text per bucket. This yields at most eight million shingles, usually under three million.
TEXT_BYTES_PER_BUCKET = 16 * 2**20
# If there are more buckets than this, tasks process multiple buckets sequentially.
MAX_TASKS = 2**15


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return per-text offsets and each text's distinct shingles as sorted 64-bit hashes.

    ASCII letters are lowercased. A text with at least one word but fewer than ``size`` produces a
    single shingle.
    """
    words = split_words(pc.ascii_lower(texts))
    counts = np.diff(words.offsets)
    padding = np.where(counts > 0, np.maximum(size - counts, 0), 0)
    padded = np.insert(words.hashes(), np.repeat(words.offsets[1:], padding), 0)
    offsets, starts = replace(
        words, offsets=sizes_to_offsets(counts + padding)
    ).gram_starts(size)
    shingles = gram_hashes(padded, size)[starts].view(np.int64)
    for start, end in zip(offsets, offsets[1:]):
        shingles[start:end].sort()
    distinct_idx = run_bounds(parent_indices(offsets), shingles)[:-1]
    return np.searchsorted(distinct_idx, offsets), shingles[distinct_idx]


def count_exclusive_shingles(
    texts: DataFrame,
    size: int,
    bucket_bytes: int = TEXT_BYTES_PER_BUCKET,
    max_tasks: int = MAX_TASKS,
) -> DataFrame:
    """Return ``doc_id`` and ``n_private``, a lower bound on the document's exclusive shingle count.

    Documents with a zero count are omitted. Shingles are hash-partitioned into buckets and shuffled
    as packed arrays of 32-bit hash tags rather than as rows. Tags can collide, so the count is a
    lower bound. Shingles are deduplicated within each batch, so frequent ones do not cause skew.
    Partial counts are then shuffled by document, also as packed arrays. A task holds one bucket at
    a time, so for any corpus ``bucket_bytes`` bounds task memory and ``max_tasks`` bounds the
    number of shuffle partitions.
    """
    text_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    parallelism = texts.sparkSession.sparkContext.defaultParallelism
    num_buckets = max(parallelism, math.ceil(text_bytes / bucket_bytes))
    num_tasks = min(num_buckets, max_tasks)

    def partition_shingles(batch):
        offsets, shingles = shingle_sets(batch["text"], size)
        order = np.argsort(shingles.view(np.uint64))
        runs = run_bounds(shingles[order])
        distinct_idx = order[runs[:-1]]
        bucket = (shingles[distinct_idx].view(np.uint64) >> 32) * num_buckets >> 32
        # Order each bucket's shingles by document so that the document ids compress well.
        keys = (bucket.astype(np.int64) * 2 + (np.diff(runs) > 1)) * len(
            shingles
        ) + distinct_idx
        group_ids, distinct_idx = np.divmod(np.sort(keys), max(len(shingles), 1))
        doc_ids = np.where(
            group_ids % 2,
            0,
            batch["doc_id"].to_numpy()[parent_indices(offsets)[distinct_idx]],
        )
        group_ids, *payloads = _pack_payloads(
            group_ids, shingles[distinct_idx].astype(np.int32), doc_ids
        )
        return group_ids // 2, group_ids % 2 == 1, *payloads

    def count_exclusive_tags(batches):
        duplicate_tags = _find_duplicate_tags(batches)
        for batch in batches:
            is_exclusive = (
                duplicate_tags.get_indexer(_unpack_payloads(batch["tags"], np.int32))
                < 0
            )
            doc_ids = _unpack_payloads(batch["holders"], np.int64)[is_exclusive]
            doc_ids, counts = np.unique(doc_ids, return_counts=True)
            doc_buckets = (mix64(doc_ids.view(np.uint64)) % num_buckets).astype(
                np.int32
            )
            order = np.argsort(doc_buckets, kind="stable")
            yield _pack_payloads(
                doc_buckets[order], doc_ids[order], counts[order].astype(np.int32)
            )

    def sum_counts(batches):
        doc_ids = np.concatenate(
            [_unpack_payloads(batch["holders"], np.int64) for batch in batches]
        )
        counts = np.concatenate(
            [_unpack_payloads(batch["counts"], np.int32) for batch in batches]
        )
        codes, unique_doc_ids = pd.factorize(doc_ids)
        yield unique_doc_ids, np.bincount(codes, counts).astype(np.int64)

    def map_buckets(df: DataFrame, func, schema: str) -> DataFrame:
        df = df.repartitionById(num_tasks, col("bucket") % num_tasks)
        if num_tasks < num_buckets:
            df = df.sortWithinPartitions("bucket")
        return map_partitions(
            df,
            lambda batches: chain.from_iterable(map(func, _iter_buckets(batches))),
            schema,
        )

    bucketed = map_batches(
        texts,
        partition_shingles,
        "bucket INT, repeated BOOLEAN, tags BINARY, holders BINARY",
    )
    partial_counts = map_buckets(
        bucketed, count_exclusive_tags, "bucket INT, holders BINARY, counts BINARY"
    )
    return map_buckets(partial_counts, sum_counts, "doc_id BIGINT, n_private BIGINT")


def _iter_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[list[pa.RecordBatch]]:
    """Yield a list of batches for each bucket. Input rows must be sorted by bucket."""
    slices = (
        batch.slice(start, end - start)
        for batch in batches
        for start, end in pairwise(run_bounds(batch["bucket"].to_numpy()))
    )
    return (
        list(group)
        for _, group in groupby(slices, lambda batch: batch["bucket"][0].as_py())
    )


def _find_duplicate_tags(batches: list[pa.RecordBatch]) -> pd.Index:
    """Return tags seen more than once or flagged as repeated. Sorting avoids a hash table."""
    payloads = [batch["tags"] for batch in batches]
    payloads += [batch["tags"].filter(batch["repeated"]) for batch in batches]
    tags = np.concatenate([_unpack_payloads(payload, np.int32) for payload in payloads])
    tags.sort()
    duplicates = tags[1:][tags[1:] == tags[:-1]]
    return pd.Index(duplicates[run_bounds(duplicates)[:-1]])


def _pack_payloads(keys: np.ndarray, *arrays: np.ndarray) -> tuple:
    """Group by the pre-sorted ``keys``, packing each key's slice of every array as binary."""
    bounds = run_bounds(keys)
    return keys[bounds[:-1]], *(
        to_binary_array(bounds * array.itemsize, array) for array in arrays
    )


def _unpack_payloads(payloads: pa.Array, dtype: type) -> np.ndarray:
    return from_binary_array(payloads)[1].view(dtype)
