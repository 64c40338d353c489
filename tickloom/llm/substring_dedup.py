"""Exact substring deduplication using suffix automata built over reference shards.

Streaming every document through every shard's automaton would take quadratic time, so text is
routed only to the shard that can match it:

1. Compute a key for each window of words, so that identical windows share a key. A key that occurs
   once proves its windows are unique. Assign every other key to one section that contains it.
2. The excerpts assigned to a section form a reference shard. Stream the other sections' excerpts
   for those keys through its automaton, and remove matches of at least one window from both sides.
3. Unmatched windows may still be duplicates of each other, so repeat these steps on them.

The first pass keys each window by its minimizer, the minimum hash of its shorter n-grams. About ten
adjacent windows share a minimizer, which shrinks the shuffle by the same factor. Later passes hash
the whole window. Hashes are used only for routing: matching compares the words themselves, so the
result is exact.
"""

from collections.abc import Iterator, Sequence
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    lit,
    octet_length,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tickloom.llm.batches import (
    to_list_array,
    map_batches,
    map_partitions,
    to_python_list,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    from_binary_array,
    run_bounds,
)
from tickloom.llm.corpus import deduplicate_by_id, select_texts
from tickloom.llm.suffix_automaton import MatchingStatistics, SuffixAutomaton
from tickloom.llm.words import gram_hashes, is_space, sliding_minimum, split_words
from tickloom.plans.scratch import materialize, release

WINDOW = 35
# Windows per document section. Bounds the shard size regardless of document length.
SECTION_WINDOWS = 2**14
# Total text size limit for broadcast shards. Their automata use about 70 times as much memory.
BROADCAST_BYTES = 2**19
# Target size of the text that one task streams through one replica of a non-broadcast shard.
STREAM_BYTES = 2**23

_BROADCAST_CANDIDATES = 1000
_FINDINGS = "doc_id BIGINT, start BIGINT, end BIGINT, text STRING"


class Excerpt(NamedTuple):
    """A document excerpt at word offset ``start`` whose window keys all map to one ``shard``."""

    shard: int
    streamed: bool
    doc_id: int
    start: int
    text: str


class MatchSpan(NamedTuple):
    """A word span from ``start`` to ``end``: unresolved if ``text`` is set, else a duplicate."""

    doc_id: int
    start: int
    end: int
    text: str | None = None


class ReferenceShard:
    """A suffix automaton over reference excerpts that tracks their duplicated windows."""

    def __init__(self, window: int):
        self._window = window
        self._automaton = SuffixAutomaton()
        self._excerpts: list[tuple[Excerpt, int, int]] = []
        self._repeat_ends_at = np.zeros(0, bool)

    def add(self, excerpt: Excerpt) -> None:
        """Add an excerpt to the reference, marking windows already present as duplicates."""
        words = excerpt.text.split(" ")
        offset = len(self._automaton)
        # An integer sentinel never equals a word, so matches cannot cross excerpt boundaries.
        statistics = self._automaton.extend([*words, offset])
        self._excerpts.append((excerpt, offset, offset + len(words)))
        self._repeat_ends_at = np.pad(self._repeat_ends_at, (0, len(words) + 1))
        self._repeat_ends_at[offset + np.flatnonzero(self._mark(statistics))] = True

    def stream(self, excerpt: Excerpt) -> Iterator[MatchSpan]:
        """Yield the excerpt's maximal spans of matched windows, then those of unmatched windows."""
        words = excerpt.text.split(" ")
        offset = excerpt.start
        matched = self._mark(self._automaton.match(words))
        for start, end in self._spans(matched):
            yield MatchSpan(excerpt.doc_id, offset + start, offset + end)
        for start, end in self._spans(~matched):
            yield MatchSpan(
                excerpt.doc_id, offset + start, offset + end, " ".join(words[start:end])
            )

    def own_repeats(self) -> Iterator[MatchSpan]:
        """Yield the reference spans that have been matched so far."""
        for excerpt, ref_start, ref_end in self._excerpts:
            for start, end in self._spans(self._repeat_ends_at[ref_start:ref_end]):
                yield MatchSpan(
                    excerpt.doc_id, excerpt.start + start, excerpt.start + end
                )

    def _mark(self, statistics: MatchingStatistics) -> np.ndarray:
        lengths, ends = map(np.array, statistics)
        matched = lengths >= self._window
        self._repeat_ends_at[ends[matched]] = True
        return matched

    def _spans(self, window_end_mask: np.ndarray) -> list[tuple[int, int]]:
        start_mask = window_end_mask[self._window - 1 :]
        bounds = run_bounds(start_mask).tolist()
        return [
            (a, b + self._window - 1)
            for a, b in zip(bounds, bounds[1:])
            if start_mask[a]
        ]


def remove_duplicate_spans(
    docs: DataFrame,
    window: int = WINDOW,
    broadcast_bytes: int = BROADCAST_BYTES,
    stream_bytes: int = STREAM_BYTES,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Return each document's ``n_words``, ``n_removed``, removed word ``spans`` and remaining ``text``.

    A word is removed if it lies within ``window`` consecutive words that also occur elsewhere in
    the input, including in the same document. Every occurrence is removed, so exact duplicates are
    all emptied. Each span is removed with its trailing whitespace; the rest of the text is unchanged.

    Null text stays null and has zero words. See `deduplicate_by_id` for null and duplicate IDs.
    ``broadcast_bytes`` and ``stream_bytes`` affect how work is distributed, never the result. Text
    is never truncated, extra columns are dropped unless listed in ``carry``, and empty input
    produces empty output.
    """
    typed_docs = docs.select(
        col("doc_id").cast("long"), col("text").cast("string"), *carry
    )
    docs = deduplicate_by_id(typed_docs)
    unresolved = select_texts(docs).withColumn("start", lit(0).cast("long"))
    ngram_size = (window + 1) // 2
    spans = None
    while spans is None or not unresolved.isEmpty():
        excerpts = _shard_passages(unresolved, window, ngram_size)
        match_spans = _find_matches(excerpts, window, broadcast_bytes, stream_bytes)
        release(excerpts)
        duplicates = match_spans.filter("text IS NULL")
        spans = duplicates if spans is None else spans.union(duplicates)
        unresolved = match_spans.filter("text IS NOT NULL").drop("end")
        ngram_size = window

    doc_spans = spans.groupBy("doc_id").agg(
        collect_set(array("start", "end")).alias("spans")
    )
    schema = (
        "doc_id BIGINT, n_words BIGINT, n_removed BIGINT, "
        "spans ARRAY<STRUCT<start: BIGINT, end: BIGINT>>, text STRING"
    )
    return map_batches(
        docs.join(doc_spans, "doc_id", "left"), _remove_spans, schema, carry=carry
    )


def _shard_passages(passages: DataFrame, window: int, ngram_size: int) -> DataFrame:
    """Split (``doc_id``, ``start``, ``text``) passages into `Excerpt` rows, sharded by minimizer."""
    section_windows = SECTION_WINDOWS

    def compute_window_keys(batch):
        words = split_words(batch["text"])
        offsets, positions = words.gram_starts(window)
        row = parent_indices(offsets)
        first_word = positions - words.offsets[row]
        start = batch["start"].to_numpy()[row]
        hashes = gram_hashes(words.hashes(), ngram_size)
        key = sliding_minimum(hashes, window - ngram_size + 1)[positions]
        bounds = run_bounds(row, key, (start + first_word) // section_windows)
        # Windows within a run can only be identical if the minimizer enters the window again.
        minimizer_enters = hashes[positions + window - ngram_size] == key
        run_starts = bounds[:-1]
        minimizer_enters[run_starts] = True
        occurrences = np.diff(sizes_to_offsets(minimizer_enters)[bounds])
        doc_id = batch["doc_id"].take(row[run_starts])
        return (
            key[run_starts].view(np.int64),
            occurrences,
            doc_id,
            start[run_starts],
            first_word[run_starts],
            np.diff(bounds),
        )

    def extract_excerpts(batch):
        words = split_words(batch["text"])
        row = pc.list_parent_indices(batch["runs"]).to_numpy()
        fields = batch["runs"].flatten().flatten()
        first_word, window_counts, shard, streamed = (
            field.to_numpy(zero_copy_only=False) for field in fields
        )
        window_offsets = sizes_to_offsets(window_counts)
        bounds = run_bounds(row, shard, streamed, first_word - window_offsets[:-1])
        first_runs = bounds[:-1]
        sizes = np.diff(window_offsets[bounds]) + window - 1
        row = row[first_runs]
        first_word = first_word[first_runs]
        excerpt_words = words.vocabulary.take(
            words.ids[concat_ranges(words.offsets[row] + first_word, sizes)]
        )
        text = pc.binary_join(
            to_list_array(sizes_to_offsets(sizes), excerpt_words.cast(pa.string())), " "
        )
        start = batch["start"].to_numpy()[row] + first_word
        return (
            shard[first_runs],
            streamed[first_runs],
            batch["doc_id"].take(row),
            start,
            text,
        )

    schema = (
        "key BIGINT, times INT, doc_id BIGINT, start BIGINT, first INT, windows INT"
    )
    runs = materialize(map_batches(passages, compute_window_keys, schema))
    section_id = xxhash64("doc_id", expr(f"(start + first) DIV {section_windows}"))
    shards = materialize(
        runs.groupBy("key")
        .agg(F.sum("times").alias("total"), F.min(section_id).alias("shard"))
        .filter("total > 1")
    )
    run = struct(
        "first", "windows", "shard", (col("shard") != section_id).alias("streamed")
    )
    candidates = (
        runs.join(shards, "key")
        .groupBy("doc_id", "start")
        .agg(sort_array(collect_list(run)).alias("runs"))
        .join(passages, ["doc_id", "start"])
    )
    schema = "shard BIGINT, streamed BOOLEAN, doc_id BIGINT, start BIGINT, text STRING"
    excerpts = materialize(map_batches(candidates, extract_excerpts, schema))
    release(runs, shards)
    return excerpts


def _find_matches(
    excerpts: DataFrame, window: int, broadcast_bytes: int, stream_bytes: int
) -> DataFrame:
    """Return all `MatchSpan` rows, broadcasting the hottest shards relative to their size."""
    text_bytes = octet_length("text")
    streamed = col("streamed").cast("int")
    shard_stats = materialize(
        excerpts.groupBy("shard").agg(
            F.sum(text_bytes * (1 - streamed)).alias("own"),
            F.sum(text_bytes * streamed).alias("wanted"),
        )
    )
    ranked_shards = shard_stats.filter("wanted > 0").orderBy(
        col("own") / col("wanted"), "shard"
    )
    broadcast_shards = []
    for shard, reference_bytes, _ in ranked_shards.take(_BROADCAST_CANDIDATES):
        if reference_bytes <= broadcast_bytes:
            broadcast_shards.append(shard)
            broadcast_bytes -= reference_bytes
    is_broadcast = col("shard").isin(broadcast_shards)
    broadcast_spans = _match_broadcast(excerpts.filter(is_broadcast), window)
    shuffled_spans = _match_shuffled(
        excerpts.filter(~is_broadcast), shard_stats, window, stream_bytes
    )
    match_spans = materialize(broadcast_spans.union(shuffled_spans))
    release(shard_stats)
    return match_spans


def _match_broadcast(excerpts: DataFrame, window: int) -> DataFrame:
    """Broadcast the automata and match the streamed excerpts without a shuffle."""
    automata: dict[int, ReferenceShard] = {}
    for row in excerpts.filter("NOT streamed").collect():
        automata.setdefault(row.shard, ReferenceShard(window)).add(Excerpt(*row))
    broadcast_automata = excerpts.sparkSession.sparkContext.broadcast(
        cloudpickle.dumps(automata)
    )

    def match_partition(batches):
        shards = {}
        for batch in batches:
            shards = shards or cloudpickle.loads(broadcast_automata.value)
            yield _findings_to_columns(
                [span for e in _excerpts(batch) for span in shards[e.shard].stream(e)]
            )
        yield _findings_to_columns(
            [span for shard in shards.values() for span in shard.own_repeats()]
        )

    return map_partitions(excerpts.filter("streamed"), match_partition, _FINDINGS)


def _match_shuffled(
    excerpts: DataFrame, shard_stats: DataFrame, window: int, stream_bytes: int
) -> DataFrame:
    """Shuffle excerpts by shard and match them. Hot shards are salted and built once per salt."""

    def match_partition(batches):
        rows = (
            row
            for batch in batches
            for row in zip(to_python_list(batch["copy"]), _excerpts(batch))
        )
        match_spans = []
        for _, group in groupby(rows, key=lambda row: (row[0], row[1].shard)):
            shard = ReferenceShard(window)
            for _, excerpt in group:
                if excerpt.streamed:
                    match_spans += shard.stream(excerpt)
                else:
                    shard.add(excerpt)
            match_spans += shard.own_repeats()
            if len(match_spans) >= 2**12:
                yield _findings_to_columns(match_spans)
                match_spans = []
        yield _findings_to_columns(match_spans)

    hot_shards = shard_stats.filter(col("wanted") > stream_bytes)
    num_replicas = coalesce(ceil(col("wanted") / stream_bytes), lit(1))
    streamed_salt = array(pmod(xxhash64("doc_id", "start"), num_replicas))
    salt = explode(
        when(col("streamed"), streamed_salt).otherwise(
            sequence(lit(0), num_replicas - 1)
        )
    )
    partitioned = (
        excerpts.join(hot_shards, "shard", "left")
        .select(*Excerpt._fields, salt.alias("copy"))
        .repartition("shard", "copy")
        .sortWithinPartitions("shard", "copy", "streamed")
    )
    return map_partitions(partitioned, match_partition, _FINDINGS)


def _excerpts(batch: pa.RecordBatch) -> Iterator[Excerpt]:
    return map(Excerpt, *(to_python_list(batch[name]) for name in Excerpt._fields))


def _findings_to_columns(match_spans: list[MatchSpan]) -> list[list]:
    return [[span[i] for span in match_spans] for i in range(len(MatchSpan._fields))]


def _remove_spans(batch: pa.RecordBatch) -> tuple:
    offsets, data = from_binary_array(batch["text"].fill_null(""))
    is_whitespace = is_space(data)
    follows_boundary = np.concatenate([[True], is_whitespace])
    follows_boundary[offsets] = True
    word_starts = np.flatnonzero(follows_boundary[:-1] & ~is_whitespace)
    word_offsets = np.searchsorted(word_starts, offsets)

    texts = to_python_list(batch["text"])
    merged_spans = list(map(_merge_spans, batch["spans"].to_pylist()))
    for row, spans in enumerate(merged_spans):
        if spans:
            byte_offsets = np.append(
                word_starts[word_offsets[row] : word_offsets[row + 1]], offsets[row + 1]
            )
            bounds = [offsets[row], *byte_offsets[np.ravel(spans)], offsets[row + 1]]
            texts[row] = b"".join(
                data[a:b] for a, b in zip(bounds[::2], bounds[1::2])
            ).decode()
    removed_counts = [
        sum(end - start for start, end in spans) for spans in merged_spans
    ]
    return batch["doc_id"], np.diff(word_offsets), removed_counts, merged_spans, texts


def _merge_spans(spans: list[list[int]] | None) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans or []):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], end))
        else:
            merged.append((start, end))
    return merged
