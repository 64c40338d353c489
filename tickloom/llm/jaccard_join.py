"""Cluster documents with an exact Jaccard self-join on word shingles, using count-vector R-trees.

A single tree over the corpus would not fit in one task, and bounding boxes with hundreds of
dimensions prune poorly on unrelated texts. The corpus is therefore first split into blocks, using
filters with no false negatives:

1. Documents with too many exclusive shingles cannot match and are pruned. Identical sets are
   deduplicated.
2. With shingles sorted by ascending frequency, similar sets share one of their first few (prefix
   filtering). Each prefix shingle selects one of its sets as a pivot, and a block contains all sets
   with a prefix shingle that selected the same pivot.

Each block is then joined using the R-trees in `count_tree`, with large blocks hash-partitioned into
slices. Sets not connected to the pivot within their own slice also probe the other slices.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    lit,
    min_by,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tickloom.llm.batches import (
    to_list_array,
    from_list_array,
    map_batches,
    sizes_to_offsets,
    run_bounds,
)
from tickloom.llm.corpus import deduplicate_by_id, select_texts
from tickloom.llm.count_tree import (
    SimilarityIndex,
    TokenSets,
    merge_similar,
    meets_jaccard_threshold,
)
from tickloom.llm.shingles import count_exclusive_shingles, shingle_sets
from tickloom.plans.components import find_connected_components
from tickloom.plans.scratch import materialize, release

SHINGLE_WORDS = 5
THRESHOLD = 0.8
# Each tree indexes about 2 MB of hashes, so a large near-duplicate cluster spans many tasks.
SLICE_SHINGLES = 2**18
# Each set counts as at least this many shingles, which also limits the number of sets per slice.
_MIN_WEIGHT = 256


def similarity_classes(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    slice_shingles: int = SLICE_SHINGLES,
    count_links: bool = False,
) -> DataFrame:
    """Return each document's ``n_shingles`` and ``component_id`` (its component's minimum id).

    Two documents match if the Jaccard similarity of their `shingle_sets` is at least ``threshold``.
    Shingles are compared as 64-bit hashes. Text that is null or has no words has no shingles and
    matches nothing. See `deduplicate_by_id` for null and duplicate ids. ``slice_shingles`` limits
    the work per tree and does not affect the result. Texts are never truncated, other columns are
    ignored, and empty input produces empty output.

    ``count_links`` adds ``n_links``, the number of other documents each one matches, including
    exact duplicates. Finding connected components needs only a few of the matches, but counting
    verifies all of them. For a cluster of distinct near-duplicates this takes quadratic time,
    distributed across tiles; the pairs themselves are never shuffled.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    min_jaccard = Fraction(threshold).limit_denominator(10**6)
    shingled = materialize(
        _shingle_documents(
            deduplicate_by_id(select_texts(docs)), shingle_words, min_jaccard
        )
    )
    candidates = shingled.filter("digest IS NOT NULL")
    representatives = materialize(
        candidates.groupBy("digest").agg(
            F.min("doc_id").alias("set_id"), count("*").alias("copies")
        )
    )
    sets = materialize(
        candidates.selectExpr(
            "doc_id AS set_id", "n_shingles AS size", "shingles"
        ).join(representatives, "set_id", "left_semi")
    )
    members = _assign_blocks(sets, min_jaccard)
    roots = find_connected_components(
        _find_links(sets, members, min_jaccard, slice_shingles)
    )
    components = representatives.join(roots, expr("set_id = node"), "left")
    result_cols = {"component_id": coalesce("root", "set_id")}
    if count_links:
        counts = _count_links(
            sets.join(representatives, "set_id"), members, min_jaccard, slice_shingles
        )
        components = components.join(counts, "set_id", "left")
        result_cols["n_links"] = coalesce("partners", lit(0)) + col("copies") - 1
    components = materialize(
        components.withColumns(result_cols).select("digest", *result_cols)
    )
    release(representatives, sets, roots)

    singletons = shingled.filter("digest IS NULL").withColumns(
        {"component_id": col("doc_id"), "n_links": lit(0)}
    )
    columns = ["doc_id", "n_shingles", *result_cols]
    return (
        candidates.join(components, "digest")
        .select(columns)
        .union(singletons.select(columns))
    )


def _shingle_documents(
    texts: DataFrame, shingle_words: int, min_jaccard: Fraction
) -> DataFrame:
    """Compute ``n_shingles`` per document, plus ``shingles`` and ``digest`` for join candidates."""

    def shingle_batch(batch):
        offsets, shingles = shingle_sets(batch["text"], shingle_words)
        size = np.diff(offsets)
        n_shared = size - batch["n_private"].fill_null(0).to_numpy()
        can_match = (size > 0) & meets_jaccard_threshold(
            n_shared, size, n_shared, min_jaccard
        )
        digests = [
            xxhash.xxh3_128_digest(shingles[start:end]) if is_candidate else None
            for start, end, is_candidate in zip(offsets, offsets[1:], can_match)
        ]
        shingle_lists = to_list_array(
            sizes_to_offsets(size * can_match), shingles[np.repeat(can_match, size)]
        )
        return batch["doc_id"], size, digests, shingle_lists

    with_counts = texts.join(
        materialize(count_exclusive_shingles(texts, shingle_words)), "doc_id", "left"
    )
    schema = "doc_id BIGINT, n_shingles BIGINT, digest BINARY, shingles ARRAY<BIGINT>"
    return map_batches(with_counts, shingle_batch, schema)


def _assign_blocks(sets: DataFrame, min_jaccard: Fraction) -> DataFrame:
    """Return (``block``, ``set_id``, ``size``) rows such that every similar pair shares a block."""
    postings = sets.select("set_id", "size", explode("shingles").alias("shingle"))
    frequencies = materialize(postings.groupBy("shingle").count().filter("count > 1"))
    # The prefix ends where too few shingles remain to reach the minimum overlap for a match.
    min_overlap = expr(
        f"(size * {min_jaccard.numerator} - 1) DIV {min_jaccard.denominator} + 1"
    )
    prefix_length = greatest(F.size("shared") - min_overlap + 1, lit(0)).cast("int")
    prefixes = materialize(
        postings.join(frequencies, "shingle")
        .groupBy("set_id", "size")
        .agg(sort_array(collect_list(struct("count", "shingle"))).alias("shared"))
        .select(
            "set_id",
            "size",
            F.size("shared").cast("long").alias("n_shared"),
            F.slice("shared.shingle", 1, prefix_length).alias("prefix"),
        )
    )
    # Use the set with the fewest exclusive shingles as the pivot: it is most likely the original.
    prefix_postings = prefixes.select(
        "set_id", "size", "n_shared", explode("prefix").alias("shingle")
    )
    pivot_id = min_by("set_id", struct(col("size") - col("n_shared"), "set_id"))
    pivots = materialize(
        prefix_postings.groupBy("shingle").agg(pivot_id.alias("block"))
    )
    members = materialize(
        prefix_postings.join(pivots, "shingle").drop("shingle").distinct()
    )
    release(frequencies, prefixes, pivots)

    # The smaller set of a similar pair has enough shared shingles to match a set of its own size.
    n_shared, size = col("n_shared"), col("size")
    min_size = F.min(
        when(meets_jaccard_threshold(n_shared, size, size, min_jaccard), size)
    ).alias("smallest")
    block_stats = materialize(
        members.groupBy("block").agg(min_size, count("*").alias("n"))
    )
    can_match = meets_jaccard_threshold(
        n_shared, size, col("smallest"), min_jaccard
    ) & (col("n") > 1)
    return (
        members.join(block_stats, "block")
        .filter(can_match)
        .select("block", "set_id", "size")
    )


def _find_links(
    sets: DataFrame, members: DataFrame, min_jaccard: Fraction, slice_shingles: int
) -> DataFrame:
    """Return (``set_id``, ``root``) edges with the same components as the full similarity graph."""
    is_pivot = col("set_id") == col("block")
    slice_counts = _slice_counts(members, slice_shingles)
    target_slices = when(is_pivot, _slice_indices("slices")).otherwise(
        array(_own("slices"))
    )
    intra_slice_tiles = members.join(slice_counts, "block").select(
        "block",
        explode(target_slices).alias("slice"),
        lit(0).alias("visit"),
        "set_id",
        col("set_id").alias("root"),
        lit(True).alias("probe"),
    )
    local_roots = materialize(_join_tiles(intra_slice_tiles, sets, min_jaccard))

    sliced = local_roots.join(slice_counts.filter("slices > 1"), "block").filter(
        ~is_pivot
    )
    disconnected = sliced.filter("root != block")
    probe_slice_counts = _slice_counts(disconnected, slice_shingles).withColumnRenamed(
        "slices", "visits"
    )
    probe_side = disconnected.join(probe_slice_counts, "block").withColumns(
        {
            "slice": explode(_slice_indices("slices")),
            "visit": _own("visits"),
            "probe": lit(True),
        }
    )
    build_side = sliced.join(probe_slice_counts, "block").withColumns(
        {
            "slice": _own("slices"),
            "visit": explode(_slice_indices("visits")),
            "probe": lit(False),
        }
    )
    cross_slice_tiles = probe_side.unionByName(build_side).select(
        intra_slice_tiles.columns
    )
    return local_roots.union(_join_tiles(cross_slice_tiles, sets, min_jaccard)).select(
        "set_id", "root"
    )


def _join_tiles(tiles: DataFrame, sets: DataFrame, min_jaccard: Fraction) -> DataFrame:
    """Assign each set its component ``root`` per tile: the block id if connected to the pivot."""

    def join_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by([("set_id", "ascending"), ("probe", "descending")])
        tile = tile.take(run_bounds(tile["set_id"].to_numpy())[:-1])
        block = tile["block"][0].as_py()
        roots, labels = np.unique(tile["root"].to_numpy(), return_inverse=True)
        labels[roots[labels] == block] = -1
        probes = np.flatnonzero(tile["probe"].to_numpy())
        index = SimilarityIndex(_to_token_sets(tile["shingles"]), min_jaccard)
        labels = merge_similar(index, labels, probes[np.argsort(labels[probes])])
        root = np.append(roots, block)[labels]
        return tile.select(["block", "set_id", "size"]).append_column(
            "root", pa.array(root)
        )

    return (
        tiles.join(sets, "set_id")
        .groupBy("block", "slice", "visit")
        .applyInArrow(
            join_tile, "block BIGINT, set_id BIGINT, size BIGINT, root BIGINT"
        )
    )


def _count_links(
    sets: DataFrame, members: DataFrame, min_jaccard: Fraction, slice_shingles: int
) -> DataFrame:
    """Return ``partners`` per ``set_id``: the sum of ``copies`` over all other matching sets.

    Every pair of slices in a block is joined. Two sets may share several blocks, so each pair is
    counted only in the block with the lowest id.
    """

    def count_tile(tile: pa.Table) -> pa.Table:
        set_ids, copies, is_probe = (
            tile[name].to_numpy() for name in ["set_id", "copies", "probe"]
        )
        index = SimilarityIndex(_to_token_sets(tile["shingles"]), min_jaccard)
        earlier_blocks = _to_token_sets(tile["earlier_blocks"])

        def count_matches(probe: int) -> int:
            matches = index.partners(probe, ~is_probe & (set_ids != set_ids[probe]))
            return copies[matches[earlier_blocks.overlaps(probe, matches) == 0]].sum()

        match_counts = np.fromiter(
            map(count_matches, np.flatnonzero(is_probe)), np.int64
        )
        return pa.table({"set_id": set_ids[is_probe], "partners": match_counts})

    sliced = members.join(_slice_counts(members, slice_shingles), "block")
    own_slice = _own("slices")
    all_slices = explode(_slice_indices("slices"))
    probe_side = sliced.withColumns(
        {"slice": all_slices, "visit": own_slice, "probe": lit(True)}
    )
    build_side = sliced.withColumns(
        {"slice": own_slice, "visit": all_slices, "probe": lit(False)}
    )
    blocks = members.groupBy("set_id").agg(collect_list("block").alias("blocks"))
    earlier_blocks_col = F.filter("blocks", lambda other: other < col("block")).alias(
        "earlier_blocks"
    )
    return (
        probe_side.unionByName(build_side)
        .join(sets.join(blocks, "set_id"), "set_id")
        .select(
            "block",
            "slice",
            "visit",
            "probe",
            "set_id",
            "copies",
            "shingles",
            earlier_blocks_col,
        )
        .groupBy("block", "slice", "visit")
        .applyInArrow(count_tile, "set_id BIGINT, partners BIGINT")
        .groupBy("set_id")
        .agg(F.sum("partners").alias("partners"))
    )


def _slice_counts(members: DataFrame, slice_shingles: int) -> DataFrame:
    """Compute the number of ``slices`` needed for each ``block``."""
    weight = F.sum(greatest("size", lit(_MIN_WEIGHT)))
    n_slices = ceil(weight / slice_shingles).alias("slices")
    return materialize(members.groupBy("block").agg(n_slices))


def _own(slice_count_col: str) -> Column:
    """Return a set's slice index by hash-partitioning on ``set_id``."""
    return pmod(xxhash64("set_id"), slice_count_col)


def _slice_indices(slice_count_col: str) -> Column:
    return sequence(lit(0), col(slice_count_col) - 1)


def _to_token_sets(lists: pa.ChunkedArray) -> TokenSets:
    return TokenSets(*from_list_array(lists.combine_chunks()))
