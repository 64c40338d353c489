"""Tests for sequence packing plans and token placement."""

import struct
import zlib
from collections import Counter, defaultdict

import pytest
from hypothesis import given as for_all
from hypothesis import settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.compare import collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    read_test_table,
    generate_text,
    with_conflicting_columns,
)
from tickloom.llm.corpus import tokenizer_file
from tickloom.llm.packing import assemble_sequences, pack_pieces, plan_patterns
from tickloom.llm.pieces import split_into_pieces
from tickloom.llm.queries import LOSSLESS_VOCABULARY, PACKING_VOCABULARY, packed_pieces


def reference_token_ids(vocabulary, texts):
    encodings = Tokenizer.from_file(tokenizer_file(vocabulary)).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [[*encoding.ids, 1] for encoding in encodings]


def assert_valid_packing(pieces, token_ids_by_doc, capacity):
    """Assert that pieces cover documents and fill sequences with no gaps or overlaps.

    Return the token count of each sequence, keyed by sequence ID.
    """
    doc_lengths = defaultdict(int)
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        ids = token_ids_by_doc[piece.doc_id]
        token_bytes = struct.pack(
            f"<{piece.length}I", *ids[piece.start : piece.start + piece.length]
        )
        assert (piece.start, piece.doc_tokens) == (doc_lengths[piece.doc_id], len(ids))
        assert piece.ids_crc32 == zlib.crc32(token_bytes)
        doc_lengths[piece.doc_id] += piece.length
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert doc_lengths == {doc_id: len(ids) for doc_id, ids in token_ids_by_doc.items()}
    assert max(sequence_lengths.values()) <= capacity and sorted(
        sequence_lengths
    ) == list(range(len(sequence_lengths)))
    return sequence_lengths


@settings(deadline=None, max_examples=300)
@for_all(st.lists(st.integers(1, 20) | st.sampled_from([1, 3, 11]), max_size=80))
def test_histogram_plan_matches_worst_fit_decreasing(lengths):
    bin_loads = []
    for length in sorted(lengths, reverse=True):
        bin_loads.sort()
        if bin_loads and bin_loads[0] + length <= 20:
            bin_loads[0] += length
        else:
            bin_loads.append(length)
    sequences = [
        p for p in plan_patterns(Counter(lengths), 20) for _ in range(p.sequences)
    ]
    assert sorted(pattern.used for pattern in sequences) == sorted(bin_loads)
    planned_lengths = [
        length for p in sequences for length, repeats in p.runs for _ in range(repeats)
    ]
    assert sorted(planned_lengths) == sorted(lengths)


def test_plan_size_is_bounded_for_trillions_of_pieces():
    patterns = plan_patterns({n: 10**12 // (n + 50) for n in range(1, 513)}, 512)
    assert len(patterns) <= 3 * 512
    with pytest.raises(ValueError, match="length"):
        plan_patterns({513: 1}, 512)


@pytest.mark.parametrize("vocabulary", [PACKING_VOCABULARY, LOSSLESS_VOCABULARY])
def test_every_token_is_packed_exactly_once(spark, vocabulary):
    latin_text = " ".join(
        f"a{chr(code_point)}B {chr(code_point)}" for code_point in range(0x260)
    )
    texts = [*EDGE_CASE_TEXTS, latin_text, generate_text(0, 5_000), *["same size"] * 30]
    docs = with_conflicting_columns(make_documents(spark, texts))
    pieces = split_into_pieces(
        docs, tokenizer_file(vocabulary), end_id=1, max_length=48
    )
    packed_df = pack_pieces(with_conflicting_columns(pieces), 48)
    rows = packed_df.collect()
    token_ids_by_doc = dict(enumerate(reference_token_ids(vocabulary, texts)))
    sequence_lengths = assert_valid_packing(rows, token_ids_by_doc, 48)

    sequences = collect_by_id(assemble_sequences(packed_df, 48, pad_id=-1))
    for piece in rows:
        actual_ids = sequences[piece.sequence_id].ids[
            piece.offset : piece.offset + piece.length
        ]
        assert (
            actual_ids
            == token_ids_by_doc[piece.doc_id][piece.start : piece.start + piece.length]
        )
    for sequence_id, length in sequence_lengths.items():
        assert sequences[sequence_id].ids[length:] == [-1] * (48 - length) * (
            length.bit_count() > 1
        )


def test_packing_is_independent_of_partitioning(spark):
    pieces = spark.range(3_000).selectExpr(
        "id AS doc_id", "0L AS start", "id % 3 * 4 + 2 AS length"
    )
    single_partition_rows, multi_partition_rows = (
        sorted(collect_rows(pack_pieces(pieces.repartition(n), 16))) for n in (1, 7)
    )
    assert single_partition_rows == multi_partition_rows


def test_packing_handles_empty_input_and_duplicate_or_null_ids(spark):
    def pack_and_collect(docs):
        pieces = split_into_pieces(docs, tokenizer_file(PACKING_VOCABULARY), 1, 8)
        return collect_rows(assemble_sequences(pack_pieces(pieces, 8), 8, 0))

    assert pack_and_collect(make_documents(spark, [])) == []
    assert pack_and_collect(
        make_documents(spark, [None, None, "lost"], [3, 3, None])
    ) == [(0, [1], [3], [1])]


def test_packed_pieces_query_has_high_packing_efficiency(spark, data_root):
    docs = read_test_table(data_root / "sf0.01", "documents")
    token_ids = reference_token_ids(PACKING_VOCABULARY, [row["text"] for row in docs])
    pieces = packed_pieces(spark, str(data_root / "sf0.01")).collect()
    sequence_lengths = assert_valid_packing(
        pieces, {row["doc_id"]: ids for row, ids in zip(docs, token_ids)}, 2048
    )
    assert sum(sequence_lengths.values()) >= 0.99 * 2048 * len(sequence_lengths)
