"""Test the per-prefix BPE encoder against the tokenizers library and a naive merge loop."""

import hashlib
import random
from itertools import product

import pyarrow as pa
import pytest
from hypothesis import given as for_all
from hypothesis import settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    read_test_table,
    generate_text,
    with_conflicting_columns,
)
from tickloom.llm.bpe import BytePairCodec, Merges, decode_documents, encode_documents
from tickloom.llm.chunks import ChunkEncoder
from tickloom.llm.corpus import tokenizer_file
from tickloom.llm.queries import (
    LOSSLESS_VOCABULARY,
    PACKING_VOCABULARY,
    byte_pair_round_trip,
)

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r \u0085 　\x1c'sa0.é…",
    "  ",
    "the",
    "<|endoftext|>",
    "==",
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(tokenizer_file(LOSSLESS_VOCABULARY))


@pytest.fixture(scope="module")
def codec():
    return BytePairCodec(tokenizer_file(LOSSLESS_VOCABULARY))


@pytest.mark.parametrize("seed", range(20))
def test_pair_compatibility_matches_naive_bpe(seed):
    rng = random.Random(seed)
    tokens = ["a", "b"]
    pairs = []
    while len(pairs) < 12:
        pair = tuple(rng.choices(tokens, k=2))
        if "".join(pair) not in tokens:
            pairs.append(pair)
            tokens.append("".join(pair))

    def apply_merges(text):
        parts = list(text)
        while ranks := [
            (pairs.index(p), n)
            for n, p in enumerate(zip(parts, parts[1:]))
            if p in pairs
        ]:
            _, i = min(ranks)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts

    merges = Merges(
        [0, 1], [(*map(tokens.index, pair), n + 2) for n, pair in enumerate(pairs)]
    )
    assert set(merges.origins) == {
        n for n, text in enumerate(tokens) if apply_merges(text) == [text]
    }
    for left, right in product(merges.origins, repeat=2):
        pair = [tokens[left], tokens[right]]
        assert merges.compatible(left, right) == (apply_merges("".join(pair)) == pair)


@settings(deadline=None, max_examples=400)
@for_all(
    st.lists(
        st.text()
        | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), min_size=5).map("".join)
    )
)
def test_batch_encoding_matches_reference_tokenizer(library, codec, texts):
    offsets, ids = ChunkEncoder(codec.encoder()).encode(pa.array(texts, pa.string()))
    expected = [library.encode(text, add_special_tokens=False).ids for text in texts]
    assert [
        ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
    ] == expected


def test_edge_case_documents_round_trip(spark, library, codec):
    texts = [
        "again",
        "again",
        *EDGE_CASE_TEXTS,
        generate_text(0, 100_000),
        " " * 5_000,
        "ab" * 50_000,
    ]
    ids = [1, 1, None, *range(3, len(texts))]
    encoded = encode_documents(
        with_conflicting_columns(make_documents(spark, texts, ids)), codec
    )
    assert collect_rows(decode_documents(with_conflicting_columns(encoded), codec)) == [
        (doc_id, library.encode(text or "", add_special_tokens=False).ids, text or "")
        for doc_id, text in zip(ids, texts)
    ]
    assert decode_documents(
        encode_documents(make_documents(spark, []), codec), codec
    ).isEmpty()


def test_decoding_arbitrary_ids_matches_reference_tokenizer(spark, library, codec):
    rng = random.Random(0)
    sequences = [
        rng.choices([*range(94, 256), 50_256, 60_000, 262], k=30) for _ in range(50)
    ]
    rows = [*enumerate(sequences), (50, None), (51, [None, -4, 64])]
    decoded = decode_documents(
        spark.createDataFrame(rows, "doc_id INT, ids ARRAY<INT>"), codec
    )
    expected = [library.decode(ids, skip_special_tokens=False) for ids in sequences]
    assert [text for *_, text in collect_rows(decoded)] == [*expected, "", "a"]


def test_rejects_lossy_vocabulary():
    with pytest.raises(ValueError, match="byte-level"):
        BytePairCodec(tokenizer_file(PACKING_VOCABULARY))


def test_query_digests_match_reference_tokenizer(spark, library, data_root):
    expected = []
    for row in read_test_table(data_root / "sf0.001", "documents"):
        ids = library.encode(row["text"], add_special_tokens=False).ids
        parts = ",".join(map(str, ids)), row["text"]
        digests = [hashlib.sha256(part.encode()).hexdigest() for part in parts]
        expected.append((row["doc_id"], len(ids), *digests))
    assert_same_rows(
        collect_rows(byte_pair_round_trip(spark, str(data_root / "sf0.001"))), expected
    )
