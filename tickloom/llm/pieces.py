"""Tokenize documents and split them into pieces that fit a training sequence."""

import json
import re
import zlib
from collections.abc import Callable
from pathlib import Path

import numpy as np
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tickloom.llm.batches import (
    to_list_array,
    map_partitions,
    sizes_to_offsets,
    concat_ranges,
)
from tickloom.llm.chunks import LATIN_LETTERS, ChunkEncoder, byte_alphabet
from tickloom.llm.corpus import deduplicate_by_id, select_texts

_LOWERCASE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
# Split pattern used by lowercasing tokenizers that add end-of-word markers and drop whitespace.
_PRE_TOKENIZER_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _PRE_TOKENIZER_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]


def split_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    max_length: int,
    with_ids: bool = True,
) -> DataFrame:
    """Tokenize each text, append ``end_id`` and split into pieces of up to ``max_length`` tokens.

    Each piece has its ``doc_id``, ``start`` offset in the document, ``length``, the document's
    ``doc_tokens``, ``ids_crc32`` (over little-endian 32-bit ids) and, if ``with_ids`` is set, the
    ``ids``. A null or empty text yields only the end token. See `deduplicate_by_id` for null and
    duplicate document ids, and `ChunkEncoder` for supported tokenizers.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")

    def tokenize_and_split(batches):
        encoder = None
        for batch in batches:
            if encoder is None:
                encoder = ChunkEncoder(_build_chunk_encoder(tokenizer_json))
            offsets, ids = encoder.encode(batch["text"])
            ids, doc_tokens = np.insert(ids, offsets[1:], end_id), np.diff(offsets) + 1
            piece_counts = -(-doc_tokens // max_length)
            doc_idx = np.repeat(np.arange(len(batch)), piece_counts)
            start = concat_ranges(0, piece_counts) * max_length
            length = np.minimum(doc_tokens[doc_idx] - start, max_length)
            bounds = sizes_to_offsets(length)
            checksums = [
                zlib.crc32(ids[begin:end]) for begin, end in zip(bounds, bounds[1:])
            ]
            columns = [
                batch["doc_id"].take(doc_idx),
                start,
                length,
                checksums,
                doc_tokens[doc_idx],
            ]
            yield [*columns, to_list_array(bounds, ids)] if with_ids else columns

    schema = "doc_id BIGINT, start BIGINT, length BIGINT, ids_crc32 BIGINT, doc_tokens BIGINT"
    return map_partitions(
        deduplicate_by_id(select_texts(docs)),
        tokenize_and_split,
        schema + ", ids ARRAY<INT>" * with_ids,
    )


def _build_chunk_encoder(tokenizer_json: str) -> Callable[[str], list[int]]:
    """Build a function that encodes a short text as token ids.

    The tokenizer spends most of its time tracking offsets during normalization and
    pre-tokenization. When those steps match the known configuration, plain words take a fast path:
    they are lowercased here and passed directly to the BPE model.
    """
    tokenizer = Tokenizer.from_str(tokenizer_json)
    config = json.loads(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_with_pipeline(text: str) -> list[int]:
        return tokenizer.encode(text, add_special_tokens=False).ids

    match_plain_word = re.compile(f"[ \n]*([{LATIN_LETTERS}]+)").fullmatch
    if (
        (config["normalizer"] or {}).get("normalizers") != _LOWERCASE_NORMALIZERS
        or (config["pre_tokenizer"] or {}).get("pretokenizers") != _WORD_PRE_TOKENIZERS
        or any(match_plain_word(token["content"]) for token in config["added_tokens"])
    ):
        return encode_with_pipeline

    alphabet = byte_alphabet()
    tokenize = tokenizer.model.tokenize

    def encode(text: str) -> list[int]:
        if not (match := match_plain_word(text)):
            return encode_with_pipeline(text)
        word = match[1].lower()
        bpe_input = (
            word
            if word.isascii()
            else word.encode().decode("latin-1").translate(alphabet)
        )
        return [token.id for token in tokenize(bpe_input)]

    return encode
