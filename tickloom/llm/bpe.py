"""Byte-pair encoding (BPE) by dynamic programming over prefixes, and decoding.

A token sequence is the BPE encoding of its text if and only if each adjacent pair is the BPE
encoding of that pair's text (Berglund and van der Merwe, 2023). Of the tokens that end a prefix,
exactly one is therefore compatible with the last token of the preceding text. A single pass finds
it for every prefix, in linear time regardless of word length.
"""

import json
import re
from collections.abc import Callable
from functools import lru_cache
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from tickloom.llm.batches import (
    to_list_array,
    from_list_array,
    map_batches,
    map_partitions,
    from_binary_array,
)
from tickloom.llm.chunks import LATIN_LETTERS, ChunkEncoder, byte_alphabet
from tickloom.llm.corpus import select_texts

_PAIR_CACHE_SIZE = 2**18
_UNSUPPORTED_MODEL_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "end_of_word_suffix",
    "ignore_merges",
)


class Merges:
    """BPE merge rules (left id, right id, merged id) in rank order."""

    def __init__(self, byte_ids: list[int], merges: list[tuple[int, int, int]]):
        self._rank_of_pair = {
            (left, right): rank for rank, (left, right, _) in enumerate(merges)
        }
        self._never = len(merges)
        # Maps each reachable token to the (rank, left id, right id) of its final merge.
        self.origins = {token: (-1, token, token) for token in byte_ids}
        for rank, (left, right, token) in enumerate(merges):
            both_reachable = left in self.origins and right in self.origins
            if both_reachable and self.compatible(left, right, rank):
                self.origins[token] = (rank, left, right)

    def compatible(self, left: int, right: int, rank_limit: int | None = None) -> bool:
        """Return whether no merge (below ``rank_limit``) crosses the boundary between two tokens.

        Undoes their merges in reverse order to check every pair that was adjacent at the boundary.
        BPE applies merges of equal rank from left to right.
        """
        left_limit = right_limit = self._never if rank_limit is None else rank_limit
        while True:
            boundary_rank = self._rank_of_pair.get((left, right), self._never)
            if boundary_rank < left_limit and boundary_rank <= right_limit:
                return False
            left_rank, _, left_suffix = self.origins[left]
            right_rank, right_prefix, _ = self.origins[right]
            if left_rank > right_rank:
                left_limit, left = left_rank, left_suffix
            elif right_rank >= 0:
                right_limit, right = right_rank, right_prefix
            else:
                return True


class BytePairCodec:
    """A byte-level BPE codec loaded from a ``tokenizer.json`` file, needed only on the driver.

    The file's pre-tokenizer splits text into words. Truncation and padding settings are ignored.
    """

    def __init__(self, path: str):
        config_json = Path(path).read_text(encoding="utf-8")
        config = json.loads(config_json)
        _check_supported(config)
        vocab = config["model"]["vocab"]
        alphabet = byte_alphabet()
        pairs = [
            pair.split() if isinstance(pair, str) else pair
            for pair in config["model"]["merges"]
        ]
        self._pre_tokenizer = Tokenizer.from_str(config_json).pre_tokenizer
        self._added = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self._merges = Merges(
            [vocab[character] for character in alphabet],
            [(vocab[left], vocab[right], vocab[left + right]) for left, right in pairs],
        )
        self._byte_of = {
            ord(character): byte for byte, character in enumerate(alphabet)
        }
        token_bytes = {
            token: text.translate(self._byte_of).encode("latin-1")
            for text, token in vocab.items()
        }
        # At each byte, the automaton reports the tokens that end there, longest first.
        self._suffixes = ahocorasick.Automaton()
        for token in self._merges.origins:
            self._suffixes.add_word(
                token_bytes[token].decode("latin-1"), (token, len(token_bytes[token]))
            )
        self._suffixes.make_automaton()

        token_bytes |= {token: text.encode() for text, token in self._added.items()}
        # The last entry is an empty sentinel for unknown ids.
        self._bytes = pa.array(
            [token_bytes.get(token, b"") for token in range(max(token_bytes) + 2)]
        )

    def encoder(self) -> Callable[[str], list[int]]:
        """Return a function that encodes text to token ids. Added tokens map to their own ids."""
        is_compatible = lru_cache(_PAIR_CACHE_SIZE)(self._merges.compatible)
        added_tokens = sorted(self._added, key=len, reverse=True)
        added_token_pattern = re.compile(
            f"({'|'.join(map(re.escape, added_tokens)) or '(?!)'})"
        )
        is_latin_word = re.compile(f" ?[{LATIN_LETTERS}]+").fullmatch

        def encode_word(word: str) -> list[int]:
            """Find the last token of each byte prefix, then backtrack to recover the sequence."""
            last_tokens: list[tuple[int, int]] = []
            for end, match in self._suffixes.iter(word):
                if end == len(last_tokens):
                    token, length = match
                    if length > end or is_compatible(
                        last_tokens[end - length][0], token
                    ):
                        last_tokens.append(match)
            ids, end = [], len(word) - 1
            while end >= 0:
                token, length = last_tokens[end]
                ids.append(token)
                end -= length
            return ids[::-1]

        def encode(text: str) -> list[int]:
            ids = []
            for part in added_token_pattern.split(text):
                if part in self._added:
                    ids.append(self._added[part])
                elif is_latin_word(part):
                    ids += encode_word(part.encode().decode("latin-1"))
                else:
                    for word, _ in self._pre_tokenizer.pre_tokenize_str(part):
                        ids += encode_word(word.translate(self._byte_of))
            return ids

        return encode

    def decode(self, offsets: np.ndarray, ids: np.ndarray) -> list[str]:
        """Decode each list of ids to text, replacing invalid UTF-8 with U+FFFD."""
        unknown_id = len(self._bytes) - 1
        lookup_ids = np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id)
        byte_offsets, data = from_binary_array(self._bytes.take(lookup_ids))
        bounds = byte_offsets[offsets]
        return [
            str(data[start:end], "utf-8", "replace")
            for start, end in zip(bounds, bounds[1:])
        ]


def encode_documents(docs: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Tokenize every row, regardless of its id, and return ``doc_id`` and token ``ids``.

    Null or empty text yields no tokens, and duplicate rows are each encoded. Text is never
    truncated, other columns are ignored, and empty input produces empty output.
    """

    def encode_partition(batches):
        encoder = ChunkEncoder(codec.encoder())
        for batch in batches:
            yield batch["doc_id"], to_list_array(*encoder.encode(batch["text"]))

    return map_partitions(
        select_texts(docs), encode_partition, "doc_id BIGINT, ids ARRAY<INT>"
    )


def decode_documents(encoded: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Return ``doc_id``, ``ids`` and decoded ``text``. Nulls and unknown ids produce no text."""

    def decode_batch(batch):
        return (
            batch["doc_id"],
            batch["ids"],
            codec.decode(*from_list_array(batch["ids"], null=-1)),
        )

    typed_df = encoded.select(col("doc_id").cast("long"), col("ids").cast("array<int>"))
    return map_batches(
        typed_df, decode_batch, "doc_id BIGINT, ids ARRAY<INT>, text STRING"
    )


def _check_supported(config: dict) -> None:
    pre_tokenizer = config["pre_tokenizer"] or {}
    if (
        config["model"]["type"] != "BPE"
        or any(config["model"].get(option) for option in _UNSUPPORTED_MODEL_OPTIONS)
        or config["normalizer"]
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or any(
            t["lstrip"] or t["rstrip"] or t["single_word"]
            for t in config["added_tokens"]
        )
    ):
        raise ValueError(
            "only plain byte-level BPE, which loses nothing of a text, is supported"
        )
