"""Tokenize batches of text, encoding each distinct word only once."""

from array import array
from collections.abc import Callable

import numpy as np
import pyarrow as pa

from tickloom.llm.batches import to_binary_array, to_python_list, from_binary_array
from tickloom.llm.words import is_space

# Latin-1 letters, which all Unicode versions classify, normalize and lowercase identically.
LATIN_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
# A task clears its encoding cache once the estimated size exceeds this limit.
MAX_CACHE_BYTES = 128 * 2**20

_CACHE_ENTRY_BYTES = 150
_PUNCTUATION = b".,;:!?"


class ChunkEncoder(dict):
    """Encodes text chunk by chunk, caching the packed token ids of each chunk.

    A chunk is a word with its leading whitespace, or the punctuation after a word. The result
    matches encoding the whole text for any tokenizer that starts a new token at these boundaries
    and adds no prefix, such as a byte-level BPE tokenizer.
    """

    def __init__(self, encode_chunk: Callable[[str], list[int]]):
        self._encode_chunk, self._bytes = encode_chunk, 0

    def __missing__(self, chunk: str) -> bytes:
        self[chunk] = packed = array("i", self._encode_chunk(chunk)).tobytes()
        self._bytes += _CACHE_ENTRY_BYTES + len(chunk) + len(packed)
        return packed

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return per-text offsets and concatenated token ids. ``texts`` must not contain nulls."""
        if self._bytes > MAX_CACHE_BYTES:
            self.clear()
            self._bytes = 0
        text_offsets, data = from_binary_array(texts)
        chunk_offsets = np.sort(np.concatenate([text_offsets, _word_ends(data)]))
        chunks = to_binary_array(chunk_offsets, data).dictionary_encode()
        encoded = [
            self[chunk]
            for chunk in to_python_list(chunks.dictionary.cast(pa.large_string()))
        ]
        offsets, ids = from_binary_array(
            pa.array(encoded, pa.large_binary()).take(chunks.indices)
        )
        return offsets[np.searchsorted(chunk_offsets, text_offsets)] // 4, ids.view(
            np.int32
        )


def _word_ends(data: np.ndarray) -> np.ndarray:
    """Return the byte offsets of word ends in UTF-8 data.

    A word ends where whitespace follows a character known not to be whitespace, or where
    punctuation follows an ASCII letter.
    """
    byte_values = np.arange(256)
    offsets = np.flatnonzero(
        (is_space(byte_values) | np.isin(byte_values, list(_PUNCTUATION)))[data]
    )
    offsets = offsets[offsets >= 3]
    prev1 = data[offsets - 1]
    prev2 = data[offsets - 2]
    prev3 = data[offsets - 3]
    # Non-ASCII whitespace is two bytes starting with C2, or three starting with E1, E2 or E3.
    maybe_space = (prev1 <= 32) | (prev2 == 0xC2) | np.isin(prev3, [0xE1, 0xE2, 0xE3])
    is_letter = ((prev1 | 32) >= ord("a")) & ((prev1 | 32) <= ord("z"))
    return offsets[is_letter | (is_space(data[offsets]) & ~maybe_space)]


def byte_alphabet() -> list[str]:
    """Return the character that represents each byte in a byte-level vocabulary.

    Printable Latin-1 bytes map to themselves; the rest map to code points starting at 256.
    """
    substitutes = iter(range(256, 512))
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    return [
        chr(byte if byte in printable else next(substitutes)) for byte in range(256)
    ]
