"""Batch word tokenization, and hashing of words and n-grams."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tickloom.llm.batches import to_python_list, sizes_to_offsets, concat_ranges

# Odd constants from the SplitMix64 generator.
GOLDEN_RATIO = 0x9E3779B97F4A7C15
_MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded texts. Text ``i`` is ``vocabulary[ids[offsets[i]:offsets[i + 1]]]``."""

    vocabulary: pa.Array
    ids: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash for every word in every text."""
        return hash_strings(self.vocabulary)[self.ids]

    def gram_starts(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return per-text offsets and start positions of the ``size``-word n-grams in each text."""
        counts = np.maximum(np.diff(self.offsets) - size + 1, 0)
        return sizes_to_offsets(counts), concat_ranges(self.offsets[:-1], counts)


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts on ASCII whitespace. The input must not contain nulls."""
    tokens = pc.ascii_split_whitespace(texts)
    offsets = sizes_to_offsets(pc.list_value_length(tokens).to_numpy())
    words = tokens.flatten()
    non_empty = pc.binary_length(words).to_numpy() > 0
    if not non_empty.all():
        offsets = sizes_to_offsets(non_empty)[offsets]
        words = words.filter(non_empty)
    encoded = words.dictionary_encode()
    return TokenizedTexts(encoded.dictionary, encoded.indices.to_numpy(), offsets)


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the bytes that are ASCII whitespace."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def hash_strings(strings: pa.Array) -> np.ndarray:
    digests = map(
        xxhash.xxh3_64_intdigest, to_python_list(strings.cast(pa.large_binary()))
    )
    return np.fromiter(digests, np.uint64, len(strings))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective uint64 bit mixer in which every input bit can affect every output bit."""
    for multiplier in _MIX_MULTIPLIERS:
        values = (values ^ (values >> 30)) * multiplier
    return values ^ (values >> 31)


def gram_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash each sliding window of ``size`` values, in about log2(size) passes."""
    width = 1
    while width < size:
        step = min(width, size - width)
        hashes = mix64(hashes[:-step] * GOLDEN_RATIO + hashes[step:])
        width += step
    return hashes


def sliding_minimum(values: np.ndarray, size: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``size`` values."""
    width = 1
    while width < size:
        step = min(width, size - width)
        values = np.minimum(values[:-step], values[step:])
        width += step
    return values
