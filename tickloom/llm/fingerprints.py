"""Lempel-Ziv fingerprints (the Lempel-Ziv Jaccard distance; Raff and Nicholas, 2017).

Texts that compress well together produce similar dictionaries. A fingerprint is a bottom-k MinHash
signature of a text's dictionary, so comparing two fingerprints approximates a compression distance
without rereading the texts.
"""

from collections.abc import Mapping
from functools import cache

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_union,
    concat,
    lit,
    regexp_extract_all,
    sort_array,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from tickloom.llm.batches import map_batches, to_python_list, run_bounds
from tickloom.llm.corpus import text_or_empty

SIGNATURE_SIZE = 128
_HEX_DIGITS = 8


def lempel_ziv_phrases(text: str) -> set[str]:
    """Build the LZ78 dictionary by repeatedly consuming the shortest prefix not yet seen."""
    phrases, phrase = set(), ""
    for character in text:
        phrase += character
        if phrase not in phrases:
            phrases.add(phrase)
            phrase = ""
    return phrases


def fingerprint(text: str, size: int = SIGNATURE_SIZE) -> str:
    """Return the ``size`` smallest distinct 32-bit phrase hashes, ascending and hex-encoded."""
    digests = map(xxhash.xxh32_intdigest, map(str.encode, lempel_ziv_phrases(text)))
    hashes = np.sort(np.fromiter(digests, np.uint32))
    return hashes[run_bounds(hashes)[:-1][:size]].astype(">u4").tobytes().hex()


def fingerprint_texts(
    df: DataFrame, columns: Mapping[str, str] | None = None, size: int = SIGNATURE_SIZE
) -> DataFrame:
    """Replace text columns with their fingerprints (by default, ``text`` with ``fingerprint``).

    ``columns`` maps each text column to its output name. All rows are preserved, as are other
    columns unless they collide with an output name. Identical texts get identical fingerprints and
    are parsed only once per batch. Null or empty text gives an empty fingerprint. Texts are never
    truncated, and empty input produces empty output.
    """
    columns = columns or {"text": "fingerprint"}
    carry_cols = df.drop(*columns, *columns.values()).columns
    texts = df.withColumns({name: text_or_empty(name) for name in columns})

    def fingerprint_batch(batch):
        cached_fingerprint = cache(lambda text: fingerprint(text, size))
        return [
            list(map(cached_fingerprint, to_python_list(batch[name])))
            for name in columns
        ]

    schema = StructType([StructField(name, StringType()) for name in columns.values()])
    return map_batches(texts, fingerprint_batch, schema, carry=carry_cols).select(
        *carry_cols, *schema.names
    )


def fingerprint_similarity(
    left: Column | str, right: Column | str, size: int = SIGNATURE_SIZE
) -> Column:
    """Estimate the Jaccard similarity (0 to 1) of two dictionaries from their fingerprints.

    The estimate is the fraction of the union's ``size`` smallest hashes present in both. It is
    exact for small dictionaries and otherwise has an error of about 0.5 / sqrt(size). Two empty
    texts have similarity 1.
    """
    hash_pattern = lit(f".{{{_HEX_DIGITS}}}")
    signatures = [regexp_extract_all(side, hash_pattern, 0) for side in (left, right)]
    bottom_k = F.slice(sort_array(array_union(*signatures)), 1, size)
    shared = array_intersect(bottom_k, array_intersect(*signatures))
    return when(concat(left, right) == "", 1.0).otherwise(
        F.size(shared) / F.size(bottom_k)
    )
