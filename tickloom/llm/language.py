"""Language identification using rank-order profiles (Cavnar and Trenkle, 1994).

A profile lists a text's top character n-grams by descending frequency. Each document is assigned
the language whose profile has the smallest out-of-place distance to its own.

N-grams of one to three characters are extracted from each lower-cased word, where a word is a run
of letters padded with a space on either side. Frequency ties are broken by code point order.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    row_number,
    sort_array,
    struct,
)

from tickloom.llm.batches import map_batches, to_python_list, concat_ranges, run_bounds
from tickloom.llm.corpus import text_or_empty, select_texts

UNDETERMINED = "und"
PROFILE_SIZE = 400
MAX_LANGUAGES = 2000

_BATCH_BYTES = 2**19
_CODE_POINT_BITS = 21
_NOTHING, _SPACE = 0, 1


@dataclass(frozen=True)
class LanguageProfiles:
    """Up to ``size`` n-grams per language in rank order, each packed into one integer."""

    grams: dict[str, list[int]]
    size: int


def fit_profiles(
    labelled_docs: DataFrame, size: int = PROFILE_SIZE
) -> LanguageProfiles:
    """Build a profile for each ``lang`` by ranking the n-grams in its ``text`` values.

    Rows with a null language or no letters are ignored, and duplicate rows are counted each time.
    Counts are pre-aggregated per batch before the shuffle, so a dominant language does not cause
    skew.
    """

    def count_batch(batch):
        languages = batch["lang"].dictionary_encode()
        lang_idx, ngrams, counts = _count_ngrams(
            batch["text"], languages.indices.to_numpy()
        )
        return languages.dictionary.take(lang_idx), ngrams, counts

    texts = labelled_docs.select(
        col("lang").cast("string"), text_or_empty().alias("text")
    ).dropna()
    frequency_window = Window.partitionBy("lang").orderBy(desc("times"), "gram")
    profiles = (
        map_batches(
            texts, count_batch, "lang STRING, gram BIGINT, times BIGINT", _BATCH_BYTES
        )
        .groupBy("lang", "gram")
        .agg(F.sum("times").alias("times"))
        .withColumn("rank", row_number().over(frequency_window))
        .where(col("rank") <= size)
        .groupBy("lang")
        .agg(sort_array(collect_list(struct("rank", "gram")))["gram"])
        .take(MAX_LANGUAGES + 1)
    )
    if len(profiles) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} different values")
    return LanguageProfiles(dict(profiles), size)


def identify_languages(
    docs: DataFrame, profiles: LanguageProfiles, carry: Sequence[str] = ()
) -> DataFrame:
    """Return ``lang_pred``, ``score`` and ``carry`` columns for each row, regardless of ``doc_id``.

    The distance to a language is the sum of rank differences over the document's profile, with the
    profile size as the penalty for a missing n-gram. The score is 1 - distance / maximum distance.
    Ties are broken by language name. Text that is null or has no letters is labelled ``und`` with
    score 0, as is all text if ``profiles`` has no languages. Texts are never truncated, other
    columns are ignored, and empty input produces empty output.
    """
    languages = sorted(profiles.grams)
    vocabulary = pd.Index(
        sorted({ngram for ngrams in profiles.grams.values() for ngram in ngrams})
    )
    indices_by_lang = [
        vocabulary.get_indexer(profiles.grams[lang]) for lang in languages
    ]
    size = profiles.size

    def predict_batch(batch):
        doc_idx, ngrams, ranks = _document_profiles(batch["text"], size)
        vocab_idx = vocabulary.get_indexer(ngrams)
        max_distance = np.bincount(doc_idx, minlength=len(batch)) * size
        best_lang = np.full(len(batch), len(languages))
        best_distance = max_distance + 1.0
        for lang_idx, profile_indices in enumerate(indices_by_lang):
            lang_ranks = np.full(len(vocabulary) + 1, 2 * size)
            lang_ranks[profile_indices] = np.arange(len(profile_indices))
            rank_diffs = np.minimum(np.abs(lang_ranks[vocab_idx] - ranks), size)
            distance = np.bincount(doc_idx, rank_diffs, len(batch))
            is_closer = (distance < best_distance) & (max_distance > 0)
            best_lang[is_closer], best_distance[is_closer] = (
                lang_idx,
                distance[is_closer],
            )
        score = np.maximum(1 - best_distance / np.maximum(max_distance, 1), 0)
        return (
            batch["doc_id"],
            pa.array([*languages, UNDETERMINED]).take(best_lang),
            score,
        )

    schema = "doc_id BIGINT, lang_pred STRING, score DOUBLE"
    return map_batches(
        select_texts(docs, *carry), predict_batch, schema, _BATCH_BYTES, carry
    )


def _document_profiles(
    texts: pa.Array, size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (text index, n-gram, rank) arrays for each text's ``size`` most frequent n-grams."""
    doc_idx, ngrams, counts = _count_ngrams(texts, np.arange(len(texts)))
    order = np.argsort((doc_idx << 40) - counts, kind="stable")
    ranks = concat_ranges(0, np.diff(run_bounds(doc_idx)))
    in_profile = ranks < size
    return doc_idx[in_profile], ngrams[order[in_profile]], ranks[in_profile]


def _count_ngrams(
    texts: pa.Array, groups: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (group, n-gram, count) arrays for the grouped texts, sorted by group and n-gram."""
    lowered = pc.utf8_lower(texts)
    code_points = np.frombuffer(
        f" {' '.join(to_python_list(lowered))} ".encode("utf-32-le"), np.uint32
    )
    letters = [
        code for code in np.flatnonzero(np.bincount(code_points)) if chr(code).isalpha()
    ]

    # Using the batch's alphabet size as the radix fits each (group, n-gram) in one integer sort key.
    alphabet = np.array([0, ord(" "), *letters])
    base = len(alphabet)
    key_dtype = np.min_scalar_type(base**3 * (int(groups.max()) + 1))
    digit_lookup = np.full(code_points.max() + 1, _SPACE, key_dtype)
    digit_lookup[letters] = np.arange(2, base)
    digits = digit_lookup[code_points]
    is_letter = digits[1:-1] != _SPACE
    before = digits[:-2][is_letter]
    letter = digits[1:-1][is_letter]
    after = digits[2:][is_letter]
    group = np.repeat(groups.astype(key_dtype), pc.utf8_length(lowered).to_numpy() + 1)[
        :-1
    ][is_letter]

    def encode_keys(first, second, third):
        return ((group * base + first) * base + second) * base + third

    ngram_keys = [
        encode_keys(letter, _NOTHING, _NOTHING),
        encode_keys(before, letter, _NOTHING),
        encode_keys(letter, after, _NOTHING)[after == _SPACE],
        encode_keys(before, letter, after),
    ]
    keys, counts = np.unique(np.concatenate(ngram_keys), return_counts=True)
    packed = np.zeros(len(keys), np.int64)
    for position in range(3):
        keys, digit = np.divmod(keys, base)
        packed |= alphabet[digit] << (position * _CODE_POINT_BITS)
    return keys.astype(np.int64), packed, counts
