"""Text quality signals that separate prose from noise, using only Spark SQL functions."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    col,
    concat_ws,
    flatten,
    get,
    greatest,
    length,
    lit,
    regexp_count,
    regexp_replace,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
)

from tickloom.functions.columns import with_columns_evaluated_once
from tickloom.llm.corpus import WORD, select_texts, word_array

SYMBOL = r"[#*$%&|<>]"
REPEAT_WINDOW = 3

# Matches any character other than letters, whitespace and common sentence punctuation.
_UNUSUAL_CHAR_PATTERN = r"""[^\p{L}\p{M}\s.,;:'’"()?-]"""
_POSITION_BITS = 32


def text_signals(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, ``text`` and the following counts (0 for null or empty text).

    - ``n_words``, ``n_distinct_words`` and ``word_chars`` (code points in words)
    - ``n_symbols``: characters matching `SYMBOL`
    - ``n_odd_chars``: characters other than letters, whitespace and sentence punctuation
    - ``n_odd_endings``: words ending in such a character
    - ``n_capitals``: uppercase letters
    - ``n_lines`` (non-blank lines) and ``n_dup_lines`` (those that duplicate an earlier line)
    - ``n_repeat_words``: words covered by a trigram that occurs more than once in the text

    All signals are computed per row, without a shuffle, in O(n log n) time for n words.
    """
    parsed = with_columns_evaluated_once(
        select_texts(docs),
        words=word_array("text"),
        lines=F.filter(split("text", "\n"), lambda line: line.rlike(WORD)),
        # Collapsing runs of lowercase ASCII makes the regex scans below ten times faster.
        outline=regexp_replace("text", "[a-z][a-z ]*", "a"),
    )
    counts = {
        "n_words": size("words"),
        "n_distinct_words": size(array_distinct("words")),
        "word_chars": length(array_join("words", "")),
        "n_symbols": regexp_count("outline", lit(SYMBOL)),
        "n_odd_chars": regexp_count("outline", lit(_UNUSUAL_CHAR_PATTERN)),
        "n_odd_endings": regexp_count(
            "outline", lit(_UNUSUAL_CHAR_PATTERN + r"(?!\S)")
        ),
        "n_capitals": regexp_count("outline", lit(r"\p{Lu}")),
        "n_lines": size("lines"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(col("words")),
    }
    count_columns = [count.cast("long").alias(name) for name, count in counts.items()]
    return parsed.select("doc_id", "text", *count_columns)


def _count_repeated_words(words: Column) -> Column:
    """Count words covered by repeated n-grams, finding candidates by hash and verifying by text."""

    def get_ngram(pos: Column) -> list[Column]:
        return [words[pos + offset] for offset in range(REPEAT_WINDOW)]

    def hash_ngram(_: Column, pos: Column) -> Column:
        return shiftleft(
            F.hash(*get_ngram(pos)).cast("long"), _POSITION_BITS
        ).bitwiseOR(pos)

    def to_phrase(entry: Column) -> Column:
        pos = entry.bitwiseAND(2**_POSITION_BITS - 1).cast("int")
        return struct(concat_ws(" ", *get_ngram(pos)).alias("phrase"), pos.alias("at"))

    starts = F.slice(words, 1, greatest(size(words) - REPEAT_WINDOW + 1, lit(0)))
    candidates = _filter_to_duplicates(
        transform(starts, hash_ngram), lambda entry: shiftright(entry, _POSITION_BITS)
    )
    repeats = _filter_to_duplicates(
        transform(candidates, to_phrase), lambda entry: entry["phrase"]
    )
    covered = transform(
        repeats["at"], lambda pos: sequence(pos, pos + REPEAT_WINDOW - 1)
    )
    return size(array_distinct(flatten(covered)))


def _filter_to_duplicates(entries: Column, key: Callable[[Column], Column]) -> Column:
    """Keep entries whose ``key`` occurs more than once. Entries must sort by that key first."""

    def filter_sorted(sorted_array: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return key(entry).isin(
                key(get(sorted_array, i - 1)), key(get(sorted_array, i + 1))
            )

        return F.filter(sorted_array, is_duplicate)

    # Bind the array to a lambda argument so it is sorted once rather than once per entry.
    return transform(array(sort_array(entries)), filter_sorted)[0]
