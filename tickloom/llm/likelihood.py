"""Score texts with a subword unigram language model (Kudo, 2018).

A text's probability is summed over all segmentations into pieces from an existing vocabulary, so
unseen words get a graded score. A smoothed word-level model is also computed as a baseline. Both
models lower-case ASCII letters and append one end token to each text.
"""

import math
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, log10, octet_length, size, when

from tickloom.llm.batches import (
    to_list_array,
    map_partitions,
    to_python_list,
    parent_indices,
)
from tickloom.llm.corpus import deduplicate_by_id, text_or_empty, select_texts
from tickloom.llm.lattice import WORD_START, Lattice, PieceTrie
from tickloom.llm.words import split_words
from tickloom.plans.scratch import materialize

# The empty string cannot collide with a real word.
END_TOKEN = ""
# Entry and word-length limits for the lookup table sent to each task: 40 MB including counts.
COMMON_WORDS = 2**20
COMMON_WORD_BYTES = 32

_LATTICE_WORDS = 4096
_MAX_PENDING_WORDS = 1_500_000


@dataclass(frozen=True)
class PieceModel:
    """Unigram piece probabilities, with byte fallback so that any word can be segmented."""

    trie: PieceTrie
    log_probabilities: np.ndarray
    log_end: float

    @classmethod
    def from_weights(cls, weights: dict[bytes, float]) -> "PieceModel":
        """Normalize positive ``weights``. The end token and missing bytes get the lowest weight."""
        min_weight = min(weights.values())
        weights = {bytes([byte]): min_weight for byte in range(256)} | {
            piece: weight
            for piece, weight in weights.items()
            if WORD_START not in piece[1:]
        }
        total = sum(weights.values()) + min_weight
        trie = PieceTrie({piece: piece_id for piece_id, piece in enumerate(weights)})
        return cls(
            trie,
            np.log(np.array(list(weights.values())) / total),
            math.log(min_weight / total),
        )

    @classmethod
    def from_sentencepiece(cls, path: str) -> "PieceModel":
        """Load pieces and scores from a SentencePiece model file.

        Unigram scores are log-probabilities. BPE scores are integers that only rank the pieces, so
        they are converted to probabilities using Zipf's law.
        """
        sp = sentencepiece.SentencePieceProcessor(model_file=path)
        scores = {
            sp.id_to_piece(piece_id).replace("▁", " ").encode(): sp.get_score(piece_id)
            for piece_id in range(len(sp))
            if not (
                sp.is_control(piece_id)
                or sp.is_unknown(piece_id)
                or sp.is_byte(piece_id)
            )
        }
        if all(score.is_integer() for score in scores.values()):
            ranked = sorted(scores, key=scores.get, reverse=True)
            return cls.from_weights(
                {piece: 1 / rank for rank, piece in enumerate(ranked, 1)}
            )
        return cls.from_weights(
            {piece: math.exp(score) for piece, score in scores.items()}
        )

    def log_likelihoods(self, words: pa.Array) -> np.ndarray:
        """Return the natural log of each word's marginal probability."""
        chunks = (
            words[i : i + _LATTICE_WORDS] for i in range(0, len(words), _LATTICE_WORDS)
        )
        return np.concatenate(
            [[], *(self.lattice(chunk).log_likelihoods() for chunk in chunks)]
        )

    def lattice(self, words: pa.Array) -> Lattice:
        return Lattice(words, self.trie, self.log_probabilities)


@dataclass(frozen=True)
class LanguageModel:
    """A fitted piece model with the training ``counts`` (word, times) and their totals."""

    pieces: PieceModel
    counts: DataFrame
    tokens: int
    distinct_tokens: int
    texts: int


def fit_language_model(
    training_docs: DataFrame, piece_model: PieceModel, passes: int = 2
) -> LanguageModel:
    """Count the words in ``text`` and fit the piece probabilities to those counts.

    Runs ``passes`` iterations of expectation-maximisation over the distinct words, using the
    vocabulary's scores as a prior. Zero passes leave those scores unchanged. The set of pieces is
    fixed. Duplicate rows are counted each time, null text is treated as empty, and empty input
    yields the prior.
    """
    texts = training_docs.select(text_or_empty().alias("text"))
    word_counts = materialize(
        map_partitions(texts, _count_words, "word STRING, times BIGINT")
        .groupBy("word")
        .agg(F.sum("times").alias("times"))
    )
    is_end = col("word") == END_TOKEN
    totals = word_counts.agg(
        F.sum("times"), count("*"), F.sum(when(is_end, col("times")))
    )
    n_tokens, n_distinct_tokens, n_texts = (total or 0 for total in totals.first())

    prior_strength = len(piece_model.log_probabilities)
    prior = prior_strength * np.exp(piece_model.log_probabilities)
    end_prior = prior_strength * np.exp(piece_model.log_end)
    for _ in range(passes):
        piece_counts = prior + _expected_piece_counts(
            word_counts.where(~is_end), piece_model
        )
        total = piece_counts.sum() + end_prior + n_texts
        log_end = math.log((end_prior + n_texts) / total)
        piece_model = replace(
            piece_model, log_probabilities=np.log(piece_counts / total), log_end=log_end
        )
    return LanguageModel(piece_model, word_counts, n_tokens, n_distinct_tokens, n_texts)


def score_documents(
    docs: DataFrame, model: LanguageModel, max_common_words: int = COMMON_WORDS
) -> DataFrame:
    """Return ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each document.

    ``n_known`` counts tokens seen in training. ``score`` is the log10 marginal probability, and
    ``base_score`` is the log10 probability under the word-level model with add-one smoothing. Null
    or empty text is scored as just the end token. See `deduplicate_by_id` for null and duplicate
    ids.

    Words with a relative frequency above 1 / ``max_common_words`` go in a per-task lookup table,
    which therefore has fewer than ``max_common_words`` entries. The remaining words are looked up
    with a join, free of the skew that frequent keys would cause. Texts are never truncated, other
    columns are ignored, and empty input produces empty output.
    """
    is_common = (col("times") > model.tokens / max_common_words) & (
        octet_length("word") <= COMMON_WORD_BYTES
    )
    common_counts = model.counts.where(is_common).toArrow()
    common_vocab = common_counts["word"].combine_chunks()
    piece_model = model.pieces
    # Append a sentinel entry for words missing from the lookup table (index -1).
    common_log_counts = np.append(np.log10(common_counts["times"].to_numpy() + 1), 0)
    common_log_probs = np.append(piece_model.log_likelihoods(common_vocab), 0)

    def score_partition(batches):
        index = pd.Index(to_python_list(common_vocab), dtype=object)
        for batch in batches:
            words = split_words(pc.ascii_lower(batch["text"]))
            doc_idx = parent_indices(words.offsets)
            n_rows = len(batch)
            common_idx = index.get_indexer(
                pd.Index(to_python_list(words.vocabulary), dtype=object)
            )
            log_probs = common_log_probs[common_idx]
            log_probs[common_idx < 0] = piece_model.log_likelihoods(
                words.vocabulary.filter(common_idx < 0)
            )
            rare_positions = np.flatnonzero(common_idx[words.ids] < 0)
            yield (
                batch["doc_id"],
                np.diff(words.offsets),
                np.bincount(doc_idx, log_probs[words.ids], n_rows),
                np.bincount(doc_idx, common_log_counts[common_idx][words.ids], n_rows),
                to_list_array(
                    np.searchsorted(rare_positions, words.offsets),
                    words.vocabulary.take(words.ids[rare_positions]),
                ),
            )

    schema = "doc_id BIGINT, words BIGINT, likelihood DOUBLE, gain DOUBLE, rare ARRAY<STRING>"
    scored = materialize(
        map_partitions(deduplicate_by_id(select_texts(docs)), score_partition, schema)
    )
    rare_word_stats = (
        scored.select("doc_id", explode("rare").alias("word"))
        .join(model.counts, "word")
        .groupBy("doc_id")
        .agg(
            count("*").alias("rare_known"),
            F.sum(log10(col("times") + 1)).alias("rare_gain"),
        )
    )
    n_tokens = col("words") + 1
    n_known = col("words") - size("rare") + col("rare_known") + min(model.texts, 1)
    log_count_sum = col("gain") + col("rare_gain") + math.log10(model.texts + 1)
    log_denominator = math.log10(model.tokens + model.distinct_tokens + 1)
    return (
        scored.join(rare_word_stats, "doc_id", "left")
        .fillna(0, ["rare_known", "rare_gain"])
        .select(
            "doc_id",
            n_tokens.alias("n_tokens"),
            n_known.alias("n_known"),
            (log_count_sum - n_tokens * log_denominator).alias("base_score"),
            ((col("likelihood") + piece_model.log_end) / math.log(10)).alias("score"),
        )
    )


def _count_words(batches):
    """Count tokens in a partition, flushing partial counts when the buffer exceeds its limit."""

    def merge_counts(tables):
        counts = pa.concat_tables(tables).group_by("word", use_threads=False)
        counts = counts.aggregate([("times", "sum")])
        return [
            (chunk["word"], chunk["times_sum"]) for chunk in counts.to_batches(2**16)
        ]

    pending = []
    for batch in batches:
        words = split_words(pc.ascii_lower(batch["text"]))
        tokens = pa.concat_arrays(
            [words.vocabulary, pa.array([END_TOKEN], words.vocabulary.type)]
        )
        token_counts = np.append(np.bincount(words.ids), len(batch))
        pending.append(pa.table({"word": tokens, "times": token_counts}))
        if sum(map(len, pending)) > _MAX_PENDING_WORDS:
            yield from merge_counts(pending)
            pending = []
    if pending:
        yield from merge_counts(pending)


def _expected_piece_counts(
    word_counts: DataFrame, piece_model: PieceModel
) -> np.ndarray:
    """Compute expected piece counts over all words. Each task emits at most one row per piece."""

    def count_partition(batches):
        partial_counts = np.zeros(len(piece_model.log_probabilities))
        for batch in batches:
            partial_counts += piece_model.lattice(batch["word"]).expected_uses(
                batch["times"].to_numpy()
            )
        yield np.flatnonzero(partial_counts), partial_counts[partial_counts > 0]

    task_counts = map_partitions(
        word_counts, count_partition, "piece BIGINT, uses DOUBLE", 2**17
    )
    totals = task_counts.groupBy("piece").agg(F.sum("uses").alias("uses")).toArrow()
    piece_counts = np.zeros(len(piece_model.log_probabilities))
    piece_counts[totals["piece"].to_numpy()] = totals["uses"].to_numpy()
    return piece_counts
