"""A weakly supervised quality classifier (data programming; Ratner et al., 2016).

The overlapping labelling functions in `quality_rules` produce posterior probabilities, which serve
as soft labels for a linear model over hashed features. The model can score texts on which the
labelling functions abstain or disagree, and is much cheaper to run than they are.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tickloom.llm.batches import (
    to_list_array,
    map_batches,
    parent_indices,
    from_binary_array,
)
from tickloom.llm.corpus import select_texts
from tickloom.llm.label_model import LabelModel
from tickloom.llm.quality_rules import fit_rules, rule_votes
from tickloom.llm.signals import text_signals
from tickloom.llm.words import gram_hashes, mix64, split_words
from tickloom.plans.scratch import materialize, release

TRAINING_DOCUMENTS = 20_000
FEATURE_BITS = 12
REGULARIZATION = 1e-4
MAX_STEPS = 1000

_BATCH_BYTES = 2**20
_REPEAT_NGRAM_SIZES = (1, 3, 8)
# A batch has at most 4,096 rows, so the row index fits in the top 12 bits of a 64-bit key.
_ROW_SHIFT = 52
# Byte ranges that each map to one class in a word shape; every other byte is its own class.
_BYTE_CLASSES = (
    range(0x61, 0x7B),
    range(0x41, 0x5B),
    range(0x30, 0x3A),
    range(0x80, 0x100),
)


@dataclass(frozen=True)
class QualityClassifier:
    """A linear model over hashed features, and the label model (``labellers``) used to train it."""

    weights: np.ndarray
    bias: float
    labellers: LabelModel


def fit_classifier(
    docs: DataFrame, training_documents: int = TRAINING_DOCUMENTS
) -> QualityClassifier:
    """Fit the label model on all rows, then train the classifier on its posteriors.

    Training uses a pseudo-random sample of about ``training_documents`` rows, or all rows if there
    are fewer. Texts without words are skipped; if no examples remain, all weights are 0.
    """
    texts = select_texts(docs)
    label_model = fit_rules(text_signals(texts))
    sample_key = pmod(xxhash64("doc_id", "text"), lit(max(texts.count(), 1)))
    labelled = text_signals(texts.where(sample_key < training_documents)).select(
        "text", label_model.probability_column(rule_votes()).alias("p_good")
    )
    schema = StructType().add("features", VectorUDT()).add("p_good", "double")
    examples = materialize(
        map_batches(labelled, _build_training_examples, schema, _BATCH_BYTES)
    )
    weights, bias = (
        (np.zeros(2**FEATURE_BITS), 0.0)
        if examples.isEmpty()
        else _fit_logistic_regression(examples)
    )
    release(examples)
    return QualityClassifier(weights, bias, label_model)


def classify_quality(
    docs: DataFrame, classifier: QualityClassifier, min_score: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, a ``score`` in [0, 1] and ``kept`` (``score >= min_score``) for each row.

    Null texts and texts without words score 0. Ids do not affect scoring and may be null or
    duplicated. Texts are never truncated, other columns are ignored, and empty input produces empty
    output.
    """
    weights = classifier.weights
    bias = classifier.bias

    def score_batch(batch):
        row_idx, feature_idx, values = hashed_features(batch["text"])
        log_odds = bias + np.bincount(
            row_idx, weights[feature_idx] * values, len(batch)
        )
        has_words = np.bincount(row_idx, minlength=len(batch)) > 0
        return batch["doc_id"], has_words * (1 + np.tanh(log_odds / 2)) / 2

    scores = map_batches(
        select_texts(docs), score_batch, "doc_id BIGINT, score DOUBLE", _BATCH_BYTES
    )
    return scores.withColumn("kept", col("score") >= min_score)


def hashed_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sparse (row index, feature index, value) arrays, sorted by row and then feature.

    Features are words, word shapes, and n-gram repetition counts within the text. Each value is
    ``sqrt(feature count / word count)``.
    """
    words = split_words(texts)
    hashes = words.hashes()
    word_rows = parent_indices(words.offsets).astype(np.uint64)
    features = [
        (word_rows, hashes),
        (word_rows, mix64(_word_shapes(words.vocabulary))[words.ids]),
    ]
    for n in _REPEAT_NGRAM_SIZES:
        _, starts = words.gram_starts(n)
        ngrams = (word_rows[starts] << _ROW_SHIFT) | (
            gram_hashes(hashes, n)[starts] % 2**_ROW_SHIFT
        )
        ngrams, counts = np.unique(ngrams, return_counts=True)
        repeat_hashes = mix64(
            np.minimum(np.log2(counts), 6).astype(np.uint64) + (n << 48)
        )
        features.append(
            (np.repeat(ngrams >> _ROW_SHIFT, counts), np.repeat(repeat_hashes, counts))
        )
    keys = [
        (row << FEATURE_BITS) | (feature % 2**FEATURE_BITS) for row, feature in features
    ]
    keys, counts = np.unique(np.concatenate(keys).astype(np.int32), return_counts=True)
    row_idx, feature_idx = np.divmod(keys, 2**FEATURE_BITS)
    return row_idx, feature_idx, np.sqrt(counts / np.diff(words.offsets)[row_idx])


def _word_shapes(words: pa.Array) -> np.ndarray:
    """Encode each word's log2 length bucket and the classes of its first two and last two bytes."""
    byte_to_class = np.arange(256, dtype=np.uint64)
    for byte_range in _BYTE_CLASSES:
        byte_to_class[byte_range] = byte_range[0]
    offsets, data = from_binary_array(words)
    first, last = offsets[:-1], offsets[1:] - 1
    shapes = np.log2(np.diff(offsets)).astype(np.uint64)
    for positions in (
        first,
        np.minimum(first + 1, last),
        np.maximum(last - 1, first),
        last,
    ):
        shapes = (shapes << 8) | byte_to_class[data[positions]]
    return shapes


def _build_training_examples(batch: pa.RecordBatch) -> tuple[pa.Array, pa.Array]:
    """Return a sparse vector in `VectorUDT` layout and a soft label for each text with words."""
    row_idx, feature_idx, values = hashed_features(batch["text"])
    rows, starts = np.unique(row_idx, return_index=True)
    offsets = np.append(starts, len(row_idx))
    vector_type = np.zeros(len(rows), np.int8)
    size = np.full(len(rows), 2**FEATURE_BITS, np.int32)
    parts = [
        vector_type,
        size,
        to_list_array(offsets, feature_idx),
        to_list_array(offsets, values),
    ]
    fields = list(to_arrow_type(VectorUDT()))
    arrays = [pa.array(part).cast(field.type) for part, field in zip(parts, fields)]
    return pa.StructArray.from_arrays(arrays, fields=fields), batch["p_good"].take(rows)


def _fit_logistic_regression(examples: DataFrame) -> tuple[np.ndarray, float]:
    """Fit on soft labels by expanding each example into weighted positive and negative rows."""
    weighted_examples = examples.selectExpr(
        "features", "stack(2, 1D, p_good, 0D, 1 - p_good) AS (label, weight)"
    )
    model = LogisticRegression(
        weightCol="weight",
        regParam=REGULARIZATION,
        standardization=False,
        tol=1e-4,
        maxIter=MAX_STEPS,
    ).fit(weighted_examples)
    if model.summary.totalIterations >= MAX_STEPS:
        raise ArithmeticError(f"the scorer did not converge in {MAX_STEPS} steps")
    return model.coefficients.toArray(), model.intercept
