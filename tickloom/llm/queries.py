"""Predefined corpus queries. Each takes ``(spark, data_dir)`` and runs over a full table.

Long texts and token id lists are reported as digests. A ``NAME_SQL`` constant next to a query is a
DuckDB reference implementation of its leading columns, written for clarity rather than scale.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, lit, sha2, size

from tickloom.llm.bpe import BytePairCodec, decode_documents, encode_documents
from tickloom.llm.corpus import in_fold, read_documents, tokenizer_file, word_array
from tickloom.llm.jaccard_join import similarity_classes
from tickloom.llm.language import identify_languages, fit_profiles
from tickloom.llm.likelihood import PieceModel, fit_language_model, score_documents
from tickloom.llm.packing import pack_pieces
from tickloom.llm.pieces import split_into_pieces
from tickloom.llm.quality_classifier import classify_quality, fit_classifier
from tickloom.llm.quality_rules import evaluate_quality
from tickloom.llm.substring_dedup import remove_duplicate_spans

SCORING_VOCABULARY = "piece_bpe_32k.model"
LOSSLESS_VOCABULARY = "byte_bpe_50k.json"
PACKING_VOCABULARY = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1
SEQUENCE_LENGTH = 2048

_WORDS_SQL = r"regexp_extract_all(coalesce({text}, ''), '[^\x20\x09-\x0D]+')"
_LOWERCASE_TEXT_SQL = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, using profiles fitted with one of four folds held out."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(2, folds=4)
    predictions = identify_languages(docs, fit_profiles(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def subword_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log-probability, holding out one of seven folds from training."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(2, folds=7)
    piece_model = PieceModel.from_sentencepiece(tokenizer_file(SCORING_VOCABULARY))
    model = fit_language_model(docs.filter(~held_out), piece_model)
    return score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document quality with a weakly supervised classifier trained on the same corpus."""
    docs = read_documents(spark, data_dir)
    return classify_quality(docs, fit_classifier(docs))


def byte_pair_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning digests of its token ids and decoded text."""
    codec = BytePairCodec(tokenizer_file(LOSSLESS_VOCABULARY))
    encoded = encode_documents(read_documents(spark, data_dir), codec)
    return decode_documents(encoded, codec).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        _sha256(array_join(col("ids").cast("array<string>"), ",")).alias("ids_sha256"),
        _sha256(col("text")).alias("decoded_sha256"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training sequence and offset assigned to each document piece."""
    return packing_plan(read_documents(spark, data_dir))


def packing_plan(docs: DataFrame) -> DataFrame:
    """Pack ``docs`` with the production vocabulary and sequence length, omitting token ids."""
    vocab_path = tokenizer_file(PACKING_VOCABULARY)
    pieces = split_into_pieces(
        docs, vocab_path, END_OF_DOCUMENT_ID, SEQUENCE_LENGTH, with_ids=False
    )
    return pack_pieces(pieces, SEQUENCE_LENGTH)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality signals and whether it passes the combined quality rules."""
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    results = evaluate_quality(read_documents(spark, data_dir))
    return results.select("doc_id", *count_columns, "base_failed", "kept", "p_good")


QUALITY_COUNTS_SQL = rf"""
WITH parsed AS (
    SELECT doc_id, coalesce(text, '') AS text, {_WORDS_SQL.format(text="text")} AS words,
           list_filter(string_split(coalesce(text, ''), chr(10)),
                       lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), windows AS (
    SELECT doc_id, at_word, list(word) OVER ahead AS phrase
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS at_word
          FROM parsed)
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY at_word ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING)
    QUALIFY len(phrase) = 3
), repeats AS (
    SELECT doc_id, count(DISTINCT at_word + step) AS n
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1), range(3) AS t(step)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM parsed LEFT JOIN repeats USING (doc_id)
"""


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate 35-word spans and return word counts and a digest of each remaining text."""
    remaining_text = array_join(word_array("text"), " ")
    return remove_duplicate_spans(read_documents(spark, data_dir)).select(
        "doc_id", "n_words", "n_removed", _sha256(remaining_text).alias("kept_sha256")
    )


REPEATED_PASSAGES_SQL = f"""
WITH parsed AS (
    SELECT doc_id, {_WORDS_SQL.format(text="text")} AS words FROM documents
), tokens AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS at_word FROM parsed
), windows AS (
    SELECT *, count(*) OVER ahead = 35 AS whole, string_agg(word, ' ') OVER ahead AS phrase
    FROM tokens
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY at_word ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
), starts AS (
    SELECT doc_id, word, at_word, whole AND count(*) OVER (PARTITION BY phrase) > 1 AS repeats
    FROM windows
), marked AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY at_word ROWS 34 PRECEDING) AS gone
    FROM starts
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (gone) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY at_word) FILTER (NOT gone), '')) AS kept_sha256
FROM documents LEFT JOIN marked USING (doc_id)
GROUP BY doc_id
"""


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of documents with Jaccard similarity >= 0.9 on 3-word shingles."""
    return similarity_classes(
        read_documents(spark, data_dir), shingle_words=3, threshold=0.9
    )


NEAR_DUPLICATE_CLASSES_SQL = f"""
WITH RECURSIVE parsed AS (
    SELECT doc_id, {_WORDS_SQL.format(text=_LOWERCASE_TEXT_SQL)} AS words FROM documents
), shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, unnest([array_to_string(words[i:i + 2], ' ')
                                    FOR i IN range(1, greatest(len(words) - 1, 2))]) AS shingle
    FROM parsed WHERE len(words) > 0
), sizes AS MATERIALIZED (
    SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY 1
), shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS MATERIALIZED (
    SELECT one, other
    FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared.n >= 90 * (a.n + b.n - shared.n)
), reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, other FROM reach JOIN links ON one = reached
)
SELECT doc_id, n AS n_shingles, min(reached) AS component_id
FROM reach JOIN sizes USING (doc_id) GROUP BY ALL
"""


def _sha256(text: Column) -> Column:
    return sha2(text, 256)
