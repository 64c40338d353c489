"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and fits any models it needs on its own input. All but
the last return the columns of the documents table and drop any others; an empty input produces an
empty output. Rows with a null ``doc_id`` are dropped, and the rest are deduplicated by ``doc_id``,
keeping the row whose text sorts last.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, when

from tickloom.llm.corpus import (
    DOCUMENT_COLUMNS,
    deduplicate_by_id,
    read_documents,
    exclude_documents,
)
from tickloom.llm.jaccard_join import similarity_classes
from tickloom.llm.language import identify_languages, fit_profiles
from tickloom.llm.quality_rules import evaluate_quality
from tickloom.llm.queries import packing_plan
from tickloom.llm.substring_dedup import remove_duplicate_spans
from tickloom.plans.scratch import recorded_steps, release, replace_materialized

MIN_LANGUAGE_SCORE = 0.2


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters or matches no labelled language.

    A null ``lang`` is filled with the predicted language. If no document is labelled, no profiles
    can be fitted, so only documents without letters are dropped.
    """
    docs = _prepare_documents(docs)
    profiles = fit_profiles(docs)
    if not profiles.grams:
        return docs.filter(col("text").rlike(r"\p{L}"))
    return (
        identify_languages(docs, profiles, carry=DOCUMENT_COLUMNS[1:])
        .filter(col("score") >= MIN_LANGUAGE_SCORE)
        .withColumn("lang", coalesce("lang", "lang_pred"))
        .select(DOCUMENT_COLUMNS)
    )


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including null, empty and very short texts."""
    docs = _prepare_documents(docs)
    return exclude_documents(docs, evaluate_quality(docs).filter("NOT kept"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster. Texts without words are always kept."""
    docs = _prepare_documents(docs)
    return exclude_documents(
        docs, similarity_classes(docs).filter("doc_id != component_id")
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate spans and recompute ``n_chars`` for modified rows. Null texts stay null.

    Every document is kept, even if its text becomes empty.
    """
    docs = _prepare_documents(docs)
    n_chars = when(col("n_removed") > 0, length("text")).otherwise(col("n_chars"))
    deduplicated = remove_duplicate_spans(docs, carry=DOCUMENT_COLUMNS[2:])
    return deduplicated.withColumn("n_chars", n_chars).select(DOCUMENT_COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack document tokens into sequences. A null or empty text yields only the EOS token."""
    return packing_plan(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("quality_rules", keep_good_quality),
    ("near_duplicates", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all `STAGES` on the documents in ``sf_dir``, materializing each stage's output.

    Once an output is written, the previous output and the stage's intermediate files are released.
    """
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        with recorded_steps() as steps:
            result = stage(spark, docs, sf_dir)
        docs = replace_materialized(docs, result)
        release(*steps)
    return docs


def _prepare_documents(docs: DataFrame) -> DataFrame:
    return deduplicate_by_id(docs.select(DOCUMENT_COLUMNS))
