"""Corpus schemas and readers, and the word and document definitions shared by all operators."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    crc32,
    desc,
    lit,
    regexp_extract_all,
    row_number,
    struct,
    to_json,
)

from tickloom.functions.columns import as_column
from tickloom.plans.scratch import materialize
from tickloom.sources.datasets import table_path

DOCUMENTS = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
DOCUMENT_COLUMNS = [field.split()[0] for field in DOCUMENTS.split(",")]
CONVERSATIONS = "conv_id BIGINT, turn BIGINT, role STRING, text STRING"

MAX_BROADCAST_IDS = 2**20

# A word is a sequence of characters other than ASCII whitespace.
WORD = r"[^\x20\x09-\x0D]+"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(DOCUMENTS).parquet(table_path(data_dir, "documents"))


def read_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(CONVERSATIONS).parquet(
        table_path(data_dir, "conversations")
    )


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    return str(Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], name))


def text_or_empty(text: Column | str = "text") -> Column:
    return coalesce(as_column(text).cast("string"), lit(""))


def word_array(text: Column | str = "text") -> Column:
    """Split text into an array of words. Null text yields an empty array."""
    return regexp_extract_all(text_or_empty(text), lit(WORD), 0)


def select_texts(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Select ``doc_id``, ``text`` and ``extra_cols``, replacing null text with an empty string."""
    typed_df = docs.withColumns(
        {"doc_id": col("doc_id").cast("long"), "text": text_or_empty()}
    )
    return typed_df.select(*dict.fromkeys(["doc_id", "text", *extra_cols]))


def in_fold(fold: int, folds: int) -> Column:
    """Return whether a document is in ``fold``, one of ``folds`` deterministic hash buckets."""
    return (crc32(col("doc_id").cast("string")) % folds).eqNullSafe(fold)


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Deduplicate on ``doc_id`` so that operators can use it as a unique key.

    Drops rows with a null id and keeps the row with the lexicographically greatest text for each
    id. The initial check reads only ids, so text is not shuffled if they are unique and non-null.
    """
    invalid_ids = docs.groupBy("doc_id").count().filter("count > 1 OR doc_id IS NULL")
    if invalid_ids.isEmpty():
        return docs
    dedup_window = Window.partitionBy("row.doc_id").orderBy(
        desc("row.text"), to_json("row")
    )
    return (
        docs.filter(col("doc_id").isNotNull())
        .select(struct("*").alias("row"))
        .withColumn("place", row_number().over(dedup_window))
        .filter("place = 1")
        .select("row.*")
    )


def exclude_documents(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Drop ``rejected`` documents. Text is shuffled only if there are too many ids to broadcast."""
    ids = materialize(rejected.select("doc_id"))
    can_broadcast = ids.count() <= MAX_BROADCAST_IDS
    return docs.join(broadcast(ids) if can_broadcast else ids, "doc_id", "left_anti")
