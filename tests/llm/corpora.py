"""Small synthetic corpora, including edge cases that every operator must handle."""

import random
import re
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "one",
    "One two",
    "12 345 !!",
    "  padded\n\nlines \n\nlines \n and\ttabs  ",
    "no break em　 wide \u0085 next  line \x1c sep \x00 nul",
    "ÉCOLE école Straße İstanbul ΟΔΟΣ é 漢字かな 🙂🙂 𝒳",
    "it's we'll THEY'RE  <|endoftext|> a<|endoftext|>b \n\n<|startoftext|>",
    "la " * 400,
    "x" * 20_000,
]

# Names that the operators use for their own output or intermediate columns.
CONFLICTING_COLUMN_NAMES = """
    block count digest end ids kept key lang_pred length n_words offset place rank root row score
    sequence_id set_id shard size spans start times votes word words component_id n_removed
""".split()


def make_documents(spark, texts, ids=None, langs=None):
    """Build a documents DataFrame with a few partitions. Ids default to a sequence from 0."""
    arrow_table = pa.table(
        {
            "doc_id": pa.array(range(len(texts)) if ids is None else ids, pa.int64()),
            "text": pa.array(texts, pa.string()),
            "lang": pa.array(langs or [None] * len(texts), pa.string()),
            "source": pa.nulls(len(texts), pa.string()),
            "n_chars": pa.array(
                [text and len(text) or None for text in texts], pa.int64()
            ),
        }
    )
    return spark.createDataFrame(arrow_table).coalesce(3)


def with_conflicting_columns(df):
    return df.withColumns(
        {name: lit("?") for name in CONFLICTING_COLUMN_NAMES if name not in df.columns}
    )


def words(text):
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def ascii_lower(text):
    return (text or "").encode().lower().decode()


def generate_text(seed, count, syllables="ba de ki lo mu na re si tu va"):
    """Generate ``count`` synthetic words, grouped into a few sentences per line."""
    rng = random.Random(seed)
    syllables = syllables.split()
    parts = []
    for i in range(count):
        word = "".join(rng.choices(syllables, k=rng.randint(2, 4)))
        word = word.capitalize() if i % 9 == 0 else word
        parts.append(word + (".\n" if i % 27 == 26 else ". " if i % 9 == 8 else " "))
    return "".join(parts).strip()


def collect_by_id(df):
    return {row[0]: row for row in df.collect()}


def read_test_table(data_dir, name):
    """Read a test data table as a list of dictionaries."""
    return pq.read_table(Path(data_dir, f"{name}.parquet")).to_pylist()


def run_duckdb_query(sql, docs):
    """Run a DuckDB query with ``docs`` registered as ``documents`` and return its rows."""
    connection = duckdb.connect()
    connection.register("documents", docs.toArrow())
    return connection.execute(sql).fetchall()
