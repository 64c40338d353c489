r"""Format conversations as training text with a loss mask, and parse them back, in pure Spark SQL.

    <s>[ROLE]system[TEXT]Be brief.[/TEXT][INST]Hello?[/INST][REPLY]Hi.</s>

A control token inside a text or role is escaped with a backslash after its first character, as in
``<\/s>``. A token that already has backslashes there gets one more, so escaping is always
reversible. All other text is unchanged.
"""

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    array_remove,
    col,
    collect_list,
    concat,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    split,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    when,
)

from tickloom.functions.columns import with_columns_evaluated_once
from tickloom.llm.reply_trees import select_best_paths

BOS_TOKEN = "<s>"
TRAINED_ROLE = "assistant"
# Opening and closing turn delimiters for each main role.
ROLE_DELIMITERS = {"user": ("[INST]", "[/INST]"), TRAINED_ROLE: ("[REPLY]", "</s>")}
# Turns with any other role are formatted as ROLE + role + TEXT + text + END_TEXT.
ROLE = "[ROLE]"
TEXT = "[TEXT]"
END_TEXT = "[/TEXT]"

_CONTROL_START = r"(<(?=\\*+/?s>)|\[(?=\\*+/?(?:INST|REPLY|ROLE|TEXT)\]))"
_TURN_END = "|".join(
    map(re.escape, [END_TEXT, *(suffix for _, suffix in ROLE_DELIMITERS.values())])
)
_PAGE_CHARS = 512


def escape(text: Column) -> Column:
    return regexp_replace(text, _CONTROL_START, r"$1\\")


def unescape(text: Column) -> Column:
    return regexp_replace(text, _CONTROL_START + r"\\", "$1")


def format_conversations(
    messages: DataFrame, max_branches: int | None = 1
) -> DataFrame:
    """Format each selected conversation path as one row of training text.

    Returns ``conv_id``, ``branch``, ``score``, ``formatted`` and ``loss_spans``. Each span
    (zero-based ``start`` and ``length``, in code points) covers the text of one assistant turn,
    even if empty. See `select_best_paths` for path selection and the handling of malformed
    messages. Empty input produces empty output. Each path must fit in a single column value. Text
    is never truncated, and other columns are ignored.
    """
    role = col("role")
    prefix = concat(lit(ROLE), escape(role), lit(TEXT))
    suffix = lit(END_TEXT)
    for name, delimiters in ROLE_DELIMITERS.items():
        prefix = when(role == name, delimiters[0]).otherwise(prefix)
        suffix = when(role == name, delimiters[1]).otherwise(suffix)

    branch_window = Window.partitionBy("conv_id", "branch").orderBy("position")
    turn_end = len(BOS_TOKEN) + F.sum(length("turn")).over(branch_window)
    span = struct(
        (turn_end - length(suffix) - length("body")).alias("start"),
        length("body").cast("long").alias("length"),
    )
    return (
        select_best_paths(messages, max_branches)
        .withColumn("body", escape(col("text")))
        .withColumn("turn", concat(prefix, "body", suffix))
        .withColumn("span", when(role == TRAINED_ROLE, span))
        .groupBy("conv_id", "branch", "score")
        .agg(
            sort_array(collect_list(struct("position", "turn", "span"))).alias("turns")
        )
        .select(
            "conv_id",
            "branch",
            "score",
            concat(lit(BOS_TOKEN), array_join("turns.turn", "")).alias("formatted"),
            array_compact("turns.span").alias("loss_spans"),
        )
    )


def parse_conversations(conversations: DataFrame) -> DataFrame:
    """Add ``turns`` (role, text) parsed from ``formatted``, and ``loss_texts`` for its spans."""
    # Indexing by code point scans from the start of the string, so extract spans from short
    # pages instead.
    pages = regexp_extract_all("formatted", lit(f"(?s).{{1,{_PAGE_CHARS}}}+"), 0)

    def extract_span_text(span: Column) -> Column:
        page_offset = span["start"] % _PAGE_CHARS
        first_page = span["start"] / _PAGE_CHARS
        extra_pages = (page_offset + span["length"]) / _PAGE_CHARS
        page_text = array_join(
            F.slice("pages", first_page.cast("int") + 1, extra_pages.cast("int") + 1),
            "",
        )
        return unescape(substring(page_text, page_offset + 1, span["length"]))

    turns = split(substr("formatted", lit(len(BOS_TOKEN) + 1)), _TURN_END)
    return (
        with_columns_evaluated_once(conversations, pages=pages)
        .withColumn("turns", transform(array_remove(turns, ""), _parse_turn))
        .withColumn("loss_texts", transform("loss_spans", extract_span_text))
        .drop("pages")
    )


def _parse_turn(turn: Column) -> Column:
    role = unescape(substr(substring_index(turn, TEXT, 1), lit(len(ROLE) + 1)))
    body = substring_index(turn, TEXT, -1)
    for name, (prefix, _) in ROLE_DELIMITERS.items():
        matches_role = turn.startswith(prefix)
        role = when(matches_role, name).otherwise(role)
        body = when(matches_role, substr(turn, lit(len(prefix) + 1))).otherwise(body)
    return struct(role.alias("role"), unescape(body).alias("text"))
