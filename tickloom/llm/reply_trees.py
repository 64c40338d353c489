"""Select conversation paths from reply trees, using only Spark SQL.

Each message has a ``conv_id``, a ``message_id``, the ``parent_id`` it replies to, a ``role``, a
``text`` and a ``score``. Each root-to-leaf path is one branch of the conversation.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    desc,
    expr,
    lit,
    nullif,
    struct,
    when,
)

from tickloom.functions.columns import union_by_name
from tickloom.llm.corpus import text_or_empty
from tickloom.plans.scratch import materialize


def as_reply_chains(turns: DataFrame) -> DataFrame:
    """Convert flat (``conv_id``, ``turn``, ``role``, ``text``) rows into linear reply chains.

    All rows are kept, including duplicates. Null turns sort last, and role and text break ties.
    """
    turn_window = Window.partitionBy("conv_id").orderBy(
        asc_nulls_last("turn"), "role", "text"
    )
    row_number = F.row_number().over(turn_window)
    return turns.select(
        "conv_id",
        row_number.alias("message_id"),
        nullif(row_number - 1, lit(0)).alias("parent_id"),
        "role",
        "text",
        lit(0.0).alias("score"),
    )


def select_best_paths(messages: DataFrame, max_branches: int | None = 1) -> DataFrame:
    """Return messages on each conversation's top ``max_branches`` root-to-leaf paths (all if None).

    Each row has ``conv_id``, ``branch`` (1 is the best), the branch's mean ``score``, and the
    message's zero-based ``position``, ``role`` and ``text``. Score ties are broken by longest path,
    then by lowest leaf id.

    Null roles and texts default to empty strings, and null scores to 0. A message with a null or
    missing parent is a root. A null ``conv_id`` or ``message_id`` is treated as a regular key.
    Messages are deduplicated by id, keeping the highest score. Messages in or descending from a
    cycle have no root and are excluded.

    Uses pointer jumping: each self-join doubles the distance covered towards the root, so depth d
    takes log2(d) joins. Paths are ranked on their aggregates, and only the selected ones are
    expanded into messages.
    """
    nodes = materialize(_build_nodes(messages))
    jump_tables = _build_jump_tables(nodes)
    parents = nodes.select(col("parent").alias("node")).distinct()
    rank_window = Window.partitionBy("node.conv_id").orderBy(
        desc("score"), desc("turns"), "node.message_id"
    )
    leaves = (
        union_by_name(jump_tables)
        .filter("above IS NULL")
        .join(parents, "node", "left_anti")
        .withColumn("score", col("total") / col("turns"))
        .withColumn("branch", F.row_number().over(rank_window))
    )
    if max_branches is not None:
        leaves = leaves.filter(col("branch") <= max_branches)

    top_leaves = materialize(
        leaves.selectExpr("branch", "score", "node", "turns - 1 AS position")
    )
    # Add each leaf at the largest jump that fits its depth; smaller jumps fill in the midpoints.
    paths = top_leaves.limit(0)
    for level, jump_table in reversed(list(enumerate(jump_tables[:-1]))):
        steps = 2**level
        stack_expr = (
            f"stack(2, node, position, above, position - {steps}) AS (node, position)"
        )
        paths = (
            paths.union(
                top_leaves.filter(col("position").between(steps, 2 * steps - 1))
            )
            .join(jump_table.select("node", "above"), "node", "left")
            .selectExpr("branch", "score", stack_expr)
            .filter("node IS NOT NULL")
        )
    paths = paths.union(top_leaves.filter("position = 0"))
    return paths.join(nodes.select("node", "role", "text"), "node").select(
        "node.conv_id", "branch", "score", "position", "role", "text"
    )


def _build_nodes(messages: DataFrame) -> DataFrame:
    def build_key(id_column: str):
        return struct("conv_id", col(id_column).alias("message_id"))

    dedup_window = Window.partitionBy("node").orderBy(
        desc("score"), "parent", "role", "text"
    )
    return (
        messages.select(
            build_key("message_id").alias("node"),
            when(col("parent_id").isNotNull(), build_key("parent_id")).alias("parent"),
            text_or_empty("role").alias("role"),
            text_or_empty("text").alias("text"),
            coalesce(col("score").cast("double"), lit(0.0)).alias("score"),
        )
        .withColumn("place", F.row_number().over(dedup_window))
        .filter("place = 1")
        .drop("place")
    )


def _build_jump_tables(nodes: DataFrame) -> list[DataFrame]:
    """Build binary lifting tables, where table k maps ``node`` to its 2^k-th ancestor, ``above``.

    ``turns`` and ``total`` are the message count and score sum along the jump, excluding the
    ancestor. When a jump passes the root, ``above`` is null and later tables omit the node.
    """
    parents = nodes.select(col("node").alias("above"))
    replies = nodes.filter("parent IS NOT NULL").join(
        parents, expr("parent = above"), "left"
    )
    edges = replies.unionByName(
        nodes.filter("parent IS NULL"), allowMissingColumns=True
    )
    tables = [
        materialize(edges.selectExpr("node", "above", "1L AS turns", "score AS total"))
    ]
    prev_num_active = None
    while (num_active := tables[-1].filter("above IS NOT NULL").count()) not in (
        0,
        prev_num_active,
    ):
        resolved = [table.filter("above IS NULL") for table in tables[:-1]]
        lower = tables[-1].alias("lower")
        upper = union_by_name([tables[-1], *resolved]).alias("upper")
        next_table = lower.join(upper, expr("lower.above = upper.node")).selectExpr(
            "lower.node",
            "upper.above",
            "lower.turns + upper.turns AS turns",
            "lower.total + upper.total AS total",
        )
        tables.append(materialize(next_table))
        prev_num_active = num_active
    return tables
