"""Helpers for working with columns."""

import json
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, from_json, inline, lit, struct, try_element_at


def as_column(col: Column | str) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return F.col(col) if isinstance(col, str) else col


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are evaluated once per row, regardless of downstream filters and joins.

    Predicate pushdown inlines a projected expression into every condition that references it. A
    generator acts as an optimization barrier, and this one yields exactly one row per input row.
    """
    passthrough_cols = [name for name in df.columns if name not in columns]
    return df.withColumns(columns).select(
        *passthrough_cols, inline(array(struct(*columns)))
    )


def map_lookup(key_col: str, mapping: Mapping, value_type: str = "BIGINT") -> Column:
    """Look up ``key_col`` in a constant mapping, returning null for missing keys."""
    map_col = from_json(lit(json.dumps(mapping)), f"MAP<STRING, {value_type}>")
    return try_element_at(map_col, F.col(key_col).cast("string"))


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
