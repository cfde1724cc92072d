"""Join helpers with an explicit broadcast policy.

Only a side whose row count has been checked against a bound is broadcast; anything
larger is left to the planner (sort-merge join, with AQE converting to a broadcast or
splitting skewed partitions from runtime statistics).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rows allowed in a side that is broadcast on the strength of a count check.
DEFAULT_BROADCAST_ROWS = 100_000


def broadcast_if_bounded(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """`broadcast(df)` when it holds at most `max_rows` rows, else `df` unchanged.

    Only meant for sides that are cheap to count (lookups, stored dimensions).
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def lookup_left_join(facts: DataFrame, dim: DataFrame, on: str | list[str]) -> DataFrame:
    """Left equi-join on natural keys: a miss gives nulls, duplicate keys multiply rows."""
    return facts.join(dim, on, "left")


def null_safe_left_join(facts: DataFrame, dim: DataFrame, left_col: str, right_col: str) -> DataFrame:
    """Left join where a null key matches a null key (`<=>`)."""
    cond: Column = facts[left_col].eqNullSafe(dim[right_col])
    return facts.join(dim, cond, "left")
