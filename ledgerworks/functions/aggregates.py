"""Aggregate-list helpers for report queries."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def sum_columns(columns: list[str], aliases: list[str]) -> list[Column]:
    """``sum(c) AS a`` for each column/alias pair (nulls skipped)."""
    if len(columns) != len(aliases):
        raise ValueError("columns and aliases must have the same length")
    return [F.sum(c).alias(a) for c, a in zip(columns, aliases)]


def first_n(columns: list[Column | str], n: int) -> list[Column | str]:
    """The first ``n`` output columns, as grouping keys."""
    return list(columns[:n])


def guarded_ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` when the denominator is positive, else 0."""
    return F.when(denominator > 0, numerator / denominator).otherwise(F.lit(0.0))
