"""Pivots as conditional sums in one aggregation.

``sum(case when <bucket> then x else 0 end)`` per output column gives 0 for
an empty cell (``DataFrame.pivot`` would give null) and runs as a single
hash aggregation with map-side partial sums, so a hot grouping key costs no
more than any other.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerworks.functions.calendar import unique_names


def pivot_sum(
    df: DataFrame,
    group_keys: list[str],
    value: Column,
    buckets: list[tuple[str, Column]],
    result_type: str | None = None,
) -> DataFrame:
    """One row per group, one column per ``(name, condition)`` bucket."""
    names = unique_names([n for n, _ in buckets])
    aggs = []
    for name, (_, cond) in zip(names, buckets):
        s = F.sum(F.when(cond, value).otherwise(F.lit(0)))
        aggs.append((s.cast(result_type) if result_type else s).alias(name))
    return df.groupBy(*group_keys).agg(*aggs)


def date_buckets(date_col: str, bins: list[tuple[str, dt.date, dt.date]], suffix: str) -> list[tuple[str, Column]]:
    """Half-open date bins ``start <= d < end`` named ``<label><suffix>``."""
    c = F.col(date_col)
    return [(f"{label}{suffix}", (c >= F.lit(lo)) & (c < F.lit(hi))) for label, lo, hi in bins]

