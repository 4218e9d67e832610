"""Gaps in numbered records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Numbers of a span whose records one task sorts.
SPAN = 100_000


def missing_ranges(records: DataFrame, keys: list[str], number: str, carry: str, span: int = SPAN) -> DataFrame:
    """Unbroken runs of missing numbers between the records of each key.

    One row per run: ``keys``, ``first_missing``, ``last_missing``, ``missing``,
    and ``carry`` of the records just before and after, as ``seen_before`` and
    ``seen_after``.  Repeated records are no gap.  Records are compared with the
    one before within spans of numbers, then the ends of neighbouring spans with
    each other, so that a key with most records is spread over many tasks.
    """
    record = F.struct(F.col(number).alias("n"), F.col(carry).alias("at"))
    rows = records.filter(F.col(number).isNotNull()).select(*keys, F.floor(F.col(number) / span).alias("__span"), record.alias("__record"))

    def between(rows: DataFrame, window: Window, last: str, first: str) -> DataFrame:
        return rows.select(*keys, F.lag(last).over(window).alias("__before"), F.col(first).alias("__after"))

    inside = between(rows, Window.partitionBy(*keys, "__span").orderBy("__record"), "__record", "__record")
    ends = rows.groupBy(*keys, "__span").agg(F.min("__record").alias("first"), F.max("__record").alias("last"))
    across = between(ends, Window.partitionBy(*keys).orderBy("__span"), "last", "first")
    first, last = F.col("__before.n") + 1, F.col("__after.n") - 1
    return inside.union(across).filter(last >= first).select(
        *keys, first.alias("first_missing"), last.alias("last_missing"), (last - first + 1).alias("missing"),
        F.col("__before.at").alias("seen_before"), F.col("__after.at").alias("seen_after"),
    )
