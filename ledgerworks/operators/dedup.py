"""Keep one row per key: latest version, or best by a priority rule.

Implemented as ``row_number() over (partition by key order by ...) = 1``.
Spark plans a window group limit on both sides of the shuffle for this
shape, so each map task forwards at most one row per key: a key holding a
large share of the rows does not concentrate in one reducer.

Every ordering is made total by appending all remaining columns as a last
tie-break, so the kept row never depends on input order or partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RN = "__row_rank"


def _total_order(df: DataFrame, skip: list[str], order: list[Column]) -> list[Column]:
    rest = [F.col(c).asc_nulls_first() for c in df.columns if c not in skip]
    return [*order, *rest]


def keep_first(df: DataFrame, keys: list[str], order: list[Column], ordered_by: list[str] = ()) -> DataFrame:
    """One row per ``keys``: the first under ``order`` (then all columns).

    ``ordered_by`` names columns ``order`` already sorts on, so the
    tie-break does not compare them again.
    """
    w = Window.partitionBy(*keys).orderBy(*_total_order(df, [*keys, *ordered_by], order))
    return df.withColumn(_RN, F.row_number().over(w)).filter(F.col(_RN) == 1).drop(_RN)


def keep_latest(df: DataFrame, keys: list[str], by: list[str]) -> DataFrame:
    """One row per ``keys`` with the greatest ``by`` values (nulls lowest)."""
    return keep_first(df, keys, [F.col(c).desc_nulls_last() for c in by], ordered_by=by)


def validity_priority(valid_from: Column, valid_upto: Column, as_of: Column) -> Column:
    """Rank of a dated row for a reference day (lower is better).

    1 when the day lies inside [valid_from, valid_upto] (both set); 2 when
    either bound alone admits it; 3 when both bounds are missing; 4 otherwise.
    """
    return (
        F.when(valid_from.isNotNull() & valid_upto.isNotNull()
               & (valid_from <= as_of) & (valid_upto >= as_of), 1)
        .when((valid_from <= as_of) | (valid_upto >= as_of), 2)
        .when(valid_from.isNull() & valid_upto.isNull(), 3)
        .otherwise(4)
    )
