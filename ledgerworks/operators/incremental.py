"""Incremental load operators.

All are pure functions of DataFrames.  ``newer_rows`` and ``absent_rows``
return just what is to be appended (see ``store.append_difference``); the
others return a whole new target, which is written to a new location (a table
must never be overwritten while it is being read).

* :func:`high_water_mark` / :func:`above_mark` - high-water filtering with a
  literal mark, so the comparison is pushed into the Parquet scan.
* :func:`newer_rows` / :func:`append_new` - high-water append without a key.
* :func:`absent_rows` / :func:`insert_only_new` - rows whose key is ``NOT IN``
  the target, with SQL's null-aware semantics.
* :func:`upsert` - keyed merge, batch rows replace target rows.
* :func:`full_refresh` - replace the whole target unless the source is empty.
* :func:`rolling_window` - rows created or modified in the last N days.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerworks.functions.timestamps import lit_like

EPOCH = dt.datetime(1900, 1, 1)


def high_water_mark(target: DataFrame, col: str, default=EPOCH):
    """Greatest ``col`` in ``target``; ``default`` when empty or all null.

    Returns a Python scalar (one value travels to the driver) so the next
    filter is a literal the scan can use for row-group skipping.
    """
    row = target.agg(F.max(col).alias("m")).first()
    return row["m"] if row is not None and row["m"] is not None else default


def above_mark(source: DataFrame, col: str, mark, inclusive: bool = False) -> DataFrame:
    """Rows of ``source`` strictly above (or at, if inclusive) ``mark``."""
    c, m = F.col(col), lit_like(source, col, mark)
    return source.filter(c >= m if inclusive else c > m)


def newer_rows(target: DataFrame, source: DataFrame, col: str, default=None) -> DataFrame:
    """Source rows with ``col`` above the greatest one of the target.

    No key: a changed row is appended again as its own row.  On an empty
    target every source row is loaded (``default`` None means "before all
    data").
    """
    row = target.agg(F.max(col).alias("m")).first()
    mark = row["m"] if row is not None else None
    mark = mark if mark is not None else default
    return source if mark is None else above_mark(source, col, mark)


def append_new(target: DataFrame, source: DataFrame, col: str, default=None) -> DataFrame:
    """Target plus its :func:`newer_rows`."""
    return target.unionByName(newer_rows(target, source, col, default))


def absent_rows(target: DataFrame, source: DataFrame, key: str) -> DataFrame:
    """Source rows whose ``key`` is NOT IN the target's keys.

    SQL ``NOT IN`` is null-aware: if any target key is null nothing is new,
    and a null source key is new only when the target is empty.  Two counts
    travel to the driver; the row work stays a (broadcast or shuffled) anti
    join.
    """
    flags = target.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col(key).isNull()).alias("nulls")).first()
    if flags["n"] == 0:
        return source
    if flags["nulls"] > 0:
        return source.limit(0)
    return source.filter(F.col(key).isNotNull()).join(
        target.select(key).filter(F.col(key).isNotNull()), key, "left_anti"
    )


def insert_only_new(target: DataFrame, source: DataFrame, key: str) -> DataFrame:
    """Target plus its :func:`absent_rows`."""
    return target.unionByName(absent_rows(target, source, key))


def upsert(target: DataFrame, batch: DataFrame, keys: list[str], sync_columns: bool = False) -> DataFrame:
    """Keyed merge: batch rows replace target rows with equal keys or are added.

    ``batch`` must hold at most one row per key (see ``dedup.keep_latest``).
    With ``sync_columns`` the result has exactly the batch's columns: target
    columns missing from the batch are dropped and batch columns missing from
    the target are null on kept target rows.  Without it both sides must
    have the same columns.
    """
    kept = target.join(batch.select(*keys).distinct(), keys, "left_anti")
    if sync_columns:
        kept = kept.select(*[c for c in kept.columns if c in batch.columns])
        return kept.unionByName(batch, allowMissingColumns=True).select(*batch.columns)
    return kept.unionByName(batch)


def replace_keys(target: DataFrame, changed_keys: DataFrame, recomputed: DataFrame, keys: list[str]) -> DataFrame:
    """Drop every target row whose key is in ``changed_keys``, add ``recomputed``.

    Unlike :func:`upsert` the recomputed rows may hold several rows per key,
    and a changed key that recomputes to nothing loses its old rows.
    """
    kept = target.join(changed_keys.select(*keys).distinct(), keys, "left_anti")
    return kept.unionByName(recomputed.select(*target.columns))


def full_refresh(target: DataFrame, source: DataFrame) -> tuple[DataFrame, bool]:
    """Whole-table replacement with an empty-source guard.

    Returns ``(result, replaced)``: the source when it has rows, else the old
    target unchanged (and ``replaced`` False, which loads audit as failure).
    """
    if source.isEmpty():
        return target, False
    return source, True


def rolling_window(df: DataFrame, as_of: dt.date, days: int, created: str, modified: str) -> DataFrame:
    """Rows whose created or modified *date* lies in [as_of - days, as_of].

    Both ends are inclusive, so ``days=7`` spans 8 calendar days.  Written as
    half-open timestamp ranges so each side is a pushed-down scan filter.
    """
    lo = dt.datetime.combine(as_of - dt.timedelta(days=days), dt.time())
    hi = dt.datetime.combine(as_of + dt.timedelta(days=1), dt.time())

    def inside(c: str):
        return (F.col(c) >= lit_like(df, c, lo)) & (F.col(c) < lit_like(df, c, hi))

    return df.filter(inside(created) | inside(modified))
