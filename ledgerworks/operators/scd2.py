"""Type-2 slowly changing dimension snapshots.

A history table holds the tracked columns plus ``valid_from`` and
``valid_to``; the open version of a key has ``valid_to`` null.  Each load
compares the open versions with a new snapshot of current state:

* key in both, some checked column differs (null-safe): close the old
  version at the load stamp and open a new one from the stamp;
* key in both, checked columns equal: keep the stored version unchanged
  (changes outside the checked columns are not recorded);
* key only in the snapshot: open a version;
* key only in history: close it when ``close_deleted``, else leave it open.

Closed versions pass through untouched, so only open versions take part in
the (shuffled, full outer) comparison join.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerworks.functions.timestamps import ntz_lit

VALID_FROM = "valid_from"
VALID_TO = "valid_to"


def scd2_initial(snapshot: DataFrame, stamp) -> DataFrame:
    """First load: one open version per snapshot row."""
    return snapshot.select(
        "*",
        ntz_lit(stamp).alias(VALID_FROM),
        F.lit(None).cast("timestamp_ntz").alias(VALID_TO),
    )


def scd2_merge(
    history: DataFrame,
    snapshot: DataFrame,
    keys: list[str],
    stamp,
    check_cols: list[str] | None = None,
    close_deleted: bool = True,
) -> DataFrame:
    """Apply one snapshot load to ``history`` (see module doc).

    Keys compare with plain equality, column by column: a null key part
    never matches, so such rows behave as new on every load.
    ``check_cols`` defaults to every non-key column of the snapshot.
    """
    cols = [c for c in snapshot.columns]
    tracked = check_cols or [c for c in cols if c not in keys]
    ts = ntz_lit(stamp)

    closed = history.filter(F.col(VALID_TO).isNotNull())
    current = history.filter(F.col(VALID_TO).isNull())

    # A key with a null part never matches, so such rows skip the join: they
    # would all hash to one partition of the full outer join.
    any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    h_unkeyed = current.filter(any_null).select(
        *cols, VALID_FROM, (ts if close_deleted else F.col(VALID_TO)).alias(VALID_TO)
    )
    s_unkeyed = snapshot.filter(any_null).select(*cols, ts.alias(VALID_FROM),
                                                 F.lit(None).cast("timestamp_ntz").alias(VALID_TO))

    h = current.filter(~any_null).alias("h")
    s = snapshot.filter(~any_null).alias("s")
    cond = reduce(lambda a, b: a & b, [F.col(f"h.{k}") == F.col(f"s.{k}") for k in keys])
    joined = h.join(s, cond, "full_outer")

    in_h = F.col(f"h.{keys[0]}").isNotNull()
    in_s = F.col(f"s.{keys[0]}").isNotNull()
    differs = reduce(lambda a, b: a | b, [~F.col(f"h.{c}").eqNullSafe(F.col(f"s.{c}")) for c in tracked])
    # One row of the join gives the old version, the new one, or both.
    closes = (in_h & in_s & differs) | (in_h & ~in_s & F.lit(close_deleted))
    old = F.struct(*[F.col(f"h.{c}").alias(c) for c in cols], F.col(f"h.{VALID_FROM}").alias(VALID_FROM),
                   F.when(closes, ts).alias(VALID_TO))
    new = F.struct(*[F.col(f"s.{c}").alias(c) for c in cols], ts.alias(VALID_FROM),
                   F.lit(None).cast("timestamp_ntz").alias(VALID_TO))
    versions = F.array_compact(F.array(F.when(in_h, old), F.when(in_s & (~in_h | differs), new)))
    compared = joined.select(F.explode(versions).alias("v")).select("v.*")
    return (
        closed.select(*cols, VALID_FROM, VALID_TO)
        .unionByName(compared)
        .unionByName(h_unkeyed)
        .unionByName(s_unkeyed)
    )


def scd2_current(history: DataFrame) -> DataFrame:
    """Open versions only, without the validity columns."""
    return history.filter(F.col(VALID_TO).isNull()).drop(VALID_FROM, VALID_TO)
