"""Applying change events to a current-state table.

Events carry the full new row state plus a ``__deleted`` flag (deletes are
rewritten to flagged rows; tombstones are dropped before this point).  For
each key the last event by a total order wins; a winning delete removes the
key.  Because the winner is chosen per key, replaying any event again
changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerworks.operators.dedup import keep_first

DELETED = "__deleted"


def latest_events(events: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Last event per key by ``order`` (ascending: the greatest wins)."""
    return keep_first(events, keys, [F.col(c).desc_nulls_last() for c in order], ordered_by=order)


def live(winners: DataFrame) -> DataFrame:
    """Winning events that are not deletes."""
    return winners.filter(~F.coalesce(F.col(DELETED) == "true", F.lit(False)))


def apply_changes(base: DataFrame, winners: DataFrame, keys: list[str]) -> DataFrame:
    """``base`` rows whose key has no event, plus the live winners.

    ``winners`` holds one event per key (deletes included, so that their
    keys leave the base).  Output columns are the base's.
    """
    untouched = base.join(winners.select(*keys), keys, "left_anti")
    return untouched.unionByName(live(winners).select(*base.columns))
