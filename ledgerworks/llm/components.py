"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerworks.operators.store import materialize


def _to_smallest(pairs: DataFrame, keep_larger_only: bool) -> DataFrame:
    """Link the neighbours in ``b`` of every ``a`` to the smallest node among them and ``a``.

    Nodes with very many neighbours arise where the larger ones are linked; there the smallest nodes are
    stored before the join, so that Spark can split such a node.
    """
    smallest = pairs.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    if keep_larger_only:
        smallest = materialize(smallest, "smallest-neighbours")
    linked = pairs.join(smallest, "a")
    if keep_larger_only:
        return linked.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return linked.select(F.col("b").alias("a"), F.col("m").alias("b")).union(smallest.select("a", F.col("m").alias("b")))


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for all nodes of ``links(a, b)``.

    Alternates between linking larger and smaller neighbours to the smallest
    one, which ends in stars after a number of steps that grows with the
    logarithm of the longest path.  Every step is written to shared storage,
    so a lost executor costs no earlier step.  Roots themselves are included.
    """
    stars = materialize(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        both = stars.union(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _to_smallest(both, keep_larger_only=True)
        small = _to_smallest(large.where("a != b"), keep_larger_only=False)
        stars = materialize(small.where("a > b").distinct(), "links")
        now = stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return stars.select(F.col("a").alias("node"), F.col("b").alias("root")).union(stars.select(F.col("b"), F.col("b")).distinct())
