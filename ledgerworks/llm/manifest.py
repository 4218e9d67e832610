"""Merkle manifest of a dataset: one root for all rows, and for every row a proof that it belongs to it.

The rows of each group (a source, say) are the leaves of one tree, and the
groups' roots are the leaves of the tree above them.  A node is labelled with
the interval of leaf places below it: ``place`` at some level of a tree covers
the leaves from ``place * FANOUT**level`` on.  The ancestors of a node are the
nodes whose interval contains its own; they are attached by joins on intervals
of ``FANOUT**LEVELS`` nodes, so one join passes several levels.  What the
interval of a parent holds beside that of its child are the child's siblings,
which make up the proof.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerworks.operators.store import materialize

FANOUT = 3
#: Levels of a tree that one task folds: it holds FANOUT**LEVELS nodes at most.
LEVELS = 6
WIDTH = FANOUT**LEVELS
ROW_BITS = 33  # of monotonically_increasing_id: the row in its partition


def digest_of(*values: Column) -> Column:
    """SHA-256 of some values, each ``-`` if null, else its UTF-8 byte count, a colon and the value."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def proof_digest(before: str = "before", after: str = "after") -> Column:
    """SHA-256 of all siblings of a proof, level by level."""
    return F.sha2(F.array_join(F.zip_with(before, after, lambda b, a: F.concat(b, a)), ""), 256)


def folded(leaf: Column, before: str = "before", after: str = "after") -> Column:
    """The root that a leaf and the siblings of a proof lead to."""
    return F.aggregate(F.arrays_zip(F.col(before).alias("before"), F.col(after).alias("after")), leaf, lambda node, level: F.sha2(F.concat(level["before"], node, level["after"]), 256))


def raised(digests: list[str], size: int) -> list[list[str]]:
    """``digests`` and the levels above them, up to ``LEVELS``; ``size`` counts the nodes of the whole tree at their level."""
    levels = [digests]
    while size > 1 and len(levels) <= LEVELS:
        below, size = levels[-1], -(-size // FANOUT)
        levels.append([sha256("".join(below[i : i + FANOUT]).encode()).hexdigest() for i in range(0, len(below), FANOUT)])
    return levels


def siblings(levels: list[list[str]]) -> list[tuple[list[str], list[str]]]:
    """For each node of the lowest level: what stands before and after it and its ancestors under each parent."""
    paths = [([], [])] * len(levels[-1])
    for nodes in reversed(levels[:-1]):
        lower = []
        for place, _ in enumerate(nodes):
            parent = place // FANOUT
            first, (before, after) = parent * FANOUT, paths[parent]
            lower.append((["".join(nodes[first:place]), *before], ["".join(nodes[place + 1 : first + FANOUT]), *after]))
        paths = lower
    return paths


def in_order(rows: DataFrame, label: str, *order: Column) -> DataFrame:
    """``rows`` with ``place``: their number from 0 in the given order, found without a sort in one task."""
    stored = materialize(rows.orderBy(*order).withColumn("__row", F.monotonically_increasing_id()), label)
    stored = stored.withColumn("__part", F.shiftright("__row", ROW_BITS))
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    parts = stored.groupBy("__part").count().select("__part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("__first"))
    # One row for each partition of the sort.
    return stored.join(F.broadcast(parts), "__part").withColumn(
        "place", F.col("__first") + F.col("__row").bitwiseAND((1 << ROW_BITS) - 1)
    ).drop("__row", "__part", "__first")


def _interval(nodes: DataFrame) -> DataFrame:
    return nodes.withColumn("__interval", F.floor(F.col("place") / WIDTH))


def _tops(nodes: DataFrame) -> list[DataFrame]:
    """The stored nodes at every ``LEVELS``-th level above ``nodes``, up to one for each tree."""

    def top(group: pa.Table) -> pa.Table:
        size, place = group["size"][0].as_py(), group["place"][0].as_py()
        digests = group.sort_by("place")["digest"].to_pylist()
        return pa.table({"tree": group["tree"][:1], "place": [place // WIDTH], "size": [-(-size // WIDTH)], "digest": [raised(digests, size)[-1][0]]})

    tops = []
    while not tops or (tops[-1].agg(F.max("size")).first()[0] or 0) > 1:
        below = _interval((tops or [nodes])[-1].select("tree", "place", "size", "digest"))
        tops.append(materialize(below.groupBy("tree", "__interval").applyInArrow(top, "tree long, place long, size long, digest string"), "tree-nodes"))
    return tops


def _attach(nodes: DataFrame, above: DataFrame) -> DataFrame:
    """``nodes`` with ``subroot``, ``root`` and the proof ``before`` and ``after``, from those of the nodes ``above``."""
    added = ["subroot", "root", "before", "after"]

    def prove(group: pa.Table, ancestor: pa.Table) -> pa.Table:
        group = group.sort_by("place")
        paths = siblings(raised(group["digest"].to_pylist(), group["size"][0].as_py()))
        upper = ancestor.select(added).to_pylist()[0]
        columns = {name: pa.array([upper[name]] * len(group), pa.string()) for name in added[:2]}
        for i, name in enumerate(added[2:]):
            columns[name] = pa.array([path[i] + upper[name] for path in paths], pa.list_(pa.string()))
        kept = group.drop_columns(["__interval"])
        return pa.table(dict(zip(kept.column_names, kept.columns)) | columns)

    schema = ", ".join(f"`{name}` {kind}" for name, kind in nodes.dtypes)
    ancestors = above.select("tree", F.col("place").alias("__interval"), *added)
    return _interval(nodes).groupBy("tree", "__interval").cogroup(ancestors.groupBy("tree", "__interval")).applyInArrow(
        prove, f"{schema}, subroot string, root string, before array<string>, after array<string>"
    )


def _descend(nodes: DataFrame, tops: list[DataFrame], above: DataFrame) -> DataFrame:
    for level in [*reversed(tops[:-1]), nodes]:
        above = _attach(level, above)
    return above


def inclusion_proofs(leaves: DataFrame, group: str = "source", key: str = "doc_id", digest: str = "leaf") -> DataFrame:
    """``leaves`` with ``subroot``, ``root``, ``before`` and ``after``.

    Leaves of a group ascend by ``key``.  While a level of a tree has several
    nodes, every ``FANOUT`` consecutive ones, or what is left at its end,
    become the SHA-256 of their joined hex digests.  The one that remains is
    the group's ``subroot``.  Subroots, ordered by group with null first, lead
    to ``root`` in the same way.  ``before`` and ``after`` hold, level by level
    up to the root, the joined digests of the siblings to the left and right.

    Null is a group of its own.  Rows that repeat a key stand in the order of
    their digests.  Columns of ``leaves`` named like an added one are replaced;
    digests must not be null.  An empty table gives an empty result.
    """
    added = ["subroot", "root", "before", "after"]
    leaves = leaves.drop(*[c for c in added if c not in (group, key, digest)])
    packed = leaves.select(F.struct(*leaves.columns).alias("row"), F.col(digest).alias("digest"))
    by_group = [F.col(f"row.{group}").asc_nulls_first(), F.col(f"row.{key}").asc_nulls_first(), F.col("digest")]
    ordered = in_order(packed, "leaves", *by_group)
    groups = ordered.groupBy(F.col(f"row.{group}").alias("group")).agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("size"))
    groups = materialize(in_order(groups, "groups", F.col("first")).withColumnRenamed("place", "tree"), "trees")
    nodes = (
        ordered.join(groups, F.col(f"row.{group}").eqNullSafe(F.col("group")))
        .select("row", "digest", "tree", (F.col("place") - F.col("first")).alias("place"), "size")
    )
    tops = _tops(nodes)
    subroots = tops[-1].select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("place"), F.lit(groups.count()).cast("long").alias("size"), "digest")
    upper = _tops(subroots)
    none = F.array().cast("array<string>")
    root = upper[-1].select("tree", "place", F.lit(None).cast("string").alias("subroot"), F.col("digest").alias("root"), none.alias("before"), none.alias("after"))
    proved = _descend(subroots, upper, root).select(
        F.col("place").alias("tree"), F.lit(0).cast("long").alias("place"), F.col("digest").alias("subroot"), "root", "before", "after"
    )
    return _descend(nodes, tops, materialize(proved, "subroot-proofs")).select("row.*", *added)
