"""Near-duplicate embeddings: vectors of one label whose cosine is at least ``SIMILARITY``.

Vectors of length one are rotated and split into blocks of a few dimensions.
Two vectors at some squared distance are, in at least one block, no farther
apart than the block's share of it.  So every block is joined by range under
its share of the largest squared distance allowed, and the union of what the
blocks find is verified on the whole vectors in double precision.

A label whose vectors fit one task is joined there.  A larger one is cut, block
by block, into strips along the block's first coordinate; a vector visits the
strips within the block's range, and a pair counts in the first block that
finds it.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerworks.llm.components import connected_components
from ledgerworks.operators.store import materialize
from ledgerworks.sources.tables import read_table

SIMILARITY = 0.93
#: Most dimensions of a block.
BLOCK = 16
#: Vectors of a strip, and of a label that is joined in one task.
STRIP = 16_384
#: Rotated coordinates are rounded to whole multiples of 1 / SCALE, so that every task judges a block alike.
SCALE = 65_536


@lru_cache(maxsize=4)
def rotation(dims: int) -> np.ndarray:
    """A fixed random rotation: it spreads every difference evenly over the blocks."""
    return np.linalg.qr(np.random.default_rng(dims).normal(size=(dims, dims)))[0]


def blocks_of(dims: int) -> list[tuple[int, int, float]]:
    """Start, end and range of each block: its share of the largest distance allowed."""
    ends = np.linspace(0, dims, -(-dims // BLOCK) + 1).astype(int)
    return [(int(a), int(b), float(np.sqrt((2 - 2 * SIMILARITY) * (b - a) / dims))) for a, b in zip(ends, ends[1:])]


def unit_vectors(column) -> np.ndarray:
    """Rows of length one, in double precision; components are scaled first so that no square overflows."""
    rows = np.stack(column).astype(np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def block_distances(vectors: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, float]]:
    """Two matrices for each block, whose product has the squared distances of all vectors there, and the largest that is near."""
    rotated, blocks = np.rint(vectors @ rotation(vectors.shape[1]) * SCALE), []
    for start, end, reach in blocks_of(vectors.shape[1]):
        part = rotated[:, start:end]  # whole numbers below 2**53: sums are exact
        squares, ones = (part**2).sum(axis=1, keepdims=True), np.ones((len(part), 1))
        blocks.append((np.hstack([-2 * part, squares, ones]), np.hstack([part, ones, squares]), (reach * SCALE + np.sqrt(end - start)) ** 2))
    return blocks


def linked(vectors: np.ndarray, strips: np.ndarray, block: int, i: int, j: int):
    """Rows, others, and which of them are linked, each pair once: pairs of strips ``i`` and ``j``, and of one ``block`` only what it finds first."""
    blocks = block_distances(vectors)
    left = np.flatnonzero(strips == i)
    right = left if i == j else np.flatnonzero(strips == j)
    for first in range(0, len(left), 256):
        rows, others = left[first : first + 256], right[first:] if i == j else right
        found = np.zeros((len(rows), len(others)), bool)
        for a, b, most in blocks if block < 0 else [blocks[block]]:
            found |= a[rows] @ b[others].T <= most
        if i == j:
            found = np.triu(found, 1)
        some, near = found.any(axis=1), found.any(axis=0)
        rows, others, found = rows[some], others[near], found[np.ix_(some, near)]
        for a, b, most in blocks[: max(block, 0)]:
            found &= a[rows] @ b[others].T > most
        yield rows, others, found & (vectors[rows] @ vectors[others].T >= SIMILARITY)


def join_cell(rows: pd.DataFrame) -> pd.DataFrame:
    """Linked vectors of a cell (``a``), their numbers of ``partners`` there, and the smallest key that links lead to (``b``)."""
    copies, partners, group = rows["copies"].to_numpy(), np.zeros(len(rows), np.int64), np.arange(len(rows))
    for some, others, found in linked(unit_vectors(rows["vector"]), rows["strip"].to_numpy(), *rows[["block", "i", "j"]].iloc[0]):
        partners[some] += found @ copies[others]
        partners[others] += copies[some] @ found
        for n, row in zip(some, found):
            joined = np.setdiff1d(group[others[row]], group[n])
            if len(joined):
                group[np.isin(group, joined)] = group[n]
    smallest = rows["first"].groupby(group).transform("min")
    return pd.DataFrame({"a": rows["first"], "b": smallest, "partners": partners})[partners > 0]


def cells_of(distinct: DataFrame) -> DataFrame:
    """``distinct`` vectors with the cells where they meet others: ``block`` (-1: all of them), strips ``i`` and ``j``, and their own ``strip``."""
    sizes = distinct.groupBy("label", "dims").count().agg(F.max("count")).first()[0] or 0
    most = -(-sizes // STRIP)
    if most <= 1:
        return distinct.select("*", F.lit(-1).alias("block"), *[F.lit(0).alias(c) for c in ("i", "j", "strip")])

    def lead(batches):
        for batch in batches:
            lengths, leads = batch.column("dims").to_numpy(), np.empty(batch.num_rows, object)
            for dims in np.unique(lengths).tolist():
                rows, blocks = np.flatnonzero(lengths == dims), blocks_of(dims)
                turned = unit_vectors(batch.column("vector").take(pa.array(rows)).flatten().to_numpy().reshape(-1, dims)) @ rotation(dims)
                for row, vector in zip(rows, turned[:, [start for start, _, _ in blocks]].tolist()):
                    # Rounded coordinates may be near where exact ones are a little farther apart.
                    leads[row] = [{"block": n, "at": at, "reach": r + 2 * (b - a) / SCALE} for n, (at, (a, b, r)) in enumerate(zip(vector, blocks))]
            kind = pa.list_(pa.struct([("block", pa.int32()), ("at", pa.float64()), ("reach", pa.float64())]))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leads, kind)], names=[*batch.schema.names, "leads"])

    schema = ", ".join(f"{name} {kind}" for name, kind in distinct.dtypes)
    led = materialize(distinct.mapInArrow(lead, f"{schema}, leads array<struct<block: int, at: double, reach: double>>"), "rotated")
    led = led.withColumn("lead", F.explode("leads")).select(*distinct.columns, "lead.*")
    cuts = F.percentile_approx("at", [i / most for i in range(1, most)], 100 * most)
    strips = F.ceil(F.col("n") / STRIP).cast("int")
    chosen = F.when(strips > 1, F.transform(F.sequence(F.lit(1), strips - 1), lambda k: F.get("cuts", F.floor(k * most / strips).cast("int") - 1)))
    bounds = led.groupBy("label", "dims", "block").agg(F.count(F.lit(1)).alias("n"), cuts.alias("cuts")).select("label", "dims", "block", chosen.alias("bounds"))
    strip = lambda at: F.size(F.filter("bounds", lambda b: b < at))
    placed = led.join(materialize(bounds, "strips"), ["label", "dims", "block"])
    whole = placed.where("bounds is null and block = 0").select(*distinct.columns, F.lit(-1).alias("block"), *[F.lit(0).alias(c) for c in ("i", "j", "strip")])
    cut = placed.where("bounds is not null").withColumns({
        "strip": strip(F.col("at")), "low": strip(F.col("at") - F.col("reach")), "high": strip(F.col("at") + F.col("reach")),
    })
    met = F.transform(F.sequence("low", "high"), lambda k: F.struct(F.least(k, "strip").alias("i"), F.greatest(k, "strip").alias("j")))
    return whole.unionByName(cut.withColumn("cell", F.explode(met)).select(*distinct.columns, "block", "cell.i", "cell.j", "strip"))


def near_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """``key``, ``n_links`` (other vectors linked) and ``component_id`` (smallest key that links lead to) for all rows.

    Only vectors of equal length and equal label are compared.  A vector that is
    null, empty or zero, or holds a null or non-finite component, and one without
    label, is linked to nothing.  Equal vectors are linked and compared with
    others once.  Keys must be unique; an empty table gives an empty result.
    """
    values = F.col(vector)
    usable = F.col(label).isNotNull() & F.forall(values, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists(values, lambda x: x != 0)
    same = F.array(F.xxhash64(values, label), F.xxhash64(F.lit(1), values, label))
    rows = vectors.select(F.col(key).alias("key"), F.when(usable, same).alias("content"), F.col(label).alias("label"), values.alias("vector"))
    distinct = rows.where("content is not null").groupBy("content").agg(
        F.min("key").alias("first"), F.count(F.lit(1)).alias("copies"), F.first("label").alias("label"), F.first("vector").alias("vector")
    )
    distinct = materialize(distinct.withColumn("dims", F.size("vector")), "distinct-vectors")
    cells = cells_of(distinct.select("first", "copies", "label", "dims", "vector"))
    kind = dict(rows.dtypes)["key"]
    joined = cells.groupBy("label", "dims", "block", "i", "j").applyInPandas(join_cell, f"a {kind}, b {kind}, partners long")
    joined = materialize(joined, "vector-links")
    components = connected_components(joined.where("a != b").select("a", "b"))
    partners = joined.groupBy("a").agg(F.sum("partners").alias("partners"))
    found = (
        distinct.select("content", "first", "copies").join(components.withColumnRenamed("node", "first"), "first", "left")
        .join(partners.withColumnRenamed("a", "first"), "first", "left")
        .select("content", F.coalesce("root", "first").alias("root"), (F.coalesce("partners", F.lit(0)) + F.col("copies") - 1).alias("n"))
    )
    return rows.select("key", "content").join(materialize(found, "vector-components"), "content", "left").select(
        F.col("key").alias(key), F.coalesce("n", F.lit(0)).cast("long").alias("n_links"), F.coalesce("root", "key").alias("component_id")
    )


def run_near_vectors(spark: SparkSession, base: str) -> DataFrame:
    """Near-duplicate components of ``embeddings``; the vector that names a component is kept."""
    return near_vectors(read_table(spark, base, "embeddings")).withColumn("kept", F.col("vec_id") == F.col("component_id"))
