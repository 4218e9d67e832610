"""Balanced shards: contiguous ranges of atomic groups with the smallest largest shard.

Equal texts share a hash, hence a hash bucket, hence a shard.  The buckets are
the ordered atomic groups: their number is fixed, so their sizes fit on the
driver however large the table is, and the cut points are found there exactly.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerworks.sources.tables import read_table

BUCKETS = 65_536
#: A bucket with more than this share of the rows is numbered in parts, each by its own task.
HOT_SHARE = 1 / 512
HOT_PARTS = 256
SHARDS = 40


def reach(ends: np.ndarray, start: int, capacity: int) -> int:
    """First group that no longer fits a shard which begins with group ``start``."""
    before = ends[start - 1] if start else 0
    return int(np.searchsorted(ends, before + capacity, side="right"))


def fits(ends: np.ndarray, shards: int, capacity: int) -> bool:
    start = 0
    for _ in range(shards):
        start = reach(ends, start, capacity)
    return start >= len(ends)


def contiguous_cuts(sizes: np.ndarray, shards: int) -> list[int]:
    """Starts of ``shards`` contiguous ranges of ``sizes`` whose largest sum is the smallest possible.

    Binary search finds the smallest capacity for which a greedy filling needs
    no more shards.  Every cut is then placed as near to an even share of what
    is left as that capacity allows, so the last shards aren't left empty.
    """
    ends = np.cumsum(np.asarray(sizes, np.int64))
    n = len(ends)
    total = int(ends[-1]) if n else 0
    low, high = max(total // shards, int(np.max(sizes, initial=0))), total
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if fits(ends, shards, middle) else (middle + 1, high)
    earliest = [n]  # from the last shard back: the first group from which the rest still fits
    for _ in range(shards - 1):
        after = earliest[-1]
        rest = (int(ends[after - 1]) if after else 0) - low
        earliest.append(int(np.searchsorted(ends, rest, side="left")) + 1 if rest > 0 else 0)
    earliest.reverse()
    cuts = [0]
    for k in range(1, shards):
        before = int(ends[cuts[-1] - 1]) if cuts[-1] else 0
        even = before + (total - before) / (shards - k + 1)
        at = int(np.searchsorted(ends, even, side="left"))
        under = int(ends[at - 1]) if at else 0
        if at < n and ends[at] - even <= even - under:
            at += 1
        cuts.append(min(max(at, earliest[k - 1], cuts[-1]), reach(ends, cuts[-1], low)))
    return cuts


def assign_shards(docs: DataFrame, shards: int = SHARDS, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Shard and place in it for every row: key, ``size``, ``text_crc32``, ``shard``, ``slot``.

    The size of a row is its UTF-8 length plus 16 bytes; a null text counts as
    empty.  Rows with equal texts share a shard, so a text with more copies
    than a shard holds makes that shard larger.  Slots run from 0 without gaps
    in each shard.  An empty table gives an empty result.
    """
    spark = docs.sparkSession
    body = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(
        F.col(key), (F.octet_length(body) + 16).cast("long").alias("size"), F.crc32(body.cast("binary")).alias("text_crc32"),
        F.pmod(F.xxhash64(body), F.lit(BUCKETS)).cast("int").alias("__bucket"),
    )
    found = rows.groupBy("__bucket").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("n")).collect()
    sizes, counts = np.zeros(BUCKETS, np.int64), np.zeros(BUCKETS, np.int64)
    for r in found:
        sizes[r["__bucket"]], counts[r["__bucket"]] = r["size"], r["n"]
    hot = [int(b) for b in np.flatnonzero(counts > max(1, counts.sum() * HOT_SHARE))]
    part = F.when(F.col("__bucket").isin(hot), F.pmod(F.xxhash64(key), F.lit(HOT_PARTS))).otherwise(0).cast("int")
    rows = rows.withColumn("__part", part)
    parts = {(b, 0): int(counts[b]) for b in np.flatnonzero(counts).tolist()}
    if hot:
        parts = {k: v for k, v in parts.items() if k[0] not in set(hot)}
        split = rows.where(F.col("__bucket").isin(hot)).groupBy("__bucket", "__part").count().collect()
        parts |= {(r["__bucket"], r["__part"]): r["count"] for r in split}

    cuts = contiguous_cuts(sizes, shards)
    places, taken = [], [0] * shards
    for (bucket, piece), n in sorted(parts.items()):
        shard = int(np.searchsorted(cuts, bucket, side="right")) - 1
        places.append((bucket, piece, shard, taken[shard]))
        taken[shard] += n
    places = spark.createDataFrame(places, "__bucket int, __part int, shard int, __first long")
    # At most BUCKETS + HOT_PARTS / HOT_SHARE rows, whatever the table holds.
    in_part = F.row_number().over(Window.partitionBy("__bucket", "__part").orderBy(key, "text_crc32"))
    return (
        rows.withColumn("__row", in_part).join(F.broadcast(places), ["__bucket", "__part"])
        .select(key, "size", "text_crc32", "shard", (F.col("__first") + F.col("__row") - 1).alias("slot"))
    )


def run_balanced_shards(spark: SparkSession, base: str) -> DataFrame:
    """``documents`` in shards of nearly equal bytes, copies of a text together."""
    placed = assign_shards(read_table(spark, base, "documents"))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
