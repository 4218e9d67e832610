"""Exact duplicates through a two-pass Bloom filter.

Texts are hashed once; from there on only keys and hashes move.  The first pass
counts, for every bit of a blocked Bloom filter, how many rows set it.  A text
that occurs twice sets each of its bits twice, so the second pass groups only
rows whose every bit was set twice or more; all other rows are certainly single
and pass straight through.  A false positive costs a shuffled hash, never a
wrong result.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerworks.operators.store import materialize
from ledgerworks.sources.tables import read_table

BLOCK_BITS = 32_768
#: Filter bits for each row.  Two bits are set by a row, so about 2 % of single rows are taken for repeated.
BITS_PER_ROW = 16


def fold_ascii_case(text: Column) -> Column:
    """Lower-case A-Z only.  ``lower`` does just that where a text is all ASCII."""
    ascii_only = F.octet_length(text) == F.char_length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def _bit_is_set(bitmap: Column, position: Column) -> Column:
    byte = F.conv(F.hex(F.substring(bitmap, (F.floor(position / 8) + 1).cast("int"), F.lit(1))), 16, 10)
    return byte.cast("int").bitwiseAND(F.pow(F.lit(2), position % 8).cast("int")) != 0


def mark_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``text_sha256``, ``keep_id``, ``group_size`` and ``kept`` for every row of ``docs``.

    Texts are equal when identical after lower-casing A-Z; a null text counts
    as empty.  Of equal texts the row with the largest key is kept.  Keys are
    expected to be unique; rows that repeat a key and its text share their
    fate.  An empty table gives an empty result.
    """
    digest = F.sha2(fold_ascii_case(F.coalesce(F.col(text), F.lit(""))), 256)
    rows = materialize(docs.select(F.col(key).alias("key"), digest.alias("text_sha256")), "text-hashes")
    blocks = max(1, -(-rows.count() * BITS_PER_ROW // BLOCK_BITS))
    block = F.pmod(F.xxhash64("text_sha256"), F.lit(blocks))
    second = F.xxhash64(F.lit(1), "text_sha256")
    bits = [second.bitwiseAND(BLOCK_BITS - 1), F.shiftrightunsigned(second, 32).bitwiseAND(BLOCK_BITS - 1)]

    # What a join compares rows with is stored first: Spark then knows its size, and can split a hot text.
    hit_twice = materialize(
        rows.select(block.alias("block"), F.explode(F.array_distinct(F.array(*bits))).alias("bit"))
        .groupBy("block", "bit").count().where("count > 1")
        .groupBy("block").agg(F.bitmap_construct_agg("bit").alias("bitmap")), "repeated-bits",
    )
    every_bit = _bit_is_set(F.col("bitmap"), bits[0]) & _bit_is_set(F.col("bitmap"), bits[1])
    tested = rows.withColumn("block", block).join(hit_twice, "block", "left")
    tested = materialize(tested.select("key", "text_sha256", F.coalesce(every_bit, F.lit(False)).alias("repeated")), "tested-hashes")

    single = tested.where("not repeated").select("key", "text_sha256", F.col("key").alias("keep_id"), F.lit(1).cast("long").alias("group_size"))
    groups = tested.where("repeated").groupBy("text_sha256").agg(F.max("key").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    repeated = tested.where("repeated").drop("repeated").join(materialize(groups, "copy-groups"), "text_sha256")
    marked = single.unionByName(repeated).withColumn("kept", F.col("key") == F.col("keep_id"))
    return marked.withColumnRenamed("key", key)


def drop_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` that :func:`mark_copies` keeps, with their own columns.

    Texts are moved only if the keys of the rows that go are too many to be sent to every task.
    """
    dropped = materialize(mark_copies(docs, key, text).where("not kept").select(F.col(key).alias("__dropped")), "dropped-copies")
    return docs.join(dropped, F.col(key) == F.col("__dropped"), "left_anti")


def run_exact_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Copy groups of ``documents``: which row of each group stays."""
    marked = mark_copies(read_table(spark, base, "documents").select("doc_id", "text"))
    return marked.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
