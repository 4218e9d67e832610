"""Keyed tables that a load rewrites only where its keys are.

Rows are dealt over a fixed number of buckets by a hash of their key.  A merge
reads the buckets that hold keys of the batch, writes their new content to a
folder of its own and then records which buckets it replaced.  Readers take
each bucket from the newest load recorded for it, so they see a load whole or
not at all, a load that dies leaves the table as it was, and the files of
other buckets stay as they are.

Batches may bring columns that the table lacks, and lack columns that it has;
what a row never had is null.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerworks.operators.dedup import keep_latest
from ledgerworks.operators.store import append, exists, names_of

BUCKET = "__bucket"
#: A table is dealt over so many buckets that its first load puts about this many rows in each.
ROWS_PER_BUCKET = 2_000_000
LEAST_BUCKETS = 16

LOADS = T.StructType([
    T.StructField("load", T.LongType()), T.StructField("bucket", T.IntegerType()), T.StructField("buckets", T.IntegerType()),
    T.StructField("folder", T.StringType()), T.StructField("columns", T.StringType()),
])

_WIDER = {("bigint", "double"): "double", ("int", "bigint"): "bigint", ("int", "double"): "double", ("float", "double"): "double"}


@dataclass
class _State:
    """What the recorded loads of a table add up to."""

    last: int = 0
    buckets: int | None = None
    schema: T.StructType = field(default_factory=T.StructType)
    folders: dict[int, str] = field(default_factory=dict)


def _state(spark: SparkSession, path: str) -> _State:
    if not exists(spark, f"{path}/loads"):
        return _State()
    newest = F.max_by(F.struct(*LOADS.names), "load").alias("newest")
    rows = spark.read.schema(LOADS).parquet(f"{path}/loads").groupBy("bucket").agg(newest).select("newest.*").collect()
    last = max(rows, key=lambda r: r["load"])
    return _State(last["load"], last["buckets"], T.StructType.fromJson(json.loads(last["columns"])), {r["bucket"]: r["folder"] for r in rows})


def _read(spark: SparkSession, path: str, state: _State, buckets: list[int] | None = None) -> DataFrame:
    chosen = sorted(state.folders if buckets is None else buckets)
    return spark.read.schema(state.schema).parquet(*[f"{path}/{state.folders[b]}/{BUCKET}={b}" for b in chosen])


def is_keyed(spark: SparkSession, path: str) -> bool:
    """Whether a keyed table was loaded at ``path``."""
    return exists(spark, f"{path}/loads")


def read_keyed(spark: SparkSession, path: str) -> DataFrame:
    """The current rows of the keyed table at ``path``, which must have been loaded before."""
    return _read(spark, path, _state(spark, path))


def _common_type(one: str, other: str) -> str:
    """The type that holds the values of both; text if no number type does."""
    return one if one == other else _WIDER.get((one, other)) or _WIDER.get((other, one)) or "string"


def bucket_of(keys: list[str], buckets: int) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int")


def merge_keyed(
    spark: SparkSession, path: str, batch: DataFrame, keys: list[str], order: list[str] | None = None, buckets: int | None = None,
    source: DataFrame | None = None,
) -> list[int]:
    """Replace or add the rows of ``batch`` in the keyed table at ``path``; returns the buckets that were rewritten.

    With ``order``, columns that tell versions of a row apart, the greatest
    version of each key stays: loads may then come late, twice or out of order.

    ``batch`` holds at most one row per key; keys are compared null-safe and keep
    their type.  The keys are read once before the load.  Where ``batch`` takes
    work to compute, ``source`` can name rows with the same keys that take less,
    such as all versions that ``batch`` was chosen from.

    The first load makes the table, with ``buckets`` buckets if given.  A column
    whose values no longer fit its type gets a wider one, for which the whole
    table is rewritten once.  An empty batch changes nothing.  One load at a time
    may write to a table.
    """
    state = _state(spark, path)
    source = batch if source is None else source
    if state.buckets:
        buckets = state.buckets
        touched = [r[0] for r in source.select(bucket_of(keys, buckets)).distinct().collect()]
        if not touched:
            return []
    else:
        touched = []  # there are no rows to merge with
        if not buckets:
            count = source.agg(F.approx_count_distinct(F.xxhash64(*keys))).first()[0]
            if not count:
                return []
            buckets = max(LEAST_BUCKETS, -(-count // ROWS_PER_BUCKET))
    batch = batch.withColumn(BUCKET, bucket_of(keys, buckets))
    stored, new = {f.name: f.dataType.simpleString() for f in state.schema}, dict(batch.dtypes)
    types = {c: _common_type(t, new[c]) for c, t in stored.items() if c in new}
    wider = {c: t for c, t in types.items() if t != stored[c]}
    if wider:
        touched = sorted({*touched, *state.folders})
    merged = batch = batch.withColumns({c: F.col(c).cast(t) for c, t in types.items() if t != new[c]})
    old = [b for b in touched if b in state.folders]
    if old:
        rows = _read(spark, path, state, old)
        rows = rows.withColumns({c: F.col(c).cast(t) for c, t in wider.items()}).withColumn(BUCKET, bucket_of(keys, buckets))
        if order:
            merged = keep_latest(rows.unionByName(batch, allowMissingColumns=True), [BUCKET, *keys], order)
        else:
            same = [rows[k].eqNullSafe(batch[k]) for k in keys]
            # Without a condition on the bucket, which equal keys share anyway, Spark shuffles the batch once for both uses.
            kept = rows.join(batch.select(*keys), same, "left_anti")
            merged = kept.unionByName(batch, allowMissingColumns=True)
    folder = f"rows/{state.last + 1}-{uuid.uuid4().hex[:12]}"
    # Rebalancing gathers small buckets in one task and splits large ones.
    merged.hint("rebalance", BUCKET).write.partitionBy(BUCKET).mode("errorifexists").parquet(f"{path}/{folder}")
    columns = {f.name: f.dataType for f in [*state.schema, *merged.schema] if f.name != BUCKET}
    schema = T.StructType([T.StructField(name, kind) for name, kind in columns.items()]).json()
    written = sorted(int(name.partition("=")[2]) for name in names_of(spark, f"{path}/{folder}/{BUCKET}=*"))
    if written:
        loaded = [(state.last + 1, b, buckets, folder, schema) for b in written]
        append(spark.createDataFrame(loaded, LOADS).coalesce(1), f"{path}/loads")
    return written
