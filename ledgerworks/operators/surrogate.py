"""Dense surrogate keys over a whole table without a single-partition sort.

``row_number() over (order by k)`` with no partition moves every row into
one task.  Here the key range is cut into buckets at approximate quantiles
(a pass over the key column only, returning one boundary per bucket), rows
are counted per bucket, each bucket's starting offset is the running total
of the counts before it, and rows are numbered inside their bucket.  The
result is identical to the global form: 1, 2, 3 ... in key order, no gaps.

Every step is a deterministic function of the data, so a lost executor
recomputes the same numbers; nothing needs to be checkpointed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerworks.operators.store import append, stored_or_empty

_BUCKET = "__key_bucket"
_OFFSET = "__bucket_offset"


def key_bucket(col: Column, bounds: list, lo: int, hi: int) -> Column:
    """Index of the bucket of ``col``: number of bounds strictly below it.

    A balanced CASE tree over ``bounds[lo:hi]``, so each row does about
    log2(len(bounds)) comparisons.
    """
    if lo >= hi:
        return F.lit(lo)
    mid = (lo + hi) // 2
    return F.when(col > F.lit(bounds[mid]), key_bucket(col, bounds, mid + 1, hi)).otherwise(
        key_bucket(col, bounds, lo, mid)
    )


def dense_key(
    df: DataFrame,
    order_col: str,
    key_name: str,
    buckets: int | None = None,
    relative_error: float = 0.001,
) -> DataFrame:
    """Add ``key_name`` = 1, 2, 3 ... in ascending ``order_col`` order.

    ``order_col`` must be numeric.  Nulls sort first.  Rows that tie on
    ``order_col`` are ordered by all other columns, so numbering is
    deterministic.  ``buckets`` defaults to the session's shuffle partitions.
    """
    spark = df.sparkSession
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    probs = [i / n for i in range(1, n)]
    bounds = sorted(set(b for b in df.approxQuantile(order_col, probs, relative_error) if b is not None))
    col = F.col(order_col)
    bucket = F.when(col.isNull(), F.lit(-1)).otherwise(key_bucket(col, bounds, 0, len(bounds)))

    tagged = df.withColumn(_BUCKET, bucket)
    # One row per bucket: the offset is the count of all rows in earlier buckets.
    counts = tagged.groupBy(_BUCKET).count()
    offsets = counts.select(
        _BUCKET,
        F.coalesce(
            F.sum("count").over(Window.orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias(_OFFSET),
    )
    rest = [F.col(c).asc_nulls_first() for c in df.columns if c != order_col]
    w = Window.partitionBy(_BUCKET).orderBy(col.asc_nulls_first(), *rest)
    # offsets has at most `buckets` + 1 rows: a proven bound for broadcasting.
    return (
        tagged.join(F.broadcast(offsets), _BUCKET)
        .withColumn(key_name, (F.col(_OFFSET) + F.row_number().over(w)).cast("bigint"))
        .drop(_BUCKET, _OFFSET)
    )


def extend_key_map(source: DataFrame, path: str, key: str, surrogate: str, load: int) -> DataFrame:
    """Number the keys of ``source`` that the stored map at ``path`` lacks, and return the map.

    Numbers once given stay, also those of keys that ``source`` no longer has.
    New keys go on from the greatest number in ascending order, without gaps;
    ``first_load`` tells which load brought them.  Only new keys are written, so
    loading the same source again changes nothing.  ``key`` must be numeric; null
    keys get no number.
    """
    spark = source.sparkSession
    schema = T.StructType([source.schema[key], T.StructField(surrogate, T.LongType()), T.StructField("first_load", T.IntegerType())])
    known = stored_or_empty(spark, path, schema)
    last = known.agg(F.max(surrogate)).first()[0] or 0
    new = source.select(key).filter(F.col(key).isNotNull()).distinct().join(known, key, "left_anti")
    numbered = dense_key(new, key, surrogate).select(key, (F.col(surrogate) + last).alias(surrogate), F.lit(load).alias("first_load"))
    append(numbered, path)
    return spark.read.parquet(path)
