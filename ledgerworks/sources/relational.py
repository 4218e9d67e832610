"""Relational sources: partitioned extracts and incrementing-column polls.

A paged ``LIMIT n OFFSET k`` loop without an order can skip or repeat rows
and runs on one connection.  A partitioned read splits the key range into
``num_partitions`` strides, one query per task, and reads each row once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from ledgerworks.operators.store import append, stored_or_empty


def key_bounds(spark: SparkSession, url: str, table: str, column: str, properties: dict | None = None):
    """Smallest and largest ``column`` value, computed by the source database."""
    q = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, q, properties=properties or {}).first()
    return row["lo"], row["hi"]


def partitioned_extract(
    spark: SparkSession,
    url: str,
    table: str,
    column: str,
    num_partitions: int,
    columns: list[str] | None = None,
    properties: dict | None = None,
    fetch_size: int = 10_000,
    bounds: tuple | None = None,
) -> DataFrame:
    """Read ``table`` in ``num_partitions`` parallel key-range queries.

    ``column`` must be numeric, date or timestamp.  Bounds only shape the
    strides; rows outside them land in the first or last partition, so
    nothing is lost.  ``columns`` limits the extract to the listed columns.
    """
    lo, hi = bounds or key_bounds(spark, url, table, column, properties)
    props = dict(properties or {})
    props["fetchsize"] = str(fetch_size)
    src = table if not columns else f"(SELECT {', '.join(columns)} FROM {table}) extract"
    return spark.read.jdbc(url, src, column=column, lowerBound=lo, upperBound=hi,
                           numPartitions=num_partitions, properties=props)


def range_predicates(column: str, boundaries: list) -> list[str]:
    """WHERE clauses covering every value once, split at ``boundaries``.

    For ``spark.read.jdbc(url, table, predicates=...)`` when the split
    column is a string or the strides must follow known skew.  Nulls get
    their own clause; quotes inside boundary values are escaped.
    """
    def quoted(v) -> str:
        return "'" + str(v).replace("'", "''") + "'"

    preds = []
    lo = None
    for b in boundaries:
        preds.append(f"{column} < {quoted(b)}" if lo is None
                     else f"{column} >= {quoted(lo)} AND {column} < {quoted(b)}")
        lo = b
    preds.append(f"{column} >= {quoted(lo)}" if lo is not None else f"{column} IS NOT NULL")
    preds.append(f"{column} IS NULL")
    return preds


def poll_incrementing(df: DataFrame, column: str, last_value) -> tuple[DataFrame, object]:
    """Rows with ``column`` above ``last_value`` and the new high mark.

    The mark is the greatest ``column`` in the source (one value returned to
    the caller, stored for the next poll); it stays ``last_value`` when the
    source has nothing newer.  The returned rows carry it as
    ``new_last_value``.
    """
    newest = df.agg(F.max(column).alias("m")).first()["m"]
    mark = newest if newest is not None and (last_value is None or newest > last_value) else last_value
    # Rows that arrive while this runs lie above the mark and are left to the next poll.
    c = F.col(column)
    new = df if mark is None else df.filter(c.isNull() | (c <= F.lit(mark)))
    new = new if last_value is None else new.filter(c > F.lit(last_value))
    return new.withColumn("new_last_value", F.lit(mark).cast(df.schema[column].dataType)), mark


def poll_into(df: DataFrame, column: str, rows_path: str, marks_path: str) -> None:
    """Append the rows above the last stored mark to a table, then store the new mark.

    The mark follows the rows, so a poll that fails in between is repeated:
    its rows may come twice but are never lost.  Without a stored mark all
    rows are read.
    """
    spark = df.sparkSession
    schema = StructType([StructField("last_value", df.schema[column].dataType)])
    last = stored_or_empty(spark, marks_path, schema).agg(F.max("last_value").alias("m")).first()["m"]
    rows, mark = poll_incrementing(df, column, last)
    append(rows, rows_path)
    if mark != last:
        append(spark.createDataFrame([(mark,)], schema), marks_path)
