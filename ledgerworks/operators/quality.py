"""Declarative data-quality checks returning failure counts.

Each check yields rows ``(check, column, failures)``; :func:`results` adds
``passed``.  Not-null counts for any number of columns come from one
aggregation pass; uniqueness and references are grouped or anti-joined
aggregations, so every check runs distributed and returns a handful of rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RESULT_COLUMNS = ["check", "column", "failures", "passed"]


class QualityGateFailed(RuntimeError):
    """Raised by :func:`enforce` when any check failed."""


def not_null(df: DataFrame, columns: list[str]) -> DataFrame:
    """Rows where each column is null, all columns in one pass."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    stack = ", ".join(f"'{c}', `{c}`" for c in columns)
    return counts.selectExpr(f"stack({len(columns)}, {stack}) as (column, failures)").select(
        F.lit("not_null").alias("check"), "column", F.col("failures").cast("bigint")
    )


def unique(df: DataFrame, column: str) -> DataFrame:
    """Number of non-null values of ``column`` occurring on more than one row."""
    dupes = (
        df.filter(F.col(column).isNotNull())
        .groupBy(column)
        .count()
        .filter(F.col("count") > 1)
        .agg(F.count(F.lit(1)).alias("failures"))
    )
    return dupes.select(F.lit("unique").alias("check"), F.lit(column).alias("column"), "failures")


def accepted_values(df: DataFrame, column: str, values: list) -> DataFrame:
    """Rows whose non-null ``column`` is not exactly one of ``values``."""
    bad = F.col(column).isNotNull() & ~F.col(column).isin(values)
    return df.agg(F.count_if(bad).alias("failures")).select(
        F.lit("accepted_values").alias("check"), F.lit(column).alias("column"), "failures"
    )


def orphans(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Child rows whose non-null ``column`` matches no parent value exactly.

    An anti join against the distinct parent keys; the planner broadcasts the
    parent side when it is small and shuffles both sides otherwise.
    """
    keys = parent.select(F.col(parent_column).alias("__parent_key")).distinct()
    return (
        child.filter(F.col(column).isNotNull())
        .join(keys, F.col(column) == F.col("__parent_key"), "left_anti")
        .agg(F.count(F.lit(1)).alias("failures"))
    )


def relationships(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """:func:`orphans` as a ``('relationships', column)`` check row."""
    return orphans(child, column, parent, parent_column).select(
        F.lit("relationships").alias("check"), F.lit(column).alias("column"), "failures"
    )


def results(checks: list[DataFrame]) -> DataFrame:
    """Union check rows and add ``passed = failures = 0``."""
    allc = reduce(DataFrame.unionByName, checks)
    return allc.select("check", "column", F.col("failures").cast("bigint").alias("failures"),
                       (F.col("failures") == 0).alias("passed"))


def with_verdict(check_rows: DataFrame) -> DataFrame:
    """Append ``('verdict', '*')`` whose failures is the sum of all others."""
    verdict = check_rows.agg(F.coalesce(F.sum("failures"), F.lit(0)).cast("bigint").alias("failures")).select(
        F.lit("verdict").alias("check"), F.lit("*").alias("column"), "failures",
        (F.col("failures") == 0).alias("passed"),
    )
    return check_rows.unionByName(verdict)


def enforce(result_rows: list, what: str = "quality checks") -> None:
    """Raise :class:`QualityGateFailed` listing the failed checks, if any."""
    failed = [r for r in result_rows if not r["passed"]]
    if failed:
        desc = ", ".join(f"{r['check']}({r['column']})={r['failures']}" for r in failed)
        raise QualityGateFailed(f"{what} failed: {desc}")
