"""Spec-driven staging: rename, cast and derive columns in one projection.

A staging spec is a list of ``(source column, output column, type)``; the
type is a Spark SQL type string or ``None`` to carry the value unchanged.
Selecting by spec (rather than ``withColumnRenamed`` one by one) matters
because Spark resolves names case-insensitively: renaming ``AMOUNT`` to
``amount`` in place would collide, a single ``select`` cannot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnSpec = tuple[str, str, str | None]


def stage(df: DataFrame, spec: list[ColumnSpec], derived: dict[str, Column] | None = None) -> DataFrame:
    """Project ``df`` to the spec's columns, then append ``derived`` columns.

    Derived expressions are written against the *source* column names, so a
    value derived from a cast column uses the stored value, not the alias.
    """
    cols = []
    for src, dst, typ in spec:
        c = F.col(src)
        cols.append((c.cast(typ) if typ else c).alias(dst))
    for name, expr in (derived or {}).items():
        cols.append(expr.alias(name))
    return df.select(*cols)


def lower_case_spec(names_types: list[tuple[str, str | None]]) -> list[ColumnSpec]:
    """Spec renaming upper-case source names to lower case with given types."""
    return [(n, n.lower(), t) for n, t in names_types]
