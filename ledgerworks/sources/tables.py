"""Table scans.

Every job reads its inputs through :func:`read_table`, so the storage format
is one parameter and Catalyst sees a plain scan: filters and column choices
made later in a plan are pushed into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(base: str, name: str, fmt: str = "parquet") -> str:
    """Location of table ``name`` under ``base`` (one ``name.<fmt>`` entry)."""
    return f"{base.rstrip('/')}/{name}.{fmt}"


def read_table(spark: SparkSession, base: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Scan table ``name`` stored under ``base``."""
    return spark.read.format(fmt).load(table_path(base, name, fmt))
