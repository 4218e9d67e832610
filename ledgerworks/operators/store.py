"""Writing results: whole-table versions, appends and views.

Files are immutable once written.  A table is replaced by writing the new
content to a fresh location and handing that location on, never by
overwriting the location being read (which would delete the input of the
running job).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerworks.session import fresh_path


def write_version(
    df: DataFrame, path: str, fmt: str = "parquet", partition_by: list[str] | None = None
) -> str:
    """Write ``df`` as a complete new table at ``path`` and return ``path``."""
    w = df.write.mode("errorifexists").format(fmt)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.save(path)
    return path


def materialize(df: DataFrame, label: str, fmt: str = "parquet") -> DataFrame:
    """Write ``df`` to a fresh scratch location and read it back.

    Cuts the lineage (a lost executor recomputes from the written files, not
    from the start of the job) and gives an incremental step a stored target
    to read.
    """
    spark = df.sparkSession
    path = write_version(df, fresh_path(spark, label), fmt)
    return spark.read.format(fmt).load(path)


def build_table(df: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    """Write ``df`` as a complete new table at ``path`` and return what is stored there.

    ``partition_by`` names a column with a folder for each value, all of whose
    rows are gathered first, so that a folder holds few files.
    """
    rows = df.repartition(partition_by) if partition_by else df
    write_version(rows, path, partition_by=[partition_by] if partition_by else None)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def append(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Append rows to the table at ``path``."""
    df.write.mode("append").format(fmt).save(path)


def exists(spark: SparkSession, path: str) -> bool:
    """Whether there is something at ``path``, in whatever store Spark finds it."""
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    return location.getFileSystem(spark._jsc.hadoopConfiguration()).exists(location)


def names_of(spark: SparkSession, pattern: str) -> list[str]:
    """Names of the files and folders that match ``pattern``, such as ``table/day=*``."""
    location = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    return [found.getPath().getName() for found in location.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(location)]


def stored_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The Parquet table at ``path``, or no rows of ``schema`` where there is none yet."""
    return spark.read.parquet(path) if exists(spark, path) else spark.createDataFrame([], schema)


def append_difference(source: DataFrame, path: str, find_new: Callable[[DataFrame, DataFrame], DataFrame]) -> DataFrame:
    """Append ``find_new(stored, source)`` to the table at ``path`` and return that table.

    The first call makes the table.  Stored rows are only read, so a load
    writes no more than what is new.
    """
    spark = source.sparkSession
    append(find_new(stored_or_empty(spark, path, source.schema), source), path)
    return spark.read.parquet(path)


def switch_table(spark: SparkSession, name: str, path: str) -> None:
    """Point the catalog table ``name`` at the complete copy in ``path``.

    Readers see the old copy or the new one, never a mixture.  The table is
    made when it doesn't exist; ``name`` may include its database.
    """
    if spark.catalog.tableExists(name):
        location = path.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{location}'")
        spark.catalog.refreshTable(name)
    else:
        spark.catalog.createTable(name, path, "parquet")


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Register ``df`` as a temporary view ``name`` and return it."""
    df.createOrReplaceTempView(name)
    return df


def read(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return spark.read.format(fmt).load(path)
