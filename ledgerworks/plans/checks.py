"""Cross-table data checks: referential integrity and source freshness."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerworks.functions.timestamps import micros_between, ntz_lit
from ledgerworks.operators import quality
from ledgerworks.sources.tables import read_table

# (child table, child column, parent table, parent column)
RELATIONS = [
    ("atms", "branch_id", "branches", "branch_id"),
    ("financial_ledger", "CHANNEL_CODE", "ref_channels", "channel_code"),
    ("financial_ledger", "TRANSACTION_TYPE_CODE", "ref_transaction_types", "type_code"),
    ("sales_invoice_item", "parent", "sales_invoice", "name"),
    ("sales_transactions", "product_id", "product_catalog", "product_id"),
]

# (table, loaded-at column)
FRESHNESS_SOURCES = [
    ("financial_ledger", "LAST_UPDATED_DATE"),
    ("sales_transactions", "updated_at"),
    ("marketing_events", "updated_at"),
]
WARN_AFTER_HOURS = 12.0
ERROR_AFTER_HOURS = 24.0


def relationship_checks(spark: SparkSession, base: str, relations=RELATIONS) -> DataFrame:
    """One row per relation: child rows whose value has no parent row."""
    parts = []
    for child, ccol, parent, pcol in relations:
        fails = quality.orphans(read_table(spark, base, child), ccol, read_table(spark, base, parent), pcol)
        parts.append(fails.select(F.lit(f"{child}.{ccol}").alias("child"),
                                  F.lit(f"{parent}.{pcol}").alias("parent"), "failures"))
    res = parts[0]
    for p in parts[1:]:
        res = res.unionByName(p)
    return res.select("child", "parent", F.col("failures").cast("bigint").alias("failures"),
                      (F.col("failures") == 0).alias("passed"))


def freshness(df: DataFrame, table_name: str, loaded_at: str, as_of: dt.datetime) -> DataFrame:
    """Newest loaded-at value against ``as_of``: pass, warn (>12 h) or error (>24 h)."""
    newest = df.agg(F.max(F.col(loaded_at).cast("timestamp_ntz")).alias("max_loaded_at"))
    age = micros_between(F.col("max_loaded_at"), ntz_lit(as_of)) / 3.6e9
    status = (
        F.when(F.col("age_hours").isNull(), "error")
        .when(F.col("age_hours") <= WARN_AFTER_HOURS, "pass")
        .when(F.col("age_hours") <= ERROR_AFTER_HOURS, "warn")
        .otherwise("error")
    )
    return newest.select(F.lit(table_name).alias("table_name"), "max_loaded_at", age.alias("age_hours")) \
        .withColumn("status", status)


def source_freshness(spark: SparkSession, base: str, as_of: dt.datetime = dt.datetime(2024, 7, 1, 12)) -> DataFrame:
    parts = [freshness(read_table(spark, base, t), t, c, as_of) for t, c in FRESHNESS_SOURCES]
    res = parts[0]
    for p in parts[1:]:
        res = res.unionByName(p)
    return res


DQ_RELATIONSHIPS_SQL = " UNION ALL ".join(
    f"""SELECT '{c}.{cc}' AS child, '{p}.{pc}' AS parent, COUNT(*) AS failures, COUNT(*) = 0 AS passed
        FROM {c} WHERE {cc} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {p} WHERE {p}.{pc} = {c}.{cc})"""
    for c, cc, p, pc in RELATIONS
)

DQ_SOURCE_FRESHNESS_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, m AS max_loaded_at,
               (epoch_us(TIMESTAMP '2024-07-01 12:00:00') - epoch_us(m)) / 3.6e9 AS age_hours,
               CASE WHEN m IS NULL THEN 'error'
                    WHEN (epoch_us(TIMESTAMP '2024-07-01 12:00:00') - epoch_us(m)) / 3.6e9 <= 12 THEN 'pass'
                    WHEN (epoch_us(TIMESTAMP '2024-07-01 12:00:00') - epoch_us(m)) / 3.6e9 <= 24 THEN 'warn'
                    ELSE 'error' END AS status
        FROM (SELECT MAX({c}) AS m FROM {t})"""
    for t, c in FRESHNESS_SOURCES
)
