"""Gold warehouse: customer and product dimensions and the sales fact.

Dimensions are built from the current rows of their snapshots and get a
dense surrogate key (1, 2, 3 ... in business-key order) computed without a
single-partition sort (see ``operators.surrogate``).  The sales fact is
rebuilt whole at order-line grain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerworks.operators.store import build_table
from ledgerworks.operators.surrogate import dense_key
from ledgerworks.session import fresh_path
from ledgerworks.sources.tables import read_table


def dim_customer(customers: DataFrame, nations: DataFrame) -> DataFrame:
    """Customers with their nation (inner join) and a dense surrogate key."""
    nat = nations.select(F.col("n_nationkey").alias("c_nationkey"), "n_name", "n_regionkey")
    rows = customers.join(nat, "c_nationkey").select(
        F.col("c_custkey").alias("customer_id"),
        F.coalesce(F.col("c_name"), F.lit(" ")).alias("full_name"),
        F.col("n_name").alias("nation_name"),
        F.col("n_regionkey").alias("region_key"),
        F.col("c_mktsegment").alias("market_segment"),
    )
    keyed = dense_key(rows, "customer_id", "customer_sk")
    return keyed.select("customer_sk", "customer_id", "full_name", "nation_name", "region_key", "market_segment")


def dim_product(parts: DataFrame) -> DataFrame:
    """Products with a dense surrogate key in product-id order."""
    rows = parts.select(
        F.col("p_partkey").alias("product_id"), F.col("p_name").alias("product_name"),
        F.col("p_brand").alias("brand"), F.col("p_type").alias("product_type"), F.col("p_size").alias("size"),
        F.col("p_retailprice").alias("list_price"),
    )
    keyed = dense_key(rows, "product_id", "product_sk")
    return keyed.select("product_sk", "product_id", "product_name", "brand", "product_type", "size", "list_price")


def sales_fact(lines: DataFrame, orders: DataFrame, parts: DataFrame) -> DataFrame:
    """Order lines left-joined to their header and product.

    Both joins are equi-joins on the line's keys; the planner shuffles the
    line table once per join key, and adaptive execution broadcasts a side
    or splits skewed partitions when the run-time sizes call for it.
    """
    hdr = orders.select(F.col("o_orderkey").alias("l_orderkey"), "o_custkey", "o_orderdate", "o_orderstatus")
    prod = parts.select(F.col("p_partkey").alias("l_partkey"), "p_name")
    joined = lines.join(hdr, "l_orderkey", "left").join(prod, "l_partkey", "left")
    return joined.select(
        F.col("l_orderkey").alias("order_id"), F.col("l_linenumber").alias("line_number"),
        F.col("l_partkey").alias("product_id"), F.col("p_name").alias("product_name"),
        F.col("o_custkey").alias("customer_id"), F.col("o_orderdate").alias("order_date"),
        F.col("o_orderstatus").alias("order_status"), F.col("l_quantity").alias("quantity"),
        F.col("l_extendedprice").alias("extended_price"), F.col("l_discount").alias("discount"),
        (F.col("l_extendedprice") * (F.lit(1) - F.col("l_discount"))).alias("line_total"),
        F.col("l_shipdate").alias("ship_date"),
    )


def run_dim_customer(spark: SparkSession, base: str) -> DataFrame:
    return dim_customer(read_table(spark, base, "customer"), read_table(spark, base, "nation"))


def run_dim_product(spark: SparkSession, base: str) -> DataFrame:
    return dim_product(read_table(spark, base, "part"))


def run_sales_fact(spark: SparkSession, base: str) -> DataFrame:
    return sales_fact(read_table(spark, base, "lineitem"), read_table(spark, base, "orders"),
                      read_table(spark, base, "part"))


def build_dim_customer(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Rebuild the whole customer dimension at ``path``, a new location (scratch storage if None), and return it."""
    return build_table(run_dim_customer(spark, base), path or fresh_path(spark, "dim-customer"))


def build_dim_product(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Rebuild the whole product dimension, like :func:`build_dim_customer`."""
    return build_table(run_dim_product(spark, base), path or fresh_path(spark, "dim-product"))


def build_sales_fact(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Rebuild the whole sales fact, like :func:`build_dim_customer`."""
    return build_table(run_sales_fact(spark, base), path or fresh_path(spark, "sales-fact"))


DIM_CUSTOMER_SQL = """
SELECT row_number() OVER (ORDER BY c.c_custkey) AS customer_sk,
       c.c_custkey AS customer_id, COALESCE(c.c_name, ' ') AS full_name, n.n_name AS nation_name,
       n.n_regionkey AS region_key, c.c_mktsegment AS market_segment
FROM customer c JOIN nation n ON c.c_nationkey = n.n_nationkey
"""

DIM_PRODUCT_SQL = """
SELECT row_number() OVER (ORDER BY p_partkey) AS product_sk, p_partkey AS product_id, p_name AS product_name,
       p_brand AS brand, p_type AS product_type, p_size AS size, p_retailprice AS list_price
FROM part
"""

SALES_FACT_SQL = """
SELECT l.l_orderkey AS order_id, l.l_linenumber AS line_number, l.l_partkey AS product_id, p.p_name AS product_name,
       o.o_custkey AS customer_id, o.o_orderdate AS order_date, o.o_orderstatus AS order_status,
       l.l_quantity AS quantity, l.l_extendedprice AS extended_price, l.l_discount AS discount,
       l.l_extendedprice * (1 - l.l_discount) AS line_total, l.l_shipdate AS ship_date
FROM lineitem l LEFT JOIN orders o ON l.l_orderkey = o.o_orderkey LEFT JOIN part p ON l.l_partkey = p.p_partkey
"""
