"""Sales and marketing pipelines: staging, incremental marts and reports.

Raw sales transactions, marketing events and the product catalog are staged
with typed time and money, loaded into marts by high-water append, keyed
upsert or insert-only-new, and summarised into monthly reports and a KPI
report.  ``run_*`` functions read the tables under a base folder; the
others take and return DataFrames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerworks.functions.aggregates import first_n, guarded_ratio, sum_columns
from ledgerworks.functions.calendar import date_parts
from ledgerworks.functions.timestamps import lit_like
from ledgerworks.operators import quality
from ledgerworks.operators.dedup import keep_first
from ledgerworks.operators.incremental import absent_rows, high_water_mark, newer_rows, upsert
from ledgerworks.operators.staging import stage
from ledgerworks.operators.store import append_difference, build_table
from ledgerworks.session import fresh_path
from ledgerworks.sources.tables import read_table

TS = "timestamp_ntz"

SALES_SPEC = [
    ("transaction_id", "transaction_id", "bigint"),
    ("product_id", "product_id", "bigint"),
    ("user_id", "user_id", "bigint"),
    ("transaction_timestamp", "transaction_time", TS),
    ("revenue", "revenue", "decimal(18,2)"),
    ("cost", "cost", "decimal(18,2)"),
]
EVENT_SPEC = [
    ("event_id", "event_id", "bigint"),
    ("user_id", "user_id", "bigint"),
    ("event_type", "event_type", "string"),
    ("event_timestamp", "event_time", TS),
    ("channel", "channel", "string"),
    ("campaign", "campaign", "string"),
    ("cost", "cost", "decimal(18,4)"),
    ("updated_at", "updated_at", TS),
]
CATALOG_SPEC = [
    ("product_id", "product_id", "bigint"),
    ("product_name", "product_name", "string"),
    ("category", "category", "string"),
]
MART_COLUMNS = [
    "transaction_id", "product_id", "product_name", "category", "user_id", "transaction_time",
    "revenue", "cost", "profit", "updated_at",
]


def stage_sales_transactions(raw: DataFrame) -> DataFrame:
    """Typed sales rows; ``profit = revenue - cost`` on the decimal values."""
    rev = F.col("revenue").cast("decimal(18,2)")
    cost = F.col("cost").cast("decimal(18,2)")
    return stage(raw, SALES_SPEC, {
        "profit": (rev - cost).cast("decimal(18,2)"),
        "updated_at": F.col("updated_at").cast(TS),
    })


def stage_marketing_events(raw: DataFrame) -> DataFrame:
    return stage(raw, EVENT_SPEC)


def stage_product_catalog(raw: DataFrame) -> DataFrame:
    return stage(raw, CATALOG_SPEC)


def sales_mart_rows(staged_sales: DataFrame, catalog: DataFrame) -> DataFrame:
    """Staged sales left-joined to the catalog (name and category as stored)."""
    products = catalog.select("product_id", "product_name", "category")
    return staged_sales.join(products, "product_id", "left").select(*MART_COLUMNS)


def append_sales(rows: DataFrame, path: str) -> DataFrame:
    """Append rows with a later ``updated_at`` than any in the table at ``path``; no key."""
    return append_difference(rows, path, lambda stored, new: newer_rows(stored, new, "updated_at"))


def latest_sales(rows: DataFrame) -> DataFrame:
    """One row per transaction: greatest ``updated_at``, then greatest revenue."""
    return keep_first(rows, ["transaction_id"],
                      [F.col("updated_at").desc_nulls_last(), F.col("revenue").desc_nulls_last()])


def upsert_sales(target: DataFrame, rows: DataFrame, sync_columns: bool = False) -> DataFrame:
    """Keyed incremental load: rows at or after the target's mark, latest per id, merged."""
    mark = high_water_mark(target, "updated_at")
    batch = latest_sales(rows.filter(F.col("updated_at") >= lit_like(rows, "updated_at", mark)))
    return upsert(target, batch, ["transaction_id"], sync_columns=sync_columns)


def append_events(rows: DataFrame, path: str) -> DataFrame:
    """The same for marketing events; a table without rows takes all of them."""
    return append_difference(rows, path, lambda stored, new: newer_rows(stored, new, "updated_at"))


def insert_new_products(catalog: DataFrame, path: str) -> DataFrame:
    """Append catalog rows whose ``product_id`` is NOT IN the table at ``path`` (null-aware)."""
    return append_difference(catalog, path, lambda stored, new: absent_rows(stored, new, "product_id"))


def run_stage_sales_transactions(spark: SparkSession, base: str) -> DataFrame:
    return stage_sales_transactions(read_table(spark, base, "sales_transactions"))


def run_stage_marketing_events(spark: SparkSession, base: str) -> DataFrame:
    return stage_marketing_events(read_table(spark, base, "marketing_events"))


def run_stage_product_catalog(spark: SparkSession, base: str) -> DataFrame:
    return stage_product_catalog(read_table(spark, base, "product_catalog"))


def run_sales_transactions_mart(spark: SparkSession, base: str) -> DataFrame:
    return sales_mart_rows(run_stage_sales_transactions(spark, base), run_stage_product_catalog(spark, base))


def build_sales_transactions_mart(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Write the sales mart as a new table at ``path`` (scratch storage if None) and return it."""
    return build_table(run_sales_transactions_mart(spark, base), path or fresh_path(spark, "sales-mart"))


# ---------------------------------------------------------------- reports

def monthly_sales_report(mart: DataFrame) -> DataFrame:
    """Revenue, cost and profit per year, quarter, month, buyer and category."""
    keys = [*date_parts("transaction_time", "transaction"), "user_id", F.col("category").alias("product_category")]
    sums = sum_columns(["revenue", "cost", "profit"], ["total_revenue", "total_cost", "total_profit"])
    return mart.groupBy(*first_n(keys, 5)).agg(*[c.cast("decimal(18,2)").alias(n) for c, n in
                                                zip(sums, ["total_revenue", "total_cost", "total_profit"])])


def monthly_event_report(events: DataFrame) -> DataFrame:
    """Event count and marketing cost per year, quarter, month and user."""
    keys = [*date_parts("event_time", "event"), "user_id"]
    return events.groupBy(*first_n(keys, 4)).agg(
        F.count("event_id").alias("total_marketing_events"),
        F.sum("cost").cast("decimal(18,4)").alias("total_marketing_cost"),
    )


def kpi_report(sales_report: DataFrame, event_report: DataFrame) -> DataFrame:
    """Monthly KPIs: buyers, money totals, marketing totals, revenue/cost ratio.

    ``sales_report`` may have any number of rows for a user and month.

    Sales are first summed per (year, month, user) and then joined to that
    user's marketing totals of the same month, so marketing of users without
    purchases that month is not counted.
    """
    per_user = sales_report.groupBy("transaction_year", "transaction_month", "user_id").agg(
        F.sum("total_revenue").alias("total_revenue"),
        F.sum("total_cost").alias("total_cost"),
        F.sum("total_profit").alias("total_profit"),
    )
    ev = event_report.groupBy(
        F.col("event_year").alias("transaction_year"), F.col("event_month").alias("transaction_month"), "user_id"
    ).agg(
        F.sum("total_marketing_events").alias("total_marketing_events"),
        F.sum("total_marketing_cost").alias("total_marketing_cost"),
    )
    joined = per_user.join(ev, ["transaction_year", "transaction_month", "user_id"], "left")
    out = joined.groupBy("transaction_year", "transaction_month").agg(
        F.count("user_id").alias("unique_customers"),
        F.sum("total_revenue").cast("decimal(18,2)").alias("total_revenue"),
        F.sum("total_cost").cast("decimal(18,2)").alias("total_cost"),
        F.sum("total_profit").cast("decimal(18,2)").alias("total_profit"),
        F.sum("total_marketing_events").cast("bigint").alias("total_marketing_events"),
        F.sum("total_marketing_cost").cast("decimal(18,4)").alias("total_marketing_cost"),
    )
    ratio = guarded_ratio(F.col("total_revenue").cast("double"), F.col("total_cost").cast("double"))
    return (
        out.withColumn("revenue_to_cost_ratio", ratio)
        .filter(F.col("total_revenue") > 0)
        .orderBy("transaction_year", "transaction_month")
    )


def run_monthly_sales_report(spark: SparkSession, base: str) -> DataFrame:
    return monthly_sales_report(run_sales_transactions_mart(spark, base))


def run_monthly_event_report(spark: SparkSession, base: str) -> DataFrame:
    return monthly_event_report(run_stage_marketing_events(spark, base))


def run_kpi_report(spark: SparkSession, base: str) -> DataFrame:
    # Totals per buyer need no product category, so the catalog isn't read.
    sales = run_stage_sales_transactions(spark, base).select(
        *date_parts("transaction_time", "transaction"), "user_id",
        *[F.col(c).alias(f"total_{c}") for c in ("revenue", "cost", "profit")])
    return kpi_report(sales, run_monthly_event_report(spark, base))


def monthly_buyers_approx(raw_sales: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Approximate distinct buyers per calendar month (HyperLogLog++).

    Each task builds a fixed-size sketch per month and the sketches merge,
    so the cost does not grow with the number of buyers.  ``relative_sd``
    0.01 keeps the error well inside a few percent.
    """
    t = F.col("transaction_timestamp")
    return raw_sales.groupBy(F.year(t).alias("transaction_year"), F.month(t).alias("transaction_month")).agg(
        F.greatest(F.approx_count_distinct("user_id", relative_sd), F.lit(1)).cast("bigint").alias("approx_buyers")
    )


def monthly_revenue_quantiles_approx(staged_sales: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of revenue per calendar month.

    ``percentile_approx`` keeps a bounded quantile summary per group
    (Greenwald-Khanna); with ``accuracy`` 10000 the rank error is at most
    n/10000, and the returned values are always values of the month.
    """
    t = F.col("transaction_time")
    rows = staged_sales.filter(F.col("revenue").isNotNull())
    return rows.groupBy(F.year(t).alias("transaction_year"), F.month(t).alias("transaction_month")).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("revenue", 0.5, accuracy).cast("decimal(18,2)").alias("revenue_p50"),
        F.percentile_approx("revenue", 0.9, accuracy).cast("decimal(18,2)").alias("revenue_p90"),
    )


def run_monthly_buyers_approx(spark: SparkSession, base: str) -> DataFrame:
    return monthly_buyers_approx(read_table(spark, base, "sales_transactions"))


def run_monthly_revenue_quantiles_approx(spark: SparkSession, base: str) -> DataFrame:
    return monthly_revenue_quantiles_approx(run_stage_sales_transactions(spark, base))


# ---------------------------------------------------------------- source checks

def source_key_checks(tables: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """``not_null`` and ``unique`` of each table's primary key column."""
    parts = []
    for table_name, (df, key) in tables.items():
        for check in (quality.not_null(df, [key]), quality.unique(df, key)):
            parts.append(check.select(F.lit(table_name).alias("table_name"), "check", "column", "failures"))
    res = parts[0]
    for p in parts[1:]:
        res = res.unionByName(p)
    return res.select("table_name", "check", "column", F.col("failures").cast("bigint").alias("failures"),
                      (F.col("failures") == 0).alias("passed"))


def run_sales_source_quality(spark: SparkSession, base: str) -> DataFrame:
    return source_key_checks({
        "sales_transactions": (read_table(spark, base, "sales_transactions"), "transaction_id"),
        "marketing_events": (read_table(spark, base, "marketing_events"), "event_id"),
        "product_catalog": (read_table(spark, base, "product_catalog"), "product_id"),
    })


def purchases(transactions: DataFrame) -> DataFrame:
    """The newest version of each transaction."""
    return keep_first(
        transactions.select("transaction_id", "user_id", "transaction_timestamp", "revenue", "updated_at"), ["transaction_id"],
        [F.col(c).desc_nulls_last() for c in ("updated_at", "revenue", "transaction_timestamp", "user_id")])


def buyer_cohort_retention(transactions: DataFrame) -> DataFrame:
    """Per month of first purchase and month after it: how many of its buyers bought, and for how much.

    Purchases are summed per buyer and month first; a heavy buyer has one row a month from there on.
    """
    revenue = F.coalesce(F.sum(F.col("revenue").cast("decimal(18,2)")), F.lit(0)).cast("decimal(28,2)").alias("revenue")
    months = purchases(transactions).groupBy("user_id", F.trunc("transaction_timestamp", "month").alias("month")).agg(revenue)
    months = months.withColumn("cohort_month", F.min("month").over(Window.partitionBy("user_id")))
    since = F.months_between("month", "cohort_month").cast("int").alias("months_since")
    cells = months.groupBy("cohort_month", since).agg(F.count(F.lit(1)).alias("buyers"), revenue)
    # Every buyer of a cohort bought in its month, so that cell counts the cohort.
    first = F.first("buyers").over(Window.partitionBy("cohort_month").orderBy("months_since")).alias("cohort_buyers")
    return cells.select("cohort_month", "months_since", first, "buyers", "revenue").select(
        "cohort_month", "months_since", "cohort_buyers", "buyers", (F.col("buyers") / F.col("cohort_buyers")).alias("retention"), "revenue")


def run_buyer_cohort_retention(spark: SparkSession, base: str) -> DataFrame:
    return buyer_cohort_retention(read_table(spark, base, "sales_transactions"))


def last_touch_revenue(transactions: DataFrame, events: DataFrame) -> DataFrame:
    """Monthly purchases and revenue per channel of the buyer's latest event before each purchase.

    A purchase without an earlier event has no channel.  Each user's timeline is
    read day by day, with the last event of all earlier days carried over, so
    a heavy buyer is spread over as many tasks as there are days.
    """
    bought = purchases(transactions)
    touched = keep_first(
        events.select("event_id", "user_id", "event_timestamp", "channel", "updated_at"), ["event_id"],
        [F.col(c).desc_nulls_last() for c in ("updated_at", "event_timestamp", "channel", "user_id")])
    touch = F.struct("event_timestamp", "event_id", "channel")
    timeline = touched.select(
        "user_id", F.col("event_timestamp").alias("time"), F.lit(0).alias("kind"), "event_id", touch.alias("touch"),
        F.lit(None).cast("decimal(18,2)").alias("revenue"),
    ).union(bought.select(
        "user_id", "transaction_timestamp", F.lit(1), F.lit(None), F.lit(None), F.col("revenue").cast("decimal(18,2)"),
    )).withColumn("day", F.to_date("time"))
    earlier = Window.partitionBy("user_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = timeline.groupBy("user_id", "day").agg(F.max("touch").alias("last")).select(
        F.col("user_id").alias("u"), F.col("day").alias("d"), F.last("last", ignorenulls=True).over(earlier).alias("carried"))
    so_far = Window.partitionBy("user_id", "day").orderBy("time", "kind", "event_id").rowsBetween(Window.unboundedPreceding, 0)
    credited = (
        timeline.withColumn("own", F.last("touch", ignorenulls=True).over(so_far)).where("kind = 1")
        .join(days, F.col("user_id").eqNullSafe(F.col("u")) & F.col("day").eqNullSafe(F.col("d")), "left")
    )
    return credited.groupBy(
        F.year("time").alias("transaction_year"), F.month("time").alias("transaction_month"),
        F.coalesce("own", "carried")["channel"].alias("channel"),
    ).agg(F.count(F.lit(1)).alias("purchases"), F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(28,2)").alias("revenue"))


def run_last_touch_revenue(spark: SparkSession, base: str) -> DataFrame:
    return last_touch_revenue(read_table(spark, base, "sales_transactions"), read_table(spark, base, "marketing_events"))


BUYER_COHORT_RETENTION_SQL = """
WITH t AS (SELECT user_id, CAST(date_trunc('month', transaction_timestamp) AS DATE) AS m, sum(CAST(revenue AS DECIMAL(18,2))) AS revenue
           FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY updated_at DESC NULLS LAST,
                   revenue DESC NULLS LAST, transaction_timestamp DESC NULLS LAST, user_id DESC NULLS LAST) AS rn
                 FROM sales_transactions) WHERE rn = 1 GROUP BY 1, 2),
f AS (SELECT user_id, min(m) AS cohort_month FROM t GROUP BY 1),
n AS (SELECT cohort_month, count(*) AS cohort_buyers FROM f GROUP BY 1)
SELECT f.cohort_month, CAST(date_diff('month', f.cohort_month, m) AS INTEGER) AS months_since, cohort_buyers, count(*) AS buyers,
       count(*) / cohort_buyers AS retention, CAST(coalesce(sum(revenue), 0) AS DECIMAL(28,2)) AS revenue
FROM t JOIN f ON t.user_id IS NOT DISTINCT FROM f.user_id JOIN n ON f.cohort_month = n.cohort_month GROUP BY 1, 2, 3
"""

LAST_TOUCH_REVENUE_SQL = """
WITH t AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY updated_at DESC NULLS LAST,
             revenue DESC NULLS LAST, transaction_timestamp DESC NULLS LAST, user_id DESC NULLS LAST) AS rn
           FROM sales_transactions) WHERE rn = 1),
e AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY updated_at DESC NULLS LAST,
        event_timestamp DESC NULLS LAST, channel DESC NULLS LAST, user_id DESC NULLS LAST) AS rn
      FROM marketing_events) WHERE rn = 1),
c AS (SELECT t.transaction_id, max(t.transaction_timestamp) AS bought_at, max(CAST(t.revenue AS DECIMAL(18,2))) AS revenue,
             arg_max(e.channel, (e.event_timestamp, e.event_id)) AS channel
      FROM t LEFT JOIN e ON t.user_id = e.user_id AND e.event_timestamp <= t.transaction_timestamp GROUP BY 1)
SELECT CAST(year(bought_at) AS INTEGER) AS transaction_year, CAST(month(bought_at) AS INTEGER) AS transaction_month, channel,
       count(*) AS purchases, CAST(coalesce(sum(revenue), 0) AS DECIMAL(28,2)) AS revenue
FROM c GROUP BY 1, 2, 3
"""


# ---------------------------------------------------------------- reference SQL

STAGE_SALES_TRANSACTIONS_SQL = """
SELECT transaction_id, product_id, user_id, transaction_timestamp AS transaction_time,
       CAST(revenue AS DECIMAL(18,2)) AS revenue, CAST(cost AS DECIMAL(18,2)) AS cost,
       CAST(CAST(revenue AS DECIMAL(18,2)) - CAST(cost AS DECIMAL(18,2)) AS DECIMAL(18,2)) AS profit, updated_at
FROM sales_transactions
"""

STAGE_MARKETING_EVENTS_SQL = """
SELECT event_id, user_id, event_type, event_timestamp AS event_time, channel, campaign,
       CAST(cost AS DECIMAL(18,4)) AS cost, updated_at
FROM marketing_events
"""

STAGE_PRODUCT_CATALOG_SQL = "SELECT product_id, product_name, category FROM product_catalog"

SALES_TRANSACTIONS_MART_SQL = f"""
SELECT s.transaction_id, s.product_id, p.product_name, p.category, s.user_id, s.transaction_time,
       s.revenue, s.cost, s.profit, s.updated_at
FROM ({STAGE_SALES_TRANSACTIONS_SQL}) s LEFT JOIN product_catalog p ON s.product_id = p.product_id
"""

MONTHLY_SALES_REPORT_SQL = f"""
SELECT CAST(year(transaction_time) AS INTEGER) AS transaction_year,
       CAST(quarter(transaction_time) AS INTEGER) AS transaction_quarter,
       CAST(month(transaction_time) AS INTEGER) AS transaction_month, user_id, category AS product_category,
       CAST(SUM(revenue) AS DECIMAL(18,2)) AS total_revenue, CAST(SUM(cost) AS DECIMAL(18,2)) AS total_cost,
       CAST(SUM(profit) AS DECIMAL(18,2)) AS total_profit
FROM ({SALES_TRANSACTIONS_MART_SQL}) GROUP BY 1, 2, 3, 4, 5
"""

MONTHLY_EVENT_REPORT_SQL = f"""
SELECT CAST(year(event_time) AS INTEGER) AS event_year, CAST(quarter(event_time) AS INTEGER) AS event_quarter,
       CAST(month(event_time) AS INTEGER) AS event_month, user_id,
       COUNT(event_id) AS total_marketing_events, CAST(SUM(cost) AS DECIMAL(18,4)) AS total_marketing_cost
FROM ({STAGE_MARKETING_EVENTS_SQL}) GROUP BY 1, 2, 3, 4
"""

KPI_REPORT_SQL = f"""
WITH s AS (
  SELECT transaction_year, transaction_month, user_id, SUM(total_revenue) AS total_revenue,
         SUM(total_cost) AS total_cost, SUM(total_profit) AS total_profit
  FROM ({MONTHLY_SALES_REPORT_SQL}) GROUP BY 1, 2, 3),
e AS (
  SELECT event_year, event_month, user_id, SUM(total_marketing_events) AS total_marketing_events,
         SUM(total_marketing_cost) AS total_marketing_cost
  FROM ({MONTHLY_EVENT_REPORT_SQL}) GROUP BY 1, 2, 3)
SELECT s.transaction_year, s.transaction_month, COUNT(s.user_id) AS unique_customers,
       CAST(SUM(s.total_revenue) AS DECIMAL(18,2)) AS total_revenue,
       CAST(SUM(s.total_cost) AS DECIMAL(18,2)) AS total_cost,
       CAST(SUM(s.total_profit) AS DECIMAL(18,2)) AS total_profit,
       CAST(SUM(e.total_marketing_events) AS BIGINT) AS total_marketing_events,
       CAST(SUM(e.total_marketing_cost) AS DECIMAL(18,4)) AS total_marketing_cost,
       CASE WHEN SUM(s.total_cost) > 0
            THEN CAST(SUM(s.total_revenue) AS DOUBLE) / CAST(SUM(s.total_cost) AS DOUBLE) ELSE 0 END
         AS revenue_to_cost_ratio
FROM s LEFT JOIN e ON s.user_id = e.user_id AND s.transaction_year = e.event_year
                  AND s.transaction_month = e.event_month
GROUP BY 1, 2 HAVING SUM(s.total_revenue) > 0
ORDER BY 1, 2
"""

SALES_SOURCE_QUALITY_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, 'not_null' AS "check", '{k}' AS "column",
               COUNT(*) FILTER (WHERE {k} IS NULL) AS failures, COUNT(*) FILTER (WHERE {k} IS NULL) = 0 AS passed
        FROM {t}
        UNION ALL
        SELECT '{t}', 'unique', '{k}', COUNT(*), COUNT(*) = 0
        FROM (SELECT {k} FROM {t} WHERE {k} IS NOT NULL GROUP BY {k} HAVING COUNT(*) > 1)"""
    for t, k in [("sales_transactions", "transaction_id"), ("marketing_events", "event_id"),
                 ("product_catalog", "product_id")]
)
