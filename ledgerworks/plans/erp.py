"""ERP replication and reports.

Loads
    Each ERP table is copied into the warehouse by one of two generic jobs
    driven by :data:`ERP_LOADS`: a daily rolling-window upsert (rows created
    or modified in the last 8 calendar days, merged by ``name``) or a full
    refresh that keeps the old copy when the source is empty.  Every load
    yields one audit row.

Reports
    Month pivots of quantities sold/received, per-item price picks (current
    selling rate, buying cost, standard retail rate), the price valid at each
    sale, last sale dates, customer sales per month and a total-order page
    export.  Reports on the item master are in :mod:`ledgerworks.plans.items`.
"""

from __future__ import annotations

import datetime as dt
from bisect import bisect_left, bisect_right
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgerworks.functions.calendar import calendar_month_bins, stepped30_month_bins, unique_names
from ledgerworks.operators.audit import audit_row
from ledgerworks.operators.dedup import keep_first, keep_latest, validity_priority
from ledgerworks.operators.incremental import full_refresh, rolling_window
from ledgerworks.operators.keyed_table import merge_keyed, read_keyed
from ledgerworks.operators.pivot import date_buckets, pivot_sum
from ledgerworks.operators.store import append, publish_view, switch_table
from ledgerworks.operators.surrogate import key_bucket
from ledgerworks.operators.validity import valid_on_each_day
from ledgerworks.sources.tables import read_table

# Line warehouse left out of the sales and receipt reports (exact compare).
EXCLUDED_WAREHOUSE = "Central - Transit Stock - NWT"
# The data's standard retail price list.
STANDARD_PRICE_LIST = "Retail Floor"
LOOKBACK_DAYS = 7


@dataclass(frozen=True)
class ErpLoad:
    """One replicated ERP table: source name, warehouse name, load kind."""

    source: str
    target: str
    kind: str  # "window" (rolling-window upsert by name) or "full" (full refresh)
    key: str = "name"
    created: str = "creation"
    modified: str = "modified"


# Every replicated ERP table and how it is loaded.
ERP_LOADS = [
    ErpLoad("item_price", "item_price_table", "window"),
    ErpLoad("purchase_invoice_item", "purchase_invoice_item_table", "window"),
    ErpLoad("purchase_invoice", "purchase_invoice_table", "window"),
    ErpLoad("purchase_order_item", "purchase_order_item_table", "window"),
    ErpLoad("purchase_order", "purchase_order_table", "window"),
    ErpLoad("purchase_receipt_item", "purchase_receipt_item_table", "window"),
    ErpLoad("purchase_receipt", "purchase_receipt_table", "window"),
    ErpLoad("sales_invoice_item", "sales_invoice_item_table", "window"),
    ErpLoad("sales_invoice", "sales_invoice_table", "window"),
    ErpLoad("sales_order_item", "sales_order_item_table", "window"),
    ErpLoad("sales_order", "sales_order_table", "window"),
    ErpLoad("stock_ledger_entry", "stock_ledger_entry_table", "window"),
    ErpLoad("bin", "bin_table", "full"),
    ErpLoad("item", "item_table", "full"),
    ErpLoad("price_list", "price_list_table", "full"),
    ErpLoad("item_supplier", "supplier_item_table", "full"),
    ErpLoad("tag_link", "tag_link_table", "full"),
]
LOADS_BY_SOURCE = {load.source: load for load in ERP_LOADS}


# ---------------------------------------------------------------- loads

def yesterday_rows(target: DataFrame, as_of: dt.date, load: ErpLoad) -> DataFrame:
    """Target rows created on the day before ``as_of``."""
    return target.filter(F.to_date(load.created) == F.lit(as_of - dt.timedelta(days=1)))


def run_window_load(spark: SparkSession, source: DataFrame, as_of: dt.date, load: ErpLoad, table_path: str,
                    days: int = LOOKBACK_DAYS) -> DataFrame:
    """Merge the rows created or modified in the window into the keyed table at ``table_path``; return the audit row.

    A key repeated in the window keeps its latest ``modified`` row.  Loading the
    same window again changes nothing.  Rows processed are counted while the
    window is read; rows created yesterday are counted in the loaded table.
    """
    start, seen = dt.datetime.now(), Observation()
    window = rolling_window(source, as_of, days, load.created, load.modified).observe(seen, F.count(F.lit(1)).alias("rows"))
    merge_keyed(spark, table_path, keep_latest(window, [load.key], [load.modified]), [load.key])
    processed = seen.get["rows"]
    last_day = yesterday_rows(read_keyed(spark, table_path), as_of, load).count() if processed else 0
    return audit_row(spark, load.target, start, dt.datetime.now(), processed, last_day)


def run_full_refresh(spark: SparkSession, target: DataFrame, source: DataFrame, load: ErpLoad,
                     target_path: str, audit_name: str | None = None,
                     table_name: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Replace the target with the source unless the source is empty.

    The new copy is written to ``target_path`` (a new location, never the
    one being read); the catalog table ``table_name``, if given, is switched
    to it once it is complete.  Returns ``(current_copy, audit_row)``.
    """
    start = dt.datetime.now()
    result, replaced = full_refresh(target, source)
    if replaced:
        result.write.mode("errorifexists").parquet(target_path)
        result = spark.read.parquet(target_path)
        if table_name:
            switch_table(spark, table_name, target_path)
        processed = result.count()
    else:
        processed = 0
    return result, audit_row(spark, audit_name or load.target, start, dt.datetime.now(), processed, processed)


def replicate(spark: SparkSession, source_base: str, previous: dict[str, DataFrame], out_base: str,
              as_of: dt.date, loads: list[ErpLoad], version: str = "v1",
              parallel_loads: int = 4, tracking_path: str | None = None) -> DataFrame:
    """Run each of ``loads``: configured copies of ERP tables into the warehouse at ``out_base``.

    Windows are merged into the keyed table ``<out_base>/<target>``.  A full
    refresh writes a new copy to ``<out_base>/<target>/<version>``; ``previous``
    maps its source name to the copy that stays if the source is empty.  The
    result is the audit rows of all loads, which are also appended to the table
    at ``tracking_path`` if that is given.

    The loads touch disjoint tables, so up to ``parallel_loads`` of them are
    submitted at once from driver threads; the scheduler interleaves their
    jobs, and many small tables no longer leave the cluster idle between
    jobs.  A failed load fails the call.
    """
    def run(load: ErpLoad) -> DataFrame:
        source = read_table(spark, source_base, load.source)
        path = f"{out_base.rstrip('/')}/{load.target}"
        if load.kind == "window":
            return run_window_load(spark, source, as_of, load, path)
        return run_full_refresh(spark, previous[load.source], source, load, f"{path}/{version}")[1]

    with ThreadPoolExecutor(max_workers=max(1, parallel_loads)) as pool:
        audits = list(pool.map(run, loads))
    out = audits[0]
    for a in audits[1:]:
        out = out.unionByName(a)
    if tracking_path:
        append(out, tracking_path)
    return out


# ---------------------------------------------------------------- sales lines

def submitted_lines(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Invoice lines of submitted headers, outside the excluded warehouse.

    Inner join on ``parent = name`` (orphan lines drop).  Adds the header's
    ``posting_date``.
    """
    hdr = headers.filter(F.col("docstatus") == 1).select(F.col("name").alias("parent"), "posting_date")
    keep = F.col("warehouse").isNull() | (F.col("warehouse") != EXCLUDED_WAREHOUSE)
    return lines.filter(keep).join(hdr, "parent")


def months_sold(lines: DataFrame, as_of: dt.date, stepped: bool = False) -> DataFrame:
    """Quantity per item for each of the 12 months before ``as_of``.

    ``lines`` are qualifying lines with ``posting_date``.  Calendar months by
    default; ``stepped`` uses 30-day steps back from ``as_of``.
    """
    bins = stepped30_month_bins(as_of) if stepped else calendar_month_bins(as_of)
    return pivot_sum(lines, ["item_code"], F.col("qty"), date_buckets("posting_date", bins, "_Sold"),
                     "decimal(18,6)")


def months_received(receipt_lines: DataFrame, as_of: dt.date) -> DataFrame:
    """Received quantity per item for each calendar month before ``as_of``.

    ``receipt_lines`` carry ``item_code``, ``received_qty`` and the receipt
    ``posting_date`` (already limited to completed, submitted receipts).
    """
    bins = calendar_month_bins(as_of)
    return pivot_sum(receipt_lines, ["item_code"], F.col("received_qty"),
                     date_buckets("posting_date", bins, "_Receive"), "decimal(18,6)")


def completed_receipt_lines(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Lines of submitted receipts with status Completed, outside the excluded warehouse."""
    hdr = headers.filter((F.col("docstatus") == 1) & (F.col("status") == "Completed")).select(
        F.col("name").alias("parent"), "posting_date"
    )
    keep = F.col("warehouse").isNull() | (F.col("warehouse") != EXCLUDED_WAREHOUSE)
    return lines.filter(keep).join(hdr, "parent")


def last_sale_dates(lines: DataFrame) -> DataFrame:
    """Greatest posting date per item over qualifying lines."""
    return lines.groupBy("item_code").agg(F.max("posting_date").alias("last_sales_date")).withColumn(
        "receive_sale_class", F.lit("have sale")
    )


def run_months_sold_pivot(spark: SparkSession, base: str, as_of: dt.date = dt.date(2024, 7, 1)) -> DataFrame:
    lines = submitted_lines(read_table(spark, base, "sales_invoice_item"), read_table(spark, base, "sales_invoice"))
    return publish_view(months_sold(lines, as_of), "last_12_month_sales_view")


def run_months_sold_stepped30(spark: SparkSession, base: str, as_of: dt.date = dt.date(2024, 3, 31)) -> DataFrame:
    lines = submitted_lines(read_table(spark, base, "sales_invoice_item"), read_table(spark, base, "sales_invoice"))
    return months_sold(lines, as_of, stepped=True)


def run_item_last_sale_date(spark: SparkSession, base: str) -> DataFrame:
    lines = submitted_lines(read_table(spark, base, "sales_invoice_item"), read_table(spark, base, "sales_invoice"))
    return last_sale_dates(lines)


# ---------------------------------------------------------------- prices

def _priority_pick(prices: DataFrame, flag: str, as_of: dt.date, rate_name: str) -> DataFrame:
    rows = prices.filter(F.col(flag) == 1).withColumn(
        "__priority", validity_priority(F.col("valid_from"), F.col("valid_upto"), F.lit(as_of))
    )
    best = keep_first(rows, ["item_code"], [F.col("__priority").asc(), F.col("modified").desc_nulls_last(),
                                            F.col("name").desc_nulls_last()])
    return best.select("item_code", F.col("price_list_rate").alias(rate_name), "price_list", "name")


def selling_rates(prices: DataFrame, as_of: dt.date) -> DataFrame:
    """Per item, the selling price row whose validity best covers ``as_of``."""
    return _priority_pick(prices, "selling", as_of, "selling_rate")


def item_costs(prices: DataFrame, as_of: dt.date) -> DataFrame:
    """Per item, the buying price row whose validity best covers ``as_of``."""
    return _priority_pick(prices, "buying", as_of, "item_cost")


def standard_selling_rates(prices: DataFrame, price_list: str = STANDARD_PRICE_LIST) -> DataFrame:
    """Per item, the retail-list selling row with the latest start (undated first)."""
    rows = prices.filter((F.col("selling") == 1) & (F.col("price_list") == price_list))
    best = keep_first(rows, ["item_code"], [F.col("valid_from").desc_nulls_first(),
                                            F.col("modified").desc_nulls_last(), F.col("name").desc_nulls_last()])
    return best.select("item_code", F.col("price_list_rate").alias("standard_selling_rate"), "valid_from")


AS_OF_PRICES = dt.date(2024, 3, 15)


def run_selling_rate_priority(spark: SparkSession, base: str) -> DataFrame:
    return selling_rates(read_table(spark, base, "item_price"), AS_OF_PRICES)


def run_item_cost_priority(spark: SparkSession, base: str) -> DataFrame:
    return item_costs(read_table(spark, base, "item_price"), AS_OF_PRICES)


def run_standard_selling_rate(spark: SparkSession, base: str) -> DataFrame:
    return standard_selling_rates(read_table(spark, base, "item_price"))


def priced_lines(lines: DataFrame, headers: DataFrame, prices: DataFrame) -> DataFrame:
    """Lines of submitted invoices beside the selling price valid on the day they were posted.

    The price is chosen as in :func:`selling_rates`, for the posting date of each
    line; lines of an item without selling price have none.  Headers grow with
    the sales, so they are merged with the lines, not broadcast.
    """
    posted = headers.filter(F.col("docstatus") == 1).select(F.col("name").alias("parent"), "posting_date")
    sold = lines.select("name", "parent", "item_code", "rate").join(posted.hint("merge"), "parent").select("name", "parent", "item_code", "posting_date", "rate")
    taken = {"price_list_rate": "selling_rate", "name": "price_name"}
    out = valid_on_each_day(prices.filter(F.col("selling") == 1), sold, "item_code", "posting_date", ["modified", "name"], taken)
    return out.withColumn("rate_difference", F.col("rate") - F.col("selling_rate"))


def run_sales_price_check(spark: SparkSession, base: str) -> DataFrame:
    return priced_lines(*[read_table(spark, base, name) for name in ("sales_invoice_item", "sales_invoice", "item_price")])


# ---------------------------------------------------------------- invoices

def customer_monthly_sales(invoices: DataFrame) -> DataFrame:
    """Submitted invoices per customer and posting month; returns net out."""
    sub = invoices.filter(F.col("docstatus") == 1)
    return sub.groupBy(
        "customer", F.year("posting_date").alias("posting_year"), F.month("posting_date").alias("posting_month")
    ).agg(
        F.count(F.lit(1)).alias("invoice_count"),
        F.count_if(F.col("is_return") == 1).alias("return_count"),
        F.sum("total_qty").cast("decimal(28,6)").alias("total_qty"),
        F.sum("grand_total").cast("decimal(28,6)").alias("grand_total"),
    )


def run_invoice_customer_monthly_sales(spark: SparkSession, base: str) -> DataFrame:
    return customer_monthly_sales(read_table(spark, base, "sales_invoice"))


#: Key ranges that a page is looked for in at a time.
PAGE_RANGES = 200


def page(df: DataFrame, order_col: str, size: int, number: int) -> DataFrame:
    """Rows ``number*size+1 .. number*size+size`` in ascending ``order_col``.

    ``order_col`` must be unique and not null, so the order is total and
    consecutive pages partition the table.  Keys are counted between about
    ``PAGE_RANGES`` of them, and only the ranges that the page touches are
    looked at again, until few rows are left to sort.  That makes a late page
    as cheap as an early one.
    """
    key, skip, rows = F.col(order_col), number * size, df
    left = df.count()
    while left > max(4 * size, PAGE_RANGES):
        every = max(1, left // PAGE_RANGES)
        drawn = rows.filter(F.pmod(F.xxhash64(key, F.lit(left)), F.lit(every)) == 0).select(order_col)
        bounds = sorted(r[0] for r in drawn.collect())
        counts = dict(rows.groupBy(key_bucket(key, bounds, 0, len(bounds)).alias("range")).count().collect())
        ends = list(accumulate(counts.get(i, 0) for i in range(len(bounds) + 1)))
        first, last = bisect_right(ends, skip), min(bisect_left(ends, skip + size), len(bounds))
        if first > last:
            return df.limit(0)
        before = ends[first - 1] if first else 0
        if ends[last] - before == left:
            break
        rows = rows.filter(key > bounds[first - 1]) if first else rows
        rows = rows.filter(key <= bounds[last]) if last < len(bounds) else rows
        left, skip = ends[last] - before, skip - before
    return rows.orderBy(key.asc()).offset(skip).limit(size)


def run_sales_invoice_page(spark: SparkSession, base: str, size: int = 10000, number: int = 1) -> DataFrame:
    return page(read_table(spark, base, "sales_invoice"), "name", size, number)


# ---------------------------------------------------------------- reference SQL

_LINES_SQL = f"""
SELECT l.*, h.posting_date FROM sales_invoice_item l JOIN sales_invoice h ON l.parent = h.name
WHERE h.docstatus = 1 AND (l.warehouse IS NULL OR l.warehouse <> '{EXCLUDED_WAREHOUSE}')
"""


def _pivot_sql(bins, suffix: str, value: str, lines_sql: str) -> str:
    names = unique_names([f"{label}{suffix}" for label, _, _ in bins])
    cols = ", ".join(
        f"CAST(SUM(CASE WHEN posting_date >= DATE '{lo}' AND posting_date < DATE '{hi}' THEN {value} ELSE 0 END)"
        f" AS DECIMAL(18,6)) AS {name}"
        for name, (_, lo, hi) in zip(names, bins)
    )
    return f"SELECT item_code, {cols} FROM ({lines_sql}) GROUP BY item_code"


MONTHS_SOLD_PIVOT_SQL = _pivot_sql(calendar_month_bins(dt.date(2024, 7, 1)), "_Sold", "qty", _LINES_SQL)
MONTHS_SOLD_STEPPED30_SQL = _pivot_sql(stepped30_month_bins(dt.date(2024, 3, 31)), "_Sold", "qty", _LINES_SQL)

ITEM_LAST_SALE_DATE_SQL = f"""
SELECT item_code, MAX(posting_date) AS last_sales_date, 'have sale' AS receive_sale_class
FROM ({_LINES_SQL}) GROUP BY item_code
"""


def _priority_sql(flag: str, rate: str) -> str:
    d = f"DATE '{AS_OF_PRICES}'"
    return f"""
SELECT item_code, price_list_rate AS {rate}, price_list, name FROM (
  SELECT *, row_number() OVER (PARTITION BY item_code ORDER BY
    CASE WHEN valid_from IS NOT NULL AND valid_upto IS NOT NULL AND valid_from <= {d} AND valid_upto >= {d} THEN 1
         WHEN valid_from <= {d} OR valid_upto >= {d} THEN 2
         WHEN valid_from IS NULL AND valid_upto IS NULL THEN 3 ELSE 4 END,
    modified DESC NULLS LAST, name DESC NULLS LAST) AS rn
  FROM item_price WHERE {flag} = 1) WHERE rn = 1
"""


SELLING_RATE_PRIORITY_SQL = _priority_sql("selling", "selling_rate")
ITEM_COST_PRIORITY_SQL = _priority_sql("buying", "item_cost")

STANDARD_SELLING_RATE_SQL = f"""
SELECT item_code, price_list_rate AS standard_selling_rate, valid_from FROM (
  SELECT *, row_number() OVER (PARTITION BY item_code
    ORDER BY valid_from DESC NULLS FIRST, modified DESC NULLS LAST, name DESC NULLS LAST) AS rn
  FROM item_price WHERE selling = 1 AND price_list = '{STANDARD_PRICE_LIST}') WHERE rn = 1
"""

SALES_PRICE_CHECK_SQL = """
WITH l AS (SELECT i.name, i.parent, i.item_code, h.posting_date, i.rate
           FROM sales_invoice_item i JOIN sales_invoice h ON i.parent = h.name WHERE h.docstatus = 1),
d AS (SELECT DISTINCT item_code, posting_date AS d FROM l),
p AS (SELECT d.item_code, d.d, price_list_rate, name, row_number() OVER (PARTITION BY d.item_code, d.d ORDER BY
        CASE WHEN valid_from <= d.d AND valid_upto >= d.d THEN 1 WHEN valid_from <= d.d OR valid_upto >= d.d THEN 2
             WHEN valid_from IS NULL AND valid_upto IS NULL THEN 3 ELSE 4 END,
        modified DESC NULLS LAST, name DESC NULLS LAST) AS rn
      FROM d JOIN item_price ON d.item_code = item_price.item_code AND selling = 1)
SELECT l.name, parent, l.item_code, posting_date, rate, price_list_rate AS selling_rate, p.name AS price_name, rate - price_list_rate AS rate_difference
FROM l LEFT JOIN p ON l.item_code = p.item_code AND l.posting_date = p.d AND rn = 1
"""

INVOICE_CUSTOMER_MONTHLY_SALES_SQL = """
SELECT customer, CAST(year(posting_date) AS INTEGER) AS posting_year,
       CAST(month(posting_date) AS INTEGER) AS posting_month, COUNT(*) AS invoice_count,
       COUNT(*) FILTER (WHERE is_return = 1) AS return_count,
       CAST(SUM(total_qty) AS DECIMAL(28,6)) AS total_qty, CAST(SUM(grand_total) AS DECIMAL(28,6)) AS grand_total
FROM sales_invoice WHERE docstatus = 1 GROUP BY 1, 2, 3
"""

SALES_INVOICE_PAGE_SQL = "SELECT * FROM sales_invoice ORDER BY name LIMIT 10000 OFFSET 10000"
