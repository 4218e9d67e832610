"""Reports on the item master: item details, dead stock and the age of stock on hand.

The reports start from the item and stock tables, so items that were never
sold or received are in them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerworks.operators.store import materialize

ITEM_COLUMNS = [
    "item_code", "item_name", "item_group", "retailskusuffix", "barcode", "image", "product_name_ci", "country_of_origin",
    "gst_hsn_code", "default_supplier", "item_notes", "item_notes2", "po_notes", "discontinued",
]


def with_facts(items: DataFrame, facts: list[DataFrame]) -> DataFrame:
    """``items`` with the columns that each of ``facts`` has for their ``item_code``."""
    for fact in facts:
        items = items.join(fact, "item_code", "left")
    return items


def last_dates(lines: DataFrame, name: str) -> DataFrame:
    """Greatest posting date per item."""
    return lines.groupBy("item_code").agg(F.max("posting_date").alias(name))


def supplied_items(items: DataFrame, suppliers: DataFrame, how: str = "left") -> DataFrame:
    """Items with each of their suppliers; with ``how`` "left" also those without one."""
    links = suppliers.select(F.col("parent").alias("name"), "supplier", "supplier_part_no")
    return items.join(links, "name", how).select(*ITEM_COLUMNS, F.to_date("creation").alias("created_date"), "supplier", "supplier_part_no")


def item_details_report(items: DataFrame, suppliers: DataFrame, facts: list[DataFrame]) -> DataFrame:
    """Every item and supplier with the item's dates, rates and a receive/sale class.

    ``facts`` hold ``last_receive_date``, ``last_sales_date`` and the rates.  The
    class is 'No Receive, No Sale' when neither date exists, 'have sale' when a
    sale exists, and null when the item was received but never sold.
    """
    sold, received = F.col("last_sales_date").isNotNull(), F.col("last_receive_date").isNotNull()
    kind = F.when(sold, "have sale").when(~received, "No Receive, No Sale")
    return with_facts(supplied_items(items, suppliers), facts).withColumn("receive_sale_class", kind)


def stock_maps(bins: DataFrame) -> DataFrame:
    """Per item, a map from each warehouse to the stock there; empty where only bins without warehouse list it."""
    sums = bins.groupBy("item_code", "warehouse").agg(F.sum(F.coalesce("actual_qty", F.lit(0))).cast("decimal(28,6)").alias("qty"))
    entries = F.collect_list(F.when(F.col("warehouse").isNotNull(), F.struct("warehouse", "qty")))
    return sums.groupBy("item_code").agg(F.map_from_entries(F.array_sort(entries)).alias("stock"))


def dead_stock_report(bins: DataFrame, items: DataFrame, suppliers: DataFrame, facts: list[DataFrame], sold: DataFrame) -> DataFrame:
    """Every stocked item with its stock, details per supplier, and the quantities sold in the months of ``sold``.

    An item without supplier or master row has its stock and months only.
    """
    catalog = with_facts(supplied_items(items, suppliers, "inner"), facts)
    months = [c for c in sold.columns if c != "item_code"]
    return stock_maps(bins).join(catalog, "item_code", "left").join(sold, "item_code", "left").select(
        "item_code", "supplier", "supplier_part_no", "default_supplier", "retailskusuffix", "item_name", "item_cost", "standard_selling_rate",
        "wholesale_rate", "created_date", "last_receive_date", "last_sales_date", "stock", *months,
    )


def stock_age(bins: DataFrame, receipts: DataFrame, as_of) -> DataFrame:
    """The receipts that the stock on hand comes from, the newest first, as first in is first out.

    ``receipts`` hold ``item_code``, ``warehouse``, ``name``, ``posting_date``,
    ``qty`` and ``rate``.  Stock beyond all receipts has a row of its own with
    nothing but its quantity.  Later receipts are added up day by day first, so
    that one pair with most receipts is not sorted in one task.
    """
    pair, zero = ["item_code", "warehouse"], F.lit(0).cast("decimal(28,6)")
    stock = bins.groupBy(*pair).agg(F.sum(F.coalesce("actual_qty", F.lit(0))).cast("decimal(28,6)").alias("stock")).filter("stock > 0")
    stock = materialize(stock, "stock-on-hand")
    received = receipts.select(*pair, "name", "posting_date", F.col("qty").alias("received_qty"), F.col("rate").alias("valuation_rate"))
    days = received.groupBy(*pair, "posting_date").agg(F.sum("received_qty").alias("of_day"))
    newer = Window.partitionBy(*pair).orderBy(F.desc("posting_date")).rowsBetween(Window.unboundedPreceding, -1)
    days = days.withColumn("newer_days", F.coalesce(F.sum("of_day").over(newer), zero))
    same = lambda left, right, columns: [left[c].eqNullSafe(right[c]) for c in columns]

    reached = days.join(stock, same(days, stock, pair)).filter("newer_days < stock").select(days["item_code"], days["warehouse"], "posting_date", "newer_days", "of_day", "stock")
    reached = materialize(reached, "receipt-days")
    in_day = Window.partitionBy(*pair, "posting_date").orderBy(F.desc("name")).rowsBetween(Window.unboundedPreceding, -1)
    rows = received.join(reached, same(received, reached, [*pair, "posting_date"])).select(*[received[c] for c in received.columns], "newer_days", "stock")
    left = F.col("stock") - F.col("newer_days") - F.coalesce(F.sum("received_qty").over(in_day), zero)
    rows = rows.withColumn("left", left).filter("left > 0").select(
        *pair, "name", "posting_date", F.date_diff(F.lit(as_of), "posting_date").alias("age_days"), "received_qty",
        F.least("left", "received_qty").cast("decimal(28,6)").alias("remaining_qty"), "valuation_rate",
    )
    known = reached.groupBy(*pair).agg(F.sum("of_day").alias("received"))
    rest = (F.col("stock") - F.coalesce("received", zero)).cast("decimal(28,6)")
    beyond = stock.join(known, same(stock, known, pair), "left").select(stock["item_code"], stock["warehouse"], rest.alias("remaining_qty")).filter("remaining_qty > 0")
    return rows.unionByName(beyond, allowMissingColumns=True)
