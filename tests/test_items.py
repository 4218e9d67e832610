import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerworks.plans import items

ITEMS = "name string, item_code string, item_name string, creation timestamp_ntz, default_supplier string"
DAY = dt.date(2024, 2, 1)


def tables(spark):
    """Three items: A was sold, B only received, C neither; C has no supplier."""
    rows = [(f"n{c}", c, c.lower(), dt.datetime(2024, 1, 2, 3), None) for c in "ABC"]
    master = spark.createDataFrame(rows, ITEMS)
    master = master.select("*", *[F.lit(None).cast("string").alias(c) for c in items.ITEM_COLUMNS if c not in master.columns])
    suppliers = spark.createDataFrame([("nA", "S1", "p1"), ("nA", "S2", None), ("nB", "S1", "p2")], "parent string, supplier string, supplier_part_no string")
    fact = lambda code, name, kind, value: spark.createDataFrame([(code, value)], f"item_code string, {name} {kind}")
    facts = [fact("B", "last_receive_date", "date", DAY), fact("A", "last_sales_date", "date", DAY)]
    facts += [fact("A", name, "decimal(18,6)", Decimal(7)) for name in ("item_cost", "selling_rate", "standard_selling_rate", "wholesale_rate")]
    return master, suppliers, facts


def test_items_never_sold_are_in_both_reports(spark):
    master, suppliers, facts = tables(spark)
    details = items.item_details_report(master, suppliers, facts).collect()
    assert sorted((r.item_code, r.supplier or "", r.receive_sale_class or "") for r in details) == [
        ("A", "S1", "have sale"), ("A", "S2", "have sale"), ("B", "S1", ""), ("C", "", "No Receive, No Sale")]
    bins = spark.createDataFrame([("B", "W1", Decimal(3)), ("B", "W1", None), ("B", "W2", None), ("C", None, Decimal(5)), ("X", "W1", Decimal(1))],
                                 "item_code string, warehouse string, actual_qty decimal(18,6)")
    sold = spark.createDataFrame([("X", 4)], "item_code string, Jan_2024_Sold int")
    rows = {r.item_code: r for r in items.dead_stock_report(bins, master, suppliers, facts, sold).collect()}
    assert {c: r.stock for c, r in rows.items()} == {"B": {"W1": 3, "W2": 0}, "C": {}, "X": {"W1": 1}}
    assert (rows["B"].supplier, rows["B"].last_receive_date, rows["B"].Jan_2024_Sold) == ("S1", DAY, None)
    assert (rows["C"].item_name, rows["X"].item_name, rows["X"].Jan_2024_Sold) == (None, None, 4)


def test_stock_map_holds_any_number_of_warehouses(spark):
    bins = spark.range(12_000).selectExpr("'A' AS item_code", "concat('W', id) AS warehouse", "cast(id as decimal(18,6)) AS actual_qty")
    row = items.stock_maps(bins).first()
    assert len(row.stock) == 12_000 and row.stock["W11999"] == 11_999


def test_the_newest_receipts_remain(spark):
    bins = spark.createDataFrame([("A", "W", 12), ("A", None, 1), ("B", "W", -4), ("C", "W", 2)], "item_code string, warehouse string, actual_qty int")
    day = lambda n: dt.date(2024, 1, n)
    receipts = spark.createDataFrame(
        [("A", "W", "r1", day(1), 9, 1), ("A", "W", "r2", day(2), 5, 1), ("A", "W", "r3", day(2), 4, 1), ("A", None, "r4", day(3), 9, 1), ("C", "W", "r5", day(3), 1, 1)],
        "item_code string, warehouse string, name string, posting_date date, qty int, rate int")
    rows = items.stock_age(bins, receipts, day(11)).collect()
    assert sorted((r.item_code, r.warehouse or "", r.name or "", r.remaining_qty, r.age_days) for r in rows) == [
        ("A", "", "r4", 1, 8), ("A", "W", "r1", 3, 10), ("A", "W", "r2", 5, 9), ("A", "W", "r3", 4, 9), ("C", "W", "", 1, None), ("C", "W", "r5", 1, 8)]
