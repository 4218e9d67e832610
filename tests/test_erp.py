import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerworks.operators.incremental import upsert
from ledgerworks.operators.keyed_table import merge_keyed, read_keyed
from ledgerworks.operators.validity import valid_on_each_day
from ledgerworks.plans import erp
from ledgerworks.sources.tables import read_table
from tests.oracle import assert_matches_sql, rows_of

CASES = [
    (erp.run_months_sold_pivot, erp.MONTHS_SOLD_PIVOT_SQL),
    (erp.run_months_sold_stepped30, erp.MONTHS_SOLD_STEPPED30_SQL),
    (erp.run_selling_rate_priority, erp.SELLING_RATE_PRIORITY_SQL),
    (erp.run_item_cost_priority, erp.ITEM_COST_PRIORITY_SQL),
    (erp.run_standard_selling_rate, erp.STANDARD_SELLING_RATE_SQL),
    (erp.run_item_last_sale_date, erp.ITEM_LAST_SALE_DATE_SQL),
    (erp.run_sales_price_check, erp.SALES_PRICE_CHECK_SQL),
    (erp.run_invoice_customer_monthly_sales, erp.INVOICE_CUSTOMER_MONTHLY_SALES_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, small, fn, sql):
    assert_matches_sql(fn(spark, small), small, sql)


def test_window_load_merges_once(spark, small, tmp_path):
    src, path = read_table(spark, small, "sales_invoice"), str(tmp_path / "t")
    load, as_of = erp.LOADS_BY_SOURCE["sales_invoice"], dt.date(2024, 3, 15)
    before = src.filter(F.col("creation") < F.lit("2024-03-08").cast("timestamp_ntz"))
    merge_keyed(spark, path, before, ["name"])
    counts = []
    for _ in range(2):
        audit = erp.run_window_load(spark, src, as_of, load, path).first()
        counts.append((audit.row_processed, audit.last_day_row_number, audit.status))
        window = erp.rolling_window(src, as_of, 7, "creation", "modified")
        assert rows_of(read_keyed(spark, path).select(*src.columns)) == rows_of(upsert(before, window, ["name"]))
    assert counts[0] == counts[1] and counts[0][0] == window.count()


def test_pages_cover_every_row_once(spark, small):
    inv = read_table(spark, small, "sales_invoice")
    n = inv.count()
    size = max(1, n // 3)
    names = []
    for k in range(n // size + 2):
        names += [r.name for r in erp.page(inv, "name", size, k).collect()]
    assert sorted(names) == sorted(r.name for r in inv.collect())
    assert len(names) == n


def test_late_pages_narrow_the_key_range(spark):
    rows = spark.range(5_000).selectExpr("format_string('N%05d', id * 7919 % 5000) as name", "id")
    for number in (0, 1, 250, 499, 500):
        names = [r.name for r in erp.page(rows, "name", 10, number).collect()]
        assert names == [f"N{i:05d}" for i in range(number * 10, min(number * 10 + 10, 5_000))]


def test_full_refresh_switches_the_table(spark, tmp_path):
    load = erp.LOADS_BY_SOURCE["item_price"]
    old, new = spark.range(3), spark.range(5)
    for n, source in enumerate((old, new, new.limit(0))):
        erp.run_full_refresh(spark, old, source, load, str(tmp_path / f"it's v{n}"), table_name="refreshed_prices")
        assert spark.table("refreshed_prices").count() == (3, 5, 5)[n]
    spark.sql("DROP TABLE refreshed_prices")


def test_full_refresh_keeps_target_on_empty_source(spark, small, tmp_path):
    prices = read_table(spark, small, "item_price")
    target = prices.filter("selling = 1")
    load = erp.LOADS_BY_SOURCE["item_price"]
    kept, audit = erp.run_full_refresh(spark, target, prices.limit(0), load, str(tmp_path / "a"))
    assert rows_of(kept) == rows_of(target) and audit.first().status == "failure"
    new, audit = erp.run_full_refresh(spark, target, prices, load, str(tmp_path / "b"))
    assert rows_of(new) == rows_of(prices) and audit.first().row_processed == prices.count()


def test_price_of_each_day_changes_inside_a_month(spark):
    day = dt.date
    prices = [("p1", "A", 1, 10, day(2024, 1, 5), day(2024, 1, 20)), ("p2", "A", 1, 20, day(2024, 1, 18), None), ("p3", "A", 1, 30, None, None)]
    prices = spark.createDataFrame(prices, "name string, item_code string, modified int, rate int, valid_from date, valid_upto date")
    days = [day(2024, 1, 1), day(2024, 1, 5), day(2024, 1, 20), day(2024, 1, 21), day(2024, 3, 9)]
    sales = spark.createDataFrame([*[("A", d) for d in days], ("B", days[0])], "item_code string, d date")
    out = valid_on_each_day(prices, sales, "item_code", "d", ["modified", "name"], {"rate": "price", "name": "price_name"}).collect()
    # On the first day p1 is still to come, so its end alone admits it.
    assert {(r.item_code, r.d): r.price for r in out} == {("A", days[0]): 10, ("A", days[1]): 10, ("A", days[2]): 10, ("A", days[3]): 20, ("A", days[4]): 20, ("B", days[0]): None}


def test_prices_of_many_days_are_not_broadcast(spark):
    ids = spark.range(20)
    prices = ids.selectExpr("concat('p', id) as name", "concat('i', id) as item_code", "1 as selling", "id as price_list_rate", "id as modified",
                            "date'2024-01-10' as valid_from", "date'2024-02-20' as valid_upto")
    headers = ids.selectExpr("concat('s', id) as name", "1 as docstatus", "date_add(date'2024-01-01', int(id * 5)) as posting_date")
    lines = ids.selectExpr("concat('l', id) as name", "concat('s', id) as parent", "concat('i', id) as item_code", "id + 1 as rate")
    out = erp.priced_lines(lines, headers, prices)
    assert {(r.name, r.price_name, r.rate_difference) for r in out.collect()} == {(f"l{i}", f"p{i}", 1) for i in range(20)}
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_replicate_runs_the_given_loads(spark, small, tmp_path):
    loads = [erp.LOADS_BY_SOURCE[name] for name in ("sales_invoice", "sales_invoice_item", "item_price", "bin")]
    bins, inv = (read_table(spark, small, name) for name in ("bin", "sales_invoice"))

    def run(parallel, folder):
        audit = erp.replicate(spark, small, {"bin": bins.limit(0)}, str(tmp_path / folder), dt.date(2024, 3, 15), loads,
                              parallel_loads=parallel, tracking_path=str(tmp_path / f"{folder}-tracking")).collect()
        assert rows_of(spark.read.parquet(str(tmp_path / f"{folder}-tracking"))) == rows_of(spark.createDataFrame(audit))
        return [(r.table_name, r.row_processed, r.last_day_row_number, r.status) for r in audit]

    audit = run(1, "serial")
    assert audit == run(3, "concurrent")
    assert [a[0] for a in audit] == ["sales_invoice_table", "sales_invoice_item_table", "item_price_table", "bin_table"]
    assert all(status == ("success" if rows > 0 else "failure") for _, rows, _, status in audit)
    assert read_keyed(spark, str(tmp_path / "serial" / "sales_invoice_table")).count() == \
        erp.rolling_window(inv, dt.date(2024, 3, 15), 7, "creation", "modified").select("name").distinct().count()
    assert spark.read.parquet(str(tmp_path / "serial" / "bin_table" / "v1")).count() == bins.count()
