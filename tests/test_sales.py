import pytest
from pyspark.sql import functions as F

from ledgerworks.plans import sales as s
from tests.oracle import assert_matches_sql, rows_of, sql_rows

CASES = [
    (s.run_stage_sales_transactions, s.STAGE_SALES_TRANSACTIONS_SQL),
    (s.run_stage_marketing_events, s.STAGE_MARKETING_EVENTS_SQL),
    (s.run_stage_product_catalog, s.STAGE_PRODUCT_CATALOG_SQL),
    (s.run_sales_transactions_mart, s.SALES_TRANSACTIONS_MART_SQL),
    (s.run_monthly_sales_report, s.MONTHLY_SALES_REPORT_SQL),
    (s.run_monthly_event_report, s.MONTHLY_EVENT_REPORT_SQL),
    (s.run_kpi_report, s.KPI_REPORT_SQL),
    (s.run_last_touch_revenue, s.LAST_TOUCH_REVENUE_SQL),
    (s.run_buyer_cohort_retention, s.BUYER_COHORT_RETENTION_SQL),
    (s.run_sales_source_quality, s.SALES_SOURCE_QUALITY_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, small, fn, sql):
    assert_matches_sql(fn(spark, small), small, sql)


def test_upsert_law_equals_latest_over_all(spark, small):
    rows = s.run_sales_transactions_mart(spark, small)
    cut = F.lit("2024-01-01").cast("timestamp_ntz")
    target = s.latest_sales(rows.filter(F.col("updated_at") < cut))
    merged = s.upsert_sales(target, rows)
    assert rows_of(merged) == rows_of(s.latest_sales(rows))


def test_append_keeps_versions(spark, small, tmp_path):
    rows = s.run_sales_transactions_mart(spark, small)
    out = s.append_sales(rows, str(tmp_path / "mart"))
    assert out.count() == rows.count()


def test_appends_write_only_what_is_new(spark, tmp_path):
    path = str(tmp_path / "events")
    rows = spark.createDataFrame([(1, 10), (2, 20), (1, 30)], "event_id int, updated_at int")
    s.append_events(rows.where("updated_at <= 20"), path)
    files = set((tmp_path / "events").glob("*.parquet"))
    assert rows_of(s.append_events(rows, path)) == rows_of(rows)
    added = [str(f) for f in (tmp_path / "events").glob("*.parquet") if f not in files]
    assert [tuple(r) for r in spark.read.parquet(*added).collect()] == [(1, 30)]
    assert s.append_events(rows, path).count() == 3


def test_only_unknown_products_are_inserted(spark, tmp_path):
    path = str(tmp_path / "catalog")
    schema = "product_id int, product_name string"
    s.insert_new_products(spark.createDataFrame([(1, "old")], schema), path)
    out = s.insert_new_products(spark.createDataFrame([(1, "new"), (2, "two"), (None, "none")], schema), path)
    assert sorted(tuple(r) for r in out.collect()) == [(1, "old"), (2, "two")]


def test_kpis_of_hand_made_sales(spark):
    sales = spark.createDataFrame(
        [(2024, 1, 7, 10.0, 4.0, 6.0), (2024, 1, 7, 5.0, 1.0, 4.0), (2024, 1, 8, 1.0, 0.0, 1.0), (2024, 2, 7, 0.0, 3.0, -3.0)],
        "transaction_year int, transaction_month int, user_id int, total_revenue double, total_cost double, total_profit double")
    events = spark.createDataFrame(
        [(2024, 1, 7, 3, 2.5), (2024, 1, 9, 100, 100.0)],
        "event_year int, event_month int, user_id int, total_marketing_events long, total_marketing_cost double")
    row, = s.kpi_report(sales, events).collect()  # February has no revenue; user 9 bought nothing
    assert [float(v) for v in row] == [2024, 1, 2, 16, 5, 11, 3, 2.5, 3.2]


def test_approx_buyers_within_tolerance(spark, data_root):
    base = f"{data_root}/sf0.01"
    got = {(r.transaction_year, r.transaction_month): r.approx_buyers for r in s.run_monthly_buyers_approx(spark, base).collect()}
    _, exact = sql_rows(base, """SELECT year(transaction_timestamp), month(transaction_timestamp),
                                        COUNT(DISTINCT user_id) FROM sales_transactions GROUP BY 1, 2""")
    exact = {(int(y), int(m)): int(n) for (y, m, n) in exact}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.05 * n and got[k] >= 1


def test_approx_quantiles_rank_error(spark, data_root):
    base = f"{data_root}/sf0.01"
    staged = s.run_stage_sales_transactions(spark, base).filter(F.col("revenue").isNotNull())
    got = s.run_monthly_revenue_quantiles_approx(spark, base).collect()
    by_month = {}
    for r in staged.select(F.year("transaction_time").alias("y"), F.month("transaction_time").alias("m"),
                           "revenue").collect():
        by_month.setdefault((r.y, r.m), []).append(r.revenue)
    assert {(r.transaction_year, r.transaction_month) for r in got} == set(by_month)
    for r in got:
        vals = sorted(by_month[(r.transaction_year, r.transaction_month)])
        n = len(vals)
        assert r.n == n
        for q, v in ((0.5, r.revenue_p50), (0.9, r.revenue_p90)):
            assert v in vals
            lo = sum(1 for x in vals if x < v)
            hi = sum(1 for x in vals if x <= v)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n
