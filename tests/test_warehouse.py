import datetime as dt

import pytest

from ledgerworks.plans import banking, checks, sales, warehouse as w
from tests.oracle import assert_matches_sql

CASES = [
    (w.run_dim_customer, w.DIM_CUSTOMER_SQL),
    (w.run_dim_product, w.DIM_PRODUCT_SQL),
    (w.run_sales_fact, w.SALES_FACT_SQL),
    (checks.relationship_checks, checks.DQ_RELATIONSHIPS_SQL),
    (checks.source_freshness, checks.DQ_SOURCE_FRESHNESS_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, small, fn, sql):
    assert_matches_sql(fn(spark, small), small, sql)


BUILDS = [
    (w.build_dim_customer, w.DIM_CUSTOMER_SQL),
    (w.build_dim_product, w.DIM_PRODUCT_SQL),
    (w.build_sales_fact, w.SALES_FACT_SQL),
    (banking.build_silver_ledger, banking.SILVER_LEDGER_SQL),
    (banking.build_ledger_exceptions, banking.LEDGER_BALANCE_CHECK_SQL),
    (banking.build_atm_withdrawal_mart, banking.ATM_WITHDRAWAL_MART_SQL),
    (banking.build_atm_daily_cash_demand, banking.ATM_DAILY_CASH_DEMAND_SQL),
    (sales.build_sales_transactions_mart, sales.SALES_TRANSACTIONS_MART_SQL),
]


@pytest.mark.parametrize("build,sql", BUILDS, ids=[c[0].__name__ for c in BUILDS])
def test_tables_are_stored_at_their_path(spark, small, tmp_path, build, sql):
    path = str(tmp_path / "table")
    columns = build(spark, small, path).columns
    assert_matches_sql(spark.read.parquet(path).select(*columns), small, sql)
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        build(spark, small, path)


def test_mart_checks_lie_beside_the_mart(spark, small, tmp_path):
    banking.build_atm_withdrawal_mart(spark, small, str(tmp_path / "mart"))
    assert spark.read.parquet(str(tmp_path / "mart-checks")).filter("`check` = 'verdict'").count() == 1


def test_freshness_grades(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 7, 1, 0, 0),)], "t timestamp_ntz")

    def grade(now):
        return checks.freshness(df, "x", "t", now).first().status

    assert grade(dt.datetime(2024, 7, 1, 12)) == "pass"
    assert grade(dt.datetime(2024, 7, 1, 23)) == "warn"
    assert grade(dt.datetime(2024, 7, 2, 1)) == "error"
    assert checks.freshness(df.limit(0), "x", "t", dt.datetime(2024, 7, 1)).first().status == "error"
