"""Every job with reference SQL, rerun on the tables with nulls, repeats and repeated keys."""

import os

import pytest

from tests import test_banking, test_cdc, test_erp, test_sales, test_warehouse
from tests.oracle import assert_matches_sql

CASES = [*test_banking.CASES, *test_cdc.CASES, *test_erp.CASES, *test_sales.CASES, *test_warehouse.CASES]


@pytest.fixture(scope="module")
def odd(data_root):
    path = os.path.join(data_root, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd-row tables next to the sized tables")
    return path


@pytest.mark.parametrize("fn,sql", CASES, ids=[f"{c[0].__module__.split('.')[-1]}.{c[0].__name__}" for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd, fn, sql):
    assert_matches_sql(fn(spark, odd), odd, sql)
