"""Jobs without reference SQL, checked against plain-Python computations."""

from collections import defaultdict
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ledgerworks.operators.incremental import insert_only_new, upsert
from ledgerworks.plans import banking as b
from ledgerworks.streaming import ledger_stream as ls


def test_gl_rollup_against_python(spark, small):
    silver = b.run_silver_ledger(spark, small, ["gl_account_code", "entry_type", "amount"]).collect()
    parents = {r.gl_code: r.parent_gl_code for r in spark.read.parquet(f"{small}/ref_gl_accounts.parquet").collect()}
    expected = defaultdict(lambda: [0, Decimal(0), Decimal(0)])
    for r in silver:
        above = r.gl_account_code
        while above is not None:
            expected[above][0] += 1
            if r.amount is not None and r.entry_type in ("DR", "CR"):
                expected[above][1 if r.entry_type == "DR" else 2] += r.amount
            above = parents.get(above)
    got = {r.gl_code: [r.entry_count, r.debit_total, r.credit_total]
           for r in b.run_gl_hierarchy_rollup(spark, small).collect()}
    assert got == expected and "200500" in got


def test_console_monitor_totals_match_stream(spark, small):
    summaries = ls.run_atm_stream_console_monitor(spark, small).collect()
    stream = ls.run_atm_withdrawal_stream(spark, small).collect()
    assert sum(r.rows for r in summaries) == len(stream)
    total = sum(r.withdrawal_total or 0 for r in summaries)
    assert abs(total - sum(r.withdrawal_amount or 0 for r in stream)) < 1e-6


keys = st.one_of(st.none(), st.integers(0, 6))
rows = st.lists(st.tuples(keys, st.integers(0, 3)), max_size=12)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(target=rows, batch=rows)
def test_upsert_matches_model(spark, target, batch):
    batch = list({k: (k, v) for k, v in batch if k is not None}.values())  # one row per key
    t = spark.createDataFrame(target, "k int, v int")
    bdf = spark.createDataFrame(batch, "k int, v int")
    batch_keys = {k for k, _ in batch}
    model = [r for r in target if r[0] is None or r[0] not in batch_keys] + batch
    assert sorted(upsert(t, bdf, ["k"]).collect(), key=str) == sorted([tuple(r) for r in model], key=str)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(target=rows, source=rows)
def test_insert_only_new_matches_sql_not_in(spark, target, source):
    t = spark.createDataFrame(target, "k int, v int")
    s = spark.createDataFrame(source, "k int, v int")
    tkeys = [k for k, _ in target]
    if not target:
        new = source
    elif any(k is None for k in tkeys):
        new = []
    else:
        new = [r for r in source if r[0] is not None and r[0] not in tkeys]
    got = sorted((tuple(r) for r in insert_only_new(t, s, "k").collect()), key=str)
    assert got == sorted([tuple(r) for r in target] + [tuple(r) for r in new], key=str)
