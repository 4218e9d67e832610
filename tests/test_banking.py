import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerworks.plans import banking as b
from ledgerworks.plans.cdc import run_account_master, run_accounts_cdc_apply
from tests.oracle import assert_matches_sql, rows_of

CASES = [
    (b.run_stage_financial_ledger, b.STAGE_FINANCIAL_LEDGER_SQL),
    (b.run_silver_ledger, b.SILVER_LEDGER_SQL),
    (b.run_atm_withdrawal_mart, b.ATM_WITHDRAWAL_MART_SQL),
    (b.run_atm_withdrawal_mart_draft, b.ATM_WITHDRAWAL_MART_DRAFT_SQL),
    (b.run_stage_atms, b.STAGE_ATMS_SQL),
    (b.run_stage_branches, b.STAGE_BRANCHES_SQL),
    (b.run_stage_ref_channels, b.STAGE_REF_CHANNELS_SQL),
    (b.run_stage_ref_transaction_types, b.STAGE_REF_TRANSACTION_TYPES_SQL),
    (b.run_ledger_quality_suite, b.LEDGER_QUALITY_SUITE_SQL),
    (b.run_atm_mart_quality_gate, b.ATM_MART_QUALITY_GATE_SQL),
    (b.run_ledger_balance_check, b.LEDGER_BALANCE_CHECK_SQL),
    (b.run_account_monthly_turnover, b.ACCOUNT_MONTHLY_TURNOVER_SQL),
    (b.run_atm_daily_cash_demand, b.ATM_DAILY_CASH_DEMAND_SQL),
    (b.run_account_statement, b.ACCOUNT_STATEMENT_SQL),
    (b.run_gl_trial_balance, b.GL_TRIAL_BALANCE_SQL),
    (b.run_atm_unmatched_withdrawals, b.ATM_UNMATCHED_WITHDRAWALS_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, small, fn, sql):
    assert_matches_sql(fn(spark, small), small, sql)


def test_silver_is_idempotent(spark, small):
    silver = b.run_silver_ledger(spark, small)
    assert rows_of(b.silver_ledger(silver)) == rows_of(silver)


def test_incremental_silver_on_empty_target_is_full_dedup(spark, small, tmp_path):
    staged = b.run_stage_financial_ledger(spark, small)
    full = b.silver_ledger(staged)
    assert rows_of(b.merge_silver(staged, str(tmp_path / "silver")).select(*full.columns)) == rows_of(full)


def _ledger_row(spark, entry, txn, etype, ttype, system, account, amount, ts, channel="100"):
    base = {c: None for c in b.SILVER_COLUMNS}
    base.update(ledger_entry_id=entry, transaction_id=txn, entry_type=etype, transaction_type_code=ttype,
                processing_system_code=system, account_id=account, amount=Decimal(amount),
                transaction_timestamp=ts, channel_code=channel, last_updated_date=ts, processing_timestamp=ts)
    return base


def test_mart_combinations_and_exact_codes(spark):
    # Made-up ledger legs: two credits for T1, a lower-case debit type for T2.
    t = dt.datetime(2024, 1, 1, 10)
    legs = [
        _ledger_row(spark, "E1", "T1", "DR", "001", "200", 1, "50.00", t),
        _ledger_row(spark, "E2", "T1", "CR", "001", "201", 900, "50.00", t),
        _ledger_row(spark, "E3", "T1", "CR", "001", "201", 901, "50.00", t),
        _ledger_row(spark, "E4", "T1", "CR", "021", "206", 800, "2.50", t),
        _ledger_row(spark, "E5", "T2", "dr", "001", "200", 2, "20.00", t),
        _ledger_row(spark, "E6", "T3", "DR", "001", "200", 3, "30.00", t),
    ]
    staged = spark.createDataFrame(
        [tuple(r[c] for c in b.SILVER_COLUMNS) for r in legs],
        b.stage_ledger(spark.createDataFrame([], ", ".join(f"{n} {t}" for n, t in b.LEDGER_COLUMNS))).schema,
    )
    dims = {
        "atms": spark.createDataFrame([("ATM1", "Loc", 900, "B1")], "atm_id string, location_name string, "
                                      "cash_gl_account_id bigint, branch_id string"),
        "branches": spark.createDataFrame([("B1", "Main")], "branch_id string, branch_name string"),
        "types": spark.createDataFrame([("001", "Cash Withdrawal")], "type_code string, type_name string"),
        "channels": spark.createDataFrame([("100", "ATM")], "channel_code string, channel_name string"),
    }
    mart = b.atm_withdrawal_mart(b.silver_ledger(staged), dims)
    got = sorted((r.transaction_id, r.atm_account_id, r.atm_id, r.atm_service_fee) for r in mart.collect())
    assert got == [("T1", 900, "ATM1", Decimal("2.50")), ("T1", 901, None, Decimal("2.50")), ("T3", None, None, None)]


def test_incremental_mart_equals_full_mart(spark, small):
    staged = b.run_stage_financial_ledger(spark, small)
    dims = b.load_dims(spark, small)
    cut = dt.datetime(2024, 1, 1)
    early = staged.filter(F.col("last_updated_date") < F.lit(cut).cast("timestamp_ntz"))
    target = b.atm_withdrawal_mart(b.silver_ledger(early), dims)
    refreshed = b.refresh_atm_mart(target, staged, b.changed_transactions(staged, cut), dims)
    assert rows_of(refreshed) == rows_of(b.atm_withdrawal_mart(b.silver_ledger(staged), dims))


def test_gl_rollup_conserves_totals(spark, small):
    silver = b.run_silver_ledger(spark, small)
    roll = b.run_gl_hierarchy_rollup(spark, small)
    roots = roll.filter(F.col("level") == 1).agg(F.sum("entry_count")).first()[0]
    assert roots == silver.filter(F.col("gl_account_code").isNotNull()).count()


def test_gate_fails_run_after_writing(spark, small, tmp_path):
    from ledgerworks.operators.quality import QualityGateFailed

    checks = {(r.check, r.column): r for r in b.run_atm_mart_quality_gate(spark, small).collect()}
    verdict = checks[("verdict", "*")]
    if verdict.passed:
        b.gate_atm_mart(spark, small, str(tmp_path / "m"), str(tmp_path / "r"))
    else:
        with pytest.raises(QualityGateFailed):
            b.gate_atm_mart(spark, small, str(tmp_path / "m"), str(tmp_path / "r"))
        assert spark.read.parquet(str(tmp_path / "r")).count() == len(checks)


def test_entry_that_moves_to_another_transaction_leaves_the_first(spark, small):
    # Made-up versions: the cash leg C first belongs to transaction A, later to B.
    staged = b.run_stage_financial_ledger(spark, small)
    old, new = dt.datetime(2023, 12, 1), dt.datetime(2024, 2, 1)

    def leg(entry, txn, kind, system, account, when):
        values = {"ledger_entry_id": entry, "transaction_id": txn, "entry_type": kind, "processing_system_code": system,
                  "account_id": account, "transaction_timestamp": when, "last_updated_date": when, "processing_timestamp": when,
                  "transaction_type_code": "001", "channel_code": "100", "amount": Decimal("5.00")}
        return tuple(values.get(c) for c in staged.columns)

    rows = [leg("DA", "A", "DR", "200", 1, old), leg("DB", "B", "DR", "200", 2, old),
            leg("C", "A", "CR", "201", 900, old), leg("C", "B", "CR", "201", 900, new)]
    ledger = spark.createDataFrame(rows, staged.schema)
    dims, cut = b.load_dims(spark, small), dt.datetime(2024, 1, 1)
    before = b.atm_withdrawal_mart(b.silver_ledger(ledger.filter(F.col("last_updated_date") < F.lit("2024-01-01").cast("timestamp_ntz"))), dims)
    refreshed = b.refresh_atm_mart(before, ledger, b.changed_transactions(ledger, cut), dims)
    assert rows_of(refreshed) == rows_of(b.atm_withdrawal_mart(b.silver_ledger(ledger), dims))
    assert {r.transaction_id: r.atm_account_id for r in refreshed.collect()} == {"A": None, "B": 900}


def test_statements_and_withdrawals_add_up(spark, small):
    silver = b.run_silver_ledger(spark, small)
    debits = silver.filter("entry_type = 'DR'").count()
    assert b.account_monthly_turnover(silver).agg(F.sum("debit_count")).first()[0] == debits
    last = b.account_statement(silver).groupBy("account_id").agg(F.max_by("running_balance", "line_no").alias("balance"))
    net = b.account_monthly_turnover(silver).groupBy("account_id").agg(F.sum("net_change").cast("decimal(28,2)"))
    assert rows_of(last) == rows_of(net)
    mart = b.run_atm_withdrawal_mart(spark, small)
    assert b.atm_daily_cash_demand(mart).agg(F.sum("withdrawal_count")).first()[0] == mart.count()


def test_trial_balance_counts_accounts_in_a_cycle_once(spark):
    # Made-up chart: 1 and 2 are each other's parents, 3 lies below 2; 9 is unknown to the chart.
    chart = spark.createDataFrame([("1", "one", "asset", "2"), ("2", "two", "asset", "1"), ("3", "three", "asset", "2")],
                                  "gl_code string, gl_name string, account_type string, parent_gl_code string")
    silver = spark.createDataFrame([("1", "DR", Decimal(1)), ("3", "DR", Decimal(4)), ("3", "CR", Decimal(1)), ("9", "CR", Decimal(7))],
                                   "gl_account_code string, entry_type string, equivalent_base_amount decimal(18,2)")
    rows = {r.gl_code: (r.total_debit, r.total_credit, r.balance) for r in b.gl_trial_balance(silver, chart).collect()}
    assert rows == {"1": (5, 1, 4), "2": (5, 1, 4), "3": (4, 1, 3), "9": (0, 7, -7)}


def test_account_master_has_every_account_once(spark, small):
    rows = run_account_master(spark, small).collect()
    ledger = {r[0] for r in b.run_silver_ledger(spark, small, ["account_id"]).select("account_id").collect()}
    known = {r.account_id for r in run_accounts_cdc_apply(spark, small).collect()}
    assert sorted(r.account_id for r in rows) == sorted(ledger | known)
    for r in rows:
        assert (r.account_id in ledger) == (r.currency_code is not None)
        assert r.owner_type == {"Liability": "customer", None: None}.get(r.gl_account_type, "bank")
