"""Core-banking pipelines: ledger staging, silver ledger, ATM withdrawal mart.

Layering follows bronze -> silver -> marts:

* bronze: :func:`stage_ledger` renames the landed upper-case ledger columns
  to lower case with their types, keeping every raw row;
* silver: :func:`silver_ledger` keeps the current version of each ledger
  entry; :func:`merge_silver` maintains it incrementally;
* marts: :func:`atm_withdrawal_mart` pairs each ATM cash withdrawal (the
  customer debit) with its ATM cash credit leg and service fee and enriches
  it with ATM, branch, type and channel names; :func:`refresh_atm_mart`
  recomputes only the transactions touched by new ledger rows.

Derived reports (balance exceptions, account turnover, ATM cash demand, GL
hierarchy roll-up) and the declarative checks on silver and mart live here
too.  ``run_*`` functions read the tables under a base folder; the others
take and return DataFrames.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerworks.functions.timestamps import lit_like, micros_between
from ledgerworks.operators import quality
from ledgerworks.operators.dedup import keep_latest
from ledgerworks.operators.incremental import EPOCH, high_water_mark, replace_keys
from ledgerworks.operators.keyed_table import is_keyed, merge_keyed, read_keyed
from ledgerworks.operators.staging import lower_case_spec, stage
from ledgerworks.operators.store import build_table, materialize, publish_view
from ledgerworks.session import fresh_path
from ledgerworks.sources.tables import read_table

TS = "timestamp_ntz"

# Landed ledger columns and their staged types, in output order.
LEDGER_COLUMNS = [
    ("LEDGER_ENTRY_ID", "string"),
    ("TRANSACTION_ID", "string"),
    ("ENTRY_SEQUENCE_NO", "int"),
    ("TRANSACTION_TIMESTAMP", TS),
    ("PROCESSING_TIMESTAMP", TS),
    ("VALUE_DATE", "date"),
    ("ACCOUNT_ID", "bigint"),
    ("GL_ACCOUNT_CODE", "string"),
    ("AMOUNT", "decimal(18,2)"),
    ("CURRENCY_CODE", "string"),
    ("ENTRY_TYPE", "string"),
    ("EQUIVALENT_BASE_AMOUNT", "decimal(18,2)"),
    ("FX_RATE", "double"),
    ("TRANSACTION_TYPE_CODE", "string"),
    ("CHANNEL_CODE", "string"),
    ("PROCESSING_SYSTEM_CODE", "string"),
    ("TRANSACTION_STATUS_CODE", "string"),
    ("ENTRY_DESCRIPTION", "string"),
    ("BATCH_ID", "string"),
    ("CORRELATION_ID", "string"),
    ("IS_REVERSAL_ENTRY", "boolean"),
    ("REVERSED_LEDGER_ENTRY_ID", "string"),
    ("RELATED_ENTITY_TYPE", "string"),
    ("RELATED_ENTITY_ID", "string"),
    ("AUDIT_USER_ID", "bigint"),
    ("AUDIT_CLIENT_IP", "string"),
    ("AUDIT_HASH", "string"),
    ("CREATED_DATE", TS),
    ("LAST_UPDATED_DATE", TS),
]
LEDGER_SPEC = lower_case_spec(LEDGER_COLUMNS)
SILVER_COLUMNS = [n.lower() for n, _ in LEDGER_COLUMNS]

ATM_SPEC = [
    ("atm_id", "atm_id", "string"),
    ("location_name", "location_name", "string"),
    ("address", "address", "string"),
    ("city", "city", "string"),
    ("country", "country", "string"),
    ("atm_type", "atm_type", "string"),
    ("atm_status", "atm_status", "string"),
    ("cash_gl_account_id", "cash_gl_account_id", "bigint"),
    ("branch_id", "branch_id", "string"),
    ("last_maintenance_date", "last_maintenance_date", "date"),
    ("created_date", "created_date", TS),
    ("last_updated_date", "last_updated_date", TS),
]
BRANCH_SPEC = [
    ("branch_id", "branch_id", "string"),
    ("branch_name", "branch_name", "string"),
    ("address", "address", "string"),
    ("city", "city", "string"),
    ("country", "country", "string"),
    ("contact_number", "contact_number", "string"),
    ("manager_user_id", "manager_user_id", "bigint"),
    ("opening_date", "opening_date", "date"),
    ("closing_date", "closing_date", "date"),
    ("is_active", "is_active", "boolean"),
    ("created_date", "created_date", TS),
    ("last_updated_date", "last_updated_date", TS),
]
CHANNEL_SPEC = [
    ("channel_code", "channel_code", "string"),
    ("channel_name", "channel_name", "string"),
    ("description", "description", "string"),
    ("is_active", "is_active", "boolean"),
    ("created_date", "created_date", TS),
    ("last_updated_date", "last_updated_date", TS),
]
TRANSACTION_TYPE_SPEC = [
    ("type_code", "type_code", "string"),
    ("type_name", "type_name", "string"),
    ("description", "description", "string"),
    ("is_financial", "is_financial", "boolean"),
    ("is_reversal_type", "is_reversal_type", "boolean"),
    ("created_date", "created_date", TS),
    ("last_updated_date", "last_updated_date", TS),
]

GL_ACCOUNT_SPEC = [
    ("gl_code", "gl_code", "string"),
    ("gl_name", "gl_name", "string"),
    ("account_type", "account_type", "string"),
    ("parent_gl_code", "parent_gl_code", "string"),
    ("is_active", "is_active", "boolean"),
    ("created_date", "created_date", TS),
    ("last_updated_date", "last_updated_date", TS),
]

# Leg selectors of an ATM withdrawal: (entry type, transaction type, system).
ATM_CHANNEL = "100"
WITHDRAWAL_DEBIT = ("DR", "001", "200")
WITHDRAWAL_CREDIT = ("CR", "001", "201")
FEE_CREDIT = ("CR", "021", "206")

# Ledger columns the ATM marts read.
MART_LEDGER_COLUMNS = [
    "transaction_id", "transaction_timestamp", "account_id", "amount", "channel_code", "entry_type",
    "transaction_type_code", "processing_system_code",
]

MART_COLUMNS = [
    "transaction_id", "transaction_timestamp", "customer_account_id", "atm_account_id", "atm_id",
    "location_name", "branch_id", "branch_name", "type_name", "channel_code", "channel_name",
    "withdrawal_amount", "atm_service_fee",
]


# ---------------------------------------------------------------- staging

def stage_ledger(raw: DataFrame) -> DataFrame:
    """Bronze ledger: lower-case typed columns, every landed row kept."""
    return stage(raw, LEDGER_SPEC)


def stage_atms(raw: DataFrame) -> DataFrame:
    return stage(raw, ATM_SPEC)


def stage_branches(raw: DataFrame) -> DataFrame:
    return stage(raw, BRANCH_SPEC)


def stage_ref_channels(raw: DataFrame) -> DataFrame:
    return stage(raw, CHANNEL_SPEC)


def stage_ref_transaction_types(raw: DataFrame) -> DataFrame:
    return stage(raw, TRANSACTION_TYPE_SPEC)


def load_dims(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    """Staged ATM, branch, transaction-type and channel dimensions."""
    return {
        "atms": stage_atms(read_table(spark, base, "atms")),
        "branches": stage_branches(read_table(spark, base, "branches")),
        "types": stage_ref_transaction_types(read_table(spark, base, "ref_transaction_types")),
        "channels": stage_ref_channels(read_table(spark, base, "ref_channels")),
    }


# ---------------------------------------------------------------- silver

SILVER_ORDER = ["transaction_timestamp", "last_updated_date", "processing_timestamp"]


def silver_ledger(staged: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Current version per ledger entry.

    Latest ``transaction_timestamp``, then ``last_updated_date``, then
    ``processing_timestamp``; remaining ties are identical rows or are
    broken by the other columns, so the result is independent of row order
    and idempotent.

    ``columns`` narrows the rows to what a consumer reads *before* the
    shuffle: a mart needing a third of the columns moves a third of the
    bytes.  Versions tied on the three times are then told apart by the kept
    columns only, which any consumer of those columns cannot distinguish.
    """
    keyed = staged.filter(F.col("ledger_entry_id").isNotNull())
    if columns:
        keep = ["ledger_entry_id", *SILVER_ORDER, *[c for c in columns if c not in SILVER_ORDER + ["ledger_entry_id"]]]
        keyed = keyed.select(*keep)
    return keep_latest(keyed, ["ledger_entry_id"], SILVER_ORDER)


def merge_silver(staged: DataFrame, path: str) -> DataFrame:
    """Merge new staged rows into the silver ledger at ``path``, a keyed table, and return it.

    New are rows at or above the stored table's greatest ``transaction_timestamp``;
    inclusive, so rows equal to the mark are not lost.  The batch is deduplicated
    and merged by ``ledger_entry_id``, which rewrites only the buckets it touches.
    Versions whose time moved below the mark are not seen, exactly like the
    scheduled job.  The first call loads everything.
    """
    spark = staged.sparkSession
    if is_keyed(spark, path):
        mark = high_water_mark(read_keyed(spark, path), "transaction_timestamp", EPOCH)
        staged = staged.filter(F.col("transaction_timestamp") >= lit_like(staged, "transaction_timestamp", mark))
    versions = staged.filter(F.col("ledger_entry_id").isNotNull())
    merge_keyed(spark, path, silver_ledger(staged), ["ledger_entry_id"], source=versions)
    return read_keyed(spark, path)


def run_stage_financial_ledger(spark: SparkSession, base: str) -> DataFrame:
    return stage_ledger(read_table(spark, base, "financial_ledger"))


def run_silver_ledger(spark: SparkSession, base: str, columns: list[str] | None = None) -> DataFrame:
    return silver_ledger(run_stage_financial_ledger(spark, base), columns)


def build_silver_ledger(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Write the silver ledger as a new table at ``path`` (scratch storage if None) and return it."""
    return build_table(run_silver_ledger(spark, base), path or fresh_path(spark, "silver-ledger"))


# ---------------------------------------------------------------- ATM mart

def _legs(silver: DataFrame, selector: tuple, with_system: bool = True) -> DataFrame:
    entry_type, type_code, system = selector
    cond = (F.col("entry_type") == entry_type) & (F.col("transaction_type_code") == type_code)
    if with_system:
        cond = cond & (F.col("processing_system_code") == system)
    return silver.filter(cond)


def _enrich(pairs: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Left joins to ATM (by cash GL account), branch, type and channel."""
    atms = dims["atms"].select(
        F.col("cash_gl_account_id").alias("atm_account_id"), "atm_id", "location_name",
        F.col("branch_id").alias("atm_branch_id"),
    ).filter(F.col("atm_account_id").isNotNull())
    branches = dims["branches"].select(F.col("branch_id").alias("atm_branch_id"), F.col("branch_id"), "branch_name")
    types = dims["types"].select(F.col("type_code"), "type_name")
    channels = dims["channels"].select("channel_code", "channel_name")
    return (
        pairs.join(atms, "atm_account_id", "left")
        .join(branches, "atm_branch_id", "left")
        .join(types, "type_code", "left")
        .join(channels, "channel_code", "left")
    )


def atm_withdrawal_mart(silver: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """One row per ATM withdrawal debit leg with its cash leg and fee.

    Only ATM-channel entries; debit = customer DR (type 001, core system),
    credit = ATM cash GL CR (001, ATM switch), fee = fee GL CR (021, fee
    system).  Credit and fee are left-joined on ``transaction_id``, so a
    missing leg is null and several legs give every combination.  The type
    name joins on the debit's type code (always 001 here).
    """
    atm = silver.filter(F.col("channel_code") == ATM_CHANNEL)
    debit = _legs(atm, WITHDRAWAL_DEBIT).select(
        "transaction_id", "transaction_timestamp",
        F.col("account_id").alias("customer_account_id"),
        F.col("amount").alias("withdrawal_amount"),
        "channel_code", F.col("transaction_type_code").alias("type_code"),
    )
    credit = _legs(atm, WITHDRAWAL_CREDIT).select("transaction_id", F.col("account_id").alias("atm_account_id"))
    fee = _legs(atm, FEE_CREDIT).select("transaction_id", F.col("amount").alias("atm_service_fee"))
    pairs = debit.join(credit, "transaction_id", "left").join(fee, "transaction_id", "left")
    return _enrich(pairs, dims).select(*MART_COLUMNS)


def atm_withdrawal_mart_draft(silver: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Draft mart: type-001 debits with their type-001 credit legs.

    No channel, processing-system or fee filter; keeps the debit's type code.
    """
    debit = _legs(silver, WITHDRAWAL_DEBIT, with_system=False).select(
        "transaction_id", "transaction_timestamp",
        F.col("account_id").alias("customer_account_id"),
        F.col("amount").alias("withdrawal_amount"),
        "channel_code", F.col("transaction_type_code").alias("type_code"),
    )
    credit = _legs(silver, WITHDRAWAL_CREDIT, with_system=False).select(
        "transaction_id", F.col("account_id").alias("atm_account_id")
    )
    pairs = debit.join(credit, "transaction_id", "left")
    cols = [c for c in MART_COLUMNS if c != "atm_service_fee"] + ["type_code"]
    return _enrich(pairs, dims).select(*cols)


def changed_transactions(staged: DataFrame, since: dt.datetime) -> DataFrame:
    """Transactions that ledger rows updated at or after ``since`` may have changed.

    An entry can move from one transaction to another, so every transaction
    that any version of an updated entry ever named counts, besides those of
    the updated rows themselves.
    """
    new = staged.filter(F.col("last_updated_date") >= lit_like(staged, "last_updated_date", since))
    versions = staged.join(new.select("ledger_entry_id").distinct(), "ledger_entry_id", "left_semi")
    return new.select("transaction_id").union(versions.select("transaction_id")).distinct()


def silver_of_transactions(staged: DataFrame, transactions: DataFrame) -> DataFrame:
    """Current ledger entries of some transactions; only entries that ever belonged to one are deduplicated."""
    named = staged.join(transactions, "transaction_id", "left_semi").select("ledger_entry_id").distinct()
    versions = staged.join(named, "ledger_entry_id", "left_semi")
    return silver_ledger(versions, MART_LEDGER_COLUMNS).join(transactions, "transaction_id", "left_semi")


def refresh_atm_mart(
    target: DataFrame, staged: DataFrame, changed: DataFrame, dims: dict[str, DataFrame]
) -> DataFrame:
    """Incremental mart that never loses a late leg.

    Every transaction in ``changed`` is recomputed from the versions in
    ``staged`` and its mart rows replace the old ones; a transaction
    that no longer yields a row loses its old rows.  Target columns are
    synced to the mart's.
    """
    recomputed = atm_withdrawal_mart(silver_of_transactions(staged, changed), dims)
    aligned = target.select(*[F.col(c) if c in target.columns else F.lit(None).alias(c) for c in MART_COLUMNS])
    aligned = aligned.select(*[F.col(c).cast(recomputed.schema[c].dataType) for c in MART_COLUMNS])
    return replace_keys(aligned, changed, recomputed, ["transaction_id"])


def run_atm_withdrawal_mart(spark: SparkSession, base: str) -> DataFrame:
    return atm_withdrawal_mart(run_silver_ledger(spark, base, MART_LEDGER_COLUMNS), load_dims(spark, base))


def build_atm_withdrawal_mart(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Build the silver ledger, write the mart from it and store the mart's check rows beside it.

    Returns the stored mart; its checks lie at ``path`` with ``-checks`` added.
    :func:`gate_atm_mart` is the variant that fails when a check does.
    """
    path = path or fresh_path(spark, "atm-mart")
    silver = materialize(run_silver_ledger(spark, base, MART_LEDGER_COLUMNS), "silver-ledger")
    mart = build_table(atm_withdrawal_mart(silver, load_dims(spark, base)), path)
    build_table(atm_mart_checks(mart), f"{path}-checks")
    return mart


def run_atm_withdrawal_mart_draft(spark: SparkSession, base: str) -> DataFrame:
    return atm_withdrawal_mart_draft(run_silver_ledger(spark, base, MART_LEDGER_COLUMNS), load_dims(spark, base))


def run_stage_atms(spark: SparkSession, base: str) -> DataFrame:
    return stage_atms(read_table(spark, base, "atms"))


def run_stage_branches(spark: SparkSession, base: str) -> DataFrame:
    return stage_branches(read_table(spark, base, "branches"))


def run_stage_ref_channels(spark: SparkSession, base: str) -> DataFrame:
    """Staged channel codes, published as the view ``stg_ref_channels``."""
    return publish_view(stage_ref_channels(read_table(spark, base, "ref_channels")), "stg_ref_channels")


def run_stage_ref_transaction_types(spark: SparkSession, base: str) -> DataFrame:
    """Staged transaction types, published as the view ``stg_ref_transaction_types``."""
    return publish_view(stage_ref_transaction_types(read_table(spark, base, "ref_transaction_types")),
                        "stg_ref_transaction_types")


# ---------------------------------------------------------------- checks

LEDGER_NOT_NULL = [
    "ledger_entry_id", "transaction_id", "transaction_timestamp", "account_id", "amount",
    "transaction_type_code", "channel_code", "processing_system_code", "transaction_status_code",
]


def ledger_quality_suite(silver: DataFrame, channels: DataFrame, types: DataFrame) -> DataFrame:
    """Not-null, unique, accepted-values and reference checks on silver."""
    return quality.results([
        quality.not_null(silver, LEDGER_NOT_NULL),
        quality.unique(silver, "ledger_entry_id"),
        quality.accepted_values(silver, "entry_type", ["DR", "CR"]),
        quality.relationships(silver, "channel_code", channels, "channel_code"),
        quality.relationships(silver, "transaction_type_code", types, "type_code"),
    ])


def run_ledger_quality_suite(spark: SparkSession, base: str) -> DataFrame:
    dims = load_dims(spark, base)
    cols = LEDGER_NOT_NULL + ["entry_type"]
    return ledger_quality_suite(run_silver_ledger(spark, base, cols), dims["channels"], dims["types"])


MART_NOT_NULL = ["transaction_id", "transaction_timestamp", "customer_account_id", "withdrawal_amount"]


def atm_mart_checks(mart: DataFrame) -> DataFrame:
    """Mart constraints plus an overall ``('verdict', '*')`` row."""
    rows = quality.results([quality.not_null(mart, MART_NOT_NULL), quality.unique(mart, "transaction_id")])
    return quality.with_verdict(rows)


def run_atm_mart_quality_gate(spark: SparkSession, base: str) -> DataFrame:
    """Write the mart, then evaluate its checks on what was written (see :func:`gate_atm_mart`)."""
    return atm_mart_checks(materialize(run_atm_withdrawal_mart(spark, base), "atm-mart"))


def gate_atm_mart(spark: SparkSession, base: str, mart_path: str, results_path: str) -> None:
    """Run-then-test: write the mart, write its check rows, fail on any failure."""
    mart = run_atm_withdrawal_mart(spark, base)
    mart.write.mode("errorifexists").parquet(mart_path)
    checks = atm_mart_checks(spark.read.parquet(mart_path))
    checks.write.mode("errorifexists").parquet(results_path)
    quality.enforce(spark.read.parquet(results_path).collect(), "ATM mart tests")


# ---------------------------------------------------------------- reports

def account_statement(silver: DataFrame) -> DataFrame:
    """Entries of every account in time order with the running balance after each.

    Days are summed first and lines then numbered within a day, so an account
    with a large share of the ledger is spread over as many tasks as it has days.
    """
    day = F.to_date("transaction_timestamp")
    signed = F.coalesce(F.when(F.col("entry_type") == "CR", F.col("amount")).otherwise(-F.col("amount")), F.lit(0))
    lines = silver.filter(F.col("entry_type").isin("DR", "CR")).select(
        "account_id", "ledger_entry_id", "transaction_id", "transaction_timestamp", "entry_type", "amount",
        day.alias("__day"), signed.cast("decimal(28,2)").alias("__signed"),
    )
    days = lines.groupBy("account_id", "__day").agg(F.count(F.lit(1)).alias("n"), F.sum("__signed").alias("net"))
    earlier = Window.partitionBy("account_id").orderBy("__day").rowsBetween(Window.unboundedPreceding, -1)
    opening = days.select(
        "account_id", "__day", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("__lines"),
        F.coalesce(F.sum("net").over(earlier), F.lit(0)).alias("__balance"),
    )
    order = Window.partitionBy("account_id", "__day").orderBy("transaction_timestamp", "ledger_entry_id")
    numbered = lines.withColumns({
        "__line": F.row_number().over(order),
        "__sum": F.sum("__signed").over(order.rowsBetween(Window.unboundedPreceding, 0)),
    })
    return numbered.join(opening, ["account_id", "__day"]).select(
        "account_id", (F.col("__lines") + F.col("__line")).cast("bigint").alias("line_no"), "ledger_entry_id", "transaction_id",
        "transaction_timestamp", "entry_type", "amount", (F.col("__balance") + F.col("__sum")).cast("decimal(28,2)").alias("running_balance"),
    )


def run_account_statement(spark: SparkSession, base: str) -> DataFrame:
    cols = ["account_id", "transaction_id", "transaction_timestamp", "entry_type", "amount"]
    return account_statement(run_silver_ledger(spark, base, cols))


def accounts_above(chart: DataFrame) -> DataFrame:
    """Pairs of every account and each account reached by following the parents, itself included."""
    parents = chart.select(F.col("gl_code").alias("above"), F.col("parent_gl_code").alias("next")).filter("next is not null")
    reached = last = materialize(chart.select("gl_code", F.col("gl_code").alias("above")).distinct(), "gl-parents")
    while not last.isEmpty():
        further = last.join(parents, "above").select("gl_code", F.col("next").alias("above"))
        last = materialize(further.distinct().join(reached, ["gl_code", "above"], "left_anti"), "gl-parents")
        reached = reached.union(last)
    return reached


def gl_trial_balance(silver: DataFrame, chart: DataFrame) -> DataFrame:
    """Own and rolled-up debits and credits per general-ledger account, along the stored parents.

    Codes that the chart lacks have a row without a name.  Amounts are summed
    per code first, so only code totals are rolled up; an account counts once
    for each account above it, also where parents form a cycle.
    """
    def total(kind: str) -> Column:
        amount = F.when(F.col("entry_type") == kind, F.col("equivalent_base_amount"))
        return F.coalesce(F.sum(amount), F.lit(0)).cast("decimal(28,2)")

    own = silver.filter(F.col("gl_account_code").isNotNull()).groupBy(F.col("gl_account_code").alias("gl_code")).agg(
        total("DR").alias("own_debit"), total("CR").alias("own_credit"))
    zero = F.lit(0).cast("decimal(28,2)")
    rows = chart.select("gl_code", "gl_name", "account_type", "parent_gl_code").join(own, "gl_code", "full_outer").withColumns(
        {c: F.coalesce(c, zero) for c in ("own_debit", "own_credit")})
    rows = materialize(rows, "gl-own-totals")
    rolled = rows.join(accounts_above(rows), "gl_code").groupBy(F.col("above").alias("gl_code")).agg(
        F.sum("own_debit").cast("decimal(28,2)").alias("total_debit"), F.sum("own_credit").cast("decimal(28,2)").alias("total_credit"))
    return rows.join(rolled, "gl_code").withColumn("balance", (F.col("total_debit") - F.col("total_credit")).cast("decimal(28,2)"))


def run_gl_trial_balance(spark: SparkSession, base: str) -> DataFrame:
    silver = run_silver_ledger(spark, base, ["gl_account_code", "entry_type", "equivalent_base_amount"])
    return gl_trial_balance(silver, read_table(spark, base, "ref_gl_accounts"))


def unbalanced_transactions(silver: DataFrame) -> DataFrame:
    """Transactions whose DR and CR totals differ (a partial aggregation)."""
    amt = F.col("amount").cast("decimal(28,2)")
    et = F.col("entry_type")
    sums = silver.groupBy("transaction_id").agg(
        F.count(F.lit(1)).alias("leg_count"),
        F.coalesce(F.sum(F.when(et == "DR", amt)), F.lit(0)).cast("decimal(28,2)").alias("debit_total"),
        F.coalesce(F.sum(F.when(et == "CR", amt)), F.lit(0)).cast("decimal(28,2)").alias("credit_total"),
    )
    diff = (F.col("debit_total") - F.col("credit_total")).cast("decimal(28,2)")
    return sums.withColumn("difference", diff).filter(F.col("difference") != 0)


def run_ledger_balance_check(spark: SparkSession, base: str) -> DataFrame:
    return unbalanced_transactions(run_silver_ledger(spark, base, ["transaction_id", "entry_type", "amount"]))


def build_ledger_exceptions(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Write the unbalanced transactions as an exceptions table at ``path`` and return it."""
    return build_table(run_ledger_balance_check(spark, base), path or fresh_path(spark, "ledger-exceptions"))


def account_monthly_turnover(silver: DataFrame) -> DataFrame:
    """Per account and calendar month: DR/CR counts, totals and net change.

    Map-side partial aggregation keeps a hot settlement account from
    concentrating its rows in one task.
    """
    et = F.col("entry_type")
    amt = F.col("amount").cast("decimal(28,2)")
    legs = silver.filter(et.isin("DR", "CR"))
    agg = legs.groupBy(
        "account_id",
        F.year("transaction_timestamp").alias("txn_year"),
        F.month("transaction_timestamp").alias("txn_month"),
    ).agg(
        F.count_if(et == "DR").alias("debit_count"),
        F.count_if(et == "CR").alias("credit_count"),
        F.coalesce(F.sum(F.when(et == "DR", amt)), F.lit(0)).cast("decimal(28,2)").alias("debit_total"),
        F.coalesce(F.sum(F.when(et == "CR", amt)), F.lit(0)).cast("decimal(28,2)").alias("credit_total"),
    )
    return agg.withColumn("net_change", (F.col("credit_total") - F.col("debit_total")).cast("decimal(28,2)"))


def run_account_monthly_turnover(spark: SparkSession, base: str) -> DataFrame:
    cols = ["account_id", "transaction_timestamp", "entry_type", "amount"]
    return account_monthly_turnover(run_silver_ledger(spark, base, cols))


def atm_daily_cash_demand(mart: DataFrame) -> DataFrame:
    """Per ATM and calendar day: withdrawals, their total and fee total."""
    return mart.groupBy("atm_id", F.to_date("transaction_timestamp").alias("txn_date")).agg(
        F.count(F.lit(1)).alias("withdrawal_count"),
        F.sum(F.col("withdrawal_amount").cast("decimal(28,2)")).cast("decimal(28,2)").alias("withdrawal_total"),
        F.coalesce(F.sum(F.col("atm_service_fee").cast("decimal(28,2)")), F.lit(0))
        .cast("decimal(28,2)").alias("fee_total"),
    )


def run_atm_daily_cash_demand(spark: SparkSession, base: str) -> DataFrame:
    return atm_daily_cash_demand(run_atm_withdrawal_mart(spark, base))


def build_atm_daily_cash_demand(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Write the daily table at ``path``, partitioned by day, and return it."""
    return build_table(run_atm_daily_cash_demand(spark, base), path or fresh_path(spark, "atm-daily-cash"), "txn_date")


def gl_hierarchy_rollup(silver: DataFrame, chart: DataFrame) -> DataFrame:
    """Debit, credit and net balance of every GL code with everything below it, along the stored parents.

    Ledger rows are summed per own code first, so only code totals are rolled
    up.  ``level`` counts the accounts from the top of the hierarchy down to the
    code.  Codes that the chart lacks stand alone at level 1.
    """
    def total(kind: str) -> Column:
        amount = F.when(F.col("entry_type") == kind, F.col("amount").cast("decimal(28,2)"))
        return F.coalesce(F.sum(amount), F.lit(0))

    own = silver.filter(F.col("gl_account_code").isNotNull()).groupBy(F.col("gl_account_code").alias("gl_code")).agg(
        F.count(F.lit(1)).alias("entry_count"), total("DR").alias("debit_total"), total("CR").alias("credit_total"))
    own = materialize(own, "gl-code-totals")
    codes = chart.select("gl_code", "parent_gl_code").join(own.select("gl_code"), "gl_code", "full_outer")
    above = accounts_above(materialize(codes, "gl-codes"))
    levels = above.groupBy("gl_code").agg(F.count(F.lit(1)).cast("int").alias("level"))
    rolled = own.join(above, "gl_code").groupBy(F.col("above").alias("gl_code")).agg(
        F.sum("entry_count").cast("bigint").alias("entry_count"),
        F.sum("debit_total").cast("decimal(28,2)").alias("debit_total"),
        F.sum("credit_total").cast("decimal(28,2)").alias("credit_total"),
    )
    return rolled.join(levels, "gl_code", "left").select(
        "gl_code", F.coalesce("level", F.lit(1)).alias("level"), "entry_count", "debit_total", "credit_total",
        (F.col("debit_total") - F.col("credit_total")).cast("decimal(28,2)").alias("net_balance"),
    )


def account_master(accounts: DataFrame, silver: DataFrame, chart: DataFrame) -> DataFrame:
    """Every account known to the account table or the ledger, with its owner, currency and general-ledger account.

    Currency and general-ledger account are those of most of its entries (ties:
    the smallest).  The bank owes what stands on liability accounts, so those
    belong to customers; all others are the bank's own.
    """
    booked = silver.groupBy("account_id").agg(
        F.mode("currency_code", True).alias("currency_code"), F.mode("gl_account_code", True).alias("gl_code"),
        F.min("transaction_timestamp").alias("first_entry"), F.max("transaction_timestamp").alias("last_entry"),
    )
    codes = stage(chart, GL_ACCOUNT_SPEC).select("gl_code", "gl_name", F.col("account_type").alias("gl_account_type"))
    owner = F.when(F.col("gl_account_type") == "Liability", "customer").when(F.col("gl_account_type").isNotNull(), "bank")
    return booked.join(accounts, "account_id", "full_outer").join(codes, "gl_code", "left").select(
        "account_id", "account_number", "account_status", owner.alias("owner_type"), "currency_code", F.col("gl_code").alias("gl_account_code"),
        "gl_name", "gl_account_type", "current_balance", "first_entry", "last_entry",
    )


MATCH_WINDOW_MINUTES = 10


def unmatched_withdrawals(silver: DataFrame, window_minutes: int = MATCH_WINDOW_MINUTES) -> DataFrame:
    """ATM withdrawal debits the streaming mart cannot pair, with the reason.

    Per debit leg (as in the batch mart): ``no_credit_leg`` when the
    transaction has no ATM cash credit, ``credit_outside_window`` when no
    credit lies within +/- ``window_minutes`` of the debit (the closest
    credit's delay is reported).  These are the rows the batch mart keeps and
    the interval-joined stream leaves out.
    """
    atm = silver.filter(F.col("channel_code") == ATM_CHANNEL)
    debit = _legs(atm, WITHDRAWAL_DEBIT).select(
        "transaction_id", "transaction_timestamp", F.col("account_id").alias("customer_account_id"),
        F.col("amount").alias("withdrawal_amount"), F.col("ledger_entry_id").alias("debit_entry_id"),
    )
    credit = _legs(atm, WITHDRAWAL_CREDIT).select("transaction_id", F.col("transaction_timestamp").alias("credit_ts"))
    delay = micros_between(F.col("transaction_timestamp"), F.col("credit_ts")) / 6e7
    per_debit = debit.join(credit, "transaction_id", "left").groupBy(
        "debit_entry_id", "transaction_id", "transaction_timestamp", "customer_account_id", "withdrawal_amount"
    ).agg(
        F.count("credit_ts").alias("credits"),
        F.min(F.abs(delay)).alias("closest_credit_delay_minutes"),
    )
    status = (F.when(F.col("credits") == 0, "no_credit_leg")
              .when(F.col("closest_credit_delay_minutes") > window_minutes, "credit_outside_window"))
    return per_debit.withColumn("status", status).filter(F.col("status").isNotNull()).select(
        "transaction_id", "transaction_timestamp", "customer_account_id", "withdrawal_amount",
        "closest_credit_delay_minutes", "status",
    )


def run_atm_unmatched_withdrawals(spark: SparkSession, base: str) -> DataFrame:
    cols = MART_LEDGER_COLUMNS
    return unmatched_withdrawals(run_silver_ledger(spark, base, cols))


def run_gl_hierarchy_rollup(spark: SparkSession, base: str) -> DataFrame:
    silver = run_silver_ledger(spark, base, ["gl_account_code", "entry_type", "amount"])
    return gl_hierarchy_rollup(silver, read_table(spark, base, "ref_gl_accounts"))


# ---------------------------------------------------------------- reference SQL
# Independent statements of the same results over the raw tables, in
# portable SQL (run by the tests on an embedded SQL engine).

STAGE_FINANCIAL_LEDGER_SQL = (
    "SELECT "
    + ", ".join(f"CAST({n} AS {('TIMESTAMP' if t == TS else t).upper()}) AS {n.lower()}" for n, t in LEDGER_COLUMNS)
    + " FROM financial_ledger"
)

_SILVER_ORDER = ", ".join(
    ["transaction_timestamp DESC NULLS LAST", "last_updated_date DESC NULLS LAST",
     "processing_timestamp DESC NULLS LAST"]
    + [f"{c} ASC NULLS FIRST" for c in SILVER_COLUMNS
       if c not in ("ledger_entry_id", "transaction_timestamp", "last_updated_date", "processing_timestamp")]
)

SILVER_LEDGER_SQL = f"""
SELECT {", ".join(SILVER_COLUMNS)} FROM (
  SELECT *, row_number() OVER (PARTITION BY ledger_entry_id ORDER BY {_SILVER_ORDER}) AS rn
  FROM ({STAGE_FINANCIAL_LEDGER_SQL}) WHERE ledger_entry_id IS NOT NULL
) WHERE rn = 1
"""

ATM_WITHDRAWAL_MART_SQL = f"""
WITH s AS (SELECT * FROM ({SILVER_LEDGER_SQL}) WHERE channel_code = '100'),
dr AS (SELECT transaction_id, transaction_timestamp, account_id AS customer_account_id,
              amount AS withdrawal_amount, channel_code, transaction_type_code AS type_code
       FROM s WHERE entry_type = 'DR' AND transaction_type_code = '001' AND processing_system_code = '200'),
cr AS (SELECT transaction_id, account_id AS atm_account_id FROM s
       WHERE entry_type = 'CR' AND transaction_type_code = '001' AND processing_system_code = '201'),
fee AS (SELECT transaction_id, amount AS atm_service_fee FROM s
        WHERE entry_type = 'CR' AND transaction_type_code = '021' AND processing_system_code = '206')
SELECT dr.transaction_id, dr.transaction_timestamp, dr.customer_account_id, cr.atm_account_id,
       a.atm_id, a.location_name, b.branch_id, b.branch_name, t.type_name, dr.channel_code,
       c.channel_name, dr.withdrawal_amount, fee.atm_service_fee
FROM dr
LEFT JOIN cr ON dr.transaction_id = cr.transaction_id
LEFT JOIN fee ON dr.transaction_id = fee.transaction_id
LEFT JOIN atms a ON cr.atm_account_id = a.cash_gl_account_id
LEFT JOIN branches b ON a.branch_id = b.branch_id
LEFT JOIN ref_transaction_types t ON dr.type_code = t.type_code
LEFT JOIN ref_channels c ON dr.channel_code = c.channel_code
"""

ATM_WITHDRAWAL_MART_DRAFT_SQL = f"""
WITH s AS ({SILVER_LEDGER_SQL}),
dr AS (SELECT transaction_id, transaction_timestamp, account_id AS customer_account_id,
              amount AS withdrawal_amount, channel_code, transaction_type_code AS type_code
       FROM s WHERE entry_type = 'DR' AND transaction_type_code = '001'),
cr AS (SELECT transaction_id, account_id AS atm_account_id FROM s
       WHERE entry_type = 'CR' AND transaction_type_code = '001')
SELECT dr.transaction_id, dr.transaction_timestamp, dr.customer_account_id, cr.atm_account_id,
       a.atm_id, a.location_name, b.branch_id, b.branch_name, t.type_name, dr.channel_code,
       c.channel_name, dr.withdrawal_amount, dr.type_code
FROM dr
LEFT JOIN cr ON dr.transaction_id = cr.transaction_id
LEFT JOIN atms a ON cr.atm_account_id = a.cash_gl_account_id
LEFT JOIN branches b ON a.branch_id = b.branch_id
LEFT JOIN ref_transaction_types t ON dr.type_code = t.type_code
LEFT JOIN ref_channels c ON dr.channel_code = c.channel_code
"""

STAGE_ATMS_SQL = """
SELECT atm_id, location_name, address, city, country, atm_type, atm_status,
       CAST(cash_gl_account_id AS BIGINT) AS cash_gl_account_id, branch_id,
       CAST(last_maintenance_date AS DATE) AS last_maintenance_date,
       CAST(created_date AS TIMESTAMP) AS created_date, CAST(last_updated_date AS TIMESTAMP) AS last_updated_date
FROM atms
"""

STAGE_BRANCHES_SQL = """
SELECT branch_id, branch_name, address, city, country, contact_number,
       CAST(manager_user_id AS BIGINT) AS manager_user_id, CAST(opening_date AS DATE) AS opening_date,
       CAST(closing_date AS DATE) AS closing_date, CAST(is_active AS BOOLEAN) AS is_active,
       CAST(created_date AS TIMESTAMP) AS created_date, CAST(last_updated_date AS TIMESTAMP) AS last_updated_date
FROM branches
"""

STAGE_REF_CHANNELS_SQL = """
SELECT channel_code, channel_name, description, CAST(is_active AS BOOLEAN) AS is_active,
       CAST(created_date AS TIMESTAMP) AS created_date, CAST(last_updated_date AS TIMESTAMP) AS last_updated_date
FROM ref_channels
"""

STAGE_REF_TRANSACTION_TYPES_SQL = """
SELECT type_code, type_name, description, CAST(is_financial AS BOOLEAN) AS is_financial,
       CAST(is_reversal_type AS BOOLEAN) AS is_reversal_type,
       CAST(created_date AS TIMESTAMP) AS created_date, CAST(last_updated_date AS TIMESTAMP) AS last_updated_date
FROM ref_transaction_types
"""

LEDGER_QUALITY_SUITE_SQL = f"""
WITH s AS ({SILVER_LEDGER_SQL}),
checks AS (
  {" UNION ALL ".join(f"SELECT 'not_null' AS \"check\", '{c}' AS \"column\", COUNT(*) FILTER (WHERE {c} IS NULL) AS failures FROM s" for c in LEDGER_NOT_NULL)}
  UNION ALL SELECT 'unique', 'ledger_entry_id',
    (SELECT COUNT(*) FROM (SELECT ledger_entry_id FROM s WHERE ledger_entry_id IS NOT NULL
                           GROUP BY ledger_entry_id HAVING COUNT(*) > 1))
  UNION ALL SELECT 'accepted_values', 'entry_type',
    COUNT(*) FILTER (WHERE entry_type IS NOT NULL AND entry_type NOT IN ('DR', 'CR')) FROM s
  UNION ALL SELECT 'relationships', 'channel_code',
    COUNT(*) FILTER (WHERE channel_code IS NOT NULL AND channel_code NOT IN
                     (SELECT channel_code FROM ref_channels WHERE channel_code IS NOT NULL)) FROM s
  UNION ALL SELECT 'relationships', 'transaction_type_code',
    COUNT(*) FILTER (WHERE transaction_type_code IS NOT NULL AND transaction_type_code NOT IN
                     (SELECT type_code FROM ref_transaction_types WHERE type_code IS NOT NULL)) FROM s
)
SELECT "check", "column", CAST(failures AS BIGINT) AS failures, failures = 0 AS passed FROM checks
"""

ATM_MART_QUALITY_GATE_SQL = f"""
WITH m AS ({ATM_WITHDRAWAL_MART_SQL}),
checks AS (
  {" UNION ALL ".join(f"SELECT 'not_null' AS \"check\", '{c}' AS \"column\", COUNT(*) FILTER (WHERE {c} IS NULL) AS failures FROM m" for c in MART_NOT_NULL)}
  UNION ALL SELECT 'unique', 'transaction_id',
    (SELECT COUNT(*) FROM (SELECT transaction_id FROM m WHERE transaction_id IS NOT NULL
                           GROUP BY transaction_id HAVING COUNT(*) > 1))
),
allc AS (SELECT * FROM checks UNION ALL SELECT 'verdict', '*', (SELECT SUM(failures) FROM checks))
SELECT "check", "column", CAST(failures AS BIGINT) AS failures, failures = 0 AS passed FROM allc
"""

LEDGER_BALANCE_CHECK_SQL = f"""
SELECT * FROM (
  SELECT transaction_id, COUNT(*) AS leg_count,
         CAST(COALESCE(SUM(CASE WHEN entry_type = 'DR' THEN amount END), 0) AS DECIMAL(28,2)) AS debit_total,
         CAST(COALESCE(SUM(CASE WHEN entry_type = 'CR' THEN amount END), 0) AS DECIMAL(28,2)) AS credit_total,
         CAST(COALESCE(SUM(CASE WHEN entry_type = 'DR' THEN amount END), 0)
              - COALESCE(SUM(CASE WHEN entry_type = 'CR' THEN amount END), 0) AS DECIMAL(28,2)) AS difference
  FROM ({SILVER_LEDGER_SQL}) GROUP BY transaction_id
) WHERE difference <> 0
"""

ACCOUNT_MONTHLY_TURNOVER_SQL = f"""
SELECT account_id, CAST(year(transaction_timestamp) AS INTEGER) AS txn_year,
       CAST(month(transaction_timestamp) AS INTEGER) AS txn_month,
       COUNT(*) FILTER (WHERE entry_type = 'DR') AS debit_count,
       COUNT(*) FILTER (WHERE entry_type = 'CR') AS credit_count,
       CAST(COALESCE(SUM(amount) FILTER (WHERE entry_type = 'DR'), 0) AS DECIMAL(28,2)) AS debit_total,
       CAST(COALESCE(SUM(amount) FILTER (WHERE entry_type = 'CR'), 0) AS DECIMAL(28,2)) AS credit_total,
       CAST(COALESCE(SUM(amount) FILTER (WHERE entry_type = 'CR'), 0)
            - COALESCE(SUM(amount) FILTER (WHERE entry_type = 'DR'), 0) AS DECIMAL(28,2)) AS net_change
FROM ({SILVER_LEDGER_SQL}) WHERE entry_type IN ('DR', 'CR')
GROUP BY 1, 2, 3
"""

ACCOUNT_STATEMENT_SQL = f"""
WITH s AS (SELECT *, CASE WHEN entry_type = 'CR' THEN coalesce(amount, 0) ELSE -coalesce(amount, 0) END AS signed
           FROM ({SILVER_LEDGER_SQL}) WHERE entry_type IN ('DR', 'CR'))
SELECT account_id, row_number() OVER w AS line_no, ledger_entry_id, transaction_id, transaction_timestamp, entry_type, amount,
       CAST(sum(signed) OVER (w ROWS UNBOUNDED PRECEDING) AS DECIMAL(28,2)) AS running_balance
FROM s WINDOW w AS (PARTITION BY account_id ORDER BY transaction_timestamp, ledger_entry_id)
"""

GL_TRIAL_BALANCE_SQL = f"""
WITH RECURSIVE s AS (SELECT gl_account_code AS gl_code,
    coalesce(sum(equivalent_base_amount) FILTER (WHERE entry_type = 'DR'), 0) AS own_debit,
    coalesce(sum(equivalent_base_amount) FILTER (WHERE entry_type = 'CR'), 0) AS own_credit
  FROM ({SILVER_LEDGER_SQL}) GROUP BY 1),
r AS (SELECT coalesce(c.gl_code, s.gl_code) AS gl_code, c.gl_name, c.account_type, c.parent_gl_code,
             coalesce(own_debit, 0) AS own_debit, coalesce(own_credit, 0) AS own_credit
      FROM ref_gl_accounts c FULL JOIN s ON c.gl_code = s.gl_code),
up AS (SELECT gl_code, gl_code AS above FROM r
       UNION SELECT up.gl_code, r.parent_gl_code FROM up JOIN r ON up.above = r.gl_code WHERE r.parent_gl_code IS NOT NULL),
t AS (SELECT above AS gl_code, sum(own_debit) AS total_debit, sum(own_credit) AS total_credit
      FROM up JOIN r USING (gl_code) GROUP BY 1)
SELECT r.*, total_debit, total_credit, total_debit - total_credit AS balance FROM r JOIN t USING (gl_code)
"""

ATM_DAILY_CASH_DEMAND_SQL = f"""
SELECT atm_id, CAST(transaction_timestamp AS DATE) AS txn_date, COUNT(*) AS withdrawal_count,
       CAST(SUM(withdrawal_amount) AS DECIMAL(28,2)) AS withdrawal_total,
       CAST(COALESCE(SUM(atm_service_fee), 0) AS DECIMAL(28,2)) AS fee_total
FROM ({ATM_WITHDRAWAL_MART_SQL}) GROUP BY 1, 2
"""

ATM_UNMATCHED_WITHDRAWALS_SQL = f"""
WITH s AS (SELECT * FROM ({SILVER_LEDGER_SQL}) WHERE channel_code = '100'),
dr AS (SELECT * FROM s WHERE entry_type = 'DR' AND transaction_type_code = '001' AND processing_system_code = '200'),
cr AS (SELECT transaction_id, transaction_timestamp AS credit_ts FROM s
       WHERE entry_type = 'CR' AND transaction_type_code = '001' AND processing_system_code = '201'),
j AS (SELECT dr.ledger_entry_id, dr.transaction_id, dr.transaction_timestamp, dr.account_id AS customer_account_id,
             dr.amount AS withdrawal_amount, COUNT(cr.credit_ts) AS credits,
             MIN(abs(epoch_us(cr.credit_ts) - epoch_us(dr.transaction_timestamp)) / 6e7) AS closest
      FROM dr LEFT JOIN cr ON dr.transaction_id = cr.transaction_id GROUP BY 1, 2, 3, 4, 5)
SELECT transaction_id, transaction_timestamp, customer_account_id, withdrawal_amount,
       closest AS closest_credit_delay_minutes,
       CASE WHEN credits = 0 THEN 'no_credit_leg' ELSE 'credit_outside_window' END AS status
FROM j WHERE credits = 0 OR closest > 10
"""
