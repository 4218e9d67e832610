import os
import time

import pytest

from pyspark.sql import functions as F

from ledgerworks.plans.banking import load_dims
from ledgerworks.sources.tables import read_table
from ledgerworks.streaming import ledger_stream as ls
from tests.oracle import assert_matches_sql, rows_of


def test_bronze_matches_reference_sql(spark, small):
    assert_matches_sql(ls.run_ledger_stream_bronze(spark, small), small, ls.LEDGER_STREAM_BRONZE_SQL)


def test_stream_mart_matches_reference_sql(spark, small):
    assert_matches_sql(ls.run_atm_withdrawal_stream(spark, small), small, ls.ATM_WITHDRAWAL_STREAM_SQL)


def test_hourly_totals_match_reference_sql(spark, small):
    assert_matches_sql(ls.run_atm_hourly_stream_totals(spark, small), small, ls.ATM_HOURLY_STREAM_TOTALS_SQL)


def _land_in_files(spark, small, folder, n, newest_first=False):
    raw = read_table(spark, small, "ledger_topic")
    lo, hi = raw.agg(F.min("offset"), F.max("offset")).first()
    step = (hi - lo) // n + 1
    slices = list(range(n))[::-1] if newest_first else range(n)
    for pos, i in enumerate(slices):
        raw.filter((F.col("offset") >= lo + i * step) & (F.col("offset") < lo + (i + 1) * step)) \
            .coalesce(1).write.parquet(os.path.join(folder, f"part{pos:03d}"))
        if newest_first:
            time.sleep(1.1)  # distinct modification times keep the files in this order
    return raw


def test_bronze_restart_neither_loses_nor_repeats(spark, small, tmp_path):
    landing = str(tmp_path / "landing")
    raw = _land_in_files(spark, small, landing, 4)
    out, chk = str(tmp_path / "bronze"), str(tmp_path / "chk")
    src = ls.file_stream(spark, f"{landing}/part*/*.parquet", max_files_per_trigger=1)
    q = ls.start_bronze(src, out, chk, {"processingTime": "0 seconds"})
    while q.lastProgress is None or q.lastProgress["batchId"] < 1:
        q.awaitTermination(0.5)
    q.stop()
    partial = spark.read.parquet(out).count()
    q = ls.start_bronze(ls.file_stream(spark, f"{landing}/part*/*.parquet", max_files_per_trigger=1),
                        out, chk, {"availableNow": True})
    ls.run_until_caught_up(q)
    final = spark.read.parquet(out)
    assert partial <= final.count()
    assert rows_of(final.select(*ls.BRONZE_COLUMNS)) == rows_of(ls.bronze_records(raw))


def test_hourly_totals_restart_does_not_double_count(spark, small, tmp_path):
    landing = str(tmp_path / "landing")
    raw = _land_in_files(spark, small, landing, 3)
    dims = load_dims(spark, small)
    partials, chk = str(tmp_path / "partials"), str(tmp_path / "chk")
    for _ in range(2):
        src = ls.file_stream(spark, f"{landing}/part*/*.parquet", max_files_per_trigger=1)
        ls.run_until_caught_up(ls.start_hourly_totals(ls.atm_withdrawal_stream(src, dims), partials, chk,
                                                      {"availableNow": True}))
    streamed = ls.hourly_totals(spark.read.parquet(partials))
    batch = ls.hourly_totals(ls.hourly_partials(ls.batch_withdrawal_pairs(raw, dims)))
    assert rows_of(streamed) == rows_of(batch)


def test_late_leg_is_dropped_across_batches(spark, small, tmp_path):
    # Made-up legs: T1 matches in one batch; T2's credit arrives two batches
    # after the watermark passed its debit (late input is judged against the
    # previous batch's watermark), so the stream drops it.
    def rec(txn, etype, ts, off):
        v = ('{"schema": {}, "payload": {"TRANSACTION_ID": "%s", "ENTRY_TYPE": "%s", "TRANSACTION_TYPE_CODE": "001",'
             ' "TRANSACTION_TIMESTAMP": "%s", "ACCOUNT_ID": 1, "AMOUNT": 10.0, "CHANNEL_CODE": "100"}}'
             % (txn, etype, ts))
        return (b"k", v.encode(), "corebank.public.financial_ledger", 0, off, None, 0)

    from ledgerworks.sources.change_topic import RAW_TOPIC_SCHEMA

    batches = [
        [rec("T1", "DR", "2024-01-01 10:00:00", 1), rec("T1", "CR", "2024-01-01 10:00:05", 2),
         rec("T2", "DR", "2024-01-01 10:01:00", 3)],
        [rec("T3", "DR", "2024-01-01 12:00:00", 4), rec("T3", "CR", "2024-01-01 12:00:01", 5)],
        [rec("T4", "DR", "2024-01-01 12:00:02", 6)],
        [rec("T2", "CR", "2024-01-01 10:01:30", 7)],
    ]
    landing = str(tmp_path / "landing")
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, RAW_TOPIC_SCHEMA).coalesce(1).write.parquet(f"{landing}/part{i:03d}")
        time.sleep(1.1)  # distinct modification times keep the files in arrival order
    dims = load_dims(spark, small)
    src = ls.file_stream(spark, f"{landing}/part*/*.parquet", max_files_per_trigger=1)
    out, chk = str(tmp_path / "out"), str(tmp_path / "chk")
    ls.run_until_caught_up(ls.start_atm_mart(ls.atm_withdrawal_stream(src, dims), out, chk, {"availableNow": True}))
    streamed = spark.read.parquet(out)
    assert sorted(r.transaction_id for r in streamed.collect()) == ["T1", "T3"]
    everything = spark.read.parquet(landing + "/part*")
    dropped = ls.dropped_pairs(ls.batch_withdrawal_pairs(everything, dims).select(*ls.STREAM_MART_COLUMNS),
                               streamed)
    assert [r.transaction_id for r in dropped.collect()] == ["T2"]


@pytest.mark.parametrize("newest_first", [False, True])
def test_streamed_change_apply_equals_batch_apply(spark, small, tmp_path, newest_first):
    from ledgerworks.plans import cdc

    landing = str(tmp_path / "landing")
    raw = _land_in_files(spark, small, landing, 3, newest_first)
    root, chk = str(tmp_path / "ledger_current"), str(tmp_path / "chk")
    src = ls.file_stream(spark, f"{landing}/part*/*.parquet", max_files_per_trigger=1)
    ls.run_until_caught_up(ls.start_change_apply(src, cdc.ledger_changes, "ledger_entry_id",
                                                 cdc.LEDGER_CURRENT_COLUMNS, root, chk, {"availableNow": True}))
    assert rows_of(ls.read_current(spark, root, cdc.LEDGER_CURRENT_COLUMNS)) == rows_of(cdc.current_ledger(raw))


def test_change_apply_restart_continues_from_its_checkpoint(spark, small, tmp_path):
    from ledgerworks.plans import cdc

    landing = str(tmp_path / "landing")
    raw = _land_in_files(spark, small, landing, 4)
    root, chk = str(tmp_path / "ledger_current"), str(tmp_path / "chk")

    def start(trigger):
        src = ls.file_stream(spark, f"{landing}/part*/*.parquet", max_files_per_trigger=1)
        return ls.start_change_apply(src, cdc.ledger_changes, "ledger_entry_id", cdc.LEDGER_CURRENT_COLUMNS,
                                     root, chk, trigger)

    q = start({"processingTime": "0 seconds"})
    while q.lastProgress is None or q.lastProgress["batchId"] < 1:
        q.awaitTermination(0.5)
    q.stop()
    ls.run_until_caught_up(start({"availableNow": True}))
    current = ls.read_current(spark, root, cdc.LEDGER_CURRENT_COLUMNS)
    assert rows_of(current) == rows_of(cdc.current_ledger(raw))


def test_unpaired_debits_equal_a_batch_check(spark, small):
    found = ls.run_atm_unpaired_withdrawal_stream(spark, small)
    raw = read_table(spark, small, "ledger_topic")
    debit, credit = ls.withdrawal_legs(raw)
    alone = debit.join(credit, ls._same_withdrawal(), "left_anti")
    newest = min(leg.agg(F.max(time)).first()[0] for leg, time in ((debit, "dr_time"), (credit, "cr_time")))
    # A debit is over when the watermark, ten minutes behind the slower leg, has left its match window.
    over = alone.filter(F.col("dr_time") < F.lit(newest) - F.expr("INTERVAL 21 MINUTES"))
    ids = lambda df, c: sorted(r[0] for r in df.select(c).collect())
    reported = ids(found, "transaction_id")
    assert set(ids(over, "dr_transaction_id")) <= set(reported) and len(reported) > 0
    assert not set(reported) - set(ids(alone, "dr_transaction_id"))


def test_closed_hours_are_final(spark, small):
    closed = {(r.atm_id, r.window_start): (r.window_end, r.withdrawal_count, round(r.withdrawal_total, 2)) for r in ls.run_atm_closed_hours_stream(spark, small).collect()}
    totals = {(r.atm_id, r.window_start): (r.window_end, r.withdrawal_count, round(r.withdrawal_total, 2)) for r in ls.run_atm_hourly_stream_totals(spark, small).collect()}
    assert closed and closed.items() <= totals.items()
    last = max(start for _, start in closed)
    assert all(key in closed for key in totals if key[1] <= last)
