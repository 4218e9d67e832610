import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerworks.operators.sequences import missing_ranges
from ledgerworks.plans import cdc
from ledgerworks.plans.change_feed import load_row_changes
from ledgerworks.sources import change_topic as ct
from tests.oracle import assert_matches_sql, rows_of

CASES = [
    (cdc.run_ledger_cdc_apply, cdc.LEDGER_CDC_APPLY_SQL),
    (cdc.run_accounts_cdc_apply, cdc.ACCOUNTS_CDC_APPLY_SQL),
    (cdc.run_cdc_topic_routing, cdc.CDC_TOPIC_ROUTING_SQL),
    (cdc.run_ledger_timestamp_parsing, cdc.LEDGER_TIMESTAMP_PARSING_SQL),
    (cdc.run_ledger_initial_snapshot_plus_changes, cdc.LEDGER_INITIAL_SNAPSHOT_PLUS_CHANGES_SQL),
    (cdc.run_ledger_stream_quarantine, cdc.LEDGER_STREAM_QUARANTINE_SQL),
    (cdc.run_topic_offset_gaps, cdc.TOPIC_OFFSET_GAPS_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, small, fn, sql):
    assert_matches_sql(fn(spark, small), small, sql)


def test_replaying_records_changes_nothing(spark, small):
    raw = cdc.read_topic(spark, small)
    # Redeliver every record again at a later offset with the same broker time.
    replay = raw.withColumn("offset", F.col("offset") + F.lit(10**9))
    assert rows_of(cdc.current_ledger(raw.unionByName(replay))) == rows_of(cdc.current_ledger(raw))


def test_quarantine_partitions_records(spark, small):
    raw = ct.with_envelope(cdc.read_topic(spark, small), ct.LEDGER_WIRE_FIELDS)
    total = raw.count()
    parts = raw.filter(ct.is_tombstone()).count() + raw.filter(ct.is_parsed()).count() + \
        raw.filter(ct.is_malformed()).count()
    assert parts == total


def test_delete_then_tombstone(spark):
    # Made-up change records: an insert, a flagged delete, then its tombstone.
    def rec(key, value, off):
        return (key.encode(), None if value is None else value.encode(), ct.ACCOUNTS_TOPIC, 0, off,
                None, 0)

    ins = '{"schema": {}, "payload": {"account_id": 7, "account_status": "ACTIVE", "__deleted": "false"}}'
    dele = '{"schema": {}, "payload": {"account_id": 7, "account_status": "ACTIVE", "__deleted": "true"}}'
    other = '{"schema": {}, "payload": {"account_id": 8, "account_status": "DORMANT", "__deleted": "false"}}'
    rows = [rec('{"account_id": 7}', ins, 1), rec('{"account_id": 7}', dele, 2), rec('{"account_id": 7}', None, 3),
            rec('{"account_id": 8}', other, 4), rec('{"account_id": 9}', '{"schema": {}, "payl', 5)]
    raw = spark.createDataFrame(rows, ct.RAW_TOPIC_SCHEMA).withColumn(
        "timestamp", F.lit("2024-01-01 00:00:00").cast("timestamp_ntz"))
    out = cdc.current_accounts(raw).collect()
    assert [(r.account_id, r.account_status) for r in out] == [(8, "DORMANT")]


def test_unwrap_row_change(spark):
    # Made-up unflattened change records: create, update, delete of one account.
    def rec(op, before, after, off):
        b = "null" if before is None else '{"account_id": 5, "account_status": "%s"}' % before
        a = "null" if after is None else '{"account_id": 5, "account_status": "%s"}' % after
        v = '{"schema": {}, "payload": {"before": %s, "after": %s, "op": "%s", "ts_ms": 1}}' % (b, a, op)
        return (b"k", v.encode(), ct.ACCOUNTS_TOPIC, 0, off, None, 0)

    raw = spark.createDataFrame([rec("c", None, "NEW", 1), rec("u", "NEW", "ACTIVE", 2), rec("d", "ACTIVE", None, 3)],
                                ct.RAW_TOPIC_SCHEMA)
    out = ct.unwrap_row_change(raw, ct.ACCOUNT_WIRE_FIELDS).select(
        "offset", F.col("payload.account_status").alias("s"), F.col("payload.__deleted").alias("d")
    ).orderBy("offset").collect()
    assert [(r.s, r.d) for r in out] == [("NEW", "false"), ("ACTIVE", "false"), ("ACTIVE", "true")]


def test_only_one_whole_object_with_a_payload_is_decoded(spark):
    # Made-up values; only the first is a valid envelope.
    good = '{"schema": {}, "payload": {"LEDGER_ENTRY_ID": "E1"}}'
    bad = [good + " tail", good + good, good + "," + good, good[:-5], good.replace('"', "'"), "[]", "7", "", '{"payload": 3}',
           good + "]", good + "] tail", good + "}", good[:-2] + ', "AMOUNT": NaN}}', good[:-1] + ', "__end": 1}]', "null", good + ", null"]
    rows = [(None, v.encode(), ct.LEDGER_TOPIC, 0, i, None, 0) for i, v in enumerate([good, *bad])]
    raw = spark.createDataFrame(rows, ct.RAW_TOPIC_SCHEMA)
    decoded = ct.with_envelope(raw, ct.LEDGER_WIRE_FIELDS)
    assert [r.offset for r in decoded.filter(ct.is_parsed()).collect()] == [0]
    assert sorted(r.offset for r in ct.quarantine(decoded).collect()) == list(range(1, len(rows)))


def test_times_end_where_the_text_ends_and_have_sixty_seconds(spark):
    from ledgerworks.functions.timestamps import parse_wall_clock

    texts = ["2024-01-01 10:00:59", "2024-01-01 10:00:60", "2024-01-01 10:00:59\n", "2024-01-01T10:00:00.000Z\n"]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_wall_clock("t").isNotNull().alias("ok"))
    assert [r.ok for r in df.collect()] == [True, False, False, False]


def test_gaps_are_found_across_spans(spark):
    rows = [(k, n, n) for k in ("a", "b") for n in (3, 4, 4, 9, 10, 11, 57, 58, 10**12)] + [("c", 7, 7), ("a", None, 1)]
    gaps = missing_ranges(spark.createDataFrame(rows, "k string, n long, at long"), ["k"], "n", "at", span=10).collect()
    expected = [(5, 8, 4, 4, 9), (12, 56, 45, 11, 57), (59, 10**12 - 1, 10**12 - 59, 58, 10**12)]
    assert sorted((r.k, r.first_missing, r.last_missing, r.missing) for r in gaps) == [(k, *e[:3]) for k in "ab" for e in expected]
    assert {(r.seen_before, r.seen_after) for r in gaps if r.last_missing < 100} == {e[3:] for e in expected[:2]}


def test_fields_found_in_records_become_columns(spark, tmp_path):
    # Made-up row changes whose fields grow, change their type and go.
    def feed(*records):
        rows = [(None if v is None else v.encode(), dt.datetime(2024, 1, 1), 0, offset) for offset, v in records]
        return spark.createDataFrame(rows, "value binary, timestamp timestamp_ntz, partition int, offset long")

    change = lambda after, before="null", op="u": '{"schema": {}, "payload": {"before": %s, "after": %s, "op": "%s"}}' % (before, after, op)
    first = [(1, change('{"id": 1, "n": 5, "void": null}')), (2, change('{"id": 2, "n": 6}')), (3, None), (4, "{"), (5, "[]"), (6, change("null"))]
    later = [(8, change('{"id": 1, "it\'s": {"a": 1}}')), (9, change("null", '{"id": 2, "n": 0.5}', "d")), (7, change('{"id": 2, "n": 9}')), (10, change('{"n": 1}'))]
    load_row_changes(feed(*first), str(tmp_path / "a"), "id")
    several = load_row_changes(feed(*later), str(tmp_path / "a"), "id")
    assert {r.id: (r.n, r["it's"], r["__deleted"]) for r in several.collect()} == {1: (None, '{"a":1}', "false"), 2: (0.5, None, "true")}
    at_once = load_row_changes(feed(*first, *later), str(tmp_path / "b"), "id")
    assert sorted(at_once.columns) == sorted(several.columns) and rows_of(at_once.select(*several.columns)) == rows_of(several)
    again = load_row_changes(feed(*first), str(tmp_path / "b"), "id")  # an old load that comes once more changes nothing
    assert rows_of(again.select(*several.columns)) == rows_of(several)
