"""Change-data apply from the core-banking change topic.

Records of the ledger and accounts topics are decoded from their JSON
envelopes, the last record per entity key wins (broker time, then
partition, then offset), flagged deletes remove the key and tombstones are
skipped.  The same functions apply a topic on top of an initial snapshot,
route each topic to its own table, and build type-2 history from
successive loads of current state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerworks.functions.timestamps import parse_wall_clock
from ledgerworks.operators.cdc import apply_changes, latest_events, live
from ledgerworks.operators.sequences import missing_ranges
from ledgerworks.plans.banking import account_master, run_silver_ledger
from ledgerworks.session import fresh_path
from ledgerworks.sources import change_topic as ct
from ledgerworks.sources.tables import read_table

EVENT_ORDER = ["broker_timestamp", "partition", "offset"]

LEDGER_CURRENT_COLUMNS = [
    "ledger_entry_id", "transaction_id", "transaction_timestamp", "account_id", "amount", "entry_type",
    "transaction_type_code", "channel_code", "transaction_status_code", "last_updated_date",
]
ACCOUNT_COLUMNS = ["account_id", "account_number", "account_status", "current_balance", "last_updated_date"]

# Topic -> (target table, entity key) for routed apply.
TOPIC_TABLES = {
    ct.LEDGER_TOPIC: ("ledger_current", "ledger_entry_id"),
    ct.ACCOUNTS_TOPIC: ("accounts_current", "account_id"),
}


def ledger_records(raw: DataFrame) -> DataFrame:
    """Decoded ledger-topic records (tombstones dropped, bad values kept null)."""
    recs = ct.with_envelope(ct.select_topics(raw, [ct.LEDGER_TOPIC]), ct.LEDGER_WIRE_FIELDS)
    return recs.filter(F.col("value").isNotNull())


def ledger_changes(raw: DataFrame) -> DataFrame:
    """Parseable ledger change events with typed current-state columns."""
    p = F.col("payload")
    return ledger_records(raw).filter(ct.is_parsed()).select(
        *ct.coordinates(),
        p["LEDGER_ENTRY_ID"].alias("ledger_entry_id"),
        p["TRANSACTION_ID"].alias("transaction_id"),
        parse_wall_clock(p["TRANSACTION_TIMESTAMP"]).alias("transaction_timestamp"),
        p["ACCOUNT_ID"].alias("account_id"),
        p["AMOUNT"].alias("amount"),
        p["ENTRY_TYPE"].alias("entry_type"),
        p["TRANSACTION_TYPE_CODE"].alias("transaction_type_code"),
        p["CHANNEL_CODE"].alias("channel_code"),
        p["TRANSACTION_STATUS_CODE"].alias("transaction_status_code"),
        parse_wall_clock(p["LAST_UPDATED_DATE"]).alias("last_updated_date"),
        p["__deleted"].alias("__deleted"),
    )


def account_changes(raw: DataFrame) -> DataFrame:
    """Parseable account change events with typed columns."""
    recs = ct.with_envelope(ct.select_topics(raw, [ct.ACCOUNTS_TOPIC]), ct.ACCOUNT_WIRE_FIELDS)
    p = F.col("payload")
    return recs.filter(ct.is_parsed()).select(
        *ct.coordinates(),
        p["account_id"].alias("account_id"),
        p["account_number"].alias("account_number"),
        p["account_status"].alias("account_status"),
        p["current_balance"].alias("current_balance"),
        parse_wall_clock(p["last_updated_date"], ["plain"]).alias("last_updated_date"),
        p["__deleted"].alias("__deleted"),
    )


def winners(changes: DataFrame, key: str) -> DataFrame:
    """Last event per key (deletes included)."""
    return latest_events(changes.filter(F.col(key).isNotNull()), [key], EVENT_ORDER)


def current_ledger(raw: DataFrame) -> DataFrame:
    """Current ledger state from the topic: live winners per entry."""
    return live(winners(ledger_changes(raw), "ledger_entry_id")).select(*LEDGER_CURRENT_COLUMNS)


def current_accounts(raw: DataFrame) -> DataFrame:
    """Current accounts from the topic: live winners per account."""
    return live(winners(account_changes(raw), "account_id")).select(*ACCOUNT_COLUMNS)


def apply_to_base(base: DataFrame, raw: DataFrame) -> DataFrame:
    """Initial snapshot then changes: apply the ledger topic on top of ``base``."""
    w = winners(ledger_changes(raw), "ledger_entry_id")
    return apply_changes(base.select(*LEDGER_CURRENT_COLUMNS), w, ["ledger_entry_id"])


def base_from_silver(silver: DataFrame) -> DataFrame:
    """Silver ledger projected to the current-state columns (amount as double)."""
    return silver.select(*[F.col(c).cast("double").alias(c) if c == "amount" else F.col(c)
                           for c in LEDGER_CURRENT_COLUMNS])


def routed_apply(raw: DataFrame) -> dict[str, tuple[str, DataFrame, DataFrame]]:
    """Per mapped topic: (topic, parsed records, applied current table).

    Records of topics outside :data:`TOPIC_TABLES` are ignored.
    """
    kept = ct.select_topics(raw, list(TOPIC_TABLES))
    return {
        "ledger_current": (ct.LEDGER_TOPIC, ledger_changes(kept), current_ledger(kept)),
        "accounts_current": (ct.ACCOUNTS_TOPIC, account_changes(kept), current_accounts(kept)),
    }


def routing_report(raw: DataFrame, write_to: str | None = None) -> DataFrame:
    """Rows applied per target table; optionally writes each table under ``write_to``."""
    rows = []
    for target, (topic, records, current) in routed_apply(raw).items():
        if write_to:
            current.write.mode("errorifexists").parquet(f"{write_to}/{target}")
            current = raw.sparkSession.read.parquet(f"{write_to}/{target}")
        # Both counts in one aggregation over the tagged union of the two inputs.
        tagged = records.select(F.lit(1).alias("r"), F.lit(0).alias("c")).unionByName(
            current.select(F.lit(0).alias("r"), F.lit(1).alias("c"))
        )
        counts = tagged.agg(F.coalesce(F.sum("r"), F.lit(0)).cast("bigint").alias("records"),
                            F.coalesce(F.sum("c"), F.lit(0)).cast("bigint").alias("current_rows"))
        rows.append(counts.select(F.lit(target).alias("target_table"), F.lit(topic).alias("source_topic"),
                                  "records", "current_rows"))
    return rows[0].unionByName(rows[1])


def timestamp_parsing(raw: DataFrame) -> DataFrame:
    """Raw and parsed transaction time of every parseable ledger record."""
    recs = ledger_records(raw).filter(ct.is_parsed())
    rawc = F.col("payload")["TRANSACTION_TIMESTAMP"]
    return recs.select("topic", "partition", "offset", rawc.alias("raw"), parse_wall_clock(rawc).alias("parsed"))


def read_topic(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "ledger_topic")


def run_topic_offset_gaps(spark: SparkSession, base: str) -> DataFrame:
    """Offset ranges of each topic and partition that never arrived; every record counts, whatever its value."""
    return missing_ranges(read_topic(spark, base), ["topic", "partition"], "offset", "timestamp")


def run_ledger_cdc_apply(spark: SparkSession, base: str) -> DataFrame:
    return current_ledger(read_topic(spark, base))


def run_accounts_cdc_apply(spark: SparkSession, base: str) -> DataFrame:
    return current_accounts(read_topic(spark, base))


def run_account_master(spark: SparkSession, base: str) -> DataFrame:
    """Account master from the accounts topic, the silver ledger and the chart of accounts."""
    silver = run_silver_ledger(spark, base, ["account_id", "currency_code", "gl_account_code", "transaction_timestamp"])
    return account_master(current_accounts(read_topic(spark, base)), silver, read_table(spark, base, "ref_gl_accounts"))


def run_cdc_topic_routing(spark: SparkSession, base: str, write_to: str | None = None) -> DataFrame:
    """Write each mapped table under ``write_to`` (by default a new folder) and report its rows."""
    return routing_report(read_topic(spark, base), write_to or fresh_path(spark, "routed"))


def run_ledger_initial_snapshot_plus_changes(spark: SparkSession, base: str) -> DataFrame:
    silver = run_silver_ledger(spark, base, LEDGER_CURRENT_COLUMNS)
    return apply_to_base(base_from_silver(silver), read_topic(spark, base))


def run_ledger_timestamp_parsing(spark: SparkSession, base: str) -> DataFrame:
    return timestamp_parsing(read_topic(spark, base))


def run_ledger_stream_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Batch form of the quarantine split over both topics."""
    raw = read_topic(spark, base)
    return ct.quarantine(ct.with_envelope(raw, ct.LEDGER_WIRE_FIELDS))


# ---------------------------------------------------------------- reference SQL

_LEDGER_EVENTS_SQL = f"""
SELECT broker_timestamp, "partition", "offset", ledger_entry_id, transaction_id,
       {ct.wall_clock_sql('transaction_timestamp')} AS transaction_timestamp, account_id, amount, entry_type,
       transaction_type_code, channel_code, transaction_status_code,
       {ct.wall_clock_sql('last_updated_date')} AS last_updated_date, __deleted
FROM ({ct.decoded_records_sql([ct.LEDGER_TOPIC], ct.LEDGER_WIRE_FIELDS)}) WHERE ledger_entry_id IS NOT NULL
"""

_LEDGER_WINNERS_SQL = f"""
SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ledger_entry_id
                ORDER BY broker_timestamp DESC, "partition" DESC, "offset" DESC) AS rn
               FROM ({_LEDGER_EVENTS_SQL})) WHERE rn = 1
"""

_CUR = ", ".join(LEDGER_CURRENT_COLUMNS)

LEDGER_CDC_APPLY_SQL = f"""
SELECT {_CUR} FROM ({_LEDGER_WINNERS_SQL}) WHERE __deleted IS DISTINCT FROM 'true'
"""

_ACCOUNT_WINNERS_SQL = f"""
SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY account_id
                ORDER BY broker_timestamp DESC, "partition" DESC, "offset" DESC) AS rn
               FROM ({ct.decoded_records_sql([ct.ACCOUNTS_TOPIC], ct.ACCOUNT_WIRE_FIELDS)})
               WHERE account_id IS NOT NULL) WHERE rn = 1
"""

ACCOUNTS_CDC_APPLY_SQL = f"""
SELECT account_id, account_number, account_status, current_balance,
       try_strptime(last_updated_date, '%Y-%m-%d %H:%M:%S') AS last_updated_date
FROM ({_ACCOUNT_WINNERS_SQL}) WHERE __deleted IS DISTINCT FROM 'true'
"""

CDC_TOPIC_ROUTING_SQL = f"""
SELECT 'ledger_current' AS target_table, '{ct.LEDGER_TOPIC}' AS source_topic,
       (SELECT COUNT(*) FROM ({ct.decoded_records_sql([ct.LEDGER_TOPIC], ct.LEDGER_WIRE_FIELDS)})) AS records,
       (SELECT COUNT(*) FROM ({LEDGER_CDC_APPLY_SQL})) AS current_rows
UNION ALL
SELECT 'accounts_current', '{ct.ACCOUNTS_TOPIC}',
       (SELECT COUNT(*) FROM ({ct.decoded_records_sql([ct.ACCOUNTS_TOPIC], ct.ACCOUNT_WIRE_FIELDS)})),
       (SELECT COUNT(*) FROM ({ACCOUNTS_CDC_APPLY_SQL}))
"""

LEDGER_TIMESTAMP_PARSING_SQL = f"""
SELECT topic, "partition", "offset", transaction_timestamp AS raw,
       {ct.wall_clock_sql('transaction_timestamp')} AS parsed
FROM ({ct.decoded_records_sql([ct.LEDGER_TOPIC], ct.LEDGER_WIRE_FIELDS)})
"""


def _initial_plus_changes_sql() -> str:
    from ledgerworks.plans.banking import SILVER_LEDGER_SQL

    cols = ", ".join(f"CAST({c} AS DOUBLE) AS {c}" if c == "amount" else c for c in LEDGER_CURRENT_COLUMNS)
    return f"""
WITH w AS ({_LEDGER_WINNERS_SQL}),
b AS (SELECT {cols} FROM ({SILVER_LEDGER_SQL}))
SELECT * FROM b WHERE ledger_entry_id NOT IN (SELECT ledger_entry_id FROM w)
UNION ALL SELECT {_CUR} FROM w WHERE __deleted IS DISTINCT FROM 'true'
"""


LEDGER_INITIAL_SNAPSHOT_PLUS_CHANGES_SQL = _initial_plus_changes_sql()

LEDGER_STREAM_QUARANTINE_SQL = """
SELECT topic, "partition", "offset", "timestamp" AS broker_timestamp, decode(value) AS raw_value
FROM ledger_topic
WHERE value IS NOT NULL AND NOT COALESCE(
      CASE WHEN json_valid(decode(value)) THEN json_type(decode(value), '$.payload') = 'OBJECT' END, false)
"""

TOPIC_OFFSET_GAPS_SQL = """
SELECT topic, "partition", before + 1 AS first_missing, "offset" - 1 AS last_missing, "offset" - before - 1 AS missing, seen_before, seen_after
FROM (SELECT topic, "partition", "offset", "timestamp" AS seen_after, lag("offset") OVER w AS before, lag("timestamp") OVER w AS seen_before
      FROM (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM ledger_topic) WINDOW w AS (PARTITION BY topic, "partition" ORDER BY "offset"))
WHERE "offset" - before > 1
"""
