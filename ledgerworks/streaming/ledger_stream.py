"""Streaming jobs on the ledger change topic.

* bronze ingestion: decode and flatten every ledger record, append to a
  bronze table with a checkpoint (restarts neither lose nor repeat records);
* streaming ATM mart: customer debits and ATM cash credits of withdrawals
  matched on ``transaction_id`` within ten minutes of each other, both legs
  under a ten-minute event-time watermark so join state stays bounded, then
  enriched with static ATM, branch, type and channel tables;
* a console monitor on the same result, and hourly cash totals per ATM
  maintained idempotently per micro-batch.

The raw stream is an argument: a broker source
(``spark.readStream.format("kafka")``) in production, a file source over
landed topic files in tests; both carry the same columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerworks.functions.timestamps import parse_time, parse_wall_clock
from ledgerworks.operators.cdc import DELETED, latest_events, live
from ledgerworks.operators.keyed_table import merge_keyed, read_keyed
from ledgerworks.plans.banking import load_dims
from ledgerworks.sources import change_topic as ct
from ledgerworks.session import fresh_path

WATERMARK = "10 minutes"
MATCH_WINDOW_MINUTES = 10
TRIGGER_INTERVAL = "10 seconds"

STREAM_MART_COLUMNS = [
    "transaction_id", "transaction_timestamp", "customer_account_id", "atm_account_id", "atm_id",
    "location_name", "branch_id", "branch_name", "type_code", "type_name", "channel_code", "channel_name",
    "withdrawal_amount",
]


def broker_stream(spark: SparkSession, servers: str, topics: list[str], extra: dict | None = None,
                  max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Change-topic stream from a broker, from the earliest offsets.

    Data loss on the broker (expired offsets) does not stop the job.  A
    micro-batch reads all that has arrived unless ``max_offsets_per_trigger``
    bounds it.  Such a bound cuts a backlog into several batches, and since the
    watermark moves between them, a leg that one batch would have matched can
    then count as late and be dropped.  Requires the broker connector on the
    classpath.
    """
    opts = {"kafka.bootstrap.servers": servers, "subscribe": ",".join(topics),
            "startingOffsets": "earliest", "failOnDataLoss": "false"}
    if max_offsets_per_trigger:
        opts["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    opts.update(extra or {})
    raw = spark.readStream.format("kafka").options(**opts).load()
    return raw.withColumn("timestamp", F.col("timestamp").cast("timestamp_ntz"))


def file_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Change-topic stream over landed Parquet files at ``path`` (a glob is allowed)."""
    reader = spark.readStream.schema(ct.RAW_TOPIC_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


# ---------------------------------------------------------------- bronze

BRONZE_COLUMNS = ["topic", "partition", "offset", "broker_timestamp"] + [
    n.lower() for n, _ in ct.LEDGER_WIRE_FIELDS
]


def bronze_records(raw: DataFrame) -> DataFrame:
    """Every non-tombstone ledger record, payload flattened, wire types kept.

    A value that is not a valid envelope still yields its row, with all
    payload fields null.
    """
    recs = ct.with_envelope(ct.select_topics(raw, [ct.LEDGER_TOPIC]), ct.LEDGER_WIRE_FIELDS)
    return recs.filter(F.col("value").isNotNull()).select(
        *ct.coordinates(), *ct.flatten_payload(ct.LEDGER_WIRE_FIELDS)
    )


def start_bronze(raw: DataFrame, table_path: str, checkpoint: str, trigger: dict | None = None):
    """Checkpointed append of :func:`bronze_records` to a Parquet table."""
    w = (bronze_records(raw).writeStream.format("parquet").outputMode("append")
         .option("checkpointLocation", checkpoint).trigger(**(trigger or {"processingTime": TRIGGER_INTERVAL})))
    return w.start(table_path)


def start_quarantine(raw: DataFrame, table_path: str, checkpoint: str, trigger: dict | None = None):
    """Append malformed records with their raw text; the stream keeps running."""
    bad = ct.quarantine(ct.with_envelope(raw, ct.LEDGER_WIRE_FIELDS))
    w = (bad.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
         .trigger(**(trigger or {"processingTime": TRIGGER_INTERVAL})))
    return w.start(table_path)


# ---------------------------------------------------------------- ATM mart

def withdrawal_legs(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Debit and credit legs of type-001 withdrawals with parsed event time.

    Records whose time does not parse are dropped.  Each leg carries a
    ten-minute watermark on its event time.
    """
    recs = ct.with_envelope(ct.select_topics(raw, [ct.LEDGER_TOPIC]), ct.LEDGER_WIRE_FIELDS)
    p = F.col("payload")
    legs = recs.filter(ct.is_parsed()).select(
        p["TRANSACTION_ID"].alias("transaction_id"),
        parse_time(p["TRANSACTION_TIMESTAMP"]).alias("event_time"),
        parse_wall_clock(p["TRANSACTION_TIMESTAMP"]).alias("event_wall"),
        p["ACCOUNT_ID"].alias("account_id"),
        p["AMOUNT"].alias("amount"),
        p["ENTRY_TYPE"].alias("entry_type"),
        p["TRANSACTION_TYPE_CODE"].alias("type_code"),
        p["CHANNEL_CODE"].alias("channel_code"),
    ).filter(F.col("event_time").isNotNull() & (F.col("type_code") == "001"))
    debit = legs.filter(F.col("entry_type") == "DR").select(
        F.col("transaction_id").alias("dr_transaction_id"), F.col("event_time").alias("dr_time"),
        F.col("event_wall").alias("dr_wall"),
        F.col("account_id").alias("customer_account_id"), F.col("amount").alias("withdrawal_amount"),
        "type_code", "channel_code",
    ).withWatermark("dr_time", WATERMARK)
    credit = legs.filter(F.col("entry_type") == "CR").select(
        F.col("transaction_id").alias("cr_transaction_id"), F.col("event_time").alias("cr_time"),
        F.col("account_id").alias("atm_account_id"),
    ).withWatermark("cr_time", WATERMARK)
    return debit, credit


def _same_withdrawal() -> Column:
    return (
        (F.col("dr_transaction_id") == F.col("cr_transaction_id"))
        & (F.col("dr_time") >= F.col("cr_time") - F.expr(f"INTERVAL {MATCH_WINDOW_MINUTES} MINUTES"))
        & (F.col("dr_time") <= F.col("cr_time") + F.expr(f"INTERVAL {MATCH_WINDOW_MINUTES} MINUTES"))
    )


def matched_withdrawals(raw: DataFrame) -> DataFrame:
    """Debit/credit pairs of one transaction within +/- 10 minutes (inclusive).

    The time-range condition plus both watermarks let Spark evict join
    state once a leg can no longer match.
    """
    debit, credit = withdrawal_legs(raw)
    return debit.join(credit, _same_withdrawal(), "inner")


def unpaired_withdrawals(raw: DataFrame) -> DataFrame:
    """Customer debits that found no cash credit, each reported once the watermark rules a partner out.

    The outer join keeps a debit in its state until no credit within ten
    minutes of it can be on time any more.
    """
    debit, credit = withdrawal_legs(raw)
    return debit.join(credit, _same_withdrawal(), "left_outer").filter(F.col("cr_transaction_id").isNull()).select(
        F.col("dr_transaction_id").alias("transaction_id"), F.col("dr_wall").cast("timestamp_ntz").alias("transaction_timestamp"),
        "customer_account_id", "withdrawal_amount",
    )


def start_unpaired(raw: DataFrame, table_path: str, checkpoint: str, trigger: dict | None = None):
    """Checkpointed append of :func:`unpaired_withdrawals`."""
    w = (unpaired_withdrawals(raw).writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
         .trigger(**(trigger or {"processingTime": TRIGGER_INTERVAL})))
    return w.start(table_path)


def closed_hours(raw: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Cash totals per ATM and hour, each given out once, when the watermark has passed the hour."""
    atms = dims["atms"].filter(F.col("cash_gl_account_id").isNotNull()).select(F.col("cash_gl_account_id").alias("atm_account_id"), "atm_id")
    hours = matched_withdrawals(raw).join(atms, "atm_account_id", "left").groupBy(F.window("dr_time", "1 hour"), "atm_id").agg(
        F.count(F.lit(1)).alias("withdrawal_count"), F.sum("withdrawal_amount").alias("withdrawal_total")
    )
    ends = [F.col(f"window.{end}").cast("timestamp_ntz").alias(f"window_{end}") for end in ("start", "end")]
    return hours.select("atm_id", *ends, "withdrawal_count", "withdrawal_total")


def start_closed_hours(raw: DataFrame, dims: dict[str, DataFrame], table_path: str, checkpoint: str, trigger: dict | None = None):
    """Checkpointed append of :func:`closed_hours`; a restart neither repeats nor changes an hour."""
    w = (closed_hours(raw, dims).writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
         .trigger(**(trigger or {"processingTime": TRIGGER_INTERVAL})))
    return w.start(table_path)


def enrich_withdrawals(pairs: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Stream-static left joins to ATM, branch, type and channel tables."""
    atms = dims["atms"].filter(F.col("cash_gl_account_id").isNotNull()).select(
        F.col("cash_gl_account_id").alias("atm_account_id"), "atm_id", "location_name",
        F.col("branch_id").alias("atm_branch_id"),
    )
    branches = dims["branches"].select(F.col("branch_id").alias("atm_branch_id"), "branch_id", "branch_name")
    types = dims["types"].select("type_code", "type_name")
    channels = dims["channels"].select("channel_code", "channel_name")
    out = (
        pairs.join(atms, "atm_account_id", "left").join(branches, "atm_branch_id", "left")
        .join(types, "type_code", "left").join(channels, "channel_code", "left")
    )
    return out.select(
        F.col("dr_transaction_id").alias("transaction_id"),
        F.col("dr_wall").alias("transaction_timestamp"),
        *STREAM_MART_COLUMNS[2:],
    )


def atm_withdrawal_stream(raw: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Streaming ATM mart; the output time is the debit's wall-clock time."""
    return enrich_withdrawals(matched_withdrawals(raw), dims)


def start_atm_mart(mart: DataFrame, table_path: str, checkpoint: str, trigger: dict | None = None):
    """Checkpointed append sink for the streaming mart."""
    out = mart.withColumn("transaction_timestamp", F.col("transaction_timestamp").cast("timestamp_ntz"))
    w = (out.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
         .trigger(**(trigger or {"processingTime": TRIGGER_INTERVAL})))
    return w.start(table_path)


def monitor_batch(batch: DataFrame, batch_id: int, summary_path: str | None = None, show_rows: int = 20,
                  table_path: str | None = None) -> None:
    """Console output for operators: batch summary plus the first rows.

    When ``summary_path`` is given the one-row summary is also written under
    ``batch_id=<id>`` (overwritten on replay, so a restarted batch is not
    counted twice), and so are its rows with ``table_path``.  The batch is
    persisted for all actions, so the stream join behind it runs once.
    """
    batch = batch.persist()
    try:
        if table_path:
            batch.write.mode("overwrite").parquet(f"{table_path}/batch_id={batch_id}")
        _show_batch(batch, batch_id, summary_path, show_rows)
    finally:
        batch.unpersist()


def _show_batch(batch: DataFrame, batch_id: int, summary_path: str | None, show_rows: int) -> None:
    summary = batch.agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("withdrawal_amount").alias("withdrawal_total"),
        F.min("transaction_timestamp").cast("timestamp_ntz").alias("min_event_time"),
        F.max("transaction_timestamp").cast("timestamp_ntz").alias("max_event_time"),
    ).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
    print(f"-- ATM withdrawal stream, batch {batch_id}")
    summary.show(truncate=False)
    batch.show(show_rows, truncate=False)
    if summary_path:
        summary.write.mode("overwrite").parquet(f"{summary_path}/batch_id={batch_id}")


def start_console_monitor(mart: DataFrame, checkpoint: str, summary_path: str | None = None,
                          trigger: dict | None = None, table_path: str | None = None):
    """Print each micro-batch of the mart stream and write it to the table at ``table_path``.

    Both outputs come from one query, so the stream join runs and keeps its state once.
    """
    w = (mart.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
         .foreachBatch(lambda df, bid: monitor_batch(df, bid, summary_path, table_path=table_path))
         .trigger(**(trigger or {"processingTime": TRIGGER_INTERVAL})))
    return w.start()


def hourly_partials(batch: DataFrame) -> DataFrame:
    """Per (ATM, hour) count and total of one micro-batch of matched rows."""
    time = F.col("transaction_timestamp").cast("timestamp_ntz")
    zero = F.lit(0)
    hour = F.try_make_timestamp_ntz(F.year(time), F.month(time), F.day(time), F.hour(time), zero, zero.cast("decimal(8,6)"))
    return batch.groupBy("atm_id", hour.alias("window_start")).agg(
        F.count(F.lit(1)).alias("withdrawal_count"), F.sum("withdrawal_amount").alias("withdrawal_total")
    )


def start_hourly_totals(mart: DataFrame, partials_path: str, checkpoint: str, trigger: dict | None = None):
    """Maintain hourly totals per ATM from the matched stream.

    Each micro-batch writes its partial sums under ``batch_id=<id>``
    (overwritten if the batch is replayed after a failure), so restarts from
    the checkpoint never double count.  :func:`hourly_totals` merges the
    partials; every matched pair counts, however late its hour closes.
    """

    def write(df: DataFrame, batch_id: int) -> None:
        hourly_partials(df).write.mode("overwrite").parquet(f"{partials_path}/batch_id={batch_id}")

    w = (mart.writeStream.outputMode("append").option("checkpointLocation", checkpoint).foreachBatch(write)
         .trigger(**(trigger or {"processingTime": TRIGGER_INTERVAL})))
    return w.start()


def hourly_totals(partials: DataFrame) -> DataFrame:
    """Merge per-batch partials into one row per (ATM, hour window)."""
    return partials.groupBy("atm_id", "window_start").agg(
        F.sum("withdrawal_count").cast("bigint").alias("withdrawal_count"),
        F.sum("withdrawal_total").alias("withdrawal_total"),
    ).select("atm_id", "window_start", (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
             "withdrawal_count", "withdrawal_total")


def compact_hourly_totals(spark: SparkSession, partials_path: str, out_path: str) -> str:
    """Merge all per-batch partials into one totals table at ``out_path``.

    Run periodically so readers scan one compact table instead of one folder
    per micro-batch; the partials stay the source of truth for replays.
    """
    hourly_totals(spark.read.parquet(partials_path)).write.mode("errorifexists").parquet(out_path)
    return out_path


def batch_withdrawal_pairs(raw: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """The same mart computed in batch over a static topic (no lateness)."""
    return atm_withdrawal_stream(raw, dims).withColumn(
        "transaction_timestamp", F.col("transaction_timestamp").cast("timestamp_ntz")
    )


def dropped_pairs(all_pairs: DataFrame, streamed: DataFrame) -> DataFrame:
    """Pairs the batch join finds but the watermarked stream did not emit."""
    return all_pairs.exceptAll(streamed.select(*all_pairs.columns))


# ---------------------------------------------------------------- change apply

EVENT_ORDER = ["broker_timestamp", "partition", "offset"]


def start_change_apply(raw: DataFrame, changes, key: str, columns: list[str], table_path: str,
                       checkpoint: str, trigger: dict | None = None):
    """Keep the current state of every key in the keyed table at ``table_path``.

    ``changes`` turns raw records into typed events.  A batch leaves one event
    for each of its keys and rewrites only the buckets that hold them.  The last
    event by broker time, partition and offset stays, deletes included, so a
    batch that is replayed changes nothing, and an old event that arrives late
    can't bring back a deleted key.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        last = latest_events(changes(batch).filter(F.col(key).isNotNull()).select(*columns, DELETED, *EVENT_ORDER), [key], EVENT_ORDER)
        last.persist()
        try:
            merge_keyed(batch.sparkSession, table_path, last, [key], EVENT_ORDER)
        finally:
            last.unpersist()

    w = raw.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint).trigger(**(trigger or {"processingTime": TRIGGER_INTERVAL}))
    return w.start()


def read_current(spark: SparkSession, table_path: str, columns: list[str]) -> DataFrame:
    """Live rows of the table that :func:`start_change_apply` keeps."""
    return live(read_keyed(spark, table_path)).select(*columns)


# ---------------------------------------------------------------- runs to completion

def _topic_glob(base: str) -> str:
    return f"{base.rstrip('/')}/ledger_topic*.parquet"


def run_until_caught_up(query) -> None:
    """Wait for an available-now query and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def run_ledger_stream_bronze(spark: SparkSession, base: str) -> DataFrame:
    """Ingest the whole landed topic once and return the bronze table."""
    out, chk = fresh_path(spark, "bronze"), fresh_path(spark, "bronze-chk")
    run_until_caught_up(start_bronze(file_stream(spark, _topic_glob(base)), out, chk, {"availableNow": True}))
    return spark.read.parquet(out).select(*BRONZE_COLUMNS)


def run_ledger_stream_quarantine(spark: SparkSession, base: str) -> DataFrame:
    out, chk = fresh_path(spark, "quarantine"), fresh_path(spark, "quarantine-chk")
    run_until_caught_up(start_quarantine(file_stream(spark, _topic_glob(base)), out, chk, {"availableNow": True}))
    return spark.read.parquet(out).select("topic", "partition", "offset", "broker_timestamp", "raw_value")


def run_atm_withdrawal_stream(spark: SparkSession, base: str) -> DataFrame:
    mart = atm_withdrawal_stream(file_stream(spark, _topic_glob(base)), load_dims(spark, base))
    out, chk = fresh_path(spark, "atm-stream"), fresh_path(spark, "atm-stream-chk")
    run_until_caught_up(start_atm_mart(mart, out, chk, {"availableNow": True}))
    return spark.read.parquet(out).select(*STREAM_MART_COLUMNS)


def run_atm_stream_console_monitor(spark: SparkSession, base: str) -> DataFrame:
    """Table sink and console monitor side by side; returns the monitor summaries."""
    dims = load_dims(spark, base)
    raw = file_stream(spark, _topic_glob(base))
    mart = atm_withdrawal_stream(raw, dims)
    out, summaries, chk = (fresh_path(spark, name) for name in ("atm-stream", "atm-monitor", "atm-monitor-chk"))
    run_until_caught_up(start_console_monitor(mart, chk, summaries, {"availableNow": True}, out))
    return spark.read.parquet(summaries)


def run_atm_unpaired_withdrawal_stream(spark: SparkSession, base: str) -> DataFrame:
    """Withdrawal debits of the landed topic that no cash credit came for in time."""
    out, chk = fresh_path(spark, "atm-unpaired"), fresh_path(spark, "atm-unpaired-chk")
    run_until_caught_up(start_unpaired(file_stream(spark, _topic_glob(base)), out, chk, {"availableNow": True}))
    return spark.read.parquet(out)


def run_atm_closed_hours_stream(spark: SparkSession, base: str) -> DataFrame:
    """Hourly cash totals of the landed topic for the hours that are over."""
    out, chk = fresh_path(spark, "atm-hours"), fresh_path(spark, "atm-hours-chk")
    run_until_caught_up(start_closed_hours(file_stream(spark, _topic_glob(base)), load_dims(spark, base), out, chk, {"availableNow": True}))
    return spark.read.parquet(out)


def run_atm_hourly_stream_totals(spark: SparkSession, base: str) -> DataFrame:
    mart = atm_withdrawal_stream(file_stream(spark, _topic_glob(base)), load_dims(spark, base))
    partials, chk = fresh_path(spark, "atm-hourly"), fresh_path(spark, "atm-hourly-chk")
    run_until_caught_up(start_hourly_totals(mart, partials, chk, {"availableNow": True}))
    return hourly_totals(spark.read.parquet(partials))


# ---------------------------------------------------------------- reference SQL

def _bronze_sql() -> str:
    fields = ", ".join(
        f"CASE WHEN ok THEN {ct._sql_field(n, t)} END AS \"{n.lower()}\"" for n, t in ct.LEDGER_WIRE_FIELDS
    )
    return f"""
SELECT topic, "partition", "offset", broker_timestamp, {fields}
FROM (SELECT topic, "partition", "offset", "timestamp" AS broker_timestamp,
             COALESCE(CASE WHEN json_valid(decode(value))
                      THEN json_type(decode(value), '$.payload') = 'OBJECT' END, false) AS ok,
             CASE WHEN json_valid(decode(value)) THEN json_extract(decode(value), '$.payload') END AS pl
      FROM ledger_topic WHERE topic = '{ct.LEDGER_TOPIC}' AND value IS NOT NULL)
"""


LEDGER_STREAM_BRONZE_SQL = _bronze_sql()

ATM_WITHDRAWAL_STREAM_SQL = f"""
WITH l AS (SELECT transaction_id, {ct.wall_clock_sql('transaction_timestamp')} AS t, account_id, amount,
                  entry_type, transaction_type_code AS type_code, channel_code
           FROM ({ct.decoded_records_sql([ct.LEDGER_TOPIC], ct.LEDGER_WIRE_FIELDS)})),
dr AS (SELECT * FROM l WHERE entry_type = 'DR' AND type_code = '001' AND t IS NOT NULL),
cr AS (SELECT * FROM l WHERE entry_type = 'CR' AND type_code = '001' AND t IS NOT NULL)
SELECT dr.transaction_id, dr.t AS transaction_timestamp, dr.account_id AS customer_account_id,
       cr.account_id AS atm_account_id, a.atm_id, a.location_name, b.branch_id, b.branch_name,
       dr.type_code, ty.type_name, dr.channel_code, c.channel_name, dr.amount AS withdrawal_amount
FROM dr JOIN cr ON dr.transaction_id = cr.transaction_id
  AND dr.t BETWEEN cr.t - INTERVAL 10 MINUTE AND cr.t + INTERVAL 10 MINUTE
LEFT JOIN atms a ON cr.account_id = a.cash_gl_account_id
LEFT JOIN branches b ON a.branch_id = b.branch_id
LEFT JOIN ref_transaction_types ty ON dr.type_code = ty.type_code
LEFT JOIN ref_channels c ON dr.channel_code = c.channel_code
"""

ATM_HOURLY_STREAM_TOTALS_SQL = f"""
SELECT atm_id, date_trunc('hour', transaction_timestamp) AS window_start,
       date_trunc('hour', transaction_timestamp) + INTERVAL 1 HOUR AS window_end,
       COUNT(*) AS withdrawal_count, SUM(withdrawal_amount) AS withdrawal_total
FROM ({ATM_WITHDRAWAL_STREAM_SQL}) GROUP BY 1, 2, 3
"""
