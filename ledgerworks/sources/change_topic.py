"""Change-topic records: envelope decoding, topic selection, bad-record split.

A change topic delivers records with a binary ``key`` and ``value`` plus the
broker coordinates ``topic``, ``partition``, ``offset`` and ``timestamp``.
The value is UTF-8 JSON ``{"schema": {...}, "payload": {...}}``; a null value
is a tombstone.  The same functions serve batch reads of a landed topic and
streaming reads (``spark.readStream``), since they only add columns and
filters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

LEDGER_TOPIC = "corebank.public.financial_ledger"
ACCOUNTS_TOPIC = "corebank.public.accounts"

# Raw record layout of a landed or streamed change topic.
RAW_TOPIC_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampNTZType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# Ledger payload fields as they travel on the wire: (wire name, type).
# Times and dates are strings, money is double (decimals sent as double).
LEDGER_WIRE_FIELDS = [
    ("LEDGER_ENTRY_ID", T.StringType()),
    ("TRANSACTION_ID", T.StringType()),
    ("ENTRY_SEQUENCE_NO", T.IntegerType()),
    ("TRANSACTION_TIMESTAMP", T.StringType()),
    ("PROCESSING_TIMESTAMP", T.StringType()),
    ("VALUE_DATE", T.StringType()),
    ("ACCOUNT_ID", T.LongType()),
    ("GL_ACCOUNT_CODE", T.StringType()),
    ("AMOUNT", T.DoubleType()),
    ("CURRENCY_CODE", T.StringType()),
    ("ENTRY_TYPE", T.StringType()),
    ("EQUIVALENT_BASE_AMOUNT", T.DoubleType()),
    ("FX_RATE", T.DoubleType()),
    ("TRANSACTION_TYPE_CODE", T.StringType()),
    ("CHANNEL_CODE", T.StringType()),
    ("PROCESSING_SYSTEM_CODE", T.StringType()),
    ("TRANSACTION_STATUS_CODE", T.StringType()),
    ("ENTRY_DESCRIPTION", T.StringType()),
    ("BATCH_ID", T.StringType()),
    ("CORRELATION_ID", T.StringType()),
    ("IS_REVERSAL_ENTRY", T.BooleanType()),
    ("REVERSED_LEDGER_ENTRY_ID", T.StringType()),
    ("RELATED_ENTITY_TYPE", T.StringType()),
    ("RELATED_ENTITY_ID", T.StringType()),
    ("AUDIT_USER_ID", T.LongType()),
    ("AUDIT_CLIENT_IP", T.StringType()),
    ("AUDIT_HASH", T.StringType()),
    ("CREATED_DATE", T.StringType()),
    ("LAST_UPDATED_DATE", T.StringType()),
    ("__deleted", T.StringType()),
]

# Account payload fields on the wire.
ACCOUNT_WIRE_FIELDS = [
    ("account_id", T.LongType()),
    ("account_number", T.StringType()),
    ("account_status", T.StringType()),
    ("current_balance", T.DoubleType()),
    ("last_updated_date", T.StringType()),
    ("__deleted", T.StringType()),
]


def envelope_schema(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    """Envelope ``{schema, payload}``; only ``payload`` is read."""
    payload = T.StructType([T.StructField(n, t) for n, t in fields])
    return T.StructType([T.StructField("payload", payload)])


def row_change_schema(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    """Envelope of an unflattened row change: ``payload.{before, after, op, ts_ms}``."""
    row = T.StructType([T.StructField(n, t) for n, t in fields if n != "__deleted"])
    payload = T.StructType([
        T.StructField("before", row), T.StructField("after", row),
        T.StructField("op", T.StringType()), T.StructField("ts_ms", T.LongType()),
    ])
    return T.StructType([T.StructField("payload", payload)])


#: Field of the object that follows a text in :func:`only_object`.
_MARK = "__end"


def only_object(text: Column, schema: T.StructType) -> Column:
    """The one JSON object that ``text`` consists of; null for anything else.

    A JSON parser stops at the end of the first value.  So the text is read as
    the first element of an array whose second one holds a hash of the text.
    Only a text that is one whole value leads to just these two: one that closes
    the array early, or goes on with values of its own, can't end in its own
    hash.  Single quotes and NaN are no JSON and not accepted either.
    """
    options = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    elements = T.ArrayType(T.StructType([*schema.fields, T.StructField(_MARK, T.LongType())]))
    mark = F.xxhash64(text)
    found = F.from_json(F.concat(F.lit("["), text, F.lit(f', {{"{_MARK}": '), mark.cast("string"), F.lit("}]")), elements, options)
    return F.when((F.size(found) == 2) & (F.get(found, F.lit(1))[_MARK] == mark), F.get(found, F.lit(0)))


def unwrap_row_change(raw: DataFrame, fields: list[tuple[str, T.DataType]]) -> DataFrame:
    """Turn unflattened row changes into new-row-state records.

    The row state is ``after`` (``before`` for a delete, whose ``after`` is
    null) and ``__deleted`` is ``'true'`` for op ``d``.  The output has the
    same ``payload`` column layout as already-flattened topics, so every
    downstream function applies unchanged.
    """
    text = F.col("value").cast("string")
    env = only_object(text, row_change_schema(fields))["payload"]
    names = [n for n, _ in fields if n != "__deleted"]
    state = F.coalesce(env["after"], env["before"])
    flag = F.when(env["op"] == "d", F.lit("true")).otherwise(F.lit("false"))
    payload = F.when(env.isNotNull() & state.isNotNull(),
                     F.struct(*[state[n].alias(n) for n in names], flag.alias("__deleted")))
    return raw.withColumn("raw_value", text).withColumn("payload", payload)


def select_topics(raw: DataFrame, topics: list[str]) -> DataFrame:
    """Keep records of the listed topics (an include list)."""
    return raw.filter(F.col("topic").isin(topics))


def with_envelope(raw: DataFrame, fields: list[tuple[str, T.DataType]]) -> DataFrame:
    """Add ``raw_value`` (value as text) and ``payload`` (parsed struct).

    A value that is not exactly one JSON object holding a ``payload`` object
    yields a null ``payload`` instead of failing the job.
    """
    text = F.col("value").cast("string")
    return raw.withColumn("raw_value", text).withColumn("payload", only_object(text, envelope_schema(fields))["payload"])


def is_tombstone() -> Column:
    return F.col("value").isNull()


def is_parsed() -> Column:
    """Non-tombstone record whose value decoded to an envelope with a payload."""
    return F.col("value").isNotNull() & F.col("payload").isNotNull()


def is_malformed() -> Column:
    """Non-tombstone record whose value is not a valid envelope."""
    return F.col("value").isNotNull() & F.col("payload").isNull()


def coordinates() -> list[Column]:
    """Broker coordinates carried by every decoded output."""
    return [
        F.col("topic"),
        F.col("partition"),
        F.col("offset"),
        F.col("timestamp").alias("broker_timestamp"),
    ]


def flatten_payload(fields: list[tuple[str, T.DataType]], lower: bool = True) -> list[Column]:
    """Payload fields as top-level columns, optionally renamed to lower case."""
    return [
        F.col("payload")[name].alias(name.lower() if lower else name) for name, _ in fields
    ]


def quarantine(raw: DataFrame) -> DataFrame:
    """Records whose non-null value is not a valid envelope, with their raw text.

    ``raw`` must already carry ``payload`` and ``raw_value`` (see
    :func:`with_envelope`).  Together with the parsed records and the
    tombstones this partitions the input.
    """
    return raw.filter(is_malformed()).select(*coordinates(), F.col("raw_value"))


# ---------------------------------------------------------------- reference SQL

def _sql_field(name: str, typ: T.DataType) -> str:
    path = f"json_extract(pl, '$.\"{name}\"')"
    if isinstance(typ, T.StringType):
        return f"json_extract_string(pl, '$.\"{name}\"')"
    sql_type = {T.IntegerType: "INTEGER", T.LongType: "BIGINT", T.DoubleType: "DOUBLE",
                T.BooleanType: "BOOLEAN"}[type(typ)]
    return f"TRY_CAST({path} AS {sql_type})"


def decoded_records_sql(topics: list[str], fields: list[tuple[str, T.DataType]], lower: bool = True) -> str:
    """Parseable, non-tombstone records of ``topics`` with typed payload fields."""
    tl = ", ".join(f"'{t}'" for t in topics)
    cols = ", ".join(f"{_sql_field(n, t)} AS \"{n.lower() if lower else n}\"" for n, t in fields)
    return f"""
SELECT topic, "partition", "offset", "timestamp" AS broker_timestamp, {cols}
FROM (SELECT *, CASE WHEN json_valid(decode(value)) THEN json_extract(decode(value), '$.payload') END AS pl
      FROM ledger_topic
      WHERE topic IN ({tl}) AND value IS NOT NULL 
        AND CASE WHEN json_valid(decode(value)) THEN json_type(decode(value), '$.payload') = 'OBJECT' END)
"""


def wall_clock_sql(expr: str) -> str:
    """The two accepted wire time formats, first match wins."""
    return (f"COALESCE(try_strptime({expr}, '%Y-%m-%d %H:%M:%S'), "
            f"try_strptime({expr}, '%Y-%m-%dT%H:%M:%S.%gZ'))")
