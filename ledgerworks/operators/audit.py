"""Load audit rows: one row per table load, appended to a tracking table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

AUDIT_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("start_date_time", T.TimestampNTZType()),
        T.StructField("end_date_time", T.TimestampNTZType()),
        T.StructField("row_processed", T.LongType()),
        T.StructField("last_day_row_number", T.LongType()),
        T.StructField("status", T.StringType()),
    ]
)


def audit_row(
    spark: SparkSession,
    table_name: str,
    start: dt.datetime,
    end: dt.datetime,
    row_processed: int,
    last_day_row_number: int,
) -> DataFrame:
    """One audit row; status is ``success`` when any row was processed."""
    status = "success" if row_processed > 0 else "failure"
    return spark.createDataFrame(
        [(table_name, start, end, int(row_processed), int(last_day_row_number), status)], AUDIT_SCHEMA
    )
