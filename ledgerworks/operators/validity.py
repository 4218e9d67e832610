"""Choosing among dated rows for every day of another table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerworks.operators.dedup import keep_first, validity_priority


def valid_on_each_day(rows: DataFrame, dated: DataFrame, key: str, day: str, order: list[str], take: dict[str, str]) -> DataFrame:
    """``dated`` with columns of the row of its ``key`` whose validity best covers its ``day``.

    ``take`` maps columns of ``dated`` rows (``valid_from``, ``valid_upto``) to
    names in the result; null where a key has no row.  Ties of
    :func:`validity_priority` go to the greatest ``order``, nulls lowest.

    How well a row covers a day changes only where its validity begins or ends.
    So it stands once for every month without such a change and once for each
    day of the others.  The best of a month and of a day are found before the
    join, which then meets at most two rows for each row of ``dated``.

    Months and days multiply the rows, which Spark leaves out when it estimates
    their size.  So the joins are merge joins: a broadcast of what looks small
    could fill the driver.
    """
    low, high = dated.agg(F.min(day), F.max(day)).first()
    start, end = F.col("valid_from"), F.col("valid_upto")
    months = F.sequence(F.trunc(F.lit(low).cast("date"), "month"), F.lit(high).cast("date"), F.expr("interval 1 month"))
    spread = rows.withColumn("__month", F.explode(months)).withColumn("__end", F.last_day("__month"))
    changes = F.coalesce((start > F.col("__month")) & (start <= F.col("__end")), F.lit(False)) | F.coalesce(
        (end >= F.col("__month")) & (end < F.col("__end")), F.lit(False))
    days = F.when(changes, F.sequence("__month", "__end")).otherwise(F.array("__month"))
    spread = spread.withColumn("__whole", ~changes).withColumn("__day", F.explode(days)).withColumn(
        "__priority", validity_priority(start, end, F.col("__day")))
    ordered = [F.col("__priority").asc(), *[F.col(c).desc_nulls_last() for c in order]]

    # The greater struct wins: a smaller priority, then the greater ``order``.
    rank = F.struct((-F.col("__priority")).alias("p"), *[F.col(c).alias(f"o{i}") for i, c in enumerate(order)], F.struct(*take).alias("taken"))

    def side(whole: bool, name: str) -> DataFrame:
        covered = spread.filter(F.col("__whole") == whole).select(key, "__day", "__priority", *order, *[c for c in take if c not in order])
        return keep_first(covered, [key, "__day"], ordered).select(F.col(key).alias("__key"), F.col("__day").alias("__on"), rank.alias(name))

    def joined(left: DataFrame, right: DataFrame, on: Column) -> DataFrame:
        return left.join(right.hint("merge"), (left[key] == right["__key"]) & (on == right["__on"]), "left").drop("__key", "__on")

    out = joined(joined(dated, side(False, "__a"), F.col(day)), side(True, "__b"), F.trunc(day, "month"))
    out = out.withColumn("__best", F.greatest("__a", "__b"))
    return out.select(*dated.columns, *[F.col(f"__best.taken.{c}").alias(name) for c, name in take.items()])
