import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerworks.functions.calendar import calendar_month_bins, stepped30_month_bins, unique_names
from ledgerworks.functions.timestamps import parse_wall_clock
from ledgerworks.operators import quality
from ledgerworks.operators.dedup import keep_latest, validity_priority
from ledgerworks.operators.incremental import (append_new, full_refresh, insert_only_new, rolling_window,
                                               upsert)
from ledgerworks.operators.pivot import date_buckets, pivot_sum
from ledgerworks.operators.scd2 import scd2_current, scd2_initial, scd2_merge
from ledgerworks.operators.surrogate import dense_key, extend_key_map


def test_keep_latest_ties_and_repeats(spark):
    rows = [("a", 1, "x"), ("a", 3, "y"), ("a", 3, "y"), ("b", None, "p"), ("b", 2, "q"), (None, 5, "n")]
    df = spark.createDataFrame(rows, "k string, ts int, v string")
    out = sorted(keep_latest(df, ["k"], ["ts"]).collect(), key=lambda r: str(r.k))
    assert [(r.k, r.ts, r.v) for r in out] == [(None, 5, "n"), ("a", 3, "y"), ("b", 2, "q")]


def test_keep_latest_is_order_independent(spark):
    rows = [(k % 7, random.Random(k).randint(0, 3), k) for k in range(200)]
    a = spark.createDataFrame(rows, "k int, ts int, v int")
    b = spark.createDataFrame(list(reversed(rows)), "k int, ts int, v int").repartition(5)
    assert sorted(keep_latest(a, ["k"], ["ts"]).collect()) == sorted(keep_latest(b, ["k"], ["ts"]).collect())


def test_upsert_replaces_and_inserts(spark):
    target = spark.createDataFrame([(1, "old"), (2, "keep"), (None, "nullkey")], "k int, v string")
    batch = spark.createDataFrame([(1, "new"), (3, "ins")], "k int, v string")
    out = sorted(upsert(target, batch, ["k"]).collect(), key=lambda r: (r.k is None, r.k))
    assert [(r.k, r.v) for r in out] == [(1, "new"), (2, "keep"), (3, "ins"), (None, "nullkey")]


def test_upsert_sync_columns(spark):
    target = spark.createDataFrame([(1, "a", 9), (2, "b", 8)], "k int, v string, gone int")
    batch = spark.createDataFrame([(2, "B", 1.5)], "k int, v string, extra double")
    out = upsert(target, batch, ["k"], sync_columns=True)
    assert out.columns == ["k", "v", "extra"]
    assert sorted(out.collect()) == sorted([(1, "a", None), (2, "B", 1.5)])


def test_append_new_empty_target_and_strict_mark(spark):
    src = spark.createDataFrame([(1, 10), (2, 20), (3, 20), (4, 30)], "id int, u int")
    first = append_new(src.limit(0), src.filter("u <= 20"), "u")
    assert first.count() == 3
    second = append_new(first, src, "u")
    assert sorted(r.id for r in second.collect()) == [1, 2, 3, 4]


def test_insert_only_new_null_aware(spark):
    src = spark.createDataFrame([(1, "a"), (2, "b"), (None, "n")], "k int, v string")
    empty = src.limit(0)
    assert insert_only_new(empty, src, "k").count() == 3  # NOT IN an empty set is true, even for null
    with_null = spark.createDataFrame([(9, "z"), (None, "p")], "k int, v string")
    assert insert_only_new(with_null, src, "k").count() == 2  # a null in the target blocks everything
    plain = spark.createDataFrame([(1, "a")], "k int, v string")
    assert sorted(r.k for r in insert_only_new(plain, src, "k").collect()) == [1, 2]


def test_full_refresh_guard(spark):
    target = spark.createDataFrame([(1,)], "k int")
    out, replaced = full_refresh(target, target.limit(0))
    assert not replaced and out.count() == 1
    src = spark.createDataFrame([(2,), (3,)], "k int")
    out, replaced = full_refresh(target, src)
    assert replaced and sorted(r.k for r in out.collect()) == [2, 3]


def test_rolling_window_is_eight_inclusive_days(spark):
    ts = [dt.datetime(2024, 3, 8, 0, 0), dt.datetime(2024, 3, 7, 23, 59, 59), dt.datetime(2024, 3, 15, 23, 59),
          dt.datetime(2024, 3, 16, 0, 0)]
    df = spark.createDataFrame([(i, t, dt.datetime(2020, 1, 1)) for i, t in enumerate(ts)],
                               "i int, c timestamp_ntz, m timestamp_ntz")
    out = rolling_window(df, dt.date(2024, 3, 15), 7, "c", "m")
    assert sorted(r.i for r in out.collect()) == [0, 2]


def test_dense_key_equals_global_row_number(spark):
    rng = random.Random(7)
    keys = rng.sample(range(1, 10**9), 3000)
    df = spark.createDataFrame([(k, f"v{k}") for k in keys], "k bigint, v string")
    ours = {r.k: r.sk for r in dense_key(df, "k", "sk", buckets=16).collect()}
    expected = {r.k: r.rn for r in df.withColumn("rn", F.row_number().over(Window.orderBy("k"))).collect()}
    assert ours == expected


def test_dense_key_with_nulls_and_ties(spark):
    df = spark.createDataFrame([(None, "a"), (5, "b"), (5, "a"), (1, "z")], "k int, v string")
    out = [(r.k, r.v, r.sk) for r in dense_key(df, "k", "sk", buckets=3).orderBy("sk").collect()]
    assert out == [(None, "a", 1), (1, "z", 2), (5, "a", 3), (5, "b", 4)]


def test_scd2_transitions(spark):
    schema = "k int, a string, b int"
    load1 = spark.createDataFrame([(1, "x", 1), (2, "y", 2), (3, "z", 3), (4, None, 4)], schema)
    load2 = spark.createDataFrame([(1, "x", 1), (2, "Y", 2), (4, None, 5), (5, "new", 0)], schema)
    h = scd2_initial(load1, dt.datetime(2024, 1, 1))
    out = scd2_merge(h, load2, ["k"], dt.datetime(2024, 7, 1))
    got = sorted((r.k, r.a, r.valid_from.month, r.valid_to.month if r.valid_to else None) for r in out.collect())
    assert got == [(1, "x", 1, None), (2, "Y", 7, None), (2, "y", 1, 7), (3, "z", 1, 7), (4, None, 1, 7),
                   (4, None, 7, None), (5, "new", 7, None)]
    assert sorted(scd2_current(out).collect()) == sorted(load2.collect())
    # Tracking only column a: the change of b on key 4 opens nothing; deletes stay open.
    subset = scd2_merge(h, load2, ["k"], dt.datetime(2024, 7, 1), check_cols=["a"], close_deleted=False)
    got = sorted((r.k, r.b, r.valid_to is None) for r in subset.collect())
    assert got == [(1, 1, True), (2, 2, False), (2, 2, True), (3, 3, True), (4, 4, True), (5, 0, True)]


def test_pivot_sum_zero_cells_and_duplicate_names(spark):
    df = spark.createDataFrame([("i1", dt.date(2024, 1, 5), 2), ("i1", dt.date(2024, 2, 5), 3),
                                ("i2", dt.date(2023, 1, 1), 7)], "item string, d date, q int")
    bins = [("Jan", dt.date(2024, 1, 1), dt.date(2024, 2, 1)), ("Jan", dt.date(2024, 2, 1), dt.date(2024, 3, 1))]
    out = pivot_sum(df, ["item"], F.col("q"), date_buckets("d", bins, "_Sold"))
    assert out.columns == ["item", "Jan_Sold", "Jan_Sold_2"]
    assert sorted(out.collect()) == [("i1", 2, 3), ("i2", 0, 0)]


def test_month_bins():
    cal = calendar_month_bins(dt.date(2024, 7, 1))
    assert cal[0] == ("Jul_2023", dt.date(2023, 7, 1), dt.date(2023, 8, 1))
    assert cal[-1] == ("Jun_2024", dt.date(2024, 6, 1), dt.date(2024, 7, 1))
    st = stepped30_month_bins(dt.date(2024, 3, 31))
    names = unique_names([f"{label}_Sold" for label, _, _ in st])
    assert names[:5] == ["Mar_2024_Sold", "Mar_2024_Sold_2", "Jan_2024_Sold", "Jan_2024_Sold_2", "Dec_2023_Sold"]
    assert st[0][1] == st[0][2] == dt.date(2024, 3, 1)
    assert st[-1] == ("May_2023", dt.date(2023, 4, 1), dt.date(2023, 5, 1))


def test_validity_priority(spark):
    d = dt.date(2024, 3, 15)
    rows = [(d.replace(day=1), d.replace(day=20)), (d.replace(day=1), None), (None, d.replace(day=20)),
            (None, None), (d.replace(day=20), d.replace(day=25)), (d.replace(day=16), None)]
    df = spark.createDataFrame(rows, "f date, u date")
    got = [r.p for r in df.select(validity_priority(F.col("f"), F.col("u"), F.lit(d)).alias("p")).collect()]
    assert got == [1, 2, 2, 3, 2, 4]


def test_parse_wall_clock_formats(spark):
    # Made-up time strings covering each accepted and rejected shape.
    vals = ["2024-01-02 03:04:05", "2024-01-02T03:04:05.678Z", "", "N/A", "31/12/2023 10:00", None]
    df = spark.createDataFrame([(v,) for v in vals], "s string")
    got = [r.t for r in df.select(parse_wall_clock("s").alias("t")).collect()]
    assert got[0] == dt.datetime(2024, 1, 2, 3, 4, 5)
    assert got[1] == dt.datetime(2024, 1, 2, 3, 4, 5, 678000)
    assert got[2:] == [None, None, None, None]


def test_quality_checks(spark):
    df = spark.createDataFrame([(1, "DR"), (1, "cr"), (None, "CR "), (2, None)], "k int, t string")
    parent = spark.createDataFrame([("DR",)], "t string")
    res = {(r.check, r.column): r.failures for r in quality.results([
        quality.not_null(df, ["k", "t"]), quality.unique(df, "k"),
        quality.accepted_values(df, "t", ["DR", "CR"]), quality.relationships(df, "t", parent, "t"),
    ]).collect()}
    assert res == {("not_null", "k"): 1, ("not_null", "t"): 1, ("unique", "k"): 1,
                   ("accepted_values", "t"): 2, ("relationships", "t"): 2}
    verdict = quality.with_verdict(quality.results([quality.unique(df, "k")]))
    assert [r.failures for r in verdict.collect() if r.check == "verdict"] == [1]


def test_scd2_null_key_parts_never_match(spark):
    schema = "a int, b int, v string"
    load1 = spark.createDataFrame([(1, None, "x"), (1, 2, "y")], schema)
    load2 = spark.createDataFrame([(1, None, "x"), (1, 2, "y")], schema)
    h = scd2_initial(load1, dt.datetime(2024, 1, 1))
    out = scd2_merge(h, load2, ["a", "b"], dt.datetime(2024, 7, 1))
    got = sorted(((r.b, r.valid_from.month, r.valid_to.month if r.valid_to else None) for r in out.collect()),
                 key=str)
    assert got == sorted([(None, 1, 7), (None, 7, None), (2, 1, None)], key=str)
    kept = scd2_merge(h, load2, ["a", "b"], dt.datetime(2024, 7, 1), close_deleted=False)
    assert kept.filter("b is null and valid_to is null").count() == 2


def test_parse_wall_clock_ignores_session_zone(spark):
    # 02:30 on this day does not exist in New York (clocks jump forward).
    df = spark.createDataFrame([("2024-03-10 02:30:00",)], "s string")
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = df.select(parse_wall_clock("s").alias("t")).first().t
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got == dt.datetime(2024, 3, 10, 2, 30)


def test_keys_once_given_stay(spark, tmp_path):
    path = str(tmp_path / "keys")
    load = lambda keys, n: {r.k: (r.sk, r.first_load) for r in extend_key_map(spark.createDataFrame([(k,) for k in keys], "k long"), path, "k", "sk", n).collect()}
    assert load([30, 10, 20, 10, None], 1) == {10: (1, 1), 20: (2, 1), 30: (3, 1)}
    second = {10: (1, 1), 20: (2, 1), 30: (3, 1), 5: (4, 2), 40: (5, 2)}
    assert load([40, 5, 20], 2) == second and load([40, 5, 20], 3) == second and load([], 4) == second
