from pyspark.sql import functions as F

from ledgerworks.sources.relational import poll_incrementing, poll_into, range_predicates


def test_range_predicates_cover_every_value_once(spark):
    values = ["a", "b", "b", "c'd", "c", "zz", "", None, None, "m"]
    df = spark.createDataFrame([(v,) for v in values], "k string")
    preds = range_predicates("k", ["b", "c'd", "m"])
    hits = df.select(*[F.expr(f"CASE WHEN {p} THEN 1 ELSE 0 END").alias(f"p{i}") for i, p in enumerate(preds)])
    for row in hits.collect():
        assert sum(row) == 1, row


def test_range_predicates_without_boundaries(spark):
    df = spark.createDataFrame([("x",), (None,)], "k string")
    preds = range_predicates("k", [])
    assert [df.filter(F.expr(p)).count() for p in preds] == [1, 1]


def test_poll_incrementing_returns_rows_above_mark_and_new_mark(spark):
    df = spark.createDataFrame([(1,), (5,), (3,), (None,)], "pk_id int")
    rows, mark = poll_incrementing(df, "pk_id", 3)
    assert mark == 5 and sorted(r.pk_id for r in rows.collect()) == [5]
    rows, mark = poll_incrementing(df, "pk_id", 9)
    assert mark == 9 and rows.count() == 0
    rows, mark = poll_incrementing(df, "pk_id", None)
    assert mark == 5 and rows.count() == 4


def test_each_poll_goes_on_from_the_stored_mark(spark, tmp_path):
    rows, marks = str(tmp_path / "rows"), str(tmp_path / "marks")
    for last in (3, 3, 5):
        poll_into(spark.range(1, last + 1), "id", rows, marks)
    assert sorted(r.id for r in spark.read.parquet(rows).collect()) == [1, 2, 3, 4, 5]
    assert sorted(r.last_value for r in spark.read.parquet(marks).collect()) == [3, 5]
