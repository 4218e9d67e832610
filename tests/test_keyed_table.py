import glob
import os
import random

from pyspark.sql import functions as F

from ledgerworks.operators.dedup import keep_latest
from ledgerworks.operators.incremental import upsert
from ledgerworks.operators.keyed_table import is_keyed, merge_keyed, read_keyed
from tests.oracle import rows_of


def files(path):
    return {os.path.relpath(f, path) for f in glob.glob(f"{path}/rows/*/*/*.parquet")}


def test_loads_equal_plain_upserts_and_leave_other_buckets_alone(spark, tmp_path):
    path, rng = str(tmp_path / "t"), random.Random(2)
    rows = lambda n, v: spark.createDataFrame([(k, f"v{v}") for k in rng.sample(range(500), n)] + [(None, f"v{v}")], "k long, v string")
    first = rows(300, 0).cache()
    assert len(merge_keyed(spark, path, first, ["k"], buckets=16)) == 16
    expected = first.filter("k is not null")
    for load in (1, 2):
        before, batch = files(path), rows(3, load).cache()
        touched = merge_keyed(spark, path, batch, ["k"])
        assert 0 < len(touched) <= 4 and before < files(path)
        assert len(files(path) - before) == len(touched)
        expected = upsert(expected, batch.filter("k is not null"), ["k"])
    assert rows_of(read_keyed(spark, path).filter("k is not null").select("k", "v")) == rows_of(expected)
    assert [r.v for r in read_keyed(spark, path).filter("k is null").collect()] == ["v2"]


def test_columns_come_go_and_widen(spark, tmp_path):
    path = str(tmp_path / "t")
    merge_keyed(spark, path, spark.sql("select id k, id a from range(20)"), ["k"], buckets=8)
    merge_keyed(spark, path, spark.sql("select 3L k, 'x' b"), ["k"])
    rows = {r.k: (r.a, r.b) for r in read_keyed(spark, path).select("k", "a", "b").collect()}
    assert len(rows) == 20 and rows[3] == (None, "x") and rows[4] == (4, None)
    assert len(merge_keyed(spark, path, spark.sql("select 5L k, 0.5D a, 'y' b"), ["k"])) == 8
    rows = {r.k: (r.a, r.b) for r in read_keyed(spark, path).select("k", "a", "b").collect()}
    assert rows[5] == (0.5, "y") and rows[4] == (4.0, None) and rows[3] == (None, "x") and len(rows) == 20


def test_an_empty_batch_and_an_unfinished_load_change_nothing(spark, tmp_path):
    path = str(tmp_path / "t")
    merge_keyed(spark, path, spark.range(10).withColumn("v", F.lit(1)), ["id"], buckets=4)
    assert merge_keyed(spark, path, spark.range(0).withColumn("v", F.lit(2)), ["id"]) == []
    # Rows of a load that was never recorded, as a job that died would leave them.
    spark.range(5).withColumn("v", F.lit(9)).withColumn("__bucket", F.lit(1)).write.partitionBy("__bucket").parquet(f"{path}/rows/2-unfinished")
    assert {r.v for r in read_keyed(spark, path).collect()} == {1} and read_keyed(spark, path).count() == 10
    merge_keyed(spark, path, spark.range(1).withColumn("v", F.lit(2)), ["id"])
    assert sorted(r.v for r in read_keyed(spark, path).collect()) == [1] * 9 + [2]


def test_each_load_computes_its_batch_once(spark, tmp_path):
    path, computed = str(tmp_path / "t"), spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            computed.add(batch.num_rows)
            yield batch

    for load, (first, last) in enumerate([(0, 200), (150, 300)], 1):
        versions = spark.range(first, last).selectExpr("nullif(id % 100, 7) k", "id v")
        latest = keep_latest(versions.mapInArrow(counted, versions.schema), ["k"], ["v"])
        merge_keyed(spark, path, latest, ["k"], source=versions)
        assert computed.value == {1: 200, 2: 350}[load]
    rows = {r.k: r.v for r in read_keyed(spark, path).select("k", "v").collect()}
    assert rows == {None if k == 7 else k: 200 + k for k in range(100)}


def test_a_first_load_without_rows_makes_no_table(spark, tmp_path):
    path, none = str(tmp_path / "t"), spark.range(0).withColumn("v", F.lit(2))
    assert merge_keyed(spark, path, none, ["id"]) == merge_keyed(spark, path, none, ["id"], buckets=4) == []
    assert not is_keyed(spark, path)
    assert len(merge_keyed(spark, path, spark.range(1).withColumn("v", F.lit(2)), ["id"])) == 1
