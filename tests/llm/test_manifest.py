import hashlib

import pytest
from pyspark.sql import functions as F

from ledgerworks.llm.manifest import digest_of, folded, inclusion_proofs, proof_digest


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def tree(digests):
    """Root of a tree and for each leaf the siblings before and after it, level by level."""
    levels = [digests]
    while len(levels[-1]) > 1:
        levels.append([sha("".join(levels[-1][i : i + 3])) for i in range(0, len(levels[-1]), 3)])
    paths = []
    for leaf in range(len(digests)):
        path, place = [], leaf
        for nodes in levels[:-1]:
            first = place // 3 * 3
            path.append(("".join(nodes[first:place]), "".join(nodes[place + 1 : first + 3])))
            place //= 3
        paths.append(path)
    return levels[-1][0], paths


@pytest.mark.parametrize("levels", [1, 6])
def test_proofs_equal_brute_force(spark, monkeypatch, levels):
    monkeypatch.setattr("ledgerworks.llm.manifest.LEVELS", levels)  # so that small trees are folded in several steps
    monkeypatch.setattr("ledgerworks.llm.manifest.WIDTH", 3**levels)
    groups = {None: 1, "": 2, "a": 28, "É": 3, "Z": 10}
    rows = [(1000 - n * 40 - i, g, "x", 5) for n, (g, size) in enumerate(groups.items()) for i in range(size)]
    leaves = spark.createDataFrame(rows, "doc_id long, source string, root string, place int").withColumn("leaf", digest_of(F.col("doc_id")))
    got = inclusion_proofs(leaves).select("*", proof_digest().alias("proof"), folded(F.col("leaf")).alias("folded")).collect()
    assert len(got) == len(rows) and got[0].place == 5

    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    members = {g: sorted(r[0] for r in rows if r[1] == g) for g in order}
    trees = {g: tree([sha(f"{len(str(k))}:{k}") for k in members[g]]) for g in order}
    root, upper = tree([trees[g][0] for g in order])
    for r in got:
        path = trees[r.source][1][members[r.source].index(r.doc_id)] + upper[order.index(r.source)]
        assert (r.subroot, r.root, r.folded) == (trees[r.source][0], root, root)
        assert list(zip(r.before, r.after)) == path and r.proof == sha("".join(b + a for b, a in path))


def test_digest_tells_nulls_and_bounds_of_values_apart(spark):
    row = spark.sql("select 'é' a, cast(null as string) b, '' c, 12 d").select(digest_of(*map(F.col, "abcd"))).first()
    assert row[0] == sha("2:é-0:2:12")


def test_a_lone_leaf_is_the_root_and_no_leaf_gives_no_row(spark):
    leaves = spark.createDataFrame([(7, None, "ab")], "doc_id long, source string, leaf string")
    row = inclusion_proofs(leaves).first()
    assert (row.subroot, row.root, row.before, row.after) == ("ab", "ab", [], [])
    assert inclusion_proofs(leaves.where("false")).collect() == []


def test_repeated_rows_get_places_of_their_own(spark):
    leaves = spark.createDataFrame([(1, "s", "aa"), (1, "s", "aa"), (1, "s", "bb")], "doc_id long, source string, leaf string")
    rows = inclusion_proofs(leaves).withColumn("folded", folded(F.col("leaf"))).collect()
    assert sorted((r.leaf, r.before[0], r.after[0]) for r in rows) == [("aa", "", "aabb"), ("aa", "aa", "bb"), ("bb", "aaaa", "")]
    assert {r.folded for r in rows} == {sha("aaaabb")}
