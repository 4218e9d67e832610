import numpy as np
import pytest

from ledgerworks.llm.near_vectors import linked, near_vectors, rotation, run_near_vectors, unit_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, first string, i int"


def brute_force(rows):
    expected, usable = {r[0]: [0, r[0]] for r in rows}, []
    for key, vector, label, *_ in rows:
        if label is not None and vector and None not in vector and np.isfinite(vector).all() and any(vector):
            usable.append((key, np.array(vector, np.float32).astype(float), label))
    near = lambda a, b: a[2] == b[2] and len(a[1]) == len(b[1]) and a[1] @ b[1] >= 0.93 * np.linalg.norm(a[1]) * np.linalg.norm(b[1])
    links = {a[0]: [b[0] for b in usable if a[0] != b[0] and near(a, b)] for a in usable}
    for key, others in links.items():
        expected[key][0] = len(others)
    for _ in links:
        for key, others in links.items():
            expected[key][1] = min([expected[key][1], *(expected[o][1] for o in others)])
    return {k: tuple(v) for k, v in expected.items()}


@pytest.mark.parametrize("strip", [12, 16_384])
def test_links_equal_brute_force(spark, monkeypatch, strip):
    monkeypatch.setattr("ledgerworks.llm.near_vectors.STRIP", strip)  # so that labels are cut into strips
    rng = np.random.default_rng(4)
    rows = []
    for label, dims in ((0, 40), (1, 40), (2, 3)):
        centres = rng.normal(size=(4, dims))
        for n in range(45):
            vector = centres[n % 4] + rng.normal(size=dims) * rng.choice([0.02, 0.2, 0.3])
            rows.append((len(rows), (vector * rng.choice([1, 50])).tolist(), label))
    rows += [(500 + i, rows[0][1], 0) for i in range(5)] + [(600, rows[0][1][:39], 0), (601, rows[0][1], 1), (602, rows[0][1], None)]
    rows += [(610, None, 0), (611, [], 0), (612, [0.0] * 40, 0), (613, [float("nan")] * 40, 0), (614, [None, *rows[0][1][1:]], 0), (615, [float("inf")] * 40, 0)]
    rows = [(*r, "x", 1) for r in rows]
    got = {r.vec_id: (r.n_links, r.component_id) for r in near_vectors(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == brute_force(rows) and max(n for n, _ in got.values()) > 5


def test_strips_without_vectors_across_count_no_pair_again(spark, monkeypatch):
    monkeypatch.setattr("ledgerworks.llm.near_vectors.STRIP", 12)
    rng = np.random.default_rng(1)
    centre = rotation(40)[:, 0]  # and its opposite: strips so far apart that only the vectors of one reach into the other
    rows = [(n, (centre * (-1) ** n + rng.normal(size=40) * 0.001).tolist(), 0, "x", 1) for n in range(24)]
    got = {r.vec_id: (r.n_links, r.component_id) for r in near_vectors(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {n: (11, n % 2) for n in range(24)}


def test_a_label_in_one_task_compares_each_pair_once():
    vectors = unit_vectors(np.random.default_rng(2).normal(size=(700, 3)))
    pairs = [(a, b) for rows, others, found in linked(vectors, np.zeros(700, int), -1, 0, 0) for a, b in zip(rows[found.nonzero()[0]], others[found.nonzero()[1]])]
    expected = np.triu(vectors @ vectors.T >= 0.93, 1)
    assert len(pairs) == expected.sum() > 700 and all(expected[a, b] for a, b in pairs)


def test_no_vectors(spark):
    assert near_vectors(spark.createDataFrame([], SCHEMA)).collect() == []


def test_every_vector_gets_a_row(spark, small):
    rows = run_near_vectors(spark, small)
    assert rows.columns == ["vec_id", "n_links", "component_id", "kept"]
    assert rows.count() == spark.read.parquet(f"{small}/embeddings.parquet").count()
