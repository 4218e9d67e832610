import random

import numpy as np
import pytest

from ledgerworks.llm.repetitions import COVER_SPAN, STEPS, CommonExtensions, find_runs, most_repeated, periodic_runs
from ledgerworks.llm.text import mixed


def runs_of(words):
    """Runs found by comparing all words with those one period on."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        place = 0
        while place < len(words) - period:
            start = place
            while place < len(words) - period and words[place] == words[place + period]:
                place += 1
            if place > start and place + period - start >= max(6, 4 * period):
                found.setdefault((start, place + period - start), period)
            place += 1
    return sorted((start, length, period) for (start, length), period in found.items())


def hashed(words):
    return mixed(np.array(words, np.uint64) + np.uint64(7))


@pytest.mark.parametrize("seed", range(60))
def test_runs_equal_brute_force(seed):
    rng = random.Random(seed)
    texts = []
    for _ in range(rng.randrange(1, 8)):
        words = [rng.randrange(rng.choice([1, 2, 3, 50])) for _ in range(rng.choice([0, 1, 5, 6, 7, 30, 100, 400]))]
        if len(words) > 10 and rng.random() < 0.6:
            start = rng.randrange(len(words))
            period = rng.randrange(1, (len(words) - start) // 3 + 2)
            words = [w if i < start else words[start + (i - start) % period] for i, w in enumerate(words)]
        texts.append(words)
    found = find_runs([hashed(t) for t in texts])
    assert [[tuple(map(int, r)) for r in runs] for runs in found] == [runs_of(t) for t in texts]


def test_common_extensions_equal_brute_force():
    rng = np.random.default_rng(5)
    words = np.tile(rng.integers(0, 3, 150), 6)
    words[400] = 9
    extensions = CommonExtensions(np.append(hashed(words), np.uint64(1)))
    a, b = rng.integers(0, len(words), (2, 500))
    a, b = a[a != b], b[a != b]
    expected = []
    for i, j in zip(a, b):
        length = 0
        while max(i, j) + length < len(words) and words[i + length] == words[j + length]:
            length += 1
        expected.append(length)
    assert extensions.of(a, b).tolist() == expected
    assert STEPS.min() == 0 and STEPS.max() < COVER_SPAN


def test_long_loops_are_found():
    assert find_runs([hashed(np.arange(300_000) % 60_000)])[0].tolist() == [[0, 300_000, 60_000]]
    assert find_runs([hashed(np.zeros(50_000))])[0].tolist() == [[0, 50_000, 1]]


def test_odd_texts(documents):
    texts = [None, "", " \n", "a b c", "x " * 6, "q a b a b a b a b z", "q a b a b a b a b z", "u v w"]
    rows = {r.doc_id: r for r in periodic_runs(documents(texts)).withColumn("best", most_repeated()).collect()}
    assert [(rows[i].collapsed, len(rows[i].runs)) for i in range(8)] == [
        ("", 0), ("", 0), ("", 0), ("a b c", 0), ("x", 1), ("q a b z", 1), ("q a b z", 1), ("u v w", 0)]
    assert rows[0].best is None and tuple(rows[5].best) == (1, 8, 2)
    assert periodic_runs(documents(["a"]).where("false")).collect() == []


def test_most_repeated_run_is_chosen_by_its_exact_number_of_periods(spark):
    table = spark.sql("select array(named_struct('start', 9L, 'length', 9L, 'period', 2L), named_struct('start', 20L, 'length', 14L, 'period', 3L), "
                      "named_struct('start', 50L, 'length', 28L, 'period', 6L)) runs")
    assert tuple(table.select(most_repeated()).first()[0]) == (20, 14, 3)
