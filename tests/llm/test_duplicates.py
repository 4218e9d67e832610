import hashlib
import random

import numpy as np

from ledgerworks.llm.components import connected_components
from ledgerworks.llm.exact_duplicates import drop_copies, mark_copies
from ledgerworks.llm.near_duplicates import bands_and_rows, drop_near_duplicates, near_duplicates
from ledgerworks.llm.repeated_passages import remove_repeats


def text_of(rng, n, words=400):
    return " ".join(f"w{rng.randrange(words)}" for _ in range(n))


def test_copies_differ_in_ascii_case_only(documents):
    texts = ["Ab É", "aB É", "ab é", None, "", "once", "AB É"]
    rows = {r.doc_id: r for r in mark_copies(documents(texts)).collect()}
    assert [(rows[i].keep_id, rows[i].group_size, rows[i].kept) for i in range(7)] == [
        (6, 3, False), (6, 3, False), (2, 1, True), (4, 2, False), (4, 2, True), (5, 1, True), (6, 3, True)]
    assert rows[0].text_sha256 == hashlib.sha256("ab É".encode()).hexdigest()
    kept = drop_copies(documents(texts))
    assert kept.columns == documents(texts).columns and sorted(r.doc_id for r in kept.collect()) == [2, 4, 5, 6]


def test_no_copy_is_missed_among_many_rows(documents, monkeypatch):
    monkeypatch.setattr("ledgerworks.llm.exact_duplicates.BLOCK_BITS", 512)  # so that the filter has many blocks
    texts = [f"t{i % 700}" for i in range(3000)]
    rows = mark_copies(documents(texts)).collect()
    assert len(rows) == 3000
    assert all(r.group_size == len(range(r.doc_id % 700, 3000, 700)) and r.keep_id == range(r.doc_id % 700, 3000, 700)[-1] for r in rows)


def jaccard_classes(texts):
    sets = []
    for t in texts:
        w = (t or "").split()
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    links = [[j for j in range(len(sets)) if i != j and sets[i] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])] for i in range(len(sets))]
    label = list(range(len(sets)))
    for _ in sets:
        label = [min([label[i], *(label[j] for j in links[i])]) for i in range(len(sets))]
    return label, list(map(len, links))


def test_near_duplicates_equal_brute_force(documents, monkeypatch):
    monkeypatch.setattr("ledgerworks.llm.near_duplicates.BLOCK", 8)  # so that clusters are compared in several blocks
    rng = random.Random(3)
    base = [text_of(rng, 120) for _ in range(6)]
    texts = [None, "", "!!", "a b", "a b", "A, b.", "a b c"]
    for i in range(60):
        words = base[i % 6 if i < 30 else 0].split()
        for _ in range(rng.randrange(4)):
            words[rng.randrange(len(words))] = f"n{rng.randrange(10**6)}"
        texts.append(" ".join(words))
    label, links = jaccard_classes([t and t.lower().replace(",", "").replace(".", "").replace("!", "") for t in texts])
    rows = {r.doc_id: (r.class_id, r.n_links) for r in near_duplicates(documents(texts)).collect()}
    assert rows == {i: (label[i], links[i]) for i in range(len(texts))}
    assert sorted(r.doc_id for r in drop_near_duplicates(documents(texts)).collect()) == sorted(set(label))


def test_bands_reach_the_recall():
    bands, rows = bands_and_rows(0.8, 0.999, 128)
    assert bands * rows <= 128 and 1 - (1 - 0.8**rows) ** bands >= 0.999


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)], "a long, b long")
    found = {r.node: r.root for r in connected_components(links).collect()}
    assert found == {i: 0 for i in range(41)} | {100: 100, 101: 100}


def removed_by_hand(texts, width):
    docs, first, out = [(t or "").split() for t in texts], {}, []
    for i, words in enumerate(docs):
        gone = np.zeros(len(words), bool)
        for k in range(len(words) - width + 1):
            if first.setdefault(tuple(words[k : k + width]), i) < i:
                gone[k : k + width] = True
        out.append((len(words), int(gone.sum()), " ".join(w for w, g in zip(words, gone) if not g)))
    return out


def test_repeated_passages_equal_brute_force(documents):
    rng = random.Random(5)
    shared = [text_of(rng, n, 5000) for n in (49, 50, 51, 90, 200)]
    texts = [None, "", "  \n", "a " * 300, "a " * 120, text_of(rng, 3000, 20000)]
    for _ in range(40):
        texts.append(" ".join([text_of(rng, rng.randrange(40), 5000), rng.choice(shared), "é x", rng.choice(shared), text_of(rng, 5)]))
    expected = removed_by_hand([t and t.replace(" ", "_nb_") for t in texts], 50)
    for largest_group in (32_000, 2):  # all in trees, and nearly all by the long prefix
        rows = {r.doc_id: (r.n_words, r.n_removed, r.kept_text.replace(" ", "_nb_")) for r in remove_repeats(documents(texts), largest_group=largest_group).collect()}
        assert rows == dict(enumerate(expected))


def test_empty_tables(documents):
    empty = documents(["x"]).limit(0)
    for found in (mark_copies(empty), near_duplicates(empty), remove_repeats(empty)):
        assert found.count() == 0
