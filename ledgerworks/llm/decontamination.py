"""Benchmark passages found in a corpus through a positional inverted index.

The index holds, for every word of a corpus segment, the sorted positions where
it stands.  A segment is a run of documents, so lists stay short enough for
memory, and a search needs no shuffle.  A passage is looked up from its rarest
word: the positions of each further word, less its offset in the passage, are
intersected with what is left, rarest first, and mostly nothing is left soon.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerworks.llm.text import plain_words, slices, texts_of
from ledgerworks.operators.store import materialize
from ledgerworks.sources.tables import read_table

WINDOW = 10
#: Words by which each word of a near match may be off its place, as seen from one of its words.
SLOP = 2
#: Words of passages searched for at a time; further passages take further passes over the index.
WORDS_PER_BLOCK = 500_000
#: Text of a segment: its row stays small enough to pass through many buffers.
SEGMENT_BYTES = 1 << 20


class WordNumbers(dict):
    def __missing__(self, word: bytes) -> int:
        value = self[word] = len(self)
        return value


def index_positions(docs: DataFrame, gap: int = WINDOW + SLOP, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Positional inverted index of ``docs``, one row for each segment.

    ``keys`` and ``n_words`` describe its documents; ``words`` are joined by
    spaces, ``list_ends`` delimit their lists in ``positions``.  Positions run
    through the segment with a ``gap`` between documents.
    """

    def index(batches):
        for batch in slices(batches, size=SEGMENT_BYTES):
            numbers = WordNumbers()
            found = [np.fromiter(map(numbers.__getitem__, w), np.int32, len(w)) for w in map(plain_words, texts_of(batch))]
            counts = np.array([len(f) for f in found], np.int64)
            words = np.concatenate(found)
            shift = np.arange(len(found)) * gap
            positions = np.arange(len(words)) + np.repeat(shift, counts)
            if len(positions) and positions[-1] < 1 << 31:
                positions = positions.astype(np.int32)
            order = np.argsort(words, kind="stable")
            ends = np.cumsum(np.bincount(words, minlength=len(numbers)))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([batch.column("key").to_pylist()], pa.list_(batch.column("key").type)), pa.array([counts.tolist()], pa.list_(pa.int64())), pa.array([b" ".join(numbers)], pa.binary()),
                    pa.array([ends.astype(np.int64).tobytes()], pa.binary()), pa.array([positions[order].tobytes()], pa.binary()),
                ],
                names=["keys", "n_words", "words", "list_ends", "positions"],
            )

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = dict(rows.dtypes)["key"]
    return rows.mapInArrow(index, f"keys array<{kind}>, n_words array<long>, words binary, list_ends binary, positions binary")


class Passages:
    """Windows of consecutive words of some items, each word by its number."""

    def __init__(self, items: list[tuple[object, list[bytes]]], width: int):
        self.numbers, windows = WordNumbers(), {}
        for item, words in items:
            ids = [self.numbers[w] for w in words]
            for i in range(max(1, len(ids) - width + 1)):
                windows.setdefault(tuple(ids[i : i + width]), set()).add(item)
        self.windows, self.items = list(windows), [sorted(s) for s in windows.values()]
        self.padded = np.array([w + (-1,) * (width - len(w)) for w in self.windows], np.int64).reshape(-1, width)


def nearest(positions: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Distance from each wanted position to the closest one in a sorted list."""
    at = np.searchsorted(positions, wanted)
    above = np.abs(positions[np.minimum(at, len(positions) - 1)] - wanted)
    return np.minimum(above, np.abs(wanted - positions[np.maximum(at - 1, 0)]))


def occurrences(window: tuple[int, ...], lists: dict[int, np.ndarray], slop: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts of a window and how far its words are off their places in all.

    From a start, one word at least is in its place and none is more than
    ``slop`` off.  The rarest word only tells where to look: both it and any
    other may be off, so they are up to twice as far from each other.
    """
    order = sorted(range(len(window)), key=lambda i: len(lists[window[i]]))
    starts = lists[window[order[0]]] - order[0]
    for i in order[1:]:
        starts = starts[nearest(lists[window[i]], starts + i) <= 2 * slop]
        if not len(starts):
            return starts, starts
    starts = np.unique(starts[:, None] + np.arange(-slop, slop + 1))
    away = np.array([nearest(lists[word], starts + i) for i, word in enumerate(window)])
    found = (away.max(axis=0) <= slop) & (away.min(axis=0) == 0)
    return starts[found], away.sum(axis=0)[found]


def search_segment(segment: dict, passages: Passages, gap: int, slop: int) -> list[tuple]:
    """Rows (key, item, start, stop, exact) for the windows of ``passages`` in one segment."""
    ends = np.frombuffer(segment["list_ends"], np.int64)
    if not len(ends):
        return []
    positions = np.frombuffer(segment["positions"], np.int32 if len(segment["positions"]) == 4 * ends[-1] else np.int64)
    known, lists = passages.numbers, {}
    for i, word in enumerate(segment["words"].split(b" ")):
        if word in known:
            lists[known[word]] = positions[ends[i - 1] if i else 0 : ends[i]].astype(np.int64)
    there = np.zeros(len(known) + 1, bool)
    there[[*lists]] = True
    there[-1] = True  # what short windows are padded with
    firsts = np.cumsum(segment["n_words"]) - segment["n_words"] + np.arange(len(segment["n_words"])) * gap
    rows = []
    for w in np.flatnonzero(there[passages.padded].all(axis=1)):
        window = passages.windows[w]
        for start, off in zip(*occurrences(window, lists, slop)):
            doc = int(np.searchsorted(firsts, start, side="right")) - 1
            if doc >= 0 and start + len(window) <= firsts[doc] + segment["n_words"][doc]:
                rows += [(doc, item, int(start - firsts[doc]), int(start - firsts[doc]) + len(window), bool(off == 0)) for item in passages.items[w]]
    merged: list[list] = []
    for doc, item, start, stop, exact in sorted(rows, key=lambda r: (r[0], r[1], r[4], r[2])):
        last = merged[-1] if merged else None
        if last and (last[0], last[1], last[4]) == (doc, item, exact) and start <= last[3]:
            last[3] = max(last[3], stop)
        else:
            merged.append([doc, item, start, stop, exact])
    return [(segment["keys"][doc], *rest) for doc, *rest in merged]


def blocks_of(items: DataFrame, item_key: str, text: str):
    """The passages, some at a time."""
    block, size = [], 0
    for row in items.select(F.coalesce(F.col(item_key).cast("string"), F.lit("")), text).toLocalIterator():
        words = plain_words(row[1].encode()) if row[1] else []
        if words:
            block.append((row[0], words))
            size += len(words)
        if size >= WORDS_PER_BLOCK:
            yield block
            block, size = [], 0
    yield block


def find_passages(
    index: DataFrame, items: DataFrame, width: int = WINDOW, slop: int = SLOP, item_key: str = "item_id", text: str = "text"
) -> DataFrame:
    """Where windows of ``width`` words of ``items`` stand in an indexed corpus.

    Returns ``key``, ``item`` (its key as text), ``start`` and ``stop`` (words of the document)
    and ``exact``: false where words are up to ``slop`` places off.  Adjoining
    windows of an item are merged.  An item with fewer words is one window; one
    without words or text has none.  Items without a key count as one, named by
    an empty text.
    """
    gap = WINDOW + SLOP
    if width + slop > gap:
        raise ValueError(f"the index has gaps of {gap} words")
    kind = index.schema["keys"].dataType.elementType.simpleString()

    def search(passages):
        def run(batches):
            for batch in batches:
                for i in range(batch.num_rows):
                    segment = {n: batch.column(n)[i].as_py() for n in batch.schema.names}
                    segment["n_words"] = np.array(segment["n_words"], np.int64)
                    rows = search_segment(segment, passages, gap, slop)
                    if rows:
                        kinds = batch.column("keys").type.value_type, pa.string(), pa.int64(), pa.int64(), pa.bool_()
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names=["key", "item", "start", "stop", "exact"])

        return run

    schema = f"key {kind}, item string, start long, stop long, exact boolean"
    found = [index.mapInArrow(search(Passages(block, width)), schema) for block in blocks_of(items, item_key, text)]
    return reduce(DataFrame.unionByName, found)


def contamination(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Key, ``n_words``, ``n_hit``, ``n_items``, ``items_sha256``, ``contaminated`` and ``n_near_items`` per document.

    A word is hit when an exact window covers it.  A null text has no words.
    Rows that repeat a key are reported once for each row, with what was found
    under the key.  Without items or documents nothing is contaminated.
    """
    index = materialize(index_positions(docs, key=key, text=text), "positions")
    found = find_passages(index, items)
    exact = F.when(F.col("exact"), F.struct("start", "stop"))
    merged = F.aggregate(
        F.array_sort(F.collect_list(exact)), F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("upto")),
        lambda seen, span: F.struct(
            (seen["n"] + F.greatest(F.lit(0), span["stop"] - F.greatest(span["start"], seen["upto"]))).cast("long").alias("n"),
            F.greatest(seen["upto"], span["stop"]).alias("upto"),
        ),
    )["n"]
    hit_items = F.array_sort(F.collect_set(F.when(F.col("exact"), F.col("item"))))
    near = F.size(F.array_except(F.collect_set(F.col("item")), hit_items))
    hits = found.groupBy("key").agg(merged.alias("n_hit"), hit_items.alias("items"), near.cast("long").alias("n_near_items"))
    words = index.select(F.explode(F.arrays_zip("keys", "n_words")).alias("d")).select(F.col("d.keys").alias("key"), F.col("d.n_words").alias("n_words"))
    items_found = F.coalesce("items", F.array().cast("array<string>"))
    return words.join(hits, "key", "left").select(
        F.col("key").alias(key), "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.size(items_found).cast("long").alias("n_items"), F.sha2(F.array_join(items_found, ","), 256).alias("items_sha256"),
        (F.coalesce("n_hit", F.lit(0)) > 0).alias("contaminated"), F.coalesce("n_near_items", F.lit(0)).cast("long").alias("n_near_items"),
    )


def run_decontamination(spark: SparkSession, base: str) -> DataFrame:
    """Which ``documents`` hold passages of ``benchmark``, and how much of them."""
    return contamination(read_table(spark, base, "documents"), read_table(spark, base, "benchmark"))
