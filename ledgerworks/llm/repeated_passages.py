"""Passages that repeat across documents, found in prefix-partitioned suffix trees.

A suffix is what follows a word of a document.  Two documents share a passage
of ``width`` words where two of their suffixes run together for that long, which
is an internal node of the suffix tree at that depth.  The tree of a corpus
doesn't fit one machine, so suffixes are dealt by a key of their first words:
first by the smallest hash of eight words among them, which leaves a suffix
whose key no other document has without any work.  Groups small enough for
memory get a tree each.  Larger groups are dealt by a longer prefix, all
``width`` words, where each group is one node and only its smallest document
matters, so it needs no memory at all.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerworks.llm.text import WordHashes, mixed, raw_words, run_hashes, slices, texts_of
from ledgerworks.operators.store import materialize
from ledgerworks.sources.tables import read_table

WIDTH = 50
SHORT_PREFIX = 8
#: Passages in one tree, and the size of a group from which the longer prefix deals it.
PASSAGES_PER_TREE = 16_000
LARGEST_GROUP = 32_000


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of every ``width`` consecutive values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[:-step], values[step:])
        done += step
    return values


def prefix_runs(docs: DataFrame, width: int) -> DataFrame:
    """Runs of neighbouring suffixes with the same short key: ``prefix``, ``key``, ``start`` and their number ``n``."""
    span = width - SHORT_PREFIX + 1

    def find(batches):
        hashes = WordHashes()
        for batch in slices(batches):
            found = [hashes.of(raw_words(t)) for t in texts_of(batch)]
            counts = np.array([len(f) for f in found], np.int64)
            if counts.max() < width:
                continue
            smallest = sliding_minimum(run_hashes(np.concatenate(found), SHORT_PREFIX), span)
            firsts = np.cumsum(counts) - counts
            n = np.maximum(counts - width + 1, 0)
            doc = np.repeat(np.arange(len(counts)), n)
            start = np.arange(len(doc)) - np.repeat(np.cumsum(n) - n, n)
            prefix = smallest[firsts[doc] + start]
            begins = np.flatnonzero(np.concatenate([[True], (prefix[1:] != prefix[:-1]) | (doc[1:] != doc[:-1])]))
            length = np.diff(np.append(begins, len(doc)))
            # A text that repeats itself has longer runs; they are cut so that passages stay short.
            parts = -(-length // span)
            at = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
            begins, length = np.repeat(begins, parts) + at * span, np.minimum(np.repeat(length, parts) - at * span, span)
            yield pa.RecordBatch.from_arrays(
                [pa.array(prefix[begins].view(np.int64)), batch.column("key").take(pa.array(doc[begins])),
                 pa.array(start[begins].astype(np.int32)), pa.array(length.astype(np.int32))],
                names=["prefix", "key", "start", "n"],
            )

    return docs.mapInArrow(find, f"prefix long, key {dict(docs.dtypes)['key']}, start int, n int")


def passages(docs: DataFrame, shared: DataFrame, width: int) -> DataFrame:
    """The words that the suffixes of ``shared`` runs begin with, one row for each run."""

    def read(batches):
        for batch in slices(batches):
            out = []
            for key, text, runs in zip(batch.column("key").to_pylist(), texts_of(batch), batch.column("runs").to_pylist()):
                words = raw_words(text)
                out += [(r["prefix"], key, r["start"], r["n"], b" ".join(words[r["start"] : r["start"] + r["n"] + width - 1])) for r in runs]
            columns = zip(*out)
            kinds = pa.int64(), batch.column("key").type, pa.int32(), pa.int32(), pa.binary()
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], names=["prefix", "key", "start", "n", "words"])

    runs = shared.groupBy("key").agg(F.collect_list(F.struct("prefix", "start", "n")).alias("runs"))
    kind = dict(docs.dtypes)["key"]
    return docs.join(runs, "key").mapInArrow(read, f"prefix long, key {kind}, start int, n int, words binary")


def nodes_at_depth(words: np.ndarray, depth: int) -> np.ndarray:
    """Number of the suffix-tree node that each suffix passes at ``depth`` words.

    Nodes at twice a depth are pairs of nodes at that depth, so the tree is
    named from the root down in a few sorts.
    """
    nodes, done = words.astype(np.int64), 1
    while done < depth:
        step = min(done, depth - done)
        pairs = nodes[:-step] * (int(nodes.max()) + 1) + nodes[step:]
        nodes, done = np.unique(pairs, return_inverse=True)[1], done + step
    return nodes


def repeats_in_tree(rows: pd.DataFrame, width: int) -> pd.DataFrame:
    """Word spans of ``rows`` that a document with a smaller key has as well."""
    numbers: dict[bytes, int] = {}
    words = np.array([numbers.setdefault(w, len(numbers)) for w in b" ".join(rows["words"]).split()], np.int64)
    n = rows["n"].to_numpy(np.int64)
    firsts = np.cumsum(n + width - 1) - (n + width - 1)
    row = np.repeat(np.arange(len(n)), n)
    place = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
    node = nodes_at_depth(words, width)[firsts[row] + place]
    keys, key = np.unique(rows["key"].to_numpy(), return_inverse=True)
    smallest = np.full(int(node.max()) + 1, len(keys))
    np.minimum.at(smallest, node, key[row])
    hit = key[row] > smallest[node]
    before = np.concatenate([[False], hit[:-1] & (row[1:] == row[:-1])])
    after = np.concatenate([hit[1:] & (row[1:] == row[:-1]), [False]])
    begin, end = np.flatnonzero(hit & ~before), np.flatnonzero(hit & ~after)
    offset = rows["start"].to_numpy(np.int64)
    return pd.DataFrame({"key": keys[key[row[begin]]], "start": offset[row[begin]] + place[begin], "stop": offset[row[end]] + place[end] + width})


def repeats_by_long_prefix(found: DataFrame, width: int) -> DataFrame:
    """The same for groups too large for a tree: a row for each suffix, dealt by all of its first ``width`` words."""

    def deal(batches):
        hashes = WordHashes()
        for batch in slices(batches, "words", 1 << 20):
            for key, start, n, words in zip(*(batch.column(c).to_pylist() for c in ("key", "start", "n", "words"))):
                own = hashes.of(words.split())
                one, two = run_hashes(own, width).view(np.int64), run_hashes(mixed(own), width).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(one), pa.array(two), pa.array([key] * n, batch.column("key").type), pa.array(np.arange(start, start + n))],
                    names=["one", "two", "key", "start"],
                )

    suffixes = found.mapInArrow(deal, f"one long, two long, key {dict(found.dtypes)['key']}, start long")
    smallest = suffixes.groupBy("one", "two").agg(F.min("key").alias("smallest"))
    return suffixes.join(smallest, ["one", "two"]).where("key > smallest").select("key", "start", (F.col("start") + width).alias("stop"))


def repeated_spans(docs: DataFrame, width: int = WIDTH, largest_group: int = LARGEST_GROUP) -> DataFrame:
    """``key``, ``start`` and ``stop`` of word spans that repeat a document with a smaller key.

    ``docs`` has the columns ``key`` and ``text``.  Spans may overlap.
    """
    runs = materialize(prefix_runs(docs, width), "prefixes")
    shared = runs.groupBy("prefix").agg(F.min("key").alias("low"), F.max("key").alias("high"), F.count(F.lit(1)).alias("size"))
    shared = materialize(shared.where("low < high").select("prefix", "size"), "shared-prefixes")
    total, largest = shared.agg(F.sum("size"), F.max("size")).first()
    bins = max(1, -(-(total or 0) // PASSAGES_PER_TREE))
    kept = runs.join(shared, "prefix")

    def trees(rows: pd.DataFrame) -> pd.DataFrame:
        return repeats_in_tree(rows, width)

    small = passages(docs, kept.where(F.col("size") <= largest_group), width)
    spans = small.groupBy(F.pmod(F.xxhash64("prefix"), F.lit(bins))).applyInPandas(trees, f"key {dict(docs.dtypes)['key']}, start long, stop long")
    if (largest or 0) > largest_group:
        spans = spans.union(repeats_by_long_prefix(passages(docs, kept.where(F.col("size") > largest_group), width), width))
    return spans


def remove_repeats(
    docs: DataFrame, width: int = WIDTH, largest_group: int = LARGEST_GROUP, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Key, ``n_words``, ``n_removed`` and ``kept_text`` of every document.

    A word goes when it lies in ``width`` consecutive words that also start in
    a document with a smaller key.  Kept words are joined by one space.  A null
    text has no words.  Rows with the same key count as one document and don't
    repeat each other.
    """
    docs = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    spans = repeated_spans(docs, width, largest_group)

    def cut(batches):
        for batch in slices(batches):
            counts, removed, kept = [], [], []
            for text, spans in zip(texts_of(batch), batch.column("spans").to_pylist()):
                words = raw_words(text)
                gone = np.zeros(len(words), bool)
                for span in spans or ():
                    gone[span["start"] : span["stop"]] = True
                counts.append(len(words))
                removed.append(int(gone.sum()))
                kept.append(b" ".join(words if not spans else [words[i] for i in np.flatnonzero(~gone)]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
                names=["key", "n_words", "n_removed", "kept_text"],
            )

    by_doc = spans.groupBy("key").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))
    schema = f"key {dict(docs.dtypes)['key']}, n_words long, n_removed long, kept_text string"
    return docs.join(by_doc, "key", "left").mapInArrow(cut, schema).withColumnRenamed("key", key)


def run_repeated_passages(spark: SparkSession, base: str) -> DataFrame:
    """``documents`` without passages of 50 words that an earlier one has."""
    cut = remove_repeats(read_table(spark, base, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
