"""Near duplicates: texts whose sets of five-word shingles have a Jaccard similarity of 0.8 or more.

MinHash signatures are cut into bands, and documents that agree in a band are
candidates.  Equal shingle sets are joined first and count as one text from
then on.  Candidates are gathered in clusters, so every text travels once to
where it is compared, and pairs are verified there on the full shingle sets.
Large clusters are cut into blocks and compared block by block, so no task
holds a whole cluster and no pair leaves a task.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerworks.llm.components import connected_components
from ledgerworks.llm.text import WordHashes, mixed, plain_words, run_hashes, slices, texts_of
from ledgerworks.operators.store import materialize
from ledgerworks.sources.tables import read_table

SHINGLE = 5
SIMILARITY = 0.8
#: Chance that a pair of just that similarity agrees in some band.
RECALL = 0.999
#: Texts compared with each other in one task, and clusters gathered in one.
BLOCK = 1_000


def bands_and_rows(similarity: float = SIMILARITY, recall: float = RECALL, most_hashes: int = 128) -> tuple[int, int]:
    """Number of bands and rows in each that reach ``recall``, with the longest rows that ``most_hashes`` allow."""
    best = (1, 1)
    for rows in range(1, most_hashes + 1):
        bands = int(np.ceil(np.log(1 - recall) / np.log(1 - similarity**rows)))
        if bands * rows <= most_hashes:
            best = (bands, rows)
    return best


def shingles(words: np.ndarray, width: int = SHINGLE) -> np.ndarray:
    """Distinct shingle hashes of a text given by its word hashes; a shorter text is one shingle."""
    return np.unique(run_hashes(words, min(width, len(words)))) if len(words) else np.empty(0, np.uint64)


def signatures(docs: DataFrame, bands: int, rows: int, key: str, text: str) -> DataFrame:
    """``key``, ``content`` (two hashes of the shingle set) and ``bands``, null for texts without words."""
    seeds = mixed(np.arange(1, bands * rows + 1, dtype=np.uint64))

    def sign(batches):
        hashes = WordHashes()
        for batch in slices(batches):
            sets = [shingles(hashes.of(plain_words(t))) for t in texts_of(batch)]
            full = [i for i, s in enumerate(sets) if len(s)]
            content, banded = [None] * len(sets), [None] * len(sets)
            if full:
                values = np.concatenate([sets[i] for i in full])
                starts = np.cumsum([0] + [len(sets[i]) for i in full[:-1]])
                lowest = np.stack([np.minimum.reduceat((values ^ s) * np.uint64(0x9E3779B97F4A7C15), starts) for s in seeds])
                folded = np.zeros((bands, len(full)), np.uint64)
                for r in range(rows):
                    folded = mixed(folded ^ lowest[r * bands : (r + 1) * bands]) + np.uint64(r)
                sums = np.stack([np.add.reduceat(values, starts), np.add.reduceat(mixed(values), starts)]).view(np.int64)
                for n, i in enumerate(full):
                    content[i], banded[i] = sums[:, n].tolist(), folded[:, n].view(np.int64).tolist()
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), pa.array(content, pa.list_(pa.int64())), pa.array(banded, pa.list_(pa.int64()))], names=["key", "content", "bands"]
            )

    source = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return source.mapInArrow(sign, f"key {dict(source.dtypes)['key']}, content array<long>, bands array<long>")


def similar_pairs(sets: list[np.ndarray], threshold: float) -> np.ndarray:
    """Which of some shingle sets are similar, as a square table."""
    sizes = np.array([len(s) for s in sets], np.float32)
    values, columns, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rows = np.repeat(np.arange(len(sets)), sizes.astype(np.int64))
    shared = counts[columns] > 1  # what one set has alone is in no intersection
    rows, columns = rows[shared], np.unique(columns[shared], return_inverse=True)[1]
    common, width = np.zeros((len(sets), len(sets)), np.float32), 4096
    order = np.argsort(columns, kind="stable")
    rows, columns = rows[order], columns[order]
    for first in range(0, int(columns[-1]) + 1 if len(columns) else 0, width):
        part = slice(*np.searchsorted(columns, [first, first + width]))
        member = np.zeros((len(sets), width), np.float32)
        member[rows[part], columns[part] - first] = 1
        common += member @ member.T
    similar = common >= threshold * (sizes[:, None] + sizes[None, :] - common) - 1e-3
    np.fill_diagonal(similar, False)
    return similar


def spanning_links(similar: np.ndarray) -> list[tuple[int, int]]:
    """Links that connect what ``similar`` connects, one for each node but the first of a group."""
    left, links = np.ones(len(similar), bool), []
    for first in range(len(similar)):
        if left[first]:
            left[first] = False
            queue = [first]
            while queue:
                node = queue.pop()
                found = np.flatnonzero(similar[node] & left)
                left[found] = False
                links += [(node, int(f)) for f in found]
                queue += found.tolist()
    return links


def compare_cluster(rows: pd.DataFrame, hashes: WordHashes) -> pd.DataFrame:
    """Similar texts of one cluster, or of two blocks of it: links, and numbers of similar documents."""
    sets = [shingles(hashes.of(plain_words(t.encode()))) for t in rows["text"]]
    similar = similar_pairs(sets, SIMILARITY)
    blocks = rows["block"].to_numpy()
    if blocks.min() != blocks.max():  # pairs within a block are compared elsewhere
        similar &= blocks[:, None] != blocks[None, :]
    keys = rows["key"].to_numpy()
    links = spanning_links(similar)
    partners = similar @ rows["copies"].to_numpy().astype(np.int64)
    return pd.DataFrame({
        "a": np.concatenate([keys, [keys[i] for i, _ in links]]).astype(keys.dtype),
        "b": np.concatenate([keys, [keys[j] for _, j in links]]).astype(keys.dtype),
        "partners": np.concatenate([partners, np.zeros(len(links), np.int64)]),
    })


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``class_id`` and ``n_links`` for every key of ``docs``.

    Documents are linked when the Jaccard similarity of their shingle sets is
    ``SIMILARITY`` or more; ``n_links`` counts the other documents linked to
    one, and linked documents share a class, named by its smallest key.  A text
    of fewer than five words is one shingle; one without words, or null, is
    linked to nothing.  Keys must be unique integers or strings.
    """
    bands, rows = bands_and_rows()
    signed = materialize(signatures(docs, bands, rows, key, text), "signatures")
    texts = signed.where("content is not null").groupBy("content").agg(
        F.min("key").alias("first"), F.count(F.lit(1)).alias("copies"), F.first("bands").alias("bands")
    )
    texts = materialize(texts, "distinct-texts")
    banded = texts.select("first", F.posexplode("bands").alias("band", "value"))
    meeting = banded.groupBy("band", "value").agg(F.min("first").alias("b"), F.count(F.lit(1)).alias("n")).where("n > 1")
    candidates = banded.join(meeting, ["band", "value"]).select(F.col("first").alias("a"), "b")
    clusters = materialize(connected_components(candidates), "clusters")

    sizes = clusters.groupBy("root").agg(F.count(F.lit(1)).alias("size"))
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    others = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda i: F.struct(F.least(i, "block").alias("i"), F.greatest(i, "block").alias("j")))
    placed = (
        clusters.join(sizes, "root").withColumn("blocks", blocks).withColumn("block", own)
        .join(texts.select(F.col("first").alias("node"), "copies"), "node")
        .join(docs.select(F.col(key).alias("node"), F.col(text).alias("text")), "node")
        .select(F.col("node").alias("key"), "root", "block", "copies", "text", F.explode(others).alias("pair"))
    )
    # A text is sent once for each block of its cluster, so bins are as many as those rows need.
    sent = sizes.agg(F.sum(F.col("size") * blocks)).first()[0] or 0
    n_bins = max(1, -(-sent // BLOCK))
    bin_of = F.when(F.col("pair.i") == F.col("pair.j"), F.pmod(F.xxhash64("root", "pair.i"), F.lit(n_bins))).otherwise(
        F.pmod(F.xxhash64("root", "pair.i", "pair.j"), F.lit(n_bins))
    )
    kind = dict(signed.dtypes)["key"]

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        hashes = WordHashes()
        return pd.concat([compare_cluster(g, hashes) for _, g in rows.groupby(["root", "i", "j"], sort=False)])

    dealt = placed.select("key", "root", "block", "copies", "text", "pair.i", "pair.j", bin_of.alias("bin"))
    compared = materialize(dealt.groupBy("bin").applyInPandas(compare, f"a {kind}, b {kind}, partners long"), "verified")
    classes = connected_components(compared.select("a", "b"))
    partners = compared.where("a = b").groupBy("a").agg(F.sum("partners").alias("partners"))

    first = F.col("first")
    by_text = (
        texts.select("content", "first", "copies").join(classes.withColumnRenamed("node", "first"), "first", "left")
        .join(partners.withColumnRenamed("a", "first"), "first", "left")
        .select("content", F.coalesce("root", first).alias("class_id"), (F.coalesce("partners", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    )
    return signed.select("key", "content").join(by_text, "content", "left").select(
        F.col("key").alias(key), F.coalesce("class_id", "key").alias("class_id"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links")
    )


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one document of each class: the one that names it."""
    others = near_duplicates(docs, key, text).where(F.col(key) != F.col("class_id")).select(key)
    # Stored first, so that Spark knows their number and shuffles texts only if they are many.
    return docs.join(materialize(others, "near-copies"), key, "left_anti").select(*docs.columns)


def run_near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Near-duplicate classes of ``documents``."""
    return near_duplicates(read_table(spark, base, "documents"))
