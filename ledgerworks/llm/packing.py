"""Documents packed into token sequences by the sum-of-squares rule.

Every piece goes where the sum, over all residual gaps, of the squared number
of open sequences with that gap becomes smallest.  That keeps gaps of all
sizes in stock, so that nearly every later piece finds one it fills exactly.
"""

from __future__ import annotations

import json
import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerworks.llm.text import slices
from ledgerworks.llm.tokens import PIECES, is_latin, read_vocabulary, token_ranks, vocabulary_path
from ledgerworks.operators.store import materialize
from ledgerworks.sources.tables import read_table

CAPACITY = 1024
END_OF_DOCUMENT = 2
#: Pieces packed together in one task.  The few sequences left open at its end are all that a split costs.
PIECES_PER_GROUP = 200_000


class Encoder:
    """Token ids of whole texts, as the tokenizer library gives them.

    Latin texts go through the faster engine with the same vocabulary; texts
    with other characters or with the string of a special token go through
    the library itself.
    """

    def __init__(self, vocabulary: str):
        parsed = json.loads(vocabulary)
        self.library = Tokenizer.from_str(vocabulary)
        self.special = [t["content"] for t in parsed["added_tokens"]]
        self.fast = tiktoken.Encoding("own", pat_str=PIECES, mergeable_ranks=token_ranks(parsed), special_tokens={})

    def ids(self, text: str) -> list[int]:
        if is_latin(text) and not any(s in text for s in self.special):
            return self.fast.encode_ordinary(text)
        return self.library.encode(text, add_special_tokens=False).ids


def cut_documents(docs: DataFrame, vocabulary: str, capacity: int, end: int, key: str, text: str) -> DataFrame:
    """Pieces of at most ``capacity`` tokens; only longer documents are cut, their first piece taking the odd rest."""

    def cut(batches):
        encoder = Encoder(vocabulary)
        for batch in slices(batches):
            rows = []
            for k, t in zip(batch.column("key").to_pylist(), batch.column("text").to_pylist()):
                ids = np.array((encoder.ids(t) if t else []) + [end], "<u4")
                start, stop, piece = 0, len(ids) % capacity or capacity, 0
                while start < len(ids):
                    rows.append((k, piece, start, stop - start, zlib.crc32(ids[start:stop].tobytes())))
                    start, stop, piece = stop, stop + capacity, piece + 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), (batch.schema.field("key").type, pa.int32(), *[pa.int64()] * 3))],
                names=["key", "piece", "start", "length", "ids_crc32"],
            )

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    schema = f"key {dict(rows.dtypes)['key']}, piece int, start long, length long, ids_crc32 long"
    return rows.mapInArrow(cut, schema)


class Sequences:
    """Open sequences by their gap."""

    def __init__(self, capacity: int):
        self.capacity, self.used = capacity, 0
        self.stock = np.zeros(capacity + 1, np.int64)
        self.by_gap: list[list[int]] = [[] for _ in range(capacity + 1)]

    def put(self, size: int, gap: int) -> tuple[int, int]:
        """Put a piece in a sequence with ``gap``, or in a new one; the sequence and the piece's offset."""
        if self.stock[gap]:
            sequence = self.by_gap[gap].pop()
            self.stock[gap] -= 1
        else:
            sequence, self.used = self.used, self.used + 1
        if gap > size:
            self.by_gap[gap - size].append(sequence)
            self.stock[gap - size] += 1
        return sequence, self.capacity - gap

    def evenest_gap(self, size: int) -> int:
        """Gap for which the sum of the squared stock becomes smallest."""
        stock, new = self.stock, self.capacity - size
        change = stock[: new + 1] - stock[size:] + 1  # half the change, by what is left of the gap
        change[0] = -stock[size]  # a filled sequence leaves the stock
        change[stock[size:] == 0] = np.iinfo(np.int64).max
        change[new] = stock[new] if new else 0
        return int(np.argmin(change)) + size

    def tightest_gap(self, size: int) -> int:
        """Smallest gap that takes the piece."""
        fitting = np.flatnonzero(self.stock[size:])
        return int(fitting[0]) + size if len(fitting) else self.capacity


def pack(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset of each piece; give the longest first.

    The rule needs later pieces to fill the gaps it keeps, and the last ones
    have none.  So the pieces of sequences that are still open at the end are
    taken out and placed again, the longest first, each in the tightest gap.
    """
    sequences = Sequences(capacity)
    placed = np.array([sequences.put(n, sequences.evenest_gap(n)) for n in lengths.tolist()], np.int64).reshape(-1, 2)
    unfilled = np.array([s for gap in sequences.by_gap for s in gap], np.int64)
    again = np.flatnonzero(np.isin(placed[:, 0], unfilled))
    last = Sequences(capacity)
    last.used = sequences.used
    for i in again[np.argsort(-lengths[again], kind="stable")]:
        placed[i] = last.put(int(lengths[i]), last.tightest_gap(int(lengths[i])))
    return placed[:, 0], placed[:, 1]


def pack_documents(
    docs: DataFrame, vocabulary: str, capacity: int = CAPACITY, end: int = END_OF_DOCUMENT,
    key: str = "doc_id", text: str = "text",
) -> DataFrame:
    """Place of every piece of every document in sequences of ``capacity`` tokens.

    A document is its token ids and then ``end``; a null text counts as empty,
    so its document is that one token.  Returns the key, ``piece``, ``start``,
    ``length``, ``ids_crc32`` (of the piece's little-endian 32-bit ids),
    ``sequence_id`` and ``offset``.  An empty table gives an empty result.
    """
    pieces = materialize(cut_documents(docs, vocabulary, capacity, end, key, text), "token-pieces")
    groups = max(1, -(-pieces.count() // PIECES_PER_GROUP))

    def place(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["length", "key", "piece"], ascending=[False, True, True], ignore_index=True)
        sequence, offset = pack(rows["length"].to_numpy(), capacity)
        return rows.assign(sequence_id=rows["group"].astype("int64") * (1 << 32) + sequence, offset=offset).drop(columns="group")

    dealt = pieces.withColumn("group", F.pmod(F.xxhash64("key", "piece"), F.lit(groups)).cast("int"))
    kind = dict(pieces.dtypes)["key"]
    schema = f"key {kind}, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    return dealt.groupBy("group").applyInPandas(place, schema).withColumnRenamed("key", key)


def run_packed_sequences(spark: SparkSession, base: str) -> DataFrame:
    """``documents`` packed into sequences of 1,024 tokens."""
    return pack_documents(read_table(spark, base, "documents"), read_vocabulary(vocabulary_path()))
