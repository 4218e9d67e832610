"""Helpers that the text operators share: words, word hashes and batch sizes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import SparkSession


def _plain(byte: int) -> int:
    """Lower-case A-Z; a space for every other ASCII byte but digits and a-z."""
    if 0x41 <= byte <= 0x5A:
        return byte + 32
    kept = 0x30 <= byte <= 0x39 or 0x61 <= byte <= 0x7A or byte >= 0x80
    return byte if kept else 0x20


PLAIN = bytes(map(_plain, range(256)))


def plain_words(text: bytes | None) -> list[bytes]:
    """Lower-cased words: runs of digits, letters a-z and non-ASCII characters."""
    return text.translate(PLAIN).split() if text else []


def raw_words(text: bytes | None) -> list[bytes]:
    """Words as they stand: runs of anything but ASCII white space."""
    return text.split() if text else []


class WordHashes(dict):
    """64-bit hash of each word, remembered up to a number of words."""

    limit = 200_000

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.limit:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection, so nothing collides)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def run_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """One hash for every run of ``width`` consecutive word hashes."""
    n = max(0, len(hashes) - width + 1)
    out = np.zeros(n, np.uint64)
    for i in range(width):
        out = out * MULTIPLIER + hashes[i : i + n]
    return mixed(out)


def bound_batches(spark: SparkSession, size: int = 8 << 20) -> None:
    """Let later jobs of the session send Python at most about ``size`` bytes at a time.

    An executor holds a batch several times over, outside its heap: as sent, as
    returned, and with the room that growing buffers take.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(size))


def slices(batches, column: str = "text", size: int = 4 << 20):
    """Cut Arrow batches into runs of rows with at most ``size`` bytes of text.

    Bounds the memory of what is derived from the text; a longer text comes alone.
    """
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0)
        ends = np.cumsum(lengths.to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + size, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def texts_of(batch: pa.RecordBatch, column: str = "text") -> list[bytes | None]:
    """UTF-8 bytes of a text column; null stays null."""
    return batch.column(column).cast(pa.binary()).to_pylist()
