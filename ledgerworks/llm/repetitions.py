"""Periodic runs: stretches of words that repeat with one period, as looping text does.

Texts are searched in groups of a bounded size.  For every period a grid of
places twice that period apart meets each run of four periods or more, so all
grids together have about n log n places.  Where the next words agree with
those one period on, the stretch is extended to both sides by its longest
common extension with itself.  Extensions take constant time: only suffixes
that start in a difference cover are sorted; from any two places a few words
lead to two such suffixes, and the least common prefix between their ranks,
from a sparse table, tells how far they agree.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerworks.llm.text import WordHashes, mixed, raw_words, run_hashes, slices, texts_of

#: A run has at least so many words, and so many periods.
LEAST_WORDS = 6
LEAST_PERIODS = 4
#: Any two numbers are the same distance before two members of the cover: the powers of 2 modulo 73.
COVER_SPAN = 73
COVER = np.array(sorted(2**i % COVER_SPAN for i in range(9)))
#: Words compared at a grid place before a stretch is extended.
FIRST_LOOK = 8


def steps_to_cover() -> np.ndarray:
    """For two places modulo the span: the fewest steps after which both are in the cover."""
    covered = np.isin(np.arange(COVER_SPAN), COVER)
    places, steps = np.arange(COVER_SPAN), np.full((COVER_SPAN, COVER_SPAN), -1)
    for step in reversed(range(COVER_SPAN)):
        there = covered[(places + step) % COVER_SPAN]
        steps[np.ix_(there, there)] = step
    return steps


STEPS = steps_to_cover()


class CommonExtensions:
    """Longest common extensions of places in a sequence of word hashes, which must end in a value of its own."""

    def __init__(self, words: np.ndarray):
        self.words = np.concatenate([words, mixed(np.arange(COVER_SPAN, dtype=np.uint64) + np.uint64(1 << 63))])
        blocks = run_hashes(self.words, COVER_SPAN)[: len(words)]
        sampled = np.flatnonzero(np.isin(np.arange(len(words)) % COVER_SPAN, COVER))
        self.number = np.full(len(words) + COVER_SPAN, -1)
        self.number[sampled] = np.arange(len(sampled))
        after = self.number[sampled + COVER_SPAN]  # the sampled suffix one block on
        ranks = np.unique(blocks[sampled], return_inverse=True)[1]
        levels, jumps = [ranks], [after]
        while ranks.max(initial=-1) < len(sampled) - 1:  # sort by twice as many blocks
            ranks = np.unique(ranks * (len(sampled) + 1) + np.where(after >= 0, ranks[after] + 1, 0), return_inverse=True)[1]
            after = np.where(after >= 0, after[after], -1)
            levels.append(ranks)
            jumps.append(after)
        order = np.argsort(ranks)
        self.rank = ranks
        one, two, shared = order[:-1], order[1:], np.zeros(max(len(order) - 1, 0), np.int64)
        for k in reversed(range(len(levels))):
            same = (one >= 0) & (two >= 0)
            same &= levels[k][one] == levels[k][two]
            shared += same << k
            one, two = np.where(same, jumps[k][one], one), np.where(same, jumps[k][two], two)
        self.least = [shared.astype(np.int32)]
        while len(self.least[-1]) > 1 << (len(self.least) - 1):
            half = 1 << (len(self.least) - 1)
            self.least.append(np.minimum(self.least[-1][:-half], self.least[-1][half:]))

    def _walk(self, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Equal words from ``a`` and ``b`` on, one by one, up to ``most``."""
        length, going = np.zeros(len(a), np.int64), np.flatnonzero(most > 0)
        while len(going):
            at = length[going]
            going = going[self.words[a[going] + at] == self.words[b[going] + at]]
            length[going] += 1
            going = going[length[going] < most[going]]
        return length

    def _blocks(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Equal blocks from the sampled places ``a`` and ``b`` on: the least number shared between their ranks."""
        one, two = self.rank[self.number[a]], self.rank[self.number[b]]
        low, high = np.minimum(one, two), np.maximum(one, two)
        level = np.frexp(high - low)[1] - 1
        out = np.zeros(len(a), np.int64)
        for k in np.unique(level):
            here = level == k
            out[here] = np.minimum(self.least[k][low[here]], self.least[k][high[here] - (1 << k)])
        return out

    def of(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Number of equal words from different places ``a`` and ``b`` on."""
        steps = STEPS[a % COVER_SPAN, b % COVER_SPAN]
        length = self._walk(a, b, steps)
        on = np.flatnonzero(length == steps)
        length[on] += COVER_SPAN * self._blocks(a[on] + length[on], b[on] + length[on])
        length[on] += self._walk(a[on] + length[on], b[on] + length[on], np.full(len(on), COVER_SPAN))
        return length


def grid_hits(words: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and periods where a run may be, at least one for each run.

    ``words`` holds texts of falling ``sizes``, each with one closing value.
    """
    ends = np.cumsum(sizes + 1)
    padded = np.concatenate([words, mixed(np.arange(FIRST_LOOK, dtype=np.uint64) + np.uint64(3 << 62))])
    places, periods = [], []
    for period in range(1, int(sizes[0]) // LEAST_PERIODS + 1):
        texts = np.searchsorted(-sizes, -max(LEAST_WORDS, LEAST_PERIODS * period), side="right")
        if not texts:
            break
        end, step = int(ends[texts - 1]), 2 * period
        hits = np.flatnonzero(words[: end - period : step] == words[period:end:step]) * step
        agreeing = max(LEAST_WORDS, LEAST_PERIODS * period) - period - step + 1  # from some grid place of a run on
        for i in range(1, min(agreeing, FIRST_LOOK)):
            if not len(hits):
                break
            hits = hits[padded[hits + i] == padded[np.minimum(hits + i + period, len(padded) - 1)]]
        if len(hits):
            places.append(hits)
            periods.append(np.full(len(hits), period))
    none = np.empty(0, np.int64)
    return np.concatenate([none, *places]), np.concatenate([none, *periods])


def extended(words: np.ndarray, places: np.ndarray, periods: np.ndarray) -> np.ndarray:
    """Rows of start, length and period of the runs at some grid places of ``words``, which end in a value of their own."""
    ahead, back = CommonExtensions(words), CommonExtensions(np.concatenate([words[::-1], mixed(np.array([3 << 61], np.uint64))]))
    known, around = [np.zeros((1, 3), np.int64)], np.zeros(len(words), np.int64)
    for k in np.unique(np.frexp(periods)[1]):
        here = np.flatnonzero(np.frexp(periods)[1] == k)
        at, period = places[here], periods[here]
        start, length, shorter = np.concatenate(known)[around[at]].T
        # A multiple of the period of a run that is known gives that run again.
        new = (at + period >= start + length) | (period % np.maximum(shorter, 1) != 0)
        at, period = at[new], period[new]
        before = back.of(len(words) - at, len(words) - at - period)
        runs = np.stack([at - before, before + ahead.of(at, at + period) + period, period], axis=1)
        runs = np.unique(runs[runs[:, 1] >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period)], axis=0)
        first = sum(map(len, known))
        for n in np.argsort(runs[:, 1], kind="stable"):
            around[runs[n, 0] : runs[n, 0] + runs[n, 1]] = first + n
        known.append(runs)
    return np.concatenate(known)[1:]


def find_runs(texts: list[np.ndarray]) -> list[np.ndarray]:
    """For each text, given by its word hashes: rows of start, length and period of its runs, by start, then period."""
    order = np.argsort([-len(t) for t in texts], kind="stable")
    sizes = np.array([len(texts[i]) for i in order], np.int64)
    closing = mixed(np.arange(len(texts), dtype=np.uint64) + np.uint64(1 << 62))
    joined = [part for n, i in enumerate(order) for part in (texts[i], closing[n : n + 1])]
    found = [np.empty((0, 3), np.int64) for _ in texts]
    if not len(sizes) or sizes[0] < LEAST_WORDS:
        return found
    places, periods = grid_hits(np.concatenate(joined), sizes)
    starts = np.cumsum(sizes + 1) - sizes - 1
    owners = np.searchsorted(starts, places, side="right") - 1
    with_hits, local = np.unique(owners, return_inverse=True)
    if not len(with_hits):
        return found
    words = np.concatenate([joined[2 * n + k] for n in with_hits for k in (0, 1)])
    shorter = np.cumsum(sizes[with_hits] + 1) - sizes[with_hits] - 1
    places = places - starts[owners] + shorter[local]
    stretches = extended(words, places, periods)
    owner = np.searchsorted(shorter, stretches[:, 0], side="right") - 1
    runs = np.column_stack([owner, stretches[:, 0] - shorter[owner], stretches[:, 1:]])
    runs = runs[np.lexsort(runs.T[::-1])]
    # One stretch found with several periods: the smallest counts, the others are its multiples.
    runs = runs[np.concatenate([[True], (runs[1:, :3] != runs[:-1, :3]).any(axis=1)])[: len(runs)]]
    runs = runs[np.lexsort((runs[:, 3], runs[:, 1], runs[:, 0]))]
    for n, rows in zip(with_hits, np.split(runs[:, 1:], np.searchsorted(runs[:, 0], np.arange(1, len(with_hits)))), strict=True):
        found[order[n]] = rows
    return found


def collapse(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words joined by spaces, without those that any run holds after its first period."""
    if len(runs):
        change = np.zeros(len(words) + 1, np.int64)
        np.add.at(change, runs[:, 0] + runs[:, 2], 1)
        np.add.at(change, runs[:, 0] + runs[:, 1], -1)
        words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
    return b" ".join(words)


def periodic_runs(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``runs`` (array of ``start``, ``length``, ``period``) and ``collapsed`` for every row of ``docs``.

    Words are what stands between ASCII white space, numbered from 0.  A run is
    a stretch with a smallest period q, at least ``LEAST_WORDS`` words and
    ``LEAST_PERIODS`` periods, that no neighbouring word continues.
    ``collapsed`` keeps of each run its first q words.  A null or empty text has
    no runs and an empty ``collapsed``; rows are treated one by one, so repeated
    rows give equal results, and an empty table gives an empty result.
    """

    def search(batches):
        hashes = WordHashes()
        for batch in slices(batches):
            words = [raw_words(t) for t in texts_of(batch)]
            runs = find_runs([hashes.of(w) for w in words])
            rows = np.concatenate([np.empty((0, 3), np.int64), *runs])
            offsets = np.cumsum([0, *map(len, runs)]).astype(np.int32)
            structs = pa.StructArray.from_arrays([pa.array(c) for c in np.ascontiguousarray(rows.T)], ["start", "length", "period"])
            collapsed = pa.array([collapse(w, r) for w, r in zip(words, runs, strict=True)], pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.ListArray.from_arrays(pa.array(offsets), structs), collapsed], names=["key", "runs", "collapsed"])

    source = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    found = source.mapInArrow(search, f"key {dict(source.dtypes)['key']}, runs array<struct<start: long, length: long, period: long>>, collapsed string")
    return found.withColumnRenamed("key", key)


def most_repeated(runs: str = "runs"):
    """The run with the most periods; of equal ones the first, then that of the smallest period.  Null without runs."""

    def better(best, run):
        more = run["length"] * best["period"] > best["length"] * run["period"]
        return F.when(best.isNull() | more, run).otherwise(best)

    none = F.lit(None).cast("struct<start: long, length: long, period: long>")
    return F.aggregate(runs, none, better)
