"""Toxic spans and document scores from a linear-chain conditional random field.

Each word is tagged plain or toxic.  The score of a tag depends on the word,
the word before it and the tag before it; the forward-backward algorithm gives
each word's probability of being toxic.  Words above one half are the offending
spans; a document's score weighs the sum of their probabilities against its length.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerworks.llm.text import PLAIN, WordHashes, plain_words, run_hashes, slices, texts_of
from ledgerworks.sources.tables import read_table

#: Labelled documents of either class that a model is fitted on.
DOCS_PER_CLASS = 1_000
#: Of labelled texts that share this part of their five-word shingles, one is learned from.
COPY_SHARE, COMMON = 0.8, 20
#: Words are labelled toxic in toxic documents if a clue of theirs stands in this share of them, and if
#: this share of its places there is more than the clue's rate per word in other documents explains.
LEAST_SUPPORT, LEAST_SHARE = 0.03, 0.9
#: Bytes of a word's beginnings that are looked at, for words that were never seen whole.
SHORTEST_STEM, LONGEST_STEM = 4, 8
WORD = re.compile(rb"[^ ]+")


class Chains:
    """Word sequences of many documents, laid out so that one step handles a word of each.

    Documents are ordered by length; the words at one place in all documents
    that reach it are neighbours.
    """

    def __init__(self, lengths: np.ndarray):
        self.order = np.argsort(-lengths, kind="stable")
        self.lengths = lengths[self.order]
        longest = int(self.lengths[0]) if len(lengths) else 0
        self.active = np.searchsorted(-self.lengths, -np.arange(longest), side="left")
        self.first = np.concatenate([[0], np.cumsum(self.active)])
        starts = (np.cumsum(lengths) - lengths)[self.order]
        step = np.repeat(np.arange(longest), self.active)
        rank = np.arange(self.first[-1]) - self.first[step] if longest else np.zeros(0, np.int64)
        self.source = starts[rank] + step  # place of each word in the documents as they came

    def marginals(self, emission: np.ndarray, change: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probability that each word is toxic, and expected number of each pair of tags.

        ``emission`` is the log odds of each word, ``change[a, b]`` the score
        of tag b after tag a.
        """
        odds = np.exp(np.clip(emission[self.source], -30, 30))
        (a, b), (c, d) = np.exp(change)
        forward, backward = np.empty(len(odds)), np.empty(len(odds))
        steps = list(zip(self.first[:-1].tolist(), self.active.tolist()))
        ratio = None  # toxic to plain, over all that came before
        for start, n in steps:
            here = odds[start : start + n]
            ratio = here if ratio is None else here * (b + d * ratio[:n]) / (a + c * ratio[:n])
            forward[start : start + n] = ratio
        after = np.ones(0)
        for start, n in reversed(steps):
            after = np.concatenate([after, np.ones(n - len(after))])
            backward[start : start + n] = after
            after = odds[start : start + n] * after
            after = (c + d * after) / (a + b * after)
        both = forward * backward
        toxic = both / (1 + both)
        pairs = np.zeros((2, 2))
        if len(steps) > 1:
            now = np.arange(self.first[1], len(odds))
            before = now - np.repeat(self.active[:-1], self.active[1:])
            left, right = forward[before], odds[now] * backward[now]
            whole = a + b * right + left * (c + d * right)
            pairs[:] = [[(a / whole).sum(), (b * right / whole).sum()], [(c * left / whole).sum(), (d * left * right / whole).sum()]]
        out = np.empty(len(odds))
        out[self.source] = toxic
        return out, pairs


def clues(word: bytes) -> list[bytes]:
    """What may tell about a word: itself, and its beginnings (marked by a star)."""
    return [word, *(word[:n] + b"*" for n in range(SHORTEST_STEM, min(len(word), LONGEST_STEM) + 1))]


class WordClues(dict):
    """Number of the most telling clue of each word; 0 where none is known."""

    limit = 500_000

    def __init__(self, strengths: dict[bytes, float]):
        self.strengths = strengths
        self.number = {clue: i for i, clue in enumerate(strengths, 1)}

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.limit:
            self.clear()
        best = max(clues(word), key=lambda c: abs(self.strengths.get(c, 0)))
        value = self[word] = self.number.get(best, 0)
        return value


def without_copies(docs: list[list[bytes]]) -> list[int]:
    """Places of documents that share less than ``COPY_SHARE`` of their shingles with any one kept before them.

    Shingles of ``COMMON`` documents or more, such as page headers, tell no copy and are left aside.
    """
    hashes, holders, kept = WordHashes(), {}, []
    for i, words in enumerate(docs):
        shingles = set(run_hashes(hashes.of(words), min(5, len(words))).tolist()) if words else set()
        own = [s for s in shingles if len(holders.get(s, ())) < COMMON]
        shared = Counter(holder for s in own for holder in holders.get(s, ()))
        if shingles and max(shared.values(), default=0) >= COPY_SHARE * len(own):
            continue
        kept.append(i)
        for s in own:
            holders.setdefault(s, []).append(i)
    return kept


class ToxicityModel:
    """Weights of the field and of the document score."""

    def __init__(self, texts: list[bytes], toxic: np.ndarray, rounds: int = 40):
        docs = [plain_words(t) for t in texts]
        different = without_copies(docs)  # near copies would make all their words look telling
        docs, toxic = [docs[i] for i in different], toxic[different]
        seen: dict[bytes, list[int]] = {}  # documents and places of each clue, plain and toxic
        sizes = [0, 0]
        for words, label in zip(docs, toxic.astype(int).tolist()):
            sizes[label] += len(words)
            places = Counter()
            for word, n in Counter(words).items():
                for clue in clues(word):
                    places[clue] += n
            for clue, n in places.items():
                counts = seen.setdefault(clue, [0, 0, 0, 0])
                counts[label] += 1
                counts[2 + label] += n
        least, rate = max(4, LEAST_SUPPORT * toxic.sum()), sizes[1] / max(1, sum(sizes))
        strengths = {
            clue: (bad - rate * (plain + bad)) / np.sqrt((plain + bad) * max(rate * (1 - rate), 1e-9))
            for clue, (*held, plain, bad) in seen.items() if sum(held) >= least
        }
        self.strengths = strengths
        # Half a place more, since a clue that no plain document holds may still stand in one.
        by_chance = sizes[1] / max(1, sizes[0])
        marked = {c for c in strengths if seen[c][1] >= least and (seen[c][2] + 0.5) * by_chance <= (1 - LEAST_SHARE) * seen[c][3]}
        self.own, self.before = np.zeros(len(strengths) + 1), np.zeros(len(strengths) + 1)
        self.change, self.bias = np.zeros((2, 2)), 0.0
        self.weights = np.array([1.0, 0.0, 0.0])
        if docs:
            self.fit(docs, toxic, np.array([False, *(c in marked for c in strengths)]), rounds)

    def places(self, docs: list[list[bytes]], known: WordClues) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Clue of each word, that of the word before it, and the length of each document."""
        lengths = np.array([len(d) for d in docs], np.int64)
        words = np.fromiter((known[w] for d in docs for w in d), np.int64, int(lengths.sum()))
        before = np.concatenate([[0], words])[:-1]
        before[(np.cumsum(lengths) - lengths)[lengths > 0]] = 0
        return words, before, lengths

    def fit(self, docs: list[list[bytes]], toxic: np.ndarray, marked: np.ndarray, rounds: int) -> None:
        """Gradient ascent on the likelihood of the word labels, then on that of the document labels."""
        words, before, lengths = self.places(docs, WordClues(self.strengths))
        labels = (marked[words] & (np.repeat(toxic, lengths) > 0)).astype(float)
        chains, n = Chains(lengths), len(self.own)
        inner = np.ones(len(words), bool)
        inner[(np.cumsum(lengths) - lengths)[lengths > 0]] = False
        at = np.flatnonzero(inner)
        pairs = np.bincount((2 * labels[at - 1] + labels[at]).astype(int), minlength=4).reshape(2, 2)
        self.bias = float(np.log((labels.sum() + 0.1) / (len(labels) + 1)))
        weights = [self.own, self.before, self.change, np.array([self.bias])]
        squares = [np.full_like(w, 1e-8) for w in weights]
        for _ in range(rounds):
            chance, expected = chains.marginals(self.own[words] + self.before[before] + weights[3][0], self.change)
            miss = labels - chance
            slopes = [
                np.bincount(words, miss, n) - 0.01 * self.own, np.bincount(before, miss, n) - 1.0 * self.before,
                pairs - expected - 0.1 * self.change, np.array([miss.sum()]),
            ]
            for weight, square, slope in zip(weights, squares, slopes):
                square += slope**2
                weight += 1.0 * slope / np.sqrt(square)
        self.bias = float(weights[3][0])
        facts = evidence(*self.word_chances(docs, WordClues(self.strengths)))
        # A quarter of the squares bounds the curvature, so that no step goes too far.
        step = np.linalg.inv(facts.T @ facts / 4 + 0.01 * np.eye(3))
        for _ in range(2_000):
            miss = toxic - 1 / (1 + np.exp(-(facts @ self.weights)))
            self.weights += step @ (facts.T @ miss - 0.01 * self.weights)

    def word_chances(self, docs: list[list[bytes]], known: WordClues) -> tuple[np.ndarray, np.ndarray]:
        """Probability of each word to be toxic, and the length of each document."""
        words, before, lengths = self.places(docs, known)
        if not len(words):
            return np.zeros(0), lengths
        return Chains(lengths).marginals(self.own[words] + self.before[before] + self.bias, self.change)[0], lengths

    def scores(self, chances: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(evidence(chances, lengths) @ self.weights)))


def evidence(chances: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """What the score of each document weighs: the expected number of toxic words among the offending ones, its length, and one.

    Both are logs, so that their weights can stand for a share of toxic words;
    a few words are added to the length, since a short text says little about shares.
    """
    chances = np.where(chances > 0.5, chances, 0)
    running, ends = np.concatenate([[0.0], np.cumsum(chances)]), np.cumsum(lengths)
    toxic = np.maximum(running[ends] - running[ends - lengths], 0)
    return np.column_stack([np.log(toxic + 0.5), np.log(lengths + 20), np.ones(len(lengths))])


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic"
) -> ToxicityModel:
    """Fit a model on about ``DOCS_PER_CLASS`` labelled documents of either class.

    They are chosen by a hash of their key.  A key with several labels counts
    as toxic if one of them says so; rows without a label or text are left out.
    """
    known = labels.where(F.col(label).isNotNull()).groupBy(key).agg(F.max(label).cast("int").alias("__toxic"))
    share = known.groupBy("__toxic").agg((F.lit(float(DOCS_PER_CLASS)) / F.count(F.lit(1))).alias("__share"))
    drawn = F.pmod(F.xxhash64(F.col(key)), F.lit(1_000_000)) / 1e6
    chosen = known.join(share, "__toxic").where(drawn < F.col("__share")).select(key, "__toxic")
    # The chosen keys are a bounded sample.
    rows = docs.where(F.col(text).isNotNull()).select(key, text).join(F.broadcast(chosen), key).orderBy(key).select(text, "__toxic").collect()
    return ToxicityModel([r[0].encode() for r in rows], np.array([r[1] for r in rows], float))


def spans_above_half(text: bytes, chances: np.ndarray) -> list[tuple[int, int]]:
    """Byte ranges of the words that are more likely toxic than not."""
    hit = np.flatnonzero(chances > 0.5)
    if not len(hit):
        return []
    places = [m.span() for m in WORD.finditer(text.translate(PLAIN))]
    return [places[i] for i in hit]


def score_toxicity(docs: DataFrame, model: ToxicityModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Key, ``score``, ``n_toxic`` words and their byte ``spans`` for every row.

    A null or empty text has no toxic words and the score of a text without
    words.  Rows are independent, so repeated ones give repeated results.
    """

    def score(batches):
        known = WordClues(model.strengths)
        for batch in slices(batches, size=8 << 20):
            texts = texts_of(batch)
            chances, lengths = model.word_chances([plain_words(t) for t in texts], known)
            ends = np.cumsum(lengths)
            spans = [
                [{"start": a, "stop": b} for a, b in spans_above_half(t, chances[e - n : e])] if n else []
                for t, e, n in zip(texts, ends, lengths)
            ]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("key"), pa.array(model.scores(chances, lengths)), pa.array([len(s) for s in spans], pa.int32()),
                    pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))),
                ],
                names=["key", "score", "n_toxic", "spans"],
            )

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    schema = f"key {dict(rows.dtypes)['key']}, score double, n_toxic int, spans array<struct<start: int, stop: int>>"
    return rows.mapInArrow(score, schema).withColumnRenamed("key", key)


def run_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity of ``documents``, learned from four fifths of ``labels``."""
    docs, labels = read_table(spark, base, "documents"), read_table(spark, base, "labels")
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    scored = score_toxicity(docs, fit_toxicity(docs, labels.where(~fold)))
    return scored.select("doc_id", fold.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "spans")
