"""Language identification by words, with character n-grams for unseen words.

A word that the model knows is scored by its log frequency in each language.
For any other word the longest known character n-grams decide: five
characters, else four, and so on down to one.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructType
from pyspark.sql.window import Window

from ledgerworks.llm.text import slices
from ledgerworks.sources.tables import read_table

#: Labelled documents of each language that a model is fitted on, and the most frequent words kept of them.
DOCS_PER_LANGUAGE = 1_500
WORDS_PER_LANGUAGE = 20_000
LONGEST_GRAM = 5
UNKNOWN = "und"
HAS_LETTER = regex.compile(r"\p{L}").search
NOT_IN_WORDS = bytes(b if b >= 0x80 or 0x61 <= b <= 0x7A else 0x20 for b in range(256))


def letters(text: str) -> list[bytes]:
    """Lower-cased words of a text, without digits and ASCII punctuation."""
    return text.lower().encode().translate(NOT_IN_WORDS).split()


def grams(word: str, n: int) -> list[str]:
    marked = f" {word} "
    return [marked[i : i + n] for i in range(len(marked) - n + 1)]


class LanguageModel:
    """Scores of words and of character n-grams in each language."""

    def __init__(self, counts: list[tuple[str, str, int]]):
        self.languages = sorted({lang for lang, _, _ in counts})
        place = {lang: i for i, lang in enumerate(self.languages)}
        words, pieces = [Counter() for _ in place], [Counter() for _ in place]
        for lang, word, n in counts:
            words[place[lang]][word] += n
            own = pieces[place[lang]]
            for size in range(1, LONGEST_GRAM + 1):
                for gram in grams(word, size):
                    own[gram] += n
        self.words, self.word_scores = self.compared(words)
        self.grams, self.gram_scores = self.compared(pieces)

    @staticmethod
    def compared(counts: list[Counter]) -> tuple[dict[str, int], np.ndarray]:
        """A row for each entry: smoothed log frequencies less their mean, which is what it tells about the language."""
        rows = {entry: i for i, entry in enumerate(dict.fromkeys(e for own in counts for e in own))}
        table = np.full((len(rows), len(counts)), 0.5)
        for column, own in enumerate(counts):
            table[[rows[e] for e in own], column] += list(own.values())
        table = np.log(table / table.sum(axis=0)) if len(rows) else table
        return rows, (table - table.mean(axis=1, keepdims=True) if len(rows) else table).astype(np.float32)

    def score(self, word: str) -> np.ndarray:
        known = self.words.get(word)
        if known is not None:
            return self.word_scores[known]
        for size in range(LONGEST_GRAM, 0, -1):
            found = [row for row in map(self.grams.get, grams(word, size)) if row is not None]
            if found:
                return self.gram_scores[found].mean(axis=0)
        return np.zeros(len(self.languages), np.float32)


class WordScores(dict):
    """Row of each word in a growing table of scores; empties itself when full."""

    limit = 200_000

    def __init__(self, model: LanguageModel):
        self.model, self.table = model, np.empty((1024, len(model.languages)), np.float32)

    def __missing__(self, word: bytes) -> int:
        row = self[word] = len(self)
        if row == len(self.table):
            self.table = np.concatenate([self.table, np.empty_like(self.table)])
        self.table[row] = self.model.score(word.decode())
        return row

    def totals(self, texts: list[list[bytes]]) -> np.ndarray:
        """Summed scores of each text."""
        if len(self) > self.limit:
            self.clear()
        rows = np.fromiter((self[w] for words in texts for w in words), np.int64)
        ends = np.cumsum([len(words) for words in texts])
        running = np.concatenate([np.zeros((1, self.table.shape[1])), np.cumsum(self.table[rows], axis=0, dtype=np.float64)])
        return running[ends] - running[ends - [len(words) for words in texts]]


def fit_languages(labelled: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang") -> LanguageModel:
    """Fit a model on a bounded sample of labelled documents.

    At most about ``DOCS_PER_LANGUAGE`` documents of each language, chosen by a
    hash of their key, and of those its ``WORDS_PER_LANGUAGE`` most frequent
    words that occur twice or more.  Rows without text or language are left out.
    """
    usable = labelled.where(F.col(text).isNotNull() & F.col(lang).isNotNull())
    share = usable.groupBy(lang).agg((F.lit(float(DOCS_PER_LANGUAGE)) / F.count(F.lit(1))).alias("__share"))
    drawn = F.pmod(F.xxhash64(F.col(key)), F.lit(1_000_000)) / 1e6
    # One row for each language, of which the model itself holds all.
    sample = usable.join(F.broadcast(share), lang).where(drawn < F.col("__share")).select(F.col(lang).alias("lang"), F.col(text).alias("text"))

    def split(batches):
        for batch in slices(batches):
            counts = Counter((g, w) for g, t in zip(*(batch.column(c).to_pylist() for c in ("lang", "text"))) for w in letters(t))
            yield pa.RecordBatch.from_arrays(
                [pa.array([g for g, _ in counts], pa.string()), pa.array([w.decode() for _, w in counts], pa.string()), pa.array(counts.values(), pa.int64())],
                names=["lang", "word", "n"],
            )

    counts = sample.mapInArrow(split, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "word"))
    kept = counts.where("n > 1").withColumn("rank", rank).where(F.col("rank") <= WORDS_PER_LANGUAGE)
    return LanguageModel([(r["lang"], r["word"], r["n"]) for r in kept.orderBy("lang", "rank").collect()])


def identify_languages(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``lang_score``, its probability among the model's languages.

    A null text, one without a letter, and every text under a model that has
    seen no language get ``und`` and 0.  Repeated rows get equal results.  Columns
    of these names are replaced.
    """
    docs = docs.drop("lang_pred", "lang_score")

    def predict(batches):
        scores = WordScores(model)
        for batch in slices(batches, text):
            texts = batch.column(text).to_pylist()
            known = [bool(t and model.languages and HAS_LETTER(t)) for t in texts]
            names, sure = [UNKNOWN] * len(texts), np.zeros(len(texts))
            if any(known):
                total = scores.totals([letters(t) for t, k in zip(texts, known) if k])
                odds = np.exp(total - total.max(axis=1, keepdims=True))
                best = odds.argmax(axis=1)
                sure[np.flatnonzero(known)] = odds[np.arange(len(best)), best] / odds.sum(axis=1)
                for i, b in zip(np.flatnonzero(known), best):
                    names[i] = model.languages[b]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(names, pa.string()), pa.array(sure)], names=[*batch.schema.names, "lang_pred", "lang_score"]
            )

    out = StructType([*docs.schema.fields]).add("lang_pred", StringType()).add("lang_score", DoubleType())
    return docs.mapInArrow(predict, out)


def held_out(key: str = "doc_id", folds: int = 3, fold: int = 1):
    """Whether a row is kept from fitting, by the CRC-32 of its key as text."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds == fold


def run_language_id(spark: SparkSession, base: str) -> DataFrame:
    """Predicted language of ``documents``, learned from two thirds of them."""
    docs = read_table(spark, base, "documents")
    model = fit_languages(docs.where(~held_out()))
    found = identify_languages(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))
