"""Exact token counts of every prefix of a text.

Byte-pair encoding has a last token for every prefix, and the tokens before it
are the encoding of the shorter prefix.  So the count of a prefix is one more
than that of the prefix before its last token, and one pass over a word gives
the counts of all its prefixes.  They are stored as one signed step for each
UTF-8 byte; a running sum answers how many tokens any prefix has and how much
of a text fits a budget, without encoding again.
"""

from __future__ import annotations

import json
import os
import re

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerworks.llm.text import slices
from ledgerworks.sources.tables import read_table

#: How byte-level BPE cuts a text into pieces that are encoded on their own.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
ONE_WORD = re.compile(r" ?[a-zA-ZÀ-ÖØ-öø-ÿ]+").fullmatch
LIMIT = 1024
#: Longer unbroken pieces of text, in bytes, are counted anew each time.
LONGEST_REMEMBERED = 256


def vocabulary_path(name: str = "byte_bpe_50k.json") -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def read_vocabulary(path: str) -> str:
    """Content of a tokenizer file, to be sent to the tasks."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def token_ranks(vocabulary: dict) -> dict[bytes, int]:
    """Bytes and id of every ordinary token of a byte-level BPE vocabulary.

    Printable bytes stand for themselves in the file; the others are written,
    in order, as the characters from 256 on.
    """
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in shown]
    byte_of = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(others)}
    special = {t["content"] for t in vocabulary["added_tokens"]}
    return {bytes(byte_of[c] for c in t): i for t, i in vocabulary["model"]["vocab"].items() if t not in special}


def is_latin(text: str) -> bool:
    """Whether all characters are below 256, where every library agrees on letters."""
    try:
        text.encode("latin-1")
        return True
    except UnicodeEncodeError:
        return False


class PrefixCounter(dict):
    """Token counts of all prefixes of a text under one vocabulary.

    Maps each piece of text met so far to the steps of its token count.
    """

    remembered, remembered_prefixes = 400_000, 1_200_000

    def __init__(self, vocabulary: str):
        parsed = json.loads(vocabulary)
        self.library = Tokenizer.from_str(vocabulary)
        self.ranks = token_ranks(parsed)
        self.fast = tiktoken.Encoding("own", pat_str=PIECES, mergeable_ranks=self.ranks, special_tokens={})
        self.bytes_of = {i: t for t, i in self.ranks.items()}
        self.reach: dict[bytes, int] = {}  # length of the longest token that ends with some three bytes
        for token in self.ranks:
            self.reach[token[-3:]] = max(len(token), self.reach.get(token[-3:], 0))
        self.special = [t["content"] for t in parsed["added_tokens"]]
        self.any_special = regex.compile("|".join(map(regex.escape, self.special)) or r"(?!)")
        self.pieces = regex.compile(PIECES)
        self.neighbours: dict[tuple[int, int], bool] = {}
        self.prefixes: dict[bytes, tuple[int, int]] = {}

    def encode_piece(self, piece: bytes) -> list[int]:
        """Ids of one piece: merge the adjacent pair of the lowest rank until none is left."""
        try:
            text = piece.decode()
        except UnicodeDecodeError:  # it ends within a character
            text = ""
        if ONE_WORD(text):
            return self.fast.encode_ordinary(text)
        parts = [piece[i : i + 1] for i in range(len(piece))]
        while len(parts) > 1:
            rank, at = min((self.ranks.get(a + b, 1 << 40), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == 1 << 40:
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return [self.ranks[p] for p in parts]

    def may_follow(self, pair: tuple[int, int]) -> bool:
        """Whether two tokens side by side stay two tokens when encoded together."""
        known = self.neighbours.get(pair)
        if known is None:
            if len(self.neighbours) >= self.remembered:
                self.neighbours.clear()
            known = self.encode_piece(self.bytes_of[pair[0]] + self.bytes_of[pair[1]]) == [*pair]
            self.neighbours[pair] = known
        return known

    def piece_counts(self, piece: bytes) -> list[int]:
        """Token count of each prefix of one piece, the empty one first.

        Prefixes shared with earlier pieces are not worked out again, except
        those of very long pieces, which would fill the memory.
        """
        states, known = [(-1, 0)], self.prefixes
        if len(piece) > LONGEST_REMEMBERED:
            for end in range(1, len(piece) + 1):
                states.append(self.last_token(piece, end, states))
            return [count for _, count in states]
        if len(known) >= self.remembered_prefixes:
            known.clear()
        for end in range(1, len(piece) + 1):
            prefix = piece[:end]
            state = known.get(prefix)
            if state is None:
                state = known[prefix] = self.last_token(piece, end, states)
            states.append(state)
        return [count for _, count in states]

    def last_token(self, piece: bytes, end: int, states: list[tuple[int, int]]) -> tuple[int, int]:
        """Last token of the first ``end`` bytes of a piece and their token count, given those of all shorter prefixes."""
        reach = self.reach.get(piece[end - 3 : end], 2) if end > 2 else 2
        for start in range(max(0, end - reach), end):
            token = self.ranks.get(piece[start:end])
            if token is not None and (start == 0 or self.may_follow((states[start][0], token))):
                return token, states[start][1] + 1
        raise ValueError("the vocabulary lacks a single byte")

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= self.remembered:
            self.clear()
        counts = self.piece_counts(piece.encode())
        if piece in ("'re", "'ve", "'ll"):  # cut short, the quote and the letter are two pieces
            counts[2] = 2
        steps = bytes([(b - a) & 255 for a, b in zip(counts, counts[1:])])
        if len(steps) <= LONGEST_REMEMBERED:
            self[piece] = steps
        return steps

    def cut(self, text: str) -> list[str]:
        if is_latin(text):
            return self.pieces.findall(text)
        return [text[a:b] for _, (a, b) in self.library.pre_tokenizer.pre_tokenize_str(text)]

    def plain_steps(self, text: str) -> bytes:
        """Steps of a text in which no special token stands."""
        pieces = self.cut(text)
        steps = b"".join(map(self.__getitem__, pieces))
        if not self.spaces.search(text):
            return steps
        # While a text ends within white space, all of that white space is one piece.
        counts = np.cumsum(np.frombuffer(steps, np.int8), dtype=np.int64)
        for run in self.spaces.finditer(text):
            start = len(text[: run.start()].encode())
            own = self.piece_counts(run.group().encode())[1:]
            counts[start : start + len(own)] = np.add(own, counts[start - 1] if start else 0)
        return np.diff(counts, prepend=0).astype(np.int8).tobytes()

    spaces = regex.compile(r"\s{2,}")

    def text_steps(self, text: str) -> bytes:
        """One signed step of the token count for each UTF-8 byte of ``text``."""
        done, out = 0, []
        for found in self.any_special.finditer(text):
            before = self.plain_steps(text[done : found.start()])
            steps = np.frombuffer(self.plain_steps(text[done : found.end()]), np.int8).copy()
            steps[-1] = 1 + np.frombuffer(before, np.int8).sum(dtype=np.int64) - steps[:-1].sum(dtype=np.int64)
            out.append(steps.tobytes())
            done = found.end()
        return b"".join(out) + self.plain_steps(text[done:])


def tokens_before(steps: bytes, n_bytes: int) -> int:
    """Number of tokens of the first ``n_bytes`` bytes of a text."""
    return int(np.frombuffer(steps, np.int8)[:n_bytes].sum(dtype=np.int64))


def bytes_within(steps: bytes, limit: int) -> int:
    """Length of the longest prefix of a text that has at most ``limit`` tokens."""
    within = np.flatnonzero(np.cumsum(np.frombuffer(steps, np.int8), dtype=np.int64) <= limit)
    return int(within[-1]) + 1 if len(within) else 0


def count_prefixes(
    docs: DataFrame, vocabulary: str, limit: int = LIMIT, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Key, ``n_bytes``, ``n_tokens``, ``n_bytes_within`` and ``token_steps`` for every row.

    ``vocabulary`` is the content of a byte-level BPE tokenizer file.
    ``n_bytes_within`` is the longest prefix of at most ``limit`` tokens and
    ``token_steps`` the stored steps.  A null text counts as empty and has no
    tokens.  Rows are independent of each other, so repeated ones give
    repeated results.
    """

    def count(batches):
        counter = PrefixCounter(vocabulary)
        for batch in slices(batches):
            steps = [counter.text_steps(t) if t else b"" for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("key"),
                    pa.array([len(s) for s in steps], pa.int64()),
                    pa.array([tokens_before(s, len(s)) for s in steps], pa.int64()),
                    pa.array([bytes_within(s, limit) for s in steps], pa.int64()),
                    pa.array(steps, pa.binary()),
                ],
                names=["key", "n_bytes", "n_tokens", "n_bytes_within", "token_steps"],
            )

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = dict(rows.dtypes)["key"]
    schema = f"key {kind}, n_bytes long, n_tokens long, n_bytes_within long, token_steps binary"
    return rows.mapInArrow(count, schema).withColumnRenamed("key", key)


def run_token_counts(spark: SparkSession, base: str) -> DataFrame:
    """Token counts of ``documents`` and how much of each fits 1,024 tokens."""
    counted = count_prefixes(read_table(spark, base, "documents"), read_vocabulary(vocabulary_path()))
    return counted.select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > LIMIT).alias("over_limit"), "n_bytes_within", "token_steps"
    )
