import os
import time
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ledgerworks.llm.packing import pack, pack_documents
from ledgerworks.llm.sharding import assign_shards, contiguous_cuts
from ledgerworks.llm.tokens import PrefixCounter, bytes_within, count_prefixes, read_vocabulary, tokens_before

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
VOCABULARY, LIBRARY = read_vocabulary(PATH), Tokenizer.from_file(PATH)
COUNTER = PrefixCounter(VOCABULARY)
PARTS = [" ", "  ", "\n", "\t", "'s", "'ll", "'l", "'re", "don't", "the", "ation", "é", "ß", "!!", "12", "<|endoftext|>", "<|", "日本", "x", "ing", "😀", "\xa0"]
ODD = [None, "", " ", "a<|endoftext|>b", "日本 x", "word " * 3000, "same", "same"]


def n_tokens(text):
    return len(LIBRARY.encode(text, add_special_tokens=False).ids)


@settings(max_examples=150, deadline=None)
@given(st.lists(st.sampled_from(PARTS), max_size=10).map("".join))
def test_every_prefix_has_the_count_of_the_library(text):
    steps = COUNTER.text_steps(text)
    assert [tokens_before(steps, len(text[:i].encode())) for i in range(len(text) + 1)] == [n_tokens(text[:i]) for i in range(len(text) + 1)]


def test_counts_and_budgets_of_odd_texts(documents):
    rows = {r.doc_id: r for r in count_prefixes(documents(ODD), VOCABULARY, limit=1024).collect()}
    for i, text in enumerate(ODD):
        data = (text or "").encode()
        assert (rows[i].n_bytes, rows[i].n_tokens) == (len(data), n_tokens(text or ""))
        assert n_tokens(data[: bytes_within(rows[i].token_steps, 1024)].decode()) <= 1024


def test_one_very_long_word():
    """A million bytes without a break, such as a gene sequence: counted in seconds, and little of it is remembered."""
    text = "".join(np.random.default_rng(3).choice(list("acgt"), 1_000_000))
    counter, started = PrefixCounter(VOCABULARY), time.process_time()
    steps = counter.text_steps(text)
    assert time.process_time() - started < 60 and not counter.prefixes
    for n in (1, 300, 20_000):
        assert tokens_before(steps, n) == n_tokens(text[:n])
    assert tokens_before(steps, len(steps)) == n_tokens(text)


def test_packed_pieces_rebuild_every_document(documents):
    rows = pack_documents(documents(ODD), VOCABULARY, capacity=64).toPandas()
    for i, text in enumerate(ODD):
        ids = np.array(LIBRARY.encode(text or "", add_special_tokens=False).ids + [2], "<u4")
        own = rows[rows.doc_id == i].sort_values("piece")
        assert own.length.sum() == len(ids) and (own.length[1:] == 64).all()
        assert [zlib.crc32(ids[a : a + n].tobytes()) for a, n in zip(own.start, own.length)] == own.ids_crc32.tolist()
    for _, own in rows.sort_values("offset").groupby("sequence_id"):
        assert own.offset.tolist() == [0, *np.cumsum(own.length)[:-1]] and own.length.sum() <= 64


def test_packing_is_close_to_the_lower_bound():
    lengths = -np.sort(-np.random.default_rng(1).integers(1, 1025, 20_000))
    sequences, _ = pack(lengths, 1024)
    assert len(np.unique(sequences)) <= 1.01 * -(-lengths.sum() // 1024)


@pytest.mark.parametrize("sizes", [[5], [1] * 7, [9, 1, 1, 1, 9], [0, 0, 3], []])
def test_cuts_have_the_smallest_largest_sum(sizes):
    def best(left, parts):
        if parts == 1 or not left:
            return sum(left)
        return min(max(sum(left[:i]), best(left[i:], parts - 1)) for i in range(len(left) + 1))

    cuts = contiguous_cuts(np.array(sizes, np.int64), 3)
    assert max(sum(sizes[a:b]) for a, b in zip(cuts, [*cuts[1:], len(sizes)])) == best(sizes, 3)


def test_shards_keep_copies_together_and_slots_have_no_gaps(documents):
    texts = [None, ""] + ["copy"] * 400 + [f"text {i}" * (i % 9) for i in range(600)]
    rows = assign_shards(documents(texts), 10).toPandas()
    assert len(rows) == len(texts)
    by_text = rows.assign(text=rows.doc_id.map(lambda i: texts[i] or "")).groupby("text").shard.nunique()
    assert by_text.max() == 1
    assert all(sorted(s) == list(range(len(s))) for _, s in rows.groupby("shard").slot)


def test_empty_tables(documents):
    empty = documents(["x"]).limit(0)
    for found in (count_prefixes(empty, VOCABULARY), pack_documents(empty, VOCABULARY), assign_shards(empty)):
        assert found.count() == 0
