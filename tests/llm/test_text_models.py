import os
import random
import re
import time

import numpy as np
from pyspark.sql import functions as F

from ledgerworks.llm import language, toxicity
from ledgerworks.llm.decontamination import contamination, find_passages, index_positions
from ledgerworks.llm.html_text import extract_text, visible_text
from ledgerworks.llm.styles import on_screen
from ledgerworks.sources.tables import read_table

ODD = [None, "", " \n", "123 !!", "x", "word " * 5000, "same", "same"]


def test_language_of_held_out_documents(spark, data_root):
    docs = read_table(spark, os.path.join(data_root, "sf0.01"), "documents")
    model = language.fit_languages(docs.where(~language.held_out()))
    found = language.identify_languages(docs.where(language.held_out()), model)
    assert found.where("lang = lang_pred").count() >= 0.98 * found.count()


def test_language_of_odd_texts(documents):
    model = language.LanguageModel([("en", "word", 5), ("de", "wort", 5)])
    found = language.identify_languages(documents(ODD).withColumnRenamed("key", "lang_pred"), model)
    rows = {r.doc_id: (r.lang_pred, r.lang_score) for r in found.collect()}
    assert [rows[i] for i in range(4)] == [("und", 0.0)] * 4 and rows[5][0] == "en" and len(rows) == len(ODD)
    assert language.identify_languages(documents(ODD), language.LanguageModel([])).where("lang_pred != 'und'").count() == 0


def test_word_chances_equal_a_sum_over_all_taggings():
    rng = np.random.default_rng(2)
    lengths = np.array([3, 0, 5, 1])
    emission, change = rng.normal(size=9), rng.normal(size=(2, 2))
    found, pairs = toxicity.Chains(lengths).marginals(emission, change)
    expected, at, counted = [], 0, np.zeros((2, 2))
    for n in lengths:
        total, toxic = 0.0, np.zeros(n)
        seen = np.zeros((2, 2))
        for code in range(2**n if n else 0):
            tags = [code >> i & 1 for i in range(n)]
            weight = np.exp(sum(emission[at + i] for i in range(n) if tags[i]) + sum(change[a, b] for a, b in zip(tags, tags[1:])))
            total, toxic = total + weight, toxic + weight * np.array(tags)
            for a, b in zip(tags, tags[1:]):
                seen[a, b] += weight
        if n:
            expected += (toxic / total).tolist()
            counted += seen / total
        at += n
    assert np.allclose(found, expected) and np.allclose(pairs, counted)


def test_toxicity_of_held_out_documents(spark, documents):
    # Made-up documents: some words stand in toxic ones only.
    rng = random.Random(1)
    texts = [" ".join([f"w{rng.randrange(300)}" for _ in range(60)] + (["vileword", "badstemx%d" % rng.randrange(99)] if i % 4 == 0 else [])) for i in range(600)]
    docs = documents(texts)
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)] + [(0, None), (9999, 1)], "doc_id long, toxic int")
    scored = toxicity.score_toxicity(documents([*texts, *ODD]), toxicity.fit_toxicity(docs, labels)).collect()
    assert len(scored) == len(texts) + len(ODD)
    for r in scored:
        if r.doc_id < 600:
            assert (r.score >= 0.5) == (r.doc_id % 4 == 0)
            assert all(re.match("vileword|badstem", texts[r.doc_id][s.start : s.stop]) for s in r.spans)
        else:
            assert r.score < 0.5


def test_toxic_words_that_also_stand_in_long_plain_texts():
    # Made-up documents: every plain one holds a word of the toxic kind by chance, but is far longer.
    rng = random.Random(3)

    def made(toxic):
        words = [f"w{rng.randrange(300)}" for _ in range(60 if toxic else 600)]
        for at in rng.sample(range(len(words)), 5 if toxic else 1):
            words[at] = "badstem%d" % rng.randrange(99)
        return " ".join(words).encode()

    labels = np.arange(300) % 3 == 0
    model = toxicity.ToxicityModel([made(t) for t in labels], labels.astype(float))
    chances, lengths = model.word_chances([toxicity.plain_words(made(t)) for t in labels], toxicity.WordClues(model.strengths))
    assert ((model.scores(chances, lengths) >= 0.5) == labels).mean() >= 0.98


def test_a_common_header_does_not_hide_toxic_documents(spark, documents):
    # Made-up documents under one page header; some toxic ones are long.
    rng = random.Random(5)
    header = "this page was made for all readers of our site "

    def made(toxic, n):
        return header + " ".join([f"w{rng.randrange(300)}" for _ in range(n)] + ["vileword"] * (toxic * n // 20))

    texts = [made(i % 4 == 0, 4_000 if i % 40 == 0 else 60) for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)], "doc_id long, toxic int")
    scored = toxicity.score_toxicity(documents(texts), toxicity.fit_toxicity(documents(texts), labels)).collect()
    assert all((r.score >= 0.5) == (r.doc_id % 4 == 0) for r in scored)


def test_near_copies_are_learned_from_once():
    words = lambda text: [w.encode() for w in text.split()]
    header, rng = " ".join(f"h{i}" for i in range(9)), random.Random(2)
    own = [" ".join(f"w{rng.randrange(900)}" for _ in range(40)) for _ in range(3)]
    texts = [f"{header} {own[0]}", f"{header} {own[1]}", f"{header} {own[0]} more", "", own[2], "", own[2]]
    assert toxicity.without_copies([words(t) for t in texts]) == [0, 1, 3, 4, 5]


def test_toxicity_recall_in_every_language(spark, data_root):
    base = os.path.join(data_root, "sf0.1")
    known = read_table(spark, base, "labels").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    langs = read_table(spark, base, "documents").select("doc_id", "lang")
    held = toxicity.run_toxicity(spark, base).where("held_out").join(known, "doc_id").join(langs, "doc_id")
    rows = held.groupBy("lang", "toxic").agg(F.count("*").alias("n"), F.sum("predicted").alias("found")).collect()
    share = {(r.lang, r.toxic): r.found / r.n for r in rows if r.toxic is not None}
    assert all(share[lang, 1] >= 0.75 and share[lang, 0] <= 0.03 for lang in ("de", "en", "es", "fr")), share


def test_contamination_of_small_documents(spark, documents):
    item = " ".join(f"q{i}" for i in range(12))
    texts = ["x Q0, q1-" + " ".join(f"q{i}" for i in range(2, 10)) + " q11", item + " and " + item, "short One", "short two one", " ".join(f"q{i}" for i in range(9)), *ODD]
    items = spark.createDataFrame([(7, item), (10, item), (3, "Short one!"), (4, None), (5, "")], "item_id int, text string")
    rows = {r.doc_id: (r.n_words, r.n_hit, r.n_items, r.contaminated) for r in contamination(documents(texts), items).collect()}
    assert [rows[i] for i in range(5)] == [(12, 10, 2, True), (25, 24, 2, True), (2, 2, 1, True), (3, 0, 0, False), (9, 0, 0, False)]
    assert len(rows) == len(texts) and not any(rows[i][3] for i in range(5, len(texts)))
    near = find_passages(index_positions(documents(["short two one", "short two and one"]), gap=12), items, slop=1).collect()
    assert [(r.key, r.item, r.exact) for r in near] == [(0, "3", False)]
    assert contamination(documents(texts).limit(0), items).count() == 0
    assert contamination(documents(texts), items.limit(0)).where("contaminated").count() == 0


def test_items_without_a_key(documents, spark):
    items = spark.createDataFrame([(None, "a b c"), (None, "a b c"), (1, "a b c")], "item_id int, text string")
    row = contamination(documents(["a b c d", None]), items).orderBy("doc_id").first()
    assert (row.n_hit, row.n_items, row.contaminated) == (3, 2, True)


def test_signs_without_letters_have_no_language(documents):
    model = language.LanguageModel([("en", "word", 5), ("de", "wort", 5)])
    found = language.identify_languages(documents(["½ ²", "٣ 5", "½ é"]), model).orderBy("doc_id").collect()
    assert [r.lang_pred == "und" for r in found] == [True, True, False]


def test_pages_with_very_many_unclosed_tags():
    started = time.process_time()
    assert visible_text("<b>a" * 200_000 + "</i>" * 1_000 + "<p>b" * 1_000).startswith("aaa")
    assert visible_text("<div>" + "<span>" * 100_000 + "<li>a</li>" * 5_000 + "</div>b").endswith("- a\nb")
    assert time.process_time() - started < 20


def test_visible_text_of_a_page():
    page = """<html><head><title>t</title><style>.ad, #x {display: none}</style></head><body><h1>A &amp; b</h1><p>one
      <b>two</b><p>three<br>four<div class="big ad">hidden</div><div hidden>gone</div><script>if (a < b) "</p>"</script>
      <ul><li>x<li>y<ol start=3><li>z</ol></ul><table><tr><th>name<th>n<tr><td>long name<td>1</table><pre>a  b</pre>end"""
    assert visible_text(page) == (
        "A & b\n\none two\n\nthree\nfour\n\n- x\n- y\n  3. z\n\nname       n\nlong name  1\n\na  b\n\nend")


def test_near_passages_do_not_depend_on_other_documents(spark, documents):
    item = "a b c d e f g h i j"
    items = spark.createDataFrame([(1, item)], "item_id int, text string")
    for rarest in item.split():  # c is two words early and a two words late
        others = [w for w in item.split() if w != rarest]
        index = index_positions(documents(["c b a d e f g h i j", *others]).coalesce(1))
        assert [tuple(r) for r in find_passages(index, items).collect()] == [(0, "1", 0, 10, False)], rarest


def test_styles_hide_only_what_an_ordinary_screen_hides():
    page = """<style>@media print { nav, .menu {display:none} } @media (max-width: 600px) {.wide {display: none}}
      .ad {display: none} @media screen and (min-width: 600px) {.gone {visibility: hidden} .back {display: block}}</style>
      <style media="print">p {display: none}</style><style>.back {color: red}</style>
      <nav>a</nav><div class=menu>b</div><div class=wide>c</div><div class=ad>d</div><div class=gone>e</div><p>f"""
    assert visible_text(page) == "a\nb\nc\n\nf"
    shown_again = "<style>.m {display: none} @media (min-width: 40em) {.m {display: block}}</style><div class=m>menu</div>"
    assert visible_text(shown_again) == "menu"


def test_media_conditions():
    for media in ("", "screen, print", "not print", "only screen and (min-width:600px)", "(400px < width)", "screen and (not (hover: none))"):
        assert on_screen(media), media
    odd = ["(" * 5_000, "not " * 5_000 + "screen", "(=1..2)", "(" * 20_000 + ")" * 20_000]
    for media in ("print", "not screen", "(max-width: 37.5em)", "(400px <= width <= 700px)", "(prefers-color-scheme: dark)", "not (unheard-of)", *odd):
        assert not on_screen(media), media[:50]


def test_head_ends_where_the_body_begins():
    for start in ("<head><title>t</title>", "<html><head>\n<meta charset=utf-8><title>t</title> <style>p {color: red}</style>\n"):
        for body in ("<p>text", "text", "<br>text", "<body>text", "</head>text", "<head><b>text", "<img src=x></head><body><p>text"):
            assert visible_text(start + body) == "text", start + body
    assert visible_text("<head><template><p>never</template><script>x</script></head>") == ""


def test_text_outside_cells_is_shown_above_the_table():
    page = "a<table><caption>title</caption><tr>stray<td>1<td>2</tr></table>b"
    assert visible_text(page) == "a\n\ntitle\nstray\n1  2\n\nb"


def test_odd_pages(spark):
    pages = [None, "", "plain", "<", "<p", "</p>", "<a href='x>y", "<div>" * 20_000 + "deep", "a<!-- b", "<table><td>1</table></table>2", "<li>x"]
    frame = spark.createDataFrame(list(enumerate(pages)), "page_id long, html string")
    rows = {r.page_id: r.text for r in extract_text(frame).collect()}
    assert len(rows) == len(pages) and rows[0] == rows[1] == "" and rows[2] == "plain" and rows[7] == "deep" and rows[8] == "a"
    assert extract_text(frame.limit(0)).count() == 0
