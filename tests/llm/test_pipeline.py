import random

import pytest

import corpus_pipeline
from ledgerworks.llm.language import LanguageModel

SYLLABLES = {"en": "the ing wh th ed", "de": "sch ung ein ich ver", "es": "ción os la que ar", "fr": "eau oux tion é ès"}


def words(lang, n, rng):
    """Made-up words of one language."""
    return [rng.choice(SYLLABLES[lang].split()) + rng.choice(SYLLABLES[lang].split()) + str(rng.choice("abcdef")) for _ in range(n)]


@pytest.fixture(scope="module")
def corpus(spark, documents, tmp_path_factory):
    """Texts in four languages, and after them: a copy, a near copy, one with a benchmark passage, one without a letter."""
    rng, base = random.Random(4), tmp_path_factory.mktemp("corpus")
    texts = [" ".join(words(list(SYLLABLES)[i % 4], 60, rng)) for i in range(80)]
    texts += [texts[1].upper(), texts[5] + " theing", " ".join(words("en", 30, rng)) + " a b c d e f g h i j k", "12 ½ !!", None]
    docs = documents(texts)
    langs = spark.createDataFrame([(i, list(SYLLABLES)[i % 4]) for i in range(80)], "doc_id long, language string")
    docs = docs.drop("lang").join(langs, "doc_id", "left").withColumnRenamed("language", "lang").select(*docs.columns)
    docs.write.parquet(f"{base}/documents.parquet")
    spark.createDataFrame([(1, "a b c d e f g h i j")], "item_id int, text string").write.parquet(f"{base}/benchmark.parquet")
    return spark.read.parquet(f"{base}/documents.parquet"), str(base)


def test_each_stage_takes_out_what_it_is_for(spark, corpus):
    docs, base = corpus
    gone = {"language": {83, 84}, "exact duplicates": {1}, "near duplicates": {81}, "decontamination": {82}}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, base)
        assert kept.columns == docs.columns
        before, after = ({r.doc_id for r in d.select("doc_id").collect()} for d in (docs, kept))
        assert before - after == gone[name], name
        docs = docs.where(~docs.doc_id.isin(list(gone[name])))
    packed = corpus_pipeline.pack_sequences(spark, docs, base)
    assert {r.doc_id for r in packed.select("doc_id").collect()} == {r.doc_id for r in docs.select("doc_id").collect()}


def test_the_model_decides_on_languages(spark, corpus, monkeypatch):
    docs, base = corpus
    monkeypatch.setattr(corpus_pipeline, "LANGUAGES", ["fr"])
    french = corpus_pipeline.keep_chosen_languages(spark, docs, base)
    assert {r.doc_id for r in french.collect()} == set(range(3, 80, 4))
    monkeypatch.setattr(corpus_pipeline, "fit_languages", lambda docs: LanguageModel([("xx", "word", 5), ("fr", "wort", 5)]))
    assert corpus_pipeline.keep_chosen_languages(spark, docs, base).count() < french.count()


def test_all_stages_run_in_a_row(spark, corpus):
    assert corpus_pipeline.run(spark, corpus[1]).select("doc_id").distinct().count() == 80
