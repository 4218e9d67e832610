"""A training corpus from raw documents: filter, deduplicate, decontaminate, pack.

Each stage gets what the one before it kept.  All but the last return the
columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerworks.llm.decontamination import contamination
from ledgerworks.llm.exact_duplicates import drop_copies
from ledgerworks.llm.language import fit_languages, identify_languages
from ledgerworks.llm.near_duplicates import drop_near_duplicates
from ledgerworks.llm.packing import pack_documents
from ledgerworks.llm.text import bound_batches
from ledgerworks.llm.tokens import read_vocabulary, vocabulary_path
from ledgerworks.operators.store import materialize
from ledgerworks.sources.tables import read_table


#: Languages that the training corpus is made of, and how sure the model must be that a text is in one.
LANGUAGES = ["de", "en", "es", "fr"]
LEAST_SCORE = 0.8


def keep_chosen_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are surely in one of ``LANGUAGES``, by their text and whatever their label says."""
    bound_batches(spark)
    others = [c for c in docs.columns if c != "text"]
    found = identify_languages(docs.select(F.struct(*others).alias("others"), "text"), fit_languages(docs))
    chosen = found.where(F.col("lang_pred").isin(LANGUAGES) & (F.col("lang_score") >= LEAST_SCORE))
    return chosen.select("others.*", "text").select(*docs.columns)


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return drop_copies(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near duplicates."""
    bound_batches(spark)
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a passage of the benchmark."""
    bound_batches(spark)
    found = contamination(docs, read_table(spark, sf_dir, "benchmark"))
    # Stored first, so that Spark knows how few they are and need not shuffle the texts.
    contaminated = materialize(found.where("contaminated").select("doc_id"), "contaminated")
    return docs.join(contaminated, "doc_id", "left_anti").select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places of the documents' pieces in training sequences."""
    bound_batches(spark)
    return pack_documents(docs, read_vocabulary(vocabulary_path()))


STAGES = [
    ("language", keep_chosen_languages),
    ("exact duplicates", keep_one_copy),
    ("near duplicates", keep_one_near_copy),
    ("decontamination", keep_uncontaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; each result is written and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
