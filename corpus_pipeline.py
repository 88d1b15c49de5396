"""Turn raw documents into token ids for training, in five stages.

Toxic documents go, one document of each class of near copies stays, documents
that hold benchmark passages go, personal values become pseudonyms, and the rest
is encoded. Each stage reads what the one before it has written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoflow.llm import bpe, decontaminate, near_copies, pseudonyms, reports, toxicity
from thermoflow.session import new_run_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that score below the toxic limit; learned from the labels that aren't held out."""
    labels = reports.table(spark, data_dir, "labels").filter(~reports.held_out())
    scored = toxicity.score(docs, toxicity.learn(docs, labels))
    return scored.filter(F.col("score") < reports.TOXIC).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of each class of near copies."""
    copies = near_copies.near_copies(docs).filter("doc_id <> class_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents of which under a twentieth is copied from benchmark items."""
    items = reports.table(spark, data_dir, "benchmark")
    found = decontaminate.contamination(docs, items).filter("contaminated").select("doc_id")
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)


def hide_personal_values(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with pseudonyms for personal values."""
    hidden = pseudonyms.pseudonymise(docs, reports.pseudonym_key(spark))
    return hidden.withColumn("n_chars", F.coalesce(F.char_length("text").cast("long"), "n_chars")).select(docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """``doc_id, ids, n_tokens, text``: token ids, and the text decoded from them."""
    vocabulary = reports.ranks()
    coded = bpe.decode(bpe.encode(docs, vocabulary, reports.SPLIT_PATTERN), vocabulary)
    return coded.select("doc_id", "ids", F.size("ids").alias("n_tokens"), F.decode("data", "UTF-8").alias("text"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_copies", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("pseudonyms", hide_personal_values),
    ("tokens", encode_texts),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents``; each result is a table in the shared folder."""
    folder = new_run_dir(spark, "corpus")
    docs = reports.table(spark, data_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
