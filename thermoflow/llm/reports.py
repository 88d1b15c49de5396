"""The text operators applied to the tables of a data folder.

Each function takes ``(spark, data_dir)``, reads ``<data_dir>/<table>.parquet``
whole and returns one row per document, page or result.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoflow.llm import (
    align,
    bpe,
    decontaminate,
    licenses,
    main_text,
    multi_index,
    near_copies,
    pieces,
    pseudonyms,
    repeats,
    resample,
    shards,
    toxicity,
)

#: What the rank files' vocabulary encodes separately: contractions, words, numbers, marks, spaces.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Texts with at least this score count as toxic.
TOXIC = 0.3


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def ranks(folder: str | None = None) -> dict[bytes, int]:
    """The byte-level vocabulary in ``folder``, by default the one TOKENIZER_DIR names."""
    return bpe.read_ranks(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def pseudonym_key(spark: SparkSession) -> str:
    """The secret in ``spark.thermoflow.pseudonymKey``; without one, a new secret.

    Pseudonyms are linked across runs only if the setting is the same.
    """
    return spark.conf.get("spark.thermoflow.pseudonymKey", None) or secrets.token_hex(32)


def held_out() -> Column:
    """A quarter of the documents, by their id, whose labels are never learned from."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document is copied from benchmark items, and from which."""
    found = decontaminate.contamination(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", "n_items",
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector, by inner product."""
    return multi_index.neighbours(table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0, 20)


def near_copy_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near copies that each document is in."""
    return near_copies.near_copies(table(spark, data_dir, "documents"))


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents with personal numbers, dates and addresses replaced by pseudonyms."""
    documents = table(spark, data_dir, "documents").select("doc_id", "text")
    return pseudonyms.pseudonymise(documents, pseudonym_key(spark))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without 100-byte strings that occurred earlier."""
    return (repeats.remove_repeats(table(spark, data_dir, "documents"))
            .select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of each document, of eight with nearly equal bytes."""
    dealt = shards.assign_shards(table(spark, data_dir, "documents"), 8)
    return dealt.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                        F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of each document's token ids, and of the text decoded from them."""
    vocabulary = ranks()
    coded = bpe.decode(bpe.encode(table(spark, data_dir, "documents"), vocabulary, SPLIT_PATTERN), vocabulary)
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2("stored", 256).alias("ids_sha256"),
                        F.sha2("data", 256).alias("decoded_sha256"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of each web page."""
    found = main_text.extract_main_text(table(spark, data_dir, "pages"))
    return found.withColumn("n_chars", F.char_length("text").cast("long"))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The license notices in each document, with their coverage and place."""
    return licenses.scan_licenses(table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is toxic, learned from labels that aren't held out."""
    documents = table(spark, data_dir, "documents").select("doc_id", "text")
    model = toxicity.learn(documents, table(spark, data_dir, "labels").filter(~held_out()))
    return toxicity.score(documents, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted"))


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quarter of the documents, drawn so that they resemble the benchmark's texts."""
    drawn = resample.resample(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")


def token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a SentencePiece vocabulary line up in each document."""
    folder = os.environ["TOKENIZER_DIR"]
    found = align.align_and_weigh(table(spark, data_dir, "documents"), os.path.join(folder, "byte_bpe_50k.json"),
                                  os.path.join(folder, "piece_bpe_32k.model"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return found.select("doc_id", "n_a", "n_b", F.col("n_links").alias("n_groups"), "n_links", "n_best", "count_sum",
                        digest.alias("groups_sha256"))


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of each document's SentencePiece ids, and of the text decoded from them."""
    model = pieces.read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    coded = pieces.decode(pieces.encode(table(spark, data_dir, "documents"), model), model)
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))
