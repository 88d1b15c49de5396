"""Deal documents out to shards of equal bytes, tokens and rows.

Documents with equal texts form a group. Groups meet in a fixed number of
bundles by their hash; a group too large for that is cut into pieces that are
bundles of their own. The bundles are packed as vectors: each, the largest
first, goes to the shard where the dot product of its sizes with the shard's
remaining capacity is highest.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thermoflow.session import checkpoint_root

#: Bundles that groups are hashed to; what the driver packs stays of this order.
BUNDLES = 4096
#: A group with more than this share of all bytes, tokens or rows is cut up.
PIECE = 1 / 1024


def pack(sizes: np.ndarray, shards: int) -> np.ndarray:
    """Shard of each row of ``sizes`` (one column for each thing to balance)."""
    share = sizes / np.maximum(sizes.sum(axis=0), 1)
    room = np.full((shards, sizes.shape[1]), 1 / shards)
    dealt = np.zeros(len(sizes), int)
    for i in np.argsort(-share.sum(axis=1), kind="stable"):
        dealt[i] = np.argmax(room @ share[i])
        room[dealt[i]] -= share[i]
    return dealt


def assign_shards(documents: DataFrame, shards: int = 8) -> DataFrame:
    """Where each document goes: ``doc_id, size, text_crc32, tokens, shard, slot``.

    documents: ``doc_id, text``; further columns are ignored. ``size`` is the
    text's UTF-8 bytes and one more for its end, ``tokens`` its parts between
    white space, ``slot`` its place in the shard (from 0, without gaps). A null
    text counts as an empty one. Equal texts share a shard unless they are too
    many for one bundle. An empty table gives no rows.
    """
    spark = documents.sparkSession
    checkpoint_root(spark)
    text = F.coalesce("text", F.lit(""))
    rows = documents.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.size(F.split(text, r"\s+")).cast("long").alias("tokens"), F.xxhash64(text).alias("text_hash")
    ).checkpoint()
    total = rows.agg(F.sum("size").alias("size"), F.sum("tokens").alias("tokens"), F.count("*").alias("n")).first()
    if not total.n:
        return rows.select("doc_id", "size", "text_crc32", "tokens", F.lit(0).alias("shard"),
                           F.lit(0).cast("long").alias("slot"))

    share = F.greatest(F.sum("size") / total["size"], F.sum("tokens") / total.tokens, F.count("*") / total.n)
    # Shares add up to 3 at most, so there are fewer than 3 / PIECE such groups.
    large = (rows.groupBy("text_hash").agg(share.alias("share")).filter(F.col("share") > PIECE)
             .select("text_hash", F.ceil(F.col("share") / PIECE).alias("pieces")))
    piece = F.pmod(F.xxhash64("doc_id", "text_hash"), F.col("pieces"))
    bundled = (rows.join(F.broadcast(large), "text_hash", "left")
               .withColumn("bundle", F.when(F.col("pieces").isNull(), F.pmod("text_hash", F.lit(BUNDLES)))
                           .otherwise(F.pmod(F.xxhash64("text_hash", piece), F.lit(1 << 40)) + BUNDLES)))
    bundles = (bundled.groupBy("bundle").agg(F.sum("size"), F.sum("tokens"), F.count("*").alias("n"))
               .orderBy("bundle").collect())
    dealt = pack(np.array([b[1:] for b in bundles], float), shards)
    filled = [0] * shards
    placed = []
    for b, shard in zip(bundles, dealt.tolist()):
        placed.append((b.bundle, shard, filled[shard]))
        filled[shard] += b.n
    place = spark.createDataFrame(placed, "bundle long, shard int, first long")
    order = F.row_number().over(Window.partitionBy("bundle").orderBy("doc_id", "text_hash"))
    return (bundled.join(F.broadcast(place), "bundle")
            .select("doc_id", "size", "text_crc32", "tokens", "shard", (F.col("first") + order - 1).alias("slot")))
