"""Exact nearest neighbours with an inverted multi-index.

Both halves of a vector are quantised on their own, so a pair of centroids
names a cell. No entry of a cell can score more than the cell's centroids plus
its radius allow. A query skips the cells that this bound keeps below ``k``
scores it already knows, and ranks the rest by the exact inner product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thermoflow.session import checkpoint_root
from thermoflow.workers import ship_by_value

#: Vectors that the centroids are fitted to at most, and that give a query its first
#: scores; a hash of the ids picks them.
FITTED = 20_000
#: Centroids of each half.
CENTROIDS = 32
#: Entries in a block of the index, which one task holds as a matrix.
BLOCK = 8192
#: Queries that a block is compared with in one task.
QUERIES = 8192


def fit(halves: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    """Centroids of the rows by k-means; fewer if there are fewer distinct rows."""
    halves = np.unique(halves, axis=0)
    centres = halves[np.linspace(0, len(halves) - 1, min(k, len(halves))).astype(int)].copy()
    for _ in range(rounds):
        near = nearest(halves, centres)
        times = np.bincount(near, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, near, halves)
        centres[times > 0] = sums[times > 0] / times[times > 0, None]
    return centres


def nearest(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmax(rows @ centres.T - (centres ** 2).sum(axis=1) / 2, axis=1)


def neighbours(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """The ``k`` nearest other vectors of each query: ``query_id, rank, vec_id, score``.

    vectors: ``vec_id`` (long), ``embedding`` (array of numbers); further columns
    are ignored. ``is_query`` says of a row whether it is a query; every row is
    a candidate. ``score`` is the inner product in double precision, rank 1 has
    the largest, and of equal scores the smaller ``vec_id`` comes first. Vectors
    that are null, zero, of another length than the longest, or hold a null or
    a value that isn't finite take no part. Repeated rows count once.
    """
    ship_by_value()
    spark = vectors.sparkSession
    checkpoint_root(spark)
    values = F.col("embedding")
    rows = vectors.select("vec_id", values.cast("array<double>").alias("embedding"), is_query.alias("is_query")).filter(
        F.forall(values, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
        & F.exists(values, lambda v: v != 0)).dropDuplicates(["vec_id"])
    width = rows.agg(F.max(F.size("embedding"))).first()[0]
    result = "query_id long, vec_id long, score double"
    if not width:
        return spark.createDataFrame([], result).withColumn("rank", F.lit(0)).select(
            "query_id", "rank", "vec_id", "score")
    rows = rows.filter(F.size("embedding") == width)
    known = rows.orderBy(F.xxhash64("vec_id")).limit(FITTED).select("vec_id", "embedding").collect()
    sample_ids, sample = np.array([r.vec_id for r in known]), np.array([r.embedding for r in known])
    half = width // 2
    left, right = fit(sample[:, :half], CENTROIDS), fit(sample[:, half:], CENTROIDS)
    # Row i * len(right) + j is the centre of cell (i, j).
    centres = np.hstack([np.repeat(left, len(right), axis=0), np.tile(right, (len(left), 1))])

    def assign(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                x = np.stack(frame["embedding"])
                cell = nearest(x[:, :half], left) * len(right) + nearest(x[:, half:], right)
                yield frame.assign(cell=cell, off=np.linalg.norm(x - centres[cell], axis=1),
                                   norm=np.linalg.norm(x, axis=1))

    index = rows.mapInPandas(assign, (
        "vec_id long, embedding array<double>, is_query boolean, cell int, off double, norm double")).checkpoint()
    # A few numbers for each pair of centroids.
    sizes, radius, longest = np.zeros(len(centres), int), np.zeros(len(centres)), 0.0
    for r in index.groupBy("cell").agg(
            F.count("*").alias("n"), F.max("off").alias("off"), F.max("norm").alias("norm")).collect():
        sizes[r.cell], radius[r.cell], longest = r.n, r.off, max(longest, r.norm)
    # Cells lie one after the other in blocks; a cell that spans several is dealt to them by id.
    ends = np.cumsum(sizes)
    first, last = (ends - sizes) // BLOCK, np.maximum(ends - 1, 0) // BLOCK
    cells = spark.createDataFrame(
        [(c, int(first[c]), int(last[c])) for c in np.flatnonzero(sizes).tolist()], "cell int, first int, last int")
    parts = -(-index.filter("is_query").count() // QUERIES) or 1

    def route(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            out = []
            for query, x in zip(frame["vec_id"], frame["embedding"]):
                scores = np.where(sample_ids == query, -np.inf, sample @ x)
                norm = np.linalg.norm(x)
                # The k-th best of some vectors is at most the k-th best of all; the margin covers rounding.
                least = np.partition(scores, -k)[-k] - 1e-9 * (1 + norm * longest) if len(scores) >= k else -np.inf
                # Written as "not below", so that scores that overflow skip nothing.
                near = np.flatnonzero((sizes > 0) & ~(centres @ x + norm * radius < least))
                reached = {block for cell in near for block in range(first[cell], last[cell] + 1)}
                out += [(block, query, x, least) for block in reached]
            yield pd.DataFrame(out, columns=["block", "query_id", "embedding", "least"])

    def search(block: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"query_id": [], "vec_id": [], "score": []})]
        if len(block) and len(queries):
            ids, x = block["vec_id"].to_numpy(), np.stack(block["embedding"])
            for query, q, least in zip(queries["query_id"], queries["embedding"], queries["least"]):
                at = np.flatnonzero(~(x @ q < least) & (ids != query))
                # Summed row by row, so that equal vectors have equal scores.
                score = (x[at] * q).sum(axis=1)
                best = np.lexsort((ids[at], -score))[:k]
                found.append(pd.DataFrame({"query_id": query, "vec_id": ids[at][best], "score": score[best]}))
        return pd.concat(found[1:] or found)

    part = F.pmod(F.xxhash64("query_id"), F.lit(parts)).cast("int")
    queries = index.filter("is_query").mapInPandas(
        route, "block int, query_id long, embedding array<double>, least double").withColumn("part", part)
    span = F.col("last") - F.col("first") + 1
    blocks = (index.join(F.broadcast(cells), "cell")
              .select("vec_id", "embedding",
                      (F.col("first") + F.pmod(F.xxhash64("vec_id"), span)).cast("int").alias("block"),
                      F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part")))
    found = (blocks.groupBy("block", "part").cogroup(queries.groupBy("block", "part")).applyInPandas(search, result))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.select("query_id", rank.alias("rank"), "vec_id", "score").filter(F.col("rank") <= k)
