"""Group near copies by consistent weighted sampling over TF-IDF shingles.

A text is the weighted set of its five-word shingles. Improved consistent
weighted sampling draws one shingle per hash function so that two texts draw the
same one with the probability of their weighted Jaccard similarity. Draws are
banded; texts that meet in a band are compared on their whole shingle sets, and
texts joined by links of at least the least similarity form a class. In a few quick
turns each text is compared with one of another class that it meets. Then every two
texts that share a bucket but no class yet are compared, so that no link between
classes is left out.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermoflow.llm.components import components
from thermoflow.llm.shingles import HASH_BITS, Powers, batches, mix, shingle_keys
from thermoflow.session import checkpoint_root, new_run_dir
from thermoflow.workers import ship_by_value

#: Bands and draws in each: of pairs as similar as 0.8, 0.2 % meet in none.
BANDS, DRAWS = 12, 4
#: Counters of document frequencies. A shingle shares its counter with others, which
#: together are in under 1 % of texts, whatever the number of texts.
COUNTERS = 1 << 16
#: Quick turns before all remaining pairs are compared. They change the cost only.
TURNS = 3
#: Texts of a bucket that are compared with as many others in one group.
BLOCK = 1024

_BITS = np.uint64(HASH_BITS)
_LEVELS = (np.arange(1 << 16) + 0.5) / (1 << 16)


def _gamma_quantiles() -> np.ndarray:
    """Quantiles of the Gamma(2, 1) distribution at the levels, by bisection."""
    low, high = np.zeros(len(_LEVELS)), np.full(len(_LEVELS), 40.0)
    for _ in range(60):
        x = (low + high) / 2
        above = 1 - (1 + x) * np.exp(-x) > _LEVELS
        low, high = np.where(above, low, x), np.where(above, x, high)
    return (low + high) / 2


def _counter(hashes: np.ndarray) -> np.ndarray:
    return (mix(hashes) & np.uint64(COUNTERS - 1)).astype(np.int64)


def shingle_weights(texts: DataFrame) -> np.ndarray:
    """Inverse document frequency by counter, over all rows of ``texts`` (``text``)."""
    def tally(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        powers, times = Powers(), np.zeros(COUNTERS, np.int64)
        for frame in frames:
            rows = frame["text"].tolist()
            for a, b in batches(rows):
                keys, _ = shingle_keys(rows[a:b], powers)
                times += np.bincount(_counter(keys & np.uint64((1 << HASH_BITS) - 1)), minlength=COUNTERS)
        at = np.flatnonzero(times)
        yield pd.DataFrame({"counter": at, "n": times[at]})

    times = np.zeros(COUNTERS)
    for r in texts.mapInPandas(tally, "counter int, n long").groupBy("counter").agg(F.sum("n").alias("n")).collect():
        times[r.counter] = r.n
    return np.log1p(max(texts.count(), 1) / np.maximum(times, 1))


def draw(hashes: np.ndarray, weights: np.ndarray, starts: np.ndarray, gamma: np.ndarray) -> np.ndarray:
    """Band keys of each text; ``starts`` has its first shingle.

    For a shingle of weight S, r and c come from Gamma(2, 1) and b from [0, 1), all
    by its hash. With t = floor(ln S / r + b), the shingle of least ln c - r (t - b + 1)
    is drawn. That number stands for the shingle and its t in the band's key.
    """
    log_weight, log_gamma = np.log(weights), np.log(gamma)
    low = np.uint64(0xFFFF)
    keys = np.zeros((len(starts), BANDS), np.uint64)
    for j in range(BANDS * DRAWS):
        x = mix(hashes + np.uint64((j + 1) * 0x632BE59BD9B4E019 & 0xFFFFFFFFFFFFFFFF))
        r = gamma[x & low]
        b = ((x >> np.uint64(16)) & low) / 65536
        t = np.floor(log_weight / r + b)
        least = np.minimum.reduceat(log_gamma[(x >> np.uint64(32)) & low] - r * (t - b + 1), starts)
        keys[:, j // DRAWS] = mix(keys[:, j // DRAWS] + least.view(np.uint64))
    return keys.view(np.int64)


def similarity(a: str, b: str, idf: np.ndarray, powers: Powers) -> float:
    """Weighted Jaccard similarity of two texts."""
    keys, times = shingle_keys([a, b], powers)
    hashes = keys & np.uint64((1 << HASH_BITS) - 1)
    weights = times * idf[_counter(hashes)]
    second = int(np.searchsorted(keys, np.uint64(1) << _BITS))
    _, i, j = np.intersect1d(hashes[:second], hashes[second:], assume_unique=True, return_indices=True)
    shared = np.minimum(weights[i], weights[second + j]).sum()
    return float(shared / max(weights.sum() - shared, 1e-300))


def similar(texts: list[str], rows: np.ndarray, idf: np.ndarray, powers: Powers) -> np.ndarray:
    """Weighted Jaccard similarity of the texts at ``rows`` (places) with all of ``texts``."""
    found = []
    for a, b in batches(texts):
        keys, times = shingle_keys(texts[a:b], powers)
        found.append(((keys >> _BITS).astype(np.int64) + a, keys & np.uint64((1 << HASH_BITS) - 1), times))
    text, hashes, times = (np.concatenate(c) for c in zip(*found))
    total = np.bincount(text, times * idf[_counter(hashes)], len(texts))
    # The n-th time that a text has a shingle is a column of its own: two texts share the lesser number.
    nth = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
    text, hashes = np.repeat(text, times), np.repeat(hashes, times)
    _, first, column, n = np.unique(mix(hashes + (nth.astype(np.uint64) << _BITS)),
                                    return_index=True, return_inverse=True, return_counts=True)
    weight = idf[_counter(hashes[first[n > 1]])]
    text, column = text[n[column] > 1], (np.cumsum(n > 1) - 1)[column[n[column] > 1]]
    order = np.argsort(column, kind="stable")
    text, column = text[order], column[order]
    shared = np.zeros((len(rows), len(texts)))
    for start in range(0, len(weight), BLOCK):
        a, b = np.searchsorted(column, [start, start + BLOCK])
        has = np.zeros((len(texts), min(BLOCK, len(weight) - start)))
        has[text[a:b], column[a:b] - start] = 1
        shared += (has[rows] * weight[start:start + BLOCK]) @ has.T
    return shared / np.maximum(total[rows][:, None] + total - shared, 1e-300)


def _one_other(members: DataFrame, classes: DataFrame, turn: int) -> DataFrame:
    """For each text that shares a bucket with another class, one text of such a class: ``a, b``.

    Every bucket offers one of its texts, another one in every turn.
    """
    named = members.join(classes, "id")
    offers = (named.groupBy("band", "key")
              .agg(F.min_by(F.struct("id", "class_id"), F.xxhash64("id", F.lit(turn)) if turn else F.col("id")).alias("one"),
                   F.min("class_id").alias("low"), F.max("class_id").alias("high"))
              .filter("low < high").select("band", "key", "one"))
    return (named.join(offers, ["band", "key"]).filter("class_id <> one.class_id")
            .groupBy("id").agg(F.min("one.id").alias("b")).select(F.col("id").alias("a"), "b"))


def _blocks(members: DataFrame, classes: DataFrame) -> DataFrame:
    """Groups in which all texts that share a bucket but no class meet: ``id, class_id, other, block``.

    In a bucket, every text outside its largest class (``other``) has to meet all texts.
    Both sides are cut into parts of about ``BLOCK`` texts, and each two parts are a group,
    so that no task gets more, however large a bucket is. Buckets with the same texts count once.
    """
    named = members.join(classes, "id")
    sizes = named.groupBy("band", "key", "class_id").agg(
        F.count("*").alias("n"), F.bit_xor(F.xxhash64("id")).alias("ids"))
    split = (sizes.groupBy("band", "key")
             .agg(F.sum("n").alias("n"), F.max("n").alias("most"), F.max_by("class_id", F.struct("n", "class_id")).alias("main"),
                  F.bit_xor("ids").alias("ids"), F.count("*").alias("classes"))
             .filter("classes > 1").dropDuplicates(["ids", "n"])
             .select("band", "key", "main", F.ceil(F.col("n") / BLOCK).alias("parts"),
                     F.ceil((F.col("n") - F.col("most")) / BLOCK).alias("other_parts")))
    other = F.col("class_id") != F.col("main")

    def met(column: str, fixed: str) -> Column:
        mine = F.pmod(F.xxhash64("id"), F.col(fixed))
        return F.transform(F.sequence(F.lit(0).cast("long"), F.col(column) - 1), lambda i: F.struct(
            *[c.alias(n) for c, n in zip((mine, i) if fixed == "other_parts" else (i, mine), ("row", "col"))]))

    places = F.when(other, F.array_union(met("parts", "other_parts"), met("other_parts", "parts"))).otherwise(
        met("other_parts", "parts"))
    return (named.join(split, ["band", "key"])
            .select("id", "class_id", other.alias("other"), "band", "key", F.explode(places).alias("at"))
            .select("id", "class_id", "other", F.struct("band", "key", "at").alias("block")))


def _merge(classes: DataFrame, links: DataFrame) -> DataFrame:
    """``classes`` after ``links`` (``a, b``) between them."""
    joined = components(links).toDF("class_id", "component")
    return (classes.join(joined, "class_id", "left")
            .select("id", F.coalesce("component", "class_id").alias("class_id")).checkpoint())


def near_copies(documents: DataFrame, least: float = 0.8) -> DataFrame:
    """The class of every document: ``doc_id, class_id, links``.

    documents: ``doc_id`` (long, not null), ``text``; further columns are
    ignored. ``class_id`` is the smallest ``doc_id`` of the class, ``links`` the
    number of other texts in it: those that the document's text is linked to, directly
    or by way of others. Equal texts count as one and are always in one class. A row that comes twice is returned twice, in the same class. A text
    without words (null and empty ones too) is like no other and is a class of its own.
    """
    ship_by_value()
    checkpoint_root(documents.sparkSession)
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    idf, gamma, powers = shingle_weights(texts), _gamma_quantiles(), Powers()

    def sketch(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        powers = Powers()
        for frame in frames:
            rows, bands = frame["text"].tolist(), [None] * len(frame)
            for a, b in batches(rows):
                keys, times = shingle_keys(rows[a:b], powers)
                text = (keys >> _BITS).astype(np.int64)
                starts = np.flatnonzero(np.diff(text, prepend=-1))
                if len(starts):
                    hashes = keys & np.uint64((1 << HASH_BITS) - 1)
                    drawn = draw(hashes, times * idf[_counter(hashes)], starts, gamma)
                    for i, key in zip(text[starts].tolist(), drawn):
                        bands[a + i] = key
            yield pd.DataFrame({"doc_id": frame["doc_id"], "same": frame["same"], "bands": bands})

    sketches = (texts.withColumn("same", F.md5("text"))
                .mapInPandas(sketch, "doc_id long, same string, bands array<long>").checkpoint())
    worded = sketches.filter("bands is not null")
    # One document stands for all with the same text.
    distinct = worded.groupBy("same").agg(F.min("doc_id").alias("id"), F.min_by("bands", "doc_id").alias("bands"))
    members = distinct.select("id", F.posexplode("bands").alias("band", "key")).checkpoint()

    def verify(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            alike = [similarity(x, y, idf, powers) >= least for x, y in zip(frame["text_a"], frame["text_b"])]
            yield frame.loc[alike, ["a", "b"]]

    def join_classes(group: pd.DataFrame) -> pd.DataFrame:
        """Links between the classes of a group: each class that is joined, with the first one it joins."""
        group = group.drop_duplicates("id")
        others = np.flatnonzero(group["other"])
        names, of = np.unique(group["class_id"], return_inverse=True)
        alike = (similar(group["text"].tolist(), others, idf, powers) >= least) & (of[others][:, None] != of)
        first = np.arange(len(names))
        for i in np.flatnonzero(alike.any(axis=1)):
            joined = first[np.append(of[alike[i]], of[others[i]])]
            first[np.isin(first, joined)] = joined.min()
        moved = first != np.arange(len(names))
        return pd.DataFrame({"a": names[first[moved]], "b": names[moved]})

    # Written as tables, pairs and ids have a known size: Spark sends them to the texts while
    # they are small, and only the texts that share a bucket are ever shuffled again.
    folder, numbers = new_run_dir(documents.sparkSession, "near_copies"), count()

    def written(rows: DataFrame) -> DataFrame:
        path = f"{folder}/{next(numbers)}"
        rows.write.parquet(path)
        return documents.sparkSession.read.parquet(path)

    shared = members.groupBy("band", "key").agg(F.count("*").alias("n")).filter("n > 1").drop("n")
    meeting = written(members.join(shared, ["band", "key"]))
    paired_texts = written(texts.join(meeting.select(F.col("id").alias("doc_id")).distinct(), "doc_id", "left_semi"))
    classes = meeting.select("id", F.col("id").alias("class_id")).distinct().checkpoint()
    for turn in range(TURNS):
        pairs = written(_one_other(meeting, classes, turn))
        others = paired_texts.toDF("b", "text_b").join(pairs.select("b"), "b", "left_semi")
        found = (pairs.join(paired_texts.toDF("a", "text_a"), "a").join(others, "b")
                 .mapInPandas(verify, "a long, b long"))
        links = (found.join(classes.toDF("a", "class_a"), "a").join(classes.toDF("b", "class_b"), "b")
                 .select(F.col("class_a").alias("a"), F.col("class_b").alias("b")))
        classes = _merge(classes, links)
    blocks = written(_blocks(meeting, classes))
    classes = _merge(classes, blocks.join(paired_texts.toDF("id", "text"), "id").groupBy("block")
                     .applyInPandas(join_classes, "a long, b long"))
    named = (distinct.select("same", "id").join(classes, "id", "left")
             .select("same", F.coalesce("class_id", "id").alias("class_id")))
    sizes = named.groupBy("class_id").agg((F.count("*") - 1).alias("links"))
    return (sketches.select("doc_id", F.when(F.col("bands").isNotNull(), F.col("same")).alias("same"))
            .join(named.join(sizes, "class_id"), "same", "left")
            .select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"),
                    F.coalesce("links", F.lit(0)).cast("long").alias("links")))
