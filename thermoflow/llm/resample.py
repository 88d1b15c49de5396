"""Draw documents that resemble a target corpus, by importance weights of hashed word runs.

Texts are cut into words by the tokenizers library, with an untrained split that also
gives their offsets. Windows between two offsets are runs of one or more words; a run's
CRC-32 names its bucket. The documents' and the target's bucket counts give each bucket
a gain, a document's weight is the mean gain of its runs, and Gumbel noise on the weights
turns taking the highest scores into a weighted draw without replacement.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thermoflow.session import new_run_dir
from thermoflow.workers import ship_by_value

#: A word: digits, lower-case letters and all characters beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: What stands between words.
BREAK = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]"
#: Longest run of words that is a feature.
RUN = 2
#: Buckets that features are hashed to.
BUCKETS = 10_000
#: Characters of a text that are cut into words at a time.
PIECE = 1 << 20


def _pieces(text: str) -> Iterator[str]:
    """``text`` in pieces that end between words; a word longer than a piece stays whole."""
    at, space = 0, re.compile(BREAK)
    while len(text) - at > PIECE and (found := space.search(text, at + PIECE)):
        yield text[at:found.start()]
        at = found.start()
    yield text[at:]


def text_features(text: str, split) -> tuple[int, np.ndarray]:
    """The number of words in ``text``, and the bucket of each of its runs.

    ``split`` is a pre-tokenizer that leaves the words. Runs reach across pieces.
    """
    n, last, found = 0, [], [np.zeros(0, np.int16)]
    for piece in _pieces(text.encode().lower().decode()):  # bytes have only A-Z to lower
        words = last + [word for word, _ in split.pre_tokenize_str(piece)]
        joined = " ".join(words).encode()
        sizes = np.fromiter(map(len, joined.split(b" ")), np.int64) if words else np.zeros(0, np.int64)
        ends = np.cumsum(sizes + 1) - 1
        starts, ends = (ends - sizes).tolist(), ends.tolist()
        for k in range(RUN):
            first = max(len(last), k)  # the first word that ends a new run
            windows = [joined[a:b] for a, b in zip(starts[first - k:], ends[first:])]
            found.append((np.fromiter(map(zlib.crc32, windows), np.int64, len(windows)) % BUCKETS).astype(np.int16))
        n, last = n + len(words) - len(last), words[max(len(words) - RUN + 1, 0):]
    return n, np.concatenate(found)


def features(texts: DataFrame) -> DataFrame:
    """``doc_id, n_words, buckets`` of every row of ``texts`` (``doc_id, text``); null has no words."""
    ship_by_value()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from tokenizers import Regex, pre_tokenizers

        split = pre_tokenizers.Split(Regex(WORD), "removed", invert=True)
        for whole in batches:
            for batch in (whole.slice(at, 512) for at in range(0, whole.num_rows, 512)):
                found = [text_features(text.as_py() or "", split) for text in batch.column(1)]
                ends = np.cumsum([0, *[len(f) for _, f in found]])
                flat = np.concatenate([f for _, f in found])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array([n for n, _ in found], pa.int64()),
                     pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat))],
                    ["doc_id", "n_words", "buckets"])

    return (texts.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .mapInArrow(cut, "doc_id long, n_words long, buckets array<short>"))


def histogram(featured: DataFrame) -> np.ndarray:
    """How many features of all rows are in each bucket."""
    ship_by_value()

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        times = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            times += np.bincount(batch.column(0).flatten().to_numpy(), minlength=BUCKETS)
        at = np.flatnonzero(times)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(times[at])], ["bucket", "n"])

    counts = np.zeros(BUCKETS, np.int64)
    found = featured.select("buckets").mapInArrow(tally, "bucket long, n long").groupBy("bucket").agg(F.sum("n"))
    for bucket, n in found.collect():  # at most one row per bucket
        counts[bucket] = n
    return counts


def gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """How much likelier each bucket is in the target: a thousandfold logarithm, rounded down."""
    ratio = (target + 1.0) * (source.sum() + float(BUCKETS)) / ((source + 1.0) * (target.sum() + float(BUCKETS)))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def weigh(featured: DataFrame, gain: np.ndarray) -> DataFrame:
    """``doc_id, n_words, n_features, weight``: the mean gain of each row's features, rounded down."""
    ship_by_value()

    def mean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.list_value_length(batch.column(2)).to_numpy()
            sums = np.concatenate([[0], np.cumsum(gain[batch.column(2).flatten().to_numpy()])])
            ends = np.cumsum(sizes)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], pa.array(sizes, pa.int64()),
                 pa.array((sums[ends] - sums[ends - sizes]) // np.maximum(sizes, 1), pa.int64())],
                ["doc_id", "n_words", "n_features", "weight"])

    return featured.mapInArrow(mean, "doc_id long, n_words long, n_features long, weight long")


def draw(weighed: DataFrame, percent: int, least_words: int, seed: int) -> DataFrame:
    """Adds ``score`` and ``rank`` to weighed documents; ``rank`` is null for those not drawn.

    Scores are whole numbers within a range that the gains' logarithms bound, so the ranks
    of a score start behind the counts of all higher ones, and no task sorts all rows.
    """
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256), 1, 8)
    chance = (F.conv(digits, 16, 10).cast("double") + 0.5) / 4294967296.0
    noise = F.floor(F.lit(-1000.0) * F.log(-F.log(chance)))
    scored = (weighed.withColumn("score", F.col("weight") + noise)
              .withColumn("able", (F.col("n_words") >= least_words) & F.col("doc_id").isNotNull()))
    by_score = scored.filter("able").groupBy("score").agg(F.count("*").alias("n"))
    higher = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    every = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    places = by_score.select("score", F.lit(True).alias("able"), F.coalesce(F.sum("n").over(higher), F.lit(0)).alias("before"),
                             F.floor(F.sum("n").over(every) * percent / 100).alias("drawn"))
    place = F.col("before") + F.row_number().over(
        Window.partitionBy("score", "able").orderBy("doc_id", F.desc("n_features")))
    return (scored.join(places, ["score", "able"], "left")
            .withColumn("rank", place).withColumn("rank", F.when(F.col("rank") <= F.col("drawn"), F.col("rank")).cast("long"))
            .select(*weighed.columns, "score", "rank"))


def resample(documents: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20,
             seed: int = 7) -> DataFrame:
    """Draws ``percent`` of the documents so that they resemble ``target``.

    documents: ``doc_id, text``; target: ``text``; further columns are ignored. Returns
    ``doc_id, n_words, n_features, weight, score, rank`` of every row; ``rank`` is 1 for
    the highest score and null for documents not drawn. Words are taken in lower case.

    A null or empty text has no words and weight 0. Documents with fewer than
    ``least_words`` words are never drawn, nor are those without an id, which have no
    score either; their words count all the same. Ties go to the smaller id. Repeated
    rows are documents of their own with adjoining ranks. An empty target makes every
    gain depend on the documents alone. An empty table gives no rows.
    """
    spark = documents.sparkSession
    folder = new_run_dir(spark, "features")
    features(documents).write.parquet(folder)
    source = spark.read.parquet(folder)
    aimed = features(target.select(F.lit(0).alias("doc_id"), "text"))
    gain = gains(histogram(source), histogram(aimed))
    return draw(weigh(source, gain), percent, least_words, seed)
