"""Find passages of evaluation items in training documents, by winnowing.

Words are hashed in grams of up to five. Of every run of consecutive grams that
a window of 13 words spans, only the smallest hash is kept as a fingerprint, so
two texts that share a window also share a fingerprint of it. Fingerprints of
documents and items are joined, and each hit is extended to the whole window,
whose words are then compared.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermoflow.llm.columns import let, words

#: Consecutive words of an item that count as copied when a document holds them.
WINDOW = 13
#: Words hashed together at most.
GRAM = 5

_POSITION = 0xFFFFFFFF


def _fingerprints(tokens: Column, window: int) -> Column:
    """Smallest gram hash of each run of ``window`` words, without repeats.

    Each is a long: the gram's hash in the high half, its place (from 1) in the
    low half, so that of equal hashes the first one is kept. ``tokens`` must be
    a lambda's variable.
    """
    gram = min(GRAM, window)
    span = window - gram + 1

    def hashed(i: Column) -> Column:
        code = F.xxhash64(*[F.get(tokens, i + (j - 1)) for j in range(gram)])
        return code.bitwiseAND(F.lit(~_POSITION)).bitwiseOR(i.cast("long"))

    def smallest(grams: Column) -> Column:
        if span == 1:
            return grams
        starts = F.sequence(F.lit(0), F.size(grams) - span)
        return F.array_distinct(F.transform(
            starts, lambda i: F.least(*[F.get(grams, i + j) for j in range(span)])))

    grams = F.transform(F.sequence(F.lit(1), F.size(tokens) - (gram - 1)), hashed)
    return F.when(F.size(tokens) >= window, let(grams, smallest)).otherwise(
        F.array().cast("array<bigint>"))


def _coded(tokens: Column, window: int) -> Column:
    return F.transform(_fingerprints(tokens, window), lambda f: F.struct(
        F.lit(window).alias("n"), F.shiftright(f, 32).alias("code"),
        f.bitwiseAND(F.lit(_POSITION)).cast("int").alias("at")))


def item_windows(items: DataFrame) -> DataFrame:
    """Distinct windows of the items: ``(n, code, at, window, item_ids)``.

    A window holds ``n`` words: 13, or all words of a shorter item. ``code`` is
    its fingerprint and ``at`` the fingerprint's place in it.
    """
    spans = let(words(F.col("text")), lambda w: F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(w) - (WINDOW - 1), F.lit(1))),
        lambda i: F.slice(w, i, WINDOW)))
    windows = (items.select("item_id", F.explode(spans).alias("window"))
               .filter(F.size("window") > 0)
               .groupBy("window").agg(F.collect_set(F.col("item_id").cast("string")).alias("item_ids")))
    coded = let(F.col("window"), lambda w: reduce(
        lambda other, n: F.when(F.size(w) == n, _coded(w, n)).otherwise(other),
        range(1, WINDOW), _coded(w, WINDOW)))
    return windows.select("window", "item_ids", F.inline(coded))


def contamination(documents: DataFrame, items: DataFrame, least_share: float = 0.05) -> DataFrame:
    """What each document has copied from the items.

    documents: ``doc_id, text``; items: ``item_id, text``. Further columns are
    ignored. One row per document: ``doc_id, n_words, n_hit`` (words inside a
    copied window), ``n_items`` (items of which a window occurs), ``items``
    (their ids as strings, sorted) and ``contaminated`` (``n_hit`` is at least
    ``least_share`` of the words, and not 0).

    A null or empty text has no words. Items without words match nothing; an
    item with a null id still marks words, but is neither counted nor listed.
    Rows that repeat a document are each reported.
    """
    documents = documents.select("doc_id", "text")
    windows = item_windows(items.select("item_id", "text"))
    # At most 13 numbers: the window lengths that occur decide what to hash.
    length = F.least(F.size(words(F.col("text"))), F.lit(WINDOW))
    lengths = [r.n for r in items.select(length.alias("n")).distinct().collect() if r.n]

    def coded_as(n: int) -> Column:
        return let(words(F.col("text")), lambda w: _coded(w, n))

    coded = F.concat(F.array().cast("array<struct<n:int,code:bigint,at:int>>"),
                     *[coded_as(n) for n in sorted(lengths)])
    found = (documents.select("doc_id", F.inline(coded).alias("n", "code", "place"))
             .join(windows, ["n", "code"])
             .select("doc_id", (F.col("place") - F.col("at") + 1).alias("start"), "window", "item_ids")
             .filter(F.col("start") >= 1)
             .groupBy("doc_id")
             .agg(F.collect_set(F.struct("start", "window", "item_ids")).alias("found")))

    def copied(tokens: Column) -> Column:
        same = F.filter("found", lambda f: F.slice(tokens, f.start, F.size(f.window)) == f.window)
        return F.struct(F.size(tokens).cast("long").alias("n_words"),
                        F.coalesce(same, F.array()).alias("copied"))

    spans = F.array_sort(F.transform("copied", lambda f: F.struct(
        f.start.alias("start"), (f.start + F.size(f.window) - 1).alias("end"))))
    covered = F.aggregate(
        spans, F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n")),
        lambda seen, s: F.struct(
            F.greatest(seen.end, s.end).alias("end"),
            (seen.n + F.greatest(s.end - F.greatest(seen.end, s.start - 1), F.lit(0))).alias("n")),
        lambda seen: seen.n)
    ids = F.array_sort(F.array_distinct(F.flatten(F.transform("copied", lambda f: f.item_ids))))
    return (documents.join(found.hint("shuffle_hash"), "doc_id", "left")
            .select("doc_id", F.inline(F.array(let(words(F.col("text")), copied))))
            .select("doc_id", "n_words", covered.alias("n_hit"), ids.alias("items"))
            .select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), "items",
                    ((F.col("n_hit") > 0) & (F.col("n_hit") >= F.lit(least_share) * F.col("n_words")))
                    .alias("contaminated")))
