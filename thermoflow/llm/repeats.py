"""Remove text that already occurred earlier, byte by byte exact.

A string of 100 bytes counts as repeated if it also starts earlier in the
collection. Only strings that can repeat are compared: each has an anchor, its
32 bytes of least hash, and strings are alike only if their anchors are. The
bytes around anchors that occur more than once are brought together and refined
like buckets of a suffix array: strings start in buckets by their first eight
bytes, and each round sorts them by the bucket of a later offset, which doubles
the length that is known to be equal, until it reaches 100.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermoflow.llm.shingles import Powers, batches, mix
from thermoflow.session import new_run_dir
from thermoflow.workers import ship_by_value

#: Bytes of a repeated string, and of its anchor.
LENGTH, ANCHOR = 100, 32
#: Anchors of which the surroundings are refined together.
TOGETHER = 20_000
#: Bytes that the first buckets are made from.
FIRST = 8

_SPAN = LENGTH - ANCHOR + 1
_PLACE = np.uint64((1 << 30) - 1)


def anchors(texts: list[bytes], powers: Powers) -> tuple[np.ndarray, ...]:
    """Text number, anchor hash, first start and number of starts of each run.

    All strings that start in a run have the same anchor.
    """
    data = np.frombuffer(b"".join(texts), np.uint8)
    n = len(data) - LENGTH + 1
    if n < 1:
        return (np.zeros(0, np.int64),) * 4
    up, down = powers.to(len(data) + 1)
    sums = np.concatenate([[np.uint64(0)], np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[:len(data)])])
    gram = mix((sums[ANCHOR:] - sums[:-ANCHOR]) * down[:len(sums) - ANCHOR])
    ordered = (gram & ~_PLACE) | np.arange(len(gram), dtype=np.uint64)
    # Least of every _SPAN grams in a row: the rest of one block and the start of the next.
    blocks = np.full(-(-len(ordered) // _SPAN) * _SPAN, ~np.uint64(0))
    blocks[:len(ordered)] = ordered
    blocks = blocks.reshape(-1, _SPAN)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    least = (np.minimum(behind[:n], ahead[_SPAN - 1:_SPAN - 1 + n]) & _PLACE).astype(np.int64)
    ends = np.cumsum([len(t) for t in texts])
    text = np.repeat(np.arange(len(texts)), [len(t) for t in texts])[:n]
    inside = np.arange(n) + LENGTH <= ends[text]
    change = np.ones(n, bool)
    change[1:] = (least[1:] != least[:-1]) | (text[1:] != text[:-1]) | (inside[1:] != inside[:-1])
    starts = np.flatnonzero(change)
    count = np.diff(np.append(starts, n))
    starts, count = starts[inside[starts]], count[inside[starts]]
    begins = ends - [len(t) for t in texts]
    return text[starts], gram[least[starts]].view(np.int64), starts - begins[text[starts]], count


def classes(parts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(part, start, class)`` of each string of 100 bytes that occurs at least twice."""
    sizes = np.array([len(p) for p in parts])
    data = np.frombuffer(b"".join(parts) + bytes(LENGTH), np.uint8)
    n = int(sizes.sum())
    code = np.zeros(n, np.uint64)
    for k in range(FIRST):
        code = (code << np.uint64(8)) | data[k:k + n]
    part = np.repeat(np.arange(len(parts)), sizes)
    left = np.repeat(np.cumsum(sizes), sizes) - np.arange(n)  # bytes up to the part's end
    # Bucket of each position; -1 where the string is alone or leaves its part.
    bucket, known = np.full(n, -1), FIRST
    at, keys = np.flatnonzero(left >= FIRST), None
    keys = code[at]
    while True:
        _, number, times = np.unique(keys, return_inverse=True, return_counts=True)
        kept = times[number] > 1
        bucket[:] = -1
        at = at[kept]
        bucket[at] = number[kept]
        if known == LENGTH:
            return part[at], at - (np.cumsum(sizes) - sizes)[part[at]], bucket[at]
        step = min(known, LENGTH - known)
        at = at[left[at] >= known + step]
        at = at[bucket[at + step] >= 0]
        keys = bucket[at] * (len(times) + 1) + bucket[at + step]
        known += step


def _repeated(rows: pd.DataFrame) -> pd.DataFrame:
    """Runs of starts, ``(doc_id, first, last)``, of strings that start earlier too."""
    rows = rows.sort_values(["doc_id", "start"], ignore_index=True)
    doc, start = rows["doc_id"].to_numpy(), rows["start"].to_numpy()
    same, _ = pd.factorize(rows["around"])
    copy = pd.Series(same).duplicated().to_numpy()
    # Equal surroundings repeat as a whole; only different ones of an anchor are refined.
    alone = rows["anchor"][~copy].duplicated(keep=False)
    refined = alone.index[alone].to_numpy()
    docs, firsts, lasts = [doc[copy]], [start[copy]], [(start + rows["around"].str.len() - LENGTH).to_numpy()[copy]]
    if len(refined):
        part, at, number = classes(rows["around"].iloc[refined].tolist())
        order = np.lexsort((at, part, number))  # parts are in order of document and start
        later = np.zeros(len(order), bool)
        later[order[1:]] = number[order[1:]] == number[order[:-1]]
        part, at = part[later], at[later]
        run = np.flatnonzero((np.diff(part, prepend=-1) != 0) | (np.diff(at, prepend=-9) != 1))
        end = np.append(run[1:], len(part)) - 1 if len(run) else run
        docs.append(doc[refined][part[run]])
        firsts.append(start[refined][part[run]] + at[run])
        lasts.append(start[refined][part[run]] + at[end])
    return pd.DataFrame({"doc_id": np.concatenate(docs), "first": np.concatenate(firsts), "last": np.concatenate(lasts)})


def remove_repeats(documents: DataFrame) -> DataFrame:
    """What is left of every text: ``doc_id, n_bytes, n_removed, n_spans, kept``.

    documents: ``doc_id`` (long, unique), ``text``; further columns are ignored,
    and so are rows without an id. Each byte of the UTF-8 text is removed that lies in a string of
    100 bytes which also starts in a document with a smaller id, or earlier in
    the same one. ``kept`` has the remaining bytes (binary, as a character may
    be cut), ``n_spans`` the number of gaps. Null and empty texts have 0 bytes.
    """
    ship_by_value()
    # The filter makes all joins below read the texts alike, so that they are shuffled once.
    texts = (documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
             .filter(F.col("doc_id").isNotNull()))
    # Later copies of a whole text are removed as such and need no comparison.
    first = texts.groupBy(F.md5("text").alias("same")).agg(F.min("doc_id").alias("first_id"))
    # Their ids are written as a table, so that Spark knows its size and sends it to the texts while it is small.
    copied = new_run_dir(documents.sparkSession, "copied_texts")
    (texts.select("doc_id", F.md5("text").alias("same")).join(first, "same")
     .filter("doc_id > first_id").select("doc_id", F.lit(True).alias("copy")).write.parquet(copied))
    copies = documents.sparkSession.read.parquet(copied)

    def find(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        powers = Powers()
        for frame in frames:
            ids, rows = frame["doc_id"].to_numpy(), frame["text"].tolist()
            for a, b in batches(rows):
                text, anchor, start, n = anchors([t.encode() for t in rows[a:b]], powers)
                yield pd.DataFrame({"anchor": anchor, "doc_id": ids[a:b][text], "run": start * 128 + n})

    # Runs are found where the texts are read; those of copies go before anything is shuffled.
    runs = (texts.mapInPandas(find, "anchor long, doc_id long, run long").join(copies, "doc_id", "left_anti")
            .select("anchor", "doc_id", "run").repartition("anchor").sortWithinPartitions("anchor"))

    def several(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Rows whose anchor the row before or after them has too."""
        held = None
        for frame in frames:
            frame = frame if held is None else pd.concat([held, frame], ignore_index=True)
            anchor = frame["anchor"].to_numpy()
            equal = anchor[1:] == anchor[:-1]
            many = np.append(equal, False) | np.insert(equal, 0, False)
            if held is not None and held_many:
                many[0] = True
            yield frame[:-1][many[:-1]]
            held, held_many = frame[-1:], bool(many[-1])
        if held is not None and held_many:
            yield held

    shared = runs.mapInPandas(several, runs.schema).checkpoint()
    buckets = shared.count() // TOGETHER + 1

    def surround(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            out = []
            for doc, text, found in zip(frame["doc_id"], frame["text"], frame["found"]):
                data = text.encode()
                for r in found:
                    start, n = divmod(r["run"], 128)
                    out.append((r["anchor"], doc, start, data[start:start + n + LENGTH - 1]))
            yield pd.DataFrame(out, columns=["anchor", "doc_id", "start", "around"])

    found = shared.groupBy("doc_id").agg(F.collect_list(F.struct("anchor", "run")).alias("found"))
    around = (texts.join(found, "doc_id").mapInPandas(surround, "anchor long, doc_id long, start long, around binary"))
    removed = (around.groupBy(F.pmod("anchor", F.lit(buckets)).alias("bucket"))
               .applyInPandas(_repeated, "doc_id long, first long, last long")
               .groupBy("doc_id").agg(F.collect_list(F.struct("first", "last")).alias("runs")))

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            out = []
            for doc, text, copy, runs in zip(frame["doc_id"], frame["text"], frame["copy"], frame["runs"]):
                data = text.encode()
                if copy is True and len(data) >= LENGTH:
                    runs = [{"first": 0, "last": len(data) - LENGTH}]
                kept, end, spans = [], 0, 0
                for first, last in sorted((r["first"], r["last"]) for r in (runs if runs is not None else ())):
                    if first > end or not spans:
                        spans += 1
                        kept.append(data[end:first])
                    end = max(end, last + LENGTH)
                kept = b"".join([*kept, data[end:]])
                out.append((doc, len(data), len(data) - len(kept), spans, kept))
            yield pd.DataFrame(out, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return (texts.join(removed, "doc_id", "left").join(copies, "doc_id", "left")
            .select("doc_id", "text", "copy", "runs")
            .mapInPandas(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"))
