"""Byte-level BPE encoding and decoding by distinct words.

Documents are cut into pre-tokens, here called words. A chunk of documents sends
each of its distinct words once, with the positions where it stands, to the task
that encodes words of that hash, once for each group of input partitions; the ids
come back to the chunk and are put at their positions. Decoding looks every id up in the table of token bytes.
"""

from __future__ import annotations

import base64
import json
import zlib
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermoflow.workers import ship_by_value

#: Characters of text in a chunk; a longer document is a chunk of its own.
CHUNK = 16_000_000
#: Parts that the words of a chunk are dealt to by their hash.
PARTS = 64
#: Input partitions (a power of two) whose words of a part meet in one task: more
#: would let a very frequent word fill a single task.
TOGETHER = 1 << 6
#: Encoded words that a task remembers before it starts afresh.
REMEMBERED = 1_000_000
#: Documents that a task hands on at a time.
SENT = 512

_WORDS = "chunk long, part int, words binary, n binary, at binary"
_IDS = "chunk long, part int, words binary, n binary, at binary, size binary, ids binary"


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ids of a rank file: a base64 token and its id per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def _packed(numbers: np.ndarray) -> bytes:
    """Numbers below 2**32, compressed with their high bytes apart."""
    planes = np.ascontiguousarray(numbers.astype("<u4").view("u1").reshape(-1, 4).T)
    return zstandard.compress(planes.tobytes())


def _unpacked(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), "u1").reshape(4, -1)
    return np.ascontiguousarray(planes.T).view("<u4").ravel().astype(np.int64)


def _ranges(sizes: np.ndarray) -> np.ndarray:
    """0..n-1 for each n of ``sizes``, one after the other."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - sizes, sizes)


def _steps(codes: np.ndarray, at: np.ndarray, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Times each word occurs, and its positions ``at`` as steps from the one before.

    Words are numbered by their first position, so that the steps between first
    positions are small too.
    """
    times = np.bincount(codes, minlength=n_words)
    at = at[np.argsort(codes, kind="stable")]
    starts = np.cumsum(times) - times
    steps = np.diff(at, prepend=0)
    steps[starts] = np.diff(at[starts], prepend=0)
    return times, steps


def _joined_positions(times: np.ndarray, steps: np.ndarray) -> np.ndarray:
    starts = np.cumsum(times) - times
    first = np.cumsum(steps[starts])
    within = steps.copy()
    within[starts] = 0
    within = np.cumsum(within)
    return within - np.repeat(within[starts] - first, times)


def _chunk_rows(chunk: int, docs: list, texts: list[str], find) -> pa.RecordBatch:
    """A row for each part of the chunk's words, and one (part -1) with its documents."""
    number: defaultdict[str, int] = defaultdict()
    number.default_factory = number.__len__
    each = [np.fromiter(map(number.__getitem__, find(text)), np.int32) for text in texts]
    codes, ends = np.concatenate(each), np.cumsum([len(e) for e in each])
    rows = [(chunk, -1, zstandard.compress(json.dumps(docs).encode()), _packed(ends), b"")]
    coded = [word.encode() for word in number]
    part = np.fromiter((zlib.crc32(word) % PARTS for word in coded), np.int64, len(coded))
    part_at = part[codes]
    for p in np.unique(part):
        mine, at = np.flatnonzero(part == p), np.flatnonzero(part_at == p)
        times, steps = _steps(np.searchsorted(mine, codes[at]), at, len(mine))
        rows.append((chunk, int(p), zstandard.compress(b"\xff".join([coded[i] for i in mine])), _packed(times), _packed(steps)))
    types = (pa.int64(), pa.int32(), pa.binary(), pa.binary(), pa.binary())
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)],
                                      ["chunk", "part", "words", "n", "at"])


def _cut(pattern: str):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import regex

        find, chunk = regex.compile(pattern).findall, TaskContext.get().partitionId() << 32
        docs, texts, size = [], [], 0
        for batch in batches:
            for doc, text in zip(batch.column(0), batch.column(1)):
                text = text.as_py()
                if texts and size + len(text) > CHUNK:
                    yield _chunk_rows(chunk, docs, texts, find)
                    docs, texts, size, chunk = [], [], 0, chunk + 1
                docs.append(doc.as_py())
                texts.append(text)
                size += len(text)
        if texts:
            yield _chunk_rows(chunk, docs, texts, find)

    return cut


def _encode_words(load: Callable[[], Callable[[str], list[int]]]):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_word = load()
        known: dict[bytes, list[int]] = {}
        for batch in batches:
            sizes, found = [], []
            parts, texts = batch.column(1).to_pylist(), batch.column(2).to_pylist()
            for part, words in zip(parts, texts):
                ids: list[int] = []
                size = []
                for word in zstandard.decompress(words).split(b"\xff") if part >= 0 else ():
                    if (code := known.get(word)) is None:
                        if len(known) >= REMEMBERED:
                            known.clear()
                        code = known[word] = encode_word(word.decode())
                    size.append(len(code))
                    ids += code
                sizes.append(_packed(np.array(size, np.int64)))
                found.append(_packed(np.array(ids, np.int64)))
            # Only the row of the chunk's documents still needs its text.
            texts = pa.array([w if p < 0 else b"" for p, w in zip(parts, texts)], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], texts, *batch.columns[3:], pa.array(sizes, pa.binary()),
                 pa.array(found, pa.binary())], ["chunk", "part", "words", "n", "at", "size", "ids"])

    return encode


def _reassemble(rows: pa.Table) -> pa.Table:
    """The documents of one chunk with their ids in order."""
    rows = rows.to_pylist()
    head = next(r for r in rows if r["part"] < 0)
    ends, docs = _unpacked(head["n"]), json.loads(zstandard.decompress(head["words"]))

    def placed() -> Iterator[tuple[dict, np.ndarray, np.ndarray]]:
        """Each part with the positions of its words, and the word at each. Read twice
        rather than held, since all parts together are many times the ids."""
        for r in rows:
            if r["part"] >= 0:
                times = _unpacked(r["n"])
                yield r, _joined_positions(times, _unpacked(r["at"])), np.repeat(np.arange(len(times)), times)

    stops = np.zeros(ends[-1], np.int64)
    for r, at, word in placed():
        stops[at] = _unpacked(r["size"])[word]
    np.cumsum(stops, out=stops)
    ids = np.zeros(stops[-1] if len(stops) else 0, "<i4")
    for r, at, word in placed():
        sizes = _unpacked(r["size"])
        n, first = sizes[word], (np.cumsum(sizes) - sizes)[word]
        inner = _ranges(n)
        ids[np.repeat(stops[at] - n, n) + inner] = _unpacked(r["ids"])[np.repeat(first, n) + inner]
    offsets = np.zeros(len(ends) + 1, np.int32)
    offsets[1:][ends > 0] = stops[ends[ends > 0] - 1]
    stored = pa.Array.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(4 * offsets), pa.py_buffer(ids)])
    found = pa.table({"doc_id": pa.array(docs, pa.int64()),
                      "ids": pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids)), "stored": stored})
    return pa.Table.from_batches(found.to_batches(max_chunksize=SENT), found.schema)


def encode_by_word(documents: DataFrame, pattern: str, load: Callable[[], Callable[[str], list[int]]]) -> DataFrame:
    """``(doc_id, ids, stored)`` of ``documents`` (``doc_id, text``, not null), encoded word by word.

    The matches of ``pattern`` are the words; together they are the whole text.
    ``load`` is called once in each task and returns what turns a word into ids.
    """
    ship_by_value()
    group = F.floor(F.shiftright("chunk", 32) / TOGETHER)
    return (documents.mapInArrow(_cut(pattern), _WORDS)
            .repartition("part", group)
            .mapInArrow(_encode_words(load), _IDS)
            .groupBy("chunk").applyInArrow(_reassemble, "doc_id long, ids array<int>, stored binary"))


def encode(documents: DataFrame, ranks: dict[bytes, int], pattern: str) -> DataFrame:
    """Token ids of every whole text: ``(doc_id, ids, stored)``, one row per document.

    ``stored`` has the ids as training files hold them, in 32 bits each with the
    lowest byte first.

    documents: ``doc_id`` (long, not null), ``text``; further columns are
    ignored. ``ranks`` maps the bytes of tokens to ids, ``pattern`` says what is
    encoded separately. There are no special tokens: their strings are text.
    A null or empty text has no ids. Repeated rows are each encoded.
    """
    def load() -> Callable[[str], list[int]]:
        import tiktoken

        return tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}).encode_ordinary

    return encode_by_word(documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")), pattern, load)


def decode(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Adds ``data`` to rows with ``ids``: the bytes that the ids stand for.

    ``data`` is binary since ids need not end at a character's end. Null ids
    give null, no ids give no bytes; an unknown id is an error.
    """
    ship_by_value()
    names = encoded.columns

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.full(max(ranks.values(), default=-1) + 1, None, dtype=object)
        table[list(ranks.values())] = list(ranks)
        for batch in (whole.slice(at, SENT) for whole in batches for at in range(0, whole.num_rows, SENT)):
            column = batch.column(names.index("ids"))
            tokens = table[column.flatten().to_numpy(zero_copy_only=False)].tolist()
            ends = np.cumsum(pc.fill_null(pc.list_value_length(column), 0).to_numpy()).tolist()
            data = [b"".join(tokens[a:b]) if known else None
                    for a, b, known in zip([0, *ends], ends, column.is_valid().to_pylist())]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(data, pa.binary())], [*names, "data"])

    return encoded.mapInArrow(look_up, encoded.withColumn("data", F.lit(b"")).schema)
