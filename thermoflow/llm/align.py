"""Which tokens of two tokenizers cover the same bytes of a text.

Both token sequences are read as sorted byte offsets at which tokens end. Where
both tokenizers cut alike, the two sequences agree at a constant shift of their
indexes, so stretches of doubling length are compared at once and jumped. Where
they don't, the side that is behind moves on until both end together again, which
fixes the new shift.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermoflow.llm.pieces import MARKER
from thermoflow.session import new_run_dir
from thermoflow.workers import ship_by_value

#: Words whose ids a task remembers before it starts afresh.
REMEMBERED = 300_000
#: Documents that a task works on and hands on at a time.
SENT = 128
#: Common values that are compared one by one before a stretch is compared in steps.
SINGLE = 16
#: A place where neither tokenizer has a token that goes on: a single space between other characters.
_BETWEEN = re.compile(r" (?<=\S )(?=\S)")

_ALIGNED = "doc_id long, n_a long, n_b long, groups string, n_links long, links binary"


def common_stretches(a: list[int], b: list[int]) -> Iterator[tuple[int, int, int]]:
    """``(i, j, n)`` for all stretches where ``a[i:i + n] == b[j:j + n]``, in order.

    ``a`` and ``b`` rise; each common value is in exactly one stretch.
    """
    i = j = 0
    size_a, size_b = len(a), len(b)
    while i < size_a and j < size_b:
        if a[i] < b[j]:
            i += 1
        elif a[i] > b[j]:
            j += 1
        else:
            n, most = 1, min(SINGLE, size_a - i, size_b - j)
            while n < most and a[i + n] == b[j + n]:
                n += 1
            step = n if n == SINGLE else 0
            growing = True
            while step:
                ahead = a[i + n:i + n + step]
                if ahead and ahead == b[j + n:j + n + step]:
                    n += len(ahead)
                    step = step * 2 if growing else step // 2
                else:  # the stretch ends within this step
                    growing, step = False, step // 2
            yield i, j, n
            i, j = i + n, j + n


def common_ends(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The indexes in ``a`` and in ``b`` of the values that are in both."""
    found = np.array(list(common_stretches(a.tolist(), b.tolist())), np.int64).reshape(-1, 3)
    first_a, first_b, n = found.T
    within = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
    return np.repeat(first_a, n) + within, np.repeat(first_b, n) + within


class Vocabulary:
    """Bytes, lengths and printed ids of one tokenizer's tokens."""

    def __init__(self, tokens: list[bytes], last: str) -> None:
        self.tokens = np.empty(len(tokens), object)
        self.tokens[:] = tokens
        self.sizes = np.array([len(t) for t in tokens], np.int64)
        #: Ids as text: with a comma behind, then with the sign that ends a group's side.
        self.printed = np.array([f"{i}{sign}" for sign in (",", last) for i in range(len(tokens))], object)

    def data(self, ids: np.ndarray) -> bytes:
        return b"".join(self.tokens[ids].tolist())

    def ends(self, ids: np.ndarray) -> np.ndarray:
        return np.cumsum(self.sizes[ids])


def printed_groups(a: np.ndarray, b: np.ndarray, end_a: np.ndarray, end_b: np.ndarray,
                   first: Vocabulary, second: Vocabulary) -> str:
    """``a1,a2|b1;a3|b2,b3``: the ids between common ends, those of the first tokenizer in front."""
    sides = []
    for ids, ends, other, words, own in ((a, end_a, end_b, first, False), (b, end_b, end_a, second, True)):
        last = np.zeros(len(ids), np.int64)
        last[ends] = 1
        group = np.cumsum(last) - last
        before = np.concatenate([[0], other + 1])  # tokens of the other side in front of each group
        sides.append((np.arange(len(ids)) + before[group + own], words.printed[ids + last * len(words.tokens)]))
    signs = np.empty(len(a) + len(b), object)
    for at, text in sides:
        signs[at] = text
    return "".join(signs.tolist())[:-1]


def load_tokenizers(byte_file: str, piece_file: bytes):
    """For each tokenizer, the function that encodes a space and a text, and the vocabulary."""
    import sentencepiece
    import tokenizers
    from tokenizers.pre_tokenizers import ByteLevel

    byte_level = tokenizers.Tokenizer.from_str(byte_file)
    byte_level.encode_special_tokens = True  # their strings in a text are text
    pieces = sentencepiece.SentencePieceProcessor(model_proto=piece_file)
    # The byte-level alphabet: printable characters stand for themselves, the others for 256 and on.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + n): b for n, b in enumerate(others)}
    assert set(byte_of) == set(ByteLevel.alphabet())
    coded = [byte_level.id_to_token(i) or "" for i in range(byte_level.get_vocab_size())]
    first = Vocabulary([bytes(map(byte_of.__getitem__, t)) for t in coded], "|")
    second = Vocabulary([bytes([int(p[3:5], 16)]) if pieces.is_byte(i) else p.replace(MARKER, " ").encode()
                         for i, p in enumerate(map(pieces.id_to_piece, range(len(pieces))))], ";")

    def encode_first(text: str) -> list[int]:
        return byte_level.encode_batch_fast([" " + text], add_special_tokens=False)[0].ids

    return (encode_first, first), (pieces.encode, second)


class WordIds:
    """Ids of whole texts by several tokenizers, which encode each word once while it is remembered."""

    def __init__(self, *tokenizers: tuple[Callable[[str], list[int]], Vocabulary]) -> None:
        self.tokenizers = tokenizers
        self.known: dict[str, tuple[bytes, ...]] = {}

    def __call__(self, text: str) -> list[np.ndarray]:
        words = _BETWEEN.split(text)
        found = list(map(self.known.get, words))
        if None in found:
            self._learn(words, {word for word, ids in zip(words, found) if ids is None})
            found = map(self.known.__getitem__, words)
        return [np.frombuffer(b"".join(ids), np.int32).astype(np.int64) for ids in zip(*found)]

    def _learn(self, words: list[str], new: set[str]) -> None:
        if len(self.known) + len(new) > REMEMBERED:
            new = set(words)
            self.known.clear()
        # A text's first and last word may have more white space, which would join that of a neighbour.
        edges = {word for word in (words[0], words[-1]) if word in new and word != word.strip()}
        for some in (list(new - edges), *([word] for word in edges)):
            if some:
                stops, each = np.cumsum([len(word.encode()) + 1 for word in some]), []
                for encode, vocabulary in self.tokenizers:
                    ids = np.array(encode(" ".join(some)), np.int32)
                    ends = (4 * np.searchsorted(vocabulary.ends(ids), stops) + 4).tolist()
                    data = ids.tobytes()
                    each.append([data[a:b] for a, b in zip([0, *ends], ends)])
                self.known.update(zip(some, zip(*each)))


def align(documents: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """Aligns the tokens of a byte-level BPE file (A) and a SentencePiece model (B).

    documents: ``doc_id``, ``text``; further columns are ignored. Both encode a space
    and the whole text, without special tokens. Returns per row ``doc_id, n_a, n_b``,
    ``groups`` (ids of A and B between the offsets where both end, as
    ``a1,a2|b1;a3|b2,b3``) and ``n_links`` and ``links``: the two tokens that end
    together in each group, as A's id times 2**32 plus B's, packed in 64 bits each with
    the lowest byte first.

    A text that is null or empty, or that the tokens don't spell byte for byte (one
    that holds the model's space marker), has no tokens: zeros, no groups, no links.
    Repeated rows are each aligned. An empty table gives no rows.
    """
    ship_by_value()
    with open(byte_file, encoding="utf-8") as file:
        byte_level = file.read()
    with open(piece_file, "rb") as file:
        piece_model = file.read()

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark gives this task one core
        both = load_tokenizers(byte_level, piece_model)
        ids_of, (first, second) = WordIds(*both), (vocabulary for _, vocabulary in both)

        def one(text: str | None) -> tuple[int, int, str, np.ndarray]:
            nothing = 0, 0, "", np.zeros(0, np.int64)
            if not text or MARKER in text:
                return nothing
            a, b = ids_of(text)
            spelled = b" " + text.encode()
            if first.data(a) != spelled or second.data(b) != spelled:
                return nothing
            end_a, end_b = common_ends(first.ends(a), second.ends(b))
            return len(a), len(b), printed_groups(a, b, end_a, end_b, first, second), (a[end_a] << 32) + b[end_b]

        for batch in (whole.slice(at, SENT) for whole in batches for at in range(0, whole.num_rows, SENT)):
            n_a, n_b, groups, links = zip(*(one(text.as_py()) for text in batch.column(1)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n_a, pa.int64()), pa.array(n_b, pa.int64()), pa.array(groups, pa.string()),
                 pa.array(map(len, links), pa.int64()), pa.array([found.astype("<i8").tobytes() for found in links], pa.binary())],
                ["doc_id", "n_a", "n_b", "groups", "n_links", "links"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(aligned, _ALIGNED)


def unpacked(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For some rows at a time, their links one after the other and the number of each row's.

    The links of a whole batch would take many times its memory once they are looked up.
    """
    for rows in (column.slice(at, SENT) for at in range(0, len(column), SENT)):
        packed = rows.to_pylist()
        yield np.frombuffer(b"".join(packed), "<i8"), np.array([len(row) // 8 for row in packed], np.int64)


def count_links(aligned: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """All distinct links in order, and how often each occurs in all rows.

    However large the corpus, they fit on one machine: of two tokens that end together,
    one ends with the other. So there are at most as many links as the tokens of
    both vocabularies have endings, which is their number of bytes.
    """
    ship_by_value()

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        links = times = np.zeros(0, np.int64)
        for found, _ in (some for batch in batches for some in unpacked(batch.column(0))):
            seen, n = np.unique(found, return_counts=True)
            links, at = np.unique(np.concatenate([links, seen]), return_inverse=True)
            times = np.bincount(at, np.concatenate([times, n]), len(links)).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(links), pa.array(times)], ["link", "n"])

    counted = (aligned.select("links").mapInArrow(tally, "link long, n long")
               .groupBy("link").agg(F.sum("n").alias("n")).toArrow().sort_by("link"))
    return counted["link"].to_numpy(), counted["n"].to_numpy()


def weigh_links(aligned: DataFrame, links: np.ndarray, times: np.ndarray) -> DataFrame:
    """Adds to aligned rows ``n_best``, how many of their links are the most frequent one of
    their B token (or as frequent), and ``count_sum``, the sum of their links' counts."""
    ship_by_value()
    token = links & 0xFFFFFFFF
    highest = np.zeros(token.max(initial=0) + 1, np.int64)
    np.maximum.at(highest, token, times)
    shared = aligned.sparkSession.sparkContext.broadcast((links, times, times == highest[token]))

    # Only the links go to Python: the printed groups are longer than they are.
    @F.arrow_udf("n_best long, count_sum long")
    def weigh(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known, n, best = shared.value
        for column in columns:
            sums: list[list[np.ndarray]] = [[], []]
            for found, sizes in unpacked(column):
                at, ends = np.searchsorted(known, found), np.cumsum(sizes)
                for parts, values in zip(sums, (best, n)):
                    total = np.concatenate([[0], np.cumsum(values[at], dtype=np.int64)])
                    parts.append(total[ends] - total[ends - sizes])
            yield pa.StructArray.from_arrays([pa.array(np.concatenate([np.zeros(0, np.int64), *parts])) for parts in sums],
                                             ["n_best", "count_sum"])

    return aligned.withColumn("weighed", weigh("links")).select(*aligned.columns, "weighed.*")


def align_and_weigh(documents: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """The rows of ``align`` with ``n_best`` and ``count_sum`` by the links of all documents."""
    spark = documents.sparkSession
    folder = new_run_dir(spark, "aligned")
    align(documents, byte_file, piece_file).write.option("compression", "zstd").parquet(folder)
    aligned = spark.read.parquet(folder)
    return weigh_links(aligned, *count_links(aligned))
