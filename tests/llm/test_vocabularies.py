"""Resampling, SentencePiece coding and token alignment against plain versions."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from thermoflow.llm import align, pieces, reports, resample

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def folder():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="module")
def texts(odd_texts):
    """The odd texts and random ones of signs that tokenizers treat specially, made up for the tests."""
    signs = [" ", "a", "th", "The", "▁", "\n", "é", "日", ".", " t", "\x00", "😀", "</s>", "<|endoftext|>", "'s", "12"]
    rng = random.Random(3)
    return odd_texts + [(100 + i, "".join(rng.choices(signs, k=rng.randint(0, 40)))) for i in range(300)]


def plain_buckets(text):
    words = WORD.findall((text or "").translate(LOWER))
    runs = words + [" ".join(pair) for pair in zip(words, words[1:])]
    return len(words), [zlib.crc32(run.encode()) % 10_000 for run in runs]


def plain_draw(texts, target):
    held = {i: plain_buckets(t) for i, t in texts}
    s, t = (Counter(b for _, found in rows for b in found) for rows in (held.values(), map(plain_buckets, target)))
    rows = {}
    for i, (_, found) in held.items():
        gains = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10_000) / ((s[b] + 1) * (t.total() + 10_000))))
                 for b in found]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(sha(f"7:{i}")[:8], 16)
        rows[i] = len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
    able = sorted((i for i in rows if held[i][0] >= 20), key=lambda i: (-rows[i][2], i))
    rank = {i: n + 1 for n, i in enumerate(able[:25 * len(able) // 100])}
    return {i: (*row, rank.get(i)) for i, row in rows.items()}


def test_draw_equals_plain_version(spark, odd_texts, monkeypatch):
    rng = random.Random(5)
    texts = odd_texts + [(100 + i, " ".join(rng.choices(["Tea", "milk", "été", "x1", "rain"], k=15 + i % 30)))
                         for i in range(200)]
    target = ["tea and milk", None, "", "Tea tea tea"]
    monkeypatch.setattr(resample, "PIECE", 50)  # runs reach across pieces
    rows = spark.createDataFrame([(i, t, 0) for i, t in texts], "doc_id long, text string, weight int").repartition(3)
    found = resample.resample(rows, spark.createDataFrame([(t,) for t in target], "text string"))
    assert {r.doc_id: (r.n_features, r.weight, r.score, r["rank"]) for r in found.collect()} == plain_draw(texts, target)
    nothing = resample.resample(rows.limit(0), spark.createDataFrame([], "text string"))
    assert nothing.isEmpty()


def test_pieces_equal_the_library(spark, texts, folder):
    import sentencepiece

    path = os.path.join(folder, "piece_bpe_32k.model")
    library, model = sentencepiece.SentencePieceProcessor(model_file=path), pieces.read_model(path)
    rows = spark.createDataFrame([(i, t, "x") for i, t in texts], "doc_id long, text string, ids string").repartition(3)
    got = {r.doc_id: (r.ids, r.decoded) for r in pieces.decode(pieces.encode(rows, model), model).collect()}
    want = {i: library.encode(t or "", add_eos=True) for i, t in texts}
    assert got == {i: (ids, library.decode(ids)) for i, ids in want.items()}
    assert pieces.encode(rows.limit(0), model).isEmpty()


def plain_alignment(text, byte_level, library):
    """Groups and links, by looking at every pair of token ends."""
    spelled = (" " + (text or "")).encode()
    signs = {c: b for b, c in enumerate(map(byte_level.decoder_sign, range(256)))}
    a = byte_level.encode(" " + (text or ""), add_special_tokens=False).ids if text else []
    b = library.encode(text) if text else []
    of_a = [bytes(signs[c] for c in byte_level.id_to_token(i)) for i in a]
    of_b = [bytes([int(library.id_to_piece(i)[3:5], 16)]) if library.is_byte(i)
            else library.id_to_piece(i).replace("▁", " ").encode() for i in b]
    if not text or b"".join(of_a) != spelled or b"".join(of_b) != spelled:
        return [], [], [], []
    ends_a, ends_b = (np.cumsum([len(t) for t in side]).tolist() for side in (of_a, of_b))
    common = sorted(set(ends_a) & set(ends_b))
    groups, links, low = [], [], 0
    for high in common:
        inside = [[str(i) for i, end in zip(ids, ends) if low < end <= high] for ids, ends in ((a, ends_a), (b, ends_b))]
        groups.append("|".join(map(",".join, inside)))
        links.append((int(inside[0][-1]), int(inside[1][-1])))
        low = high
    return a, b, groups, links


class ByteLevel:
    """A tokenizer of the library that also tells the sign of each byte."""

    def __init__(self, path):
        import tokenizers

        self.tokenizer = tokenizers.Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True

    def __getattr__(self, name):
        return getattr(self.tokenizer, name)

    @staticmethod
    def decoder_sign(byte):
        shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
        return chr(byte) if byte in shown else chr(256 + [b for b in range(256) if b not in shown].index(byte))


def test_alignment_equals_plain_version(spark, texts, folder, monkeypatch):
    import sentencepiece

    texts = [(i, t) for i, t in texts if len(t or "") < 20_000]
    files = os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")
    byte_level, library = ByteLevel(files[0]), sentencepiece.SentencePieceProcessor(model_file=files[1])
    plain = {i: plain_alignment(t, byte_level, library) for i, t in texts}
    count = Counter(link for *_, links in plain.values() for link in links)
    highest: defaultdict = defaultdict(int)
    for (_, b), n in count.items():
        highest[b] = max(highest[b], n)
    monkeypatch.setattr(align, "REMEMBERED", 100)
    rows = spark.createDataFrame([(i, t, 0) for i, t in texts], "doc_id long, text string, links int").repartition(3)
    got = {r.doc_id: (r.n_a, r.n_b, r.groups, r.n_links, r.n_best, r.count_sum)
           for r in align.align_and_weigh(rows, *files).collect()}
    assert got == {i: (len(a), len(b), ";".join(groups), len(links), sum(count[x] == highest[x[1]] for x in links),
                       sum(count[x] for x in links)) for i, (a, b, groups, links) in plain.items()}
    assert align.align_and_weigh(rows.limit(0), *files).isEmpty()


def test_links_are_unpacked_in_parts():
    """However many rows a batch has, few of them are looked up at a time."""
    packed = pa.array([np.arange(n, dtype="<i8").tobytes() for n in range(300)], pa.binary())
    parts = list(align.unpacked(packed))
    assert max(len(sizes) for _, sizes in parts) <= align.SENT
    assert [n for _, sizes in parts for n in sizes] == list(range(300))
    assert np.concatenate([links for links, _ in parts]).tolist() == [i for n in range(300) for i in range(n)]


def test_stretches_are_all_common_values():
    rng = random.Random(1)
    for n in range(300):
        a, b = (sorted(rng.sample(range(1, 60), rng.randint(0, 50))) for _ in range(2))
        found = [a[i + k] for i, j, size in align.common_stretches(a, b) for k in range(size) if a[i + k] == b[j + k]]
        assert found == sorted(set(a) & set(b))


def test_digests(spark, sf0001, folder):
    """The digest columns stand for the ids and texts of the given documents."""
    import sentencepiece

    library = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    texts = {r.doc_id: r.text or "" for r in reports.table(spark, sf0001, "documents").collect()}
    ids = {i: library.encode(t, add_eos=True) for i, t in texts.items()}
    assert {r.doc_id: tuple(r)[1:] for r in reports.piece_round_trip(spark, sf0001).collect()} == {
        i: (len(x), sha(" ".join(map(str, x))), sha(library.decode(x))) for i, x in ids.items()}
    byte_level = ByteLevel(os.path.join(folder, "byte_bpe_50k.json"))
    plain = {i: plain_alignment(t, byte_level, library) for i, t in list(texts.items())[:20]}
    got = {r.doc_id: (r.n_groups, r.groups_sha256) for r in reports.token_alignment(spark, sf0001).collect()}
    assert len(got) == len(texts)
    for i, (*_, groups, _) in plain.items():
        assert got[i] == (len(groups), sha(";".join(groups)) if groups else "")
