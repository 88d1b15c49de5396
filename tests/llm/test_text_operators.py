"""Text operators against brute-force versions and exact round trips."""

from __future__ import annotations

import os
import re
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from thermoflow.llm import (
    bpe,
    decontaminate,
    licenses,
    main_text,
    multi_index,
    near_copies,
    pseudonyms,
    repeats,
    reports,
    shards,
    toxicity,
)
from thermoflow.llm.components import components
from thermoflow.llm.shingles import Powers, batches, shingle_keys

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text):
    return WORDS.findall((text or "").translate(LOWER))


def copied(text, items):
    """Words hit and items found, by looking at every window."""
    w, hit, found = words(text), set(), set()
    for item, item_text in items:
        v = words(item_text)
        windows = {tuple(v[i:i + 13]) for i in range(max(1, len(v) - 12))} if v else set()
        for window in windows:
            for i in range(len(w) - len(window) + 1):
                if tuple(w[i:i + len(window)]) == window:
                    hit.update(range(i, i + len(window)))
                    found.add(str(item))
    return len(w), len(hit), sorted(found)


def test_contamination_equals_brute_force(spark, odd_documents, odd_texts):
    items = [(1, " ".join(f"WORD{i}" for i in range(20, 40))), (2, "one, two!"), (10, "the " * 15), (3, None),
             (4, ""), (10, "the " * 15), (5, "école word0 word1")]
    found = decontaminate.contamination(odd_documents, spark.createDataFrame(items, "item_id long, text string"))
    got = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in found.collect()}
    assert got == {i: copied(t, items) for i, t in odd_texts}


def test_contamination_without_items_or_documents(spark, odd_documents):
    items = spark.createDataFrame([], "item_id long, text string")
    assert decontaminate.contamination(odd_documents, items).filter("n_hit > 0 or contaminated").isEmpty()
    some = spark.createDataFrame([(1, "a b c")], "item_id long, text string")
    assert decontaminate.contamination(odd_documents.limit(0), some).isEmpty()


def test_neighbours_equal_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = {i: v.tolist() for i, v in enumerate(rng.normal(size=(300, 6)))}
    vectors |= {400 + i: vectors[5] for i in range(30)}  # ties
    odd = {900: None, 901: [0.0] * 6, 902: [float("nan")] + [1.0] * 5, 903: [None] + [1.0] * 5, 904: [float("inf")] * 6}
    rows = spark.createDataFrame([(i, v, 0) for i, v in (vectors | odd).items()],
                                 "vec_id long, embedding array<double>, cell int")
    got: dict = {}
    for r in multi_index.neighbours(rows, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    for query in (i for i in vectors if i % 20 == 0):
        score = {i: (np.array(v) * vectors[query]).sum() for i, v in vectors.items() if i != query}
        assert got.pop(query) == sorted(score, key=lambda i: (-score[i], i))[:20]
    assert not got


def test_neighbours_of_nothing(spark):
    none = spark.createDataFrame([(1, None)], "vec_id long, embedding array<double>")
    assert multi_index.neighbours(none, F.lit(True)).isEmpty()


def test_neighbours_in_many_blocks_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(multi_index, "BLOCK", 1000)
    monkeypatch.setattr(multi_index, "CENTROIDS", 4)
    x = np.random.default_rng(2).normal(size=(30_000, 32))
    # Ten tight groups, whose queries skip most cells.
    x[:2000] = np.repeat(x[:10], 200, axis=0) + 0.01 * x[:2000]
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    found = multi_index.neighbours(rows, F.col("vec_id") % 250 == 0, 10).groupBy("query_id").agg(
        F.collect_set("vec_id").alias("near")).collect()
    assert len(found) == 120
    for r in found:
        order = np.argsort(-(x @ x[r.query_id]))
        assert set(r.near) == set(order[order != r.query_id][:10].tolist())


def test_near_copies_are_grouped(spark, odd_documents):
    def text(*changed):
        return " ".join(f"w{i * i % 997}x{'y' if i in changed else ''}" for i in range(200))

    more = spark.createDataFrame(
        [(100, text()), (101, text(50)), (102, text(120, 121)), (103, text(*range(0, 200, 5)))], "doc_id long, text string")
    classes = {r.doc_id: r.class_id for r in near_copies.near_copies(
        odd_documents.select("doc_id", "text").union(more)).collect()}
    assert classes == {1: 1, 2: 2, 3: 3, 4: 1, 5: 1, 6: 6, 7: 7, 8: 7, 9: 9, 10: 10, 11: 11,
                       100: 100, 101: 100, 102: 100, 103: 103}


def test_near_copies_at_the_limit_equal_brute_force(spark):
    # With one or two changed words in each, many pairs lie near the limit.
    def text(i):
        changed = {i * 37 % 600} if i in (41, 50, 59, 68, 77) else {i * 37 % 600, (i * 53 + 300) % 600}
        return " ".join(f"w{j}" + (f"x{i}" if j in changed else "") for j in range(600))

    texts = [text(i) for i in range(120)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    idf, powers, names = near_copies.shingle_weights(rows), Powers(), list(range(120))
    for a in range(120):
        for b in range(a):
            if names[a] != names[b] and near_copies.similarity(texts[a], texts[b], idf, powers) >= 0.8:
                low, high = sorted((names[a], names[b]))
                names = [low if n == high else n for n in names]
    assert len(set(names)) < 60
    assert {r.doc_id: r.class_id for r in near_copies.near_copies(rows).collect()} == dict(enumerate(names))


def test_every_link_in_a_large_bucket_counts(spark, monkeypatch):
    # Groups of three share half of their words with all other texts, so all meet in large buckets.
    def text(i):
        own = [f"g{i // 3}x{j}" for j in range(100)]
        return " ".join([f"w{j}" for j in range(400)] + own + [f"only{i}"])

    rows = spark.createDataFrame([(i, text(i)) for i in range(90)], "doc_id long, text string")
    monkeypatch.setattr(near_copies, "TURNS", 0)
    monkeypatch.setattr(near_copies, "BLOCK", 16)
    assert {tuple(r) for r in near_copies.near_copies(rows).collect()} == {(i, i // 3 * 3, 2) for i in range(90)}


def test_components_read_their_links_once(spark):
    """Links are costly to find, so they aren't found again for their other direction."""
    read = spark.sparkContext.accumulator(0)

    def counted(frames):
        for frame in frames:
            read.add(len(frame))
            yield frame

    links = spark.createDataFrame([(2, 1), (3, 2), (5, 4)], "a long, b long").mapInPandas(counted, "a long, b long")
    assert {tuple(r) for r in components(links).collect()} == {(1, 1), (2, 1), (3, 1), (4, 4), (5, 4)}
    assert read.value == 3


def test_hashing_shingles_takes_little_memory():
    texts, powers = ["some words made up for the test " * 200] * 600, Powers()
    tracemalloc.start()
    for a, b in batches(texts):
        shingle_keys(texts[a:b], powers)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert most < 40_000_000


def test_links_count_all_near_copies(spark):
    texts = [" ".join(f"w{j}" + (f"x{i}" if j == i * 40 else "") for j in range(900)) for i in range(20)]
    found = near_copies.near_copies(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {tuple(r) for r in found.collect()} == {(i, 0, 19) for i in range(20)}


def test_pseudonyms_keep_format_and_link(spark):
    # All values are made up for the test.
    texts = ["ann.9@x.org and 4111 1111 1111 1111.", "4111111111111111, ann.9@x.org", "4111111111111112 999.1.1.1 v1.2",
             "+1 (017) 555-7713 born 1984-02-29, 29/02/1984, 31/02/1984", "10.0.0.255", None, "", "nothing"]
    rows = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)], "doc_id long, text string, n_replaced int")
    got = [r for r in pseudonyms.pseudonymise(rows, "secret").orderBy("doc_id").collect()]
    assert [r.n_replaced for r in got] == [2, 2, 0, 3, 1, 0, 0, 0]
    assert got[2].text == texts[2] and got[5].text is None and got[6].text == ""
    mail, card = got[0].text.split(" and ")
    assert re.fullmatch(r"[a-z]{3}\.\d@x\.org", mail) and re.fullmatch(r"(\d{4} ){3}\d{4}\.", card)
    assert got[1].text == f"{card.replace(' ', '')[:-1]}, {mail}"
    digits = [int(c) for c in card if c.isdigit()][::-1]
    assert sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0
    assert re.fullmatch(r"\+1 \(\d{3}\) \d{3}-\d{4} born (\d{4})-(\d\d)-(\d\d), \3/\2/\1, 31/02/1984", got[3].text)


def test_permutation_is_one_to_one(spark):
    pairs = spark.range(100).select(pseudonyms.permute(
        F.array((F.col("id") / 10).cast("int"), (F.col("id") % 10).cast("int")), F.array(F.lit(10), F.lit(10)), "k").alias("v"))
    assert pairs.distinct().count() == 100


def test_repeats_equal_brute_force(odd_documents, odd_texts):
    seen, expected = set(), {}
    for i, text in odd_texts:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for s in range(len(data) - 99):
            if data[s:s + 100] in seen:
                gone[s:s + 100] = b"\1" * 100
            seen.add(data[s:s + 100])
        spans = sum(1 for j, g in enumerate(gone) if g and not (j and gone[j - 1]))
        expected[i] = (len(data), sum(gone), spans, bytes(b for b, g in zip(data, gone) if not g))
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in repeats.remove_repeats(odd_documents).collect()}
    assert got == expected


def test_shards_are_even_and_without_gaps(spark, odd_dir):
    documents = reports.table(spark, odd_dir, "documents")
    rows = shards.assign_shards(documents, 8).toPandas()
    assert sorted(rows["doc_id"]) == sorted(r.doc_id for r in documents.select("doc_id").collect())
    size = rows.groupby("shard")["size"].sum()
    assert len(size) == 8 and size.max() < 1.02 * size.min()
    for _, shard in rows.groupby("shard"):
        assert sorted(shard["slot"]) == list(range(len(shard)))
    assert shards.assign_shards(documents.limit(0)).isEmpty()


def test_bpe_equals_the_tokenizer_and_decodes(spark, odd_documents, odd_texts):
    import tiktoken

    ranks = reports.ranks()
    whole = tiktoken.Encoding("whole", pat_str=reports.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = bpe.decode(bpe.encode(odd_documents, ranks, reports.SPLIT_PATTERN), ranks).collect()
    assert {r.doc_id: (r.ids, r.data.decode()) for r in rows} == {
        i: (whole.encode_ordinary(t or ""), t or "") for i, t in odd_texts}


@pytest.mark.parametrize("page, text", [
    (None, ""), ("", ""), ("<nav>menu</nav>", ""), ("a &lt; b", "a < b"),
    ("<body><header>H</header><div class='cookie-notice'>We use cookies.</div><div id=main><h1>Ti&eacute;</h1>"
     "<p>One <b>tw</b>o,\n three.<p>Four five.<br>x<div class=comments><p>nice!</p></div><form>q</form>"
     "<script>var t='</p>'</script></div><aside>s</aside><footer>f</footer>", "Tié One two, three. Four five. x"),
    ("<div class=ad>Buy.</div><article><h1>T</h1><p>Text.</article><div>Other words</div>", "T Text."),
])
def test_main_text(page, text):
    assert main_text.main_text(page) == text


@pytest.mark.parametrize("body", ["has-sidebar", "no-sidebar", "comments-open"])
def test_main_text_in_several_containers(body):
    # A made-up page without an article tag.
    prose = "The river rose in the night, and by noon the lower road was closed. " * 4
    menu = "".join(f"<li><a>{w}</a></li>" for w in ("Home", "News", "Sport", "Travel", "Contact"))
    page = (f"<body class='{body}'><div><ul>{menu}</ul></div><div class='layout no-sidebar'>"
            f"<div><h1>High water</h1></div><div><p>A short lead, for hurried readers.</p></div>"
            f"<div>{f'<p>{prose}</p>' * 6}</div><div><p>By Friday, the road was open again.</p></div></div>"
            f"<div class='sidebar'><p>Read this too, it is good.</p></div></body>")
    assert main_text.main_text(page) == " ".join([
        "High water", "A short lead, for hurried readers.", *[prose.strip()] * 6, "By Friday, the road was open again."])


def test_license_notices(odd_documents):
    notice = "Licensed under the Apache License, Version 2.0."
    found = licenses.find_notices(f"x {notice} {notice}\nReleased under the MIT license")
    assert [(f["license"], f["first_word"]) for f in found] == [("Apache-2.0", 1), ("Apache-2.0", 9), ("MIT", 17)]
    assert licenses.find_notices(None) == [] == licenses.find_notices("the license of this version is under review")
    assert licenses.scan_licenses(odd_documents).filter("size(notices) > 0").isEmpty()


@pytest.mark.parametrize("text, names", [
    ("All rights reserved.", ["LicenseRef-All-Rights-Reserved"]),
    ("Released under the BSD License", ["LicenseRef-BSD"]),
    ("Licensed under CC BY 4.0", ["CC-BY-4.0"]),
    ("Licensed under CC BY-NC 4.0", ["CC-BY-NC-4.0"]),
    ("Licensed under CC BY-SA 4.0", ["CC-BY-SA-4.0"]),
    ("This work is licensed under the GNU General Public License, version 2", ["GPL-2.0"]),
    ("under the terms of the GNU Lesser General Public License, version 2.1", ["LGPL-2.1"]),
    ("Licensed under the GNU Affero General Public License v3", ["AGPL-3.0"]),
])
def test_license_names_are_told_apart(text, names):
    assert [f["license"] for f in licenses.find_notices(f"Some words. {text}. More words.")] == names


def test_whole_license_texts():
    for name, words, _ in licenses.TEMPLATES[-11:]:
        found = licenses.find_notices("before " + " ".join(words) + " after")
        assert (name, 1.0, 1, len(words)) in [tuple(f.values()) for f in found]


def test_patience_alignment_is_in_order():
    a, b = "a b c x d e f".split(), "q a b x c d d f".split()
    pairs = licenses.patience(a, b)
    # d stands twice in b, so it is no anchor.
    assert pairs == [(0, 1), (1, 2), (3, 3), (6, 7)]


def test_toxicity_on_held_out_rows(spark, sf001, odd_documents):
    big = os.path.join(os.path.dirname(sf001), "sf0.1")
    scored = reports.toxicity_scores(spark, big).filter("held_out").join(reports.table(spark, big, "labels"), "doc_id")
    right = {(r.toxic, r.predicted): r["count"] for r in scored.groupBy("toxic", "predicted").count().collect()}
    assert right[1, 1] / (right[1, 1] + right.get((1, 0), 0)) > 0.8
    assert right[1, 1] / (right[1, 1] + right.get((0, 1), 0)) > 0.8
    none = toxicity.learn(odd_documents, spark.createDataFrame([], "doc_id long, toxic int"))
    assert toxicity.score(odd_documents, none).filter("score > 0.5 or score is null").isEmpty()


def test_grammar_weighs_context():
    table = toxicity.compose(toxicity.TARGET, toxicity.NEGATION, toxicity.REPORT, toxicity.THREAT)
    symbols = {w: s for s, listed in toxicity.GRAMMAR.items() for w in listed.split()}
    model = toxicity.Model({"idiot ": 4.0}, -2.0)
    plain, aimed, denied, threat, harmless = (toxicity.evidence(t, model, table, symbols) for t in (
        "an idiot", "you idiot", "never an idiot", "I will kill you", "kill the process"))
    assert aimed > plain > denied > 0 and threat > harmless == 0
