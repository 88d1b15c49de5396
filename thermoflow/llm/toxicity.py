"""Score texts for toxicity with a weighted finite-state pattern grammar.

Word stems that mark insults are learned from labelled documents, with their
weights. Small transducers for targets, negation, reported speech and threats
are composed into one, which reads each clause and weighs what it matches, so
"he never called you an idiot" counts for less than "you idiot".
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from itertools import product
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermoflow.workers import ship_by_value

#: Labelled documents to learn from at most; a hash of their ids picks them.
MOST_LABELLED = 20_000
#: Stems kept at most, the most telling first.
MOST_STEMS = 10_000
#: Letters of the word beginnings that are tried as stems, beside whole words.
STEM_LETTERS = (4, 5, 6, 7)
#: Least log-likelihood ratio and least log odds of a stem that is kept.
LEAST_RATIO, LEAST_WEIGHT = 28.0, 5.0

#: Words of the grammar in English, German, French and Spanish.
GRAMMAR = {
    "target": "you your youre he she they them du dich dein ihr euch tu toi vous ton eres tus vosotros usted",
    "not": "not never no isnt arent wasnt nicht kein keine nie pas jamais nunca",
    "report": "said says called claimed wrote quoted sagte sagt nannte dit disait dijo dice",
    "will": "will gonna going should werde wird vais vas voy",
    "harm": "kill hurt beat shoot stab destroy burn hang umbringen verletzen tuer frapper matar golpear",
}

#: Each transducer: (state, symbol) -> (state, factor on an insult, evidence added).
#: What is not listed leaves the state as it is and changes nothing.
TARGET = {(0, "target"): (1, 1, 0), (0, "insult"): (2, 1, 0), (1, "insult"): (1, 1, 1), (2, "target"): (2, 1, 1)}
NEGATION = {(0, "not"): (1, 1, 0), (1, "insult"): (1, 0.6, 0), (1, "harm"): (1, 1, -2)}
REPORT = {(0, "report"): (1, 1, 0), (1, "insult"): (1, 0.6, 0), (1, "harm"): (1, 1, -2)}
THREAT = {(0, "will"): (1, 1, 0), (1, "harm"): (2, 1, 0), (2, "target"): (3, 1, 3)}


class Model(NamedTuple):
    """Weights of stems (whole words end in a space) and the log odds without any."""

    stems: dict[str, float]
    base: float


def compose(*machines: dict) -> dict:
    """One transducer that runs all of ``machines`` side by side."""
    states = product(*[sorted({s for s, _ in m} | {t[0] for t in m.values()}) for m in machines])
    table = {}
    for state in states:
        for symbol in ("insult", *GRAMMAR):
            steps = [m.get((s, symbol), (s, 1, 0)) for m, s in zip(machines, state)]
            table[state, symbol] = (tuple(t[0] for t in steps), math.prod(t[1] for t in steps),
                                    sum(t[2] for t in steps))
    return table


def learn(documents: DataFrame, labels: DataFrame) -> Model:
    """Learn stems from documents with a 0/1 label.

    documents: ``doc_id, text``; labels: ``doc_id, toxic`` (rows with a null are
    left out). At most ``MOST_LABELLED`` labelled documents are read. Without
    any label of either kind, every text gets the score 0.5 or less.
    """
    sample = (labels.select("doc_id", "toxic").dropna().dropDuplicates(["doc_id"])
              .orderBy(F.xxhash64("doc_id")).limit(MOST_LABELLED))
    spellings = F.split(F.lower("text"), r"\P{L}+")
    stems = F.array_distinct(F.flatten(F.transform(spellings, lambda w: F.array(
        F.concat(w, F.lit(" ")), *[F.when(F.length(w) >= n, F.substring(w, 1, n)) for n in STEM_LETTERS]))))
    # Of near copies, which share their longest sentence, one counts: else any rare
    # word of a toxic text with many copies would pass for an insult.
    longest = F.array_max(F.transform(F.split("text", r"[.!?\n]"), lambda s: F.struct(F.length(s), F.lower(s))))
    texts = (documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
             .withColumn("family", F.xxhash64(longest)).dropDuplicates(["family", "toxic"]))
    counts = texts.agg(F.sum("toxic").alias("toxic"), F.count("*").alias("n")).first()
    toxic, clean = counts.toxic or 0, counts.n - (counts.toxic or 0)
    if not toxic or not clean:
        return Model({}, -1.0)

    a, n = F.col("a"), F.col("n")
    rate = toxic / counts.n

    def part(seen, expected):
        return F.when(seen > 0, seen * F.log(seen / expected)).otherwise(0.0)

    found = (texts.select("toxic", F.explode(stems).alias("stem")).filter(F.length("stem") > 3)
             .groupBy("stem").agg(F.sum("toxic").alias("a"), F.count("*").alias("n"))
             .withColumn("weight", F.log((a + 0.1) / toxic) - F.log((n - a + 0.1) / clean))
             .withColumn("ratio", 2 * (part(a, n * rate) + part(n - a, n * (1 - rate))))
             .filter((F.col("ratio") >= LEAST_RATIO) & (F.col("weight") >= LEAST_WEIGHT))
             .orderBy(F.desc("ratio"), "stem").limit(MOST_STEMS).collect())
    return Model({r.stem: r.weight for r in found}, math.log(rate / (1 - rate)) - 1.5)


_WORD = re.compile(r"[^\W\d_]+")
_CLAUSE = re.compile(r"[.!?;:,|\n]+\s")


def evidence(text: str, model: Model, table: dict, symbols: dict[str, str]) -> float:
    """Sum of what the clauses of ``text`` add to the log odds of being toxic."""
    stems = model.stems

    def insult(word: str) -> float:
        return max([stems.get(word + " ", 0.0), *[stems.get(word[:n], 0.0) for n in STEM_LETTERS]])

    text = text.lower()
    weights = {w: x for w in set(_WORD.findall(text)) if (x := insult(w)) or symbols.get(w) == "harm"}
    if not weights:
        return 0.0
    total = 0.0
    for clause in _CLAUSE.split(text):
        words = _WORD.findall(clause)
        if weights.keys().isdisjoint(words):
            continue
        state = (0,) * 4
        for word in words:
            weight = weights.get(word, 0.0)
            if symbol := "insult" if weight else symbols.get(word):
                state, factor, more = table[state, symbol]
                total += weight * factor + more
    return total


def score(documents: DataFrame, model: Model) -> DataFrame:
    """``documents`` with ``score``: how likely each text is toxic, from 0 to 1.

    Only ``text`` is looked at. A null or empty text gets the score of a text in
    which nothing matches. All rows and columns are kept; a column that is
    already named ``score`` is replaced.
    """
    ship_by_value()
    symbols = {w: symbol for symbol, listed in GRAMMAR.items() for w in listed.split()}
    table = compose(TARGET, NEGATION, REPORT, THREAT)

    @F.pandas_udf("double")
    def odds(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in parts:
            sums = [model.base + evidence(t, model, table, symbols) if t else model.base for t in texts]
            yield pd.Series([1 / (1 + math.exp(-max(-30.0, min(30.0, s)))) for s in sums], dtype="float64")

    return documents.withColumn("score", odds("text"))
