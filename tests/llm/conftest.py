"""Small rows with the oddities that every text operator must take."""

from __future__ import annotations

import pytest


@pytest.fixture(scope="session")
def odd_texts() -> list[tuple]:
    """(doc_id, text): null, empty, unspaced, repeated, very long and non-ASCII texts, made up for the tests."""
    passage = " ".join(f"word{i}" for i in range(60))
    return [(1, passage), (2, None), (3, ""), (4, passage), (5, "École " + passage + " end"), (6, "x" * 5000),
            (7, "one two"), (8, "one two"), (9, "the " * 3000), (10, "日本語 😀\u0000 it's  fine\n\n"),
            (11, " ".join(f"other{i * 7 % 501}" for i in range(20000)))]


@pytest.fixture(scope="session")
def odd_documents(spark, odd_texts):
    """The texts with further columns, of which some have names that operators use too."""
    return spark.createDataFrame([(i, t, "x", None) for i, t in odd_texts],
                                 "doc_id long, text string, score string, n int").repartition(3)
