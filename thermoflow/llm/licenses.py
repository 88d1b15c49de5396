"""Find license notices in documents by patience alignment with templates.

Words that occur once in both texts anchor the alignment; the longest run of
anchors in the same order is kept, and the gaps between them are aligned in the
same way. The share of a template's words that line up is its coverage.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from importlib.resources import files

import pandas as pd
from pyspark.sql import DataFrame

from thermoflow.workers import ship_by_value

_WORD = re.compile(r"[^\W_]+")

#: Names of licenses in notices, by SPDX identifier.
NAMES = {
    "Apache-2.0": ["Apache License Version 2.0", "Apache License 2.0", "Apache 2.0 License"],
    "MIT": ["MIT License"],
    "ISC": ["ISC License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License", "New BSD License"],
    "LicenseRef-BSD": ["BSD License"],
    "MPL-2.0": ["Mozilla Public License v. 2.0", "Mozilla Public License Version 2.0", "Mozilla Public License 2.0"],
} | {
    f"{short}-{version}": [f"GNU {name} {v}" for v in (f"version {said}", f"v{said}")]
    + [f"{short} version {said}", f"{short} v{said}", f"{short}v{said}"]
    for short, name, versions in (
        ("GPL", "General Public License", ("2.0", "3.0")), ("AGPL", "Affero General Public License", ("3.0",)),
        ("LGPL", "Lesser General Public License", ("2.1", "3.0")))
    for version in versions for said in [version.removesuffix(".0")]
} | {
    f"CC-{short}-{version}": [f"CC {short} {version}", f"Creative Commons {name} {version}"]
    for short, name in (
        ("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-ND", "Attribution-NoDerivatives"),
        ("BY-NC", "Attribution-NonCommercial"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
        ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"))
    for version in ("2.0", "2.5", "3.0", "4.0")
}
#: What stands before a name.
OPENINGS = ("Licensed under", "Licensed under the", "Released under the", "This work is licensed under the",
            "This work is licensed under a", "under the terms of the", "under the")
#: Other wording. The words in brackets tell licenses apart: they must all stand in the text, side by side.
WORDING = (
    ("LicenseRef-All-Rights-Reserved", "[All rights reserved]"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files, to deal in the Software without restriction"),
    ("LicenseRef-BSD", "Redistribution and use in source and binary forms, with or without modification, are "
                       "permitted provided that the following conditions are met"),
    *((f"{short}-{version}", "This program is free software; you can redistribute it and/or modify it under the terms "
       f"of the [GNU {name} Public License] as published by the Free Software Foundation; either [version {said}]")
      for short, name, version, said in (
          ("GPL", "General", "2.0", "2"), ("GPL", "General", "3.0", "3"), ("AGPL", "Affero General", "3.0", "3"),
          ("LGPL", "Lesser General", "2.1", "2.1"), ("LGPL", "Lesser General", "3.0", "3"))),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the [Mozilla Public License, v. 2.0]"),
)


def template(name: str, text: str) -> tuple[str, list[str], list[tuple[int, int]]]:
    """``(license, words, spans of the words in brackets)``."""
    words, spans = [], []
    for n, part in enumerate(re.split(r"[\[\]]", text)):
        start = len(words)
        words += _WORD.findall(part.lower())
        if n % 2:
            spans.append((start, len(words)))
    return name, words, spans


#: Notices by name, other wording, and whole license texts.
TEMPLATES = [
    *(template(name, f"{opening} [{said}]") for name, listed in NAMES.items() for said in listed for opening in OPENINGS),
    *(template(*wording) for wording in WORDING),
    *((f.name.removesuffix(".txt"), _WORD.findall(f.read_text("utf-8").lower()), [])
      for f in sorted((files("thermoflow.llm") / "license_texts").iterdir(), key=lambda f: f.name)),
]
#: The distinct words of each template, and those in brackets.
_DISTINCT = [(set(words), {w for a, b in spans for w in words[a:b]}) for _, words, spans in TEMPLATES]


def patience(a: list[str], b: list[str]) -> list[tuple[int, int]]:
    """Pairs of positions at which ``a`` and ``b`` line up, in order."""
    pairs, gaps = [], [(0, len(a), 0, len(b))]
    while gaps:
        i, i_end, j, j_end = gaps.pop()
        while i < i_end and j < j_end and a[i] == b[j]:
            pairs.append((i, j))
            i, j = i + 1, j + 1
        while i < i_end and j < j_end and a[i_end - 1] == b[j_end - 1]:
            i_end, j_end = i_end - 1, j_end - 1
            pairs.append((i_end, j_end))
        once = [{w for w, n in Counter(x).items() if n == 1} for x in (a[i:i_end], b[j:j_end])]
        at = {w: k for k, w in enumerate(b[j:j_end], j)}
        anchors = [(k, at[w]) for k, w in enumerate(a[i:i_end], i) if w in once[0] and w in once[1]]
        # The longest increasing run of places in b: the last of each pile, and what it lies on.
        piles: list[int] = []
        tops: list[int] = []
        below: list[int | None] = []
        for n, (_, place) in enumerate(anchors):
            pile = bisect_left(piles, place)
            below.append(tops[pile - 1] if pile else None)
            piles[pile:pile + 1] = [place]
            tops[pile:pile + 1] = [n]
        n = tops[-1] if tops else None
        while n is not None:
            k, place = anchors[n]
            pairs.append((k, place))
            gaps.append((k + 1, i_end, place + 1, j_end))
            i_end, j_end = k, place
            n = below[n]
        if anchors:
            gaps.append((i, i_end, j, j_end))
    return sorted(pairs)


def find_notices(text: str | None, least: float = 0.8) -> list[dict]:
    """Notices in ``text``: ``license, coverage, first_word, last_word``, in order.

    Each template is aligned with the words around every place where its words
    that are rarest in the text stand. Of notices that overlap, the one with the most
    aligned words stays.
    """
    words = _WORD.findall((text or "").lower())
    places: dict[str, list[int]] = {}
    for i, w in enumerate(words):
        places.setdefault(w, []).append(i)
    found = []
    for (name, wanted, spans), (distinct, telling) in zip(TEMPLATES, _DISTINCT):
        if not telling <= places.keys():
            continue
        present = [w for w in distinct if w in places]
        if len(present) < least * len(distinct):
            continue
        size, counts, tried = len(wanted), Counter(wanted), set()
        # Windows of long templates begin and end at few places, so that most seeds share one.
        step = size if size > 100 else 1
        # A notice may lack some words, so the rarest of each possible rest is tried.
        missing = size - int(least * size) + 1
        for seed_word in sorted(present, key=lambda w: (len(places[w]), w))[:missing]:
            at = places[seed_word]
            for before, seed, after in zip([-1, *at], at, [*at[1:], len(words)]):
                # The seed word is unique between its neighbours, so copies side by side stay apart.
                start = max(before + 1, (seed - 2 * size) // step * step)
                end = min(after, -(-(seed + 2 * size) // step) * step)
                if end - start < least * size or (start, end) in tried:
                    continue
                tried.add((start, end))
                window = words[start:end]
                if (counts & Counter(window)).total() < least * size:
                    continue
                pairs = patience(wanted, window)
                place = dict(pairs)
                if (len(pairs) >= least * size and pairs[-1][1] - pairs[0][1] < 2 * size
                        and all(place.get(i, -size) - place.get(a, size) == i - a for a, b in spans for i in range(a, b))):
                    found.append((len(pairs), len(pairs) / size, name, start + pairs[0][1], start + pairs[-1][1]))
    kept: list[tuple] = []
    for notice in sorted(found, key=lambda f: (-f[0], -f[1], f[2], f[3])):
        if all(notice[4] < k[3] or notice[3] > k[4] for k in kept):
            kept.append(notice)
    return [{"license": n, "coverage": c, "first_word": a, "last_word": b}
            for _, c, n, a, b in sorted(kept, key=lambda k: k[3])]


def scan_licenses(documents: DataFrame) -> DataFrame:
    """``(doc_id, notices)``: the license notices in each whole text.

    Further columns are ignored; repeated rows each give a row. A null or empty
    text has no notices.
    """
    ship_by_value()

    def scan(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield frame.assign(notices=[find_notices(t) for t in frame.pop("text")])

    return documents.select("doc_id", "text").mapInPandas(scan, (
        "doc_id long, notices array<struct<license string, coverage double, first_word int, last_word int>>"))
