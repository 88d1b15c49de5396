"""Extract the main text of web pages by the ratios of their tag paths.

A page's text lies in blocks, each under a path of tags from the root. Text
length and punctuation are summed over all blocks with the same path; the ratio
to the number of blocks, smoothed over neighbouring blocks and fused into one
score, is high where prose stands and low in menus and notices. Kept are the
blocks in article and main parts, or on pages without those, the blocks whose
path reaches a share of the page's usual score, and their headings.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame

from thermoflow.workers import ship_by_value

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|textarea|select|svg|title|iframe)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][\w:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)(?:>|\Z)"
    r"|<[!?/][^>]*(?:>|\Z)", re.S | re.I)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_HIDDEN = re.compile(r"""(?<![\w-])hidden(?![\w-])|display\s*:\s*none|aria-hidden\s*=\s*["']?true""", re.I)

#: Tags that never hold a page's main text.
BOILERPLATE_TAGS = {"head", "nav", "header", "footer", "aside", "button", "menu", "dialog"}
#: Words in class, id or role names of such parts. Like form tags, they can also stand
#: around a whole page ("has-sidebar"), so they don't count on what holds most of the text.
BOILERPLATE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisement|banner|sponsor(?:ed)?|promo|nav|navbar|navigation|menu|sidebar"
    r"|header|footer|cookies?|consent|notice|popup|modal|newsletter|subscribe|share|social|related|breadcrumbs?"
    r"|comments?|replies|disqus|widget|complementary|contentinfo)(?=$|[\s_-]|\d)", re.I)
#: Tags inside a run of text; all others start a new block.
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins",
          "kbd", "label", "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub",
          "sup", "time", "tt", "u", "var", "wbr", "img"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: Tags that an open p ends before.
_ENDS_P = {"p", "div", "ul", "ol", "dl", "table", "h1", "h2", "h3", "h4", "h5", "h6", "article", "section", "footer",
           "header", "nav", "aside", "form", "main", "blockquote", "pre", "figure", "hr"}
_PUNCTUATION = re.compile(r"[.,;:!?。、，！？]")
_HEADINGS = {(f"h{n}",) for n in range(1, 7)}
_CONTAINERS = {"article", "main", "section", "div", "td", "body"}


def blocks(page: str) -> Iterator[tuple[tuple[str, ...], set[int], str]]:
    """``(tag path, marks, text)`` of each block, in page order.

    Marks are the numbers of the elements around it whose names say boilerplate,
    and 0 if a tag says so or the block is hidden.
    """
    path: list[tuple[str, int | None, int]] = []
    text: list[str] = []
    end = n = 0

    def block() -> tuple | None:
        words = " ".join(html.unescape("".join(text)).split())
        text.clear()
        outer = [x for x in path if x[0] not in INLINE]
        return (tuple(f"{tag}#{k}" if tag in _CONTAINERS else tag for tag, _, k in outer),
                {x[1] for x in path} - {None}, words) if words else None

    for m in _TOKEN.finditer(page):
        text.append(page[end:m.start()])
        end = m.end()
        tag = (m[3] or "").lower()
        if not tag:
            continue
        if tag not in INLINE and (found := block()):
            yield found
        if m[2]:
            at = next((i for i in range(len(path) - 1, -1, -1) if path[i][0] == tag), None)
            if at is not None:
                del path[at:]
        elif tag not in VOID and not m[4].endswith("/"):
            if tag in _ENDS_P and (at := next((i for i, x in enumerate(path) if x[0] == "p"), None)) is not None:
                del path[at:]
            names = " ".join(filter(None, (x for g in _NAMES.findall(m[4]) for x in g)))
            n += 1
            named = tag == "form" or tag not in ("html", "body") and BOILERPLATE_NAMES.search(names)
            path.append((tag, 0 if tag in BOILERPLATE_TAGS or _HIDDEN.search(m[4]) else n if named else None, n))
    text.append(page[end:])
    if found := block():
        yield found


def main_text(page: str | None, threshold: float = 0.1) -> str:
    """The main text of a page, blocks joined by a space; empty if it has none."""
    shown = [b for b in blocks(page or "") if 0 not in b[1]]
    held: dict[int, int] = defaultdict(int)
    for _, marks, words in shown:
        for mark in marks:
            held[mark] += len(words)
    most = sum(len(words) for *_, words in shown) / 2
    kept = [(path, words) for path, marks, words in shown if all(held[m] > most for m in marks)]
    if not kept:
        return ""
    length, marks, times = defaultdict(int), defaultdict(int), defaultdict(int)
    for path, words in kept:
        length[path] += len(words)
        marks[path] += len(_PUNCTUATION.findall(words))
        times[path] += 1
    ratio = [(length[p] / times[p]) * (1 + marks[p] / times[p]) for p, _ in kept]
    smooth = [sum(ratio[max(0, i - 1):i + 2]) / len(ratio[max(0, i - 1):i + 2]) for i in range(len(ratio))]
    score: dict[str, float] = defaultdict(float)
    total = sum(smooth)
    for (path, _), s in zip(kept, smooth):
        for part in path:
            if "#" in part:
                score[part] += s
    named = {c for c in score if c.startswith(("article#", "main#")) and score[c] > threshold * total}
    if named:
        return " ".join(words for path, words in kept if named.intersection(path))
    fused: dict[tuple, float] = defaultdict(float)
    for (path, _), s in zip(kept, smooth):
        fused[path] += s / times[path]
    # The usual score is that of the page's average character.
    usual = sum(fused[p] * len(words) for p, words in kept) / sum(length.values())
    text, wanted = [], False
    for path, words in reversed(kept):
        # The page's title is always kept, other headings with the text they stand over.
        if path[-1:] not in _HEADINGS:
            wanted = fused[path] >= threshold * usual
        if wanted or path[-1:] == ("h1",):
            text.append(words)
    return " ".join(reversed(text))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``(page_id, url, text)`` with the main text of each page's ``html``.

    Menus, headers, footers, sidebars, notices, adverts, forms, comments of
    readers, scripts and styles are left out. Character references are decoded
    and white space within a block is one space. A page that is null, empty or
    has no main text gives an empty text. Further columns are ignored, and
    repeated rows each give a row.
    """
    ship_by_value()

    def extract(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield frame.assign(text=[main_text(h) for h in frame.pop("html")])

    return pages.select("page_id", "url", "html").mapInPandas(extract, "page_id long, url string, text string")
