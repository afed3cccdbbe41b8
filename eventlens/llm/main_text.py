"""Main text of web pages from flat blocks and a small decision tree.

A page becomes a flat list of text blocks. Each block is described by its words and link
density, those of its neighbours, and the kind of element around it. A decision tree, trained
on the labelled blocks below, tells the article from the rest.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.common import read

# Elements whose content is never text of the page.
HIDDEN = "script|style|noscript|template|svg|iframe|object|textarea|select|button|title"
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
CONTAINERS = frozenset("article aside body details dialog div dl fieldset figure footer form header main menu nav ol section table ul".split())
ARTICLE = frozenset(("article", "main"))
AROUND = frozenset(("aside", "dialog", "fieldset", "footer", "form", "header", "menu", "nav"))
# Words of class, id and role attributes that name parts around an article.
HINTS = re.compile(
    r"(?<![a-z])(ads?|advert\w*|banner|breadcrumbs?|comments?|comment-\w+|consent|cookies?|disqus|footer|form|header|login|masthead|menu|modal|nav\w*|newsletter|notice|pager|pagination"
    r"|popup|promo\w*|recommend\w*|related|replies|reply|search|share|sharing|sidebar|signup|social|sponsor\w*|subscribe|tags|toolbar|widgets?)(?![a-z]|-(?:enabled|disabled|ready|on|off)\b)"
)
TOKEN = re.compile(rf"<!--.*?(?:-->|\Z)|<({HIDDEN})\b(?:[^>\"']|\"[^\"]*\"|'[^']*')*>.*?(?:</\1\s*>|\Z)|<(/?)([a-z][a-z0-9:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>|[^<]+|<", re.S | re.I)
ATTRIBUTES = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
PLAIN, INSIDE, OUTSIDE = 0, 1, 2

# Labelled blocks. Columns: words, share of words in links, the same of the block before and of
# the one after, kind of element around (0 plain, 1 article, 2 around an article), main text or not.
BLOCKS = np.array(
    [
        (9, 0.0, 0, 0.0, 60, 0.0, 1, 1), (60, 0.0, 9, 0.0, 85, 0.0, 1, 1), (85, 0.05, 60, 0.0, 3, 0.0, 1, 1), (3, 0.0, 85, 0.0, 40, 0.0, 1, 1),
        (1, 0.0, 30, 0.0, 12, 0.0, 1, 1), (12, 0.1, 1, 0.0, 200, 0.0, 1, 1), (200, 0.0, 12, 0.0, 7, 0.0, 1, 1), (25, 0.3, 90, 0.0, 40, 0.0, 1, 1),
        (4, 0.0, 1, 1.0, 35, 0.0, 1, 1), (2, 0.0, 0, 0.0, 2, 0.0, 1, 1), (6, 1.0, 50, 0.0, 60, 0.0, 1, 1), (5, 0.0, 8, 0.0, 9, 0.0, 1, 1),
        (1, 1.0, 0, 0.0, 1, 1.0, 1, 1), (3, 1.0, 4, 1.0, 2, 1.0, 1, 1), (4, 0.0, 2, 1.0, 3, 1.0, 1, 1), (45, 0.7, 12, 0.5, 8, 1.0, 1, 1),
        (9, 0.0, 5, 1.0, 6, 0.6, 1, 1), (3, 0.0, 4, 0.0, 2, 0.0, 1, 1), (7, 0.4, 3, 0.5, 0, 0.0, 1, 1), (20, 0.9, 4, 1.0, 15, 0.8, 1, 1),
        (900, 0.0, 700, 0.0, 800, 0.0, 1, 1), (5, 1.0, 60, 0.0, 4, 1.0, 1, 1), (400, 0.1, 3, 0.0, 0, 0.0, 1, 1), (3, 0.0, 900, 0.0, 1, 0.0, 1, 1),
        (1, 1.0, 0, 0.0, 1, 1.0, 2, 0), (3, 1.0, 2, 1.0, 4, 1.0, 2, 0), (8, 0.0, 1, 1.0, 12, 0.0, 2, 0), (50, 0.0, 6, 1.0, 10, 0.0, 2, 0),
        (14, 0.0, 120, 0.0, 0, 0.0, 2, 0), (30, 0.2, 80, 0.0, 4, 0.0, 2, 0), (120, 0.0, 40, 0.0, 90, 0.0, 2, 0), (6, 0.5, 60, 0.0, 0, 0.0, 2, 0),
        (2, 0.0, 20, 0.0, 30, 0.0, 2, 0), (200, 0.0, 9, 0.0, 12, 0.0, 2, 0), (70, 0.1, 3, 0.0, 0, 0.0, 2, 0), (1, 0.0, 0, 0.0, 55, 0.0, 2, 0),
        (70, 0.0, 12, 0.0, 55, 0.0, 0, 1), (40, 0.05, 70, 0.0, 35, 0.0, 0, 1), (25, 0.1, 45, 0.0, 50, 0.0, 0, 1), (8, 0.0, 3, 1.0, 65, 0.0, 0, 1),
        (12, 0.0, 60, 0.0, 80, 0.0, 0, 1), (150, 0.0, 2, 1.0, 6, 0.3, 0, 1), (30, 0.0, 8, 0.0, 22, 0.0, 0, 1), (6, 0.0, 48, 0.0, 70, 0.0, 0, 1),
        (2, 1.0, 1, 1.0, 3, 1.0, 0, 0), (5, 1.0, 60, 0.0, 4, 1.0, 0, 0), (20, 0.9, 4, 1.0, 15, 0.8, 0, 0), (4, 0.0, 2, 1.0, 3, 1.0, 0, 0),
        (45, 0.0, 60, 0.0, 0, 0.0, 0, 1), (30, 0.0, 0, 0.0, 0, 0.0, 0, 1), (25, 0.0, 0, 0.0, 3, 1.0, 0, 1), (18, 0.0, 2, 1.0, 2, 1.0, 0, 1),
        (50, 0.05, 70, 0.0, 2, 1.0, 0, 1), (22, 0.1, 5, 0.0, 1, 1.0, 0, 1), (90, 0.0, 1, 1.0, 4, 1.0, 0, 1), (16, 0.0, 45, 0.0, 2, 0.0, 0, 1),
        (40, 0.9, 60, 0.0, 50, 0.0, 0, 0), (30, 0.8, 45, 0.0, 60, 0.0, 0, 0), (60, 0.95, 3, 1.0, 2, 1.0, 0, 0), (25, 1.0, 0, 0.0, 30, 0.0, 0, 0),
        (9, 0.0, 5, 1.0, 6, 0.6, 0, 0), (45, 0.7, 12, 0.5, 8, 1.0, 0, 0), (3, 0.0, 4, 0.0, 2, 0.0, 0, 0), (7, 0.4, 3, 0.5, 0, 0.0, 0, 0),
    ]
)


def grown(rows: np.ndarray, depth: int = 6) -> tuple | float:
    """A decision tree over rows whose last column is the label: (column, limit, up to it, above it)."""
    label = rows[:, -1]
    share = float(label.mean())
    best = (share * (1 - share) * len(rows) - 1e-9, None, 0.0)
    for column in range(rows.shape[1] - 1) if depth else ():
        values = np.unique(rows[:, column])
        for limit in (values[1:] + values[:-1]) / 2:
            left = rows[:, column] <= limit
            impurity = sum(p.mean() * (1 - p.mean()) * len(p) for p in (label[left], label[~left]))
            if impurity < best[0]:
                best = (impurity, column, float(limit))
    if best[1] is None:
        return share
    left = rows[:, best[1]] <= best[2]
    return best[1], best[2], grown(rows[left], depth - 1), grown(rows[~left], depth - 1)


@lru_cache(1)
def trained() -> tuple | float:
    return grown(BLOCKS)


def is_main(block: tuple[float, ...], tree: tuple | float) -> bool:
    while isinstance(tree, tuple):
        tree = tree[2] if block[tree[0]] <= tree[1] else tree[3]
    return tree >= 0.5


def blocks_of(page: str) -> list[tuple[str, int, int, int]]:
    """(text, words, words in links, kind of element around) of each block, in page order."""
    found: list[tuple[str, int, int, int]] = []
    open_elements: list[tuple[str, int]] = []
    parts: list[str] = []
    linked: list[str] = []
    in_link = False

    def close() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            found.append((text, len(text.split()), len(html.unescape(" ".join(linked)).split()), open_elements[-1][1] if open_elements else PLAIN))
        parts.clear()
        linked.clear()

    for token in TOKEN.finditer(page):
        name = token[3]
        if name is None:
            if token[0][0] != "<" or token[0] == "<":
                parts.append(token[0])
                if in_link:
                    linked.append(token[0])
            continue
        name = name.lower()
        if name in INLINE:
            if name == "a":
                in_link = not token[2]
            continue
        close()
        if name not in CONTAINERS:
            continue
        if not token[2]:
            kind = open_elements[-1][1] if open_elements else PLAIN
            hints = HINTS.search(" ".join(ATTRIBUTES.findall(token[4])).lower()) if "=" in token[4] and name != "body" else None
            if name in ARTICLE and kind != OUTSIDE:
                kind = INSIDE
            elif hints or name in AROUND and not (name == "header" and kind == INSIDE):
                kind = OUTSIDE
            open_elements.append((name, kind))
        elif any(name == x for x, _ in open_elements):
            while open_elements.pop()[0] != name:
                pass
    close()
    return found


def main_text(page: str | None) -> str:
    """The main text of a page, its blocks joined by single spaces; empty if it has none."""
    blocks = blocks_of(page or "")
    sizes = [(0, 0.0), *((n, linked / n) for _, n, linked, _ in blocks), (0, 0.0)]
    tree = trained()
    return " ".join(b[0] for i, b in enumerate(blocks) if is_main((*sizes[i + 1], *sizes[i], *sizes[i + 2], b[3]), tree))


def extract(pages: DataFrame, carried: list[str], html_col: str = "html") -> DataFrame:
    """``page``, a struct of the ``carried`` columns, with ``text`` and ``n_chars`` of each page."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(x.as_py()) for x in batch["html"]]
            yield pa.RecordBatch.from_arrays([batch["page"], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())], ["page", "text", "n_chars"])

    rows = pages.select(F.struct(*[F.col(f"`{c}`") for c in carried]).alias("page"), F.col(f"`{html_col}`").alias("html"))
    return rows.mapInArrow(run, f"page {rows.schema['page'].dataType.simpleString()}, text string, n_chars long")


def run_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article of every page."""
    return extract(read(spark, tables_dir, "pages"), ["page_id", "url"]).select("page.page_id", "page.url", "text", "n_chars")
