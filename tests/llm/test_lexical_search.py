"""Ranked search against scoring every document."""

import math
import random
import re
from collections import Counter

import pytest

from eventlens.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def scored(docs, items, k=10):
    texts = [(i, Counter(terms(t))) for i, t in docs]
    n_docs = sum(bool(c) for _, c in texts)
    words = sum(c.total() for _, c in texts)
    n_with = Counter(t for _, c in texts for t in c)
    out = set()
    for item, text in items:
        found = []
        for doc, c in texts:
            score = 0
            for t in terms(text):
                if c[t]:
                    m = 100 - 75 + 75 * c.total() * n_docs // words
                    score += math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n_with[t] + 1))) * (1_000_000_000 * c[t] // (1000 * c[t] + 8 * m))
            if score > 0:
                found.append((-score, doc))
        out |= {(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(found)[:k], 1)}
    return out


@pytest.mark.parametrize("leaf, entries, words", [(64, 2_000_000, 500_000), (3, 300, 20)])
def test_equals_scoring_every_document(spark, monkeypatch, leaf, entries, words):
    for name, value in (("LEAF_DOCS", leaf), ("TREE_ENTRIES", entries), ("BLOCK_WORDS", words)):
        monkeypatch.setattr(lexical_search, name, value)
    rng = random.Random(5)
    vocabulary = [f"w{int(rng.paretovariate(0.7))}" for _ in range(3000)] + ["É", "THE", "the", "x1", "東京"]
    docs = [(i, " ".join(rng.choices(vocabulary, k=int(rng.paretovariate(0.8)) + 3))) for i in range(600)]
    docs += [(1000 + i, docs[7][1]) for i in range(30)] + [(2000, None), (2001, ""), (2002, "..!"), (2003, "the " * 20000)]
    items = [(i, " ".join(rng.choices(vocabulary, k=rng.randrange(1, 25)))) for i in range(25)]
    items += [(100, None), (101, "unseen wordz"), (102, docs[7][1]), (103, "the the THE the"), (104, "")]
    rng.shuffle(docs)
    got = lexical_search.search(
        spark.createDataFrame([(*d, 0.5) for d in docs], "doc_id long, text string, score double").repartition(4), spark.createDataFrame(items, "item_id long, text string")
    ).collect()
    assert len(got) == len({tuple(r) for r in got})
    assert {tuple(r) for r in got} == scored(docs, items)


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert lexical_search.search(docs, items).count() == 0
    assert lexical_search.search(docs.union(spark.createDataFrame([(1, "a")])), items.limit(0)).count() == 0


def test_distant_balls_are_left_out(spark):
    """Documents on one topic answer a query without a look at most of the others."""
    import numpy as np

    topics = [[t * 20 + i for i in range(20)] for t in range(30)]
    rng = np.random.default_rng(1)
    rows = [np.sort(rng.choice(topics[i % 30], 15, replace=False)) for i in range(3000)]
    queries = lexical_search.Queries([topics[4]], {t: 75 for t in range(600)}, 3000, 600)
    sizes = np.array([len(r) for r in rows])
    tree = lexical_search.BallTree(lexical_search.Rows(np.concatenate(rows), np.full(sizes.sum(), 500_000), sizes), queries)
    looked_at = []
    tree.leaves = {n: (w, type("Seen", (), {"dot": lambda self, v, r=r, n=n: looked_at.append(n) or r.dot(v)})()) for n, (w, r) in tree.leaves.items()}
    best = tree.search(0, [], list(range(3000)), 10)
    assert all(doc % 30 == 4 for _, _, doc in best)
    assert len(looked_at) < len(tree.leaves) / 3
