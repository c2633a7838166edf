"""Ranked search against scores that are worked out for every document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np

from starling.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain_terms(text: str | None) -> Counter:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return Counter(TERM.findall(lower))


def plain_ranking(docs: list[tuple], items: list[tuple], k: int) -> list[tuple]:
    held = [(doc, plain_terms(text)) for doc, text in docs if doc is not None and plain_terms(text)]
    n_docs, n_terms = len(held), sum(sum(c.values()) for _, c in held)
    holders = Counter(t for _, c in held for t in c)
    ranked = []
    for item, text in items:
        scores = []
        for doc, c in held:
            m = 100 - 25 + 25 * sum(c.values()) * n_docs // n_terms
            score = sum(
                n * math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m))
                for t, n in plain_terms(text).items()
                if t in c
            )
            if score > 0:
                scores.append((-score, doc))
        ranked += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1)]
    return ranked


def test_rankings_equal_scores_of_all_documents(spark, monkeypatch):
    rng = random.Random(5)
    words = [f"w{k}" for k in range(300)] + ["Straße", "ÀB", "x\x85y", "中文", "it's", "A.B"]
    chances = [1 / (k + 1) for k in range(len(words))]
    docs = [(k, " ".join(rng.choices(words, chances, k=rng.choice([1, 5, 40, 400])))) for k in range(700)]
    docs += [docs[3], (9001, docs[3][1]), (9002, None), (9003, ""), (9004, "... !"), (None, docs[5][1]), (9005, "w7 " * 50_000)]
    items = [(k, " ".join(rng.choices(words, k=12))) for k in range(40)]
    items += [items[0], (0, "w7 w7 W7"), (100, None), (101, ""), (102, "nowhere"), (None, "w3 w4")]
    tables = (
        spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, score int").repartition(3),
        spark.createDataFrame([(*i, "x") for i in items], "item_id long, text string, rank string"),
    )
    want = sorted(plain_ranking(docs, list(dict.fromkeys(items)), 20), key=str)
    for tree_terms, item_bytes in ((lexical_search.TREE_TERMS, lexical_search.ITEM_BYTES), (2000, 300)):
        monkeypatch.setattr(lexical_search, "TREE_TERMS", tree_terms)
        monkeypatch.setattr(lexical_search, "ITEM_BYTES", item_bytes)
        got = lexical_search.search(lexical_search.index_documents(tables[0]), tables[1])
        assert got.columns == ["item_id", "rank", "doc_id", "score"]
        assert sorted(map(tuple, got.collect()), key=str) == want


def test_empty_tables_find_nothing(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    empty = lexical_search.index_documents(docs.limit(0))
    assert lexical_search.search(empty, items).count() == 0
    assert lexical_search.search(lexical_search.index_documents(docs), items.limit(0)).count() == 0


def test_trees_give_the_best_columns_of_any_rows():
    rng = np.random.default_rng(3)
    for _ in range(60):
        height, width = rng.integers(1, 70, 2)
        grid = rng.integers(1, 50, (height, width)) * (rng.random((height, width)) < rng.choice([0.05, 0.4, 1]))
        grid[rng.integers(height), rng.integers(width)] = 7
        rows, columns = np.nonzero(grid)
        tree = lexical_search.ImpactTree.unpack(**lexical_search.ImpactTree.build(rows, columns, grid[rows, columns]).pack())
        tree.open()
        asked, weights = rng.integers(0, height, 5), rng.integers(0, 9, 5)
        scores = (grid[asked] * weights[:, None]).sum(0)
        kth = max(1, np.sort(scores)[-3:][0])
        found, reached = tree.best(asked, weights, 3, 1)
        assert dict(zip(found.tolist(), reached.tolist())) == {c: s for c, s in enumerate(scores.tolist()) if s >= kth}
