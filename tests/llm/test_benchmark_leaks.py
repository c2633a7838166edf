"""Leaked items against edit distances of whole texts."""

from __future__ import annotations

import random

from starling.llm import benchmark_leaks
from tests.llm.test_operators import prose


def plain_distance(pattern: str, text: str) -> int:
    """Fewest edits that turn ``pattern`` into some part of ``text``, by the whole table."""
    row = [0] * (len(text) + 1)
    for i, a in enumerate(pattern, 1):
        last, row = row, [i]
        for j, b in enumerate(text, 1):
            row.append(min(last[j - 1] + (a != b), last[j] + 1, row[-1] + 1))
    return min(row)


def edited(text: str, n: int, rng: random.Random) -> str:
    for _ in range(n):
        k = rng.randrange(len(text))
        text = rng.choice([text[:k] + text[k + 1 :], text[:k] + "#" + text[k:], text[:k] + "#" + text[k + 1 :]])
    return text


def test_leaks_equal_full_edit_distances(spark, monkeypatch):
    rng = random.Random(20)
    items = [(k, prose(100 + k, rng.choice([7, 9, 14]))) for k in range(12)]
    docs = [(k, prose(200 + k, 20) + " " + edited(items[k % 12][1], k % 9, rng) + " " + prose(300 + k, 10)) for k in range(48)]
    want = set()
    for doc, text in docs:
        for item, wanted in items:
            wanted = benchmark_leaks.normal(wanted)
            if plain_distance(wanted, benchmark_leaks.normal(text)) <= len(wanted) * benchmark_leaks.MAX_EDITS:
                want.add((doc, item))
    assert 20 < len(want) < 48
    tables = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    for size in (benchmark_leaks.ITEM_CHARACTERS, 150):
        monkeypatch.setattr(benchmark_leaks, "ITEM_CHARACTERS", size)
        assert {(r.doc_id, r.item_id) for r in benchmark_leaks.find_leaks(*tables).collect()} == want
        assert {r.doc_id for r in benchmark_leaks.without_leaks(*tables).collect()} == {d for d, _ in docs} - {d for d, _ in want}


def test_short_items_are_found_exactly_and_as_whole_words(spark):
    items = [(1, "Who wrote the Iliad?"), (2, "2 + 2 = 4"), (3, ""), (4, None), (5, " \n"), (6, "art")]
    docs = {
        10: "Q: who  wrote\nthe iliad? A: Homer",
        11: "who wrote the iliads?",
        12: "so 2 + 2 = 4, and 12 + 2 = 4",
        13: "12 + 2 = 45",
        14: "party, start",
        15: "Art.",
        16: None,
    }
    tables = spark.createDataFrame([*docs.items()], "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    got = benchmark_leaks.find_leaks(*tables).collect()
    assert sorted((r.doc_id, r.item_id, r.edits) for r in got) == [(10, 1, 0), (12, 2, 0), (15, 6, 0)]
