"""Rules mined from URL tokens against a search of all combinations."""

from __future__ import annotations

import random
from itertools import combinations

from starling.llm import url_rules


def _mine(spark, rows):
    mined = url_rules.mine_rules(spark.createDataFrame(rows, "tokens array<string>, blocked boolean")).collect()
    return {tuple(sorted(r.tokens)): (r.confidence, r.support) for r in mined}


def test_many_shared_tokens_give_one_rule(spark):
    shared = [f"host:w{k:02}" for k in range(30)]
    rows = [(shared + [f"path:p{k}"], True) for k in range(8)] + [([t], False) for t in shared for _ in range(8)]
    assert _mine(spark, rows) == {tuple(shared): (1.0, 1.0)}


def test_rules_equal_a_search_of_all_combinations(spark):
    pick = random.Random(3)
    rows = [(sorted(pick.sample("abcdefg", pick.randint(0, 5))), None) for _ in range(300)]
    # Made-up labels: two combinations are unwanted, with a few exceptions.
    rows = [(t, ({"a", "b"} <= set(t) or {"c", "d", "e"} <= set(t)) != (pick.random() < 0.03)) for t, _ in rows]
    total = sum(b for _, b in rows)
    sure = {}
    for size in range(1, 8):
        for needs in combinations("abcdefg", size):
            held = [b for t, b in rows if set(needs) <= set(t)]
            covered = any(set(s) < set(needs) for s in sure)
            if not covered and sum(held) >= url_rules.LEAST_URLS and sum(held) >= url_rules.MIN_CONFIDENCE * len(held):
                sure[needs] = (sum(held) / len(held), sum(held) / total)
    assert len(sure) >= 2 and _mine(spark, rows) == sure
    assert _mine(spark, [(t, None) for t, _ in rows]) == {} == _mine(spark, [(t, False) for t, _ in rows])
