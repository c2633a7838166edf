"""Which lines are dropped, and word statistics against a plain count."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from starling.llm import line_quality


def test_lines_are_judged_by_shares(spark):
    fail = ["BUY NOW!!! best price!!! order today!!!", "Home | News | About", "Home > News > Sport > Weather > About", "a|b|c", "All rights reserved."]
    prose = "It was late | the lamps were lit and nobody in the whole street seemed to hear | or mind the rain that fell on the roofs"
    keep = ["What a day that was!!", "**Note:** this is **important text** here", "if a > b then b < a", "## Heading", "", "Either | or", prose]
    lines = spark.createDataFrame([(t,) for t in fail + keep], "line string")
    got = {r.line: r.fails for r in lines.select("line", line_quality.line_fails(F.col("line")).alias("fails")).collect()}
    assert got == {**dict.fromkeys(fail, True), **dict.fromkeys(keep, False)}


def _statistics(text):
    """The same counts, one window and one line after the other."""
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
    repeated = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(3)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated)


def test_word_statistics_equal_a_plain_count(spark):
    pick = random.Random(5)
    texts = ["".join(pick.choice(["a", "b", "é", "\U0001f600", "#", "|", " ", " ", "\n", "\t", "\x0b", " "]) for _ in range(n)) for n in range(0, 160, 2)]
    texts += [None, "", "\n\n", "a b c a b c", "a a a a a", "x\r\nx\r\nx"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: tuple(r)[2:] for r in line_quality.word_statistics(docs).collect()}
    assert got == {k: _statistics(t) for k, t in enumerate(texts)}
