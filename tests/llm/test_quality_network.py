"""The byte network: its arithmetic against plain loops, and what it learns."""

from __future__ import annotations

import math
import random

import numpy as np
from pyspark.sql import functions as F

from starling.llm import quality_network
from tests.llm.test_operators import prose

#: Made up to be awkward: no text, less than a window, chunks that split a character, many chunks.
TEXTS = [None, "", "a", "é" * 700, "x" * 1024, "x" * 1025, prose(3, 900), "\x00\x00", "中文 " * 30_000]


def spoiled(text: str) -> str:
    """Made-up junk: marks behind every word."""
    return " ".join(w + "!!" for w in text.upper().split())


def trained() -> quality_network.ByteNetwork:
    texts = [prose(k, 80) for k in range(120)]
    return quality_network.ByteNetwork().fit(texts + [spoiled(t) for t in texts], [1] * 120 + [0] * 120)


def test_scores_equal_plain_loops():
    network = trained()
    for text in TEXTS[:-1]:
        read = (text or "").encode()
        n = max(1, len(read))
        read += bytes(8 + n - len(read))
        parts = math.ceil(n / 1024)
        edges = [int(n * k / parts) for k in range(parts + 1)]
        kept = []
        for a, b in zip(edges, edges[1:]):
            windows = [sum(network.filters[k, read[p + k]].astype(float) for k in range(8)) for p in range(a, b)]
            kept.append(np.tanh(np.max(windows, axis=0) + network.bias))
        logit = np.mean(kept, axis=0) @ network.weights[1:] + network.weights[0]
        assert abs(network.score(text) - 1 / (1 + math.exp(-logit))) < 1e-5


def test_slopes_equal_small_steps():
    network, text = quality_network.ByteNetwork(), prose(500, 300)
    slopes = [np.zeros_like(v, float) for v in (network.filters, network.bias, network.weights)]
    network.gradient(text, 0, slopes)
    for values, slope in zip((network.filters, network.bias, network.weights), slopes):
        place = np.unravel_index(np.abs(slope).argmax(), slope.shape)
        losses = []
        for step in (0.01, -0.02):
            values[place] += step
            losses.append(-math.log(1 - network.score(text)))
        values[place] += 0.01
        assert abs((losses[0] - losses[1]) / 0.02 - slope[place]) < 0.05 * abs(slope[place]) + 1e-4


def test_long_texts_count_from_end_to_end():
    network, good = trained(), prose(7, 20_000)
    half = good[: len(good) // 2]
    assert network.score(good) > network.score(half + spoiled(half)) > network.score(spoiled(good))


def test_held_out_documents_are_told_apart(spark):
    rng = random.Random(4)
    good = {k: rng.random() < 0.7 for k in range(400)}
    rows = [(k, prose(k, 60) if g else spoiled(prose(k, 60)), "x") for k, g in good.items()]
    docs = spark.createDataFrame([*rows, rows[0], *[(1000 + k, t, "x") for k, t in enumerate(TEXTS)], (None, "no id", "x")], "doc_id long, text string, label string")
    labels = [(k, int(g)) for k, g in good.items() if k % 4] + [(1, None), (None, 1), (5000, 1), (1000, 0), (2, int(good[2]))]
    network = quality_network.train(docs, spark.createDataFrame(labels, "doc_id long, quality int"))
    scored = docs.select("doc_id", quality_network.quality_score(docs, network, F.col("text")).alias("score")).collect()
    assert len(scored) == docs.count() and all(0 <= r.score <= 1 for r in scored)
    assert np.mean([(r.score >= 0.5) == good[r.doc_id] for r in scored if r.doc_id in good and r.doc_id % 4 == 0]) > 0.95


def test_without_labels_nothing_is_known(spark):
    docs = spark.createDataFrame([(1, "a text")], "doc_id long, text string")
    network = quality_network.train(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert docs.select(quality_network.quality_score(docs, network, F.col("text"))).first()[0] == 0.5
    assert docs.limit(0).select(quality_network.quality_score(docs, network, F.col("text"))).count() == 0
