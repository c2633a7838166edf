"""A small convolutional network that reads the bytes of a text and tells how good it is.

Filters look at every window of a few bytes.  A text is cut into chunks, which
overlap so that no window is lost; each filter keeps its strongest answer in
every chunk, and the averages of these make one probability.  So the whole text
counts, whatever its length, and no tokenizer or language list is needed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bytes that a filter sees, and the number of filters.
WIDTH, FILTERS = 8, 16
#: Bytes of a chunk, at most.
CHUNK = 1024
#: Chunks of a long text that are read in one go.
CHUNKS_AT_ONCE = 64
#: The network learns from so many labelled documents, none with more characters than this.
TRAINING_DOCUMENTS, TRAINING_LENGTH = 4000, 20_000
EPOCHS, BATCH, RATE = 6, 16, 0.01


class ByteNetwork:
    """``filters`` has a weight for each place, byte value and filter."""

    def __init__(self, seed: int = 0):
        random = np.random.default_rng(seed)
        self.filters = random.normal(0, 0.1, (WIDTH, 256, FILTERS)).astype(np.float32)
        self.bias = np.zeros(FILTERS, np.float32)
        self.weights = random.normal(0, 0.3, FILTERS + 1).astype(np.float32)

    @staticmethod
    def chunks(text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of a text, followed by zeros, and where its chunks of equal size start."""
        raw = (text or "").encode()
        n = max(1, len(raw))
        return np.frombuffer(raw + bytes(WIDTH + n - len(raw)), np.uint8), np.linspace(0, n, -(-n // CHUNK) + 1).astype(np.int64)

    def answers(self, read: np.ndarray) -> np.ndarray:
        """What each filter says to every window."""
        n = len(read) - WIDTH + 1
        found = self.filters[0].take(read[:n], axis=0)
        for place in range(1, WIDTH):
            found += self.filters[place].take(read[place : place + n], axis=0)
        return found

    def score(self, text: str | None) -> float:
        """How likely the text is a good one."""
        read, starts = self.chunks(text)
        total = np.zeros(FILTERS)
        for k in range(0, len(starts) - 1, CHUNKS_AT_ONCE):
            part = starts[k : k + CHUNKS_AT_ONCE + 1]
            strongest = np.maximum.reduceat(self.answers(read[part[0] : part[-1] + WIDTH - 1]), part[:-1] - part[0])
            total += np.tanh(strongest + self.bias).sum(axis=0)
        return float(1 / (1 + np.exp(-(total / (len(starts) - 1) @ self.weights[1:] + self.weights[0]))))

    def gradient(self, text: str | None, label: int, slopes: list[np.ndarray]) -> None:
        """Add the slopes of the log loss for one text."""
        read, starts = self.chunks(text)
        answers = self.answers(read[: starts[-1] + WIDTH - 1])
        place = np.array([a + answers[a:b].argmax(axis=0) for a, b in zip(starts, starts[1:])])
        kept = np.tanh(answers[place, np.arange(FILTERS)] + self.bias)
        mean = np.append(1, kept.mean(axis=0))
        error = 1 / (1 + np.exp(-mean @ self.weights)) - label
        slope = error * self.weights[1:] * (1 - kept**2) / len(kept)
        for k in range(WIDTH):
            np.add.at(slopes[0][k], (read[place + k], np.arange(FILTERS)), slope)
        slopes[1] += slope.sum(axis=0)
        slopes[2] += error * mean

    def fit(self, texts: list[str | None], labels: list[int], seed: int = 0) -> ByteNetwork:
        """Learn by Adam, in small batches.  Without texts, every text is as likely good as bad."""
        if not texts:
            self.weights[:] = 0
        random = np.random.default_rng(seed)
        values = [self.filters, self.bias, self.weights]
        first, second, steps = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values], 0
        for epoch in range(EPOCHS):
            order = random.permutation(len(texts))
            for at in range(0, len(order), BATCH):
                batch, steps = order[at : at + BATCH], steps + 1
                slopes = [np.zeros_like(v) for v in values]
                for k in batch:
                    self.gradient(texts[k], labels[k], slopes)
                rate = RATE * (1 - epoch / EPOCHS)
                for v, slope, a, b in zip(values, slopes, first, second):
                    slope /= len(batch)
                    a += 0.1 * (slope - a)
                    b += 0.01 * (slope**2 - b)
                    v -= rate * (a / (1 - 0.9**steps)) / (np.sqrt(b / (1 - 0.99**steps)) + 1e-8)
        return self


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality") -> ByteNetwork:
    """A network fitted to a sample of at most ``TRAINING_DOCUMENTS`` labelled documents.

    Labels are 0 or 1; null ones, and those of ids that ``docs`` lacks, teach
    nothing.  The sample depends on the ids alone.  Only it reaches the driver.
    """
    order = F.xxhash64("id"), F.col("id")
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).where("id IS NOT NULL AND label IS NOT NULL")
    sample = known.groupBy("id").agg(F.max("label").alias("label")).orderBy(*order).limit(TRAINING_DOCUMENTS)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where(F.coalesce(F.length("text"), F.lit(0)) <= TRAINING_LENGTH)
    rows = texts.join(F.broadcast(sample), "id").orderBy(*order, "text").limit(TRAINING_DOCUMENTS).collect()
    return ByteNetwork().fit([r.text for r in rows], [r.label for r in rows])


def quality_score(docs: DataFrame, network: ByteNetwork, text: Column) -> Column:
    """The probability (double) that each text of ``docs`` is a good one; null texts count as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(network)

    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([shared.value.score(t) for t in batch], dtype=float)

    return score(text)
