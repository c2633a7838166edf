"""Hard negatives for contrastive training, by Fagin's threshold algorithm.

Every block of vectors has a list for each dimension, sorted by that component.
An anchor reads each list from the end where the product with its own component
is largest, and works out the full score of every row that it meets.  The
components at the places reached so far bound the score of all rows that it has
not met.  Once that bound is below the worst score it would still take, the rest
of the block is left unread.

Anchors of one block of them read the lists together: what one meets is scored for all.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Vector components are compared as whole numbers of this part of one.
STEPS = 256
#: Anchors that are searched for in one pass over the vectors.
ANCHORS_AT_ONCE = 4096
#: Places of each sorted list that are read first; four times as many come next.
FIRST_DEPTH = 16
LOWEST, HIGHEST = np.iinfo(np.int64).min, np.iinfo(np.int64).max


def whole_vectors(rows: DataFrame, id_col: str, vector_col: str, label: Column) -> DataFrame:
    """``id``, ``label`` and ``vector`` in whole steps of all rows that are complete."""
    vector = F.col(vector_col)
    steps = F.transform(vector, lambda x: F.floor(x.cast("double") * STEPS))
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    usable = F.col(id_col).isNotNull() & label.isNotNull() & finite
    return rows.where(usable).select(F.col(id_col).cast("long").alias("id"), label.cast("long").alias("label"), steps.alias("vector"))


def matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    """One row for each list; what a shorter one lacks is zero."""
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    filled = np.zeros((len(vectors), width), np.int64)
    filled[np.arange(width) < lengths[:, None]] = vectors.flatten().to_numpy()
    return filled


class Windows:
    """The first ``k`` rows in each of several ranges of scores, for every anchor.

    Rows come in descending order of their score, equal ones by id.
    """

    def __init__(self, low: np.ndarray, high: np.ndarray, k: int):
        self.low, self.high, self.k = low, high, k
        self.window = self.score = self.id = np.zeros(0, np.int64)
        #: What a row must reach: the range's lower end, then the last score that is still among the first.
        self.least = low.copy()

    def add(self, anchor: np.ndarray, score: np.ndarray, row_id: np.ndarray) -> None:
        at, which = np.nonzero((score[:, None] >= self.least[anchor]) & (score[:, None] <= self.high[anchor]))
        window = np.append(self.window, anchor[at] * self.low.shape[1] + which)
        score, row_id = np.append(self.score, score[at]), np.append(self.id, row_id[at])
        order = np.lexsort((row_id, -score, window))
        window = window[order]
        first = np.flatnonzero(np.append(True, window[1:] != window[:-1])[: len(window)])
        place = np.arange(len(window)) - np.repeat(first, np.diff(np.append(first, len(window))))
        kept = order[place < self.k]
        last = place == self.k - 1
        self.least.reshape(-1)[window[last]] = score[order[last]]
        self.window, self.score, self.id = window[place < self.k], score[kept], row_id[kept]


def search_block(anchors: dict[str, np.ndarray], rows: dict[str, np.ndarray], windows: Windows, same_label: bool) -> int:
    """Add the rows of one block to the windows of all anchors; returns how many rows were scored.

    Rows with the anchor's id never count, and those with its label only if
    ``same_label``, the others only if not.
    """
    vectors, n = rows["vector"], len(rows["id"])
    order = np.argsort(vectors, axis=0, kind="stable")
    ascending = np.take_along_axis(vectors, order, axis=0)
    largest = max(1, int(np.abs(vectors).max(initial=0))) * max(1, int(np.abs(anchors["vector"]).max(initial=0))) * vectors.shape[1]
    # Sums of whole numbers are exact in floats of enough bits, which multiply faster.
    kind = np.float32 if largest < 1 << 24 else np.float64 if largest < 1 << 53 else np.int64
    vectors, active, met, depth, scored = vectors.astype(kind), np.arange(len(anchors["id"])), np.zeros(n, bool), FIRST_DEPTH, 0
    while len(active) and scored < n:
        depth = min(depth, n)
        signed = anchors["vector"][active]
        seen = np.zeros(n, bool)
        seen[order[n - depth :, (signed > 0).any(axis=0)]] = True
        seen[order[:depth, (signed < 0).any(axis=0)]] = True
        if depth == n:
            seen[:] = True
        new = np.flatnonzero(seen & ~met)
        met |= seen
        scored += len(new)
        score = signed.astype(kind) @ vectors[new].T
        # Most rows are below all windows of an anchor.
        good = score >= windows.least[active].min(axis=1).astype(kind)[:, None]
        good &= (rows["label"][new] == anchors["label"][active][:, None]) == same_label
        anchor, row = np.nonzero(good)
        other = anchors["id"][active[anchor]] != rows["id"][new[row]]
        anchor, row = anchor[other], row[other]
        windows.add(active[anchor], score[anchor, row].astype(np.int64), rows["id"][new[row]])
        # The best that an unseen row could reach.
        bound = np.maximum(signed, 0) @ ascending[n - depth] + np.minimum(signed, 0) @ ascending[depth - 1]
        active = active[(bound[:, None] >= windows.least[active]).any(axis=1)]
        depth *= 4
    return scored


def first_rows(rows: DataFrame, anchors: dict[str, np.ndarray], low: np.ndarray, high: np.ndarray, k: int, same_label: bool) -> DataFrame:
    """``anchor`` and ``window`` (their numbers), ``rank``, ``id`` and ``score`` of the first rows of each window."""
    shared = rows.sparkSession.sparkContext.broadcast((anchors, low, high))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors, low, high = shared.value
        windows = Windows(low, high, k)
        for batch in batches:
            if batch.num_rows:
                block = {name: batch.column(name).to_numpy() for name in ("id", "label")}
                search_block(anchors, block | {"vector": matrix(batch.column("vector"), anchors["vector"].shape[1])}, windows, same_label)
        columns = [*np.divmod(windows.window, low.shape[1]), windows.id, windows.score]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["anchor", "window", "id", "score"])

    found = rows.mapInArrow(search, "anchor long, window long, id long, score long")
    rank = F.row_number().over(Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)


def _anchor_blocks(anchors: DataFrame, width: int) -> Iterator[dict[str, np.ndarray]]:
    block = []

    def packed() -> dict[str, np.ndarray]:
        ids, labels, vectors = zip(*block)
        return {"id": np.array(ids), "label": np.array(labels), "vector": matrix(pa.array(vectors, pa.list_(pa.int64())), width)}

    for row in anchors.distinct().toLocalIterator():
        block.append(row)
        if len(block) == ANCHORS_AT_ONCE:
            yield packed()
            block = []
    if block:
        yield packed()


def mine(
    rows: DataFrame,
    is_anchor: Column,
    label: Column,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    n_positives: int = 5,
    n_negatives: int = 5,
    least_percent: int = 80,
) -> DataFrame:
    """For each anchor and each of its nearest rows with the same label, the rows of
    other labels that come just behind it.

    Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``,
    ``positive_score`` and ``negative_score``.  A negative scores at least
    ``least_percent`` of the positive, and no more than it; so positives with a
    score below zero have none.  Scores are inner products in whole steps; equal
    ones are ordered by id.

    Rows without an id or label, or with a null, NaN or infinite component, take
    no part; shorter vectors end in zeros.  Repeated anchors count once, other
    repeated rows each time.  Many anchors are searched for in blocks, with two
    passes over the rows for each.
    """
    spark = rows.sparkSession
    usable = whole_vectors(rows, id_col, vector_col, label)
    width = usable.agg(F.max(F.size("vector"))).first()[0] or 0
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"

    def search(anchors: dict[str, np.ndarray]) -> DataFrame:
        n = len(anchors["id"])
        all_scores = np.full((n, 1), LOWEST), np.full((n, 1), HIGHEST)
        nearest = first_rows(usable, anchors, *all_scores, n_positives, True).toArrow()
        # Places that no positive takes keep a range without scores.
        low, high = np.full((n, n_positives), HIGHEST), np.full((n, n_positives), LOWEST)
        place = nearest["anchor"].to_numpy(), nearest["rank"].to_numpy() - 1
        score = nearest["score"].to_numpy()
        low[place], high[place] = -(-least_percent * score // 100), score
        low[low > high] = HIGHEST
        pairs = pa.table([*map(pa.array, (*place, anchors["id"][place[0]], nearest["id"].to_numpy(), score))], ["anchor", "window", "anchor_id", "positive_id", "positive_score"])
        behind = first_rows(usable, anchors, low, high, n_negatives, False).join(F.broadcast(spark.createDataFrame(pairs)), ["anchor", "window"])
        return behind.select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))

    anchors = whole_vectors(rows.where(is_anchor), id_col, vector_col, label)
    return reduce(DataFrame.union, map(search, _anchor_blocks(anchors, width)), spark.createDataFrame([], schema))
