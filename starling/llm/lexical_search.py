"""Ranked word search over a corpus, by K²-treaps.

The grid of terms and documents is cut into quadrants again and again; only
quadrants that hold something are kept, as four bits in their parent, each with
the highest impact inside.  A search follows the rows of all its terms down at
once.  The highest impacts on these paths bound the score of every document in a
range, so the most promising range is opened first, and the search ends when no
range can beat the documents found.

The index has one tree for some thousand documents, in files of the shared folder
and a table that lists them.  It is built once and answers any search.  A task
holds one tree at a time.
"""

from __future__ import annotations

import heapq
import math
import uuid
import zipfile
from collections import Counter
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starling.session import materialize, work_path

#: A tree is closed at the end of the document that reaches so many terms, repeats included.
TREE_TERMS = 1 << 20
#: Trees that a task searches, unless that leaves cores without work.
TREES_PER_TASK = 64
#: Document ranges that are opened in one go.
RANGES_AT_ONCE = 256
#: Items are searched for together until their terms have so many bytes.
ITEM_BYTES = 1 << 22
#: Impacts are whole numbers up to this one.
FULL_IMPACT = 1_000_000

#: ASCII letters in lower case; everything else in ASCII but digits separates terms.
TERM_BYTES = bytes(b if chr(b).isalnum() or b > 127 else 32 for b in range(256)).lower()

#: Where each tree lies, and how many documents it has.
INDEX = "path string, tree int, n_docs long"
ONES = np.array([[bin(cell & (1 << quadrant) - 1).count("1") for quadrant in range(5)] for cell in range(16)])


def terms(text: str | None) -> list[bytes]:
    """Runs of letters, digits and non-ASCII characters, with A-Z in lower case; a null text has none."""
    return (text or "").encode().translate(TERM_BYTES).split()


def term_weight(n_docs: int, holders: int) -> int:
    """How much a term says, by how many documents hold it: never negative."""
    return math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders + 1)))


def impacts(times: np.ndarray, damping: np.ndarray) -> np.ndarray:
    """The part of a term's weight that a document gets: more for repeats, less in long documents."""
    return 1000 * FULL_IMPACT * times // (1000 * times + 12 * damping)


def interleave(numbers: np.ndarray) -> np.ndarray:
    """Numbers below 2**32 with a zero bit before each of their bits."""
    for shift, mask in (
        (16, 0x0000FFFF0000FFFF),
        (8, 0x00FF00FF00FF00FF),
        (4, 0x0F0F0F0F0F0F0F0F),
        (2, 0x3333333333333333),
        (1, 0x5555555555555555),
    ):
        numbers = (numbers | numbers << shift) & mask
    return numbers


class ImpactTree:
    """A K²-treap: nodes level by level, from the root on.

    ``cells`` has four bits for each inner node, one per quadrant; ``peaks`` the
    highest impact in every node.  The nodes on the last level are single cells
    of the grid.
    """

    def __init__(self, depth: int, cells: np.ndarray, peaks: np.ndarray):
        self.depth, self.cells, self.peaks = depth, cells, peaks

    @classmethod
    def build(cls, rows: np.ndarray, columns: np.ndarray, values: np.ndarray) -> ImpactTree:
        """The tree of a grid with ``values`` above zero at different places."""
        depth = max(1, int(max(rows.max(), columns.max())).bit_length())
        place = interleave(rows.astype(np.int64)) << 1 | interleave(columns.astype(np.int64))
        order = np.argsort(place)
        place, peak = place[order], values[order]
        cells, peaks = [], [peak]
        for _ in range(depth):
            first = np.flatnonzero(np.append(True, place[1:] >> 2 != place[:-1] >> 2))
            cells.append(np.bitwise_or.reduceat(1 << (place & 3), first))
            peak, place = np.maximum.reduceat(peak, first), place[first] >> 2
            peaks.append(peak)
        return cls(depth, np.concatenate(cells[::-1]), np.concatenate(peaks[::-1]))

    def pack(self) -> dict[str, np.ndarray]:
        """The arrays to store.  An only child has its parent's peak, so that is left out."""
        bits = (self.cells[:, None] >> np.arange(4) & 1).astype(np.uint8)
        ones = ONES[self.cells, 4]
        peaks = self.peaks[np.append(True, np.repeat(ones > 1, ones))]
        return {"depth": np.array(self.depth), "cells": np.packbits(bits, bitorder="little"), "peaks": peaks.astype("<u4")}

    @classmethod
    def unpack(cls, depth: np.ndarray, cells: np.ndarray, peaks: np.ndarray) -> ImpactTree:
        cells = np.stack([cells & 15, cells >> 4], axis=1).ravel()
        level, levels, at, read = peaks[:1], [peaks[:1]], 0, 1
        for _ in range(int(depth)):
            ones = ONES[cells[at : at + len(level)], 4]
            at += len(level)
            level, own = np.repeat(level, ones), np.repeat(ones > 1, ones)
            n = np.count_nonzero(own)
            level[own] = peaks[read : read + n]
            read += n
            levels.append(level)
        return cls(int(depth), cells[:at], np.concatenate(levels))

    def open(self) -> None:
        """Get ready for searches."""
        ones = ONES[self.cells, 4]
        # A node without cells stands for everything that the tree does not hold.
        self.nothing = len(self.peaks)
        self.below = np.zeros(self.nothing + 1, np.uint8)
        self.below[: len(self.cells)] = self.cells
        self.first = np.zeros(self.nothing + 1, np.int32)
        self.first[: len(self.cells)] = np.cumsum(ones) - ones + 1
        self.highest = np.append(self.peaks, 0).astype(np.int32)

    def best(self, rows: np.ndarray, weights: np.ndarray, k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Columns and scores of all that can be among the ``k`` best, given that a score must reach ``least``.

        A column's score is the sum of its values in ``rows``, times their weights.
        """
        columns, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        start = np.zeros((1, len(rows)), np.int32)
        top = int(self.highest[0]) * int(weights.sum())
        # The best bound of a group of ranges, a number that orders equal ones, their level, bounds, places and nodes.
        groups, n = [(-top, 0, 0, np.array([top]), np.zeros(1, np.int64), start)], 0
        while groups and -groups[0][0] >= least:
            _, _, level, bound, place, nodes = heapq.heappop(groups)
            if len(bound) > RANGES_AT_ONCE:
                order = np.argsort(-bound)
                rest = order[RANGES_AT_ONCE:]
                n += 1
                heapq.heappush(groups, (-int(bound[rest[0]]), n, level, bound[rest], place[rest], nodes[rest]))
                place, nodes = place[order[:RANGES_AT_ONCE]], nodes[order[:RANGES_AT_ONCE]]
            row_half = 2 * (rows >> (self.depth - 1 - level) & 1)
            cells, first = self.below[nodes], self.first[nodes]
            found = []
            for half in (0, 1):
                held = cells >> (row_half + half) & 1
                child = np.where(held, first + ONES[cells, row_half + half], self.nothing).astype(np.int32)
                found.append((self.highest[child].astype(np.int64) @ weights, 2 * place + half, child))
            bound, place, nodes = (np.concatenate(parts) for parts in zip(*found))
            good = bound >= least
            if not good.any():
                continue
            bound, place, nodes = bound[good], place[good], nodes[good]
            if level + 1 < self.depth:
                n += 1
                heapq.heappush(groups, (-int(bound.max()), n, level + 1, bound, place, nodes))
                continue
            columns, scores = np.append(columns, place), np.append(scores, bound)
            if len(scores) >= k:
                least = max(least, int(np.partition(scores, -k)[-k]))
                columns, scores = columns[scores >= least], scores[scores >= least]
        return columns, scores


def index_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", folder: str | None = None) -> DataFrame:
    """Build the index of ``docs``, for any number of searches, and return the stored list of its trees.

    They go into ``folder``, a new one in the shared folder unless given.  A task
    that runs again writes a file of another name; only listed files count.
    Documents without an id or a term are left out and count nowhere; each
    repeated row counts as a document of its own.
    """
    folder = folder or work_path(docs.sparkSession, "search-trees")
    rows = docs.select(F.col(id_col).cast("long"), F.col(text_col)).where(F.col(id_col).isNotNull())

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = [len(terms(t)) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_pydict({"n_docs": [sum(n > 0 for n in sizes)], "n_terms": [sum(sizes)]})

    sizes = rows.mapInArrow(measure, "n_docs long, n_terms long")
    n_docs, n_terms = sizes.agg(F.coalesce(F.sum("n_docs"), F.lit(0)), F.coalesce(F.sum("n_terms"), F.lit(0))).first()

    def packed(doc_ids: list[int], sizes: list[int], words: list[bytes]) -> dict[str, np.ndarray]:
        encoded = pa.array(words, pa.binary()).dictionary_encode()
        n_different = len(encoded.dictionary)
        damping = np.array([75 + 25 * n * n_docs // n_terms for n in sizes])
        document = np.repeat(np.arange(len(sizes)), sizes)
        pairs, times = np.unique(document * n_different + encoded.indices.to_numpy(), return_counts=True)
        document, term = np.divmod(pairs, n_different)
        holders = np.bincount(term)
        # Frequent terms side by side leave most of the grid to rare ones, where it is empty.
        order = np.argsort(-holders, kind="stable")
        row = np.empty(n_different, np.int64)
        row[order] = np.arange(n_different)
        tree = ImpactTree.build(row[term], document, impacts(times, damping[document]))
        ordered = b" ".join(encoded.dictionary.take(pa.array(order)).to_pylist())
        about = {"doc_ids": np.array(doc_ids, "<i8"), "terms": np.frombuffer(ordered, np.uint8), "holders": holders[order].astype("<u4")}
        return about | tree.pack()

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        store.create_dir(path)
        name = f"trees-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex[:8]}.npz"
        doc_ids, sizes, words, trees = [], [], [], []
        with store.open_output_stream(f"{path}/{name}") as file, zipfile.ZipFile(file, "w") as archive:

            def close() -> None:
                for part, values in packed(doc_ids, sizes, words).items():
                    with archive.open(f"{len(trees)}/{part}.npy", "w", force_zip64=True) as out:
                        np.lib.format.write_array(out, values)
                trees.append(len(doc_ids))

            for batch in batches:
                for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                    if found := terms(text.as_py()):
                        doc_ids.append(doc)
                        sizes.append(len(found))
                        words += found
                    if len(words) >= TREE_TERMS:
                        close()
                        doc_ids, sizes, words = [], [], []
            if words:
                close()
        columns = [pa.array([f"{folder}/{name}"] * len(trees), pa.string()), pa.array(range(len(trees)), pa.int32()), pa.array(trees, pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, ["path", "tree", "n_docs"])

    return materialize(rows.mapInArrow(build, INDEX), "search-index")


def _trees(batches: Iterator[pa.RecordBatch]) -> Iterator[Callable[[str], np.ndarray]]:
    """The listed trees one by one; a part of one is only read when it is asked for."""
    for batch in batches:
        for row in batch.to_pylist():
            store, path = fs.FileSystem.from_uri(row["path"])
            with store.open_input_file(path) as file, np.load(file) as parts:
                yield lambda name, parts=parts, tree=row["tree"]: parts[f"{tree}/{name}"]


def _item_blocks(items: DataFrame, item_col: str, text_col: str) -> Iterator[list[tuple[int, int | None, Counter]]]:
    """A number, the id and the terms of each different item, in blocks that a task can hold."""
    block, size = [], 0
    for n, (item, text) in enumerate(items.select(F.col(item_col).cast("long"), text_col).distinct().toLocalIterator()):
        block.append((n, item, Counter(terms(text))))
        size += sum(map(len, block[-1][2]))
        if size >= ITEM_BYTES:
            yield block
            block, size = [], 0
    yield block


def search(index: DataFrame, items: DataFrame, k: int = 20, item_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """The ``k`` best documents for every item: ``item_col``, ``rank``, ``doc_id`` and ``score``.

    A score sums, over the item's terms with repeats, the term's weight times its
    impact in the document.  Documents that share no term with an item are not
    listed; equal scores are ordered by ``doc_id``.  Repeated items are searched
    for once, those with one id and different texts each by themselves; null and
    empty texts find nothing.  A large set of items is searched for in blocks,
    with one pass over the index for each.
    """
    n_docs, n_trees = index.agg(F.coalesce(F.sum("n_docs"), F.lit(0)), F.count("*")).first()
    context = index.sparkSession.sparkContext
    n_tasks = min(n_trees, max(4 * context.defaultParallelism, n_trees // TREES_PER_TASK))
    trees, share = index.repartition(max(1, n_tasks)), context.broadcast

    def find(block: list[tuple[int, int | None, Counter]]) -> DataFrame:
        asked = share({t for _, _, held in block for t in held})

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for part in _trees(batches):
                known = [(t, n) for t, n in zip(part("terms").tobytes().split(), part("holders").tolist()) if t in asked.value]
                columns = zip(*known) if known else [()] * 2
                yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, (pa.binary(), pa.int64()))], ["term", "n"])

        holders = trees.mapInArrow(count, "term binary, n long").groupBy("term").agg(F.sum("n").alias("n"))
        weights = {bytes(r.term): term_weight(n_docs, r.n) for r in holders.collect()}
        wanted = share([(n, item, [(t, times * weights[t]) for t, times in held.items() if t in weights]) for n, item, held in block])

        def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            found = {n: [] for n, _, _ in wanted.value}  # of each item the best scores so far, with their documents
            for part in _trees(batches):
                row = {t: r for r, t in enumerate(part("terms").tobytes().split()) if t in asked.value}
                tree, doc_ids = ImpactTree.unpack(part("depth"), part("cells"), part("peaks")), part("doc_ids")
                tree.open()
                for n, _, weighed in wanted.value:
                    here = [(row[t], w) for t, w in weighed if t in row]
                    if not here:
                        continue
                    least = -found[n][-1][0] if len(found[n]) == k else 1
                    columns, scores = tree.best(*np.array(here, np.int64).T, k, max(1, least))
                    found[n] = sorted([*found[n], *zip((-scores).tolist(), doc_ids[columns].tolist())])[:k]
            rows = [(n, item, doc, -score) for n, item, _ in wanted.value for score, doc in found[n]]
            columns = zip(*rows) if rows else [()] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["n", item_col, "doc_id", "score"])

        return trees.mapInArrow(best, f"n long, {item_col} long, doc_id long, score long")

    found = reduce(DataFrame.union, map(find, _item_blocks(items, item_col, text_col)))
    rank = F.row_number().over(Window.partitionBy("n").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select(item_col, "rank", "doc_id", "score")
