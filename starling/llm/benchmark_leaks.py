"""Finds benchmark items inside documents, small edits included.

An item that stands in a text with at most ``k`` edits, cut into ``k + 1``
pieces, has at least one piece that no edit touched.  So one pass for exact
pieces finds every candidate, and only those places are compared in full, by
bit-parallel edit distance.  A short item is a single piece: texts come close to
it by chance, so it must stand there exactly, between word boundaries.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property, lru_cache, reduce

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Edits that an item may have, as a share of its characters.
MAX_EDITS = 0.1
#: Shorter items may have no edits.
EDITED_FROM = 40
#: Characters of the items that are searched for in one pass over the documents.
ITEM_CHARACTERS = 2_000_000
#: Parts of items whose bit masks a Python worker keeps.
KEPT_MASKS = 20_000


def normal(text: str | None) -> str:
    """Lower case, with single spaces: what edits are counted on."""
    return " ".join((text or "").lower().split())


def distance_within(pattern: str, text: str) -> int:
    """Fewest edits that turn ``pattern`` into some part of ``text`` (Myers' bit vectors).

    Each bit stands for one row of the edit table: whether the cell is one more
    (``plus``) or one less (``minus``) than the one above.
    """
    masks = pattern_masks(pattern)
    full, top = (1 << len(pattern)) - 1, 1 << (len(pattern) - 1)
    plus, minus, score = full, 0, len(pattern)
    least = score
    for c in text:
        equal = masks.get(c, 0)
        diagonal = (((equal & plus) + plus) ^ plus) | equal | minus
        right_plus = minus | ~(diagonal | plus) & full
        right_minus = plus & diagonal
        if right_plus & top:
            score += 1
        elif right_minus & top:
            score -= 1
            least = min(least, score)
        right_plus = right_plus << 1 & full
        right_minus = right_minus << 1 & full
        plus = right_minus | ~(diagonal | right_plus) & full
        minus = right_plus & diagonal
    return least


@lru_cache(KEPT_MASKS)
def pattern_masks(pattern: str) -> dict[str, int]:
    masks: dict[str, int] = {}
    for i, c in enumerate(pattern):
        masks[c] = masks.get(c, 0) | 1 << i
    return masks


def enclosing(piece: int, pieces: int) -> list[tuple[int, int]]:
    """Ranges of pieces around one of them, from its smallest to the whole item,
    as halving the item again and again gives them."""
    first, last, ranges = 0, pieces, []
    while last - first > 1:
        ranges.append((first, last))
        middle = (first + last) // 2
        first, last = (first, middle) if piece < middle else (middle, last)
    return ranges[::-1] or [(0, pieces)]


class PieceIndex:
    """All pieces of some items in one Aho-Corasick automaton.

    It is sent to the workers as the bare items; each worker builds the automaton
    once, for all its tasks.
    """

    def __init__(self, items: list[tuple[int, str]], max_edits: float):
        self.items, self.max_edits = items, max_edits

    def cuts(self, text: str) -> list[int]:
        """Where the pieces of an item start, and its end."""
        n = int(len(text) * self.max_edits) + 1 if len(text) >= EDITED_FROM else 1
        return [len(text) * i // n for i in range(n + 1)]

    @cached_property
    def automaton(self) -> ahocorasick.Automaton:
        pieces: dict[str, list[tuple[int, int]]] = {}
        for k, (_, text) in enumerate(self.items):
            cuts = self.cuts(text)
            for i, (a, b) in enumerate(zip(cuts, cuts[1:])):
                pieces.setdefault(text[a:b], []).append((k, i))
        found = ahocorasick.Automaton()
        for piece, places in pieces.items():
            found.add_word(piece, places)
        found.make_automaton()
        return found

    def edits_at(self, text: str, last: int, item: str, piece: int) -> int | None:
        """Edits of an item whose piece ends at ``last`` in ``text``; None if it is not there.

        If ``n`` pieces hold fewer than ``n`` edits, so does one half of them for
        its own number of pieces.  Hence some untouched piece has few enough edits
        in every range around it, and chance hits end at the smallest range.
        """
        cuts = self.cuts(item)
        start = last + 1 - cuts[piece + 1]
        if len(item) < EDITED_FROM:
            inside = (start > 0 and text[start - 1].isalnum() and item[0].isalnum()) or (text[last + 1 : last + 2].isalnum() and item[-1].isalnum())
            return None if inside else 0
        for first, end in enclosing(piece, len(cuts) - 1):
            part, at, allowed = item[cuts[first] : cuts[end]], start + cuts[first], end - first - 1
            edits = distance_within(part, text[max(0, at - allowed) : at + len(part) + allowed])
            if edits > allowed:
                return None
        return edits

    def search(self, text: str) -> dict[int, int]:
        """Edits of each item that ``text`` holds, at the first place that has it."""
        found: dict[int, int] = {}
        for last, places in self.automaton.iter(text) if self.items else ():
            for k, piece in places:
                item, wanted = self.items[k]
                if item not in found and (edits := self.edits_at(text, last, wanted, piece)) is not None:
                    found[item] = edits
        return found


def item_blocks(items: DataFrame, item_col: str, text_col: str) -> Iterator[list[tuple[int, str]]]:
    """The items that can be searched for, in blocks that a task can hold.

    Items without a word or an id are left out, and repeated ones come once.
    """
    block: dict[tuple[int, str], None] = {}
    size = 0
    for item, text in items.select(F.col(item_col).cast("long"), text_col).toLocalIterator():
        if item is not None and (text := normal(text)) and (item, text) not in block:
            block[item, text] = None
            size += len(text)
        if size >= ITEM_CHARACTERS:
            yield list(block)
            block, size = {}, 0
    yield list(block)


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    max_edits: float = MAX_EDITS,
) -> DataFrame:
    """One row per document and benchmark item in it: ``id_col``, ``item_col``, ``edits``.

    Case and white space do not count.  Items under 40 characters must stand there
    exactly, as whole words, however common those are.  Null and empty items are
    never found; null and empty documents hold none.  Repeated
    documents are reported each time, repeated items once.  A benchmark of any
    size is searched for in blocks, with one pass over the documents for each.
    """
    schema = f"{id_col} {dict(docs.dtypes)[id_col]}, {item_col} long, edits int"
    names = [id_col, item_col, "edits"]

    def search(block: list[tuple[int, str]]) -> DataFrame:
        shared = docs.sparkSession.sparkContext.broadcast(PieceIndex(block, max_edits))

        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index = shared.value
            for batch in batches:
                rows = [
                    (k, item, edits)
                    for k, text in enumerate(batch.column(1).to_pylist())
                    for item, edits in index.search(normal(text)).items()
                ]
                at, found, edits = zip(*rows) if rows else ((), (), ())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(at, pa.int64())), pa.array(found, pa.int64()), pa.array(edits, pa.int32())], names
                )

        return docs.select(id_col, text_col).mapInArrow(find, schema)

    return reduce(DataFrame.union, [search(block) for block in item_blocks(items, item_col, item_text_col)])


def without_leaks(
    docs: DataFrame,
    items: DataFrame,
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    max_edits: float = MAX_EDITS,
) -> DataFrame:
    """The rows of ``docs`` whose text holds no item, by the rules of ``find_leaks``."""
    for block in item_blocks(items, item_col, item_text_col):
        shared = docs.sparkSession.sparkContext.broadcast(PieceIndex(block, max_edits))

        def keep(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            index = shared.value
            for batch in batches:
                clean = [not index.search(normal(t)) for t in batch.column(text_col).to_pylist()]
                yield batch.filter(pa.array(clean, pa.bool_()))

        docs = docs.mapInArrow(keep, docs.schema)
    return docs
