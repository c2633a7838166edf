"""Near-duplicate documents by DartMinHash signatures.

Every element of a text (a shingle of five words, once for each time it occurs)
is a region of weight one.  Darts that its hash determines land there at random
times; a text looks at all darts up to a time that gives it a fixed number of
them, however long it is.  Each dart belongs to one coordinate of the signature,
which keeps the earliest.  Two texts agree in a coordinate with a probability
equal to their weighted Jaccard similarity.
"""

from __future__ import annotations

import hashlib
import itertools
import math
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from starling.session import materialize

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: At a similarity of 0.8, 24 bands of 6 coordinates miss one pair in 1500.
BANDS, ROWS = 24, 6
COORDINATES = BANDS * ROWS
#: Darts per text for which an empty coordinate is rare.
DARTS = COORDINATES * (math.log(COORDINATES) + 2)
#: Texts are signed together until they have so many words.
WORDS_AT_ONCE = 100_000
#: Elements of a bucket's texts that are compared in one go, and what a short text counts at least.
PACK_BYTES, LEAST_TEXT_BYTES = 65_536, 512
#: Elements of the strays that meet a pack in one go.  They are compared one by one, so more of them fit.
STRAY_PACK_BYTES = 1 << 22

#: Odd multipliers that tell the words of a shingle apart: powers of one number.
PLACES = np.array([pow(0x9E3779B97F4A7C15, k + 1, 1 << 64) for k in range(SHINGLE_WORDS)], np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly (the finalizer of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def elements(texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """The text's number and a hash for each shingle and each time it occurs there.

    A text of fewer than five words is one shingle.
    """
    n_words = np.array([len(words) for words in texts])
    places = np.maximum(n_words, SHINGLE_WORDS)
    gaps = np.cumsum(places - n_words) - (places - n_words)
    hashes = np.zeros(places.sum(), np.uint64)
    crcs = np.fromiter(map(zlib.crc32, itertools.chain.from_iterable(texts)), np.uint64, n_words.sum())
    hashes[np.arange(len(crcs)) + np.repeat(gaps, n_words)] = crcs + np.uint64(1)
    text = np.repeat(np.arange(len(texts)), places)
    n = len(hashes) - SHINGLE_WORDS + 1
    within = text[:n] == text[SHINGLE_WORDS - 1 :]
    shingles = mix(sum(hashes[k : k + n] * PLACES[k] for k in range(SHINGLE_WORDS))[within])
    text = text[:n][within]
    shingles = shingles[np.lexsort((shingles, text))]
    new = np.flatnonzero(np.concatenate([[True], (shingles[1:] != shingles[:-1]) | (text[1:] != text[:-1])]))
    occurrence = np.arange(len(shingles)) - np.repeat(new, np.diff(np.append(new, len(shingles))))
    return text, mix(shingles + occurrence.astype(np.uint64) * PLACES[0])


def signatures(text: np.ndarray, regions: np.ndarray) -> np.ndarray:
    """Per text the earliest dart of each coordinate: its time above, its name below."""
    until = DARTS / np.bincount(text)
    none = np.iinfo(np.uint64).max
    earliest = np.full(len(until) * COORDINATES, none)
    while len(text):
        dart, time, owner = regions, np.zeros(len(regions)), text
        while len(dart):
            # The darts of a region come one after another, at exponential intervals.
            dart = mix(dart + PLACES[1])
            time = time - np.log(((dart >> np.uint64(11)).astype(float) + 1) / 2**53)
            hit = time <= until[owner]
            dart, time, owner = dart[hit], time[hit], owner[hit]
            name = mix(dart ^ PLACES[2])
            # Times under 2**20 in steps of 2**-20; equal steps are told apart by name.
            key = ((time * 2**20).astype(np.uint64) << np.uint64(24)) | (name >> np.uint64(40))
            np.minimum.at(earliest, owner * COORDINATES + (name % np.uint64(COORDINATES)).astype(np.int64), key)
        # Texts with an empty coordinate look at twice as many darts.
        again = (earliest.reshape(-1, COORDINATES).max(axis=1) == none)[text]
        text, regions, until = text[again], regions[again], until * 2
    return earliest.reshape(-1, COORDINATES)


def bands(earliest: np.ndarray) -> np.ndarray:
    """One number for each band of each signature."""
    rows = earliest.reshape(-1, BANDS, ROWS)
    found = np.zeros((len(rows), BANDS), np.uint64) + np.arange(BANDS, dtype=np.uint64)
    for k in range(ROWS):
        found = mix(found * PLACES[0] + rows[:, :, k])
    return found.view(np.int64)


def sign(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Per document with words: ``id``, ``same`` (a digest of its words), ``bands``
    and ``elements`` (32 bits each)."""
    schema = pa.schema([("id", pa.int64()), ("same", pa.string()), ("bands", pa.list_(pa.int64())), ("elements", pa.binary())])

    def signed(ids: list[int], texts: list[list[bytes]]) -> pa.RecordBatch:
        text, regions = elements(texts)
        ends = np.cumsum(np.bincount(text))[:-1]
        columns = [
            ids,
            [hashlib.blake2b(b" ".join(words), digest_size=16).hexdigest() for words in texts],
            list(bands(signatures(text, regions))),
            [part.tobytes() for part in np.split((regions >> np.uint64(32)).astype("<u4"), ends)],
        ]
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, texts, n_words = [], [], 0
        for batch in batches:
            for doc, text in zip(batch.column(0), batch.column(1)):
                words = (text.as_py() or "").lower().encode().split()
                if words:
                    ids.append(doc.as_py())
                    texts.append(words)
                    n_words += len(words)
                if n_words >= WORDS_AT_ONCE:
                    yield signed(ids, texts)
                    ids, texts, n_words = [], [], 0
        if ids:
            yield signed(ids, texts)

    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id IS NOT NULL")
    return texts.mapInArrow(compute, "id long, same string, bands array<long>, elements binary")


@F.pandas_udf(DoubleType())
def similarity(left: pd.Series, right: pd.Series) -> pd.Series:
    """Weighted Jaccard similarity of two sorted element lists."""

    def of(a: bytes, b: bytes) -> float:
        a, b = np.frombuffer(a, "<u4"), np.frombuffer(b, "<u4")
        both = len(np.intersect1d(a, b))
        return both / (len(a) + len(b) - both)

    return pd.Series([of(a, b) for a, b in zip(left, right)], dtype=float)


def components(links: DataFrame) -> DataFrame:
    """``id`` and the least id it is linked to, directly or through others.

    ``links`` has pairs ``a``, ``b``.  Each round ties all neighbours of an id
    to the least of them, larger ones first, then smaller ones, until nothing
    changes; the number of rounds grows with the logarithm of the longest chain.
    """

    def tie(pairs: DataFrame) -> DataFrame:
        least = pairs.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        return pairs.join(least, "a")

    def state(pairs: DataFrame) -> tuple:
        return tuple(pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    pairs = materialize(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct(), "links")
    before = None
    while (now := state(pairs)) != before:
        before = now
        both = pairs.union(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = tie(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        small = tie(large)
        small = small.select(F.col("b").alias("a"), F.col("least").alias("b")).union(small.select("a", F.col("least").alias("b")))
        pairs = materialize(small.where("a > b").distinct(), "links")
    return pairs.select(F.col("a").alias("id"), F.col("b").alias("class_id"))


def connecting_links(pack: pa.Table, strays: pa.Table) -> pa.Table:
    """Pairs ``a``, ``b`` that connect each stray with all texts of the pack that it is near.

    One pair for each part of the pack that is not connected yet is enough, so
    the pairs are no more than the texts.
    """
    ids = pack["id"].to_numpy()
    texts = [np.frombuffer(e, "<u4") for e in pack["elements"].to_pylist()]
    sizes = np.array([len(t) for t in texts], np.int64)
    found = []
    if texts:
        every = np.concatenate(texts)
        order = np.argsort(every, kind="stable")
        every, owner = every[order], np.repeat(np.arange(len(texts)), sizes)[order]
        # Texts near their bucket's leader are connected already.
        part = np.arange(len(texts))
        led = ~pack["apart"].to_numpy()
        part[led] = np.argmax(led)
        for stray, held in zip(strays["id"].to_pylist(), strays["elements"].to_pylist()):
            held = np.frombuffer(held, "<u4")
            low = np.searchsorted(every, held)
            n = np.searchsorted(every, held, "right") - low
            hits = np.arange(n.sum()) + np.repeat(low - np.cumsum(n) + n, n)
            both = np.bincount(owner[hits], minlength=len(texts))
            parts = np.unique(part[both / (sizes + len(held) - both) >= SIMILARITY])
            found += [(stray, ids[p]) for p in parts]
            part[np.isin(part, parts)] = parts.min(initial=len(texts))
    a, b = zip(*found) if found else ((), ())
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def near_duplicate_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``class_id`` of every document: the least id among its near-duplicates.

    Two documents are near-duplicates at a weighted Jaccard similarity of 0.8 or
    more over shingles of five words, without regard to case and white space;
    a class also joins those that only others connect.  A document without words
    or near-duplicates is its own class.  Repeated rows of an id give one row;
    rows without an id give none.

    Equal texts are reduced to one first.  In each bucket of a band the text that
    meets most others leads, and is compared with all of them.  Those near it are
    one class.  The strays that are not are compared with the whole bucket; both
    are split into packs of bounded size for that.  So a bucket of thousands of
    copies costs one comparison for each, and no link within a bucket is missed.
    """
    signed = materialize(sign(docs, id_col, text_col), "signatures")
    size = F.greatest(F.octet_length("elements"), F.lit(LEAST_TEXT_BYTES)).cast("long")
    # Elements are as large as the texts, so they wait until it is known which are compared.
    groups = signed.select("same", "id", "bands", size.alias("size")).groupBy("same")
    texts = groups.agg(F.min("id").alias("id"), F.any_value("bands").alias("bands"), F.any_value("size").alias("size"))
    members = texts.dropDuplicates(["id"]).select("id", "same", "size", F.explode("bands").alias("bucket"))
    n_packs = F.ceil(F.sum("size") / PACK_BYTES)
    shared = members.groupBy("bucket").agg(F.count("*").alias("n"), n_packs.alias("n_packs")).where("n > 1")
    members = materialize(members.join(shared, "bucket"), "buckets")
    meets = members.groupBy("id", "same").agg(F.sum("n").alias("meets"))
    sets = signed.select("id", "same", "elements").join(meets, ["id", "same"]).dropDuplicates(["id", "same"])
    sets = materialize(sets.select("id", "meets", "elements"), "elements")

    first = F.max_by("id", F.struct("meets", -F.col("id")))
    leaders = members.join(sets.select("id", "meets"), "id").groupBy("bucket").agg(first.alias("leader"))
    led = materialize(members.drop("same").join(leaders, "bucket"), "led")
    pairs = led.where("id != leader").select(F.greatest("id", "leader").alias("a"), F.least("id", "leader").alias("b"))
    compared = (
        pairs.distinct()
        .join(sets.select(F.col("id").alias("a"), F.col("elements").alias("left")), "a")
        .join(sets.select(F.col("id").alias("b"), F.col("elements").alias("right")), "b")
    )
    near = compared.select("a", "b", similarity("left", "right").alias("s")).where(F.col("s") >= SIMILARITY)
    near = materialize(near.select("a", "b"), "near")

    both = near.union(near.select("b", "a")).toDF("id", "leader").withColumn("near", F.lit(True))
    apart = F.col("near").isNull() & (F.col("id") != F.col("leader"))
    # In a bucket of two, the leader has met the only other text.
    judged = led.where("n > 2").join(both, ["id", "leader"], "left").select("bucket", "n_packs", "id", "size", apart.alias("apart"))
    judged = materialize(judged, "judged")
    n_stray_packs = F.ceil(F.sum("size") / STRAY_PACK_BYTES).alias("n_stray_packs")
    unsettled = judged.join(judged.where("apart").groupBy("bucket").agg(n_stray_packs), "bucket")
    packed = unsettled.join(sets.select("id", "elements"), "id")

    def one(n: str) -> Column:
        return F.pmod(F.xxhash64("id", F.lit(n)), n)

    def each(n: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))

    # Every pack of a bucket meets every pack of its strays.
    meeting = ["bucket", "pack", "stray_pack"]
    packs = packed.select("bucket", one("n_packs").alias("pack"), each("n_stray_packs").alias("stray_pack"), "id", "apart", "elements")
    strays = packed.where("apart").select("bucket", each("n_packs").alias("pack"), one("n_stray_packs"), "id", "elements")
    strays = strays.toDF(*meeting, "id", "elements")
    met = packs.groupBy(*meeting).cogroup(strays.groupBy(*meeting))

    least = signed.groupBy("same").agg(F.min("id").alias("b"))
    same = signed.join(least, "same").select(F.col("id").alias("a"), "b")
    classes = components(same.union(near).union(met.applyInArrow(connecting_links, "a long, b long")))
    ids = docs.select(F.col(id_col).cast("long").alias("id")).where("id IS NOT NULL").distinct()
    return ids.join(classes, "id", "left").select(F.col("id").alias(id_col), F.coalesce("class_id", "id").alias("class_id"))


def one_of_each_class(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` with the least id of their class, one row for each.

    Rows without an id belong to no class and all stay.
    """
    classes = near_duplicate_classes(docs, id_col, text_col)
    first = classes.where(F.col(id_col) == F.col("class_id")).select(id_col)
    kept = docs.join(first, id_col, "left_semi").dropDuplicates([id_col])
    return kept.union(docs.where(F.col(id_col).isNull()))
