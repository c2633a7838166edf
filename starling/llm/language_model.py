"""A bigram language model whose counts sit in a log-frequency Bloom filter.

The filter does not store counts but answers "has this n-gram been seen at
least 1, 2, 4, 8, ... times?".  Asking until the answer is no gives the count's
power of two.  It takes a few bits per n-gram, whatever the n-gram is, so all
workers can hold it.  A wrong yes is possible, a wrong no is not.

The filter grows with the corpus.  Up to a bound it is sent to all workers; beyond
that every part of the corpus sends its n-grams, once, to the segments of the filter.
A segment learns from them and answers at once.  The answers are the same.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starling.llm.near_duplicates import mix
from starling.session import materialize

#: The filter has a 64-bit word for so many training tokens.
TOKENS_PER_WORD = 16
#: A filter of up to so many words (128 MB) is sent to all workers.
SHARED_WORDS = 1 << 24
#: Segments of the filter are built and asked apart from each other: at least so many, of at most so many words.
SEGMENTS, SEGMENT_WORDS = 256, 1 << 16
#: Exact counts of at most so many frequent words are sent to all workers; those of others are joined.
FREQUENT_WORDS = 1 << 20
#: Weight of the word's own frequency against the counts after the previous word.
PRIOR = 20.0
#: Added to each count, that of unseen words included.
SMOOTHING = 0.1
#: Documents that are scored together, and their bytes where the filter is not shared.
TEXTS_AT_ONCE, PART_BYTES = 500, 1 << 23
#: Documents whose n-grams are counted together.
TEXTS_COUNTED = 2500

START, END = np.uint64(1), np.uint64(2)
STEP = np.uint64(0x9E3779B97F4A7C15)


def tokens(text: str | None) -> np.ndarray:
    """A hash for each word (A-Z in lower case), then the end of the text."""
    words = (text or "").encode().lower().split()
    return np.append(np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)), END)


def pairs(words: np.ndarray) -> np.ndarray:
    """A hash for each token and the one before it."""
    return mix(np.append(START, words[:-1]) * STEP + words)


class LogFrequencyFilter:
    """``words`` is an array of 64-bit words in ``segments`` equal parts."""

    #: The middle of the range of counts for each number of yeses.
    MIDDLES = np.append(0.0, 1.5 * 2.0 ** np.arange(63) - 0.5)

    def __init__(self, words: np.ndarray, segments: int = 1):
        self.words, self.segments = words, segments

    @staticmethod
    def segment(grams: np.ndarray, segments: int) -> np.ndarray:
        """The segment of each gram, by its upper bits."""
        return ((grams >> np.uint64(32)) * np.uint64(segments) >> np.uint64(32)).astype(np.int64)

    @staticmethod
    def probe(grams: np.ndarray, level: int, size: int) -> tuple[np.ndarray, np.ndarray]:
        """The word within a segment of ``size`` words, and the three bits in it, for "at least 2**level"."""
        h = mix(grams + np.full(1, level + 1, np.uint64) * STEP)
        one, six = np.uint64(1), np.uint64(63)
        bits = one << (h & six) | one << (h >> np.uint64(6) & six) | one << (h >> np.uint64(12) & six)
        return ((h >> np.uint64(20)) % np.uint64(size)).astype(np.int64), bits

    def add(self, grams: np.ndarray, counts: np.ndarray, size: int) -> None:
        """Store grams of one segment, which is all that ``words`` holds."""
        level = 0
        while len(grams):
            at, bits = self.probe(grams, level, size)
            np.bitwise_or.at(self.words, at, bits)
            level += 1
            more = counts >> level > 0
            grams, counts = grams[more], counts[more]

    def count(self, grams: np.ndarray) -> np.ndarray:
        """The middle of the range that each gram's count lies in; 0 if it was not seen."""
        return self.MIDDLES[self.levels(grams)]

    def levels(self, grams: np.ndarray) -> np.ndarray:
        """How often the answer is yes for each gram."""
        size = len(self.words) // self.segments
        found, left, level = np.zeros(len(grams), np.int64), np.arange(len(grams)), 0
        base = self.segment(grams, self.segments) * size
        while len(left) and level < 63:
            at, bits = self.probe(grams[left], level, size)
            left = left[self.words[base[left] + at] & bits == bits]
            level += 1
            found[left] = level
        return found


def word_counts(docs: DataFrame, text_col: str) -> DataFrame:
    """``gram`` (a word's hash) and ``n``, summed over all documents.

    Each batch is counted before the shuffle, so a word that stands everywhere
    arrives once per batch.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [tokens(t) for t in batch.column(0).to_pylist()]
            values, n = np.unique(np.concatenate(found), return_counts=True) if found else (np.zeros(0, np.uint64), np.zeros(0, int))
            yield pa.RecordBatch.from_arrays([pa.array(values.view(np.int64)), pa.array(n.astype(np.int64))], ["gram", "n"])

    return docs.select(text_col).mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))


def filter_words(n_tokens: int) -> int:
    """How many 64-bit words a filter for so many training tokens has."""
    return 1 << max(10, (n_tokens // TOKENS_PER_WORD).bit_length())


def filter_segments(n_words: int) -> int:
    return max(SEGMENTS, n_words // SEGMENT_WORDS)


def pack(numbers: np.ndarray) -> bytes:
    """64-bit numbers, all first bytes before all second ones, and so on.

    The upper bytes of sorted or small numbers are mostly equal, so that they
    take next to no room once compressed.
    """
    return numbers.view(np.uint8).reshape(-1, 8).T.tobytes()


def unpack(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view(np.uint64).ravel()


GRAMS_SCHEMA = "part long, segment int, n_words int, grams binary, counts binary"


def packed_grams(part: int, texts: list[np.ndarray], learns: np.ndarray, segments: int) -> pa.RecordBatch:
    """For every segment of the filter the different words, then the different pairs, of
    some texts (as :func:`tokens`), and how often those that are learned from hold each."""
    columns: list[list[np.ndarray]] = []
    for grams in (mix, pairs):
        learned, others = ([grams(t) for t, yes in zip(texts, learns) if yes == want] for want in (True, False))
        known, n = np.unique(np.concatenate([np.zeros(0, np.uint64), *learned]), return_counts=True)
        values = np.union1d(known, np.concatenate(others)) if others else known
        counts = np.zeros(len(values), np.int64)
        counts[np.searchsorted(values, known)] = n
        # Segments follow each other as the grams do.
        ends = np.searchsorted(LogFrequencyFilter.segment(values, segments), np.arange(1, segments))
        columns += [np.split(values, ends), np.split(counts, ends)]
    words, word_n, two, two_n = columns
    return pa.RecordBatch.from_arrays(
        [
            pa.array(np.full(segments, part)),
            pa.array(np.arange(segments, dtype=np.int32)),
            pa.array(np.array([len(w) for w in words], np.int32)),
            pa.array([pack(np.concatenate(both)) for both in zip(words, two)], pa.binary()),
            pa.array([pack(np.concatenate(both)) for both in zip(word_n, two_n)], pa.binary()),
        ],
        ["part", "segment", "n_words", "grams", "counts"],
    )


def build_filter(grams: DataFrame, n_words: int, answer: bool = False) -> DataFrame:
    """Store the words and pairs of ``grams`` (:func:`packed_grams`) in a filter of ``n_words``
    in all, one segment at a time: the ``words`` of each ``segment``.

    With ``answer``, segments are not returned but asked about all their grams. Each row of
    ``grams`` gets its ``answers``: :meth:`LogFrequencyFilter.levels` of pairs, exact counts of
    words, and the negative levels of unknown words. ``vocabulary`` is the number of different words that the segment has learned.
    """
    size = n_words // filter_segments(n_words)

    def store(rows: pa.Table) -> pa.Table:
        packed = [unpack(g) for g in rows["grams"].to_pylist()]
        counts = np.concatenate([unpack(n) for n in rows["counts"].to_pylist()])
        grams, place = np.unique(np.concatenate(packed), return_inverse=True)
        n = np.bincount(place, counts, len(grams)).astype(np.int64)
        part = LogFrequencyFilter(np.zeros(size, np.uint64))
        part.add(grams[n > 0], n[n > 0], size)
        if not answer:
            return pa.table({"segment": rows["segment"][:1], "words": pa.array([part.words.tobytes()], pa.binary())})
        is_word = np.concatenate([np.arange(len(p)) < k for p, k in zip(packed, rows["n_words"].to_pylist())])
        levels = part.levels(grams)
        answers = np.where(is_word, np.where(n > 0, n, -levels)[place], levels[place])
        vocabulary = len(np.unique(place[is_word & (counts > 0)]))
        ends = np.cumsum([len(p) for p in packed])[:-1]
        return pa.table(
            {
                "part": rows["part"],
                "segment": rows["segment"],
                "n_words": rows["n_words"],
                "vocabulary": pa.array(np.full(len(packed), vocabulary)),
                "answers": pa.array([pack(a) for a in np.split(answers, ends)], pa.binary()),
            }
        )

    schema = "part long, segment int, n_words int, vocabulary long, answers binary" if answer else "segment int, words binary"
    return grams.groupBy("segment").applyInArrow(store, schema)


def log_chances(seen: np.ndarray, follows: np.ndarray, starts: np.ndarray, lengths: np.ndarray, total: float) -> np.ndarray:
    """The log10 probability of every token, from the counts of words and of pairs."""
    # A text begins where another one ended.
    before = np.append(0.0, seen[:-1])
    before[starts] = seen[starts + lengths - 1]
    return np.log10((np.minimum(follows, before) + PRIOR * (seen + SMOOTHING) / total) / (before + PRIOR))


def score_by_parts(texts: DataFrame, n_tokens: int, n_parts: int) -> DataFrame:
    """Scores from a filter that is too large to share.

    The corpus is cut into parts. Each asks every segment once about its different
    n-grams; what comes back is in their order, so the n-grams themselves need not.
    """
    n_filter = filter_words(n_tokens)
    segments = filter_segments(n_filter)
    parts = texts.withColumn("part", F.pmod(F.xxhash64("id", "text"), F.lit(n_parts)))

    def ask(part: pa.Table) -> pa.Table:
        found = [tokens(t) for t in part["text"].to_pylist()]
        learns = ~part["held_out"].to_numpy()
        return pa.Table.from_batches([packed_grams(part["part"][0].as_py(), found, learns, segments)])

    def score(part: pa.Table, answered: pa.Table) -> pa.Table:
        found = [tokens(t) for t in part["text"].to_pylist()]
        lengths = np.array([len(f) for f in found])
        starts = np.cumsum(lengths) - lengths
        answered = answered.sort_by("segment")
        answers = [unpack(a).view(np.int64) for a in answered["answers"].to_pylist()]
        n_words = answered["n_words"].to_pylist()
        counts = []
        for grams, got in (
            (mix(np.concatenate(found)), [a[:k] for a, k in zip(answers, n_words)]),
            (np.concatenate([pairs(f) for f in found]), [a[k:] for a, k in zip(answers, n_words)]),
        ):
            different, place = np.unique(grams, return_inverse=True)
            if len(different) != sum(map(len, got)):
                raise RuntimeError("the texts have changed while they were scored; store them first")
            counts.append(np.concatenate(got)[place])
        exact, follows = np.maximum(counts[0], 0), LogFrequencyFilter.MIDDLES[counts[1]]
        seen = np.where(exact > 0, exact, LogFrequencyFilter.MIDDLES[np.maximum(-counts[0], 0)])
        total = n_tokens + SMOOTHING * (sum(answered["vocabulary"].to_pylist()) + 1)
        return pa.table(
            {
                "id": part["id"],
                "held_out": part["held_out"],
                "n_tokens": pa.array(lengths),
                "n_known": pa.array(np.add.reduceat(exact > 0, starts, dtype=np.int64)),
                "base_score": pa.array(np.add.reduceat(np.log10((exact + SMOOTHING) / total), starts)),
                "score": pa.array(np.add.reduceat(log_chances(seen, follows, starts, lengths, total), starts)),
            }
        )

    answers = build_filter(parts.groupBy("part").applyInArrow(ask, GRAMS_SCHEMA), n_filter, True)
    schema = f"id {dict(texts.dtypes)['id']}, held_out boolean, n_tokens long, n_known long, base_score double, score double"
    return parts.groupBy("part").cogroup(answers.groupBy("part")).applyInArrow(score, schema)


def score_documents(docs: DataFrame, learns: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every text by a model of those for which ``learns`` holds.

    Returns per row ``id_col``, ``held_out``, ``n_tokens``, ``n_known`` (tokens
    that the model has seen), ``train_tokens``, ``base_score`` and ``score``:
    the log10 probabilities of the text by word frequencies alone, from exact
    counts, and by the bigram model.  Null texts count as empty: only their end
    is scored.  Rows for which ``learns`` is null are held out.
    """
    texts = docs.select(
        F.col(id_col).alias("id"), F.col(text_col).alias("text"), (~F.coalesce(learns, F.lit(False))).alias("held_out")
    )
    n_words = F.sum(F.when(~F.col("held_out"), F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)) + 1))
    n_parts = F.ceil(F.sum(F.octet_length("text")) / PART_BYTES)
    n_tokens, n_parts = texts.agg(F.coalesce(n_words, F.lit(0)), F.greatest(n_parts, F.lit(1))).first()
    n_filter = filter_words(n_tokens)
    if n_filter > SHARED_WORDS:
        return score_by_parts(texts, n_tokens, n_parts).select(
            F.col("id").alias(id_col), "held_out", "n_tokens", "n_known", F.lit(n_tokens).cast("long").alias("train_tokens"), "base_score", "score"
        )
    training = texts.where("NOT held_out")
    words = word_counts(training, "text")
    words = materialize(words.withColumn("power", F.length(F.bin("n"))), "words")
    powers = {r.power: r.words for r in words.groupBy("power").agg(F.count("*").alias("words")).collect()}
    least, room = 64, FREQUENT_WORDS
    while least > 1 and (room := room - powers.get(least - 1, 0)) >= 0:
        least -= 1
    frequent = words.where(F.col("power") >= least).select("gram", "n").toArrow()
    order = np.argsort(known := frequent["gram"].to_numpy().view(np.uint64))
    segments = filter_segments(n_filter)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_COUNTED):
                found = [tokens(t) for t in batch.column(0).slice(at, TEXTS_COUNTED).to_pylist()]
                yield packed_grams(0, found, np.ones(len(found), bool), segments)

    size = n_filter // segments
    bits = np.zeros(n_filter, np.uint64)
    for row in build_filter(training.select("text").mapInArrow(count, GRAMS_SCHEMA), n_filter).collect():
        bits[row.segment * size : (row.segment + 1) * size] = np.frombuffer(row.words, np.uint64)
    shared = docs.sparkSession.sparkContext.broadcast((known[order], frequent["n"].to_numpy()[order], bits))
    total = n_tokens + SMOOTHING * (sum(powers.values()) + 1)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, counts, bits = shared.value
        count = LogFrequencyFilter(bits, segments).count
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(at, TEXTS_AT_ONCE)
                found = [tokens(t) for t in part.column(1).to_pylist()]
                lengths = np.array([len(f) for f in found])
                starts = np.cumsum(lengths) - lengths
                all_words = np.concatenate(found)
                exact, is_frequent = np.zeros(len(all_words)), np.zeros(len(all_words), bool)
                if len(known):
                    place = np.minimum(np.searchsorted(known, all_words), len(known) - 1)
                    is_frequent = known[place] == all_words
                    exact[is_frequent] = counts[place[is_frequent]]
                base = np.log10((exact + SMOOTHING) / total)
                seen = exact.copy()
                seen[~is_frequent] = count(mix(all_words[~is_frequent]))
                follows = count(np.concatenate([pairs(f) for f in found]))
                scores = log_chances(seen, follows, starts, lengths, total)
                rare = np.add.reduceat(~is_frequent, starts, dtype=np.int64)
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0),
                        part.column(2),
                        pa.array(lengths),
                        pa.array(np.add.reduceat(is_frequent, starts, dtype=np.int64)),
                        pa.array(np.add.reduceat(base, starts)),
                        pa.array(np.add.reduceat(scores, starts)),
                        pa.ListArray.from_arrays(
                            pa.array(np.append(0, np.cumsum(rare)).astype(np.int32)), pa.array(all_words[~is_frequent].view(np.int64))
                        ),
                    ],
                    ["id", "held_out", "n_tokens", "known", "base", "score", "rare"],
                )

    schema = f"id {dict(texts.dtypes)['id']}, held_out boolean, n_tokens long, known long, base double, score double, rare array<long>"
    scored = texts.select("id", "text", "held_out").mapInArrow(score, schema)
    scored = materialize(scored.withColumn("row", F.monotonically_increasing_id()), "scores")
    # Rare words were scored as unseen; add what their exact counts change.
    rare = scored.select("row", F.explode("rare").alias("gram")).join(words.where(F.col("power") < least), "gram")
    gain = F.sum(F.log10((F.col("n") + SMOOTHING) / F.lit(SMOOTHING)))
    rare = rare.groupBy("row").agg(F.count("*").alias("more"), gain.alias("gain"))
    return scored.join(rare, "row", "left").select(
        F.col("id").alias(id_col),
        "held_out",
        "n_tokens",
        (F.col("known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        F.lit(n_tokens).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("gain", F.lit(0.0))).alias("base_score"),
        "score",
    )
