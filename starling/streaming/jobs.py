"""Streaming jobs: the batch jobs kept current as rows arrive.

Every job reads a stream, keeps its state in Spark's checkpointed state
store, in per-batch snapshots (:mod:`starling.streaming.snapshots`) or, for
the latest-ratings table, in per-batch deltas with periodic compaction, and
can be stopped and restarted from its checkpoint without losing or
double-counting rows.  ``start_*`` functions start a query and return it;
the default trigger processes everything available and stops, which suits
scheduled runs over files that keep arriving.

Whatever the batching, the final answer equals the batch job on the whole
input.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starling.functions.text import explode_values, tokens, with_letter_counts, words
from starling.operators import association as A
from starling.operators import ratings as R
from starling.operators.sampling import mean_std, sample_keys_hash
from starling.operators.text import finish_letter_stats, letter_sums, rank_top
from starling.session import remove_made
from starling.sources.tables import REVIEW_FIELDS
from starling.streaming.snapshots import complete_batches, latest_batch, read_latest, snapshot_path, write_snapshot

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"

MEAN_STD_SCHEMA = "n bigint, mean double, std double"
WORD_COUNT_SCHEMA = "word string, n bigint"
LETTER_STATS_SCHEMA = "letter string, s bigint, ss bigint, n_docs bigint, mean double, std double"
VOCAB_SCHEMA = "rank int, token string, n bigint"
ITEM_SUPPORT_SCHEMA = "asin string, n_raters bigint"
LATEST_SCHEMA = "reviewerID string, asin string, overall double, unixReviewTime bigint"
PREDICTION_SCHEMA = "asin string, reviewerID string, prediction double"
RANKING_SCHEMA = "model string, direction string, rank int, term string, beta double, p_corrected double"
TERM_STATE_SCHEMA = (
    "token string, c bigint, sx double, sxx double, sxy double, sxv double, "
    "N bigint, sy double, syy double, sv double, svv double, syv double"
)


def _start(stream: DataFrame, checkpoint: str, mode: str, batch_fn=None, trigger: dict | None = None):
    writer = stream.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.foreachBatch(batch_fn).start()


def _publish(out_root: str, finish=None):
    def publish(batch: DataFrame, batch_id: int) -> None:
        write_snapshot(finish(batch) if finish else batch, out_root, batch_id)

    return publish


# --- running statistics, constant state -------------------------------------


def start_mean_std(stream: DataFrame, value: str, out_root: str, checkpoint: str, trigger=None) -> StreamingQuery:
    """Running count, mean and population deviation of ``value``.  The state
    is one aggregation buffer, whatever the input size."""
    return _start(mean_std(stream, value), checkpoint, "complete", _publish(out_root), trigger)


def start_sample_stats(
    stream: DataFrame,
    key: str,
    value: str,
    out_root: str,
    checkpoint: str,
    percent: float = 0.01,
    seed: int = 42,
    bucket: int = 0,
    trigger=None,
) -> StreamingQuery:
    """Running statistics over the hash sample of keys, in constant state.

    The seed and bucket must stay the same across restarts of one checkpoint.
    """
    sampled = sample_keys_hash(stream, key, percent, seed, bucket)
    return _start(mean_std(sampled, value), checkpoint, "complete", _publish(out_root), trigger)


# --- row forwarding ----------------------------------------------------------


def start_hash_sample_rows(
    stream: DataFrame, key: str, out_path: str, checkpoint: str, percent=0.01, seed=42, bucket=0, trigger=None
) -> StreamingQuery:
    """Append the rows of hash-sampled keys to a Parquet sink; no state.

    The file sink and its log make the output exactly-once across restarts.
    """
    sampled = sample_keys_hash(stream, key, percent, seed, bucket)
    return (
        sampled.writeStream.format("parquet")
        .outputMode("append")
        .option("path", out_path)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def start_dedup_load(stream: DataFrame, key: str, out_path: str, checkpoint: str, trigger=None) -> StreamingQuery:
    """Append rows to a Parquet table, dropping any row whose ``key`` was
    already loaded in this or an earlier batch.

    The set of loaded keys lives in the checkpointed state store, so a restart
    neither reloads nor loses rows.  Exact de-duplication keeps every key, on disk.
    """
    writer = (
        stream.dropDuplicates([key])
        .writeStream.format("parquet")
        .outputMode("append")
        .option("path", out_path)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
    )
    with state_on_disk(stream.sparkSession):
        return writer.start()


# --- text statistics ---------------------------------------------------------


def start_word_count(stream: DataFrame, out_root: str, checkpoint: str, text="reviewText", trigger=None):
    """Word counts kept current; state is one count per distinct word."""
    word, found = explode_values(words(text), "word")
    counts = stream.where(F.col(text).isNotNull()).select(word).where(found).groupBy("word").agg(F.count("*").alias("n"))
    return _start(counts, checkpoint, "complete", _publish(out_root), trigger)


def start_letter_stats(stream: DataFrame, out_root: str, checkpoint: str, text="reviewText", trigger=None):
    """Per-letter statistics kept current; state is 26 rows."""
    per_letter = letter_sums(with_letter_counts(stream, text))
    return _start(per_letter, checkpoint, "complete", _publish(out_root, finish_letter_stats), trigger)


def start_top_vocabulary(
    stream: DataFrame, out_root: str, checkpoint: str, k: int = 1000, text="reviewText", rating="overall", trigger=None
):
    """The ``k`` most frequent tokens of rated reviews, re-ranked after every
    batch from the running per-token counts."""
    token, found = explode_values(tokens(text), "token")
    rated = stream.where(F.col(text).isNotNull() & F.col(rating).isNotNull())
    counts = rated.select(token).where(found).groupBy("token").agg(F.count("*").alias("n"))
    return _start(counts, checkpoint, "complete", _publish(out_root, lambda df: rank_top(df, "token", "n", k)), trigger)


# --- ratings -----------------------------------------------------------------


@contextmanager
def state_on_disk(spark):
    """Queries started inside keep their state in RocksDB, on the executors' disks
    and in the checkpoint, instead of in memory.  A restarted query keeps the
    store that its checkpoint was made with."""
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        yield
    finally:
        spark.conf.set(STATE_STORE, before)


def start_item_support(stream: DataFrame, out_root: str, checkpoint: str, trigger=None, compact_every: int = 10) -> StreamingQuery:
    """Distinct reviewers per product kept current; :func:`read_item_support` reads them.

    The state store remembers every ``(asin, reviewerID)`` pair seen, so
    repeats, re-reviews and late rows pass only once, and the count of every
    product.  A batch writes the new counts of the products that it changed,
    and nothing else.
    """
    pairs = stream.where(F.col("overall").isNotNull()).select("asin", "reviewerID").dropDuplicates(["asin", "reviewerID"])
    counts = pairs.groupBy("asin").agg(F.count("*").alias("n_raters"))

    def write(batch: DataFrame, batch_id: int) -> None:
        add_delta(batch, out_root, batch_id, read_item_support, compact_every)

    with state_on_disk(stream.sparkSession):
        return _start(counts, checkpoint, "update", write, trigger)


def read_item_support(spark, root: str, upto: int | None = None, base_before: int | None = None) -> DataFrame:
    """The counts kept by :func:`start_item_support`.  They only grow, so a
    product's newest count is its largest."""
    stored = read_merged(spark, root, ITEM_SUPPORT_SCHEMA, upto, base_before)
    return stored.groupBy("asin").agg(F.max("n_raters").alias("n_raters"))


def add_delta(rows: DataFrame, root: str, batch_id: int, read, compact_every: int) -> None:
    """Write a batch's rows as a delta of the table that ``read`` merges, fold
    all deltas into a new base every ``compact_every`` batches, and delete in
    the batch after it, when no replay can need it, what the base superseded."""
    spark = rows.sparkSession
    write_snapshot(rows, f"{root}/deltas", batch_id)
    if batch_id % compact_every == 0:
        expire_superseded(spark, root, before=batch_id)
    if (batch_id + 1) % compact_every == 0:
        # A replayed batch must not read the base that it overwrites.
        write_snapshot(read(spark, root, upto=batch_id, base_before=batch_id), f"{root}/base", batch_id)


def read_merged(spark, root: str, schema: str, upto: int | None = None, base_before: int | None = None) -> DataFrame:
    """The newest base and all later deltas, one below the other.

    ``upto`` leaves out later batches, and ``base_before`` the bases of that
    batch and later ones."""
    if base_before is None and upto is not None:
        base_before = upto + 1
    base_id = latest_batch(spark, f"{root}/base", base_before)
    base = read_latest(spark, f"{root}/base", schema, base_before)
    deltas = [
        snapshot_path(f"{root}/deltas", b)
        for b in complete_batches(spark, f"{root}/deltas")
        if (base_id is None or b > base_id) and (upto is None or b <= upto)
    ]
    return base.unionByName(spark.read.schema(schema).parquet(*deltas)) if deltas else base


def read_latest_ratings(spark, root: str, upto: int | None = None, base_before: int | None = None) -> DataFrame:
    """The merged latest-ratings table kept by :func:`start_upsert_latest`:
    the newest compacted base plus every later batch delta, reduced to the
    latest rating per ``(reviewerID, asin)``."""
    return R.latest_ratings(read_merged(spark, root, LATEST_SCHEMA, upto, base_before))


def expire_superseded(spark, root: str, before: int | None = None) -> list[tuple[str, str, int, bool]]:
    """Delete what the newest base of a table with deltas has superseded: older
    bases, and the deltas up to its batch.

    Returns each base and delta that existed (folder, path, batch) and whether
    it was deleted.  Without a base nothing is superseded.  Only folders that this
    process has written are deleted; those of earlier runs are listed as kept.
    With ``before``, bases of that batch and later ones supersede nothing yet.
    """
    newest = latest_batch(spark, f"{root}/base", before)
    found = []
    for folder in ("base", "deltas"):
        for b in complete_batches(spark, f"{root}/{folder}"):
            path = snapshot_path(f"{root}/{folder}", b)
            superseded = newest is not None and (b < newest or (b == newest and folder == "deltas"))
            found.append((folder, path, b, superseded and remove_made(spark, path)))
    return found


def expire_latest_ratings(spark, root: str, before: int | None = None) -> DataFrame:
    """Delete the superseded parts of the table that :func:`read_latest_ratings`
    reads, by the rules of :func:`expire_superseded`, and report on all parts:
    ``kind`` (``snapshot`` or ``delta``), ``batch_id``, ``n_ratings`` and
    ``status`` (``deleted`` or ``kept``)."""
    paths = [snapshot_path(f"{root}/{folder}", b) for folder in ("base", "deltas") for b in complete_batches(spark, f"{root}/{folder}")]
    sizes = {}
    if paths:
        parts = [F.regexp_extract("_metadata.file_path", r"([^/]+)/batch(?:=|%3D)(\d+)/[^/]+$", g) for g in (1, 2)]
        stored = spark.read.schema(LATEST_SCHEMA).parquet(*paths).groupBy(*parts).agg(F.count("*"))
        sizes = {(folder, int(b)): n for folder, b, n in stored.collect()}
    rows = [
        ("snapshot" if folder == "base" else "delta", b, sizes.get((folder, b), 0), "deleted" if deleted else "kept")
        for folder, _, b, deleted in expire_superseded(spark, root, before)
    ]
    return spark.createDataFrame(rows, "kind string, batch_id bigint, n_ratings bigint, status string")


def start_upsert_latest(
    stream: DataFrame, out_root: str, checkpoint: str, trigger=None, on_update=None, compact_every: int = 10
):
    """Merge each batch into a table of latest ratings keyed by
    ``(reviewerID, asin)``: a row replaces the stored one only when newer, or
    as new with a higher rating.  Merging is idempotent, so late rows,
    repeats and replayed batches change nothing.

    Merge-on-read: each batch writes only its own latest rows (a delta keyed
    by batch id), so a batch costs in proportion to its size, not the
    table's; every ``compact_every`` batches the deltas are folded into a new
    base.  :func:`read_latest_ratings` reads the merged table.  What a base has
    superseded is deleted in the batch after it, when no replay can need it, so
    the table takes at most about twice its size and ``compact_every`` deltas.
    ``on_update(latest, batch_id)``, if given, runs after each batch with the
    merged table (used to republish predictions).
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        add_delta(R.latest_ratings(batch), out_root, batch_id, read_latest_ratings, compact_every)
        if on_update is not None:
            on_update(read_latest_ratings(spark, out_root, upto=batch_id), batch_id)

    rated = stream.where(F.col(R.RATING).isNotNull()).select(R.USER, R.ITEM, R.RATING, R.TIME)
    return _start(rated, checkpoint, "append", merge, trigger)


def start_recommend_targets(
    stream: DataFrame, targets: DataFrame, latest_root: str, out_root: str, checkpoint: str, trigger=None
):
    """Keep latest ratings current and republish the target predictions after
    every batch, computed from the merged ratings."""
    from starling.plans.recommend import recommend

    def republish(latest: DataFrame, batch_id: int) -> None:
        write_snapshot(recommend(latest, targets), out_root, batch_id)

    return start_upsert_latest(stream, latest_root, checkpoint, trigger, on_update=republish)


# --- word-rating association -------------------------------------------------


def start_word_rating_association(
    stream: DataFrame,
    state_root: str,
    out_root: str,
    checkpoint: str,
    k: int = 1000,
    extremes: int = 20,
    tests: int = 1000,
    trigger=None,
) -> StreamingQuery:
    """Re-rank the words most tied to ratings after every batch.

    The state is additive per token (occurrences and the sums the fits need)
    plus one global row, so any token can enter the vocabulary later and the
    final ranking equals the batch analysis.  Each batch writes a new state
    snapshot (previous + batch) and the ranking computed from it.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        previous = read_latest(spark, state_root, TERM_STATE_SCHEMA, before=batch_id)
        contribution = A.token_sums(A.review_observations(batch))
        write_snapshot(A.merge_token_sums(previous, contribution), state_root, batch_id)
        state = read_latest(spark, state_root, TERM_STATE_SCHEMA)
        write_snapshot(A.extreme_terms(A.fits_from_token_sums(state, k, tests), extremes), out_root, batch_id)

    return _start(stream.select(*REVIEW_FIELDS), checkpoint, "append", merge, trigger)
