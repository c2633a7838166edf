"""Ratings: latest rating per reviewer and product, support filters, profiles.

Ratings are a long table ``(reviewerID, asin, overall)``.  One product may
hold a large share of all ratings, so nothing here puts one product's
ratings in one task: counts are combined inside tasks before the shuffle,
and the support filters are semi-joins that Spark's adaptive execution can
turn into broadcast joins (the supported-key side is measured at run time)
or split when skewed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starling.session import materialize, remove_made, work_path, write_table

USER, ITEM, RATING, TIME = "reviewerID", "asin", "overall", "unixReviewTime"


def latest_ratings(reviews: DataFrame) -> DataFrame:
    """Each reviewer's most recent rating of each product.

    Among rows with a rating, keep per exact ``(reviewerID, asin)`` the one
    with the greatest ``unixReviewTime``; on equal time the higher rating
    wins.  Arrival order plays no part.

    Rows are combined before the one shuffle: prolific reviewers rate the
    busiest products again and again, so a pair can have many rows.
    """
    rated = reviews.where(F.col(RATING).isNotNull())
    newest = rated.groupBy(USER, ITEM).agg(F.max(F.struct(TIME, RATING)).alias("newest"))
    return newest.select(USER, ITEM, f"newest.{RATING}", f"newest.{TIME}")


def rating_timeline(reviews: DataFrame) -> DataFrame:
    """How each product's ratings stood after every time at which it got one:
    ``(asin, unixReviewTime, n_raters, mean)``, each reviewer's latest rating by then.

    A rating adds a reviewer, or moves the sum by its difference from the one it
    replaces.  These changes are summed per product and time before they are
    accumulated, so a product's window holds one row per time, however many
    reviews it has.
    """
    rated = reviews.where(F.col(RATING).isNotNull())
    standing = rated.groupBy(ITEM, USER, TIME).agg(F.max(RATING).alias("r"))
    before = F.lag("r").over(Window.partitionBy(ITEM, USER).orderBy(TIME))
    changes = standing.select(ITEM, TIME, before.isNull().cast("long").alias("new"), (F.col("r") - F.coalesce(before, F.lit(0.0))).alias("change"))
    by_time = changes.groupBy(ITEM, TIME).agg(F.sum("new").alias("new"), F.sum("change").alias("change"))
    so_far = Window.partitionBy(ITEM).orderBy(TIME)
    n_raters = F.sum("new").over(so_far)
    return by_time.select(ITEM, TIME, n_raters.alias("n_raters"), (F.sum("change").over(so_far) / n_raters).alias("mean"))


def stored_latest_ratings(reviews: DataFrame) -> DataFrame:
    """The latest ratings as a table in the shared folder, for jobs that read
    them more than once."""
    return materialize(latest_ratings(reviews), "latest-ratings")


def _support_filter(ratings: DataFrame, key: str, minimum: int) -> DataFrame:
    supported = ratings.groupBy(key).agg(F.count("*").alias("n")).where(F.col("n") >= minimum).select(key)
    return ratings.join(supported, key, "left_semi").select(*ratings.columns)


def filter_item_support(ratings: DataFrame, min_users: int = 25) -> DataFrame:
    """Ratings of products with at least ``min_users`` ratings (one per user)."""
    return _support_filter(ratings, ITEM, min_users)


def filter_user_support(ratings: DataFrame, min_items: int = 5) -> DataFrame:
    """Ratings of reviewers with at least ``min_items`` ratings."""
    return _support_filter(ratings, USER, min_items)


def filtered_ratings(
    reviews: DataFrame, min_users: int = 25, min_items: int = 5, store: bool = False
) -> DataFrame:
    """Latest ratings, then the product filter, then the reviewer filter, once
    each.  A product may end below ``min_users``; that is intended.

    With ``store=True`` the result is written once to a table in the shared
    folder: the recommender reads it in five places, and each recomputation
    would shuffle every review again.
    """
    latest = stored_latest_ratings(reviews).select(USER, ITEM, RATING)
    filtered = filter_user_support(filter_item_support(latest, min_users), min_items)
    if store:
        filtered = materialize(filtered, "filtered-ratings")
    return filtered


def kcore_ratings(ratings: DataFrame, min_users: int = 25, min_items: int = 5) -> DataFrame:
    """The largest subset where every product has ``min_users`` ratings and
    every reviewer ``min_items``: alternate both filters until a round
    removes nothing.

    Every round but the last removes ratings, so the rounds come to an end.
    Each round's result is written to a table in the shared folder, so the
    plan does not grow with the number of rounds and a lost executor only
    recomputes the current round.  The table of the round before is deleted then.
    """
    spark = ratings.sparkSession
    path = work_path(spark, "kcore-round")
    current = write_table(ratings, path)
    size = current.count()
    while True:
        next_path = work_path(spark, "kcore-round")
        current = write_table(filter_user_support(filter_item_support(current, min_users), min_items), next_path)
        remove_made(spark, path)
        path, new_size = next_path, current.count()
        if new_size == size:
            return current
        size = new_size


def target_frame(spark, targets, item: str = ITEM) -> DataFrame:
    """Requested products as a one-column DataFrame, from a DataFrame or a
    list of product codes."""
    if isinstance(targets, DataFrame):
        return targets.select(F.col(item))
    return spark.createDataFrame([(t,) for t in targets], f"{item} string")


def select_targets(ratings: DataFrame, targets, item: str = ITEM) -> DataFrame:
    """Ratings of the requested products only (exact code match).

    ``targets`` is a DataFrame with an ``asin`` column or a list of codes.
    Unknown or repeated targets change nothing: the semi-join keeps each
    rating at most once.
    """
    wanted = target_frame(ratings.sparkSession, targets, item).distinct()
    return ratings.join(wanted, item, "left_semi").select(*ratings.columns)


select_target_items = select_targets


def present_targets(ratings: DataFrame, targets) -> DataFrame:
    """Distinct requested products that have at least one filtered rating."""
    wanted = target_frame(ratings.sparkSession, targets).distinct()
    return wanted.join(ratings.select(ITEM), ITEM, "left_semi")


def item_means(ratings: DataFrame) -> DataFrame:
    """Mean rating of each product over all its (filtered) ratings."""
    return ratings.groupBy(ITEM).agg(F.avg(RATING).alias("mean"))


def item_profiles(ratings: DataFrame) -> DataFrame:
    """Rows of the utility matrix: per product its ratings, count and mean.

    The ratings list of one product is one array value, so this is for
    export of bounded products; the recommender itself never builds it.
    """
    return ratings.groupBy(ITEM).agg(
        F.count("*").alias("n_raters"),
        F.avg(RATING).alias("mean"),
        F.sort_array(F.collect_list(F.struct(F.col(USER), F.col(RATING)))).alias("ratings"),
    )


def user_profiles(ratings: DataFrame) -> DataFrame:
    """Columns of the utility matrix: per reviewer their ratings and count."""
    return ratings.groupBy(USER).agg(
        F.count("*").alias("n_items"),
        F.sort_array(F.collect_list(F.struct(F.col(ITEM), F.col(RATING)))).alias("ratings"),
    )


def dense_index(values: DataFrame, column: str, index: str) -> DataFrame:
    """Number the distinct values of ``column`` 0, 1, 2, ... in ascending
    (code point) order, without moving all values to one task.

    The distinct values are range-partitioned and sorted; each partition's
    size gives its offset (a small table, one row per partition), and a
    value's index is its offset plus its position inside the partition.
    The numbered values are stored first, so both passes see the same
    positions.
    """
    spark = values.sparkSession
    distinct = values.select(column).where(F.col(column).isNotNull()).distinct()
    n_parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    ordered = materialize(
        distinct.repartitionByRange(n_parts, F.col(column))
        .sortWithinPartitions(column)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id()),
        "dense-index",
    )
    sizes = ordered.groupBy("_pid").agg(F.count("*").alias("_n"), F.min("_pos").alias("_first"))
    offsets = sizes.select(
        "_pid",
        "_first",
        (F.sum("_n").over(_by_pid_unbounded()) - F.col("_n")).alias("_offset"),
    )
    return ordered.join(F.broadcast(offsets), "_pid").select(
        F.col(column),
        (F.col("_offset") + F.col("_pos") - F.col("_first")).cast("bigint").alias(index),
    )


def _by_pid_unbounded():
    # One row per partition: ordering this tiny table in one task is cheap.
    return Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, Window.currentRow)


def utility_matrix_coo(latest: DataFrame, label: str = "ratings") -> DataFrame:
    """Latest ratings as sparse coordinates ``(label, i, j, value)``.

    ``i`` and ``j`` are the 0-based ranks of the reviewer and the product
    among all distinct reviewers and products.
    """
    users = dense_index(latest, USER, "i")
    items = dense_index(latest, ITEM, "j")
    return (
        latest.join(users, USER)
        .join(items, ITEM)
        .select(
            F.lit(label).alias("matrix_label"),
            F.col("i"),
            F.col("j"),
            F.col(RATING).alias("value"),
            F.col(USER),
            F.col(ITEM),
        )
    )
