"""Small inputs built here, with answers worked out by hand."""

from __future__ import annotations

import math
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from starling.functions.hashing import bucket_count, exact_sample_size, key_hash
from starling.functions.numeric import student_t_two_sided_p
from starling.operators import ratings as R
from starling.operators import sampling as SM
from starling.operators import text as T
from starling.operators.matrix import matrix_to_coo
from starling.operators.sets import set_difference, set_difference_once_only
from starling.plans.recommend import holdout_error, recommend

REVIEW_DDL = "reviewerID string, asin string, overall double, verified boolean, unixReviewTime bigint, reviewText string"


def reviews(spark, texts, ratings=None, flags=None):
    rows = []
    for i, t in enumerate(texts):
        r = ratings[i] if ratings else 5.0
        v = flags[i] if flags else True
        rows.append((f"u{i}", "p", r, v, 100, t))
    return spark.createDataFrame(rows, REVIEW_DDL)


# --- text --------------------------------------------------------------------


def test_word_count_keeps_punctuation_and_ignores_case(spark):
    df = reviews(spark, ["Red fox, red  FOX", "a red box", "", None])
    got = {r["word"]: r["n"] for r in T.word_count(df).collect()}
    assert got == {"red": 3, "fox,": 1, "fox": 1, "a": 1, "box": 1}


def test_word_count_splits_on_unicode_white_space(spark):
    df = reviews(spark, ["a b c\td\ne\x1cf\x85g　h  i"])
    got = sorted(r["word"] for r in T.word_count(df).collect())
    assert got == list("abcdefghi")


def test_tokens_follow_the_pattern(spark):
    df = reviews(spark, ["Don't BUY: #1 @Bob's re-run, \"café\" 3.5 y'allses"])
    got = T.tokenize_reviews(df).collect()[0]["tokens"]
    assert got == ["don't", "buy", "#1", "@bob's", "re-run", ",", '"', "caf", '"', "3", ".", "5", "y'all", "ses"]


def test_tokens_of_blank_and_colon_text_are_empty(spark):
    df = reviews(spark, ["", "   ", ":::"])
    assert [r["tokens"] for r in T.tokenize_reviews(df).collect()] == [[], [], []]


def test_letter_stats_known_values(spark):
    df = reviews(spark, ["Red fox, red  FOX", "a red box", ""])
    got = {r["letter"]: (r["s"], r["ss"], r["n_docs"], r["mean"], r["std"]) for r in T.letter_stats(df).collect()}
    assert len(got) == 26
    assert got["a"] == (1, 1, 3, 0.33, 0.47)
    assert got["o"] == (3, 5, 3, 1.0, 0.82)
    assert got["r"] == (3, 5, 3, 1.0, 0.82)
    assert got["z"] == (0, 0, 3, 0.0, 0.0)


def test_letter_stats_without_documents_has_26_null_rows(spark):
    df = reviews(spark, [None])
    rows = T.letter_stats(df).collect()
    assert len(rows) == 26
    assert all(r["n_docs"] == 0 and r["s"] == 0 and r["mean"] is None and r["std"] is None for r in rows)


def test_letter_counts_ignore_accents_and_case(spark):
    df = reviews(spark, ["Éclair ÀB b"])
    got = {r["letter"]: r["n"] for r in T.letter_counts(df).collect()}
    assert got["b"] == 2 and got["c"] == 1 and got["a"] == 1 and got["e"] == 0 and sum(got.values()) == 7


def test_top_vocabulary_breaks_ties_by_token(spark):
    df = reviews(spark, ["b a c", "c b", "z"])
    got = [(r["rank"], r["token"], r["n"]) for r in T.top_vocabulary(df, k=3).collect()]
    assert got == [(1, "b", 2), (2, "c", 2), (3, "a", 1)]


def test_approx_top_vocabulary_within_error_bound(spark):
    texts = [" ".join(["w%d" % (i % 37)] * (1 + i % 5) + ["common"] * 3) for i in range(400)]
    df = reviews(spark, texts).repartition(4)
    eps = 0.01
    exact = {r["token"]: r["n"] for r in T.token_count(df).collect()}
    total = sum(exact.values())
    got = {r["token"]: r["estimate"] for r in T.approx_top_vocabulary(df, k=10, eps=eps).collect()}
    c_k = sorted(exact.values(), reverse=True)[9]
    assert len(got) == 10
    for tok, est in got.items():
        assert abs(est - exact[tok]) <= eps * total
        assert exact[tok] >= c_k - eps * total
    for tok, c in exact.items():
        if c > c_k + eps * total:
            assert tok in got


# --- regression --------------------------------------------------------------

REGRESSION_ROWS = [
    ("Good good fit!", 5.0, True),
    ("good, but slow", 4.0, True),
    ("slow slow bad.", 1.0, False),
    ("bad fit", 2.0, True),
    ("Good.", 5.0, False),
    ("not good not bad", 3.0, False),
]

EXPECTED_FITS = {
    ("good", "simple"): (4, 0.958514, 6.725382, 0.002546),
    ("good", "controlled"): (3, 0.958514, 9.391486, 0.002558),
    ("bad", "simple"): (4, -0.800000, -2.666667, 0.056000),
    ("bad", "controlled"): (3, -0.800000, -2.488684, 0.088587),
    ("slow", "simple"): (4, -0.585540, -1.444630, 0.222068),
    ("slow", "controlled"): (3, -0.563582, -1.183868, 0.321723),
}


def regression_reviews(spark, extra=()):
    rows = [(f"u{i}", "p", r, v, 100, t) for i, (t, r, v) in enumerate(list(REGRESSION_ROWS) + list(extra))]
    return spark.createDataFrame(rows, REVIEW_DDL)


def z(a):
    return (a - a.mean()) / a.std()


@pytest.mark.parametrize(
    "t,df,p", [(0.0, 5, 1.0), (1.0, 1, 0.5), (2.0, 2, 0.183503), (12.0, 396, 1.646514e-28)]
)
def test_student_t_p_values(spark, t, df, p):
    got = spark.range(1).select(student_t_two_sided_p(F.lit(t), F.lit(df)).alias("p")).collect()[0]["p"]
    assert got == pytest.approx(p, rel=1e-5)


# --- recommender -------------------------------------------------------------

GRID = {
    "u1": {"A": 5, "B": 5, "C": 4, "D": 1, "E": 3},
    "u2": {"A": 3, "B": 2, "C": 3, "D": 4, "E": 3},
    "u3": {"A": 1, "B": 2, "C": 1, "D": 5, "E": 3},
    "u4": {"B": 4, "C": 5, "D": 2},
    "u5": {"B": 3, "D": 3},
    "u6": {"B": 1, "Z": 5},
}


def grid_reviews(spark):
    rows = [(u, i, float(r), True, 200, "x") for u, items in GRID.items() for i, r in items.items()]
    rows.append(("u1", "A", 1.0, True, 100, "x"))  # an older rating, superseded
    return spark.createDataFrame(rows, REVIEW_DDL)


def test_latest_rating_prefers_newer_then_higher(spark):
    df = spark.createDataFrame(
        [("u", "p", 1.0, True, 300, None), ("u", "p", 5.0, True, 100, None), ("u", "p", 2.0, True, 300, None),
         ("v", "p", None, True, 900, None)],
        REVIEW_DDL,
    )
    got = [(r["reviewerID"], r["overall"], r["unixReviewTime"]) for r in R.latest_ratings(df).collect()]
    assert got == [("u", 2.0, 300)]


def test_recommend_pipeline_on_grid_with_lower_thresholds(spark, monkeypatch):
    from starling.plans import recommend as plan

    monkeypatch.setattr(plan, "MIN_USERS", 3)
    monkeypatch.setattr(plan, "MIN_ITEMS", 2)
    targets = spark.createDataFrame([("A",)], "asin string")
    got = [(r["asin"], r["reviewerID"], r["prediction"]) for r in recommend(grid_reviews(spark), targets).collect()]
    assert got == [("A", "u4", 4.51)]
    as_list = recommend(grid_reviews(spark), ["A", "A", "missing"]).collect()
    assert [(r["asin"], r["reviewerID"], r["prediction"]) for r in as_list] == [("A", "u4", 4.51)]


def test_kcore_reaches_a_fixed_point(spark):
    rows = [(f"u{u}", f"i{i}", 3.0) for u in range(6) for i in range(6) if (u + i) % 4 != 0]
    rows += [("lonely", "i0", 4.0), ("u0", "rare", 2.0)]
    ratings = spark.createDataFrame(rows, "reviewerID string, asin string, overall double")
    core = R.kcore_ratings(ratings, min_users=4, min_items=4)
    items = core.groupBy("asin").count().collect()
    users = core.groupBy("reviewerID").count().collect()
    assert all(r["count"] >= 4 for r in items) and all(r["count"] >= 4 for r in users)
    assert R.filter_item_support(core, 4).count() == core.count() == R.filter_user_support(core, 4).count()
    # Brute force: alternate the filters in plain Python.
    kept = set((u, i) for u, i, _ in rows)
    while True:
        by_i, by_u = {}, {}
        for u, i in kept:
            by_i[i] = by_i.get(i, 0) + 1
        step = {(u, i) for u, i in kept if by_i[i] >= 4}
        for u, i in step:
            by_u[u] = by_u.get(u, 0) + 1
        step = {(u, i) for u, i in step if by_u[u] >= 4}
        if step == kept:
            break
        kept = step
    assert {(r["reviewerID"], r["asin"]) for r in core.collect()} == kept


def test_dense_index_numbers_in_code_point_order(spark):
    df = spark.createDataFrame([(v,) for v in ["b", "a", "B", "é", "a", "z"]], "k string").repartition(3)
    got = {r["k"]: r["i"] for r in R.dense_index(df, "k", "i").collect()}
    assert got == {"B": 0, "a": 1, "b": 2, "z": 3, "é": 4}


def test_holdout_error_reports_one_row(spark):
    row = holdout_error(grid_reviews(spark)).collect()[0]
    assert row["n_heldout"] == 6 and 0 <= row["n_predicted"] <= row["n_heldout"]


# --- sampling ----------------------------------------------------------------

VALUES = {"a": [10, 20], "b": [30], "c": [40, 50, 60], "d": [-10, 0]}


def kv(spark):
    rows = [(k, float(v)) for k, vs in VALUES.items() for v in vs] + [(None, 99.0), ("a", None)]
    return spark.createDataFrame(rows, "k string, v double")


def stats(df):
    r = SM.mean_std(df, "v").collect()[0]
    return r["n"], r["mean"], r["std"]


def test_hash_order_of_fixture_keys(spark):
    df = spark.createDataFrame([(k,) for k in "abcd"], "k string")
    got = [r["k"] for r in df.orderBy(key_hash(F.col("k"))).collect()]
    assert got == ["c", "b", "d", "a"]


def test_bucket_count_rule():
    assert bucket_count(0.02) == 50 and bucket_count(0.005) == 200 and bucket_count(0.03) == 33
    assert bucket_count(0.6) == 1 and exact_sample_size(7, 0.5) == 3


@pytest.mark.parametrize(
    "kind,percent,bucket,expected",
    [
        ("hash", 1.0, 0, (8, 25.0, 22.912878)),
        ("exact", 1.0, 0, (8, 25.0, 22.912878)),
        ("exact", 0.5, 0, (4, 45.0, 11.180340)),
        ("exact", 0.1, 0, (0, None, None)),
        ("hash", 0.5, 0, (5, 36.0, 18.547237)),
        ("hash", 0.5, 1, (3, 6.666667, 16.996732)),
    ],
)
def test_sampler_fixture(spark, kind, percent, bucket, expected):
    df = kv(spark)
    if kind == "hash":
        got = stats(SM.sample_keys_hash(df, "k", percent, 42, bucket))
    else:
        got = stats(SM.sample_keys_exact(df, "k", percent, 42))
    assert got[0] == expected[0]
    for g, e in zip(got[1:], expected[1:]):
        assert (g is None and e is None) or g == pytest.approx(e, abs=1e-6)


def test_hash_buckets_partition_the_keys(spark):
    df = kv(spark)
    rows = SM.hash_bucket_stats(df, "k", "v", 0.5).collect()
    assert [r["bucket"] for r in rows] == [0, 1]
    assert sum(r["n_keys"] for r in rows) == 4 and sum(r["n"] for r in rows) == 8


def test_exact_sample_with_many_keys_uses_whole_prefixes(spark):
    df = spark.range(20000).select(F.format_string("k%05d", "id").alias("k"), F.col("id").cast("double").alias("v"))
    sample = SM.sample_keys_exact(df, "k", 0.013)
    keys = [r["k"] for r in sample.select("k").distinct().collect()]
    assert len(keys) == 260
    expected = [r["k"] for r in df.select("k", key_hash(F.col("k")).alias("h")).orderBy("h", "k").limit(260).collect()]
    assert sorted(keys) == sorted(expected)


def test_approx_distinct_within_five_percent(spark):
    df = spark.range(50000).select((F.col("id") % 12345).cast("string").alias("k"))
    est = SM.approx_distinct(df, "k").collect()[0]["estimate"]
    assert abs(est - 12345) <= 0.05 * 12345


# --- sets and matrices -------------------------------------------------------


def test_set_difference_rules(spark):
    sets = spark.createDataFrame(
        [(1, "R", ["0", "1", "2", "2", "3", "", None]), (2, "S", ["3"]), (3, "r", ["1"]), (4, "R", None), (5, "T", [])],
        "chunk_id bigint, set_label string, elements array<string>",
    )
    assert sorted(r["element"] for r in set_difference(sets).collect()) == ["", "0", "2"]
    assert sorted(r["element"] for r in set_difference_once_only(sets).collect()) == ["", "0"]


def test_matrix_to_coo_drops_zeros(spark):
    m = spark.createDataFrame(
        [(0, "A", [0.0, 2.0]), (1, "A", [3.0, -0.0]), (2, "B", []), (3, "B", None), (4, "B", [None, 1.5])],
        "row_id bigint, matrix_label string, vals array<double>",
    )
    got = sorted(tuple(r) for r in matrix_to_coo(m).collect())
    assert got == [("A", 0, 1, 2.0), ("A", 1, 0, 3.0), ("B", 4, 1, 1.5)]


def test_results_ignore_partitioning(spark):
    df = kv(spark)
    spread, single = stats(df.repartition(7)), stats(df.coalesce(1))
    assert spread[0] == single[0] and spread[1:] == pytest.approx(single[1:], rel=1e-12)
    a = sorted(tuple(r) for r in SM.sample_keys_exact(df.repartition(5), "k", 0.5).collect())
    b = sorted(tuple(r) for r in SM.sample_keys_exact(df.coalesce(1), "k", 0.5).collect())
    assert a == b
    assert math.isclose(stats(df)[1], (25.0 * 8 + 99.0) / 9)


def test_standardize_whole_table_and_groups(spark):
    from starling.operators.stats import standardize

    df = spark.createDataFrame([("a", 1.0), ("a", 3.0), ("b", 5.0), ("b", 5.0)], "g string, x double")
    whole = {(r["g"], r["x"]): r["x_z"] for r in standardize(df, ["x"]).collect()}
    assert whole[("a", 1.0)] == pytest.approx((1.0 - 3.5) / math.sqrt(2.75))
    grouped = sorted((r["g"], r["x"], r["x_z"]) for r in standardize(df, ["x"], group="g").collect())
    assert grouped == [("a", 1.0, -1.0), ("a", 3.0, 1.0), ("b", 5.0, None), ("b", 5.0, None)]


def _holdout_brute_force(rows, min_users, min_items, k=50):
    """Held-out error of the item-item rules, in plain Python."""
    by_user = {}
    for u, i, r, t in rows:
        by_user.setdefault(u, []).append((t, i, r))
    held, train = {}, {}
    for u, items in by_user.items():
        items.sort()
        if len(items) >= 2:
            t, i, r = items[-1]
            held[(u, i)] = r
            items = items[:-1]
        for t, i, r in items:
            train[(u, i)] = r
    per_item = {}
    for (u, i) in train:
        per_item[i] = per_item.get(i, 0) + 1
    train = {k_: v for k_, v in train.items() if per_item[k_[1]] >= min_users}
    per_user = {}
    for (u, i) in train:
        per_user[u] = per_user.get(u, 0) + 1
    train = {k_: v for k_, v in train.items() if per_user[k_[0]] >= min_items}
    raters = {}
    for (u, i), r in train.items():
        raters.setdefault(i, {})[u] = r
    means = {i: sum(v.values()) / len(v) for i, v in raters.items()}
    neighbours = {}
    for t in {i for (_, i) in held}:
        if t not in raters:
            continue
        sims = []
        for j in raters:
            common = set(raters[t]) & set(raters[j])
            if j == t or len(common) < 2:
                continue
            a = [raters[t][u] - means[t] for u in common]
            b = [raters[j][u] - means[j] for u in common]
            den = math.sqrt(sum(x * x for x in a)) * math.sqrt(sum(y * y for y in b))
            if den == 0:
                continue
            sim_h = float(np.rint(sum(x * y for x, y in zip(a, b)) / den * 100))
            if sim_h > 0:
                sims.append((-sim_h, j))
        neighbours[t] = [(j, -s) for s, j in sorted(sims)[:k]]
    errors = []
    for (u, t), r in held.items():
        used = [(sim_h, raters[j][u]) for j, sim_h in neighbours.get(t, []) if u in raters[j]]
        if len(used) >= 2:
            pred = float(np.rint(100.0 * sum(s * x for s, x in used) / sum(s for s, _ in used))) / 100
            errors.append(pred - r)
    return len(held), len(errors), errors


def test_holdout_error_matches_brute_force(spark, monkeypatch):
    from starling.plans import recommend as plan

    monkeypatch.setattr(plan, "MIN_USERS", 4)
    monkeypatch.setattr(plan, "MIN_ITEMS", 3)
    rng = np.random.default_rng(7)
    rows = []
    for u in range(60):
        for i in rng.choice(20, size=int(rng.integers(2, 12)), replace=False):
            rows.append((f"u{u:02d}", f"i{int(i):02d}", float(rng.integers(1, 6)), int(rng.integers(0, 50))))
    df = spark.createDataFrame(
        [(u, i, r, True, t, "x") for u, i, r, t in rows], REVIEW_DDL
    )
    n_held, n_pred, errors = _holdout_brute_force(rows, 4, 3)
    got = holdout_error(df).collect()[0]
    assert got["n_heldout"] == n_held and got["n_predicted"] == n_pred and n_pred > 0
    assert got["mae"] == pytest.approx(sum(abs(e) for e in errors) / n_pred, abs=1e-9)
    assert got["rmse"] == pytest.approx(math.sqrt(sum(e * e for e in errors) / n_pred), abs=1e-9)
