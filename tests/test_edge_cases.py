"""Inputs at the edges: chains, ties, rounding halves, perfect fits, malformed lines."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starling.operators import ratings as R
from starling.operators import stats
from starling.operators import text as T
from starling.sources.reviews import load_report, load_reviews_json_quarantine, read_reviews_json


def test_kcore_peels_a_chain_to_its_end(spark):
    # Each product is shared by two neighbouring reviewers, so only the ends are weak at first.
    chain = [(f"u{k}", f"p{j}", 5.0) for k in range(12) for j in (k, k + 1)]
    df = spark.createDataFrame(chain, "reviewerID string, asin string, overall double")
    assert R.kcore_ratings(df, 2, 2).count() == 0


def test_equally_frequent_tokens_are_not_lost(spark):
    words = [f"w{k:05d}" for k in range(12_000)]
    df = spark.createDataFrame([(" ".join(words), 5.0)], "reviewText string, overall double").coalesce(1)
    assert T.approx_top_vocabulary(df, k=1000).count() == 1000


def test_letter_mean_rounds_an_exact_half_to_even(spark):
    df = spark.createDataFrame([("b" * (4 if k == 0 else 1),) for k in range(200)], "reviewText string")
    row = T.letter_stats(df).where("letter = 'b'").first()
    assert (row["s"], row["mean"]) == (203, 1.02)


@pytest.mark.parametrize("length", [5, 7, 9])
def test_a_perfect_fit_has_no_t(spark, length):
    r = spark.createDataFrame([(k / length, 1.0 + 4.0 * (k / length)) for k in range(length)], "x double, y double")
    fit = stats.slope_significance(stats.ols_simple(r, None, "x", "y")).first()
    assert (fit["t"], fit["p"]) == (None, 0.0)


LINES = ['{"reviewerID":"a","overall":5.0}', '{"reviewerID":"b"} trailing', '[{"reviewerID":"c"},{"reviewerID":"d"}]', "", "[]", "null"]


def test_only_whole_objects_load(spark, tmp_path):
    (tmp_path / "all").mkdir()
    (tmp_path / "all/part.json").write_text("\n".join(LINES) + "\n")
    got = load_reviews_json_quarantine(spark, str(tmp_path / "all"))
    assert {r["status"]: r["n"] for r in load_report(got).collect()} == {"ok": 1, "quarantined": 5}
    assert sorted(r["raw"] for r in got.where(F.col("status") == "quarantined").collect()) == sorted(LINES[1:])
    for k, line in enumerate(LINES):
        (tmp_path / f"{k}.json").write_text(line + "\n")
        if k:
            with pytest.raises(Exception):
                read_reviews_json(spark, str(tmp_path / f"{k}.json")).collect()
        else:
            assert read_reviews_json(spark, str(tmp_path / "0.json")).first()["overall"] == 5.0
