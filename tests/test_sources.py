"""Readers: exact round trips through small files written by the tests."""

from __future__ import annotations

import gzip
import json
import os

import pytest

from starling.sources import (
    load_reviews_by_folder,
    load_reviews_json,
    load_reviews_json_quarantine,
    load_transactions_csv,
    read_reviews_json,
)

# Made-up review records for the tests, including odd values.
RECORDS = [
    {"reviewerID": "A1", "asin": "B01", "overall": 5.0, "verified": True, "unixReviewTime": 1357084800,
     "reviewText": "  Tabs\tand  spaces, café 👍\n", "summary": "ignored", "style": {"format": "x"}},
    {"reviewerID": "A2", "asin": "B02", "overall": 1.0, "unixReviewTime": 1357171200},
    {"reviewerID": "A3", "asin": "B03", "verified": False, "unixReviewTime": 1357257600, "reviewText": ""},
]
COLUMNS = ["reviewerID", "asin", "overall", "verified", "unixReviewTime", "reviewText"]


def write_jsonl(folder, lines):
    os.makedirs(folder, exist_ok=True)
    with gzip.open(os.path.join(folder, "part-0.json.gz"), "wt", encoding="utf-8") as f:
        f.write("\n".join(lines[:2]) + "\n")
    with open(os.path.join(folder, "part-1.json"), "w", encoding="utf-8") as f:
        f.write("\n".join(lines[2:]) + "\n")


def expected_rows():
    return sorted(tuple(r.get(c) for c in COLUMNS) for r in RECORDS)


def test_json_reviews_round_trip_plain_and_gzip(spark, tmp_path):
    folder = str(tmp_path / "reviews")
    write_jsonl(folder, [json.dumps(r, ensure_ascii=False) for r in RECORDS])
    got = load_reviews_json(spark, folder, out_path=str(tmp_path / "table"))
    assert got.columns == COLUMNS
    assert sorted(tuple(r) for r in got.collect()) == expected_rows()


def test_malformed_json_line_fails_the_load(spark, tmp_path):
    folder = str(tmp_path / "reviews")
    # A line cut in half: deliberately malformed input made up for the test.
    lines = [json.dumps(r) for r in RECORDS] + [json.dumps(RECORDS[0])[:20]]
    write_jsonl(folder, lines)
    with pytest.raises(Exception):
        read_reviews_json(spark, folder).collect()


def test_quarantine_sets_malformed_lines_aside(spark, tmp_path):
    folder = str(tmp_path / "reviews")
    # A line cut in half: deliberately malformed input made up for the test.
    broken = json.dumps(RECORDS[0], ensure_ascii=False)[:25]
    write_jsonl(folder, [json.dumps(r, ensure_ascii=False) for r in RECORDS] + [broken])
    got = load_reviews_json_quarantine(spark, folder).collect()
    ok = sorted(tuple(r[c] for c in COLUMNS) for r in got if r["status"] == "ok")
    bad = [r for r in got if r["status"] == "quarantined"]
    assert ok == expected_rows()
    assert len(bad) == 1 and bad[0]["raw"] == broken and all(bad[0][c] is None for c in COLUMNS)


def test_csv_keys_stay_exact_strings(spark, tmp_path):
    folder = tmp_path / "tx"
    folder.mkdir()
    # Made-up transaction lines: trailing space, leading zeros, empty fields, a quote.
    (folder / "a.csv").write_text(
        "T1,2013-01-01 00:00:00,U007 ,12.5\n"
        "T2,2013-01-01 00:00:01,007,-3\n"
        "T3,2013-01-01 00:00:02,,4\n"
        "T4,2013-01-01 00:00:03,\"U9,\n"
        "T5,2013-01-01 00:00:04,u7,1.2E3\n",
        encoding="utf-8",
    )
    got = sorted(
        (tuple(r) for r in load_transactions_csv(spark, str(folder), key_col=2, value_col=3).collect()),
        key=repr,
    )
    assert got == sorted([("U007 ", 12.5), ("007", -3.0), (None, 4.0), ('"U9', None), ("u7", 1200.0)], key=repr)


# Deliberately corrupted lines made up for the tests: none is exactly one JSON object.
MALFORMED = [
    "", "  ", "null", "1", '"{}"', "[]", "[{}]", '{"asin":"c"}]', '{"asin":"c"}] junk', '{"asin":"c"} x', '{"asin":"c"}{"asin":"d"}',
    '{"asin":"c"},{"asin":"d"}', '{"asin":"c"},"x":1', '{"asin":"c"},', '{"asin":"c"', '{"asin":"c"},{"reviewerID":"d"}]',
]
WELL_FORMED = ["{}", ' {"asin": "]} {"} ', '{"asin":"c","more":[{"x":[1,2]}]}']


@pytest.mark.parametrize("line", MALFORMED)
def test_a_line_that_is_not_one_object_fails_the_load(spark, tmp_path, line):
    (tmp_path / "a.json").write_text("{}\n" + line + "\n")
    with pytest.raises(Exception, match="not one JSON object|MALFORMED"):
        read_reviews_json(spark, str(tmp_path)).collect()


def test_only_whole_objects_pass_the_quarantine(spark, tmp_path):
    (tmp_path / "a.json").write_text("\n".join(MALFORMED + WELL_FORMED) + "\n")
    got = load_reviews_json_quarantine(spark, str(tmp_path)).collect()
    assert sorted(r.raw for r in got if r.status == "quarantined") == sorted(MALFORMED)
    assert sorted(r.asin or "" for r in got if r.status == "ok") == ["", "]} {", "c"]
    (tmp_path / "a.json").write_text("\n".join(WELL_FORMED) + "\n")
    assert read_reviews_json(spark, str(tmp_path)).count() == 3


def test_every_folder_is_accounted_for(spark, tmp_path):
    for folder, lines in {"year=2013": MALFORMED[:3] + WELL_FORMED, "b c%": WELL_FORMED, "bad": MALFORMED, "empty": []}.items():
        (tmp_path / "in" / folder).mkdir(parents=True)
        for k in range(2):  # the same lines, spread over two files
            (tmp_path / "in" / folder / f"{k}.json").write_text("".join(line + "\n" for line in lines[k::2]))
    paths = [str(tmp_path / name) for name in ("ok", "bad", "report")]
    report = load_reviews_by_folder(spark, str(tmp_path / "in"), *paths)
    assert sorted(map(tuple, report.collect())) == [("b c%", 3, 3, 0), ("bad", 16, 0, 16), ("year=2013", 6, 3, 3)]
    stored = [spark.read.parquet(p) for p in paths]
    assert [t.count() for t in stored] == [6, 19, 3] and sorted(r.raw for r in stored[1].where("folder = 'bad'").collect()) == sorted(MALFORMED)
