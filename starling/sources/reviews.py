"""Loading review files in JSON-lines form (one object per line, plain or gzip).

The reader always uses an explicit schema: no inference pass over the data,
extra fields are ignored and absent fields read as null.  Gzip files are read
by their extension; a gzip file cannot be split, so large inputs should come
as many files (the reader then spreads them over tasks).
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starling.session import work_path, write_table
from starling.sources.tables import REVIEW_FIELDS, REVIEW_SCHEMA


def _records(line: str, mode: str) -> tuple[Column, Column]:
    """The objects of a line with an object of ours behind them, and whether the
    line is exactly one complete JSON object.

    Ours has a name that no line knows.  So whatever a line closes, opens or adds
    by itself, ours is the second object and the last only after one whole object.
    """
    end = uuid.uuid4().hex
    array = F.concat(F.lit("["), line, F.lit(f',{{"{REVIEW_FIELDS[0]}":"{end}"}}]'))
    records = F.from_json(array, T.ArrayType(REVIEW_SCHEMA), {"mode": mode})
    second = F.get(records, F.lit(1))[REVIEW_FIELDS[0]]
    one = (F.size(records) == 2) & F.get(records, F.lit(0)).isNotNull() & (second == end)
    return records, F.coalesce(one, F.lit(False))


def read_reviews_json(spark: SparkSession, path: str) -> DataFrame:
    """Lazily read JSON-lines reviews; a malformed line fails the job.

    So do blank lines, arrays, text after the object, and fields of another type.
    """
    records, one = _records("value", "FAILFAST")
    checked = F.when(one, F.slice(records, 1, 1)).otherwise(F.raise_error(F.concat(F.lit("not one JSON object: "), "value")))
    return spark.read.text(path).select(F.inline(checked)).select(*REVIEW_FIELDS)


def load_reviews_json(spark: SparkSession, path: str, out_path: str | None = None) -> DataFrame:
    """Parse the review files at ``path`` and write the six fields to a table.

    Returns the written table.  Any malformed line fails the whole job, so a
    table is only ever written from fully parsed input.
    """
    out = out_path or work_path(spark, "reviews")
    return write_table(read_reviews_json(spark, path), out)


def _load_sorted(lines: DataFrame, also: list[str], out_path: str | None, quarantine_path: str | None) -> tuple[DataFrame, DataFrame]:
    """Write the reviews of all good lines to one table and the malformed lines
    to another, both with the columns ``also`` of ``lines``; returns both."""
    spark = lines.sparkSession
    records, one = _records("value", "PERMISSIVE")
    parsed = lines.select(*also, "value", records.alias("records"), one.alias("good"))
    good = parsed.where("good").select(*also, F.inline(F.slice("records", 1, 1))).select(*also, *REVIEW_FIELDS)
    bad = parsed.where("NOT good").select(*also, F.col("value").alias("raw"))
    return (
        write_table(good, out_path or work_path(spark, "reviews-ok")),
        write_table(bad, quarantine_path or work_path(spark, "reviews-quarantine")),
    )


def load_reviews_json_quarantine(
    spark: SparkSession,
    path: str,
    out_path: str | None = None,
    quarantine_path: str | None = None,
) -> DataFrame:
    """Parse review files, setting malformed lines aside instead of failing.

    Parsed lines go to the review table and malformed ones (not one complete
    JSON object) to a quarantine table holding the raw line; each is written
    once.  Returns one row per input line: ``status`` is ``ok`` with the parsed
    fields, or ``quarantined`` with null fields and ``raw``.
    :func:`load_report` counts both.
    """
    good, bad = _load_sorted(spark.read.text(path), [], out_path, quarantine_path)
    return good.select(F.lit("ok").alias("status"), "*", F.lit(None).cast("string").alias("raw")).unionByName(
        bad.select(F.lit("quarantined").alias("status"), "raw"), allowMissingColumns=True
    )


def load_report(lines: DataFrame) -> DataFrame:
    """How many lines of a load with quarantine are in each ``status``."""
    return lines.groupBy("status").agg(F.count("*").alias("n"))


def load_reviews_by_folder(
    spark: SparkSession,
    path: str,
    out_path: str | None = None,
    quarantine_path: str | None = None,
    report_path: str | None = None,
) -> DataFrame:
    """Load all review files below ``path`` with a quarantine, and report on every folder.

    Both tables carry ``folder``, the name of the folder that a line came from,
    which Spark knows of each row it reads.  The report, a table as well, has
    ``folder``, ``n_lines``, ``n_loaded`` and ``n_quarantined``.  It counts what
    was written, not what was read.  Folders without a line are absent.
    """
    lines = spark.read.option("recursiveFileLookup", "true").text(path)
    folder = F.url_decode(F.regexp_extract("_metadata.file_path", "([^/]*)/[^/]*$", 1))
    good, bad = _load_sorted(lines.select("value", folder.alias("folder")), ["folder"], out_path, quarantine_path)
    counted = good.select("folder", F.lit(1).alias("good")).unionByName(bad.select("folder", F.lit(0).alias("good")))
    report = counted.groupBy("folder").agg(
        F.count("*").alias("n_lines"), F.sum("good").alias("n_loaded"), F.sum(1 - F.col("good")).alias("n_quarantined")
    )
    return write_table(report, report_path or work_path(spark, "load-report"))


# DuckDB statement stating what loading returns for files written from the
# review table (registered as a view under its own name).
LOAD_REVIEWS_SQL = "SELECT reviewerID, asin, overall, verified, unixReviewTime, reviewText FROM product_reviews"
