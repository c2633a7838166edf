"""The review table without its resent copies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def content_id(columns: list[str]) -> Column:
    """A digest of a row's values, equal only for rows that are equal.

    The values are written as JSON with their names and with nulls, so a null
    differs from an empty text and from a struct whose fields are all null.  It
    depends on nothing but the values.
    """
    return F.sha2(F.to_json(F.struct(*columns), {"ignoreNullFields": "false"}), 256)


def distinct_rows(rows: DataFrame, id_name: str = "review_id", count_name: str = "n_copies") -> DataFrame:
    """One row for all that are equal in every column: ``id_name``, the columns, ``count_name``.

    Copies are counted inside each task first, so a row that was sent a million
    times costs one row per task.
    """
    counted = rows.groupBy(*rows.columns).agg(F.count("*").alias(count_name))
    return counted.select(content_id(rows.columns).alias(id_name), *rows.columns, count_name)
