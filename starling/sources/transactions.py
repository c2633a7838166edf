"""Loading transaction files: headerless, unquoted, comma-separated lines.

Fields are taken by position.  The key stays a string exactly as written (no
trimming, so ``"007"`` and ``"7"`` or a trailing space make different keys);
an empty field reads as null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starling.session import work_path, write_table


def read_transactions_csv(spark: SparkSession, path: str, key_col: int = 0, value_col: int = 3) -> DataFrame:
    """Lazily read the files at ``path`` as ``(key string, value double)``."""
    if key_col < 0 or value_col < 0:
        raise ValueError("field positions are zero-based and non-negative")
    width = max(key_col, value_col) + 1
    schema = T.StructType([T.StructField(f"_c{i}", T.StringType()) for i in range(width)])
    raw = (
        spark.read.schema(schema)
        .option("header", "false")
        .option("sep", ",")
        .option("quote", "\u0000")  # no quoting: a '"' is an ordinary character
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("nullValue", "")
        .option("mode", "PERMISSIVE")
        .csv(path)
    )
    return raw.select(F.col(f"_c{key_col}").alias("key"), F.col(f"_c{value_col}").cast("double").alias("value"))


def load_transactions_csv(
    spark: SparkSession,
    path: str,
    key_col: int = 0,
    value_col: int = 3,
    out_path: str | None = None,
) -> DataFrame:
    """Parse transaction files and write ``(key, value)`` to a table."""
    out = out_path or work_path(spark, "transactions")
    return write_table(read_transactions_csv(spark, path, key_col, value_col), out)


# DuckDB statements stating what loading returns for files written from the
# transaction table (registered as a view under its own name): key at
# position 2, amount at position 3; and the de-duplicated stream load.
LOAD_TRANSACTIONS_SQL = "SELECT user_id AS key, amount AS value FROM bank_transactions"
LOAD_TRANSACTIONS_DEDUP_SQL = "SELECT DISTINCT txn_id, txn_time, user_id, amount FROM bank_transactions"
