"""Set and matrix jobs over the labelled-set and matrix tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starling.operators import matrix, sets
from starling.sources.tables import read_table


def set_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Elements of set R in no other labelled set."""
    return sets.set_difference(read_table(spark, data_dir, "labelled_sets"), left="R")


def set_difference_once_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Elements occurring exactly once overall, that once in set R."""
    return sets.set_difference_once_only(read_table(spark, data_dir, "labelled_sets"), left="R")


def matrix_to_coo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-zero entries of the labelled matrices as coordinates."""
    return matrix.matrix_to_coo(read_table(spark, data_dir, "matrix_rows"))


def matrix_cross_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each labelled matrix's transpose times the matrix, in coordinates."""
    return matrix.matrix_cross_product(read_table(spark, data_dir, "matrix_rows"))


# DuckDB statements stating what the set and matrix jobs return, over the
# tables registered as views under their own names.

_ELEMENTS = "SELECT set_label, unnest(elements) AS element FROM labelled_sets"

SET_DIFFERENCE_SQL = f"""
WITH e AS ({_ELEMENTS})
SELECT DISTINCT element FROM e
WHERE set_label = 'R' AND element IS NOT NULL
  AND element NOT IN (SELECT element FROM e WHERE set_label <> 'R' AND element IS NOT NULL)
"""

SET_DIFFERENCE_ONCE_ONLY_SQL = f"""
WITH e AS ({_ELEMENTS})
SELECT element FROM e WHERE element IS NOT NULL
GROUP BY element HAVING count(*) = 1 AND sum(CASE WHEN set_label = 'R' THEN 1 ELSE 0 END) = 1
"""

MATRIX_TO_COO_SQL = """
SELECT matrix_label, i, CAST(j - 1 AS INTEGER) AS j, value FROM (
  SELECT matrix_label, row_id AS i, unnest(vals) AS value, unnest(generate_series(1, len(vals))) AS j
  FROM matrix_rows WHERE len(vals) > 0)
WHERE value IS NOT NULL AND value <> 0
"""

MATRIX_CROSS_PRODUCT_SQL = f"""
WITH c AS ({MATRIX_TO_COO_SQL})
SELECT a.matrix_label, a.j, b.j AS k, sum(a.value * b.value) AS value
FROM c a JOIN c b USING (matrix_label, i) GROUP BY ALL
"""
