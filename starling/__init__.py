"""starling: review, rating and transaction analytics on Spark DataFrames.

Item-item collaborative filtering, word-rating regression with significance
tests, key-level sampling over tables and streams, word and letter statistics,
set difference and sparse-matrix export, all as DataFrame-to-DataFrame
operators that Catalyst plans and Spark runs at cluster scale.
"""

__version__ = "0.1.0"
