"""Cleans a corpus of documents for language-model training, stage by stage.

Each stage takes what the one before it kept and returns documents with the
same columns; the last one adds their token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.llm import benchmark_leaks, bpe, line_quality, near_duplicates, surrogates
from starling.llm.common import tokenizer_file
from starling.llm.queries import SURROGATE_KEY
from starling.session import materialize
from starling.sources.tables import read_table, spread


def _with_text(docs: DataFrame, columns: list[str]) -> DataFrame:
    """``columns`` of ``docs``, with the length of the changed text."""
    length = F.length("text").cast("long")
    return docs.select(*[length.alias(c) if c == "n_chars" else F.col(c) for c in columns])


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop bad lines, and documents that are bad or lose too much with them."""
    judged = line_quality.judge_documents(spread(docs)).where("kept")
    return _with_text(judged.withColumn("text", F.col("clean_text")), docs.columns)


def near_duplicate_removal(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_duplicates.one_of_each_class(spread(docs))


def decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return benchmark_leaks.without_leaks(spread(docs), read_table(spark, data_dir, "benchmark"))


def pseudonyms(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Put surrogates in place of personal data."""
    return _with_text(surrogates.replace_personal_data(spread(docs), SURROGATE_KEY), docs.columns)


def token_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add the token ids of each text, and whether they decode to it again."""
    encoded = bpe.encode_checked(F.col("text"), tokenizer_file("byte_bpe_50k.tiktoken"))
    return spread(docs).select("*", encoded.alias("encoded")).select(*docs.columns, "encoded.*")


STAGES = [
    ("quality rules", quality_rules),
    ("near-duplicates", near_duplicate_removal),
    ("benchmark decontamination", decontamination),
    ("personal data", pseudonyms),
    ("token ids", token_ids),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each result is stored and read again."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
