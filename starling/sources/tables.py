"""Reading the stored Parquet tables the jobs start from.

Each table is a Parquet file or folder named ``<name>.parquet`` inside a data
folder.  Column pruning and filters reach the Parquet scan because every job
selects columns and filters declaratively after this read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

REVIEW_FIELDS = ["reviewerID", "asin", "overall", "verified", "unixReviewTime", "reviewText"]

REVIEW_SCHEMA = T.StructType(
    [
        T.StructField("reviewerID", T.StringType()),
        T.StructField("asin", T.StringType()),
        T.StructField("overall", T.DoubleType()),
        T.StructField("verified", T.BooleanType()),
        T.StructField("unixReviewTime", T.LongType()),
        T.StructField("reviewText", T.StringType()),
    ]
)

TRANSACTION_SCHEMA = T.StructType(
    [
        T.StructField("txn_id", T.StringType()),
        T.StructField("txn_time", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("amount", T.DoubleType()),
    ]
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def spread(df: DataFrame) -> DataFrame:
    """Make sure CPU-heavy per-row work (tokenising text) uses every core.

    A table stored as a few large row groups, or a gzip file, scans as a few
    tasks.  When the scan has fewer partitions than the cluster's default
    parallelism, rows are dealt round-robin over that many partitions; a
    large table already scans as many splits and is left as it is.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


def read_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six review fields the jobs use, from the ``product_reviews`` table."""
    return spread(read_table(spark, data_dir, "product_reviews").select(*REVIEW_FIELDS))


def read_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same fields for jobs that do not work on the texts: as they are scanned."""
    return read_table(spark, data_dir, "product_reviews").select(*REVIEW_FIELDS)


def read_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bank_transactions").select("txn_id", "txn_time", "user_id", "amount")


def read_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "target_items").select("asin")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, schema: T.StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Read table ``name`` of ``data_dir`` as a stream of its Parquet files.

    A table stored as a folder is streamed from that folder; a table stored as
    one file is streamed from the data folder with a file-name filter, so new
    files of other tables are never picked up.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(data_dir, name)
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)
