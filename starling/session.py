"""Session helpers: where jobs write their tables and checkpoints.

Every job that writes a table, checkpoints a DataFrame or runs a stream puts
its files under the shared folder named by ``spark.checkpoint.dir``.  On a
cluster that folder must be on shared storage (HDFS, S3, ...); the library
never falls back to a machine-local folder there.  Only a local-mode session
without the setting gets a fresh temporary folder, which is what tests use.
"""

from __future__ import annotations

import tempfile
import uuid
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

#: Folders that this process has made.  It removes no others.
_made: set[str] = set()
#: Tables that :func:`materialize` has written inside the current :func:`passing_tables` block.
_passing: ContextVar[list[str] | None] = ContextVar("passing", default=None)


def shared_root(spark: SparkSession) -> str:
    """The shared folder for tables and checkpoints, from the session."""
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_CONF} to a folder on shared storage; "
                "jobs write their tables and stream checkpoints there"
            )
        root = tempfile.mkdtemp(prefix="starling-")
        spark.sparkContext.setCheckpointDir(root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared root for one table or stream."""
    path = f"{shared_root(spark)}/starling/{name}-{uuid.uuid4().hex[:12]}"
    _made.add(path)
    return path


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system that ``path`` is on, and the path as it takes it."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def note_new(spark: SparkSession, path: str) -> None:
    """Remember ``path`` as made by this process, unless something is there already."""
    fs, hadoop_path = file_system(spark, path)
    if not fs.exists(hadoop_path):
        _made.add(path)


def remove_made(spark: SparkSession, path: str) -> bool:
    """Delete a folder if this process has made it; returns whether it did.

    Folders of other runs stay, whoever names them.
    """
    if path not in _made:
        return False
    fs, hadoop_path = file_system(spark, path)
    _made.discard(path)
    return bool(fs.delete(hadoop_path, True))


def write_table(df, path: str, partition_by: list[str] | None = None):
    """Write ``df`` as Parquet at ``path`` and return the written table.

    Reading the written files back cuts the lineage, so later stages and
    retries start from stored data instead of recomputing the plan.
    """
    if partition_by:
        # Rows of one partition value go to few tasks (few files per value);
        # adaptive execution splits a value that holds too many rows.
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    # The written schema is known: an empty result (no data files) reads back
    # as an empty table instead of failing schema inference.
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df, name: str):
    """Compute ``df`` once into a Parquet table under the shared root and
    return the stored table.

    Used where a result feeds several later steps or an iteration: the plan
    is cut there, retries restart from stored data, and (unlike an RDD
    checkpoint without caching) the input is computed only once.
    """
    path = work_path(df.sparkSession, name)
    if (passing := _passing.get()) is not None:
        passing.append(path)
    return write_table(df, path)


@contextmanager
def passing_tables(spark: SparkSession):
    """Delete, on leaving the block, the tables that :func:`materialize` wrote inside it.

    For jobs that write their results themselves and whose intermediate data
    must not stay.  Nothing computed lazily from those tables works afterwards.
    """
    token = _passing.set([])
    try:
        yield
    finally:
        for path in _passing.get():
            remove_made(spark, path)
        _passing.reset(token)
