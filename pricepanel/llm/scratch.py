"""Intermediate tables of one job run, written to the folder all executors share.

A written table cuts lineage for good: a lost executor costs at most the tasks
of the step that is running, and the next step reads exact sizes, so Spark can
decide on broadcasts and skew splits from facts.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from pricepanel.session import run_folder

CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def small_batches(spark: SparkSession) -> None:
    """From now on Python workers get about 4 MB of rows at a time.

    A batch exists several times over while it is handed over and worked on, and
    long texts would otherwise make it many times larger.
    """
    spark.conf.set(BATCH_BYTES, str(4 << 20))
    spark.conf.set(BATCH_ROWS, "2000")


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Removes the shuffle files of each query that runs inside as soon as it ends."""
    before = spark.conf.get(CLEANUP)
    spark.conf.set(CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(CLEANUP, before)


class Scratch:
    """Tables of one run under a new folder in ``spark.checkpoint.dir``."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        small_batches(spark)
        self.folder = run_folder(spark, name)
        self._number = itertools.count()
        self._paths: dict[int, str] = {}

    def save(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` and return the stored table.

        The step's shuffle files are removed once it is written, so the disk
        holds one step's shuffles at a time.
        """
        path = f"{self.folder}/{next(self._number)}-{name}"
        with shuffles_removed(self.spark):
            df.write.parquet(path)
        table = self.spark.read.schema(df.schema).parquet(path)
        self._paths[id(table)] = path
        table._scratch = self  # keeps ids unique while the table is in use
        return table

    def drop(self, *tables: DataFrame) -> None:
        """Remove tables that this run wrote and no later step reads."""
        jvm = self.spark.sparkContext._jvm
        for table in tables:
            path = jvm.org.apache.hadoop.fs.Path(self._paths.pop(id(table)))
            path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
