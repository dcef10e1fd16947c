"""Intermediate tables of one job, kept in the folder that all executors share."""

from __future__ import annotations

import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from timberline.session import checkpoint_root

CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def _shuffle_files_removed(spark: SparkSession):
    """Let Spark delete a query's shuffle files as soon as the query has ended."""
    before = spark.conf.get(CLEANUP, None)
    spark.conf.set(CLEANUP, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(CLEANUP)
        else:
            spark.conf.set(CLEANUP, before)


class Scratch:
    """Tables that a job writes to cut lineage, under a folder name used by this job run alone.

    A lost executor costs no more than the query under way: everything before it
    is read back from the shared folder named by ``spark.checkpoint.dir``.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.folder = f"{checkpoint_root(spark)}/{job}-{uuid.uuid4().hex[:12]}"
        self.written: set[str] = set()

    def keep(self, name: str, rows: DataFrame, codec: str = "snappy") -> DataFrame:
        """Write ``rows`` as table ``name`` and return the table read back."""
        path = f"{self.folder}/{name}"
        with _shuffle_files_removed(self.spark):
            rows.write.option("compression", codec).parquet(path)
        self.written.add(name)
        return self.spark.read.schema(rows.schema).parquet(path)

    def drop(self, *names: str) -> None:
        """Remove tables that ``keep`` wrote, once nothing reads them any more."""
        jvm = self.spark.sparkContext._jvm
        for name in names:
            if name in self.written:
                path = jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{name}")
                path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
                self.written.discard(name)
