"""Table sinks on plain Parquet folders.

Parquet has no MERGE and a folder cannot be overwritten while it is read, so a
history table is a folder of immutable versions ``v000001``, ``v000002``, ...
Each load writes the next version; readers take the latest complete one (the one
with a ``_SUCCESS`` marker).  This assumes a single writer per table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from timberline.session import CODEC


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def versions(spark: SparkSession, table_dir: str) -> list[str]:
    """Complete versions of a table, oldest first."""
    fs, p = _fs(spark, table_dir)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith("v") and name[1:].isdigit():
            if fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
                out.append(name)
    return [f"{table_dir}/{n}" for n in sorted(out)]


def latest_version(spark: SparkSession, table_dir: str) -> str | None:
    vs = versions(spark, table_dir)
    return vs[-1] if vs else None


def write_version(df: DataFrame, table_dir: str) -> str:
    """Write ``df`` as the next version of the table and return its folder."""
    spark = df.sparkSession
    vs = versions(spark, table_dir)
    n = int(vs[-1].rsplit("/v", 1)[1]) + 1 if vs else 1
    path = f"{table_dir}/v{n:06d}"
    df.write.mode("overwrite").option("compression", CODEC).parquet(path)
    return path


def read_latest(spark: SparkSession, table_dir: str, schema: T.StructType) -> DataFrame:
    """The latest complete version, or an empty table of ``schema`` when there is none."""
    path = latest_version(spark, table_dir)
    if path is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def read_before_batch(spark: SparkSession, table_dir: str, schema: T.StructType, mark: str) -> DataFrame:
    """The version that a streaming batch starts from, noted in folder ``mark`` when the batch first runs.

    A batch that is run again after a crash gets the same version, so that its result
    and its counters come out as they would have the first time.
    """
    if exists(spark, f"{mark}/_SUCCESS"):
        path = spark.read.schema("path string").parquet(mark).first()["path"]
    else:
        path = latest_version(spark, table_dir)
        spark.createDataFrame([(path,)], "path string").write.mode("overwrite").parquet(mark)
    return spark.createDataFrame([], schema) if path is None else spark.read.schema(schema).parquet(path)


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Truncate-and-load: the folder holds exactly ``df`` afterwards; returns it read back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def append_table(df: DataFrame, path: str) -> None:
    df.write.mode("append").parquet(path)
