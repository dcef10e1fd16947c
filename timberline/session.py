"""Session helpers: a configured SparkSession and the shared folders jobs write to.

Jobs never pick a machine-local folder on a cluster.  Written tables go under
``timberline.warehouse.dir`` when it is set, else under the cluster's shared
``spark.checkpoint.dir``.  Only a local-mode session with neither setting gets a
fresh folder of its own, so tests and laptops work out of the box.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

WAREHOUSE_CONF = "timberline.warehouse.dir"
#: Codec of the tables that jobs write.  It halves fingerprints, the largest part of a history, which snappy leaves as they are.
CODEC = "zstd"


def build_session(
    master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "timberline", driver_memory: str = "8g"
) -> SparkSession:
    """A session with the settings every job here assumes: UTC, AQE and no web UI."""
    spark = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.driver.memory", driver_memory)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session clock to UTC: dates, hours and timestamp text are UTC everywhere."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session, set up only when unset in local mode."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(root)
        return root.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="timberline-ckpt-")
    spark.sparkContext.setCheckpointDir(root)
    spark.conf.set("spark.checkpoint.dir", root)
    return root


def warehouse_root(spark: SparkSession) -> str:
    """Root folder of the warehouse tables written by jobs."""
    root = spark.conf.get(WAREHOUSE_CONF, None)
    if root:
        return root.rstrip("/")
    return checkpoint_root(spark) + "/warehouse"


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job (its stage, quarantine and history tables)."""
    return f"{warehouse_root(spark)}/{job}/run-{uuid.uuid4().hex[:12]}"


def materialize(df, name: str = "table"):
    """Write ``df`` once under the shared checkpoint folder and return it read back.

    Cuts the lineage like ``checkpoint()`` but computes the rows a single time
    (an RDD checkpoint of an unpersisted plan computes it twice) and keeps the
    columnar layout, so later scans prune columns and push filters.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/materialized/{name}-{uuid.uuid4().hex[:12]}"
    df.write.mode("overwrite").option("compression", CODEC).parquet(path)
    return spark.read.schema(df.schema).parquet(path)
