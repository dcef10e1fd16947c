"""Structured Streaming jobs over the change logs and the CSV export lines.

Every job reads its source folder with a declared schema, processes each
micro-batch in ``foreachBatch`` and keeps a checkpoint, so a stopped job resumes
where it left off.  Writes are idempotent per micro-batch: a history merge skips
fingerprints it already holds, and per-batch outputs are written to a folder
named by the batch id, so a batch replayed after a failure overwrites itself
instead of adding rows twice.  No watermark is set: late rows are never dropped.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from timberline.functions.fingerprint import row_hash
from timberline.functions.timecols import ts_lit
from timberline.operators import scd2
from timberline.operators.ordered import min_over_later, time_bucket
from timberline.plans.histories import ASSIGN_HISTORY_CTE, STATUS_HISTORY_CTE, write_merged
from timberline.session import ensure_utc, run_folder
from timberline.sources import csv_exchange, staging, versioned
from timberline.sources.tables import SCHEMAS

LATE_COLUMNS = ["order_id", "status_id", "operation_type", "updated_dttm", "exported_dttm", "newer_exported_dttm"]
LOG_ROW = ["order_id", "status_id", "create_dttm", "operation_type", "updated_dttm", "exported_dttm"]


def source_stream(spark: SparkSession, source: str, table: str, max_files: int | None = None) -> DataFrame:
    """Stream the Parquet files of one input: a folder, or a glob such as ``dir/name*.parquet``."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    if any(ch in source for ch in "*?["):
        reader = reader.option("basePath", source.rsplit("/", 1)[0])
    return reader.parquet(source)


def table_glob(data_dir: str, table: str) -> str:
    return f"{data_dir.rstrip('/')}/{table}*.parquet"


def _run(stream: DataFrame, handler, checkpoint: str, available_now: bool = True, output_mode: str = "append") -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint).outputMode(output_mode)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


# ---------------------------------------------------------------- history


def history_stream(
    spark: SparkSession, source: str, table: str, target: str, max_files: int | None = None, available_now: bool = True
) -> StreamingQuery:
    """Keep ``target/history`` current from a change-log stream.

    Each micro-batch is validated (bad rows to ``target/quarantine/batch=N``),
    stamped with the batch time, merged into the latest history version and
    written as the next version, with its merge counters.  A batch that is run
    again starts from the version that it started from the first time.
    """
    ensure_utc(spark)
    attr = staging.LOG_ATTRIBUTE[table]
    schema = scd2.cdc_history_schema(T.LongType(), [(attr, SCHEMAS[table][attr].dataType)])
    hdir = f"{target}/history"

    def handle(batch: DataFrame, batch_id: int) -> None:
        ensure_utc(batch.sparkSession)
        batch_time = dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
        valid, quarantine = staging.split_log(batch)
        quarantine.write.mode("overwrite").parquet(f"{target}/quarantine/batch={batch_id}")
        staged = staging.stage_log(valid, attr, "src_db", ts_lit(batch_time))
        current = versioned.read_before_batch(batch.sparkSession, hdir, schema, f"{target}/started/batch={batch_id}")
        _, counts = write_merged(current, staged, table, hdir, staging.hashed_columns(attr))
        counters = [(*[counts[c] for c in scd2.COUNTERS], batch_id)]
        columns = ", ".join(f"{c} long" for c in scd2.COUNTERS) + ", batch_id int"
        batch.sparkSession.createDataFrame(counters, columns).write.mode("overwrite").parquet(f"{target}/merge_counters/batch={batch_id}")

    return _run(source_stream(spark, source, table, max_files), handle, f"{target}/checkpoint", available_now)


def _history_job(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    target = run_folder(spark, f"stream_{table}")
    history_stream(spark, table_glob(data_dir, table), table, target).awaitTermination()
    attr = staging.LOG_ATTRIBUTE[table]
    schema = scd2.cdc_history_schema(T.LongType(), [(attr, SCHEMAS[table][attr].dataType)])
    return versioned.read_latest(spark, f"{target}/history", schema)


def stream_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status history kept current from the status log read as a stream."""
    return _history_job(spark, data_dir, "order_status_cdc")


def stream_assign_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assignment history kept current from the assignment log read as a stream."""
    return _history_job(spark, data_dir, "order_assign_cdc")


# ---------------------------------------------------------------- current state of two streams


def order_state_stream(
    spark: SparkSession, sources: dict[str, str], target: str, max_files: int | None = None, available_now: bool = True
) -> StreamingQuery:
    """Keep each order's last status and last employee from both change logs (``sources``: path by table).

    Both streams feed one aggregate, whose state Spark keeps in the checkpoint: for each order
    the greatest row of either log by time and fingerprint.  So late and repeated rows change
    nothing, in whatever order batches come.  Orders that a batch changes are written to
    ``target/changes/batch=N``; ``read_order_state`` gives the current table.
    """
    ensure_utc(spark)
    last = {}
    for table, path in sources.items():
        valid = source_stream(spark, path, table, max_files).filter(staging.is_valid())
        staged = staging.stage_log(valid, staging.LOG_ATTRIBUTE[table])
        deleted = (F.col("operation_type") == "D").alias("deleted_flg")
        last[table] = staged.select("order_id", F.struct("update_dttm", "hash", staging.LOG_ATTRIBUTE[table], deleted).alias(table))
    both = last["order_status_cdc"].unionByName(last["order_assign_cdc"], allowMissingColumns=True)
    states = both.groupBy("order_id").agg(*[F.max(table).alias(table) for table in last])

    def handle(batch: DataFrame, batch_id: int) -> None:
        status, assigned = F.col("order_status_cdc"), F.col("order_assign_cdc")
        batch.select(
            "order_id", status["status_id"].alias("status_id"), status["update_dttm"].alias("status_since_dttm"), status["deleted_flg"].alias("deleted_flg"),
            assigned["employee_id"].alias("employee_id"), assigned["update_dttm"].alias("assigned_since_dttm"),
        ).write.mode("overwrite").parquet(f"{target}/changes/batch={batch_id}")

    return _run(states, handle, f"{target}/checkpoint", available_now, output_mode="update")


ORDER_STATE = "order_id long, status_id int, status_since_dttm timestamp, deleted_flg boolean, employee_id long, assigned_since_dttm timestamp"


def read_order_state(spark: SparkSession, target: str) -> DataFrame:
    """Each order as the latest batch that changed it left it."""
    if not versioned.exists(spark, f"{target}/changes"):
        return spark.createDataFrame([], ORDER_STATE)
    changes = spark.read.schema(f"{ORDER_STATE}, batch long").parquet(f"{target}/changes")
    columns = [c for c in changes.columns if c not in ("order_id", "batch")]
    return changes.groupBy("order_id").agg(F.max(F.struct("batch", *columns)).alias("_s")).select("order_id", *[f"_s.{c}" for c in columns])


def stream_order_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current status and responsible employee of every order, kept from both logs read as streams."""
    target = run_folder(spark, "stream_order_state")
    sources = {table: table_glob(data_dir, table) for table in ("order_status_cdc", "order_assign_cdc")}
    order_state_stream(spark, sources, target).awaitTermination()
    return read_order_state(spark, target)


# ---------------------------------------------------------------- CSV staging


STAGE_COLUMNS = ["order_id", "status_id", "create_dttm", "operation_type", "update_dttm", "hash", "src_name", "load_dttm"]


def csv_staging_stream(
    spark: SparkSession, source: str, target: str, max_files: int | None = None, available_now: bool = True
) -> StreamingQuery:
    """Append parsed export lines to ``target/stage``; bad lines to ``target/quarantine``.

    A line already staged under its (file_name, line_no) is not staged again.
    """
    ensure_utc(spark)

    def handle(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        ensure_utc(s)
        batch_time = dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
        staged, quarantine = csv_exchange.parse_export_lines(batch, "src_csv", ts_lit(batch_time))
        if versioned.exists(s, f"{target}/stage"):
            # Rows of this very batch are no repeats: a batch that is run again replaces them.
            earlier = s.read.parquet(f"{target}/stage").filter(F.col("batch") < batch_id)
            done = earlier.join(batch.select("file_name").distinct(), "file_name", "left_semi").select("file_name", "line_no")
            staged = staged.join(done, ["file_name", "line_no"], "left_anti")
        staged.write.mode("overwrite").partitionBy("file_name").parquet(f"{target}/stage/batch={batch_id}")
        quarantine.write.mode("overwrite").parquet(f"{target}/quarantine/batch={batch_id}")

    return _run(source_stream(spark, source, "status_export_lines", max_files), handle, f"{target}/checkpoint", available_now)


def stream_csv_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export lines staged file by file as they arrive (parsed rows appended, bad lines quarantined)."""
    target = run_folder(spark, "stream_csv")
    csv_staging_stream(spark, table_glob(data_dir, "status_export_lines"), target).awaitTermination()
    return spark.read.parquet(f"{target}/stage").select(*STAGE_COLUMNS)


# ---------------------------------------------------------------- running counts


def export_counts_stream(
    spark: SparkSession, source: str, target: str, max_files: int | None = None, available_now: bool = True
) -> StreamingQuery:
    """Running row counts per arrival hour and operation type, kept in streaming state.

    The aggregate's state lives in the checkpoint; each trigger rewrites the
    result table with the complete counts (one row per hour and operation).
    """
    ensure_utc(spark)
    src = source_stream(spark, source, "order_status_cdc", max_files)
    counts = src.groupBy(F.date_trunc("hour", "exported_dttm").alias("export_hour"), "operation_type").agg(
        F.count(F.lit(1)).alias("rows")
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{target}/counts")

    return _run(counts, handle, f"{target}/checkpoint", available_now, output_mode="complete")


def stream_export_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arriving status changes per export hour and operation type, counted by a stream."""
    target = run_folder(spark, "stream_counts")
    export_counts_stream(spark, table_glob(data_dir, "order_status_cdc"), target).awaitTermination()
    return spark.read.parquet(f"{target}/counts")


# ---------------------------------------------------------------- late arrivals


def late_arrivals_stream(
    spark: SparkSession, source: str, target: str, max_files: int | None = None, available_now: bool = True
) -> StreamingQuery:
    """Late status changes detected per micro-batch, with per-order state in ``target/seen``.

    The state is the set of distinct valid rows seen so far, stored by order
    bucket.  A batch's new rows are compared with the seen rows of the same
    orders (and with each other) by exported time; since the stream arrives in
    export order, later rows cannot make an earlier row late, so each row is
    judged once, when it arrives.
    """
    ensure_utc(spark)

    def handle(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        valid = batch.filter(staging.is_valid()).select(*LOG_ROW).distinct()
        valid = valid.withColumns({"_rh": row_hash(valid, LOG_ROW), "_ob": F.pmod(F.xxhash64("order_id"), F.lit(64))})
        if versioned.exists(s, f"{target}/seen"):
            # At most 64 order buckets: read only the seen partitions of buckets in this batch.
            buckets = [r[0] for r in valid.select("_ob").distinct().collect()]
            earlier = s.read.parquet(f"{target}/seen").filter((F.col("batch") < batch_id) & F.col("_ob").isin(buckets))
            seen = earlier.select(*LOG_ROW, "_rh", "_ob")
            orders = valid.select("_ob", "order_id").distinct()
            seen = seen.join(orders, ["_ob", "order_id"], "left_semi")
            new = valid.join(seen.select("order_id", "_rh"), ["order_id", "_rh"], "left_anti")
            universe = seen.withColumn("_new", F.lit(False)).unionByName(new.withColumn("_new", F.lit(True)))
        else:
            new = valid
            universe = valid.withColumn("_new", F.lit(True))
        universe = universe.withColumn("_us", F.unix_micros("updated_dttm"))
        marked = min_over_later(universe, ["order_id"], "_us", "exported_dttm", "newer_exported_dttm", time_bucket("updated_dttm"))
        late = marked.filter(F.col("_new") & (F.col("newer_exported_dttm") < F.col("exported_dttm"))).select(*LATE_COLUMNS)
        late.write.mode("overwrite").parquet(f"{target}/late/batch={batch_id}")
        new.write.mode("overwrite").partitionBy("_ob").parquet(f"{target}/seen/batch={batch_id}")

    return _run(source_stream(spark, source, "order_status_cdc", max_files), handle, f"{target}/checkpoint", available_now)


def read_late(spark: SparkSession, target: str) -> DataFrame:
    schema = T.StructType([
        T.StructField("order_id", T.LongType()), T.StructField("status_id", T.IntegerType()),
        T.StructField("operation_type", T.StringType()), T.StructField("updated_dttm", T.TimestampType()),
        T.StructField("exported_dttm", T.TimestampType()), T.StructField("newer_exported_dttm", T.TimestampType()),
    ])
    if not versioned.exists(spark, f"{target}/late"):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{target}/late").select(*LATE_COLUMNS)


def stream_late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late status changes found while reading the status log as a stream."""
    target = run_folder(spark, "stream_late")
    late_arrivals_stream(spark, table_glob(data_dir, "order_status_cdc"), target).awaitTermination()
    return read_late(spark, target)


# ---------------------------------------------------------------- reference SQL (DuckDB)

STREAM_ORDER_STATE_SQL = f"""WITH {STATUS_HISTORY_CTE}, {ASSIGN_HISTORY_CTE}, s AS (
    SELECT * FROM status_history QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY valid_from_dttm DESC, hash DESC) = 1
), a AS (
    SELECT * FROM assign_history QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY valid_from_dttm DESC, hash DESC) = 1
)
SELECT order_id, status_id, s.valid_from_dttm AS status_since_dttm, s.deleted_flg, employee_id, a.valid_from_dttm AS assigned_since_dttm
FROM s FULL JOIN a USING (order_id)"""

STREAM_EXPORT_COUNTS_SQL = """SELECT date_trunc('hour', exported_dttm) AS export_hour, operation_type, count(*) AS rows
FROM order_status_cdc GROUP BY 1, 2"""
