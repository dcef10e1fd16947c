"""Keys with many rows are shared by several tasks; all others go through one shuffle."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from timberline.operators import ordered
from timberline.operators.scd2 import merged_log, versions_from_log


def _staged(spark):
    """Made-up changes: one order with half of the rows, some in the same second."""
    return spark.range(400).select(
        F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id") % 37).alias("order_id"), (F.col("id") % 5).cast("int").alias("status_id"),
        F.when(F.col("id") % 11 == 0, "D").otherwise("U").alias("operation_type"), F.timestamp_seconds(F.floor(F.col("id") / 3) * 7).alias("update_dttm"),
        F.sha2(F.col("id").cast("string"), 256).alias("hash"), F.lit("s").alias("src_name"), F.timestamp_seconds(F.lit(9000)).alias("load_dttm"),
    )


def test_history_is_the_same_for_frequent_orders_and_takes_one_shuffle(spark):
    plain, shared = [versions_from_log(_staged(spark), "order_id", ["status_id"], frequent=f) for f in ([], [0])]
    assert sorted(map(str, plain.collect())) == sorted(map(str, shared.collect()))
    rows = _staged(spark)
    plan = versions_from_log(rows, "order_id", ["status_id"])._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 1


def test_a_task_orders_a_bounded_number_of_rows(spark, monkeypatch):
    monkeypatch.setattr(ordered, "TASK_ROWS", 20)
    assert versions_from_log(_staged(spark), "order_id", ["status_id"], frequent=[]).rdd.getNumPartitions() == 20


def test_a_merge_takes_one_shuffle_of_each_row(spark):
    history = versions_from_log(_staged(spark).where("order_id < 9"), "order_id", ["status_id"], frequent=[])
    merged = merged_log(history, _staged(spark), "order_id", ["status_id"], frequent=[])
    assert merged._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 2  # one of them builds the history
    whole = versions_from_log(_staged(spark), "order_id", ["status_id"], frequent=[])
    assert sorted(map(str, merged.drop("old_valid_to_dttm").collect())) == sorted(map(str, whole.collect()))
