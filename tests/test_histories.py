"""History jobs against their reference SQL on the small and the odd tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from row_comparison import assert_same_rows, duck, spark_rows
from timberline.operators.ordered import RANGE, range_buckets
from timberline.operators.scd2 import merge_log_increment, versions_from_log
from timberline.plans import histories as H

CASES = [
    (H.stage_status_log, H.STAGE_STATUS_LOG_SQL),
    (H.stage_assign_log, H.STAGE_ASSIGN_LOG_SQL),
    (H.merge_status_history, H.MERGE_STATUS_HISTORY_SQL),
    (H.merge_assign_history, H.MERGE_ASSIGN_HISTORY_SQL),
    (H.merge_status_dict_history, H.MERGE_STATUS_DICT_HISTORY_SQL),
    (H.merge_employee_history, H.MERGE_EMPLOYEE_HISTORY_SQL),
    (H.order_status_as_of, H.ORDER_STATUS_AS_OF_SQL),
    (H.order_assignment_as_of, H.ORDER_ASSIGNMENT_AS_OF_SQL),
    (H.employee_as_of, H.EMPLOYEE_AS_OF_SQL),
    (H.stage_dict_snapshots, H.STAGE_DICT_SNAPSHOTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf_dir, job, sql):
    assert_same_rows(job(spark, sf_dir), duck(sf_dir), sql)


@pytest.mark.parametrize("job,sql", CASES[:6], ids=[c[0].__name__ for c in CASES[:6]])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir), duck(odd_dir), sql)


def test_extract_history_matches_reference_sql(spark, sf_dir):
    assert_same_rows(H.merge_extract_history(spark, sf_dir), duck(sf_dir), H.MERGE_EXTRACT_HISTORY_SQL)


def test_extract_history_on_odd_rows(spark, odd_dir):
    assert_same_rows(H.merge_extract_history(spark, odd_dir), duck(odd_dir), H.MERGE_EXTRACT_HISTORY_SQL)


@pytest.mark.parametrize("table", ["order_status_cdc", "order_assign_cdc"])
def test_quarantine_takes_every_invalid_row_with_a_reason(spark, odd_dir, table):
    from timberline.sources import staging
    from timberline.sources.tables import read_table

    log = read_table(spark, odd_dir, table)
    valid, bad = staging.split_log(log)
    assert valid.count() + bad.count() == log.count()
    assert bad.filter("reason IS NULL").count() == 0
    assert valid.filter("updated_dttm IS NULL OR operation_type NOT IN ('I', 'U', 'D')").count() == 0
    reasons = {r[0].split(":")[0] for r in bad.select("reason").distinct().collect()}
    assert reasons <= {"updated_dttm is NULL", "operation_type is NULL", "operation_type not I/U/D"}


def test_rows_without_a_key_stay_in_the_history(spark):
    # Made-up log rows, two of them without an order.
    rows = spark.range(4).select(
        F.when(F.col("id") > 1, F.lit(7)).alias("order_id"), F.lit(1).alias("status_id"), F.lit("U").alias("operation_type"),
        F.timestamp_seconds(F.col("id") * 60).alias("update_dttm"), F.col("id").cast("string").alias("hash"),
        F.lit("made_up").alias("src_name"), F.timestamp_seconds(F.lit(0)).alias("load_dttm"),
    )
    history = versions_from_log(rows, "order_id", ["status_id"])
    assert history.filter("order_id IS NULL").count() == 2
    assert history.filter("year(valid_to_dttm) = 2999").count() == 2
    replayed, counters = merge_log_increment(history, rows, "order_id", ["status_id"])
    assert spark_rows(replayed) == spark_rows(history) and counters.first()["increment"] == 0


def test_a_key_with_most_rows_in_one_second_is_spread_over_even_ranges(spark):
    rows = spark.range(20000).select(
        F.when(F.col("id") < 15000, F.lit(0)).otherwise(F.col("id") % 50).alias("k"), F.lit(0).alias("at"), F.sha2(F.col("id").cast("string"), 256).alias("hash")
    )
    sizes = [r["count"] for r in range_buckets(rows, ["k"], ["at", "hash"], 16).groupBy("k", RANGE).count().collect()]
    assert len(sizes) < 50 + 16 and max(sizes) < 3 * 20000 / 16
