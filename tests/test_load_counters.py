"""Merge counters of all loads against merging the loads one by one."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from timberline.operators.load_counters import counters_from_log
from timberline.plans import histories as H


def one_by_one(rows: list[tuple]) -> list[tuple[int, int, int]]:
    """(load number, added, changed) from the history before and after each load."""
    out, before = [], {}
    for number, day in enumerate(sorted({r[3] for r in rows}), 1):
        here = sorted({r[:3] for r in rows if r[3] <= day})
        ends = {a: b[1] if b and b[0] == a[0] else None for a, b in zip(here, [*here[1:], None])}
        out.append((number, len(ends) - len(before), sum(ends[v] != end for v, end in before.items())))
        before = ends
    return out


@pytest.mark.parametrize("partitions", [1, 7, 40])
def test_counters_equal_loads_one_by_one(spark, partitions):
    # Made-up log rows: one key has half of them, many share a second, arrive late or come again.
    draw = random.Random(partitions)
    rows = []
    for i in range(1500):
        key, at = draw.choice([0, 0, 0, *range(1, 4), 100 + i // 10]), draw.randint(0, 400)
        rows.append((key, at, f"h{key}-{at}-{draw.randint(0, 2)}", min(40, at // 10 + draw.choice([0, 0, 0, 1, 2, 9]))))
    staged = spark.createDataFrame(rows, "order_id long, at long, hash string, day int").select(
        "order_id", "hash", F.timestamp_seconds("at").alias("update_dttm"), F.timestamp_seconds(F.col("day") * 86400 + 7).alias("load_dttm")
    )
    found = counters_from_log(staged, "order_id", partitions).collect()
    assert sorted(map(tuple, found)) == one_by_one(rows)


def test_added_versions_sum_to_the_histories(spark, odd_dir):
    counts = H.history_load_counters(spark, odd_dir).cache()
    sums = {r[0]: r[1] for r in counts.groupBy("history_name").agg(F.sum("rows_inc_add")).collect()}
    jobs = {"status_history": H.status_history, "assign_history": H.assign_history, "status_dict_history": H.status_dict_history, "employee_history": H.employee_history}
    assert sums == {name: job(spark, odd_dir).count() for name, job in jobs.items()}
    assert counts.filter("load_no = 1 AND rows_change_add > 0").count() == 0


def test_a_load_that_only_repeats_rows_is_listed(spark):
    at = [dt.datetime(2024, 1, d, tzinfo=dt.timezone.utc) for d in (1, 2)]
    staged = spark.createDataFrame([(1, "a", at[0], at[0]), (1, "a", at[0], at[1])], "order_id long, hash string, update_dttm timestamp, load_dttm timestamp")
    assert sorted(map(tuple, counters_from_log(staged, "order_id").collect())) == [(1, 1, 0), (2, 0, 0)]
    assert counters_from_log(staged.limit(0), "order_id").count() == 0
