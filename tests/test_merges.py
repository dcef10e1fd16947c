"""Incremental merges: any cut of the log into loads, replays, and snapshot loads one at a time."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from row_comparison import spark_rows
from timberline.operators import cdc, scd2
from timberline.plans import histories as H
from timberline.sources.tables import read_table


def _fold(spark, staged, cuts, attr):
    schema = scd2.cdc_history_schema(staged.schema["order_id"].dataType, [(attr, staged.schema[attr].dataType)])
    hist = spark.createDataFrame([], schema)
    bounds = [None, *cuts, None]
    counters = []
    for lo, hi in zip(bounds[:-1], bounds[1:]):
        part = staged
        if lo is not None:
            part = part.filter(F.col("load_dttm") >= F.lit(lo))
        if hi is not None:
            part = part.filter(F.col("load_dttm") < F.lit(hi))
        hist, c = scd2.merge_log_increment(hist, part, "order_id", [attr])
        hist = spark.createDataFrame(hist.collect(), schema)
        counters.append(c.first())
    return hist, counters


@pytest.mark.parametrize("table", ["order_status_cdc", "order_assign_cdc"])
def test_any_cut_gives_the_same_history(spark, odd_dir, table):
    attr = "status_id" if table == "order_status_cdc" else "employee_id"
    staged, _ = H.staged_log(spark, odd_dir, table, load_ts=None)
    staged = staged.cache()
    one_pass = H.log_history(spark, odd_dir, table)
    cuts = [dt.datetime(2024, 2, 1), dt.datetime(2024, 3, 15), dt.datetime(2024, 5, 20)]
    folded, counters = _fold(spark, staged, cuts, attr)
    assert spark_rows(folded) == spark_rows(one_pass)
    # Counters: increment = increment added, closed copies added = open rows removed.
    for c in counters:
        assert c["increment"] == c["increment_added"] and c["closed_added"] == c["open_removed"]
    # Replaying the last load changes nothing.
    last = staged.filter(F.col("load_dttm") >= F.lit(cuts[-1]))
    again, c = scd2.merge_log_increment(folded, last, "order_id", [attr])
    assert spark_rows(again) == spark_rows(folded)
    assert tuple(c.first()) == (0, 0, 0, 0)
    staged.unpersist()


def test_late_event_re_versions_the_order(spark):
    # A made-up order: I on the 1st, U on the 3rd, then a late U on the 2nd in a second load.
    def t(day):
        return dt.datetime(2024, 1, day, 10, tzinfo=dt.timezone.utc)

    schema = "order_id long, status_id int, operation_type string, update_dttm timestamp, hash string, src_name string, load_dttm timestamp"
    first = spark.createDataFrame([(1, 10001, "I", t(1), "a", "s", t(1)), (1, 10002, "U", t(3), "c", "s", t(3))], schema)
    late = spark.createDataFrame([(1, 10004, "U", t(2), "b", "s", t(4))], schema)
    hist0 = spark.createDataFrame([], scd2.cdc_history_schema(first.schema["order_id"].dataType, [("status_id", first.schema["status_id"].dataType)]))
    h1, _ = scd2.merge_log_increment(hist0, first, "order_id", ["status_id"])
    h2, c = scd2.merge_log_increment(h1, late, "order_id", ["status_id"])
    rows = sorted((r["valid_from_dttm"].day, r["valid_to_dttm"]) for r in h2.collect())
    assert [r[0] for r in rows] == [1, 2, 3]
    assert rows[0][1] == dt.datetime(2024, 1, 2, 9, 59, 59) and rows[1][1] == dt.datetime(2024, 1, 3, 9, 59, 59)
    assert c.first()["closed_added"] == 1


@pytest.mark.parametrize("table,key,values", [
    ("status_dict_snap", "status_id", ["status_name", "next_status_list"]),
    ("employee_snap", "employee_id", ["employee_name", "sex_flg", "age_num"]),
])
def test_snapshot_loads_one_at_a_time_equal_the_set_based_history(spark, sf_dir, table, key, values):
    snaps = H.dictionary_snapshots(spark, sf_dir, table)
    gap = H.STATUS_DICT_GAP if table == "status_dict_snap" else 0
    whole = scd2.history_from_snapshots(snaps, key, values, gap_seconds=gap)
    cols = [key, *values, "valid_from_dttm", "valid_to_dttm", "deleted_flg", "deleted_dttm", "src_name", "hash"]
    snaps = scd2.numbered_snapshots(snaps, gap_seconds=gap).cache()
    loads = [r["_load"].replace(tzinfo=dt.timezone.utc) for r in snaps.select("_idx", "_load").distinct().orderBy("_idx").collect()]
    hist, last = spark.createDataFrame([], whole.select(*cols).schema), None
    for i, load in enumerate(loads, 1):
        one = snaps.filter(F.col("_idx") == i).drop("_idx", "_load")
        hist, _ = scd2.merge_snapshot(hist, one, key, values, load, last_load=last)
        hist, last = spark.createDataFrame(hist.select(*cols).collect(), whole.select(*cols).schema), load
    for i in (1, 9, len(loads)):  # replays of any snapshot change nothing
        one = snaps.filter(F.col("_idx") == i).drop("_idx", "_load")
        replay, c = scd2.merge_snapshot(hist, one, key, values, loads[i - 1], last_load=last)
        assert spark_rows(replay.select(*cols)) == spark_rows(hist) and tuple(c.first()) == (0, 0, 0, 0)
    assert spark_rows(hist) == spark_rows(whole.select(*cols))
    snaps.unpersist()


def test_capture_then_apply_round_trip(spark, odd_dir):
    ex = read_table(spark, odd_dir, "order_extract")
    times = sorted(r[0] for r in ex.select("extract_dttm").distinct().collect())
    before = ex.filter(F.col("extract_dttm") == times[0]).select("order_id", "status_id", "create_dttm")
    after = ex.filter(F.col("extract_dttm") == times[1]).select("order_id", "status_id", "create_dttm")
    changes = cdc.capture_changes(before, after, ["order_id"], ["status_id", "create_dttm"]).withColumn("_t", F.lit(1))
    applied = cdc.apply_changes(before, changes, "order_id", ["status_id", "create_dttm"], ["_t"])
    assert spark_rows(applied) == spark_rows(after)


def test_empty_snapshot_deletes_every_open_key_once(spark, sf_dir):
    snaps = H.dictionary_snapshots(spark, sf_dir, "status_dict_snap")
    hist = scd2.history_from_snapshots(snaps, "status_id", ["status_name", "next_status_list"], gap_seconds=H.STATUS_DICT_GAP)
    cols = ["status_id", "status_name", "next_status_list", "valid_from_dttm", "valid_to_dttm", "deleted_flg",
            "deleted_dttm", "src_name", "hash"]
    hist = spark.createDataFrame(hist.select(*cols).collect(), hist.select(*cols).schema)
    n_open = hist.filter(scd2.open_versions(hist)).count()
    at = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)
    empty = snaps.limit(0)
    after, c = scd2.merge_snapshot(hist, empty, "status_id", ["status_name", "next_status_list"], at)
    after = spark.createDataFrame(after.select(*cols).collect(), hist.schema)
    assert after.filter(scd2.open_versions(after)).count() == 0
    assert after.filter(F.col("deleted_dttm") == F.lit(at)).count() == n_open
    assert c.first()["closed_added"] == n_open
    again, c2 = scd2.merge_snapshot(after, empty, "status_id", ["status_name", "next_status_list"], at, last_load=at)
    assert spark_rows(again.select(*cols)) == spark_rows(after) and tuple(c2.first()) == (0, 0, 0, 0)


def test_small_cdc_merge_counters(spark):
    # A made-up order in January 2024, all events at 10:00:00, loaded in three batches.
    def t(day):
        return dt.datetime(2024, 1, day, 10, tzinfo=dt.timezone.utc)

    schema = "order_id long, status_id int, operation_type string, update_dttm timestamp, hash string, src_name string, load_dttm timestamp"
    b1 = [(7, 10001, "I", t(1), "h1", "s", t(1)), (7, 10002, "U", t(3), "h2", "s", t(3))]
    b2 = b1 + [(7, 10002, "D", t(5), "h3", "s", t(5))]
    hist = spark.createDataFrame([], scd2.cdc_history_schema(
        spark.createDataFrame([], schema).schema["order_id"].dataType, [("status_id", spark.createDataFrame([], schema).schema["status_id"].dataType)]))
    got = []
    for batch in (b1, b2, b2):
        hist, c = scd2.merge_log_increment(hist, spark.createDataFrame(batch, schema), "order_id", ["status_id"])
        hist = spark.createDataFrame(hist.collect(), hist.schema)
        got.append(tuple(c.first()))
    assert got == [(2, 0, 0, 2), (1, 1, 1, 1), (0, 0, 0, 0)]
    rows = sorted(hist.collect(), key=lambda r: r["valid_from_dttm"])
    assert [r["deleted_flg"] for r in rows] == [False, False, True]
    assert rows[1]["valid_to_dttm"] == dt.datetime(2024, 1, 5, 9, 59, 59)
    assert rows[2]["valid_to_dttm"] == dt.datetime(2999, 12, 31, 11, 0)
    assert rows[2]["deleted_dttm"] == dt.datetime(2024, 1, 5, 10, 0)


def test_snapshot_rules_small_case(spark):
    from timberline.sources import staging

    # Made-up weekly employee snapshots: 1 renamed and renamed back, 2 leaves and returns, 3 joins late.
    def t(week):
        return dt.datetime(2024, 1, 1 + 7 * week, 5, tzinfo=dt.timezone.utc)

    rows = [
        (1, "Ann", True, 30, t(0)), (2, "Bob", False, 40, t(0)),
        (1, "Ann", True, 31, t(1)),
        (1, "Anna", True, 31, t(2)), (2, "Bob", False, 40, t(2)), (3, "Cy", None, None, t(2)),
        (1, "Ann", True, 31, t(3)), (2, "Bob", False, 40, t(3)), (3, "Cy", None, None, t(3)),
    ]
    snaps = spark.createDataFrame(rows, "employee_id long, employee_name string, sex_flg boolean, age_num int, snapshot_dttm timestamp")
    snaps = staging.stage_snapshot(snaps, "employee_snap")
    hist = scd2.history_from_snapshots(snaps, "employee_id", ["employee_name", "sex_flg", "age_num"]).collect()
    got = sorted((r["employee_id"], r["employee_name"], r["age_num"], r["valid_from_dttm"], r["valid_to_dttm"], r["deleted_flg"])
                 for r in hist)
    epoch = dt.datetime(1970, 1, 1)
    open_end = dt.datetime(2999, 12, 31, 11)

    def n(x):
        return x.replace(tzinfo=None)

    second = dt.timedelta(seconds=1)
    assert got == sorted([
        (1, "Ann", 30, epoch, n(t(2)) - second, False),       # the age change alone opens nothing
        (1, "Anna", 31, n(t(2)), n(t(3)) - second, False),
        (1, "Ann", 31, n(t(3)), open_end, False),             # renamed back: a new version
        (2, "Bob", 40, epoch, n(t(1)), True),                 # missing from week 1: closed in place
        (2, "Bob", 40, n(t(2)), open_end, False),             # returns unchanged: reopens
        (3, "Cy", None, epoch, open_end, False),              # first seen late: starts at the epoch
    ])


def test_snapshots_taken_over_a_minute(spark):
    # Made-up statuses: rows of a snapshot are seconds apart; the second snapshot comes five minutes later.
    def t(minute, second):
        return dt.datetime(2024, 1, 1, 5, minute, second, tzinfo=dt.timezone.utc)

    rows = [
        (1, "a", t(0, 5)), (2, "b", t(0, 50)), (3, "c", t(1, 40)), (3, "d", t(1, 55)),
        (1, "a", t(6, 0)), (3, "e", t(6, 30)), (3, "d", t(6, 20)),
        (2, "b", t(20, 0)), (1, "a", t(20, 59)), (3, "e", t(21, 59)),
    ]
    snaps = spark.createDataFrame([(*r[:2], r[1], r[2]) for r in rows], "id long, name string, hash string, snapshot_dttm timestamp")
    found = scd2.history_from_snapshots(snaps, "id", ["name"], gap_seconds=60, with_loads=True)
    found = found.select("id", "name", "valid_from_dttm", "valid_to_dttm", "deleted_flg", "opened_by", "closed_by").collect()
    epoch, end = dt.datetime(1970, 1, 1), dt.datetime(2999, 12, 31, 11)

    def n(minute, second):
        return t(minute, second).replace(tzinfo=None)

    assert sorted(map(tuple, found)) == [
        (1, "a", epoch, end, False, 1, None),
        (2, "b", epoch, n(6, 30), True, 1, 2),  # missing from the second snapshot, whose latest row is at 6:30
        (2, "b", n(20, 0), end, False, 3, None),
        (3, "d", epoch, n(6, 29), False, 1, 2),  # of a repeated status the latest row counts
        (3, "e", n(6, 30), end, False, 2, None),
    ]


def test_two_snapshots_in_one_hour_are_two_loads(spark):
    at = [dt.datetime(2024, 1, 1, 5, m, tzinfo=dt.timezone.utc) for m in (0, 30)]
    rows = [(1, "a", "h1", at[0]), (2, "b", "h2", at[0]), (1, "c", "h3", at[1])]
    snaps = spark.createDataFrame(rows, "id long, name string, hash string, snapshot_dttm timestamp")
    found = scd2.history_from_snapshots(snaps, "id", ["name"]).select("id", "name", "deleted_flg").collect()
    assert sorted(map(tuple, found)) == [(1, "a", False), (1, "c", False), (2, "b", True)]
