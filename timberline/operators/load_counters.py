"""Merge counters of every load of a history, without running the loads one by one.

A version's end is set by the next row of its key that has arrived.  Seen from a version,
each later row counts that arrived before all rows between the two: it was the version's
successor until a nearer row arrived.  So reading a key's rows backwards with a stack of
such successors shows every load that moved an end, each row being pushed and taken off once.

Rows are read in stored, even ranges, so a key with a large share of the log is shared by
many tasks.  What a range must know of those behind it is the stack at its border: one
row for each load at most.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timberline.functions.timecols import utc_date
from timberline.operators.ordered import RANGE, range_buckets

BORDER = f"{RANGE} int, key long, place int, load int, at long"
COUNTS = "load int, added long, changed long"


def _sorted(rows: pa.Table) -> tuple[list[int], list[int], list[int]]:
    """Keys, loads and times of a range in order."""
    rows = rows.sort_by([("key", "ascending"), ("at", "ascending"), ("hash", "ascending")])
    return tuple(rows[c].to_pylist() for c in ("key", "load", "at"))


def _first_stack(rows: pa.Table) -> pa.Table:
    """What the range before sees of this range's first key: rows that arrived before all rows in front of them."""
    keys, loads, times = _sorted(rows)
    size = next((i for i, k in enumerate(keys) if k != keys[0]), len(keys))
    loads = np.array(loads[:size])
    seen = np.flatnonzero(loads < np.concatenate([[2**31 - 1], np.minimum.accumulate(loads)[:-1]]))
    same = np.full(len(seen), rows[RANGE][0].as_py(), np.int32)
    columns = [same, np.full(len(seen), keys[0]), np.arange(len(seen), dtype=np.int32), loads[seen].astype(np.int32), np.array(times[:size])[seen]]
    return pa.table([pa.array(c) for c in columns], ["_range", "key", "place", "load", "at"])


def _stacks_behind(borders: pa.Table) -> pa.Table:
    """For each range that one key goes on from, the stack of all ranges behind it."""
    borders = borders.sort_by([(RANGE, "descending"), ("place", "descending")])
    stack, out = [], []
    rows = list(zip(*(borders[c].to_pylist() for c in (RANGE, "load", "at"))))
    key = borders["key"][0].as_py()
    for i, (part, load, at) in enumerate(rows):
        while stack and stack[-1][0] >= load:
            stack.pop()
        stack.append((load, at))
        if i + 1 == len(rows) or rows[i + 1][0] != part:
            out += [(part - 1, key, place, *row) for place, row in enumerate(stack)]
    kinds = (pa.int32(), pa.int64(), pa.int32(), pa.int32(), pa.int64())
    return pa.table([pa.array(c, t) for c, t in zip(zip(*out), kinds)], ["_range", "key", "place", "load", "at"])


def _count_changes(rows: pa.Table, behind: pa.Table) -> pa.Table:
    """Versions that each load adds and changes in one range."""
    if not rows.num_rows:
        return pa.table([pa.array([], t) for t in (pa.int32(), pa.int64(), pa.int64())], ["load", "added", "changed"])
    keys, loads, times = _sorted(rows)
    behind = behind.sort_by("place")
    stack = [(b, t) for k, b, t in zip(*(behind[c].to_pylist() for c in ("key", "load", "at"))) if k == keys[-1]]
    changed, key = Counter(), keys[-1]
    for k, load, at in zip(reversed(keys), reversed(loads), reversed(times)):
        if k != key:
            key, stack = k, []
        while stack and stack[-1][0] >= load:
            later, its_time = stack.pop()
            # The end moves if the version was there before, and its successor had another time.
            if later > load and (not stack or its_time != stack[-1][1]):
                changed[later] += 1
        stack.append((load, at))
    added = Counter(loads)
    found = sorted(added | changed)
    columns = [pa.array(found, pa.int32()), *(pa.array([c[load] for load in found], pa.int64()) for c in (added, changed))]
    return pa.table(columns, ["load", "added", "changed"])


def counters_from_log(staged: DataFrame, key: str, partitions: int | None = None) -> DataFrame:
    """Versions that each day's load of a staged log adds and changes: load_no, added, changed.

    A load is all rows whose ``load_dttm`` lies on one UTC day, and loads run in that order.
    A row whose fingerprint came before adds nothing.  A change is a version that was there
    before the load and gets another end.  Loads without either are listed with zeros.
    """
    day = F.unix_date(utc_date("load_dttm"))
    rows = staged.groupBy(F.col(key).cast("long").alias("key"), "hash").agg(
        F.min(F.unix_micros("update_dttm")).alias("at"), F.min(day).alias("load")
    )
    ranges = range_buckets(rows, ["key"], ["at", "hash"], partitions)
    behind = ranges.groupBy(RANGE).applyInArrow(_first_stack, BORDER).groupBy("key").applyInArrow(_stacks_behind, BORDER)
    counts = ranges.groupBy(RANGE).cogroup(behind.groupBy(RANGE)).applyInArrow(_count_changes, COUNTS)
    loads = staged.select(day.alias("load")).distinct()
    found = loads.join(counts.groupBy("load").agg(F.sum("added").alias("added"), F.sum("changed").alias("changed")), "load", "left")
    return numbered_loads(found, "load")


def numbered_loads(counts: DataFrame, load: str) -> DataFrame:
    """Number the loads from 1 on; there is one row for each."""
    number = F.expr(f"row_number() OVER (ORDER BY {load})").alias("load_no")
    return counts.select(number, *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("added", "changed")])


def counters_from_snapshots(history: DataFrame, loads: DataFrame) -> DataFrame:
    """The same for a history of snapshots that names the ones which opened and closed each version; ``loads`` lists all."""
    steps = history.select(F.explode(F.array(
        F.struct(F.col("opened_by").alias("load"), F.lit(1).alias("added"), F.lit(0).alias("changed")),
        F.struct(F.col("closed_by").alias("load"), F.lit(0).alias("added"), F.lit(1).alias("changed")),
    )).alias("s")).select("s.*").groupBy("load").agg(F.sum("added").alias("added"), F.sum("changed").alias("changed"))
    return numbered_loads(loads.join(steps, "load", "left"), "load")
