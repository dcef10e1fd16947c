"""Randomised checks of the ordered operators and the log history against brute force."""

from __future__ import annotations

import datetime as dt
import hashlib

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from timberline.operators import scd2
from timberline.operators.ordered import min_over_later, time_bucket, with_neighbours
from timberline.sources import staging

UTC = dt.timezone.utc
BASE = dt.datetime(2024, 1, 1, tzinfo=UTC)
OPEN = dt.datetime(2999, 12, 31, 11, tzinfo=UTC)

# Made-up change rows: a few orders, statuses, operations (some invalid) and times within a day,
# with many rows of order 1 in the same few seconds to mimic a hot key.
row = st.tuples(
    st.sampled_from([1, 1, 1, 2, 3]),
    st.one_of(st.none(), st.sampled_from([10001, 10002, 10003])),
    st.sampled_from(["I", "U", "D", "u", None]),
    st.one_of(st.none(), st.integers(0, 30000)),
    st.integers(0, 40000),
)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


def _text(v):
    if v is None:
        return "^*$^&"
    if isinstance(v, dt.datetime):
        return v.astimezone(UTC).strftime("%Y-%m-%d %H:%M:%S")
    return str(v)


def _brute(rows):
    valid = [r for r in rows if r[4] is not None and r[3] in ("I", "U", "D")]
    by_hash = {}
    for oid, sid, create, op, upd, exp in valid:
        h = hashlib.sha256("\x1f".join(_text(v) for v in (oid, sid, create, op, upd)).encode()).hexdigest()
        prev = by_hash.get((oid, h))
        by_hash[(oid, h)] = (oid, sid, op, upd, min(exp, prev[4]) if prev else exp, h)
    out = set()
    for oid in {k[0] for k in by_hash}:
        vs = sorted((v for k, v in by_hash.items() if k[0] == oid), key=lambda v: (v[3], v[5]))
        for i, (_, sid, op, upd, first, h) in enumerate(vs):
            to = vs[i + 1][3] - dt.timedelta(seconds=1) if i + 1 < len(vs) else OPEN
            out.add((oid, sid, upd, to, op == "D", first if op == "D" else None, h))
    return out


@SETTINGS
@given(st.lists(row, min_size=1, max_size=40))
def test_log_history_matches_brute_force(spark, rows):
    data = [
        (oid, sid, BASE, op, None if u is None else BASE + dt.timedelta(seconds=u), BASE + dt.timedelta(seconds=e))
        for oid, sid, op, u, e in rows
    ]
    log = spark.createDataFrame(
        data, "order_id long, status_id int, create_dttm timestamp, operation_type string, updated_dttm timestamp, exported_dttm timestamp"
    )
    valid, _ = staging.split_log(log)
    staged = staging.stage_log(valid, "status_id", load_ts=log["exported_dttm"])
    got = scd2.versions_from_log(staged, "order_id", ["status_id"]).collect()
    got_set = {
        (r["order_id"], r["status_id"], r["valid_from_dttm"].replace(tzinfo=UTC), r["valid_to_dttm"].replace(tzinfo=UTC),
         r["deleted_flg"], None if r["deleted_dttm"] is None else r["deleted_dttm"].replace(tzinfo=UTC), r["hash"])
        for r in got
    }
    assert len(got) == len(got_set)
    assert got_set == _brute(data)


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from([1, 1, 1, 2]), st.integers(0, 20000), st.integers(0, 20000)), min_size=1, max_size=40))
def test_neighbours_and_later_minimum_match_brute_force(spark, rows):
    data = [(i, k, BASE + dt.timedelta(seconds=a), BASE + dt.timedelta(seconds=b)) for i, (k, a, b) in enumerate(rows)]
    df = spark.createDataFrame(data, "id long, k long, ts timestamp, v timestamp")
    got = with_neighbours(
        df, ["k"], ["ts", "id"], carry=["id"], bucket=time_bucket("ts", 1800), next_prefix="n_", prev_prefix="p_",
        position="pos",
    ).collect()
    later = {r["id"]: r["m"] for r in min_over_later(
        df.withColumn("_us", F.unix_micros("ts")),
        ["k"], "_us", "v", "m", time_bucket("ts", 1800)).collect()}
    for k in {r[1] for r in data}:
        seq = sorted((d for d in data if d[1] == k), key=lambda d: (d[2], d[0]))
        for i, d in enumerate(seq):
            r = next(x for x in got if x["id"] == d[0])
            assert r["pos"] == i + 1
            assert r["n_id"] == (seq[i + 1][0] if i + 1 < len(seq) else None)
            assert r["p_id"] == (seq[i - 1][0] if i > 0 else None)
            want = min((e[3] for e in seq if e[2] > d[2]), default=None)
            assert (later[d[0]].replace(tzinfo=UTC) if later[d[0]] else None) == want


@SETTINGS
@given(st.lists(row, min_size=1, max_size=40))
def test_ranges_cut_through_orders_and_seconds_keep_history_exact(spark, rows):
    # Few orders and seconds over seven ranges: borders fall inside both.
    data = [
        (oid, sid, BASE, op, None if u is None else BASE + dt.timedelta(seconds=u // 50), BASE + dt.timedelta(seconds=e))
        for oid, sid, op, u, e in rows
    ]
    log = spark.createDataFrame(
        data, "order_id long, status_id int, create_dttm timestamp, operation_type string, updated_dttm timestamp, exported_dttm timestamp"
    )
    valid, _ = staging.split_log(log)
    staged = staging.stage_log(valid, "status_id", load_ts=log["exported_dttm"])
    got = scd2.versions_from_log(staged, "order_id", ["status_id"], partitions=7).collect()
    got_set = {
        (r["order_id"], r["status_id"], r["valid_from_dttm"].replace(tzinfo=UTC), r["valid_to_dttm"].replace(tzinfo=UTC),
         r["deleted_flg"], None if r["deleted_dttm"] is None else r["deleted_dttm"].replace(tzinfo=UTC), r["hash"])
        for r in got
    }
    assert len(got) == len(got_set) and got_set == _brute(data)
