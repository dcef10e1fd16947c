"""Type-2 history (SCD2) from change logs and from full snapshots.

Closed-interval convention: a version runs from ``valid_from_dttm`` to
``valid_to_dttm`` inclusive, the next one starts one second later, and an open
version ends at 2999-12-31 11:00:00 UTC.

Change logs.  Every distinct staged row (by fingerprint) becomes one version.
Versions of a key are ordered by (event time, fingerprint); each ends one second
before the next starts.  A late row re-versions its whole key, so the history is
the same however the log is cut into loads, and replaying a load is a no-op.

Snapshots.  A key seen for the first time opens at the epoch; a changed tracked
fingerprint, or a return after a delete, opens a version at the load time and
closes the open one a second earlier; an open key missing from a snapshot is
closed in place and flagged deleted at the snapshot's load time, its latest row time.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from timberline.functions.fingerprint import row_hash
from timberline.functions.timecols import epoch_start, minus_one_second, open_end, ts_lit
from timberline.operators.ordered import among, frequent_keys, neighbours, tasks_for, with_neighbours


def cdc_history_schema(key_type: T.DataType, attrs: list[tuple[str, T.DataType]], key: str = "order_id") -> T.StructType:
    return T.StructType(
        [T.StructField(key, key_type)]
        + [T.StructField(a, t) for a, t in attrs]
        + [
            T.StructField("valid_from_dttm", T.TimestampType()),
            T.StructField("valid_to_dttm", T.TimestampType()),
            T.StructField("deleted_flg", T.BooleanType()),
            T.StructField("deleted_dttm", T.TimestampType()),
            T.StructField("src_name", T.StringType()),
            T.StructField("hash", T.StringType()),
        ]
    )


COUNTERS = ("increment", "closed_added", "open_removed", "increment_added")


def versions_from_log(
    staged: DataFrame,
    key: str,
    attrs: list[str],
    partitions: int | None = None,
    hashed: list[str] | None = None,
    frequent: list | None = None,
    known: str | None = None,
) -> DataFrame:
    """History of a staged log: one version per distinct fingerprint.

    ``staged`` has ``key``, ``attrs``, ``operation_type``, ``update_dttm``, ``hash``,
    ``src_name`` and ``load_dttm``.  A delete's ``deleted_dttm`` is the earliest
    load time among its copies: the load that first brought it.

    Rows are shuffled once, by key, into ``partitions``: as many as the number of rows asks
    for, if not given.  Only ``frequent`` keys (found in the rows if not given) are ordered
    in as many ranges of (key, time, fingerprint), so that several tasks share them.  Rows
    without a key form a chain of their own.

    A fingerprint is most of a row's size.  With ``hashed``, the columns that it covers, rows
    whose ``hash`` is NULL (see ``without_hash``) get theirs after the shuffle.

    Of copies of a row, one whose column ``known`` is set counts alone; the result keeps that column.
    """
    frequent = frequent_keys(staged, key) if frequent is None else frequent
    partitions = tasks_for(staged.count(), staged.sparkSession) if partitions is None else partitions
    attrs = [*attrs, known] if known else attrs
    carried = [key, *attrs, "operation_type", "update_dttm", "src_name", "load_dttm", "hash", *(hashed or [])]
    staged = staged.select(*dict.fromkeys(carried))

    def distinct(rows: DataFrame) -> DataFrame:
        rows = with_hash(rows, hashed)
        values = {c: F.first(c) for c in (*attrs, "operation_type", "update_dttm", "src_name")} | {"load_dttm": F.min("load_dttm")}
        if known:
            values = {c: F.coalesce(F.first(F.when(F.col(known).isNotNull(), F.col(c)), ignorenulls=True), v) for c, v in values.items()}
        return rows.groupBy(key, "hash").agg(*[v.alias(c) for c, v in values.items()])

    return versions_of(staged, key, attrs, distinct, partitions, frequent)


def versions_of(
    rows: DataFrame, key: str, attrs: list[str], distinct: Callable[[DataFrame], DataFrame], partitions: int, frequent: list
) -> DataFrame:
    """Versions of log rows, of which ``distinct`` leaves one for each ``key`` and ``hash``.

    It groups by these two columns.  Rows come to it shuffled by key, but for those of
    ``frequent`` keys; see ``versions_from_log``.
    """

    def link(rows: DataFrame, often: list) -> DataFrame:
        return neighbours(rows, key, ["update_dttm", "hash"], ["update_dttm"], often, partitions)

    linked = link(distinct(rows.where(~among(key, frequent)).repartition(partitions, key)), [])
    if frequent:
        # Spread by fingerprint, with copies combined on each task first.
        linked = linked.unionByName(link(distinct(rows.where(among(key, frequent))), frequent))
    is_delete = F.col("operation_type") == F.lit("D")
    return linked.select(
        F.col(key),
        *[F.col(a) for a in attrs],
        F.col("update_dttm").alias("valid_from_dttm"),
        F.coalesce(minus_one_second(F.col("next_update_dttm")), open_end()).alias("valid_to_dttm"),
        is_delete.alias("deleted_flg"),
        F.when(is_delete, F.col("load_dttm")).alias("deleted_dttm"),
        F.col("src_name"),
        F.col("hash"),
    )


def with_hash(rows: DataFrame, hashed: list[str] | None) -> DataFrame:
    """``rows`` with the fingerprint of the columns ``hashed`` where ``hash`` is NULL."""
    return rows.withColumn("hash", F.coalesce("hash", row_hash(rows, hashed))) if hashed else rows


def without_hash(staged: DataFrame) -> DataFrame:
    """Staged rows whose fingerprint ``versions_from_log`` shall work out."""
    return staged.withColumn("hash", F.lit(None).cast("string"))


def log_version_at(staged: DataFrame, key: str, attrs: list[str], at: dt.datetime) -> DataFrame:
    """The versions of ``versions_from_log`` that are valid at ``at``, without building the history.

    A key's version is its last row by (time, fingerprint) up to ``at``; it ends a second
    before the first later time.  Both are plain aggregates, combined before the shuffle.
    """
    t = ts_lit(at)
    # Copies of a row share all but the load time: the last field makes the earliest load win.
    row = F.struct("update_dttm", "hash", *attrs, "operation_type", "src_name", (-F.unix_micros("load_dttm")).alias("_load"))
    found = staged.groupBy(key).agg(
        F.max(F.when(F.col("update_dttm") <= t, row)).alias("_v"),
        F.min(F.when(F.col("update_dttm") > t, F.col("update_dttm"))).alias("_next"),
    )
    is_delete = F.col("_v.operation_type") == F.lit("D")
    return found.filter(F.col("_v").isNotNull()).select(
        F.col(key),
        *[F.col(f"_v.{a}") for a in attrs],
        F.col("_v.update_dttm").alias("valid_from_dttm"),
        F.coalesce(minus_one_second(F.col("_next")), open_end()).alias("valid_to_dttm"),
        is_delete.alias("deleted_flg"),
        F.when(is_delete, F.timestamp_micros(-F.col("_v._load"))).alias("deleted_dttm"),
        F.col("_v.src_name"),
        F.col("_v.hash"),
    ).filter(t <= F.col("valid_to_dttm"))


def history_as_log(history: DataFrame, key: str, attrs: list[str]) -> DataFrame:
    """Turn versions back into staged rows, keeping each delete's load time."""
    return history.select(
        F.col(key),
        *[F.col(a) for a in attrs],
        F.when(F.col("deleted_flg"), F.lit("D")).otherwise(F.lit("U")).alias("operation_type"),
        F.col("valid_from_dttm").alias("update_dttm"),
        F.col("hash"),
        F.col("src_name"),
        F.col("deleted_dttm").alias("load_dttm"),
    )


def merged_log(
    history: DataFrame,
    staged: DataFrame,
    key: str,
    attrs: list[str],
    hashed: list[str] | None = None,
    frequent: list | None = None,
) -> DataFrame:
    """The history with the rows of a staged log, and the end that each version had before in ``old_valid_to_dttm`` (NULL if new).

    Both are shuffled once, by key.  A version that the history holds stays as it came there,
    so a replayed load changes nothing.  ``merge_counts`` counts the changes, also while the
    result is written.  ``hashed`` and ``frequent`` are as in ``versions_from_log``.
    """
    if frequent is None:
        frequent = frequent_keys(history.select(key).unionByName(staged.select(key)), key)
    partitions = tasks_for(history.count() + staged.count(), staged.sparkSession)
    before = history_as_log(history.withColumn("old_valid_to_dttm", F.col("valid_to_dttm")), key, [*attrs, "old_valid_to_dttm"])
    both = before.unionByName(without_hash(staged) if hashed else staged, allowMissingColumns=True)
    return versions_from_log(both, key, attrs, partitions, hashed, frequent, known="old_valid_to_dttm")


def merge_counts() -> list[Column]:
    """Aggregates over the rows of ``merged_log``: the counters of ``COUNTERS``.

    ``increment`` = versions whose fingerprint is new; ``closed_added`` = kept versions whose
    end moved (rewritten as closed copies); ``open_removed`` = the replaced originals, the
    same number; ``increment_added`` = ``increment``.
    """
    old = F.col("old_valid_to_dttm")
    new, moved = F.count(F.when(old.isNull(), 1)), F.count(F.when(old != F.col("valid_to_dttm"), 1))
    return [c.alias(name) for name, c in zip(COUNTERS, (new, moved, moved, new))]


def merge_log_increment(
    history: DataFrame,
    staged: DataFrame,
    key: str,
    attrs: list[str],
    hashed: list[str] | None = None,
    frequent: list | None = None,
) -> tuple[DataFrame, DataFrame]:
    """One incremental load of a staged log into a history: (new history, one-row counters); see ``merged_log``."""
    merged = merged_log(history, staged, key, attrs, hashed, frequent)
    return merged.select(*history.columns), merged.agg(*merge_counts())


def _stretch(ts: str, gap_seconds: int) -> Column:
    """Number of the stretch of ``gap_seconds`` that a time lies in; the time itself if that is 0."""
    return F.floor(F.unix_micros(ts) / (gap_seconds * 1_000_000)) if gap_seconds else F.unix_micros(ts)


def snapshot_index(snapshots: DataFrame, ts: str = "snapshot_dttm", gap_seconds: int = 0) -> DataFrame:
    """Which snapshot each stretch of time belongs to: ``_stretch``, ``_idx`` (from 1) and ``_load``, the snapshot's latest time.

    With ``gap_seconds`` 0 every different time is a snapshot.  Where a snapshot's rows carry
    slightly different times, one that comes more than ``gap_seconds`` after the row before
    starts a new snapshot.  Times in one stretch of ``gap_seconds`` are never that far apart, so
    only stretches are compared: a few for each snapshot, however many rows it has.
    """
    times = snapshots.groupBy(_stretch(ts, gap_seconds).alias("_stretch")).agg(F.min(ts).alias("_first"), F.max(ts).alias("_latest"))
    order = Window.orderBy("_stretch")
    starts = F.unix_micros("_first") - F.unix_micros(F.lag("_latest").over(order)) > gap_seconds * 1_000_000
    numbered = times.withColumn("_new", F.coalesce(starts, F.lit(True)).cast("int"))
    numbered = numbered.withColumn("_idx", F.sum("_new").over(order).cast("int"))
    return numbered.select("_stretch", "_idx", F.max("_latest").over(Window.partitionBy("_idx")).alias("_load"))


def numbered_snapshots(snapshots: DataFrame, ts: str = "snapshot_dttm", gap_seconds: int = 0) -> DataFrame:
    """``snapshots`` with the number and the load time of each row's snapshot (see ``snapshot_index``)."""
    index = F.broadcast(snapshot_index(snapshots, ts, gap_seconds))
    return snapshots.withColumn("_stretch", _stretch(ts, gap_seconds)).join(index, "_stretch").drop("_stretch")


def history_from_snapshots(
    snapshots: DataFrame,
    key: str,
    values: list[str],
    hash_col: str = "hash",
    ts: str = "snapshot_dttm",
    src_name: str = "src_db",
    gap_seconds: int = 0,
    with_loads: bool = False,
) -> DataFrame:
    """History of a series of full snapshots loaded in time order, set-based.

    ``snapshots`` holds every snapshot's rows with a tracked-column ``hash``; of a key that
    is listed more than once in a snapshot, the latest row counts.  The result equals
    loading the snapshots one at a time with ``merge_snapshot``.  See ``snapshot_index`` for
    ``gap_seconds``.  ``with_loads`` adds ``opened_by`` and ``closed_by``, the numbers of the
    snapshots that opened and closed each version.
    """
    idx = snapshot_index(snapshots, ts, gap_seconds).select("_idx", "_load").distinct()
    latest = F.max(F.struct(F.col(ts), F.col(hash_col), *[F.col(v) for v in values]))
    rows = numbered_snapshots(snapshots, ts, gap_seconds).groupBy(key, "_idx").agg(latest.alias("_r")).select(key, "_idx", "_r.*")
    last_idx = idx.agg(F.max("_idx").alias("_last"))

    linked = with_neighbours(rows, [key], ["_idx"], carry=["_idx", hash_col], next_prefix="_n", prev_prefix="_p")
    linked = linked.crossJoin(F.broadcast(last_idx))
    first_seen = F.col("_p_idx").isNull()
    reopened = F.col("_p_idx") != F.col("_idx") - 1
    changed = F.col(f"_p{hash_col}") != F.col(hash_col)
    starts = linked.filter(first_seen | reopened | changed.eqNullSafe(F.lit(True))).select(
        F.col(key),
        F.col("_idx"),
        F.lit(0).alias("_kind"),
        F.when(first_seen, epoch_start()).otherwise(F.col(ts)).alias("_at"),
        F.col(ts).alias("_own"),
        F.col(hash_col),
        *[F.col(v) for v in values],
    )
    # Absent from the next snapshot: deleted at that snapshot's load time.
    gone = linked.filter(
        (F.col("_idx") < F.col("_last")) & (F.col("_n_idx").isNull() | (F.col("_n_idx") != F.col("_idx") + 1))
    )
    deletes = gone.select(F.col(key), (F.col("_idx") + 1).alias("_idx")).join(F.broadcast(idx.select("_idx", "_load")), "_idx")
    deletes = deletes.select(
        F.col(key),
        F.col("_idx"),
        F.lit(1).alias("_kind"),
        F.col("_load").alias("_at"),
        F.col("_load").alias("_own"),
        F.lit(None).cast("string").alias(hash_col),
        *[F.lit(None).cast(snapshots.schema[v].dataType).alias(v) for v in values],
    )
    events = starts.unionByName(deletes)
    ev = with_neighbours(events, [key], ["_idx", "_kind"], carry=["_kind", "_own", "_idx"], next_prefix="_e")
    ev = ev.filter(F.col("_kind") == 0)
    deleted = F.col("_e_kind") == 1
    return ev.select(
        F.col(key),
        *[F.col(v) for v in values],
        F.col("_at").alias("valid_from_dttm"),
        F.when(F.col("_e_kind").isNull(), open_end())
        .when(deleted, F.col("_e_own"))
        .otherwise(minus_one_second(F.col("_e_own")))
        .alias("valid_to_dttm"),
        F.coalesce(deleted, F.lit(False)).alias("deleted_flg"),
        F.when(deleted, F.col("_e_own")).alias("deleted_dttm"),
        F.lit(src_name).alias("src_name"),
        F.col(hash_col).alias("hash"),
        *([F.col("_idx").alias("opened_by"), F.col("_e_idx").alias("closed_by")] if with_loads else []),
    )


def merge_snapshot(
    history: DataFrame,
    snapshot: DataFrame,
    key: str,
    values: list[str],
    load_ts: dt.datetime,
    src_name: str = "src_db",
    ts: str = "snapshot_dttm",
    last_load: dt.datetime | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Load one full snapshot into a history; returns (history, counters).

    ``load_ts`` is the snapshot's load time (its latest row time).  ``last_load`` is that of
    the latest snapshot loaded before, from the record of loads: a snapshot that is not newer
    is ignored, so replaying any earlier one changes nothing.  Of a key listed more than once
    the latest row counts.  Rows open versions at their own snapshot time (the epoch for
    never-seen keys); open keys absent from the snapshot are closed and flagged deleted at
    ``load_ts``, so an empty snapshot deletes every open key.
    """
    if last_load is not None and load_ts <= last_load:
        none = history.sparkSession.range(1).select(*[F.lit(0).cast("long").alias(c) for c in COUNTERS])
        return history, none
    load = ts_lit(load_ts)
    seen = history.select(key).distinct().withColumn("_seen", F.lit(True))
    latest = F.max(F.struct(ts, "hash", *values)).alias("_r")
    snap = snapshot.groupBy(key).agg(latest).select(key, "_r.*")
    is_open = (~F.col("deleted_flg")) & (F.col("valid_to_dttm") == open_end())
    open_v = history.filter(is_open)
    closed_v = history.filter(~is_open)
    o = open_v.alias("o")
    s = snap.alias("s")
    j = o.join(s, o[key] == s[key], "full_outer")
    both = F.col(f"o.{key}").isNotNull() & F.col(f"s.{key}").isNotNull()
    only_open = F.col(f"o.{key}").isNotNull() & F.col(f"s.{key}").isNull()
    changed = both & (F.col("o.hash") != F.col("s.hash"))

    kept = j.filter(both & ~changed).select("o.*")
    # Close changed versions one second before the new one opens.
    closed_now = (
        j.filter(changed)
        .select(F.col("o.*"), F.col(f"s.{ts}").alias("_new_from"))
        .withColumn("valid_to_dttm", minus_one_second(F.col("_new_from")))
        .drop("_new_from")
    )
    deleted_now = j.filter(only_open).select("o.*").withColumns(
        {"valid_to_dttm": load, "deleted_flg": F.lit(True), "deleted_dttm": load}
    )
    new_rows = (
        j.filter(F.col(f"s.{key}").isNotNull() & (F.col(f"o.{key}").isNull() | changed))
        .select("s.*")
        .join(seen, key, "left")
        .select(
            F.col(key),
            *[F.col(v) for v in values],
            F.when(F.col("_seen").isNull(), epoch_start()).otherwise(F.col(ts)).alias("valid_from_dttm"),
            open_end().alias("valid_to_dttm"),
            F.lit(False).alias("deleted_flg"),
            F.lit(None).cast("timestamp").alias("deleted_dttm"),
            F.lit(src_name).alias("src_name"),
            F.col("hash"),
        )
    )
    cols = history.columns
    new_history = (
        closed_v.select(*cols)
        .unionByName(kept.select(*cols))
        .unionByName(closed_now.select(*cols))
        .unionByName(deleted_now.select(*cols))
        .unionByName(new_rows.select(*cols))
    )
    counters = (
        new_rows.agg(F.count(F.lit(1)).alias("increment"))
        .crossJoin((closed_now.unionByName(deleted_now)).agg(F.count(F.lit(1)).alias("closed_added")))
        .select("increment", "closed_added", F.col("closed_added").alias("open_removed"), F.col("increment").alias("increment_added"))
    )
    return new_history, counters


def open_versions(history: DataFrame) -> Column:
    return (~F.col("deleted_flg")) & (F.col("valid_to_dttm") == open_end())
