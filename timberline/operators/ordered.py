"""Ordered operations within a key that stay parallel when one key is huge.

``lead`` / ``lag`` / ``row_number`` over ``Window.partitionBy(key)`` send every row
of a key to one task; a key holding a third of a log would then be sorted by a
single core.  Here each key is first cut into buckets of a monotone function of
the sort order (a range of the sorted rows, or the day of the event time).  Neighbours are found
inside a bucket in parallel, and a small per-bucket summary (row count, first and
last row) carries them across bucket borders.  The summary has one row per
(key, bucket), so its own window is cheap even for the hottest key.

Only frequent keys need that.  ``frequent_keys`` finds them, and ``neighbours`` leaves all
other keys to one plain window, for which rows are shuffled once and nothing is stored.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from timberline.session import materialize

_B = "_bucket"
RANGE = "_range"
#: A key is frequent if it has more than one in SHARE rows and more rows than one task sorts with ease.
SHARE = 1000
ONE_TASK = 50_000
#: Rows of all keys that one task puts in order.  Shuffled rows pack far closer than sorted ones, so bytes are no guide.
TASK_ROWS = 250_000


def _null_safe_on(left: DataFrame, right: DataFrame, cols: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in cols])


def frequent_keys(df: DataFrame, key: str) -> list:
    """The values of ``key`` with so many rows that they are better shared by several tasks; fewer than SHARE."""
    likely = df.stat.freqItems([key], 1 / SHARE).first()[0]
    if not likely:
        return []
    counts = df.where(among(key, likely)).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    return [r[0] for r in counts.where(F.col("_n") > ONE_TASK).collect()]


def tasks_for(rows: int, spark: SparkSession) -> int:
    """How many tasks put ``rows`` rows in order without spilling, or as many as run at once if that gives each enough to do."""
    return max(math.ceil(rows / TASK_ROWS), min(spark.sparkContext.defaultParallelism, math.ceil(rows / 20_000)), 1)


def among(key: str, values: list) -> Column:
    """Whether ``key`` is one of ``values``, never NULL; a NULL key equals None."""
    return F.coalesce(F.col(key).isin([v for v in values if v is not None]), F.lit(None in values))


def neighbours(
    df: DataFrame, key: str, order: list[str], carry: list[str], frequent: list, partitions: int | None = None, **columns: str | None
) -> DataFrame:
    """``with_neighbours`` with one window for each key, but stored ranges for the ``frequent`` ones."""
    if not frequent:
        return with_neighbours(df, [key], order, carry, **columns)
    few = with_neighbours(df.where(~among(key, frequent)), [key], order, carry, **columns)
    ranges = range_buckets(df.where(among(key, frequent)), [key], order, partitions)
    many = with_neighbours(ranges, [key], order, carry, bucket=F.col(RANGE), null_safe_keys=True, **columns)
    return few.unionByName(many.drop(RANGE))


def with_neighbours(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    carry: list[str],
    bucket: Column | None = None,
    next_prefix: str | None = "next_",
    prev_prefix: str | None = None,
    position: str | None = None,
    has_next: str | None = None,
    null_safe_keys: bool = False,
) -> DataFrame:
    """Add the next (and/or previous) row's ``carry`` columns within each key.

    Rows are ordered by ``order`` (ascending, NULLs first).  ``bucket`` must be
    non-decreasing in that order.  ``bucket=None`` is for keys with a bounded
    number of rows (for example one row per snapshot): it uses one plain window
    per key.  Adds ``{next_prefix}{c}`` / ``{prev_prefix}{c}`` (NULL at the ends),
    an optional 1-based ``position`` and an optional boolean ``has_next``.
    ``null_safe_keys`` matches NULL key values to each other in the bucketed path.
    """
    order_cols = [F.col(c).asc_nulls_first() for c in order]
    if bucket is None:
        w = Window.partitionBy(*keys).orderBy(*order_cols)
        out: dict[str, Column] = {}
        if next_prefix is not None:
            out.update({f"{next_prefix}{c}": F.lead(c).over(w) for c in carry})
        if has_next is not None:
            out[has_next] = F.lead(F.lit(1)).over(w).isNotNull()
        if prev_prefix is not None:
            out.update({f"{prev_prefix}{c}": F.lag(c).over(w) for c in carry})
        if position is not None:
            out[position] = F.row_number().over(w).cast("long")
        return df.withColumns(out)

    rows = df.withColumn(_B, bucket)
    part = keys + [_B]
    # The window, the summary and the join back all cluster on (key, bucket): one shuffle
    # of the rows; only the small summary moves again.
    w = Window.partitionBy(*part).orderBy(*order_cols)
    fields = order + [c for c in carry if c not in order]
    row_struct = F.struct(*[F.col(c) for c in fields])

    local: dict[str, Column] = {"_lrn": F.row_number().over(w)}
    if next_prefix is not None or has_next is not None:
        local["_lnext"] = F.lead(row_struct).over(w)
    if prev_prefix is not None:
        local["_lprev"] = F.lag(row_struct).over(w)
    rows = rows.withColumns(local)

    summary = rows.groupBy(*part).agg(
        F.count(F.lit(1)).alias("_n"),
        F.min(row_struct).alias("_head"),
        F.max(row_struct).alias("_tail"),
    )
    wb = Window.partitionBy(*keys).orderBy(F.col(_B).asc_nulls_first())
    summary = summary.select(
        *[F.col(c) for c in part],
        F.coalesce(F.sum("_n").over(wb.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"),
        F.lead("_head").over(wb).alias("_bnext"),
        F.lag("_tail").over(wb).alias("_bprev"),
    )
    if null_safe_keys:
        s = summary.alias("_s")
        r = rows.alias("_r")
        joined = r.join(s, _null_safe_on(r, s, part), "inner").select(
            "_r.*", *[F.col(f"_s.{c}") for c in ("_offset", "_bnext", "_bprev")]
        )
    else:
        joined = rows.join(summary, part, "inner")

    out = {}
    if next_prefix is not None or has_next is not None:
        nxt = F.coalesce(F.col("_lnext"), F.col("_bnext"))
        if next_prefix is not None:
            for c in carry:
                out[f"{next_prefix}{c}"] = nxt[c]
        if has_next is not None:
            out[has_next] = nxt.isNotNull()
    if prev_prefix is not None:
        prv = F.coalesce(F.col("_lprev"), F.col("_bprev"))
        for c in carry:
            out[f"{prev_prefix}{c}"] = prv[c]
    if position is not None:
        out[position] = (F.col("_offset") + F.col("_lrn")).cast("long")
    result = joined.withColumns(out)
    return result.drop(_B, "_lrn", "_lnext", "_lprev", "_offset", "_bnext", "_bprev")


def time_bucket(ts: str, seconds: int = 86400) -> Column:
    """Bucket of an event time: whole periods of ``seconds`` since the epoch (NULL first)."""
    return F.floor(F.unix_seconds(F.col(ts)) / F.lit(seconds))


def min_over_later(
    df: DataFrame,
    keys: list[str],
    order_col: str,
    value: str,
    out: str,
    bucket: Column,
) -> DataFrame:
    """Add ``out`` = min of ``value`` over rows of the same key with a strictly greater ``order_col``.

    ``order_col`` must be numeric (for example epoch microseconds) and ``bucket``
    non-decreasing in it.  Computed per (key, bucket) with a range frame, plus the
    minimum of all later buckets from a one-row-per-bucket summary, so a hot key
    is spread over its buckets instead of landing in one task.
    """
    rows = df.withColumn(_B, bucket)
    part = keys + [_B]
    w = (
        Window.partitionBy(*part)
        .orderBy(F.col(order_col).desc())
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    rows = rows.withColumn("_lmin", F.min(value).over(w))
    summary = rows.groupBy(*part).agg(F.min(value).alias("_bmin"))
    wb = Window.partitionBy(*keys).orderBy(F.col(_B).desc()).rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.select(*part, F.min("_bmin").over(wb).alias("_later"))
    joined = rows.join(summary, part, "inner")
    return joined.withColumn(out, F.least(F.col("_lmin"), F.col("_later"))).drop(_B, "_lmin", "_later")


def range_buckets(df: DataFrame, keys: list[str], order: list[str], partitions: int | None = None) -> DataFrame:
    """``df`` written once in ranges of (``keys``, ``order``), with the range's number as column ``RANGE``.

    Pass ``F.col(RANGE)`` to ``with_neighbours`` as its bucket.  Spark picks the borders
    from a sample of the rows, so ranges are even however many rows one key or one
    second has, and there are fewer pairs of key and range than keys and ranges together.
    The rows are stored because borders drawn again after a lost executor could differ.
    """
    by = [F.col(c).asc_nulls_first() for c in keys + order]
    ranged = df.repartitionByRange(*by) if partitions is None else df.repartitionByRange(partitions, *by)
    return materialize(ranged.withColumn(RANGE, F.spark_partition_id()), "ordered")
