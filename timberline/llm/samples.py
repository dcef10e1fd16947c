"""Held-out folds and bounded training samples that depend on the rows alone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 30


def in_fold(key: Column, folds: int, fold: int) -> Column:
    """True if the CRC-32 of the key's text leaves remainder ``fold`` (a null key counts as empty text)."""
    return F.crc32(F.coalesce(key.cast("string"), F.lit(""))) % folds == fold


def bounded_sample(rows: DataFrame, key: str, most: int) -> DataFrame:
    """At most about ``most`` rows (a tenth more by chance), chosen by a hash of ``key``.

    The same rows are chosen whatever the partitioning, and no task sorts or
    gathers them.  A table with fewer rows is taken whole.
    """
    total = rows.count()
    if total <= most:
        return rows
    return rows.where(F.pmod(F.xxhash64(F.lit("sample"), F.col(key)), F.lit(BUCKETS)) < int(BUCKETS * most / total))
