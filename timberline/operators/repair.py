"""Repair of half-open version chains: one version for every day, without gaps or overlaps."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from timberline.functions.timecols import HALF_OPEN_HIGH, HALF_OPEN_LOW


def unusable_reason(start: str, end: str, low: dt.date = HALF_OPEN_LOW, high: dt.date = HALF_OPEN_HIGH) -> Column:
    """Why a version can't be placed in its chain, or NULL if it can.  An open end alone is no reason."""
    return (
        F.when(F.col(start).isNull(), f"{start} is NULL")
        .when(F.col(start) < F.lit(low), f"{start} is before {low}")
        .when(F.col(start) >= F.lit(high), f"{start} is not before {high}")
        .when(F.col(start) >= F.col(end), f"{start} is not before {end}")
    )


def rebuilt_chains(
    usable: DataFrame, keys: list[str], start: str, end: str, value: str, low: dt.date = HALF_OPEN_LOW, high: dt.date = HALF_OPEN_HIGH
) -> DataFrame:
    """Chains that cover every day from ``low`` to ``high`` once; NULL keys are keys.

    Of versions with one start the one that ends last counts (a NULL end is the last), then the
    smallest ``value``, NULL last.  Each version ends where the next one starts.  Rows are
    reduced to one for each key and start day first, so a chain has no more rows than days.
    """
    last_first = F.datediff(F.lit(high), F.coalesce(F.col(end), F.lit(high))) + F.col(end).isNotNull().cast("int")
    best = F.min(F.struct(last_first.alias("_end"), F.col(value).isNull().alias("_none"), value)).alias("_v")
    one = usable.groupBy(*keys, start).agg(best)
    chain = Window.partitionBy(*keys).orderBy(start)
    return one.select(
        *keys,
        F.when(F.lag(start).over(chain).isNull(), F.lit(low)).otherwise(F.col(start)).alias(start),
        F.lead(start, 1, high).over(chain).alias(end),
        F.col(f"_v.{value}").alias(value),
    )
