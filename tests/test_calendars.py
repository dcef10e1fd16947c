"""Calendars, quotes and the half-open dimension against reference SQL and small cases."""

from __future__ import annotations

import datetime as dt

import pytest

from row_comparison import  spark_rows
from timberline.plans import dimensions as D


def test_repaired_chains_pass_the_check_and_stay_as_they_are(spark, odd_dir):
    keys, columns = ["pk_field_1", "pk_field_2"], ("effective_from_date", "effective_to_date", "counterparty_name")
    repaired = D.repair_counterparty_versions(spark, odd_dir)
    assert D.half_open_violations(repaired, keys, tie="counterparty_name").count() == 0
    assert spark_rows(D.rebuilt_chains(repaired, keys, *columns)) == spark_rows(repaired)


def test_which_version_counts(spark):
    # Made-up versions of one counterparty without a branch.
    def d(year, day=1):
        return dt.date(year, 1, day)

    rows = [(d(2000), d(2001), "short"), (d(2000), d(2005), "b"), (d(2000), d(2005), "a"), (d(2010), dt.date(2999, 12, 31), "open"), (d(2010), None, None),
            (None, d(2001), "x"), (d(2003), d(2003), "x"), (d(1899), d(2001), "x"), (dt.date(2999, 12, 31), None, "x")]
    dim = spark.createDataFrame([("k", None, *r) for r in rows], "k string, branch string, start date, end date, name string")
    dim = dim.withColumn("reason", D.unusable_reason("start", "end"))
    assert dim.where("reason IS NOT NULL").count() == 4
    found = D.rebuilt_chains(dim.where("reason IS NULL"), ["k", "branch"], "start", "end", "name").collect()
    assert sorted(tuple(r)[2:] for r in found) == [(dt.date(1900, 1, 1), d(2010), "a"), (d(2010), dt.date(2999, 12, 31), None)]
