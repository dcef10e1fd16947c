"""The half-open versioned counterparty dimension: slices and coverage checks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timberline.operators.quality import half_open_violations
from timberline.operators.repair import rebuilt_chains, unusable_reason
from timberline.plans.histories import run_folder, write_counted
from timberline.sources.tables import read_table

DIMENSION_AS_OF = dt.date(2020, 1, 1)


def counterparty_as_of(spark: SparkSession, data_dir: str, at: dt.date = DIMENSION_AS_OF) -> DataFrame:
    """Versions valid on ``at`` under [from, to); a NULL bound never matches."""
    dim = read_table(spark, data_dir, "counterparty_versions")
    d = F.lit(at)
    return dim.filter((F.col("effective_from_date") <= d) & (d < F.col("effective_to_date")))


def half_open_continuity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose end is not the next start or whose start is not the previous end."""
    dim = read_table(spark, data_dir, "counterparty_versions")
    return half_open_violations(dim, ["pk_field_1", "pk_field_2"], tie="counterparty_name")


def repair_counterparty_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the dimension with every chain rebuilt, so that it passes the continuity check; unusable rows go to quarantine."""
    start, end = "effective_from_date", "effective_to_date"
    dim = read_table(spark, data_dir, "counterparty_versions").withColumn("reason", unusable_reason(start, end))
    folder = run_folder(spark, "repair_counterparties")
    write_counted(dim.where("reason IS NOT NULL"), f"{folder}/quarantine")
    repaired = rebuilt_chains(dim.where("reason IS NULL"), ["pk_field_1", "pk_field_2"], start, end, "counterparty_name")
    write_counted(repaired, f"{folder}/counterparty_versions")
    return spark.read.schema(repaired.schema).parquet(f"{folder}/counterparty_versions")


# ---------------------------------------------------------------- reference SQL (DuckDB)

COUNTERPARTY_AS_OF_SQL = """SELECT * FROM counterparty_versions
WHERE effective_from_date <= DATE '2020-01-01' AND DATE '2020-01-01' < effective_to_date"""

HALF_OPEN_CONTINUITY_SQL = """WITH placed AS (
    SELECT *, row_number() OVER (PARTITION BY pk_field_1, pk_field_2
        ORDER BY effective_from_date NULLS FIRST, effective_to_date NULLS FIRST, counterparty_name NULLS FIRST) AS place
    FROM counterparty_versions
), m AS (
    SELECT * EXCLUDE (place),
        lead(effective_from_date, 1, DATE '2999-12-31') OVER (PARTITION BY pk_field_1, pk_field_2
            ORDER BY place) AS next_eff_from,
        lag(effective_to_date, 1, DATE '1900-01-01') OVER (PARTITION BY pk_field_1, pk_field_2
            ORDER BY effective_to_date NULLS FIRST, effective_from_date NULLS FIRST, place) AS prev_eff_to
    FROM placed
)
SELECT * FROM m
WHERE NOT (effective_from_date = DATE '1900-01-01' AND effective_to_date = DATE '2999-12-31')
  AND (effective_to_date <> next_eff_from OR effective_from_date <> prev_eff_to)"""


REPAIR_COUNTERPARTY_VERSIONS_SQL = """WITH counted AS (
    SELECT * FROM counterparty_versions
    WHERE effective_from_date BETWEEN DATE '1900-01-01' AND DATE '2999-12-30'
      AND (effective_to_date IS NULL OR effective_from_date < effective_to_date)
    QUALIFY row_number() OVER (PARTITION BY pk_field_1, pk_field_2, effective_from_date
        ORDER BY effective_to_date DESC NULLS FIRST, counterparty_name NULLS LAST) = 1
)
SELECT pk_field_1, pk_field_2,
       CASE WHEN row_number() OVER w = 1 THEN DATE '1900-01-01' ELSE effective_from_date END AS effective_from_date,
       lead(effective_from_date, 1, DATE '2999-12-31') OVER w AS effective_to_date, counterparty_name
FROM counted WINDOW w AS (PARTITION BY pk_field_1, pk_field_2 ORDER BY effective_from_date)"""
