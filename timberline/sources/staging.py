"""Staging of change logs and dictionary snapshots.

A change-log row is valid when its event time is set and its operation type is
exactly 'I', 'U' or 'D'.  Invalid rows are not dropped silently: they go to a
quarantine table with the reason.  Valid rows get a fingerprint of their source
columns and a lineage stamp (source name and load time).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from timberline.functions.fingerprint import row_hash
from timberline.functions.timecols import ts_lit

VALID_OPS = ("I", "U", "D")
DEFAULT_LOAD_TS = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)

# Attribute column tracked by each change log.
LOG_ATTRIBUTE = {"order_status_cdc": "status_id", "order_assign_cdc": "employee_id"}


def hashed_columns(attribute: str, key: str = "order_id", ts: str = "update_dttm") -> list[str]:
    """Columns that a log row's fingerprint covers, with the names that staged rows have."""
    return [key, attribute, "create_dttm", "operation_type", ts]


def invalid_reason(ts: str = "updated_dttm", op: str = "operation_type") -> Column:
    """Why a log row cannot be staged, or NULL when it is valid."""
    return (
        F.when(F.col(ts).isNull(), F.lit(f"{ts} is NULL"))
        .when(F.col(op).isNull(), F.lit(f"{op} is NULL"))
        .when(~F.col(op).isin(*VALID_OPS), F.concat(F.lit(f"{op} not I/U/D: '"), F.col(op), F.lit("'")))
    )


def is_valid(ts: str = "updated_dttm", op: str = "operation_type") -> Column:
    return F.col(ts).isNotNull() & F.col(op).isin(*VALID_OPS)


def split_log(log: DataFrame, ts: str = "updated_dttm", op: str = "operation_type") -> tuple[DataFrame, DataFrame]:
    """(valid rows, quarantined rows with a ``reason`` column)."""
    valid = log.filter(is_valid(ts, op))
    quarantine = log.withColumn("reason", invalid_reason(ts, op)).filter(F.col("reason").isNotNull())
    return valid, quarantine


def stage_log(
    valid: DataFrame,
    attribute: str,
    src_name: str = "src_db",
    load_ts: Column | dt.datetime = DEFAULT_LOAD_TS,
    key: str = "order_id",
) -> DataFrame:
    """Stage valid log rows: source columns, ``update_dttm``, fingerprint and lineage.

    ``load_ts`` is a literal load time, or a column giving each row's own load time
    (for example the export time of the batch that carried it).
    """
    hashed = hashed_columns(attribute, key, "updated_dttm")
    load_col = load_ts if isinstance(load_ts, Column) else ts_lit(load_ts)
    return valid.select(
        F.col(key),
        F.col(attribute),
        F.col("create_dttm"),
        F.col("operation_type"),
        F.col("updated_dttm").alias("update_dttm"),
        row_hash(valid, hashed).alias("hash"),
        F.lit(src_name).alias("src_name"),
        load_col.alias("load_dttm"),
    )


# Tracked (fingerprinted) columns of each dictionary; other columns ride along untracked.
DICT_TRACKED = {
    "status_dict_snap": ["status_id", "status_name"],
    "employee_snap": ["employee_id", "employee_name", "sex_flg"],
    "order_extract": ["order_id", "status_id", "create_dttm"],
}
DICT_KEY = {"status_dict_snap": "status_id", "employee_snap": "employee_id", "order_extract": "order_id"}


def stage_snapshot(snapshot: DataFrame, table: str, src_name: str = "src_db", load_col: str = "snapshot_dttm") -> DataFrame:
    """Stage one dictionary snapshot: all its columns plus tracked-column hash and lineage."""
    return snapshot.withColumns({
        "hash": row_hash(snapshot, DICT_TRACKED[table]),
        "src_name": F.lit(src_name),
        "load_dttm": F.col(load_col),
    })
