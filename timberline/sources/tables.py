"""Declared schemas of the warehouse's raw inputs, and a reader that enforces them.

Every input is read with its schema stated up front: no inference, and a file
whose columns do not match fails at read time instead of deep inside a job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_ts = T.TimestampType()

SCHEMAS: dict[str, T.StructType] = {
    # Change log of order statuses: one row per logged insert, update or delete.
    "order_status_cdc": T.StructType([
        T.StructField("order_id", T.LongType()),
        T.StructField("status_id", T.IntegerType()),
        T.StructField("create_dttm", _ts),
        T.StructField("operation_type", T.StringType()),
        T.StructField("updated_dttm", _ts),
        T.StructField("exported_dttm", _ts),
    ]),
    # Change log of the employee responsible for each order.
    "order_assign_cdc": T.StructType([
        T.StructField("order_id", T.LongType()),
        T.StructField("employee_id", T.LongType()),
        T.StructField("create_dttm", _ts),
        T.StructField("operation_type", T.StringType()),
        T.StructField("updated_dttm", _ts),
        T.StructField("exported_dttm", _ts),
    ]),
    # Full snapshots of the employee dictionary.
    "employee_snap": T.StructType([
        T.StructField("employee_id", T.LongType()),
        T.StructField("employee_name", T.StringType()),
        T.StructField("sex_flg", T.BooleanType()),
        T.StructField("age_num", T.IntegerType()),
        T.StructField("snapshot_dttm", _ts),
    ]),
    # Full snapshots of the status dictionary with each status's allowed successors.
    "status_dict_snap": T.StructType([
        T.StructField("status_id", T.IntegerType()),
        T.StructField("status_name", T.StringType()),
        T.StructField("next_status_list", T.ArrayType(T.IntegerType())),
        T.StructField("snapshot_dttm", _ts),
    ]),
    # Full extracts of a source system's current order table.
    "order_extract": T.StructType([
        T.StructField("order_id", T.LongType()),
        T.StructField("status_id", T.IntegerType()),
        T.StructField("create_dttm", _ts),
        T.StructField("extract_dttm", _ts),
    ]),
    # Sparse quotes per code; quote_dttm is local wall-clock time.
    "rate_quotes": T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("code", T.StringType()),
        T.StructField("quote_dttm", T.TimestampNTZType()),
        T.StructField("value", T.DoubleType()),
    ]),
    # Bank accounts and their holders' taxpayer numbers.
    "accounts": T.StructType([
        T.StructField("account_id", T.LongType()),
        T.StructField("account_num", T.StringType()),
        T.StructField("bic", T.StringType()),
        T.StructField("is_corr", T.BooleanType()),
        T.StructField("cur_cd", T.StringType()),
        T.StructField("balance_account_cd", T.StringType()),
        T.StructField("inn", T.StringType()),
    ]),
    # A versioned dimension with half-open validity [from, to).
    "counterparty_versions": T.StructType([
        T.StructField("pk_field_1", T.StringType()),
        T.StructField("pk_field_2", T.StringType()),
        T.StructField("effective_from_date", T.DateType()),
        T.StructField("effective_to_date", T.DateType()),
        T.StructField("counterparty_name", T.StringType()),
    ]),
    # Raw lines of headerless CSV exports of a status change log.
    "status_export_lines": T.StructType([
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]),
}

LOG_TABLES = ("order_status_cdc", "order_assign_cdc")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_stream(spark: SparkSession, path: str, name: str, max_files: int | None = None) -> DataFrame:
    """Read a folder of Parquet files of one input as a stream, with its declared schema."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(path)
