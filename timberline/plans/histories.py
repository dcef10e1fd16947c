"""Staging, history merges and point-in-time slices of the order warehouse.

Each public job takes ``(spark, data_dir)`` and returns a DataFrame.  Jobs that
stage or merge also write their tables (stage, quarantine, history versions and
load counters) under the session's warehouse folder and return the table read
back from what they wrote.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from timberline.functions.timecols import ts_lit
from timberline.operators import scd2
from timberline.operators.load_counters import counters_from_log, counters_from_snapshots
from timberline.operators.ordered import frequent_keys, tasks_for
from timberline.operators.temporal import as_of
from timberline.session import CODEC, ensure_utc, run_folder
from timberline.sources import staging, versioned
from timberline.sources.tables import LOG_TABLES, read_table

AS_OF = dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)
LOAD_TS = staging.DEFAULT_LOAD_TS

HISTORY_COLUMNS = {
    "order_status_cdc": ["order_id", "status_id", "valid_from_dttm", "valid_to_dttm", "deleted_flg", "deleted_dttm", "src_name", "hash"],
    "order_assign_cdc": ["order_id", "employee_id", "valid_from_dttm", "valid_to_dttm", "deleted_flg", "deleted_dttm", "src_name", "hash"],
}


def write_counted(df: DataFrame, path: str, mode: str = "overwrite") -> int:
    """Write ``df`` and return the number of rows written, counted during the write."""
    obs = Observation()
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode(mode).option("compression", CODEC).parquet(path)
    return int(obs.get["rows"])


def report(spark: SparkSession, folder: str, step: str, counts: dict[str, int]) -> None:
    """Append one row of named counts for a step to the run's load report."""
    row = {"step": step, **{k: int(v) for k, v in counts.items()}}
    spark.createDataFrame([row]).write.mode("append").json(f"{folder}/load_report")


# ---------------------------------------------------------------- builders


def staged_log(
    spark: SparkSession,
    data_dir: str,
    table: str,
    src_name: str = "src_db",
    load_ts: dt.datetime | None = LOAD_TS,
) -> tuple[DataFrame, DataFrame]:
    """(staged valid rows, quarantined rows) of a change log.

    ``load_ts=None`` stamps each row with its own export time, the load that
    carried it; merges use that so a delete records when it arrived.
    """
    ensure_utc(spark)
    log = read_table(spark, data_dir, table)
    valid, quarantine = staging.split_log(log)
    load = F.col("exported_dttm") if load_ts is None else load_ts
    return staging.stage_log(valid, staging.LOG_ATTRIBUTE[table], src_name, load), quarantine


def frequent_orders(spark: SparkSession, data_dir: str, table: str = "order_status_cdc") -> list:
    """Orders with so many rows in a change log that several tasks share each (see ``operators.ordered``)."""
    return frequent_keys(read_table(spark, data_dir, table), "order_id")


def order_tasks(spark: SparkSession, data_dir: str) -> int:
    """How many tasks build an order history.  Both have the same number, so that they are joined by order as they are."""
    return tasks_for(sum(read_table(spark, data_dir, table).count() for table in LOG_TABLES), spark)


def log_history(
    spark: SparkSession, data_dir: str, table: str, src_name: str = "src_db", frequent: list | None = None
) -> DataFrame:
    """The history a change log gives after all its loads, computed in one pass."""
    staged, _ = staged_log(spark, data_dir, table, src_name, load_ts=None)
    attr = staging.LOG_ATTRIBUTE[table]
    frequent = frequent_orders(spark, data_dir, table) if frequent is None else frequent
    return history_of_log(staged, attr, frequent, order_tasks(spark, data_dir)).select(*HISTORY_COLUMNS[table])


def history_of_log(staged: DataFrame, attr: str, frequent: list | None = None, partitions: int | None = None) -> DataFrame:
    """``versions_from_log`` for a staged order log, whose fingerprints are worked out after the shuffle."""
    return scd2.versions_from_log(
        scd2.without_hash(staged), "order_id", [attr], partitions, staging.hashed_columns(attr), frequent
    )


def write_merged(history: DataFrame, staged: DataFrame, table: str, folder: str, hashed: list[str] | None = None) -> tuple[str, dict[str, int]]:
    """Write a history merged with staged rows of its log as the next version; returns its path and the load's counters.

    The counters, and ``rows_total``, are counted during the write.
    """
    obs = Observation()
    merged = scd2.merged_log(history, staged, "order_id", [staging.LOG_ATTRIBUTE[table]], hashed)
    merged = merged.observe(obs, *scd2.merge_counts(), F.count(F.lit(1)).alias("rows_total"))
    return versioned.write_version(merged.select(*HISTORY_COLUMNS[table]), folder), obs.get


def status_history(spark: SparkSession, data_dir: str, frequent: list | None = None) -> DataFrame:
    return log_history(spark, data_dir, "order_status_cdc", frequent=frequent)


def log_versions_at(spark: SparkSession, data_dir: str, table: str, at: dt.datetime) -> DataFrame:
    """The versions of ``log_history`` valid at ``at``, read from the log by one aggregate."""
    staged, _ = staged_log(spark, data_dir, table, load_ts=None)
    return scd2.log_version_at(staged, "order_id", [staging.LOG_ATTRIBUTE[table]], at).select(*HISTORY_COLUMNS[table])


def assign_history(spark: SparkSession, data_dir: str, frequent: list | None = None) -> DataFrame:
    return log_history(spark, data_dir, "order_assign_cdc", frequent=frequent)


#: Rows of one weekly snapshot of the status dictionary follow one another within a minute.
STATUS_DICT_GAP = 60


def dictionary_snapshots(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    ensure_utc(spark)
    return staging.stage_snapshot(read_table(spark, data_dir, table), table)


def status_dict_history(spark: SparkSession, data_dir: str) -> DataFrame:
    snaps = dictionary_snapshots(spark, data_dir, "status_dict_snap")
    hist = scd2.history_from_snapshots(snaps, "status_id", ["status_name", "next_status_list"], gap_seconds=STATUS_DICT_GAP)
    return hist.select(
        "status_id", "status_name", "next_status_list", "valid_from_dttm", "valid_to_dttm",
        "deleted_flg", "deleted_dttm", "src_name", "hash",
    )


def employee_history(spark: SparkSession, data_dir: str) -> DataFrame:
    snaps = dictionary_snapshots(spark, data_dir, "employee_snap")
    hist = scd2.history_from_snapshots(snaps, "employee_id", ["employee_name", "sex_flg", "age_num"])
    return hist.select(
        "employee_id", "employee_name", "sex_flg", "age_num", "valid_from_dttm", "valid_to_dttm",
        "deleted_flg", "deleted_dttm", "src_name", "hash",
    )


def extract_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """History of the source order table from its full extracts, with delete-by-absence."""
    ensure_utc(spark)
    ex = read_table(spark, data_dir, "order_extract")
    snaps = staging.stage_snapshot(ex, "order_extract", load_col="extract_dttm")
    hist = scd2.history_from_snapshots(snaps, "order_id", ["status_id", "create_dttm"], ts="extract_dttm")
    return hist.select(
        "order_id", "status_id", "create_dttm", "valid_from_dttm", "valid_to_dttm",
        "deleted_flg", "deleted_dttm", "src_name", "hash",
    )


def merge_extract_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type-2 history of the source order table built from its consecutive full extracts."""
    hist = extract_history(spark, data_dir)
    folder = run_folder(spark, "history_order_extract")
    path = versioned.write_version(hist, f"{folder}/history")
    return spark.read.schema(hist.schema).parquet(path)


def latest_snapshot(df: DataFrame, ts: str = "snapshot_dttm", gap_seconds: int = 0, until: dt.datetime | None = None) -> DataFrame:
    """Rows of the latest snapshot, or of the latest that was complete by ``until``."""
    idx = scd2.snapshot_index(df, ts, gap_seconds)
    idx = idx if until is None else idx.filter(F.col("_load") <= ts_lit(until))
    last = F.broadcast(idx.agg(F.max("_idx").alias("_idx")))
    return scd2.numbered_snapshots(df, ts, gap_seconds).join(last, "_idx", "left_semi").select(*df.columns)


# ---------------------------------------------------------------- jobs


def _stage_job(spark: SparkSession, data_dir: str, table: str, src_name: str, load_ts: dt.datetime) -> DataFrame:
    staged, quarantine = staged_log(spark, data_dir, table, src_name, load_ts)
    folder = run_folder(spark, f"stage_{table}")
    n_stage = write_counted(staged, f"{folder}/stage")
    n_bad = write_counted(quarantine, f"{folder}/quarantine")
    report(spark, folder, f"stage {table}", {"rows_staged": n_stage, "rows_quarantined": n_bad})
    return spark.read.schema(staged.schema).parquet(f"{folder}/stage")


def stage_status_log(spark: SparkSession, data_dir: str, src_name: str = "src_db", load_ts: dt.datetime = LOAD_TS) -> DataFrame:
    """Stage the status log: valid rows with fingerprint and lineage; bad rows quarantined."""
    return _stage_job(spark, data_dir, "order_status_cdc", src_name, load_ts)


def stage_assign_log(spark: SparkSession, data_dir: str, src_name: str = "src_db", load_ts: dt.datetime = LOAD_TS) -> DataFrame:
    """Stage the assignment log: valid rows with fingerprint and lineage; bad rows quarantined."""
    return _stage_job(spark, data_dir, "order_assign_cdc", src_name, load_ts)


def _merge_log_job(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    staged, quarantine = staged_log(spark, data_dir, table, load_ts=None)
    attr = staging.LOG_ATTRIBUTE[table]
    folder = run_folder(spark, f"history_{table}")
    staged_path = f"{folder}/stage"
    write_counted(staged, staged_path)
    write_counted(quarantine, f"{folder}/quarantine")
    staged = spark.read.schema(staged.schema).parquet(staged_path)
    schema = scd2.cdc_history_schema(staged.schema["order_id"].dataType, [(attr, staged.schema[attr].dataType)])
    history_dir = f"{folder}/history"
    current = versioned.read_latest(spark, history_dir, schema)
    path, counts = write_merged(current, staged, table, history_dir, staging.hashed_columns(attr))
    counters = [(*[counts[c] for c in scd2.COUNTERS], path)]
    columns = ", ".join(f"{c} long" for c in scd2.COUNTERS) + ", version string"
    spark.createDataFrame(counters, columns).write.mode("append").parquet(f"{folder}/merge_counters")
    return spark.read.schema(schema).parquet(path)


def merge_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status history after loading the whole status log (written as a new history version)."""
    return _merge_log_job(spark, data_dir, "order_status_cdc")


def merge_assign_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assignment history after loading the whole assignment log."""
    return _merge_log_job(spark, data_dir, "order_assign_cdc")


def _merge_dict_job(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    hist = status_dict_history(spark, data_dir) if table == "status_dict_snap" else employee_history(spark, data_dir)
    folder = run_folder(spark, f"history_{table}")
    path = versioned.write_version(hist, f"{folder}/history")
    return spark.read.schema(hist.schema).parquet(path)


def merge_status_dict_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status dictionary history from all weekly snapshots, with delete-by-absence."""
    return _merge_dict_job(spark, data_dir, "status_dict_snap")


def merge_employee_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employee dictionary history from all weekly snapshots, with delete-by-absence."""
    return _merge_dict_job(spark, data_dir, "employee_snap")


def history_load_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge counters of every load of all four histories: a log's loads are its export days, a dictionary's its snapshots."""
    parts = []
    for name, table in (("status_history", "order_status_cdc"), ("assign_history", "order_assign_cdc")):
        staged, _ = staged_log(spark, data_dir, table, load_ts=None)
        parts.append((name, counters_from_log(staged, "order_id")))
    for name, table, key, values, gap in (
        ("status_dict_history", "status_dict_snap", "status_id", ["status_name"], STATUS_DICT_GAP),
        ("employee_history", "employee_snap", "employee_id", ["employee_name"], 0),
    ):
        snaps = dictionary_snapshots(spark, data_dir, table)
        history = scd2.history_from_snapshots(snaps, key, values, gap_seconds=gap, with_loads=True)
        loads = scd2.snapshot_index(snaps, gap_seconds=gap).select(F.col("_idx").alias("load")).distinct()
        parts.append((name, counters_from_snapshots(history, loads)))
    counts = reduce(DataFrame.unionByName, [c.select(F.lit(n).alias("history_name"), "*") for n, c in parts])
    return counts.select(
        "history_name", "load_no", F.col("added").alias("rows_inc_exp"), F.col("changed").alias("rows_change_add"),
        F.col("changed").alias("rows_change_del"), F.col("added").alias("rows_inc_add"),
    )


def stage_dict_snapshots(spark: SparkSession, data_dir: str, snapshot: dt.datetime | None = None) -> DataFrame:
    """Stage one snapshot of each dictionary (the latest by default) with tracked-column hashes."""
    parts = []
    folder = run_folder(spark, "stage_dicts")
    for table, dict_name, key, name in (
        ("status_dict_snap", "status", "status_id", "status_name"),
        ("employee_snap", "employee", "employee_id", "employee_name"),
    ):
        snaps = dictionary_snapshots(spark, data_dir, table)
        snap = latest_snapshot(snaps, gap_seconds=STATUS_DICT_GAP if dict_name == "status" else 0, until=snapshot)
        # The stage keeps untracked columns (allowed successors, age) as they came.
        write_counted(snap, f"{folder}/{dict_name}")
        snap = snap.sparkSession.read.schema(snap.schema).parquet(f"{folder}/{dict_name}")
        parts.append(snap.select(
            F.lit(dict_name).alias("dict"),
            F.col(key).cast("long").alias("entity_id"),
            F.col(name).alias("name"),
            "hash", "src_name", "load_dttm",
        ))
    return parts[0].unionByName(parts[1])


def order_status_as_of(spark: SparkSession, data_dir: str, at: dt.datetime = AS_OF) -> DataFrame:
    """Each order's status version valid at ``at`` (tombstones included)."""
    return log_versions_at(spark, data_dir, "order_status_cdc", at).select(
        "order_id", "status_id", "valid_from_dttm", "valid_to_dttm", "deleted_flg"
    )


def order_assignment_as_of(spark: SparkSession, data_dir: str, at: dt.datetime = AS_OF) -> DataFrame:
    """Each order's assignment version valid at ``at`` (tombstones included)."""
    return log_versions_at(spark, data_dir, "order_assign_cdc", at).select(
        "order_id", "employee_id", "valid_from_dttm", "valid_to_dttm", "deleted_flg"
    )


def employee_as_of(spark: SparkSession, data_dir: str, at: dt.datetime = AS_OF) -> DataFrame:
    """What the employee dictionary said about each employee at ``at``."""
    return as_of(employee_history(spark, data_dir), at).select(
        "employee_id", "employee_name", "sex_flg", "age_num", "deleted_flg"
    )


# ---------------------------------------------------------------- reference SQL (DuckDB)
# Independent set-based statements of what the jobs above return, over views named
# like the input tables.  Tests compare each job with its statement.

_LOG_HASH = """sha256(concat_ws(chr(31),
        coalesce(cast(order_id AS VARCHAR), '^*$^&'),
        coalesce(cast({attr} AS VARCHAR), '^*$^&'),
        coalesce(strftime(create_dttm AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S'), '^*$^&'),
        coalesce(operation_type, '^*$^&'),
        coalesce(strftime(updated_dttm AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S'), '^*$^&')))"""

_LOG_HISTORY_CTE = """{name}_rows AS (
    SELECT *, {hash} AS hash FROM {log}
    WHERE updated_dttm IS NOT NULL AND operation_type IN ('I', 'U', 'D')
), {name}_distinct AS (
    SELECT order_id, hash, any_value({attr}) AS {attr}, any_value(operation_type) AS op,
           any_value(updated_dttm) AS ts, min(exported_dttm) AS first_load
    FROM {name}_rows GROUP BY order_id, hash
), {name} AS (
    SELECT order_id, {attr}, ts AS valid_from_dttm,
           coalesce(lead(ts) OVER (PARTITION BY order_id ORDER BY ts, hash) - INTERVAL 1 SECOND,
                    TIMESTAMPTZ '2999-12-31 11:00:00+00') AS valid_to_dttm,
           op = 'D' AS deleted_flg,
           CASE WHEN op = 'D' THEN first_load END AS deleted_dttm,
           'src_db' AS src_name, hash
    FROM {name}_distinct
)"""

STATUS_HISTORY_CTE = _LOG_HISTORY_CTE.format(
    name="status_history", log="order_status_cdc", attr="status_id", hash=_LOG_HASH.format(attr="status_id")
)
ASSIGN_HISTORY_CTE = _LOG_HISTORY_CTE.format(
    name="assign_history", log="order_assign_cdc", attr="employee_id", hash=_LOG_HASH.format(attr="employee_id")
)

MERGE_STATUS_HISTORY_SQL = f"WITH {STATUS_HISTORY_CTE}\nSELECT * FROM status_history"
MERGE_ASSIGN_HISTORY_SQL = f"WITH {ASSIGN_HISTORY_CTE}\nSELECT * FROM assign_history"

_STAGE_LOG_SQL = """SELECT order_id, {attr}, create_dttm, operation_type, updated_dttm AS update_dttm,
       {hash} AS hash, 'src_db' AS src_name, TIMESTAMPTZ '2024-07-01 00:00:00+00' AS load_dttm
FROM {log} WHERE updated_dttm IS NOT NULL AND operation_type IN ('I', 'U', 'D')"""
STAGE_STATUS_LOG_SQL = _STAGE_LOG_SQL.format(log="order_status_cdc", attr="status_id", hash=_LOG_HASH.format(attr="status_id"))
STAGE_ASSIGN_LOG_SQL = _STAGE_LOG_SQL.format(log="order_assign_cdc", attr="employee_id", hash=_LOG_HASH.format(attr="employee_id"))

ORDER_STATUS_AS_OF_SQL = f"""WITH {STATUS_HISTORY_CTE}
SELECT order_id, status_id, valid_from_dttm, valid_to_dttm, deleted_flg FROM status_history
WHERE valid_from_dttm <= TIMESTAMPTZ '2024-05-01 00:00:00+00' AND TIMESTAMPTZ '2024-05-01 00:00:00+00' <= valid_to_dttm"""

ORDER_ASSIGNMENT_AS_OF_SQL = f"""WITH {ASSIGN_HISTORY_CTE}
SELECT order_id, employee_id, valid_from_dttm, valid_to_dttm, deleted_flg FROM assign_history
WHERE valid_from_dttm <= TIMESTAMPTZ '2024-05-01 00:00:00+00' AND TIMESTAMPTZ '2024-05-01 00:00:00+00' <= valid_to_dttm"""

# Snapshot histories.  A row more than {gap} seconds after the one before starts a new snapshot,
# whose load time is its latest row time.  A key's run of consecutive snapshots with an
# unchanged hash is one version; a gap closes the version as deleted at the load time of
# the first snapshot that misses the key.
_SNAPSHOT_HISTORY_CTE = """{name}_times AS (
    SELECT t, sum(CAST(coalesce(t - before > INTERVAL {gap} SECOND, true) AS INTEGER)) OVER (ORDER BY t) AS idx
    FROM (SELECT t, lag(t) OVER (ORDER BY t) AS before FROM (SELECT DISTINCT snapshot_dttm AS t FROM {table}))
), {name}_snaps AS (
    SELECT idx, max(t) AS load_ts FROM {name}_times GROUP BY idx
), {name}_rows AS (
    SELECT t.*, s.idx, {hash} AS hash
    FROM {table} t JOIN {name}_times s ON t.snapshot_dttm = s.t
    QUALIFY row_number() OVER (PARTITION BY {key}, s.idx ORDER BY t.snapshot_dttm DESC) = 1
), {name}_marked AS (
    SELECT *, lag(idx) OVER w AS prev_idx, lag(hash) OVER w AS prev_hash, lead(idx) OVER w AS next_idx
    FROM {name}_rows WINDOW w AS (PARTITION BY {key} ORDER BY idx)
), {name}_events AS (
    SELECT {key}, idx, 0 AS kind,
           CASE WHEN prev_idx IS NULL THEN TIMESTAMPTZ '1970-01-01 00:00:00+00' ELSE snapshot_dttm END AS at_ts,
           snapshot_dttm AS own_ts, hash, {values}
    FROM {name}_marked
    WHERE prev_idx IS NULL OR prev_idx <> idx - 1 OR prev_hash <> hash
    UNION ALL
    SELECT m.{key}, m.idx + 1, 1, s.load_ts, s.load_ts, NULL, {null_values}
    FROM {name}_marked m JOIN {name}_snaps s ON s.idx = m.idx + 1
    WHERE m.next_idx IS NULL OR m.next_idx <> m.idx + 1
), {name}_linked AS (
    SELECT *, lead(kind) OVER w AS next_kind, lead(own_ts) OVER w AS next_own
    FROM {name}_events WINDOW w AS (PARTITION BY {key} ORDER BY idx, kind)
), {name} AS (
    SELECT {key}, {values}, at_ts AS valid_from_dttm,
           CASE WHEN next_kind IS NULL THEN TIMESTAMPTZ '2999-12-31 11:00:00+00'
                WHEN next_kind = 1 THEN next_own
                ELSE next_own - INTERVAL 1 SECOND END AS valid_to_dttm,
           coalesce(next_kind = 1, false) AS deleted_flg,
           CASE WHEN next_kind = 1 THEN next_own END AS deleted_dttm,
           'src_db' AS src_name, hash
    FROM {name}_linked WHERE kind = 0
)"""

STATUS_DICT_HISTORY_CTE = _SNAPSHOT_HISTORY_CTE.format(
    name="status_dict_history", table="status_dict_snap", key="status_id", gap=60,
    values="status_name, next_status_list",
    null_values="CAST(NULL AS VARCHAR), CAST(NULL AS INTEGER[])",
    hash="sha256(concat_ws(chr(31), coalesce(cast(t.status_id AS VARCHAR), '^*$^&'), coalesce(t.status_name, '^*$^&')))",
)
EMPLOYEE_HISTORY_CTE = _SNAPSHOT_HISTORY_CTE.format(
    name="employee_history", table="employee_snap", key="employee_id", gap=0,
    values="employee_name, sex_flg, age_num",
    null_values="CAST(NULL AS VARCHAR), CAST(NULL AS BOOLEAN), CAST(NULL AS INTEGER)",
    hash="sha256(concat_ws(chr(31), coalesce(cast(t.employee_id AS VARCHAR), '^*$^&'), "
         "coalesce(t.employee_name, '^*$^&'), coalesce(cast(t.sex_flg AS VARCHAR), '^*$^&')))",
)

MERGE_STATUS_DICT_HISTORY_SQL = f"WITH {STATUS_DICT_HISTORY_CTE}\nSELECT * FROM status_dict_history"
MERGE_EMPLOYEE_HISTORY_SQL = f"WITH {EMPLOYEE_HISTORY_CTE}\nSELECT * FROM employee_history"

EMPLOYEE_AS_OF_SQL = f"""WITH {EMPLOYEE_HISTORY_CTE}
SELECT employee_id, employee_name, sex_flg, age_num, deleted_flg FROM employee_history
WHERE valid_from_dttm <= TIMESTAMPTZ '2024-05-01 00:00:00+00' AND TIMESTAMPTZ '2024-05-01 00:00:00+00' <= valid_to_dttm"""

STAGE_DICT_SNAPSHOTS_SQL = """WITH s AS (
    SELECT * FROM status_dict_snap
    WHERE date_trunc('hour', snapshot_dttm) = (SELECT max(date_trunc('hour', snapshot_dttm)) FROM status_dict_snap)
), e AS (
    SELECT * FROM employee_snap
    WHERE date_trunc('hour', snapshot_dttm) = (SELECT max(date_trunc('hour', snapshot_dttm)) FROM employee_snap)
)
SELECT 'status' AS dict, CAST(status_id AS BIGINT) AS entity_id, status_name AS name,
       sha256(concat_ws(chr(31), coalesce(cast(status_id AS VARCHAR), '^*$^&'), coalesce(status_name, '^*$^&'))) AS hash,
       'src_db' AS src_name, snapshot_dttm AS load_dttm
FROM s
UNION ALL
SELECT 'employee', employee_id, employee_name,
       sha256(concat_ws(chr(31), coalesce(cast(employee_id AS VARCHAR), '^*$^&'), coalesce(employee_name, '^*$^&'),
                        coalesce(cast(sex_flg AS VARCHAR), '^*$^&'))),
       'src_db', snapshot_dttm
FROM e"""

EXTRACT_HISTORY_CTE = _SNAPSHOT_HISTORY_CTE.format(
    name="extract_history",
    table="(SELECT order_id, status_id, create_dttm, extract_dttm AS snapshot_dttm FROM order_extract)",
    key="order_id", gap=0, values="status_id, create_dttm",
    null_values="CAST(NULL AS INTEGER), CAST(NULL AS TIMESTAMPTZ)",
    hash="sha256(concat_ws(chr(31), coalesce(cast(t.order_id AS VARCHAR), '^*$^&'), "
         "coalesce(cast(t.status_id AS VARCHAR), '^*$^&'), "
         "coalesce(strftime(t.create_dttm AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S'), '^*$^&')))",
)
MERGE_EXTRACT_HISTORY_SQL = f"WITH {EXTRACT_HISTORY_CTE}\nSELECT * FROM extract_history"
