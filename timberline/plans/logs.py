"""Change-log analytics: last changes, replay, arrival order, duplicates and status steps.

All jobs take ``(spark, data_dir)`` and return a DataFrame.  Every per-order
question is an aggregate (combined on each task before the shuffle) or goes
through the bucketed neighbour operators, so the order holding a large share of
the log does not serialise the job.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from timberline.functions.fingerprint import row_hash
from timberline.functions.timecols import open_end, seconds_between, ts_lit, utc_date
from timberline.operators import cdc
from timberline.operators.ordered import min_over_later, neighbours, time_bucket
from timberline.plans.histories import (
    _LOG_HASH, AS_OF, STATUS_DICT_GAP, STATUS_HISTORY_CTE, frequent_orders, latest_snapshot, run_folder, status_history, write_counted,
)
from timberline.session import ensure_utc
from timberline.sources import staging
from timberline.sources.tables import read_table

LOG_COLUMNS = ["order_id", "status_id", "create_dttm", "operation_type", "updated_dttm", "exported_dttm"]
CHANGE_COLUMNS = LOG_COLUMNS[:5]


def _log(spark: SparkSession, data_dir: str, table: str = "order_status_cdc") -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, data_dir, table)


def _valid(spark: SparkSession, data_dir: str, table: str = "order_status_cdc") -> DataFrame:
    return _log(spark, data_dir, table).filter(staging.is_valid())


def last_change_per_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order's last logged change time and number of logged rows."""
    return cdc.last_change(_log(spark, data_dir))


def apply_order_changes(spark: SparkSession, data_dir: str, at: dt.datetime = AS_OF) -> DataFrame:
    """The source order table as of ``at``, rebuilt by replaying the status log onto an empty table."""
    valid = _valid(spark, data_dir).filter(F.col("updated_dttm") <= ts_lit(at))
    changes = valid.withColumn("hash", row_hash(valid, CHANGE_COLUMNS))
    return cdc.apply_changes(None, changes, "order_id", ["status_id", "create_dttm"], ["updated_dttm", "hash"])


def top_changed_orders(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """The ``n`` orders with most distinct valid changes (ties to the smaller order id)."""
    valid = _valid(spark, data_dir)
    per_order = valid.select(*CHANGE_COLUMNS).distinct().groupBy("order_id").agg(F.count(F.lit(1)).alias("changes"))
    top = per_order.orderBy(F.col("changes").desc(), F.col("order_id").asc()).limit(n)
    # The window runs over the n kept rows only.
    return top.withColumn("rank", F.row_number().over(Window.orderBy(F.col("changes").desc(), F.col("order_id").asc())))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid changes exported after a newer change of the same order had arrived."""
    rows = _valid(spark, data_dir).distinct().withColumn("_us", F.unix_micros(F.col("updated_dttm")))
    marked = min_over_later(rows, ["order_id"], "_us", "exported_dttm", "newer_exported_dttm", time_bucket("updated_dttm"))
    return marked.filter(F.col("newer_exported_dttm") < F.col("exported_dttm")).select(
        "order_id", "status_id", "operation_type", "updated_dttm", "exported_dttm", "newer_exported_dttm"
    )


def same_second_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """(order, second) pairs carrying two or more different valid changes."""
    changes = _valid(spark, data_dir).select(*CHANGE_COLUMNS).distinct()
    g = changes.groupBy("order_id", "updated_dttm").agg(
        F.count(F.lit(1)).alias("distinct_rows"), F.count_distinct("status_id").alias("status_count")
    )
    return g.filter(F.col("distinct_rows") >= 2)


def duplicate_log_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows present more than once in either change log, with their number of copies."""
    parts = []
    for table in ("order_status_cdc", "order_assign_cdc"):
        log = _log(spark, data_dir, table)
        g = log.groupBy(*log.columns).agg(F.count(F.lit(1)).alias("copies")).filter(F.col("copies") > 1)
        parts.append(g.select(F.lit(table).alias("log_name"), "order_id", "updated_dttm", "exported_dttm", "copies"))
    return parts[0].unionByName(parts[1])


def export_batch_reconciliation(spark: SparkSession, data_dir: str, late_after_seconds: int = 3600) -> DataFrame:
    """Per export day: rows received, valid, quarantined, distinct valid and late."""
    log = _log(spark, data_dir).withColumn("export_date", utc_date("exported_dttm"))
    ok = staging.is_valid()
    counts = log.groupBy("export_date").agg(
        F.count(F.lit(1)).alias("received"),
        F.count(F.when(ok, 1)).alias("valid"),
        F.count(F.when(ok & (seconds_between("updated_dttm", "exported_dttm") > late_after_seconds), 1)).alias("late"),
    )
    distinct = (
        log.filter(ok).select("export_date", *LOG_COLUMNS).distinct()
        .groupBy("export_date").agg(F.count(F.lit(1)).alias("distinct_valid"))
    )
    return counts.join(distinct, "export_date", "left").select(
        "export_date", "received", "valid", (F.col("received") - F.col("valid")).alias("invalid"),
        F.coalesce(F.col("distinct_valid"), F.lit(0)).cast("long").alias("distinct_valid"), "late",
    )


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statuses, employees and orders referenced by the logs but unknown where they should be."""
    status = _valid(spark, data_dir, "order_status_cdc")
    assign = _valid(spark, data_dir, "order_assign_cdc")
    known_status = read_table(spark, data_dir, "status_dict_snap").select(F.col("status_id").alias("ref_id")).distinct()
    known_emp = read_table(spark, data_dir, "employee_snap").select(F.col("employee_id").alias("ref_id")).distinct()
    known_order = status.select(F.col("order_id").alias("ref_id")).distinct()

    def missing(log: DataFrame, col: str, known: DataFrame, check: str) -> DataFrame:
        used = log.filter(F.col(col).isNotNull()).groupBy(F.col(col).cast("long").alias("ref_id")).agg(
            F.count(F.lit(1)).alias("rows")
        )
        return used.join(known.select(F.col("ref_id").cast("long")), "ref_id", "left_anti").select(
            F.lit(check).alias("check"), "ref_id", "rows"
        )

    return (
        missing(status, "status_id", known_status, "status")
        .unionByName(missing(assign, "employee_id", known_emp, "employee"))
        .unionByName(missing(assign, "order_id", known_order, "order"))
    )


def _live_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status steps between consecutive non-deleted versions of each order."""
    frequent = frequent_orders(spark, data_dir)
    live = status_history(spark, data_dir, frequent).filter(~F.col("deleted_flg"))
    return cdc.version_steps(live, "order_id", "status_id", frequent=frequent)


def invalid_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status steps that the latest dictionary's allowed-next lists do not permit."""
    latest = latest_snapshot(read_table(spark, data_dir, "status_dict_snap"), gap_seconds=STATUS_DICT_GAP)
    pairs = latest.select(F.col("status_id").alias("_from"), F.explode("next_status_list").alias("_to")).filter(
        F.col("_to").isNotNull()
    )
    bad = cdc.invalid_steps(_live_steps(spark, data_dir), pairs, "from_status_id", "to_status_id")
    return bad.select("order_id", "from_status_id", "to_status_id", "changed_dttm")


def status_transition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each status follows each other status, and in how many orders."""
    return _live_steps(spark, data_dir).groupBy("from_status_id", "to_status_id").agg(
        F.count(F.lit(1)).alias("steps"), F.count_distinct("order_id").alias("orders")
    )


def _closed_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    h = status_history(spark, data_dir)
    closed = h.filter(~F.col("deleted_flg") & (F.col("valid_to_dttm") < open_end()))
    return closed.withColumn("duration", seconds_between("valid_from_dttm", "valid_to_dttm"))


def status_dwell_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean and longest time in each status over closed, not-deleted versions."""
    return _closed_durations(spark, data_dir).groupBy("status_id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.avg("duration").cast("double").alias("avg_seconds"),
        F.max("duration").cast("long").alias("max_seconds"),
    )


def status_duration_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of time in each status (rank error about 1/accuracy)."""
    q = F.percentile_approx("duration", [0.5, 0.9, 0.99], accuracy)
    return _closed_durations(spark, data_dir).groupBy("status_id").agg(q.alias("_q")).select(
        "status_id", *[F.col("_q")[i].cast("double").alias(n) for i, n in enumerate(["p50", "p90", "p99"])]
    )


def daily_orders_approx_distinct(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Distinct orders changed per event day, estimated with HyperLogLog++ (relative error ``rsd``)."""
    valid = _valid(spark, data_dir)
    return valid.groupBy(utc_date("updated_dttm").alias("event_date")).agg(
        F.approx_count_distinct("order_id", rsd).cast("long").alias("approx_orders")
    )


def history_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of consecutive status versions with the same status and delete flag, as single spans."""
    frequent = frequent_orders(spark, data_dir)
    v = neighbours(
        status_history(spark, data_dir, frequent), "order_id", ["valid_from_dttm", "hash"],
        ["status_id", "deleted_flg", "valid_to_dttm"], frequent, next_prefix=None, prev_prefix="_p_", position="_pos",
    )
    starts = v.filter(
        (F.col("_pos") == 1)
        | ~F.col("_p_status_id").eqNullSafe(F.col("status_id"))
        | ~F.col("_p_deleted_flg").eqNullSafe(F.col("deleted_flg"))
    ).select("order_id", "status_id", "deleted_flg", "valid_from_dttm", "_pos", "_p_valid_to_dttm")
    runs = neighbours(starts, "order_id", ["_pos"], ["_pos", "_p_valid_to_dttm"], frequent, next_prefix="_n")
    last = v.groupBy("order_id").agg(F.max(F.struct("_pos", "valid_to_dttm")).alias("_last"))
    runs = runs.join(last, "order_id")
    end_pos = F.coalesce(F.col("_n_pos") - 1, F.col("_last._pos"))
    return runs.select(
        "order_id", "status_id", "deleted_flg", "valid_from_dttm",
        F.coalesce(F.col("_n_p_valid_to_dttm"), F.col("_last.valid_to_dttm")).alias("valid_to_dttm"),
        (end_pos - F.col("_pos") + 1).cast("long").alias("version_count"),
    )


def order_route_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct routes of orders through the statuses, how many orders take each and how long they need.

    Deletes repeat the old status and are no step of a route.  Only changes of status are
    gathered for an order, as they are the result.
    """
    frequent = frequent_orders(spark, data_dir)
    rows = status_history(spark, data_dir, frequent)
    orders = rows.groupBy("order_id").agg(F.bool_or("deleted_flg").alias("deleted"))
    order = ["valid_from_dttm", "hash"]
    live = neighbours(
        rows.where(~F.col("deleted_flg")), "order_id", order, ["status_id"], frequent,
        next_prefix=None, prev_prefix="_p_", position="_pos",
    )
    changes = (F.col("_pos") == 1) | ~F.col("_p_status_id").eqNullSafe(F.col("status_id"))
    steps = F.sort_array(F.collect_list(F.when(changes, F.struct(*order, "status_id"))))
    seconds = F.unix_seconds(F.max("valid_from_dttm")) - F.unix_seconds(F.min("valid_from_dttm"))
    routes = live.groupBy("order_id").agg(steps["status_id"].alias("route"), seconds.alias("seconds"))
    route = F.coalesce("route", F.array().cast("array<int>")).alias("route")
    return orders.join(routes, "order_id", "left").groupBy(route).agg(
        F.count(F.lit(1)).alias("orders"), F.count_if("deleted").alias("deleted_orders"), F.avg("seconds").alias("mean_seconds")
    )


def sample_orders(spark: SparkSession, data_dir: str, n: int = 1000, seed: int = 1) -> DataFrame:
    """A repeatable sample of ``n`` orders, with the rows of both logs that carry them written out."""
    status = _log(spark, data_dir, "order_status_cdc")
    assign = _log(spark, data_dir, "order_assign_cdc")
    chosen = cdc.sample_keys(status, "order_id", n, seed)
    folder = run_folder(spark, "sample_orders")
    chosen_path = f"{folder}/keys"
    chosen.write.mode("overwrite").parquet(chosen_path)
    chosen = spark.read.parquet(chosen_path)
    write_counted(status.join(chosen, "order_id", "left_semi"), f"{folder}/order_status_cdc")
    write_counted(assign.join(chosen, "order_id", "left_semi"), f"{folder}/order_assign_cdc")
    s = spark.read.parquet(f"{folder}/order_status_cdc").groupBy("order_id").agg(F.count(F.lit(1)).alias("status_rows"))
    a = spark.read.parquet(f"{folder}/order_assign_cdc").groupBy("order_id").agg(F.count(F.lit(1)).alias("assign_rows"))
    return chosen.join(s, "order_id", "left").join(a, "order_id", "left").select(
        "order_id",
        F.coalesce("status_rows", F.lit(0)).cast("long").alias("status_rows"),
        F.coalesce("assign_rows", F.lit(0)).cast("long").alias("assign_rows"),
    )


def capture_order_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """I / U / D change rows between each pair of consecutive full order extracts."""
    ensure_utc(spark)
    ex = read_table(spark, data_dir, "order_extract")
    # One row per extract: a small table, joined back by index.
    idx = ex.select("extract_dttm").distinct().withColumn("_i", F.row_number().over(Window.orderBy("extract_dttm")))
    rows = ex.join(F.broadcast(idx), "extract_dttm")
    before = rows.select("order_id", (F.col("_i") + 1).alias("_pair"), "status_id", "create_dttm")
    after = rows.filter(F.col("_i") > 1).select("order_id", F.col("_i").alias("_pair"), "status_id", "create_dttm")
    n_extracts = idx.agg(F.max("_i").alias("_n"))
    before = before.crossJoin(F.broadcast(n_extracts)).filter(F.col("_pair") <= F.col("_n")).drop("_n")
    changes = cdc.capture_changes(before, after, ["order_id", "_pair"], ["status_id", "create_dttm"])
    changes = changes.join(F.broadcast(idx.withColumnRenamed("_i", "_pair")), "_pair")
    return changes.select(
        "order_id", "status_id", "create_dttm", "operation_type",
        F.when(F.col("operation_type") == "I", F.col("create_dttm")).otherwise(F.col("extract_dttm")).alias("updated_dttm"),
        "extract_dttm",
    )


# ---------------------------------------------------------------- reference SQL (DuckDB)

_VALID = "updated_dttm IS NOT NULL AND operation_type IN ('I', 'U', 'D')"

LAST_CHANGE_PER_ORDER_SQL = """SELECT order_id, coalesce(max(updated_dttm), max(create_dttm)) AS last_dttm,
       count(*) AS change_count
FROM order_status_cdc GROUP BY order_id"""

APPLY_ORDER_CHANGES_SQL = f"""WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_dttm DESC, hash DESC) AS rk
    FROM (SELECT *, {_LOG_HASH.format(attr="status_id")} AS hash FROM order_status_cdc
          WHERE {_VALID} AND updated_dttm <= TIMESTAMPTZ '2024-05-01 00:00:00+00')
)
SELECT order_id, status_id, create_dttm FROM ranked WHERE rk = 1 AND operation_type <> 'D'"""

TOP_CHANGED_ORDERS_SQL = f"""WITH c AS (
    SELECT order_id, count(*) AS changes FROM (
        SELECT DISTINCT order_id, status_id, create_dttm, operation_type, updated_dttm
        FROM order_status_cdc WHERE {_VALID}) GROUP BY order_id
)
SELECT order_id, changes, CAST(row_number() OVER (ORDER BY changes DESC, order_id) AS INTEGER) AS rank
FROM c ORDER BY changes DESC, order_id LIMIT 100"""

LATE_ARRIVALS_SQL = f"""WITH v AS (SELECT DISTINCT * FROM order_status_cdc WHERE {_VALID}),
m AS (
    SELECT a.order_id, a.status_id, a.operation_type, a.updated_dttm, a.exported_dttm,
           (SELECT min(b.exported_dttm) FROM v b
            WHERE b.order_id = a.order_id AND b.updated_dttm > a.updated_dttm) AS newer_exported_dttm
    FROM v a
)
SELECT * FROM m WHERE newer_exported_dttm < exported_dttm"""

SAME_SECOND_CONFLICTS_SQL = f"""SELECT order_id, updated_dttm, count(*) AS distinct_rows, count(DISTINCT status_id) AS status_count
FROM (SELECT DISTINCT order_id, status_id, create_dttm, operation_type, updated_dttm FROM order_status_cdc WHERE {_VALID})
GROUP BY order_id, updated_dttm HAVING count(*) >= 2"""

DUPLICATE_LOG_ROWS_SQL = """SELECT 'order_status_cdc' AS log_name, order_id, updated_dttm, exported_dttm, count(*) AS copies
FROM order_status_cdc GROUP BY order_id, status_id, create_dttm, operation_type, updated_dttm, exported_dttm
HAVING count(*) > 1
UNION ALL
SELECT 'order_assign_cdc', order_id, updated_dttm, exported_dttm, count(*)
FROM order_assign_cdc GROUP BY order_id, employee_id, create_dttm, operation_type, updated_dttm, exported_dttm
HAVING count(*) > 1"""

EXPORT_BATCH_RECONCILIATION_SQL = f"""WITH l AS (SELECT *, CAST(exported_dttm AT TIME ZONE 'UTC' AS DATE) AS export_date FROM order_status_cdc),
d AS (SELECT export_date, count(*) AS distinct_valid FROM (SELECT DISTINCT * FROM l WHERE {_VALID}) GROUP BY export_date)
SELECT l.export_date, count(*) AS received,
       count(*) FILTER (WHERE {_VALID}) AS valid,
       count(*) - count(*) FILTER (WHERE {_VALID}) AS invalid,
       coalesce(any_value(d.distinct_valid), 0) AS distinct_valid,
       count(*) FILTER (WHERE {_VALID} AND epoch(exported_dttm) - epoch(updated_dttm) > 3600) AS late
FROM l LEFT JOIN d USING (export_date) GROUP BY l.export_date"""

ORPHAN_REFERENCES_SQL = f"""WITH s AS (SELECT * FROM order_status_cdc WHERE {_VALID}),
a AS (SELECT * FROM order_assign_cdc WHERE {_VALID})
SELECT 'status' AS "check", CAST(status_id AS BIGINT) AS ref_id, count(*) AS rows FROM s
WHERE status_id IS NOT NULL AND status_id NOT IN (SELECT status_id FROM status_dict_snap) GROUP BY status_id
UNION ALL
SELECT 'employee', employee_id, count(*) FROM a
WHERE employee_id IS NOT NULL AND employee_id NOT IN (SELECT employee_id FROM employee_snap) GROUP BY employee_id
UNION ALL
SELECT 'order', order_id, count(*) FROM a WHERE order_id NOT IN (SELECT order_id FROM s) GROUP BY order_id"""

_STEPS_CTE = f"""{STATUS_HISTORY_CTE}, steps AS (
    SELECT order_id, status_id AS from_status_id,
           lead(status_id) OVER w AS to_status_id, lead(valid_from_dttm) OVER w AS changed_dttm,
           lead(hash) OVER w AS next_hash
    FROM status_history WHERE NOT deleted_flg
    WINDOW w AS (PARTITION BY order_id ORDER BY valid_from_dttm, hash)
)"""

INVALID_STATUS_TRANSITIONS_SQL = f"""WITH {_STEPS_CTE}, latest AS (
    SELECT * FROM status_dict_snap
    WHERE date_trunc('hour', snapshot_dttm) = (SELECT max(date_trunc('hour', snapshot_dttm)) FROM status_dict_snap)
), pairs AS (SELECT DISTINCT status_id AS f, unnest(next_status_list) AS t FROM latest)
SELECT order_id, from_status_id, to_status_id, changed_dttm FROM steps
WHERE next_hash IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM pairs WHERE pairs.f = steps.from_status_id AND pairs.t = steps.to_status_id)"""

STATUS_TRANSITION_COUNTS_SQL = f"""WITH {_STEPS_CTE}
SELECT from_status_id, to_status_id, count(*) AS steps, count(DISTINCT order_id) AS orders
FROM steps WHERE next_hash IS NOT NULL GROUP BY from_status_id, to_status_id"""

STATUS_DWELL_TIMES_SQL = f"""WITH {STATUS_HISTORY_CTE}
SELECT status_id, count(*) AS versions, avg(epoch(valid_to_dttm) - epoch(valid_from_dttm)) AS avg_seconds,
       CAST(max(epoch(valid_to_dttm) - epoch(valid_from_dttm)) AS BIGINT) AS max_seconds
FROM status_history WHERE NOT deleted_flg AND valid_to_dttm < TIMESTAMPTZ '2999-12-31 11:00:00+00'
GROUP BY status_id"""

HISTORY_COMPACTION_SQL = f"""WITH {STATUS_HISTORY_CTE}, marked AS (
    SELECT *, CASE WHEN lag(hash) OVER w IS NULL
                     OR lag(status_id) OVER w IS DISTINCT FROM status_id
                     OR lag(deleted_flg) OVER w IS DISTINCT FROM deleted_flg THEN 1 ELSE 0 END AS is_start
    FROM status_history WINDOW w AS (PARTITION BY order_id ORDER BY valid_from_dttm, hash)
), runs AS (
    SELECT *, sum(is_start) OVER (PARTITION BY order_id ORDER BY valid_from_dttm, hash
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run_id
    FROM marked
)
SELECT order_id, any_value(status_id) AS status_id, any_value(deleted_flg) AS deleted_flg,
       arg_min(valid_from_dttm, (valid_from_dttm, hash)) AS valid_from_dttm,
       arg_max(valid_to_dttm, (valid_from_dttm, hash)) AS valid_to_dttm, count(*) AS version_count
FROM runs GROUP BY order_id, run_id"""

SAMPLE_ORDERS_SQL = """WITH k AS (
    SELECT order_id FROM (SELECT DISTINCT order_id FROM order_status_cdc)
    ORDER BY sha256(concat_ws(':', '1', CAST(order_id AS VARCHAR))), order_id LIMIT 1000
)
SELECT k.order_id,
       (SELECT count(*) FROM order_status_cdc s WHERE s.order_id = k.order_id) AS status_rows,
       (SELECT count(*) FROM order_assign_cdc a WHERE a.order_id = k.order_id) AS assign_rows
FROM k"""

CAPTURE_ORDER_CHANGES_SQL = """WITH x AS (
    SELECT *, dense_rank() OVER (ORDER BY extract_dttm) AS i FROM order_extract
), pairs AS (SELECT DISTINCT i, extract_dttm FROM x),
full_pairs AS (
    SELECT coalesce(a.i, b.i + 1) AS pair, a.order_id AS a_id, a.status_id AS a_status, a.create_dttm AS a_create,
           b.order_id AS b_id, b.status_id AS b_status, b.create_dttm AS b_create
    FROM (SELECT * FROM x WHERE i > 1) a
    FULL OUTER JOIN (SELECT * FROM x WHERE i < (SELECT max(i) FROM x)) b
      ON a.order_id = b.order_id AND a.i = b.i + 1
)
SELECT coalesce(a_id, b_id) AS order_id,
       CASE WHEN a_id IS NULL THEN b_status ELSE a_status END AS status_id,
       CASE WHEN a_id IS NULL THEN b_create ELSE a_create END AS create_dttm,
       CASE WHEN b_id IS NULL THEN 'I' WHEN a_id IS NULL THEN 'D' ELSE 'U' END AS operation_type,
       CASE WHEN b_id IS NULL THEN a_create ELSE p.extract_dttm END AS updated_dttm,
       p.extract_dttm
FROM full_pairs f JOIN pairs p ON p.i = f.pair
WHERE b_id IS NULL OR a_id IS NULL
   OR a_status IS DISTINCT FROM b_status OR a_create IS DISTINCT FROM b_create"""


def status_reachability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statuses that can eventually follow each status in the latest dictionary, with fewest steps."""
    from timberline.operators.graph import shortest_reach

    latest = latest_snapshot(read_table(spark, data_dir, "status_dict_snap"), gap_seconds=STATUS_DICT_GAP)
    edges = latest.select(F.col("status_id").alias("src"), F.explode("next_status_list").alias("dst"))
    out = shortest_reach(edges)
    return out.select(
        F.col("src").alias("status_id"), F.col("reachable").alias("reachable_id"), F.col("min_steps").cast("int")
    )


STATUS_REACHABILITY_SQL = """WITH RECURSIVE latest AS (
    SELECT * FROM status_dict_snap
    WHERE date_trunc('hour', snapshot_dttm) = (SELECT max(date_trunc('hour', snapshot_dttm)) FROM status_dict_snap)
), edges AS (
    SELECT DISTINCT status_id AS a, b FROM (SELECT status_id, unnest(next_status_list) AS b FROM latest) WHERE b IS NOT NULL
), walk(a, b, steps) AS (
    SELECT a, b, 1 FROM edges
    UNION
    SELECT w.a, e.b, w.steps + 1 FROM walk w JOIN edges e ON e.a = w.b WHERE w.steps < (SELECT count(*) FROM edges) + 1
)
SELECT a AS status_id, b AS reachable_id, CAST(min(steps) AS INTEGER) AS min_steps FROM walk GROUP BY a, b"""


ORDER_ROUTE_COUNTS_SQL = f"""WITH {STATUS_HISTORY_CTE}, live AS (
    SELECT *, row_number() OVER w = 1 OR lag(status_id) OVER w IS DISTINCT FROM status_id AS changes
    FROM status_history WHERE NOT deleted_flg WINDOW w AS (PARTITION BY order_id ORDER BY valid_from_dttm, hash)
), routes AS (
    SELECT order_id, list(status_id ORDER BY valid_from_dttm, hash) FILTER (WHERE changes) AS route,
           epoch(max(valid_from_dttm)) - epoch(min(valid_from_dttm)) AS seconds
    FROM live GROUP BY order_id
)
SELECT coalesce(route, []) AS route, count(*) AS orders, count(*) FILTER (WHERE deleted) AS deleted_orders, avg(seconds) AS mean_seconds
FROM (SELECT order_id, bool_or(deleted_flg) AS deleted FROM status_history GROUP BY order_id) LEFT JOIN routes USING (order_id)
GROUP BY 1"""
