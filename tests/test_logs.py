"""Change-log analytics against their reference SQL, and estimates against exact answers."""

from __future__ import annotations

import pytest

from row_comparison import assert_same_rows, duck
from timberline.plans import logs as L

CASES = [
    (L.last_change_per_order, L.LAST_CHANGE_PER_ORDER_SQL),
    (L.apply_order_changes, L.APPLY_ORDER_CHANGES_SQL),
    (L.top_changed_orders, L.TOP_CHANGED_ORDERS_SQL),
    (L.late_arrivals, L.LATE_ARRIVALS_SQL),
    (L.same_second_conflicts, L.SAME_SECOND_CONFLICTS_SQL),
    (L.duplicate_log_rows, L.DUPLICATE_LOG_ROWS_SQL),
    (L.export_batch_reconciliation, L.EXPORT_BATCH_RECONCILIATION_SQL),
    (L.orphan_references, L.ORPHAN_REFERENCES_SQL),
    (L.invalid_status_transitions, L.INVALID_STATUS_TRANSITIONS_SQL),
    (L.status_transition_counts, L.STATUS_TRANSITION_COUNTS_SQL),
    (L.status_dwell_times, L.STATUS_DWELL_TIMES_SQL),
    (L.history_compaction, L.HISTORY_COMPACTION_SQL),
    (L.order_route_counts, L.ORDER_ROUTE_COUNTS_SQL),
    (L.sample_orders, L.SAMPLE_ORDERS_SQL),
    (L.capture_order_changes, L.CAPTURE_ORDER_CHANGES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf_dir, job, sql):
    assert_same_rows(job(spark, sf_dir), duck(sf_dir), sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir), duck(odd_dir), sql)


def test_approx_distinct_within_stated_error(spark, sf_dir):
    con = duck(sf_dir)
    exact = dict(con.sql(
        "SELECT CAST(updated_dttm AT TIME ZONE 'UTC' AS DATE), count(DISTINCT order_id) FROM order_status_cdc "
        "WHERE updated_dttm IS NOT NULL AND operation_type IN ('I','U','D') GROUP BY 1").fetchall())
    got = {r[0]: r[1] for r in L.daily_orders_approx_distinct(spark, sf_dir).collect()}
    assert set(got) == set(exact)
    errs = [abs(got[d] - exact[d]) / exact[d] for d in exact]
    assert max(errs) <= 0.10
    assert sum(e <= 0.05 for e in errs) >= 0.95 * len(errs)


def test_quantiles_within_rank_error(spark, sf_dir):
    con = duck(sf_dir)
    from timberline.plans.histories import STATUS_HISTORY_CTE

    rows = con.sql(f"""WITH {STATUS_HISTORY_CTE}
        SELECT status_id, epoch(valid_to_dttm) - epoch(valid_from_dttm) FROM status_history
        WHERE NOT deleted_flg AND valid_to_dttm < TIMESTAMPTZ '2999-12-31 11:00:00+00'""").fetchall()
    groups: dict = {}
    for s, d in rows:
        groups.setdefault(s, []).append(d)
    got = {r["status_id"]: r for r in L.status_duration_quantiles(spark, sf_dir).collect()}
    assert set(got) == set(groups)
    for s, ds in groups.items():
        ds.sort()
        n = len(ds)
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = got[s][name]
            lo = sum(x < v for x in ds)
            hi = sum(x <= v for x in ds)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1, (s, name)


def test_status_reachability(spark, sf_dir):
    assert_same_rows(L.status_reachability(spark, sf_dir), duck(sf_dir), L.STATUS_REACHABILITY_SQL)


def test_reachability_small_graph(spark):
    from timberline.operators.graph import shortest_reach

    # A cycle 1 -> 2 -> 3 -> 1 plus a tail 3 -> 4 and a NULL edge.
    edges = spark.createDataFrame([(1, 2), (2, 3), (3, 1), (3, 4), (4, None)], "src int, dst int")
    got = {(r[0], r[1]): r[2] for r in shortest_reach(edges).collect()}
    assert got[(1, 1)] == 3 and got[(1, 4)] == 3 and got[(3, 4)] == 1 and got[(2, 1)] == 2
    assert (4, 1) not in got and len(got) == 12
