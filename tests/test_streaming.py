"""Streams equal their batch jobs, also when stopped and restarted from the checkpoint."""

from __future__ import annotations

import os

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from row_comparison import assert_same_rows, duck, spark_rows
from timberline.plans import histories as H
from timberline.plans import logs as L
from timberline.streaming import jobs as S


def _split(src_file: str, out_dir: str, sort_key: str, parts: int) -> list[str]:
    """Cut a table into ``parts`` files in ``sort_key`` order; returns the file paths."""
    t = pq.read_table(src_file)
    t = t.take(pc.sort_indices(t, sort_keys=[(sort_key, "ascending")]))
    os.makedirs(out_dir, exist_ok=True)
    step = (t.num_rows + parts - 1) // parts
    paths = []
    for i in range(parts):
        p = os.path.join(out_dir, f"part-{i:03d}.parquet")
        pq.write_table(t.slice(i * step, step), p)
        paths.append(p)
    return paths


def _feed(tmp_path, sf_dir, table, key, parts=4):
    """Split the table into staged files and a live source folder that is filled in two steps."""
    staged = str(tmp_path / "parts")
    files = _split(os.path.join(sf_dir, f"{table}.parquet"), staged, key, parts)
    live = tmp_path / "live"
    live.mkdir()
    return files, str(live)


def _move(files, live, upto):
    for p in files[:upto]:
        dst = os.path.join(live, os.path.basename(p))
        if not os.path.exists(dst):
            os.link(p, dst)


NO_DELETE_TIME = ["order_id", "status_id", "valid_from_dttm", "valid_to_dttm", "deleted_flg", "src_name", "hash"]


@pytest.mark.parametrize("table,job", [("order_status_cdc", H.merge_status_history), ("order_assign_cdc", H.merge_assign_history)])
def test_history_stream_equals_batch_across_restart(spark, sf_dir, tmp_path, table, job):
    files, live = _feed(tmp_path, sf_dir, table, "exported_dttm")
    target = str(tmp_path / "out")
    _move(files, live, 2)
    S.history_stream(spark, live, table, target, max_files=1).awaitTermination()
    _move(files, live, len(files))
    S.history_stream(spark, live, table, target, max_files=1).awaitTermination()
    attr = "status_id" if table == "order_status_cdc" else "employee_id"
    cols = [c.replace("status_id", attr) for c in NO_DELETE_TIME]
    got = S.versioned.read_latest(spark, f"{target}/history", S.scd2.cdc_history_schema(
        S.T.LongType(), [(attr, S.SCHEMAS[table][attr].dataType)]))
    want = job(spark, sf_dir)
    assert spark_rows(got.select(*cols)) == spark_rows(want.select(*cols))
    deletes = got.filter("deleted_flg").filter(F.col("deleted_dttm").isNull()).count()
    assert deletes == 0
    # One history version per micro-batch.
    assert len(S.versioned.versions(spark, f"{target}/history")) == len(files)


def test_late_stream_equals_batch_across_restart(spark, sf_dir, tmp_path):
    files, live = _feed(tmp_path, sf_dir, "order_status_cdc", "exported_dttm")
    target = str(tmp_path / "out")
    _move(files, live, 1)
    S.late_arrivals_stream(spark, live, target, max_files=1).awaitTermination()
    _move(files, live, len(files))
    S.late_arrivals_stream(spark, live, target, max_files=1).awaitTermination()
    assert spark_rows(S.read_late(spark, target)) == spark_rows(L.late_arrivals(spark, sf_dir))


def test_counts_stream_across_restart(spark, sf_dir, tmp_path):
    files, live = _feed(tmp_path, sf_dir, "order_status_cdc", "exported_dttm")
    target = str(tmp_path / "out")
    _move(files, live, 2)
    S.export_counts_stream(spark, live, target, max_files=1).awaitTermination()
    _move(files, live, len(files))
    S.export_counts_stream(spark, live, target, max_files=1).awaitTermination()
    got = spark.read.parquet(f"{target}/counts")
    assert_same_rows(got, duck(sf_dir), S.STREAM_EXPORT_COUNTS_SQL)


def _forget_last_commit(target):
    """As if the job had died after writing its last micro-batch, before Spark noted it as done."""
    commits = os.path.join(target, "checkpoint", "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))


def test_a_batch_that_runs_again_changes_nothing(spark, sf_dir, tmp_path):
    files, live = _feed(tmp_path, sf_dir, "order_status_cdc", "exported_dttm", parts=2)
    _move(files, live, 2)
    history, late = str(tmp_path / "history"), str(tmp_path / "late")

    def run():
        S.history_stream(spark, live, "order_status_cdc", history, max_files=1).awaitTermination()
        S.late_arrivals_stream(spark, live, late, max_files=1).awaitTermination()
        counters = spark.read.parquet(f"{history}/merge_counters").drop("batch")
        return spark_rows(counters), spark_rows(S.read_late(spark, late)), spark.read.parquet(f"{late}/seen").count()

    before = run()
    _forget_last_commit(history)
    _forget_last_commit(late)
    assert run() == before and before[2] > 0


def test_csv_lines_survive_a_batch_that_runs_again(spark, sf_dir, tmp_path):
    files, live = _feed(tmp_path, sf_dir, "status_export_lines", "file_name", parts=2)
    _move(files, live, 2)
    target = str(tmp_path / "out")
    counts = []
    for _ in range(2):
        S.csv_staging_stream(spark, live, target, max_files=1).awaitTermination()
        counts.append(spark.read.parquet(f"{target}/stage").count())
        _forget_last_commit(target)
    assert counts[0] == counts[1] > 0
