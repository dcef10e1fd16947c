"""Current order state from two streams: any order of batches, restarts and repeated rows."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import functions as F

from row_comparison import assert_same_rows, duck
from timberline.streaming import jobs as S

LOGS = ("order_status_cdc", "order_assign_cdc")


def test_state_equals_the_histories(spark, odd_dir):
    assert_same_rows(S.stream_order_state(spark, odd_dir), duck(odd_dir), S.STREAM_ORDER_STATE_SQL)


@pytest.mark.parametrize("seed", [1, 2])
def test_shuffled_files_a_restart_and_repeats_give_the_same_state(spark, odd_dir, tmp_path, seed):
    sources = {}
    for table in LOGS:
        log, sources[table] = spark.read.parquet(f"{odd_dir}/{table}.parquet"), str(tmp_path / table)
        log.repartition(4, F.xxhash64("order_id", "updated_dttm", F.lit(seed))).write.parquet(str(tmp_path / "parts" / table))
        os.makedirs(sources[table])
    files = {t: sorted(p for p in os.listdir(tmp_path / "parts" / t) if p.endswith(".parquet")) for t in LOGS}
    for chosen in (slice(0, 2), slice(2, None), slice(0, 1)):  # the last round brings rows that came before
        for table in LOGS:
            for i, name in enumerate(files[table][chosen]):
                shutil.copy(tmp_path / "parts" / table / name, f"{sources[table]}/{chosen.stop}-{i}.parquet")
        S.order_state_stream(spark, sources, str(tmp_path / "target"), max_files=1).awaitTermination()
    assert_same_rows(S.read_order_state(spark, str(tmp_path / "target")), duck(odd_dir), S.STREAM_ORDER_STATE_SQL)
