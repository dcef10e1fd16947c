"""Change capture and keyed changes.

* ``capture_changes``: diff two full extracts by key into I / U / D rows.
* ``last_change``: each key's last logged change time.
* ``apply_changes``: replay a change log onto a state table; per key the latest
  change wins and a delete removes the key.
* ``invalid_steps``: consecutive status steps that an allowed-successor graph
  does not permit.
* ``sample_keys``: exactly n keys drawn by a seeded hash, repeatable.

All are aggregations and joins; none needs the rows of one key in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from timberline.operators.ordered import frequent_keys, neighbours


def capture_changes(before: DataFrame, after: DataFrame, keys: list[str], attrs: list[str]) -> DataFrame:
    """Rows for keys only in ``after`` ('I', after image), only in ``before`` ('D',
    before image) or in both with any attribute different, NULL equal to NULL ('U').

    One full outer join on the keys; unchanged keys give no row.
    """
    b = before.select(*[F.col(k).alias(f"_bk_{k}") for k in keys], F.lit(True).alias("_inb"), *[F.col(a).alias(f"_b_{a}") for a in attrs])
    a = after.select(*[F.col(k).alias(f"_ak_{k}") for k in keys], F.lit(True).alias("_ina"), *[F.col(x).alias(f"_a_{x}") for x in attrs])
    on = None
    for k in keys:
        c = F.col(f"_bk_{k}") == F.col(f"_ak_{k}")
        on = c if on is None else on & c
    j = b.join(a, on, "full_outer")
    same = None
    for x in attrs:
        c = F.col(f"_b_{x}").eqNullSafe(F.col(f"_a_{x}"))
        same = c if same is None else same & c
    op = (
        F.when(F.col("_inb").isNull(), F.lit("I"))
        .when(F.col("_ina").isNull(), F.lit("D"))
        .when(~same, F.lit("U"))
    )
    j = j.withColumn("operation_type", op).filter(F.col("operation_type").isNotNull())
    is_d = F.col("operation_type") == "D"
    return j.select(
        *[F.coalesce(F.col(f"_ak_{k}"), F.col(f"_bk_{k}")).alias(k) for k in keys],
        *[F.when(is_d, F.col(f"_b_{x}")).otherwise(F.col(f"_a_{x}")).alias(x) for x in attrs],
        F.col("operation_type"),
    )


def last_change(log: DataFrame, key: str = "order_id") -> DataFrame:
    return log.groupBy(key).agg(
        F.coalesce(F.max("updated_dttm"), F.max("create_dttm")).alias("last_dttm"),
        F.count(F.lit(1)).alias("change_count"),
    )


def apply_changes(
    state: DataFrame | None,
    changes: DataFrame,
    key: str,
    values: list[str],
    order: list[str],
    op: str = "operation_type",
) -> DataFrame:
    """State after replaying ``changes``; the largest ``order`` per key wins.

    Rows of ``state`` rank below every change.  The winner is found with a
    ``max(struct)`` aggregate, which combines partially on each task before the
    shuffle, so a key with millions of changes costs no more than a small one.
    """
    ch = changes.select(F.col(key), F.lit(1).alias("_src"), *[F.col(c) for c in order], F.col(op).alias("_op"), *values)
    if state is not None:
        st = state.select(
            F.col(key), F.lit(0).alias("_src"), *[F.lit(None).cast(changes.schema[c].dataType).alias(c) for c in order],
            F.lit("I").alias("_op"), *values,
        )
        ch = st.unionByName(ch)
    win = ch.groupBy(key).agg(F.max(F.struct("_src", *order, "_op", *values)).alias("_w"))
    return win.filter(F.col("_w._op") != "D").select(key, *[F.col(f"_w.{v}").alias(v) for v in values])


def version_steps(
    versions: DataFrame,
    key: str,
    value: str,
    at: str = "valid_from_dttm",
    tie: str = "hash",
    frequent: list | None = None,
) -> DataFrame:
    """Consecutive versions of a key as steps ``(key, from_{value}, to_{value}, changed_dttm)``."""
    frequent = frequent_keys(versions, key) if frequent is None else frequent
    linked = neighbours(versions, key, [at, tie], [value, at], frequent, next_prefix="_n_", has_next="_has_next")
    return linked.filter(F.col("_has_next")).select(
        F.col(key),
        F.col(value).alias(f"from_{value}"),
        F.col(f"_n_{value}").alias(f"to_{value}"),
        F.col(f"_n_{at}").alias("changed_dttm"),
    )


def invalid_steps(steps: DataFrame, allowed_pairs: DataFrame, frm: str, to: str) -> DataFrame:
    """Steps whose (from, to) pair is not among ``allowed_pairs`` (NULLs never allowed)."""
    ok = allowed_pairs.select(F.col("_from").alias("_af"), F.col("_to").alias("_at")).distinct()
    return steps.join(ok, (F.col(frm) == F.col("_af")) & (F.col(to) == F.col("_at")), "left_anti")


def sample_keys(keys: DataFrame, key: str, n: int, seed: int) -> DataFrame:
    """Exactly ``min(n, distinct keys)`` keys, each equally likely, repeatable by ``seed``.

    The keys are ordered by a seeded SHA-256 of the key, a pseudo-random
    permutation; the first n form the sample.  ``limit`` after ``orderBy`` is a
    top-k (each task keeps its best n), so no full sort of the keys happens.
    """
    score = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.col(key).cast("string")), 256)
    return keys.select(key).distinct().withColumn("_score", score).orderBy("_score", key).limit(n).select(key)
