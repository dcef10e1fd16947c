"""Identifier rules: published vectors, and the audit jobs against their reference SQL."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from row_comparison import assert_same_rows, duck
from timberline.functions import identifiers as idn
from timberline.plans import accounts as A

CASES = [
    (A.inn_check, A.INN_CHECK_SQL),
    (A.account_key_check, A.ACCOUNT_KEY_CHECK_SQL),
    (A.balance_account_check, A.BALANCE_ACCOUNT_CHECK_SQL),
    (A.currency_check, A.CURRENCY_CHECK_SQL),
    (A.account_violations, A.ACCOUNT_VIOLATIONS_SQL),
    (A.account_rule_summary, A.ACCOUNT_RULE_SUMMARY_SQL),
    (A.duplicate_account_numbers, A.DUPLICATE_ACCOUNT_NUMBERS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf_dir, job, sql):
    assert_same_rows(job(spark, sf_dir), duck(sf_dir), sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir), duck(odd_dir), sql)


# Synthetic numbers made up for the test, with check digits computed by hand.
INN_VECTORS = [
    ("1234567894", True), ("123456789047", True), ("0010000000", True), ("0000000000", True),
    ("1234567890", False), ("123456789037", False), ("123456789040", False), ("12345678901", False),
    ("12345678a4", False), ("", False), ("1234567894\n", False), ("１２３４５６７８９４", False), (None, None),
]


def test_inn_vectors(spark):
    df = spark.createDataFrame([(v,) for v, _ in INN_VECTORS], "inn string")
    assert [r[0] for r in df.select(idn.inn_valid("inn")).collect()] == [e for _, e in INN_VECTORS]


def test_account_vectors(spark):
    rows = [
        ("40702810300000000001", "040012123", False, True),
        ("30101810900000000123", "040012123", True, True),
        ("30101810900000000123", "040012123", False, False),
        ("40702810300000000001", "050012123", False, False),
        ("40702810300000000001", "04001212", False, False),
        (None, "040012123", False, None),
        ("40702810300000000001", "040012123", None, None),
    ]
    df = spark.createDataFrame([r[:3] for r in rows], "a string, b string, c boolean")
    assert [r[0] for r in df.select(idn.account_key_valid("a", "b", "c")).collect()] == [r[3] for r in rows]
    one = spark.createDataFrame([("40702810300000000001",)], "a string")
    got = one.select(
        idn.balance_account_valid("a", F.lit("40702")), idn.balance_account_valid("a", F.lit("40703")),
        idn.currency_valid("a", F.lit("810")), idn.currency_valid("a", F.lit("840")),
        idn.currency_valid("a", F.lit(None).cast("string")),
    ).first()
    assert list(got) == [True, False, True, False, None]


def test_sql_functions_equal_column_rules(spark, odd_dir):
    from timberline.sources.tables import read_table

    idn.register_sql_functions(spark)
    acc = read_table(spark, odd_dir, "accounts")
    acc.createOrReplaceTempView("accounts_under_test")
    via_sql = spark.sql(
        "SELECT account_id, is_inn(inn) AS a, is_correct_acc_num(account_num, bic, is_corr) AS b, "
        "is_correct_ba_in_acc_num(account_num, balance_account_cd) AS c, is_correct_cur_in_acc_num(account_num, cur_cd) AS d "
        "FROM accounts_under_test"
    )
    via_cols = acc.select(
        "account_id", idn.inn_valid("inn").alias("a"), idn.account_key_valid("account_num", "bic", "is_corr").alias("b"),
        idn.balance_account_valid("account_num", "balance_account_cd").alias("c"),
        idn.currency_valid("account_num", "cur_cd").alias("d"),
    )
    assert sorted(map(tuple, via_sql.collect())) == sorted(map(tuple, via_cols.collect()))
