"""Identifier audits over the accounts table: one flag per rule, violations and a summary.

The rules are column expressions (``timberline.functions.identifiers``), so each
job is a single scan and projection; only the summary and the duplicate search
aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from timberline.functions import identifiers as idn
from timberline.plans.histories import run_folder, write_counted
from timberline.sources.tables import read_table

ACCOUNT_COLUMNS = ["account_num", "bic", "is_corr", "cur_cd", "balance_account_cd", "inn"]


def rules() -> dict[str, Column]:
    """Rule name -> result column over an accounts row (NULL = cannot be judged)."""
    return {
        "inn": idn.inn_valid("inn"),
        "account_key": idn.account_key_valid("account_num", "bic", "is_corr"),
        "balance_account": idn.balance_account_valid("account_num", "balance_account_cd"),
        "currency": idn.currency_valid("account_num", "cur_cd"),
    }


def _accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "accounts")


def inn_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each account holder's INN flagged valid, invalid or unknown (NULL)."""
    return _accounts(spark, data_dir).select("account_id", "inn", rules()["inn"].alias("inn_valid"))


def account_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each account number's control key checked with its bank code."""
    return _accounts(spark, data_dir).select("account_id", rules()["account_key"].alias("key_valid"))


def balance_account_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each account number starts with its stated balance-account code."""
    return _accounts(spark, data_dir).select("account_id", rules()["balance_account"].alias("balance_valid"))


def currency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether digits 6-8 of each account number are its stated currency code."""
    return _accounts(spark, data_dir).select("account_id", rules()["currency"].alias("currency_valid"))


def _outcomes(df: DataFrame) -> DataFrame:
    """Long form: one row per account and rule with its result (rule, ok)."""
    stacked = F.array(*[F.struct(F.lit(n).alias("rule"), c.alias("ok")) for n, c in rules().items()])
    return df.select("account_id", *ACCOUNT_COLUMNS, F.inline(stacked))


def account_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts failing a rule, once per failed rule; written out for review."""
    out = _outcomes(_accounts(spark, data_dir)).filter(F.col("ok") == F.lit(False)).select(
        "account_id", "rule", *ACCOUNT_COLUMNS
    )
    folder = run_folder(spark, "account_violations")
    write_counted(out, f"{folder}/violations")
    return spark.read.schema(out.schema).parquet(f"{folder}/violations")


def account_rule_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per rule: accounts passing, failing and not judgeable."""
    return _outcomes(_accounts(spark, data_dir)).groupBy("rule").agg(
        F.count(F.when(F.col("ok"), 1)).alias("passed"),
        F.count(F.when(~F.col("ok"), 1)).alias("failed"),
        F.count(F.when(F.col("ok").isNull(), 1)).alias("unknown"),
    )


def duplicate_account_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account numbers (exact text) held by two or more accounts."""
    acc = _accounts(spark, data_dir).filter(F.col("account_num").isNotNull())
    return acc.groupBy("account_num").agg(F.count(F.lit(1)).alias("accounts")).filter(F.col("accounts") >= 2)


# ---------------------------------------------------------------- reference SQL (DuckDB)

_DIGITS = "regexp_full_match({c}, '[0-9]{{{n}}}')"


def _wsum(col: str, weights: list[int]) -> str:
    return " + ".join(f"{w} * (ascii(substr({col}, {i}, 1)) - 48)" for i, w in enumerate(weights, 1))


INN_RULE_SQL = (
    "CASE WHEN inn IS NULL THEN NULL "
    f"WHEN {_DIGITS.format(c='inn', n=10)} THEN (({_wsum('inn', idn.INN10_WEIGHTS)}) % 11) % 10 = ascii(substr(inn, 10, 1)) - 48 "
    f"WHEN {_DIGITS.format(c='inn', n=12)} THEN (({_wsum('inn', idn.INN12_WEIGHTS_11)}) % 11) % 10 = ascii(substr(inn, 11, 1)) - 48 "
    f"AND (({_wsum('inn', idn.INN12_WEIGHTS_12)}) % 11) % 10 = ascii(substr(inn, 12, 1)) - 48 "
    "ELSE false END"
)
_KEY_STRING = "(CASE WHEN is_corr THEN '0' || substr(bic, 5, 2) ELSE substr(bic, 7, 3) END || account_num)"
ACCOUNT_KEY_RULE_SQL = (
    "CASE WHEN account_num IS NULL OR bic IS NULL OR is_corr IS NULL THEN NULL "
    f"WHEN {_DIGITS.format(c='account_num', n=20)} AND {_DIGITS.format(c='bic', n=9)} AND starts_with(bic, '04') "
    f"THEN ({_wsum(_KEY_STRING, [idn.ACCOUNT_WEIGHTS[i % 3] for i in range(23)])}) % 10 = 0 ELSE false END"
)
BALANCE_RULE_SQL = (
    "CASE WHEN account_num IS NULL OR balance_account_cd IS NULL THEN NULL "
    f"ELSE {_DIGITS.format(c='account_num', n=20)} AND {_DIGITS.format(c='balance_account_cd', n=5)} "
    "AND substr(account_num, 1, 5) = balance_account_cd END"
)
CURRENCY_RULE_SQL = (
    "CASE WHEN account_num IS NULL OR cur_cd IS NULL THEN NULL "
    f"ELSE {_DIGITS.format(c='account_num', n=20)} AND {_DIGITS.format(c='cur_cd', n=3)} "
    "AND substr(account_num, 6, 3) = cur_cd END"
)

INN_CHECK_SQL = f"SELECT account_id, inn, {INN_RULE_SQL} AS inn_valid FROM accounts"
ACCOUNT_KEY_CHECK_SQL = f"SELECT account_id, {ACCOUNT_KEY_RULE_SQL} AS key_valid FROM accounts"
BALANCE_ACCOUNT_CHECK_SQL = f"SELECT account_id, {BALANCE_RULE_SQL} AS balance_valid FROM accounts"
CURRENCY_CHECK_SQL = f"SELECT account_id, {CURRENCY_RULE_SQL} AS currency_valid FROM accounts"

_OUTCOMES_SQL = f"""outcomes AS (
    SELECT *, 'inn' AS rule, {INN_RULE_SQL} AS ok FROM accounts
    UNION ALL SELECT *, 'account_key', {ACCOUNT_KEY_RULE_SQL} FROM accounts
    UNION ALL SELECT *, 'balance_account', {BALANCE_RULE_SQL} FROM accounts
    UNION ALL SELECT *, 'currency', {CURRENCY_RULE_SQL} FROM accounts
)"""
ACCOUNT_VIOLATIONS_SQL = f"""WITH {_OUTCOMES_SQL}
SELECT account_id, rule, account_num, bic, is_corr, cur_cd, balance_account_cd, inn FROM outcomes WHERE ok = false"""
ACCOUNT_RULE_SUMMARY_SQL = f"""WITH {_OUTCOMES_SQL}
SELECT rule, count(*) FILTER (WHERE ok) AS passed, count(*) FILTER (WHERE NOT ok) AS failed,
       count(*) FILTER (WHERE ok IS NULL) AS unknown FROM outcomes GROUP BY rule"""
DUPLICATE_ACCOUNT_NUMBERS_SQL = """SELECT account_num, count(*) AS accounts FROM accounts
WHERE account_num IS NOT NULL GROUP BY account_num HAVING count(*) >= 2"""
