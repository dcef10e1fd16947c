"""Russian taxpayer (INN) and bank-account number checks as native column expressions.

Each rule returns NULL when a needed argument is NULL and false for a wrong
length, a character other than the ASCII digits 0-9 (spaces, a trailing newline,
letters, full-width digits) or a failed check.  No Python runs per row: the
checksums are unrolled sums of digit codes, so they stay in generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Published INN check-digit weights: for the 10th digit of a 10-digit number, and for
# the 11th and 12th digits of a 12-digit number.
INN10_WEIGHTS = [2, 4, 10, 3, 5, 9, 4, 6, 8]
INN12_WEIGHTS_11 = [7, 2, 4, 10, 3, 5, 9, 4, 6, 8]
INN12_WEIGHTS_12 = [3, 7, 2, 4, 10, 3, 5, 9, 4, 6, 8]
# Account control-key weights, repeating from the left over the 23-digit string.
ACCOUNT_WEIGHTS = [7, 1, 3]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ascii_digits(s: Column, length: int | None = None) -> Column:
    """True when ``s`` is non-empty and only ASCII digits (of ``length`` characters if given)."""
    ok = (F.length(s) > 0) & ~s.rlike("[^0-9]")
    if length is not None:
        ok = ok & (F.length(s) == length)
    return ok


def digit(s: Column, pos: int) -> Column:
    """The digit at 1-based ``pos``; only meaningful once ``ascii_digits`` holds."""
    return F.ascii(F.substring(s, pos, 1)) - F.lit(48)


def weighted_sum(s: Column, weights: list[int]) -> Column:
    total = F.lit(0)
    for i, w in enumerate(weights, start=1):
        total = total + digit(s, i) * F.lit(w)
    return total


def _check(s: Column, weights: list[int], pos: int) -> Column:
    return F.pmod(F.pmod(weighted_sum(s, weights), F.lit(11)), F.lit(10)) == digit(s, pos)


def inn_valid(inn: Column | str) -> Column:
    s = _col(inn)
    ten = ascii_digits(s, 10) & _check(s, INN10_WEIGHTS, 10)
    twelve = ascii_digits(s, 12) & _check(s, INN12_WEIGHTS_11, 11) & _check(s, INN12_WEIGHTS_12, 12)
    return F.when(s.isNull(), F.lit(None).cast("boolean")).otherwise(
        F.when(F.length(s) == 10, ten).when(F.length(s) == 12, twelve).otherwise(F.lit(False))
    )


def account_key_valid(account_num: Column | str, bic: Column | str, is_corr: Column | str) -> Column:
    acc, b, corr = _col(account_num), _col(bic), _col(is_corr)
    prefix = F.when(corr, F.concat(F.lit("0"), F.substring(b, 5, 2))).otherwise(F.substring(b, 7, 3))
    full = F.concat(prefix, acc)
    weights = [ACCOUNT_WEIGHTS[i % 3] for i in range(23)]
    ok = ascii_digits(acc, 20) & ascii_digits(b, 9) & b.startswith("04")
    checked = F.when(ok, F.pmod(weighted_sum(full, weights), F.lit(10)) == 0).otherwise(F.lit(False))
    return F.when(acc.isNull() | b.isNull() | corr.isNull(), F.lit(None).cast("boolean")).otherwise(checked)


def balance_account_valid(account_num: Column | str, balance_cd: Column | str) -> Column:
    acc, code = _col(account_num), _col(balance_cd)
    ok = ascii_digits(acc, 20) & ascii_digits(code, 5) & (F.substring(acc, 1, 5) == code)
    return F.when(acc.isNull() | code.isNull(), F.lit(None).cast("boolean")).otherwise(ok)


def currency_valid(account_num: Column | str, cur_cd: Column | str) -> Column:
    acc, code = _col(account_num), _col(cur_cd)
    ok = ascii_digits(acc, 20) & ascii_digits(code, 3) & (F.substring(acc, 6, 3) == code)
    return F.when(acc.isNull() | code.isNull(), F.lit(None).cast("boolean")).otherwise(ok)


# ---------------------------------------------------------------- the same rules as SQL functions


def _sql_digits(arg: str, n: int) -> str:
    return f"(length({arg}) = {n} AND NOT {arg} RLIKE '[^0-9]')"


def _sql_wsum(expr: str, weights: list[int]) -> str:
    return " + ".join(f"{w} * (ascii(substring({expr}, {i}, 1)) - 48)" for i, w in enumerate(weights, 1))


def _sql_check(arg: str, weights: list[int], pos: int) -> str:
    return f"pmod(pmod({_sql_wsum(arg, weights)}, 11), 10) = ascii(substring({arg}, {pos}, 1)) - 48"


_ACC_KEY = "concat(CASE WHEN is_corr THEN concat('0', substring(bic, 5, 2)) ELSE substring(bic, 7, 3) END, acc_num)"

SQL_FUNCTIONS = {
    "is_inn": (
        "inn STRING",
        f"CASE WHEN inn IS NULL THEN NULL "
        f"WHEN {_sql_digits('inn', 10)} THEN {_sql_check('inn', INN10_WEIGHTS, 10)} "
        f"WHEN {_sql_digits('inn', 12)} THEN {_sql_check('inn', INN12_WEIGHTS_11, 11)} AND {_sql_check('inn', INN12_WEIGHTS_12, 12)} "
        f"ELSE false END",
    ),
    "is_correct_acc_num": (
        "acc_num STRING, bic STRING, is_corr BOOLEAN",
        f"CASE WHEN acc_num IS NULL OR bic IS NULL OR is_corr IS NULL THEN NULL "
        f"WHEN {_sql_digits('acc_num', 20)} AND {_sql_digits('bic', 9)} AND startswith(bic, '04') "
        f"THEN pmod({_sql_wsum(_ACC_KEY, [ACCOUNT_WEIGHTS[i % 3] for i in range(23)])}, 10) = 0 ELSE false END",
    ),
    "is_correct_ba_in_acc_num": (
        "acc_num STRING, bal_acc_num STRING",
        f"CASE WHEN acc_num IS NULL OR bal_acc_num IS NULL THEN NULL "
        f"ELSE {_sql_digits('acc_num', 20)} AND {_sql_digits('bal_acc_num', 5)} AND substring(acc_num, 1, 5) = bal_acc_num END",
    ),
    "is_correct_cur_in_acc_num": (
        "acc_num STRING, cur_cd STRING",
        f"CASE WHEN acc_num IS NULL OR cur_cd IS NULL THEN NULL "
        f"ELSE {_sql_digits('acc_num', 20)} AND {_sql_digits('cur_cd', 3)} AND substring(acc_num, 6, 3) = cur_cd END",
    ),
}


def register_sql_functions(spark) -> None:
    """Register the four rules as temporary SQL functions of the session (SQL-bodied, no Python)."""
    for name, (args, body) in SQL_FUNCTIONS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({args}) RETURNS BOOLEAN RETURN {body}")
