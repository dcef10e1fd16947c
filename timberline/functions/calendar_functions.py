"""Calendar table functions for SQL: working days, and quotes carried forward onto them."""

from __future__ import annotations

from pyspark.sql import DataFrame

QUOTES_VIEW = "calendar_quotes"

WORKING_CALENDAR = """CREATE OR REPLACE TEMPORARY FUNCTION working_calendar(first_day DATE, last_day DATE)
RETURNS TABLE (dday DATE, weekday STRING)
RETURN SELECT d, date_format(d, 'EEEE')
FROM (SELECT explode(CASE WHEN first_day <= last_day THEN sequence(first_day, last_day) ELSE array() END) AS d)
WHERE weekday(d) < 5"""

# Of a day's quotes the latest counts, then the larger id.  Listed codes without quotes have NULL values.
FILLED_CALENDAR = """CREATE OR REPLACE TEMPORARY FUNCTION {function}(first_day DATE, last_day DATE, {argument})
RETURNS TABLE (code STRING, dday DATE, value DOUBLE, weekday STRING)
RETURN WITH counted AS (
    SELECT code, CAST(quote_dttm AS DATE) AS dday, max_by(value, struct(quote_dttm, id)) AS value
    FROM {quotes}
    WHERE {asked} AND CAST(quote_dttm AS DATE) BETWEEN first_day AND last_day
    GROUP BY ALL
), wanted AS (
    {wanted}
)
SELECT wanted.code, days.dday, last_value(counted.value) IGNORE NULLS OVER (PARTITION BY wanted.code ORDER BY days.dday), days.weekday
FROM wanted CROSS JOIN working_calendar(first_day, last_day) days
LEFT JOIN counted ON counted.code = wanted.code AND counted.dday = days.dday
WHERE wanted.code IS NOT NULL"""

CODE_CALENDAR = FILLED_CALENDAR.format(
    function="code_calendar", argument="one_code STRING", quotes=QUOTES_VIEW, asked="code = one_code", wanted="SELECT one_code AS code"
)
CODES_CALENDAR = FILLED_CALENDAR.format(
    function="codes_calendar", argument="codes ARRAY<STRING>", quotes=QUOTES_VIEW,
    asked="(codes IS NULL OR array_contains(codes, code))",
    wanted=f"SELECT explode(codes) AS code UNION SELECT code FROM {QUOTES_VIEW} WHERE codes IS NULL",
)


def register_calendar_functions(quotes: DataFrame) -> None:
    """Make three table functions known to the session's SQL, over ``quotes`` (id, code, quote_dttm, value).

    ``working_calendar(first, last)`` lists Mondays to Fridays, both ends included.
    ``code_calendar(first, last, code)`` gives one code's latest quote since ``first`` for each of
    those days, and ``codes_calendar(first, last, codes)`` those of a list of codes; a NULL list
    stands for all codes.  Arguments are the same for all rows of a query: they can't be
    columns of another table.
    """
    quotes.createOrReplaceTempView(QUOTES_VIEW)
    for function in (WORKING_CALENDAR, CODES_CALENDAR, CODE_CALENDAR):
        quotes.sparkSession.sql(function)
