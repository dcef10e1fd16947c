"""Row fingerprints: SHA-256 over the text of chosen columns.

The text joins each column's value with a unit separator (U+001F), so that
``(1, 23)`` and ``(12, 3)`` differ.  NULL is written as a fixed token, timestamps
as 'yyyy-MM-dd HH:mm:ss' in UTC and booleans as 'true' / 'false'.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SEPARATOR = "\x1f"
NULL_TOKEN = "^*$^&"


def column_text(dtype: T.DataType, c: Column, null_token: str = NULL_TOKEN) -> Column:
    """Text of one value as fingerprints write it."""
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        text = F.date_format(c, "yyyy-MM-dd HH:mm:ss")
    elif isinstance(dtype, T.ArrayType):
        text = F.concat(F.lit("{"), F.array_join(c.cast("array<string>"), ",", "NULL"), F.lit("}"))
    else:
        text = c.cast("string")
    return F.coalesce(text, F.lit(null_token))


def row_hash(df: DataFrame, columns: list[str], sep: str = SEPARATOR, null_token: str = NULL_TOKEN) -> Column:
    """Lower-case hex SHA-256 of the columns' text joined by ``sep``.

    Needs a UTC session for timestamp text (see ``timberline.session.ensure_utc``).
    """
    parts = [column_text(df.schema[c].dataType, F.col(c), null_token) for c in columns]
    return F.sha2(F.concat_ws(sep, *parts), 256)
