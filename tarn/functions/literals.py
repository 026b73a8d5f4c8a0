"""Helpers for converting Python strings to SQL literals."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr


def sql_text(text: str) -> str:
    """Quote ``text`` as a SQL string literal. Dollar signs are escaped to prevent Spark's ``${...}`` substitution."""
    return (
        "'"
        + text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def text_array(texts: Iterable[str]) -> Column:
    return expr(f"CAST(array({', '.join(map(sql_text, texts))}) AS array<string>)")
