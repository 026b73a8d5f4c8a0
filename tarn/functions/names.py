"""Table and column name helpers. Headers may contain spaces, slashes and dots, so identifiers are always quoted."""

import re
from collections import Counter
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import col

_TABLE_NAME = "[A-Za-z_][A-Za-z0-9_]*"


def quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Return the column with this exact name, without treating dots as struct field access."""
    return col(quote_identifier(name))


def columns(names: Iterable[str]) -> list[str]:
    """Quote column names for use in ``select``, ``groupBy`` and similar methods."""
    return [quote_identifier(name) for name in names]


def is_table_name(name: str) -> bool:
    """Return whether ``name`` has only ASCII letters, digits and underscores and does not start with a digit."""
    return re.fullmatch(_TABLE_NAME, name) is not None


def is_valid_table_name(text: Column) -> Column:
    """Column expression equivalent of ``is_table_name``."""
    return text.rlike(rf"\A{_TABLE_NAME}\z")


def distinct_column_names(
    header: Sequence[str], reserved: Iterable[str] = ()
) -> list[str]:
    """Deduplicate CSV header names case-insensitively, to match how Spark resolves columns.

    Empty, duplicate and reserved names get their position appended, as in Spark's CSV reader; others are unchanged:
    ``a,a,,b.c`` becomes ``a0, a1, _c2, b.c``.
    """
    name_counts = Counter(name.lower() for name in [*header, *reserved])
    used_names = set(name_counts)
    names = []
    for position, name in enumerate(header):
        if not name or name_counts[name.lower()] > 1:
            name = f"{name or '_c'}{position}"
            while name.lower() in used_names:
                name += "_"
            used_names.add(name.lower())
        names.append(name)
    return names
