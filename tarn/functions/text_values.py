"""Parsing of numbers and booleans from strings, and column type inference."""

from decimal import Decimal
from enum import IntFlag

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, when

# These patterns behave the same in Spark and Arrow. Arrow's case-insensitive mode would also match non-ASCII letters.
_INTEGER = r"\A[+-]?\d+\z"
_NUMBER = r"\A[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\z"
_BOOLEAN = r"\A([Tt][Rr][Uu][Ee]|[Ff][Aa][Ll][Ss][Ee])\z"
# Integers with up to this many digits always fit in 64 bits.
_SAFE_DIGITS = 18


class ValueKind(IntFlag):
    """Kinds of value observed in a column. Flags are merged across rows, files and runs with a bitwise OR."""

    NOTHING = 0
    MISSING = 1
    INTEGER = 2
    NUMBER = 4
    BOOLEAN = 8
    TEXT = 16


# A column gets the first type that supports all of its kinds, falling back to string.
_TYPES = (
    ("string", ValueKind.NOTHING),
    ("double", ValueKind.MISSING),
    ("bigint", ValueKind.MISSING | ValueKind.INTEGER),
    ("double", ValueKind.MISSING | ValueKind.INTEGER | ValueKind.NUMBER),
    ("boolean", ValueKind.MISSING | ValueKind.BOOLEAN),
)

KIND_OF_TYPE = {
    "bigint": ValueKind.INTEGER,
    "double": ValueKind.NUMBER,
    "boolean": ValueKind.BOOLEAN,
    "string": ValueKind.TEXT,
}


def infer_kinds(values: pa.StringArray) -> np.ndarray:
    """Infer each value's ``ValueKind``. Values are not trimmed, and integers that overflow 64 bits are ``NUMBER``."""

    def filter_by_regex(pattern: str, indices: np.ndarray) -> np.ndarray:
        return indices[
            _is_true(pc.match_substring_regex(values.take(indices), pattern))
        ]

    # Fast path: digit-only values and values that start with a letter skip the numeric regexes.
    length = pc.binary_length(values).fill_null(0).to_numpy()
    is_integer = _is_true(pc.ascii_is_decimal(values))
    may_be_number = _is_true(pc.less(values, "A"))
    number_idx = filter_by_regex(_NUMBER, np.flatnonzero(may_be_number & ~is_integer))
    is_integer[filter_by_regex(_INTEGER, number_idx)] = True
    long_integer_idx = np.flatnonzero(is_integer & (length > _SAFE_DIGITS))
    overflows = [
        not -(2**63) <= Decimal(text) < 2**63
        for text in values.take(long_integer_idx).to_pylist()
    ]

    kinds = np.full(len(values), ValueKind.TEXT, np.int8)
    kinds[_is_true(values.is_null())] = ValueKind.MISSING
    kinds[
        filter_by_regex(
            _BOOLEAN, np.flatnonzero(~may_be_number & (length <= len("false")))
        )
    ] = ValueKind.BOOLEAN
    kinds[number_idx] = ValueKind.NUMBER
    kinds[is_integer] = ValueKind.INTEGER
    kinds[long_integer_idx[overflows]] = ValueKind.NUMBER
    return kinds


def narrowest_type(kinds: int) -> str:
    """Return the narrowest column type that supports all of ``kinds``."""
    return next(
        (name for name, supported in _TYPES if kinds | supported == supported), "string"
    )


def compatible_kinds(kinds: int) -> int:
    """Return the kinds that ``narrowest_type(kinds)`` supports. This changes only when a column must be widened."""
    return next(
        (supported for _, supported in _TYPES if kinds | supported == supported),
        ValueKind.TEXT,
    ).value


def narrowest_type_expr(kinds: Column) -> Column:
    """Column expression equivalent of ``narrowest_type``."""
    candidates = [
        when(kinds.bitwiseOR(supported.value) == supported.value, name)
        for name, supported in _TYPES
    ]
    return coalesce(*candidates, lit("string"))


def parse(text: Column, data_type: str) -> Column:
    """Parse ``text`` as ``bigint``, ``double``, ``boolean`` or ``string``, returning null for malformed values."""
    if data_type == "string":
        return text
    pattern = {"bigint": _INTEGER, "double": _NUMBER, "boolean": _BOOLEAN}[data_type]
    return when(text.rlike(pattern), text.try_cast(data_type))


def convert(value: Column, source_type: str, target_type: str) -> Column:
    """Cast a possibly widened column to the type its consumer expects.

    A single ``12.5`` or ``about 9`` widens an entire integer column. This recovers the remaining integers,
    including those now stored as ``12.0``, and returns null for values that ``target_type`` cannot represent.
    """
    if source_type == target_type:
        return value
    if (source_type, target_type) == ("bigint", "double"):
        return value.cast("double")
    text = value.cast("string")
    if target_type != "bigint":
        return parse(text, target_type)
    number = parse(text, "double")
    fits_bigint = (number % 1 == 0) & (F.abs(number) < 2.0**63)
    return coalesce(parse(text, "bigint"), when(fits_bigint, number.try_cast("bigint")))


def _is_true(mask: pa.BooleanArray) -> np.ndarray:
    return mask.fill_null(False).to_numpy(zero_copy_only=False)
