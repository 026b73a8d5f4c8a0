"""Strict date parsing. Invalid input returns null, and results are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    date_from_unix_date,
    floor,
    lit,
    substring_index,
    unix_seconds,
    when,
)

_SECONDS_PER_DAY = 86_400

# Spark's casts accept padding and missing digits, so a regex validates the format before the cast validates the date.
_DAY = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME = r"([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?"
_OFFSET = r"(Z|[+-]\d\d:[0-5]\d)"


def iso_day(text: Column) -> Column:
    """Parse a date in strict ``yyyy-MM-dd`` format."""
    return when(text.rlike(rf"\A{_DAY}\z"), text.try_cast("date"))


def year_day_month(text: Column) -> Column:
    """Parse a date in strict ``yy.dd.MM`` format, assuming the years 2000 to 2099."""
    year, day, month = (text.substr(start, 2) for start in (1, 4, 7))
    iso = concat_ws("-", concat(lit("20"), year), month, day)
    return when(text.rlike(r"\A\d\d\.\d\d\.\d\d\z"), iso.try_cast("date"))


def iso_instant(text: Column) -> Column:
    """Parse a ``yyyy-MM-ddTHH:mm:ss`` timestamp with up to six fractional digits and a required ``Z`` or offset."""
    return when(text.rlike(rf"\A{_DAY}T{_TIME}{_OFFSET}\z"), text.try_cast("timestamp"))


def utc_day(timestamp: Column) -> Column:
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def month_label(date: Column) -> Column:
    """Format a date as ``yyyy-MM``."""
    return substring_index(date.cast("string"), "-", 2)
