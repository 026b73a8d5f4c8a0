"""Column expressions for extracting hosts from URLs and canonicalizing URLs."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    concat,
    left,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    sort_array,
    split,
    substr,
    transform,
    trim,
    try_url_decode,
    upper,
    when,
)

_URL_PATTERN = (
    r"^\s*<?(?:([A-Za-z][A-Za-z0-9+.-]*)://)?"
    r"(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:>\s]*)(?::(\d*))?"
    r"([^?#>]*)(?:\?([^#>]*))?"
)
_SCHEME, _HOST, _PORT, _PATH, _QUERY = range(1, 6)
_EMPTY_OR_TRACKING_PARAM_PATTERN = (
    r"(?i)^(?:$|(?:utm_[a-z]+|gclid|fbclid|msclkid)(?:=|$))"
)
_PERCENT_ESCAPE_PATTERN = "%[0-9A-F]{2}"
# Percent-encoded unreserved characters (letters, digits and - . _ ~), which are safe to decode.
_UNRESERVED_ESCAPE_PATTERN = "%(?:[46][1-9A-F]|[57][0-9A]|3[0-9]|2D|2E|5F|7E)"


def extract_host(url: Column) -> Column:
    """Return the lowercase host without a leading ``www.`` or trailing dot, or null if there is no host."""
    return nullif(
        regexp_replace(
            lower(regexp_extract(url, _URL_PATTERN, _HOST)), r"^www\.|\.$", ""
        ),
        lit(""),
    )


def canonicalize_url(url: Column) -> Column:
    """Return the canonical form of a URL, in the style of web archive indexes, or null if there is no host.

    Drops the scheme, user info, default port, fragment and tracking parameters, and sorts the remaining parameters.
    Path case and trailing slashes are preserved. Escapes and dot segments are normalized per RFC 3986, section 6.2.2.
    """
    scheme, port, path, query = (
        regexp_extract(trim(url), _URL_PATTERN, group)
        for group in (_SCHEME, _PORT, _PATH, _QUERY)
    )
    path = _remove_dot_segments(_normalize_percent_encoding(path))
    query = _normalize_percent_encoding(query)
    default_port = when(lower(scheme) == "https", "443").otherwise("80")
    parameters = sort_array(
        F.filter(
            split(query, "&"),
            lambda parameter: ~parameter.rlike(_EMPTY_OR_TRACKING_PARAM_PATTERN),
        )
    )
    return concat(
        extract_host(url),
        when(port.isin(lit(""), default_port), "").otherwise(concat(lit(":"), port)),
        path,
        regexp_replace(array_join(parameters, "&"), "^(?=.)", "?"),
    )


def _normalize_percent_encoding(text: Column) -> Column:
    """Decode unreserved characters and uppercase all other escapes. Malformed escapes are left unchanged."""

    def normalize_escape(token: Column) -> Column:
        prefix = upper(left(token, lit(3)))
        normalized = when(
            prefix.rlike(_UNRESERVED_ESCAPE_PATTERN), try_url_decode(prefix)
        ).when(prefix.rlike(_PERCENT_ESCAPE_PATTERN), prefix)
        return coalesce(concat(normalized, substr(token, lit(4))), token)

    return array_join(transform(split(text, "(?=%)"), normalize_escape), "")


def _remove_dot_segments(path: Column) -> Column:
    """Resolve ``.`` and ``..`` segments. A path that is empty or ends in a dot segment gets a trailing slash."""

    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = regexp_replace(acc, r"/[^/]*\z", "")
        child = concat(acc, lit("/"), segment)
        return when(segment == "..", parent).when(segment == ".", acc).otherwise(child)

    relative_path = regexp_replace(regexp_replace(path, r"/\.\.?\z", "$0/"), "^/", "")
    return aggregate(split(relative_path, "/"), lit(""), apply_segment)
