"""Resolve "server not modified" revisit records in web archives (WARC 1.1) to their original responses.

A crawler that receives 304 Not Modified stores only that response's headers. The content comes from the latest earlier
full response for the same resource, provided the validators match. The headers come from that response too, updated
as an HTTP cache would update them (RFC 9111, sections 3.2 and 4.3.4).

Input schema:

===============  ==========================================================
``record_id``    WARC-Record-ID
``warc_type``    WARC-Type: ``response``, ``revisit`` or any other
``target_uri``   WARC-Target-URI
``warc_date``    WARC-Date, as a timestamp
``profile``      WARC-Profile
``truncated``    WARC-Truncated; null for a complete record
``http_head``    the HTTP status line and header lines, as text
``payload``      the HTTP body; only ``with_payloads`` reads it
===============  ==========================================================
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    array_remove,
    arrays_zip,
    ceil,
    coalesce,
    col,
    concat,
    count,
    create_map,
    explode,
    get,
    isnull,
    lit,
    lower,
    pmod,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sequence,
    split,
    struct,
    transform,
    trim,
    when,
    xxhash64,
)

from tarn.llm.urls import canonicalize_url
from tarn.operators.joins import broadcast_if_small, with_group_summary
from tarn.operators.ordered import with_last_non_null
from tarn.scratch import spill

RESOLVED = "resolved"

# Header fields that a 304 never updates: those describing the stored bytes, and hop-by-hop fields.
_STORED_BYTES_FIELDS = (
    "content-length",
    "content-encoding",
    "content-range",
    "content-md5",
    "content-digest",
)
_CONNECTION_FIELDS = (
    "connection",
    "keep-alive",
    "te",
    "trailer",
    "transfer-encoding",
    "upgrade",
)
_PROXY_PREFIX = "proxy-"

_FIELD = r"(?md)^([!#$%&'*+.^_`|~0-9A-Za-z-]+)[ \t]*:[ \t]*([^\r\n]*[^\s]|)"


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Match each not-modified revisit to its original response.

    Returns one row per revisit with ``record_id``, ``target_uri``, ``warc_date``, ``url`` and ``outcome``.

    A full response has status 200 and is not truncated. The candidate is the latest strictly earlier full response with
    the same canonical ``url``, with ties broken by the greatest id. It is returned as ``response_id`` and
    ``response_date``. ETags are compared if both records have one, otherwise Last-Modified. The outcome is
    ``resolved``, ``validator_mismatch``, ``no_common_validator`` or ``no_earlier_response``; the last also covers
    revisits without a usable URL or date. Only resolved rows have the merged ``headers``.

    Responses without an id, URL or date are never candidates, duplicate revisits are preserved, and other columns are
    ignored. The as-of join runs as a scan over evenly sized partitions, so it tolerates any skew in the URLs.
    """
    status = regexp_extract("http_head", r"\AHTTP/\S+[ \t]+(\d{3})", 1)
    kind = lower(trim("warc_type"))
    not_modified = coalesce(
        col("profile").rlike(r"/revisit/server-not-modified>?\s*$"), status == "304"
    )
    is_revisit = (kind == "revisit") & not_modified
    is_full = (
        (kind == "response")
        & (status == "200")
        & col("truncated").isNull()
        & col("record_id").isNotNull()
    )

    base_cols = ["record_id", "target_uri", "warc_date"]
    url = canonicalize_url(col("target_uri")).alias("url")
    events = records.filter(is_revisit | is_full).select(
        *base_cols, url, "http_head", (kind == "response").alias("is_full")
    )
    is_candidate = (
        col("is_full") & col("url").isNotNull() & col("warc_date").isNotNull()
    )
    response = when(is_candidate, struct("record_id", "warc_date", "http_head"))
    # Revisits sort first on equal timestamps, so they match only strictly earlier responses.
    order_cols = ["warc_date", "is_full", "record_id", "http_head"]
    revisits = with_last_non_null(spill(events), ["url"], order_cols, response).filter(
        "NOT is_full"
    )

    parsed = revisits.select(
        *base_cols,
        "url",
        col("latest.record_id").alias("response_id"),
        col("latest.warc_date").alias("response_date"),
        parse_header_fields(col("latest.http_head")).alias("stored"),
        parse_header_fields(col("http_head")).alias("fresh"),
    )
    with_outcome = parsed.withColumns(
        {
            "outcome": _revalidation_outcome(),
            "per_connection": _connection_options(col("fresh")),
        }
    )
    with_outcome = with_outcome.withColumn("updates", F.filter("fresh", _is_updatable))
    updated_names = transform("updates", _field_name)
    merged = concat(
        F.filter(
            "stored", lambda field: ~array_contains(updated_names, _field_name(field))
        ),
        "updates",
    )
    headers = when(col("outcome") == RESOLVED, merged).alias("headers")
    return with_outcome.select(
        *base_cols, "url", "outcome", "response_id", "response_date", headers
    )


def with_payloads(
    revisits: DataFrame, records: DataFrame, revisits_per_copy: int = 100
) -> DataFrame:
    """Add the response's ``payload`` to the output of ``resolve_revisits``; unresolved rows get null.

    The join is salted: each payload is replicated once per ``revisits_per_copy`` revisits that reference it, which
    spreads a hot key over many tasks. Responses with duplicate ids are deduplicated by taking the greatest payload.
    """
    revisits = spill(
        revisits.withColumn(
            "wanted", when(col("outcome") == RESOLVED, col("response_id"))
        )
    )
    num_copies = ceil(count("*") / revisits_per_copy).alias("copies")
    copy_counts = broadcast_if_small(
        revisits.filter("wanted IS NOT NULL").groupBy("wanted").agg(num_copies)
    )
    payloads = (
        records.filter(lower(trim("warc_type")) == "response")
        .select(col("record_id").alias("wanted"), "payload")
        .join(copy_counts, "wanted")
        .withColumn("copy", explode(sequence(lit(0), col("copies") - 1)))
        .repartition("wanted", "copy")
        .groupBy("wanted", "copy")
        .agg(F.max("payload").alias("payload"))
    )
    salt = pmod(xxhash64("record_id", "warc_date"), "copies")
    salted = with_group_summary(revisits, ["wanted"], [num_copies]).withColumn(
        "copy", salt
    )
    return salted.join(payloads, ["wanted", "copy"], "left").drop(
        "wanted", "copy", "copies"
    )


def parse_header_fields(http_head: Column) -> Column:
    """Parse headers into ordered ``name``/``value`` structs, joining folded lines. Null gives an empty array."""
    unfolded = regexp_replace(coalesce(http_head, lit("")), r"\r?\n[ \t]+", " ")
    names, values = (
        regexp_extract_all(unfolded, lit(_FIELD), group) for group in (1, 2)
    )
    return arrays_zip(names, values).cast("array<struct<name: string, value: string>>")


def _field_name(field: Column) -> Column:
    return lower(field["name"])


def _field_values(fields: Column | str, name: str) -> Column:
    return F.filter(fields, lambda field: _field_name(field) == name)["value"]


def _connection_options(fields: Column) -> Column:
    """Return the additional field names that the Connection header declares as hop-by-hop."""
    return split(
        lower(array_join(_field_values(fields, "connection"), ",")), r"\s*,\s*"
    )


def _is_updatable(field: Column) -> Column:
    name = _field_name(field)
    is_excluded = name.isin(
        *_STORED_BYTES_FIELDS, *_CONNECTION_FIELDS
    ) | name.startswith(_PROXY_PREFIX)
    return ~is_excluded & ~array_contains("per_connection", name)


def _revalidation_outcome() -> Column:
    """Compare the revisit's validators with the stored response's and return the outcome.

    A strong ETag on the revisit matches only the same strong ETag; a weak one matches either form.
    """
    (stored_etag, stored_date), (fresh_etag, fresh_date) = (
        [
            get(array_remove(_field_values(fields, name), ""), 0)
            for name in ("etag", "last-modified")
        ]
        for fields in ("stored", "fresh")
    )
    is_match = coalesce(
        fresh_etag.isin(stored_etag, concat(lit("W/"), stored_etag)),
        fresh_date == stored_date,
    )
    # Use a map lookup so that the validators are extracted only once.
    outcome = create_map(
        lit(True), lit(RESOLVED), lit(False), lit("validator_mismatch")
    )[is_match]
    return coalesce(
        when(isnull("response_id"), "no_earlier_response"),
        outcome,
        lit("no_common_validator"),
    )
