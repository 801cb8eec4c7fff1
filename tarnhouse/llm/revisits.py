"""Resolve "not modified" WARC revisit records to the original response content.

When a server answers a crawler with 304, the WARC file gets a revisit record with headers and no
body. Its content comes from the latest earlier full response for the same canonical URL, provided
that their cache validators match. The revisit's headers then update the stored headers, as in an
HTTP cache (RFC 9111, sections 3.2 and 4.3.4). The as-of join runs on keys only; payloads are joined
once, at the end.

Each revisit produces one row, including duplicates, with one of these ``resolution`` values:

- ``resolved``: the row has the response's ``payload`` and the merged ``http_headers``.
- ``validator_mismatch``: the server validated a different version than the archived one.
- ``no_common_validator``: an ETag or Last-Modified date exists, but neither is on both records.
- ``no_earlier_response``: there is no strictly earlier response with status 200.
- ``incomplete``: the revisit has no date or no HTTP URL. Responses missing either are never used.

Ties between responses with the same timestamp go to the greatest ``record_id``. Null headers and
null payloads are treated as empty. Payloads are never truncated, and empty input produces empty
output.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarnhouse.functions.sql import prevent_inlining
from tarnhouse.operators.modelling import union_all
from tarnhouse.operators.skew import lookup_join
from tarnhouse.runtime import materialize

NOT_MODIFIED_PROFILE = "/revisit/server-not-modified"
# Headers that a 304 must not update: hop-by-hop headers and those that describe the body.
PROTECTED_HEADERS = (
    "connection",
    "keep-alive",
    "proxy-authenticate",
    "proxy-authentication-info",
    "proxy-authorization",
    "proxy-connection",
    "te",
    "trailer",
    "transfer-encoding",
    "upgrade",
    "content-digest",
    "content-encoding",
    "content-length",
    "content-md5",
    "content-range",
    "content-type",
)
# Query parameters used only for traffic attribution.
TRACKING_PARAMETERS = r"(?i)^(utm_\w+|fbclid|gclid|msclkid)(=|$)"

# A URL's history is split into nested time buckets of 1, 1,000 and 1,000,000 seconds.
_TIME_STEPS = (1_000_000, 1_000, 1_000)
_URL = r"(?is)^https?://(?:[^/?#]*@)?(?:www\.)?([^/?#]+)([^?#]*)(?:\?([^#]*))?"
_STATUS_LINE = r"^HTTP/\S+ (\d{3})"
# Composite key that uniquely identifies a full response.
_VERSION = ["url", "response_at", "content"]
_VERSION_COLUMNS = ("response.at AS response_at", "response.content")


def parse_records(raw_df: DataFrame) -> DataFrame:
    """Parse each binary WARC ``record`` into the columns that :func:`resolve_revisits` expects.

    These are ``record_id``, ``warc_type``, ``profile``, ``target_uri``, ``warc_date``,
    ``http_status``, ``http_headers`` (an array of ``name`` and ``value`` structs) and ``payload``.
    Missing or malformed values become null.
    """

    def warc_field(name: str) -> Column:
        value = F.regexp_extract("warc_head", rf"(?im)^{name}:[ \t]*<?([^\r\n>]*)", 1)
        return F.nullif(F.rtrim(value), F.lit(""))

    # Latin-1 has one character per byte, so the lengths of the two header blocks are byte offsets.
    header_blocks = F.split(
        F.substring_index(F.decode("record", "ISO-8859-1"), "\r\n\r\n", 2), "\r\n\r\n"
    )
    warc_bytes, http_bytes = (F.length(F.get("heads", i)) + 4 for i in range(2))
    http_head = F.regexp_replace(F.get("heads", 1), r"\r\n[ \t]+", " ")
    headers = F.transform(
        F.regexp_extract_all(http_head, F.lit(r"\r\n([^:\r\n]+:[^\r\n]*)")),
        lambda line: F.struct(
            F.substring_index(line, ":", 1).alias("name"),
            F.btrim(F.substr(line, F.instr(line, ":") + 1), F.lit(" \t")).alias(
                "value"
            ),
        ),
    )
    warc_head = F.make_valid_utf8(
        F.substr("record", F.lit(1), warc_bytes).cast("string")
    )
    body_bytes = warc_field("Content-Length").try_cast("int") - http_bytes
    return (
        raw_df.select("record", prevent_inlining(header_blocks).alias("heads"))
        .withColumn("warc_head", prevent_inlining(warc_head))
        .select(
            warc_field("WARC-Record-ID").alias("record_id"),
            F.lower(warc_field("WARC-Type")).alias("warc_type"),
            warc_field("WARC-Profile").alias("profile"),
            warc_field("WARC-Target-URI").alias("target_uri"),
            warc_field("WARC-Date").try_cast("timestamp").alias("warc_date"),
            F.regexp_extract(http_head, _STATUS_LINE, 1)
            .try_cast("int")
            .alias("http_status"),
            headers.alias("http_headers"),
            F.substr("record", warc_bytes + http_bytes + 1, body_bytes).alias(
                "payload"
            ),
        )
    )


def canonical_url(url: Column) -> Column:
    """Return the canonical form of a URL, or null if it is not an HTTP(S) URL.

    Strips the scheme, user info, ``www.``, default port, fragment and tracking parameters,
    lowercases the host and sorts the remaining query parameters.
    """
    host, path, query = (
        F.regexp_extract(F.trim(url), _URL, group) for group in (1, 2, 3)
    )
    parameters = F.filter(
        F.split(query, "&"), lambda p: (p != "") & ~p.rlike(TRACKING_PARAMETERS)
    )
    return F.concat(
        F.nullif(F.regexp_replace(F.lower(host), r"\.?(:80|:443|:)?$", ""), F.lit("")),
        F.concat_ws(
            "?",
            F.coalesce(F.nullif(path, F.lit("")), F.lit("/")),
            F.nullif(F.array_join(F.sort_array(parameters), "&"), F.lit("")),
        ),
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Resolve each not-modified revisit in ``records``, the output of :func:`parse_records`.

    Returns one row per revisit with its ``record_id``, canonical ``url``, ``warc_date`` and
    ``resolution``, plus the ``response_id`` and ``response_date`` of the candidate response.
    """
    is_revisit = F.expr(
        "warc_type = 'revisit' AND "
        f"coalesce(endswith(profile, '{NOT_MODIFIED_PROFILE}'), http_status = 304)"
    )
    is_full_response = F.expr("warc_type = 'response' AND http_status = 200")
    timestamp_us = F.unix_micros(F.col("warc_date").cast("timestamp"))
    # The hash is a deterministic tiebreaker for responses with the same timestamp and id.
    content_hash = F.xxhash64("record_id", "http_headers", "payload")
    response = F.struct(
        timestamp_us.alias("at"),
        "record_id",
        content_hash.alias("content"),
        "warc_date",
    )
    captures = records.where(is_revisit | is_full_response).select(
        "record_id",
        "warc_date",
        canonical_url(F.col("target_uri")).alias("url"),
        timestamp_us.alias("at"),
        F.when(is_full_response, response).alias("response"),
        F.expr(
            "filter(coalesce(http_headers, array()), h -> h.name IS NOT NULL) AS headers"
        ),
        F.expr("coalesce(payload, X'') AS payload"),
    )

    revisit_headers = F.expr("if(response IS NULL, headers, NULL)")
    capture_index = materialize(
        captures.drop("payload").withColumn("headers", revisit_headers)
    )
    is_complete = "url IS NOT NULL AND at IS NOT NULL"
    latest_response = F.max("response").alias("response")
    timeline = (
        capture_index.where(is_complete).groupBy("url", "at").agg(latest_response)
    )
    revisits = capture_index.where("response IS NULL").drop("response")
    joined = materialize(
        lookup_join(
            revisits.where(is_complete),
            _with_previous_response(timeline, _TIME_STEPS).selectExpr(
                "url", "at", "earlier AS response"
            ),
            ["url", "at"],
            "inner",
        )
    )

    responses = captures.where(f"response IS NOT NULL AND {is_complete}").selectExpr(
        "url", *_VERSION_COLUMNS, "headers AS stored", "payload"
    )
    matched = joined.where("response IS NOT NULL").selectExpr("*", *_VERSION_COLUMNS)
    validated = lookup_join(
        matched, responses.dropDuplicates(_VERSION), _VERSION, "inner"
    ).withColumn("resolution", _check_validators(F.col("stored"), F.col("headers")))
    is_resolved = F.col("resolution") == "resolved"
    return union_all(
        [
            validated,
            joined.where("response IS NULL").selectExpr(
                "*", "'no_earlier_response' resolution"
            ),
            revisits.where(f"NOT ({is_complete})").selectExpr(
                "*", "'incomplete' resolution"
            ),
        ]
    ).select(
        "record_id",
        "url",
        "warc_date",
        "resolution",
        F.col("response.record_id").alias("response_id"),
        F.col("response.warc_date").alias("response_date"),
        F.when(is_resolved, _merge_headers(F.col("stored"), F.col("headers"))).alias(
            "http_headers"
        ),
        F.when(is_resolved, F.col("payload")).alias("payload"),
    )


def _with_previous_response(
    timeline: DataFrame, bucket_sizes: Sequence[int]
) -> DataFrame:
    """Add the latest preceding ``response`` as ``earlier``, given one row per URL and timestamp.

    To limit skew, each window partition holds one time bucket of at most ``bucket_sizes[0]`` rows
    rather than a URL's whole history. The latest response before a bucket is found recursively,
    with each bucket aggregated to one row.
    """
    preceding = Window.orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    if not bucket_sizes:
        return timeline.withColumn(
            "earlier", F.max("response").over(preceding.partitionBy("url"))
        )

    bucketed = timeline.withColumn(
        "stretch", F.expr(f"(at - pmod(at, {bucket_sizes[0]})) DIV {bucket_sizes[0]}")
    )
    per_bucket = (
        bucketed.groupBy("url", "stretch")
        .agg(F.max("response"))
        .toDF("url", "at", "response")
    )
    before_bucket = _with_previous_response(per_bucket, bucket_sizes[1:]).selectExpr(
        "url", "at AS stretch", "earlier"
    )
    previous_in_bucket = F.max("response").over(preceding.partitionBy("url", "stretch"))
    joined = bucketed.join(before_bucket, ["url", "stretch"])
    return joined.withColumn("earlier", F.coalesce(previous_in_bucket, "earlier")).drop(
        "stretch"
    )


def _get_header(headers: Column, name: str) -> Column:
    matches = F.filter(headers, lambda header: F.lower(header["name"]) == name)
    return F.trim(F.try_element_at(matches, F.lit(-1))["value"])


def _check_validators(stored_headers: Column, revisit_headers: Column) -> Column:
    """Compare the cache validators and return the resolution status.

    ETags take precedence when both records have one. A strong revisit ETag must match exactly,
    while a weak one matches either the weak or the strong form of the stored ETag.
    """
    old_etag, new_etag = (
        _get_header(headers, "etag") for headers in (stored_headers, revisit_headers)
    )
    old_date, new_date = (
        _get_header(headers, "last-modified")
        for headers in (stored_headers, revisit_headers)
    )
    etags_match = (new_etag == old_etag) | (new_etag == F.concat(F.lit("W/"), old_etag))
    validators_match = F.coalesce(etags_match, new_date == old_date)
    has_no_validators = F.coalesce(old_etag, new_etag, old_date, new_date).isNull()
    return (
        F.when(validators_match | has_no_validators, "resolved")
        .when(~validators_match, "validator_mismatch")
        .otherwise("no_common_validator")
    )


def _merge_headers(stored_headers: Column, revisit_headers: Column) -> Column:
    """Append the revisit's permitted headers, dropping any stored headers with the same names."""
    hop_by_hop = F.split(
        F.lower(F.ifnull(_get_header(revisit_headers, "connection"), F.lit(""))),
        r"\s*,\s*",
    )
    excluded = F.concat(F.lit(list(PROTECTED_HEADERS)), hop_by_hop)
    updates = F.filter(
        revisit_headers,
        lambda header: ~F.array_contains(excluded, F.lower(header["name"])),
    )
    updated_names = F.transform(updates, lambda header: F.lower(header["name"]))
    # Reducing over a single-element array evaluates the names once, not once per stored header.
    unchanged = F.reduce(
        F.array(updated_names),
        stored_headers,
        lambda acc, names: F.filter(
            acc, lambda h: ~F.array_contains(names, F.lower(h["name"]))
        ),
    )
    return F.concat(unchanged, updates)
