"""Resolve the "not modified" revisit records of a web archive to their original responses.

When a server returns 304, a crawler stores a revisit record without a body. The body is recovered
from the latest earlier full response for the same URL, provided that their validators match.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    broadcast,
    coalesce,
    col,
    concat,
    exists,
    get,
    last,
    least,
    lit,
    lower,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
    sort_array,
    spark_partition_id,
    split,
    struct,
    trim,
    when,
)

from farelex.llm.columns import PassthroughColumns
from farelex.operators.checkpoints import checkpoint, checkpoint_as_table
from farelex.operators.lookup import JoinSide

RESOLVED = "resolved"
NO_EARLIER_RESPONSE = "no_earlier_response"
VALIDATOR_MISMATCH = "validator_mismatch"
NO_VALIDATOR = "no_validator"

# Headers that a 304 response may refresh (RFC 9110, section 15.4.5). None describes the body.
REFRESHED_HEADERS = (
    "cache-control",
    "content-location",
    "date",
    "etag",
    "expires",
    "last-modified",
    "vary",
)

_MESSAGE_COLUMNS = ("status", "headers", "payload")
_IDENTITY_COLUMNS = ("record_id", "fetched_at", "payload_digest")
_RESULT_COLUMNS = (
    "canonical_url",
    "resolution",
    "original_record_id",
    "original_fetched_at",
)
_URL_PATTERN = (
    r"\A[\s<]*([A-Za-z][\w+.-]*://)(?:[^/?#]*@)?([^/?#>\s]+)([^?#>]*)\??([^#>]*)"
)
_ORIGIN_PATTERN = r"\A(?:(http:.*?)\.?(?::80)?|(https:.*?)\.?(?::443)?)\z"


def canonicalize_url(url: Column) -> Column:
    """Return the canonical form of a URL, or null if the input is not a URL.

    Lowercases the scheme and host and sorts the query parameters. Removes user info, default ports,
    the host's trailing dot, the fragment and enclosing angle brackets. An empty path becomes ``/``.
    """
    scheme, host, path, query = (
        regexp_extract(trim(url), _URL_PATTERN, i) for i in (1, 2, 3, 4)
    )
    origin = regexp_replace(lower(concat(scheme, host)), _ORIGIN_PATTERN, "$1$2")
    sorted_query = array_join(sort_array(array_remove(split(query, "&"), "")), "&")
    canonical = concat(
        origin, regexp_replace(path, r"\A\z", "/"), lit("?"), sorted_query
    )
    return when(scheme != "", regexp_replace(canonical, r"\?\z", ""))


def get_header(headers: Column, name: str) -> Column:
    """Return the first non-empty value of a header, or null. ``name`` must be lowercase."""
    matches = F.filter(
        headers,
        lambda header: (lower(header["name"]) == name) & (header["value"] != ""),
    )
    return get(matches, 0)["value"]


def resolve_revisits(
    records: DataFrame,
    refreshed_headers: Sequence[str] = REFRESHED_HEADERS,
    require_validator: bool = True,
) -> DataFrame:
    """Return all archive ``records``, resolving not-modified revisits where possible.

    Each such revisit gets a ``resolution``, plus the ``original_record_id`` and
    ``original_fetched_at`` of the latest strictly earlier, complete 200 response for its
    ``canonical_url``. A resolved revisit inherits that response's status, payload and headers, with
    its own ``refreshed_headers`` overriding those of the same name. Other records are unchanged.

    The validator is the ETag (weak comparison), falling back to Last-Modified. Any payload digest
    or record ID that the revisit references must also match. If there is nothing to compare, the
    revisit is resolved only when ``require_validator`` is false.

    Records without a URL or timestamp never match. Timestamp ties are broken by the highest record
    ID. Payloads are never truncated. Duplicate records are preserved, and empty input yields empty
    output. Other columns pass through unless overwritten by a result column of the same name.
    """
    warc_type = lower("warc_type")
    status = col("status")
    is_intact = (
        col("truncated").isNull() & col("error").isNull() & col("payload").isNotNull()
    )
    is_full_response = (warc_type == "response") & (status == 200) & is_intact
    is_not_modified = col("profile").contains("/server-not-modified") | (status == 304)
    is_revisit = warc_type.isin("revisit", "response") & is_not_modified

    passthrough = PassthroughColumns(records, (*_MESSAGE_COLUMNS, *_RESULT_COLUMNS))
    indexed_records = checkpoint_as_table(
        records.select(
            *passthrough.stowed,
            *_MESSAGE_COLUMNS,
            *_IDENTITY_COLUMNS,
            "refers_to",
            canonicalize_url(col("url")).alias("canonical_url"),
            when(is_full_response, "full")
            .when(is_revisit, "revisit")
            .otherwise("other")
            .alias("role"),
            monotonically_increasing_id().alias("row"),
        )
    )
    originals = indexed_records.filter("role = 'full'").select(
        *(
            col(name).alias(f"original_{name}")
            for name in ("row", *_MESSAGE_COLUMNS, *_IDENTITY_COLUMNS)
        )
    )
    matches = checkpoint(_as_of_join_originals(indexed_records))
    revisits = indexed_records.filter("role = 'revisit'").join(matches, "row", "left")
    # Avoid null-key skew: an unmatched revisit joins on its own row ID, which matches no original.
    keyed_revisits = revisits.withColumn(
        "original_row", coalesce("original_row", "row")
    )
    salted_side = JoinSide(matches, ["original_row"], broadcast=False)
    joined = salted_side.on(keyed_revisits).join(originals, "left")
    with_resolution = joined.withColumn(
        "resolution", _resolution_status(require_validator)
    )

    restored_columns = {
        "status": col("original_status"),
        "headers": _merge_headers([name.lower() for name in refreshed_headers]),
        "payload": col("original_payload"),
    }
    is_resolved = col("resolution") == RESOLVED
    updated_revisits = with_resolution.withColumns(
        {
            name: when(is_resolved, value).otherwise(col(name))
            for name, value in restored_columns.items()
        }
    )
    non_revisits = indexed_records.filter("role != 'revisit'")
    all_records = updated_revisits.unionByName(non_revisits, allowMissingColumns=True)
    return all_records.select(
        *passthrough.restored, *_MESSAGE_COLUMNS, *_RESULT_COLUMNS
    )


def _as_of_join_originals(indexed_records: DataFrame) -> DataFrame:
    """As-of join revisits to full responses, returning ``(row, original_row)`` for each match.

    Events are range-partitioned by URL and time, so even a single hot URL spans many tasks.
    A revisit with no preceding response in its partition uses the last one from earlier partitions.
    """
    sort_keys = ["canonical_url", "fetched_at", "is_full", "record_id", "row"]
    eligible = indexed_records.filter("role != 'other'").dropna(
        subset=["canonical_url", "fetched_at"]
    )
    events = eligible.withColumn("is_full", col("role") == "full").select(*sort_keys)
    partitioned = checkpoint(
        events.repartitionByRange(*sort_keys).withColumn("part", spark_partition_id())
    )

    response = when(col("is_full"), struct(*sort_keys))
    last_responses = partitioned.groupBy("part").agg(F.max(response).alias("last"))
    preceding_partitions = Window.orderBy("part").rowsBetween(
        Window.unboundedPreceding, -1
    )
    carryover = last_responses.select(
        "part", F.max("last").over(preceding_partitions).alias("handed_on")
    )

    preceding_rows = Window.partitionBy("part", "canonical_url").orderBy(*sort_keys[1:])
    latest_in_partition = last(response, ignorenulls=True).over(preceding_rows)
    with_latest = partitioned.join(broadcast(carryover), "part").withColumn(
        "latest", coalesce(latest_in_partition, "handed_on")
    )
    matches = with_latest.filter("NOT is_full AND latest.canonical_url = canonical_url")
    return matches.select("row", col("latest.row").alias("original_row"))


def _resolution_status(require_validator: bool) -> Column:
    revisit_headers = col("headers")
    original_headers = col("original_headers")

    def get_normalized_etag(headers: Column) -> Column:
        return regexp_replace(get_header(headers, "etag"), "^W/", "")

    is_same_version = coalesce(
        get_normalized_etag(revisit_headers) == get_normalized_etag(original_headers),
        get_header(revisit_headers, "last-modified")
        == get_header(original_headers, "last-modified"),
    )
    # False if any comparison fails, and null if none can be made.
    validators_match = least(
        is_same_version,
        col("payload_digest") == col("original_payload_digest"),
        col("refers_to") == col("original_record_id"),
    )
    return (
        when(col("original_status").isNull(), NO_EARLIER_RESPONSE)
        .when(validators_match, RESOLVED)
        .when(~validators_match, VALIDATOR_MISMATCH)
        .otherwise(NO_VALIDATOR if require_validator else RESOLVED)
    )


def _merge_headers(refreshed_headers: list[str]) -> Column:
    def array_or_empty(name: str) -> Column:
        return coalesce(name, array())

    overrides = F.filter(
        array_or_empty("headers"),
        lambda header: lower(header["name"]).isin(refreshed_headers),
    )

    def has_no_override(header: Column) -> Column:
        return ~exists(
            overrides, lambda override: lower(override["name"]) == lower(header["name"])
        )

    return concat(
        F.filter(array_or_empty("original_headers"), has_no_override), overrides
    )
