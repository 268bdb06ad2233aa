"""Parse API response bodies and classify each call as successful or failed.

A call's ``status`` is one of

* ``ok``: the response contains items;
* ``empty``: the call succeeded but returned no items;
* ``error``: the API reported an error;
* ``corrupt``: the body is not exactly one JSON object;
* ``no_body``: a row landed with a null body;
* ``missing``: the call was required, but no row landed.

The last four are failures. A call may land any number of times. Bodies are parsed before
deduplication, so only the required fields are shuffled and duplicates are combined map-side.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from channelhouse.extraction.endpoints import Endpoint
from channelhouse.model import CALL_COLUMNS, CALL_KEY
from channelhouse.operators.bloom import BloomFilter
from channelhouse.operators.groups import first_per_group
from channelhouse.operators.joins import lookup
from channelhouse.sources.scratch import staged_table

OK = "ok"
EMPTY = "empty"
ERROR = "error"
CORRUPT = "corrupt"
NO_BODY = "no_body"
MISSING = "missing"

# For callers that count items without reading their fields.
EMPTY_ITEM_SCHEMA = StructType()

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_END_OF_BODY_MARKER = "channelhouse_end_of_body"


def is_failed() -> Column:
    """Return a predicate that is true when the ``status`` column indicates a failure."""
    return ~F.col("status").isin(OK, EMPTY)


def parse_bodies(responses: DataFrame, item_schema: DataType) -> DataFrame:
    """Replace ``body`` with ``status``, ``items``, ``next_page_token`` and ``error_reason``.

    ``from_json`` ignores trailing content after the first value. To detect it, the body is wrapped
    in an array and followed by an end marker, which is the second element only if the body is
    exactly one complete value. The single-element ``explode`` prevents the optimizer from inlining
    the parse expression into downstream filters.
    """
    body_schema = (
        StructType()
        .add("items", ArrayType(item_schema))
        .add("nextPageToken", "string")
        .add("error", "string")
        .add(_END_OF_BODY_MARKER, "boolean")
    )
    wrapped = F.concat(F.lit("["), "body", F.lit(f',{{"{_END_OF_BODY_MARKER}":true}}]'))
    values = F.explode(
        F.array(F.from_json(wrapped, ArrayType(body_schema), _STRICT_JSON_OPTIONS))
    )
    other_columns = [name for name in responses.columns if name != "body"]
    parsed = responses.select(
        *other_columns, F.isnull("body").alias("no_body"), values.alias("values")
    )

    body = F.get("values", 0)
    trailer = F.get("values", 1)
    status = (
        F.when(F.col("no_body"), NO_BODY)
        .when(body.isNull() | trailer[_END_OF_BODY_MARKER].isNull(), CORRUPT)
        .when(body["error"].isNotNull(), ERROR)
        .when(F.size(body["items"]) > 0, OK)
        .otherwise(EMPTY)
    )
    error_reason = F.get_json_object(body["error"], "$.errors[0].reason")
    return parsed.withColumn("status", status).select(
        *other_columns,
        "status",
        F.when(F.col("status") == OK, body["items"]).alias("items"),
        F.when(~is_failed(), body["nextPageToken"]).alias("next_page_token"),
        F.when(F.col("status") == ERROR, error_reason).alias("error_reason"),
    )


def summarize_calls(responses: DataFrame) -> DataFrame:
    """Return one row per landed call, with its number of copies, status and response summary."""
    item_count = F.when(F.col("status") == EMPTY, 0).otherwise(F.array_size("items"))
    parsed = parse_bodies(responses, EMPTY_ITEM_SCHEMA).withColumn(
        "item_count", item_count
    )
    outcome_columns = ["status", "item_count", "next_page_token", "error_reason"]
    call_counts = parsed.groupBy(*CALL_KEY, *outcome_columns).agg(
        F.count("*").alias("copies")
    )
    return call_counts.select(*CALL_COLUMNS, "copies", *outcome_columns)


def apply_retries(responses: DataFrame, retries: DataFrame) -> DataFrame:
    """Replace each failed or missing response with its first successful retry ``attempt``.

    The responses that may have been retried are selected with a Bloom filter and staged in a single
    scan. No other responses are parsed or shuffled here.
    """

    def filter_successful(calls: DataFrame) -> DataFrame:
        parsed = parse_bodies(
            calls.withColumn("unparsed", F.col("body")), EMPTY_ITEM_SCHEMA
        )
        return parsed.filter(~is_failed()).withColumnRenamed("unparsed", "body")

    key_hash = F.xxhash64(*CALL_KEY)
    candidates, not_retried = BloomFilter.of_keys(retries, key_hash).split(
        responses, key_hash
    )
    candidates = staged_table(candidates)
    successful_keys = filter_successful(candidates).select(CALL_KEY).distinct()
    attempts = first_per_group(filter_successful(retries), CALL_KEY, ["attempt"])
    replacements = staged_table(
        attempts.join(successful_keys, CALL_KEY, "left_anti").select(responses.columns)
    )
    unchanged = lookup(candidates, replacements.select(CALL_KEY), CALL_KEY, "left_anti")
    return not_retried.unionByName(staged_table(unchanged.unionByName(replacements)))


def parse_endpoint_calls(responses: DataFrame, endpoint: Endpoint) -> DataFrame:
    """Parse an endpoint's calls, keeping duplicates, and rename ``request_key`` to its key."""
    calls = parse_bodies(
        responses.filter(F.col("endpoint") == endpoint.name), endpoint.item_type
    )
    return calls.withColumnRenamed("request_key", endpoint.key)


def get_first_pages(
    responses: DataFrame, endpoint: Endpoint, max_items: int = 1
) -> DataFrame:
    """Return page 0 of each call to an endpoint, deduplicated and limited to ``max_items``."""
    pages = parse_endpoint_calls(
        responses.filter(F.col("page_no") == 0), endpoint
    ).select(
        "batch_id",
        endpoint.key,
        F.col("fetched_at").alias("harvested_at"),
        "status",
        F.slice("items", 1, max_items).alias("items"),
    )
    return pages.dropDuplicates([endpoint.key, "batch_id"])
