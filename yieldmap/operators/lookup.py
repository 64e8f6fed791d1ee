"""Cached lookups against an external service, with one request per distinct key.

A resolver takes distinct keys and returns them with the response ``body`` and an ``error`` message.
It may omit keys. Retried tasks resend their requests, so a resolver must be idempotent.
"""

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, from_json, lit, when
from pyspark.sql.types import StringType, StructField, StructType

from yieldmap.functions.documents import parse_json_object
from yieldmap.functions.evaluation import evaluate_once
from yieldmap.operators.geocoding import COORDINATE_COLUMNS, Geocoder
from yieldmap.operators.ranking import top_k_per_group
from yieldmap.operators.sequences import latest_per_key
from yieldmap.sources.incremental import IncrementalTable
from yieldmap.workspace import materialise

Resolver = Callable[[DataFrame], DataFrame]

# Parse the address as a string first, so that an unexpected address schema counts as a miss rather than an error.
_RESPONSE_SCHEMA = StructType([StructField("address", StringType())])


def make_callable_resolver(
    lookup_fn: Callable[..., str | None], max_tasks: int
) -> Resolver:
    """Build a resolver that calls ``lookup_fn(*key)`` from at most ``max_tasks`` tasks.

    An exception is recorded as that key's ``error`` and does not fail the job. For rate limiting, see ``pacing``.
    """

    def try_lookup(key: tuple) -> tuple[str | None, str | None]:
        try:
            return lookup_fn(*key), None
        except Exception as exc:
            return None, f"{type(exc).__name__}: {exc}"

    def resolve_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for keys in batches:
            responses = [
                try_lookup(key) for key in keys.itertuples(index=False, name=None)
            ]
            yield keys.join(
                pd.DataFrame(responses, columns=["body", "error"], index=keys.index)
            )

    def resolve(keys: DataFrame) -> DataFrame:
        response_fields = [
            StructField("body", StringType()),
            StructField("error", StringType()),
        ]
        return keys.repartition(max_tasks, *keys.columns).mapInPandas(
            resolve_partition, StructType([*keys.schema.fields, *response_fields])
        )

    return resolve


def make_response_log_resolver(response_log: DataFrame) -> Resolver:
    """Build a resolver that returns each key's latest logged response, ordered by ``request_id``."""

    def resolve(keys: DataFrame) -> DataFrame:
        latest = latest_per_key(
            response_log.select(*keys.columns, "request_id", "body"),
            keys.columns,
            ["request_id"],
        )
        return keys.join(latest, keys.columns).select(
            *keys.columns, "body", lit(None).cast("string").alias("error")
        )

    return resolve


def make_nth_response_resolver(response_log: DataFrame, n: int) -> Resolver:
    """Build a resolver that replays each key's ``n``-th logged response."""

    def resolve(keys: DataFrame) -> DataFrame:
        responses = response_log.select(*keys.columns, "request_id", "body")
        nth_responses = top_k_per_group(
            responses, keys.columns, ["request_id"], n
        ).where(col("rank_no") == n)
        return make_response_log_resolver(nth_responses)(keys)

    return resolve


def resolve_with_cache(
    keys: DataFrame,
    resolver: Resolver,
    cache: IncrementalTable,
    retry_failed: bool = False,
) -> DataFrame:
    """Resolve and cache the distinct, non-null keys missing from ``cache``, and return the latest response per key.

    Failures are cached too, so neither a second action nor a rerun repeats a request. With
    ``retry_failed``, keys whose latest response was an error, missing or not a JSON object are retried
    once, and ``attempts`` is incremented. A successfully resolved key is never requested again.
    """
    key_columns = keys.columns
    pending = keys.dropna().distinct().withColumn("attempts", lit(1))
    if cache.exists():
        cached = _read_latest_responses(cache, key_columns)
        failed = cached.where(is_failed_request())
        retries = failed.join(pending, key_columns, "left_semi").select(
            *key_columns, (col("attempts") + 1).alias("attempts")
        )
        pending = pending.join(cached, key_columns, "left_anti")
        pending = pending.unionByName(retries) if retry_failed else pending
    pending = materialise(pending)
    cache.commit(
        pending.join(resolver(pending.select(*key_columns)), key_columns, "left")
    )
    return _read_latest_responses(cache, key_columns)


def is_failed_request() -> Column:
    """Return whether a request has an ``error``, or a ``body`` that is not a JSON object."""
    return (
        col("error").isNotNull() | parse_json_object("body", _RESPONSE_SCHEMA).isNull()
    )


def parse_postcode_responses(responses: DataFrame) -> DataFrame:
    """Parse geocoding responses into ``outcome`` (found, miss or error), ``postcode`` and ``error_text``."""
    parsed = responses.withColumn(
        "_reply", evaluate_once(parse_json_object("body", _RESPONSE_SCHEMA))
    )
    postcode = from_json("_reply.address", "postcode string")["postcode"]
    parse_error = when(col("body").isNull(), "no reply").when(
        col("_reply").isNull(), "reply is no JSON object"
    )
    error_text = coalesce("error", parse_error)
    outcome = (
        when(error_text.isNotNull(), "error")
        .when(postcode.isNull(), "miss")
        .otherwise("found")
    )
    return parsed.select(
        *responses.drop("body", "error").columns,
        outcome.alias("outcome"),
        when(error_text.isNull(), postcode).alias("postcode"),
        error_text.alias("error_text"),
    )


def extract_found_postcodes(responses: DataFrame) -> DataFrame:
    """Return the responses that contain a postcode, in the geocoder output schema."""
    found = parse_postcode_responses(responses).where(col("outcome") == "found")
    return found.select(*COORDINATE_COLUMNS, "postcode", lit("service").alias("method"))


def make_service_geocoder(
    resolver: Resolver, cache: IncrementalTable, retry_failed: bool = False
) -> Geocoder:
    """Geocode through a service that replies like ``{"address": {"postcode": "1003 KW"}}``."""
    return lambda coordinates: extract_found_postcodes(
        resolve_with_cache(coordinates, resolver, cache, retry_failed)
    )


def _read_latest_responses(
    cache: IncrementalTable, key_columns: list[str]
) -> DataFrame:
    return (
        cache.read()
        if cache.last_commit() == 0
        else latest_per_key(cache.read(), key_columns, ["attempts"])
    )
