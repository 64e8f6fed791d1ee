"""Bulk requests to an external service, with a rate limit enforced across all workers.

The rate limit is a pool of tokens split across a fixed number of tasks. Each request acquires a token, which is
refilled one second after the request ends. The service therefore never receives more than the limit in any one
second, regardless of latency. A task starts with an empty bucket, since it cannot know what an earlier task, or
its own failed attempt, has just sent.

A service may also request a pause, as with HTTP ``Retry-After``. The affected task sends nothing for that long and
does not finish until the pause has elapsed, so the next chunk honours it too.

Requests are sent in chunks, and each chunk's responses are committed to a log before the next chunk starts.
"""

import json
import threading
import time
from collections.abc import Callable, Iterator
from contextlib import suppress
from dataclasses import dataclass
from functools import partial
from queue import Empty, SimpleQueue

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    lit,
    timestamp_micros,
    zeroifnull,
)

from yieldmap.operators.geocoding import Geocoder
from yieldmap.operators.lookup import extract_found_postcodes, is_failed_request
from yieldmap.operators.ranking import rank_all
from yieldmap.sources.incremental import IncrementalTable
from yieldmap.workspace import stored

# Takes a key's values and returns the response body as a string, UTF-8 bytes or parsed JSON. To request a pause,
# it raises an exception with a ``retry_after`` attribute, in seconds. Must be thread-safe.
Service = Callable[..., str | bytes | dict | None]

_RESPONSE_SCHEMA = pa.schema(
    {"body": pa.string(), "error": pa.string(), "asked_at": pa.int64()}
)
# Slightly over a second, so that two requests using the same token never fall in the same one-second window.
_TOKEN_REFILL_DELAY_S = 1.002


@dataclass(frozen=True)
class RequestPolicy:
    """Rate limit, timeout and retry settings for service requests.

    At most ``per_second`` requests are sent per second, including retries, and each times out after ``timeout_s``.
    A key gets up to ``attempts`` attempts in total, with exponential backoff starting at ``pause_s``. A chunk holds
    ``chunk_s`` seconds' worth of requests, and an interrupted run repeats at most one chunk. Pauses requested by
    the service are capped at ``max_retry_after_s``.
    """

    per_second: int
    timeout_s: float = 10.0
    attempts: int = 3
    pause_s: float = 0.2
    chunk_s: int = 60
    max_tasks: int = 4
    threads_per_task: int = 16
    max_retry_after_s: float = 300.0

    def __post_init__(self) -> None:
        if (
            min(
                self.per_second,
                self.attempts,
                self.chunk_s,
                self.max_tasks,
                self.threads_per_task,
            )
            < 1
        ):
            raise ValueError(
                "The rate, the attempts, the chunk, the tasks and the threads must all be 1 or more."
            )

    @property
    def tasks(self) -> int:
        return min(self.max_tasks, self.per_second)


class TokenBucket:
    """Thread-safe rate limiter for one task's share of the global rate limit."""

    def __init__(self, tokens: int) -> None:
        self._back_at = SimpleQueue()
        self._paused_until = 0.0
        self._pausing = threading.Lock()
        for _ in range(tokens):
            self._back_at.put(time.monotonic() + _TOKEN_REFILL_DELAY_S)

    def take(self) -> None:
        """Acquire a token, blocking until one is available."""
        if (remaining_s := self._back_at.get() - time.monotonic()) > 0:
            time.sleep(remaining_s)
        self.wait_out_pause()

    def give_back(self) -> None:
        """Release the token of a request that has completed or timed out."""
        self._back_at.put(time.monotonic() + _TOKEN_REFILL_DELAY_S)

    def pause(self, seconds: float) -> None:
        """Stop issuing tokens for at least ``seconds``."""
        with self._pausing:
            self._paused_until = max(self._paused_until, time.monotonic() + seconds)

    def wait_out_pause(self) -> None:
        while (remaining_s := self._paused_until - time.monotonic()) > 0:
            time.sleep(remaining_s)


def request_all(
    keys: DataFrame,
    service: Service,
    request_log: IncrementalTable,
    pace: RequestPolicy,
    with_arguments: Callable[[DataFrame], DataFrame] = lambda requests: requests,
) -> DataFrame:
    """Request each distinct, non-null key until it succeeds or exhausts its attempts.

    Returns all requests for these keys, including those from earlier runs: the key, ``attempt_no``, the response
    ``body`` or an ``error``, and ``asked_at``. A request fails if it raises, times out or does not return a JSON
    object. Attempts already in ``request_log`` are not repeated. ``with_arguments`` may add columns, which are
    passed to the service after the key.
    """
    if (
        keys.sparkSession.sparkContext.getConf()
        .get("spark.speculation", "false")
        .lower()
        == "true"
    ):
        raise ValueError(
            "Turn spark.speculation off: two copies of a task would each use its share of the rate."
        )
    key_columns = keys.columns
    chunk_size = pace.per_second * pace.chunk_s
    keys = stored(keys.dropna().distinct(), "keys")
    for attempt_no in range(1, pace.attempts + 1):
        pending = with_arguments(
            _get_pending_keys(keys, request_log, attempt_no).withColumn(
                "attempt_no", lit(attempt_no)
            )
        )
        pending = stored(rank_all(pending, key_columns, "_turn"), "requests")
        pending_count = pending.count()
        if pending_count and attempt_no > 1:
            time.sleep(pace.pause_s * 2 ** (attempt_no - 2))
        # Make the initial commit even when there are no keys, so that the log can be read.
        for offset in range(
            0, max(pending_count, not request_log.exists()), chunk_size
        ):
            chunk = pending.filter(
                col("_turn").between(offset + 1, offset + chunk_size)
            ).drop("_turn")
            request_log.commit(
                _send_requests(chunk, service, pace).select(
                    *key_columns, "attempt_no", *_RESPONSE_SCHEMA.names
                )
            )
    return request_log.read().join(keys, key_columns, "left_semi")


def make_rate_limited_geocoder(
    service: Service, request_log: IncrementalTable, pace: RequestPolicy
) -> Geocoder:
    """Geocode through ``service(latitude, longitude)``, which replies like ``{"address": {"postcode": "1003 KW"}}``."""
    return lambda coordinates: extract_found_postcodes(
        request_all(coordinates, service, request_log, pace)
    )


def _get_pending_keys(
    keys: DataFrame, request_log: IncrementalTable, attempt_no: int
) -> DataFrame:
    """Return the unresolved keys whose next attempt is ``attempt_no``."""
    if not request_log.exists():
        return keys
    status_aggs = [
        F.max("attempt_no").alias("_tried"),
        bool_and(is_failed_request()).alias("_open"),
    ]
    key_status = request_log.read().groupBy(*keys.columns).agg(*status_aggs)
    is_pending = (zeroifnull("_tried") == attempt_no - 1) & coalesce("_open", lit(True))
    return (
        keys.join(key_status, keys.columns, "left")
        .filter(is_pending)
        .select(*keys.columns)
    )


def _send_requests(
    requests: DataFrame, service: Service, pace: RequestPolicy
) -> DataFrame:
    schema = f"{requests.schema.toDDL()}, body string, error string, asked_at long"
    responses = requests.repartition(pace.tasks).mapInArrow(
        partial(_send_partition_requests, service=service, pace=pace), schema
    )
    return responses.withColumn("asked_at", timestamp_micros("asked_at"))


def _send_partition_requests(
    batches: Iterator[pa.RecordBatch], service: Service, pace: RequestPolicy
) -> Iterator[pa.RecordBatch]:
    bucket = TokenBucket(
        len(range(TaskContext.get().partitionId(), pace.per_second, pace.tasks))
    )
    for batch in batches:
        argument_columns = (
            column.to_pylist() for column in batch.drop_columns("attempt_no").columns
        )
        requests = list(zip(*argument_columns, strict=True))
        responses = pa.RecordBatch.from_pylist(
            _send_concurrently(service, requests, pace, bucket), _RESPONSE_SCHEMA
        )
        yield pa.record_batch(
            batch.columns + responses.columns,
            names=batch.column_names + _RESPONSE_SCHEMA.names,
        )
    bucket.wait_out_pause()


def _send_concurrently(
    service: Service, requests: list[tuple], pace: RequestPolicy, bucket: TokenBucket
) -> list[dict]:
    """Send the requests from a pool of worker threads and return the responses in request order.

    The calling thread acts as a watchdog: it times out an overdue request, abandons the blocked worker and starts
    a replacement. Whichever thread removes a request from ``in_flight`` records its result.
    """
    request_queue = SimpleQueue()
    worker_done = threading.Semaphore(0)
    in_flight, responses = {}, {}
    for request in enumerate(requests):
        request_queue.put(request)

    def try_complete(index: int, sent_at: int, response: dict) -> bool:
        if in_flight.pop(index, None) is None:
            return False
        responses[index] = {"asked_at": sent_at, **response}
        bucket.give_back()
        return True

    def run_worker() -> None:
        with suppress(Empty):
            while True:
                index, arguments = request_queue.get_nowait()
                bucket.take()
                sent_at, deadline = (
                    time.time_ns() // 1000,
                    time.monotonic() + pace.timeout_s,
                )
                in_flight[index] = sent_at, deadline
                response = _send_request(service, arguments, pace, bucket)
                if time.monotonic() > deadline or not try_complete(
                    index, sent_at, response
                ):
                    return
        worker_done.release()

    def expire_overdue_requests() -> float:
        """Time out overdue requests and return the seconds until the next possible timeout."""
        now = time.monotonic()
        next_timeout_s = pace.timeout_s
        for index, (sent_at, deadline) in in_flight.copy().items():
            if deadline > now:
                next_timeout_s = min(next_timeout_s, deadline - now)
            elif try_complete(
                index,
                sent_at,
                {"error": f"TimeoutError: no reply within {pace.timeout_s} s"},
            ):
                threading.Thread(target=run_worker, daemon=True).start()
        return next_timeout_s

    active_workers = min(pace.threads_per_task, len(requests))
    for _ in range(active_workers):
        threading.Thread(target=run_worker, daemon=True).start()
    while active_workers:
        if worker_done.acquire(timeout=expire_overdue_requests()):
            active_workers -= 1
    return [responses[index] for index in range(len(requests))]


def _send_request(
    service: Service, arguments: tuple, pace: RequestPolicy, bucket: TokenBucket
) -> dict:
    """Send one request and return its ``body`` or ``error``."""
    try:
        return {"body": _serialise_response(service(*arguments))}
    except Exception as exc:
        with suppress(AttributeError, TypeError, ValueError):
            bucket.pause(min(float(exc.retry_after), pace.max_retry_after_s))
        return {"error": _serialise_response(f"{type(exc).__name__}: {exc}")}


def _serialise_response(response: object) -> str | None:
    """Serialise a response to valid UTF-8 text, so that one malformed response cannot fail its whole chunk."""
    if response is None:
        return None
    if isinstance(response, bytes):
        return response.decode(errors="replace")
    return (
        response.encode(errors="replace").decode()
        if isinstance(response, str)
        else json.dumps(response)
    )
