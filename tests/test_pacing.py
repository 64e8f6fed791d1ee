"""Tests for rate-limited service requests. All services and responses are fakes."""

import json
import math
import threading
import time
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.building import frame
from tests.comparing import assert_same_rows, run_duckdb_query, table_to_rows
from yieldmap.operators.pacing import RequestPolicy, request_all
from yieldmap.plans.postcodes import pace_geocoder_requests
from yieldmap.sources.incremental import IncrementalTable
from yieldmap.statements import with_common_ctes


def make_recording_service(log_path, respond):
    """Return a fake service that logs each request's key and arrival time to a file shared by all processes."""

    def service(key):
        # Simulate variable network latency.
        time.sleep(0.3 * (int(key) % 7 == 0))
        with open(log_path, "a") as file:
            file.write(f"{key} {time.time()}\n")
        return respond(int(key))

    return service


def read_request_log(log_path):
    return [
        (int(key), float(timestamp))
        for key, timestamp in map(str.split, log_path.read_text().splitlines())
    ]


def max_requests_per_second(timestamps):
    timestamps = np.sort(timestamps)
    return (
        np.searchsorted(timestamps, timestamps + 1, "right")
        - np.arange(len(timestamps))
    ).max()


def make_keys_df(spark, count):
    return frame(
        spark, [(None,), *((str(n % count),) for n in range(2 * count))], "key string"
    )


def test_rate_limit_is_respected_and_hung_request_does_not_block(spark, tmp_path):
    def respond(key):
        if key == 1:
            time.sleep(600)
        if key == 2:
            raise ConnectionError("refused")
        return "<html>" if key == 3 else "{}"

    log_path = tmp_path / "journal"
    policy = RequestPolicy(
        per_second=25, timeout_s=0.6, attempts=2, pause_s=1.5, max_tasks=3
    )
    requests_df = request_all(
        make_keys_df(spark, 60),
        make_recording_service(log_path, respond),
        IncrementalTable(spark, str(tmp_path / "log")),
        policy,
    )
    assert Counter(key for key, _ in read_request_log(log_path)) == {
        key: 1 + (key in (1, 2, 3)) for key in range(60)
    }
    assert (
        max_requests_per_second(
            [timestamp for _, timestamp in read_request_log(log_path)]
        )
        <= 25
    )
    assert (
        np.diff(
            [timestamp for key, timestamp in read_request_log(log_path) if key == 2]
        )
        >= 1.5
    )
    assert_same_rows(
        requests_df.filter("attempt_no = 2").select("key", "body", "error").collect(),
        [
            ("1", None, "TimeoutError: no reply within 0.6 s"),
            ("2", None, "ConnectionError: refused"),
            ("3", "<html>", None),
        ],
    )


def test_retry_after_is_respected_within_and_across_chunks(spark, tmp_path):
    def respond(key):
        if key in (1, 5):
            rate_limit_error = ConnectionError("too many requests")
            rate_limit_error.retry_after = "3600"
            raise rate_limit_error
        return "{}"

    log_path = tmp_path / "journal"
    table = IncrementalTable(spark, str(tmp_path / "log"))
    policy = RequestPolicy(
        per_second=6,
        attempts=1,
        chunk_s=1,
        max_tasks=1,
        threads_per_task=1,
        max_retry_after_s=3,
    )
    requests_df = request_all(
        make_keys_df(spark, 7), make_recording_service(log_path, respond), table, policy
    )
    keys, timestamps = zip(*read_request_log(log_path), strict=True)
    delays = dict(zip(keys[:-1], np.diff(timestamps), strict=True))
    assert sorted(keys) == list(range(7)) and min(delays[1], delays[5]) >= 3
    assert {row.key for row in requests_df.dropna(subset="error").collect()} == {
        "1",
        "5",
    }


def test_malformed_responses_do_not_affect_other_requests(spark, tmp_path):
    responses = [
        {"postcode": "1003 KW"},
        b'{"a": "\xff"}',
        '{"a": "\ud800"}',
        None,
        {1},
    ]
    table = IncrementalTable(spark, str(tmp_path))
    policy = RequestPolicy(per_second=20, attempts=1)
    requests_df = request_all(
        make_keys_df(spark, len(responses)),
        lambda key: responses[int(key)],
        table,
        policy,
    )
    assert [(row.body, row.error) for row in sorted(requests_df.collect())] == [
        ('{"postcode": "1003 KW"}', None),
        ('{"a": "\ufffd"}', None),
        ('{"a": "?"}', None),
        (None, None),
        (None, "TypeError: Object of type set is not JSON serializable"),
    ]


def test_requests_share_thread_pool_without_mixing_responses(spark, tmp_path):
    def service(key):
        return {"key": key, "thread": threading.current_thread().name}

    policy = RequestPolicy(per_second=500, attempts=1, max_tasks=1, threads_per_task=4)
    rows = request_all(
        make_keys_df(spark, 500),
        service,
        IncrementalTable(spark, str(tmp_path)),
        policy,
    ).collect()
    assert sorted(int(row.key) for row in rows) == list(range(500))
    assert all(json.loads(row.body)["key"] == row.key for row in rows)
    assert (
        len({json.loads(row.body)["thread"] for row in rows}) <= policy.threads_per_task
    )


def test_timed_out_request_releases_thread_and_token_and_stays_failed(spark, tmp_path):
    def service(key):
        if key == "2":
            raise SystemExit
        time.sleep({"0": 600, "1": 1}.get(key, 0))
        return "{}"

    policy = RequestPolicy(per_second=1, timeout_s=0.5, attempts=1, threads_per_task=1)
    requests_df = request_all(
        make_keys_df(spark, 4), service, IncrementalTable(spark, str(tmp_path)), policy
    )
    assert_same_rows(
        requests_df.select("key", "body", "error").collect(),
        [
            *((key, None, "TimeoutError: no reply within 0.5 s") for key in "012"),
            ("3", "{}", None),
        ],
    )


def test_interrupted_run_repeats_at_most_one_chunk(spark, tmp_path):
    class FailingTable(IncrementalTable):
        def commit(self, rows, number=None):
            if self.exists():
                rows.collect()
                raise ConnectionError("stopped")
            super().commit(rows, number)

    log_path = tmp_path / "journal"
    table_path = str(tmp_path / "log")
    policy = RequestPolicy(per_second=10, chunk_s=1, max_tasks=2)
    service = make_recording_service(log_path, lambda key: "{}")
    with pytest.raises(ConnectionError):
        request_all(
            make_keys_df(spark, 30), service, FailingTable(spark, table_path), policy
        )
    for _ in range(2):
        assert (
            request_all(
                make_keys_df(spark, 30),
                service,
                IncrementalTable(spark, table_path),
                policy,
            ).count()
            == 30
        )
    assert (
        len(read_request_log(log_path)) == 40
        and max_requests_per_second(
            [timestamp for _, timestamp in read_request_log(log_path)]
        )
        <= 10
    )


def expected_outcome(body):
    try:
        address = json.loads(body).get("address")
    except (TypeError, ValueError, AttributeError):
        return "error", None
    postcode = address.get("postcode") if isinstance(address, dict) else None
    return ("miss" if postcode is None else "found"), postcode


@pytest.mark.parametrize("folder", ["data_dir", "empty_dir"])
def test_geocoder_simulation_replays_recorded_responses_within_rate_limit(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    responses = defaultdict(list)
    expected = []
    for *point, body in table_to_rows(
        run_duckdb_query(
            data_dir,
            "SELECT latitude, longitude, body FROM geocoder_replies ORDER BY request_id",
        )
    ):
        responses[tuple(point)].append(body)
    unresolved_sql = "SELECT DISTINCT latitude_text, longitude_text FROM listing_rows WHERE NOT is_full AND embedded IS NULL"
    points = [
        point
        for point in table_to_rows(
            run_duckdb_query(data_dir, with_common_ctes(unresolved_sql))
        )
        if None not in point
    ]
    for point in points:
        for attempt_no, body in enumerate(
            [*responses[point], None, None, None][:3], start=1
        ):
            expected.append((*point, attempt_no, *expected_outcome(body)))
            if expected_outcome(body)[0] != "error":
                break
    actual = table_to_rows(pace_geocoder_requests(spark, data_dir).toArrow())
    assert_same_rows([row[:-1] for row in actual], expected)
    assert not actual or max_requests_per_second(
        [row[-1].timestamp() for row in actual]
    ) <= math.ceil(len(points) / 3)
