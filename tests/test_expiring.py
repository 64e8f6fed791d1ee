"""Tests for expiry of inactive adverts, late records, and the streaming state used to detect them."""

import re
import time

import pytest
from pyspark.errors import StreamingQueryException

from tests.building import frame, make_topic_record
from tests.comparing import assert_same_rows, table_to_rows
from yieldmap.streaming.expiring import AdvertExpiry
from yieldmap.streaming.replays import replay, split_by_arrival_week
from yieldmap.streaming.topic import read_topic

HOUR, MILLISECOND = 1 / 24, 1 / 86_400_000


def publish_records(spark, source_dir, records):
    frame(spark, records, "rental_topic").write.mode("append").parquet(str(source_dir))
    return read_topic(spark, "parquet", {"path": str(source_dir)})


def test_late_expired_and_live_status_boundaries(spark, tmp_path):
    first_batch = [
        make_topic_record(1, b"followed just in time", b"x", 0),
        make_topic_record(2, b"followed just in time", b"x", 7),
        make_topic_record(3, b"expires twice", b"x", -8),
        make_topic_record(4, b"expires twice", b"x", -1 + MILLISECOND),
        make_topic_record(5, b"withdrawn", b"x", 1),
        make_topic_record(6, b"withdrawn", None, 1),
        make_topic_record(
            7, b"saved by the next delivery", b"x", 3 - HOUR + MILLISECOND
        ),
        make_topic_record(8, b"not saved by a late record", b"x", 3),
        make_topic_record(9, b"ends at the cutoff", b"x", 5 - HOUR),
        make_topic_record(10, b"clock", b"x", 10),
    ]
    late_record = make_topic_record(
        12, b"not saved by a late record", b"kept whole", 10 - HOUR
    )
    second_batch = [
        make_topic_record(
            11, b"saved by the next delivery", b"x", 10 - HOUR + MILLISECOND
        ),
        late_record,
    ]
    second_batch += [
        make_topic_record(13, b"clock", None, 12),
        make_topic_record(14, None, b"no key", 99),
    ]
    job = AdvertExpiry(spark, str(tmp_path))
    result_df = replay(
        job,
        [
            frame(spark, records, "rental_topic")
            for records in (first_batch, second_batch)
        ],
    )
    assert_same_rows(
        result_df.select("msg_offset", "status").collect(),
        [
            (2, "live"),
            (3, "expired"),
            (4, "expired"),
            (8, "expired"),
            (9, "live"),
            (11, "live"),
            (12, "late"),
        ],
    )
    assert table_to_rows(job.late_records.read().toArrow()) == [late_record]


def test_state_stays_bounded_and_crash_does_not_duplicate_expiries(spark, tmp_path):
    class CrashingJob(AdvertExpiry):
        def apply(self, batch, batch_id):
            super().apply(batch, batch_id)
            raise ConnectionError("lost after writing")

    job_dir = str(tmp_path / "home")
    for batch_no in range(3):
        records = [
            make_topic_record(
                1000 * batch_no + n,
                f"{batch_no}-{min(n, 19)}".encode(),
                b"x",
                10 * batch_no,
            )
            for n in range(500)
        ]
        stream_df = publish_records(spark, tmp_path / "inbox", records)
        if batch_no == 1:
            with pytest.raises(StreamingQueryException, match="lost after writing"):
                CrashingJob(spark, job_dir).drain(stream_df)
        job = AdvertExpiry(spark, job_dir)
        job.drain(stream_df)
        assert (job.timers.remembered().count(), job.timers.result().count()) == (
            20,
            20 * batch_no,
        )
    # Records for the hot key are pre-aggregated before they reach the stateful operator.
    assert spark.read.parquet(f"{job_dir}/sightings/*").count() == 60


def test_expiries_are_appended_while_streams_are_running(spark, tmp_path):
    job = AdvertExpiry(spark, str(tmp_path / "home"))
    stream_df = publish_records(
        spark,
        tmp_path / "inbox",
        [make_topic_record(1, b"a", b"x", 0), make_topic_record(2, b"b", b"x", 9)],
    )
    job.start(stream_df, processingTime="200 milliseconds")
    try:
        deadline = time.monotonic() + 120
        while (
            not (tmp_path / "home/timers/checkpoint/commits/1").exists()
            and time.monotonic() < deadline
        ):
            time.sleep(0.2)
        assert [row.advert_key for row in job.timers.result().collect()] == ["a"]
    finally:
        for query in spark.streams.active:
            query.stop()


def test_timer_plan_has_no_python_udfs(spark, tmp_path):
    job = AdvertExpiry(spark, str(tmp_path))
    timers_df = job.timers.rows(job._sightings())
    assert not re.search(
        "Python|Pandas|Arrow", timers_df._jdf.queryExecution().analyzed().toString()
    )


def test_sessions_before_epoch_and_one_microsecond_from_cutoff(spark, tmp_path):
    records = [
        make_topic_record(1, b"old", b"x", -30_000),
        make_topic_record(2, b"old", b"x", -29_993),
        make_topic_record(3, b"just over", b"x", 3 - HOUR - MILLISECOND / 1000),
        make_topic_record(4, b"not over", b"x", 3 - HOUR),
        make_topic_record(5, b"clock", None, 10),
    ]
    result_df = replay(
        AdvertExpiry(spark, str(tmp_path)), [frame(spark, records, "rental_topic")]
    )
    assert_same_rows(
        result_df.select("msg_offset", "status").collect(),
        [(2, "expired"), (3, "expired"), (4, "live")],
    )


def test_arrival_week_is_running_max_within_partition(spark):
    day_partition_pairs = [(0, 0), (14, 0), (7, 0), (0, 0), (21, 0), (0, 1), (7, 1)]
    records = [
        make_topic_record(offset, b"a", b"x", day, partition)
        for offset, (day, partition) in enumerate(day_partition_pairs)
    ]
    weekly_batches = split_by_arrival_week(frame(spark, records, "rental_topic"))
    assert [
        sorted(row.msg_offset for row in batch_df.collect())
        for batch_df in weekly_batches
    ] == [[0, 5], [6], [1, 2, 3], [4]]
