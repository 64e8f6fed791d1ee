"""Tests for stream restarts, crash recovery and late records. The corrupt payloads here are synthetic."""

import re

import pytest
from pyspark.errors import StreamingQueryException

from tests.building import frame, make_topic_record
from tests.comparing import assert_same_rows
from yieldmap.__main__ import main
from yieldmap.sources.tables import read_table
from yieldmap.streaming.adverts import AdvertSessions, LiveAdverts, RentChanges
from yieldmap.streaming.base import CheckpointMismatchError
from yieldmap.streaming.ingest import DecodingJob, DeduplicationJob, LandingJob
from yieldmap.streaming.replays import replay, stream_drop_resent_records
from yieldmap.streaming.statistics import LiveRanking, RunningRentalIncome
from yieldmap.streaming.topic import from_kafka_columns, read_topic


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a job over batches of records, restarting it for each batch."""

    def run_job(job_class, *batches):
        return replay(
            job_class(spark, str(tmp_path)),
            [frame(spark, rows, "rental_topic") for rows in batches],
        )

    return run_job


def test_kafka_columns_are_renamed(spark):
    topic, partition, offset, key, value, timestamp, timestamp_type = record = (
        make_topic_record(7, b"key", b"value")
    )
    kafka_schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int"
    renamed_df = from_kafka_columns(
        frame(
            spark,
            [(key, value, topic, partition, offset, timestamp, timestamp_type)],
            kafka_schema,
        )
    )
    assert renamed_df.toArrow().equals(frame(spark, [record], "rental_topic").toArrow())


def test_cli_land_stream_ingests_only_new_records(spark, tmp_path):
    input_dir = str(tmp_path / "inbox")
    job_dir = str(tmp_path / "home")
    for offsets in ([1, 2, 3], [4], []):
        batch_df = frame(
            spark,
            [make_topic_record(offset, None, b"x") for offset in offsets],
            "rental_topic",
        )
        batch_df.write.mode("append").parquet(input_dir)
        source_args = [
            "--source=parquet",
            f"--option=path={input_dir}",
            "--option=maxFilesPerTrigger=2",
        ]
        main(["stream", "land", *source_args, f"--folder={job_dir}"])
    assert sorted(
        row.msg_offset for row in spark.read.parquet(f"{job_dir}/table").collect()
    ) == [1, 2, 3, 4]


@pytest.mark.parametrize("job_class", [LandingJob, LiveAdverts])
def test_reset_checkpoint_raises_mismatch_error(run, tmp_path, job_class):
    run(job_class, [make_topic_record(1, b"a", {"rent": 5})])
    (tmp_path / "checkpoint").rename(tmp_path / "checkpoint-set-aside")
    with pytest.raises(CheckpointMismatchError):
        run(job_class, [make_topic_record(2, b"b", {"rent": 6})])


def test_live_ranking_results_remain_readable_after_later_batches(spark, tmp_path):
    listings_df = frame(
        spark,
        [(1, "1000AA", None, None, "Entire home/apt", "2", "1", "80", None)],
        "listings",
    )
    job = LiveRanking(spark, str(tmp_path / "home"), listings_df)
    input_dir = str(tmp_path / "inbox")
    rankings = []
    for offset, rent in enumerate([100, 300]):
        record = make_topic_record(offset, b"a", {"postalCode": "1000AA", "rent": rent})
        frame(spark, [record], "rental_topic").write.mode("append").parquet(input_dir)
        job.drain(read_topic(spark, "parquet", {"path": input_dir}))
        rankings.append(job.result())
    assert [ranking.first().avg_rental_income for ranking in rankings] == [100.0, 200.0]


def test_deduplication_uses_one_state_row_and_no_python_worker(spark, tmp_path, capsys):
    input_dir = str(tmp_path / "inbox")
    frame(
        spark,
        [make_topic_record(offset, b"a", b"x") for offset in range(50)],
        "rental_topic",
    ).write.parquet(input_dir)
    query = DeduplicationJob(spark, str(tmp_path / "home")).start(
        read_topic(spark, "parquet", {"path": input_dir}), availableNow=True
    )
    query.awaitTermination()
    assert [state.numRowsTotal for state in query.lastProgress.stateOperators] == [1]
    query.explain()
    plan = capsys.readouterr().out
    assert "partial_count" in plan and not re.search("Python|Pandas|Arrow", plan)


def test_malformed_records_preserve_raw_bytes(run):
    decoded_df = run(
        DecodingJob,
        [
            make_topic_record(1, b"a", {"rent": 5}),
            make_topic_record(2, b"a", None),
            make_topic_record(3, b"a", b'{"rent":"\xff"}'),
        ],
    )
    assert_same_rows(
        decoded_df.select("status", "rent", "malformed_value").collect(),
        [
            ("ok", "5", None),
            ("withdrawn", None, None),
            ("malformed", None, b'{"rent":"\xff"}'),
        ],
    )


def test_deduplication_state_survives_restart(run):
    duplicate_batch = [make_topic_record(offset, b"a", b"x") for offset in range(300)]
    later_batch = [
        make_topic_record(300, b"a", b"x", days=999),
        make_topic_record(301, None, b"x"),
        make_topic_record(302, b"", b"x"),
        make_topic_record(0, None, b"x", partition=1),
    ]
    assert_same_rows(
        run(DeduplicationJob, duplicate_batch, later_batch).select("msg_key").collect(),
        [(b"a",), (None,), (b"",)],
    )


@pytest.mark.parametrize("folder", ["data_dir", "odd_dir"])
def test_deduplication_emits_one_input_record_per_message(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    deduplicated_df = stream_drop_resent_records(spark, data_dir)
    input_rows = {
        tuple(row)
        for row in read_table(spark, data_dir, "rental_topic")
        .select(deduplicated_df.columns)
        .collect()
    }
    output_rows = [tuple(row) for row in deduplicated_df.collect()]
    assert set(output_rows) <= input_rows
    assert_same_rows(
        [row[:2] for row in output_rows],
        list({row[:2] for row in input_rows if row[1] is not None}),
    )


def test_late_document_does_not_override_tombstone(run):
    first_batch = [
        make_topic_record(1, b"gone", None, days=2),
        make_topic_record(2, b"back", None, days=2),
        make_topic_record(3, b"kept", {"rent": "1"}),
    ]
    second_batch = [
        make_topic_record(4, b"gone", {"rent": "2"}, days=1),
        make_topic_record(5, b"back", {"rent": "3"}, days=2),
        make_topic_record(6, b"kept", b"{", days=9),
    ]
    assert_same_rows(
        run(LiveAdverts, first_batch, second_batch)
        .select("advert_key", "rent")
        .collect(),
        [("back", "3"), ("kept", "1")],
    )


def test_late_record_merges_two_sessions(run):
    first_batch = [
        make_topic_record(1, b"a", b"x", days=0),
        make_topic_record(2, b"a", None, days=14),
        make_topic_record(3, b"a", b"x", days=21.001),
    ]
    sessions_df = run(
        AdvertSessions, first_batch, [make_topic_record(4, b"a", b"x", days=7)]
    )
    assert_same_rows(
        sessions_df.select("record_count", "withdrawal_count").collect(),
        [(3, 1), (1, 0)],
    )


def test_crash_between_rent_change_commit_and_state_update_loses_no_alerts(
    spark, tmp_path
):
    job = RentChanges(spark, str(tmp_path))
    for batch_id, rent in enumerate([100, 200, 200, 100]):
        batch_df = frame(
            spark, [make_topic_record(batch_id, b"a", {"rent": rent})], "rental_topic"
        )
        job.table.commit(job.changes(batch_df), batch_id)
        job.apply(batch_df, batch_id)
    assert_same_rows(
        job.result().select("msg_offset", "old_rent").collect(),
        [(1, 100.0), (3, 200.0)],
    )


@pytest.mark.parametrize(
    ("job_class", "columns", "expected"),
    [
        (RunningRentalIncome, ["document_count", "avg_income"], [(4, 250.0)]),
        (DeduplicationJob, ["msg_offset"], [(0,), (1,), (3,)]),
        (
            RentChanges,
            ["msg_offset", "old_rent", "new_rent"],
            [(1, 100.0, 200.0), (3, 200.0, 500.0)],
        ),
    ],
)
def test_crash_between_write_and_checkpoint_does_not_double_count(
    spark, tmp_path, job_class, columns, expected
):
    class CrashingJob(job_class):
        def apply(self, batch_df, batch_id):
            super().apply(batch_df, batch_id)
            raise ConnectionError("lost after writing")

    input_dir = str(tmp_path / "inbox")
    job_dir = str(tmp_path / "home")
    records = [
        make_topic_record(offset, b"a", {"rent": rent})
        for offset, rent in enumerate([100, 200, 200, 500])
    ]
    for batch_records in (records[:2], records[2:]):
        frame(spark, batch_records, "rental_topic").write.mode("append").parquet(
            input_dir
        )
        with pytest.raises(StreamingQueryException, match="lost after writing"):
            CrashingJob(spark, job_dir).drain(
                read_topic(spark, "parquet", {"path": input_dir})
            )
        job_class(spark, job_dir).drain(
            read_topic(spark, "parquet", {"path": input_dir})
        )
    assert_same_rows(
        job_class(spark, job_dir).result().select(columns).collect(), expected
    )
