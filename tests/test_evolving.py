"""Tests for streaming schema evolution. The corrupted payloads are synthetic."""

import json

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import to_json

from tests.building import frame, make_topic_record
from tests.comparing import table_to_rows
from yieldmap.sources.paths import SchemaLimits
from yieldmap.streaming.evolving import SchemaEvolutionJob
from yieldmap.streaming.topic import read_topic


@pytest.fixture
def restart(spark, tmp_path):
    """Return a function that publishes payloads and runs a new job from the last checkpoint."""
    offsets = iter(range(1000))

    def run(*payloads, job_class=SchemaEvolutionJob):
        source_dir = str(tmp_path / "inbox")
        records = [
            make_topic_record(next(offsets), None, payload) for payload in payloads
        ]
        frame(spark, records, "rental_topic").write.mode("append").parquet(source_dir)
        job = job_class(spark, str(tmp_path / "home"), SchemaLimits(names=3))
        job.drain(read_topic(spark, "parquet", {"path": source_dir}))
        return job

    return run


def collect_documents(job):
    return [
        json.loads(row[1])
        for row in sorted(
            job.result().select("msg_offset", to_json("document")).collect()
        )
    ]


def test_adds_fields_and_widens_types_preserving_original_literals(restart):
    job = restart(
        b'{"n": 9007199254740993, "later": null, "owner": {"since": 2017}}',
        None,
        b'{"n": "\xff"}',
        b'{"n"',
    )
    assert collect_documents(job) == [{"n": 9007199254740993, "owner": {"since": 2017}}]
    assert sorted(
        table_to_rows(job.malformed_records.read().select("msg_value").toArrow())
    ) == [(b'{"n"',), (b'{"n": "\xff"}',)]

    job = restart(b'{"n": 1.50, "later": true, "owner": {"rooms": [1]}}')
    assert [document["n"] for document in collect_documents(job)] == [
        9007199254740992.0,
        1.5,
    ]
    restart(b'{"n": 2}')
    job = restart(b'{"n": "many", "N": 1}')
    assert collect_documents(job) == [
        {"n": "9007199254740993", "owner": {"since": 2017}},
        {"n": "1.50", "later": True, "owner": {"rooms": [1]}},
        {"n": "2"},
        {"n": "many", "N_2": 1},
    ]
    type_history = [
        (version.first_batch, version.schema["n"].dataType.simpleString())
        for version in job.versions()
    ]
    assert type_history == [(0, "bigint"), (1, "double"), (3, "string")]


def test_conflicting_types_become_variants_and_high_cardinality_objects_stay_maps(
    restart,
):
    documents = [
        {"owner": {"since": 2017}, "seen": {"a": 1}},
        {"owner": "unknown", "seen": {"b": 1, "c": 2, "d": 3}},
        {"owner": [1.5], "seen": {"e": 4}},
    ]
    for document in documents:
        job = restart(document)
    assert collect_documents(job) == documents
    assert (
        job.versions()[-1].schema.simpleString()
        == "struct<owner:variant,seen:map<string,bigint>>"
    )


def test_new_field_is_null_in_earlier_rows_without_scanning_raw_payloads(
    restart, settings
):
    class CrashingJob(SchemaEvolutionJob):
        def apply(self, batch, batch_id):
            super().apply(batch, batch_id)
            raise ConnectionError("lost after writing")

    restart({"rent": 5})
    with pytest.raises(StreamingQueryException, match="lost after writing"):
        restart({"rent": 6, "floor": 2}, job_class=CrashingJob)
    result_df = restart().result().select("document.rent", "document.floor")
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    assert "msg_value" not in result_df._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, result_df.collect())) == [(5, None), (6, 2)]
