"""Tests for exactly-once appends through a document store client. Store failures are simulated."""

import json
from pathlib import Path

import pytest
from pyspark import TaskContext

from yieldmap.sources.clients import ClientCollection, FolderClient


def make_flaky_client(failing_attempts):
    """Return a client class that raises a connection error in one task after the insert has succeeded."""

    class FlakyClient(FolderClient):
        def insert(self, batch, documents):
            super().insert(batch, documents)
            if (
                TaskContext.get().partitionId() == 1
                and TaskContext.get().attemptNumber() < failing_attempts
            ):
                raise ConnectionError("lost after inserting")

    return FlakyClient


def inserted(folder: Path) -> list[int]:
    return [
        json.loads(line)["id"]
        for file in folder.glob("batches/*/*")
        for line in file.read_text().splitlines()
    ]


def test_append_is_idempotent_across_task_retries_and_redelivery(
    spark, tmp_path, monkeypatch
):
    # The directory path stands in for a connection string that contains a password.
    monkeypatch.setenv("STORE_ADDRESS", str(tmp_path))
    collection = ClientCollection.over(
        spark, make_flaky_client(1), {}, {"path": "STORE_ADDRESS"}
    )
    df = spark.range(0, 30, 1, 3)
    collection.append(df, delivery="2025/07")
    assert (
        len(inserted(tmp_path)) == 40 and len(list(tmp_path.glob("discarded/*"))) == 1
    )
    collection.append(df, delivery="2025/07")
    collection.append(spark.range(30, 32, 1, 1))
    assert sorted(
        row.id for row in collection.read(spark, df.schema).collect()
    ) == list(range(32))


def test_failed_job_commits_no_documents(spark, tmp_path):
    collection = ClientCollection.over(
        spark, make_flaky_client(99), {"path": str(tmp_path)}
    )
    df = spark.range(0, 30, 1, 2)
    with pytest.raises(Exception, match="lost after inserting"):
        collection.append(df)
    assert collection.read(spark, df.schema).count() == 0
    assert inserted(tmp_path) and len(list(tmp_path.glob("discarded/*"))) >= 2
