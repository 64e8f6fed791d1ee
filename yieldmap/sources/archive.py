"""Restore archived deliveries to their original file formats for backfills and test runs.

The archive tables hold every delivered line, file and message unchanged. Restoring them lets the
same readers process both the archive and a live inbox.
"""

from pyspark.sql import DataFrame

from yieldmap.sources.folders import glob_paths
from yieldmap.workspace import new_scratch_dir

_MIN_LANDED_FILES = 24
_MAX_RECORDS_PER_LANDED_FILE = 100_000


def restore_lines(lines: DataFrame) -> str:
    """Write archived lines to text files in a new folder and return its path."""
    folder = new_scratch_dir(lines.sparkSession, "inbox")
    lines.select("raw_line").write.text(folder)
    return folder


def restore_named_files(lines: DataFrame) -> tuple[str, list[str]]:
    """Write archived lines to a new inbox partitioned by ``file_name``; return its path and partition folder names.

    A file that is too large for one task is written as multiple part files.
    """
    folder = new_scratch_dir(lines.sparkSession, "inbox")
    lines.select("file_name", "raw_line").hint(
        "rebalance", "file_name"
    ).write.partitionBy("file_name").text(folder)
    return folder, [
        path.rsplit("/", 1)[1]
        for path in glob_paths(lines.sparkSession, f"{folder}/file_name=*")
    ]


def restore_landed_files(records: DataFrame) -> str:
    """Write archived messages as many small Parquet files, like a streaming sink, and return the folder path."""
    folder = new_scratch_dir(records.sparkSession, "landed")
    records_per_file = min(
        records.count() // _MIN_LANDED_FILES + 1, _MAX_RECORDS_PER_LANDED_FILE
    )
    records.write.option("maxRecordsPerFile", records_per_file).parquet(folder)
    return folder
