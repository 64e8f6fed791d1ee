"""File and folder helpers for any Hadoop-compatible file system."""

import uuid

from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths of the files and folders that match a glob pattern."""
    return sorted(
        status.getPath().toString() for status in _glob_statuses(spark, pattern)
    )


def get_completion_time(spark: SparkSession, folder: str) -> int | None:
    """Return the modification time of the folder's success marker in epoch milliseconds, or ``None`` if missing."""
    markers = _glob_statuses(spark, f"{folder}/{SUCCESS_MARKER}")
    return markers[0].getModificationTime() if markers else None


def get_folder_size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files in a folder and its subfolders."""
    file_system, path = _get_filesystem_and_path(spark, folder)
    return file_system.getContentSummary(path).getLength()


def create_marker(spark: SparkSession, file: str) -> None:
    """Create an empty file if it does not already exist."""
    file_system, path = _get_filesystem_and_path(spark, file)
    file_system.createNewFile(path)


def read_small_file(spark: SparkSession, file: str) -> str | None:
    """Return the contents of a small text file, or ``None`` if it does not exist."""
    file_system, path = _get_filesystem_and_path(spark, file)
    if not file_system.exists(path):
        return None
    stream = file_system.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_small_file(spark: SparkSession, file: str, text: str) -> None:
    """Atomically create a small text file. An existing file is left unchanged."""
    file_system, path = _get_filesystem_and_path(spark, file)
    if file_system.exists(path):
        return
    temp_path = f"{file}.{uuid.uuid4().hex}.draft"
    stream = file_system.create(_get_filesystem_and_path(spark, temp_path)[1])
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    commit_path(spark, temp_path, file)


def commit_path(spark: SparkSession, temp_path: str, final_path: str) -> None:
    """Rename a completed file or folder to ``final_path``, which must not exist. Atomic where renames are atomic."""
    file_system, target = _get_filesystem_and_path(spark, final_path)
    file_system.mkdirs(target.getParent())
    if file_system.exists(target) or not file_system.rename(
        _get_filesystem_and_path(spark, temp_path)[1], target
    ):
        raise OSError(f"{temp_path} could not be renamed to {final_path}.")


def _glob_statuses(spark: SparkSession, pattern: str) -> list:
    file_system, path = _get_filesystem_and_path(spark, pattern)
    return list(file_system.globStatus(path) or [])


def _get_filesystem_and_path(spark: SparkSession, location: str) -> tuple:
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path
