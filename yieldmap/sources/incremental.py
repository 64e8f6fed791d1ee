"""A merge-on-read Parquet table that is updated in numbered commits and can be read at any time."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from yieldmap.sources.folders import SUCCESS_MARKER, glob_paths

# Commits are grouped into parent folders so that finding the recent ones does not require listing them all.
_COMMITS_PER_GROUP = 256


@dataclass(frozen=True)
class IncrementalTable:
    """A table that stores each commit as a new folder of changed rows and applies ``merge`` on read.

    A commit is visible only once Spark has written its success marker, so a failed write leaves
    the table unchanged, and repeating a commit number is a no-op. After ``snapshot_every`` commits
    the merged table is saved as a snapshot, which bounds the cost of a read; older folders are then no
    longer read and may be expired. ``merge`` must accept its own output, and the rows within each commit
    must already be merged. Without ``merge`` the table is append-only. Concurrent writers are not supported.
    """

    spark: SparkSession
    root: str
    merge: Callable[[DataFrame], DataFrame] | None = None
    snapshot_every: int = 16

    def commit(self, df: DataFrame, commit_id: int | None = None) -> None:
        """Write ``df`` as commit ``commit_id``, which defaults to the next number in sequence."""
        last_commit_id = self.last_commit()
        commit_id = last_commit_id + 1 if commit_id is None else commit_id
        if commit_id <= last_commit_id:
            return
        self._write(df, self._folder("commit", commit_id))
        if self.merge and len(self._live_folders()) > self.snapshot_every:
            self._write_snapshot(self._folder("snapshot", commit_id))

    def read(self) -> DataFrame:
        """Read the table as of its last complete commit."""
        return self._folded()

    def read_commit(self, commit_id: int) -> DataFrame:
        """Read the rows of a single commit, without merging."""
        return self.spark.read.parquet(self._folder("commit", commit_id))

    def exists(self) -> bool:
        return self.last_commit() >= 0

    def last_commit(self) -> int:
        """Return the ID of the last complete commit, or -1 if there is none."""
        return next((commit_id for commit_id, _ in self._newest_first()), -1)

    def _write(self, df: DataFrame, folder: str) -> None:
        df.write.mode("overwrite").parquet(folder)

    def _write_snapshot(self, folder: str) -> None:
        self._write(self._folded(), folder)

    def _scan(self, folders: list[str]) -> DataFrame:
        return self.spark.read.parquet(*folders)

    def _folded(self) -> DataFrame:
        folders = self._live_folders()
        return (
            self.merge(self._scan(folders))
            if self.merge and len(folders) > 1
            else self._scan(folders)
        )

    def _live_folders(self) -> list[str]:
        """Return the folders of the latest snapshot and all later commits, oldest first."""
        folders = []
        for commit_id, kind in self._newest_first():
            folders.append(self._folder(kind, commit_id))
            if kind == "snapshot":
                break
        if not folders:
            raise FileNotFoundError(f"{self.root} has no complete commit.")
        return folders[::-1]

    def _newest_first(self) -> Iterator[tuple[int, str]]:
        """Yield the commit ID and kind of each complete folder; a snapshot precedes the commit with the same ID."""
        for group_folder in reversed(glob_paths(self.spark, f"{self.root}/shelf-*")):
            markers = glob_paths(self.spark, f"{group_folder}/*/{SUCCESS_MARKER}")
            name_parts = (marker.split("/")[-2].split("-") for marker in markers)
            yield from sorted(
                ((int(commit_id), kind) for kind, commit_id in name_parts), reverse=True
            )

    def _folder(self, kind: str, commit_id: int) -> str:
        return f"{self.root}/shelf-{commit_id // _COMMITS_PER_GROUP:08d}/{kind}-{commit_id:010d}"
