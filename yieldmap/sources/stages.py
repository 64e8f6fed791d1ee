"""Named Parquet tables for intermediate pipeline stages and published outputs."""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from yieldmap.sources.folders import (
    SUCCESS_MARKER,
    get_completion_time,
    create_marker,
    glob_paths,
)
from yieldmap.workspace import new_scratch_dir, run_concurrently


class IncompleteStageError(RuntimeError):
    """Raised when a stage is missing or only partially written."""


@dataclass(frozen=True)
class Stages:
    """Staging tables under one root directory, each in a subdirectory named after the table."""

    spark: SparkSession
    root: str

    @classmethod
    def at(cls, spark: SparkSession, root: str | None) -> "Stages":
        """Return the stages under ``root``, defaulting to a new scratch directory."""
        return cls(spark, root or new_scratch_dir(spark, "stages"))

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def has(self, name: str, newer_than: Sequence[str] = ()) -> bool:
        """Return whether this stage and those in ``newer_than`` are complete, and none of them finished after it."""
        stage_time, *upstream_times = times = [
            get_completion_time(self.spark, self.path(stage))
            for stage in (name, *newer_than)
        ]
        return None not in times and all(
            upstream_time <= stage_time for upstream_time in upstream_times
        )

    def read(self, name: str) -> DataFrame:
        """Read a stage, raising ``IncompleteStageError`` if it is missing or partially written."""
        if not self.has(name):
            raise IncompleteStageError(
                f"{self.path(name)} is missing or was not written to the end."
            )
        return self.spark.read.parquet(self.path(name))

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a stage and read it back, truncating the lineage for downstream steps."""
        df.write.mode("overwrite").parquet(self.path(name))
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def write_all(self, tables: Mapping[str, DataFrame]) -> list[DataFrame]:
        """Overwrite several independent stages concurrently."""
        return run_concurrently(
            self.spark, *(partial(self.write, name, df) for name, df in tables.items())
        )


@dataclass(frozen=True)
class Publication:
    """Versioned output tables. Each run writes a new version, which atomically becomes current once complete.

    The previous version stays readable during a write, and a failed run loses no data. Superseded versions
    are no longer read and may be deleted. Assumes a single writer at a time.
    """

    spark: SparkSession
    root: str

    @classmethod
    def at(cls, spark: SparkSession, root: str | None) -> "Publication":
        """Return the publication under ``root``, defaulting to a new scratch directory."""
        return cls(spark, root or new_scratch_dir(spark, "published"))

    @contextmanager
    def new_version(self) -> Iterator[Stages]:
        """Yield a new version to write to, and publish all its tables atomically if the block exits without error."""
        version_paths = glob_paths(self.spark, f"{self.root}/version-*")
        version_number = (
            int(version_paths[-1].rsplit("-", 1)[1]) + 1 if version_paths else 1
        )
        version = Stages(self.spark, f"{self.root}/version-{version_number:010d}")
        yield version
        create_marker(self.spark, version.path(SUCCESS_MARKER))

    def read(self, name: str) -> DataFrame:
        """Read a table from the latest complete version."""
        markers = glob_paths(self.spark, f"{self.root}/version-*/{SUCCESS_MARKER}")
        if not markers:
            raise IncompleteStageError(f"Nothing has been published under {self.root}.")
        return Stages(self.spark, markers[-1].removesuffix(f"/{SUCCESS_MARKER}")).read(
            name
        )
