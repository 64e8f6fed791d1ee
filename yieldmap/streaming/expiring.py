"""Expire inactive adverts, keeping streaming state only for recently active ones.

Two queries are chained, because Spark's watermark would silently drop late records and a session window would
send all records for a hot key to one task. The first query routes late records to a separate table and
pre-aggregates the rest into a few activity summaries per advert, stored under ``sightings``. The second keeps each
advert's open session in the state store, as a session window that is emitted and evicted once the watermark passes
its end. Summaries it has consumed are no longer needed and may be deleted, except for those of the latest batch.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import timedelta
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_list,
    explode,
    greatest,
    inline,
    lit,
    pmod,
    session_window,
    sort_array,
    struct,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from yieldmap.sources.folders import commit_path, read_small_file, write_small_file
from yieldmap.sources.incremental import IncrementalTable
from yieldmap.streaming.base import AppendJob, StreamJob
from yieldmap.streaming.topic import RECORD_ID_COLUMNS, advert_key, filter_keyed_records

INACTIVITY_TIMEOUT = timedelta(days=7)
GRACE_PERIOD = timedelta(hours=1)

_MICROSECOND = timedelta(microseconds=1)
_SESSION_SCHEMA = "first_us long, last_us long, topic string, msg_partition int, msg_offset long, is_withdrawn boolean"
# Shift event time forward by 2,000 years, since the watermark starts in 1970 and Spark drops rows at or before it.
# The extra microsecond keeps a session open while the watermark is exactly at its end.
_CLOCK_OFFSET_US = timedelta(days=730_485) // _MICROSECOND + 1


class ExpiryTimers(AppendJob):
    """Merges activity summaries into session windows and appends the last record of each expired session."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        timeout: timedelta,
        grace_period: timedelta,
    ) -> None:
        super().__init__(spark, folder)
        self._silence_us = timeout // _MICROSECOND
        self._grace_us = grace_period // _MICROSECOND

    def rows(self, records: DataFrame) -> DataFrame:
        events = records.withColumn(
            "sent_us", explode(array_distinct(array("first_us", "last_us")))
        )
        shifted_events = events.withColumn(
            "clock", timestamp_micros(col("sent_us") + _CLOCK_OFFSET_US)
        )
        sessions = shifted_events.withWatermark(
            "clock", f"{self._grace_us} microseconds"
        ).groupBy(
            "msg_key", session_window("clock", f"{self._silence_us} microseconds")
        )
        closed_sessions = sessions.agg(
            F.max(struct("last_us", *RECORD_ID_COLUMNS, "is_withdrawn")).alias("last")
        )
        return self._described(
            closed_sessions.select("msg_key", "last.*").filter(~col("is_withdrawn")),
            "expired",
        )

    def remembered(self) -> DataFrame:
        """Read the state store, returning each advert's ``msg_key`` and its open sessions in ``spells``, oldest first."""
        state = (
            self.spark.read.format("statestore")
            .load(self.checkpoint_path)
            .select("value.*")
        )
        first_us = unix_micros("session_window.start") - _CLOCK_OFFSET_US
        sessions = state.select(
            "msg_key", struct(first_us.alias("first_us"), "max.*").alias("spell")
        )
        return sessions.groupBy("msg_key").agg(
            sort_array(collect_list("spell")).alias("spells")
        )

    def live(self) -> DataFrame:
        """Return the latest record of each advert that has neither expired nor been withdrawn."""
        latest_sessions = self.remembered().select(
            "msg_key", inline(F.slice("spells", -1, 1))
        )
        return self._described(latest_sessions.filter(~col("is_withdrawn")), "live")

    def _described(self, sessions: DataFrame, status: str) -> DataFrame:
        records = sessions.withColumn("msg_time", timestamp_micros("last_us"))
        return _with_status(
            records, status, timestamp_micros(col("last_us") + self._silence_us)
        )


class AdvertExpiry(StreamJob):
    """Outputs records with a ``status`` of ``late``, ``expired`` or ``live``. Records without a key are ignored.

    After each batch, the watermark is the maximum message time so far minus ``grace_period``. Records in later
    batches at or before the watermark are late: they are stored unchanged in ``late_records`` and have no other
    effect. An advert expires when no record follows its last one within ``timeout`` and the watermark, truncated to
    milliseconds, passes that deadline. An advert can expire repeatedly, but a session ending in a tombstone is not
    reported as expired.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        timeout: timedelta = INACTIVITY_TIMEOUT,
        grace_period: timedelta = GRACE_PERIOD,
    ) -> None:
        super().__init__(spark, folder)
        self.late_records = IncrementalTable(spark, f"{folder}/late_records")
        self.timers = ExpiryTimers(spark, f"{folder}/timers", timeout, grace_period)
        self._silence_us = timeout // _MICROSECOND
        self._grace_us = grace_period // _MICROSECOND

    def start(self, records: DataFrame, **trigger: Any) -> StreamingQuery:
        """Start both queries and return the upstream one. The timer query may lag without affecting results."""
        self.timers.start(self._sightings(), **trigger)
        return super().start(records, **trigger)

    def drain(self, records: DataFrame) -> None:
        self.split(records)
        self.timers.drain(self._sightings())

    def split(self, records: DataFrame) -> None:
        """Process all available records with the upstream query only."""
        super().start(records, availableNow=True).awaitTermination()

    @contextmanager
    def running_timers(self) -> Iterator[None]:
        """Keep the timer query running across any number of ``split`` calls. On exit, it catches up and stops."""
        timer_query = self.timers.start(
            self._sightings(), processingTime="200 milliseconds"
        )
        try:
            yield
            timer_query.processAllAvailable()
        finally:
            timer_query.stop()
        # A running query can report idle based on a file listing taken just before the last upstream commit.
        self.timers.drain(self._sightings())

    def writer(self, records: DataFrame) -> DataStreamWriter:
        return filter_keyed_records(records).writeStream.foreachBatch(self.apply)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Split one batch into late records and activity summaries.

        The summaries and maximum event time are committed atomically, so the timer query never reads a partial batch.
        """
        if self._latest_time_after(batch_id) is not None:
            return
        prev_max_time = self._latest_time_after(batch_id - 1)
        event_time_us = unix_micros("msg_time")
        is_late = (
            event_time_us <= int(prev_max_time) - self._grace_us
            if prev_max_time
            else lit(False)
        )
        self.late_records.commit(batch.filter(is_late), batch_id)

        # Buckets are as wide as the inactivity timeout, so none can contain a session gap.
        buckets = batch.filter(~is_late).groupBy(
            "msg_key", event_time_us - pmod(event_time_us, lit(self._silence_us))
        )
        last_record = F.max(
            struct(
                event_time_us.alias("last_us"),
                *RECORD_ID_COLUMNS,
                col("msg_value").isNull().alias("is_withdrawn"),
            )
        )
        summaries = buckets.agg(
            F.min(event_time_us).alias("first_us"), last_record.alias("last")
        ).select("msg_key", "first_us", "last.*")
        staging_path = f"{self.folder}/drafts/{uuid.uuid4().hex}"
        summaries.write.parquet(staging_path)
        max_time = greatest(F.max("last_us"), lit(prev_max_time).try_cast("long"))
        max_time = (
            self.spark.read.schema(summaries.schema)
            .parquet(staging_path)
            .agg(max_time)
            .first()[0]
        )
        write_small_file(
            self.spark,
            f"{staging_path}/_latest_time",
            "" if max_time is None else str(max_time),
        )
        commit_path(self.spark, staging_path, self._batch_folder(batch_id))

    def result(self) -> DataFrame:
        late_records = _with_status(
            self.late_records.read(), "late", lit(None).cast("timestamp")
        )
        return (
            self.timers.result()
            .unionByName(self.timers.live())
            .unionByName(late_records)
        )

    def _sightings(self) -> DataFrame:
        return self.spark.readStream.schema(
            f"msg_key binary, {_SESSION_SCHEMA}"
        ).parquet(f"{self.folder}/sightings/batch-*")

    def _batch_folder(self, batch_id: int) -> str:
        return f"{self.folder}/sightings/batch-{batch_id:010d}"

    def _latest_time_after(self, batch_id: int) -> str | None:
        """Return the maximum event time as of a batch, in microseconds.

        The result is empty if no records have been seen yet, and ``None`` if the batch is not committed.
        """
        return read_small_file(
            self.spark, f"{self._batch_folder(batch_id)}/_latest_time"
        )


def _with_status(records: DataFrame, status: str, expires_at: Column) -> DataFrame:
    labelled = records.withColumns({"status": lit(status), "expires_at": expires_at})
    return labelled.select(
        *RECORD_ID_COLUMNS, advert_key(), "status", "msg_time", "expires_at"
    )
