"""Streaming jobs that track individual adverts by message key. Keys may be heavily skewed."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lag,
    lit,
    shiftright,
    unix_micros,
)

from yieldmap.functions.numbers import first_number
from yieldmap.functions.times import SECONDS_PER_DAY, time_bucket
from yieldmap.operators.sequences import latest_per_key, with_lag
from yieldmap.sources.keyed import KeyedTable
from yieldmap.streaming.base import AggregateJob, CommitJob
from yieldmap.streaming.topic import (
    RECORD_ID_COLUMNS,
    advert_key,
    decode_records,
    filter_keyed_records,
    decode_valid_documents,
)
from yieldmap.workspace import materialise

SESSION_GAP_SECONDS = 7 * SECONDS_PER_DAY
# Limit skew: a task sorts at most 2**16 consecutive offsets at a time, however many an advert has.
_OFFSET_BLOCK_BITS = 16


class LiveAdverts(CommitJob):
    """Tracks the adverts whose latest record by message time is a document rather than a tombstone.

    Tombstones are retained in the table so that an older, late-arriving document cannot undo the delete.
    """

    _FIELDS = ("postal_code", "rent", "availability")
    _ORDER = ("msg_time", *RECORD_ID_COLUMNS)

    @property
    def table(self) -> KeyedTable:
        return KeyedTable(self.spark, self.table_path, ["msg_key"], self._ORDER)

    def changes(self, batch: DataFrame) -> DataFrame:
        records = decode_records(filter_keyed_records(batch), self._FIELDS).filter(
            col("status") != "malformed"
        )
        versions = records.select("msg_key", *self._ORDER, "status", *self._FIELDS)
        return latest_per_key(versions, ["msg_key"], self._ORDER)

    def result(self) -> DataFrame:
        return (
            super()
            .result()
            .filter(col("status") == "ok")
            .select(advert_key(), *self._FIELDS, "msg_time")
        )


class RentChanges(CommitJob):
    """Emits an alert when an advert's rent differs from its previous document in the same topic partition.

    The main table is a changelog of each advert's first rent and every change. ``last_rents`` stores the
    latest entry per advert, so a batch never scans the changelog's history. It is derived from the changelog
    and written after it, so a batch that fails between the two writes is completed when Spark replays it.
    """

    _ADVERT = ("topic", "msg_partition", "msg_key")

    @property
    def last_rents(self) -> KeyedTable:
        return KeyedTable(
            self.spark, f"{self.folder}/last_rents", self._ADVERT, ["msg_offset"]
        )

    def changes(self, batch: DataFrame) -> DataFrame:
        documents = decode_valid_documents(filter_keyed_records(batch), ["rent"])
        rents = documents.select(
            *self._ADVERT, "msg_offset", first_number("rent").alias("new_rent")
        ).dropna()
        rents = materialise(rents)
        rent_history = rents.withColumn("is_new", lit(True))
        if self.last_rents.exists():
            stored_rents = self.last_rents.with_stored(
                rents.select(*self._ADVERT).distinct(), ["new_rent"]
            ).dropna()
            rent_history = rent_history.unionByName(
                stored_rents.select(
                    *self._ADVERT, "stored.*", lit(False).alias("is_new")
                )
            )
        offset_block = shiftright("msg_offset", _OFFSET_BLOCK_BITS)
        lagged = with_lag(
            rent_history,
            self._ADVERT,
            "msg_offset",
            offset_block,
            "new_rent",
            "old_rent",
        )
        return lagged.filter(
            col("is_new") & ~col("old_rent").eqNullSafe(col("new_rent"))
        ).drop("is_new")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        super().apply(batch, batch_id)
        changelog_entries = self.table.read_commit(batch_id).drop("old_rent")
        self.last_rents.commit(
            latest_per_key(changelog_entries, self._ADVERT, ["msg_offset"]), batch_id
        )

    def result(self) -> DataFrame:
        alerts = super().result().filter(col("old_rent").isNotNull())
        return alerts.select(*RECORD_ID_COLUMNS, advert_key(), "old_rent", "new_rent")


class AdvertSessions(AggregateJob):
    """Sessionises each advert's records, ending a session after more than seven days of inactivity.

    The state aggregates an advert's records per seven-day bucket, since a bucket cannot contain two sessions.
    Buckets are merged into sessions on read, so an arbitrarily late record can still merge two sessions.
    """

    keys = ("msg_key", "slot")

    def aggregate(self, records: DataFrame) -> DataFrame:
        return (
            filter_keyed_records(records)
            .groupBy(
                "msg_key", time_bucket("msg_time", SESSION_GAP_SECONDS).alias("slot")
            )
            .agg(
                F.min("msg_time").alias("first_time"),
                F.max("msg_time").alias("last_time"),
                count("*").alias("record_count"),
                count_if(col("msg_value").isNull()).alias("withdrawal_count"),
            )
        )

    def result(self) -> DataFrame:
        advert_window = Window.partitionBy("msg_key").orderBy("slot")
        gap_us = unix_micros("first_time") - unix_micros(
            lag("last_time").over(advert_window)
        )
        buckets = (
            super()
            .result()
            .withColumn("is_break", gap_us > SESSION_GAP_SECONDS * 1_000_000)
        )
        sessions = (
            buckets.withColumn("spell", count_if("is_break").over(advert_window))
            .groupBy("msg_key", "spell")
            .agg(
                F.min("first_time").alias("first_time"),
                F.max("last_time").alias("last_time"),
                F.sum("record_count").alias("record_count"),
                F.sum("withdrawal_count").alias("withdrawal_count"),
            )
        )
        return sessions.select(
            advert_key(), "first_time", "last_time", "record_count", "withdrawal_count"
        )
