"""Replay archived records through the streaming jobs to backfill a table or test restart recovery.

The archive is written to an input directory in batches, in its original order. After each batch the
stream processes all available data and stops, so every later batch resumes from the checkpoint.
Each stream function returns the stream's final table.
"""

from collections.abc import Callable
from datetime import datetime, timezone
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    bit_or,
    col,
    collect_list,
    count_distinct,
    explode,
    forall,
    greatest,
    lit,
    octet_length,
    size,
    struct,
    trunc,
    when,
)

from yieldmap.functions.documents import is_json_object, extract_literals, utf8_text
from yieldmap.functions.evaluation import let
from yieldmap.functions.times import utc_day
from yieldmap.operators.joins import attach, broadcast_if_small
from yieldmap.sources.nested import explode_leaves, with_leaf_values
from yieldmap.sources.paths import (
    DOUBLE,
    extract_document_paths,
    to_dotted_path,
    build_schema,
    infer_shape,
    type_name,
)
from yieldmap.sources.tables import read_table
from yieldmap.streaming.adverts import AdvertSessions, LiveAdverts, RentChanges
from yieldmap.streaming.base import StreamJob
from yieldmap.streaming.evolving import SchemaEvolutionJob
from yieldmap.streaming.expiring import AdvertExpiry
from yieldmap.streaming.ingest import (
    DecodingJob,
    DeduplicationJob,
    InferredSchemaDecodingJob,
    LandingJob,
    ListingCleaningJob,
)
from yieldmap.streaming.statistics import (
    LiveRanking,
    QualityMonitor,
    RunningRentalIncome,
    WeeklyRentWindows,
)
from yieldmap.streaming.topic import filter_keyed_records, read_topic
from yieldmap.workspace import materialise, new_scratch_dir, stored

FIRST_RUN_CUTOFF = datetime(2025, 7, 1, tzinfo=timezone.utc)


def split_into_batches(rows: DataFrame, order: str, count: int) -> list[DataFrame]:
    """Split rows into consecutive ranges of roughly equal size by the non-null numeric column ``order``."""
    boundaries = rows.approxQuantile(order, [i / count for i in range(1, count)], 0.01)

    def in_range(lower: float | None, upper: float | None) -> Column:
        meets_lower_bound = lit(True) if lower is None else col(order) >= int(lower)
        return (
            meets_lower_bound
            if upper is None
            else meets_lower_bound & (col(order) < int(upper))
        )

    return [
        rows.filter(in_range(lower, upper))
        for lower, upper in pairwise([None, *boundaries, None])
    ]


def split_by_arrival_week(records: DataFrame) -> list[DataFrame]:
    """Split records by arrival week: the UTC week of the latest ``msg_time`` seen so far in their topic partition.

    This is derived from each week's first offset in the partition, which avoids sorting the payloads.
    """
    partition_cols = ["topic", "msg_partition"]
    sent_week = trunc(utc_day(col("msg_time")), "week")
    offsets = records.groupBy(*partition_cols, sent_week.alias("week")).agg(
        F.min("msg_offset").alias("first_offset")
    )
    week_starts = offsets.groupBy(*partition_cols).agg(
        collect_list(struct("week", "first_offset")).alias("starts")
    )
    started_weeks = F.filter(
        "starts", lambda start: start["first_offset"] <= col("msg_offset")
    )
    joined = attach(
        records, broadcast_if_small(materialise(week_starts)), partition_cols
    )
    week = greatest(sent_week, array_max(started_weeks["week"])).alias("week")
    records_with_week = stored(joined.select(*records.columns, week), "arrivals")
    weeks = sorted(
        row.week for row in records_with_week.select("week").distinct().collect()
    )
    return [
        records_with_week.filter(col("week") == week).drop("week") for week in weeks
    ] or [records]


def replay(
    job: StreamJob,
    batches: list[DataFrame],
    read_stream: Callable[[str], DataFrame] | None = None,
) -> DataFrame:
    """Append the batches to a new input directory, processing all available data after each one.

    ``read_stream`` opens the directory as a stream; by default it is read as the rentals topic.
    """
    input_dir = new_scratch_dir(job.spark, "inbox")
    for batch in batches:
        batch.write.mode("append").parquet(input_dir)
        job.drain(
            read_stream(input_dir)
            if read_stream
            else read_topic(job.spark, "parquet", {"path": input_dir})
        )
    return job.result()


def stream_land_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append every raw topic record to a Parquet directory."""
    return _replay_topic(LandingJob(spark, _new_stream_dir(spark)), data_dir, count=3)


def stream_resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the topic in three runs that share a checkpoint, computing per-partition statistics after each run.

    The first run reads the records sent before July 2025, the second reads the rest, and the third has no new data.
    """
    records = read_table(spark, data_dir, "rental_topic")
    before_cutoff = col("msg_time") < lit(FIRST_RUN_CUTOFF)
    job = LandingJob(spark, _new_stream_dir(spark))
    input_dir = new_scratch_dir(spark, "inbox")

    snapshots = []
    for run_no, batch in enumerate(
        [records.filter(before_cutoff), records.filter(~before_cutoff), None], start=1
    ):
        if batch is not None:
            batch.write.mode("append").parquet(input_dir)
        job.drain(read_topic(spark, "parquet", {"path": input_dir}))
        snapshots.append(
            materialise(
                _compute_partition_stats(job.result()).withColumn("run_no", lit(run_no))
            )
        )

    run_numbers = explode(lit(list(range(1, len(snapshots) + 1)))).alias("run_no")
    expected_keys = (
        records.select("topic", "msg_partition").distinct().select(run_numbers, "*")
    )
    return expected_keys.join(
        reduce(DataFrame.union, snapshots), expected_keys.columns, "left"
    ).fillna(0)


def stream_decode_rentals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the topic's payloads into rental rows, flagging withdrawn and malformed records."""
    return _replay_topic(DecodingJob(spark, _new_stream_dir(spark)), data_dir).drop(
        "description", "malformed_value"
    )


def stream_with_inferred_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the topic with a schema inferred from the source files, so that undeclared fields are included.

    The stream's table is typed and nested. The result is flattened to one row per record and leaf.
    """
    paths = extract_document_paths(
        read_table(spark, data_dir, "rental_lines"), col("raw_line")
    )
    job = InferredSchemaDecodingJob(
        spark, _new_stream_dir(spark), build_schema(infer_shape(paths))
    )
    return with_leaf_values(
        explode_leaves(_replay_topic(job, data_dir), job.schema), paths
    )


def stream_evolving_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the topic with schema evolution, computing per-field statistics after each of three runs.

    To exercise the worst case, documents with the narrowest types come first: strings only, then strings and
    integers only, then all other records. Each run therefore has to widen the types written by earlier runs.
    """

    def assign_run_no(literals: Column) -> Column:
        all_longs = forall(
            literals, lambda literal: literal.try_cast("long").isNotNull()
        )
        return when(size(literals) == 0, 1).when(all_longs, 2).otherwise(3)

    payload = utf8_text("msg_value")
    run = when(
        is_json_object(payload), let(extract_literals(payload), assign_run_no)
    ).otherwise(3)
    # Each record is parsed several times, so rebalance for parallelism even if the archive has few files.
    records = stored(
        read_table(spark, data_dir, "rental_topic")
        .hint("rebalance")
        .withColumn("run_no", run),
        "runs",
    )
    job = SchemaEvolutionJob(spark, _new_stream_dir(spark))
    input_dir = new_scratch_dir(spark, "inbox")
    run_stats = []
    for run_no in (1, 2, 3):
        records.filter(col("run_no") == run_no).drop("run_no").write.mode(
            "append"
        ).parquet(input_dir)
        job.drain(read_topic(spark, "parquet", {"path": input_dir}))
        leaves = explode_leaves(
            job.result().select(lit(run_no).alias("run_no"), "document"),
            job.versions()[-1].schema,
        )
        run_stats.append(materialise(_compute_field_stats(leaves)))
    return reduce(DataFrame.union, run_stats)


def stream_expire_adverts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the topic in weekly batches, expiring adverts inactive for seven days and separating out late records.

    The timer query processes earlier weeks while the next week is split into on-time and late records.
    It is stopped halfway through and resumes from its saved state.
    """
    weeks = split_by_arrival_week(
        filter_keyed_records(read_table(spark, data_dir, "rental_topic"))
    )
    job = AdvertExpiry(spark, _new_stream_dir(spark))
    input_dir = new_scratch_dir(spark, "inbox")
    mid = len(weeks) // 2
    for run_batches in filter(None, [weeks[:mid], weeks[mid:]]):
        with job.running_timers():
            for batch in run_batches:
                batch.write.mode("append").parquet(input_dir)
                job.split(read_topic(spark, "parquet", {"path": input_dir}))
    return job.result()


def stream_drop_resent_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate messages that producers resend under a new offset."""
    return _replay_topic(DeduplicationJob(spark, _new_stream_dir(spark)), data_dir)


def stream_running_rental_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a running average of rental income per postcode from the topic."""
    return _replay_topic(RunningRentalIncome(spark, _new_stream_dir(spark)), data_dir)


def stream_live_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the top 20 postcodes by rental income from the topic, joined with their static listing income."""
    return _replay_topic(
        LiveRanking(
            spark, _new_stream_dir(spark), read_table(spark, data_dir, "listings")
        ),
        data_dir,
    )


def stream_weekly_rent_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each sector's asking rent over sliding seven-day windows of crawl time."""
    return _replay_topic(WeeklyRentWindows(spark, _new_stream_dir(spark)), data_dir)


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the topic's invalid and delayed records per day."""
    return _replay_topic(QualityMonitor(spark, _new_stream_dir(spark)), data_dir)


def stream_upsert_adverts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a table of live adverts by upserting newer documents and deleting withdrawn adverts."""
    return _replay_topic(LiveAdverts(spark, _new_stream_dir(spark)), data_dir)


def stream_rent_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert whenever an advert's asking rent changes."""
    return _replay_topic(RentChanges(spark, _new_stream_dir(spark)), data_dir)


def stream_advert_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure time on the market by grouping each advert's messages into sessions."""
    return _replay_topic(AdvertSessions(spark, _new_stream_dir(spark)), data_dir)


def stream_geocode_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean incoming listings and geocode them against the static postcode polygons."""
    job = ListingCleaningJob(
        spark, _new_stream_dir(spark), read_table(spark, data_dir, "postcode_areas")
    )
    listings = read_table(spark, data_dir, "listings")
    return replay(
        job,
        split_into_batches(listings, "listing_id", 2),
        spark.readStream.schema(listings.schema).parquet,
    )


def _new_stream_dir(spark: SparkSession) -> str:
    return new_scratch_dir(spark, "stream")


def _replay_topic(job: StreamJob, data_dir: str, count: int = 2) -> DataFrame:
    return replay(
        job,
        split_into_batches(
            read_table(job.spark, data_dir, "rental_topic"), "msg_offset", count
        ),
    )


def _compute_partition_stats(landed_records: DataFrame) -> DataFrame:
    return landed_records.groupBy("topic", "msg_partition").agg(
        F.count("*").alias("landed"),
        count_distinct("msg_offset").alias("distinct_offsets"),
        F.sum(octet_length("msg_value")).alias("value_bytes"),
    )


def _compute_field_stats(leaves: DataFrame) -> DataFrame:
    numeric_value = col("text").try_cast("double")
    # Adding 0.0 normalises -0.0 to 0.0, so they count as one distinct value.
    value = when(col("kind") == DOUBLE, (numeric_value + 0.0).cast("string")).otherwise(
        col("text")
    )
    field_type = type_name(bit_or("kind"))
    return leaves.groupBy("run_no", to_dotted_path("path").alias("field_path")).agg(
        field_type.alias("field_type"),
        F.count("*").alias("leaf_count"),
        count_distinct(value).alias("distinct_count"),
        when(field_type.isin("long", "double"), F.sum(numeric_value)).alias(
            "number_sum"
        ),
    )
