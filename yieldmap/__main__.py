"""Command-line interface: ``python -m yieldmap {list,run,rank,export,stream}``."""

import argparse
import logging
import pkgutil
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from yieldmap.catalog import discover_jobs, get_job_summary
from yieldmap.operators.geocoding import (
    Geocoder,
    make_nearest_address_geocoder,
    make_polygon_geocoder,
    with_fallback,
)
from yieldmap.operators.pacing import RequestPolicy, make_rate_limited_geocoder
from yieldmap.operators.quality import QualityError, require_non_empty
from yieldmap.plans.loading import (
    append_full_documents,
    export_documents,
    infer_schema,
    stage_full_documents,
    read_staged_rental_documents,
)
from yieldmap.plans.outlines import stage_boundary_files, stage_valid_boundaries
from yieldmap.plans.ranking import run_ranking
from yieldmap.session import LONG_RUNNING_STREAM_SETTINGS, build_session
from yieldmap.sources.clients import ClientCollection
from yieldmap.sources.collections import DocumentCollection
from yieldmap.sources.incremental import IncrementalTable
from yieldmap.sources.json_files import read_json_documents, read_json_lines
from yieldmap.sources.paths import extract_document_paths
from yieldmap.sources.stages import IncompleteStageError, Stages
from yieldmap.streaming.adverts import AdvertSessions, LiveAdverts, RentChanges
from yieldmap.streaming.base import CheckpointMismatchError
from yieldmap.streaming.evolving import SchemaEvolutionJob
from yieldmap.streaming.expiring import AdvertExpiry
from yieldmap.streaming.ingest import (
    DecodingJob,
    DeduplicationJob,
    InferredSchemaDecodingJob,
    LandingJob,
)
from yieldmap.streaming.statistics import (
    QualityMonitor,
    RunningRentalIncome,
    WeeklyRentWindows,
)
from yieldmap.streaming.topic import read_topic

TOPIC_STREAMS = {
    "land": LandingJob,
    "decode": DecodingJob,
    "deduplicate": DeduplicationJob,
    "running-income": RunningRentalIncome,
    "weekly-windows": WeeklyRentWindows,
    "quality": QualityMonitor,
    "live-adverts": LiveAdverts,
    "rent-changes": RentChanges,
    "spells": AdvertSessions,
    "expire": AdvertExpiry,
    "evolve": SchemaEvolutionJob,
}


def main(argv: Sequence[str] | None = None) -> None:
    arguments = _build_parser().parse_args(argv)
    if arguments.command == "list":
        for name, job in sorted(discover_jobs().items()):
            print(f"{name}: {get_job_summary(job)}")
        return
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("yieldmap").setLevel(logging.INFO)
    settings = {
        **(LONG_RUNNING_STREAM_SETTINGS if arguments.command == "stream" else {}),
        **dict(arguments.conf),
    }
    try:
        arguments.action(
            SparkSession.getActiveSession()
            or build_session(arguments.master, settings),
            arguments,
        )
    except (QualityError, IncompleteStageError, CheckpointMismatchError) as error:
        raise SystemExit(f"yieldmap: {error}") from error


def _run_job_command(spark: SparkSession, arguments: argparse.Namespace) -> None:
    result_df = discover_jobs()[arguments.job](spark, arguments.data)
    if arguments.output:
        result_df.write.parquet(arguments.output)
    else:
        result_df.show(truncate=40)


def _run_rank_command(spark: SparkSession, arguments: argparse.Namespace) -> None:
    geocoder = _geocoder(Stages(spark, arguments.stages), arguments)
    input_paths = (arguments.rentals, arguments.listings)
    output_dirs = (arguments.stages, arguments.output)
    reader = read_json_lines if arguments.by_line else read_json_documents
    run_ranking(
        spark,
        *input_paths,
        geocoder,
        *output_dirs,
        arguments.resume,
        arguments.fail,
        read_rentals=reader,
    ).show()


def _geocoder(stages: Stages, arguments: argparse.Namespace) -> Geocoder:
    """Build a fallback chain from the configured geocoders: polygon, nearest address, then external service.

    Each geocoder only receives the points that the previous ones could not resolve.
    """
    geocoders = []
    if arguments.areas or arguments.geojson:
        geocoders.append(
            make_polygon_geocoder(_load_postcode_boundaries(stages, arguments))
        )
    if arguments.addresses:
        geocoders.append(
            make_nearest_address_geocoder(
                stages.spark.read.parquet(arguments.addresses)
            )
        )
    if arguments.service:
        request_log = IncrementalTable(stages.spark, stages.path("geocoder_requests"))
        geocoders.append(
            make_rate_limited_geocoder(
                arguments.service,
                request_log,
                RequestPolicy(arguments.rate, arguments.timeout),
            )
        )
    if not geocoders:
        raise SystemExit(
            "yieldmap: give --areas, --geojson, --addresses or --service to geocode with."
        )
    return reduce(with_fallback, geocoders)


def _load_postcode_boundaries(
    stages: Stages, arguments: argparse.Namespace
) -> DataFrame:
    """Load the valid postcode boundaries, and fail if there are none with a postcode.

    Without this check, the job would succeed but silently drop every listing that needs geocoding.
    """
    if arguments.areas:
        areas_df = stages.spark.read.parquet(arguments.areas)
        source_description = arguments.areas
    else:
        areas_df = stage_boundary_files(
            arguments.geojson, stages, arguments.postcode_property
        )
        source_description = (
            f"the property {arguments.postcode_property!r} in {arguments.geojson}"
        )
    valid_df, _ = stage_valid_boundaries(areas_df, stages)
    require_non_empty(
        valid_df.dropna(subset="postcode"),
        f"outlines with a postcode from {source_description}, in degrees or the grid",
    )
    return valid_df


def _run_export_command(spark: SparkSession, arguments: argparse.Namespace) -> None:
    options = (dict(arguments.option), dict(arguments.secret))
    stages = Stages(spark, arguments.stages)
    if arguments.client:
        collection = ClientCollection.over(spark, arguments.client, *options)
    else:
        collection = DocumentCollection(arguments.format, *options)
    if arguments.whole:
        raw_df = read_json_documents(spark, arguments.whole)
        documents_df, schema = stage_full_documents(
            raw_df, extract_document_paths(raw_df, col("value")), stages
        )
        append_full_documents(documents_df, schema, collection)
    else:
        export_documents(read_staged_rental_documents(stages), collection)


def _run_stream_command(spark: SparkSession, arguments: argparse.Namespace) -> None:
    if not arguments.schema_from:
        job = TOPIC_STREAMS[arguments.stream](spark, arguments.folder)
    elif arguments.stream == "decode":
        schema = infer_schema(
            read_json_documents(spark, arguments.schema_from), col("value")
        )
        job = InferredSchemaDecodingJob(spark, arguments.folder, schema)
    else:
        raise SystemExit("yieldmap: only the stream `decode` takes --schema-from.")
    records_df = read_topic(spark, arguments.source, dict(arguments.option))
    if arguments.every:
        job.start(records_df, processingTime=arguments.every)
        spark.streams.awaitAnyTermination()
    else:
        job.drain(records_df)


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, got {text!r}")
    return key, value


def _build_parser() -> argparse.ArgumentParser:
    key_value_kwargs = {
        "action": "append",
        "default": [],
        "type": _parse_key_value,
        "metavar": "KEY=VALUE",
    }
    callable_kwargs = {"type": pkgutil.resolve_name, "metavar": "MODULE:FUNCTION"}
    parser = argparse.ArgumentParser(
        prog="yieldmap", description="Rank postcodes by rental and short-stay income."
    )
    parser.add_argument(
        "--master", help="where Spark runs; leave out under spark-submit"
    )
    parser.add_argument(
        "--conf", help="a Spark setting; may be repeated", **key_value_kwargs
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs that run over a data folder")

    run_parser = subparsers.add_parser("run", help="run one of the listed jobs")
    run_parser.add_argument("job", choices=sorted(discover_jobs()), metavar="job")
    run_parser.add_argument("--data", required=True, help="folder of input tables")
    run_parser.add_argument(
        "--output",
        help="new Parquet folder for the result; without it the first rows are shown",
    )
    run_parser.set_defaults(action=_run_job_command)

    rank_parser = subparsers.add_parser(
        "rank", help="go from delivered files to the published ranking"
    )
    rank_parser.add_argument(
        "--rentals",
        required=True,
        help="JSON files of adverts: one to a line, in an array or indented",
    )
    rank_parser.add_argument(
        "--by-line",
        action="store_true",
        help="all are one to a line, which is much cheaper to read",
    )
    rank_parser.add_argument(
        "--listings",
        required=True,
        help="CSV files of short-stay listings, each with a header",
    )
    boundary_group = rank_parser.add_mutually_exclusive_group()
    boundary_group.add_argument("--areas", help="Parquet table of postcode outlines")
    boundary_group.add_argument(
        "--geojson",
        help="GeoJSON files of postcode outlines, in degrees or the Dutch grid",
    )
    rank_parser.add_argument(
        "--postcode-property",
        default="postcode",
        help="the GeoJSON property that holds the postcode",
    )
    rank_parser.add_argument(
        "--addresses",
        help="Parquet table of addresses, for points outside every outline",
    )
    rank_parser.add_argument(
        "--service",
        help="asks a geocoding service about a latitude and longitude",
        **callable_kwargs,
    )
    rank_parser.add_argument(
        "--rate",
        type=int,
        default=1,
        help="its requests per second, from all workers together",
    )
    rank_parser.add_argument(
        "--timeout",
        type=float,
        default=RequestPolicy.timeout_s,
        help="the seconds to wait for its reply",
    )
    rank_parser.add_argument(
        "--stages", required=True, help="folder for the intermediate tables"
    )
    rank_parser.add_argument(
        "--output", required=True, help="folder for the published tables"
    )
    rank_parser.add_argument(
        "--resume",
        action="store_true",
        help="start from the cleaned stages if they are complete",
    )
    rank_parser.add_argument(
        "--fail", action="store_true", help="publish nothing if a check is violated"
    )
    rank_parser.set_defaults(action=_run_rank_command)

    export_parser = subparsers.add_parser(
        "export", help="append the rentals that `rank` loaded to a document collection"
    )
    export_parser.add_argument(
        "--stages", required=True, help="folder of the intermediate tables"
    )
    target_group = export_parser.add_mutually_exclusive_group(required=True)
    target_group.add_argument("--format", help="the name of a Spark connector, or json")
    target_group.add_argument(
        "--client",
        help="opens a store's own client, which gets each document once",
        **callable_kwargs,
    )
    export_parser.add_argument(
        "--option",
        help="an option of the connector or client; may be repeated",
        **key_value_kwargs,
    )
    export_parser.add_argument(
        "--secret",
        help="an option, and the environment variable that holds its value",
        **key_value_kwargs,
    )
    export_parser.add_argument(
        "--whole",
        metavar="FILES",
        help="export these JSON files instead, with all their fields",
    )
    export_parser.set_defaults(action=_run_export_command)

    stream_parser = subparsers.add_parser(
        "stream", help="start or resume a stream on the rentals topic"
    )
    stream_parser.add_argument("stream", choices=sorted(TOPIC_STREAMS))
    stream_parser.add_argument(
        "--source", default="kafka", help="kafka, or a file format such as parquet"
    )
    stream_parser.add_argument(
        "--option", help="an option of the source; may be repeated", **key_value_kwargs
    )
    stream_parser.add_argument(
        "--folder", required=True, help="folder for the stream's table and checkpoint"
    )
    stream_parser.add_argument(
        "--every",
        help="keep running, such as '1 minute'; without it, stop when drained",
    )
    stream_parser.add_argument(
        "--schema-from",
        metavar="FILES",
        help="decode with the schema inferred from these JSON files",
    )
    stream_parser.set_defaults(action=_run_stream_command)
    return parser


if __name__ == "__main__":
    main()
