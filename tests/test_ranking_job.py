"""End-to-end tests for the ranking job, including reruns, restarts and supporting steps."""

import json
import sys
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, lit
from pyspark.sql.types import LongType

from tests.building import JULY, box, frame, make_topic_record, write_tables
from tests.comparing import assert_same_rows
from yieldmap.__main__ import main
from yieldmap.operators import quality
from yieldmap.operators.geocoding import make_polygon_geocoder
from yieldmap.operators.lookup import (
    make_callable_resolver,
    parse_postcode_responses,
    resolve_with_cache,
)
from yieldmap.operators.rules import register_rule
from yieldmap.plans.checks import check_cleaned_tables, check_loaded_tables
from yieldmap.plans.cleaning import RENTALS_NARROW, clean_listings, clean_rentals
from yieldmap.plans.loading import stage_rental_files
from yieldmap.plans.postcodes import retry_failed_lookups
from yieldmap.plans.ranking import best_use_ranking, rank_from_stages, run_ranking
from yieldmap.plans.refreshing import AdvertStore, RunningAverages
from yieldmap.sources.clients import FolderClient
from yieldmap.sources.incremental import IncrementalTable
from yieldmap.sources.listing_files import HEADER
from yieldmap.sources.stages import IncompleteStageError, Publication, Stages

RENTALS = [
    {
        "postalCode": "1011AA",
        "rent": "€ 500",
        "additionalCostsRaw": "€ 50",
        "registrationCost": "€ 25",
        "deposit": "900",
    },
    {"postalCode": "1011 aa", "rent": "€ 700", "registrationCost": "-"},
    {"postalCode": "1012BB", "rent": 900},
    {"postalCode": "9999ZZ", "rent": "€ 300"},
]
LISTINGS = [
    "1011 AA,,,Entire home/apt,4,2.0,100,",
    "Town 1011 AA,,,Private room,1,1.0,60,",
    "1011AA,,,Private room,1,3.0,999,",
    "1012,52.5,4.5,Entire home/apt,2,0.0,150,",
    "1013CC,,,Shared room,1,1.0,30,",
]
EXPECTED_RANKING = [(1, "1012BB", 900.0, 150.0), (2, "1011AA", 637.5, 130.0)]
OUTLINE = [box(4, 52, 5, 53)]


@pytest.fixture
def job(spark, tmp_path):
    (tmp_path / "rentals.json").write_text("\n".join(map(json.dumps, RENTALS)))
    (tmp_path / "listings.csv").write_text("\n".join([HEADER, *LISTINGS]))
    polygon_geocoder = make_polygon_geocoder(
        frame(spark, [(1, "1012BB", [OUTLINE])], "postcode_areas")
    )

    def run(geocoder=polygon_geocoder, **options):
        rentals_path, listings_path, stages_dir, output_dir = (
            str(tmp_path / name)
            for name in ("rentals.json", "listings.csv", "stages", "output")
        )
        return [
            tuple(row)
            for row in run_ranking(
                spark,
                rentals_path,
                listings_path,
                geocoder,
                stages_dir,
                output_dir,
                **options,
            ).collect()
        ]

    return run


def unreachable(coordinates):
    raise ConnectionError("the geocoder is down")


def test_rerun_overwrites_published_tables(spark, tmp_path, job):
    assert job() == EXPECTED_RANKING
    (tmp_path / "rentals.json").write_text(json.dumps(RENTALS[2]))
    assert job() == EXPECTED_RANKING[:1]
    output = Publication(spark, str(tmp_path / "output"))
    assert [
        output.read(name).count()
        for name in ("rental_averages", "listing_averages", "comparison")
    ] == [1, 3, 1]


def test_resume_skips_input_files_and_geocoder(tmp_path, job):
    job()
    (tmp_path / "rentals.json").write_text("")
    assert job(unreachable, resume=True) == EXPECTED_RANKING


def test_incomplete_stages_are_not_resumed(spark, tmp_path, job):
    job()
    with pytest.raises(ConnectionError):
        job(unreachable)
    with pytest.raises(IncompleteStageError):
        rank_from_stages(
            Stages(spark, str(tmp_path / "stages")),
            Publication(spark, str(tmp_path / "output")),
        )


def test_quality_violations_are_logged_and_optionally_fail_job(tmp_path, job, caplog):
    def geocode_with_invalid_postcode(coordinates):
        return coordinates.withColumns(
            {"postcode": lit("1012BBX"), "method": lit("guess")}
        )

    with pytest.raises(quality.QualityError, match="zipcode_max_6"):
        job(geocode_with_invalid_postcode, fail=True)
    assert not (tmp_path / "output").exists()
    assert job(geocode_with_invalid_postcode, resume=True) == [
        (1, *EXPECTED_RANKING[1][1:])
    ]
    assert "zipcode_max_6 (1 of 4 rows)" in caplog.text


def test_cli_ranks_from_files(spark, tmp_path, job, capsys):
    feature = {
        "properties": {"pc6": "1012BB"},
        "geometry": {"type": "Polygon", "coordinates": OUTLINE},
    }
    (tmp_path / "map.geojson").write_text(
        json.dumps({"type": "FeatureCollection", "features": [feature]}, indent=1)
    )
    paths = {
        "rentals": "rentals.json",
        "listings": "listings.csv",
        "geojson": "map.geojson",
        "stages": "s",
        "output": "o",
    }
    options = [f"--{option}={tmp_path / name}" for option, name in paths.items()]
    with pytest.raises(SystemExit, match="no outlines with a postcode"):
        main(["rank", "--postcode-property", "misspelt", *options])
    main(["rank", "--postcode-property", "pc6", *options])
    assert_same_rows(
        Publication(spark, str(tmp_path / "o")).read("comparison").collect(),
        EXPECTED_RANKING,
    )
    main(["list"])
    assert "investment_ranking: Rank" in capsys.readouterr().out


def test_cli_accepts_json_array_and_geocoding_service(
    spark, tmp_path, job, monkeypatch
):
    def reverse_geocode(latitude, longitude):
        return json.dumps({"address": {"postcode": "1012 BB"}})

    monkeypatch.setitem(
        sys.modules,
        "made_up_service",
        SimpleNamespace(ask=reverse_geocode, __spec__=None),
    )
    (tmp_path / "rentals.json").write_text(json.dumps(RENTALS, indent=2))
    paths = {
        "rentals": "rentals.json",
        "listings": "listings.csv",
        "stages": "s",
        "output": "o",
    }
    main(
        [
            "rank",
            "--service=made_up_service:ask",
            *(f"--{option}={tmp_path / name}" for option, name in paths.items()),
        ]
    )
    assert_same_rows(
        Publication(spark, str(tmp_path / "o")).read("comparison").collect(),
        EXPECTED_RANKING,
    )


def test_best_use_ranking_matches_hand_computed_result(spark, tmp_path):
    rents = [
        ("1000AA", "€ 1000"),
        ("1000AA", "€ 500"),
        ("1000AB", "€ 500"),
        ("1000AC", "€ 500"),
    ]
    listings = [
        ("1000AA", "100", 50),
        ("1000AB", "100", 200),
        ("1000AB", "100", 0),
        ("1000AB", "9999", 366),
        ("1000AC", "80", None),
    ]
    data_dir = write_tables(
        tmp_path,
        rentals=[
            {"crawl_id": n, "postal_code": postcode, "rent": rent}
            for n, (postcode, rent) in enumerate(rents)
        ],
        listings=[
            (n, postcode, None, None, "Entire home/apt", "2", "1", price, None)
            for n, (postcode, price, _) in enumerate(listings)
        ],
        listing_details=[
            (n, None, None, nights) for n, (*_, nights) in enumerate(listings)
        ],
    )
    ranking = [tuple(row) for row in best_use_ranking(spark, data_dir).collect()]
    assert ranking == [
        (1, "1000AB", "listing", 6000.0, 10_000.0),
        (2, "1000AA", "rental", 9000.0, 5000.0),
    ]


def test_retry_failed_lookups_matches_hand_computed_result(spark, tmp_path):
    success_body = json.dumps({"address": {"postcode": "1000 aa"}})
    responses = [
        ("1", None),
        ("1", success_body),
        ("1", "{}"),
        ("2", "{}"),
        ("2", success_body),
        *[("3", "<html>")] * 3,
        ("3", success_body),
    ]
    listings = [
        (None, "1"),
        ("1000", "1"),
        (None, "2"),
        (None, "3"),
        (None, "4"),
        (None, None),
        ("Town 1000 AB", "1"),
    ]
    data_dir = write_tables(
        tmp_path,
        listings=[
            {"listing_id": n, "zipcode": postcode, "latitude": lat, "longitude": "0"}
            for n, (postcode, lat) in enumerate(listings)
        ],
        geocoder_replies=[
            (n, lat, "0", JULY, 200, body) for n, (lat, body) in enumerate(responses)
        ],
    )
    expected = [
        *[("found", 2, "1000AA")] * 2,
        ("miss", 1, None),
        *[("error", 3, None)] * 2,
        ("error", 0, None),
    ]
    assert_same_rows(
        retry_failed_lookups(spark, data_dir).collect(),
        [(n, *row) for n, row in enumerate(expected)],
    )


def test_cli_export_appends_staged_rentals_to_collection(spark, tmp_path, monkeypatch):
    (tmp_path / "rentals.json").write_text(
        '{"_id": ["a", "b"], "rent": "€ 5"}\nnot a document\n', "utf-8"
    )
    stage_rental_files(
        str(tmp_path / "rentals.json"), Stages(spark, str(tmp_path / "stages"))
    )
    monkeypatch.setenv("COLLECTION_PATH", str(tmp_path / "collection"))
    for _ in range(2):
        main(
            [
                "export",
                f"--stages={tmp_path / 'stages'}",
                "--format=json",
                "--secret=path=COLLECTION_PATH",
            ]
        )
    assert_same_rows(
        spark.read.json(str(tmp_path / "collection")).collect(), [("a", "€ 5")] * 2
    )


def test_cli_export_via_client_is_idempotent(spark, tmp_path):
    (tmp_path / "day.json").write_text('[{"_id": ["a"], "owner": {"since": 2017}}]')
    client_args = [
        "--client=yieldmap.sources.clients:FolderClient",
        f"--option=path={tmp_path}/store",
        "--option=delivery=day",
    ]
    for _ in range(2):
        main(
            [
                "export",
                f"--stages={tmp_path}/s",
                f"--whole={tmp_path}/day.json",
                *client_args,
            ]
        )
    client = FolderClient(f"{tmp_path}/store")
    documents = [
        document
        for batch in client.published_batches()
        for chunk in client.documents(batch)
        for document in chunk
    ]
    assert list(map(json.loads, documents)) == [{"_id": "a", "owner": {"since": 2017}}]


def test_cli_rejects_projected_coordinates_without_crs(tmp_path, job):
    projected_geometry = {
        "type": "Polygon",
        "coordinates": [box(120_000, 480_000, 121_000, 481_000)],
    }
    features = [{"properties": {"postcode": "1012BB"}, "geometry": projected_geometry}]
    (tmp_path / "map").write_text(
        json.dumps({"type": "FeatureCollection", "features": features})
    )
    paths = {
        "rentals": "rentals.json",
        "listings": "listings.csv",
        "geojson": "map",
        "stages": "s",
        "output": "o",
    }
    with pytest.raises(SystemExit, match="in degrees"):
        main(
            [
                "rank",
                *(f"--{option}={tmp_path / name}" for option, name in paths.items()),
            ]
        )


def test_undeclared_field_is_preserved_in_export_and_stream(spark, tmp_path):
    input_path, collection_dir, source_dir, stream_dir = (
        str(tmp_path / name) for name in ("day.json", "collection", "inbox", "home")
    )
    (tmp_path / "day.json").write_text('{"_id": ["a"], "owner": {"since": 2017}}')
    main(
        [
            "export",
            f"--stages={tmp_path}/s",
            f"--whole={input_path}",
            "--format=json",
            f"--option=path={collection_dir}",
        ]
    )
    assert_same_rows(
        spark.read.json(collection_dir).select("_id", "owner.since").collect(),
        [("a", 2017)],
    )

    frame(
        spark, [make_topic_record(1, None, {"owner": {"since": 2020}})], "rental_topic"
    ).write.parquet(source_dir)
    source_args = ["--source=parquet", f"--option=path={source_dir}"]
    main(
        [
            "stream",
            "decode",
            f"--schema-from={input_path}",
            *source_args,
            f"--folder={stream_dir}",
        ]
    )
    assert (
        spark.read.parquet(f"{stream_dir}/table").first().document.owner.since == 2020
    )


def test_cleaning_writes_stages_and_defect_report(spark, odd_dir, tmp_path):
    stages = Stages(spark, str(tmp_path))
    cleaned_df = clean_rentals(spark, odd_dir, stages.root)
    narrow_df = stages.read(RENTALS_NARROW)
    assert set(cleaned_df.columns) - set(narrow_df.columns) == {
        "crawl_id",
        "rental_id",
        "deposit",
    }
    assert narrow_df.count() == cleaned_df.count()

    listings_df = clean_listings(spark, odd_dir, stages.root)
    defects = {row.stage: row for row in stages.read("listings_defects").collect()}
    assert defects["after"].listings == listings_df.count()
    assert (
        defects["before"].private_room_anomalies
        > defects["after"].private_room_anomalies
        == 0
    )
    assert defects["before"].missing_postcodes > 0


def test_each_check_type_detects_violations(spark):
    checks = [
        quality.not_empty("rows"),
        quality.has_type("type", lambda: col("text"), LongType()),
        quality.not_null("null", "text"),
        quality.matches("pattern", "text", "[0-9]"),
        quality.max_length("length", "text", 2),
        quality.forbid("rule", lambda: col("text") == "1"),
    ]
    dirty_df = frame(
        spark, [("1",), ("",), ("😀😀",), ("123",), (None,)], "text string"
    )
    assert [row.violations for row in quality.validate(dirty_df, checks).collect()] == [
        0,
        1,
        1,
        2,
        1,
        1,
    ]
    assert [
        row.violations for row in quality.validate(dirty_df.limit(0), checks).collect()
    ] == [1, 1, 0, 0, 0, 0]


def test_fail_option_raises_only_on_violations(spark, odd_dir):
    with pytest.raises(quality.QualityError, match="rent_not_null"):
        check_cleaned_tables(spark, odd_dir, fail=True)
    custom_checks = [quality.not_null("has_id", "crawl_id")]
    assert [
        row.passed
        for row in check_loaded_tables(
            spark, odd_dir, custom_checks, fail=True
        ).collect()
    ] == [True, True]


def test_lookups_are_cached_per_point_and_tolerate_failures(spark, tmp_path):
    call_count = spark.sparkContext.accumulator(0)

    def reverse_geocode(latitude, longitude):
        call_count.add(1)
        if latitude == "2":
            raise TimeoutError("no answer")
        return json.dumps(
            {"address": {"postcode": "1000 AA"} if latitude == "1" else {}}
        )

    cache = IncrementalTable(spark, str(tmp_path))
    for points in (
        [("1", "0"), ("1", "0"), ("2", "0"), (None, "0")],
        [("2", "0"), ("3", "0")],
    ):
        responses_df = resolve_with_cache(
            frame(spark, points, "latitude string, longitude string"),
            make_callable_resolver(reverse_geocode, 2),
            cache,
        )
    assert_same_rows(
        parse_postcode_responses(responses_df).drop("longitude", "attempts").collect(),
        [
            ("1", "found", "1000 AA", None),
            ("2", "error", None, "TimeoutError: no answer"),
            ("3", "miss", None, None),
        ],
    )
    assert call_count.value == 3

    points = frame(
        spark, [(str(n), "0") for n in (1, 2, 3)], "latitude string, longitude string"
    )
    responses_df = resolve_with_cache(
        points, make_callable_resolver(reverse_geocode, 2), cache, retry_failed=True
    )
    assert_same_rows(
        responses_df.select("latitude", "attempts").collect(),
        [("1", 1), ("2", 2), ("3", 1)],
    )
    assert call_count.value == 4


def test_registered_rule_gives_same_result_in_sql_and_dataframe_api(spark):
    concat_udf = register_rule(spark, "joined", lambda a, b: a and a + b, "string")
    df = frame(spark, [("a", "b"), (None, "c")], "a string, b string")
    sql_df = spark.sql("SELECT joined(a, b) FROM {rows}", rows=df)
    api_df = df.select(concat_udf("a", "b"))
    assert (
        [row[0] for row in sql_df.collect()]
        == [row[0] for row in api_df.collect()]
        == ["ab", None]
    )


def test_upsert_is_idempotent(spark, tmp_path):
    store = AdvertStore(spark, str(tmp_path))
    store.initialise(
        frame(
            spark,
            [
                {"crawl_id": 9, "_id": [rental_id], "rent": "old", "crawled_at": JULY}
                for rental_id in "abc"
            ],
            "rentals",
        )
    )
    crawl_times = {"a": "2025-07-01T00:00:00Z", "b": "2025-06-30T00:00:00Z", "d": None}
    documents = [
        json.dumps({"_id": [rental_id], "rent": "new", "crawledAt": crawled_at})
        for rental_id, crawled_at in crawl_times.items()
    ]
    lines_df = frame(
        spark,
        [(line_no, "day.json", text) for line_no, text in enumerate(documents)],
        "rental_lines",
    )
    for _ in range(2):
        store.upsert(lines_df)
        assert_same_rows(
            store.read().select("rental_id", "rent", "origin").collect(),
            [
                ("a", "new", "updated"),
                ("b", "old", "kept"),
                ("c", "old", "kept"),
                ("d", "new", "inserted"),
            ],
        )


def test_refresh_ingests_each_path_once_even_after_failed_run(spark, tmp_path):
    contents = {
        "d1/a.json": '{"rent":100}\n{"rent":100}',
        "d2/a.json": '{"rent":400}',
        "d1/junk.json": "not JSON",
    }
    for name, text in contents.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(text)
    input_dir, (first_file, second_file, malformed_file) = str(tmp_path), contents
    averages = RunningAverages(spark, str(tmp_path / "table"))

    assert averages.refresh(input_dir, [first_file, malformed_file]) == [
        first_file,
        malformed_file,
    ]
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        averages.refresh(input_dir, [second_file, "lost.json"])
    assert averages.refresh(
        input_dir, [f"./{first_file}", second_file, malformed_file]
    ) == [second_file]
    assert averages.refresh(input_dir, [first_file, second_file, malformed_file]) == []
    assert_same_rows(averages.read().collect(), [(None, 3, 600.0, 200.0)])
