"""Tests for stages, incremental tables, file ingestion and exports. The corrupt lines here are synthetic."""

import json
from datetime import date
from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import assert_true, rand

from tests.building import box, frame, make_topic_record, write_tables
from tests.comparing import assert_same_rows
from yieldmap.operators.quality import QualityError
from yieldmap.operators.sequences import latest_per_key
from yieldmap.plans.landed_topic import compact_by_day
from yieldmap.plans.loading import (
    infer_document_schema,
    load_all_rental_fields,
    load_district_features,
    load_rentals,
    stage_listing_files,
    stage_rental_files,
    load_document_schema,
)
from yieldmap.plans.maps import export_income_map
from yieldmap.sources.collections import DocumentCollection
from yieldmap.sources.incremental import IncrementalTable
from yieldmap.sources.listing_files import (
    HEADER,
    LISTING_COLUMNS,
    read_listing_files_by_header,
)
from yieldmap.sources.stages import IncompleteStageError, Publication, Stages
from yieldmap.sources.tables import read_table
from yieldmap.workspace import new_scratch_dir, get_shared_dir

VERSIONS_SCHEMA = "key string, version bigint"


def with_write_failure(df):
    """Add an assertion that fails at execution time, to simulate a failed write."""
    return df.filter(assert_true(rand() < 0).isNull())


def test_scratch_dir_is_under_configured_checkpoint_dir(spark):
    assert new_scratch_dir(spark, "work").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_dir_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_stage_is_overwritten_and_partial_write_is_unreadable(spark, tmp_path):
    stages = Stages(spark, str(tmp_path))
    stages.write("numbers", spark.range(5))
    stages.write("numbers", spark.range(2))
    assert stages.read("numbers").count() == 2
    with pytest.raises(Exception, match="is not true"):
        stages.write("numbers", with_write_failure(spark.range(3)))
    with pytest.raises(IncompleteStageError):
        stages.read("numbers")


def test_failed_run_leaves_published_tables_unchanged(spark, tmp_path):
    publication = Publication(spark, str(tmp_path))
    with pytest.raises(IncompleteStageError):
        publication.read("first")
    with publication.new_version() as version:
        version.write_all({"first": spark.range(1), "second": spark.range(2)})
    with pytest.raises(
        Exception, match="is not true"
    ), publication.new_version() as version:
        version.write("first", spark.range(5))
        assert publication.read("first").count() == 1
        version.write("second", with_write_failure(spark.range(3)))
    assert [publication.read(name).count() for name in ("first", "second")] == [1, 2]


def test_commit_is_atomic_and_idempotent(spark, tmp_path):
    table = IncrementalTable(spark, str(tmp_path))
    table.commit(frame(spark, [("a", 0)], VERSIONS_SCHEMA), 0)
    with pytest.raises(Exception, match="is not true"):
        table.commit(with_write_failure(frame(spark, [("a", 9)], VERSIONS_SCHEMA)), 1)
    assert_same_rows(table.read().collect(), [("a", 0)])
    for _ in range(2):
        table.commit(frame(spark, [("b", 1)], VERSIONS_SCHEMA), 1)
    assert_same_rows(table.read().collect(), [("a", 0), ("b", 1)])


def test_snapshots_limit_directories_scanned_on_read(spark, tmp_path):
    table = IncrementalTable(
        spark,
        str(tmp_path),
        partial(latest_per_key, keys=["key"], order=["version"]),
        2,
    )
    for version, key in enumerate("abcaba"):
        table.commit(frame(spark, [(key, version)], VERSIONS_SCHEMA))
    assert_same_rows(table.read().collect(), [("a", 5), ("b", 4), ("c", 2)])
    assert len({Path(file).parent for file in table.read().inputFiles()}) <= 2


def test_load_rentals_quarantines_malformed_lines_and_skips_blank_lines(
    spark, tmp_path
):
    lines = ['{"_id":["a","b"],"rent":7}', "", '{"_id":["c"', "not JSON", '{"_id":[]}']
    data_dir = write_tables(
        tmp_path / "data",
        rental_lines=[(n, "day.json", line) for n, line in enumerate(lines)],
    )
    stages = Stages(spark, str(tmp_path / "stages"))
    for _ in range(2):
        rentals_df = load_rentals(spark, data_dir, stages.root)
    assert_same_rows(
        rentals_df.select("rental_id", "rent").collect(), [("a", "7"), (None, None)]
    )
    assert ["a", "b"] in [row["_id"] for row in stages.read("rentals_raw").collect()]
    assert sorted(
        row.malformed_line for row in stages.read("rentals_quarantine").collect()
    ) == sorted(lines[2:4])


@pytest.mark.parametrize(
    ("load", "stage", "good", "useless"),
    [
        (stage_rental_files, "rentals_raw", "{}", "{\n"),
        (stage_listing_files, "listings_raw", "1000AA", f"{HEADER}\n\n"),
    ],
)
def test_input_without_valid_records_fails_and_preserves_previous_stage(
    spark, tmp_path, load, stage, good, useless
):
    stages = Stages(spark, str(tmp_path / "stages"))
    (tmp_path / "good").write_text(good)
    (tmp_path / "useless").write_text(useless)
    load(str(tmp_path / "good"), stages)
    with pytest.raises(QualityError):
        load(str(tmp_path / "useless"), stages)
    assert stages.read(stage).count() == 1


def test_unclosed_csv_quote_affects_only_its_own_line(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(
        f'{HEADER}\r\n"open,1\r\n"say ""hi"", go", 2 ,""\r\n{HEADER}\r\n'.encode()
    )
    listings = stage_listing_files(
        str(tmp_path / "a.csv"), Stages(spark, str(tmp_path / "stages"))
    ).collect()
    assert len(listings) == 2
    assert ('say "hi", go', " 2 ", *[None] * 6) in map(tuple, listings)


def test_csv_header_allows_reordered_and_extra_columns(spark, tmp_path):
    header = ",".join(
        ["host name", *(f'"{name}"' for name in reversed(HEADER.split(",")))]
    )
    (tmp_path / "listings.csv").write_text(
        f'{header}\n"Smith, A.",9,80,1,2,Shared room,4.9,52.3,1000AA\n{header}\n'
    )
    listings_df = read_listing_files_by_header(spark, str(tmp_path)).select(
        *LISTING_COLUMNS
    )
    assert_same_rows(
        listings_df.collect(),
        [("1000AA", "52.3", "4.9", "Shared room", "2", "1", "80", "9")],
    )


def test_reads_multiline_geojson_and_quarantines_truncated_files(spark, tmp_path):
    square = box(0, 0, 1, 1)
    geometries = [
        {"type": "Polygon", "coordinates": [square]},
        {"type": "MultiPolygon", "coordinates": [[square]]},
    ]
    text = json.dumps(
        {
            "type": "FeatureCollection",
            "features": [{"geometry": geometry} for geometry in geometries],
        },
        indent=2,
    )
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    (input_dir / "whole.geojson").write_text(text)
    (input_dir / "cut.geojson").write_text(text[:-9])

    stages = Stages(spark, str(tmp_path / "stages"))
    summary_df = load_district_features(spark, "unused", stages.root, str(input_dir))
    assert_same_rows(
        summary_df.select("file_name", "vertex_count").collect(),
        [("whole.geojson", 5)] * 2,
    )
    assert [row.polygons for row in stages.read("district_features").collect()] == [
        [[square]]
    ] * 2
    assert [
        row.file_name for row in stages.read("district_files_unreadable").collect()
    ] == ["cut.geojson"]


def test_inferred_schema_works_for_streaming_read(spark, tmp_path):
    documents = [
        {"n": 1, "owner": {"OBJECT": [1], "a b": None}, "mixed": 1},
        {"n": 2.5, "owner": {"since": 2017}, "mixed": "x"},
    ]
    lines = [json.dumps(document) for document in documents]
    data_dir = write_tables(
        tmp_path / "data",
        rental_lines=[(n, "day.json", line) for n, line in enumerate(lines)],
    )
    infer_document_schema(spark, data_dir, str(tmp_path))
    schema = load_document_schema(Stages(spark, str(tmp_path)))
    owner_type = "struct<OBJECT:array<bigint>,a b:string,since:bigint>"
    assert schema.simpleString() == f"struct<mixed:string,n:double,owner:{owner_type}>"

    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox" / "day.json").write_text("\n".join(lines))
    stream_writer = (
        spark.readStream.schema(schema)
        .json(str(tmp_path / "inbox"))
        .writeStream.format("memory")
    )
    stream_writer.queryName("inferred").trigger(
        availableNow=True
    ).start().awaitTermination()
    assert_same_rows(
        spark.table("inferred").select("n", "owner.since").collect(),
        [(1.0, None), (2.5, 2017)],
    )


def test_collection_reads_secret_options_from_environment(spark, tmp_path, monkeypatch):
    collection = DocumentCollection(
        "json", {}, secret_options={"path": "COLLECTION_ADDRESS"}
    )
    with pytest.raises(KeyError, match="COLLECTION_ADDRESS"):
        collection.append(spark.range(1))
    # A directory path stands in for a connection string that contains a password.
    monkeypatch.setenv("COLLECTION_ADDRESS", str(tmp_path / "secret"))
    for _ in range(2):
        collection.append(spark.range(2))
    assert collection.read(spark, spark.range(0).schema).count() == 4
    assert "secret'" not in repr(collection)


def test_compaction_rewrites_only_selected_day_partitions(spark, tmp_path):
    landing_dir = str(tmp_path / "landed")
    table_dir = tmp_path / "by_day"
    records = [
        make_topic_record(offset, b"a", b"x", days=offset % 3) for offset in range(30)
    ]
    frame(spark, records, "rental_topic").repartition(10).write.parquet(landing_dir)
    compact_by_day(spark, landing_dir, str(table_dir))
    file_by_partition = {
        path.parent.name: path for path in table_dir.glob("*/*.parquet")
    }
    assert len(file_by_partition) == len(list(table_dir.glob("*/*.parquet"))) == 3

    frame(
        spark,
        [
            make_topic_record(30, b"a", b"late", 1),
            make_topic_record(31, b"a", b"late", 2),
        ],
        "rental_topic",
    ).write.mode("append").parquet(landing_dir)
    compacted_df = compact_by_day(
        spark, landing_dir, str(table_dir), [date(2025, 7, 2)]
    )
    assert sorted(row.msg_offset for row in compacted_df.collect()) == list(range(31))
    assert {
        partition: path.exists() for partition, path in file_by_partition.items()
    } == {
        "msg_day=2025-07-01": True,
        "msg_day=2025-07-02": False,
        "msg_day=2025-07-03": True,
    }


def test_loads_all_fields_from_all_documents(spark, tmp_path):
    documents = [
        {
            "rent": 5,
            "Rent": "other",
            "floorNo": 1,
            "owner": {"since": 2017},
            "tags": [{"a": 1, "A": 2}],
            "extra": {},
        },
        {"rent": "€ 6", "floorNo": 1.5, "owner": {"name": "x"}, "no value": None},
    ]
    lines = [*map(json.dumps, documents), '{"rent": 7', ""]
    data_dir = write_tables(
        tmp_path, rental_lines=[(n, "day.json", line) for n, line in enumerate(lines)]
    )
    first, second = (
        row.asDict(True)
        for row in load_all_rental_fields(spark, data_dir).orderBy("rent").collect()
    )
    assert first.pop("tags") == [{"A": 2, "a_2": 1}]
    assert first == dict(
        rent="5",
        rent_2="other",
        floor_no=1.0,
        owner={"name": None, "since": 2017},
        extra={},
        no_value=None,
    )
    assert {name: value for name, value in second.items() if value is not None} == dict(
        rent="€ 6", floor_no=1.5, owner={"name": "x", "since": None}
    )


def test_inferred_string_fields_preserve_number_formatting(spark, tmp_path):
    lines = [
        '{"rent": 650.50, "size": 1e3, "owner": {"fee": 12345678.5}, "tags": [1.10, "x", null], "extra": {"n": 2}}',
        '{"rent": "€ 6", "size": 2, "owner": {"fee": "none"}, "tags": ["y"], "extra": "no"}',
    ]
    data_dir = write_tables(
        tmp_path, rental_lines=[(n, "day.json", line) for n, line in enumerate(lines)]
    )
    first, second = (
        row.asDict(True)
        for row in load_all_rental_fields(spark, data_dir).orderBy("rent").collect()
    )
    assert [row.pop("extra").toPython() for row in (first, second)] == [{"n": 2}, "no"]
    assert first == dict(
        rent="650.50",
        size=1000.0,
        owner={"fee": "12345678.5"},
        tags=["1.10", "x", None],
    )
    assert second == dict(rent="€ 6", size=2.0, owner={"fee": "none"}, tags=["y"])


def test_inferred_and_explicit_schemas_agree_on_declared_fields(spark, data_dir):
    columns = [
        "postal_code",
        "rent",
        "additional_costs_raw",
        "area_sqm",
        "availability",
        "description",
    ]
    inferred_df, explicit_df = (
        load(spark, data_dir).select(columns)
        for load in (load_all_rental_fields, load_rentals)
    )
    assert_same_rows(inferred_df.collect(), explicit_df.collect())


def test_income_map_exports_geojson_with_unchanged_geometries(spark, odd_dir, tmp_path):
    export_income_map(spark, odd_dir, str(tmp_path))
    lines = [
        line
        for part in (tmp_path / "income_map").glob("part-*")
        for line in part.read_text().splitlines()
    ]
    features = [json.loads(line) for line in lines]
    assert {(feature["type"], feature["geometry"]["type"]) for feature in features} == {
        ("Feature", "MultiPolygon")
    }
    areas = read_table(spark, odd_dir, "postcode_areas").collect()
    assert {
        feature["properties"]["feature_id"]: feature["geometry"]["coordinates"]
        for feature in features
    } == {
        area.feature_id: area.polygons
        for area in areas
        if area.postcode and area.polygons
    }
