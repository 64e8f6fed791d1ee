"""Tests for JSON, GeoJSON and CSV edge cases. All corrupted and forged input is synthetic."""

import json
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from tests.building import box, frame, make_topic_record, write_tables
from tests.comparing import assert_same_rows
from yieldmap.operators.quality import QualityError
from yieldmap.plans.loading import (
    export_whole_documents,
    infer_document_schema,
    load_district_features,
    load_listings,
    load_rentals,
    load_document_schema,
)
from yieldmap.sources.collections import DocumentCollection
from yieldmap.sources.listing_files import (
    HEADER,
    read_csv_by_header,
    read_listing_files_by_header,
)
from yieldmap.sources.nested import (
    explode_leaves,
    with_leaf_values,
    with_typed_document,
)
from yieldmap.sources.paths import (
    SchemaLimits,
    extract_document_paths,
    build_schema,
    infer_shape,
)
from yieldmap.sources.stages import Stages
from yieldmap.sources.tables import table_path
from yieldmap.streaming.replays import stream_with_inferred_schema

REVERSED_HEADER = ",".join(reversed(HEADER.split(",")))


def number_lines(lines):
    return [(n, "day", line) for n, line in enumerate(lines)]


class RawJsonNumber(str):
    """A JSON number kept as its original source text."""


def parse_json_objects(keyed_texts):
    for key, text in keyed_texts:
        try:
            document = json.loads(
                text.decode() if isinstance(text, bytes) else text or "",
                parse_int=RawJsonNumber,
                parse_float=RawJsonNumber,
            )
        except ValueError:
            continue
        if isinstance(document, dict):
            yield key, document


def leaves(value, path=()):
    if isinstance(value, dict | list):
        for segment, child in (
            value.items() if isinstance(value, dict) else enumerate(value)
        ):
            yield from leaves(child, (*path, segment))
    elif value is not None:
        yield path, value


def shape(path):
    return tuple(None if isinstance(segment, int) else segment for segment in path)


def infer_json_type(value):
    if isinstance(value, RawJsonNumber):
        return (
            "long"
            if value.lstrip("-").isdigit() and abs(int(value)) < 2**63
            else "double"
        )
    return "boolean" if isinstance(value, bool) else "text"


def get_schema_compatible_leaves(documents, schema_documents):
    types_by_path = defaultdict(set)
    for _, document in schema_documents:
        for path, value in leaves(document):
            types_by_path[shape(path)].add(infer_json_type(value))
    for key, document in documents:
        for path, value in leaves(document):
            seen_types = types_by_path[shape(path)]
            accepted_types = (
                {"long", "double"}
                if "double" in seen_types and seen_types <= {"long", "double"}
                else seen_types
            )
            text_value = json.dumps(value) if isinstance(value, bool) else str(value)
            if seen_types and accepted_types <= {"long", "double"}:
                row = (
                    (None, float(value))
                    if infer_json_type(value) in accepted_types
                    else None
                )
            else:
                row = (
                    (text_value, None)
                    if seen_types
                    and (seen_types != {"boolean"} or isinstance(value, bool))
                    else None
                )
            if row:
                yield (*key, ".".join(map(str, path)), *row)


@pytest.fixture(scope="module")
def nested_dir(tmp_path_factory):
    lines = [
        '{"_id":["a","b"],"n":1,"x":1.50,"mixed":1e3,"flag":true,"either":false,"photos":["p",null,"{\\"k\\":1}"]}',
        '{"_id":[],"n":-2,"x":3,"mixed":"a: 1.5, \\"q\\"","either":7,"owner":{"since":2017,"rooms":[{"m":[1,2]},{}]}}',
        '{"_id":null,"once":"","empty":{},"never":null,"with space":{"é":"\\n😀"}}',
        *(
            f'{{"byKey":{{"k{n}":{value}}}}}'
            for n, value in enumerate(["1", "2.5", '"3"', "true", '{"in":[4]}'] * 50)
        ),
        '{"n":"cut off',
        "[1]",
    ]
    payloads = [
        b'{"n":"12","x":2,"mixed":true,"flag":1,"unknown":1,"photos":[1.10,{"k":1},"z"],"once":{"k":1}}',
        b'{"n":1.5,"x":"1","owner":{"since":99999999999999999999,"rooms":[{"m":["x",5]},3]},"flag":false}',
        b'{"owner":"{\\"since\\":1}","photos":"[1]","_id":["k"] , "n" : 4 }',
        b'{"byKey":{"k0":"misfit","k1":7,"k2":8,"k4":{"in":[9,"x"],"new":1},"k5":6,"unknown":1}}',
        b'{"n":1} junk',
        b'{"once":"\xff"}',
        None,
    ]
    topic_records = [
        make_topic_record(offset, None, payload)
        for offset, payload in enumerate(payloads)
    ]
    return write_tables(
        tmp_path_factory.mktemp("nested"),
        rental_lines=number_lines(lines),
        rental_topic=topic_records,
    )


def delivered(folder):
    return list(
        parse_json_objects(
            ((), line)
            for line in pq.read_table(table_path(folder, "rental_lines"))[
                "raw_line"
            ].to_pylist()
        )
    )


@pytest.mark.parametrize("folder", ["nested_dir", "data_dir"])
def test_export_preserves_all_leaf_values(spark, request, folder):
    folder = request.getfixturevalue(folder)
    documents = []
    for _, document in delivered(folder):
        rental_id = (document.get("_id") or [None])[0]
        documents.append(((rental_id,), {**document, "_id": rental_id}))
    assert_same_rows(
        export_whole_documents(spark, folder).collect(),
        list(get_schema_compatible_leaves(documents, documents)),
    )


@pytest.mark.parametrize("folder", ["nested_dir", "data_dir"])
def test_stream_preserves_leaves_matching_inferred_schema(spark, request, folder):
    folder = request.getfixturevalue(folder)
    records = pq.read_table(table_path(folder, "rental_topic")).to_pylist()
    documents = parse_json_objects(
        ((row["topic"], row["msg_partition"], row["msg_offset"]), row["msg_value"])
        for row in records
    )
    assert_same_rows(
        stream_with_inferred_schema(spark, folder).collect(),
        list(get_schema_compatible_leaves(documents, delivered(folder))),
    )


def test_load_preserves_number_literals_and_skips_malformed_json(spark, tmp_path):
    lines = [
        '{"rent":650.50,"deposit":1e3,"description":"a: 1.50, \\"b\\": 2.0"}',
        '{"deposit":-0, "rent" : 12345678.5 }',
        '{"_id":{"k":1,"k":2},"rent":"repeated key"}',
        '{"_id":["a"],\r"rent":"return"}',
        '{"rent":"1"},{"_end_of_text":""}]} junk',
        '{1.5:2,"rent":1.5}',
        '{"rent":01.5}',
    ]
    rentals_df = load_rentals(
        spark, write_tables(tmp_path, rental_lines=number_lines(lines))
    )
    assert_same_rows(
        rentals_df.select("rental_id", "rent", "deposit", "description").collect(),
        [
            (None, "650.50", "1e3", 'a: 1.50, "b": 2.0'),
            (None, "12345678.5", "-0", None),
            (None, "repeated key", None, None),
            ("a", "return", None, None),
        ],
    )


def test_duplicate_key_does_not_drop_fields_from_schema(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        rental_lines=number_lines(['{"only_here":1,"o":{"k":1,"k":2},"text":"[1]"}']),
    )
    assert_same_rows(
        infer_document_schema(spark, data_dir).collect(),
        [("only_here", "long"), ("o", "struct"), ("text", "string")],
    )


def test_schema_inference_skips_lines_with_malformed_values(spark, tmp_path):
    literals = [
        '"\\x"',
        '"\\u12"',
        '"tab\t"',
        "01",
        "1.",
        "1e",
        "1.5.5",
        "--1",
        "NaN",
        '"\\u00e9\\/\\\\"',
        "-0",
        "-1E+2",
    ]
    lines = [
        f'{{"f{n}":{literal},"é7":"x"}}'
        for n, literal in enumerate([*literals, str(2**63 - 1), str(2**63)])
    ]
    assert_same_rows(
        infer_document_schema(
            spark, write_tables(tmp_path, rental_lines=number_lines(lines))
        ).collect(),
        [
            ("f9", "string"),
            ("f10", "long"),
            ("f11", "double"),
            ("f12", "long"),
            ("f13", "double"),
            ("é7", "string"),
        ],
    )


def run_export(spark, folder, lines):
    """Run the export and return its leaf rows and the documents written to the collection."""
    collection = DocumentCollection.json_folder(str(folder / "collection"))
    leaf_rows = export_whole_documents(
        spark,
        write_tables(folder / "data", rental_lines=number_lines(lines)),
        collection,
    ).collect()
    return leaf_rows, [
        json.loads(line)
        for file in folder.glob("collection/part-*")
        for line in file.read_text().splitlines()
    ]


def test_id_keyed_object_is_inferred_as_map_and_fully_exported(spark, tmp_path):
    lines = [
        json.dumps({"_id": [str(n)], "rent": n, "views": {f"{n:0250}": {"count": n}}})
        for n in range(4500)
    ]
    leaf_rows, documents = run_export(spark, tmp_path, lines)
    assert len(leaf_rows) == 3 * 4500 and (
        "7",
        f"views.{7:0250}.count",
        None,
        7.0,
    ) in map(tuple, leaf_rows)
    assert {"_id": "7", "rent": 7, "views": {f"{7:0250}": {"count": 7}}} in documents

    fields_df = infer_document_schema(spark, str(tmp_path / "data"), str(tmp_path))
    assert_same_rows(
        fields_df.collect(), [("_id", "array"), ("rent", "long"), ("views", "struct")]
    )
    views_field = load_document_schema(Stages(spark, str(tmp_path)))["views"]
    assert views_field.dataType.simpleString() == "map<string,struct<count:bigint>>"


def test_high_cardinality_top_level_keys_are_all_inferred_and_exported(spark, tmp_path):
    lines = [json.dumps({"_id": ["a"], f"{n:0100}": n}) for n in range(10_000)]
    leaf_rows, documents = run_export(spark, tmp_path, lines)
    assert sorted(documents, key=min) == [
        {"_id": "a", f"{n:0100}": n} for n in range(10_000)
    ]
    assert_same_rows(
        leaf_rows,
        [("a", f"{n:0100}", None, float(n)) for n in range(10_000)]
        + [("a", "_id", "a", None)] * 10_000,
    )
    assert infer_document_schema(spark, str(tmp_path / "data")).count() == 10_001


@pytest.mark.parametrize(
    "limits",
    [
        SchemaLimits(names=1),
        SchemaLimits(names=1, top_names=2),
        SchemaLimits(paths=4),
        SchemaLimits(depth=2),
    ],
)
def test_schema_limits_do_not_drop_leaves(spark, limits):
    documents = [
        {
            "a": {"x": {"p": 1, "q": [2, 3]}, "y": {"p": "4"}},
            "b": [[{"r": True, "s": 5.5}]],
            "c": "6",
            "d": {},
        }
    ]
    lines_df = frame(
        spark, [(json.dumps(document),) for document in documents], "line string"
    )
    paths = extract_document_paths(lines_df, col("line"))
    schema = build_schema(infer_shape(paths, limits), limits)
    leaves_df = with_leaf_values(
        explode_leaves(
            with_typed_document(lines_df, col("line"), schema).drop("line"), schema
        ),
        paths,
    )
    numbers = {"a.x.p": 1.0, "a.x.q.0": 2.0, "a.x.q.1": 3.0, "b.0.0.s": 5.5}
    texts = {"a.y.p": "4", "b.0.0.r": "true", "c": "6"}
    assert_same_rows(
        leaves_df.collect(),
        [(path, texts.get(path), numbers.get(path)) for path in numbers | texts],
    )


def test_duplicate_reserved_and_case_colliding_names_do_not_drop_fields(
    spark, tmp_path
):
    lines = [
        '{"_id":["a"],"o":{"k":1,"k":2,"other":"x"},"_corrupt_record":"kept","postalCode":"1000AA","mixed":{"n":[1]}}',
        '{"_id":["b"],"_ID":"stray","postalCode":"1000AB","postalcode":null,"mixed":"text"}',
        '{"_id":["c"],"postalCode":"1000AC","postalcode":"stray"}',
    ]
    text_leaves_by_id = {
        "a": {
            "_id": "a",
            "o.other": "x",
            "_corrupt_record": "kept",
            "postalCode": "1000AA",
        },
        "b": {"_id": "b", "_ID_2": "stray", "postalCode": "1000AB", "mixed": "text"},
        "c": {"_id": "c", "postalCode": "1000AC", "postalcode_2": "stray"},
    }
    expected = [
        (rental_id, *leaf, None)
        for rental_id, text_leaves in text_leaves_by_id.items()
        for leaf in text_leaves.items()
    ]
    assert_same_rows(
        run_export(spark, tmp_path, lines)[0],
        [*expected, ("a", "o.k", None, 1.0), ("a", "mixed.n.0", None, 1.0)],
    )


def test_malformed_feature_does_not_affect_other_features(spark, tmp_path):
    geometry = {"type": "Polygon", "coordinates": [box(0, 0, 1, 1)]}
    features = [
        {"properties": [], "geometry": geometry},
        {"geometry": 5, "properties": {"code": "A"}},
        None,
    ]
    features.append({"properties": {"code": "B"}, "geometry": geometry})
    files = [("a", json.dumps({"type": "FeatureCollection", "features": features}))]
    features_df = load_district_features(
        spark, write_tables(tmp_path, district_files=files)
    )
    assert_same_rows(
        features_df.select("feature_no", "code", "vertex_count").collect(),
        [(1, None, 5), (2, "A", 0), (3, None, 0), (4, "B", 5)],
    )


def test_reordered_header_does_not_remap_archived_listing_columns(spark, tmp_path):
    lines = number_lines([REVERSED_HEADER, "1000AA,1,2,Shared room,3,4,80,9"])
    listings_df = load_listings(spark, write_tables(tmp_path, listing_lines=lines))
    assert_same_rows(
        listings_df.select("zipcode", "price").collect(),
        [("1000AA", "80"), ("review_scores_value", "latitude")],
    )


@pytest.mark.parametrize("copies", [(1, 500), (500, 1)])
def test_each_csv_file_uses_its_own_header_regardless_of_size(
    spark, tmp_path, settings, copies
):
    settings({"spark.sql.files.maxPartitionBytes": "4k"})
    (tmp_path / "a b.csv").write_text(
        f"{HEADER}\n" + "1000AA,1,2,Shared room,3,4,80,9\n" * copies[0]
    )
    (tmp_path / "b.csv").write_text(
        f'"host.name",{REVERSED_HEADER}\r\n'
        + '"x, ""y""",9,70,4,3,,2,1, 1000AB\r\n' * copies[1]
    )
    (tmp_path / "empty.csv").write_text("")
    listings_df = read_listing_files_by_header(spark, str(tmp_path)).select(
        "`host.name`", "zipcode", "room_type", "price"
    )
    expected = [(None, "1000AA", "Shared room", "80")] * copies[0] + [
        ('x, "y"', " 1000AB", None, "70")
    ] * copies[1]
    assert_same_rows(listings_df.collect(), expected)


def test_missing_header_column_raises_only_when_required(spark, tmp_path):
    (tmp_path / "short.csv").write_text(HEADER.replace(",price", "") + "\n1000AA\n")
    with pytest.raises(QualityError, match="short.csv lacks price"):
        read_listing_files_by_header(spark, str(tmp_path))
    assert read_csv_by_header(spark, str(tmp_path)).first().zipcode == "1000AA"
