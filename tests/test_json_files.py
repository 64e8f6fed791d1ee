"""Tests for reading JSON files in every supported layout. The corrupt files are synthetic."""

import gzip
import json
import random
import textwrap
from pathlib import Path

import pytest
from pyspark.sql.functions import (
    col,
    get_json_object,
    spark_partition_id,
    try_parse_json,
    try_variant_get,
)

from tests.comparing import assert_same_rows
from yieldmap.operators.quality import QualityError
from yieldmap.plans.loading import stage_rentals_with_id
from yieldmap.sources import json_files
from yieldmap.sources.json_files import (
    read_json_documents,
    read_json_values,
    split_json_files,
)
from yieldmap.sources.stages import Stages

LAYOUTS = {
    "lines": lambda values: "".join(
        f"{json.dumps(value, ensure_ascii=False)}\r\n\n" for value in values
    ),
    "array": lambda values: json.dumps(
        values, separators=(",", ":"), ensure_ascii=False
    ),
    "indented": lambda values: "\n " + json.dumps(values, indent=2),
}


def make_edge_case_value(rng, depth=0):
    def make_random_string():
        return "".join(
            rng.choices(
                ['"', "\\", "{", "}", "[", "]", ",", "\n", "é😀", "a", " ", '"},{"'],
                k=rng.randint(0, 9),
            )
        )

    type_selector = rng.random() + depth / 4
    if type_selector < 0.6:
        return {
            make_random_string(): make_edge_case_value(rng, depth + 1)
            for _ in range(rng.randint(0, 4))
        }
    if type_selector < 0.8:
        return [make_edge_case_value(rng, depth + 1) for _ in range(rng.randint(0, 3))]
    return rng.choice([make_random_string(), make_random_string(), 1.5, None, True])


def group_by_file(values_df):
    values_by_file = {}
    for row in sorted(values_df.collect(), key=lambda row: row.value_no or 0):
        values_by_file.setdefault(Path(row.source_file).name, []).append(
            (row.value_no, row.value)
        )
    return values_by_file


@pytest.mark.parametrize("chunk_bytes", [1, 300, 1 << 20])
def test_all_layouts_return_same_values_for_any_chunk_size(
    spark, tmp_path, settings, monkeypatch, chunk_bytes
):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "9k",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    monkeypatch.setattr(json_files, "CHUNK_BYTES", chunk_bytes)
    rng = random.Random(chunk_bytes)
    values = [make_edge_case_value(rng) for _ in range(300)]
    values.insert(150, {"long": "{[\\" * 4000})
    for layout, serialise in LAYOUTS.items():
        (tmp_path / layout).write_text(serialise(values), "utf-8")
    values_by_file = group_by_file(read_json_values(spark, str(tmp_path)))
    for layout in LAYOUTS:
        assert [
            (value_no, json.loads(text)) for value_no, text in values_by_file[layout]
        ] == list(enumerate(values, start=1))


def test_large_single_line_array_is_split_across_partitions(spark, tmp_path, settings):
    settings({"spark.sql.files.maxPartitionBytes": "256k"})
    (tmp_path / "large.json").write_text(
        json.dumps([{"n": n, "owner": {"note": "}, {"}} for n in range(1, 40_001)])
    )
    values_df = read_json_values(spark, str(tmp_path))
    partition_sizes = [
        row["count"]
        for row in values_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 40_000 and max(partition_sizes) < 10_000
    assert values_df.filter(
        get_json_object("value", "$.n") != col("value_no").cast("string")
    ).isEmpty()


def test_detects_layout_from_content_and_preserves_malformed_values(spark, tmp_path):
    cases = {
        '[{"a":1},{"a":"cut': [(None, "["), (1, '{"a":1}'), (2, '{"a":"cut')],
        '[{"a":1}] junk': [(None, "[] junk"), (1, '{"a":1}')],
        '[\n{"a":1}\n{"a":2},\n{"a":3}\n]': [(1, '{"a":1}\n{"a":2}'), (2, '{"a":3}')],
        '[1,2\n{"a":1}\n': [(1, "[1,2"), (2, '{"a":1}')],
        '{"a":"cut\n{"a":1}': [(1, '{"a":"cut'), (2, '{"a":1}')],
        '{"a":\n{"a":1}': [(1, '{"a":'), (2, '{"a":1}')],
        '{\n{"a":1}\n{"a":2}': [(1, "{"), (2, '{"a":1}'), (3, '{"a":2}')],
        '{\n "a": [1]\n}\n{\n "a": 2\n}': [
            (1, '{\n "a": [1]\n}'),
            (2, '{\n "a": 2\n}'),
        ],
        '{"a": 1,\n"b": 2}': [(1, '{"a": 1,\n"b": 2}')],
        '﻿[{"a":1}]': [(1, '{"a":1}')],
        "[ ]": None,
        "": None,
    }
    for index, text in enumerate(cases):
        (tmp_path / str(index)).write_text(text, "utf-8")
    (tmp_path / "packed.gz").write_bytes(gzip.compress(b'[{"a":1},7]'))
    values_by_file = group_by_file(read_json_values(spark, str(tmp_path)))
    assert {
        text: values_by_file.get(str(index)) for index, text in enumerate(cases)
    } == cases
    assert values_by_file["packed.gz"] == [(1, '{"a":1}'), (2, "7")]


def build_layout_files(documents, truncations):
    """Return the file content and expected values per layout.

    ``truncations`` maps the index of each document to truncate to the fraction of its text to keep.
    """

    def serialise(indent, prefix):
        texts = [
            textwrap.indent(json.dumps(document, indent=indent), prefix)
            for document in documents
        ]
        for index, fraction in truncations.items():
            truncated_length = len(prefix) + int(
                fraction * (len(texts[index].strip()) - 1)
            )
            texts[index] = texts[index][:truncated_length].rstrip(",\n ")
        return texts, [text.strip() for text in texts]

    single_line = serialise(None, "")
    indented = serialise(2, "  ")
    top_level = serialise(4, "")
    return {
        "by line": ("[\n" + ",\n".join(single_line[0]) + "\n]\n", single_line[1]),
        "by line, with returns": (
            "[\r\n" + ",\r\n".join(single_line[0]) + "\r\n]",
            single_line[1],
        ),
        "indented": ("\n[\n" + ",\n".join(indented[0]) + "\n]", indented[1]),
        "objects": ("\n".join(top_level[0]) + "\n", top_level[1]),
    }


@pytest.mark.parametrize("chunk_bytes", [1, 1 << 20])
def test_malformed_value_is_isolated_when_values_start_on_new_lines(
    spark, tmp_path, settings, monkeypatch, chunk_bytes
):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "40k",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    monkeypatch.setattr(json_files, "CHUNK_BYTES", chunk_bytes)
    rng, expected = random.Random(chunk_bytes), {}
    for case, truncated_indices in enumerate(
        [[0], [7], [7, 8], [3, 12], [19], range(1, 20, 2)]
    ):
        documents = [
            {"n": n, "rooms": [{"more": make_edge_case_value(rng)}]} for n in range(20)
        ]
        for layout, (text, values) in build_layout_files(
            documents, {index: rng.uniform(0.3, 1) for index in truncated_indices}
        ).items():
            (tmp_path / f"{case}-{layout}".replace(" ", "-")).write_bytes(text.encode())
            expected[f"{case}-{layout}".replace(" ", "-")] = list(
                enumerate(values, start=1)
            )
    assert group_by_file(read_json_values(spark, str(tmp_path))) == expected


def test_splits_on_indentation_only_in_consistently_indented_corrupt_files(
    spark, tmp_path
):
    cases = {
        '[\n{"a":"torn},\n{"a":2},\n{"a":torn"},\n7\n]': [
            '{"a":"torn}',
            '{"a":2}',
            '{"a":torn"}',
            "7",
        ],
        '[\n{"a":"torn},\n{"a":2},\n{"a":': ["[", '{"a":"torn}', '{"a":2}', '{"a":'],
        '[\n junk: [,\n {"a":2}\n]': ["junk: [", '{"a":2}'],
        '{\n "a": "torn\n}{\n "a": 2\n}': ['{\n "a": "torn\n}', '{\n "a": 2\n}'],
        '[\n{"a":1},{"a":2},\n{"a":': ["[", '{"a":1}', '{"a":2}', '{"a":'],
        '[\n{\n"a":[\n{"b":1}\n]\n},\n{"a":\n]': [
            "[",
            '{\n"a":[\n{"b":1}\n]\n}',
            '{"a":\n]',
        ],
    }
    for index, text in enumerate(cases):
        (tmp_path / str(index)).write_text(text)
    values_by_file = group_by_file(read_json_values(spark, str(tmp_path)))
    assert {
        text: [value for _, value in values_by_file[str(index)]]
        for index, text in enumerate(cases)
    } == cases


def test_large_array_with_early_malformed_value_is_split_across_partitions(
    spark, tmp_path, settings
):
    settings({"spark.sql.files.maxPartitionBytes": "128k"})
    documents = [{"n": n, "note": "}, {"} for n in range(1, 20_001)]
    (tmp_path / "large.json").write_text(
        build_layout_files(documents, {2: 0.9})["by line"][0]
    )
    values_df = read_json_values(spark, str(tmp_path))
    partition_sizes = [
        row["count"]
        for row in values_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 20_000 and max(partition_sizes) < 10_000
    parsed_number = try_variant_get(try_parse_json("value"), "$.n", "long")
    assert [
        row.value_no
        for row in values_df.filter(
            ~parsed_number.eqNullSafe(col("value_no"))
        ).collect()
    ] == [3]


def test_unwrap_extracts_nested_array_and_preserves_envelope(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(json_files, "CHUNK_BYTES", 1)
    (tmp_path / "page").write_text(
        '{"meta": {"tags": [1, 2]}, "items": [{"a": [3]}, "]"], "next": "[{"}'
    )
    values_df, envelopes_df = split_json_files(spark, str(tmp_path), unwrap=True)
    assert group_by_file(values_df) == {"page": [(1, '{"a": [3]}'), (2, '"]"')]}
    assert json.loads(envelopes_df.first().frame) == {
        "meta": {"tags": [1, 2]},
        "items": [],
        "next": "[{",
    }


def test_paginated_documents_match_spark_json_reader(spark, tmp_path):
    pages = [
        [{"_id": [f"{page}-{n}"], "rent": '€ 5,"},{['} for n in range(page + 1)]
        for page in range(4)
    ]
    (tmp_path / "pages").write_text(
        LAYOUTS["lines"]([*pages, {"_id": ["alone"]}]), "utf-8"
    )
    loaded_df = stage_rentals_with_id(
        str(tmp_path / "pages"), Stages(spark, str(tmp_path / "stages"))
    )
    expected = (
        spark.read.json(str(tmp_path / "pages")).select(col("_id")[0], "rent").collect()
    )
    assert len(expected) == 11
    assert_same_rows(loaded_df.select("rental_id", "rent").collect(), expected)


def test_page_elements_keep_raw_text_and_malformed_pages_are_not_split(spark, tmp_path):
    (tmp_path / "pages").write_text(
        '[ {"a":1.50} , "x",[{}]]\n[{"a":2},{"a":\n[{"a":3}] junk\n[1,{}]\n'
    )
    assert_same_rows(
        read_json_documents(spark, str(tmp_path)).select("value_no", "value").collect(),
        [
            (1, '{"a":1.50}'),
            (1, '"x"'),
            (1, "[{}]"),
            (2, '[{"a":2},{"a":'),
            (3, '[{"a":3}] junk'),
            (4, "[1,{}]"),
        ],
    )


def test_all_layouts_stage_and_quarantine_same_rows_and_reruns_overwrite(
    spark, tmp_path
):
    values = [
        {"_id": ["a", "b"], "rent": 650.5},
        "not a document",
        {"rent": "€ 5, [1]"},
        7,
        {"rent": "€ 5, [1]"},
    ]
    stages = Stages(spark, str(tmp_path / "stages"))
    for layout, serialise in LAYOUTS.items():
        (tmp_path / layout).write_text(serialise(values), "utf-8")
        loaded_df = stage_rentals_with_id(str(tmp_path / layout), stages).select(
            "value_no", "rental_id", "rent"
        )
        assert_same_rows(
            loaded_df.collect(),
            [(1, "a", "650.5"), (3, None, "€ 5, [1]"), (5, None, "€ 5, [1]")],
        )
        quarantine_df = stages.read("rentals_quarantine").select(
            "value_no", "malformed_line"
        )
        assert_same_rows(quarantine_df.collect(), [(2, '"not a document"'), (4, "7")])

    (tmp_path / "useless").write_text("[1]")
    with pytest.raises(QualityError):
        stage_rentals_with_id(str(tmp_path / "useless"), stages)
    assert stages.read("rentals").count() == 3
