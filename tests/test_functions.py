from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tests.building import frame
from yieldmap.functions.documents import (
    first_element,
    parse_json_object,
    message_digest,
    utf8_text,
)
from yieldmap.functions.income import ENTIRE_HOME, PRIVATE_ROOM, SHARED_ROOM
from yieldmap.functions.numbers import first_number, plain_decimal, whole_amount
from yieldmap.functions.postcodes import (
    embedded_postcode,
    normalise_postcode,
    postcode_class,
)
from yieldmap.functions.times import parse_availability_period, iso_time, utc_day
from yieldmap.operators.cleaning import fill_missing_costs
from yieldmap.operators.income import with_listing_income
from yieldmap.plans.custom_rules import geohash


def results(spark, expression, values, data_type="string"):
    df = frame(spark, [(value,) for value in values], f"value {data_type}").select(
        expression(F.col("value"))
    )
    return df.toArrow().column(0).to_pylist()


def assert_expression_results(spark, expression, cases, data_type="string"):
    assert (
        dict(zip(cases, results(spark, expression, cases, data_type), strict=True))
        == cases
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_number_parsing_never_raises(spark, settings, ansi):
    settings({"spark.sql.ansi.enabled": ansi})
    first_number_cases = {
        "€ 500,-": 500,
        "14 m2": 14,
        "€ 1.250,50": 1,
        "-20": 20,
        "€ ５００": None,
        "n/a": None,
        "": None,
        None: None,
    }
    assert_expression_results(spark, first_number, first_number_cases)
    decimal_cases = {
        "2": 2,
        " -1.50 ": -1.5,
        "NaN": None,
        "$90": None,
        "85,50": None,
        "1e3": None,
        "7\n": None,
        "1.": None,
    }
    assert_expression_results(spark, plain_decimal, decimal_cases)
    amount_cases = {
        "€ 1.250,50": 1250.5,
        "€\xa0650,-": 650,
        "1.000.000": 1e6,
        "12.5": 12,
        "€": None,
        None: None,
    }
    assert_expression_results(
        spark,
        whole_amount,
        {
            **amount_cases,
            "2 rooms, € 900,-": 900,
            "EUR 700 for 12 months": 700,
            "650 €": 650,
        },
    )


def test_postcodes_are_classified_by_format(spark):
    cases = {
        None: "missing",
        "": "missing",
        "1052": "partial",
        "1052 ": "junk",
        "1052\n": "junk",
        "1052-wl": "full",
        "1079 HH Town": "embedded",
        "1079 hh Town": "junk",
        "342HUIS": "junk",
    }
    assert_expression_results(spark, postcode_class, cases)


def test_embedded_postcode_uses_ascii_word_boundaries(spark):
    assert_expression_results(
        spark,
        embedded_postcode,
        {"é1091 TSé": "1091TS", "x1091 TS": None, "1091 TSX": None},
    )


def test_normalise_postcode_is_idempotent(spark):
    raw_postcodes = ["1052 wl", "1052WL", " ß-1 ", "", None]
    normalised = results(spark, normalise_postcode, raw_postcodes)
    assert normalised == ["1052WL", "1052WL", "1", "", None]
    assert results(spark, normalise_postcode, normalised) == normalised
    assert results(
        spark, lambda col: normalise_postcode(col, upper=False), ["1052 wl"]
    ) == ["1052wl"]


def test_first_element_handles_empty_arrays_and_nulls(spark):
    assert results(
        spark, first_element, [["a", "b"], [], None, [None, "b"]], "array<string>"
    ) == ["a", None, None, None]


def test_parse_json_object_accepts_only_a_single_valid_object(spark):
    # Synthetic inputs, deliberately malformed.
    malformed = [
        '{"a":"x"',
        '{"a":"x"} y',
        '{"a":"x"}{"a":"y"}',
        '{"a":"x"},{"a":"y"}',
        '{"a":"x"}]}',
        '[{"a":"x"}]',
    ]
    malformed += [
        "{'a':'x'}",
        '{"a":NaN}',
        '{"a":"x",}',
        '{"a":"\\q"}',
        '{"b":"raw\ttab"}',
        "null",
        '""',
        "",
        None,
    ]
    valid_cases = {
        ' {"b":[1],"a":"x"} ': {"a": "x"},
        "{}": {"a": None},
        '{"a":7}': {"a": "7"},
    }
    assert_expression_results(
        spark,
        lambda col: parse_json_object(col, StructType.fromDDL("a string")),
        {**dict.fromkeys(malformed), **valid_cases},
    )


def test_utf8_text_returns_null_for_invalid_bytes(spark):
    assert_expression_results(
        spark, utf8_text, {"é".encode(): "é", b"\xe9": None, None: None}, "binary"
    )


def test_message_digest_depends_on_key_value_boundary(spark):
    messages = [
        (b"ab", b"c"),
        (b"a", b"bc"),
        (b"", b"abc"),
        (None, b"abc"),
        (None, b"abc"),
    ]
    digests_df = frame(spark, messages, "key binary, value binary").select(
        message_digest("key", "value")
    )
    assert digests_df.distinct().count() == 4


def test_timestamps_use_utc_regardless_of_session_time_zone(spark):
    end_of_day = datetime(2025, 6, 30, 23, 59, 59, tzinfo=timezone.utc)
    invalid_timestamps = [
        "2025-02-29T00:00:00Z",
        "2025-07-01T24:00:00Z",
        "2025-07-01T00:00:00",
        "0000-01-01T00:00:00Z",
        "now",
    ]
    assert_expression_results(
        spark,
        iso_time,
        {"2025-06-30T23:59:59Z": end_of_day, **dict.fromkeys(invalid_timestamps)},
    )
    assert_expression_results(
        spark, utc_day, {end_of_day: date(2025, 6, 30)}, "timestamp"
    )


def test_parse_availability_period_end_date(spark):
    expected_end_dates = {
        "01-07-2025 - 31-12-2025": date(2025, 12, 31),
        "01-07-2025 - open-ended": date.max,
        "01-07-2025 - 31-11-2025": None,
        "immediately": None,
    }
    assert_expression_results(
        spark, lambda col: parse_availability_period(col)[1], expected_end_dates
    )


def test_room_filter_and_listing_income(spark):
    expected_incomes = {
        (ENTIRE_HOME, "0"): 100,
        (ENTIRE_HOME, None): 100,
        (ENTIRE_HOME, "3"): 300,
        (PRIVATE_ROOM, "1.0"): 100,
        (SHARED_ROOM, "0"): 0,
        (SHARED_ROOM, None): None,
        (None, "1"): 100,
    }
    excluded_rooms = [
        (PRIVATE_ROOM, "0"),
        (PRIVATE_ROOM, "2"),
        (PRIVATE_ROOM, None),
        (None, "2"),
        (None, None),
    ]
    rooms = [*expected_incomes, *excluded_rooms]
    rows = [
        {"listing_id": n, "room_type": room_type, "bedrooms": bedrooms, "price": "100"}
        for n, (room_type, bedrooms) in enumerate(rooms)
    ]
    incomes = with_listing_income(frame(spark, rows, "listings")).collect()
    assert {rooms[row.listing_id]: row.income for row in incomes} == expected_incomes


def test_fill_missing_costs_accepts_a_column_subset(spark):
    rentals_df = frame(
        spark,
        [(None, None, None)],
        "rent double, additional_costs double, registration_cost double",
    )
    assert tuple(fill_missing_costs(rentals_df).first()) == (0, 0, 0)
    assert tuple(fill_missing_costs(rentals_df, ["rent"]).first()) == (0, None, None)


def test_geohash():
    assert geohash("57.64911", "10.40744") == "u4pruyd"
    assert geohash(" 0 ", "0") == "s000000"
    assert geohash("90", "180") == "zzzzzzz"
    assert [geohash(lat, "0") for lat in (None, "NaN", "90.1", "５")] == [None] * 4
