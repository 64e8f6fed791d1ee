"""A small test dataset in which nearly every value is an edge case.

All data is synthetic, including the deliberately corrupted lines and payloads.
"""

import json
import random
from datetime import timedelta
from pathlib import Path

from tests.building import JULY, box, write_tables
from yieldmap.sources.listing_files import HEADER

POSTCODES = ["1000AA", "1000AB", "1000AC", "1001AA", "2000ZZ"]
POSTCODE_TEXTS = [
    *POSTCODES * 3,
    *(
        "1000 aa",
        "1000-AB",
        " 1001 AA ",
        "Town 1000 AC",
        "é1000 AB town",
        "x1000 AB",
        "1000 ABé x",
        "1000 AA / 2000 ZZ",
    ),
    *(
        "1000",
        "1000 ",
        "1000\n",
        "１０００ AA",
        "1000ßa",
        "342HUIS",
        "-",
        "",
        None,
        None,
        None,
    ),
]
AMOUNTS = [
    *(
        "€ 500,-",
        "€ 500,-",
        "650",
        "€ 1.250,50",
        "2 rooms, € 900",
        "-20",
        "0",
        "007",
        "14 m2",
        "49",
        "50",
        "\n € 15\n",
    ),
    *("123456789012", "€ ５００", "on request", "", None),
]
AVAILABILITIES = [
    *(
        "01-07-2025 - 31-12-2025",
        "31-01-2024 - 01-02-2024",
        "15-06-2023 - open-ended",
        "29-02-2024 - 29-02-2024",
    ),
    *(
        "01-01-2026 - open-ended",
        "01-01-2020 - 31-12-2023",
        "29-02-2025 - open-ended",
        "02-07-2025 - 01-07-2025",
    ),
    *(
        "1-7-2025 - open-ended",
        "01-07-2025 - 31-11-2025",
        "01-07-2025 - open-ended\n",
        "immediately",
        None,
    ),
]
ID_LISTS = [
    ["a"],
    ["a"],
    ["b", "a"],
    ["B"],
    ["c", "d", "c"],
    ["d", None, "e"],
    [None, "f"],
    ["é"],
    [""],
    [" a"],
    [],
    None,
]
ROOM_TYPES = [
    *["Entire home/apt"] * 4,
    "Private room",
    "Private room",
    "Shared room",
    "private room",
    "Private room ",
    None,
]
COUNT_TEXTS = ["1", "1.0", " 1 ", "1", "2", "0", "-0", "-1", "4+", "NaN", "1e0", None]
PRICES = [
    "80",
    "80",
    "80.0",
    "85.50",
    " 120 ",
    "0",
    "-1",
    "9999",
    "$90.00",
    "85,50",
    "+5",
    ".5",
    "7\n",
    None,
]
TIMESTAMP_TEXTS = [
    "2025-07-01T04:10:56Z",
    "2025-06-30T23:59:59Z",
    "2025-07-01T00:00:00Z",
    "2025-02-30T00:00:00Z",
    "2025-07-01",
    "now",
    None,
]
MALFORMED_LINES = [
    '{"_id":["a"],"rent":"€ 5',
    '{"_id":["a"]} and more',
    '{"rent":1}{"rent":2}',
    '[{"rent":1}]',
    "null",
    "7",
    "{'rent':1}",
    "",
    "  ",
]
# Points near (0, 0), on both sides of the antimeridian, and near the North Pole.
BASE_COORDINATES = [
    *[(0.0, 0.0)] * 6,
    (0.0005, 179.9999),
    (0.0005, -179.9999),
    (89.9999, 10.0),
    (89.9999, -170.0),
    (20.0, 20.0),
]
INVALID_COORDINATES = [
    (None, None),
    ("0.0001", None),
    ("NaN", "NaN"),
    ("91", "0"),
    ("0,0001", "0,0001"),
    ("0.0003", "180.5"),
]


def write_edge_case_tables(folder: Path) -> str:
    rng = random.Random(11)
    listings = [(listing_id, *_make_listing(rng)) for listing_id in range(-5, 260)]
    return write_tables(
        folder,
        listing_details=[
            (row[0], 30, 1, [0, 1, 200, 365, 366, -1, None][row[0] % 7])
            for row in listings[10:]
        ],
        rentals=_make_rentals(rng),
        listings=listings,
        rental_lines=[
            (line_no, f"day {line_no % 4}.json", _make_json_line(rng))
            for line_no in range(150)
        ],
        listing_lines=_make_listing_lines(rng),
        rental_topic=_make_topic_records(rng),
        postcode_areas=_make_postcode_areas(),
        district_files=_make_district_files(),
        address_points=_make_address_points(rng),
        geocoder_replies=_make_geocoder_responses(rng, listings),
    )


def _make_rentals(rng: random.Random) -> list[tuple]:
    timestamps = [
        JULY - timedelta(days=days, microseconds=1)
        for days in (0, 0, 30, 61, 91, 122, 181, 181, 400)
    ]
    rows = [
        (
            crawl_id,
            rng.choice(ID_LISTS),
            rng.choice(POSTCODE_TEXTS),
            *(rng.choice(AMOUNTS) for _ in range(6)),
            rng.choice(AVAILABILITIES),
            rng.choice([None, None, "", 'a "view"\r\n😀', "\\"]),
            rng.choice([*timestamps, JULY, None]),
        )
        for crawl_id in range(300)
    ]
    return rows + rows[:12]


def _make_coordinates(rng: random.Random) -> tuple[str | None, str | None]:
    if rng.random() < 0.08:
        return rng.choice(INVALID_COORDINATES)
    if rng.random() < 0.3:
        return rng.choice(["0.00031", " 0.000310 "]), "0.00027"
    lat, lon = rng.choice(BASE_COORDINATES)
    jitter = rng.choice([0.00009, 0.002]) if (lat, lon) == (0, 0) else 0.00009
    return (
        f"{lat + rng.uniform(-jitter, jitter):.9f}",
        f"{lon + rng.uniform(-jitter, jitter):.9f}",
    )


def _make_listing(rng: random.Random) -> tuple:
    return (
        rng.choice(POSTCODE_TEXTS),
        *_make_coordinates(rng),
        rng.choice(ROOM_TYPES),
        rng.choice(["2", "2.0", "2", None]),
        rng.choice(COUNT_TEXTS),
        rng.choice(PRICES),
        rng.choice(["9.0", "NaN", None]),
    )


def _make_json_line(rng: random.Random) -> str:
    if rng.random() < 0.15:
        return rng.choice(MALFORMED_LINES)
    fields = {
        "_id": rng.choice([*ID_LISTS, ["new"], "no list", 5]),
        "postalCode": rng.choice([*POSTCODE_TEXTS, 1000]),
        "rent": rng.choice([*AMOUNTS, 785, 12.5]),
        **{
            name: rng.choice(AMOUNTS)
            for name in ("additionalCostsRaw", "registrationCost", "deposit", "areaSqm")
        },
        "availability": rng.choice(AVAILABILITIES),
        "crawledAt": rng.choice(TIMESTAMP_TEXTS),
        "Rent": "another field",
        "floor": rng.choice([1, None]),
        "rating": rng.choice([4, 4.5]),
        "mixed": rng.choice([1, "", True]),
        "huge": rng.choice([1, 2**63]),
        "never set": None,
        "landlord": rng.choice([{}, {"since": 2017, "OBJECT": [1.5]}]),
    }
    sampled_names = rng.sample(
        sorted(fields), rng.randint(len(fields) - 3, len(fields))
    )
    return rng.choice(["", " "]) + json.dumps(
        {name: fields[name] for name in sampled_names}, ensure_ascii=rng.random() < 0.5
    )


def _make_listing_lines(rng: random.Random) -> list[tuple]:
    def format_field(text: str | None) -> str:
        text = (text or "").replace("\n", "")
        return (
            '"' + text.replace('"', '""') + '"'
            if "," in text or '"' in text or rng.random() < 0.2
            else text
        )

    lines = [
        ",".join(
            map(
                format_field,
                [*_make_listing(rng), "surplus"][: rng.choice([8, 8, 8, 9, 4])],
            )
        )
        for _ in range(150)
    ]
    lines += [
        HEADER,
        HEADER,
        "",
        ",,,,,,,",
        '"""The Barn"", 1000 AA",0,0,Shared room,1,1,30,',
        "#1000AA,\\,x",
    ]
    rng.shuffle(lines)
    return [(line_no, f"{line_no % 2}.csv", line) for line_no, line in enumerate(lines)]


def _make_topic_records(rng: random.Random) -> list[tuple]:
    payloads = (
        [_make_json_line(rng).encode() for _ in range(90)]
        + [None] * 6
        + [b"\xff\xfe", b'{"rent":"\xe9"}']
    )
    hours = [-400, -168, -0.001, 0, 0, 1, 1.001, 168, 336.001, 700]
    return [
        (
            topic,
            partition,
            offset,
            rng.choice([b"a", b"a", b"b", "é".encode(), b"", None]),
            rng.choice(payloads),
            JULY + timedelta(hours=rng.choice(hours)),
            0,
        )
        for topic, partition, record_count in (
            ("adverts", 0, 160),
            ("adverts", 1, 60),
            ("other", 0, 30),
            ("other", 5, 1),
        )
        for offset in rng.sample(
            [*range(65_450, 65_650), *range(2**40, 2**40 + 20)], record_count
        )
    ]


def _make_postcode_areas() -> list[tuple]:
    hole = box(0.0002, 0.0002, 0.0004, 0.0004)
    geometries = [
        ("1000AA", [[box(0, 0, 0.001, 0.001), hole]]),
        ("1000AA", [[box(0, 0, 0.001, 0.001)[::-1], hole]]),
        ("1000AB", [[box(-0.001, 0, 0, 0.001)[::-1]], [hole]]),
        ("1000AC", [[box(-0.001, -0.001, 0, 0)]]),
        (
            "1001AA",
            [
                [
                    [
                        [-0.0005, -0.0005],
                        [0.0015, -0.0005],
                        [0.0002, -0.0001],
                        [0.0001, 0.0001],
                        [-0.0005, -0.0005],
                    ]
                ]
            ],
        ),
        ("1002AA", [[box(0.001, 0, 0.002, 0.001)]]),
        ("1002AB", [[box(0.002, 0, 0.003, 0.001)]]),
        ("1002AC", [[box(5, 5, 5.001, 5.001)]]),
        ("2000ZZ", [[box(0.0018, -40, 170, 45)]]),
        (None, [[box(-0.002, -0.002, 0.002, 0.002)]]),
        ("3000AA", None),
        ("3000AB", []),
    ]
    return [
        (area_id, postcode, polygons)
        for area_id, (postcode, polygons) in enumerate(geometries)
    ]


def _make_district_files() -> list[tuple]:
    def make_feature(
        properties: dict | None, geometry_type: str | None, coordinates: list | None
    ) -> dict:
        return {
            "properties": properties,
            "geometry": geometry_type
            and {"coordinates": coordinates, "type": geometry_type},
        }

    features = [
        make_feature(
            {"code": "D2", "name": 'Ëast "end"', "households": 40},
            "Polygon",
            [box(0, -1, 1, 1)],
        ),
        make_feature(
            {"code": "D1", "households": 0},
            "MultiPolygon",
            [[box(-1, 0, 0.0003, 1), box(-0.001, 0.0005, -0.0005, 0.001)]],
        ),
        make_feature(
            {"code": None, "name": "Nameless"}, "Polygon", [box(-1, -1, 0, 0)]
        ),
        make_feature({"code": "D0"}, "Point", [0, 0]),
        make_feature(None, None, None),
    ]
    collection = {"type": "FeatureCollection", "features": features}
    return [
        ("compact.geojson", json.dumps(collection)),
        (
            "spread.geojson",
            json.dumps(
                {**collection, "features": features[:2]}, indent=1, ensure_ascii=False
            ),
        ),
        ("cut.geojson", json.dumps(collection)[:-2]),
        ("bare.geojson", json.dumps({**collection, "features": []})),
        ("other.geojson", json.dumps(features[0])),
    ]


def _make_address_points(rng: random.Random) -> list[tuple]:
    rows = [
        (
            address_id,
            rng.choice([*POSTCODES, None]),
            rng.uniform(-0.0015, 0.0015),
            rng.uniform(-0.0015, 0.0015),
        )
        for address_id in range(10, 40)
    ]
    colocated_rows = [(1, "2000ZZ", -0.0021, -0.0021), (2, "1000AC", -0.0021, -0.0021)]
    edge_case_rows = [
        (3, "4000AA", 0.0005, 180.0),
        (4, "4000AB", 90.0, 0.0),
        (5, "1000AA", None, 0.0),
        (6, "4000AC", 95.0, 0.0),
    ]
    return rows + rows[:3] + colocated_rows + edge_case_rows


def _make_geocoder_responses(rng: random.Random, listings: list[tuple]) -> list[tuple]:
    address_payloads = [
        {"address": {"postcode": text}}
        for text in ("1000 AA", "1000ab", "1000", "-", None)
    ]
    bodies = [
        *map(
            json.dumps,
            [
                *address_payloads,
                *address_payloads,
                {"error": "nothing here"},
                {"address": "text"},
                [1],
            ],
        )
    ]
    bodies += ['{"address": {"postcode": "1000 AC"', "<h1>Slow down</h1>", "", None]
    requested_points = [rng.choice(listings)[2:4] for _ in range(250)]
    return [
        (
            response_id,
            *point,
            JULY + timedelta(hours=rng.randint(-30, 30)),
            rng.choice([200, 200, 429, 503, None]),
            rng.choice(bodies),
        )
        for response_id, point in enumerate(requested_points)
    ]
