"""Small input tables in which nearly every row covers an edge case.

All names, locations and malformed strings are synthetic test data.
"""

import json
import math
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kerbside.sources.schemas import INPUT_SCHEMAS
from tests.support import DEGREES_PER_METRE

NAN, INF = math.nan, math.inf
MONDAY = datetime(2025, 3, 3, tzinfo=timezone.utc)
FUEL = {"amenity": "fuel"}
BURGERS = {"amenity": "fast_food"}
GROCER = {"shop": "supermarket"}


def write_table(
    output_dir: Path, table_name: str, rows: list[dict], file_name: str | None = None
) -> None:
    """Write rows to Parquet using the input schema for ``table_name``. Missing fields are null."""
    output_dir.mkdir(parents=True, exist_ok=True)
    schema = to_arrow_schema(StructType.fromDDL(INPUT_SCHEMAS[table_name]))
    pq.write_table(
        pa.Table.from_pylist(rows, schema),
        output_dir / f"{file_name or table_name}.parquet",
    )


def write_edge_case_tables(output_dir: Path) -> None:
    """Write every table in ``TABLES`` to ``output_dir`` as Parquet."""
    for table_name, rows in TABLES.items():
        write_table(output_dir, table_name, rows)


def at(north_m: float, east_m: float = 0) -> dict:
    """Return the coordinates at the given offset in metres from the test origin (lat 50, lon 10)."""
    return {
        "lat": 50 + north_m * DEGREES_PER_METRE,
        "lon": 10 + east_m * DEGREES_PER_METRE / math.cos(math.radians(50)),
    }


def site(site_id: str, position: dict | str | None, **fields) -> dict:
    """Build a charging site row from a lat/lon dict or a raw coordinate string."""
    coordinates = (
        f"[{position['lon']}, {position['lat']}]"
        if isinstance(position, dict)
        else position
    )
    defaults = {
        "locality": "Aburg",
        "postal_code": "01067",
        "state": "West",
        "operator_id": "A",
        "operator_name": "Amp",
    }
    return {"id": site_id, "geo_coordinates": coordinates, **defaults, **fields}


def node(element_id: int, position: dict, tags: dict | None = None, **fields) -> dict:
    """Build a map element row for a node."""
    return {
        "type": "node",
        "id": element_id,
        **position,
        "tags": tags,
        "version": 2,
        "uid": 1,
        **fields,
    }


def way(
    element_id: int,
    center: dict | None,
    nodes: list | None,
    tags: dict | None = None,
    **fields,
) -> dict:
    """Build a map element row for a way."""
    return node(element_id, {}, tags, type="way", center=center, nodes=nodes, **fields)


def change(change_id: int, offset_hours: float, op: str, row: dict) -> dict:
    """Build a site or element change feed row with an event time ``offset_hours`` after ``MONDAY``."""
    event_time = MONDAY + timedelta(hours=offset_hours)
    received_at = MONDAY + timedelta(days=70, minutes=change_id * 7 % 23)
    return {
        **row,
        "change_id": change_id,
        "op": op,
        "changed_at": event_time,
        "edited_at": event_time,
        "received_at": received_at,
    }


def response(
    response_id: int, area_id: str, status: int | None, body: list | str | None
) -> dict:
    """Build a map API response row."""
    return {
        "response_id": response_id,
        "area_id": area_id,
        "requested_at": MONDAY + timedelta(minutes=7.5 * response_id),
        "duration_ms": response_id * 10 if response_id % 3 else None,
        "status": status,
        "body": (
            json.dumps(body, indent=response_id % 2 or None)
            if isinstance(body, list)
            else body
        ),
    }


def make_bronze_rows(area_id: str, *elements: dict) -> list[dict]:
    """Build the bronze rows for one fetch area."""
    return [
        {
            **element,
            "area_id": area_id,
            "file_pos": 2 * index,
            "fetched_at": MONDAY - timedelta(len(area_id), index),
        }
        for index, element in enumerate(elements)
    ]


def _box(area_id: str, *bounds: float | None) -> dict:
    return {
        "area_id": area_id,
        **dict(zip(("min_lat", "min_lon", "max_lat", "max_lon"), bounds)),
    }


def _make_state_row(name: str, *vertices: tuple[float, float]) -> dict:
    ring = [{"lat": lat, "lon": lon} for lat, lon in (*vertices, vertices[0])]
    return {
        "state": name,
        "seat_lat": vertices[0][0],
        "seat_lon": vertices[0][1],
        "border": ring,
    }


_INVALID_COORDINATES = (
    None,
    "",
    "  ",
    "oops",
    "[]",
    "[10.0]",
    "[10.0, 50.0,]",
    "[nan, nan]",
    "[10.0, null]",
    "[10.0; 50.0]",
    "[10.0, 50.0)",
    "[+10, 50]",
    "[010, 50]",
    "[10., 50]",
    "[10, 50] x",
    '["10", "50"]',
    "[10, 5 0]",
    "[１０, 50]",
    "[50.0, 10.0]",
    "[0, 0]",
    "[10, 47.199999]",
    "[181, 50]",
    "[10, -90.5]",
    "[1e999, 50]",
    "[179.9998, 0]",
    "[-180, 0]",
    "[12, 90]",
    "[-100, -89.9997]",
)

SITES = [
    site(
        "-first_",
        at(0),
        operator_name=' Amp "Mobil", GmbH\\ ',
        notes='two\r\nlines, "quoted"',
        charge_points=" 2 ",
    ),
    site(
        "Zed",
        at(3, 4),
        operator_name='back\\"slash\rreturn\r\nand\nfeed',
        locality="",
        state="",
    ),
    site(
        "ümlaut",
        at(9, 8.5),
        locality="Münster",
        state=" WEST ",
        postal_code="1067",
        charge_points="2.0",
    ),
    site(
        "𝒳",
        at(17, 11),
        locality="Münster",
        operator_name="#null",
        max_power_kw="22,5",
        opened_on="2023-02-30",
    ),
    site(
        "ｚ",
        at(20, 12),
        operator_id="a",
        operator_name=None,
        postal_code="01067\n",
        opened_on="2024-02-29",
    ),
    site(
        "nobody",
        at(41, -17),
        operator_id=None,
        locality=None,
        state=None,
        postal_code=None,
        max_power_kw="3.7",
    ),
    site(
        "rival",
        at(131, 23),
        operator_id="B",
        charge_points="2147483648",
        opened_on="2024-1-01",
        max_power_kw="3.",
    ),
    site(
        "lonely",
        at(40_000, 7_000),
        operator_id="C",
        operator_name="",
        charge_points="0002147483647",
    ),
    site(
        "parens",
        "(10.0021, 50.0013)",
        postal_code="٠١٠٦٧",
        opened_on="0000-01-01",
        charge_points="-1",
    ),
    site(
        "spaced",
        " [ 1.00023e1 ,\t5.00007E+1 , 12 ]\n",
        operator_id="B",
        operator_name="Bolt",
        notes="   ",
    ),
    site("corner_sw", "[5.9, 47.2]"),
    site("corner_ne", "[15, 55.1]", state="East"),
    site("in_notch", "[7.5, 51.5]"),
    site("on_slope", "[8.5, 51]"),
    site("level_with_corner", "[6.5, 50]"),
    site("on_flat_edge", "[8, 48]"),
    *(
        site(
            f"stack{n}",
            at(900, 350),
            operator_id="AB"[n % 2],
            locality="Bdorf",
            state="East",
        )
        for n in range(12)
    ),
    *(
        site(f"chain{n}", at(-2000 - 9.3 * n - 0.01 * n * n, 1), operator_id="C")
        for n in range(9)
    ),
    *(site(f"bad{n}", text) for n, text in enumerate(_INVALID_COORDINATES)),
]

_HOURS = (
    "24/7",
    "24/7; Su off",
    "Mo-Su 09:00-24:00",
    " MO-SU 00:00–24:00; PH off",
    "Mo-Su,PH 00:00-00:00",
    "00:00-00:00",
    "Fr-Tu 22:00-02:00;Mo off",
    "Mo,We-Fr 08:00-12:00,12:00-13:00,12:30-18:00;;",
    "Sa 00:00-24:00",
    "off",
    "",
    "Mo-Su 08:00-20:00\nFr 08:00-24:00",
    "ämo-su 24:00",
    "100:00-24:00",
    "Mo 24:00-25:00",
    "sunrise-sunset",
    "PH off",
)

POIS = [
    node(
        1,
        {"lat": 50.000899, "lon": 10},
        {**FUEL, **GROCER, "toilets": "YES", "brand": " Zap ", "Brand": "x"},
    ),
    node(
        2,
        {"lat": 50.0009, "lon": 10},
        {**BURGERS, "toilets": " yes", "brand": "", "wifi": "Yes"},
        uid=None,
    ),
    node(
        3,
        at(30, 5),
        {
            **BURGERS,
            "name": "Twin ",
            "brand": "ZAP",
            "addr:postcode": "01067",
            "cuisine": "A; a;;b",
        },
    ),
    way(
        3,
        at(35, 31),
        [101, 102, 103, 101],
        {**BURGERS, "name": "twin", "addr:postcode": "00999", "wifi": None},
    ),
    node(
        4,
        at(30, 5),
        {
            **FUEL,
            "internet_access": "terminal;WLAN",
            "name": "twin",
            "addr:postcode": "1067",
        },
    ),
    node(
        5,
        at(-20, 9),
        {
            **GROCER,
            "amenity": "cafe",
            "ref.x": "1",
            "old name": "",
            "grö`ße": "2",
            "brand": "  ",
        },
    ),
    node(
        6,
        at(10, 2),
        {"shop": "convenience"},
        edited_at=datetime(2020, 1, 1, tzinfo=timezone.utc),
    ),
    node(7, at(12, 3), {"shop": "supermarket;bakery"}),
    node(8, at(14, 4), {"amenity": "Fuel", "toilets": "yes"}),
    node(
        9,
        {"lat": NAN, "lon": 10.0001},
        {**FUEL, "outdoor_seating": "Yes"},
        center=at(50, 900),
    ),
    node(10, {"lat": 95, "lon": INF}, {**FUEL, "brand": "Unlisted"}, center=at(0)),
    node(
        11,
        {"lat": NAN},
        {**GROCER, "indoor_seating": "no"},
        center={"lat": NAN, "lon": None},
    ),
    node(12, {}, FUEL, type="relation", center=at(-33, 6)),
    node(
        13,
        {"lat": 0, "lon": -179.9998},
        FUEL,
        edited_at=datetime(2021, 12, 31, 23, tzinfo=timezone.utc),
    ),
    node(
        14,
        {"lat": 89.9996, "lon": -170},
        GROCER,
        edited_at=datetime(2022, 1, 1, tzinfo=timezone.utc),
    ),
    node(15, {"lat": -90, "lon": 180}, BURGERS),
    way(
        16,
        at(400, 60),
        [104, 105, 999, 106, None, 107],
        {**GROCER, "brand": "unlisted"},
    ),
    way(17, None, [108, 109, 108], {"shop": "convenience"}),
    way(18, {"lat": 91, "lon": 10}, [110, 111], FUEL),
    node(19, at(40_070, 7_000), GROCER, uid=None),
    *(
        node(
            2**40 + n,
            at(950 + n % 3, 330),
            {**BURGERS, "opening_hours": text, "brand": "Bun"},
            uid=2,
        )
        for n, text in enumerate(_HOURS)
    ),
    *(
        node(30 + n, at(-1950 - 23 * n, 20), {**GROCER, "opening_hours": text})
        for n, text in enumerate(_HOURS[6:12])
    ),
    *(
        node(200 + n, at(5000, 5000), {**GROCER, "organic": "yes" if n < 12 else None})
        for n in range(52)
    ),
    *(node(300 + n, at(-6000, 47 * n + 0.1 * n * n), FUEL) for n in range(14)),
]

_OUTLINE = (
    at(25, 20),
    at(45, 20),
    at(45, 40),
    at(-3000, 60),
    at(3000, 60),
    at(930, 350),
    {"lat": 99, "lon": 10},
    at(-2050, 90),
    at(-2050, 90),
    {"lat": 50, "lon": -175},
    {"lat": 50, "lon": 14},
)

MAP_ELEMENTS = [
    *POIS,
    *POIS[:4],
    *(node(101 + n, position) for n, position in enumerate(_OUTLINE)),
    node(102, _OUTLINE[1]),
    node(120, at(7, 7), {"name": "Nameless", "cuisine": "pizza"}),
    way(121, at(1), None),
    way(122, None, [], {}),
    way(123, at(1), [999, 999, 999, 999]),
]

FETCHED_POIS = [
    *make_bronze_rows("cluster_1", *POIS[1:48]),
    *make_bronze_rows("cluster_1", POIS[1]),
    *make_bronze_rows(
        "cluster_10",
        {**POIS[2], "tags": dict(reversed(POIS[2]["tags"].items()))},
        node(10, at(2, 2), FUEL),
    ),
    *make_bronze_rows(
        "site_-first_",
        POIS[0],
        {**POIS[4], "tags": GROCER},
        node(77, at(-5, 1), FUEL),
        node(78, at(1)),
    ),
    *make_bronze_rows("Old", {**POIS[5], **at(125, 9)}, node(120, at(7, 7), BURGERS)),
]

FETCH_AREAS = [
    _box("cluster_1", 49.9, 9.9, 50.1, 10.1),
    _box("cluster_10", 49.9, 9.9, 50.1, 10.1),
    _box("cluster_2", 50.1, 10.1, 51, 11),
    _box("cluster_3", 50.0009, 10, 50.0009, 10),
    _box("cluster_4", -1e9, -1e9, 1e9, 1e9),
    _box("cluster_5", 51, 9, 49, 11),
    _box("cluster_6", 49, 9, NAN, 11),
    _box("cluster_7", 49, -INF, 51, 11),
    _box("cluster_8", 49, 9, 51, None),
    _box("cluster_9", -90, 179, 0, 180),
    _box("clusterX", 49, 9, 51, 11),
    {"area_id": "site_-first_", **at(0), "radius_m": 100},
    {"area_id": "site_point", **at(30, 5), "radius_m": 0},
    {"area_id": "site_globe", "lat": -10, "lon": -60, "radius_m": 2**31 - 1},
    {"area_id": "site_seam", "lat": 0, "lon": 180, "radius_m": 250},
    {"area_id": "site_pole", "lat": 89.9999, "lon": 10, "radius_m": 500},
    {"area_id": "site_negative", **at(30, 5), "radius_m": -1},
    {"area_id": "site_nowhere", "lat": NAN, "lon": 10, "radius_m": 100},
    {"area_id": "site_unsized", **at(0)},
]

_ENTRIES = [
    {
        "type": "node",
        "id": 2,
        "lat": " 50.5 ",
        "lon": "east",
        "tags": {"name": 'Café "☕"\n', "a": None},
        "x": [1],
    },
    {"type": "node"},
    {"type": "node", "id": "3"},
    {"type": "node", "id": 3.5},
    {"type": 5, "id": 3},
    None,
    7,
    "node",
    [{"type": "node", "id": 4}],
    {
        "type": "way",
        "id": 2**40,
        "center": {"lat": 95, "lon": "-1.5"},
        "nodes": [1, 2, 1],
        "lat": True,
        "lon": 1e-7,
    },
    {
        "type": "node",
        "id": 2,
        "lat": "NaN",
        "lon": [1],
        "center": 3,
        "tags": {},
        "nodes": None,
    },
]
_MALFORMED_BODIES = (
    None,
    "",
    "[",
    '[{"type": "node", "id": 1}',
    "[] x",
    "[],[]",
    "[]]",
    "{}",
    "null",
    "[{'id': 1}]",
)

AREA_RESPONSES = [
    response(1, "cluster_1", 200, [{"type": "node", "id": 99}]),
    response(2, "cluster_1", 200, _ENTRIES),
    response(2, "cluster_1", 200, _ENTRIES),
    response(3, "cluster_1", 429, []),
    response(4, "site_-first_", 200, " [ ]\n"),
    response(5, "site_a_b", 200, _ENTRIES[:1]),
    response(6, "plain", 200, _ENTRIES[:1]),
    response(7, "cluster_2", None, None),
    response(8, "cluster_3", 504, "<html>\nNo answer\n</html>"),
    *(
        response(20 + n, "cluster_10", 200, body)
        for n, body in enumerate(_MALFORMED_BODIES)
    ),
]

SITE_CHANGES = [
    change(1, 1, "upsert", site("new", at(60, 10))),
    change(1, 1, "upsert", site("new", at(60, 10))),
    change(2, 200, "upsert", site("new", at(60, 10))),
    change(3, 5, "delete", {"id": "rival"}),
    change(4, 4, "upsert", site("rival", at(1, 1))),
    change(5, 168, "delete", {"id": "Zed"}),
    change(6, 168, "upsert", site("Zed", at(5010, 5000), locality="")),
    change(7, 20, "upsert", site("lonely", "[50, 10]")),
    change(8, 20, "delete", {"id": "unknown"}),
    change(9, 30, "delete", {"id": "parens"}),
    change(10, 31, "delete", {"id": "parens"}),
    change(11, 700, "upsert", SITES[8]),
    change(12, 1100, "UPSERT", site("nobody", at(7000))),
    change(13, -0.001, "upsert", site("bad3", "[10.0984, 50.0991]")),
    change(14, 40, "upsert", site("nobody", at(41, -17))),
    *(
        change(
            20 + n,
            50 + n,
            "upsert" if n % 5 else "delete",
            site("busy", at(n // 2, 40)),
        )
        for n in range(24)
    ),
]

ELEMENT_CHANGES = [
    change(
        1,
        1,
        "modify",
        node(3, at(40_010, 7_000), {**BURGERS, "wifi": "yes"}, version=3),
    ),
    change(
        1,
        1,
        "modify",
        node(3, at(40_010, 7_000), {**BURGERS, "wifi": "yes"}, version=3),
    ),
    change(2, 2, "delete", way(3, None, None, version=2)),
    change(3, 3, "modify", node(101, at(25, 20), FUEL, version=1)),
    change(4, 169, "create", node(500, at(70, 10), FUEL, version=1)),
    change(5, 169.0001, "create", node(501, at(71, 12), GROCER, version=1)),
    change(6, 400, "modify", node(500, at(900, 300), GROCER, version=2)),
    change(7, 180, "delete", node(500, at(0), FUEL, version=3)),
    change(8, 1, "modify", node(4, at(33, 5), GROCER, version=5)),
    change(9, 350, "modify", node(4, at(300, 5), None, version=5)),
    change(10, 360, "modify", node(4, {"lat": NAN, "lon": 10}, FUEL, version=6)),
    change(11, 370, "modify", node(4, at(30, 5), FUEL, version=9, uid=None)),
    change(12, 2000, "revert", node(1, at(9000), None, version=9)),
    change(13, 60.00025, "modify", node(6, at(10, 2), GROCER, version=3)),
    change(14, 61, "create", node(502, {}, FUEL, type="relation", center=at(5, 5))),
    change(15, 62, "delete", node(19, {}, version=3)),
    *(
        change(
            20 + n, 70 + n, "modify", node(600, at(n % 4 * 45, 50), FUEL, version=n + 1)
        )
        for n in range(24)
    ),
]

TABLES = {
    "charging_sites": SITES,
    "map_elements": MAP_ELEMENTS,
    "fetch_areas": FETCH_AREAS,
    "fetched_pois": FETCHED_POIS,
    "area_responses": AREA_RESPONSES,
    "site_changes": SITE_CHANGES,
    "element_changes": ELEMENT_CHANGES,
    "category_rules": [
        dict(zip(("rule_rank", "category", "tag_key", "match_kind", "tag_value"), rule))
        for rule in (
            (-1, "never", "amenity", "regex", "fuel"),
            (1, "restroom", "toilets", "equals", "yes"),
            (2, "dots", "name", "contains", ".%"),
            (3, "bakery", "shop", "contains", "bakery"),
            (4, "shop", "shop", "contains", ""),
            (5, "restroom", "amenity", "equals", "fuel"),
        )
    ],
    "brand_names": [
        {"spelling": "zap", "brand": "Zap!", "is_big": False},
        {"spelling": "zap city", "brand": "Zap!", "is_big": True},
        {"spelling": "bun", "brand": "Bun", "is_big": True},
    ],
    "public_holidays": [
        dict(zip(("holiday_id", "holiday_date", "state"), holiday))
        for holiday in (
            (1, date(2025, 2, 24), None),
            (2, date(2025, 2, 24), "West"),
            (3, date(2025, 2, 25), " EAST "),
            (4, date(2025, 2, 25), "East"),
            (5, date(2025, 2, 26), "Atlantis"),
        )
    ],
    "state_borders": [
        _make_state_row("West", (48, 10), (52, 10), (52, 9), (50, 8), (52, 6), (48, 6)),
        _make_state_row("East", (48, 10), (48, 14), (52, 14), (52, 10)),
    ],
}
