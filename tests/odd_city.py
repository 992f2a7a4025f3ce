"""A small synthetic city dataset covering the edge cases its table schemas allow.

Coordinates cluster around (0, 0), across the date line and near the North Pole. All names, numbers
and malformed lines are synthetic test data.
"""

from __future__ import annotations

import math
import random
from collections.abc import Mapping, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from geodemand.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "double": pa.float64(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "timestamp": pa.timestamp("us", "UTC"),
}

STATIONS = [
    ("West", 0.0, -0.015625),
    ("East", 0.0, 0.015625),
    ("East", 0.0, 0.015625),
    ("East Annex", 0.0, 0.015625),
    ("007", 0.031, 0.004),
    ("007", -0.042, -0.009),
    (' Quay, "Old" ', 10.003, 179.994),
    ("Back\\slash", 10.011, -179.985),
    ("\U0001f692 Engine", 89.981, 21.0),
    ("Ｆull Width", 89.973, -117.0),
    ("Remote", -33.5, 18.25),
]
CALL_TYPES = [
    "Aid",
    "Aid",
    "Aid",
    "aid",
    "Aid ",
    "0412",
    'Code "4"',
    "Caf\u00e9",
    "Cafe\u0301",
    "\U0001f525",
    "Ａ",
    "a=b",
]
ADDRESSES = [
    "1 Hot St",
    " 1 HOT ST ",
    "2 Elm Av",
    "3 Åsk St",
    'Rear, "B" \\',
    "a\r\nb\rc\n",
    "#9",
    " ",
    "",
    None,
]
EDGE_CASE_POINTS = [
    (0.0, 0.0),
    (-0.0, 0.0),
    (0.01, 0.0),
    (90.0, 0.0),
    (10.0, 180.0),
    (10.0, -180.0),
    (179.994, 10.003),
    (0.002, 360.001),
    (-45.0, 100.0),
    (-33.4, -18.2),
    (None, 0.0),
    (math.nan, 0.0),
    (0.0, math.inf),
    (None, None),
]
EDGE_CASE_TIMES = [
    None,
    "",
    " ",
    "pending",
    "02/30/2020 01:05:00 AM +0000",
    "03/07/2020 00:05:00 AM +0000",
    "03/07/2020 01:05:00 AM",
    "2020-03-07T24:00:00 +0000",
    "2020-03-07T10:00:00+0000",
    "2020-03-07T10:00:00 +1801",
    "2020-03-07T10:00:00 +0000 est/manual",
    "2020-3-7t1:2:3 z",
    " 12/31/2019 11:30:00 pm -08:00 (radio) ",
    "2020-11-01T09:30:00 +1800",
    "2020-11-01T09:30:00 -0030",
]
EDGE_CASE_LOCATIONS = [
    None,
    "",
    "( 0.01 ,-0.02 )",
    "(+1,2)",
    "(1e1, 2)",
    "(1, 2) ",
    "(1, 2)\n",
    "(1., 2)",
]
EDGE_CASE_CSV_LINES = [
    "",
    " ",
    "a,b,c",
    ",,,,,,",
    ",,,,,,,",
    'a,"b,c,d,e,f,g',
    'a,b"c,d,e,f,g,h',
    '"a"x,b,c,d,e,f,g',
    '"",""""," ",1,2,f,g',
]


def write_tables(output_dir: Path, tables: Mapping[str, Sequence[Sequence]]) -> str:
    """Write all input tables to a directory as Parquet. Tables missing from `tables` are written empty."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, ddl in SCHEMAS.items():
        schema = pa.schema(
            [
                (column, _ARROW_TYPES[dtype])
                for column, dtype in map(str.split, ddl.split(","))
            ]
        )
        rows = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def map_row(name, latitude, longitude, feature="Fire Stations", website="w") -> tuple:
    """Build a `city_map` row."""
    return feature, name, "a", website, longitude, latitude, "m"


def call_row(
    incident_number,
    latitude,
    longitude,
    time="2020-01-01T00:00:00 Z",
    call_type="Aid",
    address="a",
) -> tuple:
    """Build a `call_log` row."""
    return address, call_type, time, latitude, longitude, None, incident_number


def generate_edge_case_tables(seed: int = 0) -> dict[str, list]:
    """Generate rows for all input tables, keyed by table name."""
    rng = random.Random(seed)
    calls = _calls(rng, 700)
    city_map = _generate_city_map(rng)
    station_names = [name for name, _, _ in STATIONS]
    request_options = (
        [*range(14), None],
        [*CALL_TYPES, "", None],
        [*station_names, "Nowhere", None],
    )
    return {
        "call_log": calls,
        "city_map": city_map,
        "call_feed": _generate_feed(rng),
        "call_lines": _generate_call_lines(rng),
        "map_lines": _generate_map_lines(city_map),
        "forecast_requests": [
            (request_id, *map(rng.choice, request_options)) for request_id in range(200)
        ],
        "net_weights": _weights(rng, station_names),
    }


def _random_point(rng: random.Random) -> tuple:
    _, latitude, longitude = rng.choice(STATIONS[:-1])
    spread = rng.choice([0.002, 0.03])
    longitude += rng.uniform(-spread, spread) / math.cos(math.radians(latitude))
    return (
        min(latitude + rng.uniform(-spread, spread), 89.9999),
        (longitude + 180) % 360 - 180,
    )


def _random_timestamp(rng: random.Random, summer_weight: float) -> datetime:
    winter_times = [
        datetime(2019, 1, 1),
        datetime(2020, 1, 1),
        datetime(2020, 3, 8, 10),
        datetime(2022, 1, 1),
    ]
    (base_time,) = rng.choices(
        [*winter_times, datetime(2020, 7, 1)], [1, 1, 1, 1, summer_weight]
    )
    return base_time + timedelta(
        seconds=rng.choice([1, 300, 43_200]) * rng.randint(-12, 12)
    )


def _random_call(rng: random.Random, event_time: datetime) -> tuple:
    point = rng.choices(
        [_random_point(rng), (0.001, 0.012), rng.choice(EDGE_CASE_POINTS)], [6, 3, 2]
    )[0]
    valid_times = [
        f"{event_time:%m/%d/%Y %I:%M:%S %p} +0000",
        f"{event_time - timedelta(hours=8):%Y-%m-%dT%H:%M:%S} -0800",
    ]
    time = rng.choice(valid_times if rng.random() < 0.9 else EDGE_CASE_TIMES)
    edge_case_number = rng.choice(["f0", "007", " ", "", None])
    incident_number = rng.choices(
        [f"F{rng.randrange(900)}", "F0", edge_case_number], [13, 6, 1]
    )[0]
    call_type = rng.choice(CALL_TYPES if rng.random() < 0.97 else ["", None])
    return (
        rng.choice(ADDRESSES),
        call_type,
        time,
        *point,
        rng.choice(EDGE_CASE_LOCATIONS),
        incident_number,
    )


def _calls(rng: random.Random, count: int) -> list[tuple]:
    calls = [
        _random_call(rng, _random_timestamp(rng, summer_weight=0.2))
        for _ in range(count)
    ]
    return calls + rng.choices(calls, k=count // 10)


def _generate_city_map(rng: random.Random) -> list[tuple]:
    park_rows = [
        map_row(f"Place {rng.randrange(25)}", *_random_point(rng), feature)
        for feature in ["Parks", "parks"] * 20
    ]
    return [
        *(map_row(*station) for station in STATIONS),
        map_row("No Website", 0.001, 0.011, website=None),
        map_row("West", 0.02, -0.03, website=""),
        map_row("No Point", math.nan, 0.0),
        map_row(None, 0.005, 0.005),
        map_row("Near Miss", 0.003, 0.0, "fire stations"),
        map_row("No Kind", 0.0, 0.002, None),
        *park_rows,
        *park_rows[:3],
    ]


def _generate_feed(rng: random.Random) -> list[tuple]:
    deliveries = []
    for delivery_id in rng.sample(range(1 << 40), 300):
        event_time = _random_timestamp(rng, summer_weight=3)
        delay = timedelta(seconds=rng.choice([-60, 0, 0, 300, 86_400, 86_400.001, 3e6]))
        deliveries.append(
            (
                delivery_id,
                (event_time + delay).replace(tzinfo=UTC),
                *_random_call(rng, event_time),
            )
        )
    return deliveries + rng.choices(deliveries, k=30)


def _format_csv_line(values: Sequence) -> str:
    fields = [
        "" if value is None else str(value).replace("\r", "").replace("\n", "")
        for value in values
    ]
    return ",".join(
        '"' + field.replace('"', '""') + '"' if set(field) & set(',"') else field
        for field in fields
    )


def _generate_call_lines(rng: random.Random) -> list[tuple]:
    header = 'Address,"Call Type"," Date  Time ",Latitude,Longitude,,Incident Number'
    first_lines = {
        -4: header,
        1: "",
        2: _format_csv_line(call_row("F1", 0.0, 0.0)),
        3: None,
        1 << 40: header,
    }
    rows = [(9, 1, header), (10, 2, "")]
    for file_id, first_line in first_lines.items():
        body = [
            *map(_format_csv_line, _calls(rng, 50)),
            *EDGE_CASE_CSV_LINES,
            header,
            _format_csv_line(call_row("F1", " +0.01 ", "0,1")),
        ]
        rng.shuffle(body)
        rows += [
            (file_id, line_no, text)
            for line_no, text in enumerate([first_line, *body], 1)
            if text is not None
        ]
    return [*rows, (1, 5_000_000, _format_csv_line(call_row("F2", 0.0, 0.01)))]


def _generate_map_lines(city_map: Sequence[tuple]) -> list[tuple]:
    header = (
        'Map Location, Latitude ,LONGITUDE,Website,Address,"Common Name",City Feature'
    )
    updated_map = [
        *city_map[1:],
        map_row("West", 0.004, -0.02),
        map_row("Opened", 10.02, 179.97),
    ]
    return list(
        enumerate(
            [
                header,
                *(_format_csv_line(row[::-1]) for row in updated_map),
                *EDGE_CASE_CSV_LINES,
            ],
            1,
        )
    )


def _weights(rng: random.Random, station_names: Sequence[str]) -> list[tuple]:
    """Generate weights for a network with missing connections and one node whose incoming weights are all zero."""
    inputs = sorted(
        {
            "call_month",
            *(f"call_type={t}" for t in CALL_TYPES[2::3]),
            *(f"station_name={n}" for n in station_names[1:]),
        }
    )
    layers = [
        inputs,
        ["a0", "a1", "a2", "a3", "same"],
        ["b0", "b1", "same", "zero"],
        ["out"],
    ]
    return [
        (
            layer_no,
            from_node,
            to_node,
            0.0 if to_node == "zero" else rng.gauss(0.1, 0.7),
        )
        for layer_no in (1, 2, 3)
        for from_node in ["bias", *layers[layer_no - 1]]
        for to_node in layers[layer_no]
        if layer_no == 3 or rng.random() < 0.85
    ]
