"""Test data builders. All trips, CSV lines and zones are synthetic, and many are intentionally invalid."""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from meterwise.sources.schemas import SCORING_TRIPS, TABLES, TRIPS

KM_PER_DEGREE = 111.31949079327357

_ARROW_TYPES = {
    "string": pa.string(),
    "double": pa.float64(),
    "bigint": pa.int64(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def make_trip(key: str, km: float = 2.0, **overrides) -> dict:
    """Build a realistic trip that runs ``km`` due north, with optional column overrides."""
    row = {
        "trip_key": key,
        "fare_amount": 8.5,
        "pickup_datetime": "2012-06-15 17:26:21 UTC",
        "pickup_longitude": -73.98,
        "pickup_latitude": 40.75,
        "dropoff_longitude": -73.98,
        "dropoff_latitude": 40.75 + km / KM_PER_DEGREE,
        "passenger_count": 1,
    }
    return row | overrides


def random_trips(count: int, seed: int = 1, prefix: str = "trip") -> list[dict]:
    """Generate realistic trips with a fare of 2.5 plus 2 per km plus noise, rounded to the nearest 0.5."""
    rng, rows = random.Random(seed), []
    for i in range(count):
        km = rng.lognormvariate(0.8, 0.7)
        heading = rng.uniform(0, 2 * math.pi)
        lat = rng.gauss(40.75, 0.02)
        lon = rng.gauss(-73.98, 0.02)
        pickup_time = datetime(2009, 1, 1) + timedelta(
            seconds=rng.randrange(200_000_000)
        )
        rows.append(
            make_trip(
                f"{prefix}-{i:05}",
                fare_amount=max(round(5 + 4 * km + rng.gauss(0, 1)) / 2, 2.5),
                pickup_datetime=f"{pickup_time} UTC",
                pickup_latitude=lat,
                pickup_longitude=lon,
                dropoff_latitude=lat + km * math.cos(heading) / KM_PER_DEGREE,
                dropoff_longitude=lon
                + km * math.sin(heading) / KM_PER_DEGREE / math.cos(math.radians(lat)),
                passenger_count=rng.choice([1, 1, 1, 2, 3, 5]),
            )
        )
    return rows


def make_feed_record(delivery_id: int, row: dict, hour: float | None = None) -> dict:
    """Build a feed record for one version of a trip. By default, records arrive an hour apart in delivery ID order."""
    received_at = datetime(2015, 7, 1, tzinfo=timezone.utc) + timedelta(
        hours=delivery_id if hour is None else hour
    )
    return {"delivery_id": delivery_id, "received_at": received_at, **row}


def make_zone(name: str, *bounds: float | None) -> dict:
    return dict(zip(TABLES["zone_boxes"], (name, *bounds), strict=True))


def to_csv_line(row: dict, columns=TRIPS) -> str:
    return ",".join(
        "" if row[name] is None else str(row[name]).replace("nan", "NaN")
        for name in columns
    )


def make_line_rows(texts: list[str]) -> list[dict]:
    return [
        {"line_id": i, "file_name": f"{i // 150}.csv", "line_text": text}
        for i, text in enumerate(texts)
    ]


_EDGE_CASE_VALUES = {
    "fare_amount": [
        None,
        math.nan,
        math.inf,
        -math.inf,
        0.0,
        -0.0,
        -6.25,
        1.005,
        6.35,
        14.1,
        60.0,
        300.0,
        9999.0,
    ],
    "pickup_datetime": [
        None,
        "",
        "2012-03-11 02:30:00 UTC",
        "2012-02-29 23:59:59 UTC",
        "2013-02-29 10:00:00 UTC",
        "2012-06-15 24:00:00 UTC",
        "2012-06-15 17:26:60 UTC",
        "2012-06-15 17:26:21 utc",
        "2012-06-15 17:26:21 UTC ",
        "2012-6-15 17:26:21 UTC",
        "2012-06-15T17:26:21Z",
        "0000-06-15 17:26:21 UTC",
        "２０１２-06-15 17:26:21 UTC",
    ],
    "pickup_longitude": [
        None,
        math.nan,
        math.inf,
        0.0,
        -80.0,
        -75.0,
        -72.0,
        -739.8,
        -180.0,
    ],
    "pickup_latitude": [None, -math.inf, 35.0, 40.0, 42.0, 407.5, 90.0],
    "dropoff_longitude": [None, math.nan, -70.0, -76.0, 40.75],
    "dropoff_latitude": [None, math.nan, 45.0, 40.75, -73.98],
    "passenger_count": [None, -1, 0, 5, 6, 7, 8, 255],
}


def make_edge_case_trips() -> list[dict]:
    """Build realistic trips, trips with one edge-case value each, and groups that exercise the per-fare rules."""
    rows = random_trips(300)
    for column, values in _EDGE_CASE_VALUES.items():
        rows += [
            make_trip(f"{column}-{i}", 1.37 + len(rows) / 977 + i / 31, **{column: v})
            for i, v in enumerate(values)
        ]
    rows += [
        make_trip(f"hot-{i:03}", 0.41 + i / 97, fare_amount=6.5) for i in range(180)
    ]
    rows += [make_trip(f"copy-{i:02}", 7.03, fare_amount=41.5) for i in range(24)]
    rows += [
        make_trip(f"mid-{i:02}", 9.1 + i / 37, fare_amount=30.5) for i in range(15)
    ]
    rows += [
        make_trip(f"far-{i:02}", 40.1 + i / 37, fare_amount=75.0) for i in range(15)
    ]
    return rows + [
        make_trip("too-long", 90.3, fare_amount=30.5),
        make_trip("too-short", 0.3, fare_amount=75.0),
        make_trip("jfk-corner", pickup_latitude=40.639901, pickup_longitude=-73.806465),
        make_trip(
            "jfk-flat",
            fare_amount=52.0,
            pickup_latitude=40.645,
            pickup_longitude=-73.78,
        ),
        make_trip(
            "jfk-metered",
            fare_amount=33.33,
            pickup_latitude=40.63,
            pickup_longitude=-73.76,
        ),
        make_trip(
            "newark-only",
            pickup_latitude=None,
            dropoff_latitude=40.69,
            dropoff_longitude=-74.18,
        ),
        make_trip('Ünï, "quoted" ', 3.3),
        make_trip("", 3.4),
    ]


def _make_edge_case_lines(rows: list[dict], columns) -> list[dict]:
    valid = to_csv_line(make_trip("line"), columns)
    header = ",".join(["key", *list(columns)[1:]])
    quoted = ",".join(f'"{field}"' for field in valid.split(","))
    malformed = [
        "",
        "\r",
        valid + "\r",
        valid + ",extra",
        valid[:30],
        '"' + valid,
        valid[4:],
        valid + ".0",
        "junk " * 4000,
    ]
    return make_line_rows(
        [
            header,
            *(to_csv_line(row, columns) for row in rows),
            header,
            quoted,
            valid,
            valid,
            *malformed,
        ]
    )


def make_edge_case_tables() -> dict[str, list[dict]]:
    trips = make_edge_case_trips()
    scoring = [
        row | {"trip_key": "scoring " + row["trip_key"]}
        for row in trips[250:380] + trips[-8:]
    ]
    inserts = [row | {"trip_key": "new " + row["trip_key"]} for row in trips[200:]]
    updates = [
        *(row | {"fare_amount": 30.5} for row in inserts[:20] + trips[:10]),
        *(row | {"fare_amount": None} for row in inserts[10:25] + trips[5:15]),
        *(
            row | {"pickup_datetime": "2015-07-02 08:15:00 UTC"}
            for row in inserts[15:30]
        ),
    ]
    rng = random.Random(2)
    feed = [
        make_feed_record(i, row, rng.randrange(500))
        for i, row in enumerate(inserts + updates)
    ]
    voided_keys = [
        trips[0]["trip_key"],
        trips[0]["trip_key"],
        trips[1]["trip_key"] + " ",
        None,
        "unknown",
        "copy-03",
    ]
    return {
        "trips": trips,
        "scoring_trips": scoring + scoring[45:70],
        "trip_lines": _make_edge_case_lines(trips[:-2], TRIPS),
        "scoring_lines": _make_edge_case_lines(scoring[:-2], SCORING_TRIPS),
        "trip_feed": feed + feed[::7],
        "voided_trips": [{"trip_key": key} for key in voided_keys],
        "zone_boxes": [
            make_zone("Midtown", 40.74, 40.76, -73.99, -73.97),
            make_zone("Midtown", 40.74, 40.76, -73.99, -73.97),
            make_zone("Midtown", 40.75, 40.78, -73.98, -73.95),
            make_zone("Süd", 40.60, 40.75, -74.20, -73.70),
            make_zone("Point", 40.75, 40.75, -73.98, -73.98),
            make_zone("Everywhere", -1e300, 1e300, -1e300, 1e300),
            make_zone("Far away", 10.0, 11.0, 10.0, 11.0),
            make_zone("Upside down", 41.0, 40.0, -75.0, -73.0),
            make_zone("Open", 40.0, None, -75.0, -73.0),
            make_zone("Open", 40.0, math.nan, -75.0, -73.0),
            make_zone("Open", 40.0, math.inf, -75.0, -73.0),
        ],
    }


def write_rows(path: Path, table: str, rows: list[dict]) -> None:
    """Write one Parquet file with the declared schema of ``table``."""
    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in TABLES[table].items()}
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_data_dir(data_dir: Path, **tables: list[dict]) -> str:
    """Write each table as a single-file Parquet directory under ``data_dir``. Omitted tables are written empty."""
    for table in TABLES:
        write_rows(
            data_dir / f"{table}.parquet" / "0.parquet", table, tables.get(table, [])
        )
    return str(data_dir)
