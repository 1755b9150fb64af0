"""Small input folders built by the tests, in the layout the jobs read."""

from __future__ import annotations

import os
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

TRIP_TYPES = {
    "VendorID": pa.int32(),
    "tpep_pickup_datetime": pa.timestamp("us"),
    "tpep_dropoff_datetime": pa.timestamp("us"),
    "PULocationID": pa.int32(),
    "trip_distance": pa.float64(),
    "source_month": pa.string(),
}

ZONE_ROWS = [
    # Made-up zone lookup lines for the tests.
    (1, "Northside", "Alder Park", "Inner Ring"),
    (2, "Northside", "Birch Hill", "Inner Ring"),
    (3, "Eastholm", "Cedar Flats", "Outer Ring"),
    (161, "Fenwick Field", "Airfield Terminal", "Airfield"),
    (264, "Unknown", "N/A", "N/A"),
    (265, "N/A", "Outside", "N/A"),
    (265, "N/A", "Outside", "N/A"),
]


def write_table(folder: str, name: str, columns: dict[str, list], types: dict[str, pa.DataType]) -> str:
    os.makedirs(folder, exist_ok=True)
    arrays = {k: pa.array(v, type=types[k]) for k, v in columns.items()}
    path = os.path.join(folder, f"{name}.parquet")
    pq.write_table(pa.table(arrays), path)
    return path


def write_zones(folder: str, rows=ZONE_ROWS) -> str:
    cols = list(zip(*rows))
    return write_table(
        folder,
        "taxi_zones",
        {"LocationID": list(cols[0]), "Borough": list(cols[1]), "Zone": list(cols[2]), "service_zone": list(cols[3])},
        {"LocationID": pa.int32(), "Borough": pa.string(), "Zone": pa.string(), "service_zone": pa.string()},
    )


def write_trips(folder: str, rows: list[tuple], types: dict | None = None) -> str:
    """Rows of (pickup, dropoff, zone, distance[, month]); VendorID is 1."""
    types = dict(TRIP_TYPES, **(types or {}))
    cols = {k: [] for k in TRIP_TYPES}
    for row in rows:
        pickup, dropoff, zone, distance = row[:4]
        month = row[4] if len(row) > 4 else "2024-01"
        cols["VendorID"].append(1)
        cols["tpep_pickup_datetime"].append(pickup)
        cols["tpep_dropoff_datetime"].append(dropoff)
        cols["PULocationID"].append(zone)
        cols["trip_distance"].append(distance)
        cols["source_month"].append(month)
    return write_table(folder, "taxi_trips", cols, types)


def hourly_trips(series: dict[int, list[tuple[datetime, int]]], month: str = "2024-01") -> list[tuple]:
    """Trip rows that count to ``pickups`` per (zone, hour) exactly."""
    rows = []
    for zone, points in series.items():
        for hour, pickups in points:
            for i in range(pickups):
                start = hour + timedelta(minutes=i % 50)
                rows.append((start, start + timedelta(minutes=5), zone, 1.0, month))
    return rows
