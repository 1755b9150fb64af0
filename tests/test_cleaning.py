"""Cleaning rules, hour truncation and the ingest profile on hand-made rows."""

from __future__ import annotations

import math
from datetime import datetime

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tables import write_trips, write_zones
from zonecast.operators import cleaning, demand
from zonecast.plans.workspace import Workspace
from zonecast.sources.inputs import read_trips

D = "2024-01-01 "
ROWS = [
    (D + "00:00:00", D + "00:10:00", 1, 1.0, "kept"),
    (D + "00:59:59.999999", D + "01:05:00", 1, 0.01, "kept"),
    (D + "01:00:00", D + "01:00:00.5", 1, 1.0, "kept"),
    (D + "02:00:00", D + "05:59:59", 264, 1.0, "kept"),
    ("2023-12-31 23:50:00", D + "00:05:00", 999, 1.0, "kept"),
    ("2024-03-10 02:30:00", "2024-03-10 03:10:00", 265, 1.0, "kept"),
    (D + "02:00:00", D + "06:00:00", 1, 1.0, "bad_duration"),
    (D + "02:00:00", D + "02:00:00", 1, 1.0, "bad_duration"),
    (D + "02:00:00", D + "01:50:00", 1, 1.0, "bad_duration"),
    (D + "02:00:00", D + "02:10:00", 1, 0.0, "bad_distance"),
    (D + "02:00:00", D + "02:10:00", 1, math.nan, "bad_distance"),
    (D + "02:00:00", D + "02:10:00", 1, None, "bad_distance"),
    (D + "02:00:00", D + "02:10:00", None, 1.0, "missing_field"),
    ("garbage", D + "02:10:00", 1, 1.0, "missing_field"),
    (D + "02:00:00", None, 1, 1.0, "missing_field"),
]


@pytest.fixture
def text_trips(spark, scratch_dir):
    """Trip times stored as text, as some monthly files deliver them."""
    write_trips(
        scratch_dir,
        [r[:4] for r in ROWS],
        types={"tpep_pickup_datetime": pa.string(), "tpep_dropoff_datetime": pa.string()},
    )
    write_zones(scratch_dir)
    return scratch_dir


def test_rules_and_reasons(spark, text_trips):
    trips = read_trips(spark, f"{text_trips}/taxi_trips.parquet")
    checked = cleaning.with_cleaning(trips).select("reason").collect()
    assert [r["reason"] or "kept" for r in checked] == [r[4] for r in ROWS]
    assert cleaning.clean_trips(trips).count() == 6
    assert cleaning.rejected_trips(trips).count() == 9


def test_hours_are_wall_clock(spark, text_trips):
    trips = read_trips(spark, f"{text_trips}/taxi_trips.parquet")
    clean = cleaning.clean_trips(trips)
    hours = {(r["zone_id"], r["datetime_hour"]) for r in clean.collect()}
    assert (265, datetime(2024, 3, 10, 2, 0)) in hours
    assert (1, datetime(2024, 1, 1, 0, 0)) in hours
    minutes = {r["zone_id"]: r["duration_min"] for r in clean.where(F.col("zone_id") == 265).collect()}
    assert minutes[265] == pytest.approx(40.0)
    half_second = clean.where(F.col("tpep_dropoff_datetime") == F.lit("2024-01-01 01:00:00.5").cast("timestamp_ntz"))
    assert half_second.first()["duration_min"] == pytest.approx(0.5 / 60)


def test_hourly_labels_and_profile(spark, text_trips):
    ws = Workspace(spark, text_trips, root=f"{text_trips}/warehouse")
    trips = read_trips(spark, ws.trips_path)
    hourly = demand.with_zone_labels(demand.hourly_demand(cleaning.clean_trips(trips)), ws.zones)
    rows = {(r["zone_id"], r["datetime_hour"].hour): r for r in hourly.collect()}
    assert len(rows) == 5
    assert rows[(1, 0)]["pickups"] == 2
    assert rows[(264, 2)]["borough"] == "Unknown" and rows[(264, 2)]["zone_name"] is None
    assert rows[(999, 23)]["borough"] is None
    assert sum(r["pickups"] for r in rows.values()) == 6
    profile = demand.ingest_profile(trips, raw_columns=5).first()
    assert (profile["raw_rows"], profile["clean_rows"], profile["hourly_rows"], profile["zones"]) == (15, 6, 5, 4)
    assert profile["share_kept"] == pytest.approx(6 / 15)


def test_empty_profile_has_null_share(spark, text_trips):
    trips = read_trips(spark, f"{text_trips}/taxi_trips.parquet").where(F.lit(False))
    profile = demand.ingest_profile(trips, raw_columns=5).first()
    assert profile["raw_rows"] == 0 and profile["share_kept"] is None


def test_missing_trip_column_is_named(spark, scratch_dir):
    import pyarrow.parquet as pq

    pq.write_table(pa.table({"tpep_pickup_datetime": pa.array([None], pa.timestamp("us"))}), f"{scratch_dir}/t.parquet")
    with pytest.raises(ValueError, match="PULocationID"):
        read_trips(spark, f"{scratch_dir}/t.parquet")


def test_zone_lookup_keeps_text_and_collapses_copies(spark, text_trips):
    ws = Workspace(spark, text_trips, root=f"{text_trips}/warehouse")
    zones = {r["zone_id"]: r for r in ws.zones.collect()}
    assert len(zones) == 6 and ws.zones.count() == 6
    assert zones[264]["zone_name"] is None and zones[264]["borough"] == "Unknown"
    assert zones[265]["borough"] is None and zones[265]["service_zone"] is None


def test_step_filters_compose_to_the_cleaning(spark, text_trips):
    trips = read_trips(spark, f"{text_trips}/taxi_trips.parquet")
    stepwise = cleaning.filter_distance(cleaning.filter_duration(cleaning.drop_incomplete_trips(trips)))
    assert stepwise.count() == cleaning.clean_trips(trips).count() == 6
