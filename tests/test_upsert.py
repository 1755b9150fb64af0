"""Merging feed trips into an hourly month, and the feature refresh after it."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tables import hourly_trips, write_trips, write_zones
from test_streaming import rec, write_feed_file
from zonecast import schemas
from zonecast.plans import features as feature_jobs
from zonecast.plans import ingest
from zonecast.plans.workspace import MERGED_FEATURES, MERGED_HOURLY, Workspace
from zonecast.sources.inputs import read_feed
from zonecast.streaming import upsert

M = "2025-04"
T0 = datetime(2025, 4, 1)


@pytest.fixture
def source(scratch_dir):
    write_zones(scratch_dir)
    series = {1: [(T0 + timedelta(hours=h), 1 + h % 3) for h in range(60)], 2: [(T0 + timedelta(hours=2 * h), 2) for h in range(40)]}
    write_trips(scratch_dir, hourly_trips(series, month=M))
    # Made-up feed deliveries: two for existing zone-hours, one new key, one redelivery, one in March.
    write_feed_file(
        f"{scratch_dir}/trip_feed.parquet",
        "part-0.parquet",
        [
            rec(10, 1, "2025-04-01 05:10:00", "2025-04-01 05:20:00", zone=1),
            rec(11, 1, "2025-04-01 05:30:00", "2025-04-01 05:40:00", zone=1),
            rec(11, 5, "2025-04-01 05:30:00", "2025-04-01 05:40:00", zone=1),
            rec(12, 1, "2025-04-01 03:10:00", "2025-04-01 03:20:00", zone=2),
            rec(13, 1, "2025-03-31 23:10:00", "2025-03-31 23:20:00", zone=1),
        ],
    )
    return scratch_dir


def test_upsert_adds_counts_once(spark, source):
    ws = Workspace(spark, source, root=f"{source}/warehouse")
    before = {(r["zone_id"], r["datetime_hour"]): r["pickups"] for r in ingest.run_hourly_demand(ws, M).collect()}
    merged = upsert.merge_feed(ws, M, read_feed(spark, ws.feed_path))
    after = {(r["zone_id"], r["datetime_hour"]): r["pickups"] for r in merged.collect()}
    assert after[(1, T0 + timedelta(hours=5))] == before[(1, T0 + timedelta(hours=5))] + 2
    assert (2, T0 + timedelta(hours=3)) not in before and after[(2, T0 + timedelta(hours=3))] == 1
    assert sum(after.values()) == sum(before.values()) + 3
    again = {(r["zone_id"], r["datetime_hour"]): r["pickups"] for r in upsert.merge_feed(ws, M, read_feed(spark, ws.feed_path)).collect()}
    assert again == after


def test_refresh_equals_full_rebuild(spark, source):
    ws = Workspace(spark, source, root=f"{source}/warehouse")
    ingest.run_hourly_demand(ws, M)
    feature_jobs.run_features(ws, M)
    upsert.merge_feed(ws, M, read_feed(spark, ws.feed_path))
    refreshed = upsert.refresh_features(ws, M)
    full = feature_jobs.feature_rows(ws.store.read_month(MERGED_HOURLY, M, schemas.HOURLY))
    assert refreshed.exceptAll(full).count() == 0 and full.exceptAll(refreshed).count() == 0
    assert refreshed.where(F.col("zone_id") == 2).count() != 0
    again = upsert.refresh_features(ws, M)
    assert again.exceptAll(full).count() == 0 and ws.store.read_month(MERGED_FEATURES, M, schemas.FEATURES).count() == full.count()


def test_merged_counts_outlast_later_jobs(spark, source, monkeypatch):
    ws = Workspace(spark, source, root=f"{source}/warehouse")
    ingest.run_hourly_demand(ws, M)

    def no_scan(*_):
        raise AssertionError("the trip file was read again")

    monkeypatch.setattr(ingest, "month_trips", no_scan)
    merged = {tuple(r) for r in upsert.merge_feed(ws, M, read_feed(spark, ws.feed_path)).collect()}
    feature_jobs.ensure_features(ws, M)
    feature_jobs.run_features(ws, M)
    assert {tuple(r) for r in ws.store.read_month(MERGED_HOURLY, M, schemas.HOURLY).collect()} == merged
