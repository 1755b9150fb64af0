"""The feed stream: first deliveries once, rules, lateness, resume after a stop."""

from __future__ import annotations

import os
from collections import Counter
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tables import write_zones
from zonecast.plans.workspace import Workspace
from zonecast.sources.keyed_table import KeyedCounts
from zonecast.streaming import feed_jobs

FEED_TYPES = {
    "record_id": pa.int64(),
    "received_at": pa.timestamp("us"),
    "VendorID": pa.int32(),
    "tpep_pickup_datetime": pa.string(),
    "tpep_dropoff_datetime": pa.string(),
    "PULocationID": pa.int32(),
    "trip_distance": pa.float64(),
}
T0 = datetime(2025, 4, 10, 8)


def rec(rid, received_h, pickup, dropoff, zone=1, distance=1.0):
    return (rid, T0 + timedelta(hours=received_h), 1, pickup, dropoff, zone, distance)


# Made-up feed deliveries for the tests.
FIRST_FILE = [
    rec(1, 0.5, "2025-04-10 08:05:00", "2025-04-10 08:20:00"),
    rec(2, 0.6, "2025-04-10T08:10:00", "2025-04-10 08:30:00.250000"),
    rec(2, 3.0, "2025-04-10T08:10:00", "2025-04-10 08:30:00.250000"),
    rec(3, 0.7, "garbage", "2025-04-10 08:30:00"),
    rec(4, 0.8, "2025-04-10 08:15:00", None),
    rec(5, 0.9, "2025-04-10 08:15:00", "2025-04-10 08:14:00"),
    rec(8, 1.0, " 2025-04-10 08:40:00 ", "2025-04-10 08:50:00", distance=0.0),
]
SECOND_FILE = [
    rec(1, 40.0, "2025-04-10 08:05:00", "2025-04-10 08:20:00"),
    rec(6, 40.5, "2025-04-11 14:05:00", "2025-04-11 14:25:00", zone=2),
    rec(7, 41.0, "2025-04-10 09:30:00", "2025-04-10 09:40:00"),
]


def write_feed_file(folder: str, name: str, rows) -> None:
    os.makedirs(folder, exist_ok=True)
    cols = list(zip(*rows))
    table = pa.table({k: pa.array(list(v), type=t) for (k, t), v in zip(FEED_TYPES.items(), cols)})
    pq.write_table(table, os.path.join(folder, name))


@pytest.fixture
def feed_source(scratch_dir):
    write_zones(scratch_dir)
    write_feed_file(f"{scratch_dir}/trip_feed.parquet", "part-0.parquet", FIRST_FILE)
    return scratch_dir


def test_stream_resumes_without_loss_or_repeats(spark, feed_source):
    ws = Workspace(spark, feed_source, root=f"{feed_source}/warehouse")
    paths = feed_jobs.run_feed_stream(ws)
    clean = {r["record_id"]: r for r in feed_jobs.read_table(ws, paths, "clean", feed_jobs.CLEAN_SCHEMA).collect()}
    assert sorted(clean) == [1, 2]
    assert clean[2]["received_at"] == T0 + timedelta(hours=0.6)
    assert clean[2]["duration_min"] == pytest.approx(20 + 0.25 / 60)
    rejected = {r["record_id"]: r["reason"] for r in feed_jobs.read_table(ws, paths, "rejected", feed_jobs.REJECTED_SCHEMA).collect()}
    assert rejected == {3: "unparseable_time", 4: "missing_field", 5: "bad_duration", 8: "bad_distance"}

    write_feed_file(f"{feed_source}/trip_feed.parquet", "part-1.parquet", SECOND_FILE)
    feed_jobs.run_feed_stream(ws)
    feed_jobs.run_feed_stream(ws)
    clean = feed_jobs.read_table(ws, paths, "clean", feed_jobs.CLEAN_SCHEMA)
    assert sorted(r["record_id"] for r in clean.collect()) == [1, 2, 6, 7]
    counts = {(r["zone_id"], r["datetime_hour"]): r["pickups"] for r in feed_jobs.running_counts(ws, paths).collect()}
    assert counts == {(1, datetime(2025, 4, 10, 8)): 2, (2, datetime(2025, 4, 11, 14)): 1, (1, datetime(2025, 4, 10, 9)): 1}
    late = feed_jobs.read_table(ws, paths, "late", feed_jobs.LATE_SCHEMA).collect()
    assert [r["record_id"] for r in late] == [7]
    assert late[0]["hours_late"] == pytest.approx(41.0 - 2.0)
    final = {(r["zone_id"], r["datetime_hour"]): r["pickups"] for r in feed_jobs.read_table(ws, paths, "final", feed_jobs.COUNTS_SCHEMA).collect()}
    assert final == {(1, datetime(2025, 4, 10, 8)): 2}


def test_many_small_batches_match_one_batch(spark, feed_source):
    write_feed_file(f"{feed_source}/trip_feed.parquet", "part-1.parquet", SECOND_FILE)
    one = Workspace(spark, feed_source, root=f"{feed_source}/one")
    many = Workspace(spark, feed_source, root=f"{feed_source}/many")
    feed_jobs.run_feed_stream(one)
    feed_jobs.run_feed_stream(many, max_files_per_trigger=1)
    for name, schema in (("clean", feed_jobs.CLEAN_SCHEMA), ("rejected", feed_jobs.REJECTED_SCHEMA), ("late", feed_jobs.LATE_SCHEMA)):
        a = feed_jobs.read_table(one, feed_jobs.feed_paths(one), name, schema)
        b = feed_jobs.read_table(many, feed_jobs.feed_paths(many), name, schema)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, name
    final_many = feed_jobs.read_table(many, feed_jobs.feed_paths(many), "final", feed_jobs.COUNTS_SCHEMA)
    assert final_many.groupBy("zone_id", "datetime_hour").count().where(F.col("count") > 1).count() == 0


def test_hours_are_emitted_once_across_many_batches(spark, feed_source):
    # Made-up deliveries: a late arrival that closes every open hour, then a new hour.
    write_feed_file(f"{feed_source}/trip_feed.parquet", "part-1.parquet", SECOND_FILE)
    write_feed_file(f"{feed_source}/trip_feed.parquet", "part-2.parquet", [rec(20, 200.0, "2025-04-12 09:00:00", "2025-04-12 09:10:00")])
    write_feed_file(f"{feed_source}/trip_feed.parquet", "part-3.parquet", [rec(21, 201.0, "2025-04-18 16:00:00", "2025-04-18 16:10:00")])
    ws = Workspace(spark, feed_source, root=f"{feed_source}/batches")
    feed_jobs.run_feed_stream(ws, max_files_per_trigger=1)
    paths = feed_jobs.feed_paths(ws)
    final = feed_jobs.read_table(ws, paths, "final", feed_jobs.COUNTS_SCHEMA)
    assert final.groupBy("zone_id", "datetime_hour").count().where(F.col("count") > 1).count() == 0
    on_time = feed_jobs.read_table(ws, paths, "on_time_counts", feed_jobs.COUNTS_SCHEMA)
    expected = {(r["zone_id"], r["datetime_hour"]): r["p"] for r in on_time.groupBy("zone_id", "datetime_hour").agg(F.sum("pickups").alias("p")).collect()}
    pending = feed_jobs.open_hours(ws, paths)
    assert pending is not None
    emitted = {(r["zone_id"], r["datetime_hour"]): r["pickups"] for r in feed_jobs.final_counts(ws, paths).collect()}
    assert emitted == expected
    assert (1, datetime(2025, 4, 18, 16)) in emitted


def test_final_emission_ignores_the_session_time_zone(spark, feed_source):
    # The hour 2025-04-10 08:00 becomes final once a record arrives after
    # 2025-04-11 09:00 wall-clock time; a zoned literal would move that by hours.
    write_feed_file(f"{feed_source}/trip_feed.parquet", "part-1.parquet", [rec(30, 25.5, "2025-04-10 10:00:00", "2025-04-10 10:05:00")])
    ws = Workspace(spark, feed_source, root=f"{feed_source}/zones-of-time")
    feed_jobs.run_feed_stream(ws, max_files_per_trigger=1)
    paths = feed_jobs.feed_paths(ws)
    final = {(r["zone_id"], r["datetime_hour"]) for r in feed_jobs.read_table(ws, paths, "final", feed_jobs.COUNTS_SCHEMA).collect()}
    assert (1, datetime(2025, 4, 10, 8)) in final
    assert (1, datetime(2025, 4, 10, 10)) not in final


def test_a_replayed_batch_changes_nothing(spark, feed_source):
    ws = Workspace(spark, feed_source, root=f"{feed_source}/replayed")
    paths = feed_jobs.run_feed_stream(ws)
    batch = feed_jobs.ops.first_delivery_stream(feed_jobs.read_feed(spark, ws.feed_path))
    counts = feed_jobs.keyed_counts(spark, paths)
    before, state = sorted(feed_jobs.running_counts(ws, paths).collect()), counts.committed()
    feed_jobs.FeedSink(spark, paths)(batch, state["update"])
    assert counts.committed() == state
    assert sorted(feed_jobs.running_counts(ws, paths).collect()) == before


def test_counts_are_updated_by_key(spark, scratch_dir):
    hours = [T0 + timedelta(hours=h) for h in range(0, 24 * 40, 30)]
    table = KeyedCounts(spark, f"{scratch_dir}/counts", feed_jobs.COUNTS_SCHEMA, "pickups", F.to_date("datetime_hour"))
    expected: Counter = Counter()
    for update in range(6):
        rows = [(zone, hour, zone + update) for zone in (1, 2) for hour in hours[update * 3 : update * 3 + 9]]
        table.add(spark.createDataFrame(rows, feed_jobs.COUNTS_SCHEMA), update, {"n": update})
        table.add(spark.createDataFrame(rows, feed_jobs.COUNTS_SCHEMA), update, {"n": -1})
        expected.update({(zone, hour): n for zone, hour, n in rows})
        found = table.read().collect()
        assert {(r["zone_id"], r["datetime_hour"]): r["pickups"] for r in found} == expected and len(found) == len(expected)
    assert table.committed()["note"] == {"n": 5}
    table.add(spark.createDataFrame([], feed_jobs.COUNTS_SCHEMA), 9, {})
    assert table.read().count() == len(expected) and table.committed()["update"] == 9


def test_later_tables_come_from_the_stored_clean_records(spark, feed_source, monkeypatch):
    read_from = []
    late_records = feed_jobs.ops.late_records
    monkeypatch.setattr(feed_jobs.ops, "late_records", lambda clean: read_from.extend(clean.inputFiles()) or late_records(clean))
    ws = Workspace(spark, feed_source, root=f"{feed_source}/stored")
    clean = feed_jobs.run_feed_stream(ws).table("clean")
    assert read_from and all(f"{clean}/batch_id=0/" in path for path in read_from)


def test_a_batch_without_clean_records_is_taken_in(spark, scratch_dir):
    # Made-up deliveries: only a broken record, then a good one.
    write_zones(scratch_dir)
    write_feed_file(f"{scratch_dir}/trip_feed.parquet", "part-0.parquet", [FIRST_FILE[3]])
    ws = Workspace(spark, scratch_dir, root=f"{scratch_dir}/warehouse")
    paths = feed_jobs.run_feed_stream(ws)
    assert feed_jobs.keyed_counts(spark, paths).committed()["note"]["latest_received_at"] == FIRST_FILE[3][1].isoformat()
    write_feed_file(f"{scratch_dir}/trip_feed.parquet", "part-1.parquet", [FIRST_FILE[0]])
    feed_jobs.run_feed_stream(ws)
    assert [r["pickups"] for r in feed_jobs.running_counts(ws, paths).collect()] == [1]


def test_state_has_a_bounded_number_of_partitions(spark, feed_source, monkeypatch):
    monkeypatch.setattr(feed_jobs, "STATE_PARTITIONS", 3)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    ws = Workspace(spark, feed_source, root=f"{feed_source}/bounded")
    paths = feed_jobs.run_feed_stream(ws)
    assert sorted(name for name in os.listdir(f"{paths.checkpoint}/state/0") if name.isdigit()) == ["0", "1", "2"]
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
