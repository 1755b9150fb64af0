"""Features of an hour count only records that had arrived when it began."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import functions as F

from zonecast.operators import features
from zonecast.streaming import live_features

START = datetime(2025, 3, 1)


def clean_records(spark, rows):
    """Made-up clean records of (zone, hours after the start, minutes from the hour's start to arrival)."""
    table = [(z, START + timedelta(hours=h), START + timedelta(hours=h, minutes=m)) for z, h, m in rows]
    return spark.createDataFrame(table, "zone_id int, datetime_hour timestamp_ntz, received_at timestamp_ntz")


def test_records_in_time_give_the_ordinary_features(spark):
    clean = clean_records(spark, [(z, h, m) for z, every in ((1, 1), (2, 3)) for h in range(0, 600, every) for m in range(30, 61, 10 + h % 3 * 10)])
    hourly = clean.groupBy("zone_id", "datetime_hour").agg(F.count(F.lit(1)).alias("pickups"))
    expected = features.build_features(hourly)
    found = live_features.live_features(clean)
    assert found.where("unseen_pickups != 0").isEmpty()
    same = found.select(*expected.columns)
    assert same.count() == expected.count() > 700
    assert same.exceptAll(expected).isEmpty()


def test_a_late_record_counts_from_its_arrival_on(spark):
    # The second record of hour 20 arrives during hour 27.
    rows = {
        r["datetime_hour"]: r
        for r in live_features.live_features(clean_records(spark, [(1, h, 40) for h in range(30)] + [(1, 20, 7 * 60 + 5)])).collect()
    }
    at = [rows[START + timedelta(hours=h)] for h in range(24, 30)]
    assert [r["roll_mean_24"] for r in at] == [1.0, 1.0, 1.0, 1.0, 25 / 24, 25 / 24]
    assert [r["unseen_pickups"] for r in at] == [1, 1, 1, 1, 0, 0]
    assert {r["pickups"] for r in at} == {1}


def test_no_records_give_no_rows(spark):
    assert live_features.live_features(clean_records(spark, [(1, 0, 5)]).limit(0)).collect() == []
