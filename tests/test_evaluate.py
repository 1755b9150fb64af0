"""Error breakdowns, rankings, formatting and the error CSV round trip."""

from __future__ import annotations

import math
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

ZONES = "zone_id int, borough string, zone_name string, service_zone string"


@pytest.fixture
def zones(spark):
    # Made-up zone labels for the tests.
    return spark.createDataFrame(
        [(1, "Northside", "Alder Park", "Inner Ring"), (2, "Northside", "Birch Hill", "Inner Ring"), (264, "Unknown", None, None)],
        ZONES,
    )


@pytest.fixture
def preds(spark):
    ts = datetime(2024, 1, 1, 8)
    rows = [(7, 1, ts, 1, 2.0), (7, 1, ts, 2, 2.0), (7, 1, ts, 3, 1.0), (7, 1, ts, 10, 5.0), (7, 2, ts, 0, 1.0), (7, 264, ts, 4, 1.0)]
    return spark.createDataFrame(rows, "run_id bigint, zone_id int, datetime_hour timestamp_ntz, pickups bigint, pred double")


def test_report_covers_every_run(spark, scratch_dir):
    from zonecast.plans.evaluation import evaluate_predictions

    preds = spark.range(200 * 20).selectExpr(
        "id div 20 as run_id",
        "cast(id % 20 as int) as zone_id",
        "timestamp_ntz'2025-03-03 10:00:00' as datetime_hour",
        "id % 20 + 1 as pickups",
        "cast(0 as double) as pred",
    )
    zones = spark.createDataFrame([], "zone_id int, borough string, zone_name string, service_zone string")
    evaluate_predictions(spark, preds, zones, scratch_dir)
    lines = spark.read.text(f"{scratch_dir}/report")
    found = lines.groupBy("run_id").agg(
        F.count_if(F.col("value").startswith("zones  ")).alias("top"),
        F.count_if(F.col("value").startswith("zones_by_relative_error  ")).alias("relative"),
    )
    assert {(r.top, r.relative) for r in found.collect()} == {(15, 10)} and found.count() == 200
