"""Physical plans: pushed filters, pruned scans, broadcast lookups, no Python UDFs."""

from __future__ import annotations

import contextlib
import io
import re

from zonecast.operators import cleaning, demand, features
from zonecast.plans import ingest
from zonecast.plans.workspace import Workspace
from zonecast.sources.inputs import read_trips


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_hourly_plan(spark, small_dir):
    ws = Workspace(spark, small_dir, root="unused")
    hourly = ingest.hourly_for_month(ws, "2025-04")
    plan = plan_text(hourly)
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    assert "BroadcastHashJoin" in plan
    assert "IsNotNull(tpep_pickup_datetime)" in plan and "EqualTo(source_month,2025-04)" in plan
    scan = [line for line in plan.splitlines() if line.strip().startswith("ReadSchema") and "PULocationID" in line][0]
    assert "fare_amount" not in scan and "passenger_count" not in scan
    assert "HashAggregate" in plan and "partial_count" in plan


def test_feature_windows_are_partitioned_by_series(spark, small_dir):
    trips = read_trips(spark, f"{small_dir}/taxi_trips.parquet", "2025-04")
    hourly = demand.hourly_demand(cleaning.clean_trips(trips))
    plan = plan_text(features.build_features(hourly))
    assert "Window" in plan
    by_zone = re.findall(r"hashpartitioning\(zone_id#\d+, \d+\)", plan)
    assert len(by_zone) == 1
    assert "SinglePartition" not in plan
