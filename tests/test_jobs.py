"""Jobs over saved tables: evaluation of a prediction file, reruns, month errors."""

from __future__ import annotations

import os

import pytest

from zonecast import schemas
from zonecast.plans import baseline, evaluation, features, ingest
from zonecast.plans.workspace import BASELINE_PREDICTIONS, HOURLY, Workspace


def test_reruns_keep_one_copy_of_the_month(spark, small_dir, scratch_dir):
    ws = Workspace(spark, small_dir, root=f"{scratch_dir}/warehouse")
    first = ingest.run_hourly_demand(ws, "2025-04").count()
    ingest.run_hourly_demand(ws, "2025-04")
    ingest.run_hourly_demand(ws, "2025-03")
    assert ws.store.read_month(HOURLY, "2025-04", schemas.HOURLY).count() == first
    baseline.ensure_baseline(ws, "2025-04")
    baseline.run_baseline(ws, "2025-04")
    stored = ws.store.read(BASELINE_PREDICTIONS, schemas.BASELINE_PREDICTIONS)
    assert stored.select("month").distinct().count() == 1


def test_features_need_a_stored_hourly_month(spark, small_dir, scratch_dir):
    ws = Workspace(spark, small_dir, root=f"{scratch_dir}/warehouse")
    with pytest.raises(FileNotFoundError):
        features.run_features(ws, "2031-01")


def test_monthly_run_with_few_trees_matches_stage_counts(spark, small_dir, scratch_dir):
    from compare import duckdb_rows
    from zonecast.operators.model import TreeSettings
    from zonecast.plans import model, monthly

    ws = Workspace(spark, small_dir, root=f"{scratch_dir}/warehouse")
    few = TreeSettings(trees=5, learning_rate=0.3)
    tables = monthly.run_month(ws, "2025-04", settings=few)
    counts = {stage: tables[stage].count() for stage in monthly.STAGES}
    _, expected = duckdb_rows(small_dir, monthly.MONTHLY_FORECAST_RUN_SQL)
    assert counts == {stage: n for stage, _, n in expected}
    preds = tables["model_predictions"].collect()
    assert all(r["pred"] == r["pred"] and abs(r["pred"]) < float("inf") for r in preds)
    again = model.run_gbt(ws, "2025-04", few)
    assert again.count() == counts["model_predictions"]


def test_monthly_run_on_odd_tables(spark, odd_dir, scratch_dir):
    from zonecast.operators.model import TreeSettings
    from zonecast.plans import monthly

    ws = Workspace(spark, odd_dir, root=f"{scratch_dir}/warehouse")
    tables = monthly.run_month(ws, "2025-03", settings=TreeSettings(trees=3, learning_rate=0.3))
    preds = tables["model_predictions"]
    assert preds.count() > 0
    assert preds.where("pred IS NULL OR isnan(pred)").count() == 0


def test_common_row_comparison_matches_brute_force(spark):
    from datetime import datetime

    from zonecast.plans import model

    t = datetime(2025, 4, 1)
    cols = "zone_id int, datetime_hour timestamp_ntz, pickups bigint, pred double"
    model_rows = spark.createDataFrame([(1, t, 4, 3.0), (2, t, 2, 2.5), (3, t, 7, 1.0)], cols)
    base_rows = spark.createDataFrame([(1, t, 4, 5.0), (2, t, 2, None), (4, t, 1, 1.0)], cols)
    row = model.compare_on_common_rows(model_rows, base_rows).first()
    assert row["rows"] == 1
    assert (row["model_mae"], row["baseline_mae"]) == (1.0, 1.0)
    assert row["model_rmse"] == 1.0 and row["baseline_rmse"] == 1.0


def test_trip_files_partitioned_by_month_give_the_same_hours(spark, small_dir, scratch_dir):
    source = f"{scratch_dir}/partitioned"
    spark.read.parquet(f"{small_dir}/taxi_trips.parquet").write.partitionBy("source_month").parquet(
        f"{source}/taxi_trips.parquet"
    )
    flat = Workspace(spark, small_dir, root=f"{scratch_dir}/flat")
    split = Workspace(spark, source, root=f"{scratch_dir}/split", zones_path=f"{small_dir}/taxi_zones.parquet")
    a = ingest.hourly_for_month(flat, "2025-04")
    b = ingest.hourly_for_month(split, "2025-04")
    assert a.count() > 0 and a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    first = ingest.ensure_hourly(split, "2025-04").count()
    assert ingest.ensure_hourly(split, "2025-04").count() == first
    from zonecast.plans import markers

    assert markers.is_current(split, HOURLY, "2025-04", markers.trips_inputs(split, "2025-04"))
