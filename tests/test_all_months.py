"""Jobs over all monthly files replace every month, also with nothing."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest

from tables import hourly_trips, write_trips, write_zones
from zonecast.operators.model import TreeSettings
from zonecast.plans import baseline, dashboard, features, ingest, model, outlook
from zonecast.plans.workspace import Workspace

FEW = TreeSettings(trees=2, learning_rate=0.3, min_rows_per_leaf=5)


def hours(first: datetime, count: int) -> dict[int, list[tuple[datetime, int]]]:
    return {1: [(first + timedelta(hours=h), 1) for h in range(count)]}


def write_files(folder: str, march: int, april: int) -> None:
    rows = hourly_trips(hours(datetime(2025, 3, 1), march), "2025-03") + hourly_trips(hours(datetime(2025, 4, 1), april), "2025-04")
    write_trips(folder, rows)


def months_of(df) -> set[str]:
    return {r["month"] for r in df.select("month").distinct().collect()}


def test_a_month_corrected_to_fewer_rows_keeps_none_of_the_old_ones(spark, scratch_dir):
    write_zones(scratch_dir)
    write_files(scratch_dir, 60, 60)
    assert months_of(features.all_months_features(spark, scratch_dir)) == {"2025-03", "2025-04"}
    write_files(scratch_dir, 20, 60)
    assert months_of(features.all_months_features(spark, scratch_dir)) == {"2025-04"}
    assert features.ensure_features(Workspace(spark, scratch_dir), "2025-03").isEmpty()


def test_a_month_that_lost_its_clean_trips_is_not_listed(spark, scratch_dir):
    write_zones(scratch_dir)
    write_files(scratch_dir, 60, 60)
    assert months_of(dashboard.available_months(spark, scratch_dir)) == {"2025-03", "2025-04"}
    faulty = [(datetime(2025, 3, 1), datetime(2025, 3, 1), 1, 1.0, "2025-03")]
    write_trips(scratch_dir, faulty + hourly_trips(hours(datetime(2025, 4, 1), 60), "2025-04"))
    assert months_of(dashboard.available_months(spark, scratch_dir)) == {"2025-04"}
    assert months_of(baseline.all_months_baseline_metrics(spark, scratch_dir)) == {"2025-04"}
    # A zone silent in one month still has a row there.
    coverage = {r["month"]: r["observed_hours"] for r in ingest.zone_hour_coverage_all_months(spark, scratch_dir).collect()}
    assert coverage == {"2025-03": 0, "2025-04": 60}


def test_months_without_rows_to_learn_from(spark, scratch_dir):
    write_zones(scratch_dir)
    write_files(scratch_dir, 20, 100)
    rows = model.gbt_forecast_all_months(spark, scratch_dir, FEW).collect()
    # March has no feature rows; all of April's lie in the holdout and get their trailing means.
    assert len(rows) == 76 and {r["month"] for r in rows} == {"2025-04"} and {r["pred"] for r in rows} == {1.0}
    with pytest.raises(FileNotFoundError, match="2025-04"):
        outlook.next_hour_forecast_job(spark, scratch_dir, "2025-04", FEW)


def test_only_changed_months_are_counted_again(spark, scratch_dir):
    write_zones(scratch_dir)
    folder = f"{scratch_dir}/taxi_trips.parquet"
    for month in ("03", "04"):
        write_trips(f"{scratch_dir}/{month}", hourly_trips(hours(datetime(2025, int(month), 1), 30), f"2025-{month}"))
        part = spark.read.parquet(f"{scratch_dir}/{month}/taxi_trips.parquet")
        part.write.mode("append").partitionBy("source_month").parquet(folder)
    ws = Workspace(spark, scratch_dir)
    ingest.write_all_months_hourly(ws)
    kept = ingest.stored_hourly(ws, ["2025-03"]).inputFiles()
    spark.read.parquet(f"{scratch_dir}/04/taxi_trips.parquet").write.mode("append").partitionBy("source_month").parquet(folder)
    ingest.write_all_months_hourly(ws)
    assert set(kept) & set(ingest.stored_hourly(ws, ["2025-03"]).inputFiles())
    assert {r["pickups"] for r in ingest.stored_hourly(ws, ["2025-04"]).collect()} == {2}
