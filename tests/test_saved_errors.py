"""Saved error tables and daily error summaries of forecast runs."""

from __future__ import annotations

import math
from datetime import datetime, timedelta

import pytest

from compare import duckdb_rows
from tables import write_zones
from zonecast.plans import dashboard, error_history
from zonecast.plans.workspace import Workspace

COLUMNS = "run_id bigint, PULocationID int, datetime_hour string, y_true bigint, y_pred double, zone_name string"


def write_forecasts(spark, folder: str, rows: list[tuple]) -> None:
    """Made-up forecast rows of (run, zone, hour text, actual, forecast)."""
    table = spark.createDataFrame([(*r, None) for r in rows], COLUMNS)
    table.write.mode("overwrite").parquet(f"{folder}/external_forecasts.parquet")


def test_rankings_of_saved_tables(spark, scratch_dir):
    write_zones(scratch_dir)
    hour = "2025-03-03 05:00:00"
    write_forecasts(
        spark,
        scratch_dir,
        [(1, 1, hour, 0, 2.0), (1, 3, hour, 4, 2.0), (1, 2, hour, 4, 1.0), (2, 2, "not a time", 3, 1.0), (2, 77, None, 3, 3.0)],
    )
    rows = dashboard.saved_error_rankings(spark, scratch_dir).collect()
    zones = [(r["run_id"], r["rank"], r["zone_id"], r["mae"]) for r in rows if r["error_table"] == "zone"]
    # Zones 1 and 3 tie; run 2 has no valid hour and so no table by hour.
    assert sorted(zones) == [(1, 1, 2, 3.0), (1, 2, 1, 2.0), (1, 3, 3, 2.0), (2, 1, 2, 2.0), (2, 2, 77, 0.0)]
    by_zone = {(r["run_id"], r["zone_id"]): r for r in rows if r["error_table"] == "zone"}
    assert by_zone[1, 1]["mae_perc_of_avg"] == math.inf and by_zone[2, 77]["borough"] is None
    hours = [r for r in rows if r["error_table"] == "hour"]
    assert [(r["run_id"], r["rank"], r["day_of_week"], r["hour"], r["n"], r["zone_id"]) for r in hours] == [(1, 1, 0, 5, 3, None)]
    report = Workspace(spark, scratch_dir).report_path("absent_error_tables.txt")
    assert open(report).read() == "errors_by_hour: absent for run 2\n"


def test_either_saved_table_may_be_absent(spark):
    by_hour = spark.createDataFrame([(1, 2, 3, 4, 5.0, 6.0)], "run_id bigint, day_of_week int, hour int, n bigint, mae double, rmse double")
    ranked = dashboard.saved_rankings(None, by_hour)
    assert ranked.columns == dashboard.RANKING_SCHEMA.names and ranked.first()["error_table"] == "hour"
    assert dashboard.absent_tables(None, by_hour) == ["errors_by_zone: never saved"]
    assert dashboard.saved_rankings(None, None) is None


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_summaries_answer_within_their_rank_error(spark, request, folder):
    folder = request.getfixturevalue(folder)
    found = {r["zone_id"]: r for r in error_history.error_history_job(spark, folder).collect()}
    _, expected = duckdb_rows(folder, error_history.ERROR_HISTORY_SQL)
    assert set(found) == {row[0] for row in expected}
    for zone, n, runs, mae, rmse, errors in expected:
        row = found[zone]
        assert (row["n"], row["runs"]) == (n, runs)
        assert (row["mae"], row["rmse"]) == (pytest.approx(mae), pytest.approx(rmse))
        for q, value in ((0.5, row["median_abs_err"]), (0.95, row["p95_abs_err"])):
            assert min(abs(i - math.ceil(q * n)) for i, e in enumerate(errors, 1) if e == value) <= 0.01 * n


def test_runs_are_added_once_and_spans_read_only_summaries(spark, scratch_dir):
    start = datetime(2025, 3, 1)

    def run(run_id: int, bias: float) -> list[tuple]:
        return [(run_id, z, str(start + timedelta(hours=h)), 5, 5 + bias + h // 24) for z in (1, 2) for h in range(72)]

    write_forecasts(spark, scratch_dir, run(1, 0.0))
    first = error_history.error_history_job(spark, scratch_dir).collect()
    write_forecasts(spark, scratch_dir, run(1, 0.0) + run(2, 10.0))
    ws = Workspace(spark, scratch_dir)
    kept = set(error_history.stored_summaries(ws).inputFiles())
    both = error_history.error_history_job(spark, scratch_dir).collect()
    assert kept < set(error_history.stored_summaries(ws).inputFiles())
    assert [r["n"] for r in first] == [72, 72] and [(r["n"], r["runs"]) for r in both] == [(144, 2)] * 2
    assert sorted(error_history.error_history_job(spark, scratch_dir).collect()) == sorted(both)
    day = error_history.error_history_job(spark, scratch_dir, "2025-03-02", "2025-03-02").collect()
    assert [(r["n"], r["mae"], r["median_abs_err"], r["p95_abs_err"]) for r in day] == [(48, 6.0, 1.0, 11.0)] * 2
    assert error_history.errors_over(error_history.stored_summaries(ws), "2026-01-01").isEmpty()
