"""The boosted-tree jobs and the dashboard over their forecasts, with few trees."""

from __future__ import annotations

import pytest

from zonecast.operators.model import TreeSettings
from zonecast.plans import baseline, dashboard, features, model
from zonecast.plans.workspace import Workspace

FEW = TreeSettings(trees=3, learning_rate=0.3)
MONTH = "2025-04"


@pytest.fixture(scope="module")
def forecasts(spark, small_dir):
    return model.gbt_training_job(spark, small_dir, MONTH, FEW).collect()


def test_every_holdout_row_is_forecast_once(spark, small_dir, forecasts):
    _, test = model.holdout(features.ensure_features(Workspace(spark, small_dir), MONTH))
    expected = sorted((r["zone_id"], r["datetime_hour"], r["pickups"]) for r in test.collect())
    assert sorted((r["zone_id"], r["datetime_hour"], r["pickups"]) for r in forecasts) == expected


def test_error_tables_recombine_to_the_overall_error(spark, small_dir, forecasts):
    overall = sum(abs(r["pickups"] - r["pred"]) for r in forecasts) / len(forecasts)
    for job in (model.model_errors_by_zone, model.model_errors_by_hour):
        rows = job(spark, small_dir, MONTH, FEW).collect()
        assert sum(r["n"] for r in rows) == len(forecasts)
        assert sum(r["n"] * r["mae"] for r in rows) / len(forecasts) == pytest.approx(overall)


def test_dashboard_shows_the_forecasts(spark, small_dir, forecasts):
    zone = max(r["zone_id"] for r in forecasts)
    own = sorted((r["datetime_hour"], r["pickups"], r["pred"]) for r in forecasts if r["zone_id"] == zone)
    series = dashboard.model_zone_series(spark, small_dir, MONTH, zone, FEW).collect()
    assert [(r["datetime_hour"], r["pickups"], r["pred"]) for r in series] == own
    kpis = dashboard.model_zone_kpis(spark, small_dir, MONTH, zone, FEW)
    assert kpis.first()["zone_mae"] == pytest.approx(sum(abs(n - p) for _, n, p in own) / len(own))
    assert "rangepartitioning" not in kpis._jdf.queryExecution().executedPlan().toString()


def test_every_month_gets_a_model(spark, small_dir):
    assert [r["month"] for r in dashboard.model_months(spark, small_dir, FEW).collect()] == ["2025-03", "2025-04"]


def test_dashboard_rows_recombine_to_the_month(spark, small_dir, forecasts):
    rows = [r for r in dashboard.model_dashboard_job(spark, small_dir, FEW).collect() if r["month"] == MONTH]
    assert sum(r["n"] for r in rows) == len(forecasts)
    overall = sum(abs(r["pickups"] - r["pred"]) for r in forecasts) / len(forecasts)
    assert {round(r["overall_mae"], 9) for r in rows} == {round(overall, 9)}
    assert sum(r["n"] * r["zone_mae"] for r in rows) / len(forecasts) == pytest.approx(overall)
    own = next(r for r in forecasts if r["zone_id"] == rows[0]["zone_id"])
    assert rows[0]["label"] == " — ".join(str("nan" if v is None else v) for v in (own["zone_id"], own["borough"], own["zone_name"]))


def test_saved_series_needs_its_month_and_columns(spark, small_dir, forecasts):
    ws = Workspace(spark, small_dir)
    zone = forecasts[0]["zone_id"]
    own = sorted(r["datetime_hour"] for r in forecasts if r["zone_id"] == zone)
    assert [r["datetime_hour"] for r in dashboard.saved_model_series(ws, MONTH, zone).collect()] == own
    with pytest.raises(FileNotFoundError, match="2031-01"):
        dashboard.saved_model_series(ws, "2031-01", zone)
    spark.range(1).withColumnRenamed("id", "zone_id").write.mode("overwrite").parquet(
        ws.store.month_path("model_predictions", "2031-02")
    )
    with pytest.raises(ValueError, match="datetime_hour, pickups, pred"):
        dashboard.saved_model_series(ws, "2031-02", zone)


def test_split_counts_add_up_to_the_inner_nodes(spark, small_dir, forecasts):
    rows = model.feature_importance(spark, small_dir, MONTH, FEW).collect()
    trees = model.saved_model(Workspace(spark, small_dir), MONTH).stages[-1]
    assert len(rows) == 15
    assert sum(r["splits"] for r in rows) == sum((t.numNodes - 1) // 2 for t in trees.trees)
    assert [r["splits"] for r in rows] == sorted((r["splits"] for r in rows), reverse=True)


def test_reloaded_model_scores_as_before(spark, small_dir, forecasts):
    again = model.save_model(spark, small_dir, MONTH, FEW).collect()
    assert sorted((r["zone_id"], r["datetime_hour"], r["pred"]) for r in again) == sorted(
        (r["zone_id"], r["datetime_hour"], r["pred"]) for r in forecasts
    )


def test_model_and_baseline_are_compared_on_their_rows(spark, small_dir, forecasts):
    rows = {r["forecast"]: r for r in model.model_vs_baseline_accuracy(spark, small_dir, MONTH, FEW).collect()}
    assert rows["model"]["test_rows"] == len(forecasts)
    assert rows["model"]["mae"] == pytest.approx(sum(abs(r["pickups"] - r["pred"]) for r in forecasts) / len(forecasts))
    predicted = [r for r in baseline.baseline_forecast_job(spark, small_dir, MONTH).collect() if r["pred"] is not None]
    assert rows["baseline"]["test_rows"] == len(predicted)
    same = model.model_vs_baseline_same_rows(spark, small_dir, MONTH, FEW).first()
    keys = {(r["zone_id"], r["datetime_hour"]) for r in predicted}
    assert same["rows"] == sum((r["zone_id"], r["datetime_hour"]) in keys for r in forecasts)


def test_labelled_report_leaves_out_missing_labels(spark, small_dir, forecasts):
    rows = model.labelled_zone_report_job(spark, small_dir, MONTH, FEW).collect()
    labelled = {r["zone_id"] for r in forecasts if r["borough"] is not None and r["zone_name"] is not None}
    assert {r["zone_id"] for r in rows} == labelled


def test_older_model_is_compared_on_the_same_rows(spark, small_dir, forecasts):
    rows = model.previous_model_job(spark, small_dir, FEW).collect()
    own = {(r["zone_id"], r["datetime_hour"]): r["pred"] for r in forecasts}
    assert {(r["month"], r["previous_month"]) for r in rows} == {(MONTH, "2025-03")}
    assert {(r["zone_id"], r["datetime_hour"]): r["own_pred"] for r in rows} == own and len(rows) == len(own)
    ws = Workspace(spark, small_dir)
    _, test = model.holdout(features.ensure_features(ws, MONTH))
    older = model.gbt.forecast(model.saved_model(ws, "2025-03"), test).collect()
    assert {(r["zone_id"], r["datetime_hour"]): r["pred"] for r in older} == {
        (r["zone_id"], r["datetime_hour"]): r["previous_pred"] for r in rows
    }
