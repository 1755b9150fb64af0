"""Forecasts past the end of the data, and the model over the joined history."""

from __future__ import annotations

import os
from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tables import hourly_trips, write_trips, write_zones
from zonecast import schemas
from zonecast.operators import features, outlook
from zonecast.operators import model as gbt
from zonecast.operators.model import TreeSettings
from zonecast.plans import history, model
from zonecast.plans import outlook as jobs
from zonecast.plans.workspace import HOURLY, Workspace

FEW = TreeSettings(trees=4, learning_rate=0.3, min_rows_per_leaf=5)


def series(first: datetime, hours: int, every: int = 1, level: int = 1) -> list[tuple[datetime, int]]:
    """Made-up pickups with a daily rhythm, one row every ``every`` hours."""
    return [(first + timedelta(hours=h), level + (h % 24) // 8) for h in range(0, hours, every)]


@pytest.fixture
def source(scratch_dir):
    write_zones(scratch_dir)
    march, april = datetime(2025, 3, 1), datetime(2025, 4, 1)
    rows = hourly_trips({1: series(march, 700), 2: series(march, 740, 5), 3: series(march, 10)}, "2025-03")
    # The April file also brings late rows of March and a stray.
    late = [(datetime(2025, 3, 31, 23), 2), (datetime(2009, 1, 1, 1), 1)]
    rows += hourly_trips({1: late + series(april, 400), 2: series(april, 300, 3), 999: series(april, 300)}, "2025-04")
    write_trips(scratch_dir, rows)
    return scratch_dir


def test_seasonal_means_spread_over_their_month_add_up(spark, source):
    rows = jobs.next_month_forecast_job(spark, source).collect()
    april = [r for r in rows if r["month"] == "2025-04"]
    assert {r["month"] for r in rows} == {"2025-04", "2025-05"}
    assert Counter(r["zone_id"] for r in april) == {1: 720, 2: 720, 3: 720}
    by_slot = {(r["zone_id"], r["datetime_hour"].weekday(), r["datetime_hour"].hour): r["pred"] for r in april}
    hours = [datetime(2025, 3, 1) + timedelta(hours=h) for h in range(744)]
    for zone, pickups in {1: series(hours[0], 700), 2: series(hours[0], 740, 5), 3: series(hours[0], 10)}.items():
        total = sum(by_slot[zone, h.weekday(), h.hour] for h in hours)
        assert total == pytest.approx(sum(n for _, n in pickups))
    actual = {(r["zone_id"], r["datetime_hour"]): r["pickups"] for r in april}
    assert actual[2, datetime(2025, 4, 1, 3)] == 1 and actual[2, datetime(2025, 4, 1, 4)] == 0
    assert all(r["pickups"] is None for r in rows if r["month"] == "2025-05")


def test_next_hour_uses_the_saved_model(spark, source, monkeypatch):
    trained = model.gbt_training_job(spark, source, "2025-04", FEW).count()
    monkeypatch.setattr(gbt, "fit_model", lambda *_: pytest.fail("a saved model was fitted again"))
    rows = {r["zone_id"]: r for r in jobs.next_hour_forecast_job(spark, source, "2025-04", FEW).collect()}
    assert trained and set(rows) == {1, 2, 999}
    assert {r["datetime_hour"] for r in rows.values()} == {datetime(2025, 4, 17, 16)}
    one, two = [n for _, n in series(datetime(2025, 4, 1), 400)], [n for _, n in series(datetime(2025, 4, 1), 300, 3)]
    assert (rows[1]["lag_1"], rows[1]["lag_168"], rows[1]["roll_mean_24"]) == (one[-1], one[-168], sum(one[-24:]) / 24)
    assert (rows[2]["lag_24"], rows[2]["lag_168"], rows[2]["roll_mean_168"]) == (two[-24], None, None)
    assert all(abs(r["pred"]) < float("inf") for r in rows.values())


def test_week_ahead_equals_stepping_the_saved_model_by_hand(spark, source):
    ahead = jobs.week_ahead_forecast_job(spark, source, "2025-04", FEW)
    rows = {(r["zone_id"], r["step"]): r for r in ahead.collect()}
    assert len(rows) == 3 * 168 and all(r["lag_168"] is None or r["lag_168"] == int(r["lag_168"]) for r in rows.values())
    ws = Workspace(spark, source)
    known = ws.store.read_month(HOURLY, "2025-04", schemas.HOURLY).drop("month").withColumn("pickups", F.col("pickups").cast("double"))
    saved = model.saved_model(ws, "2025-04")
    last = known.agg(F.max("datetime_hour")).first()[0]
    for step in range(1, 4):
        hour = last + timedelta(hours=step)
        scored = gbt.forecast(saved, outlook.next_hour_inputs(known, hour)).select("zone_id", "borough", "zone_name", "pred").collect()
        for r in scored:
            assert rows[r["zone_id"], step]["pred"] == pytest.approx(r["pred"], abs=1e-9)
            assert rows[r["zone_id"], step]["datetime_hour"] == hour
        new = spark.createDataFrame(
            [(r["zone_id"], hour, r["pred"], r["borough"], r["zone_name"]) for r in scored],
            "zone_id int, datetime_hour timestamp_ntz, pickups double, borough string, zone_name string",
        )
        known = known.unionByName(new)


def test_continued_features_equal_those_of_the_whole_series(spark):
    start = datetime(2025, 1, 1)
    rows = [(z, t, n) for z, every in ((1, 1), (2, 7), (3, 40)) for t, n in series(start, 600, every)]
    hourly = spark.createDataFrame(rows, "zone_id int, datetime_hour timestamp_ntz, pickups bigint")
    after = F.col("datetime_hour") >= F.lit("2025-01-12 05:00:00").cast("timestamp_ntz")
    whole = features.build_features(hourly).where(after)
    continued = features.continue_features(hourly.where(~after), hourly.where(after))
    assert whole.count() > 0 and whole.exceptAll(continued).isEmpty() and continued.exceptAll(whole).isEmpty()


def month_files(ws: Workspace, month: str) -> set[str]:
    return set(os.listdir(ws.store.month_path(history.HISTORY_FEATURES, month)))


def test_adding_a_month_equals_a_full_rebuild(spark, scratch_dir):
    write_zones(scratch_dir)
    files = {
        "2025-01": {1: series(datetime(2025, 1, 1), 744), 2: series(datetime(2025, 1, 1), 700, 9)},
        "2025-02": {1: series(datetime(2025, 2, 1), 600), 2: series(datetime(2025, 2, 1), 600, 9)},
        "2025-03": {1: [(datetime(2025, 2, 25, 22), 3)] + series(datetime(2025, 3, 1), 300), 3: series(datetime(2025, 3, 1), 90)},
    }
    rows, grown = [], Workspace(spark, scratch_dir, root=f"{scratch_dir}/grown")
    for month, counts in files.items():
        rows += hourly_trips(counts, month)
        write_trips(scratch_dir, rows)
        before = month_files(grown, "2025-01") if rows and month == "2025-03" else None
        history.refresh_history(grown)
    assert month_files(grown, "2025-01") == before
    fresh = history.refresh_history(Workspace(spark, scratch_dir, root=f"{scratch_dir}/fresh"))
    found = history.refresh_history(grown)
    assert found.count() == fresh.count() > 900
    assert found.exceptAll(fresh).isEmpty()


def test_joined_history_has_its_own_model_and_holdout(spark, source):
    rows = history.full_history_training_job(spark, source, FEW).collect()
    ws = Workspace(spark, source)
    feature_rows = history.refresh_history(ws).collect()
    latest = max(r["datetime_hour"] for r in feature_rows)
    expected = {(r["zone_id"], r["datetime_hour"]) for r in feature_rows if r["datetime_hour"] >= latest - timedelta(days=7)}
    assert {(r["zone_id"], r["datetime_hour"]) for r in rows} == expected and len(rows) == len(expected)
    assert all(abs(r["pred"]) < float("inf") for r in rows)
    assert os.path.isdir(ws.path("models", "full_history")) and not os.path.exists(ws.model_path("2025-04"))
    # March's late rows came in April's file and count in their own hour.
    late = [r for r in feature_rows if (r["zone_id"], r["datetime_hour"]) == (1, datetime(2025, 3, 31, 23))]
    assert [r["pickups"] for r in late] == [2] and late[0]["lag_168"] is not None
