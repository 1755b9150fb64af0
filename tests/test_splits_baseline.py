"""Positional and holdout splits, and the seasonal baseline with its fallback."""

from __future__ import annotations

import math
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from zonecast.operators import baseline, splits

H = "zone_id int, datetime_hour timestamp_ntz, pickups bigint"


@pytest.fixture
def mondays(spark):
    d1, d8, d15 = datetime(2024, 1, 1), datetime(2024, 1, 8), datetime(2024, 1, 15)
    rows = [
        (1, d1.replace(hour=8), 10), (2, d1.replace(hour=8), 4),
        (1, d1.replace(hour=9), 20), (2, d1.replace(hour=9), 2),
        (1, d8.replace(hour=8), 30), (2, d8.replace(hour=8), 6),
        (1, d8.replace(hour=9), 20), (2, d8.replace(hour=9), 4),
        (1, d15.replace(hour=8), 20), (2, d15.replace(hour=8), 8), (3, d15.replace(hour=8), 7),
        (1, d15.replace(hour=10), 24),
    ]
    return spark.createDataFrame(rows, H)


def test_fraction_split_cuts_inside_an_hour(mondays):
    labelled = splits.fraction_split(mondays)
    test_rows = {(r["zone_id"], r["datetime_hour"].day, r["datetime_hour"].hour) for r in labelled.where("side = 'test'").collect()}
    assert test_rows == {(2, 15, 8), (3, 15, 8), (1, 15, 10)}
    assert labelled.where("side = 'train'").count() == 9


def test_baseline_predictions_and_metrics(mondays):
    scored = baseline.baseline_forecast(splits.fraction_split(mondays))
    preds = {r["zone_id"]: (r["pred"], r["is_fallback"]) for r in scored.collect()}
    assert preds[2] == (5.0, False)
    assert preds[1] == (20.0, True)
    assert preds[3] == (None, False)
    m = baseline.baseline_metrics(scored).first()
    assert (m["test_rows"], m["predicted_rows"], m["fallback_rows"]) == (3, 2, 1)
    assert m["mae"] == pytest.approx(3.5) and m["rmse"] == pytest.approx(3.535534, abs=1e-6)


def test_fraction_split_is_disjoint_complete_and_ordered(spark):
    rows = [(z, datetime(2024, 1, 1) + timedelta(hours=h), 1) for z in range(1, 8) for h in range(0, 50, z)]
    df = spark.createDataFrame(rows, H)
    labelled = splits.fraction_split(df)
    train = labelled.where("side = 'train'")
    test = labelled.where("side = 'test'")
    assert train.count() == math.floor(0.75 * len(rows)) and train.count() + test.count() == len(rows)
    assert train.agg(F.max("datetime_hour")).first()[0] <= test.agg(F.min("datetime_hour")).first()[0]


def test_last_days_split_spans_169_slots(spark):
    rows = [(1, datetime(2024, 1, 1) + timedelta(hours=h), 1) for h in range(240)]
    df = spark.createDataFrame(rows, H).withColumn("month", F.lit("2024-01"))
    labelled = splits.last_days_split(df)
    summary = splits.split_summary(labelled).first()
    assert (summary["train_rows"], summary["test_rows"]) == (71, 169)
    assert summary["first_test_hour"] == datetime(2024, 1, 1) + timedelta(hours=71)
    assert summary["last_train_hour"] == datetime(2024, 1, 1) + timedelta(hours=70)


def test_means_are_over_rows(mondays):
    train = splits.fraction_split(mondays).where("side = 'train'")
    zone = {r["zone_id"]: r["zone_mean"] for r in baseline.zone_means(train).collect()}
    assert zone[1] == pytest.approx((10 + 20 + 30 + 20 + 20) / 5)
    seasonal = {(r["zone_id"], r["hour_of_week"]): r["pred"] for r in baseline.seasonal_means(train).collect()}
    assert seasonal[(2, 8)] == 5.0 and seasonal[(1, 8)] == 20.0
