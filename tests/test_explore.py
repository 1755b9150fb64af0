"""The dashboard's series, picker list, labels and headline figures."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from zonecast.operators import explore

T0 = datetime(2025, 4, 20)
SERIES = "zone_id int, datetime_hour timestamp_ntz, pickups bigint, pred double"


@pytest.fixture
def series(spark):
    rows = [(161, T0 + timedelta(hours=h), h + 1, float(h)) for h in range(3)]
    rows += [(5, T0, 4, None), (5, T0 + timedelta(hours=1), 2, 1.0)]
    return spark.createDataFrame(rows, SERIES)


def test_load_series_table_orders_and_keeps_null_predictions(spark, series):
    stored = series.withColumn("datetime_hour", F.col("datetime_hour").cast("string"))
    rows = explore.load_series_table(stored).collect()
    assert [(r["zone_id"], r["datetime_hour"]) for r in rows] == sorted((r["zone_id"], r["datetime_hour"]) for r in rows)
    assert any(r["pred"] is None for r in rows)


def test_load_series_table_names_missing_columns(series):
    with pytest.raises(ValueError, match="pickups.*pred|pred.*pickups"):
        explore.load_series_table(series.drop("pickups", "pred"))


def test_load_series_table_rejects_bad_hours(spark, series):
    bad = series.withColumn("datetime_hour", F.lit("not an hour"))
    with pytest.raises(PySparkException):
        explore.load_series_table(bad).collect()


def test_zone_series_kpis_and_long_form(series):
    one = explore.zone_series(series, 161).collect()
    assert [r["pickups"] for r in one] == [1, 2, 3]
    assert explore.zone_series(series, 999).count() == 0
    k = explore.zone_kpis(series, 161).first()
    assert k["zone_mae"] == pytest.approx(1.0) and k["zone_rmse"] == pytest.approx(1.0)
    assert k["overall_mae"] == pytest.approx((1 + 1 + 1 + 1) / 4)
    none = explore.zone_kpis(series, 999).first()
    assert none["zone_mae"] is None and none["overall_mae"] is not None
    folded = explore.actual_vs_predicted(explore.zone_series(series, 5)).collect()
    assert [(r["series"], r["value"]) for r in folded] == [("pickups", 4.0), ("pred", None), ("pickups", 2.0), ("pred", 1.0)]


def test_catalog_order_and_labels(spark):
    # Made-up zone labels for the tests.
    rows = [(3, "Bronx", "b"), (1, None, "a"), (2, "Bronx", None), (4, "Astoria", "z"), (3, "Bronx", "a")]
    labelled = spark.createDataFrame(rows, "zone_id int, borough string, zone_name string")
    catalog = explore.zone_catalog(labelled).collect()
    assert [(r["position"], r["zone_id"]) for r in catalog] == [(1, 4), (2, 3), (3, 3), (4, 2), (5, 1)]
    labels = {r["zone_id"]: r["label"] for r in explore.zone_labels(explore.zone_catalog(labelled)).collect()}
    assert labels[1] == "1 — nan — a" and labels[2] == "2 — Bronx — nan" and labels[3] == "3 — Bronx — b"


def test_predictions_keep_their_zone_name(spark):
    # Made-up zone labels for the tests.
    preds = spark.createDataFrame([(1, "Own name"), (2, None)], "zone_id int, zone_name string")
    zones = spark.createDataFrame(
        [(1, "Bronx", "Lookup name", "Inner Ring"), (2, "Queens", "Other", "Outer Ring")],
        "zone_id int, borough string, zone_name string, service_zone string",
    )
    out = {r["zone_id"]: r for r in explore.predictions_with_zones(preds, zones).collect()}
    assert out[1]["zone_name"] == "Own name" and out[2]["zone_name"] is None
    assert out[2]["borough"] == "Queens" and out[1]["service_zone"] == "Inner Ring"


def test_available_months_default(spark):
    empty = spark.createDataFrame([], "month string")
    assert [r["month"] for r in explore.available_months(empty).collect()] == ["2024-01"]
    some = spark.createDataFrame([("2025-04",), ("2025-03",), ("2025-04",)], "month string")
    assert [r["month"] for r in explore.available_months(some).collect()] == ["2025-03", "2025-04"]
