"""Row-counted lags, full-window trailing means and the warm-up filter."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from zonecast.functions.time import ntz_literal
from zonecast.operators.features import build_features, feature_retention

START = datetime(2024, 1, 1)


@pytest.fixture
def ramp(spark):
    rows = [(1, START + timedelta(hours=i), i + 1) for i in range(200)]
    rows += [(2, START + timedelta(hours=i), 5) for i in range(24)]
    rows += [(3, START + timedelta(hours=5 * i), i + 1) for i in range(30)]
    return spark.createDataFrame(rows, "zone_id int, datetime_hour timestamp_ntz, pickups bigint")


def _row(df, zone, n):
    return df.where(F.col("zone_id") == zone).orderBy("datetime_hour").collect()[n - 1]


def test_ramp_values(ramp):
    full = build_features(ramp, drop_warmup=False)
    r24, r25, r168, r169 = (_row(full, 1, n) for n in (24, 25, 168, 169))
    assert (r24["lag_1"], r24["lag_2"], r24["lag_24"], r24["roll_mean_3"], r24["roll_mean_6"]) == (23, 22, None, 22, 20.5)
    assert r24["roll_mean_24"] is None
    assert (r25["lag_24"], r25["roll_mean_24"], r25["lag_168"]) == (1, 12.5, None)
    assert (r168["lag_24"], r168["roll_mean_24"], r168["roll_mean_168"], r168["has_lag_168"]) == (144, 155.5, None, 0)
    assert (r169["lag_168"], r169["roll_mean_168"], r169["has_lag_168"], r169["has_roll_168"]) == (1, 84.5, 1, 1)


def test_warmup_drops_first_24_rows_per_zone(ramp):
    kept = build_features(ramp)
    counts = {r["zone_id"]: r["count"] for r in kept.groupBy("zone_id").count().collect()}
    assert counts == {1: 176, 3: 6}


def test_offsets_count_rows_not_hours(ramp):
    full = build_features(ramp, drop_warmup=False)
    z1, z3 = _row(full, 1, 25), _row(full, 3, 25)
    for name in ("lag_1", "lag_2", "lag_24", "roll_mean_3", "roll_mean_6", "roll_mean_24"):
        assert z1[name] == z3[name]


def test_calendar_fields(ramp):
    row = _row(build_features(ramp, drop_warmup=False), 1, 1)
    assert (row["hour"], row["day_of_week"], row["is_weekend"], row["hour_of_week"]) == (0, 0, 0, 0)
    sunday = _row(build_features(ramp, drop_warmup=False), 1, 6 * 24 + 24)
    assert (sunday["day_of_week"], sunday["is_weekend"], sunday["hour"]) == (6, 1, 23)


def test_changing_a_target_never_changes_its_own_or_earlier_features(spark, ramp):
    changed = ramp.withColumn(
        "pickups",
        F.when((F.col("zone_id") == 1) & (F.col("datetime_hour") == ntz_literal(START + timedelta(hours=100))), F.lit(999)).otherwise(F.col("pickups")),
    )
    cols = ["lag_1", "lag_2", "lag_24", "lag_168", "roll_mean_3", "roll_mean_6", "roll_mean_24", "roll_mean_168"]
    cut = ntz_literal(START + timedelta(hours=100))
    before = build_features(ramp).where(F.col("datetime_hour") <= cut).select("zone_id", "datetime_hour", *cols)
    after = build_features(changed).where(F.col("datetime_hour") <= cut).select("zone_id", "datetime_hour", *cols)
    assert before.exceptAll(after).count() == 0 and after.exceptAll(before).count() == 0


def test_features_ignore_partitioning(ramp):
    a = build_features(ramp.repartition(7))
    b = build_features(ramp.coalesce(1))
    assert a.exceptAll(b).count() == 0


def test_retention(spark, ramp):
    row = feature_retention(ramp, build_features(ramp)).first()
    assert (row["rows_before"], row["rows_after"]) == (254, 182)
    assert row["share_kept"] == pytest.approx(182 / 254)
    assert row["weekly_rows"] == 200 - 168
    empty = feature_retention(ramp.where(F.lit(False)), build_features(ramp).where(F.lit(False))).first()
    assert empty["rows_before"] == 0 and empty["share_kept"] is None
