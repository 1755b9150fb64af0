"""Boosted trees: inputs, categorical zone, scoring, saving and split counts.

The tests fit few trees to stay quick; the jobs default to 800.
"""

from __future__ import annotations

import math
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from zonecast.operators import model as gbt
from zonecast.operators.features import build_features
from zonecast.operators.splits import last_days_split

FEW = gbt.TreeSettings(trees=12, learning_rate=0.3, min_rows_per_leaf=5)
T0 = datetime(2025, 4, 1)


@pytest.fixture(scope="module")
def seasonal(spark):
    rng = np.random.default_rng(3)
    rows = []
    for zone in range(1, 9):
        for h in range(24 * 30):
            if rng.random() < 0.15:
                continue
            level = 5 * zone + 20 * math.sin(2 * math.pi * (h % 24) / 24) ** 2 + (15 if (h // 24) % 7 >= 5 else 0)
            rows.append((zone, T0 + timedelta(hours=h), int(max(1, level + rng.normal(0, 1)))))
    hourly = spark.createDataFrame(rows, "zone_id int, datetime_hour timestamp_ntz, pickups bigint")
    feats = build_features(hourly.withColumn("month", F.lit("2025-04")), series_keys=("month", "zone_id"))
    labelled = last_days_split(feats)
    train = labelled.where("side = 'train'").drop("side").cache()
    test = labelled.where("side = 'test'").drop("side").cache()
    return train, test


@pytest.fixture(scope="module")
def fitted(seasonal):
    train, _ = seasonal
    return gbt.fit_model(train, FEW)


def test_assembled_inputs_have_no_nulls(seasonal):
    train, _ = seasonal
    assembled = gbt.assemble_inputs(train)
    inputs = [c for c in assembled.columns if c not in ("zone_id", "datetime_hour")]
    assert len(inputs) == 16
    nulls = assembled.select([F.count_if(F.col(c).isNull() | F.isnan(c)).alias(c) for c in inputs]).first()
    assert all(v == 0 for v in nulls)
    assert assembled.where(F.col("lag_168") == -1).count() > 0


def test_zone_is_categorical(seasonal, fitted):
    _, test = seasonal
    assert fitted.stages[-1].getMaxIter() == FEW.trees
    assert fitted.stages[0].getHandleInvalid() == "keep"
    meta = fitted.transform(gbt.model_frame(test)).schema["zone_index"].metadata
    assert meta["ml_attr"]["type"] == "nominal"


def test_forecast_is_finite_with_unseen_zones(spark, seasonal, fitted):
    _, test = seasonal
    unseen = test.withColumn("zone_id", F.lit(999))
    scored = gbt.forecast(fitted, test.unionByName(unseen)).collect()
    assert len(scored) == 2 * test.count()
    assert all(math.isfinite(r["pred"]) for r in scored)


def test_beats_a_constant(seasonal, fitted):
    train, test = seasonal
    mean = train.agg(F.avg("pickups")).first()[0]
    scored = gbt.forecast(fitted, test)
    model_mae = scored.agg(F.avg(F.abs(F.col("pickups") - F.col("pred")))).first()[0]
    constant_mae = test.agg(F.avg(F.abs(F.col("pickups") - F.lit(mean)))).first()[0]
    assert model_mae < constant_mae


def test_reloaded_model_scores_the_same(spark, seasonal, fitted, scratch_dir):
    _, test = seasonal
    path = f"{scratch_dir}/model"
    gbt.save_model(fitted, path)
    reloaded = gbt.load_model(path)
    a = gbt.forecast(fitted, test).select("zone_id", "datetime_hour", "pred")
    b = gbt.forecast(reloaded, test).select("zone_id", "datetime_hour", "pred")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    counts = gbt.split_counts(spark, path).collect()
    assert len(counts) == 15 and sum(r["splits"] for r in counts) <= FEW.trees * 63
    assert [r["splits"] for r in counts] == sorted((r["splits"] for r in counts), reverse=True)
    meta = reloaded.transform(gbt.model_frame(test)).schema["zone_index"].metadata
    assert meta["ml_attr"]["type"] == "nominal"
