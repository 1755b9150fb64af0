"""Forecasts past the end of the data: a whole month ahead, or hour by hour.

The month ahead comes from the seasonal means of the month before it, over a
complete grid of hours in which silent hours count as 0. The hours ahead come
from a saved boosted-tree model whose own forecasts feed its later lags.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecast.functions.time import (
    day_of_week,
    days_in_month,
    hour_of_week,
    hours_after,
    month_of,
    month_start,
    next_month_start,
    ntz_literal,
)
from zonecast.operators import features
from zonecast.operators.model import INPUTS, MISSING_WEEKLY

WEEK_HOURS = 168
# Zones whose forecasts one pass over the trees computes together.
ZONES_AT_ONCE = 512


def next_month_forecast(hourly: DataFrame) -> DataFrame:
    """Every hour of the month after each ``month``, for each zone seen in it.

    ``pred`` is the zone's pickups at that hour of that weekday, divided by how
    often the weekday occurs in the month, so hours without a trip count as 0.
    Rows outside their calendar month are left out. A zone's hours of the week
    travel as one map of at most 168 entries, so the grid needs no join.
    """
    start = month_start(F.col("month"))
    slots = (
        hourly.where(month_of(F.col("datetime_hour")) == F.col("month"))
        .groupBy("month", "zone_id", hour_of_week(F.col("datetime_hour")).alias("slot"))
        .agg(F.sum("pickups").alias("total"))
        .groupBy("month", "zone_id")
        .agg(F.map_from_entries(F.collect_list(F.struct("slot", "total"))).alias("totals"))
    )
    ahead = slots.select("*", start.alias("start"), next_month_start(start).alias("next")).where("start is not null")
    grid = ahead.select(
        "*", F.explode(F.sequence(F.lit(0), days_in_month(F.col("next")) * 24 - 1)).alias("step")
    ).withColumn("datetime_hour", hours_after(F.col("next"), F.col("step")))
    # Every weekday occurs four times; the month's days beyond 28 add one to the first ones.
    place = (day_of_week(F.col("datetime_hour")) - day_of_week(F.col("start")) + 7) % 7
    times = 4 + (place < days_in_month(F.col("start")) - 28).cast("int")
    total = F.coalesce(F.element_at("totals", hour_of_week(F.col("datetime_hour"))), F.lit(0))
    return grid.select(
        month_of(F.col("next")).alias("month"), "zone_id", "datetime_hour", (total / times).alias("pred")
    )


def with_actual_pickups(forecast: DataFrame, hourly: DataFrame, months: list[str]) -> DataFrame:
    """Add the ``pickups`` counted in each hour: 0 for a silent hour, null in a month not among ``months``."""
    actual = hourly.select("month", "zone_id", "datetime_hour", "pickups")
    joined = forecast.join(actual, ["month", "zone_id", "datetime_hour"], "left")
    counted = F.when(F.col("month").isin(months), F.coalesce("pickups", F.lit(0)))
    return joined.select("month", "zone_id", "datetime_hour", counted.cast("bigint").alias("pickups"), "pred")


def next_hour_inputs(hourly: DataFrame, hour: datetime) -> DataFrame:
    """Feature rows of all zones for ``hour``, which follows every row of ``hourly``.

    Zones with fewer than 24 rows have none. ``pickups`` is null: it has not happened.
    """
    coming = features.last_rows(hourly, 1).select(
        "zone_id", "borough", "zone_name", ntz_literal(hour).alias("datetime_hour"), F.lit(None).cast("bigint").alias("pickups")
    )
    return features.continue_features(hourly.select(*coming.columns), coming)


class SavedTrees:
    """The trees of a saved model as arrays, to score many rows at once.

    A forecast that feeds its own later inputs needs one scoring after another
    for the same zone, which tasks do in memory instead of as one Spark job a
    step. Sizes depend on the number of trees and zones only.
    """

    def __init__(self, spark: SparkSession, model: PipelineModel, path: str):
        indexer, _, trees = model.stages
        self._zones = {label: i for i, label in enumerate(indexer.labels)}
        self._weights = np.array(trees.treeWeights)
        nodes = (
            spark.read.parquet(f"{path}/stages/2_*/data")
            .select("treeID", "nodeData.id", "nodeData.prediction", "nodeData.leftChild", "nodeData.rightChild", "nodeData.split.*")
            .toPandas()
        )
        at = nodes["treeID"].to_numpy(), nodes["id"].to_numpy()
        shape = len(self._weights), int(nodes["id"].max()) + 1

        def table(values, dtype) -> np.ndarray:
            filled = np.zeros(shape, dtype)
            filled[at] = values
            return filled

        inner = (nodes["leftChild"] >= 0).to_numpy()
        own = nodes["id"].to_numpy()
        self._left = table(np.where(inner, nodes["leftChild"], own), int)
        self._right = table(np.where(inner, nodes["rightChild"], own), int)
        self._feature = table(np.where(inner, nodes["featureIndex"], 0), int)
        self._value = table(nodes["prediction"], float)
        by_zone = inner & (nodes["numCategories"] >= 0).to_numpy()
        splits = nodes["leftCategoriesOrThreshold"]
        self._threshold = table([s[0] if i and not z else 0.0 for s, i, z in zip(splits, inner, by_zone)], float)
        # Row 0 serves all splits that are not by zone.
        self._zone_split = table(np.cumsum(by_zone) * by_zone, int)
        self._goes_left = np.zeros((by_zone.sum() + 1, len(self._zones) + 1), bool)
        for row, categories in enumerate(splits[by_zone], 1):
            self._goes_left[row, np.asarray(categories, int)] = True

    def zone_index(self, zones: Iterator[int]) -> np.ndarray:
        """The model's category of each zone; zones it has not seen share the last one."""
        return np.array([self._zones.get(str(z), len(self._zones)) for z in zones], float)

    def predict(self, inputs: np.ndarray) -> np.ndarray:
        rows, tree = np.arange(len(inputs))[:, None], np.arange(len(self._weights))[None, :]
        zone = inputs[:, :1].astype(int)
        node = np.zeros((len(inputs), len(self._weights)), int)
        while True:
            split = self._zone_split[tree, node]
            left = np.where(
                split > 0, self._goes_left[split, zone], inputs[rows, self._feature[tree, node]] <= self._threshold[tree, node]
            )
            child = np.where(left, self._left[tree, node], self._right[tree, node])
            if np.array_equal(child, node):
                return self._value[tree, node] @ self._weights
            node = child


def roll_forward(trees: SavedTrees, zones: np.ndarray, recent: list[np.ndarray], last: datetime) -> dict[str, np.ndarray]:
    """Forecast the 168 hours after ``last`` for each zone from its last pickups.

    ``recent`` holds up to 168 pickups of a zone, oldest first. Each forecast
    joins the zone's series, as its next row. Returns inputs and forecasts as
    arrays of zones by steps; a value the series is too short for is NaN.
    """
    series = np.full((len(zones), 2 * WEEK_HOURS), np.nan)
    for row, pickups in zip(series, recent):
        row[WEEK_HOURS - len(pickups) : WEEK_HOURS] = pickups
    index = trees.zone_index(zones)
    for step in range(WEEK_HOURS):
        at, hour = WEEK_HOURS + step, last + timedelta(hours=step + 1)
        values = {
            "zone_id": index,
            "hour": hour.hour,
            "day_of_week": hour.weekday(),
            "is_weekend": hour.weekday() >= 5,
            "hour_of_week": hour.weekday() * 24 + hour.hour,
            **{f"lag_{k}": series[:, at - k] for k in features.LAG_OFFSETS},
            **{f"roll_mean_{k}": series[:, at - k : at].mean(axis=1) for k in features.ROLLING_SIZES},
        }
        values |= {f"has_{short}_168": ~np.isnan(values[name]) for short, name in (("lag", "lag_168"), ("roll", "roll_mean_168"))}
        inputs = np.column_stack([np.broadcast_to(values[name], len(zones)) for name in INPUTS]).astype(float)
        series[:, at] = trees.predict(np.nan_to_num(inputs, nan=MISSING_WEEKLY))
    steps = np.arange(WEEK_HOURS, 2 * WEEK_HOURS)
    return {**{f"lag_{k}": series[:, steps - k] for k in (1, 24, 168)}, "pred": series[:, steps]}


def week_ahead(hourly: DataFrame, last: datetime, trees: SavedTrees) -> DataFrame:
    """Forecasts of the 168 hours after ``last`` for every zone with at least 24 rows."""
    newest = features.last_rows(hourly, WEEK_HOURS)
    zones = newest.groupBy("zone_id").agg(
        F.max_by("borough", "datetime_hour").alias("borough"),
        F.max_by("zone_name", "datetime_hour").alias("zone_name"),
        F.sort_array(F.collect_list(F.struct("datetime_hour", "pickups")))["pickups"].alias("recent"),
    )
    shared = hourly.sparkSession.sparkContext.broadcast(trees)

    def forecast(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for first in range(0, len(batch), ZONES_AT_ONCE):
                part = batch.iloc[first : first + ZONES_AT_ONCE]
                found = roll_forward(shared.value, part["zone_id"].to_numpy(), list(part["recent"]), last)
                rows = part.drop(columns="recent").loc[part.index.repeat(WEEK_HOURS)].reset_index(drop=True)
                rows["step"] = np.tile(np.arange(1, WEEK_HOURS + 1), len(part))
                yield rows.assign(**{name: values.ravel() for name, values in found.items()})

    columns = "zone_id int, borough string, zone_name string, step int, lag_1 double, lag_24 double, lag_168 double, pred double"
    rows = zones.where(F.size("recent") >= 24).mapInPandas(forecast, columns)
    return rows.select(
        "zone_id", "borough", "zone_name", "step",
        hours_after(ntz_literal(last), F.col("step")).alias("datetime_hour"),
        "lag_1", "lag_24", "lag_168", "pred",
    )
