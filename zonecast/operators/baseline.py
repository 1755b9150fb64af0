"""Seasonal baseline: mean training pickups per zone and hour of week.

A test row is predicted by the training mean of its zone and hour of week; when
that slot was never observed in training, by the zone's training mean; when
the zone has no training row, not at all (null). There is no global fallback.
Means are over observed rows only: an empty hour is not a zero.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonecast.functions.measures import abs_error, mae, rmse, squared_error
from zonecast.functions.time import hour_of_week
from zonecast.operators.splits import TEST, TRAIN


def with_hour_of_week(df: DataFrame) -> DataFrame:
    return df.withColumn("hour_of_week", hour_of_week(F.col("datetime_hour")))


def seasonal_means(train: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """``pred`` = mean pickups per (zone_id, hour_of_week) over training rows."""
    return with_hour_of_week(train).groupBy(*keys, "zone_id", "hour_of_week").agg(
        F.avg("pickups").alias("pred")
    )


def zone_means(train: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """``zone_mean`` = mean pickups over a zone's training rows (not over slots)."""
    return train.groupBy(*keys, "zone_id").agg(F.avg("pickups").alias("zone_mean"))


def baseline_forecast(split: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Predict the test rows of a labelled split.

    Returns the test rows with ``pred`` and ``is_fallback`` (true when the
    zone mean stood in for a missing seasonal slot). Both means are window
    averages of the training rows' pickups over the zone's series (the slot
    and the whole zone), so the labelled split is computed once and shuffled
    once by zone; a zone's series is bounded by the hours in the month.
    """
    is_train = F.col("side") == F.lit(TRAIN)
    train_pickups = F.when(is_train, F.col("pickups"))
    zone_w = Window.partitionBy(*keys, "zone_id")
    slot_w = Window.partitionBy(*keys, "zone_id", "hour_of_week")
    scored = with_hour_of_week(split).select(
        *keys,
        "zone_id",
        "datetime_hour",
        "pickups",
        "side",
        F.avg(train_pickups).over(slot_w).alias("seasonal_pred"),
        F.avg(train_pickups).over(zone_w).alias("zone_mean"),
    )
    return scored.where(F.col("side") == F.lit(TEST)).select(
        *keys,
        "zone_id",
        "datetime_hour",
        "pickups",
        F.coalesce("seasonal_pred", "zone_mean").alias("pred"),
        (F.col("seasonal_pred").isNull() & F.col("zone_mean").isNotNull()).alias("is_fallback"),
    )


def baseline_metrics(scored: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Test rows, predicted rows, fallback rows, MAE and RMSE."""
    err = abs_error(F.col("pickups"), F.col("pred"))
    sq = squared_error(F.col("pickups"), F.col("pred"))
    measures = [
        F.count(F.lit(1)).cast("bigint").alias("test_rows"),
        F.count("pred").cast("bigint").alias("predicted_rows"),
        F.count_if(F.col("is_fallback")).cast("bigint").alias("fallback_rows"),
        mae(err).alias("mae"),
        rmse(sq).alias("rmse"),
    ]
    return scored.groupBy(*keys).agg(*measures) if keys else scored.agg(*measures)


def rolling_forecast(series: DataFrame) -> DataFrame:
    """Each zone-hour forecast from its zone's rows on earlier calendar days.

    The mean over the same hour of the week comes first, then the mean over all
    earlier rows (``is_fallback``), then null. Rows of one hour of the week are
    never of the same day, so that mean needs no look at the date. Both windows
    share one shuffle by zone.
    """
    day = F.datediff(F.to_date("datetime_hour"), F.lit("1970-01-01").cast("date"))
    earlier_days = Window.partitionBy("zone_id").orderBy("day_number").rangeBetween(Window.unboundedPreceding, -1)
    same_slot = Window.partitionBy("zone_id", "hour_of_week").orderBy("datetime_hour").rowsBetween(Window.unboundedPreceding, -1)
    means = (
        with_hour_of_week(series)
        .withColumn("day_number", day)
        .withColumn("zone_mean", F.avg("pickups").over(earlier_days))
        .withColumn("slot_mean", F.avg("pickups").over(same_slot))
    )
    return means.select(
        "zone_id",
        "datetime_hour",
        "pickups",
        F.coalesce("slot_mean", "zone_mean").alias("pred"),
        (F.col("slot_mean").isNull() & F.col("zone_mean").isNotNull()).alias("is_fallback"),
    )
