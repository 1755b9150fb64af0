"""Train/test splits of the hourly and feature tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TRAIN = "train"
TEST = "test"
# Share of rows that train in the positional split; length of the holdout.
TRAIN_FRACTION = 0.75
HOLDOUT_DAYS = 7


def fraction_split(hourly: DataFrame, fraction: float = TRAIN_FRACTION, keys: tuple[str, ...] = ()) -> DataFrame:
    """Label rows ``train`` or ``test`` by position in (datetime_hour, zone_id) order.

    The first ``floor(fraction * N)`` rows of each ``keys`` group train. No
    global window runs over the rows: rows are counted per hour (a table
    bounded by the hours in the span), running totals are taken over that
    small table, and each row's position is its hour's offset plus its rank
    among the zones of the hour. One hour may be split between the sides.
    """
    per_hour = hourly.groupBy(*keys, "datetime_hour").agg(F.count(F.lit(1)).alias("hour_rows"))
    by_hour = Window.partitionBy(*keys).orderBy("datetime_hour")
    offsets = per_hour.select(
        *keys,
        "datetime_hour",
        F.coalesce(
            F.sum("hour_rows").over(by_hour.rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("rows_before"),
        F.sum("hour_rows").over(Window.partitionBy(*keys)).alias("total_rows"),
    )
    within_hour = Window.partitionBy(*keys, "datetime_hour").orderBy("zone_id")
    ranked = hourly.withColumn("rank_in_hour", F.row_number().over(within_hour))
    positioned = ranked.join(offsets, on=[*keys, "datetime_hour"], how="inner")
    cut = F.floor(F.col("total_rows") * F.lit(fraction))
    side = F.when(F.col("rows_before") + F.col("rank_in_hour") <= cut, F.lit(TRAIN)).otherwise(F.lit(TEST))
    return positioned.withColumn("side", side).drop("rank_in_hour", "rows_before", "total_rows")


def last_days_split(features: DataFrame, days: int = HOLDOUT_DAYS, keys: tuple[str, ...] = ("month",)) -> DataFrame:
    """Label rows ``test`` from ``latest hour - days`` on, ``train`` before.

    The latest hour is taken per ``keys`` group over all zones, as a small
    grouped table joined back on the keys (no cross join). Both ends count,
    so a 7-day holdout spans 169 hourly slots.
    """
    latest = features.groupBy(*keys).agg(F.max("datetime_hour").alias("latest_hour"))
    cutoff = F.col("latest_hour") - F.make_dt_interval(F.lit(days))
    labelled = features.join(latest, on=list(keys), how="inner")
    side = F.when(F.col("datetime_hour") < cutoff, F.lit(TRAIN)).otherwise(F.lit(TEST))
    return labelled.withColumn("side", side).drop("latest_hour")


def split_summary(split: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Last training hour, first test hour and the size of each side."""
    is_train = F.col("side") == F.lit(TRAIN)
    is_test = F.col("side") == F.lit(TEST)
    measures = [
        F.max(F.when(is_train, F.col("datetime_hour"))).alias("last_train_hour"),
        F.min(F.when(is_test, F.col("datetime_hour"))).alias("first_test_hour"),
        F.count_if(is_train).cast("bigint").alias("train_rows"),
        F.count_if(is_test).cast("bigint").alias("test_rows"),
    ]
    return split.groupBy(*keys).agg(*measures) if keys else split.agg(*measures)
