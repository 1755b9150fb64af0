"""Time-series features of the hourly demand table.

Each series is one zone (within one month); rows are ordered by hour and
empty hours have no row, so every offset counts rows, not hours. All lags and
trailing means share one window specification, which Spark plans as a single
shuffle, one sort and one window pass. The hourly table has at most one row
per zone and hour, so a series is bounded by the hours in its span however
many trips the hot zone has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonecast.functions.time import day_of_week

# Row offsets of the lags and row counts of the trailing means.
LAG_OFFSETS = (1, 2, 24, 168)
ROLLING_SIZES = (3, 6, 24, 168)
# Features a row must have to be kept; weekly ones may stay null.
REQUIRED_HISTORY = ("lag_1", "lag_2", "lag_24", "roll_mean_24")
WEEKLY = 168


def series_window(series_keys: tuple[str, ...]) -> Window:
    return Window.partitionBy(*series_keys).orderBy("datetime_hour")


def calendar_columns(ts: Column) -> list[Column]:
    """``hour``, ``day_of_week`` (Monday 0), ``is_weekend``, ``hour_of_week``."""
    dow = day_of_week(ts)
    return [
        F.hour(ts).alias("hour"),
        dow.alias("day_of_week"),
        (dow >= F.lit(5)).cast("int").alias("is_weekend"),
        (dow * F.lit(24) + F.hour(ts)).alias("hour_of_week"),
    ]


def lag_columns(w: Window, offsets=LAG_OFFSETS) -> list[Column]:
    """``lag_k``: the series' pickups ``k`` rows earlier, else null."""
    return [F.lag("pickups", k).over(w).cast("double").alias(f"lag_{k}") for k in offsets]


def rolling_mean_columns(w: Window, sizes=ROLLING_SIZES) -> list[Column]:
    """``roll_mean_k``: mean of the ``k`` rows before, null unless all ``k`` exist."""
    cols = []
    for k in sizes:
        frame = w.rowsBetween(-k, -1)
        full = F.count("pickups").over(frame) == F.lit(k)
        cols.append(F.when(full, F.avg("pickups").over(frame)).alias(f"roll_mean_{k}"))
    return cols


def build_features(hourly: DataFrame, series_keys: tuple[str, ...] = ("zone_id",), drop_warmup: bool = True) -> DataFrame:
    """Calendar fields, lags, trailing means and weekly-history flags.

    With ``drop_warmup`` only rows with ``lag_1``, ``lag_2``, ``lag_24`` and
    ``roll_mean_24`` are kept, which drops the first 24 rows of each series.
    """
    w = series_window(series_keys)
    ts = F.col("datetime_hour")
    widened = hourly.select(
        *hourly.columns,
        *calendar_columns(ts),
        *lag_columns(w),
        *rolling_mean_columns(w),
    )
    flagged = widened.withColumns(
        {
            "has_lag_168": F.col(f"lag_{WEEKLY}").isNotNull().cast("int"),
            "has_roll_168": F.col(f"roll_mean_{WEEKLY}").isNotNull().cast("int"),
        }
    )
    if drop_warmup:
        flagged = flagged.dropna(subset=list(REQUIRED_HISTORY))
    return flagged


def last_rows(hourly: DataFrame, count: int = WEEKLY, series_keys: tuple[str, ...] = ("zone_id",)) -> DataFrame:
    """The latest ``count`` rows of each series.

    Planned as a window group limit: tasks drop older rows before the shuffle.
    """
    newest_first = Window.partitionBy(*series_keys).orderBy(F.desc("datetime_hour"))
    return hourly.withColumn("age", F.row_number().over(newest_first)).where(F.col("age") <= count).drop("age")


def continue_features(earlier: DataFrame, later: DataFrame, series_keys: tuple[str, ...] = ("zone_id",)) -> DataFrame:
    """Features of the ``later`` rows of series that began with the ``earlier`` ones.

    Each series' later rows must follow its earlier ones. No feature looks back
    over more than 168 rows, so only that many are carried forward; the result
    equals the later part of features built over both tables together.
    """
    carried = last_rows(earlier, series_keys=series_keys).withColumn("is_later", F.lit(False))
    rows = carried.unionByName(later.withColumn("is_later", F.lit(True)))
    return build_features(rows, series_keys).where("is_later").drop("is_later")


def feature_retention(hourly_rows: DataFrame, feature_rows: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Rows before and after the warm-up filter, share kept and weekly rows.

    Both inputs are tagged and unioned, then aggregated once. Without
    ``keys`` the result is exactly one row, also for empty inputs (the share
    is then null); with keys, one row per key value.
    """
    tagged = hourly_rows.select(
        *keys, F.lit(1).alias("b"), F.lit(0).alias("a"), F.lit(0).alias("w")
    ).unionByName(
        feature_rows.select(
            *keys,
            F.lit(0).alias("b"),
            F.lit(1).alias("a"),
            (F.col("has_lag_168") == F.lit(1)).cast("int").alias("w"),
        )
    )
    measures = [
        F.coalesce(F.sum("b"), F.lit(0)).cast("bigint").alias("rows_before"),
        F.coalesce(F.sum("a"), F.lit(0)).cast("bigint").alias("rows_after"),
        F.coalesce(F.sum("w"), F.lit(0)).cast("bigint").alias("weekly_rows"),
    ]
    counted = tagged.groupBy(*keys).agg(*measures) if keys else tagged.agg(*measures)
    return counted.select(
        *keys,
        "rows_before",
        "rows_after",
        F.try_divide(F.col("rows_after").cast("double"), F.col("rows_before").cast("double")).alias("share_kept"),
        "weekly_rows",
    )
