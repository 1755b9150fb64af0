"""What the dashboard shows: labelled predictions, the zone picker, one zone's
series and headline figures, and the long form of a series for a chart."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonecast.functions.measures import abs_error, mae, rmse, squared_error, zone_label
from zonecast.functions.time import to_timestamp_ntz

SERIES_COLUMNS = ("datetime_hour", "zone_id", "pickups", "pred")
# Month listed when no predictions are saved yet.
DEFAULT_MONTH = "2024-01"


def typed_series(df: DataFrame) -> DataFrame:
    """A stored prediction table typed for display, in no order.

    The four columns are required and a missing one is an error naming every
    missing column. The hour is converted strictly: a value that does not
    convert fails the job instead of becoming null. Null predictions stay.
    """
    missing = [c for c in SERIES_COLUMNS if c not in df.columns]
    if missing:
        raise ValueError(f"prediction table lacks column(s): {', '.join(missing)}; has {df.columns}")
    return df.select(
        F.col("zone_id").cast("int").alias("zone_id"),
        to_timestamp_ntz(F.col("datetime_hour"), strict=True).alias("datetime_hour"),
        F.col("pickups").cast("bigint").alias("pickups"),
        F.col("pred").cast("double").alias("pred"),
    )


def load_series_table(df: DataFrame) -> DataFrame:
    """The typed prediction table, ordered by zone and hour."""
    return typed_series(df).orderBy("zone_id", "datetime_hour")


def predictions_with_zones(preds: DataFrame, zones: DataFrame) -> DataFrame:
    """Add ``borough`` and ``service_zone`` from the lookup.

    A ``zone_name`` the predictions carry wins and is never filled from the
    lookup; without one, the lookup's name is used. The result has exactly one
    borough column.
    """
    if "zone_name" in preds.columns:
        lookup = zones.select("zone_id", "borough", "service_zone")
    else:
        lookup = zones.select("zone_id", "borough", "zone_name", "service_zone")
    base = preds.drop("borough", "service_zone")
    return base.join(lookup, on="zone_id", how="left")


def zone_catalog(labelled: DataFrame) -> DataFrame:
    """Distinct (zone_id, borough, zone_name), ordered by borough then name with
    missing labels last, then id; ``position`` numbers them from 1.

    The distinct triples are a list of zones, bounded by the zones and their
    name variants, so one ordered pass over them is cheap.
    """
    triples = labelled.select("zone_id", "borough", "zone_name").distinct()
    order = [F.asc_nulls_last("borough"), F.asc_nulls_last("zone_name"), F.asc("zone_id")]
    w = Window.orderBy(*order)
    return triples.select(
        F.row_number().over(w).cast("int").alias("position"), "zone_id", "borough", "zone_name"
    ).orderBy("position")


def zone_labels(catalog: DataFrame) -> DataFrame:
    """``id — borough — name`` per zone, from its last catalog row."""
    labelled = catalog.withColumn("label", zone_label(F.col("zone_id"), F.col("borough"), F.col("zone_name")))
    return labelled.groupBy("zone_id").agg(F.max_by("label", "position").alias("label"))


def zone_series(series: DataFrame, zone_id: int) -> DataFrame:
    """One zone's rows in time order; an unknown zone gives no rows."""
    return series.where(F.col("zone_id") == F.lit(zone_id)).orderBy("datetime_hour")


def zone_kpis(series: DataFrame, zone_id: int) -> DataFrame:
    """Overall MAE and RMSE next to those of one zone, in one pass.

    Rows without a prediction are skipped; the zone's figures are null when
    it has no rows.
    """
    scored = series.where(F.col("pred").isNotNull())
    err = abs_error(F.col("pickups"), F.col("pred"))
    sq = squared_error(F.col("pickups"), F.col("pred"))
    in_zone = F.col("zone_id") == F.lit(zone_id)
    return scored.agg(
        mae(err).alias("overall_mae"),
        rmse(sq).alias("overall_rmse"),
        mae(F.when(in_zone, err)).alias("zone_mae"),
        rmse(F.when(in_zone, sq)).alias("zone_rmse"),
    ).select(
        F.lit(zone_id).cast("int").alias("zone_id"), "overall_mae", "overall_rmse", "zone_mae", "zone_rmse"
    )


def monthly_zone_errors(preds: DataFrame) -> DataFrame:
    """Per month and zone: display label, rows, and errors overall and of the zone.

    The overall figures add up the zones' sums, so the predictions are read once.
    """
    err = squared_error(F.col("pickups"), F.col("pred")), abs_error(F.col("pickups"), F.col("pred"))
    zones = preds.groupBy("month", "zone_id").agg(
        F.first(zone_label(F.col("zone_id"), F.col("borough"), F.col("zone_name"))).alias("label"),
        F.count(F.lit(1)).alias("n"),
        F.sum(err[0]).alias("sq"),
        F.sum(err[1]).alias("abs"),
    )
    month = Window.partitionBy("month")
    rows = F.sum("n").over(month)
    return zones.select(
        "month",
        "zone_id",
        "label",
        "n",
        (F.sum("abs").over(month) / rows).alias("overall_mae"),
        F.sqrt(F.sum("sq").over(month) / rows).alias("overall_rmse"),
        (F.col("abs") / F.col("n")).alias("zone_mae"),
        F.sqrt(F.col("sq") / F.col("n")).alias("zone_rmse"),
    )


def actual_vs_predicted(series: DataFrame) -> DataFrame:
    """Fold ``pickups`` and ``pred`` into (series, value), two rows per hour."""
    wide = series.select(
        "zone_id",
        "datetime_hour",
        F.col("pickups").cast("double").alias("pickups"),
        F.col("pred").cast("double").alias("pred"),
    )
    return wide.unpivot(["zone_id", "datetime_hour"], ["pickups", "pred"], "series", "value").orderBy(
        "datetime_hour", "series"
    )


def available_months(stored_months: DataFrame, default: str = DEFAULT_MONTH) -> DataFrame:
    """Months with at least one stored row, ascending; ``default`` when none."""
    months = stored_months.select("month").distinct()
    if months.limit(1).count() == 0:
        return stored_months.sparkSession.range(1).select(F.lit(default).cast("string").alias("month"))
    return months.orderBy("month")
