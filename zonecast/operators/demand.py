"""Hourly pickup counts per zone and the ingest profile of a trip file."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonecast.functions.time import days_in_month, floor_to_hour, month_of, month_start
from zonecast.operators.cleaning import clean_condition


def hourly_demand(clean: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Clean trips counted per ``keys``, zone and pickup hour.

    The series are sparse: an hour without a clean trip has no row. The count
    is combined map-side before the shuffle, so a hot zone costs no more than
    any other.
    """
    return clean.groupBy(*keys, "zone_id", "datetime_hour").agg(F.count(F.lit(1)).alias("pickups"))


def with_zone_labels(hourly: DataFrame, zones: DataFrame) -> DataFrame:
    """Add ``borough`` and ``zone_name``; zones missing from the lookup get nulls."""
    labels = zones.select("zone_id", "borough", "zone_name")
    return hourly.join(labels, on="zone_id", how="left")


def trip_outcomes(trips: DataFrame, by_month: bool = False) -> DataFrame:
    """Trips counted per (month, clean, zone, hour): one scan feeds both the
    hourly counts and the ingest profile.

    Clean rows are counted per zone and pickup hour; rejected rows collapse
    into one row (per month) with null zone and hour. Partial counts are
    combined map-side, so the shuffle carries at most one row per zone-hour
    and task.
    """
    clean = clean_condition(trips)
    keys = [F.col("source_month").alias("month")] if by_month else []
    return trips.groupBy(
        *keys,
        clean.alias("is_clean"),
        F.when(clean, F.col("PULocationID")).alias("zone_id"),
        F.when(clean, floor_to_hour(F.col("tpep_pickup_datetime"))).alias("datetime_hour"),
    ).agg(F.count(F.lit(1)).alias("rows"))


def hourly_from_outcomes(outcomes: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """The clean zone-hours of :func:`trip_outcomes` as hourly counts."""
    return outcomes.where(F.col("is_clean")).select(
        *keys, "zone_id", "datetime_hour", F.col("rows").alias("pickups")
    )


def profile_from_outcomes(outcomes: DataFrame, raw_columns: int, by_month: bool = False) -> DataFrame:
    """Raw rows, clean rows, share kept, zone-hour rows and distinct zones.

    Without ``by_month`` the result is exactly one row, also for an empty
    input (the share is then null); with it, one row per month.
    """
    measures = [
        F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("raw_rows"),
        F.lit(raw_columns).cast("int").alias("raw_columns"),
        F.coalesce(F.sum(F.when(F.col("is_clean"), F.col("rows"))), F.lit(0)).cast("bigint").alias("clean_rows"),
        F.count_if(F.col("is_clean")).cast("bigint").alias("hourly_rows"),
        F.count_distinct(F.when(F.col("is_clean"), F.col("zone_id"))).cast("bigint").alias("zones"),
    ]
    if by_month:
        profile = outcomes.groupBy("month").agg(*measures)
    else:
        profile = outcomes.agg(*measures)
    share = F.try_divide(F.col("clean_rows").cast("double"), F.col("raw_rows").cast("double"))
    return profile.select(
        *(["month"] if by_month else []),
        "raw_rows",
        "raw_columns",
        "clean_rows",
        share.alias("share_kept"),
        "hourly_rows",
        "zones",
    )


def ingest_profile(trips: DataFrame, raw_columns: int, by_month: bool = False) -> DataFrame:
    """Raw rows, clean rows, share kept, zone-hour rows and distinct zones.

    One scan of the trips: rows are first counted per (month, clean, zone,
    hour), which collapses the table to at most one row per zone-hour, and
    the profile is taken over that small table.
    """
    return profile_from_outcomes(trip_outcomes(trips, by_month), raw_columns, by_month)


def hour_coverage(hourly: DataFrame, months: list[str]) -> DataFrame:
    """Hours with a row within each calendar month of ``months``, for every zone seen in any.

    A zone's counts are gathered in one map by month, which then gives a row
    for each month, silent ones included.
    """
    inside = F.when(month_of(F.col("datetime_hour")) == F.col("month"), 1).otherwise(0)
    by_month = hourly.groupBy("zone_id", "month").agg(F.sum(inside).alias("hours"))
    zones = by_month.groupBy("zone_id").agg(F.map_from_entries(F.collect_list(F.struct("month", "hours"))).alias("hours"))
    rows = zones.select("zone_id", "hours", F.explode(F.array(*[F.lit(m) for m in months]).cast("array<string>")).alias("month"))
    observed = F.coalesce(F.element_at("hours", F.col("month")), F.lit(0))
    total = days_in_month(month_start(F.col("month"))) * 24
    return rows.select(
        "month",
        "zone_id",
        observed.cast("bigint").alias("observed_hours"),
        total.cast("int").alias("month_hours"),
        (observed / total).alias("coverage"),
    )
