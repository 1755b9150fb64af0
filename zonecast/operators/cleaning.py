"""Cleaning rules for trip records.

A trip is clean when its pickup time, drop-off time and pickup zone are
present, it lasted more than 0 and less than 240 minutes (fractions of a
second counted, both ends excluded), and its distance is greater than 0. A
null or NaN distance fails. Rejected rows carry the first rule they fail.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonecast.functions.time import floor_to_hour, minutes_between

# Cleaning bounds: trip duration in minutes (both ends excluded) and distance
# in miles (must be greater).
MIN_DURATION_MIN = 0.0
MAX_DURATION_MIN = 240.0
MIN_DISTANCE = 0.0

MISSING_FIELD = "missing_field"
BAD_DURATION = "bad_duration"
BAD_DISTANCE = "bad_distance"
UNPARSEABLE_TIME = "unparseable_time"


def duration_ok(duration_min: Column, lo: float = MIN_DURATION_MIN, hi: float = MAX_DURATION_MIN) -> Column:
    return (duration_min > F.lit(lo)) & (duration_min < F.lit(hi))


def distance_ok(distance: Column, lo: float = MIN_DISTANCE) -> Column:
    """Null and NaN fail (in Spark NaN compares greater than every number)."""
    return distance.isNotNull() & ~F.isnan(distance) & (distance > F.lit(lo))


def failed_rule(
    pickup: Column,
    dropoff: Column,
    zone: Column,
    distance: Column,
    duration_min: Column,
) -> Column:
    """The first rule a row fails, or null when it is clean."""
    return (
        F.when(pickup.isNull() | dropoff.isNull() | zone.isNull(), F.lit(MISSING_FIELD))
        .when(~duration_ok(duration_min), F.lit(BAD_DURATION))
        .when(~distance_ok(distance), F.lit(BAD_DISTANCE))
    )


def drop_incomplete_trips(trips: DataFrame) -> DataFrame:
    """Drop rows without a pickup time, a drop-off time or a pickup zone."""
    return trips.dropna(subset=["tpep_pickup_datetime", "tpep_dropoff_datetime", "PULocationID"])


def filter_duration(trips: DataFrame, lo: float = MIN_DURATION_MIN, hi: float = MAX_DURATION_MIN) -> DataFrame:
    """Keep trips lasting more than ``lo`` and less than ``hi`` minutes."""
    duration = minutes_between(F.col("tpep_pickup_datetime"), F.col("tpep_dropoff_datetime"))
    return trips.where(duration_ok(duration, lo, hi))


def filter_distance(trips: DataFrame, lo: float = MIN_DISTANCE) -> DataFrame:
    """Keep trips longer than ``lo`` miles; null and NaN distances fail."""
    return trips.where(distance_ok(F.col("trip_distance"), lo))


def with_cleaning(trips: DataFrame) -> DataFrame:
    """Add ``duration_min`` and ``reason`` (null for clean rows)."""
    pickup = F.col("tpep_pickup_datetime")
    dropoff = F.col("tpep_dropoff_datetime")
    duration = minutes_between(pickup, dropoff)
    return trips.withColumn("duration_min", duration).withColumn(
        "reason",
        failed_rule(pickup, dropoff, F.col("PULocationID"), F.col("trip_distance"), F.col("duration_min")),
    )


def clean_condition(trips: DataFrame) -> Column:
    """Filter keeping clean rows, written so the null tests reach the scan."""
    pickup = F.col("tpep_pickup_datetime")
    dropoff = F.col("tpep_dropoff_datetime")
    return (
        pickup.isNotNull()
        & dropoff.isNotNull()
        & F.col("PULocationID").isNotNull()
        & distance_ok(F.col("trip_distance"))
        & duration_ok(minutes_between(pickup, dropoff))
    )


def clean_trips(trips: DataFrame) -> DataFrame:
    """Every clean trip with ``zone_id``, ``duration_min`` and ``datetime_hour``.

    Repeated rows stay repeated; pickups outside the file's month are kept.
    """
    pickup = F.col("tpep_pickup_datetime")
    dropoff = F.col("tpep_dropoff_datetime")
    return trips.where(clean_condition(trips)).select(
        "VendorID",
        pickup.alias("tpep_pickup_datetime"),
        dropoff.alias("tpep_dropoff_datetime"),
        F.col("PULocationID").alias("zone_id"),
        "trip_distance",
        minutes_between(pickup, dropoff).alias("duration_min"),
        floor_to_hour(pickup).alias("datetime_hour"),
    )


def rejected_trips(trips: DataFrame) -> DataFrame:
    """Every row the cleaning drops, with the first rule it fails."""
    return (
        with_cleaning(trips)
        .where(F.col("reason").isNotNull())
        .select(
            "VendorID",
            "tpep_pickup_datetime",
            "tpep_dropoff_datetime",
            "PULocationID",
            "trip_distance",
            "reason",
        )
    )
