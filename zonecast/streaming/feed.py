"""Operators over trip-feed records: first delivery, parsing, rules, lateness.

A feed record may be delivered more than once; every delivery carries the
same fields except ``received_at``. The record counts once, with the fields
and arrival time of its first delivery.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonecast.functions.time import floor_to_hour, hours_between, minutes_between, parse_time_text
from zonecast.operators.cleaning import (
    BAD_DISTANCE,
    BAD_DURATION,
    MISSING_FIELD,
    UNPARSEABLE_TIME,
    distance_ok,
    duration_ok,
)

# A zone-hour is final this long after the hour starts (24 hours after it ends).
FINAL_AFTER_HOURS = 25


def first_delivery_static(feed: DataFrame) -> DataFrame:
    """Each record_id once, from its earliest delivery (a batch table)."""
    first = feed.groupBy("record_id").agg(
        F.min_by(F.struct(*[c for c in feed.columns if c != "record_id"]), "received_at").alias("d")
    )
    return first.select("record_id", "d.*")


def first_delivery_stream(feed: DataFrame) -> DataFrame:
    """Streaming form of :func:`first_delivery_static`, for update output mode.

    A streaming aggregation per record_id keeps, in Spark's state store, the
    earliest delivery and the first and last micro-batch time the record was
    seen (``current_timestamp`` is the batch time, fixed per batch and replayed
    from the offset log after a failure). In update mode every record touched
    by a batch is emitted; :func:`new_in_batch` keeps those whose first sight
    is this batch, so each record leaves the stream exactly once, with its
    earliest delivery even when several deliveries share a batch.
    """
    fields = [c for c in feed.columns if c != "record_id"]
    return (
        feed.withColumn("_seen_at", F.current_timestamp())
        .groupBy("record_id")
        .agg(
            F.min_by(F.struct(*fields), "received_at").alias("_first"),
            F.min("_seen_at").alias("_first_seen"),
            F.max("_seen_at").alias("_last_seen"),
        )
    )


def new_in_batch(updates: DataFrame) -> DataFrame:
    """Records of an update batch seen for the first time, as feed rows."""
    return updates.where(F.col("_first_seen") == F.col("_last_seen")).select("record_id", "_first.*")


def with_feed_checks(feed: DataFrame) -> DataFrame:
    """Parse the time texts and add ``duration_min`` and ``reason``.

    Rules, first failure wins: a time text that is present but does not
    parse (``unparseable_time``); a missing time or pickup zone
    (``missing_field``); a duration not in (0, 240) minutes
    (``bad_duration``); a distance that is null, NaN or not positive
    (``bad_distance``).
    """
    pickup_text = F.col("tpep_pickup_datetime")
    dropoff_text = F.col("tpep_dropoff_datetime")
    pickup = parse_time_text(pickup_text)
    dropoff = parse_time_text(dropoff_text)
    parsed = feed.withColumns({"pickup_ts": pickup, "dropoff_ts": dropoff})
    parsed = parsed.withColumn("duration_min", minutes_between(F.col("pickup_ts"), F.col("dropoff_ts")))
    unparseable = (pickup_text.isNotNull() & F.col("pickup_ts").isNull()) | (
        dropoff_text.isNotNull() & F.col("dropoff_ts").isNull()
    )
    missing = pickup_text.isNull() | dropoff_text.isNull() | F.col("PULocationID").isNull()
    reason = (
        F.when(unparseable, F.lit(UNPARSEABLE_TIME))
        .when(missing, F.lit(MISSING_FIELD))
        .when(~duration_ok(F.col("duration_min")), F.lit(BAD_DURATION))
        .when(~distance_ok(F.col("trip_distance")), F.lit(BAD_DISTANCE))
    )
    return parsed.withColumn("reason", reason)


def clean_records(checked: DataFrame) -> DataFrame:
    return checked.where(F.col("reason").isNull()).select(
        "record_id",
        "received_at",
        F.col("pickup_ts").alias("tpep_pickup_datetime"),
        F.col("dropoff_ts").alias("tpep_dropoff_datetime"),
        F.col("PULocationID").alias("zone_id"),
        "trip_distance",
        "duration_min",
        floor_to_hour(F.col("pickup_ts")).alias("datetime_hour"),
    )


def rejected_records(checked: DataFrame) -> DataFrame:
    return checked.where(F.col("reason").isNotNull()).select(
        "record_id",
        "received_at",
        "tpep_pickup_datetime",
        "tpep_dropoff_datetime",
        "PULocationID",
        "trip_distance",
        "reason",
    )


def final_deadline(datetime_hour: Column) -> Column:
    return datetime_hour + F.make_dt_interval(F.lit(0), F.lit(FINAL_AFTER_HOURS))


def is_on_time(clean: DataFrame) -> Column:
    """On time: first delivery no later than 24 hours after the hour ends."""
    return F.col("received_at") <= final_deadline(F.col("datetime_hour"))


def late_records(clean: DataFrame) -> DataFrame:
    """Clean records too late for their hour's final count, with hours late."""
    hour_end = F.col("datetime_hour") + F.make_dt_interval(F.lit(0), F.lit(1))
    return clean.where(~is_on_time(clean)).select(
        "record_id",
        "zone_id",
        "datetime_hour",
        "received_at",
        hours_between(hour_end, F.col("received_at")).alias("hours_late"),
    )


def zone_hour_counts(clean: DataFrame) -> DataFrame:
    return clean.groupBy("zone_id", "datetime_hour").agg(F.count(F.lit(1)).alias("pickups"))
