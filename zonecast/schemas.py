"""Declared schemas of the inputs and of the stage tables."""

from __future__ import annotations

from pyspark.sql import types as T

# Trip columns the jobs use; other columns of a trip file are ignored.
TRIP_COLUMNS = T.StructType(
    [
        T.StructField("VendorID", T.IntegerType()),
        T.StructField("tpep_pickup_datetime", T.TimestampNTZType()),
        T.StructField("tpep_dropoff_datetime", T.TimestampNTZType()),
        T.StructField("PULocationID", T.IntegerType()),
        T.StructField("trip_distance", T.DoubleType()),
        T.StructField("source_month", T.StringType()),
    ]
)
# Trip columns whose absence is an error (VendorID is copied when present).
REQUIRED_TRIP_COLUMNS = (
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "PULocationID",
    "trip_distance",
)

ZONE_LOOKUP_RAW = T.StructType(
    [
        T.StructField("LocationID", T.IntegerType()),
        T.StructField("Borough", T.StringType()),
        T.StructField("Zone", T.StringType()),
        T.StructField("service_zone", T.StringType()),
    ]
)

FEED = T.StructType(
    [
        T.StructField("record_id", T.LongType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("VendorID", T.IntegerType()),
        T.StructField("tpep_pickup_datetime", T.StringType()),
        T.StructField("tpep_dropoff_datetime", T.StringType()),
        T.StructField("PULocationID", T.IntegerType()),
        T.StructField("trip_distance", T.DoubleType()),
    ]
)

HOURLY = T.StructType(
    [
        T.StructField("month", T.StringType()),
        T.StructField("zone_id", T.IntegerType()),
        T.StructField("datetime_hour", T.TimestampNTZType()),
        T.StructField("pickups", T.LongType()),
        T.StructField("borough", T.StringType()),
        T.StructField("zone_name", T.StringType()),
    ]
)

FEATURE_COLUMNS = [
    ("hour", T.IntegerType()),
    ("day_of_week", T.IntegerType()),
    ("is_weekend", T.IntegerType()),
    ("hour_of_week", T.IntegerType()),
    ("lag_1", T.DoubleType()),
    ("lag_2", T.DoubleType()),
    ("lag_24", T.DoubleType()),
    ("lag_168", T.DoubleType()),
    ("roll_mean_3", T.DoubleType()),
    ("roll_mean_6", T.DoubleType()),
    ("roll_mean_24", T.DoubleType()),
    ("roll_mean_168", T.DoubleType()),
    ("has_lag_168", T.IntegerType()),
    ("has_roll_168", T.IntegerType()),
]

FEATURES = T.StructType(
    HOURLY.fields + [T.StructField(name, dtype) for name, dtype in FEATURE_COLUMNS]
)

BASELINE_PREDICTIONS = T.StructType(
    [
        T.StructField("month", T.StringType()),
        T.StructField("zone_id", T.IntegerType()),
        T.StructField("datetime_hour", T.TimestampNTZType()),
        T.StructField("pickups", T.LongType()),
        T.StructField("pred", T.DoubleType()),
    ]
)

MODEL_PREDICTIONS = T.StructType(
    [
        T.StructField("month", T.StringType()),
        T.StructField("zone_id", T.IntegerType()),
        T.StructField("zone_name", T.StringType()),
        T.StructField("borough", T.StringType()),
        T.StructField("datetime_hour", T.TimestampNTZType()),
        T.StructField("pickups", T.LongType()),
        T.StructField("pred", T.DoubleType()),
    ]
)

ERRORS_BY_ZONE = T.StructType(
    [
        T.StructField("zone_id", T.IntegerType()),
        T.StructField("n", T.LongType()),
        T.StructField("mae", T.DoubleType()),
        T.StructField("rmse", T.DoubleType()),
        T.StructField("avg_pickups", T.DoubleType()),
        T.StructField("p95_pickups", T.DoubleType()),
        T.StructField("borough", T.StringType()),
        T.StructField("zone_name", T.StringType()),
        T.StructField("service_zone", T.StringType()),
        T.StructField("mae_perc_of_avg", T.DoubleType()),
    ]
)

ERRORS_BY_HOUR = T.StructType(
    [
        T.StructField("day_of_week", T.IntegerType()),
        T.StructField("hour", T.IntegerType()),
        T.StructField("n", T.LongType()),
        T.StructField("mae", T.DoubleType()),
        T.StructField("rmse", T.DoubleType()),
    ]
)


def with_leading(schema: T.StructType, *fields: T.StructField) -> T.StructType:
    """``schema`` with ``fields`` put in front."""
    return T.StructType(list(fields) + list(schema.fields))
