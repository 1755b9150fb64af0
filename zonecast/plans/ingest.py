"""Monthly ETL: trip file -> clean trips -> hourly counts per zone, with labels.

Each function takes the Spark session and the folder holding the input
tables; the month is a parameter (``yyyy-MM``, the ``source_month`` of the
monthly file). Jobs write month-partitioned stage tables under the
workspace root and return what they wrote, read back from the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecast import schemas
from zonecast.operators import cleaning, demand
from zonecast.plans import markers
from zonecast.plans.sql_parts import CLEAN_RULE, DURATION, MONTH, ZONES, hourly
from zonecast.plans.workspace import DEFAULT_MONTH, HOURLY, INGEST_PROFILE, Workspace
from zonecast.sources.inputs import raw_column_count, read_trips

def month_trips(ws: Workspace, month: str) -> DataFrame:
    return read_trips(ws.spark, ws.trips_path, month)


def hourly_for_month(ws: Workspace, month: str) -> DataFrame:
    """Month ``month``'s hourly rows with labels, not yet written."""
    clean = cleaning.clean_trips(month_trips(ws, month))
    hourly = demand.with_zone_labels(demand.hourly_demand(clean), ws.zones)
    return hourly.select(
        F.lit(month).alias("month"), "zone_id", "datetime_hour", "pickups", "borough", "zone_name"
    )


def run_hourly_demand(ws: Workspace, month: str) -> DataFrame:
    """Write month ``month`` of the hourly table and of the ingest profile.

    Both come from one scan of the month's trips (see
    ``demand.trip_outcomes``); the per zone-hour outcome table is cached for
    the two writes.
    """
    outcomes = demand.trip_outcomes(month_trips(ws, month)).persist()
    try:
        hourly = demand.with_zone_labels(demand.hourly_from_outcomes(outcomes), ws.zones)
        ws.store.write_month(hourly.select("zone_id", "datetime_hour", "pickups", "borough", "zone_name"), HOURLY, month)
        profile = demand.profile_from_outcomes(outcomes, raw_column_count(ws.spark, ws.trips_path))
        ws.store.write_month(profile, INGEST_PROFILE, month)
    finally:
        outcomes.unpersist()
    markers.write_marker(ws, HOURLY, month, markers.trips_inputs(ws, month))
    return ws.store.read_month(HOURLY, month, schemas.HOURLY)


def ensure_hourly(ws: Workspace, month: str) -> DataFrame:
    """Month ``month``'s hourly rows, rebuilt only when its inputs changed."""
    if markers.is_current(ws, HOURLY, month, markers.trips_inputs(ws, month)):
        return ws.store.read_month(HOURLY, month, schemas.HOURLY)
    return run_hourly_demand(ws, month)


def trip_months(ws: Workspace) -> list[str]:
    """The monthly files the trips came in, in order; a scan of that one column."""
    rows = read_trips(ws.spark, ws.trips_path).select("source_month").where("source_month is not null").distinct().collect()
    return sorted(r["source_month"] for r in rows)


def write_all_months_hourly(ws: Workspace) -> list[str]:
    """Bring every month of the hourly table up to date in one job; returns the months.

    Only months whose trip or zone files have changed are counted again. A
    month left without a clean trip is stored empty.
    """
    months = trip_months(ws)
    expected = markers.trips_inputs_by_month(ws, months)
    outdated = markers.outdated(ws, HOURLY, expected)
    if outdated:
        trips = read_trips(ws.spark, ws.trips_path).where(F.col("source_month").isin(outdated))
        outcomes = demand.trip_outcomes(trips, by_month=True).persist()
        try:
            hourly = demand.with_zone_labels(demand.hourly_from_outcomes(outcomes, keys=("month",)), ws.zones)
            ws.store.write_months(hourly.select(*schemas.HOURLY.names), HOURLY, outdated)
            profile = demand.profile_from_outcomes(outcomes, raw_column_count(ws.spark, ws.trips_path), by_month=True)
            ws.store.write_months(profile, INGEST_PROFILE, outdated)
        finally:
            outcomes.unpersist()
        for month in outdated:
            markers.write_marker(ws, HOURLY, month, expected[month])
    return months


def stored_hourly(ws: Workspace, months: list[str]) -> DataFrame:
    """The stored hourly rows of ``months``."""
    return ws.store.read(HOURLY, schemas.HOURLY).where(F.col("month").isin(months))


def profile_for_month(ws: Workspace, month: str) -> DataFrame:
    profile = demand.ingest_profile(month_trips(ws, month), raw_column_count(ws.spark, ws.trips_path))
    return profile.select(F.lit(month).alias("month"), *profile.columns)


# Queries -------------------------------------------------------------------


def zone_lookup(spark: SparkSession, source: str) -> DataFrame:
    """The zone lookup: renamed columns, 'N/A' as null, identical lines once."""
    return Workspace(spark, source).zones


def clean_trips(spark: SparkSession, source: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """Every clean trip of a month's file with its duration and pickup hour."""
    return cleaning.clean_trips(month_trips(Workspace(spark, source), month))


def rejected_trips(spark: SparkSession, source: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """Every row of a month's file that the cleaning drops, with its rule."""
    return cleaning.rejected_trips(month_trips(Workspace(spark, source), month))


def ingest_profile(spark: SparkSession, source: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """One-row ingest profile of a month's file."""
    return profile_for_month(Workspace(spark, source), month)


def ingest_profile_all_months(spark: SparkSession, source: str) -> DataFrame:
    """The ingest profile of every monthly file, computed in one job."""
    ws = Workspace(spark, source)
    trips = read_trips(spark, ws.trips_path)
    return demand.ingest_profile(trips, raw_column_count(spark, ws.trips_path), by_month=True)


def hourly_demand_job(spark: SparkSession, source: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """Monthly ETL: count clean trips per zone and hour, label, write month ``month``."""
    return run_hourly_demand(Workspace(spark, source), month)


def all_months_hourly_demand(spark: SparkSession, source: str) -> DataFrame:
    """Hourly demand of every monthly file, written by month in one job."""
    ws = Workspace(spark, source)
    return stored_hourly(ws, write_all_months_hourly(ws))


def zone_hour_coverage_all_months(spark: SparkSession, source: str) -> DataFrame:
    """How many hours of each monthly file's month have a clean trip, per zone.

    Zones seen in any month have a row in every month, 0 where they were silent.
    """
    ws = Workspace(spark, source)
    months = write_all_months_hourly(ws)
    return demand.hour_coverage(stored_hourly(ws, months), months)


def stage_month_rewrite(spark: SparkSession, source: str, months: tuple[str, ...] = ("2025-03", "2025-04", "2025-04")) -> DataFrame:
    """Write the hourly table month by month, rewriting one month, and read it back.

    Each write overwrites only its own month, so the result holds every month
    once whatever the order or repetition of the writes.
    """
    ws = Workspace(spark, source)
    for month in months:
        run_hourly_demand(ws, month)
    return ws.store.read(HOURLY, schemas.HOURLY)


# Result SQL (DuckDB) ------------------------------------------------------


ZONE_LOOKUP_SQL = f"WITH {ZONES} SELECT * FROM zones"

CLEAN_TRIPS_SQL = f"""
SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID AS zone_id, trip_distance,
       {DURATION} AS duration_min, date_trunc('hour', tpep_pickup_datetime) AS datetime_hour
FROM taxi_trips WHERE source_month = '{MONTH}' AND {CLEAN_RULE}"""

REJECTED_TRIPS_SQL = f"""
SELECT * FROM (
  SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, trip_distance,
    CASE
      WHEN tpep_pickup_datetime IS NULL OR tpep_dropoff_datetime IS NULL OR PULocationID IS NULL THEN 'missing_field'
      WHEN NOT ({DURATION} > 0 AND {DURATION} < 240) THEN 'bad_duration'
      WHEN trip_distance IS NULL OR trip_distance::VARCHAR = 'nan' OR NOT trip_distance > 0 THEN 'bad_distance'
    END AS reason
  FROM taxi_trips WHERE source_month = '{MONTH}')
WHERE reason IS NOT NULL"""

_PROFILE = f"""
  SELECT source_month AS month, count(*)::BIGINT AS raw_rows, 15 AS raw_columns,
         count(*) FILTER (WHERE {CLEAN_RULE})::BIGINT AS clean_rows,
         count(*) FILTER (WHERE {CLEAN_RULE}) / count(*) AS share_kept,
         count(DISTINCT CASE WHEN {CLEAN_RULE} THEN (PULocationID, date_trunc('hour', tpep_pickup_datetime)) END)::BIGINT
           AS hourly_rows,
         count(DISTINCT CASE WHEN {CLEAN_RULE} THEN PULocationID END)::BIGINT AS zones
  FROM taxi_trips"""

INGEST_PROFILE_SQL = f"{_PROFILE} WHERE source_month = '{MONTH}' GROUP BY source_month"

INGEST_PROFILE_ALL_MONTHS_SQL = f"{_PROFILE} GROUP BY source_month"

HOURLY_DEMAND_JOB_SQL = f"WITH {hourly(MONTH)} SELECT * FROM hourly"

ALL_MONTHS_HOURLY_DEMAND_SQL = f"WITH {hourly(None)} SELECT * FROM hourly"

STAGE_MONTH_REWRITE_SQL = ALL_MONTHS_HOURLY_DEMAND_SQL

ZONE_HOUR_COVERAGE_ALL_MONTHS_SQL = f"""WITH {hourly(None)},
months AS (
  SELECT source_month AS month, 24 * date_diff('day', (source_month || '-01')::DATE, (source_month || '-01')::DATE + INTERVAL 1 MONTH) AS hours
  FROM taxi_trips GROUP BY source_month)
SELECT m.month, z.zone_id, count(h.zone_id)::BIGINT AS observed_hours, m.hours::INT AS month_hours, count(h.zone_id) / m.hours AS coverage
FROM months m CROSS JOIN (SELECT DISTINCT zone_id FROM hourly) z
LEFT JOIN hourly h ON h.month = m.month AND h.zone_id = z.zone_id AND strftime(h.datetime_hour, '%Y-%m') = m.month
GROUP BY m.month, z.zone_id, m.hours"""
