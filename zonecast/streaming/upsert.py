"""Merge clean feed trips into a month's hourly table, then refresh its features.

Merged record ids are kept in a ledger, partitioned by month, together with
the zone and hour they were counted in. A merge appends only records whose id
is not in the ledger yet (an anti join), and the month's merged hourly table
is then built as the stored hourly counts plus the ledger's counts. The order
makes the merge safe to repeat: a rerun finds nothing new and builds the same
table, and a stop between the two steps is repaired by the next run. Merged
months have tables of their own, which jobs over the trip files leave alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecast import schemas
from zonecast.functions.time import month_of
from zonecast.operators import demand
from zonecast.plans import features as feature_jobs
from zonecast.plans import ingest
from zonecast.plans.sql_parts import FEATURE_COLUMNS, FEATURE_CTES, FEED_CTES, MONTH, hourly
from zonecast.plans.workspace import DEFAULT_MONTH, MERGED_FEATURES, MERGED_HOURLY, Workspace
from zonecast.sources.inputs import read_feed
from zonecast.sources.store import path_exists
from zonecast.streaming import feed as ops

LEDGER = "merged_feed_records"
LEDGER_SCHEMA = "record_id bigint, zone_id int, datetime_hour timestamp_ntz, month string"


def clean_feed_for_month(feed: DataFrame, month: str) -> DataFrame:
    """Clean first deliveries whose pickup falls in calendar month ``month``."""
    clean = ops.clean_records(ops.with_feed_checks(ops.first_delivery_static(feed)))
    return clean.where(month_of(F.col("datetime_hour")) == F.lit(month)).select("record_id", "zone_id", "datetime_hour")


def ledger(ws: Workspace, month: str) -> DataFrame:
    path = ws.store.path(LEDGER)
    if not path_exists(ws.spark, path):
        return ws.spark.createDataFrame([], LEDGER_SCHEMA).drop("month")
    return ws.spark.read.schema(LEDGER_SCHEMA).parquet(path).where(F.col("month") == F.lit(month)).drop("month")


def merge_feed(ws: Workspace, month: str, feed: DataFrame) -> DataFrame:
    """Merge ``feed`` into month ``month``; returns the month's hourly rows."""
    candidates = clean_feed_for_month(feed, month)
    new = candidates.join(ledger(ws, month), on="record_id", how="left_anti")
    (
        new.withColumn("month", F.lit(month))
        .write.mode("append")
        .partitionBy("month")
        .parquet(ws.store.path(LEDGER))
    )
    merged_counts = demand.hourly_demand(ledger(ws, month))
    trip_counts = ingest.ensure_hourly(ws, month).select("zone_id", "datetime_hour", "pickups")
    combined = (
        trip_counts.unionByName(merged_counts)
        .groupBy("zone_id", "datetime_hour")
        .agg(F.sum("pickups").cast("bigint").alias("pickups"))
    )
    labelled = demand.with_zone_labels(combined, ws.zones).select(
        "zone_id", "datetime_hour", "pickups", "borough", "zone_name"
    )
    ws.store.write_month(labelled, MERGED_HOURLY, month)
    return ws.store.read_month(MERGED_HOURLY, month, schemas.HOURLY)


def touched_zones(ws: Workspace, month: str) -> DataFrame:
    """Zones whose hourly rows merges have changed in month ``month``."""
    return ledger(ws, month).select("zone_id").distinct()


def refresh_features(ws: Workspace, month: str) -> DataFrame:
    """Month ``month``'s features over the merged counts.

    Series are per zone, so rebuilding only the zones the merges touched and
    taking the others from the feature table equals a full rebuild.
    """
    zones = touched_zones(ws, month)
    hourly = ws.store.read_month(MERGED_HOURLY, month, schemas.HOURLY)
    rebuilt = feature_jobs.feature_rows(hourly.join(zones, on="zone_id", how="left_semi"))
    kept = feature_jobs.ensure_features(ws, month).join(zones, on="zone_id", how="left_anti")
    ws.store.write_month(rebuilt.unionByName(kept).drop("month"), MERGED_FEATURES, month)
    return ws.store.read_month(MERGED_FEATURES, month, schemas.FEATURES)


# Queries -------------------------------------------------------------------


def hourly_demand_upsert(spark: SparkSession, source: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """Month ``month``'s hourly table after merging the feed's clean trips."""
    ws = Workspace(spark, source)
    merged = merge_feed(ws, month, read_feed(spark, ws.feed_path))
    return merged.checkpoint(eager=True)


def incremental_feature_refresh(spark: SparkSession, source: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """Month ``month``'s features refreshed after the feed merge."""
    ws = Workspace(spark, source)
    merge_feed(ws, month, read_feed(spark, ws.feed_path))
    return refresh_features(ws, month).checkpoint(eager=True)


# Result SQL (DuckDB) ------------------------------------------------------

_MERGED = f"""WITH {hourly(MONTH)}, {FEED_CTES},
feed_counts AS (
  SELECT zone_id, datetime_hour, count(*)::BIGINT AS pickups FROM clean
  WHERE strftime(datetime_hour, '%Y-%m') = '{MONTH}' GROUP BY ALL),
merged_counts AS (
  SELECT zone_id, datetime_hour, sum(pickups)::BIGINT AS pickups
  FROM (SELECT zone_id, datetime_hour, pickups FROM hourly UNION ALL SELECT * FROM feed_counts) GROUP BY ALL),
merged AS (
  SELECT '{MONTH}' AS month, m.zone_id, m.datetime_hour, m.pickups, z.borough, z.zone_name
  FROM merged_counts m LEFT JOIN zones z USING (zone_id))"""

HOURLY_DEMAND_UPSERT_SQL = f"{_MERGED} SELECT * FROM merged"

INCREMENTAL_FEATURE_REFRESH_SQL = (
    f"{_MERGED}, {FEATURE_CTES.replace('FROM hourly', 'FROM merged')} SELECT {FEATURE_COLUMNS} FROM features"
)
