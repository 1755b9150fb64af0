"""Structured Streaming job over the trip feed.

One query reads the feed as a stream of Parquet files with the declared feed
schema, keeps each record's first delivery (a streaming aggregation per
record_id, state in the state store, update output mode) and hands every
micro-batch's new records to a sink that writes, for that batch:

- ``clean``: clean records with parsed times, duration and pickup hour;
- ``rejected``: the quarantine, raw time texts kept, with the failed rule;
- ``counts``: running counts per zone and hour, a table updated by key;
- ``late``: clean records that arrived after their hour was final;
- ``on_time_counts``: on-time records counted per zone and hour;
- ``pending``: on-time counts of zone-hours not final yet, after the batch;
- ``final``: zone-hours that became final in the batch, emitted once.

Every table but the counts is partitioned by ``batch_id`` and a batch
overwrites only its own partition, so a batch replayed after a failure replaces
its earlier attempt. The counts come last: their commit record says that the
batch is complete and carries the little that the next one needs to know. With
the query checkpoint, the output is exactly once. A zone-hour is final once the feed has delivered a record more
than 24 hours after the hour ends: the feed arrives in ``received_at`` order,
so no later record can still be on time for it.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecast.operators.demand import with_zone_labels
from zonecast.plans.sql_parts import FEED_CTES, ZONES
from zonecast.plans.workspace import Workspace
from zonecast.functions.time import hours_between, ntz_literal
from zonecast.sources.inputs import read_feed, read_feed_stream
from zonecast.sources.keyed_table import KeyedCounts
from zonecast.sources.store import path_exists
from zonecast.streaming import feed as ops

STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
IN_MEMORY_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

TABLES = ("clean", "rejected", "counts", "late", "on_time_counts", "pending", "final")

# The stream's state has at most this many partitions. Every task that touches the state reports a metric
# for each of them, so what Spark's driver receives grows with the square of their number.
STATE_PARTITIONS = 200
PARTITIONS_CONF = "spark.sql.shuffle.partitions"

# A backlog is split into batches of this many files.
FILES_PER_BATCH = 200


@dataclass(frozen=True)
class FeedPaths:
    root: str

    def table(self, name: str) -> str:
        return f"{self.root}/{name}"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"


def feed_paths(ws: Workspace) -> FeedPaths:
    return FeedPaths(ws.path("streams", "feed"))


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    (
        df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


def _read_batch(spark: SparkSession, path: str, batch_id: int, schema: str) -> DataFrame:
    """What :func:`_write_batch` stored for a batch; a batch without rows has no folder."""
    folder = f"{path}/batch_id={batch_id}"
    if not path_exists(spark, folder):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(folder)


def keyed_counts(spark: SparkSession, paths: FeedPaths) -> KeyedCounts:
    """The running counts. A day's hours share a bucket, since most records of a batch are of few days."""
    day = F.to_date("datetime_hour")
    return KeyedCounts(spark, paths.table("counts"), COUNTS_SCHEMA, "pickups", day)


class FeedSink:
    """``foreachBatch`` sink writing every feed table for one micro-batch.

    The on-time counts of hours that are not final yet go from batch to batch
    (``pending``, at most 25 hours of zone-hours). The commit record of the
    running counts, written last, names the latest arrival time seen and the
    batch whose ``pending`` partition is current (null when no hour is open),
    so a batch reads one small file and at most one pending partition.

    Only the clean and the rejected records are written from the batch itself;
    everything else is worked out from these two tables. Every task that reads
    the batch, even from memory, reports one metric per partition of the
    stream's state to Spark's driver.
    """

    def __init__(self, spark: SparkSession, paths: FeedPaths):
        self.paths = paths
        self.counts = keyed_counts(spark, paths)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        before = self.counts.committed()
        if before["update"] is not None and batch_id <= before["update"]:
            return
        checked = ops.with_feed_checks(ops.new_in_batch(batch)).persist()
        clean_path, rejected_path = self.paths.table("clean"), self.paths.table("rejected")
        _write_batch(ops.clean_records(checked), clean_path, batch_id)
        _write_batch(ops.rejected_records(checked), rejected_path, batch_id)
        checked.unpersist()
        clean = _read_batch(spark, clean_path, batch_id, CLEAN_SCHEMA)
        rejected = _read_batch(spark, rejected_path, batch_id, REJECTED_SCHEMA)
        _write_batch(ops.late_records(clean), self.paths.table("late"), batch_id)
        on_time_counts = ops.zone_hour_counts(clean.where(ops.is_on_time(clean)))
        _write_batch(on_time_counts, self.paths.table("on_time_counts"), batch_id)

        arrivals = clean.select("received_at").unionByName(rejected.select("received_at"))
        seen = [arrivals.agg(F.max("received_at")).first()[0], before["note"].get("latest_received_at")]
        latest = max((t if isinstance(t, datetime) else datetime.fromisoformat(t) for t in seen if t), default=None)
        still_open = self._emit_final(spark, batch_id, on_time_counts, latest, before["note"].get("pending_batch"))
        note = {"latest_received_at": latest and latest.isoformat(), "pending_batch": batch_id if still_open else None}
        self.counts.add(ops.zone_hour_counts(clean), batch_id, note)

    def _emit_final(self, spark: SparkSession, batch_id: int, on_time_counts: DataFrame, latest, pending_batch) -> bool:
        """Emit zone-hours whose deadline has passed; keep the rest pending.

        Returns whether any hour stays open.
        """
        if pending_batch is not None:
            pending = spark.read.parquet(f"{self.paths.table('pending')}/batch_id={pending_batch}")
            on_time_counts = pending.unionByName(on_time_counts)
        combined = (
            on_time_counts.groupBy("zone_id", "datetime_hour")
            .agg(F.sum("pickups").cast("bigint").alias("pickups"))
            .persist()
        )
        if latest is None:
            is_final = F.lit(False)
        else:
            is_final = ops.final_deadline(F.col("datetime_hour")) < ntz_literal(latest)
        _write_batch(combined.where(is_final), self.paths.table("final"), batch_id)
        open_hours = combined.where(~is_final).persist()
        _write_batch(open_hours, self.paths.table("pending"), batch_id)
        still_open = open_hours.limit(1).count() > 0
        open_hours.unpersist()
        combined.unpersist()
        return still_open


def run_feed_stream(ws: Workspace, feed_path: str | None = None, max_files_per_trigger: int = FILES_PER_BATCH):
    """Start (or resume from its checkpoint) the feed stream and run it to the end.

    Uses the ``availableNow`` trigger: every file present is processed, in
    as many micro-batches as the source limits allow, and the query stops.
    Started again later, it resumes from the checkpoint and processes only
    new files.
    """
    spark = ws.spark
    paths = feed_paths(ws)
    stream = ops.first_delivery_stream(read_feed_stream(spark, feed_path or ws.feed_path, max_files_per_trigger))
    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(FeedSink(spark, paths))
        .option("checkpointLocation", paths.checkpoint)
        .trigger(availableNow=True)
    )
    # The per-record state grows with the feed: keep it in RocksDB (on local
    # disk, checkpointed) rather than in executor memory, unless the session
    # names another provider. A resumed query keeps the provider recorded in
    # its checkpoint, and its number of partitions.
    provider, partitions = spark.conf.get(STATE_STORE_CONF), spark.conf.get(PARTITIONS_CONF)
    if provider == IN_MEMORY_STATE_STORE:
        spark.conf.set(STATE_STORE_CONF, ROCKSDB_STATE_STORE)
    spark.conf.set(PARTITIONS_CONF, min(int(partitions), STATE_PARTITIONS))
    try:
        query = writer.start()
    finally:
        spark.conf.set(STATE_STORE_CONF, provider)
        spark.conf.set(PARTITIONS_CONF, partitions)
    query.awaitTermination()
    return paths


def read_table(ws: Workspace, paths: FeedPaths, name: str, schema: str) -> DataFrame:
    path = paths.table(name)
    if not path_exists(ws.spark, path):
        return ws.spark.createDataFrame([], schema)
    return ws.spark.read.parquet(path).drop("batch_id")


CLEAN_SCHEMA = (
    "record_id bigint, received_at timestamp_ntz, tpep_pickup_datetime timestamp_ntz, "
    "tpep_dropoff_datetime timestamp_ntz, zone_id int, trip_distance double, duration_min double, "
    "datetime_hour timestamp_ntz"
)
REJECTED_SCHEMA = (
    "record_id bigint, received_at timestamp_ntz, tpep_pickup_datetime string, "
    "tpep_dropoff_datetime string, PULocationID int, trip_distance double, reason string"
)
COUNTS_SCHEMA = "zone_id int, datetime_hour timestamp_ntz, pickups bigint"
LATE_SCHEMA = "record_id bigint, zone_id int, datetime_hour timestamp_ntz, received_at timestamp_ntz, hours_late double"


def open_hours(ws: Workspace, paths: FeedPaths) -> DataFrame | None:
    """On-time counts of the zone-hours not final yet, or ``None`` when none is open."""
    pending_batch = keyed_counts(ws.spark, paths).committed()["note"].get("pending_batch")
    if pending_batch is None:
        return None
    return ws.spark.read.parquet(f"{paths.table('pending')}/batch_id={pending_batch}")


def final_counts(ws: Workspace, paths: FeedPaths) -> DataFrame:
    """On-time counts per zone-hour: the emitted final hours plus the open ones."""
    counts = read_table(ws, paths, "final", COUNTS_SCHEMA)
    still_open = open_hours(ws, paths)
    if still_open is not None:
        counts = counts.unionByName(still_open)
    # A record delivered out of arrival order after its hour was emitted is
    # emitted again as a correction; summing keeps one count per zone-hour.
    return counts.groupBy("zone_id", "datetime_hour").agg(F.sum("pickups").cast("bigint").alias("pickups"))


def running_counts(ws: Workspace, paths: FeedPaths) -> DataFrame:
    """Clean records so far per zone and hour, one row each."""
    return keyed_counts(ws.spark, paths).read()


# Queries -------------------------------------------------------------------


def stream_clean_trips(spark: SparkSession, source: str) -> DataFrame:
    """Clean feed records, each once from its first delivery."""
    ws = Workspace(spark, source)
    paths = run_feed_stream(ws)
    return read_table(ws, paths, "clean", CLEAN_SCHEMA).select(*[c.split()[0] for c in CLEAN_SCHEMA.split(", ")])


def rejected_feed_records(spark: SparkSession, source: str) -> DataFrame:
    """The feed's quarantine: records that fail a rule, with the first rule failed."""
    ws = Workspace(spark, source)
    paths = run_feed_stream(ws)
    return read_table(ws, paths, "rejected", REJECTED_SCHEMA)


def stream_hourly_demand(spark: SparkSession, source: str) -> DataFrame:
    """Running pickup counts per zone and hour from the feed, with labels."""
    ws = Workspace(spark, source)
    paths = run_feed_stream(ws)
    labelled = with_zone_labels(running_counts(ws, paths), ws.zones)
    return labelled.select("zone_id", "datetime_hour", "pickups", "borough", "zone_name")


def stream_hourly_demand_final(spark: SparkSession, source: str) -> DataFrame:
    """Counts of on-time records per zone and hour after the whole feed is read.

    Hours already final were emitted once to the ``final`` table; hours still
    open at the end of the feed are included with their on-time count.
    """
    ws = Workspace(spark, source)
    paths = run_feed_stream(ws)
    return final_counts(ws, paths)


def late_feed_records(spark: SparkSession, source: str) -> DataFrame:
    """Clean records that arrived too late for their hour's final count."""
    ws = Workspace(spark, source)
    paths = run_feed_stream(ws)
    return read_table(ws, paths, "late", LATE_SCHEMA)


LATENESS_BUCKETS = ((1.0, "under_1h"), (6.0, "1h_to_6h"), (24.0, "6h_to_24h"))
LATEST_BUCKET = "over_24h"


def feed_lateness_profile(spark: SparkSession, source: str) -> DataFrame:
    """How late clean feed records arrive, per pickup day: to size the lateness limit.

    Each record counts once, from its first delivery. Lateness is the time
    from the end of the pickup hour to the arrival, in hours; records over
    24 hours late are the ones the final hourly counts leave out.
    """
    ws = Workspace(spark, source)
    feed = read_feed(spark, ws.feed_path)
    clean = ops.clean_records(ops.with_feed_checks(ops.first_delivery_static(feed)))
    hour_end = F.col("datetime_hour") + F.make_dt_interval(F.lit(0), F.lit(1))
    late = hours_between(hour_end, F.col("received_at"))
    bucket = F.lit(LATEST_BUCKET)
    for limit, name in reversed(LATENESS_BUCKETS):
        bucket = F.when(late <= F.lit(limit), F.lit(name)).otherwise(bucket)
    return clean.groupBy(F.to_date("datetime_hour").alias("pickup_date"), bucket.alias("lateness")).agg(
        F.count(F.lit(1)).cast("bigint").alias("records"),
        F.max(late).alias("max_hours_late"),
    )


# Result SQL (DuckDB) ------------------------------------------------------

_FEED = f"WITH {ZONES}, {FEED_CTES}"

STREAM_CLEAN_TRIPS_SQL = f"{_FEED} SELECT * FROM clean"

REJECTED_FEED_RECORDS_SQL = f"""{_FEED}
SELECT record_id, received_at, pickup_text AS tpep_pickup_datetime, dropoff_text AS tpep_dropoff_datetime,
       PULocationID, trip_distance, reason
FROM checked WHERE reason IS NOT NULL"""

STREAM_HOURLY_DEMAND_SQL = f"""{_FEED}
SELECT c.zone_id, c.datetime_hour, c.pickups, z.borough, z.zone_name
FROM (SELECT zone_id, datetime_hour, count(*)::BIGINT AS pickups FROM clean GROUP BY ALL) c
LEFT JOIN zones z USING (zone_id)"""

_ON_TIME = "received_at <= datetime_hour + INTERVAL 25 HOUR"

STREAM_HOURLY_DEMAND_FINAL_SQL = f"""{_FEED}
SELECT zone_id, datetime_hour, count(*)::BIGINT AS pickups FROM clean WHERE {_ON_TIME} GROUP BY ALL"""

LATE_FEED_RECORDS_SQL = f"""{_FEED}
SELECT record_id, zone_id, datetime_hour, received_at,
       (epoch_us(received_at) - epoch_us(datetime_hour + INTERVAL 1 HOUR))::DOUBLE / 3600000000.0 AS hours_late
FROM clean WHERE NOT ({_ON_TIME})"""

FEED_LATENESS_PROFILE_SQL = f"""{_FEED},
aged AS (
  SELECT *, (epoch_us(received_at) - epoch_us(datetime_hour + INTERVAL 1 HOUR))::DOUBLE / 3600000000.0 AS late
  FROM clean)
SELECT datetime_hour::DATE AS pickup_date,
       CASE WHEN late <= 1 THEN 'under_1h' WHEN late <= 6 THEN '1h_to_6h' WHEN late <= 24 THEN '6h_to_24h'
            ELSE 'over_24h' END AS lateness,
       count(*)::BIGINT AS records, max(late) AS max_hours_late
FROM aged GROUP BY ALL"""
