"""Model inputs as a live forecast would have had them.

A forecast for an hour can only count the trips whose records had arrived when
the hour began. Late records change the counts of past hours, so the same past
hour can look different from one forecast to the next. Comparing these features
with those built later from complete counts shows what lateness costs.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecast.functions.time import floor_to_hour, hours_after
from zonecast.operators.features import LAG_OFFSETS, ROLLING_SIZES, WEEKLY, calendar_columns
from zonecast.plans.sql_parts import CALENDAR, FEED_CTES
from zonecast.plans.workspace import Workspace
from zonecast.streaming import feed_jobs

LIVE_FEATURES = "live_features"
HISTORY_COLUMNS = [f"lag_{k}" for k in LAG_OFFSETS] + [f"roll_mean_{k}" for k in ROLLING_SIZES]


def arrivals(clean: DataFrame) -> DataFrame:
    """Clean records per zone, pickup hour and the first whole hour by which they had arrived.

    These counts are all a zone's histories need; their number depends on how
    late records come and not on how many there are.
    """
    received = F.col("received_at")
    whole = floor_to_hour(received)
    known = F.when(received == whole, whole).otherwise(hours_after(whole, F.lit(1)))
    return clean.groupBy("zone_id", "datetime_hour", known.alias("known_from")).agg(F.count(F.lit(1)).alias("records"))


def known_history(zone: pd.DataFrame) -> pd.DataFrame:
    """Each hour of one zone with the features of the counts known when it began.

    Goes through the hours in order and takes in what has arrived since the last one.
    """
    hours, at = np.unique(zone["datetime_hour"].to_numpy(), return_inverse=True)
    order = np.argsort(zone["known_from"].to_numpy(), kind="stable")
    known_from, at_known, records = zone["known_from"].to_numpy()[order], at[order], zone["records"].to_numpy()[order]
    total = np.bincount(at, zone["records"], len(hours)).astype(np.int64)
    known, found = np.zeros(len(hours), np.int64), np.full((len(hours), len(HISTORY_COLUMNS)), np.nan)
    unseen, depth = np.zeros(len(hours), np.int64), np.zeros(len(hours), int)
    taken = missing = 0
    for i, hour in enumerate(hours):
        upto = int(np.searchsorted(known_from, hour, side="right"))
        new, counts = at_known[taken:upto], records[taken:upto]
        np.add.at(known, new, counts)
        # ``missing`` counts the records of earlier hours that are still to come.
        missing -= int(counts[new < i - 1].sum())
        if i:
            missing += int(total[i - 1] - known[i - 1])
        taken, unseen[i] = upto, missing
        reach = WEEKLY
        while (past := known[max(i - reach, 0) : i][known[max(i - reach, 0) : i] > 0]).size < WEEKLY and reach < i:
            reach *= 2
        depth[i] = past.size
        lags = [past[-k] if past.size >= k else np.nan for k in LAG_OFFSETS]
        found[i] = lags + [past[-k:].mean() if past.size >= k else np.nan for k in ROLLING_SIZES]
    rows = pd.DataFrame(found, columns=HISTORY_COLUMNS)
    rows.insert(0, "zone_id", zone["zone_id"].iloc[0])
    rows.insert(1, "datetime_hour", hours)
    rows.insert(2, "pickups", total)
    return rows.assign(unseen_pickups=unseen)[depth >= 24]


def live_features(clean: DataFrame) -> DataFrame:
    """Feature rows of clean feed records, each from the history known at its hour.

    Rows whose history has fewer than 24 hours are left out. ``unseen_pickups``
    counts the records of earlier hours that had not arrived yet.
    """
    schema = "zone_id int, datetime_hour timestamp_ntz, pickups bigint, " + "".join(f"{c} double, " for c in HISTORY_COLUMNS)
    rows = arrivals(clean).groupBy("zone_id").applyInPandas(known_history, schema + "unseen_pickups bigint")
    flags = [F.col(f"{c}_{WEEKLY}").isNotNull().cast("int").alias(f"has_{short}_{WEEKLY}") for c, short in (("lag", "lag"), ("roll_mean", "roll"))]
    return rows.select(
        "zone_id", "datetime_hour", "pickups", *calendar_columns(F.col("datetime_hour")), *HISTORY_COLUMNS, *flags, "unseen_pickups"
    )


# Queries -------------------------------------------------------------------


def live_feature_job(spark: SparkSession, source: str) -> DataFrame:
    """Bring the feed's clean records up to date, then write the live feature table."""
    ws = Workspace(spark, source)
    clean = feed_jobs.read_table(ws, feed_jobs.run_feed_stream(ws), "clean", feed_jobs.CLEAN_SCHEMA)
    live_features(clean).write.mode("overwrite").parquet(ws.path(LIVE_FEATURES))
    return spark.read.parquet(ws.path(LIVE_FEATURES))


# Result SQL (DuckDB) ------------------------------------------------------

_MEANS = ", ".join(f"CASE WHEN count(*) >= {k} THEN avg(n) FILTER (WHERE k <= {k}) END AS roll_mean_{k}" for k in ROLLING_SIZES)
_LAGS = ", ".join(f"(max(n) FILTER (WHERE k = {k}))::DOUBLE AS lag_{k}" for k in LAG_OFFSETS)

LIVE_FEATURE_JOB_SQL = f"""WITH {FEED_CTES},
counted AS (SELECT zone_id, datetime_hour, count(*)::BIGINT AS pickups FROM clean GROUP BY ALL),
known AS (
  SELECT r.zone_id, r.datetime_hour, c.datetime_hour AS past, count(*) AS n,
         row_number() OVER (PARTITION BY r.zone_id, r.datetime_hour ORDER BY c.datetime_hour DESC) AS k
  FROM counted r JOIN clean c ON c.zone_id = r.zone_id AND c.datetime_hour < r.datetime_hour AND c.received_at <= r.datetime_hour
  GROUP BY r.zone_id, r.datetime_hour, c.datetime_hour),
history AS (
  SELECT zone_id, datetime_hour, {_LAGS}, {_MEANS}, sum(n) AS seen FROM known GROUP BY ALL HAVING count(*) >= 24),
earlier AS (
  SELECT zone_id, datetime_hour, pickups, coalesce(sum(pickups) OVER (PARTITION BY zone_id ORDER BY datetime_hour
         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before
  FROM counted)
SELECT e.zone_id, e.datetime_hour, e.pickups, {CALENDAR.replace("datetime_hour", "e.datetime_hour")}, {", ".join(HISTORY_COLUMNS)},
       (lag_168 IS NOT NULL)::INT AS has_lag_168, (roll_mean_168 IS NOT NULL)::INT AS has_roll_168,
       (e.before - h.seen)::BIGINT AS unseen_pickups
FROM earlier e JOIN history h ON h.zone_id = e.zone_id AND h.datetime_hour = e.datetime_hour"""
