"""One boosted-tree model over the joined history of all monthly files.

Each zone is a single series, so lags and weekly means reach across month
ends. The history's features are stored by calendar month. When files change,
the months whose counts differ are found by a digest, and features are rebuilt
from the first of them on; each zone's last 168 rows before it are carried
forward, so earlier months are neither read again in full nor rewritten.
"""

from __future__ import annotations

import logging
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from zonecast import schemas
from zonecast.functions.time import month_of, ntz_literal
from zonecast.operators import baseline as base
from zonecast.operators import evaluate, features, splits
from zonecast.operators import model as gbt
from zonecast.operators.demand import with_zone_labels
from zonecast.plans import ingest, model
from zonecast.plans.sql_parts import CALENDAR, FEATURE_CTES, hourly
from zonecast.plans.workspace import Workspace
from zonecast.sources.store import path_exists, read_text, write_text

HISTORY_FEATURES = "history_features"
HISTORY_PREDICTIONS = "history_predictions"
ROLLING_FORECASTS = "rolling_forecasts"
# What each stored calendar month of the history was built from.
DIGESTS = "history_digests"
FEATURE_SCHEMA = T.StructType([f for f in schemas.FEATURES.fields if f.name not in ("borough", "zone_name")])
PREDICTION_COLUMNS = ("zone_id", "zone_name", "borough", "datetime_hour", "pickups", "pred")

log = logging.getLogger(__name__)


def joined_history(hourly: DataFrame) -> DataFrame:
    """One row per zone and hour over all monthly files; ``month`` is the hour's own.

    Hours that two files count, such as late rows of the month before, are added up.
    """
    counted = hourly.groupBy("zone_id", "datetime_hour").agg(F.sum("pickups").cast("bigint").alias("pickups"))
    return counted.select(month_of(F.col("datetime_hour")).alias("month"), *counted.columns)


def month_digests(history: DataFrame) -> dict[str, str]:
    """A digest of each month's counts that does not depend on their order."""
    rows = history.groupBy("month").agg(
        F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("zone_id", "datetime_hour", "pickups")).alias("hash")
    )
    return {r["month"]: f"{r['n']} {r['hash']}" for r in rows.collect()}


def _stored_digests(ws: Workspace) -> dict[str, str]:
    path = ws.path(f"{DIGESTS}.txt")
    lines = read_text(ws.spark, path).splitlines() if path_exists(ws.spark, path) else []
    return dict(line.split("=", 1) for line in lines if "=" in line)


def _store_digests(ws: Workspace, digests: dict[str, str]) -> None:
    write_text(ws.spark, ws.path(f"{DIGESTS}.txt"), "".join(f"{m}={d}\n" for m, d in sorted(digests.items())))


def refresh_history(ws: Workspace) -> DataFrame:
    """Bring the history's feature table up to date and return it."""
    months = ingest.write_all_months_hourly(ws)
    history = joined_history(ingest.stored_hourly(ws, months)).persist()
    try:
        found, stored = month_digests(history), _stored_digests(ws)
        if changed := [m for m in {*found, *stored} if found.get(m) != stored.get(m)]:
            first = min(changed)
            # Until the new months are written, the old ones count as missing.
            _store_digests(ws, {m: d for m, d in stored.items() if m < first})
            rows = features.continue_features(history.where(F.col("month") < first), history.where(F.col("month") >= first))
            rewritten = [m for m in {*found, *stored} if m >= first]
            ws.store.write_months(rows.select(*FEATURE_SCHEMA.names), HISTORY_FEATURES, rewritten)
            _store_digests(ws, found)
            log.info("history features rebuilt from %s on (%s months)", first, len(rewritten))
    finally:
        history.unpersist()
    return ws.store.read(HISTORY_FEATURES, FEATURE_SCHEMA)


def run_full_history(ws: Workspace, settings: gbt.TreeSettings = gbt.TreeSettings()) -> DataFrame:
    """Fit on the joined history before its last 7 days and forecast those.

    Model, predictions and report have paths of their own beside the monthly
    ones, and are kept while neither the history nor the settings change.
    """
    rows = refresh_history(ws)
    mark, mark_path = model.fingerprint(rows, settings), ws.path("models", "fingerprint_full_history.txt")
    path = ws.path(HISTORY_PREDICTIONS)
    if not path_exists(ws.spark, mark_path) or read_text(ws.spark, mark_path).strip() != mark:
        latest = rows.agg(F.max("datetime_hour")).first()[0]
        cutoff = ntz_literal(latest and latest - timedelta(days=splits.HOLDOUT_DAYS))
        train, test = rows.where(F.col("datetime_hour") < cutoff), rows.where(F.col("datetime_hour") >= cutoff)
        scored, _ = model.fit_and_forecast(train, test, settings, ws.path("models", "full_history"))
        with_zone_labels(scored, ws.zones).select(*PREDICTION_COLUMNS).write.mode("overwrite").parquet(path)
        errors = evaluate.overall_metrics(ws.spark.read.parquet(path), keys=()).first()
        lines = []
        lines += [f"{name} {errors[name]}" for name in ("n", "mae", "rmse")]
        write_text(ws.spark, ws.report_path("full_history_model.txt"), "\n".join(lines) + "\n")
        write_text(ws.spark, mark_path, mark)
    return ws.spark.read.parquet(path)


# Queries -------------------------------------------------------------------


def full_history_training_job(
    spark: SparkSession, source: str, settings: gbt.TreeSettings = gbt.TreeSettings()
) -> DataFrame:
    """One model over all monthly files, with its forecasts of the last 7 days."""
    return run_full_history(Workspace(spark, source), settings)


def rolling_backtest_job(spark: SparkSession, source: str) -> DataFrame:
    """The seasonal baseline as in daily service: refitted every midnight, scored day by day.

    Every zone and hour of the joined history is forecast from earlier days
    only, so later trips never change a day's result.
    """
    ws = Workspace(spark, source)
    history = joined_history(ingest.stored_hourly(ws, ingest.write_all_months_hourly(ws)))
    path = ws.path(ROLLING_FORECASTS)
    base.rolling_forecast(history.drop("month")).write.mode("overwrite").parquet(path)
    return base.baseline_metrics(spark.read.parquet(path).withColumn("day", F.to_date("datetime_hour")), keys=("day",))


# Result SQL (DuckDB) ------------------------------------------------------

# Feature rows of the joined history; the fitted model's forecasts have no SQL.
HISTORY_FEATURES_SQL = f"""WITH {hourly(None).replace("hourly AS", "by_file AS")},
hourly AS (
  SELECT 'all' AS month, zone_id, datetime_hour, sum(pickups)::BIGINT AS pickups, borough, zone_name
  FROM by_file GROUP BY ALL),
{FEATURE_CTES}
SELECT strftime(datetime_hour, '%Y-%m') AS month, {", ".join(FEATURE_SCHEMA.names[1:])} FROM features"""

ROLLING_BACKTEST_JOB_SQL = f"""WITH {hourly(None)},
history AS (
  SELECT zone_id, datetime_hour, datetime_hour::DATE AS day, {CALENDAR}, sum(pickups)::BIGINT AS pickups FROM hourly
  GROUP BY zone_id, datetime_hour),
means AS (
  SELECT h.day, h.zone_id, h.datetime_hour, h.pickups, avg(e.pickups) AS zone_mean,
         avg(e.pickups) FILTER (WHERE e.hour_of_week = h.hour_of_week) AS slot_mean
  FROM history h LEFT JOIN history e ON e.zone_id = h.zone_id AND e.day < h.day GROUP BY ALL),
scored AS (SELECT *, coalesce(slot_mean, zone_mean) AS pred FROM means)
SELECT day, count(*)::BIGINT AS test_rows, count(pred)::BIGINT AS predicted_rows,
       count(*) FILTER (WHERE slot_mean IS NULL AND pred IS NOT NULL)::BIGINT AS fallback_rows,
       avg(abs(pickups - pred)) AS mae, sqrt(avg((pickups - pred) * (pickups - pred))) AS rmse
FROM scored GROUP BY day"""
