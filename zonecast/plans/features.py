"""Feature table jobs: calendar fields, row lags and trailing means per zone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import logging

from zonecast import schemas
from zonecast.operators import features as feats
from zonecast.operators import splits
from zonecast.plans import ingest, markers
from zonecast.plans.sql_parts import FEATURE_COLUMNS, FEATURE_CTES, HOLDOUT_CTE, MONTH, hourly
from zonecast.plans.workspace import DEFAULT_MONTH, FEATURE_RETENTION, FEATURES, HOURLY, Workspace
from zonecast.sources.store import write_text


log = logging.getLogger(__name__)


def feature_rows(hourly: DataFrame) -> DataFrame:
    """Feature rows of hourly rows carrying ``month``; each (month, zone) is a series."""
    return feats.build_features(hourly, series_keys=("month", "zone_id")).select(*schemas.FEATURES.names)


def run_features(ws: Workspace, month: str) -> DataFrame:
    """Build month ``month``'s features from its stored hourly rows and write them.

    A month without hourly rows stored is an error. Rows before and after the
    warm-up filter are recorded in the retention table and a report.
    """
    hourly = ws.store.read_month(HOURLY, month, schemas.HOURLY)
    source_marker = markers.read_marker(ws, HOURLY, month) or ""
    ws.store.write_month(feature_rows(hourly).drop("month"), FEATURES, month)
    stored = ws.store.read_month(FEATURES, month, schemas.FEATURES)
    ws.store.write_month(feats.feature_retention(hourly, stored), FEATURE_RETENTION, month)
    retention = ws.spark.read.parquet(ws.store.month_path(FEATURE_RETENTION, month)).first()
    write_text(
        ws.spark,
        ws.report_path(f"features_{month}.md"),
        f"# Features ({month})\n\n- rows before warm-up: {retention['rows_before']}\n"
        f"- rows after warm-up: {retention['rows_after']}\n- share kept: {retention['share_kept']}\n",
    )
    markers.write_marker(ws, FEATURES, month, markers.digest("features", source_marker))
    log.info("features %s: kept %s of %s rows", month, retention["rows_after"], retention["rows_before"])
    return stored


def ensure_features(ws: Workspace, month: str) -> DataFrame:
    """Month ``month``'s features, rebuilt only when its hourly month changed."""
    ingest.ensure_hourly(ws, month)
    expected = markers.digest("features", markers.read_marker(ws, HOURLY, month) or "")
    if markers.is_current(ws, FEATURES, month, expected):
        return ws.store.read_month(FEATURES, month, schemas.FEATURES)
    return run_features(ws, month)


# Queries -------------------------------------------------------------------


def feature_table_job(spark: SparkSession, source: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """Hourly table of month ``month`` -> feature table of month ``month``.

    The hourly month is built first unless it is current; the feature month
    itself is always rebuilt.
    """
    ws = Workspace(spark, source)
    ingest.ensure_hourly(ws, month)
    return run_features(ws, month)


def feature_retention(spark: SparkSession, source: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """Rows before and after the warm-up filter of month ``month``, share kept."""
    ws = Workspace(spark, source)
    hourly = ingest.hourly_for_month(ws, month)
    table = feats.feature_retention(hourly, feature_rows(hourly))
    return table.select(F.lit(month).alias("month"), *table.columns)


def all_months_features(spark: SparkSession, source: str) -> DataFrame:
    """Features of every month in one job; no series reaches across months."""
    ws = Workspace(spark, source)
    months = write_all_months_features(ws)
    return ws.store.read(FEATURES, schemas.FEATURES).where(F.col("month").isin(months))


def write_all_months_features(ws: Workspace) -> list[str]:
    """Bring every month of the hourly and feature tables up to date; returns the months."""
    months = ingest.write_all_months_hourly(ws)
    expected = {m: markers.digest("features", markers.read_marker(ws, HOURLY, m) or "") for m in months}
    if outdated := markers.outdated(ws, FEATURES, expected):
        ws.store.write_months(feature_rows(ingest.stored_hourly(ws, outdated)), FEATURES, outdated)
        for month in outdated:
            markers.write_marker(ws, FEATURES, month, expected[month])
    return months


def last_days_split(spark: SparkSession, source: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """Feature rows of month ``month`` labelled by the 7-day holdout."""
    ws = Workspace(spark, source)
    rows = feature_rows(ingest.hourly_for_month(ws, month))
    return splits.last_days_split(rows).select("zone_id", "datetime_hour", "pickups", "side")


def split_summary(spark: SparkSession, source: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """Last training hour, first test hour and both sizes of month ``month``."""
    labelled = last_days_split(spark, source, month)
    summary = splits.split_summary(labelled)
    return summary.select(F.lit(month).alias("month"), *summary.columns)


# Result SQL (DuckDB) ------------------------------------------------------

FEATURE_TABLE_JOB_SQL = f"WITH {hourly(MONTH)}, {FEATURE_CTES} SELECT {FEATURE_COLUMNS} FROM features"

ALL_MONTHS_FEATURES_SQL = f"WITH {hourly(None)}, {FEATURE_CTES} SELECT {FEATURE_COLUMNS} FROM features"

FEATURE_RETENTION_SQL = f"""WITH {hourly(MONTH)}, {FEATURE_CTES}
SELECT '{MONTH}' AS month, (SELECT count(*) FROM hourly)::BIGINT AS rows_before,
       (SELECT count(*) FROM features)::BIGINT AS rows_after,
       (SELECT count(*) FROM features) / nullif((SELECT count(*) FROM hourly), 0) AS share_kept,
       (SELECT count(*) FROM features WHERE has_lag_168 = 1)::BIGINT AS weekly_rows"""

LAST_DAYS_SPLIT_SQL = f"WITH {hourly(MONTH)}, {FEATURE_CTES}, {HOLDOUT_CTE} SELECT zone_id, datetime_hour, pickups, side FROM holdout"

SPLIT_SUMMARY_SQL = f"""WITH {hourly(MONTH)}, {FEATURE_CTES}, {HOLDOUT_CTE}
SELECT '{MONTH}' AS month, max(datetime_hour) FILTER (WHERE side = 'train') AS last_train_hour,
       min(datetime_hour) FILTER (WHERE side = 'test') AS first_test_hour,
       count(*) FILTER (WHERE side = 'train')::BIGINT AS train_rows,
       count(*) FILTER (WHERE side = 'test')::BIGINT AS test_rows
FROM holdout"""
