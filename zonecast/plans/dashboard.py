"""The dashboard's queries over a month's stored predictions, of the baseline or the model.

The dashboard picks a month among those with saved predictions, loads that
month's table, and shows one zone's actual and predicted series with headline
errors next to the overall ones.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from zonecast import schemas
from zonecast.operators import evaluate, explore
from zonecast.operators.model import TreeSettings
from zonecast.plans import baseline, evaluation, model
from zonecast.plans.sql_parts import BASELINE_CTES, MONTH, NORMALIZED_CTE, ZONES, hour_errors, hourly, zone_errors
from zonecast.plans.workspace import BASELINE_PREDICTIONS, DEFAULT_MONTH, MODEL_PREDICTIONS, Workspace
from zonecast.sources.error_tables import read_error_tables
from zonecast.sources.store import path_exists, write_text

DEFAULT_ZONE = 161
RANKING_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("error_table", T.StringType()),
        T.StructField("rank", T.IntegerType()),
        schemas.ERRORS_BY_ZONE["zone_id"],
        schemas.ERRORS_BY_HOUR["day_of_week"],
        schemas.ERRORS_BY_HOUR["hour"],
        *schemas.ERRORS_BY_ZONE.fields[1:],
    ]
)
log = logging.getLogger(__name__)


def stored_series(ws: Workspace, month: str) -> DataFrame:
    """Month ``month``'s stored baseline predictions typed for display."""
    baseline.ensure_baseline(ws, month)
    stored = ws.store.read_month(BASELINE_PREDICTIONS, month, schemas.BASELINE_PREDICTIONS)
    return explore.typed_series(stored)


# Queries -------------------------------------------------------------------


def load_series_table(spark: SparkSession, source: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """Month ``month``'s prediction table, checked, typed and ordered by zone and hour."""
    return stored_series(Workspace(spark, source), month).orderBy("zone_id", "datetime_hour")


def zone_series(spark: SparkSession, source: str, month: str = DEFAULT_MONTH, zone_id: int = DEFAULT_ZONE) -> DataFrame:
    """One zone's actual and predicted pickups in time order."""
    return explore.zone_series(stored_series(Workspace(spark, source), month), zone_id)


def zone_kpis(spark: SparkSession, source: str, month: str = DEFAULT_MONTH, zone_id: int = DEFAULT_ZONE) -> DataFrame:
    """Overall MAE and RMSE of month ``month`` next to those of one zone."""
    kpis = explore.zone_kpis(stored_series(Workspace(spark, source), month), zone_id)
    return kpis.select(F.lit(month).alias("month"), *kpis.columns)


def actual_vs_predicted(spark: SparkSession, source: str, month: str = DEFAULT_MONTH, zone_id: int = DEFAULT_ZONE) -> DataFrame:
    """One zone's series folded into (series, value) rows for a line chart."""
    return explore.actual_vs_predicted(zone_series(spark, source, month, zone_id))


def available_months(spark: SparkSession, source: str) -> DataFrame:
    """Months with saved baseline predictions, earliest first.

    The baseline runs first for every monthly file, each month on its own.
    """
    ws = Workspace(spark, source)
    baseline.write_all_months_baseline(ws).unpersist()
    return explore.available_months(ws.store.read(BASELINE_PREDICTIONS, schemas.BASELINE_PREDICTIONS))


def model_zone_series(
    spark: SparkSession,
    source: str,
    month: str = DEFAULT_MONTH,
    zone_id: int = DEFAULT_ZONE,
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """One zone's actual pickups and the boosted trees' forecasts in time order."""
    return explore.zone_series(explore.typed_series(model.gbt_training_job(spark, source, month, settings)), zone_id)


def model_zone_kpis(
    spark: SparkSession,
    source: str,
    month: str = DEFAULT_MONTH,
    zone_id: int = DEFAULT_ZONE,
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Overall MAE and RMSE of the boosted trees next to those of one zone."""
    kpis = explore.zone_kpis(explore.typed_series(model.gbt_training_job(spark, source, month, settings)), zone_id)
    return kpis.select(F.lit(month).alias("month"), *kpis.columns)


def model_months(spark: SparkSession, source: str, settings: TreeSettings = TreeSettings()) -> DataFrame:
    """Months with saved forecasts of the boosted trees, earliest first.

    Months whose features have changed, or that have no model yet, are fitted first.
    """
    return explore.available_months(model.gbt_forecast_all_months(spark, source, settings))


def saved_rankings(by_zone: DataFrame | None, by_hour: DataFrame | None) -> DataFrame | None:
    """Each run's 15 worst zones and weekday-hours, from saved error tables.

    ``error_table`` tells the two rankings apart; the columns that a table does
    not have are null. A table that was never saved adds no rows, and without
    any table there is no result.
    """
    rankings = [
        table.select("run_id", F.lit(name).alias("error_table"), *[c for c in table.columns if c != "run_id"])
        for name, table in (
            ("zone", by_zone and evaluate.top_zones_by_mae(by_zone)),
            ("hour", by_hour and evaluate.worst_hours(by_hour)),
        )
        if table is not None
    ]
    if not rankings:
        return None
    ranked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), rankings)
    missing = [f for f in RANKING_SCHEMA.fields if f.name not in ranked.columns]
    return ranked.select("*", *[F.lit(None).cast(f.dataType).alias(f.name) for f in missing]).select(*RANKING_SCHEMA.names)


def absent_tables(by_zone: DataFrame | None, by_hour: DataFrame | None) -> list[str]:
    """Which saved error tables are missing, in all or for single runs."""
    tables = {evaluation.ZONE_TABLE: by_zone, evaluation.HOUR_TABLE: by_hour}
    runs = {name: {r["run_id"] for r in t.select("run_id").distinct().collect()} for name, t in tables.items() if t is not None}
    absent = [f"{name}: never saved" for name in tables if name not in runs]
    every = set().union(*runs.values())
    return absent + [f"{name}: absent for run {run}" for name, found in runs.items() for run in sorted(every - found)]


def saved_error_rankings(spark: SparkSession, source: str) -> DataFrame:
    """Rank the error tables that the evaluation of all forecast runs has saved.

    The tables are read back, not computed again. Those that are absent are
    named in a report and in the log.
    """
    evaluation.forecast_evaluation_job(spark, source)
    ws = Workspace(spark, source)
    run = T.StructField("run_id", T.LongType())
    tables = read_error_tables(
        spark,
        ws.path(*evaluation.EXTERNAL),
        schemas.with_leading(schemas.ERRORS_BY_ZONE, run),
        schemas.with_leading(schemas.ERRORS_BY_HOUR, run),
    )
    absent = absent_tables(*tables)
    write_text(spark, ws.report_path("absent_error_tables.txt"), "".join(f"{line}\n" for line in absent))
    if absent:
        log.warning("saved error tables: %s", "; ".join(absent))
    ranked = saved_rankings(*tables)
    return spark.createDataFrame([], RANKING_SCHEMA) if ranked is None else ranked


def saved_model_series(ws: Workspace, month: str, zone_id: int) -> DataFrame:
    """A zone's hours, pickups and saved forecasts of the boosted trees, in time order.

    A month without saved forecasts is an error, and so are missing columns,
    all of which are named.
    """
    path = ws.store.month_path(MODEL_PREDICTIONS, month)
    saved = ws.spark.read.parquet(path) if path_exists(ws.spark, path) else None
    if saved is None or saved.isEmpty():
        raise FileNotFoundError(f"month {month!r} has no saved model predictions under {ws.root}")
    return explore.zone_series(explore.typed_series(saved), zone_id)


def model_dashboard_job(spark: SparkSession, source: str, settings: TreeSettings = TreeSettings()) -> DataFrame:
    """Per month and zone with saved forecasts of the boosted trees: label, rows and errors.

    Every monthly file gets its model first, unless the saved one is current.
    """
    return explore.monthly_zone_errors(model.gbt_forecast_all_months(spark, source, settings))


# Result SQL (DuckDB) ------------------------------------------------------

_SERIES = f"WITH {hourly(MONTH)}, {BASELINE_CTES}"

LOAD_SERIES_TABLE_SQL = f"{_SERIES} SELECT zone_id, datetime_hour, pickups, pred FROM scored"

ZONE_SERIES_SQL = f"{_SERIES} SELECT zone_id, datetime_hour, pickups, pred FROM scored WHERE zone_id = {DEFAULT_ZONE}"

ZONE_KPIS_SQL = f"""{_SERIES}
SELECT '{MONTH}' AS month, {DEFAULT_ZONE}::INT AS zone_id,
       avg(abs(pickups - pred)) AS overall_mae, sqrt(avg((pickups - pred) * (pickups - pred))) AS overall_rmse,
       avg(abs(pickups - pred)) FILTER (WHERE zone_id = {DEFAULT_ZONE}) AS zone_mae,
       sqrt(avg((pickups - pred) * (pickups - pred)) FILTER (WHERE zone_id = {DEFAULT_ZONE})) AS zone_rmse
FROM scored WHERE pred IS NOT NULL"""

ACTUAL_VS_PREDICTED_SQL = f"""{_SERIES}
SELECT zone_id, datetime_hour, 'pickups' AS series, pickups::DOUBLE AS value FROM scored WHERE zone_id = {DEFAULT_ZONE}
UNION ALL
SELECT zone_id, datetime_hour, 'pred' AS series, pred AS value FROM scored WHERE zone_id = {DEFAULT_ZONE}"""

AVAILABLE_MONTHS_SQL = f"""WITH {hourly(None)}, {BASELINE_CTES}
SELECT DISTINCT month FROM scored
UNION ALL
SELECT '2024-01' AS month WHERE NOT EXISTS (SELECT 1 FROM scored)"""

SAVED_ERROR_RANKINGS_SQL = f"""WITH {ZONES}, {NORMALIZED_CTE}, {zone_errors("norm", "run_id")}, {hour_errors("norm", "run_id")},
ranked AS (
  SELECT run_id, 'zone' AS error_table, row_number() OVER (PARTITION BY run_id ORDER BY round(mae, 9) DESC, zone_id)::INT AS rank,
         zone_id, NULL::INT AS day_of_week, NULL::INT AS hour, n, mae, rmse, avg_pickups, p95_pickups, borough, zone_name,
         service_zone, mae_perc_of_avg
  FROM by_zone
  UNION ALL
  SELECT run_id, 'hour', row_number() OVER (PARTITION BY run_id ORDER BY round(mae, 9) DESC, day_of_week, hour)::INT,
         NULL, day_of_week, hour, n, mae, rmse, NULL, NULL, NULL, NULL, NULL, NULL
  FROM by_hour)
SELECT * FROM ranked WHERE rank <= 15"""
