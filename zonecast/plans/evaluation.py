"""Evaluation of prediction tables, one forecast run at a time.

A prediction dump may hold several forecast runs (``run_id``); each is
evaluated on its own by carrying ``run_id`` as a grouping key through every
breakdown. The job writes, per run, the zone error table and the weekday-hour
error table as CSV, and a report with the overall figures and the rankings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from zonecast import schemas
from zonecast.operators import evaluate, explore
from zonecast.plans import sql_parts as sql
from zonecast.plans.workspace import Workspace
from zonecast.sources.error_tables import WRITE_OPTIONS, read_error_csv, write_error_csv
from zonecast.sources.inputs import read_external_predictions

RUN_KEYS = ("run_id",)
ZONE_TABLE = "errors_by_zone"
HOUR_TABLE = "errors_by_hour"
# Folder of the saved error tables of external forecast runs.
EXTERNAL = ("evaluation", "external")


def external_predictions(ws: Workspace) -> DataFrame:
    return read_external_predictions(ws.spark, ws.forecasts_path)


def normalized(ws: Workspace, keep: tuple[str, ...] = RUN_KEYS) -> DataFrame:
    return evaluate.normalize_predictions(external_predictions(ws), keep=keep)


def zone_errors(ws: Workspace) -> DataFrame:
    return evaluate.errors_by_zone(normalized(ws), ws.zones, keys=RUN_KEYS)


def hour_errors(ws: Workspace) -> DataFrame:
    return evaluate.errors_by_hour(normalized(ws), keys=RUN_KEYS)


def _write_per_key(df: DataFrame, path: str, keys: tuple[str, ...], order: list) -> None:
    """One CSV per key value (``key=value`` folders), each in ``order``."""
    writer = (
        df.repartition(*keys)
        .sortWithinPartitions(*keys, *order)
        .write.mode("overwrite")
        .partitionBy(*keys)
    )
    for key, value in WRITE_OPTIONS.items():
        writer = writer.option(key, value)
    writer.csv(path)


def evaluate_predictions(
    spark: SparkSession,
    preds: DataFrame,
    zones: DataFrame,
    out_dir: str,
    keys: tuple[str, ...] = RUN_KEYS,
) -> dict[str, DataFrame]:
    """Evaluate normalised predictions grouped by ``keys`` and write the tables.

    Writes ``errors_by_zone`` (mae descending) and, for groups with valid
    hours, ``errors_by_hour`` under ``out_dir`` as CSV with a header, one file
    per key value, at full precision; and a text report with the overall
    MAE and RMSE, the 15 worst zones, the 10 worst by relative error and the
    15 worst weekday-hours per key value. Returns the computed tables; the
    two error tables (one row per zone or weekday-hour and key) stay cached.
    """
    preds = preds.persist()
    by_zone = evaluate.errors_by_zone(preds, zones, keys=keys).persist()
    by_hour = evaluate.errors_by_hour(preds, keys=keys).persist()
    overall = evaluate.overall_metrics(preds, keys=keys)
    order_zone = [evaluate.largest("mae"), F.asc("zone_id")]
    order_hour = [evaluate.largest("mae"), F.asc("day_of_week"), F.asc("hour")]
    if keys:
        _write_per_key(by_zone, f"{out_dir}/{ZONE_TABLE}", keys, order_zone)
        _write_per_key(by_hour, f"{out_dir}/{HOUR_TABLE}", keys, order_hour)
    else:
        write_error_csv(by_zone, f"{out_dir}/{ZONE_TABLE}", order_zone)
        if by_hour.limit(1).count() > 0:
            write_error_csv(by_hour, f"{out_dir}/{HOUR_TABLE}", order_hour)
    top = evaluate.report_columns(evaluate.top_zones_by_mae(by_zone, keys=keys), keys=keys)
    relative = evaluate.top_zones_by_relative_error(by_zone, keys=keys)
    worst = evaluate.worst_hours(by_hour, keys=keys)
    tables = {"run": overall, "zones": top, "zones_by_relative_error": relative, "hours": worst}
    write_report(tables, f"{out_dir}/report", keys)
    preds.unpersist()
    return {"by_zone": by_zone, "by_hour": by_hour, "overall": overall}


def write_report(tables: dict[str, DataFrame], path: str, keys: tuple[str, ...]) -> None:
    """Write the ranked tables as text, one file per key value.

    A line is a table's name and a row's named values. The executors write
    them, so the report covers every run however many there are.
    """
    lines = None
    for place, (name, table) in enumerate(tables.items()):
        rank = F.col("rank") if "rank" in table.columns else F.lit(0)
        values = [F.concat(F.lit(f"{c}="), F.coalesce(F.col(c).cast("string"), F.lit(""))) for c in table.columns if c not in keys]
        part = table.select(
            *keys, F.lit(place).alias("place"), rank.alias("at"), F.concat_ws("  ", F.lit(name), *values).alias("value")
        )
        lines = part if lines is None else lines.unionByName(part)
    # Without keys there are the few rows of one run's rankings.
    dealt = lines.repartition(*keys) if keys else lines.coalesce(1)
    writer = dealt.sortWithinPartitions(*keys, "place", "at").select(*keys, "value").write.mode("overwrite")
    (writer.partitionBy(*keys) if keys else writer).text(path)


def evaluate_prediction_table(spark: SparkSession, predictions_path: str, zones_path: str, out_dir: str) -> dict[str, DataFrame]:
    """Evaluate a saved prediction table (Parquet) and write its error tables.

    Columns are resolved by name as in :func:`evaluate.normalize_predictions`;
    a ``run_id`` column, when present, splits the table into runs evaluated
    on their own.
    """
    from zonecast.sources.inputs import read_zone_lookup

    raw = spark.read.parquet(predictions_path)
    keys = RUN_KEYS if "run_id" in raw.columns else ()
    preds = evaluate.normalize_predictions(raw, keep=keys)
    return evaluate_predictions(spark, preds, read_zone_lookup(spark, zones_path), out_dir, keys=keys)


# Queries -------------------------------------------------------------------


def normalize_predictions(spark: SparkSession, source: str) -> DataFrame:
    """External predictions in one shape: run_id, zone_id, datetime_hour, pickups, pred."""
    return normalized(Workspace(spark, source))


def row_errors(spark: SparkSession, source: str) -> DataFrame:
    """Absolute and squared error of every normalised prediction row."""
    return evaluate.row_errors(normalized(Workspace(spark, source)))


def overall_metrics(spark: SparkSession, source: str) -> DataFrame:
    """Rows, MAE and RMSE of each forecast run."""
    return evaluate.overall_metrics(normalized(Workspace(spark, source)), keys=RUN_KEYS)


def errors_by_hour(spark: SparkSession, source: str) -> DataFrame:
    """Errors of each forecast run per weekday and hour."""
    return hour_errors(Workspace(spark, source))


def forecast_evaluation_job(spark: SparkSession, source: str) -> DataFrame:
    """Evaluate every forecast run of the prediction dump and write its tables.

    Returns the per-run zone error table.
    """
    ws = Workspace(spark, source)
    tables = evaluate_predictions(spark, normalized(ws), ws.zones, ws.path(*EXTERNAL))
    return tables["by_zone"]


def top_zones_by_mae(spark: SparkSession, source: str) -> DataFrame:
    """Per run, the 15 zones with the highest MAE, with labels."""
    return evaluate.top_zones_by_mae(zone_errors(Workspace(spark, source)))


def top_zones_by_relative_error(spark: SparkSession, source: str) -> DataFrame:
    """Per run, the 10 zones with the highest MAE relative to mean demand."""
    return evaluate.top_zones_by_relative_error(zone_errors(Workspace(spark, source)))


def worst_hours(spark: SparkSession, source: str) -> DataFrame:
    """Per run, the 15 weekday-hours with the highest MAE."""
    return evaluate.worst_hours(hour_errors(Workspace(spark, source)))


def report_columns(spark: SparkSession, source: str) -> DataFrame:
    """The printed top-zones table of each run, at fixed precision."""
    return evaluate.report_columns(top_zones_by_mae(spark, source))


def approx_p95_by_zone(spark: SparkSession, source: str) -> DataFrame:
    """Per-zone errors of each run with a sketched 95th percentile of actuals."""
    return evaluate.approx_errors_by_zone(normalized(Workspace(spark, source)))


def error_quantiles_by_hour(spark: SparkSession, source: str) -> DataFrame:
    """Per run, weekday and hour: MAE with sketched median and p95 of the absolute error."""
    return evaluate.error_quantiles_by_hour(normalized(Workspace(spark, source)))


def borough_forecast_report(spark: SparkSession, source: str) -> DataFrame:
    """How good each run's hourly forecasts are for whole boroughs and for the city."""
    ws = Workspace(spark, source)
    return evaluate.errors_by_area(normalized(ws), ws.zones)


ROUNDTRIP_SCHEMA = schemas.with_leading(schemas.ERRORS_BY_ZONE, T.StructField("run_id", T.LongType()))


def error_csv_roundtrip(spark: SparkSession, source: str) -> DataFrame:
    """Save the per-run zone error table as CSV and read it back.

    The read-back equals the rows written; reading a path where nothing was
    saved gives ``None`` (an absent table), not an error.
    """
    ws = Workspace(spark, source)
    path = ws.path("evaluation", "roundtrip", ZONE_TABLE)
    write_error_csv(zone_errors(ws), path, [F.asc("run_id"), F.desc("mae"), F.asc("zone_id")])
    never_saved = read_error_csv(spark, ws.path("evaluation", "roundtrip", "never_saved"), ROUNDTRIP_SCHEMA)
    if never_saved is not None:
        raise RuntimeError("a table that was never saved must read as absent")
    return read_error_csv(spark, path, ROUNDTRIP_SCHEMA)


def predictions_with_zones(spark: SparkSession, source: str) -> DataFrame:
    """Normalised predictions with their own zone_name plus borough and service zone."""
    ws = Workspace(spark, source)
    preds = evaluate.normalize_predictions(external_predictions(ws), keep=("run_id", "zone_name"))
    labelled = explore.predictions_with_zones(preds, ws.zones)
    return labelled.select("run_id", "zone_id", "datetime_hour", "pickups", "pred", "zone_name", "borough", "service_zone")


def _default_run(df: DataFrame) -> int:
    return df.agg(F.min("run_id")).first()[0]


def zone_catalog(spark: SparkSession, source: str, run_id: int | None = None) -> DataFrame:
    """The zone picker's list for one forecast run (default: the lowest run id)."""
    labelled = predictions_with_zones(spark, source)
    run = _default_run(labelled) if run_id is None else run_id
    return explore.zone_catalog(labelled.where(F.col("run_id") == F.lit(run)))


def zone_labels(spark: SparkSession, source: str, run_id: int | None = None) -> DataFrame:
    """Display label per zone of one forecast run's picker."""
    return explore.zone_labels(zone_catalog(spark, source, run_id))


# Result SQL (DuckDB) ------------------------------------------------------

_EVAL = f"WITH {sql.ZONES}, {sql.NORMALIZED_CTE}"

NORMALIZE_PREDICTIONS_SQL = f"{_EVAL} SELECT * FROM norm"

ROW_ERRORS_SQL = f"""{_EVAL}
SELECT *, abs(pickups - pred) AS abs_err, (pickups - pred) * (pickups - pred) AS sq_err FROM norm"""

OVERALL_METRICS_SQL = f"""{_EVAL}
SELECT run_id, count(*)::BIGINT AS n, avg(abs(pickups - pred)) AS mae,
       sqrt(avg((pickups - pred) * (pickups - pred))) AS rmse
FROM norm GROUP BY run_id"""

ERRORS_BY_HOUR_SQL = f"{_EVAL}, {sql.hour_errors('norm', 'run_id')} SELECT * FROM by_hour"

FORECAST_EVALUATION_JOB_SQL = f"{_EVAL}, {sql.zone_errors('norm', 'run_id')} SELECT * FROM by_zone"

ERROR_CSV_ROUNDTRIP_SQL = FORECAST_EVALUATION_JOB_SQL

BOROUGH_FORECAST_REPORT_SQL = f"""{_EVAL},
labelled AS (
  SELECT n.*, z.borough FROM (SELECT DISTINCT * FROM norm WHERE datetime_hour IS NOT NULL) n LEFT JOIN zones z USING (zone_id)),
areas AS (
  SELECT run_id, 'borough' AS level, borough, datetime_hour, sum(pickups) AS pickups, sum(pred) AS pred FROM labelled GROUP BY ALL
  UNION ALL
  SELECT run_id, 'city', NULL, datetime_hour, sum(pickups), sum(pred) FROM labelled GROUP BY run_id, datetime_hour)
SELECT run_id, level, borough, count(*)::BIGINT AS n, avg(abs(pickups - pred)) AS mae,
       sqrt(avg((pickups - pred) * (pickups - pred))) AS rmse, avg(pickups) AS avg_pickups,
       CASE WHEN avg(pickups) = 0 THEN 'inf'::DOUBLE ELSE avg(abs(pickups - pred)) / avg(pickups) END AS mae_perc_of_avg
FROM areas GROUP BY run_id, level, borough"""

_TOP_ZONES = f"""{_EVAL}, {sql.zone_errors('norm', 'run_id')},
top AS (
  SELECT * FROM (
    SELECT run_id, row_number() OVER (PARTITION BY run_id ORDER BY mae DESC, zone_id)::INT AS rank,
           zone_id, n, mae, rmse, avg_pickups, p95_pickups, borough, zone_name, service_zone, mae_perc_of_avg
    FROM by_zone)
  WHERE rank <= 15)"""

TOP_ZONES_BY_MAE_SQL = f"{_TOP_ZONES} SELECT * FROM top"

TOP_ZONES_BY_RELATIVE_ERROR_SQL = f"""{_EVAL}, {sql.zone_errors('norm', 'run_id')}
SELECT * FROM (
  SELECT run_id, row_number() OVER (PARTITION BY run_id ORDER BY mae_perc_of_avg DESC, zone_id)::INT AS rank,
         zone_id, borough, zone_name, n, mae, avg_pickups, mae_perc_of_avg
  FROM by_zone WHERE mae_perc_of_avg IS NOT NULL AND mae_perc_of_avg::VARCHAR <> 'nan' AND NOT isinf(mae_perc_of_avg))
WHERE rank <= 10"""

WORST_HOURS_SQL = f"""{_EVAL}, {sql.hour_errors('norm', 'run_id')}
SELECT * FROM (
  SELECT run_id, row_number() OVER (PARTITION BY run_id ORDER BY mae DESC, day_of_week, hour)::INT AS rank,
         day_of_week, hour, n, mae, rmse
  FROM by_hour)
WHERE rank <= 15"""

REPORT_COLUMNS_SQL = f"""{_TOP_ZONES}
SELECT run_id, rank, zone_id, borough, zone_name, n, printf('%.3f', mae) AS mae, printf('%.3f', rmse) AS rmse,
       printf('%.2f', avg_pickups) AS avg_pickups, printf('%.2f', p95_pickups) AS p95_pickups
FROM top"""

PREDICTIONS_WITH_ZONES_SQL = f"""WITH {sql.ZONES}
SELECT f.run_id, f.PULocationID::INT AS zone_id, {sql.parse_text('f.datetime_hour')} AS datetime_hour,
       f.y_true::BIGINT AS pickups, f.y_pred::DOUBLE AS pred, f.zone_name, z.borough, z.service_zone
FROM external_forecasts f LEFT JOIN zones z ON z.zone_id = f.PULocationID
WHERE f.PULocationID IS NOT NULL AND f.y_true IS NOT NULL AND f.y_pred IS NOT NULL AND f.y_pred::VARCHAR <> 'nan'"""

_CATALOG = f"""WITH {sql.ZONES},
labelled AS (
  SELECT f.run_id, f.PULocationID::INT AS zone_id, z.borough, f.zone_name
  FROM external_forecasts f LEFT JOIN zones z ON z.zone_id = f.PULocationID
  WHERE f.PULocationID IS NOT NULL AND f.y_true IS NOT NULL AND f.y_pred IS NOT NULL AND f.y_pred::VARCHAR <> 'nan'),
chosen AS (SELECT DISTINCT zone_id, borough, zone_name FROM labelled
           WHERE run_id = (SELECT min(run_id) FROM labelled)),
catalog AS (
  SELECT row_number() OVER (ORDER BY borough ASC NULLS LAST, zone_name ASC NULLS LAST, zone_id)::INT AS position,
         zone_id, borough, zone_name
  FROM chosen)"""

ZONE_CATALOG_SQL = f"{_CATALOG} SELECT * FROM catalog"

ZONE_LABELS_SQL = f"""{_CATALOG}
SELECT zone_id, arg_max(zone_id::VARCHAR || ' — ' || coalesce(borough, 'nan') || ' — ' || coalesce(zone_name, 'nan'),
                        position) AS label
FROM catalog GROUP BY zone_id"""
