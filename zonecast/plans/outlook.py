"""Forecasts of hours that have not happened yet.

The next month comes from the seasonal means of each monthly file; the next
hour and the week ahead come from a month's saved boosted-tree model, which is
loaded and never fitted again while it is current.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from zonecast import schemas
from zonecast.operators import evaluate, outlook
from zonecast.operators import model as gbt
from zonecast.plans import ingest, model
from zonecast.plans.sql_parts import hourly
from zonecast.plans.workspace import DEFAULT_MONTH, HOURLY, Workspace
from zonecast.sources.store import write_text

NEXT_MONTH = "next_month_forecasts"
WEEK_AHEAD = "week_ahead_forecasts"
WEEK_AHEAD_SCHEMA = T.StructType(
    [T.StructField("month", T.StringType())]
    + [T.StructField(n, T.IntegerType()) for n in ("zone_id",)]
    + [T.StructField(n, T.StringType()) for n in ("borough", "zone_name")]
    + [T.StructField("step", T.IntegerType()), T.StructField("datetime_hour", T.TimestampNTZType())]
    + [T.StructField(n, T.DoubleType()) for n in ("lag_1", "lag_24", "lag_168", "pred")]
)


def run_next_month(ws: Workspace) -> DataFrame:
    """Forecast the month after every monthly file, write it and report its errors.

    Months forecast whose own file exists get their actual pickups and a line
    with MAE and RMSE in the report.
    """
    months = ingest.write_all_months_hourly(ws)
    rows = ingest.stored_hourly(ws, months)
    forecast = outlook.with_actual_pickups(outlook.next_month_forecast(rows), rows, months)
    ahead = [following(m) for m in months]
    ws.store.write_months(forecast, NEXT_MONTH, [m for m in ahead if m])
    stored = ws.store.read(NEXT_MONTH, schemas.BASELINE_PREDICTIONS).where(F.col("month").isin(ahead))
    errors = evaluate.overall_metrics(stored.where("pickups is not null"), keys=("month",)).orderBy("month").collect()
    lines = [f"{r['month']}  rows={r['n']}  mae={r['mae']}  rmse={r['rmse']}" for r in errors]
    write_text(ws.spark, ws.report_path("next_month_forecasts.txt"), "\n".join(lines) + "\n")
    return stored


def following(month: str) -> str | None:
    """The month after ``month`` (``yyyy-MM``); none for text that names no month."""
    try:
        start = datetime.strptime(month, "%Y-%m")
    except ValueError:
        return None
    return (start + timedelta(days=31)).strftime("%Y-%m")


def month_with_model(ws: Workspace, month: str, settings: gbt.TreeSettings) -> tuple[DataFrame, datetime | None]:
    """A month's hourly rows and their latest hour, once the month's model is current."""
    model.ensure_gbt(ws, month, settings)
    rows = ws.store.read_month(HOURLY, month, schemas.HOURLY)
    return rows, rows.agg(F.max("datetime_hour")).first()[0]


# Queries -------------------------------------------------------------------


def next_month_forecast_job(spark: SparkSession, source: str) -> DataFrame:
    """Every zone and hour of the month after each monthly file, with actual pickups where known."""
    return run_next_month(Workspace(spark, source))


def next_hour_forecast_job(
    spark: SparkSession, source: str, month: str = DEFAULT_MONTH, settings: gbt.TreeSettings = gbt.TreeSettings()
) -> DataFrame:
    """Month ``month``'s saved model applied to the hour after its latest row, per zone.

    Zones with fewer than 24 hourly rows are left out. A month that had no rows
    to learn from has no model and is an error.
    """
    ws = Workspace(spark, source)
    rows, last = month_with_model(ws, month, settings)
    saved = model.saved_model(ws, month)
    scored = gbt.forecast(saved, outlook.next_hour_inputs(rows, last + timedelta(hours=1)))
    return scored.select(
        "zone_id", "borough", "zone_name", "datetime_hour",
        "lag_1", "lag_2", "lag_24", "lag_168", "roll_mean_3", "roll_mean_6", "roll_mean_24", "roll_mean_168", "pred",
    )


def week_ahead_forecast_job(
    spark: SparkSession, source: str, month: str = DEFAULT_MONTH, settings: gbt.TreeSettings = gbt.TreeSettings()
) -> DataFrame:
    """The 168 hours after month ``month``'s latest row, each forecast feeding the next ones."""
    ws = Workspace(spark, source)
    rows, last = month_with_model(ws, month, settings)
    trees = outlook.SavedTrees(spark, model.saved_model(ws, month), ws.model_path(month))
    ws.store.write_month(outlook.week_ahead(rows, last, trees), WEEK_AHEAD, month)
    return ws.store.read_month(WEEK_AHEAD, month, WEEK_AHEAD_SCHEMA).drop("month")


# Result SQL (DuckDB) ------------------------------------------------------

NEXT_MONTH_FORECAST_JOB_SQL = f"""WITH {hourly(None)},
own AS (SELECT *, (month || '-01')::DATE AS start FROM hourly WHERE strftime(datetime_hour, '%Y-%m') = month),
slots AS (
  SELECT month, zone_id, isodow(datetime_hour) AS dow, hour(datetime_hour) AS hour, sum(pickups) AS total
  FROM own GROUP BY ALL),
weekdays AS (
  SELECT month, isodow(day) AS dow, count(*) AS times
  FROM (SELECT month, unnest(generate_series(start, start + INTERVAL 1 MONTH - INTERVAL 1 DAY, INTERVAL 1 DAY)) AS day
        FROM (SELECT DISTINCT month, start FROM own))
  GROUP BY ALL),
grid AS (
  SELECT month, zone_id, unnest(generate_series(start + INTERVAL 1 MONTH, start + INTERVAL 2 MONTH - INTERVAL 1 HOUR,
                                                INTERVAL 1 HOUR)) AS datetime_hour
  FROM (SELECT DISTINCT month, zone_id, start FROM own))
SELECT strftime(g.datetime_hour, '%Y-%m') AS month, g.zone_id, g.datetime_hour,
       CASE WHEN strftime(g.datetime_hour, '%Y-%m') IN (SELECT source_month FROM taxi_trips)
            THEN coalesce(h.pickups, 0)::BIGINT END AS pickups,
       coalesce(s.total, 0) / w.times AS pred
FROM grid g
JOIN weekdays w ON w.month = g.month AND w.dow = isodow(g.datetime_hour)
LEFT JOIN slots s ON s.month = g.month AND s.zone_id = g.zone_id AND s.dow = w.dow AND s.hour = hour(g.datetime_hour)
LEFT JOIN hourly h ON h.month = strftime(g.datetime_hour, '%Y-%m') AND h.zone_id = g.zone_id
     AND h.datetime_hour = g.datetime_hour"""
