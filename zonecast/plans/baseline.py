"""Seasonal baseline jobs: 75/25 positional split, zone x hour-of-week means."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

import logging

from zonecast import schemas
from zonecast.operators import baseline as base
from zonecast.functions.time import hours_between, ntz_literal
from zonecast.operators import evaluate, splits
from zonecast.plans import ingest, markers
from zonecast.plans.sql_parts import BASELINE_CTES, MONTH, hour_errors, hourly, zone_errors
from zonecast.plans.workspace import BASELINE_PREDICTIONS, DEFAULT_MONTH, HOURLY, Workspace
from zonecast.sources.error_tables import write_error_csv
from zonecast.sources.store import write_text

TOP_BASELINE_ZONES = 10
log = logging.getLogger(__name__)


def scored_rows(hourly: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Test rows of the positional split with ``pred`` and ``is_fallback``."""
    return base.baseline_forecast(splits.fraction_split(hourly, keys=keys), keys=keys)


def zone_mae(preds: DataFrame) -> DataFrame:
    """MAE per zone with a test row; null when none of its rows has a prediction."""
    errs = evaluate.row_errors(preds)
    return errs.groupBy("zone_id").agg(F.avg("abs_err").alias("mae"))


def top_zones(zone_table: DataFrame, k: int = TOP_BASELINE_ZONES) -> DataFrame:
    ranked = evaluate.top_k(zone_table, k, [evaluate.largest("mae"), F.asc("zone_id")])
    return ranked.select(F.col("rank").cast("int").alias("rank"), "zone_id", "mae").orderBy("rank")


def run_baseline(ws: Workspace, month: str) -> DataFrame:
    """Split month ``month``'s stored hourly rows, forecast the test quarter, write it.

    Predictions are written with nulls included (zones unseen in training);
    the overall MAE/RMSE and the 10 worst zones go to the month's report.
    """
    hourly = ws.store.read_month(HOURLY, month, schemas.HOURLY).drop("month")
    source_marker = markers.read_marker(ws, HOURLY, month) or ""
    scored = scored_rows(hourly)
    ws.store.write_month(evaluate.project_predictions(scored), BASELINE_PREDICTIONS, month)
    stored = ws.store.read_month(BASELINE_PREDICTIONS, month, schemas.BASELINE_PREDICTIONS)
    metrics = evaluate.overall_metrics(stored, keys=()).first()
    worst = top_zones(zone_mae(stored)).collect()
    lines = [f"Seasonal baseline, {month}", f"mae {metrics['mae']}", f"rmse {metrics['rmse']}", "", "rank zone mae"]
    lines += [f"{r['rank']} {r['zone_id']} {r['mae']}" for r in worst]
    write_text(ws.spark, ws.report_path(f"baseline_report_{month}.md"), "\n".join(lines) + "\n")
    markers.write_marker(ws, BASELINE_PREDICTIONS, month, markers.digest("baseline", source_marker))
    log.info("baseline %s: MAE=%s RMSE=%s", month, metrics["mae"], metrics["rmse"])
    return stored


def ensure_baseline(ws: Workspace, month: str) -> DataFrame:
    """Month ``month``'s baseline predictions, rebuilt only when the hourly month changed."""
    ingest.ensure_hourly(ws, month)
    expected = markers.digest("baseline", markers.read_marker(ws, HOURLY, month) or "")
    if markers.is_current(ws, BASELINE_PREDICTIONS, month, expected):
        return ws.store.read_month(BASELINE_PREDICTIONS, month, schemas.BASELINE_PREDICTIONS)
    return run_baseline(ws, month)


def write_all_months_baseline(ws: Workspace) -> DataFrame:
    """Backtest every month on its own and write every month's predictions.

    Returns the scored test rows (with ``month`` and ``is_fallback``), cached:
    they are at most a quarter of the hourly rows.
    """
    months = ingest.write_all_months_hourly(ws)
    scored = scored_rows(ingest.stored_hourly(ws, months), keys=("month",)).persist()
    ws.store.write_months(scored.select(*schemas.BASELINE_PREDICTIONS.names), BASELINE_PREDICTIONS, months)
    for month in months:
        marker = markers.digest("baseline", markers.read_marker(ws, HOURLY, month) or "")
        markers.write_marker(ws, BASELINE_PREDICTIONS, month, marker)
    return scored


def stored_baseline(ws: Workspace, month: str) -> DataFrame:
    """Month ``month``'s baseline predictions after (re)running the baseline job."""
    return ensure_baseline(ws, month).drop("month")


def baseline_zone_errors(ws: Workspace, month: str) -> DataFrame:
    preds = stored_baseline(ws, month).where(F.col("pred").isNotNull())
    return evaluate.errors_by_zone(preds, ws.zones, keys=())


# Queries -------------------------------------------------------------------


def fraction_split(spark: SparkSession, source: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """Hourly rows of month ``month`` labelled by the positional 75% split."""
    hourly = ingest.hourly_for_month(Workspace(spark, source), month)
    return splits.fraction_split(hourly).select("zone_id", "datetime_hour", "pickups", "side")


def _train_rows(spark: SparkSession, source: str, month: str) -> DataFrame:
    return fraction_split(spark, source, month).where(F.col("side") == F.lit(splits.TRAIN))


def seasonal_means(spark: SparkSession, source: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """Mean training pickups per zone and hour of week in month ``month``."""
    return base.seasonal_means(_train_rows(spark, source, month))


def zone_means(spark: SparkSession, source: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """Mean training pickups per zone in month ``month`` (the fallback)."""
    return base.zone_means(_train_rows(spark, source, month))


def baseline_forecast_job(spark: SparkSession, source: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """Seasonal baseline of month ``month``: written predictions of the test quarter."""
    ws = Workspace(spark, source)
    ingest.ensure_hourly(ws, month)
    return run_baseline(ws, month).drop("month")


def baseline_overall_metrics(spark: SparkSession, source: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """Test, predicted and fallback rows, MAE and RMSE of month ``month``'s baseline."""
    hourly = ingest.hourly_for_month(Workspace(spark, source), month).drop("month")
    metrics = base.baseline_metrics(scored_rows(hourly))
    return metrics.select(F.lit(month).alias("month"), *metrics.columns)


def all_months_baseline_metrics(spark: SparkSession, source: str) -> DataFrame:
    """Backtest every month on its own: one metrics row per month.

    The split, the means and the fallback are keyed by month, so no month's
    rows inform another's forecast. Every month of the prediction table is
    written.
    """
    scored = write_all_months_baseline(Workspace(spark, source))
    metrics = base.baseline_metrics(scored, keys=("month",)).checkpoint(eager=True)
    scored.unpersist()
    return metrics


def baseline_zone_mae(spark: SparkSession, source: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """Baseline MAE per zone of month ``month``."""
    return zone_mae(stored_baseline(Workspace(spark, source), month))


def top_baseline_zones(spark: SparkSession, source: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """The 10 zones with the highest baseline MAE in month ``month``."""
    return top_zones(baseline_zone_mae(spark, source, month))


def baseline_errors_by_zone(spark: SparkSession, source: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """Labelled per-zone errors of month ``month``'s baseline, saved as CSV."""
    ws = Workspace(spark, source)
    table = baseline_zone_errors(ws, month)
    table = table.select(F.lit(month).alias("month"), *table.columns)
    path = ws.report_path(f"baseline_errors_by_zone_{month}.csv")
    write_error_csv(table, path, [F.desc("mae"), F.asc("zone_id")])
    return table


def baseline_worst_zones_report(spark: SparkSession, source: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """Which zones does the seasonal baseline forecast worst? Top 15 by MAE."""
    ranked = evaluate.top_zones_by_mae(baseline_zone_errors(Workspace(spark, source), month), keys=())
    return ranked.withColumn("rank", F.col("rank").cast("int")).orderBy("rank")


def baseline_errors_by_hour(spark: SparkSession, source: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """Baseline errors per weekday and hour over month ``month``'s test rows."""
    preds = stored_baseline(Workspace(spark, source), month).where(F.col("pred").isNotNull())
    return evaluate.errors_by_hour(preds, keys=())


def zone_demand_profile(spark: SparkSession, source: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """Weekly demand profile per zone: what the seasonal baseline learns from.

    Per zone and hour of week of month ``month``'s hourly rows: the hours
    observed, total and mean pickups, and the slot's share of the zone's
    month, with labels. Empty hours have no row, so the mean is over
    observed hours, as in the baseline.
    """
    ws = Workspace(spark, source)
    hourly = base.with_hour_of_week(ingest.ensure_hourly(ws, month))
    slots = hourly.groupBy("zone_id", "borough", "zone_name", "hour_of_week").agg(
        F.count(F.lit(1)).cast("bigint").alias("observed_hours"),
        F.sum("pickups").cast("bigint").alias("pickups"),
        F.avg("pickups").alias("mean_pickups"),
    )
    zone_total = F.sum("pickups").over(Window.partitionBy("zone_id"))
    return slots.select(
        F.lit(month).alias("month"),
        "zone_id",
        "borough",
        "zone_name",
        "hour_of_week",
        "observed_hours",
        "pickups",
        "mean_pickups",
        (F.col("pickups") / zone_total).alias("share_of_zone"),
    )


def zone_error_drift(spark: SparkSession, source: str) -> DataFrame:
    """How each zone's baseline error moves from one monthly file to the next.

    Every month is backtested on its own (as in the all-months backtest);
    per month and zone: predicted test rows, MAE, and the change from the
    zone's MAE in the previous month it was predicted in (null for its first).
    The window runs over each zone's months, a handful of rows.
    """
    scored = write_all_months_baseline(Workspace(spark, source))
    per_zone = (
        evaluate.row_errors(scored.where(F.col("pred").isNotNull()))
        .groupBy("month", "zone_id")
        .agg(F.count(F.lit(1)).cast("bigint").alias("n"), F.avg("abs_err").alias("mae"))
    )
    previous = F.lag("mae").over(Window.partitionBy("zone_id").orderBy("month"))
    drift = per_zone.select(
        "month", "zone_id", "n", "mae", previous.alias("previous_mae"), (F.col("mae") - previous).alias("mae_change")
    ).checkpoint(eager=True)
    scored.unpersist()
    return drift


def baseline_error_by_horizon(spark: SparkSession, source: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """How the seasonal mean degrades over the test quarter.

    Month ``month``'s predicted test rows grouped by whole days since the
    first test hour: rows, MAE and RMSE per day of horizon.
    """
    preds = stored_baseline(Workspace(spark, source), month).where(F.col("pred").isNotNull())
    first = ntz_literal(preds.agg(F.min("datetime_hour")).first()[0])
    days = F.floor(hours_between(first, F.col("datetime_hour")) / F.lit(24.0)).cast("int")
    errs = evaluate.row_errors(preds)
    return errs.groupBy(days.alias("horizon_day")).agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.avg("abs_err").alias("mae"),
        F.sqrt(F.avg("sq_err")).alias("rmse"),
    )


def zone_hour_coverage(spark: SparkSession, source: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """Per zone, the share of the calendar month's hours with at least one clean trip.

    Sparse zones are where row offsets (``lag_168`` and the trailing means)
    reach much further back than the hours they are named after.
    """
    hourly = ingest.ensure_hourly(Workspace(spark, source), month)
    start = F.to_timestamp_ntz(F.lit(f"{month}-01 00:00:00"))
    in_month = (F.col("datetime_hour") >= start) & (F.col("datetime_hour") < F.add_months(start, 1).cast("timestamp_ntz"))
    hours = hours_between(start, F.add_months(start, 1).cast("timestamp_ntz"))
    return hourly.where(in_month).groupBy("zone_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("hours_with_trips"),
    ).select(
        F.lit(month).alias("month"),
        "zone_id",
        "hours_with_trips",
        hours.cast("bigint").alias("hours_in_month"),
        (F.col("hours_with_trips") / hours).alias("coverage"),
    )


# Result SQL (DuckDB) ------------------------------------------------------

_BASE = f"WITH {hourly(MONTH)}, {BASELINE_CTES}"
_PREDICTED = "predicted AS (SELECT * FROM scored WHERE pred IS NOT NULL)"

FRACTION_SPLIT_SQL = f"{_BASE} SELECT zone_id, datetime_hour, pickups, side FROM split"

SEASONAL_MEANS_SQL = f"{_BASE} SELECT zone_id, hour_of_week, seasonal_pred AS pred FROM seasonal"

ZONE_MEANS_SQL = f"{_BASE} SELECT zone_id, zone_mean FROM zone_mean"

BASELINE_FORECAST_JOB_SQL = f"{_BASE} SELECT zone_id, datetime_hour, pickups, pred FROM scored"

_METRICS = """count(*)::BIGINT AS test_rows, count(pred)::BIGINT AS predicted_rows,
       count(*) FILTER (WHERE is_fallback)::BIGINT AS fallback_rows,
       avg(abs(pickups - pred)) AS mae, sqrt(avg((pickups - pred) * (pickups - pred))) AS rmse"""

BASELINE_OVERALL_METRICS_SQL = f"{_BASE} SELECT '{MONTH}' AS month, {_METRICS} FROM scored"

ALL_MONTHS_BASELINE_METRICS_SQL = (
    f"WITH {hourly(None)}, {BASELINE_CTES} SELECT month, {_METRICS} FROM scored GROUP BY month"
)

BASELINE_ZONE_MAE_SQL = f"{_BASE} SELECT zone_id, avg(abs(pickups - pred)) AS mae FROM scored GROUP BY zone_id"

TOP_BASELINE_ZONES_SQL = f"""{_BASE}, zone_mae AS (
  SELECT zone_id, avg(abs(pickups - pred)) AS mae FROM scored GROUP BY zone_id)
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY mae DESC NULLS LAST, zone_id)::INT AS rank, zone_id, mae FROM zone_mae)
WHERE rank <= 10"""

BASELINE_ERRORS_BY_ZONE_SQL = f"""{_BASE}, {_PREDICTED}, {zone_errors('predicted')}
SELECT '{MONTH}' AS month, * FROM by_zone"""

BASELINE_WORST_ZONES_REPORT_SQL = f"""{_BASE}, {_PREDICTED}, {zone_errors('predicted')}
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY mae DESC, zone_id)::INT AS rank, * FROM by_zone)
WHERE rank <= 15"""

BASELINE_ERRORS_BY_HOUR_SQL = f"{_BASE}, {_PREDICTED}, {hour_errors('predicted')} SELECT * FROM by_hour"

ZONE_DEMAND_PROFILE_SQL = f"""WITH {hourly(MONTH)},
slots AS (
  SELECT zone_id, borough, zone_name, ((isodow(datetime_hour) - 1) * 24 + hour(datetime_hour))::INT AS hour_of_week,
         count(*)::BIGINT AS observed_hours, sum(pickups)::BIGINT AS pickups, avg(pickups) AS mean_pickups
  FROM hourly GROUP BY ALL)
SELECT '{MONTH}' AS month, zone_id, borough, zone_name, hour_of_week, observed_hours, pickups, mean_pickups,
       pickups / sum(pickups) OVER (PARTITION BY zone_id) AS share_of_zone
FROM slots"""

ZONE_ERROR_DRIFT_SQL = f"""WITH {hourly(None)}, {BASELINE_CTES},
per_zone AS (
  SELECT month, zone_id, count(*)::BIGINT AS n, avg(abs(pickups - pred)) AS mae
  FROM scored WHERE pred IS NOT NULL GROUP BY ALL)
SELECT month, zone_id, n, mae, lag(mae) OVER (PARTITION BY zone_id ORDER BY month) AS previous_mae,
       mae - lag(mae) OVER (PARTITION BY zone_id ORDER BY month) AS mae_change
FROM per_zone"""

BASELINE_ERROR_BY_HORIZON_SQL = f"""{_BASE}, {_PREDICTED},
aged AS (
  SELECT *, floor((epoch_us(datetime_hour) - epoch_us((SELECT min(datetime_hour) FROM predicted)))::DOUBLE
                  / 3600000000.0 / 24.0)::INT AS horizon_day
  FROM predicted)
SELECT horizon_day, count(*)::BIGINT AS n, avg(abs(pickups - pred)) AS mae,
       sqrt(avg((pickups - pred) * (pickups - pred))) AS rmse
FROM aged GROUP BY horizon_day"""

ZONE_HOUR_COVERAGE_SQL = f"""WITH {hourly(MONTH)},
month_hours AS (
  SELECT TIMESTAMP '{MONTH}-01 00:00:00' AS start, TIMESTAMP '{MONTH}-01 00:00:00' + INTERVAL 1 MONTH AS stop)
SELECT '{MONTH}' AS month, zone_id, count(*)::BIGINT AS hours_with_trips,
       ((epoch_us(stop) - epoch_us(start)) // 3600000000)::BIGINT AS hours_in_month,
       count(*) / ((epoch_us(stop) - epoch_us(start)) / 3600000000.0) AS coverage
FROM hourly, month_hours
WHERE datetime_hour >= start AND datetime_hour < stop
GROUP BY zone_id, start, stop"""
