"""Errors per zone over any span of days, from small stored summaries.

Each forecast run is reduced once to one row per day and zone: how many rows,
the sums behind MAE and RMSE, and a quantile sketch of the absolute errors.
All of these can be merged, so a span of days over any number of runs is
answered from the summaries, however large the predictions are. Runs are
partitions of their own: a new run is added without touching earlier ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecast.operators import evaluate
from zonecast.plans import evaluation
from zonecast.plans.sql_parts import NORMALIZED_CTE
from zonecast.plans.workspace import Workspace
from zonecast.sources.store import path_exists

SUMMARIES = "daily_error_summaries"
SUMMARY_SCHEMA = "zone_id int, day date, n bigint, abs_sum double, sq_sum double, errors binary, run_id bigint"
# The sketch keeps up to a few thousand errors as they are; beyond that its rank error stays near 0.1%.
SKETCH_SIZE = 2048


def daily_summaries(predictions: DataFrame) -> DataFrame:
    """One row per run, day and zone of normalised predictions; rows without an hour are left out."""
    errors = evaluate.row_errors(predictions.where("datetime_hour is not null"))
    return errors.groupBy("run_id", F.to_date("datetime_hour").alias("day"), "zone_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("abs_err").alias("abs_sum"),
        F.sum("sq_err").alias("sq_sum"),
        F.kll_sketch_agg_double("abs_err", SKETCH_SIZE).alias("errors"),
    )


def stored_summaries(ws: Workspace) -> DataFrame:
    path = ws.path(SUMMARIES)
    if not path_exists(ws.spark, path):
        return ws.spark.createDataFrame([], SUMMARY_SCHEMA)
    return ws.spark.read.schema(SUMMARY_SCHEMA).parquet(path)


def add_runs(ws: Workspace, predictions: DataFrame) -> list[int]:
    """Summarise the runs of normalised ``predictions`` that have no summaries yet; returns their ids.

    Only the run ids are compared with what is stored; of the predictions, the
    scan then reads the new runs alone. A run without a valid hour has nothing to store.
    """
    known = stored_summaries(ws).select("run_id").distinct()
    runs = predictions.where("datetime_hour is not null").select("run_id").distinct()
    new = sorted(r["run_id"] for r in runs.join(known, "run_id", "left_anti").collect())
    if new:
        (
            daily_summaries(predictions.where(F.col("run_id").isin(new)))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("run_id")
            .parquet(ws.path(SUMMARIES))
        )
    return new


def errors_over(summaries: DataFrame, first_day: str | None = None, last_day: str | None = None) -> DataFrame:
    """Errors per zone, all runs together, from the first to the last day (both included)."""
    for day, after in ((first_day, True), (last_day, False)):
        if day is not None:
            limit = F.lit(day).cast("date")
            summaries = summaries.where(F.col("day") >= limit if after else F.col("day") <= limit)
    merged = summaries.groupBy("zone_id").agg(
        F.sum("n").cast("bigint").alias("n"),
        F.count_distinct("run_id").cast("bigint").alias("runs"),
        F.sum("abs_sum").alias("abs_sum"),
        F.sum("sq_sum").alias("sq_sum"),
        F.kll_merge_agg_double("errors", SKETCH_SIZE).alias("errors"),
    )
    return merged.select(
        "zone_id",
        "n",
        "runs",
        (F.col("abs_sum") / F.col("n")).alias("mae"),
        F.sqrt(F.col("sq_sum") / F.col("n")).alias("rmse"),
        F.kll_sketch_get_quantile_double("errors", F.lit(0.5)).alias("median_abs_err"),
        F.kll_sketch_get_quantile_double("errors", F.lit(evaluate.P95)).alias("p95_abs_err"),
    )


# Queries -------------------------------------------------------------------


def error_history_job(
    spark: SparkSession, source: str, first_day: str | None = None, last_day: str | None = None
) -> DataFrame:
    """Add runs not summarised yet, then answer the span from the summaries alone."""
    ws = Workspace(spark, source)
    add_runs(ws, evaluation.normalized(ws))
    return errors_over(stored_summaries(ws), first_day, last_day)


# Result SQL (DuckDB) ------------------------------------------------------

# Sorted errors next to the exact figures; the job's two quantiles are among them, near these ranks.
ERROR_HISTORY_SQL = f"""WITH {NORMALIZED_CTE}
SELECT zone_id, count(*)::BIGINT AS n, count(DISTINCT run_id)::BIGINT AS runs, avg(abs(pickups - pred)) AS mae,
       sqrt(avg((pickups - pred) * (pickups - pred))) AS rmse, list_sort(list(abs(pickups - pred))) AS errors
FROM norm WHERE datetime_hour IS NOT NULL GROUP BY zone_id"""
