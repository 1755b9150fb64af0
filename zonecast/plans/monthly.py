"""A month's full run: hourly counts, features, baseline, boosted trees, evaluation.

Stages run in order and each writes month ``m`` of its table with a
partition overwrite, so a rerun after a stop at any point rewrites the
stages it reaches and leaves every table holding month ``m`` exactly once;
the model stage resumes from the saved model when its input is unchanged.
A stage whose upstream month is missing fails instead of writing nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecast import schemas
from zonecast.operators import model as gbt
from zonecast.plans import baseline, evaluation, features, ingest
from zonecast.plans import model as model_jobs
from zonecast.plans.sql_parts import BASELINE_CTES, FEATURE_CTES, HOLDOUT_CTE, MONTH, hourly
from zonecast.plans.workspace import DEFAULT_MONTH, Workspace
from zonecast.sources.error_tables import read_error_tables

STAGES = ("hourly", "features", "baseline_predictions", "model_predictions", "errors_by_zone", "errors_by_hour")


def run_month(ws: Workspace, month: str, settings: gbt.TreeSettings = gbt.TreeSettings()) -> dict[str, DataFrame]:
    """Run every stage for ``month`` and return each stage's stored month.

    Stages whose stored month is current are kept (this is how a run resumes
    after a stop); the evaluation tables are always rewritten.
    """
    hourly = ingest.ensure_hourly(ws, month)
    feats = features.ensure_features(ws, month)
    base = baseline.ensure_baseline(ws, month)
    preds = model_jobs.run_gbt(ws, month, settings)
    out_dir = ws.path("evaluation", f"month={month}")
    evaluation.evaluate_predictions(ws.spark, preds.drop("month"), ws.zones, out_dir, keys=())
    by_zone, by_hour = read_error_tables(ws.spark, out_dir, schemas.ERRORS_BY_ZONE, schemas.ERRORS_BY_HOUR)
    if by_hour is None:
        by_hour = ws.spark.createDataFrame([], schemas.ERRORS_BY_HOUR)
    return dict(zip(STAGES, (hourly, feats, base, preds, by_zone, by_hour)))


def monthly_forecast_run(spark: SparkSession, source: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """Run all stages for ``month``; one row per stage table with its row count."""
    tables = run_month(Workspace(spark, source), month)
    counts = None
    for stage in STAGES:
        row = tables[stage].agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(
            F.lit(stage).alias("stage"), F.lit(month).alias("month"), "row_count"
        )
        counts = row if counts is None else counts.unionByName(row)
    return counts


# Result SQL (DuckDB) ------------------------------------------------------

MONTHLY_FORECAST_RUN_SQL = f"""WITH {hourly(MONTH)}, {FEATURE_CTES}, {HOLDOUT_CTE}, {BASELINE_CTES},
test AS (SELECT * FROM holdout WHERE side = 'test')
SELECT 'hourly' AS stage, '{MONTH}' AS month, (SELECT count(*) FROM hourly)::BIGINT AS row_count
UNION ALL SELECT 'features', '{MONTH}', (SELECT count(*) FROM features)::BIGINT
UNION ALL SELECT 'baseline_predictions', '{MONTH}', (SELECT count(*) FROM scored)::BIGINT
UNION ALL SELECT 'model_predictions', '{MONTH}', (SELECT count(*) FROM test)::BIGINT
UNION ALL SELECT 'errors_by_zone', '{MONTH}', (SELECT count(DISTINCT zone_id) FROM test)::BIGINT
UNION ALL SELECT 'errors_by_hour', '{MONTH}', (SELECT count(DISTINCT (day_of_week, hour)) FROM test)::BIGINT"""
