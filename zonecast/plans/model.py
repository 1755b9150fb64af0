"""Boosted-tree jobs: 7-day holdout, one model per month, saved with its predictions.

Fitting 800 trees is the expensive step, so a month's model is saved with a
fingerprint of its training input and settings. A later job for the same
month and the same feature rows loads that model instead of fitting again;
this is also how a monthly run resumes after a stop. Any change to the
features or the settings changes the fingerprint and forces a new fit.
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecast import schemas
from zonecast.operators import evaluate, splits
from zonecast.operators import model as gbt
from zonecast.plans import baseline, features, ingest
from zonecast.plans.sql_parts import FEATURE_CTES, MONTH, hourly
from zonecast.plans.workspace import DEFAULT_MONTH, FEATURES, MODEL_PREDICTIONS, Workspace
from zonecast.sources.error_tables import write_error_csv
from zonecast.sources.store import path_exists, read_text, write_text

log = logging.getLogger(__name__)
# Months fitted at the same time; the others wait their turn.
FITS_AT_ONCE = 2
# Ends the fingerprint of a month that had no rows to learn from, so no model.
UNTRAINED = " untrained"
PREVIOUS_SCHEMA = (
    "month string, previous_month string, zone_id int, datetime_hour timestamp_ntz, pickups bigint, own_pred double, previous_pred double"
)
PREDICTION_COLUMNS = ("zone_id", "zone_name", "borough", "datetime_hour", "pickups", "pred")


def fingerprint(rows: DataFrame, settings: gbt.TreeSettings) -> str:
    """Row count and an order-free hash of the rows, with the settings."""
    cols = [F.col(c) for c in rows.columns if c != "month"]
    summary = rows.agg(
        F.count(F.lit(1)).alias("n"),
        F.bit_xor(F.xxhash64(*cols)).alias("h"),
    ).first()
    return f"rows={summary['n']} hash={summary['h']} {settings.describe()}"


def _fingerprint_path(ws: Workspace, month: str) -> str:
    return ws.path("models", f"fingerprint_month={month}.txt")


def holdout(features_rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    labelled = splits.last_days_split(features_rows, keys=("month",))
    train = labelled.where(F.col("side") == F.lit(splits.TRAIN)).drop("side")
    test = labelled.where(F.col("side") == F.lit(splits.TEST)).drop("side")
    return train, test


def fit_and_forecast(
    train: DataFrame, test: DataFrame, settings: gbt.TreeSettings, model_dir: str
) -> tuple[DataFrame, bool]:
    """Fit on ``train``, save the model and score ``test``; whether there was a model to fit.

    Without rows to learn from, the forecast is each row's trailing mean of 24 rows.
    """
    train = train.persist()
    try:
        if train.isEmpty():
            log.warning("no rows before the holdout to learn from; forecasting trailing means instead of %s", model_dir)
            return test.withColumn("pred", F.col("roll_mean_24")), False
        model = gbt.fit_model(train, settings)
        gbt.save_model(model, model_dir)
        return gbt.forecast(model, test), True
    finally:
        train.unpersist()


def has_model(ws: Workspace, month: str) -> bool:
    """Whether month ``month`` was fitted, which takes rows to learn from."""
    fp_path = _fingerprint_path(ws, month)
    return path_exists(ws.spark, fp_path) and not read_text(ws.spark, fp_path).strip().endswith(UNTRAINED)


def saved_model(ws: Workspace, month: str) -> PipelineModel:
    """Month ``month``'s saved model; an error when there is none."""
    if not has_model(ws, month):
        raise FileNotFoundError(f"month {month!r} has no saved model under {ws.root}")
    return gbt.load_model(ws.model_path(month))


def run_gbt(ws: Workspace, month: str, settings: gbt.TreeSettings = gbt.TreeSettings(), reuse: bool = True) -> DataFrame:
    """Fit (or reuse) month ``month``'s model and write its holdout predictions.

    Reads month ``month`` of the feature table (an error when it is missing),
    splits at ``latest hour - 7 days``, fits on the rows before, scores the
    rows from the cutoff on, saves the model under the month, writes the
    month of the model prediction table and a report with MAE, RMSE, the
    split bounds and sizes, and split counts per input. A month without rows
    before its holdout has nothing to learn from: its rows are forecast by
    their trailing mean of 24 rows, and no model is saved.
    """
    rows = ws.store.read_month(FEATURES, month, schemas.FEATURES)
    mark = fingerprint(rows, settings)
    fp_path = _fingerprint_path(ws, month)
    done = (
        reuse
        and path_exists(ws.spark, fp_path)
        and ws.store.has_month(MODEL_PREDICTIONS, month)
        and read_text(ws.spark, fp_path).strip().removesuffix(UNTRAINED) == mark
    )
    if not done:
        train, test = holdout(rows)
        scored, trained = fit_and_forecast(train, test, settings, ws.model_path(month))
        ws.store.write_month(evaluate.project_predictions(scored), MODEL_PREDICTIONS, month)
        if trained:
            write_report(ws, month, rows)
        # Last, so that a stop before it makes the next run write all of them.
        write_text(ws.spark, fp_path, mark if trained else mark + UNTRAINED)
    return ws.store.read_month(MODEL_PREDICTIONS, month, schemas.MODEL_PREDICTIONS)


def write_report(ws: Workspace, month: str, rows: DataFrame) -> None:
    preds = ws.store.read_month(MODEL_PREDICTIONS, month, schemas.MODEL_PREDICTIONS)
    metrics = evaluate.overall_metrics(preds, keys=()).first()
    summary = splits.split_summary(splits.last_days_split(rows, keys=("month",))).first()
    counts = gbt.split_counts(ws.spark, ws.model_path(month)).collect()
    lines = [
        f"# Boosted-tree report ({month})",
        "",
        f"- MAE: {metrics['mae']}",
        f"- RMSE: {metrics['rmse']}",
        f"- last training hour: {summary['last_train_hour']}",
        f"- first test hour: {summary['first_test_hour']}",
        f"- sizes: train {summary['train_rows']}, test {summary['test_rows']}",
        "",
        "## Split counts per input",
        "",
    ]
    lines += [f"- {r['feature']}: {r['splits']}" for r in counts]
    write_text(ws.spark, ws.report_path(f"gbt_report_{month}.md"), "\n".join(lines) + "\n")
    log.info(
        "gbt %s: last train hour %s, first test hour %s, sizes %s/%s, MAE=%s RMSE=%s",
        month, summary["last_train_hour"], summary["first_test_hour"], summary["train_rows"],
        summary["test_rows"], metrics["mae"], metrics["rmse"],
    )


def ensure_gbt(ws: Workspace, month: str, settings: gbt.TreeSettings = gbt.TreeSettings()) -> DataFrame:
    features.ensure_features(ws, month)
    return run_gbt(ws, month, settings)


def model_predictions(ws: Workspace, month: str, settings: gbt.TreeSettings = gbt.TreeSettings()) -> DataFrame:
    return ensure_gbt(ws, month, settings).drop("month")


def _labels_path(ws: Workspace, name: str, month: str) -> str:
    return ws.report_path(f"{name}_{month}.csv")


def labelled_zone_report(spark: SparkSession, predictions: DataFrame, out_path: str, report_path: str) -> DataFrame:
    """Errors by zone and label of a prediction table, written to ``out_path``.

    The CSV (mae descending) and the top-15 report go to their own paths, not
    to the canonical zone error table.
    """
    table = evaluate.errors_by_labelled_zone(predictions)
    write_error_csv(table, out_path, [F.desc("mae"), F.asc("zone_id")])
    top = evaluate.top_k(table, 15, [F.desc_nulls_last("mae"), F.asc("zone_id")]).orderBy("rank").collect()
    write_text(
        spark,
        report_path,
        "\n".join(f"{r['rank']}. zone {r['zone_id']} ({r['borough']}, {r['zone_name']}): mae {r['mae']}" for r in top) + "\n",
    )
    return table


# Queries -------------------------------------------------------------------


def assemble_features(spark: SparkSession, source: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """The model's input rows of month ``month``: label and the 15 inputs."""
    ws = Workspace(spark, source)
    return gbt.assemble_inputs(features.ensure_features(ws, month))


def gbt_training_job(spark: SparkSession, source: str, month: str = DEFAULT_MONTH, settings: gbt.TreeSettings = gbt.TreeSettings()) -> DataFrame:
    """Train on month ``month``'s features before the holdout, score the holdout."""
    return model_predictions(Workspace(spark, source), month, settings)


def gbt_forecast_all_months(
    spark: SparkSession, source: str, settings: gbt.TreeSettings = gbt.TreeSettings()
) -> DataFrame:
    """One model per monthly file, each fitted and scored on its own month.

    A few months are fitted at a time, however many there are; each fit is an
    ordinary distributed MLlib job on the shared session.
    """
    ws = Workspace(spark, source)
    months = features.write_all_months_features(ws)
    with ThreadPoolExecutor(max_workers=FITS_AT_ONCE) as pool:
        list(pool.map(lambda m: run_gbt(ws, m, settings), sorted(months)))
    return ws.store.read(MODEL_PREDICTIONS, schemas.MODEL_PREDICTIONS).where(F.col("month").isin(months))


def previous_model_job(spark: SparkSession, source: str, settings: gbt.TreeSettings = gbt.TreeSettings()) -> DataFrame:
    """Does an older model still hold? Each month's holdout as the latest earlier month's saved model sees it.

    Both models get the month's own features and are scored on the same rows;
    a report has their errors per month. The first month with a model is not
    compared.
    """
    ws = Workspace(spark, source)
    gbt_forecast_all_months(spark, source, settings)
    fitted = [m for m in ingest.trip_months(ws) if has_model(ws, m)]
    compared = spark.createDataFrame([], PREVIOUS_SCHEMA)
    for month in ingest.trip_months(ws):
        if earlier := [m for m in fitted if m < month]:
            _, test = holdout(ws.store.read_month(FEATURES, month, schemas.FEATURES))
            older = gbt.forecast(saved_model(ws, earlier[-1]), test).select("zone_id", "datetime_hour", F.col("pred").alias("previous_pred"))
            own = ws.store.read_month(MODEL_PREDICTIONS, month, schemas.MODEL_PREDICTIONS).withColumnRenamed("pred", "own_pred")
            rows = own.join(older, ["zone_id", "datetime_hour"]).withColumn("previous_month", F.lit(earlier[-1]))
            compared = compared.unionByName(rows.select(*compared.columns))
    compared.write.mode("overwrite").parquet(ws.path("previous_model_forecasts"))
    compared = spark.read.parquet(ws.path("previous_model_forecasts"))
    lines = []
    for name in ("own_pred", "previous_pred"):
        errors = evaluate.overall_metrics(compared.withColumn("pred", F.col(name)), keys=("month",)).orderBy("month").collect()
        lines += [f"{r['month']}  {name}  mae={r['mae']}  rmse={r['rmse']}" for r in errors]
    write_text(spark, ws.report_path("previous_models.txt"), "\n".join(lines) + "\n")
    return compared


def feature_importance(spark: SparkSession, source: str, month: str = DEFAULT_MONTH, settings: gbt.TreeSettings = gbt.TreeSettings()) -> DataFrame:
    """Split counts per input of month ``month``'s model, most used first."""
    ws = Workspace(spark, source)
    ensure_gbt(ws, month, settings)
    return gbt.split_counts(spark, ws.model_path(month))


def save_model(spark: SparkSession, source: str, month: str = DEFAULT_MONTH, settings: gbt.TreeSettings = gbt.TreeSettings()) -> DataFrame:
    """Reload month ``month``'s saved model and score its holdout again."""
    ws = Workspace(spark, source)
    ensure_gbt(ws, month, settings)
    rows = ws.store.read_month(FEATURES, month, schemas.FEATURES)
    _, test = holdout(rows)
    return gbt.forecast(saved_model(ws, month), test).select(*PREDICTION_COLUMNS)


def model_errors_by_zone(spark: SparkSession, source: str, month: str = DEFAULT_MONTH, settings: gbt.TreeSettings = gbt.TreeSettings()) -> DataFrame:
    """Per-zone errors of month ``month``'s model predictions, saved as CSV."""
    ws = Workspace(spark, source)
    table = evaluate.errors_by_zone(model_predictions(ws, month, settings), ws.zones, keys=())
    write_error_csv(table, _labels_path(ws, "model_errors_by_zone", month), [F.desc("mae"), F.asc("zone_id")])
    return table


def model_errors_by_hour(spark: SparkSession, source: str, month: str = DEFAULT_MONTH, settings: gbt.TreeSettings = gbt.TreeSettings()) -> DataFrame:
    """Errors of month ``month``'s model predictions per weekday and hour, saved as CSV."""
    ws = Workspace(spark, source)
    table = evaluate.errors_by_hour(model_predictions(ws, month, settings), keys=())
    write_error_csv(table, _labels_path(ws, "model_errors_by_hour", month), [F.desc("mae"), F.asc("day_of_week"), F.asc("hour")])
    return table


def model_vs_baseline_accuracy(spark: SparkSession, source: str, month: str = DEFAULT_MONTH, settings: gbt.TreeSettings = gbt.TreeSettings()) -> DataFrame:
    """MAE and RMSE of the model and of the baseline, each on its own test rows."""
    ws = Workspace(spark, source)
    model_rows = model_predictions(ws, month, settings).select("pickups", "pred").withColumn("forecast", F.lit("model"))
    base_rows = (
        baseline.ensure_baseline(ws, month)
        .where(F.col("pred").isNotNull())
        .select("pickups", "pred")
        .withColumn("forecast", F.lit("baseline"))
    )
    metrics = evaluate.overall_metrics(base_rows.unionByName(model_rows), keys=("forecast",))
    return metrics.select(
        "forecast", F.lit(month).alias("month"), F.col("n").alias("test_rows"), "mae", "rmse"
    )


def labelled_zone_report_job(spark: SparkSession, source: str, month: str = DEFAULT_MONTH, settings: gbt.TreeSettings = gbt.TreeSettings()) -> DataFrame:
    """Errors by zone and label of the model predictions, to its own CSV path."""
    ws = Workspace(spark, source)
    return labelled_zone_report(
        spark,
        model_predictions(ws, month, settings),
        _labels_path(ws, "labelled_zone_errors", month),
        ws.report_path(f"labelled_zone_report_{month}.md"),
    )


def compare_on_common_rows(model_rows: DataFrame, baseline_rows: DataFrame) -> DataFrame:
    """MAE and RMSE of both forecasts over the zone-hours both predicted.

    An inner join on (zone_id, datetime_hour): both sides hold at most one
    row per zone-hour of the month.
    """
    m = model_rows.select("zone_id", "datetime_hour", "pickups", F.col("pred").alias("model_pred"))
    b = baseline_rows.where(F.col("pred").isNotNull()).select(
        "zone_id", "datetime_hour", F.col("pred").alias("baseline_pred")
    )
    both = m.join(b, on=["zone_id", "datetime_hour"], how="inner")
    model_err = F.col("pickups").cast("double") - F.col("model_pred")
    base_err = F.col("pickups").cast("double") - F.col("baseline_pred")
    return both.agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.avg(F.abs(model_err)).alias("model_mae"),
        F.sqrt(F.avg(model_err * model_err)).alias("model_rmse"),
        F.avg(F.abs(base_err)).alias("baseline_mae"),
        F.sqrt(F.avg(base_err * base_err)).alias("baseline_rmse"),
    )


def model_vs_baseline_same_rows(spark: SparkSession, source: str, month: str = DEFAULT_MONTH, settings: gbt.TreeSettings = gbt.TreeSettings()) -> DataFrame:
    """Model and baseline accuracy on the holdout rows the baseline also predicts.

    The 7-day holdout and the last quarter of the rows overlap; on the
    overlap the two forecasts are directly comparable.
    """
    ws = Workspace(spark, source)
    table = compare_on_common_rows(model_predictions(ws, month, settings), baseline.ensure_baseline(ws, month))
    return table.select(F.lit(month).alias("month"), *table.columns)


# Result SQL (DuckDB) ------------------------------------------------------

ASSEMBLE_FEATURES_SQL = f"""WITH {hourly(MONTH)}, {FEATURE_CTES}
SELECT zone_id, datetime_hour, pickups::DOUBLE AS label, zone_id::DOUBLE AS zone, hour::DOUBLE AS hour,
       day_of_week::DOUBLE AS day_of_week, is_weekend::DOUBLE AS is_weekend, hour_of_week::DOUBLE AS hour_of_week,
       lag_1, lag_2, lag_24, coalesce(lag_168, -1.0) AS lag_168, roll_mean_3, roll_mean_6, roll_mean_24,
       coalesce(roll_mean_168, -1.0) AS roll_mean_168, has_lag_168::DOUBLE AS has_lag_168,
       has_roll_168::DOUBLE AS has_roll_168
FROM features"""
