"""Command line: run one job for one month.

    python -m zonecast hourly   --source DIR --month 2025-04
    python -m zonecast features --source DIR --month 2025-04
    python -m zonecast baseline --source DIR --month 2025-04
    python -m zonecast gbt      --source DIR --month 2025-04
    python -m zonecast monthly  --source DIR --month 2025-04
    python -m zonecast evaluate --predictions FILE --zones FILE --out DIR
    python -m zonecast stream   --source DIR
    python -m zonecast upsert   --source DIR --month 2025-04

Stage tables go under ``zonecast.warehouse.dir`` or the session's checkpoint
folder (see ``zonecast.sources.store``).
"""

from __future__ import annotations

import argparse
import logging

from pyspark.sql import SparkSession

from zonecast.plans import baseline, evaluation, features, ingest, model, monthly
from zonecast.plans.workspace import DEFAULT_MONTH
from zonecast.streaming import feed_jobs, upsert

MONTHLY_JOBS = {
    "hourly": ingest.hourly_demand_job,
    "features": features.feature_table_job,
    "baseline": baseline.baseline_forecast_job,
    "gbt": model.gbt_training_job,
    "monthly": monthly.monthly_forecast_run,
    "upsert": upsert.hourly_demand_upsert,
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="zonecast")
    parser.add_argument("job", choices=[*MONTHLY_JOBS, "evaluate", "stream"])
    parser.add_argument("--source", help="folder with the input tables")
    parser.add_argument("--month", default=DEFAULT_MONTH)
    parser.add_argument("--predictions", help="prediction table to evaluate")
    parser.add_argument("--zones", help="zone lookup (Parquet or CSV)")
    parser.add_argument("--out", help="folder for the evaluation tables")
    args = parser.parse_args(argv)
    logging.basicConfig(level=logging.INFO)
    spark = SparkSession.builder.appName(f"zonecast-{args.job}").getOrCreate()
    if args.job == "evaluate":
        tables = evaluation.evaluate_prediction_table(spark, args.predictions, args.zones, args.out)
        tables["overall"].show(truncate=False)
    elif args.job == "stream":
        feed_jobs.stream_hourly_demand(spark, args.source).show()
    else:
        MONTHLY_JOBS[args.job](spark, args.source, month=args.month).show()


if __name__ == "__main__":
    main()
