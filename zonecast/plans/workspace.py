"""A job's view of its inputs and of the tables it writes."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from zonecast.sources.inputs import read_zone_lookup, table_path
from zonecast.sources.store import StageStore, warehouse_root

DEFAULT_MONTH = "2025-04"

# Stage tables, in the order a monthly run writes them.
HOURLY = "hourly"
FEATURES = "features"
BASELINE_PREDICTIONS = "baseline_predictions"
MODEL_PREDICTIONS = "model_predictions"
INGEST_PROFILE = "ingest_profile"
FEATURE_RETENTION = "feature_retention"
# Hourly counts and features with merged feed trips, apart from those of the trip files alone.
MERGED_HOURLY = "hourly_merged"
MERGED_FEATURES = "features_merged"


class Workspace:
    """Input folder ``source`` plus the root folder of the derived tables.

    ``source`` holds ``taxi_trips``, ``taxi_zones``, ``trip_feed`` and
    ``external_forecasts`` as Parquet (a zone lookup CSV is also accepted
    through ``zones_path``). ``root`` defaults to a folder keyed by
    ``source`` under the session's warehouse or checkpoint folder.
    """

    def __init__(self, spark: SparkSession, source: str, root: str | None = None, zones_path: str | None = None):
        self.spark = spark
        self.source = source.rstrip("/")
        self.root = (root or warehouse_root(spark, source)).rstrip("/")
        self.store = StageStore(spark, self.root)
        self._zones_path = zones_path

    @property
    def trips_path(self) -> str:
        return table_path(self.source, "taxi_trips")

    @property
    def feed_path(self) -> str:
        return table_path(self.source, "trip_feed")

    @property
    def forecasts_path(self) -> str:
        return table_path(self.source, "external_forecasts")

    @property
    def zones_path(self) -> str:
        return self._zones_path or table_path(self.source, "taxi_zones")

    @cached_property
    def zones(self) -> DataFrame:
        return read_zone_lookup(self.spark, self.zones_path)

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    def model_path(self, month: str) -> str:
        return self.path("models", f"month={month}")

    def report_path(self, name: str) -> str:
        return self.path("reports", name)
