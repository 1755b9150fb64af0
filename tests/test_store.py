"""Month partitions: rewriting a month leaves the others intact."""

from __future__ import annotations
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from zonecast import schemas
from zonecast.sources.store import StageStore, warehouse_root


def test_month_rewrite_keeps_other_months(spark, scratch_dir):
    store = StageStore(spark, scratch_dir)
    def rows(n):
        return spark.createDataFrame(
            [(z, None, n, None, None) for z in range(n)],
            "zone_id int, datetime_hour timestamp_ntz, pickups bigint, borough string, zone_name string",
        )

    store.write_month(rows(3), "hourly", "2025-03")
    store.write_month(rows(4), "hourly", "2025-04")
    store.write_month(rows(2), "hourly", "2025-04")
    table = store.read("hourly", schemas.HOURLY)
    counts = {r["month"]: r["count"] for r in table.groupBy("month").count().collect()}
    assert counts == {"2025-03": 3, "2025-04": 2}
    assert dict(table.dtypes)["pickups"] == "bigint" and dict(table.dtypes)["datetime_hour"] == "timestamp_ntz"


def test_missing_month_is_an_error(spark, scratch_dir):
    store = StageStore(spark, scratch_dir)
    with pytest.raises(FileNotFoundError):
        store.read_month("hourly", "2030-01", schemas.HOURLY)
    assert store.read("never", schemas.HOURLY).count() == 0
    assert store.months("never").where(F.lit(True)).count() == 0


def test_an_empty_month_replaces_the_old_one(spark, scratch_dir):
    store, schema = StageStore(spark, scratch_dir), T.StructType([T.StructField("n", T.LongType())])
    for month in ("2025-03", "2025-04"):
        store.write_month(spark.range(3).select(F.col("id").alias("n")), "counts", month)
    store.write_month(spark.createDataFrame([], schema), "counts", "2025-04")
    assert store.read_month("counts", "2025-04", schema).isEmpty()
    assert store.read_month("counts", "2025-03", schema).count() == 3


def test_the_table_folder_does_not_depend_on_where_a_job_starts(spark, tmp_path, monkeypatch):
    first = warehouse_root(spark, "file:///data/taxi")
    monkeypatch.chdir(tmp_path)
    assert warehouse_root(spark, "file:///data/taxi") == first
