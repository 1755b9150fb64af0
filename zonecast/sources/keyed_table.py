"""A small table of counts that is updated by key, on plain files.

Rows are kept in buckets of Parquet files. An update writes new versions of
the buckets it touches and then replaces one commit record, which names the
current version of every bucket. Readers follow the record, so they see an
update in full or not at all, and a stop in between leaves the table as it was.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecast.sources.store import delete_folder, path_exists, read_text, replace_text

BUCKETS = 64
# Replaced versions that readers may still be using.
VERSIONS_KEPT = 2


class KeyedCounts:
    """Counts per key under ``root``, changed by adding to them.

    ``schema`` lists the keys and the count, ``bucket_by`` names the keys whose
    values share a bucket: rows that change together should share one, so that
    an update rewrites little. The commit record also keeps what the writer
    wants to remember (``note``).
    """

    def __init__(self, spark: SparkSession, root: str, schema: str, count: str, bucket_by: Column):
        self.spark, self.root, self.schema, self.count = spark, root, schema, count
        self._bucket = F.pmod(F.xxhash64(bucket_by), F.lit(BUCKETS)).cast("int")
        self._written: set[int] = set()
        self._replaced: list[list[str]] = []

    @property
    def _record(self) -> str:
        return f"{self.root}/commit.json"

    def committed(self) -> dict:
        """The last update's number, its note and the current version of every bucket."""
        if not path_exists(self.spark, self._record):
            return {"update": None, "note": {}, "buckets": {}}
        return json.loads(read_text(self.spark, self._record))

    def _read(self, buckets: dict[str, int]) -> DataFrame:
        if not buckets:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*[self._path(b, v) for b, v in sorted(buckets.items())])

    def _path(self, bucket: str, version: int) -> str:
        return f"{self.root}/version={version}/bucket={bucket}"

    def read(self) -> DataFrame:
        """All keys with their counts, one row each."""
        return self._read(self.committed()["buckets"])

    def add(self, changes: DataFrame, update: int, note: dict) -> None:
        """Add ``changes`` to the counts of their keys, as update number ``update``.

        Numbers grow from update to update. One that is already committed
        changes nothing, so a repeated update counts once.
        """
        state = self.committed()
        if state["update"] is not None and update <= state["update"]:
            return
        changes = changes.withColumn("bucket", self._bucket)
        touched = [str(r["bucket"]) for r in changes.select("bucket").distinct().collect()]
        if touched:
            old = {b: v for b, v in state["buckets"].items() if b in touched}
            keys = [c for c in changes.columns if c != self.count]
            merged = self._read(old).withColumn("bucket", self._bucket).unionByName(changes).groupBy(*keys)
            rows = merged.agg(F.sum(self.count).cast("bigint").alias(self.count))
            rows.repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(f"{self.root}/version={update}")
            state["buckets"] |= dict.fromkeys(touched, update)
            self._written.add(update)
        replace_text(self.spark, self._record, json.dumps({"update": update, "note": note, "buckets": state["buckets"]}))
        if touched:
            self._forget(old)

    def _forget(self, old: dict[str, int]) -> None:
        """Delete buckets this object wrote once they have been replaced for a while."""
        self._replaced.append([self._path(b, v) for b, v in old.items() if v in self._written])
        if len(self._replaced) > VERSIONS_KEPT:
            for path in self._replaced.pop(0):
                delete_folder(self.spark, path)
