"""Tables a job writes on its way, and small helpers its tasks share."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession

from zonecast.sources.inputs import table_path
from zonecast.sources.store import _fs_path, checkpoint_root

# ASCII upper case to lower case, every other byte unchanged.
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(source, name))


def words_of(text: bytes | None) -> list[bytes]:
    """Lower-cased words of a UTF-8 text, split at the six ASCII white spaces."""
    return text.translate(LOWER).split() if text else []


class Scratch:
    """Parquet tables of one run in the folder all executors share.

    They cut lineage, so work done is not repeated when an executor is lost.
    ``drop`` removes a table this object wrote once nothing reads it any more.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.root = f"{checkpoint_root(spark)}/llm/{uuid.uuid4().hex}"
        self._written: set[str] = set()

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        path = f"{self.root}/{name}"
        df.write.parquet(path)
        self._written.add(name)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, name: str) -> None:
        if name in self._written:
            fs, path = _fs_path(self.spark, f"{self.root}/{name}")
            fs.delete(path, True)
            self._written.remove(name)


class PretokenCache:
    """What an encoder returns for each pre-token, asked once per distinct one.

    Unknown pre-tokens of a text go to ``encode_many`` together. Past
    ``entries`` the cache starts again from ``frequent``, so a worker's memory
    stays bounded however many distinct words it meets.
    """

    def __init__(self, encode_many: Callable[[list[str]], list], entries: int, frequent: dict | None = None):
        self._encode_many = encode_many
        self._entries = entries
        self._frequent = frequent or {}
        self._known = dict(self._frequent)

    def values_of(self, pretokens: list[str]) -> Iterator:
        if len(self._known) > self._entries:
            self._known = dict(self._frequent)
        if missing := list(set(pretokens).difference(self._known)):
            self._known.update(zip(missing, self._encode_many(missing)))
        return map(self._known.__getitem__, pretokens)
