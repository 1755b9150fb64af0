"""Where jobs keep their tables, and the month-partitioned stage tables.

Every stage table (hourly counts, features, predictions) is Parquet
partitioned by ``month``. A job overwrites only the partition of the month it
ran for (dynamic partition overwrite), so reruns replace exactly that month,
and a stopped run leaves the previous copy in place: Spark moves the new
partition in only when the write job commits.
"""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

WAREHOUSE_CONF = "zonecast.warehouse.dir"
CHECKPOINT_CONF = "spark.checkpoint.dir"
LOCAL_CHECKPOINT_CONF = "zonecast.checkpoint.dir"


def _conf(spark: SparkSession, key: str) -> str | None:
    value = spark.conf.get(key, None)
    if value:
        return value
    return spark.sparkContext.getConf().get(key, None)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Only when it is unset and Spark runs in local mode does this pick a folder
    of its own (kept in ``zonecast.checkpoint.dir`` for the session); on a
    cluster an unset checkpoint folder is an error, because a machine-local
    folder would not survive the loss of an executor.
    """
    root = _conf(spark, CHECKPOINT_CONF) or _conf(spark, LOCAL_CHECKPOINT_CONF)
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set; name a shared folder for checkpoints"
            )
        root = os.path.join(tempfile.gettempdir(), f"zonecast-{os.getuid()}")
        spark.conf.set(LOCAL_CHECKPOINT_CONF, root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root.rstrip("/") + "/rdd")
    return root.rstrip("/")


def warehouse_root(spark: SparkSession, source: str) -> str:
    """Folder holding the stage tables derived from the inputs in ``source``.

    ``zonecast.warehouse.dir`` wins when set; otherwise the tables live under
    the checkpoint folder. Each input folder gets its own subfolder, named by
    its full address on its file system, wherever a job starts.
    """
    base = _conf(spark, WAREHOUSE_CONF) or checkpoint_root(spark) + "/warehouse"
    checkpoint_root(spark)
    fs, path = _fs_path(spark, source)
    key = hashlib.sha1(fs.makeQualified(path).toString().encode()).hexdigest()[:12]
    return f"{base.rstrip('/')}/{key}"


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on whatever file system it names."""
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath))


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` names a file (not a folder)."""
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath)) and bool(fs.getFileStatus(hpath).isFile())


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file (a report) through the Hadoop file system."""
    fs, hpath = _fs_path(spark, path)
    out = fs.create(hpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def replace_text(spark: SparkSession, path: str, text: str) -> None:
    """Replace a small text file in one step: readers see the old text or the new one."""
    write_text(spark, f"{path}.new", text)
    jvm = spark.sparkContext._jvm
    rename = jvm.org.apache.hadoop.fs.Options.Rename
    options = spark.sparkContext._gateway.new_array(rename, 1)
    options[0] = rename.OVERWRITE
    _, target = _fs_path(spark, path)
    _, written = _fs_path(spark, f"{path}.new")
    files = jvm.org.apache.hadoop.fs.FileContext.getFileContext(target.toUri(), spark.sparkContext._jsc.hadoopConfiguration())
    files.rename(written, target, options)


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller wrote itself."""
    fs, hpath = _fs_path(spark, path)
    fs.delete(hpath, True)


def read_text(spark: SparkSession, path: str) -> str:
    """A small text file, read through the Hadoop file system."""
    fs, hpath = _fs_path(spark, path)
    stream = fs.open(hpath)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


class StageStore:
    """Month-partitioned Parquet tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def month_path(self, table: str, month: str) -> str:
        return f"{self.path(table)}/month={month}"

    def has_month(self, table: str, month: str) -> bool:
        return path_exists(self.spark, self.month_path(table, month))

    def write_months(self, df: DataFrame, table: str, months: list[str]) -> None:
        """Overwrite ``months`` of ``table`` with ``df``; other months stay as they are.

        ``df`` is computed once. The write itself reports which months got
        rows, and those of ``months`` that got none become empty tables, which
        read as present.
        """
        written = Observation()
        (
            df.observe(written, F.collect_set("month").alias("months"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("month")
            .parquet(self.path(table))
        )
        for month in sorted(set(months).difference(written.get["months"])):
            empty = self.spark.createDataFrame([], df.drop("month").schema)
            empty.write.mode("overwrite").parquet(self.month_path(table, month))

    def write_month(self, df: DataFrame, table: str, month: str) -> None:
        """Overwrite month ``month`` of ``table`` with ``df`` (``month`` is set)."""
        self.write_months(df.withColumn("month", F.lit(month)), table, [month])

    def read(self, table: str, schema: T.StructType) -> DataFrame:
        """All months of ``table``; an empty table when nothing was written."""
        if not path_exists(self.spark, self.path(table)):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self.path(table)).select(*schema.names)

    def read_month(self, table: str, month: str, schema: T.StructType) -> DataFrame:
        """Month ``month`` of ``table``; a month never written is an error."""
        if not self.has_month(table, month):
            raise FileNotFoundError(
                f"stage table {table!r} has no month {month!r} under {self.root}"
            )
        return (
            self.spark.read.schema(schema)
            .parquet(self.path(table))
            .where(F.col("month") == F.lit(month))
            .select(*schema.names)
        )

    def months(self, table: str) -> DataFrame:
        """Distinct months stored in ``table``."""
        schema = T.StructType([T.StructField("month", T.StringType())])
        return self.read(table, schema).select("month").distinct()
