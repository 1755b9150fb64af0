"""Readers for the raw inputs: trip files, the zone lookup and the trip feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from zonecast import schemas

# The lookup writes a missing value as this literal text.
MISSING_TEXT = "N/A"


def table_path(folder: str, name: str) -> str:
    """Path of input table ``name`` in ``folder`` (one Parquet file or folder)."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def trip_file_columns(spark: SparkSession, path: str) -> list[str]:
    """Column names of a trip file, read from its Parquet footer."""
    return spark.read.parquet(path).columns


def read_trips(spark: SparkSession, path: str, month: str | None = None) -> DataFrame:
    """Trip records with the declared trip schema; other columns are ignored.

    A missing required column is an error that names it. Columns stored with
    another type (times as text, say) are converted with ``try_cast``, so a
    bad value becomes null and fails the cleaning rules. With ``month`` only
    rows of that monthly file (``source_month``) are returned; the filter is
    pushed into the Parquet scan.
    """
    found = spark.read.parquet(path).schema
    names = set(found.names)
    missing = [c for c in schemas.REQUIRED_TRIP_COLUMNS if c not in names]
    if missing:
        raise ValueError(f"trip file {path} lacks required column(s): {', '.join(missing)}")
    if month is not None and "source_month" not in names:
        raise ValueError(f"trip file {path} lacks column source_month")

    wanted = [f for f in schemas.TRIP_COLUMNS.fields if f.name in names]
    same_types = all(found[f.name].dataType == f.dataType for f in wanted)
    if same_types:
        trips = spark.read.schema(T.StructType(wanted)).parquet(path)
    else:
        trips = spark.read.parquet(path).select(
            *[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in wanted]
        )
    if "VendorID" not in names:
        trips = trips.withColumn("VendorID", F.lit(None).cast("int"))
    if month is not None:
        trips = trips.where(F.col("source_month") == F.lit(month))
    return trips


def raw_column_count(spark: SparkSession, path: str) -> int:
    """Columns of a trip file, the ``source_month`` tag not counted."""
    return len([c for c in trip_file_columns(spark, path) if c != "source_month"])


def _missing_to_null(col_name: str) -> F.Column:
    c = F.col(col_name)
    return F.when(c == F.lit(MISSING_TEXT), F.lit(None).cast("string")).otherwise(c)


def read_zone_lookup(spark: SparkSession, path: str) -> DataFrame:
    """The zone lookup as the jobs use it.

    Columns become ``zone_id``, ``borough``, ``zone_name`` and
    ``service_zone``; the exact text ``N/A`` is null and every other text is
    kept as it is; lines equal in all four columns appear once. Reads Parquet,
    or CSV with a header when the path ends in ``.csv``.
    """
    if path.lower().endswith(".csv"):
        raw = (
            spark.read.schema(schemas.ZONE_LOOKUP_RAW)
            .option("header", True)
            .option("nullValue", MISSING_TEXT)
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .csv(path)
        )
    else:
        raw = spark.read.schema(schemas.ZONE_LOOKUP_RAW).parquet(path)
    return raw.select(
        F.col("LocationID").alias("zone_id"),
        _missing_to_null("Borough").alias("borough"),
        _missing_to_null("Zone").alias("zone_name"),
        _missing_to_null("service_zone").alias("service_zone"),
    ).distinct()


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """The trip feed as a static table, with the declared feed schema."""
    return spark.read.schema(schemas.FEED).parquet(path)


def read_feed_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The trip feed as a stream of Parquet files, with the declared schema.

    ``path`` is a folder that receives feed files, or one feed file; for a
    file the stream watches its folder for that file name.
    """
    from zonecast.sources.store import is_file

    reader = spark.readStream.schema(schemas.FEED)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_file(spark, path):
        folder, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def read_external_predictions(spark: SparkSession, path: str) -> DataFrame:
    """A prediction dump as delivered; its columns are resolved later."""
    return spark.read.parquet(path)
