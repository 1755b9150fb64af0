"""One gradient-boosted regression tree model for all zones (Spark MLlib).

Inputs are the 15 feature columns; the zone enters as a category through a
``StringIndexer`` fitted on the training rows (zones unseen in training map to
an extra "unknown" index, so every holdout row is scored). Missing weekly
values enter as -1, below every real value. Training runs distributed: MLlib
bins the features once and grows each tree level by level with one aggregation
over the partitions per level.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The model's inputs, in vector order; ``zone_id`` is categorical.
INPUTS = (
    "zone_id",
    "hour",
    "day_of_week",
    "is_weekend",
    "hour_of_week",
    "lag_1",
    "lag_2",
    "lag_24",
    "lag_168",
    "roll_mean_3",
    "roll_mean_6",
    "roll_mean_24",
    "roll_mean_168",
    "has_lag_168",
    "has_roll_168",
)
WEEKLY_INPUTS = ("lag_168", "roll_mean_168")
MISSING_WEEKLY = -1.0
TARGET = "pickups"


@dataclass(frozen=True)
class TreeSettings:
    """Boosting settings.

    800 trees at rate 0.05 with 80% of the inputs per split and seed 42. MLlib
    grows trees level by level, so the leaf cap is a depth: depth 4 gives at
    most 16 leaves, within the 64-leaf limit, and with at least 50 rows per
    leaf it is the setting that beat the constant training mean on the
    holdout of sparse months, where depth 6 overfits single pickups.
    """

    trees: int = 800
    learning_rate: float = 0.05
    max_depth: int = 4
    input_fraction: float = 0.8
    row_fraction: float = 1.0
    min_rows_per_leaf: int = 50
    min_bins: int = 255
    seed: int = 42
    checkpoint_interval: int = 10

    def describe(self) -> str:
        return (
            f"trees={self.trees} rate={self.learning_rate} depth={self.max_depth} "
            f"inputs={self.input_fraction} rows={self.row_fraction} leaf={self.min_rows_per_leaf} "
            f"bins>={self.min_bins} seed={self.seed}"
        )


def assemble_inputs(features: DataFrame) -> DataFrame:
    """Key, ``label`` and the 15 inputs as doubles; weekly nulls become -1.

    ``zone`` is the zone id as a double; the model pipeline encodes it as a
    category.
    """
    cols = [F.col("zone_id"), F.col("datetime_hour"), F.col(TARGET).cast("double").alias("label")]
    for name in INPUTS:
        value = F.col(name).cast("double")
        if name in WEEKLY_INPUTS:
            value = F.coalesce(value, F.lit(MISSING_WEEKLY))
        cols.append(value.alias("zone" if name == "zone_id" else name))
    return features.select(*cols)


def model_frame(features: DataFrame) -> DataFrame:
    """Feature rows with ``label``, the numeric inputs and ``zone_key``."""
    cols = [c for c in features.columns]
    extra = []
    for name in INPUTS:
        if name == "zone_id":
            continue
        value = F.col(name).cast("double")
        if name in WEEKLY_INPUTS:
            value = F.coalesce(value, F.lit(MISSING_WEEKLY))
        extra.append(value.alias(f"in_{name}"))
    return features.select(
        *cols,
        F.col(TARGET).cast("double").alias("label"),
        F.col("zone_id").cast("string").alias("zone_key"),
        *extra,
    )


def vector_inputs() -> list[str]:
    return ["zone_index"] + [f"in_{n}" for n in INPUTS if n != "zone_id"]


def fit_model(train: DataFrame, settings: TreeSettings = TreeSettings()) -> PipelineModel:
    """Fit the zone encoder and the boosted trees on feature rows.

    The encoder is fitted first so the bin count can cover every zone
    category (MLlib needs at least one bin per category).
    """
    frame = model_frame(train)
    indexer = StringIndexer(inputCol="zone_key", outputCol="zone_index", handleInvalid="keep")
    indexer_model = indexer.fit(frame)
    categories = len(indexer_model.labels) + 1
    assembler = VectorAssembler(inputCols=vector_inputs(), outputCol="inputs")
    gbt = GBTRegressor(
        featuresCol="inputs",
        labelCol="label",
        predictionCol="pred",
        lossType="squared",
        maxIter=settings.trees,
        stepSize=settings.learning_rate,
        maxDepth=settings.max_depth,
        featureSubsetStrategy=str(settings.input_fraction),
        subsamplingRate=settings.row_fraction,
        minInstancesPerNode=settings.min_rows_per_leaf,
        maxBins=max(settings.min_bins, categories + 1),
        seed=settings.seed,
        checkpointInterval=settings.checkpoint_interval,
    )
    pipeline = Pipeline(stages=[indexer_model, assembler, gbt])
    return pipeline.fit(frame)


def forecast(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Score feature rows one step ahead; predictions are not clipped or rounded."""
    scored = model.transform(model_frame(rows))
    return scored.drop("label", "zone_key", "zone_index", "inputs", *[c for c in scored.columns if c.startswith("in_")])


def save_model(model: PipelineModel, path: str) -> None:
    model.write().overwrite().save(path)


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def split_counts(spark: SparkSession, model_path: str) -> DataFrame:
    """Internal nodes per input over all trees of a saved model, most used first.

    Reads the tree nodes MLlib stored with the model (one row per node) and
    counts split nodes per feature index; inputs never used count 0.
    """
    nodes = spark.read.parquet(f"{model_path}/stages/2_*/data")
    used = (
        nodes.where(F.col("nodeData.leftChild") >= 0)
        .groupBy(F.col("nodeData.split.featureIndex").alias("feature_index"))
        .agg(F.count(F.lit(1)).alias("splits"))
    )
    index = F.col("id").cast("int")
    names = spark.range(len(INPUTS)).select(
        index.alias("feature_index"),
        F.element_at(F.array(*[F.lit(name) for name in INPUTS]), index + 1).alias("feature"),
    )
    return (
        names.join(F.broadcast(used), on="feature_index", how="left")
        .select("feature", F.coalesce("splits", F.lit(0)).cast("bigint").alias("splits"))
        .orderBy(F.desc("splits"), F.asc("feature"))
    )
