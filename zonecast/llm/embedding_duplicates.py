"""Near-duplicate embeddings by cross-polytope hashing.

Vectors with the same label are compared by cosine. Each table turns them with
random sign flips and fast Hadamard transforms and hashes them to the nearest
signed axis, twice over; near vectors share an axis often. Besides its own
bucket a vector joins those of its next nearest axes, so that near vectors
parted by a border still meet. Pairs in a bucket are verified by their exact
cosine. A pair that shares several buckets counts in the lowest of them only,
so buckets hand on counts and a few edges instead of pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecast.llm.groups import compare_groups, components, link_edges, lists_to_matrix
from zonecast.llm.working import Scratch, read_table

MIN_COSINE = 0.98
TABLES = 8
# Buckets a vector joins in each table besides its own.
PROBES = 3
SEED = 20_250_301
BLOCK = 600


def hadamard(rows: np.ndarray) -> np.ndarray:
    """The fast Hadamard transform of each row; the width is a power of two."""
    width, half = rows.shape[1], 1
    while half < width:
        pairs = rows.reshape(len(rows), -1, 2, half)
        rows = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2).reshape(len(rows), width)
        half *= 2
    return rows / np.sqrt(width)


def nearest_axes(rows: np.ndarray, seed: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` nearest signed axes of each row after a random turn, and their heights."""
    signs = np.random.default_rng(seed).choice([-1.0, 1.0], (3, rows.shape[1]))
    for flips in signs:
        rows = hadamard(rows * flips)
    axes = np.argsort(-np.abs(rows), 1, kind="stable")[:, :count]
    heights = np.take_along_axis(rows, axes, 1)
    return 2 * axes + (heights < 0), np.abs(heights)


def buckets(rows: np.ndarray) -> np.ndarray:
    """Bucket numbers of each unit row: ``TABLES * (1 + PROBES)`` of them."""
    # At least as wide as the axes each turn has to name.
    width = 1 << max(PROBES, rows.shape[1] - 1).bit_length()
    padded = np.zeros((len(rows), width))
    padded[:, : rows.shape[1]] = rows
    found = []
    for table in range(TABLES):
        first, high = nearest_axes(padded, SEED + 2 * table, PROBES + 1)
        second, low = nearest_axes(padded, SEED + 2 * table + 1, PROBES + 1)
        # Pairs of axes, best first by how little height they give up.
        a, b = np.divmod(np.arange((PROBES + 1) ** 2), PROBES + 1)
        lost = (high[:, :1] - high[:, a]) + (low[:, :1] - low[:, b])
        best = np.argsort(lost, 1, kind="stable")[:, : PROBES + 1]
        codes = first[:, a] * (2 * width) + second[:, b]
        found.append(np.take_along_axis(codes, best, 1) + table * (2 * width) ** 2)
    return np.concatenate(found, 1).astype(np.int64)


def unit_rows(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Vectors of length one, filled up with zeros to a matrix, and their numbers of components."""
    values, lengths = lists_to_matrix(column)
    vectors = np.zeros((len(lengths), int(lengths.max())))
    vectors[np.arange(vectors.shape[1]) < lengths[:, None]] = values
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True), lengths


def _bucket_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            vectors, lengths = unit_rows(pa.chunked_array([batch.column(2)]))
            codes = np.zeros((len(vectors), TABLES * (1 + PROBES)), np.int64)
            for length in np.unique(lengths):
                codes[lengths == length] = buckets(vectors[lengths == length, :length])
            # A bucket belongs to one label.
            codes ^= np.array(batch.column(1).to_pylist(), np.int64)[:, None] << 40
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(list(codes), pa.list_(pa.int64()))], names=[*batch.schema.names, "buckets"]
            )


def verified_links(rows: pa.Table, answered: np.ndarray) -> pa.RecordBatch:
    """Linked copies per vector of a bucket, and edges that connect what is linked.

    Both come as rows ``a``, ``b``, ``links``: a count has no ``b``.
    """
    vectors, lengths = unit_rows(rows["embedding"])
    linked = (vectors @ vectors.T >= MIN_COSINE) & (lengths[:, None] == lengths) & answered
    keys, lengths = lists_to_matrix(rows["buckets"])
    keys = keys.reshape(len(lengths), -1)
    here = rows["bucket"][0].as_py()
    # Pairs that also share a lower bucket are counted there.
    lower = np.where(keys < here, keys, -1)
    first, second = np.nonzero(np.triu(linked | linked.T))
    for start in range(0, len(first), 20_000):
        a, b = first[start : start + 20_000], second[start : start + 20_000]
        earlier = ((lower[a][:, :, None] == lower[b][:, None, :]) & (lower[a] >= 0)[:, :, None]).any((1, 2))
        linked[a[earlier], b[earlier]] = linked[b[earlier], a[earlier]] = False
    linked = linked | linked.T
    counts = linked @ rows["copies"].to_numpy()
    edges = link_edges(rows["rep"].to_numpy(), linked)
    some = np.flatnonzero(counts)
    return pa.record_batch(
        [
            pa.concat_arrays([pa.array(rows["rep"].to_numpy()[some]), edges["a"]]),
            pa.concat_arrays([pa.nulls(len(some), pa.int64()), edges["b"]]),
            pa.concat_arrays([pa.array(counts[some], pa.int64()), pa.array(np.zeros(len(edges), np.int64))]),
        ],
        names=["a", "b", "links"],
    )


def similar_embeddings(embeddings: DataFrame) -> DataFrame:
    """One row per vector: ``vec_id``, ``n_links``, ``component_id``, ``kept``.

    ``embeddings`` has ``vec_id``, ``embedding`` and ``label``. Vectors of
    different lengths never link. ``n_links`` counts the other ids linked directly,
    ``component_id`` is the lowest id reachable. Vectors that are null, zero,
    or hold null or non-finite components, and those without a label, link
    with nothing. Rows that repeat a vector's id and values count once, and an
    empty table gives an empty table.
    """
    scratch = Scratch(embeddings.sparkSession)
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = embeddings.select(F.col("vec_id").cast("bigint").alias("vec_id"), "embedding", F.col("label").cast("int").alias("label"))
    usable = F.coalesce(
        F.col("label").isNotNull() & sound & F.exists("embedding", lambda x: x != 0) & F.col("vec_id").isNotNull(),
        F.lit(False),
    )
    # Equal vectors are one class, compared once.
    classes = scratch.keep(
        rows.where(usable)
        .distinct()
        .groupBy("label", "embedding")
        .agg(F.min("vec_id").alias("rep"), F.count("*").alias("copies"))
        .select("rep", "label", "embedding", "copies"),
        "classes",
    )
    element = classes.schema["embedding"].dataType.simpleString()
    placed = classes.mapInArrow(
        _bucket_rows, f"rep bigint, label int, embedding {element}, copies bigint, buckets array<bigint>"
    )
    found = scratch.keep(
        compare_groups(
            placed.withColumn("bucket", F.explode("buckets")), "bucket", "rep", BLOCK, verified_links, "a bigint, b bigint, links bigint"
        ),
        "found",
    )
    counts = found.where("b is null").groupBy("a").agg(F.sum("links").alias("links"))
    groups = components(found.where("b is not null").select("a", "b"), scratch, "links")
    of_class = (
        classes.join(counts, F.col("rep") == F.col("a"), "left")
        .join(groups, F.col("rep") == F.col("id"), "left")
        .select(
            F.col("label").alias("of_label"),
            F.col("embedding").alias("of_embedding"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "rep").alias("component"),
        )
    )
    return (
        rows.withColumn("usable", usable)
        .join(of_class, F.col("usable") & (F.col("label") == F.col("of_label")) & (F.col("embedding") == F.col("of_embedding")), "left")
        .select(
            "vec_id",
            F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
            F.coalesce("component", "vec_id").alias("component_id"),
        )
        .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
    )


def embedding_near_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Links and component of every embedding."""
    return similar_embeddings(read_table(spark, source, "embeddings"))
