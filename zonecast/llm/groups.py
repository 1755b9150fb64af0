"""Comparing rows within groups of any size, and components of the links found."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonecast.llm.working import Scratch


def compare_groups(
    rows: DataFrame,
    key: str,
    spread: str,
    limit: int,
    compare: Callable[[pa.Table, np.ndarray], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Run ``compare`` over the rows of each ``key`` that has two or more.

    A group of more than ``limit`` rows is dealt into blocks by the hash of
    ``spread``, and every two blocks meet in a cell of their own, so no task
    holds more than two blocks and every pair of rows meets. ``compare`` gets
    a cell's rows and a matrix that is true for the pairs this cell answers
    for (each pair has exactly one such cell), and returns a batch of ``schema``.
    """
    sizes = rows.groupBy(key).agg(F.count("*").alias("_rows")).where("_rows > 1")
    blocks = F.ceil(F.col("_rows") / limit).cast("int")
    dealt = (
        rows.join(sizes, key)
        .withColumn("_blocks", blocks)
        .withColumn("_block", F.pmod(F.xxhash64(spread), F.col("_blocks")).cast("int"))
        .withColumn(
            "_other",
            F.explode(
                F.when(F.col("_blocks") == 1, F.array(F.lit(0))).otherwise(
                    F.array_remove(F.sequence(F.lit(0), F.col("_blocks") - 1), F.col("_block"))
                )
            ),
        )
        .withColumn("_low", F.least("_block", "_other"))
        .withColumn("_high", F.greatest("_block", "_other"))
        .drop("_rows")
    )
    cell = [key, "_low", "_high"]

    def answered(table: pa.Table) -> np.ndarray:
        block, blocks = table["_block"].to_numpy(), table["_blocks"][0].as_py()
        same = block[:, None] == block[None, :]
        # Of the cells a block is in, the one with the next block answers for its own pairs.
        own = (block + 1) % blocks == table["_other"].to_numpy()
        return (~same | own[:, None]) & ~np.eye(len(block), dtype=bool)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest: pa.Table | None = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            if rest is not None and rest.num_rows:
                table = pa.concat_tables([rest, table]).combine_chunks()
            codes = np.stack([table[c].to_numpy() for c in cell])
            starts = np.r_[0, np.flatnonzero((codes[:, 1:] != codes[:, :-1]).any(0)) + 1]
            for start, end in zip(starts[:-1], starts[1:]):
                if end - start > 1:
                    part = table.slice(start, end - start)
                    yield compare(part, answered(part))
            rest = table.slice(starts[-1]) if table.num_rows else table
        if rest is not None and rest.num_rows > 1:
            yield compare(rest, answered(rest))

    return dealt.repartition(*cell).sortWithinPartitions(*cell).mapInArrow(run, schema)


def lists_to_matrix(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All values of a list column one after the other, and each list's length."""
    lists = column.combine_chunks()
    if isinstance(lists, pa.ChunkedArray):
        lists = pa.concat_arrays(lists.chunks)
    return lists.flatten().to_numpy(zero_copy_only=False), lists.value_lengths().to_numpy(zero_copy_only=False)


def roots(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric link matrix, the lowest row it is connected with."""
    lowest = np.arange(len(linked))
    linked = linked | np.eye(len(linked), dtype=bool)
    while True:
        near = np.where(linked, lowest[None, :], len(linked)).min(1)
        near = near[near]
        if (near == lowest).all():
            return lowest
        lowest = near


def link_edges(ids: np.ndarray, linked: np.ndarray) -> pa.RecordBatch:
    """Edges ``a``, ``b`` that connect what the matrix connects, one per row at most."""
    lowest = roots(linked)
    other = np.flatnonzero(lowest != np.arange(len(ids)))
    return pa.record_batch([pa.array(ids[other]), pa.array(ids[lowest[other]])], names=["a", "b"])


def _unsettled(edges: DataFrame) -> bool:
    """Whether some id of the edges from ``a`` down to ``b`` has two ways down, or one from each side."""
    ends = edges.select(F.col("a").alias("id"), F.lit(1).alias("down"), F.lit(0).alias("up")).unionByName(
        edges.select(F.col("b").alias("id"), F.lit(0).alias("down"), F.lit(1).alias("up"))
    )
    met = ends.groupBy("id").agg(F.sum("down").alias("down"), F.max("up").alias("up"))
    return met.where("down > 1 or (down = 1 and up = 1)").count() > 0


def components(edges: DataFrame, scratch: Scratch, name: str) -> DataFrame:
    """The lowest id each id of ``edges`` (``a``, ``b``) is connected with.

    Alternates two steps until all edges lead to a lowest id: every id hands its larger
    neighbours to its lowest one, then its smaller neighbours. Each step joins
    and groups by id with partial aggregation, so hubs cost no task more, and
    the number of rounds grows with the logarithm of a component's size.
    Returns ``id`` and ``component`` for every id in an edge between two ids.
    """
    edges = scratch.keep(
        edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
        f"{name}0",
    )
    turn = 0
    while _unsettled(edges):
        turn += 1
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = large.unionByName(
            lowest.where("low < a").select("a", F.col("low").alias("b"))
        ).where("a <> b").distinct()
        down = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(down, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a <> b")
        after = small.unionByName(down.select("a", F.col("low").alias("b"))).distinct()
        edges = scratch.keep(after, f"{name}{turn}")
        scratch.drop(f"{name}{turn - 1}")
    found = edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
    return found.unionByName(edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
