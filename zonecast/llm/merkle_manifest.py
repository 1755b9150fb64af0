"""Hash trees over a dataset, with a proof for every row.

Rows are leaves, one tree per group, and the trees' roots are the leaves of one
more tree, whose root stands for the whole dataset. Leaves are dealt in order
into blocks, each a complete subtree. Blocks then learn the hashes beside their
path by a butterfly exchange: in each round, aligned groups of as many subtrees
as a node has children swap their roots, and every block hashes the common
parent for itself. After the last round each block knows the proof of its own
top, so nothing has to travel back down.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from zonecast.llm.working import Scratch

FANOUT = 2
# Leaves that one task hashes together, at most.
BLOCK_LEAVES = 4_096
STEPS = "array<struct<before:string,after:string>>"
STEP_TYPE = pa.struct([("before", pa.string()), ("after", pa.string())])


def row_hash(*columns: Column) -> Column:
    """SHA-256 of a row's values: ``-`` for null, else length in bytes, a colon and the value as text."""
    parts = []
    for value in (c.cast("string") for c in columns):
        parts.append(F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and the hashes beside its path lead to."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def block_levels(fanout: int) -> int:
    """Levels of a complete block of at most ``BLOCK_LEAVES`` leaves."""
    levels = 1
    while fanout ** (levels + 1) <= BLOCK_LEAVES:
        levels += 1
    return levels


def hashed_levels(leaves: list[str], fanout: int, levels: int | None) -> list[list[str]]:
    """All levels over ``leaves``: up to a single node, or exactly ``levels`` of them."""
    rows = [leaves]
    while len(rows) <= levels if levels else len(rows[-1]) > 1:
        below = rows[-1]
        rows.append([sha256("".join(below[i : i + fanout]).encode()).hexdigest() for i in range(0, len(below), fanout)])
    return rows


def beside(row: list[str], fanout: int) -> list[tuple[str, str]]:
    """For each node of a level, the hashes before and after it under the same parent."""
    runs = [row[i : i + fanout] for i in range(0, len(row), fanout)]
    return [("".join(run[:i]), "".join(run[i + 1 :])) for run in runs for i in range(len(run))]


def _placed(leaves: DataFrame, block: int, scratch: Scratch, name: str) -> DataFrame:
    """Leaves with their tree's number of blocks and their own block and place in it.

    Leaves are sorted across the cluster once; a leaf's place is the number of
    leaves in earlier partitions plus its rank in its own, so no task sees a
    whole tree.
    """
    ranged = leaves.repartitionByRange("tree", "key", "leaf").withColumn("part", F.spark_partition_id())
    ranged = scratch.keep(ranged, f"{name}_leaves")
    tree = Window.partitionBy("tree")
    earlier = tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = ranged.groupBy("tree", "part").agg(F.count(F.lit(1)).alias("n"))
    offsets = parts.select(
        "tree", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"), F.sum("n").over(tree).alias("total")
    )
    rank = F.row_number().over(Window.partitionBy("tree", "part").orderBy("key", "leaf")) - 1
    at = F.col("before") + F.col("rank")
    return (
        ranged.withColumn("rank", rank)
        .join(offsets, ["tree", "part"])
        .select(
            *leaves.columns,
            F.floor(at / block).cast("bigint").alias("block"),
            (at % block).cast("int").alias("place"),
            F.ceil(F.col("total") / block).cast("bigint").alias("blocks"),
        )
    )


def _exchanged(tops: DataFrame, fanout: int, scratch: Scratch, name: str) -> DataFrame:
    """Blocks with their tree's root as ``node`` and the ``proof`` that leads there.

    In each round a block asks one block of each neighbouring subtree, at its
    own distance from the start, for the root that both have in common there.
    """
    nodes = scratch.keep(tops.withColumn("proof", F.array().cast(STEPS)), f"{name}_round_0")
    most, width, turn = nodes.agg(F.max("blocks")).first()[0] or 0, 1, 0
    while width < most:
        group = F.floor(F.col("block") / (width * fanout)).cast("bigint") * (width * fanout)
        own = F.floor(F.col("block") / width) % fanout
        asked = nodes
        for child in range(fanout):
            start = group + child * width
            partner = F.when((own != child) & (start < F.col("blocks")), F.least(start + F.col("block") % width, F.col("blocks") - 1))
            offered = nodes.select("tree", F.col("block").alias(f"partner_{child}"), F.col("node").alias(f"node_{child}"))
            asked = asked.withColumn(f"partner_{child}", partner).join(offered, ["tree", f"partner_{child}"], "left")
        before = F.concat(*[F.coalesce(F.when(own > c, F.col(f"node_{c}")), F.lit("")) for c in range(fanout)])
        after = F.concat(*[F.coalesce(F.when(own < c, F.col(f"node_{c}")), F.lit("")) for c in range(fanout)])
        unfinished = F.col("blocks") > width
        step = F.struct(before.alias("before"), after.alias("after"))
        turn, width = turn + 1, width * fanout
        nodes = scratch.keep(
            asked.select(
                "tree",
                "block",
                "blocks",
                F.when(unfinished, F.sha2(F.concat(before, "node", after), 256)).otherwise(F.col("node")).alias("node"),
                F.when(unfinished, F.concat("proof", F.array(step))).otherwise(F.col("proof")).alias("proof"),
            ),
            f"{name}_round_{turn}",
        )
    return nodes


def _trees(leaves: DataFrame, fanout: int, scratch: Scratch, name: str) -> tuple[DataFrame, DataFrame]:
    """Placed leaves (``tree``, ``key``, ``leaf`` and others), and the blocks they form."""
    levels = block_levels(fanout)
    placed = _placed(leaves, fanout**levels, scratch, name)

    def top(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("place")
        several = rows["blocks"][0].as_py() > 1
        node = hashed_levels(rows["leaf"].to_pylist(), fanout, levels if several else None)[-1][0]
        return rows.select(["tree", "block", "blocks"]).slice(0, 1).append_column("node", pa.array([node]))

    needed = placed.select("tree", "block", "blocks", "place", "leaf")
    tops = needed.groupBy("tree", "block").applyInArrow(top, "tree string, block bigint, blocks bigint, node string")
    return placed, _exchanged(tops, fanout, scratch, name)


def _proved(placed: DataFrame, blocks: DataFrame, fanout: int) -> DataFrame:
    """Leaves with the proof from leaf to the end of their block's proof, and the block's other columns."""
    levels = block_levels(fanout)
    carried = [f for f in placed.schema.fields if f.name not in ("block", "blocks", "place")]
    added = [f for f in blocks.schema.fields if f.name not in ("tree", "block", "blocks", "proof")]
    names, ends = [f.name for f in carried], [f.name for f in added]

    def prove(rows: pa.Table, block: pa.Table) -> pa.Table:
        rows = rows.sort_by("place")
        several = block["blocks"][0].as_py() > 1
        above = [(s["before"], s["after"]) for s in block["proof"][0].as_py()]
        sides = [beside(row, fanout) for row in hashed_levels(rows["leaf"].to_pylist(), fanout, levels if several else None)[:-1]]
        steps = []
        for place in range(len(rows)):
            for side in sides:
                steps.append(side[place])
                place //= fanout
            steps += above
        length = len(sides) + len(above)
        before, after = zip(*steps) if steps else ((), ())
        flat = pa.StructArray.from_arrays([pa.array(before, pa.string()), pa.array(after, pa.string())], fields=list(STEP_TYPE))
        proofs = pa.ListArray.from_arrays(pa.array(range(0, len(rows) * length + 1, length) if length else [0] * (len(rows) + 1), pa.int32()), flat)
        out = rows.select(names).append_column("proof", proofs)
        for name in ends:
            out = out.append_column(name, pa.array([block[name][0].as_py()] * len(rows), pa.string()))
        return out

    schema = T.StructType([*carried, T.StructField("proof", blocks.schema["proof"].dataType), *added])
    return placed.groupBy("tree", "block").cogroup(blocks.groupBy("tree", "block")).applyInArrow(prove, schema)


def with_proofs(rows: DataFrame, group: str, key: str, leaf: str, fanout: int = FANOUT) -> DataFrame:
    """Add ``subroot``, ``root`` and ``proof`` to rows that carry their hash in ``leaf``.

    Rows of a ``group`` form one tree, in the order of ``key`` and, where keys
    are equal or null, of their hashes; groups follow each other by their text
    in bytes, null first. Every ``fanout`` neighbours, fewer at the end, have a
    common parent, level by level until one node is left. ``proof`` lists for
    each level up to ``root`` the hashes before and after the path; see
    :func:`folded`. Columns of the three names are replaced. No rows give none.
    """
    scratch = Scratch(rows.sparkSession)
    own = [c for c in rows.columns if c not in ("subroot", "root", "proof")]
    # A leading digit keeps null apart from every text and before it.
    tree = F.coalesce(F.concat(F.lit("1"), F.col(group).cast("string")), F.lit("0"))
    leaves = rows.select(tree.alias("tree"), F.col(key).alias("key"), F.col(leaf).alias("leaf"), F.struct(*own).alias("row"))
    placed, blocks = _trees(leaves, fanout, scratch, "rows")
    subroots = blocks.where("block = 0").select(F.lit("").alias("tree"), F.col("tree").alias("key"), F.col("node").alias("leaf"))
    top = _proved(*_trees(subroots, fanout, scratch, "groups"), fanout)
    top = scratch.keep(top.select(F.col("key").alias("tree"), F.col("node").alias("root"), F.col("proof").alias("above")), "top")
    known = blocks.join(top, "tree").select(
        "tree", "block", "blocks", F.concat("proof", "above").alias("proof"), F.col("node").alias("subroot"), "root"
    )
    proved = _proved(placed.drop("key"), known, fanout)
    return proved.select("row.*", "subroot", "root", "proof")
