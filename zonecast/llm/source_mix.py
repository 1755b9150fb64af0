"""Mixing sources to target weights by proportionate-fair scheduling.

Each source's documents are cut into blocks of equal size, and one block is
scheduled per time slot. A source of weight w may start its k-th block (from
0) at slot floor(k / w) and must have it done by slot ceil((k + 1) / w); of the
blocks released, the one with the earliest deadline goes first. At any time
each source is then less than one block away from its exact share.

Weights are whole parts of a cycle of slots. A schedule returns to its start
after each cycle, so the order of one cycle, a table of fixed size, places every block
of a corpus of any size by arithmetic and a join. When a source runs out, the
others share its slots by a schedule of their own, so all documents are kept.
"""

from __future__ import annotations

import heapq
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zonecast.llm.working import Scratch, read_table

BLOCK_CHARS = 100_000
CYCLE = 1000
# Documents of a source are numbered in this many strands at once.
STRANDS = 64
# Target weights follow size to this power, which lifts small sources.
TEMPERATURE = 0.7


def whole_parts(weights: dict[str, float], cycle: int = CYCLE) -> dict[str, int]:
    """Slots of each source per cycle: at least one, together ``cycle`` or the number of sources."""
    total = sum(weights.values())
    cycle = max(cycle, len(weights))
    exact = {s: Fraction(w) * cycle / Fraction(total) for s, w in weights.items()}
    parts = {s: max(1, int(e)) for s, e in exact.items()}
    by_need = sorted(parts, key=lambda s: (parts[s] - exact[s], s))
    while (gap := cycle - sum(parts.values())) != 0:
        if gap > 0:
            for s in by_need[:gap]:
                parts[s] += 1
        else:
            largest = max(parts, key=lambda s: (parts[s] - exact[s] if parts[s] > 1 else -1, s))
            parts[largest] -= 1
    return parts


def cycle_order(parts: dict[str, int]) -> list[tuple[str, int]]:
    """Source and block of each slot of one cycle, earliest deadline first."""
    cycle = sum(parts.values())
    waiting = [(0, -(-cycle // n), s, 0) for s, n in parts.items()]
    heapq.heapify(waiting)
    released: list[tuple[int, str, int]] = []
    order = []
    for slot in range(cycle):
        while waiting and waiting[0][0] <= slot:
            _, deadline, source, block = heapq.heappop(waiting)
            heapq.heappush(released, (deadline, source, block))
        _, source, block = heapq.heappop(released)
        order.append((source, block))
        n, after = parts[source], block + 1
        if after < n:
            heapq.heappush(waiting, (after * cycle // n, -(-(after + 1) * cycle // n), source, after))
    return order


def phases(blocks: dict[str, int], weights: dict[str, float]) -> list[tuple[int, int, dict, dict]]:
    """Stretches of the schedule between the ends of sources.

    Each is its first slot, its number of cycles, the parts of the sources
    still running, and the first block of each. Sources of weight 0 follow,
    in equal parts, once all others have run out.
    """
    done, slot, found = dict.fromkeys(blocks, 0), 0, []
    while left := [s for s in blocks if done[s] < blocks[s]]:
        running = {s: weights[s] for s in left if weights[s] > 0} or dict.fromkeys(left, 1.0)
        parts = whole_parts(running)
        cycle = sum(parts.values())
        # Whole cycles until the first source has run out.
        cycles = min(-(-(blocks[s] - done[s]) // parts[s]) for s in running)
        found.append((slot, cycles, parts, {s: done[s] for s in running}))
        for s in running:
            done[s] += parts[s] * cycles
        slot += cycle * cycles
    return found


def mix_sources(documents: DataFrame, weights: dict[str | None, float] | None = None, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """All documents with their place in the mix: ``mix_block`` and ``mix_slot`` are added.

    ``documents`` has ``doc_id``, ``text`` and ``source``. ``weights`` gives a
    target per source; sources without one, and all by default, get the
    ``TEMPERATURE`` power of their size. Documents of a source with weight 0
    come after all others. Reading documents by ``mix_slot`` keeps each source
    within one block of its target while all last. Null sources are one source
    of their own (``None`` in ``weights``), texts count with their whole length
    and at least one character, repeated rows each take their place, columns
    already called like the added ones are replaced, and an empty table gives
    an empty table.
    """
    if weights and not all(0 <= w < float("inf") for w in weights.values()):
        raise ValueError("weights must be finite and not negative")
    spark = documents.sparkSession
    scratch = Scratch(spark)
    kept = [c for c in documents.columns if c.lower() not in ("mix_block", "mix_slot")]
    # Columns travel under plain numbers, so that none clashes with those used here.
    rows = documents.select(
        *[documents[c].alias(f"_{i}") for i, c in enumerate(kept)],
        # Marked, so that null and the empty name stay apart.
        F.coalesce(F.concat(F.lit("="), documents["source"].cast("string")), F.lit("")).alias("source"),
        F.greatest(F.coalesce(F.char_length(documents["text"]), F.lit(0)), F.lit(1)).cast("bigint").alias("size"),
        F.xxhash64(documents["doc_id"]).alias("order"),
        F.pmod(F.xxhash64(documents["doc_id"], F.lit(1)), F.lit(STRANDS)).cast("int").alias("strand"),
    )

    # A document starts where its strand starts in the source, plus what is before it in the strand.
    before = Window.partitionBy("source").orderBy("strand").rowsBetween(Window.unboundedPreceding, -1)
    strands = scratch.keep(
        rows.groupBy("source", "strand")
        .agg(F.sum("size").alias("total"))
        .withColumn("offset", F.coalesce(F.sum("total").over(before), F.lit(0))),
        "strands",
    )
    totals = {r["source"]: r["total"] for r in strands.groupBy("source").agg(F.sum("total").alias("total")).collect()}
    given = {"" if s is None else f"={s}": float(w) for s, w in (weights or {}).items()}
    targets = {s: given.get(s, float(n) ** TEMPERATURE) for s, n in totals.items()}
    blocks = {s: -(-n // block_chars) for s, n in totals.items()}

    # At most one cycle per source: a table whose size the corpus does not change.
    order = spark.createDataFrame(
        [
            (s, first[s], first[s] + parts[s] * cycles, parts[s], turn, start + slot, sum(parts.values()))
            for start, cycles, parts, first in phases(blocks, targets)
            for slot, (s, turn) in enumerate(cycle_order(parts))
        ],
        "source string, first bigint, last bigint, parts bigint, turn bigint, slot bigint, cycle bigint",
    )
    inside = Window.partitionBy("source", "strand").orderBy("order").rowsBetween(Window.unboundedPreceding, -1)
    placed = (
        rows.withColumn("ahead", F.coalesce(F.sum("size").over(inside), F.lit(0)))
        .join(F.broadcast(strands.select("source", "strand", "offset")), ["source", "strand"])
        .withColumn("block", F.floor((F.col("offset") + F.col("ahead")) / block_chars))
    )
    since = F.col("block") - F.col("first")
    match = (
        (placed["source"] == order["source"])
        & (F.col("block") >= F.col("first"))
        & (F.col("block") < F.col("last"))
        & (since % F.col("parts") == F.col("turn"))
    )
    return placed.join(F.broadcast(order), match).select(
        *[F.col(f"_{i}").alias(c) for i, c in enumerate(kept)],
        F.col("block").alias("mix_block"),
        (F.col("slot") + F.floor(since / F.col("parts")) * F.col("cycle")).alias("mix_slot"),
    )


def mixed_documents(spark: SparkSession, source: str) -> DataFrame:
    """Every document's source, block and slot in the mix."""
    return mix_sources(read_table(spark, source, "documents")).select("doc_id", "source", "mix_block", "mix_slot")
