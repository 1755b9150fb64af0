"""Near-duplicate documents by bottom-k sketches of their word shingles.

A document is the set of its five-word shingles, and two documents are linked
if their sets have a Jaccard similarity of at least 0.85.

1. One hash function orders all shingles; each document keeps its lowest 64
   hashes. Documents with equal sets become one class at once.
2. Inverted lists of the lowest kept hashes bring similar classes together.
   Hashes that a great many classes keep (a passage everyone quotes) are
   skipped by classes that keep enough others, which still meet every similar
   class elsewhere.
3. Within a list, the union of two sketches estimates their similarity, and
   classes that may be linked form candidate groups.
4. Within a candidate group, whole shingle sets decide.

Lists and groups hand on at most one edge per member, never all their pairs,
and large ones are split over tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zonecast.llm.groups import compare_groups, components, link_edges, lists_to_matrix
from zonecast.llm.working import PretokenCache, Scratch, read_table, words_of

SHINGLE = 5
MIN_SIMILARITY = 85  # percent
SKETCH = 64
# Of a sketch, the hashes that may open a list, and the lists a class joins of
# each kind. Two classes at the least similarity share none of eight lists
# with a probability under 0.15 ** 8.
LISTED = 24
LISTS = 8
# A sketch of 64 estimates 0.85 with a standard deviation of 0.045; pairs more
# than four below are given up.
MIN_ESTIMATE = 0.66
BLOCK = 600
CACHE_ENTRIES = 400_000
COMPLETE = np.iinfo(np.int64).max


class Shingler:
    """The sorted distinct shingle hashes of a text."""

    FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F], np.uint64)

    def __init__(self):
        self._words = PretokenCache(lambda words: [xxhash.xxh3_64_intdigest(w) for w in words], CACHE_ENTRIES)

    def hashes(self, text: bytes | None) -> np.ndarray:
        words = words_of(text)
        codes = np.fromiter(self._words.values_of(words), np.uint64, len(words))
        if not words:
            return np.zeros(0, np.int64)
        width = min(SHINGLE, len(codes))
        mixed = np.full(len(codes) - width + 1, width, np.uint64)
        for i in range(width):
            mixed = (mixed ^ (codes[i : len(codes) - width + 1 + i] * self.FACTORS[i])) * self.FACTORS[0]
            mixed ^= mixed >> np.uint64(29)
        return np.unique((mixed >> np.uint64(1)).astype(np.int64))


def shingle_sets(documents: DataFrame, whole: bool, id_col: str = "doc_id") -> DataFrame:
    """Per document: ``n_shingles``, ``set_id`` (equal for equal sets) and ``hashes``.

    ``hashes`` are all of a document's, or its lowest ``SKETCH`` ones.
    """

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler()
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                sets = [shingler.hashes(t.as_py()) for t in part.column(1)]
                yield pa.record_batch(
                    [
                        part.column(0),
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
                        pa.array([s if whole else s[:SKETCH] for s in sets], pa.list_(pa.int64())),
                    ],
                    names=["doc_id", "n_shingles", "set_id", "hashes"],
                )

    texts = documents.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(sketch, "doc_id bigint, n_shingles bigint, set_id binary, hashes array<bigint>")


def estimated_links(rows: pa.Table, answered: np.ndarray) -> pa.RecordBatch:
    """Edges between members of a list whose sketches suggest a link.

    Below the lower of two sketches' ends both are complete, so there the
    shared part of their union estimates the similarity of the whole sets.
    """
    values, lengths = lists_to_matrix(rows["hashes"])
    owner = np.repeat(np.arange(len(lengths)), lengths)
    last = np.where(lengths < SKETCH, COMPLETE, values[np.cumsum(lengths) - 1])
    distinct, column = np.unique(values, return_inverse=True)
    holds = np.zeros((len(lengths), len(distinct)), np.float32)
    holds[owner, column] = 1
    common = holds @ holds.T
    # below[i, j]: hashes of i up to the end of j.
    below = np.minimum(
        np.cumsum(holds, 1)[:, np.minimum(np.searchsorted(distinct, last, "right") - 1, len(distinct) - 1)],
        lengths[:, None],
    )
    lower = last[:, None] <= last[None, :]
    union = np.where(lower, lengths[:, None] + below.T, below + lengths[None, :]) - common
    return link_edges(rows["rep"].to_numpy(), (common >= MIN_ESTIMATE * union) & answered)


def exact_links(rows: pa.Table, answered: np.ndarray) -> pa.RecordBatch:
    """Edges between members of a candidate group whose whole sets are similar."""
    values, lengths = lists_to_matrix(rows["hashes"])
    owner = np.repeat(np.arange(len(lengths)), lengths)
    order = np.argsort(values, kind="stable")
    values, owner = values[order], owner[order]
    column = np.cumsum(np.r_[False, values[1:] != values[:-1]])
    shared = (np.bincount(column) > 1)[column]
    column, owner = np.unique(column[shared], return_inverse=True)[1], owner[shared]
    common = np.zeros((len(lengths), len(lengths)), np.float64)
    width = max(64, 4_000_000 // len(lengths))
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        part = slice(*np.searchsorted(column, [start, start + width]))
        holds = np.zeros((len(lengths), width), np.float32)
        holds[owner[part], column[part] - start] = 1
        common += holds @ holds.T
    union = lengths[:, None] + lengths[None, :] - common
    return link_edges(rows["rep"].to_numpy(), (100 * common >= MIN_SIMILARITY * union) & answered)


def list_entries(classes: DataFrame) -> DataFrame:
    """The lists each class joins: ``value`` (a kept hash) and ``rep``."""
    kept = classes.select("rep", F.slice("hashes", 1, LISTED).alias("kept"))
    entries = kept.select("rep", F.size("kept").alias("n"), F.explode("kept").alias("value"))
    sizes = entries.groupBy("value").count().where("count > 1")
    shared = entries.join(sizes, "value").withColumn("common", F.col("count") > BLOCK)
    by_class = Window.partitionBy("rep")
    lowest = Window.partitionBy("rep", "common").orderBy("value")
    return (
        shared.withColumn("n_common", F.count(F.when(F.col("common"), 1)).over(by_class))
        # Two linked classes that share only common hashes hold mostly such hashes.
        .where(~F.col("common") | (2 * F.col("n_common") >= F.col("n")))
        .withColumn("place", F.row_number().over(lowest))
        .where(F.col("place") <= LISTS)
        .select("value", "rep")
    )


def near_duplicate_groups(documents: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles``, ``component_id``, ``kept``.

    ``documents`` has ``doc_id`` and ``text``. ``component_id`` is the lowest
    id a document is connected with through links, itself included; ``kept``
    holds for that document alone. Texts under five words are one shingle;
    null, empty and blank texts have none and link with nothing. Rows that
    repeat a document fall into one component, rows with a null id have a null
    component unless their text occurs under another id, and an empty table
    gives an empty table.
    """
    scratch = Scratch(documents.sparkSession)
    sketches = scratch.keep(shingle_sets(documents, whole=False), "sketches")
    classes = scratch.keep(
        sketches.where("n_shingles > 0 and doc_id is not null")
        .groupBy("set_id")
        .agg(F.min(F.struct("doc_id", "hashes")).alias("first"))
        .select("set_id", F.col("first.doc_id").alias("rep"), F.col("first.hashes").alias("hashes")),
        "classes",
    )
    entries = list_entries(classes).join(classes.select("rep", "hashes"), "rep")
    maybe = compare_groups(entries, "value", "rep", BLOCK, estimated_links, "a bigint, b bigint")
    candidates = scratch.keep(components(maybe, scratch, "maybe"), "candidates")

    members = candidates.withColumnRenamed("id", "doc_id")
    texts = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").join(members, "doc_id")
    # The group travels with the id through the text's second reading.
    whole = shingle_sets(texts, whole=True).join(members, "doc_id")
    sets = whole.where("n_shingles > 0").select(F.col("component").alias("group"), F.col("doc_id").alias("rep"), "hashes")
    links = compare_groups(sets, "group", "rep", BLOCK, exact_links, "a bigint, b bigint")
    found = components(links, scratch, "links")

    of_class = classes.select("set_id", "rep").join(found, F.col("rep") == F.col("id"), "left")
    of_class = of_class.select("set_id", F.coalesce("component", "rep").alias("found"))
    component = F.when(F.col("n_shingles") > 0, F.col("found")).otherwise(F.col("doc_id"))
    return (
        sketches.select("doc_id", "n_shingles", "set_id")
        .join(of_class, "set_id", "left")
        .select("doc_id", "n_shingles", component.alias("component_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )


def document_near_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Near-duplicate component of every document, and which one stays."""
    return near_duplicate_groups(read_table(spark, source, "documents"))
