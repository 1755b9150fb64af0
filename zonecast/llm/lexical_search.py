"""The documents that match each query text best, by its terms.

Tasks search the documents they read, a block at a time. A block's documents
are grouped by the mask of a query's terms that they hold. No document of a
group can score more than its terms allow at most, so groups are evaluated from
the highest such limit down, until no limit reaches the worst of the best found
so far. Each task returns its best documents per query, and the best of those
are the result.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zonecast.llm.working import read_table

# ASCII letters in lower case and digits stay, other ASCII separates terms.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))
BEST = 10
# Documents searched together, and bytes of queries searched in one pass over the documents.
BLOCK = 8_192
PASS_BYTES = 16_000_000
# Documents scored before the limit is looked at again.
STEP = 64


def terms_of(text: bytes | None) -> list[bytes]:
    return text.translate(TERM_BYTES).split() if text else []


class Collection:
    """What a score needs to know of all documents: their number, terms and each term's documents."""

    def __init__(self, documents: int, terms: int, holders: dict[bytes, int]):
        self.documents, self.terms = documents, terms
        self.number = {term: i for i, term in enumerate(holders, 1)}
        self.weights = np.array(
            [0] + [math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in holders.values()], np.int64
        )

    def scores(self, term: np.ndarray, times: np.ndarray, length: np.ndarray) -> np.ndarray:
        """What one occurrence of a term in a query adds to the score of a document of ``length`` terms."""
        norm = 25 + (75 * length * self.documents) // max(self.terms, 1)
        return self.weights[term] * ((1_000_000_000 * times) // (1000 * times + 8 * norm))


class Block:
    """Scores of some documents, ordered by term and document."""

    def __init__(self, ids: list[int], found: list[tuple[np.ndarray, np.ndarray, int]], collection: Collection):
        self.ids = np.array(ids, np.int64)
        sizes = [len(terms) for terms, _, _ in found]
        term = np.concatenate([terms for terms, _, _ in found])
        place = np.repeat(np.arange(len(ids)), sizes)
        length = np.repeat(np.array([n for _, _, n in found], np.int64), sizes)
        added = collection.scores(term, np.concatenate([times for _, times, _ in found]), length)
        order = np.argsort(term, kind="stable")
        self._place, self._added = place[order], added[order]
        self._terms, self._starts = np.unique(term[order], return_index=True)
        self._ends = np.append(self._starts[1:], len(order))

    def best(self, query: dict[int, int], score: int, count: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the documents that may be among the ``count`` best, given ``score`` to reach."""
        at = np.searchsorted(self._terms, list(query))
        held = [
            (slice(self._starts[i], self._ends[i]), times)
            for i, (term, times) in zip(at, query.items())
            if i < len(self._terms) and self._terms[i] == term
        ]
        if not held:
            return self.ids[:0], self.ids[:0]
        masks = np.zeros((len(self.ids), (len(held) + 63) // 64), np.uint64)
        for bit, (rows, _) in enumerate(held):
            masks[self._place[rows], bit // 64] |= np.uint64(1 << bit % 64)
        if masks.shape[1] == 1:
            groups, group = np.unique(masks[:, 0], return_inverse=True)
            groups = groups[:, None]
        else:
            groups, group = np.unique(masks, axis=0, return_inverse=True)
        limits = np.zeros(len(groups), np.int64)
        for bit, (rows, times) in enumerate(held):
            holds = groups[:, bit // 64] >> np.uint64(bit % 64) & np.uint64(1)
            limits += holds.astype(np.int64) * (times * self._added[rows].max())
        ordered = np.argsort(-limits[group.ravel()], kind="stable")
        reach = limits[group.ravel()][ordered]
        chosen, scores = self.ids[:0], self.ids[:0]
        for first in range(0, len(ordered), STEP):
            if reach[first] < max(score, 1):
                break
            places = ordered[first : first + STEP]
            totals = np.zeros(len(places), np.int64)
            for rows, times in held:
                own = self._place[rows]
                where = np.minimum(np.searchsorted(own, places), len(own) - 1)
                totals += np.where(own[where] == places, self._added[rows][where] * times, 0)
            chosen, scores = best_of(np.append(chosen, self.ids[places]), np.append(scores, totals), count)
            if len(scores) == count:
                score = max(score, int(scores[-1]))
        return chosen, scores


def best_of(ids: np.ndarray, scores: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` highest scores above 0, equal ones by id."""
    order = np.lexsort((ids, -scores))[:count]
    order = order[scores[order] > 0]
    return ids[order], scores[order]


def collection_of(documents: DataFrame, terms: set[bytes]) -> Collection:
    """Numbers over all documents, and how many of them hold each of ``terms``."""
    wanted = documents.sparkSession.sparkContext.broadcast(terms)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holders, rows, length = Counter(), 0, 0
        for batch in batches:
            for text in batch.column(0):
                found = terms_of(text.as_py())
                rows += bool(found)
                length += len(found)
                holders.update(wanted.value.intersection(found))
        names = [None, *holders]
        yield pa.record_batch([pa.array(names, pa.binary()), pa.array([rows, *holders.values()]), pa.array([length] + [0] * len(holders))], ["term", "documents", "terms"])

    texts = documents.select(F.col("text").cast("binary"))
    counted = texts.mapInArrow(count, "term binary, documents bigint, terms bigint").groupBy("term").agg(
        F.sum("documents").alias("documents"), F.sum("terms").alias("terms")
    )
    found = {None if r["term"] is None else bytes(r["term"]): r for r in counted.collect()}
    total = found.pop(None, None)
    return Collection(total["documents"] if total else 0, total["terms"] if total else 0, {t: r["documents"] for t, r in found.items()})


def ranked_documents(documents: DataFrame, queries: DataFrame, best: int = BEST) -> DataFrame:
    """The ``best`` documents for each query: ``item_id``, ``rank``, ``doc_id``, ``score``.

    ``documents`` has ``doc_id`` and ``text``, ``queries`` has ``item_id`` and
    ``text``; other columns are ignored. Every document is searched for every
    query. Equal scores rank by ``doc_id``; a query without a document scoring
    above 0 has no rows. Null texts hold no terms. Texts that share an
    ``item_id`` make up one query, in which a repeated row counts once. Rows
    without a ``doc_id`` count in the statistics but are not returned.

    Queries are sent to the tasks in passes of at most ``PASS_BYTES`` each.
    """
    items = queries.groupBy("item_id").agg(F.collect_set(F.col("text").cast("binary")).alias("texts"))
    sized = items.withColumn("size", F.aggregate("texts", F.lit(0).cast("bigint"), lambda n, t: n + F.octet_length(t)))
    passes = math.ceil((sized.agg(F.sum("size")).first()[0] or 0) / PASS_BYTES)
    found = None
    for i in range(passes):
        part = items.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == i).collect()
        ranked = _search(documents, [(r["item_id"], Counter(w for t in r["texts"] for w in terms_of(bytes(t)))) for r in part], queries, best)
        found = ranked if found is None else found.unionByName(ranked)
    return found if found is not None else _search(documents.limit(0), [], queries, best)


def _search(documents: DataFrame, items: list[tuple[int, Counter]], queries: DataFrame, best: int) -> DataFrame:
    collection = collection_of(documents, set().union(*(terms for _, terms in items)))
    wanted = [
        (item, {collection.number[t]: n for t, n in terms.items() if t in collection.number}) for item, terms in items
    ]
    shared = documents.sparkSession.sparkContext.broadcast((collection, wanted))
    id_type = queries.schema["item_id"].dataType.simpleString()

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        collection, wanted = shared.value
        none = np.zeros(0, np.int64)
        kept = [(none, none)] * len(wanted)
        ids, found = [], []

        def look() -> None:
            block = Block(ids, found, collection)
            for i, (_, query) in enumerate(wanted):
                known, scores = kept[i]
                new = block.best(query, int(scores[-1]) if len(scores) == best else 1, best)
                if len(new[0]):
                    kept[i] = best_of(np.append(known, new[0]), np.append(scores, new[1]), best)
            ids.clear()
            found.clear()

        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                words = terms_of(text.as_py())
                numbers = np.fromiter(map(collection.number.get, words, repeat(0)), np.int64, len(words))
                terms, times = np.unique(numbers[numbers > 0], return_counts=True)
                if len(terms):
                    ids.append(doc_id.as_py())
                    found.append((terms, times, len(words)))
                    if len(ids) == BLOCK:
                        look()
        if ids:
            look()
        rows = [(i, d, s) for i, (docs, scores) in enumerate(kept) for d, s in zip(docs.tolist(), scores.tolist())]
        columns = list(zip(*rows)) or [(), (), ()]
        yield pa.record_batch([pa.array(c, pa.int64()) for c in columns], ["query", "doc_id", "score"])

    texts = documents.where("doc_id is not null").select(F.col("doc_id").cast("bigint"), F.col("text").cast("binary"))
    candidates = texts.mapInArrow(search, "query bigint, doc_id bigint, score bigint")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    ranked = candidates.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    names = documents.sparkSession.createDataFrame([(i, item) for i, (item, _) in enumerate(wanted)], f"query bigint, item_id {id_type}")
    return ranked.join(names, "query").select("item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, source: str) -> DataFrame:
    """The ten best-matching documents of each benchmark item."""
    return ranked_documents(read_table(spark, source, "documents"), read_table(spark, source, "benchmark"))
