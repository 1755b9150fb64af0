"""Lexical search, paragraph fingerprints and hash trees against brute force.

All texts are made up for the tests.
"""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from zonecast.llm import lexical_search, merkle_manifest
from zonecast.llm import multiset_fingerprints as prints

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
ODD_TEXTS = [None, "", "  ", "\n", "A-b_c", "Éa éA 12½", "x" * 40_000, "la LA la\nla", "la LA la\nla", "\x00a\x7fb"]


def lower(text: str) -> str:
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)


def made_up(count: int, seed: int, words: int) -> list[str]:
    """Texts of few syllables, with words of very different frequency."""
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choices(["ba", "Ke", "lo", "mi", "nu"], k=rng.randint(1, 4))) for _ in range(400)]
    return [" ".join(vocabulary[int(400 * rng.random() ** 3)] for _ in range(rng.randint(1, words))) for _ in range(count)]


def brute_search(documents: list[tuple], queries: dict) -> list[tuple]:
    terms = {d: TERM.findall(lower(t or "")) for d, t in documents}
    count = sum(map(bool, terms.values()))
    length = sum(map(len, terms.values()))
    holders = Counter(w for words in terms.values() for w in set(words))
    rows = []
    for item, text in queries.items():
        scored = []
        for doc, words in terms.items():
            times, norm = Counter(words), 25 + (75 * len(words) * count) // max(length, 1)
            score = sum(
                math.floor(1000 * math.log((2 * count + 2) / (2 * holders[w] + 1))) * (10**9 * times[w] // (1000 * times[w] + 8 * norm))
                for w in TERM.findall(lower(text or ""))
                if w in times
            )
            if score:
                scored.append((-score, doc))
        rows += [(item, i, doc, -score) for i, (score, doc) in enumerate(sorted(scored)[:10], 1)]
    return rows


@pytest.mark.parametrize("block", [7, 8_192])
def test_search_equals_scoring_every_document(spark, monkeypatch, block):
    monkeypatch.setattr(lexical_search, "BLOCK", block)
    monkeypatch.setattr(lexical_search, "STEP", 3)
    documents = list(enumerate(ODD_TEXTS + made_up(300, 1, 60)))
    # The last query has more than 64 terms.
    queries = dict(enumerate([*made_up(20, 2, 30), None, "", "nothing holds this", "la", " ".join(made_up(4, 1, 60))]))
    table = spark.createDataFrame(documents, "doc_id bigint, text string").withColumn("score", F.lit(0)).repartition(3)
    items = spark.createDataFrame(list(queries.items()) * 2, "item_id bigint, text string")
    found = lexical_search.ranked_documents(table, items)
    assert sorted(map(tuple, found.collect())) == sorted(brute_search(documents, queries))


def test_search_without_documents_or_queries(spark):
    table = spark.createDataFrame([(1, "a b"), (None, "a b")], "doc_id bigint, text string")
    items = spark.createDataFrame([(1, "a")], "item_id int, text string")
    assert lexical_search.ranked_documents(table, items.limit(0)).collect() == []
    assert lexical_search.ranked_documents(table.limit(0), items).collect() == []
    # Two documents count, the one without an id is not returned; a term all documents hold has a small weight.
    assert [r["doc_id"] for r in lexical_search.ranked_documents(table, items).collect()] == [1]


def test_several_passes_give_the_same_matches(spark, monkeypatch):
    documents = list(enumerate(made_up(60, 3, 40)))
    queries = dict(enumerate(made_up(9, 4, 10)))
    monkeypatch.setattr(lexical_search, "PASS_BYTES", 150)
    found = lexical_search.ranked_documents(
        spark.createDataFrame(documents, "doc_id bigint, text string"),
        spark.createDataFrame(list(queries.items()), "item_id bigint, text string"),
    )
    assert sorted(map(tuple, found.collect())) == sorted(brute_search(documents, queries))


def test_fingerprints_ignore_order_and_follow_edits(spark):
    texts = [t or "" for t in ODD_TEXTS] + ["\n".join(made_up(9, seed, 30)) for seed in range(30)]
    rows = [(i, t, "\n".join(reversed(t.split("\n"))), texts[i - 1]) for i, t in enumerate(texts)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, turned string, other string")
    a, b = prints.fingerprint(F.col("text")), prints.fingerprint(F.col("other"))
    found = table.select(
        "*",
        a.alias("a"),
        b.alias("b"),
        prints.fingerprint(F.col("turned")).alias("same"),
        prints.revised(a, F.col("text"), F.col("other")).alias("replaced"),
        prints.revised(a, F.lit(None).cast("string"), F.col("other")).alias("longer"),
        prints.fingerprint(F.concat_ws("\n", "text", "other")).alias("joined"),
    ).collect()
    nothing = prints.vector_of(b"")
    for r in found:
        assert r["a"] == r["same"] and r["replaced"] == r["b"]
        # A null text is one empty paragraph, as an empty text is.
        assert np.array_equal(prints.read(r["longer"]) + nothing, prints.read(r["joined"]))
        assert (r["a"] == r["b"]) == (sorted(r["text"].split("\n")) == sorted(r["other"].split("\n")))


def test_likeness_follows_the_shared_text(spark):
    rng = random.Random(5)
    long = ["".join(rng.choices("abcdefgh ", k=4000)) for _ in range(40)]
    pairs = [(t, t[:2000] + u[2000:], u) for t, u in zip(long, long[1:])]
    vectors = [[prints.vector_of(t.encode()) for t in pair] for pair in pairs]
    assert np.mean([prints.likeness_of(a, b) for a, b, _ in vectors]) == pytest.approx(0.5, abs=0.05)
    assert max(prints.likeness_of(a, c) for a, _, c in vectors) < 0.35 < min(prints.likeness_of(a, b) for a, b, _ in vectors)
    table = spark.createDataFrame([(None, None), ("a", None), ("a", "a")], "x string, y string")
    values = [r[0] for r in table.select(prints.likeness(prints.fingerprint(F.col("x")), prints.fingerprint(F.col("y")))).collect()]
    assert values == [1.0, 0.0, 1.0]


def test_runs_do_not_depend_on_how_a_text_is_cut(monkeypatch):
    text = ("ab c" * 900 + "\nend").encode()
    whole = prints.vector_of(text)
    monkeypatch.setattr(prints, "PIECE", 64)
    assert np.array_equal(whole, prints.vector_of(text))


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def brute_tree(leaves: list[str], fanout: int) -> tuple[str, list[list[str]]]:
    """The root, and for each leaf the hashes beside its path."""
    nodes, proofs = [(leaf, [i]) for i, leaf in enumerate(leaves)], [[] for _ in leaves]
    while len(nodes) > 1:
        runs = [nodes[i : i + fanout] for i in range(0, len(nodes), fanout)]
        for run in runs:
            for at, (_, members) in enumerate(run):
                for leaf in members:
                    proofs[leaf] += [h for other, (h, _) in enumerate(run) if other != at]
        nodes = [(digest(*(h for h, _ in run)), [m for _, members in run for m in members]) for run in runs]
    return nodes[0][0], proofs


@pytest.mark.parametrize(("fanout", "block"), [(2, 4), (3, 9), (2, 4_096)])
def test_proofs_equal_those_of_the_whole_tree(spark, monkeypatch, fanout, block):
    monkeypatch.setattr(merkle_manifest, "BLOCK_LEAVES", block)
    langs = ["en"] * 61 + ["é"] * 9 + [None] * 5 + ["z"] + [""] * 2
    rows = [(i * 37 % 101, lang, digest(str(i)), i) for i, lang in enumerate(langs)]
    table = spark.createDataFrame(rows, "id bigint, lang string, hash string, root int").repartition(5)
    found = {r["hash"]: r for r in merkle_manifest.with_proofs(table, "lang", "id", "hash", fanout).collect()}
    groups = sorted({r[1] for r in rows}, key=lambda g: (g is not None, (g or "").encode()))
    members = {g: sorted((i, h) for i, lang, h, _ in rows if lang == g) for g in groups}
    trees = {g: brute_tree([h for _, h in members[g]], fanout) for g in groups}
    root, above = brute_tree([trees[g][0] for g in groups], fanout)
    assert len(found) == len(rows)
    for g, upper in zip(groups, above):
        for (_, leaf), proof in zip(members[g], trees[g][1]):
            row = found[leaf]
            assert (row["subroot"], row["root"]) == (trees[g][0], root)
            assert "".join(s["before"] + s["after"] for s in row["proof"]) == "".join(proof + upper)


def test_a_changed_row_does_not_lead_to_the_root(spark):
    table = spark.createDataFrame([(1, "a"), (2, None), (None, "b"), (None, "b")], "id bigint, text string")
    hashed = table.select("*", merkle_manifest.row_hash(F.col("id"), F.col("text")).alias("leaf"), F.lit("x").alias("group"))
    assert {r["leaf"] for r in hashed.collect()} == {digest("1:11:a"), digest("1:2-"), digest("-1:b")}
    proved = merkle_manifest.with_proofs(hashed, "group", "id", "leaf")
    changed = merkle_manifest.row_hash(F.col("id"), F.concat("text", F.lit("!")))
    rows = proved.select(
        "text",
        (merkle_manifest.folded(F.col("leaf"), F.col("proof")) == F.col("root")).alias("intact"),
        (merkle_manifest.folded(changed, F.col("proof")) == F.col("root")).alias("changed"),
    ).collect()
    assert len(rows) == 4 and all(r["intact"] and r["changed"] == (r["text"] is None) for r in rows)
    assert merkle_manifest.with_proofs(hashed.limit(0), "group", "id", "leaf").collect() == []


def test_benchmark_matches_on_given_tables(spark):
    import pyarrow.parquet as pq

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    documents, queries = (pq.read_table(f"{folder}/{name}.parquet").to_pylist() for name in ("documents", "benchmark"))
    expected = brute_search([(d["doc_id"], d["text"]) for d in documents], {q["item_id"]: q["text"] for q in queries})
    assert sorted(map(tuple, lexical_search.benchmark_matches(spark, folder).collect())) == sorted(expected)
