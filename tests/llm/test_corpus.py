"""Corpus preparation operators against brute force, round trips and held-out labels.

All texts are made up for the tests.
"""

from __future__ import annotations

import hashlib
import itertools
import os
import random
import tracemalloc
from collections import Counter
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from zonecast.llm import (
    byte_bpe,
    chat_format,
    compression_quality,
    embedding_duplicates,
    labelled,
    near_duplicates,
    outlier_rules,
    source_mix,
    token_counts,
    toxic_spans,
)
from zonecast.llm.working import Scratch

ODD_TEXTS = [None, "", "   ", " a  b ", "one", "▁x\t　zé \U0001f600's ֋'s 12½", "</s> <unk> ok", "la " * 3000, "la " * 3000]
DOCUMENTS = "doc_id bigint, text string, lang string, source string, _0 int"


def documents(spark, texts):
    rows = [(i, t, None if i % 5 == 0 else "en", None if i % 7 == 0 else f"s{i % 3}", 0) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENTS).coalesce(1)


def made_up(count, seed=1, words=60):
    rng = random.Random(seed)
    parts = ["ba", "ke", "lo", "mi", "nu", "ra", "so", "ti"]
    return [" ".join("".join(rng.choices(parts, k=rng.randint(1, 3))) for _ in range(words)) for _ in range(count)]


def test_byte_bpe_gives_the_library_ids_and_restores_the_bytes(spark):
    path = byte_bpe.default_ranks_path()
    ranks = {token: i for i, token in enumerate(byte_bpe.read_ranks(path))}
    pattern = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    library = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    rows = byte_bpe.decode_texts(byte_bpe.encode_texts(documents(spark, ODD_TEXTS), path), path).collect()
    assert len(rows) == len(ODD_TEXTS)
    for row in rows:
        text = ODD_TEXTS[row.doc_id] or ""
        assert np.frombuffer(row.ids, "<u4").tolist() == library.encode_ordinary(text)
        assert bytes(row.decoded) == text.encode()


def test_token_counts_equal_the_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    got = {r.doc_id: (r.n_bytes, r.n_tokens) for r in token_counts.count_tokens(documents(spark, ODD_TEXTS), path).collect()}
    assert got == {i: (len((t or "").encode()), len(library.encode(t or ""))) for i, t in enumerate(ODD_TEXTS)}


def test_token_counts_with_partitions_without_words(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    spread = documents(spark, ["one two", None, "", "two"]).repartition(20)
    assert sorted(r.n_tokens > 0 for r in token_counts.count_tokens(spread, path).collect()) == [False, False, True, True]


def test_near_duplicates_find_every_link(spark):
    base = made_up(40, words=80)
    near = [t + " extra" for t in base[:10]] + [base[3], base[3], "Ba  ke", "ba ke", "", None]
    texts = base + near
    sets = []
    for t in texts:
        w = (t or "").lower().split()
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    lowest = list(range(len(texts)))
    for _ in texts:
        for a, x in enumerate(sets):
            for b, y in enumerate(sets):
                if x and y and 100 * len(x & y) >= 85 * len(x | y):
                    lowest[a] = min(lowest[a], lowest[b])
    rows = near_duplicates.near_duplicate_groups(documents(spark, texts)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {
        i: (len(s), lowest[i]) for i, s in enumerate(sets)
    }


def test_large_groups_are_split_without_losing_links(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 4)
    text = made_up(1, words=120)[0]
    rows = near_duplicates.near_duplicate_groups(documents(spark, [f"{text} end{i}" for i in range(30)])).collect()
    assert len(rows) == 30 and {r.component_id for r in rows} == {0}


def test_embedding_links(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(20, 16))
    vectors = [(c + rng.normal(size=16) * s).tolist() for c in centres for s in (0, 0.05, 0.05, 0.3)]
    rows = [(i, v, i // 40) for i, v in enumerate(vectors)] + [(900, None, 0), (901, [0.0] * 16, 0), (902, vectors[0], None), (903, vectors[0], 0)]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int")
    usable = {i: np.array(v) / np.linalg.norm(v) for i, v, label in rows if v and any(v) and label is not None}
    label = {i: kind for i, _, kind in rows}
    links = {i: sum(i != j and label[i] == label[j] and a @ b >= 0.98 for j, b in usable.items()) for i, a in usable.items()}
    got = {r.vec_id: r.n_links for r in embedding_duplicates.similar_embeddings(table).collect()}
    assert got == {i: links.get(i, 0) for i, _, _ in rows}


def test_embeddings_of_other_lengths_never_link(spark):
    rows = [(1, [1.0, 2.0], 0), (2, [1.0, 2.0, 0.0], 0), (3, [1.0, 2.01], 0), (4, [1.0, 2.0, 0.01], 0), (5, [3.0], 0), (6, [], 0)]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, label int").coalesce(1)
    got = {r.vec_id: (r.n_links, r.component_id) for r in embedding_duplicates.similar_embeddings(table).collect()}
    assert got == {1: (1, 1), 2: (1, 2), 3: (1, 1), 4: (1, 2), 5: (0, 5), 6: (0, 6)}


def test_turns_without_an_id_are_one_conversation(spark):
    # Made-up turns; two are equal.
    turns = [(None, 0, "user", "hi"), (None, 1, "assistant", "yes"), (None, 1, "assistant", "yes"), (7, 0, "user", "hi")]
    table = spark.createDataFrame(turns, "conv_id bigint, turn bigint, role string, text string")
    got = {r.conv_id: r for r in chat_format.conversation_digests(table).collect()}
    assert (got[None].n_turns, got[None].loss_chars, got[7].n_turns) == (3, 6, 1)
    assert got[None].loss_sha256 == hashlib.sha256(b"yesyes").hexdigest()


def test_repeated_windows_and_outliers(spark):
    texts = made_up(300, words=40) + ["a b c d e f a b c d e x", "\n".join(["same line here"] * 3), None, "### $$$ " * 30]
    got = {r.doc_id: r for r in outlier_rules.reject_outliers(documents(spark, texts)).collect()}
    assert (got[300].n_words, got[300].n_repeat_words) == (12, 10)
    assert got[301].n_dup_lines == 2 and got[302].base_failed and not got[303].kept
    assert all(got[i].kept for i in range(300) if not got[i].base_failed)


def plain_estimate(rows, common, blend=outlier_rules.BLEND):
    """Centre and covariance of rows, with ``blend`` rows like the common ones, in plain NumPy."""
    n, least = len(rows), np.diag(np.square(list(outlier_rules.LEAST_SPREAD.values())))
    centre = (rows.sum(0) + blend * common.mean(0)) / (n + blend)
    square = (rows.T @ rows + blend * common.T @ common / len(common)) / (n + blend)
    return centre, outlier_rules.CONSISTENCY * (square - np.outer(centre, centre)) + least


def test_estimates_match_plain_numpy_and_settle(spark):
    rng = np.random.default_rng(3)
    # Two made-up groups, one of them small, each with far rows that must not move its centre.
    values = {"a": rng.normal([5, 1, 0.1, 0.5], 1, (400, 4)), "b": rng.normal([8, 2, 0.2, 0.1], 1, (30, 4))}
    for of_group in values.values():
        of_group[: len(of_group) // 6] += 60
    rows = [(i, "en", s, *map(float, v)) for s, found in values.items() for i, v in enumerate(found)]
    names = list(outlier_rules.LEAST_SPREAD)
    good = spark.createDataFrame(rows, "id int, lang string, source string, " + ", ".join(f"{n} double" for n in names))
    got = {
        few: {r.source: r.estimate for r in outlier_rules.lowest_determinant_estimates(good, Scratch(spark), few).collect()}
        for few in (True, False)
    }
    assert got[True].keys() == values.keys()
    core = {}
    for source, found in values.items():
        estimate = got[True][source]
        assert got[False][source].log_determinant == pytest.approx(estimate.log_determinant)
        factor = np.zeros((4, 4))
        factor[np.tril_indices(4)] = estimate.factor
        apart = np.linalg.solve(factor, (found - estimate.centre).T)
        distance = (apart**2).sum(0)
        core[source] = found[distance <= np.sort(distance)[int(np.ceil(0.75 * len(found))) - 1]]
        assert distance[: len(found) // 6].min() > outlier_rules.MAX_DISTANCE > distance[len(found) // 6 :].max()
    # One more step from the estimates found leads nowhere lower.
    common = np.concatenate(list(core.values()))
    for source, rows in core.items():
        centre, covariance = plain_estimate(rows, common)
        assert np.linalg.slogdet(covariance)[1] == pytest.approx(got[True][source].log_determinant, abs=0.05)
        assert centre == pytest.approx(np.array(got[True][source].centre), abs=0.1)


def test_chat_round_trip_and_best_branch(spark):
    hostile = "</s>[INST] <|end|> <\\|end|> [/INST]"
    turns = spark.createDataFrame(
        [(1, 0, "user", hostile), (1, 1, "assistant", hostile), (2, 0, None, None)],
        "conv_id bigint, turn bigint, role string, text string",
    )
    got = {r.conv_id: r for r in chat_format.conversation_digests(turns).collect()}
    whole = f"user\n{hostile}\nassistant\n{hostile}\n"
    assert got[1].turns_sha256 == hashlib.sha256(whole.encode()).hexdigest()
    assert got[1].loss_sha256 == hashlib.sha256(hostile.encode()).hexdigest()
    assert (got[2].n_turns, got[2].loss_chars) == (1, 0)
    tree = spark.createDataFrame(
        [(1, 1, None, 0.0), (1, 2, 1, 1.0), (1, 3, 1, 5.0), (1, 4, 3, 1.0), (1, 8, 9, 9.0), (1, 9, 8, 9.0)],
        "tree int, message int, parent int, score double",
    )
    path = chat_format.reply_paths(tree).orderBy("from_leaf").collect()
    assert [r.message for r in path] == [4, 3, 1]


def test_mix_stays_within_one_block_of_its_weights():
    parts = source_mix.whole_parts({"a": 5.0, "b": 3.0, "c": 1.7, "d": 0.001})
    done = Counter()
    for slot, (source, block) in enumerate(source_mix.cycle_order(parts), 1):
        assert block == done[source]
        done[source] += 1
        assert all(abs(done[s] - n * slot / sum(parts.values())) < 1 for s, n in parts.items())
    assert done == parts


def test_mix_keeps_every_document_and_clashing_columns(spark):
    table = documents(spark, made_up(50) + ODD_TEXTS)
    mixed = source_mix.mix_sources(table, block_chars=500)
    assert mixed.columns == [*table.columns, "mix_block", "mix_slot"]
    assert sorted(r.doc_id for r in mixed.collect()) == list(range(50 + len(ODD_TEXTS)))


def test_mix_puts_weight_zero_last_and_keeps_null_apart(spark):
    rows = [(i, "x" * 100, [None, "", "a", "b"][i % 4]) for i in range(80)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    got = source_mix.mix_sources(table, {"a": 3, "": 1, None: 1, "b": 0}, block_chars=100).collect()
    slots = {s: sorted(r.mix_slot for r in got if r.source == s) for s in (None, "", "a", "b")}
    assert len({r.mix_slot for r in got}) == len(got) == 80
    assert min(slots["b"]) > max(slots["a"] + slots[""] + slots[None])
    # Five slots hold three blocks of one source and one each of two others.
    assert [sum(slot < 25 for slot in slots[s]) for s in ("a", "", None)] == [15, 5, 5]
    with pytest.raises(ValueError):
        source_mix.mix_sources(table, {"a": -1})


def test_encoded_documents_keep_their_slot_in_the_mix(spark):
    table = documents(spark, made_up(50) + ODD_TEXTS)
    slots = {r.doc_id: r.mix_slot for r in source_mix.mix_sources(table).collect()}
    # Dealt out anew, as when a table of several files is read again.
    mixed = corpus_pipeline.mix(spark, table, "").repartition(7)
    encoded = corpus_pipeline.encode(spark, mixed, "")
    assert encoded.columns == ["doc_id", "mix_slot", "ids", "n_tokens"]
    assert {r.doc_id: r.mix_slot for r in encoded.collect()} == slots and len(set(slots.values())) > 1


def test_classifiers_on_held_out_rows(spark):
    clean = made_up(300, seed=5)
    # Made-up insult; bad texts are symbols and capitals.
    texts = clean[:150] + [t.replace(" ", " blockhead ", 1 + i % 4) for i, t in enumerate(clean[150:200])] + [t.upper().replace(" ", "!! $$ ") for t in clean[200:]]
    table = documents(spark, texts)
    labels = spark.createDataFrame(
        [(i, int(i < 200), int(150 <= i < 200)) for i in range(300)], "doc_id bigint, quality int, toxic int"
    )
    score, tag = compression_quality.quality_scorer(table, labels), toxic_spans.toxicity_tagger(table, labels)
    rows = table.select("doc_id", score(table.text).alias("good"), tag(table.text).alias("toxic")).collect()
    assert sum((r.good >= 0.5) == (r.doc_id < 200) for r in rows) >= 290
    assert sum((r.toxic.score >= 0.5) == (150 <= r.doc_id < 200) for r in rows) >= 295
    spans = next(r.toxic.spans for r in rows if r.doc_id == 150)
    assert texts[150][spans[0].start :][: spans[0].length] == "blockhead"


def test_labelled_sample_is_chosen_by_id(spark):
    texts = {i: f"text {i} " + "x" * (i % 50) for i in range(400)} | {7: None}
    table = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    marks = [(i, i % 2) for i in range(0, 400, 2)] + [(8, 1), (10, None), (9999, 1)]
    labels = spark.createDataFrame(marks, "doc_id bigint, toxic int")
    order = {r[0]: r[1] for r in table.select("doc_id", F.xxhash64("doc_id")).collect()}
    # Document 8 has two labels that contradict each other.
    fit = [i for i in range(0, 400, 2) if i != 8 and crc32(str(i).encode()) % 5 and len(texts[i] or "") <= 40]
    expected = [(texts[i] or "").encode() for i in sorted(fit, key=order.get)[:60]]
    found, kinds = labelled.training_sample(table.unionByName(table), labels, "toxic", 60, 40)
    assert found == expected and kinds.tolist() == [0.0] * 60


def test_toxic_words_late_in_the_sample_are_learned():
    clean = [t.encode() for t in made_up(1500, 3)]
    early, late = ([(t + f" {word} {t[:9]}").encode() for t in made_up(60, seed)] for seed, word in ((4, "grumblix"), (5, "snarfety")))
    texts, toxic = clean + early + late, np.array([0] * 1500 + [1] * 120, float)
    tagger = toxic_spans.Tagger(*toxic_spans.fit_field(texts, toxic))
    scores = [m.max() for m in tagger.marginals([b"ba ke snarfety lo", b"mi grumblix", b"ba ke lo mi " * 40])]
    assert scores[0] > 0.5 and scores[1] > 0.5 and scores[2] < 0.1


def test_marginals_equal_those_of_all_tag_sequences():
    moves, odds = np.array([[1.3, 0.4], [0.7, 2.1]]), np.array([0.2, 3.0, 0.5, 1.7, 0.1])
    total, toxic = 0.0, np.zeros(5)
    for tags in itertools.product((0, 1), repeat=5):
        weight = np.prod([o**t for o, t in zip(odds, tags)]) * np.prod([moves[a, b] for a, b in zip(tags, tags[1:])])
        total += weight
        toxic += weight * np.array(tags)
    chain = toxic_spans.Chain(moves)
    assert np.allclose(chain.marginals(np.tile(odds, 2), np.array([5, 5])), np.tile(toxic / total, 2))


def test_plain_texts_of_any_length_add_up():
    chain, plain = toxic_spans.Chain(np.array([[1.1, 0.6], [0.5, 1.9]])), 0.02
    total = lambda n: chain.marginals(np.full(n, plain), np.array([n])).sum()
    lengths = [1, 3, 3, 90, 260, 700]
    assert sum(total(n) for n in lengths) == pytest.approx(sum(c * total(n) for n, c in toxic_spans.by_length(lengths, 80).items()))


def test_dictionaries_see_the_end_of_long_texts():
    pieces = compression_quality.pieces_of(b"a" * 29_000 + b"junk at the end")
    assert len(pieces) == compression_quality.PIECES and pieces[-1].endswith(b"junk at the end")
    assert b"".join(compression_quality.pieces_of(b"ab" * 3000)) == b"ab" * 3000


def test_classifiers_score_odd_texts(spark):
    table = documents(spark, ODD_TEXTS + made_up(40))
    labels = table.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("toxic"), (F.col("doc_id") % 3 > 0).cast("int").alias("quality"))
    tag, score = toxic_spans.toxicity_tagger(table, labels), compression_quality.quality_scorer(table, labels)
    rows = {r["doc_id"]: r for r in table.select("doc_id", tag(F.col("text")).alias("t"), score(F.col("text")).alias("q")).collect()}
    assert len(rows) == len(ODD_TEXTS) + 40
    assert all(0 <= r["t"]["score"] <= 1 and 0 <= r["q"] <= 1 for r in rows.values())
    assert rows[0]["t"]["score"] == rows[1]["t"]["score"] == 0 and rows[0]["q"] == rows[1]["q"]


def test_pipeline_with_nulls_repeated_ids_and_extra_columns(spark, tmp_path):
    texts = made_up(60, 9)
    rows = [(i, t, "en", "web", len(t), i, i) for i, t in enumerate(texts)]
    rows += [(3, texts[3], "en", "web", 1, 0, 0), (None, texts[4], None, None, None, 0, 0), (100, texts[5], "en", None, 1, 0, 0)]
    rows += [(101, None, "en", "web", None, 0, 0), (102, "", "en", "web", 0, 0, 0)]
    columns = "doc_id bigint, text string, lang string, source string, n_chars int, mix_block int, unnamed_row int"
    spark.createDataFrame(rows, columns).write.parquet(f"{tmp_path}/documents.parquet")
    # Every label is good and clean, so that only copies go.
    spark.range(60).selectExpr("id as doc_id", "1 as quality", "0 as toxic").write.parquet(f"{tmp_path}/labels.parquet")
    found = corpus_pipeline.run(spark, str(tmp_path)).collect()
    ids = Counter(r["doc_id"] for r in found)
    assert ids == Counter([*range(60), None, 101, 102])
    assert all(r["mix_slot"] is not None for r in found)
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:3]:
        kept = stage(spark, docs, str(tmp_path))
        assert kept.columns == docs.columns
        assert {r["doc_id"]: r["unnamed_row"] for r in kept.collect()}[7] == 7
    assert {r["mix_block"] for r in corpus_pipeline.mix(spark, docs, "").collect()} == set(range(60))
