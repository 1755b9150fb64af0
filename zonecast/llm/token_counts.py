"""Token counts per document under a SentencePiece BPE model.

In such a model no piece continues past a space, so a text falls into
pre-tokens (a run of spaces and the characters up to the next space) whose
token counts add up. Counts come from two tiers inside each task: a broadcast
table with the lengths of the corpus's most frequent pre-tokens, and a
worker's own cache of the others it has met, filled by the library on a miss.
The texts' pre-tokens are never shuffled: the frequent ones are found with
frequency sketches of bounded size, which affect speed and never a count.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecast.llm.working import PretokenCache, read_table

SPACE_MARK = "\u2581"
FREQUENT_ENTRIES = 65_536
LONGEST_FREQUENT = 64
CACHE_ENTRIES = 500_000
# Each group's sketch is summed up with the others, so their number bounds that work.
SKETCH_GROUPS = 8

_PRETOKEN = re.compile(" ( *[^ ]*)")


def load_model(path: str) -> bytes:
    """The model file's bytes, checked to be one whose texts split at spaces."""
    from sentencepiece import sentencepiece_model_pb2

    with open(path, "rb") as file:
        content = file.read()
    model = sentencepiece_model_pb2.ModelProto()
    model.ParseFromString(content)
    rules = model.normalizer_spec
    if (
        rules.precompiled_charsmap
        or rules.remove_extra_whitespaces
        or not (rules.add_dummy_prefix and rules.escape_whitespaces)
        or model.trainer_spec.treat_whitespace_as_suffix
        or any(re.search(f"[^{SPACE_MARK}]{SPACE_MARK}", p.piece) for p in model.pieces)
    ):
        raise ValueError(f"{path}: texts of this model cannot be counted space by space")
    return content


def pretokens(text: str) -> list[str]:
    """Pre-tokens of a text, each without the first of its spaces."""
    text = text.replace(SPACE_MARK, " ")
    if not text:
        return []
    return _PRETOKEN.findall(" " + text)


class TokenCounter:
    """Counts a text's tokens from the lengths of its pre-tokens."""

    def __init__(self, model: bytes, frequent: dict[str, int]):
        encode = sentencepiece.SentencePieceProcessor(model_proto=model).encode
        # A lone space that ends a text; given on its own it would be an empty text.
        last_space = len(encode("a ")) - len(encode("a"))
        self._lengths = PretokenCache(
            lambda pretokens: list(map(len, encode(pretokens, num_threads=1))),
            CACHE_ENTRIES,
            {**frequent, "": last_space},
        )

    def count(self, text: str | None) -> int:
        return sum(self._lengths.values_of(pretokens(text))) if text else 0


def frequent_pretokens(texts: DataFrame, text_col: str, entries: int = FREQUENT_ENTRIES) -> list[str]:
    """At most ``entries`` frequent pre-tokens of all texts, by sketches of groups of partitions."""
    pieces = texts.select(
        F.pmod(F.spark_partition_id(), F.lit(SKETCH_GROUPS)).alias("part"),
        F.explode(F.split(F.col(text_col), " ")).alias("piece"),
    ).where(F.length("piece").between(1, LONGEST_FREQUENT))
    sketches = pieces.groupBy("part").agg(F.expr(f"approx_top_k_accumulate(piece, {entries})").alias("sketch"))
    top = sketches.select(F.explode(F.expr(f"approx_top_k_estimate(sketch, {entries})")).alias("top"))
    found = top.groupBy("top.item").agg(F.sum("top.count").alias("n")).orderBy(F.desc("n"), "item").limit(entries)
    return [row["item"] for row in found.collect()]


def count_tokens(
    documents: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Bytes and tokens of every text: ``id_col``, ``n_bytes``, ``n_tokens``.

    Counts equal the library's for the whole text, without begin and end
    tokens. A null or empty text has 0 bytes and 0 tokens; repeated rows are
    counted each on their own; other columns are not read.
    """
    spark = documents.sparkSession
    model = load_model(model_path)
    texts = documents.select(F.col(id_col), F.col(text_col).alias("text"))
    counter = TokenCounter(model, {})
    frequent = {p: counter.count(p) for p in frequent_pretokens(texts, "text")}
    shared = spark.sparkContext.broadcast((model, frequent))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter(*shared.value)
        for batch in batches:
            text = batch.column(1)
            yield pa.record_batch(
                [
                    batch.column(0),
                    pc.fill_null(pc.binary_length(text), 0).cast(pa.int64()),
                    pa.array([counter.count(t.as_py()) for t in text], pa.int64()),
                ],
                names=[id_col, "n_bytes", "n_tokens"],
            )

    id_type = texts.schema[id_col].dataType.simpleString()
    return texts.mapInArrow(count, f"`{id_col}` {id_type}, n_bytes bigint, n_tokens bigint")


def document_token_counts(
    spark: SparkSession, source: str, model_path: str | None = None, limit: int = 4096
) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds ``limit`` tokens."""
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    counts = count_tokens(read_table(spark, source, "documents"), path)
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
